"""State that each Python worker initialises once and caches across tasks. It is safely rebuilt if lost."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

# Together these limit a cache to a few tens of megabytes.
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHE_KEY_LENGTH = 48


def broadcast_with_init(
    spark: SparkSession, data: Any, init_fn: Callable[[Any], Any]
) -> Callable[[], Any]:
    """Broadcast ``data`` of bounded size and return a getter that lazily caches ``init_fn(data)`` on each worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_init() -> Any:
        state = broadcast.value
        if "built" not in state:
            state["built"] = init_fn(state["data"])
        return state["built"]

    return get_or_init


class BoundedCache(dict):
    """A cache where ``cache[key]`` memoises ``compute(key)``. It is cleared when full and skips oversized keys."""

    def __init__(self, compute: Callable[[Any], int]):
        self.compute = compute

    def __missing__(self, key: str | bytes) -> int:
        value = self.compute(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value
