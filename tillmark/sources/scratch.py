"""Shared scratch storage that lets intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillmark.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to the system temp directory in local mode only."""
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_process_scratch_dir(spark: SparkSession, parent: str) -> str:
    return filesystem.TemporaryFolder(spark, parent, prefix="tillmark-").path


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in scratch storage. Data written there is retained until the process exits."""
    return f"{_get_process_scratch_dir(spark, get_checkpoint_dir(spark))}/{uuid4().hex}"


def _materialize_at(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _materialize_with_cleanup_at(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return _materialize_at(df, path)
    finally:
        if original_value != "true":
            conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to scratch storage as Parquet and read it back.

    This truncates the lineage, avoids recomputing a result that has several consumers, and gives
    the optimizer accurate size statistics.
    """
    return _materialize_at(df, scratch_path(df.sparkSession))


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but delete the upstream shuffle files immediately to free disk space.

    This changes a session-wide setting for the duration of the write, so don't run it concurrently with other steps.
    """
    return _materialize_with_cleanup_at(df, scratch_path(df.sparkSession))


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a block-scoped ``materialize_with_shuffle_cleanup`` for large tables. Their files are deleted on exit."""
    temp_dir = filesystem.TemporaryFolder(
        spark,
        _get_process_scratch_dir(spark, get_checkpoint_dir(spark)),
        prefix="brief-",
    )
    try:
        yield lambda df: _materialize_with_cleanup_at(
            df, f"{temp_dir.path}/{uuid4().hex}"
        )
    finally:
        temp_dir.remove()
