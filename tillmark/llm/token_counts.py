"""Cached token counts, computed once per text and tokenizer.

The cache is a table of counts keyed by text digest and tokenizer version digest. Each run looks up its texts,
tokenizes each cache miss once, appends the new counts, and reads the results from the cache. When the cache is warm,
no text is shuffled or sent to Python.
"""

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from importlib.metadata import version
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sha2, unhex, xxhash64

from tillmark.llm.frames import pack_columns, unpack_columns, utf8
from tillmark.llm.workers import BoundedCache, broadcast_with_init
from tillmark.operators.frames import join_skewed, repartition_if_needed
from tillmark.sources.outputs import Table
from tillmark.sources.scratch import scratch_path, materialize_with_shuffle_cleanup

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_SPACE_BEFORE_WORD = re.compile(r" (?=[^\W_])")


def _splits_before_words(config: dict) -> bool:
    """Check whether the tokenizer always splits at a space followed by a letter or digit, whatever precedes it."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    cross_boundary_tokens = [
        token
        for token in config["added_tokens"]
        if " " in token["content"]
        or token["content"][:1].isalnum()
        or token["lstrip"]
        or token["rstrip"]
    ]
    return uses_byte_level_regex and not (
        pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or cross_boundary_tokens
    )


def _make_token_counter(tokenizer_file: tuple[str, bytes]) -> Callable[[str], int]:
    """Build a function that counts a text's tokens using the tokenizer's library."""
    library, tokenizer_bytes = tokenizer_file
    if library == "sentencepiece":
        model = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_bytes)
        return lambda text: len(model.encode(text))

    tokenizer = tokenizers.Tokenizer.from_buffer(tokenizer_bytes)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_tokens(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False))

    if not _splits_before_words(json.loads(tokenizer_bytes)):
        return count_tokens
    # Tokens never span words here, so sum the per-word counts. Most words repeat and will hit the cache.
    word_cache = BoundedCache(lambda word: count_tokens(" " + word))

    def count_tokens_by_word(text: str) -> int:
        first, *rest = _SPACE_BEFORE_WORD.split(text)
        return count_tokens(first) + sum(map(word_cache.__getitem__, rest))

    return count_tokens_by_word


def _count_tokens(texts: DataFrame, library: str, tokenizer_bytes: bytes) -> DataFrame:
    get_counter = broadcast_with_init(
        texts.sparkSession, (library, tokenizer_bytes), _make_token_counter
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_by_digest = dict(
                zip(
                    *(
                        batch[name].to_numpy(zero_copy_only=False)
                        for name in ("text_digest", "text")
                    )
                )
            )
            counts = [
                get_counter()(text.decode(errors="replace"))
                for text in texts_by_digest.values()
            ]
            yield pa.record_batch(
                {"text_digest": list(texts_by_digest), "n_tokens": counts}
            )

    return (
        texts.select("text_digest", "text")
        .mapInArrow(count_batch_tokens, "text_digest binary, n_tokens bigint")
        .distinct()
    )


def with_token_counts(
    docs: DataFrame,
    tokenizer: str,
    *,
    cache_dir: str | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, and append the counts for new texts to the cache.

    ``tokenizer`` is the path to a tokenizers ``.json`` file or a sentencepiece ``.model``; relative paths resolve
    against the ``TOKENIZER_DIR`` environment variable. Counts match the library's output without added special
    tokens, truncation or padding. Tokenizers can share a cache because entries are keyed by the file's content and
    the library's version. Without ``cache_dir``, an empty temporary cache is used.

    Normalisation preserves token counts: null becomes an empty string, and invalid UTF-8 becomes U+FFFD. Texts are
    counted in full. ``key`` only distributes duplicate texts across tasks, so it may be null or non-unique. Empty
    input returns an empty result. A failed run adds nothing to the cache.
    """
    spark = docs.sparkSession
    path = Path(os.environ.get("TOKENIZER_DIR", ""), tokenizer)
    if path.suffix not in _LIBRARIES:
        raise ValueError(
            f"a tokenizer file must end in {' or '.join(_LIBRARIES)}, unlike {path.name}"
        )
    library = _LIBRARIES[path.suffix]
    tokenizer_bytes = path.read_bytes()
    tokenizer_digest = hashlib.sha256(
        f"{library} {version(library)} ".encode() + tokenizer_bytes
    ).hexdigest()

    rows = pack_columns(docs, holder=xxhash64(key), text=utf8(text))
    rows = rows.withColumns(
        {
            "text_digest": unhex(sha2("text", 256)),
            "n_bytes": length("text").cast("bigint"),
        }
    )
    cache = Table(spark, cache_dir or scratch_path(spark))

    def read_cached_counts() -> DataFrame:
        return (
            cache.read()
            .filter(col("tokenizer_digest") == tokenizer_digest)
            .select("text_digest", "n_tokens")
        )

    digests = rows.groupBy("text_digest").agg(F.min("holder").alias("holder"))
    cache_misses = materialize_with_shuffle_cleanup(
        digests.join(read_cached_counts(), "text_digest", "left_anti")
        if cache.exists()
        else digests
    )
    if not (cache.exists() and cache_misses.isEmpty()):
        texts = repartition_if_needed(rows.drop("row")).join(
            cache_misses, ["text_digest", "holder"], "left_semi"
        )
        cache.append(
            _count_tokens(texts, library, tokenizer_bytes).withColumn(
                "tokenizer_digest", lit(tokenizer_digest)
            )
        )

    # Deduplicate the cached counts, since concurrent runs may have appended the same entry.
    rows_with_counts = join_skewed(
        rows.drop("text"), read_cached_counts().distinct(), ["text_digest"], "left"
    )
    return unpack_columns(rows_with_counts, "n_bytes", "n_tokens")
