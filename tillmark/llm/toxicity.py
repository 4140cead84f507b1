"""Compression-based toxicity scoring: compare each text window's compressed size under two zstandard dictionaries.

One dictionary is trained on toxic text and one on ordinary text. Insults are a few words scattered over an
otherwise ordinary document, so windows are short word n-grams, and the toxic dictionary is trained on those that
distinguish toxic documents. A window is flagged when the toxic dictionary saves a minimum number of bytes. That
margin, and the logistic model mapping flagged windows to a probability, are calibrated on all labelled documents.
"""

import heapq
import math
import string
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, explode, greatest, lit, log1p

from tillmark.llm import logistic
from tillmark.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    deduplicate_labels,
    pack_columns,
    unpack_columns,
    utf8,
)
from tillmark.llm.workers import BoundedCache, broadcast_with_init
from tillmark.operators.frames import repartition_if_needed
from tillmark.sources.scratch import short_lived

# Candidate thresholds for flagging a window, in bytes saved. Calibration selects one.
_MARGINS = (1, 2, 3, 4)
_TRAINED_DICTIONARY_BYTES = 64 << 10
# The training input size recommended by zstandard.
_TRAINER_INPUT_BYTES = 100 * _TRAINED_DICTIONARY_BYTES
_DICTIONARY_BYTES = 768 << 10
# Zstandard stores very short inputs uncompressed. Compressible padding makes it use the dictionary.
_PADDING = bytes(32)
_SEPARATORS = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_STEM_BYTES = range(4, 9)
_SKETCH_SIZE = 8


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of both dictionaries and the window size, in words, used to train them."""

    toxic: bytes
    ordinary: bytes
    window_words: int


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, the minimum bytes saved to flag a window, and a logistic model on flagged windows."""

    dictionaries: CompressionDictionaries
    margin: int
    log_odds: logistic.LogisticModel


def _extract_ngrams(text: bytes, window_words: int) -> list[bytes]:
    words = (
        text.decode(errors="replace").lower().encode().translate(_SEPARATORS).split()
    )
    if window_words == 1 or not words:
        return words
    return [
        b" ".join(words[start : start + window_words])
        for start in range(max(1, len(words) - window_words + 1))
    ]


def _skip_near_duplicates(
    texts: Iterable[bytes], window_words: int
) -> Iterator[tuple[bytes, list[bytes]]]:
    """Yield (text, windows), skipping near duplicates. Repeating a toxic text makes all its rare words look toxic."""
    seen_hashes = set()
    for text in texts:
        windows = _extract_ngrams(text, window_words)
        shingles = map(b" ".join, zip(windows, windows[1:], windows[2:]))
        sketch = heapq.nsmallest(_SKETCH_SIZE, set(map(zlib.crc32, shingles)))
        if 2 * len(seen_hashes.intersection(sketch)) < _SKETCH_SIZE:
            yield text, windows
        seen_hashes.update(sketch)


def _extract_stems(window: bytes) -> set[bytes]:
    return {(window + b" ")[:length] for length in (*_STEM_BYTES, len(window) + 1)}


def _find_discriminative_ngrams(
    toxic_window_sets: Iterable[set[bytes]],
    toxic_freqs: Counter,
    ordinary_freqs: Counter,
) -> set[bytes]:
    """Return the windows that are significantly overrepresented in toxic texts, directly or through a shared stem."""
    if not toxic_freqs or not ordinary_freqs:
        return set()
    toxic_stems = Counter(
        stem
        for windows in toxic_window_sets
        for stem in set().union(*map(_extract_stems, windows))
    )
    ordinary_stems = Counter()
    for window, freq in ordinary_freqs.items():
        ordinary_stems.update(
            {stem: freq for stem in _extract_stems(window) if stem in toxic_stems}
        )
    base_rate = toxic_freqs.total() / (toxic_freqs.total() + ordinary_freqs.total())

    def is_discriminative(stem: bytes) -> bool:
        """Apply a likelihood-ratio test, corrected for the number of windows tested."""
        n_toxic = toxic_stems[stem]
        n_ordinary = ordinary_stems[stem]
        toxic_rate = n_toxic / (n_toxic + n_ordinary)
        log_likelihood_ratio = n_toxic * math.log(toxic_rate / base_rate) + (
            n_ordinary and n_ordinary * math.log((1 - toxic_rate) / (1 - base_rate))
        )
        return toxic_rate >= (1 + base_rate) / 2 and log_likelihood_ratio >= math.log(
            len(toxic_freqs)
        )

    candidates = (
        window
        for window, freq in toxic_freqs.items()
        if freq / (freq + ordinary_freqs[window]) >= (1 + base_rate) / 2
    )
    return {
        window
        for window in candidates
        if any(map(is_discriminative, _extract_stems(window)))
    }


def _train_dictionary(samples: list[bytes], window_freqs: Counter) -> bytes:
    """Train a zstandard dictionary, then append the most frequent windows that it doesn't cover."""
    try:
        content = zstandard.train_dictionary(
            _TRAINED_DICTIONARY_BYTES, samples, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. In that case they all fit in the dictionary anyway.
        content = b""
    covered = set(content.split(b" ")[1:-1])
    uncovered = sorted(
        window_freqs.keys() - covered,
        key=lambda window: (-window_freqs[window], window),
    )
    return b" ".join([content, *uncovered, b""])[:_DICTIONARY_BYTES]


def train_dictionaries(
    toxic_texts: list[bytes], ordinary_texts: list[bytes], window_words: int
) -> CompressionDictionaries:
    """Train both dictionaries on bounded samples of UTF-8 texts."""
    ordinary_freqs = Counter()
    ordinary_samples = []
    remaining_bytes = _TRAINER_INPUT_BYTES
    for text, windows in _skip_near_duplicates(ordinary_texts, window_words):
        ordinary_freqs.update(set(windows))
        if (remaining_bytes := remaining_bytes - len(text)) > 0:
            ordinary_samples.append(b" ".join(windows[::window_words]))
    toxic_freqs, distinct_texts = Counter(), []
    for text, windows in _skip_near_duplicates(toxic_texts, window_words):
        toxic_freqs.update(set(windows))
        distinct_texts.append(text)

    def iter_toxic_window_sets() -> Iterator[set[bytes]]:
        return (set(_extract_ngrams(text, window_words)) for text in distinct_texts)

    discriminative = _find_discriminative_ngrams(
        iter_toxic_window_sets(), toxic_freqs, ordinary_freqs
    )
    toxic_samples = [
        b" ".join(sorted(windows & discriminative))
        for windows in iter_toxic_window_sets()
    ]
    return CompressionDictionaries(
        _train_dictionary(
            toxic_samples,
            Counter({window: toxic_freqs[window] for window in discriminative}),
        ),
        _train_dictionary(
            ordinary_samples,
            Counter(
                {
                    window: n
                    for window, n in ordinary_freqs.items()
                    if window not in discriminative
                }
            ),
        ),
        window_words,
    )


def _build_savings_cache(contents: tuple[bytes, bytes]) -> BoundedCache:
    """Build a cache of the bytes saved per window by the toxic dictionary, clamped between 0 and the largest margin."""
    toxic, ordinary = contents
    # Compressed sizes should depend only on content: both use the standard entropy tables, and padding gives
    # the smaller toxic dictionary offsets as large as the ordinary one's, so its matches cost as many bits.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_BTLAZY2,
        window_log=21,
        hash_log=20,
        chain_log=21,
        search_log=10,
        min_match=4,
    )
    compressors = []
    for content in (toxic + b"\x01" * len(ordinary), ordinary):
        dictionary = zstandard.ZstdCompressionDict(
            b"\x01" * 8 + content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            ).compress
        )
    compress_toxic, compress_ordinary = compressors

    def compute_savings(window: bytes) -> int:
        padded = b" %b %b" % (window, _PADDING)
        return min(
            max(len(compress_ordinary(padded)) - len(compress_toxic(padded)), 0),
            _MARGINS[-1],
        )

    return BoundedCache(compute_savings)


def _count_windows_by_savings(
    spark: SparkSession, dictionaries: CompressionDictionaries, text: Column
) -> Column:
    """Return an array column whose element m is the number of windows in the text that save at least m bytes."""
    get_savings_cache = broadcast_with_init(
        spark, (dictionaries.toxic, dictionaries.ordinary), _build_savings_cache
    )
    window_words = dictionaries.window_words

    def count_windows(text: bytes) -> np.ndarray:
        savings = np.frombuffer(
            bytes(
                map(
                    get_savings_cache().__getitem__, _extract_ngrams(text, window_words)
                )
            ),
            np.uint8,
        )
        return np.bincount(savings, minlength=_MARGINS[-1] + 1)[::-1].cumsum()[::-1]

    @arrow_udf("array<bigint>")
    def count_windows_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [count_windows(text) for text in texts.to_numpy(zero_copy_only=False)],
            pa.list_(pa.int64()),
        )

    # Wrap the UDF in a generator so it is evaluated once, however many filters and columns use the result.
    return explode(array(count_windows_udf(text)))


def _flagged_window_features(margin: Column | int) -> list[Column]:
    """Return the log-scaled count and percentage of flagged windows. Both are 0 if no window is flagged."""
    n_flagged = col("counts")[margin]
    return [
        log1p(n_flagged),
        log1p(100 * n_flagged / greatest(col("counts")[0], lit(1))),
    ]


def _fit_calibration(window_counts: DataFrame) -> tuple[int, logistic.LogisticModel]:
    """Aggregate rows into a bounded-size histogram, then return the margin and logistic model with the lowest loss."""
    by_margin = window_counts.withColumn("margin", explode(lit(list(_MARGINS))))
    bins = by_margin.groupBy(
        "margin",
        "label",
        *(
            F.round(feature * 20) / 20
            for feature in _flagged_window_features(col("margin"))
        ),
    )
    histogram = np.array(sorted(bins.count().collect()), float).reshape(-1, 5)
    fits = []
    for margin in _MARGINS:
        margin_bins = histogram[histogram[:, 0] == margin]
        train_data = margin_bins[:, 2:4], margin_bins[:, 1], margin_bins[:, 4]
        model = logistic.fit(*train_data)
        fits.append((model.loss(*train_data), margin, model))
    return min(fits)[1:]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    key: str = "doc_id",
    text: str = "text",
    window_words: int = 1,
    toxic_sample_bytes: int = 4 << 20,
    ordinary_sample_bytes: int = 16 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on the documents labelled 1 (toxic) or 0 in ``labels``, using only their text.

    The dictionaries are trained on random samples of about ``toxic_sample_bytes`` and ``ordinary_sample_bytes``;
    calibration uses every labelled document. Increase ``window_words`` to detect toxic phrases made of benign words.

    Null keys and null or conflicting labels are treated as unlabelled. Without examples of both classes, no window
    is flagged and all texts get the same score: close to the only label present, or 0.5 if there are no labels.
    """
    texts = docs.select(col(key).alias("id"), utf8(text).alias("text"))
    with short_lived(docs.sparkSession) as materialize_temp:
        valid_labels = materialize_temp(deduplicate_labels(labels, key, label))
        labelled = materialize_temp(texts.join(broadcast_if_small(valid_labels), "id"))

        def sample_texts(label_value: int, budget_bytes: int) -> list[bytes]:
            class_texts = labelled.filter(
                (col("label") == label_value)
                & F.length("text").between(1, budget_bytes)
            )
            sampled = bounded_sample(
                class_texts, ["label"], F.length("text") + 64, budget_bytes, seed
            )
            return sorted(
                (bytes(row.text) for row in sampled.select("text").collect()),
                key=xxhash.xxh3_64_digest,
            )

        dictionaries = train_dictionaries(
            sample_texts(1, toxic_sample_bytes),
            sample_texts(0, ordinary_sample_bytes),
            window_words,
        )
        counts = _count_windows_by_savings(docs.sparkSession, dictionaries, col("text"))
        return ToxicityModel(
            dictionaries,
            *_fit_calibration(
                repartition_if_needed(labelled).select("label", counts.alias("counts"))
            ),
        )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text"
) -> DataFrame:
    """Add the columns ``n_windows``, ``n_flagged`` and ``score``, the probability that the text is toxic.

    The score depends only on the text and uses every window, regardless of text length. A null or empty text has
    no windows and scores the same as any text with no flagged windows. Empty input returns an empty result.
    """
    counts = _count_windows_by_savings(
        docs.sparkSession, model.dictionaries, utf8(col("row")[text])
    )
    return unpack_columns(
        repartition_if_needed(pack_columns(docs)).withColumn("counts", counts),
        n_windows=col("counts")[0],
        n_flagged=col("counts")[model.margin],
        score=logistic.sigmoid(
            model.log_odds.of_columns(*_flagged_window_features(model.margin))
        ),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    reject_from: float = 0.7,
    text: str = "text",
) -> DataFrame:
    """Filter ``docs`` to the rows with a toxicity score below ``reject_from``, leaving their columns unchanged."""
    return unpack_columns(
        with_toxicity(pack_columns(docs, text=col(text)), model).filter(
            col("score") < reject_from
        )
    )
