"""A document quality classifier, co-trained on two views (Blum and Mitchell, COLT 1998).

The content view uses character and word features. The metadata view uses the page's provenance and layout, but none
of its words. Each view has its own logistic model. In each co-training round, both score all unlabelled documents,
and each view's confident predictions become pseudo-labels for the other. Finally, the views are calibrated and
combined on held-out labelled rows. Texts are read once; co-training runs on materialized features of a few hundred
bytes per document.
"""

import operator
import string
import zlib
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillmark.llm import logistic
from tillmark.llm.frames import bounded_sample, deduplicate_labels, uniform, utf8
from tillmark.operators.frames import join_skewed, repartition_if_needed
from tillmark.sources.scratch import materialize_with_shuffle_cleanup, short_lived

_WORD_BUCKETS = 64
_CATEGORY_BUCKETS = 64
# Byte classes used as frequency features: each punctuation mark, uppercase, lowercase, digits and non-ASCII.
_BYTE_CLASSES = [
    *(
        group.encode()
        for group in (
            *string.punctuation,
            string.ascii_uppercase,
            string.ascii_lowercase,
            string.digits,
        )
    ),
    bytes(range(128, 256)),
]
_IN_CLASS = np.array(
    [[byte in group for byte in range(256)] for group in _BYTE_CLASSES], float
)
_VIEWS = ("content", "metadata")
_CALIBRATION_SHARE = 0.3
_MAX_LOG_ODDS = 12


def _content_features(text: bytes) -> np.ndarray:
    words = text.lower().split()
    counts, total = Counter(words), max(1, len(words))
    frequencies = np.fromiter(counts.values(), float) / total
    lengths = np.fromiter(map(len, counts), int)
    buckets = np.fromiter(map(zlib.crc32, counts), int) % _WORD_BUCKETS
    text_stats = [
        len(counts) / total,
        frequencies.max(initial=0),
        frequencies[lengths <= 3].sum(),
        np.log1p(frequencies @ lengths) / 2,
        sum(map(operator.eq, words, words[1:])) / total,
        min(1, len(zstandard.compress(text, 1)) / max(1, len(text))),
    ]
    byte_class_freqs = (
        _IN_CLASS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(1, len(text))
    )
    hashed_term_freqs = np.bincount(buckets, frequencies, _WORD_BUCKETS)
    return np.concatenate(
        [
            4 * np.array(text_stats),
            4 * np.sqrt(byte_class_freqs),
            np.sqrt(hashed_term_freqs),
        ]
    )


def _metadata_features(text: bytes, categories: Sequence[int]) -> np.ndarray:
    line_lengths = np.fromiter(map(len, text.split(b"\n")), int)
    layout_stats = (
        np.log1p(
            [
                len(text),
                len(line_lengths),
                line_lengths.max(),
                np.median(line_lengths),
                line_lengths[0],
                line_lengths[-1],
            ]
        )
        / 2
    )
    line_ratios = [line_lengths.max() / max(1, len(text)), np.mean(line_lengths < 40)]
    return np.concatenate(
        [
            layout_stats,
            line_ratios,
            np.bincount(np.array(categories, int), minlength=_CATEGORY_BUCKETS) / 4,
        ]
    )


_FEATURE_DIMS = {
    "content": len(_content_features(b"")),
    "metadata": len(_metadata_features(b"", ())),
}


def _decode_feature_matrix(view: str, encoded: Sequence[bytes]) -> np.ndarray:
    return (
        np.frombuffer(b"".join(encoded), np.float16)
        .reshape(-1, _FEATURE_DIMS[view])
        .astype(float)
    )


def _extract_features(
    docs: DataFrame, key: str, text: str, metadata_cols: Sequence[str]
) -> DataFrame:
    """Return each row's ``id`` and one binary-encoded float16 feature vector per view."""

    @arrow_udf("struct<content: binary, metadata: binary>")
    def featurize(texts: pa.Array, categories: pa.Array) -> pa.Array:
        texts = texts.to_numpy(zero_copy_only=False)
        view_features = map(_content_features, texts), map(
            _metadata_features, texts, categories.to_pylist()
        )
        encoded = [
            pa.array([row.astype(np.float16).tobytes() for row in view], pa.binary())
            for view in view_features
        ]
        return pa.StructArray.from_arrays(encoded, _VIEWS)

    buckets = array(
        *(
            pmod(xxhash64(lit(name), name), lit(_CATEGORY_BUCKETS))
            for name in metadata_cols
        )
    )
    inputs = docs.select(key, utf8(text), buckets.cast("array<int>")).toDF(
        "id", "text", "categories"
    )
    return (
        repartition_if_needed(inputs)
        .select("id", featurize("text", "categories").alias("views"))
        .select("id", "views.*")
    )


def _fit_view_log_odds(view: str, examples: Sequence[Row]) -> Column:
    """Fit a view's model to ``examples`` and return a column of its predicted log-odds."""
    sorted_examples = sorted((bytes(row[view]), row.label) for row in examples)
    features = _decode_feature_matrix(view, [encoded for encoded, _ in sorted_examples])
    labels = np.array([label for _, label in sorted_examples])
    model = logistic.fit(features, labels, ridge=1.0)

    @arrow_udf("double")
    def predict_log_odds(encoded: pa.Array) -> pa.Array:
        log_odds = model.of_rows(
            _decode_feature_matrix(view, encoded.to_numpy(zero_copy_only=False))
        )
        return pa.array(log_odds.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS).round(9))

    return predict_log_odds(view)


def _calibrate_scores(df: DataFrame) -> DataFrame:
    """Convert the views' raw log-odds into ``content_score``, ``metadata_score`` and a combined ``score``.

    The calibration models are fitted to a histogram of all calibration rows.
    """
    raw_logits = [col(f"{view}_odds") for view in _VIEWS]
    bin_counts = (
        df.filter("calibrates")
        .groupBy(*(F.round(logit, 1) for logit in raw_logits), "label")
        .count()
    )
    histogram = np.array(sorted(bin_counts.collect()), float).reshape(-1, 4)
    labels, counts = histogram[:, 2], histogram[:, 3]
    calibrators = [
        logistic.fit(histogram[:, [i]], labels, counts) for i in range(len(_VIEWS))
    ]
    calibrated_bins = np.column_stack(
        [model.of_rows(histogram[:, [i]]) for i, model in enumerate(calibrators)]
    )
    calibrated_logits = [
        model.of_columns(logit) for model, logit in zip(calibrators, raw_logits)
    ]
    combined_logit = logistic.fit(calibrated_bins, labels, counts).of_columns(
        *calibrated_logits
    )
    score_logits = {
        f"{view}_score": logit for view, logit in zip(_VIEWS, calibrated_logits)
    } | {"score": combined_logit}
    return df.withColumns(
        {name: logistic.sigmoid(logit) for name, logit in score_logits.items()}
    )


def _select_pseudo_labels(
    scored_df: DataFrame, min_confidence: float, rows_per_class: int, seed: int
) -> list[Row]:
    """Sample unlabelled rows one view is confident about, with the predicted ``label`` and other view as ``pupil``."""
    predictions = array(
        *(
            struct(
                lit(student).alias("pupil"), col(f"{teacher}_score").alias("opinion")
            )
            for teacher, student in zip(_VIEWS, reversed(_VIEWS))
        )
    )
    candidates = scored_df.filter("label IS NULL AND id IS NOT NULL").select(
        "id", *_VIEWS, inline(predictions)
    )
    confident_df = candidates.filter(
        greatest("opinion", 1 - col("opinion")) >= min_confidence
    )
    labelled_df = confident_df.withColumn("label", expr("int(opinion >= 0.5)")).drop(
        "opinion"
    )
    return bounded_sample(
        labelled_df, ["pupil", "label"], lit(1), rows_per_class, seed
    ).collect()


def compute_quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str] = ("lang", "source"),
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    exchanges: int = 2,
    confidence: float = 0.97,
    labelled_rows: int = 20_000,
    pseudo_labels: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Return the ``key``, ``content_score``, ``metadata_score`` and combined ``score`` for each row of ``docs``.

    Each score is the probability that ``label`` is 1. ``metadata`` lists categorical columns. The models are trained
    on a random sample of about ``labelled_rows`` rows, with ``exchanges`` rounds of co-training. In each round, a view
    gives the other about ``pseudo_labels`` examples per class (capped at the labelled sample size), drawn from all
    unlabelled documents it assigns to that class with a probability of at least ``confidence``. Calibration uses a
    30% holdout of all labelled rows.

    Texts are never truncated. Null text is treated as empty, and null metadata as its own category. Duplicate rows
    are each scored. Rows with a null key, or with null or conflicting labels, are treated as unlabelled. With no
    labels, every score is 0.5. Empty input returns an empty result.
    """
    with short_lived(docs.sparkSession) as materialize_temp:
        valid_labels = materialize_temp(deduplicate_labels(labels, key, label))
        features_df = join_skewed(
            _extract_features(docs, key, text, metadata), valid_labels, ["id"], "left"
        )
        is_holdout = col("label").isNotNull() & (
            uniform(lit("calibration"), "id") < _CALIBRATION_SHARE
        )
        features_df = materialize_temp(features_df.withColumn("calibrates", is_holdout))
        train_df = features_df.filter("label IS NOT NULL AND NOT calibrates")
        train_rows = bounded_sample(
            train_df, ["calibrates"], lit(1), labelled_rows, seed
        ).collect()

        pseudo_labels_by_view = {view: {} for view in _VIEWS}

        def fit_and_score() -> DataFrame:
            log_odds = {
                f"{view}_odds": _fit_view_log_odds(
                    view, [*train_rows, *pseudo_labels_by_view[view].values()]
                )
                for view in _VIEWS
            }
            return _calibrate_scores(features_df.withColumns(log_odds))

        for round_num in range(1, exchanges + 1):
            new_pseudo_labels = _select_pseudo_labels(
                fit_and_score(),
                confidence,
                min(pseudo_labels, len(train_rows)),
                seed + round_num,
            )
            for row in sorted(new_pseudo_labels):
                pseudo_labels_by_view[row.pupil][row.id] = row
        return materialize_with_shuffle_cleanup(
            fit_and_score().select(
                col("id").alias(key), "content_score", "metadata_score", "score"
            )
        )
