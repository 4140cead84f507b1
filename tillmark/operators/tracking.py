"""Motion features from player tracking data, which has one sample per play, player and step."""

from pyspark.sql import DataFrame

from tillmark.operators.frames import nan_to_null
from tillmark.operators.quality import count_rows_per_key
from tillmark.operators.sequences import with_lags

TRAJECTORY_KEY = ["play", "entity_id"]
SAMPLE_KEY = [*TRAJECTORY_KEY, "step"]

POSITION_COLUMNS = ["x", "y"]
MOTION_COLUMNS = ["speed", "distance", "direction", "orientation", "acceleration", "sa"]
POSITION_LAG_COLUMNS = [
    f"{axis}{suffix}" for axis in POSITION_COLUMNS for suffix in ("", "_lag1", "_lag2")
]
MOTION_LAG_COLUMNS = [
    f"{measure}{suffix}"
    for measure in MOTION_COLUMNS
    for suffix in ("", "_lag1", "_lag2")
]
MOTION_FEATURES = [
    f"{measure}{suffix}" for measure in MOTION_COLUMNS for suffix in ("", "_d1", "_d2")
]


def distinct_samples(tracking: DataFrame, columns: list[str]) -> DataFrame:
    """Select the sample key and ``columns``, convert NaN to null and deduplicate by key.

    Rows that share a key are assumed to be identical.
    """
    return nan_to_null(tracking.select(*SAMPLE_KEY, *columns)).dropDuplicates(
        SAMPLE_KEY
    )


def changes(measure: str) -> list[str]:
    """Build SQL for a measure's latest delta, ``_d1``, and previous delta, ``_d2``, from its lag columns."""
    return [
        f"{measure} - {measure}_lag1 AS {measure}_d1",
        f"{measure}_lag1 - {measure}_lag2 AS {measure}_d2",
    ]


def build_lag_features(
    tracking: DataFrame, measures: list[str] = POSITION_COLUMNS + MOTION_COLUMNS
) -> DataFrame:
    """Return each sample with lagged measures from the previous two samples, regardless of gaps in ``step``.

    Motion measures also get the latest delta, ``_d1``, and the previous delta, ``_d2``. Angles don't wrap, so
    a turn from 359 to 1 degrees is a delta of -358.
    """
    lagged = with_lags(
        distinct_samples(tracking, measures), TRAJECTORY_KEY, "step", measures, depth=2
    )
    columns = []
    for measure in measures:
        columns += [measure, f"{measure}_lag1", f"{measure}_lag2"]
        if measure in MOTION_COLUMNS:
            columns += changes(measure)
    return lagged.selectExpr(*SAMPLE_KEY, *columns)


def build_motion_features(tracking: DataFrame) -> DataFrame:
    """Build the 18 ``MOTION_FEATURES`` for each sample."""
    return build_lag_features(tracking, MOTION_COLUMNS).selectExpr(
        *SAMPLE_KEY, *MOTION_FEATURES
    )


def find_invalid_trajectories(tracking: DataFrame) -> DataFrame:
    """Find trajectories with duplicate steps, or with mismatched counts of distinct steps and timestamps."""
    counts = count_rows_per_key(
        tracking, TRAJECTORY_KEY, distinct_steps="step", distinct_times="sample_ts"
    )
    flagged = counts.selectExpr(
        "*",
        "row_count > distinct_steps AS repeated_key",
        "distinct_steps <> distinct_times AS clock_mismatch",
    )
    return flagged.filter("repeated_key OR clock_mismatch")
