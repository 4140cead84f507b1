"""Feature engineering for candidate contacts between two players, or between a player and the ground.

A contact id has the format ``game_play_step_player1_player2``, with ``G`` for the ground. Labelled rows record
whether contact occurred. Template rows have only an id and need a prediction. Both go through
the same code, which avoids training-serving skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, expr, inline_outer, when

from tillmark.functions.numbers import drawn
from tillmark.operators.frames import cast_columns, join_skewed, union_all
from tillmark.operators.quality import find_unmatched_rows
from tillmark.operators.tracking import (
    MOTION_COLUMNS,
    MOTION_FEATURES,
    MOTION_LAG_COLUMNS,
    POSITION_COLUMNS,
    POSITION_LAG_COLUMNS,
    SAMPLE_KEY,
    changes,
    distinct_samples,
)

GROUND = "G"
DISTANCE_FEATURES = ["dist", "dist_lag1", "dist_lag2", "dist_d1", "dist_d2"]
PLAYER_FEATURES = [
    f"p{player}_{feature}" for player in (1, 2) for feature in MOTION_FEATURES
]
FEATURES = {"pair": PLAYER_FEATURES + DISTANCE_FEATURES, "ground": MOTION_FEATURES}

_ANY_ID_PATTERN = r"^[^_]+(_[^_]+){4}\z"
_TEMPLATE_ID_PATTERN = r"^[^_]+_[^_]+_-?[0-9]{1,9}_[^_]+_[^_]+\z"

# Consecutive steps of a play kept in the same partition. Neighbouring samples share values, so they compress well.
_STEPS_PER_CHUNK = 32


def parse_contact_rows(labels: DataFrame) -> DataFrame:
    """Derive each row's ``row_set``, join keys and ``kind``: 'pair', 'ground' or 'invalid'.

    Labelled rows provide their step and players; for template rows these are parsed from the id. Ids remain
    strings to preserve leading zeros. Invalid rows are kept with null keys.
    """
    is_valid = f"""
        IF(contact IS NULL,
           contact_id RLIKE r'{_TEMPLATE_ID_PATTERN}',
           contact IN (0, 1) AND step IS NOT NULL AND entity_1 IS NOT NULL AND entity_2 IS NOT NULL
             AND contact_id RLIKE r'{_ANY_ID_PATTERN}')"""
    is_ground = (
        f"IF(contact IS NULL, endswith(contact_id, '_{GROUND}'), entity_2 = '{GROUND}')"
    )
    return labels.selectExpr(
        "*", f"{is_valid} AS valid", "split(contact_id, '_') AS piece"
    ).selectExpr(
        "contact_id",
        "IF(contact IS NULL, 'template', 'labelled') AS row_set",
        f"IF(valid, IF({is_ground}, 'ground', 'pair'), 'invalid') AS kind",
        "IF(valid, concat(piece[0], '_', piece[1]), NULL) AS play",
        "IF(valid, IF(contact IS NULL, INT(piece[2]), step), NULL) AS step",
        "IF(valid, IF(contact IS NULL, piece[3], entity_1), NULL) AS entity_1",
        "IF(valid, IF(contact IS NULL, piece[4], entity_2), NULL) AS entity_2",
        "contact",
    )


def labelled(rows: DataFrame) -> DataFrame:
    """Return the valid contact rows that have a label."""
    return rows.filter("contact IS NOT NULL AND kind <> 'invalid'")


def with_split(rows: DataFrame, test_fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Add a deterministic ``split`` column, 'train' or 'test', based only on the contact id and the seed."""
    return rows.withColumn(
        "split",
        when(drawn("contact_id", test_fraction, seed), "test").otherwise("train"),
    )


def _attach_samples_by_block(
    rows: DataFrame,
    samples: DataFrame,
    columns: Sequence[str],
    players: Sequence[int],
    blocks: int,
) -> DataFrame:
    """Co-partition rows and samples in a single shuffle, then attach each player's sample using a window."""
    packed_samples = samples.dropna(subset=SAMPLE_KEY).selectExpr(
        "play",
        "step",
        *(f"entity_id AS entity_{n}" for n in players),
        f"struct({', '.join(columns)}) AS _sample",
    )
    combined = union_all([rows, packed_samples]).withColumn(
        "_stretch", expr(f"step DIV {_STEPS_PER_CHUNK}")
    )
    combined = combined.repartition(blocks, "play", "_stretch")
    for n in players:
        player_window = Window.partitionBy("play", "_stretch", "step", f"entity_{n}")
        combined = combined.withColumn(
            f"_p{n}", collect_list("_sample").over(player_window)
        )

    enriched = combined.filter("_sample IS NULL").drop("_sample", "_stretch")
    for n in players:
        player_columns = inline_outer(f"_p{n}").alias(
            *(f"p{n}_{name}" for name in columns)
        )
        enriched = enriched.select("*", player_columns).drop(f"_p{n}")
    return enriched


def attach_players(
    rows: DataFrame,
    samples: DataFrame,
    columns: Sequence[str],
    players: Sequence[int],
    blocks: int | None = None,
) -> DataFrame:
    """Add ``p<n>_<column>`` from each player's sample at the row's step, or nulls when there is none.

    ``samples`` must be deduplicated. When attaching many columns, set ``blocks`` to avoid shuffling the widened
    rows. The result then has that many partitions, assigned only by play and step.
    """
    if blocks:
        return _attach_samples_by_block(rows, samples, columns, players, blocks)
    for n in players:
        player_samples = samples.selectExpr(
            "play",
            "step",
            f"entity_id AS entity_{n}",
            *(f"{name} AS p{n}_{name}" for name in columns),
        )
        rows = join_skewed(
            rows, player_samples, ["play", f"entity_{n}", "step"], "left"
        )
    return rows


def _distance_sql(lag: str = "") -> str:
    dx, dy = (f"(p1_{axis}{lag} - p2_{axis}{lag})" for axis in POSITION_COLUMNS)
    return f"sqrt({dx} * {dx} + {dy} * {dy}) AS dist{lag}"


def _motion_features_sql(prefix: str = "") -> list[str]:
    """Build SQL for a player's motion features, derived after the shuffle since lags compress well and deltas don't."""
    return [
        column
        for measure in MOTION_COLUMNS
        for column in (prefix + measure, *changes(prefix + measure))
    ]


def pair_features(
    rows: DataFrame, lagged: DataFrame, blocks: int | None = None
) -> DataFrame:
    """Compute the 41 features for each pair from both players' motion and their distance at lags 0, 1 and 2."""
    pairs = attach_players(
        rows.filter("kind = 'pair'"),
        lagged,
        POSITION_LAG_COLUMNS + MOTION_LAG_COLUMNS,
        (1, 2),
        blocks,
    )
    distances = [_distance_sql(lag) for lag in ("", "_lag1", "_lag2")]
    return pairs.selectExpr(
        "contact_id",
        "contact",
        *_motion_features_sql("p1_"),
        *_motion_features_sql("p2_"),
        *distances,
    ).selectExpr("*", "dist - dist_lag1 AS dist_d1", "dist_lag1 - dist_lag2 AS dist_d2")


def ground_features(
    rows: DataFrame, lagged: DataFrame, blocks: int | None = None
) -> DataFrame:
    """Compute the 18 motion features for the player in each ground row."""
    players = attach_players(
        rows.filter("kind = 'ground'"), lagged, MOTION_LAG_COLUMNS, (1,), blocks
    )
    history = players.selectExpr(
        "contact_id",
        "contact",
        *(f"p1_{name} AS {name}" for name in MOTION_LAG_COLUMNS),
    )
    return history.selectExpr("contact_id", "contact", *_motion_features_sql())


def untracked_players(rows: DataFrame, tracking: DataFrame) -> DataFrame:
    """Return one row for each player in a valid contact row who has no tracking sample at that step."""
    entities = rows.filter("kind <> 'invalid'").selectExpr(
        "contact_id",
        "kind",
        "play",
        "step",
        "stack(2, 1, entity_1, 2, entity_2) AS (player_no, entity_id)",
    )
    player_rows = entities.filter("player_no = 1 OR kind = 'pair'")
    return find_unmatched_rows(
        player_rows.select("contact_id", "player_no", "play", "step", "entity_id"),
        tracking,
        SAMPLE_KEY,
    )


def distance_scores(
    rows: DataFrame, tracking: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the baseline score, 1 / (1 + distance squared), for each pair with a known distance.

    ``extra_columns`` lists additional tracking columns to include for both players.
    """
    columns = [*POSITION_COLUMNS, *extra_columns]
    positions = distinct_samples(tracking, columns).dropna(subset=POSITION_COLUMNS)
    pairs = attach_players(
        rows.filter("kind = 'pair'"), positions, columns, (1, 2)
    ).selectExpr("*", _distance_sql())
    return pairs.filter("dist IS NOT NULL").selectExpr(
        "*", "CAST(1 / (1 + dist * dist) AS DECIMAL(5, 4)) AS score"
    )


def fill_template(template: DataFrame, predictions: Sequence[DataFrame]) -> DataFrame:
    """Join each template id to its predicted ``contact``, or null when no source has one.

    Duplicate ids are resolved by taking the first source, then the lowest value within that source.
    """
    combined = union_all(
        cast_columns(source, {"contact": "int"}).selectExpr(
            "contact_id", "contact", f"{priority} AS source"
        )
        for priority, source in enumerate(predictions)
    )
    deduplicated = (
        combined.dropna()
        .groupBy("contact_id")
        .agg(expr("min(struct(source, contact)).contact AS contact"))
    )
    return template.select("contact_id").join(deduplicated, "contact_id", "left")
