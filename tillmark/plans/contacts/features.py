"""Feature engineering and data quality jobs for contact prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillmark.operators import contacts, evaluation, quality, statistics, tracking
from tillmark.operators.classifiers import blocks_for
from tillmark.operators.frames import repartition_if_needed
from tillmark.plans import job, storing_job
from tillmark.session import run_in_parallel
from tillmark.sources.inputs import read_table
from tillmark.sources.workspace import Workspace

FEATURE_BUILDERS = {"pair": contacts.pair_features, "ground": contacts.ground_features}


@job
def contact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the label and template rows, parse their keys, and classify each as player pair, ground or invalid."""
    return contacts.parse_contact_rows(
        repartition_if_needed(
            read_table(spark, data_dir, "contact_labels"), "contact_id"
        )
    )


@job
def contact_holdout_split(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.2, seed: int = 0
) -> DataFrame:
    """Create a reproducible random train/test split of the labelled rows."""
    labelled_df = contacts.labelled(contact_rows(spark, data_dir)).select(
        "contact_id", "kind", "contact"
    )
    return contacts.with_split(labelled_df, test_share, seed)


@job
def contact_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the contact class balance overall, by kind, and for a play's first two steps, which lack history."""
    subsets = {
        "all": "true",
        "pair": "kind = 'pair'",
        "ground": "kind = 'ground'",
        "first_steps": "step IN (0, 1)",
    }
    labelled_df = contacts.labelled(contact_rows(spark, data_dir))
    return evaluation.class_balance(
        labelled_df,
        "contact",
        {name: expr(condition) for name, condition in subsets.items()},
    )


@job
def tracking_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag and delta features for each tracking sample from its two previous samples."""
    return tracking.build_lag_features(read_table(spark, data_dir, "tracking"))


@job
def tracking_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trajectories with duplicate samples or mismatched steps and timestamps."""
    return tracking.find_invalid_trajectories(read_table(spark, data_dir, "tracking"))


@job
def tracking_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric tracking column."""
    columns = ["step", "jersey", *tracking.POSITION_COLUMNS, *tracking.MOTION_COLUMNS]
    return statistics.describe(read_table(spark, data_dir, "tracking"), columns)


@job
def untracked_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the label and template rows that lack features because a player has no tracking sample at that step."""
    return contacts.untracked_players(
        contact_rows(spark, data_dir), read_table(spark, data_dir, "tracking")
    )


def _export_features(
    spark: SparkSession, data_dir: str, out_dir: str | None, kind: str
) -> DataFrame:
    workspace = Workspace(spark, out_dir)
    contacts_df = contact_rows(spark, data_dir)
    filtered_df = contacts_df.filter(col("kind") == kind)
    num_blocks = max(blocks_for(filtered_df), spark.sparkContext.defaultParallelism)
    features = workspace.table(f"{kind}_features").replace(
        FEATURE_BUILDERS[kind](
            contacts_df, tracking_lag_features(spark, data_dir), num_blocks
        ),
        audit=lambda written: quality.assert_aggregates_equal(
            "attaching players", filtered_df, written, "count(*)"
        ),
    )
    training_csv, scoring_csv = (
        workspace.csv(f"{kind}_{split}_set", compression="gzip")
        for split in ("training", "scoring")
    )
    run_in_parallel(
        spark,
        lambda: training_csv.replace(features.filter("contact IS NOT NULL")),
        lambda: scoring_csv.replace(features.filter("contact IS NULL").drop("contact")),
    )
    return features


@storing_job
def pair_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the 41 features for each player pair and export the training and scoring sets as gzipped CSV."""
    return _export_features(spark, data_dir, out_dir, "pair")


@storing_job
def ground_features(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Build the 18 features for each ground row and export the training and scoring sets as gzipped CSV."""
    return _export_features(spark, data_dir, out_dir, "ground")


@job
def pair_feature_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each pair feature of the training rows, before model fitting."""
    labelled_df = contacts.labelled(contact_rows(spark, data_dir))
    features = contacts.pair_features(
        labelled_df, tracking_lag_features(spark, data_dir)
    )
    return quality.count_nulls(features, contacts.FEATURES["pair"])
