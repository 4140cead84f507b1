"""Tests for contact model datasets, with the rule-based baselines that models must match on held-out rows."""

import gzip
import time
from itertools import groupby

import numpy as np
import pytest

from tests.support import assert_rows, run_sql
from tillmark.operators import tracking
from tillmark.operators.quality import CheckFailed
from tillmark.plans.contacts import features
from tillmark.plans.definitions import get_definition_sql, inline_dependencies
from tillmark.sources.workspace import Workspace

SYNTHETIC_FEATURES = ["a", "b", "c"]

RULES_SQL = """
-- uses: pair_features, ground_features
SELECT contact_id, 'pair' AS kind, contact AS label, coalesce(dist < 1, false) AS rule FROM pair_features
UNION ALL
SELECT contact_id, 'ground', contact, coalesce(sa < -3, false) FROM ground_features
"""


@pytest.fixture(scope="module")
def rules(sample_data):
    return run_sql(sample_data, inline_dependencies(RULES_SQL)).to_pandas()


def mcc(labels, predictions):
    return np.corrcoef(labels.astype(float), predictions.astype(float))[0, 1]


def test_training_and_scoring_sets_are_exported_separately(
    spark, hostile_data, tmp_path
):
    features_df = features.ground_features(spark, hostile_data, out_dir=tmp_path)
    workspace = Workspace(spark, tmp_path)
    assert_rows(
        workspace.csv("ground_training_set").read(),
        features_df.where("contact IS NOT NULL"),
    )
    assert_rows(
        workspace.csv("ground_scoring_set").read(),
        features_df.where("contact IS NULL").drop("contact"),
    )


def test_pair_features_round_trip_through_gzipped_csv(spark, hostile_data, tmp_path):
    features_df = features.pair_features(spark, hostile_data, out_dir=tmp_path)
    workspace = Workspace(spark, tmp_path)
    files = list(tmp_path.glob("exports/pair_*_set/*/part-*"))
    assert files and all(
        gzip.decompress(file.read_bytes()).startswith(b"contact_id,") for file in files
    )
    assert_rows(
        workspace.csv("pair_training_set").read(),
        features_df.where("contact IS NOT NULL"),
    )
    assert_rows(
        workspace.csv("pair_scoring_set").read(),
        features_df.where("contact IS NULL").drop("contact"),
    )


def test_feature_join_fan_out_raises_data_quality_error(
    spark, hostile_data, monkeypatch
):
    monkeypatch.setattr(tracking, "distinct_samples", lambda samples, columns: samples)
    with pytest.raises(CheckFailed, match="attaching players"):
        features.pair_features(spark, hostile_data)
