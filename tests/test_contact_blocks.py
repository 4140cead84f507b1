"""Tests for building contact features in blocks and partitioning large datasets for distributed training."""

import math
from itertools import combinations, product

import pytest

from tests.support import assert_rows, make_df, get_physical_plan, run_sql, write_tables
from tillmark.operators import contacts
from tillmark.plans.contacts import features
from tillmark.plans.definitions import get_definition_sql
from tillmark.sources.inputs import read_one_file_per_partition


@pytest.fixture(scope="module")
def plays(spark, tmp_path_factory):
    """Write a synthetic dataset of three-player plays: twelve labelled, and two unlabelled for scoring."""
    samples, labels = [], []
    for play, step in product(range(14), range(10)):
        positions = {
            player: 2 * math.sin(play + step * int(player)) for player in "123"
        }
        base_sample = {"play": f"1_{play}", "step": step, "y": 0.0}
        samples += [
            base_sample | {"entity_id": player, "x": x, "sa": 2 * x}
            for player, x in positions.items()
        ]
        for (entity, x), (other_entity, other_x) in combinations(
            (positions | {"G": -2.5}).items(), 2
        ):
            contact = int(abs(x - other_x) < 1) if play < 12 else None
            labels.append(
                (
                    f"1_{play}_{step}_{entity}_{other_entity}",
                    step,
                    entity,
                    other_entity,
                    contact,
                )
            )
    return write_tables(
        tmp_path_factory.mktemp("plays"), tracking=samples, contact_labels=labels
    )


@pytest.fixture
def offered_samples(monkeypatch):
    """Capture the samples passed to each call of ``attach_players``, which shuffles them."""
    captured_samples = []
    original_attach_players = contacts.attach_players

    def attach_players_spy(df, samples, *args):
        captured_samples.append(samples)
        return original_attach_players(df, samples, *args)

    monkeypatch.setattr(contacts, "attach_players", attach_players_spy)
    return captured_samples


def count_training_rows(data_dir):
    sql = f"SELECT count(*) AS n FROM ({get_definition_sql('contact_holdout_split')}) WHERE split = 'train' GROUP BY kind"
    return sorted(run_sql(data_dir, sql)["n"].to_pylist())


def test_attach_players_in_blocks_matches_join_with_single_shuffle(spark, many_tasks):
    keys = product(
        ("a", "b", None), (-1, 0, 40, None), ("1", "2", None), ("1", "3", None)
    )
    pairs = make_df(
        spark,
        "play string, step int, entity_1 string, entity_2 string",
        [*keys, ("a", 0, "1", "3")],
    )
    indexed_sample_keys = enumerate(
        product(("a", None), (-1, 0, 40, None), ("1", "3", None))
    )
    sample_rows = [(*key, n % 5 or None) for n, key in indexed_sample_keys]
    samples = make_df(
        spark, "play string, step int, entity_id string, x int", sample_rows
    )
    joined, block_joined = (
        contacts.attach_players(pairs, samples, ["x"], (1, 2), num_blocks)
        for num_blocks in (None, 3)
    )
    assert (
        get_physical_plan(block_joined).count("Exchange") == 1
        and block_joined.dtypes == joined.dtypes
    )
    assert_rows(block_joined, joined)


@pytest.mark.parametrize("split_size", ["100", "1g"])
def test_reads_one_file_per_partition_regardless_of_split_size(
    spark, tmp_path, configure, split_size
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": split_size,
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    spark.range(0, 2000, 1, 20).write.parquet(path := str(tmp_path / "blocks"))
    partition_files_df = read_one_file_per_partition(
        spark.read.parquet(path)
    ).selectExpr("spark_partition_id() AS task", "id DIV 100 AS file")
    assert (
        partition_files_df.distinct().count()
        == partition_files_df.select("task").distinct().count()
        == 20
    )
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == split_size
