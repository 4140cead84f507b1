"""Tests for k-d tree sharding: balance, split points and output files."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.support import assert_rows, make_df, collect_sorted_rows
from tillmark.llm.sharding import with_shards, write_shards

RECORD_SCHEMA = "doc_id bigint, source string, year double, bytes bigint"


def test_shards_are_balanced_and_deterministic_with_skewed_duplicate_keys(
    spark, many_tasks
):
    rng = random.Random(5)
    years = [
        None,
        float("nan"),
        float("inf"),
        -1e308,
        1e308,
        *map(float, range(1990, 2020)),
    ]
    rows = [
        (n, rng.choice("abcd"), rng.choice(years), rng.randint(1, 300))
        for n in range(1400)
    ]
    rows += [(n, "hot", 2000.0, 150) for n in range(2000, 2700)]
    rows += [
        (None, None, None, None),
        (7, "a", 1.0, -5),
        *[(8000, "b", 1995.0, 40)] * 3,
    ]
    docs = with_conflicting_columns(make_df(spark, RECORD_SCHEMA, rows))
    total_bytes = sum(max(row[3] or 0, 0) for row in rows)

    def assign_shards(df):
        return with_shards(
            df,
            ["source", "year"],
            col("bytes"),
            target_bytes=total_bytes // 7 + 1,
            tolerance=0,
        )

    sharded = assign_shards(docs)
    assert sharded.columns == [*docs.columns, "shard", "slot"] and set(
        CONFLICTING_COLUMNS
    ) <= set(sharded.columns)
    assignments = collect_sorted_rows(sharded, "doc_id", "bytes", "shard", "slot")
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for _, size, shard, slot in assignments:
        shard_sizes[shard] += max(size or 0, 0)
        slots_by_shard[shard].append(slot)
    assert len(assignments) == len(rows) and sorted(shard_sizes) == list(range(7))
    assert all(abs(size - total_bytes / 7) <= 300 for size in shard_sizes.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        collect_sorted_rows(
            assign_shards(docs.repartition(5)), "doc_id", "bytes", "shard", "slot"
        )
        == assignments
    )


def test_grid_is_split_into_quadrants_and_written_in_slot_order(spark, tmp_path):
    grid = make_df(
        spark,
        "doc_id bigint, x int, y int",
        [(8 * x + y, x, 100 * y) for x in range(8) for y in range(8)],
    )
    sharded = with_shards(grid, ["x", "y"], lit(10), shards=4)
    assert all(
        shard == 2 * (x >= 4) + (y >= 400)
        for x, y, shard in collect_sorted_rows(sharded, "x", "y", "shard")
    )

    write_shards(sharded, str(tmp_path / "shards"))
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*sharded.columns), sharded
    )
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(16))


def test_fewer_rows_than_shards_leave_shards_empty(spark):
    docs = make_df(
        spark,
        RECORD_SCHEMA,
        [(1, "a", None, 10**12), (2, "a", None, 0), (3, "a", None, 5)],
    )
    assignments = collect_sorted_rows(
        with_shards(docs, ["source", "year"], col("bytes"), shards=5), "doc_id", "shard"
    )
    assert [doc_id for doc_id, _ in assignments] == [1, 2, 3] and all(
        0 <= shard < 5 for _, shard in assignments
    )
