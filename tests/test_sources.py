"""Tests for readers, writers and table consistency after failures."""

import os
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_rows,
    with_task_failure,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tillmark.operators.promotions import filter_valid_sales
from tillmark.sources import catalog, csv_files, scratch
from tillmark.sources.inputs import MissingColumnError, read_table, table_path
from tillmark.sources.listings import list_files
from tillmark.sources.outputs import CsvExport, Output, Table, partition_by_month
from tillmark.sources.workspace import Run, Workspace


def test_read_table_raises_on_missing_column(spark, tmp_path):
    make_df(spark, "price decimal(18,2)", [("1",)]).write.parquet(
        table_path(tmp_path, "price_ladder")
    )
    with pytest.raises(MissingColumnError, match="approved_price"):
        read_table(spark, str(tmp_path), "price_ladder")


def test_partitioned_input_uses_partition_and_column_pruning(spark, tmp_path):
    rows = [{"sale_date": day, "amount": 1} for day in ("2021-05-01", "2022-05-01")]
    data_dir = tmp_path / "with space"
    make_df(spark, "daily_sales", rows).write.partitionBy("sale_date").parquet(
        table_path(data_dir, "daily_sales")
    )
    sales_df = filter_valid_sales(
        read_table(spark, str(data_dir), "daily_sales"), date(2022, 1, 1)
    )
    assert collect_sorted_rows(sales_df, "sale_date") == [(date(2022, 5, 1),)]
    assert "2022-01-01" in get_physical_plan(sales_df).partition("PartitionFilters")[
        2
    ] and "ly_amount" not in get_physical_plan(sales_df)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    def make_stub_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert scratch.get_checkpoint_dir(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_stub_session("yarn"))


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    table = Table(spark, tmp_path)
    snapshot_df = table.replace(spark.range(2), owner="first")
    table.replace(table.read().selectExpr("id", "id * 10 AS tenfold"))
    assert_rows(Table(spark, tmp_path).read(), [(0, 0), (1, 10)])
    assert_rows(snapshot_df, [(0,), (1,)])
    assert "owner" not in table.properties() and len(table.unused_folders()) == 1


def _fail_audit(written):
    raise RuntimeError("the audit failed")


@pytest.mark.parametrize(
    "write",
    [
        lambda table, df: table.replace(with_task_failure(df)),
        lambda table, df: table.replace(df, audit=_fail_audit),
        lambda table, df: table.append(with_task_failure(df)),
        lambda table, df: table.append(df.toDF("other_name")),
        lambda table, df: table.upsert(
            df, lambda existing_df, updates_df: with_task_failure(updates_df)
        ),
    ],
)
def test_failed_write_leaves_table_unchanged(spark, tmp_path, write):
    table = Table(spark, tmp_path, "id % 2")
    table.replace(spark.range(3), load=1)
    initial_version = table.current()
    with pytest.raises(Exception, match="fail|holds"):
        write(table, spark.range(10, 20))
    assert table.current() == initial_version
    table.append(spark.range(3, 4))
    assert_rows(table.read(), spark.range(4))


def test_second_concurrent_commit_fails(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(FileExistsError):
        table.replace(
            spark.range(5),
            audit=lambda written: Table(spark, tmp_path).replace(spark.range(1)),
        )
    assert table.read().count() == 1


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    def make_counts_df(*rows):
        return make_df(spark, "day date, n long", rows)

    def merge_counts(existing_df, updates_df):
        return existing_df.union(updates_df).groupBy("day").sum("n").toDF("day", "n")

    table = Table(spark, tmp_path, partition_by_month("day"))
    table.upsert(
        make_counts_df(
            ("2022-01-05", 1), ("2022-02-05", 1), ("2022-02-06", 1), (None, 1)
        ),
        merge_counts,
    )
    initial_dirs = set(table.folders())
    table.upsert(make_counts_df(("2022-02-05", 5), (None, 2)), merge_counts)
    table.upsert(make_counts_df(), merge_counts)
    assert [
        path.rpartition("=")[2] for path in initial_dirs & set(table.folders())
    ] == ["202201"]
    assert set(table.unused_folders()) & initial_dirs == initial_dirs - set(
        table.folders()
    )
    assert_rows(
        table.read(),
        make_counts_df(
            ("2022-01-05", 1), ("2022-02-05", 6), ("2022-02-06", 1), (None, 3)
        ),
    )
    with pytest.raises(ValueError, match="partitioned by"):
        Table(spark, tmp_path, "n").upsert(make_counts_df(), merge_counts)


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(0)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "#",
        "a",
        "É",
        "😀",
        "NaN",
        "null",
        "\0",
    ]
    strings = [
        "",
        None,
        *tokens,
        *("".join(rng.choices(tokens, k=5)) for _ in range(300)),
        "x" * 100_000,
    ]
    numbers = [0.1 + 0.2, -0.0, 5e-324, float("inf"), float("nan"), None]
    rows = [
        (
            text,
            rng.choice(numbers),
            "2022-03-13 02:30:00.000001",
            "-0.10",
            rng.choice(strings),
        )
        for text in strings
    ]
    df = make_df(
        spark, "a string, n double, at timestamp_ntz, d decimal(18,2), z string", rows
    )
    export = CsvExport(spark, tmp_path)
    assert_rows(export.replace(df.toDF("a", "n", "at", "d", "A")), df)


def test_csv_exports_are_readable_by_pandas(spark, tmp_path):
    export = CsvExport(spark, tmp_path)
    export.replace(
        make_df(spark, "id int, text string", [(1, ' a "b",\\\nc ')]).coalesce(1)
    )
    (csv_path,) = Path(urlparse(*export.folders()).path).glob("*.csv")
    assert pd.read_csv(csv_path).to_dict("records") == [
        {"id": 1, "text": ' a "b",\\\nc '}
    ]


def test_external_csv_sanitizes_headers_with_explicit_or_inferred_schema(
    spark, tmp_path
):
    csv_path = tmp_path / "in.csv"
    csv_path.write_text('price ($),größe__cm,"a.b"\r\n1.50,7,""\r\n', encoding="utf-8")
    inferred_df = csv_files.read_external_csv(spark, str(csv_path))
    assert inferred_df.dtypes == [
        ("price_", "double"),
        ("größe_cm", "int"),
        ("a_b", "string"),
    ]
    typed_df = csv_files.read_external_csv(
        spark, str(csv_path), "a_b string, `price ($)` string, `größe_cm` double"
    )
    assert_rows(typed_df, [("1.50", 7.0, None)])


@pytest.mark.parametrize("header", ["a b,a-b", "a,a", "a b,A_B"])
def test_colliding_csv_headers_are_rejected(spark, tmp_path, header):
    (tmp_path / "in.csv").write_text(f"{header}\n1,2\n")
    with pytest.raises(ValueError, match="collide"):
        csv_files.read_external_csv(spark, str(tmp_path))


@pytest.mark.parametrize("second_file", ["b,a\n1,2\n", "a,b\n1,two\n"])
def test_csv_schema_mismatch_raises_instead_of_returning_nulls(
    spark, tmp_path, second_file
):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text(second_file)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.read_external_csv(spark, str(tmp_path), "a int, b int").collect()


def test_list_files_requires_all_substrings_in_basename(spark, tmp_path):
    (tmp_path / "2022-").mkdir()
    for name in [
        "a 2022-01%.txt",
        "2022-02.TXT",
        "2021-01.txt",
        "2022-/other.txt",
        "2022-/deep_2022-.txt",
    ]:
        (tmp_path / name).write_bytes(b"x" * 1536)
        os.utime(
            tmp_path / name,
            (0, datetime(2022, 12, 31, 13, 5, 9, tzinfo=UTC).timestamp()),
        )
    listing_df = list_files(spark, str(tmp_path), containing=["2022-", ".txt"])
    metadata = (1536, "1.5 KiB", "12-31-2022 01:05:09 PM")
    assert_rows(
        listing_df, [("a 2022-01%.txt", *metadata), ("deep_2022-.txt", *metadata)]
    )
    assert "content" not in get_physical_plan(listing_df)


def test_list_files_includes_empty_and_hidden_files(spark, tmp_path):
    sizes = {"empty.txt": 0, "_marker.txt": 1, ".hidden.txt": 2, "plain.txt": 3}
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b"x" * size)
    assert_rows(
        list_files(spark, str(tmp_path), containing=[".txt"]).select(
            "file_name", "size_bytes"
        ),
        sizes.items(),
    )
    assert list_files(spark, str(tmp_path), containing=["absent"]).count() == 0


def test_stage_detects_same_size_file_change_in_partition(spark, tmp_path):
    partition_dir = Path(table_path(tmp_path, "figures"), "day=1")
    partition_dir.mkdir(parents=True)
    table = Workspace(spark, tmp_path).table("copy")
    sizes = set()
    for amount in (10, 99):
        pd.DataFrame({"amount": [amount]}).to_parquet(partition_dir / "part.parquet")
        sizes.add((partition_dir / "part.parquet").stat().st_size)
        staged_df = Run(spark, str(tmp_path), ["figures"]).stage(
            table, lambda: read_table(spark, str(tmp_path), "figures")
        )
        assert collect_sorted_rows(staged_df, "amount") == [(amount,)]
    assert len(sizes) == 1


def test_only_scoped_temp_tables_are_deleted_on_context_exit(spark):
    with scratch.short_lived(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        retained_df = scratch.materialize(temp_df)
        temp_files = temp_df.inputFiles()
    assert retained_df.count() == 3 and not any(
        Path(urlparse(file).path).exists() for file in temp_files
    )


def test_current_returns_latest_version(spark, tmp_path):
    output = Output(spark, tmp_path)
    for version in range(1, 19):
        output.save(lambda path: None)
        assert output.current().number == version


def test_statements_run_in_order_and_stop_at_first_failure(spark):
    script = [
        "CREATE OR REPLACE TEMP VIEW early AS SELECT 1 AS n",
        "SELECT n + :more FROM early",
    ]
    assert_rows(catalog.run_statements(spark, script, {"more": 2}), [(3,)])
    with pytest.raises(Exception, match="statement 1 of 2"):
        catalog.run_statements(
            spark,
            [
                "SELECT assert_true(n = 2) FROM early",
                "CREATE TEMP VIEW late AS SELECT 1",
            ],
        )
    assert not spark.catalog.tableExists("late")


def test_saved_result_expires_after_seven_hours_unless_ttl_is_disabled(spark, tmp_path):
    table = Table(spark, tmp_path)
    catalog.save_result(spark.range(1), table)
    created_at = datetime.fromisoformat(table.properties()["created_at"])
    assert not catalog.has_expired(table, created_at + timedelta(hours=6, minutes=59))
    assert catalog.has_expired(table, created_at + timedelta(hours=7))
    catalog.save_result(spark.range(2), table, lifetime=None)
    assert (
        not catalog.has_expired(table, created_at + timedelta(days=999))
        and table.read().count() == 2
    )


def test_shared_tables_and_queries_are_visible_to_other_sessions(spark, tmp_path):
    table = Table(spark, tmp_path, "id % 2")
    table.replace(spark.range(5))
    catalog.register_table(table, "default.numbers")
    for sql in (
        "SELECT 0L AS id",
        "SELECT id FROM default.numbers WHERE id BETWEEN low AND high",
    ):
        catalog.save_query(
            spark, "numbers_between", sql, {"low": "INT", "high": "INT"}, shared=True
        )

    other_session = spark.newSession()
    assert_rows(
        catalog.call_query(other_session, "numbers_between", high=3, low=2),
        [(2,), (3,)],
    )
    with pytest.raises(AnalysisException, match="high"):
        catalog.call_query(other_session, "numbers_between", low=2)
