"""Tests for the jobs that load, copy and rewrite tables, and for the CLI."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    with_task_failure,
    make_df,
    collect_sorted_rows,
    write_tables,
)
from tillmark import cli
from tillmark.operators.pricing import with_price_endings
from tillmark.plans.assortment.pricing import add_price_endings, round_stored_prices
from tillmark.plans.sales.reports import (
    net_gross_sales,
    parent_vendor_ranking,
    yoy_by_sku,
)
from tillmark.plans.tables import inspection, scripts, transfers
from tillmark.sources.inputs import read_table
from tillmark.sources.outputs import CsvExport, Table
from tillmark.sources.workspace import Workspace

JOB_LIST = Path(__file__).parents[1] / "JOBS.md"


@pytest.fixture
def ladder(spark):
    return make_df(
        spark,
        "price_ladder",
        [("0.01", None), ("1.00", "0.99"), ("1.01", "0.99"), ("2.50", "2.49")],
    )


@pytest.mark.parametrize("kind", ["decimal(18,4)", "double"])
def test_prices_round_to_approved_endings(spark, ladder, kind):
    expected = {
        "-3": (None, "0.99"),
        "0.01": (None, "0.99"),
        "0.99": (None, "0.99"),
        "1.005": ("0.99", "2.49"),
        "2.50": ("2.49", None),
        "99.995": ("99.995", "99.995"),
        "102.50": ("99", "104"),
        "109.001": ("109", "110"),
        "109.999": ("99", "114"),
        "115.20": ("115", "116"),
        "119.50": ("119", "124"),
        None: (None, None),
    }
    prices_df = make_df(spark, "text string", zip(expected)).selectExpr(
        "text", f"CAST(text AS {kind}) AS price"
    )
    endings = collect_sorted_rows(
        with_price_endings(prices_df, "price", ladder), "text", "price_down", "price_up"
    )
    assert {text: pair for text, *pair in endings} == {
        text: [price and Decimal(price) for price in pair]
        for text, pair in expected.items()
    }


def test_price_endings_are_added_in_place_and_overwritten_on_rerun(
    spark, ladder, tmp_path
):
    table = Table(spark, tmp_path)
    table.replace(
        make_df(spark, "name string, p decimal(9,2), price_up int", [("a", "1.00", 0)])
    )
    assert_rows(
        add_price_endings(table, "p", ladder, up=False), [("a", 1, 0, Decimal("0.99"))]
    )
    expected = [("a", 1, Decimal("2.49"), Decimal("0.99"))]
    assert_rows(add_price_endings(table, "p", ladder), expected)
    with pytest.raises(ValueError, match="direction"):
        add_price_endings(table, "p", ladder, down=False, up=False)
    with pytest.raises(Exception, match="the cluster failed"):
        add_price_endings(table, "p", with_task_failure(ladder))
    assert_rows(table.read(), expected)


def test_round_stored_prices_adds_separate_endings_per_price_column(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", price_ladder=[("1.00", "0.99"), ("2.50", "2.49")]
    )
    table = Workspace(spark, tmp_path).table("offers", "id % 2")
    table.replace(
        make_df(
            spark,
            "id int, a decimal(18,2), b decimal(18,2)",
            [(1, "1.00", "102.50"), (2, None, "100")],
        )
    )

    def round_column(price_col):
        return round_stored_prices(
            spark.newSession(),
            data_dir,
            out_dir=tmp_path,
            table="offers",
            price=price_col,
        )

    for price_col in "aba":
        rounded_df = round_column(price_col)
    with pytest.raises(ValueError, match="no column c"):
        round_column("c")
    assert rounded_df.dtypes[3:] == [
        (f"rnd_{direction}_{price_col}", "decimal(20,2)")
        for price_col in "ab"
        for direction in ("down", "up")
    ]
    first_row = (1, 1, Decimal("102.5"), Decimal("0.99"), Decimal("2.49"), 99, 104)
    assert_rows(table.read(partitions=[1]), [first_row])
    assert_rows(table.read(), [first_row, (2, None, 100, None, None, 100, 100)])


def test_new_session_can_inspect_query_and_export_stored_table_by_name(spark, tmp_path):
    data_dir = str(tmp_path / "nothing")
    output_options = {"out_dir": tmp_path}
    table = Workspace(spark, tmp_path).table("numbers")
    table.replace(spark.range(2))
    query = {
        "name": "above",
        "sql": "SELECT id FROM numbers WHERE id > low",
        "arguments": {"low": "INT"},
    }
    scripts.saved_query_call(
        spark.newSession(),
        data_dir,
        reads=["numbers"],
        calls=[{"low": 0}],
        **query,
        **output_options,
    )
    table.replace(spark.range(4))

    new_session = spark.newSession()
    table_options = output_options | {"table": "numbers"}
    assert_rows(
        scripts.call_saved_query(
            new_session, data_dir, name="above", values={"low": 1}, **output_options
        ),
        [(2,), (3,)],
    )
    assert collect_sorted_rows(
        inspection.quick_view(
            new_session, data_dir, highest_first=["id"], rows=1, **table_options
        ),
        "id",
    ) == [(3,)]
    assert_rows(
        inspection.control_totals(
            new_session, data_dir, distinct={}, sums=["id"], **table_options
        ),
        [(4, 6)],
    )
    assert collect_sorted_rows(
        inspection.table_profile(new_session, data_dir, **table_options), "column_name"
    ) == [("id",)]
    assert_rows(
        transfers.daily_copy_export(
            new_session, data_dir, source="numbers", **output_options
        ),
        spark.range(4),
    )
    script = {
        "statements": ["SELECT max(id) AS top FROM numbers"],
        "reads": ["numbers"],
        "table": "top",
    }
    assert_rows(
        scripts.sql_script_to_table(new_session, data_dir, **script, **output_options),
        [(3,)],
    )
    with pytest.raises(FileNotFoundError, match="below"):
        scripts.call_saved_query(new_session, data_dir, name="below", **output_options)
    with pytest.raises(Exception, match="letters"):
        inspection.quick_view(new_session, data_dir, table="letters", **output_options)


def test_load_csv_supports_replace_append_and_fail_modes(spark, tmp_path):
    (tmp_path / "in.csv").write_text("the id,cut %\n1,NaN\n2,2.5\n")

    def load(mode):
        return transfers.load_csv(
            spark, str(tmp_path / "in.csv"), out_dir=tmp_path, table="t", mode=mode
        )

    expected = [(1, None), (2, 2.5)]
    assert load("fail").columns == ["the_id", "cut_"]
    assert_rows(load("append"), expected * 2)
    with pytest.raises(transfers.DestinationInUseError):
        load("fail")
    assert_rows(Workspace(spark, tmp_path).table("t").read(), expected * 2)
    assert_rows(load("replace"), expected)


class _WriteFailureInjector:
    """Fail the next `count` writes after their files are written, when a retry could duplicate rows."""

    def __init__(self, monkeypatch, kind, count):
        self.left = count
        original_write = kind._write_files

        def write_then_fail(table, df, folder):
            original_write(table, df, folder)
            if self.left:
                self.left -= 1
                raise OSError("the connection broke")

        monkeypatch.setattr(kind, "_write_files", write_then_fail)


def test_daily_copy_retries_resumes_and_rejects_destination_in_use(
    spark, hostile_data, tmp_path, monkeypatch
):
    destination_table = Workspace(spark, tmp_path).table("copy")

    def run_copy(**options):
        locations = {
            "source": "promotions",
            "out_dir": tmp_path,
            "destination": "copy",
            "export_dir": tmp_path / "files",
        }
        return transfers.daily_copy_export(
            spark, hostile_data, retry_wait_s=0, **locations, **options
        )

    failure_injector = _WriteFailureInjector(monkeypatch, Table, 7)
    with pytest.raises(OSError, match="connection"):
        run_copy()
    assert failure_injector.left == 1 and not (tmp_path / "files").exists()

    _WriteFailureInjector(monkeypatch, CsvExport, 7)
    with pytest.raises(OSError, match="connection"):
        run_copy()
    source_df = read_table(spark, hostile_data, "promotions")
    assert_rows(run_copy(), source_df)
    assert_rows(destination_table.read(), source_df)
    assert destination_table.current().number == 1

    with pytest.raises(transfers.DestinationInUseError, match="promotions_20221213"):
        run_copy(run_date=date(2022, 12, 14))


def test_sql_script_is_idempotent_and_registers_output_table(
    spark, hostile_data, tmp_path
):
    initial_rows = collect_sorted_rows(
        scripts.sql_script_to_table(spark, hostile_data, out_dir=tmp_path)
    )
    table = Workspace(spark, tmp_path).table("sku_totals")
    assert table.properties()["expires_at"] and spark.catalog.isCached(
        "sku_store_totals"
    )
    scripts.sql_script_to_table(spark, hostile_data, out_dir=tmp_path, expires=False)
    assert (
        collect_sorted_rows(spark.table("sku_totals")) == initial_rows
        and table.properties()["expires_at"] is None
    )


def test_sql_script_refreshes_cached_table_when_input_changes(spark, tmp_path):
    for units in (1, 2):
        data_dir = write_tables(
            tmp_path, daily_sales=[{"sale_date": "2022-05-01", "units": units}]
        )
        assert collect_sorted_rows(
            scripts.sql_script_to_table(spark, data_dir), "units"
        ) == [(units,)]


def test_previous_month_in_january_is_december(spark, tmp_path):
    rows = [
        {"sale_date": f"{year}-12-31", "amount": 100, "return_amount": -10}
        for year in (2021, 2022)
    ]
    totals_df = net_gross_sales(
        spark, write_tables(tmp_path, daily_sales=rows), as_of=date(2023, 1, 1)
    )
    assert_rows(totals_df, [("previous_month", 100, 110), ("month_number", 200, 220)])


def test_rankings_support_top_n_limit(spark, tmp_path):
    rows = [
        dict.fromkeys(["sku_id", "vendor_id", "amount", "units"], n) for n in (1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path,
        daily_sales=[row | {"sale_date": "2020-06-01", "ly_units": 1} for row in rows],
        vendor_users=[{"vendor_id": n, "parent_id": n} for n in (1, 2, 3)],
    )
    assert collect_sorted_rows(
        yoy_by_sku(spark, data_dir, top=2), "place", "sku_id"
    ) == [(1, 3), (2, 2)]
    assert collect_sorted_rows(
        parent_vendor_ranking(spark, data_dir, top=2), "sales_rank", "parent_id"
    ) == [(1, 3), (2, 2)]


def test_cli_passes_typed_options_and_saves_result(spark, hostile_data, tmp_path):
    options = [
        "--as-of",
        "2022-12-12",
        "--count",
        "3",
        "--to-parquet",
        str(tmp_path / "out"),
    ]
    cli.main(["most_expensive_skus", hostile_data, *options])
    expected_df = cli.JOBS["most_expensive_skus"](
        spark, hostile_data, as_of=date(2022, 12, 12), count=3
    )
    assert_rows(spark.read.parquet(str(tmp_path / "out")), expected_df)


def test_cli_accepts_list_and_json_options(spark, hostile_data, capsys):
    cli.main(
        [
            "control_totals",
            hostile_data,
            "--table",
            "stores",
            "--distinct",
            '{"cities": ["city"]}',
            "--sums",
        ]
    )
    assert "|28|3|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_job_has_help_text(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert (
        exc_info.value.code == 0
        and cli.JOBS[name].__doc__.split()[0] in capsys.readouterr().out
    )


@pytest.mark.skipif(
    not JOB_LIST.exists(), reason="the documentation isn't part of this checkout"
)
def test_documented_jobs_match_cli_jobs():
    assert set(
        re.findall(r"^\| `(\w+)` \|", JOB_LIST.read_text(), re.MULTILINE)
    ) == set(cli.JOBS)
