"""Jobs that add approved price endings to a stored table."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators.pricing import with_price_endings
from tillmark.operators.quality import assert_aggregates_equal
from tillmark.plans import storing_job
from tillmark.sources.inputs import read_table
from tillmark.sources.outputs import Table
from tillmark.sources.workspace import Run, Workspace


def add_price_endings(
    table: Table,
    price: str,
    price_ladder: DataFrame,
    *,
    down: bool = True,
    up: bool = True,
    per_column: bool = False,
) -> DataFrame:
    """Rewrite a table in place to add ``price_down``, ``price_up`` or both, preserving all other columns.

    With ``per_column``, the columns are named ``rnd_down_<price>`` and ``rnd_up_<price>`` instead. The table is
    replaced only after the new version is fully written and passes a row count check.
    """
    original = table.read()
    down_col, up_col = (
        f"rnd_{direction}_{price}" if per_column else f"price_{direction}"
        for direction in ("down", "up")
    )
    rounded = with_price_endings(
        original,
        price,
        price_ladder,
        down=down_col if down else None,
        up=up_col if up else None,
    )
    return table.replace(
        rounded,
        audit=lambda written: assert_aggregates_equal(
            "rounding", original, written, "count(*)"
        ),
        **table.properties(),
    )


@storing_job
def price_endings(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    price: str = "proposed_price",
    down: bool = True,
    up: bool = True,
) -> DataFrame:
    """Round the proposed prices down and up to approved endings, in a stored working copy of the assortment."""
    working_copy = Workspace(spark, out_dir).table("assortment_prices")
    Run(spark, data_dir, ["assortment"]).stage(
        working_copy, lambda: read_table(spark, data_dir, "assortment")
    )
    rounded = add_price_endings(
        working_copy,
        price,
        read_table(spark, data_dir, "price_ladder"),
        down=down,
        up=up,
    )
    ending_cols = [
        column
        for column, enabled in (("price_down", down), ("price_up", up))
        if enabled
    ]
    return rounded.select("sku_id", "store_id", "run_ts", price, *ending_cols)


@storing_job
def round_stored_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str,
    table: str,
    price: str,
    down: bool = True,
    up: bool = True,
) -> DataFrame:
    """Add approved endings for a price column of any stored table in place, preserving those of other columns."""
    price_ladder = read_table(spark, data_dir, "price_ladder")
    return add_price_endings(
        Workspace(spark, out_dir).stored(table),
        price,
        price_ladder,
        down=down,
        up=up,
        per_column=True,
    )
