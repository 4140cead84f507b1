"""Table inspection jobs. Names resolve to a stored table in ``out_dir``, falling back to an input table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillmark.operators import profiling, quality
from tillmark.operators.ranking import descending
from tillmark.plans import job, storing_job
from tillmark.session import run_in_parallel
from tillmark.sources.listings import list_files
from tillmark.sources.workspace import Workspace

EXAMPLE_ROWS = 100

SALES_DISTINCT_COUNTS = {
    "distinct_skus": ["sku_id"],
    "distinct_stores": ["store_id"],
    "distinct_vendors": ["vendor_id"],
    "distinct_sku_stores": ["sku_id", "store_id"],
    "distinct_keys": ["sale_date", "sku_id", "store_id", "vendor_id"],
}


@job
def quick_view(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = "daily_sales",
    highest_first: Sequence[str] = ("sale_date", "amount"),
    rows: int = EXAMPLE_ROWS,
) -> DataFrame:
    """Preview a table's row count and top rows. Defaults to the latest day's largest sales."""
    return profiling.preview_table(
        Workspace(spark, out_dir).read(table, data_dir),
        descending(*highest_first),
        rows,
    )


@job
def control_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = "daily_sales",
    distinct: Mapping[str, Sequence[str]] = SALES_DISTINCT_COUNTS,
    sums: Sequence[str] = ("amount", "return_amount", "units"),
) -> DataFrame:
    """Compute a table's row count, distinct counts and sums for reconciliation before and after a change."""
    return quality.control_totals(
        Workspace(spark, out_dir).read(table, data_dir), distinct, sums
    )


@storing_job
def table_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = "assortment",
) -> DataFrame:
    """Profile every column of a table: distinct values, missing values, range and samples.

    Writes two CSV exports: the profile and up to 100 example rows.
    """
    workspace = Workspace(spark, out_dir)
    df = workspace.read(table, data_dir)
    profile, _ = run_in_parallel(
        spark,
        lambda: workspace.csv(f"{table}_profile").replace(profiling.profile(df)),
        lambda: workspace.csv(f"{table}_examples").replace(df.limit(EXAMPLE_ROWS)),
    )
    return profile


@job
def approx_table_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    table: str = "daily_sales",
) -> DataFrame:
    """Profile a table too large for exact profiling, using one scan with about 1% error in distinct counts."""
    return profiling.approx_profile(Workspace(spark, out_dir).read(table, data_dir))


@job
def folder_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    containing: Sequence[str] = (),
    metric: bool = False,
) -> DataFrame:
    """List files under ``data_dir`` whose names contain all given substrings, with human-readable size and time."""
    return list_files(spark, data_dir, containing=containing, metric=metric)
