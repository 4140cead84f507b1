"""Data profiling for exploring unfamiliar tables."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, isnull, lag, when
from pyspark.sql.types import DataType, StringType

from tillmark.functions.text import NOT_AVAILABLE, to_string_sql, quoted
from tillmark.operators.frames import create_literal_df, union_all, nan_to_null
from tillmark.operators.ranking import ascending, top_n_rows

SAMPLE_ROW_COUNT = 3
# HyperLogLog sketches with 2**14 registers use 16 KiB and have a standard error below 1%.
SKETCH_BITS = 14


def preview_table(
    df: DataFrame, order_by: Sequence[Column] = (), limit: int = 100
) -> DataFrame:
    """Return the first rows with row numbers and the total row count. Ties are broken by all columns in name order."""
    tiebreakers = ascending(*map(quoted, sorted(df.columns)))
    first_rows = top_n_rows(df, [*order_by, *tiebreakers], limit, place="row_no")
    row_count = df.selectExpr("count(*)").scalar().alias("table_rows")
    return first_rows.select("row_no", row_count, *map(quoted, df.columns))


def _profile_columns(
    df: DataFrame, columns: Sequence[str], data_type: DataType
) -> DataFrame:
    """Compute statistics for columns of the same type from their value counts."""
    unpivoted = df.select(*map(quoted, columns)).unpivot(
        [], None, "column_name", "value"
    )
    is_missing = isnull("value")
    if isinstance(data_type, StringType):
        is_missing |= col("value").isin(*NOT_AVAILABLE)
    value_counts = unpivoted.groupBy("column_name", "value").count()
    return value_counts.groupBy("column_name").agg(
        expr("sum(count) AS row_count"),
        expr("count(value) AS distinct_count"),
        F.sum(when(is_missing, expr("count"))).alias("null_count"),
        expr(f"{to_string_sql('min(value)', data_type)} AS min_value"),
        expr(f"{to_string_sql('max(value)', data_type)} AS max_value"),
    )


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with exact distinct and missing counts, min, max and three sample values.

    "Not available" placeholders count as missing but are treated as ordinary values in the other statistics.

    Computing all distinct counts in one aggregate would widen every row by all columns and replicate it once
    per column. Instead, columns of the same type are unpivoted into narrow rows, and each column is read once.
    """
    df = nan_to_null(df)
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)
    stats = union_all(
        _profile_columns(df, names, data_type)
        for data_type, names in columns_by_type.items()
    )

    string_values_sql = ", ".join(
        to_string_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    sample_rows = (
        df.limit(SAMPLE_ROW_COUNT)
        .selectExpr(f"collect_list(array({string_values_sql}))")
        .scalar()
    )
    column_positions = create_literal_df(
        df.sparkSession, "position int, column_name string", enumerate(df.columns)
    )
    return (
        column_positions.join(stats, "column_name", "left")
        .fillna(0, ["row_count", "distinct_count", "null_count"])
        .withColumn("sample_rows", sample_rows)
        .selectExpr(
            "column_name",
            "row_count",
            "distinct_count",
            "null_count",
            "try_divide(null_count, row_count) AS null_fraction",
            "min_value",
            "max_value",
            *(
                f"get(sample_rows, {index})[position] AS sample_{index + 1}"
                for index in range(SAMPLE_ROW_COUNT)
            ),
        )
    )


def approx_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact null count and approximate distinct count, without shuffling input rows."""

    def column_stats_sql(column: str) -> str:
        sketch_sql = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        return f"""struct(count(*) AS row_count, count(*) - count({column}) AS null_count,
                          hll_sketch_estimate({sketch_sql}) AS approx_distinct) AS {column}"""

    stats = nan_to_null(df).selectExpr(
        *(column_stats_sql(quoted(name)) for name in df.columns)
    )
    return stats.unpivot([], None, "column_name", "figures").select(
        "column_name", "figures.*"
    )


def compute_date_gaps(dates: DataFrame) -> DataFrame:
    """Return the distinct ``calendar_date`` values per ``source``, with the days since the previous date."""
    distinct_dates = dates.dropna(subset="calendar_date").distinct()
    previous_date = lag("calendar_date").over(
        Window.partitionBy("source").orderBy("calendar_date")
    )
    return distinct_dates.withColumn(
        "days_since_previous", datediff("calendar_date", previous_date)
    )
