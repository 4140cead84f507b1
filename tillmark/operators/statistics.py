"""Statistical tests, regressions and summaries, per table or per group. Rows with a missing value are skipped."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    percentile_approx,
    regr_count,
    struct,
    when,
)

from tillmark.functions.numbers import lot
from tillmark.functions.statistics import (
    correlation,
    regression_intercept,
    regression_slope,
    two_sided_p_value,
)
from tillmark.functions.text import quoted
from tillmark.operators.frames import join_null_safe, create_literal_df, nan_to_null
from tillmark.operators.ranking import ascending, top_n_rows, with_preceding_weight

MIN_P_VALUE = 1e-12
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def t_test(
    df: DataFrame,
    value_col: str,
    in_first_sample: Column,
    sample_names: tuple[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run a two-sided Student's t-test with pooled variance, comparing the rows ``in_first_sample`` to the rest.

    Returns ``<name>_rows`` and ``<name>_mean`` for both samples, ``t_statistic`` and ``p_value``. The
    last two are null if either sample is empty or both have zero variance.
    """
    first, second = sample_names
    flagged = nan_to_null(
        df.select(
            *by, value_col, coalesce(in_first_sample, lit(False)).alias("_in_first")
        )
    )
    samples = flagged.selectExpr(
        *by,
        f"IF(_in_first, {value_col}, NULL) AS {first}",
        f"IF(_in_first, NULL, {value_col}) AS {second}",
    )
    sum_squares = " + ".join(
        f"IF(min({name}) < max({name}), count({name}) * var_pop({name}), 0)"
        for name in sample_names
    )
    moments = samples.groupBy(*by).agg(
        *(expr(f"count({name}) AS {name}_rows") for name in sample_names),
        *(
            expr(f"try_divide(DOUBLE(sum({name})), count({name})) AS {name}_mean")
            for name in sample_names
        ),
        expr(f"{sum_squares} AS _scatter"),
        expr(f"count({first}) + count({second}) - 2 AS _freedom"),
    )
    size_factor = f"try_divide(1, {first}_rows) + try_divide(1, {second}_rows)"
    t_statistic = f"try_divide({first}_mean - {second}_mean, sqrt(try_divide(_scatter, _freedom) * ({size_factor})))"
    return (
        moments.withColumn("t_statistic", expr(t_statistic))
        .withColumn("_p", two_sided_p_value("t_statistic", "_freedom"))
        .selectExpr(
            "* EXCEPT (_scatter, _freedom, _p)",
            f"IF(_p < {MIN_P_VALUE}, 0, _p) AS p_value",
        )
    )


def fit_linear_regressions(
    df: DataFrame, x: str, targets: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least-squares regression of each target on ``x`` in one pass, with one row per group and ``target``."""
    fits = (
        struct(
            lit(y).alias("target"),
            regr_count(y, x).alias("row_count"),
            regression_slope(x, y).alias("slope"),
            regression_intercept(x, y).alias("intercept"),
        )
        for y in targets
    )
    return (
        nan_to_null(df)
        .groupBy(*by)
        .agg(array(*fits).alias("lines"))
        .select(*by, inline("lines"))
    )


def with_fitted_values(
    df: DataFrame, fits: DataFrame, x: str, target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``slope`` and ``intercept`` of each row's group regression, and the prediction ``fitted_<target>``."""
    coefficients = fits.filter(col("target") == target).select(
        *by, struct("slope", "intercept").alias("_line")
    )
    joined = (
        join_null_safe(df, coefficients, by, "left")
        if by
        else df.withColumn("_line", coefficients.scalar())
    )
    return joined.selectExpr(
        "* EXCEPT (_line)",
        "_line.*",
        f"_line.intercept + _line.slope * {x} AS fitted_{target}",
    )


def correlation_by(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Compute the ``correlation`` of ``x`` and ``y`` per group, with the ``row_count`` of complete pairs."""
    groups = nan_to_null(df).groupBy(*by)
    return groups.agg(
        regr_count(y, x).alias("row_count"), correlation(x, y).alias("correlation")
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], row_sets: Mapping[str, Column]
) -> DataFrame:
    """Compute the pairwise correlations of ``columns`` for each named row set, in one pass.

    Each pair uses the rows where both columns have a value. Empty row sets still appear in the result.
    """
    numeric_df = nan_to_null(df).withColumns(
        {name: expr(f"DOUBLE({name})") for name in columns}
    )
    memberships = array(
        *(when(condition, lit(name)) for name, condition in row_sets.items())
    )
    agg_exprs = []
    for a, b in combinations_with_replacement(sorted(columns), 2):
        agg_exprs += [
            expr(f"count({a}, {b}) AS `n {a} {b}`"),
            correlation(a, b).alias(f"r {a} {b}"),
        ]
    per_set = numeric_df.withColumn("row_set", explode(memberships)).dropna(
        subset="row_set"
    )
    per_set = per_set.groupBy("row_set").agg(*agg_exprs)

    def build_cell_sql(a: str, b: str) -> str:
        pair = " ".join(sorted((a, b)))
        return f"""struct('{a}' AS column_a, '{b}' AS column_b,
                          coalesce(`n {pair}`, 0) AS pair_rows, `r {pair}` AS correlation)"""

    cells_sql = ", ".join(build_cell_sql(a, b) for a, b in product(columns, repeat=2))
    all_sets = create_literal_df(df.sparkSession, "row_set string", zip(row_sets))
    return all_sets.join(per_set, "row_set", "left").selectExpr(
        "row_set", f"inline(array({cells_sql}))"
    )


def describe(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and quantiles of numeric columns.

    Quantiles are exact and linearly interpolated. Spark's exact ``percentile`` collects a column's values in
    one task, so this counts equal values map-side and accumulates the counts in sorted order across many tasks.
    """
    numeric_df = df.selectExpr(
        *(f"DOUBLE({quoted(name)}) AS {quoted(name)}" for name in columns)
    )
    values = numeric_df.unpivot([], None, "column_name", "value").filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )
    histogram = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    histogram = with_preceding_weight(
        histogram, ascending("value"), col("n"), by=["column_name"]
    )
    totals = histogram.groupBy("column_name").agg(
        expr("sum(n) AS value_count"), expr("sum(n * value) / sum(n) AS mean_value")
    )

    def build_quantile_expr(name: str, probability: float) -> Column:
        position = f"({probability}D * (value_count - 1))"
        lower = f"max(value) FILTER (WHERE weight_before <= floor{position})"
        upper = f"max(value) FILTER (WHERE weight_before <= ceil{position})"
        return expr(
            f"{lower} + ({upper} - {lower}) * ({position} - floor{position}) AS {name}"
        )

    summary = (
        join_null_safe(histogram, totals, ["column_name"])
        .groupBy(*totals.columns)
        .agg(
            expr(
                "sqrt(try_divide(sum(n * pow(value - mean_value, 2)), value_count - 1)) AS std_dev"
            ),
            expr("min(value) AS min_value"),
            *(
                build_quantile_expr(name, probability)
                for name, probability in quantiles.items()
            ),
            expr("max(value) AS max_value"),
        )
    )
    all_columns = create_literal_df(df.sparkSession, "column_name string", zip(columns))
    return all_columns.join(summary, "column_name", "left").fillna(0, "value_count")


def approx_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Compute a column's exact count, min and max per group, with approximate quantiles from a mergeable sketch.

    Each estimate is an actual value from the group, with a rank error of at most ``relative_error`` times the count.
    """
    estimates = percentile_approx(
        column, list(quantiles.values()), math.ceil(1 / relative_error)
    )
    summary = (
        nan_to_null(df)
        .dropna(subset=column)
        .groupBy(*by)
        .agg(
            F.count("*").alias("value_count"),
            F.min(column).alias(f"min_{column}"),
            estimates.alias("estimates"),
            F.max(column).alias(f"max_{column}"),
        )
    )
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return summary.selectExpr(
        *by, "value_count", f"min_{column}", *quantile_exprs, f"max_{column}"
    )


def sample_keys(df: DataFrame, key: str, count: int, seed: int = 0) -> DataFrame:
    """Randomly sample ``count`` distinct non-null keys, each with its ``draw_rank``.

    Sampling is uniform over keys, regardless of their row counts, and deterministic for a given seed. Join
    the result to a table to get all rows for the sampled keys.
    """
    candidates = df.select(key).dropna().distinct().withColumn("_lot", lot(key, seed))
    return top_n_rows(
        candidates, ascending("_lot", key), count, place="draw_rank"
    ).drop("_lot")
