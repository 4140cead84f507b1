"""Jobs that measure the effect of promotions and markdowns on sales. All use the matched sales without sampling.

If ``out_dir`` contains the matched sales table, they read it instead of recomputing the match.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillmark.operators import promo_effect, statistics
from tillmark.operators.promotions import DAY_KEY
from tillmark.operators.sales import top_stores_by_sku_count
from tillmark.plans import job, storing_job
from tillmark.plans.defaults import CUTOFF
from tillmark.plans.promotions.matching import MatchedSales
from tillmark.sources.scratch import materialize
from tillmark.sources.workspace import Workspace

# Markdowns this deep are stock clearance and say little about demand, so the regressions exclude them.
CLEARANCE_MARKDOWN = 60.0

_SAMPLE_NAMES = ("promoted", "unpromoted")
_ROUNDING_TOLERANCE = 1e-9


@job
def promo_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Summarize the promoted share of matched sales and count the SKUs sold both on and off promotion."""
    return promo_effect.summarize_promoted_sales(
        MatchedSales(spark, data_dir, cutoff, out_dir).rows()
    )


@job
def top_stores_by_skus(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    count: int = 10,
) -> DataFrame:
    """Return the stores with the most distinct SKUs in the matched sales, such as a web store."""
    return top_stores_by_sku_count(
        MatchedSales(spark, data_dir, cutoff, out_dir).keys(), count
    )


@job
def promo_sales_t_test(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Run a t-test on daily store-level amounts, comparing promoted and unpromoted rows across all SKUs."""
    matched = MatchedSales(spark, data_dir, cutoff, out_dir).rows()
    return statistics.t_test(matched, "amount", expr("promo_flag = 1"), _SAMPLE_NAMES)


@job
def sku_promo_t_tests(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Run a t-test of promoted versus unpromoted amounts for each SKU with rows in both samples.

    The p-values are not adjusted for multiple comparisons.
    """
    matched = MatchedSales(spark, data_dir, cutoff, out_dir).rows()
    results = statistics.t_test(
        matched, "amount", expr("promo_flag = 1"), _SAMPLE_NAMES, by=["sku_id"]
    )
    return results.filter("promoted_rows > 0 AND unpromoted_rows > 0")


@job
def promotion_lift(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Compute each promotion's lift over unpromoted days for the same SKUs and stores; 1 means no effect."""
    return promo_effect.compute_lift(
        MatchedSales(spark, data_dir, cutoff, out_dir).rows()
    )


def _fit_markdowns(promoted: DataFrame, below: float) -> tuple[DataFrame, DataFrame]:
    """Regress amount and units on markdown. Return the models and the training rows with their fitted values."""
    targets = ["amount", "units"]
    discounted_sales = promoted.filter(f"markdown_pct > 0 AND markdown_pct < {below}")
    sales = materialize(discounted_sales.select(*DAY_KEY, "markdown_pct", *targets))
    models = materialize(
        statistics.fit_linear_regressions(sales, "markdown_pct", targets)
    )
    for target in targets:
        sales = statistics.with_fitted_values(
            sales, models, "markdown_pct", target
        ).drop("slope", "intercept")
    return models, sales


@storing_job
def markdown_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    below: float = CLEARANCE_MARKDOWN,
) -> DataFrame:
    """Fit linear regressions of amount and units on markdown, using sales with a positive markdown under ``below``.

    Returns the two models and writes each row's fitted values to the ``markdown_fitted_values`` table.
    """
    models, fitted = _fit_markdowns(
        MatchedSales(spark, data_dir, cutoff, out_dir).promoted(), below
    )
    Workspace(spark, out_dir).table("markdown_fitted_values").replace(fitted)
    return models


@job
def markdown_fitted_values(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    below: float = CLEARANCE_MARKDOWN,
) -> DataFrame:
    """Return discounted sales with the amount and units predicted from markdown alone."""
    return _fit_markdowns(
        MatchedSales(spark, data_dir, cutoff, out_dir).promoted(), below
    )[1]


@job
def sku_markdown_regression(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    below: float = CLEARANCE_MARKDOWN,
) -> DataFrame:
    """Regress units on markdown for each SKU, including markups, and add the fitted units to each sale."""
    promoted = MatchedSales(spark, data_dir, cutoff, out_dir).promoted()
    sales = promoted.filter(f"units IS NOT NULL AND markdown_pct < {below}").select(
        *DAY_KEY, "markdown_pct", "units"
    )
    models = statistics.fit_linear_regressions(
        sales, "markdown_pct", ["units"], by=["sku_id"]
    )
    return statistics.with_fitted_values(
        sales, models, "markdown_pct", "units", by=["sku_id"]
    )


@job
def markdown_correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Compute the correlation matrix of markdown, amount and units, for all matched rows and for promoted rows."""
    subset_filters = {"all": lit(True), "promoted": expr("promo_flag = 1")}
    matched = MatchedSales(spark, data_dir, cutoff, out_dir).rows()
    return statistics.correlation_matrix(
        matched, ["markdown_pct", "amount", "units"], subset_filters
    )


@job
def markdown_sensitive_skus(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    min_correlation: float = 0.5,
) -> DataFrame:
    """Return the SKUs whose correlation between markdown and amount exceeds ``min_correlation``."""
    promoted = MatchedSales(spark, data_dir, cutoff, out_dir).promoted()
    correlations = statistics.correlation_by(
        promoted, "markdown_pct", "amount", ["sku_id"]
    )
    return correlations.filter(
        col("correlation") > min_correlation + _ROUNDING_TOLERANCE
    )
