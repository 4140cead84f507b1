"""Jobs that match sales to promotions."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmark.operators import promotions
from tillmark.operators.frames import join_skewed
from tillmark.operators.products import with_descriptions
from tillmark.operators.promotions import DAY_KEY
from tillmark.operators.statistics import sample_keys
from tillmark.plans import job, storing_job
from tillmark.plans.defaults import CUTOFF
from tillmark.plans.promotions.change_log import ChangeLog
from tillmark.plans.promotions.totals import stage_with_totals
from tillmark.sources.inputs import read_table
from tillmark.sources.outputs import Table, partition_by_month
from tillmark.sources.scratch import materialize
from tillmark.sources.workspace import Run, Workspace

MATCHED_TABLE = "sales_with_promotions"


def read_sales(spark: SparkSession, data_dir: str, cutoff: date) -> DataFrame:
    """Read the valid sales after the cutoff."""
    return promotions.filter_valid_sales(
        read_table(spark, data_dir, "daily_sales"), cutoff
    )


class MatchedSales:
    """Provides the matched sales for a data directory in the cheapest form that meets a job's needs.

    Reads the table in ``out_dir`` if it is up to date, whether from a full build or incremental merges.
    Otherwise computes the rows from the inputs, omitting the long promotion text columns. Both paths
    reflect the promotion changes logged in ``out_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        cutoff: date,
        out_dir: str | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.cutoff = cutoff
        self.workspace = Workspace(spark, out_dir)
        self.table = self.workspace.table(MATCHED_TABLE)
        self.monthly = Table(
            spark, self.table.path, partition_by_month("sale_date"), rebalance=False
        )
        self.changes = ChangeLog(self.workspace, data_dir)

    def store(self, run_id: str = "") -> DataFrame:
        """Build the table with all columns if it is missing or stale, and return it."""
        run = self._run(run_id)
        if self.merged_through() and not run.finished(self.table):
            return self.store_for_merging(date.max, run_id)
        return stage_with_totals(
            run, self.table, lambda: self.match(self._sales(), self.offers())
        )

    def store_for_merging(self, end_date: date, run_id: str = "") -> DataFrame:
        """Build the table from the loads up to a date. It is partitioned by month, so a merge rewrites little."""
        state = self.state_after(end_date, run_id)
        timeline = self.stored_timeline(state, run_id)
        return self.monthly.replace(
            promotions.match_sales(self.loads(date.min, end_date), timeline), **state
        )

    def stored_timeline(self, state: dict[str, Any], run_id: str = "") -> DataFrame:
        """Return the full promotion timeline for a ``state_after`` result, persisted for reuse by later merges."""
        run = Run(
            self.spark,
            self.data_dir,
            [],
            run_id,
            basis=state["basis"],
            revision=state["revision"],
        )
        return run.stage(
            self.workspace.table("promotion_timeline"),
            lambda: self.timeline(self.offers()),
        )

    def merged_through(self) -> date | None:
        """Return the last merged load date, or None if the table is not maintained incrementally."""
        watermark = self.table.properties().get("merged_through")
        return watermark and date.fromisoformat(watermark)

    def state_after(self, end_date: date, run_id: str = "") -> dict[str, Any]:
        """Return the properties of a table loaded through ``end_date``. It is stale if a later load is pending."""
        run_properties = self._run(run_id).mark
        max_date = (
            read_table(self.spark, self.data_dir, "daily_sales")
            .agg(F.max("load_date"))
            .first()[0]
            or date.min
        )
        return run_properties | {
            "made_from": run_properties["made_from"] if max_date <= end_date else None,
            "merged_through": str(min(end_date, max_date)),
            "basis": self.basis(),
            "revision": self.changes.revision(),
        }

    def basis(self) -> str:
        """Return a fingerprint of the promotions export, products and cutoff, which must not change between merges."""
        return Run(
            self.spark, self.data_dir, ["promotions", "products"], cutoff=self.cutoff
        ).mark["made_from"]

    def loads(self, start: date, end: date) -> DataFrame:
        """Return the valid sales with a load date between ``start`` and ``end``, inclusive."""
        sales = read_table(self.spark, self.data_dir, "daily_sales")
        return promotions.filter_valid_sales(
            sales.filter(f"load_date BETWEEN DATE '{start}' AND DATE '{end}'"),
            self.cutoff,
        )

    def offers(self) -> DataFrame:
        """Return the eligible promotions as of the latest revision."""
        return promotions.filter_eligible_promotions(
            self.changes.promotions(self.changes.revision()), self.cutoff
        )

    def timeline(self, promos: DataFrame) -> DataFrame:
        """Build the timeline of periods in which each promotion takes precedence, with all columns."""
        return promotions.build_enriched_timeline(
            promos, read_table(self.spark, self.data_dir, "products")
        )

    def match(self, sales: DataFrame, promos: DataFrame) -> DataFrame:
        """Build matched sales rows from the given sales and the promotions for their SKUs and stores."""
        return promotions.match_sales(sales, self.timeline(promos))

    def rows(self) -> DataFrame:
        """Return the matched sales, with one row per day, SKU and store."""
        return self._stored() or promotions.match_sales(
            self._sales(), self._narrow_timeline()
        )

    def promoted(self) -> DataFrame:
        """Return the subset of ``rows`` that has a promotion."""
        if stored := self._stored():
            return stored.filter("promo_id IS NOT NULL")
        return promotions.match_promoted_sales(self._sales(), self._narrow_timeline())

    def keys(self) -> DataFrame:
        """Return the key, week and promotion of ``rows`` for use in distinct counts. May contain duplicates."""
        return self._stored() or promotions.attach_promotions(
            self._sales().select(*DAY_KEY), self._narrow_timeline()
        )

    def _stored(self) -> DataFrame | None:
        return (
            self.table.read()
            if self.table.exists() and self._run().finished(self.table)
            else None
        )

    def _run(self, run_id: str = "") -> Run:
        inputs = ["daily_sales", "promotions", "products"]
        return Run(
            self.spark,
            self.data_dir,
            inputs,
            run_id,
            cutoff=self.cutoff,
            revision=self.changes.revision(),
        )

    def _sales(self) -> DataFrame:
        return read_sales(self.spark, self.data_dir, self.cutoff)

    def _narrow_timeline(self) -> DataFrame:
        return promotions.promotion_timeline(self.offers())


@storing_job
def sales_with_promotions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    view: str = "matched_sales",
    run_id: str = "",
) -> DataFrame:
    """Match daily sales to the applicable promotion with the largest markdown and write the result.

    The table has one row per day, SKU and store, excluding days covered only by deleted promotions. It is
    rebuilt when the inputs, cutoff or ``run_id`` change. Other promotion jobs reuse it when given
    the same ``out_dir``, and it is registered as the temporary view ``view`` for SQL queries.
    """
    matched = MatchedSales(spark, data_dir, cutoff, out_dir).store(run_id)
    matched.createOrReplaceTempView(view)
    return matched


@job
def sales_with_promotions_lossless(
    spark: SparkSession, data_dir: str, *, cutoff: date = CUTOFF
) -> DataFrame:
    """Match every valid sale to its best promotion without dropping rows, so totals reconcile with the source.

    Rows from additional vendors, restated rows and duplicates are retained. Deleted promotions are ignored,
    and unpromoted rows also get a product description.
    """
    timeline = promotions.promotion_timeline(
        promotions.exclude_deleted(MatchedSales(spark, data_dir, cutoff).offers())
    )
    matched = promotions.attach_promotions(
        read_sales(spark, data_dir, cutoff), timeline
    )
    enriched = with_descriptions(matched, read_table(spark, data_dir, "products"))
    sales_columns = ["vendor_id", "week_end", "description", "amount", "units"]
    return enriched.select(
        *DAY_KEY, *sales_columns, "promo_id", "markdown_pct", "promo_flag"
    )


@storing_job
def promo_sample_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    cutoff: date = CUTOFF,
    skus: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Export all matched sales for a reproducible random sample of SKUs as CSV for single-machine analysis.

    Sampling happens first, so the full match runs only for the sampled SKUs.
    """
    matched = MatchedSales(spark, data_dir, cutoff, out_dir)
    sampled_skus = materialize(sample_keys(matched.keys(), "sku_id", skus, seed))
    sales = join_skewed(
        read_sales(spark, data_dir, cutoff), sampled_skus, ["sku_id"], "left_semi"
    )
    promos = join_skewed(matched.offers(), sampled_skus, ["sku_id"], "left_semi")
    sample = join_skewed(matched.match(sales, promos), sampled_skus, ["sku_id"])
    extract = matched.workspace.csv("promo_sample").replace(sample)
    return extract.select(
        *DAY_KEY, "draw_rank", "amount", "units", "promo_id", "markdown_pct"
    )
