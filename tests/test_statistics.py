"""Validate t-tests, summary statistics, profiles and sketches against Python and exact SQL references."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.support import (
    assert_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    reference_p_value,
)
from tillmark.operators import profiling, quality, statistics
from tillmark.plans.definitions import get_definition_sql
from tillmark.plans.promotions import analysis
from tillmark.plans.sales import reports
from tillmark.plans.tables import inspection
from tillmark.sources.workspace import Workspace

NAN = float("nan")


@pytest.fixture(params=["sample_data", "hostile_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_t_test(first, second):
    means = [fmean(sample) if sample else None for sample in (first, second)]
    t_stat = p_value = None
    if first and second and (len(set(first)) > 1 or len(set(second)) > 1):
        dof = len(first) + len(second) - 2
        pooled_variance = (
            sum(
                (v - mean) ** 2
                for sample, mean in zip((first, second), means)
                for v in sample
            )
            / dof
        )
        t_stat = (means[0] - means[1]) / math.sqrt(
            pooled_variance * (1 / len(first) + 1 / len(second))
        )
        p_value = reference_p_value(t_stat, dof)
    return len(first), len(second), *means, t_stat, p_value


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([3, 4, 5], [1, 2, 3]),
        ([9], [1, 2]),
        ([1], [2]),
        ([0.1] * 7, [0.3] * 9),
        ([1, 2, 3], []),
    ],
)
def test_t_test_on_small_and_degenerate_samples(spark, first, second):
    rows = (
        [(v, True) for v in first]
        + [(v, False) for v in second]
        + [(None, True), (NAN, False)]
    )
    result_df = statistics.t_test(
        make_df(spark, "v double, a boolean", rows), "v", col("a"), ("one", "two")
    )
    assert_rows(result_df, [reference_t_test(first, second)])


def test_matched_sales_t_tests_match_reference(spark, data_dir):
    samples_by_sku = defaultdict(lambda: ([], []))
    overall_samples = ([], [])
    matched_sales = run_sql(data_dir, get_definition_sql("sales_with_promotions"))
    for sku, promo_flag, amount in collect_sorted_rows(
        matched_sales, "sku_id", "promo_flag", "amount"
    ):
        if amount is not None:
            samples_by_sku[sku][1 - promo_flag].append(float(amount))
            overall_samples[1 - promo_flag].append(float(amount))
    assert_rows(
        analysis.promo_sales_t_test(spark, data_dir),
        [reference_t_test(*overall_samples)],
    )
    expected = [
        (sku, *reference_t_test(*samples))
        for sku, samples in samples_by_sku.items()
        if all(samples)
    ]
    assert_rows(analysis.sku_promo_t_tests(spark, data_dir), expected)


def test_fitted_values_are_stored_for_every_row_and_sum_to_target_total(
    spark, sample_data, tmp_path
):
    fits = {
        row.target: row
        for row in analysis.markdown_regression(
            spark, sample_data, out_dir=tmp_path
        ).collect()
    }
    fitted_df = Workspace(spark, tmp_path).table("markdown_fitted_values").read()
    for target, fit in fits.items():
        row_count, total, fitted_total = (
            fitted_df.dropna(subset=target)
            .selectExpr("count(*)", f"sum({target})", f"sum(fitted_{target})")
            .first()
        )
        assert row_count == fit.row_count and fitted_total == pytest.approx(
            float(total)
        )


def test_exact_quartiles_over_many_partitions_match_numpy(spark, many_tasks):
    rng = random.Random(0)
    rows = [
        (rng.gauss(1e6, 1), rng.choice([1, 1, 1, 5, None]), NAN, None)
        for _ in range(1002)
    ]
    df = make_df(
        spark,
        "`a.b` double, ties int, never double, once long",
        [*rows, (None, None, None, 4)],
    )

    def summarize_column(name, values):
        values = np.array([value for value in values if value is not None], dtype=float)
        stats = [
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        ]
        return name, len(values), *map(float, stats)

    expected = [
        summarize_column(name, values)
        for name, values in zip(["a.b", "ties"], zip(*rows))
    ]
    expected += [("never", 0, *[None] * 7), ("once", 1, 4.0, None, *[4.0] * 5)]
    assert_rows(statistics.describe(df, df.columns), expected)


def test_key_sampling_is_independent_of_partitioning_and_skew(spark):
    unique_df = spark.range(500)
    skewed_df = unique_df.union(
        spark.range(3).withColumn("n", expr("explode(sequence(1, 999))")).select("id")
    )
    sampled_keys = collect_sorted_rows(
        statistics.sample_keys(unique_df.coalesce(1), "id", 20)
    )
    assert sorted(rank for _, rank in sampled_keys) == list(range(1, 21))
    assert (
        collect_sorted_rows(statistics.sample_keys(skewed_df.repartition(7), "id", 20))
        == sampled_keys
    )
    assert (
        collect_sorted_rows(statistics.sample_keys(unique_df, "id", 20, seed=1))
        != sampled_keys
    )


def test_approx_quartiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    sql = "SELECT sku_id, list_sort(list(amount)) FROM daily_sales WHERE amount IS NOT NULL GROUP BY sku_id"
    amounts_by_sku = dict(collect_sorted_rows(run_sql(data_dir, sql)))
    estimates = collect_sorted_rows(reports.approx_sku_sales_quartiles(spark, data_dir))
    assert len(estimates) == len(amounts_by_sku)
    for sku, n, min_amount, *quartiles, max_amount in estimates:
        values = amounts_by_sku[sku]
        tolerance = 0.001 * n + 1
        assert (n, min_amount, max_amount) == (len(values), values[0], values[-1])
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )


def test_approx_sku_counts_are_within_tolerance_at_every_level(spark, data_dir):
    sql = """
        SELECT level_name, node_id, count(*), count(DISTINCT sku_id)
        FROM (SELECT sku_id, unnest(['store', 'market', 'division']) AS level_name,
                     unnest([store_id, market_id, division_id]) AS node_id
              FROM daily_sales LEFT JOIN stores USING (store_id)
              WHERE sale_date >= DATE '2022-01-01' AND units > 0 AND sku_id IS NOT NULL)
        GROUP BY ALL"""
    estimates = collect_sorted_rows(reports.approx_skus_by_store_level(spark, data_dir))
    assert estimates == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in collect_sorted_rows(run_sql(data_dir, sql))
    ]


def test_approx_profile_is_within_tolerance_of_exact_counts(spark, data_dir):
    sales = run_sql(data_dir, "FROM daily_sales").to_pydict()
    assert collect_sorted_rows(inspection.approx_table_profile(spark, data_dir)) == [
        (
            name,
            len(values),
            values.count(None),
            pytest.approx(len(set(values) - {None}), rel=0.05),
        )
        for name, values in sorted(sales.items())
    ]


def _format_value(value):
    if hasattr(value, "microsecond"):
        return str(value.replace(microsecond=0))
    return (
        None
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )


def test_profile_matches_reference_and_includes_example_rows(spark, data_dir, tmp_path):
    columns = run_sql(data_dir, "FROM assortment").to_pydict()
    row_count = len(columns["sku_id"])
    profile = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            inspection.table_profile(spark, data_dir, out_dir=tmp_path)
        )
    }
    assert set(profile) == set(columns)
    for name, values in columns.items():
        distinct_values = set(values) - {None}
        missing_count = sum(value in (None, "n/a", "N/A", "NA") for value in values)
        min_max = (
            _format_value(agg_fn(distinct_values, default=None))
            for agg_fn in (min, max)
        )
        assert profile[name][:6] == (
            row_count,
            len(distinct_values),
            missing_count,
            missing_count / row_count if row_count else None,
            *min_max,
        )

    table_rows = {tuple(map(_format_value, row)) for row in zip(*columns.values())} or {
        (None,) * len(columns)
    }
    assert set(zip(*(profile[name][6:] for name in columns))) <= table_rows
    assert Workspace(spark, tmp_path).csv("assortment_examples").read().count() == min(
        row_count, 100
    )


def test_profiles_accept_arbitrary_column_names_and_treat_nan_as_missing(spark):
    df = make_df(
        spark,
        "value string, `a.b c` double, count int",
        [("NA", NAN, None), ("", 1.5, None)],
    )
    assert [row[:7] for row in collect_sorted_rows(profiling.profile(df))] == [
        ("a.b c", 2, 1, 1, 0.5, "1.5", "1.5"),
        ("count", 2, 0, 2, 1.0, None, None),
        ("value", 2, 2, 1, 0.5, "", "NA"),
    ]
    assert_rows(
        profiling.approx_profile(df),
        [("a.b c", 2, 1, 1), ("count", 2, 2, 0), ("value", 2, 0, 2)],
    )
    assert_rows(quality.count_nulls(df, ["a.b c"]), [("a.b c", 1, 2)])
    assert profiling.preview_table(df).count() == 2


def test_distinct_count_distinguishes_composite_keys_with_same_concatenation(spark):
    df = make_df(spark, "a int, b int", [(1, 23), (12, 3), (12, 3), (1, None)])
    assert_rows(quality.control_totals(df, {"pairs": ["a", "b"]}, ["b"]), [(4, 2, 29)])


def test_quality_check_reports_mismatched_aggregate(spark):
    quality.assert_aggregates_equal(
        "copying", spark.range(4), spark.range(4), "count(*)", "sum(id)"
    )
    with pytest.raises(
        quality.CheckFailed, match=r"shifting changed sum\(id\) from 6 to 10"
    ):
        quality.assert_aggregates_equal(
            "shifting", spark.range(4), spark.range(1, 5), "count(*)", "sum(id)"
        )
