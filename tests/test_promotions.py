"""Tests for promotion matching rules and for persistence, validation and recovery in the promotion jobs."""

from datetime import date
from math import nan

import pyarrow.parquet as pq
import pytest

from tests.examples import write_four_week_dataset, make_promotion, make_sale
from tests.support import (
    make_arrow_table,
    assert_rows,
    with_task_failure,
    money,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from tillmark.operators import promo_effect, promotions
from tillmark.operators.quality import CheckFailed
from tillmark.plans.anomalies.attribution import store_anomaly_contribution
from tillmark.plans.definitions import get_definition_sql
from tillmark.plans.promotions import analysis, daily_merge, effect, matching
from tillmark.sources.inputs import MissingColumnError, table_path
from tillmark.sources.workspace import Run, Workspace


def test_promotion_matching_rules(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        daily_sales=[
            *(make_sale("2022-03-01", sku) for sku in range(1, 7)),
            make_sale("2022-03-01", 1, vendor_id=2),
            make_sale("2022-03-01", 7, amount=None, return_amount=-5),
            make_sale("2022-03-01", 8, amount=None, return_amount=0),
        ],
        promotions=[
            *(
                make_promotion(promo_id, "2022-03-01", "2022-03-01", markdown)
                for promo_id, markdown in enumerate([None, nan, 10, 30, 30])
            ),
            make_promotion(5, "2022-02-01", "2022-04-01", sku=2, deleted=True),
            make_promotion(6, "2022-02-01", "2022-04-01", 50, sku=3, deleted=True),
            make_promotion(7, "2022-02-01", "2022-04-01", 5, sku=3),
            make_promotion(8, "2022-03-01 09:00:00", "2022-04-01", sku=4),
            make_promotion(9, "2022-01-01 09:00:00", "2022-04-01", sku=5),
            make_promotion(
                10,
                "2022-02-01",
                "2022-04-01",
                sku=6,
                effective_end_ts="2022-02-28 23:59:59",
            ),
        ],
        products=[{"sku_id": sku, "description": f"item {sku}"} for sku in (1, 4)],
    )
    unpromoted_rows = [(sku, None, None) for sku in (5, 6, 7)]
    for _ in range(2):
        matched_df = matching.sales_with_promotions(
            spark, data_dir, out_dir=tmp_path / "out", view="matched"
        )
    matched_table = Workspace(spark, tmp_path / "out").table(matching.MATCHED_TABLE)
    for result_df in (matched_df, spark.table("matched"), matched_table.read()):
        assert collect_sorted_rows(result_df, "sku_id", "promo_id", "description") == [
            (1, 3, "item 1"),
            (3, 7, None),
            (4, None, None),
            *unpromoted_rows,
        ]
    assert collect_sorted_rows(
        matching.sales_with_promotions_lossless(spark, data_dir),
        "sku_id",
        "promo_id",
        "description",
    ) == [
        *[(1, 3, "item 1")] * 2,
        (2, None, None),
        (3, 7, None),
        (4, None, "item 4"),
        *unpromoted_rows,
    ]


def test_analyses_prune_promotion_text_columns_and_push_down_cutoff(spark, sample_data):
    plan = get_physical_plan(
        matching.MatchedSales(spark, sample_data, date(2022, 1, 1)).rows()
    )
    assert "long_desc" not in plan and "GreaterThan(sale_date,2022-01-01)" in plan


def test_analyses_reuse_matched_table_only_for_same_cutoff(
    spark, hostile_data, tmp_path
):
    matching.sales_with_promotions(
        spark, hostile_data, out_dir=tmp_path, run_id="nightly"
    )
    for job in (
        analysis.promotion_lift,
        analysis.sku_markdown_regression,
        effect.weekly_promo_coverage,
    ):
        result_df = job(spark, hostile_data, out_dir=tmp_path)
        assert all(matching.MATCHED_TABLE in file for file in result_df.inputFiles())
        assert_rows(result_df, run_sql(hostile_data, get_definition_sql(job.__name__)))
    other_cutoff_df = analysis.promotion_lift(
        spark, hostile_data, out_dir=tmp_path, cutoff=date(2022, 1, 9)
    )
    assert not any(
        matching.MATCHED_TABLE in file for file in other_cutoff_df.inputFiles()
    )


def test_new_run_id_rebuilds_up_to_date_table(spark, tmp_path):
    data_dir = write_four_week_dataset(tmp_path / "in")
    table = Workspace(spark, tmp_path).table("numbers")
    for run_id, expected_version in (
        ("", 1),
        ("", 1),
        ("again", 2),
        ("again", 2),
        ("", 2),
    ):
        Run(spark, data_dir, ["daily_sales"], run_id).stage(
            table, lambda: spark.range(1)
        )
        assert table.current().number == expected_version


def test_sample_contains_all_rows_and_columns_for_sampled_skus(
    spark, hostile_data, tmp_path
):
    sample_df = matching.promo_sample_extract(
        spark, hostile_data, out_dir=tmp_path, skus=3
    )
    assert_rows(
        sample_df,
        run_sql(
            hostile_data,
            f"FROM ({get_definition_sql('promo_sample_extract')}) WHERE draw_rank <= 3",
        ),
    )
    assert set(promotions.MATCHED_COLUMNS) < set(
        Workspace(spark, tmp_path).csv("promo_sample").read().columns
    )


def test_analysis_resumes_after_failure_and_rebuilds_on_input_change(
    spark, tmp_path, monkeypatch
):
    data_dir = write_four_week_dataset(tmp_path / "in")
    workspace = Workspace(spark, tmp_path / "out")
    table_names = [
        "sales_with_promotions",
        "sku_promo_correlation",
        "alerts",
        "sales_promo_alerts",
        "promo_alert_effect",
    ]

    def run_analysis():
        weekly_df = effect.promo_alert_effect(spark, data_dir, out_dir=workspace.path)
        return collect_sorted_rows(
            weekly_df,
            "week_class",
            "promo_sales",
            "alert_sales",
            "promo_store_ratio",
            "correlation",
        )

    def get_table_versions():
        return [workspace.table(name).current().number for name in table_names]

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the cluster failed"
    ):
        patch.setattr(
            promo_effect,
            "combine",
            lambda matched_df, *args: with_task_failure(matched_df),
        )
        run_analysis()
    assert get_table_versions() == [1, 1, 1, 0, 0]

    assert_rows(
        run_analysis(),
        [
            ("PROMO ALERT", money(30), money(30), 1.0, 1.0),
            ("PROMO", money(30), None, 1.0, 1.0),
            ("ALERT", money(0), money(10), None, 1.0),
            ("NO PROMO ALERT", money(0), None, None, 1.0),
        ],
    )
    assert get_table_versions() == [1, 1, 1, 1, 1]

    write_four_week_dataset(tmp_path / "in", amount=20)
    assert run_analysis()[0][2] == 20 and get_table_versions() == [2, 2, 2, 2, 2]


def test_missing_column_fails_analysis_before_first_stage(spark, tmp_path):
    data_dir = write_four_week_dataset(tmp_path / "in")
    pq.write_table(
        make_arrow_table("alert_week string, user_id string", []),
        table_path(data_dir, "alert_documents"),
    )
    with pytest.raises(MissingColumnError, match="payload"):
        effect.promo_alert_effect(spark, data_dir, out_dir=tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_stage_with_row_fanout_is_not_published(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        promo_effect, "combine", lambda matched_df, *args: matched_df.union(matched_df)
    )
    with pytest.raises(CheckFailed, match="from 4 to 8"):
        effect.promo_alert_effect(
            spark, write_four_week_dataset(tmp_path / "in"), out_dir=tmp_path / "out"
        )
    assert not Workspace(spark, tmp_path / "out").table("sales_promo_alerts").exists()


def test_daily_merge_handles_failed_skipped_and_replayed_loads(
    spark, hostile_data, tmp_path, monkeypatch
):
    def run_merge(day, **options):
        load_date = date(2022, 12, day)
        return daily_merge.merge_sales_load(
            spark, hostile_data, out_dir=tmp_path, load_date=load_date, **options
        )

    assert run_merge(10).count() > 0
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the cluster failed"
    ):
        patch.setattr(
            promotions,
            "merge_matched",
            lambda existing_df, updates_df: with_task_failure(existing_df),
        )
        run_merge(11)
    run_merge(14)
    assert_rows(
        run_merge(12),
        run_sql(hostile_data, get_definition_sql("sales_with_promotions")),
    )
    with pytest.raises(ValueError, match="cutoff"):
        run_merge(15, cutoff=date(2021, 1, 1))


def test_sku_anomaly_is_attributed_only_to_stores_deviating_in_same_direction(
    spark, tmp_path
):
    sku_week = {"week_end": "2022-03-06", "week_index": 5, "sku_id": 1}
    anomalies = [
        sku_week
        | {"grain": "SKU", "deviation": 99, "consecutive_count": 2, "increase": True}
    ]
    anomalies += [
        sku_week
        | {
            "grain": "STORE",
            "store_id": store_id,
            "deviation": deviation,
            "increase": deviation > 0,
        }
        for store_id, deviation in ((1, 30), (2, 10), (3, -5))
    ]
    data_dir = write_tables(
        tmp_path, anomalies=anomalies, stores=[{"store_id": 1, "lon": 8.5, "lat": 47.0}]
    )
    contributions_df = store_anomaly_contribution(spark, data_dir, view="shares")
    assert collect_sorted_rows(
        contributions_df, "store_id", "contribution_pct", "lon"
    ) == [(1, 75.0, 8.5), (2, 25.0, None)]
    assert collect_sorted_rows(
        spark.table("shares"), "store_id", "contribution_pct"
    ) == [(1, 75.0), (2, 25.0)]
