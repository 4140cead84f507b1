"""Check that each streaming job matches its batch equivalent, regardless of micro-batch boundaries or restarts."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.examples import make_promotion, make_sale
from tests.support import (
    make_arrow_table,
    assert_rows,
    money,
    collect_sorted_rows,
    run_sql,
)
from tillmark.operators.assortment import get_latest_prices
from tillmark.operators.promotions import aggregate_weekly_sales
from tillmark.operators.tracking import build_motion_features
from tillmark.plans.definitions import get_definition_sql
from tillmark.plans.promotions.matching import sales_with_promotions_lossless
from tillmark.sources.inputs import read_table, table_path
from tillmark.sources.outputs import Output
from tillmark.sources.workspace import Workspace
from tillmark.streaming import batches, jobs


@pytest.fixture
def follow(spark, hostile_data, tmp_path, monkeypatch):
    """Stream a table to a job in chunks, injecting one failure before a batch is published and one after."""
    data_dir = tmp_path / "in"

    def run_with_failures(job, source_name, sink_name):
        source_data = pq.read_table(table_path(hostile_data, source_name))
        source_dir = Path(table_path(data_dir, source_name))
        source_dir.mkdir(parents=True)
        Path(table_path(data_dir, "promotions")).symlink_to(
            table_path(hostile_data, "promotions")
        )
        chunk_size = len(source_data) // 3
        original_publish = Output._publish

        for part, fail_after_publish in enumerate((False, True)):

            def publish_with_failure(
                output, *args, fail_after_publish=fail_after_publish
            ):
                if fail_after_publish or not output.path.endswith(sink_name):
                    original_publish(output, *args)
                if output.path.endswith(sink_name):
                    raise OSError("the power failed")

            pq.write_table(
                source_data.slice(part * chunk_size, chunk_size),
                source_dir / f"{part}.parquet",
            )
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="the power failed"
            ):
                patch.setattr(Output, "_publish", publish_with_failure)
                job(spark, str(data_dir), out_dir=tmp_path)
            job(spark, str(data_dir), out_dir=tmp_path)

        for part, chunk in (
            ("last", source_data.slice(2 * chunk_size)),
            ("empty", source_data.slice(0, 0)),
        ):
            pq.write_table(chunk, source_dir / f"{part}.parquet")
            result_df = job(spark, str(data_dir), out_dir=tmp_path)
        return result_df

    return run_with_failures


def test_alerts_are_deduplicated_and_rejects_are_quarantined(
    spark, hostile_data, tmp_path, follow
):
    result_df = follow(jobs.follow_alert_documents, "alert_documents", "live_alerts")
    assert_rows(
        result_df.drop("record"),
        run_sql(hostile_data, get_definition_sql("alert_flatten")),
    )
    rejects_sql = f"SELECT alert_week, user_id FROM ({get_definition_sql('alert_payload_validation')}) WHERE status = 'rejected'"
    rejects_df = Workspace(spark, tmp_path).table("live_alert_rejects").read()
    assert_rows(rejects_df.drop("payload"), run_sql(hostile_data, rejects_sql))


def test_weekly_totals_count_each_sale_exactly_once(spark, hostile_data, follow):
    result_df = follow(jobs.follow_daily_sales, "daily_sales", "live_weekly_sales")
    assert_rows(
        result_df,
        aggregate_weekly_sales(sales_with_promotions_lossless(spark, hostile_data)),
    )


def test_keeps_latest_price_and_quarantines_null_keys_and_timestamps(
    spark, hostile_data, tmp_path, follow
):
    result_df = follow(jobs.follow_assortment, "assortment", "live_prices")
    source_df = read_table(spark, hostile_data, "assortment")
    valid_df = source_df.dropna(subset=["sku_id", "store_id", "updated_ts"])
    assert_rows(result_df, get_latest_prices(valid_df))
    assert_rows(
        Workspace(spark, tmp_path).table("live_price_rejects").read(),
        source_df.exceptAll(valid_df),
    )


def test_motion_features_match_batch_result_with_late_samples(
    spark, hostile_data, follow
):
    result_df = follow(jobs.follow_tracking, "tracking", "live_motion_features")
    assert_rows(
        result_df, build_motion_features(read_table(spark, hostile_data, "tracking"))
    )


def test_batch_appends_are_compacted_and_idempotent(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 3)
    table = Workspace(spark, tmp_path).table("log")
    for batch_id in (0, 1, 1, 2, 2, 3):
        batch = batches.MicroBatch(
            spark.range(batch_id, batch_id + 1), batch_id, "the stream"
        )
        batch.append(table, batch.rows)
    assert_rows(table.read(), spark.range(4))
    assert len(table.folders()) == 2


def test_single_file_input_can_be_streamed(spark, hostile_data, tmp_path):
    result_df = jobs.follow_daily_sales(spark, hostile_data, out_dir=tmp_path)
    assert_rows(
        result_df,
        aggregate_weekly_sales(sales_with_promotions_lossless(spark, hostile_data)),
    )


def test_stream_with_lost_checkpoint_is_rejected(spark, tmp_path):
    table = Workspace(spark, tmp_path).table("log")
    batch_df = spark.range(1)
    for batch_id in (0, 1, 0):
        batches.MicroBatch(batch_df, batch_id, "the stream").append(table, batch_df)
    with pytest.raises(RuntimeError, match="another stream"):
        batches.MicroBatch(batch_df, 0, "a fresh start").append(table, batch_df)
    assert table.read().count() == 2


@pytest.fixture
def deliver(spark, tmp_path):
    """Write rows to a new source file, run the streaming job and return its current output."""

    def run_batch(job, source_name, rows):
        source_dir = Path(table_path(tmp_path, source_name))
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(source_name, rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        return job(spark, str(tmp_path), out_dir=tmp_path)

    return run_batch


def make_price(sku, updated_ts, price, **overrides):
    return {
        "sku_id": sku,
        "store_id": 1,
        "updated_ts": updated_ts,
        "run_ts": updated_ts,
        "price": price,
    } | overrides


def test_small_price_batches_do_not_rewrite_large_base_files(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 3)
    table = Workspace(spark, tmp_path).table("live_prices")
    deliver(
        jobs.follow_assortment,
        "assortment",
        [make_price(sku, "2022-05-02", sku) for sku in range(50_000)],
    )
    (initial_dir,) = table.folders()
    deliver(
        jobs.follow_assortment,
        "assortment",
        [make_price(sku, "2022-05-03", 1) for sku in range(100)],
    )
    deliver(
        jobs.follow_assortment,
        "assortment",
        [make_price(sku, "2022-05-01", 2) for sku in range(50, 150)],
    )
    tiebreak_rows = [
        make_price(0, "2022-05-03", 3),
        make_price(1, "2022-05-03", None),
        make_price(2, "2022-05-04", None),
    ]
    result_df = deliver(jobs.follow_assortment, "assortment", tiebreak_rows)

    base_dir, compacted_dir = table.folders()
    assert (
        base_dir == initial_dir
        and spark.read.parquet(compacted_dir).count() == 150
        and result_df.count() == 50_000
    )
    expected = [
        (0, money(3)),
        (1, money(1)),
        (120, money(120)),
        (2, None),
        (60, money(1)),
    ]
    assert (
        collect_sorted_rows(
            result_df.filter("sku_id IN (0, 1, 2, 60, 120)"), "sku_id", "price"
        )
        == expected
    )


def test_alert_batch_writes_only_new_records(spark, tmp_path, deliver):
    def make_document(user_id, *alerts):
        # Synthetic test payload.
        return (
            "2022-03-06",
            user_id,
            repr({"notification_count": 1, "sales_alert": list(alerts)}),
        )

    original_doc = make_document("u", {"sku_id": 7.0}, {"sku_id": 8})
    deliver(jobs.follow_alert_documents, "alert_documents", [original_doc])
    forwarded_doc = make_document(
        "v", {"sku_id": 7, "user_id": "u"}, {"sku_id": 8, "user_id": "u"}, {"sku_id": 8}
    )
    result_df = deliver(
        jobs.follow_alert_documents, "alert_documents", [original_doc, forwarded_doc]
    )
    assert collect_sorted_rows(result_df, "user_id", "sku_id") == [
        ("u", 7),
        ("u", 8),
        ("v", 8),
    ]
    assert (
        spark.read.parquet(
            Workspace(spark, tmp_path).stored("live_alerts").folders()[-1]
        ).count()
        == 2
    )


def test_late_sale_is_aggregated_into_its_event_time_week(tmp_path, deliver):
    promotions = [
        make_promotion(1, "2022-03-01", "2022-03-01"),
        make_promotion(2, "2022-03-01", "2022-03-01"),
    ]
    pq.write_table(
        make_arrow_table("promotions", promotions), table_path(tmp_path, "promotions")
    )
    deliver(
        jobs.follow_daily_sales,
        "daily_sales",
        [make_sale("2022-03-01"), make_sale("2022-06-01")],
    )
    result_df = deliver(
        jobs.follow_daily_sales,
        "daily_sales",
        [make_sale("2022-03-01"), make_sale("2022-03-02", amount=5)],
    )
    assert_rows(
        result_df,
        [(1, date(2022, 3, 6), 3, 2, 25, 20), (1, date(2022, 6, 5), 1, 0, 10, 0)],
    )


def test_late_sample_updates_features_of_next_two_samples(deliver):
    def make_samples(speeds):
        return [
            {"play": "1_1", "entity_id": "a", "step": step, "speed": speed}
            for step, speed in speeds.items()
        ]

    deliver(jobs.follow_tracking, "tracking", make_samples({1: 1.0, 3: 7.0, 4: 15.0}))
    result_df = deliver(
        jobs.follow_tracking, "tracking", make_samples({2: 3.0, 3: 7.0})
    )
    expected = [
        (1, 1.0, None, None),
        (2, 3.0, 2.0, None),
        (3, 7.0, 4.0, 2.0),
        (4, 15.0, 8.0, 4.0),
    ]
    assert_rows(result_df.select("step", "speed", "speed_d1", "speed_d2"), expected)
