"""Test jobs against hand-computed results, including ties, nulls and duplicates."""

import math
from datetime import date

import pytest

from tests.examples import write_four_week_dataset, make_promotion, make_sale
from tests.support import assert_rows, collect_sorted_rows, write_tables
from tillmark.cli import JOBS

TODAY = date(2022, 12, 13)
YESTERDAY = date(2022, 12, 12)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs a job on them."""
    return lambda name, options=None, **tables: JOBS[name](
        spark, write_tables(tmp_path, **tables), **(options or {})
    )


def make_assortment_row(sku, store, price=None, **overrides):
    times = {
        "updated_ts": f"{TODAY} 23:59:59",
        "run_ts": f"{TODAY} 01:00:00",
        "begin_date": TODAY,
        "end_date": TODAY,
    }
    flags = {"status": "ACTIVE", "assorted": True, "promoted": True}
    return (
        {"sku_id": sku, "store_id": store, "price": price} | times | flags | overrides
    )


def test_reconciliation_accounts_for_invalid_duplicate_and_deleted_rows(run):
    sales = [make_sale("2022-03-01")] * 2 + [
        make_sale("2022-03-02"),
        make_sale("2022-03-03", amount=None),
        make_sale("2022-01-01"),
    ]
    sales += [
        make_sale("2022-03-01", None, amount=7),
        make_sale("2022-03-01", 2, amount=None),
    ]
    promotions = [make_promotion(1, "2022-03-02", "2022-03-02", deleted=True)]
    assert_rows(
        run("promo_stage_reconciliation", daily_sales=sales, promotions=promotions),
        [
            (1, 4, 3, 1, 1, 1, 1, 30, 10, 10, True),
            (2, 1, 0, 0, 0, 0, 0, None, None, None, True),
            (None, 1, 1, 0, 0, 1, 1, 7, 7, 7, True),
        ],
    )


def test_promotions_explain_half_of_alert_weeks(spark, tmp_path):
    assert_rows(
        JOBS["alerts_explained_by_promotions"](
            spark, write_four_week_dataset(tmp_path)
        ),
        [(1, 1, 1, 1, 1, 0.5, 0.5, 1.0)],
    )


def test_anomaly_attribution_counts_store_with_multiple_promoted_days_once(run):
    week = {"week_end": "2022-03-06", "week_index": 5, "increase": True}
    anomalies = [
        week | {"grain": "SKU", "sku_id": sku, "consecutive_count": 2}
        for sku in (1, 2, 3)
    ]
    anomalies += [
        week
        | {"grain": "STORE", "sku_id": sku, "store_id": store, "deviation": deviation}
        for sku, store, deviation in [(1, 1, 30), (1, 2, 10), (2, 1, 5), (3, 1, 0)]
    ]
    sales = [make_sale("2022-03-01"), make_sale("2022-03-02")]
    promotions = [make_promotion(1, "2022-03-01", "2022-03-06")]
    assert_rows(
        run(
            "anomalies_explained_by_promotions",
            anomalies=anomalies,
            daily_sales=sales,
            promotions=promotions,
        ),
        [
            (date(2022, 3, 6), 5, *metrics)
            for metrics in [(1, 2, 1, 75.0), (2, 1, 0, 0.0), (3, 1, 0, None)]
        ],
    )


def test_overview_and_correlation_matrix_exclude_nulls_pairwise(run):
    daily_metrics = [(1, 10, 3), (2, 20, None), (3, 60, 1), (4, 5, 1)]
    tables = {
        "daily_sales": [
            make_sale(f"2022-03-0{day}", amount=amount, units=units)
            for day, amount, units in daily_metrics
        ]
        + [make_sale("2022-03-01", 2), make_sale("2022-03-01", None, store_id=None)],
        "promotions": [
            make_promotion(day, f"2022-03-0{day}", f"2022-03-0{day}", 10.0 * day)
            for day in (1, 2, 3)
        ]
        + [make_promotion(9, "2022-03-01", "2022-03-01", None, sku=2)],
    }
    assert_rows(run("promo_overview", **tables), [(6, 2, 1, 4, 2, 4 / 6, 20.0, 1, 0.5)])
    matrix = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(run("markdown_correlation_matrix", **tables))
    }
    assert len(matrix) == 18 and all(
        matrix[subset, b, a] == pytest.approx(cell)
        for (subset, a, b), cell in matrix.items()
    )
    assert matrix["all", "markdown_pct", "amount"] == pytest.approx(
        (3, 500 / math.sqrt(200 * 1400))
    )
    assert matrix["all", "amount", "units"] == pytest.approx(
        (3, -30 / math.sqrt(1850 * 8 / 3))
    )
    assert matrix["promoted", "amount", "units"] == pytest.approx((2, -1))
    assert matrix["promoted", "amount", "amount"] == (4, 1)


def test_alert_key_census_counts_duplicate_alerts_but_deduplicates_documents(run):
    def make_document(user, *alerts):
        # Synthetic test payload.
        return (
            "2022-03-06",
            user,
            repr({"notification_count": 9, "sales_alert": list(alerts)}),
        )

    duplicate_doc = make_document("u", {"a": 1}, {"a": 1}, {"A": {"nested": 1}})
    documents = [
        duplicate_doc,
        duplicate_doc,
        make_document("v", {"a": None}),
        make_document("w", {"a": 1}, "no dict"),
    ]
    assert_rows(
        run("alert_key_census", alert_documents=documents),
        [("a", 3, 2, 2, 0.75), ("A", 1, 1, 1, 0.25)],
    )


def test_yoy_growth_by_category_and_market(run):
    sales = [
        make_sale("2020-02-01", amount=30, ly_amount=20),
        make_sale("2020-11-30", 2, store_id=2, ly_amount=0),
        make_sale("2020-06-01", None, store_id=9),
        make_sale("2020-12-01", amount=999),
    ]
    versions = [(1, "2020-01-01", 7, "new")] * 2 + [
        (1, "2019-01-01", 6, "old"),
        (2, None, 7, "New"),
    ]
    products = [
        dict(zip(["sku_id", "created_date", "category_id", "category_name"], row))
        for row in versions
    ]
    unmatched_row = (None, None, 10, None, None)
    assert_rows(
        run("yoy_by_category", daily_sales=sales, products=products),
        [(7, "new", 60, 40, 0.5), (7, "New", 10, 0, 0.0), unmatched_row],
    )
    stores = [
        {
            "store_id": n,
            "market_id": 3,
            "market_name": "m",
            "status_division": "CLOSED STORES",
        }
        for n in (1, 2)
    ]
    assert_rows(
        run("yoy_by_market", daily_sales=sales, stores=stores),
        [(3, "m", 40, 20, 1.0), unmatched_row],
    )


def test_price_spread_uses_only_active_rows_updated_today(run):
    rows = [
        make_assortment_row(1, 1, 5),
        make_assortment_row(1, 1, 5),
        make_assortment_row(1, None, 7),
        make_assortment_row(None, 1),
    ]
    rows += [
        make_assortment_row(1, 2, 1, status="active"),
        make_assortment_row(1, 3, 9, updated_ts=YESTERDAY),
    ]
    assert_rows(
        run("current_price_spread", assortment=rows),
        [(1, 1, 2, 5, 7, True), (None, 1, 0, None, None, False)],
    )


def test_regional_pricing_reports_highest_level_with_uniform_price(run):
    regions = [(1, 1), (1, 1), (1, 2), (2, 3)]
    stores = [
        {"store_id": n, "division_id": region[0], "market_id": region[1]}
        for n, region in enumerate(regions)
    ]
    prices_by_sku = {
        1: [5, 5, 5, 5],
        2: [5, 5, 5, 6],
        3: [5, 5, 6, None],
        4: [5, 6, 5, 5],
    }
    rows = [
        make_assortment_row(sku, store, price)
        for sku, prices in prices_by_sku.items()
        for store, price in enumerate(prices)
    ]
    assert_rows(
        run(
            "regional_pricing",
            assortment=[*rows, make_assortment_row(1, 99, 1)],
            stores=stores,
        ),
        [
            (1, "chain", 5, 5),
            (2, "division", 5, 6),
            (3, "market", 5, 6),
            (4, "store", 5, 6),
        ],
    )


def test_current_msrp_counts_versions_and_keeps_zero_prices(run):
    rows = [
        make_assortment_row(1, None, msrp=0, status=None),
        make_assortment_row(1, None, msrp=5),
        make_assortment_row(1, None, msrp=5),
        make_assortment_row(2, 1, msrp=8),
    ]
    rows += [
        make_assortment_row(2, 1),
        make_assortment_row(2, 1, msrp=9, end_date=YESTERDAY),
        make_assortment_row(2, 1, msrp=9, begin_date=None),
    ]
    expected = [(1, None, 0, 2), (1, None, 5, 2), (2, 1, 8, 1)]
    assert_rows(
        run("current_msrp", assortment=rows),
        [(*row[:3], TODAY, TODAY, row[3]) for row in expected],
    )


def test_active_promotions_keeps_duplicates_and_counts_non_null_skus(run):
    rows = [make_assortment_row(1, 1, 4, previous_price=5)] * 2 + [
        make_assortment_row(None, 1),
        make_assortment_row(2, 1, assorted=None),
    ]
    rows += [
        make_assortment_row(3, 1, promoted=False),
        make_assortment_row(4, 1, run_ts=YESTERDAY),
        make_assortment_row(5, 1, end_date=None),
    ]
    expected = [(1, 1, "ACTIVE", None, 4, 5)] * 2 + [
        (None, 1, "ACTIVE", None, None, None)
    ]
    assert_rows(
        run("active_promotions", assortment=rows),
        [(*row, TODAY, TODAY, 1) for row in expected],
    )


def test_order_to_stock_ratio_averages_row_level_ratios(run):
    inventory = [(1, 1, 2), (1, 1, 2), (1, 8, -2), (1, 5, 0), (None, None, 3)]
    rows = [
        make_assortment_row(sku, 1, on_order=on_order, on_hand=on_hand)
        for sku, on_order, on_hand in inventory
    ]
    rows.append(
        make_assortment_row(1, 1, on_order=9, on_hand=1, run_ts="2021-12-31 23:59:59")
    )
    assert_rows(
        run("order_to_stock_ratio", assortment=rows), [(1, -1.0, 3), (None, None, 0)]
    )


def test_hierarchy_levels_and_links_report_vendor_with_two_parents(run):
    users = [
        {"vendor_id": vendor, "parent_id": parent}
        for vendor, parent in [(1, 8), (1, 8), (1, 9), (2, None)]
    ]
    levels = collect_sorted_rows(run("hierarchy_levels", vendor_users=users))
    assert len(levels) == 14 and ("store", 5, "division_id", 0, 0) in levels
    assert levels[-2:] == [
        ("vendor", 1, "vendor_id", 2, 0),
        ("vendor", 2, "parent_id", 2, 1),
    ]
    links_df = run("hierarchy_links", vendor_users=users)
    assert_rows(
        links_df,
        [("vendor", "vendor_id", 1, "parent_id", parent, 2) for parent in (8, 9)],
    )


def test_office_market_lists_are_sorted_by_code_point(run):
    markets = ["é", "a", 'Z "1"', "a", None]
    stores = [
        {"store_id": n, "office_id": 1, "office_name": "o", "market_name": m}
        for n, m in enumerate(markets)
    ]
    assert_rows(
        run(
            "office_market_lists",
            stores=[*stores, {"store_id": 9, "division_name": "d"}],
        ),
        [
            (
                1,
                "Division2",
                None,
                "Buying_Office",
                "o",
                "Market",
                '["Z \\"1\\"","a","é"]',
            ),
            (None, "Division2", "d", "Buying_Office", None, "Market", "[]"),
        ],
    )


def test_latest_product_versions_keeps_ties_and_ranks_null_dates_last(run):
    versions = [
        (1, TODAY, 5),
        (1, TODAY, 5),
        (1, TODAY, 6),
        (1, YESTERDAY, 7),
        (1, None, 8),
        (2, None, None),
    ]
    products = [
        dict(zip(["sku_id", "created_date", "category_id"], row)) for row in versions
    ]
    expected = [(1, None, TODAY, category, None, 3, 2) for category in (5, 5, 6)] + [
        (2, None, None, None, None, 1, 0)
    ]
    assert_rows(run("latest_product_versions", products=products), expected)


def test_sku_identity_groups_match_descriptions_transitively_across_passes(run):
    chain = [
        (sku, f"name {sku + offset}", None) for sku in range(1, 7) for offset in (0, 1)
    ]
    extra_rows = [
        (4, "x", TODAY),
        (3, "y", TODAY),
        (7, "N/A", None),
        (8, "N/A", None),
        (9, "Name 2", None),
    ]
    products = [
        dict(zip(["sku_id", "description", "created_date"], row))
        for row in chain + extra_rows
    ]
    assert_rows(
        run("sku_identity_groups", {"edges_per_task": 2}, products=products),
        [(sku, 1, 6, 3) for sku in range(1, 7)]
        + [(sku, sku, 1, sku) for sku in (7, 8, 9)],
    )


def make_square_tract(tract_id, x, y):
    corners = [
        {"lon": float(x + dx), "lat": float(y + dy)}
        for dx, dy in [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    ]
    shapes = [{"dim": 1, "rings": [corners[:2]]}, None, {"dim": 2, "rings": [corners]}]
    return {"tract_id": tract_id, "lon": x + 0.5, "lat": y + 0.5, "shapes": shapes}


def store(store_id, lon, office_id, division="d", status="d"):
    coordinates = {"lon": lon, "lat": 0.5}
    return {
        "store_id": store_id,
        "office_id": office_id,
        "division_name": division,
        "status_division": status,
    } | coordinates


def test_store_territories_emits_row_per_office_division_and_keeps_unmatched_tracts(
    run,
):
    tracts = [make_square_tract("01", 0, 0), {"tract_id": "02"}]
    stores = [
        store(1, 0.5, 7, status="CLOSED STORES"),
        store(2, 2.0, 8),
        store(3, 50.0, 8, "e"),
    ]
    outline = [tracts[0]["shapes"][2]["rings"]]
    territories_df = run("store_territories", tracts=tracts, stores=stores)
    assert_rows(
        collect_sorted_rows(
            territories_df, "tract_id", "office_id", "parent_value", "outline"
        ),
        [("01", 8, "d", outline), ("01", 8, "e", outline), ("02", None, None, None)],
    )


def test_contiguous_areas_require_shared_edge_and_same_office_across_passes(run):
    tracts = [make_square_tract(f"0{x}", x, 0) for x in range(7)] + [
        make_square_tract("10", -1, 1)
    ]
    stores = [store(1, 3.0, 7), store(2, 7.0, 8)]
    assert_rows(
        run(
            "territory_contiguous_areas",
            {"edges_per_task": 2},
            tracts=tracts,
            stores=stores,
        ),
        [(f"0{x}", 7, "00", 5) for x in range(5)]
        + [("05", 8, "05", 2), ("06", 8, "05", 2), ("10", 7, "10", 1)],
    )


def sample(entity_id, step, second):
    return {
        "play": "1_01",
        "entity_id": entity_id,
        "step": step,
        "sample_ts": second and f"{TODAY} 00:00:0{second}",
    }


def test_tracking_integrity_check_reports_only_duplicates_and_invalid_timestamps(run):
    trajectories = {
        "sound": [(1, 1), (2, 2)],
        "copy": [(1, 1)] * 2,
        "stuck": [(1, 1), (2, 1)],
        "blank": [(1, None)],
    }
    samples = [
        sample(entity_id, *step)
        for entity_id, steps in trajectories.items()
        for step in steps
    ]
    expected = [
        ("copy", 2, 1, 1, True, False),
        ("stuck", 2, 2, 1, False, True),
        ("blank", 1, 1, 0, False, True),
    ]
    assert_rows(
        run("tracking_integrity_check", tracking=samples),
        [("1_01", *row) for row in expected],
    )


def test_untracked_players_lists_each_missing_player_and_excludes_ground(run):
    labels = [
        {"contact_id": contact_id}
        for contact_id in (
            "1_01_5_10_20",
            "1_01_6_10_20",
            "1_01_5_10_G",
            "1_01_6_10_G",
            "broken",
        )
    ]
    missing = [
        ("5_10_20", 2, "20"),
        ("6_10_20", 1, "10"),
        ("6_10_20", 2, "20"),
        ("6_10_G", 1, "10"),
    ]
    assert_rows(
        run(
            "untracked_players", tracking=[sample("10", 5, None)], contact_labels=labels
        ),
        [
            (f"1_01_{suffix}", player, "1_01", int(suffix[0]), entity_id)
            for suffix, player, entity_id in missing
        ],
    )
