"""Sales and promotion test data small enough to verify by hand."""

from tests.support import write_tables


def make_sale(day, sku=1, **overrides):
    return {
        "sale_date": day,
        "sku_id": sku,
        "store_id": 1,
        "vendor_id": 1,
        "amount": 10,
        "load_date": day,
    } | overrides


def make_promotion(id, begin, end, markdown=10.0, sku=1, **overrides):
    period = {"begin_ts": begin, "end_ts": end, "effective_end_ts": end}
    return (
        {"promo_id": id, "sku_id": sku, "store_id": 1, "markdown_pct": markdown}
        | period
        | overrides
    )


def write_four_week_dataset(data_dir, amount=10):
    """Write a single-SKU dataset with one week for each combination of promoted and alerted."""
    # Synthetic alert payload.
    payload = (
        "{'notification_count': 1, 'sales_alert': [{'sku_id': 1, 'deviation_pct': 50}]}"
    )
    return write_tables(
        data_dir,
        daily_sales=[
            make_sale(f"2022-03-{day:02d}", amount=amount * n)
            for day, n in ((1, 3), (8, 3), (15, 1), (22, 1))
        ],
        promotions=[make_promotion(1, "2022-03-01", "2022-03-08")],
        vendor_users=[
            {"user_id": user, "vendor_id": 1, "vendor_flag": "Y"} for user in "uv"
        ],
        alert_documents=[
            (week, user, payload)
            for week in ("2022-03-06", "2022-03-20")
            for user in "uv"
        ],
    )
