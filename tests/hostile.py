"""Small synthetic input tables with a high density of edge cases.

Columns have low cardinality, so duplicate keys and sort ties are common. Nullable columns often
contain nulls, and some rows are exact duplicates.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from itertools import combinations, product

NAN = float("nan")
SKUS = range(1, 9)
STORES = range(1, 6)
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "N/A",
    "n/a",
    "NA",
    'say "hi"',
    "back\\slash",
    "two\nlines",
    "a,b",
    "É",
    "z",
    "😀",
    "～",
]


class _RandomDataGenerator(random.Random):
    def rows(self, count, filled=(), copies=True, **columns):
        """Generate rows from each column's choices or callable. Nulls are injected except in ``filled`` columns."""

        def generate_value(name, source):
            if name not in filled and self.random() < 0.08:
                return None
            return source() if callable(source) else self.choice(source)

        rows = [
            {name: generate_value(name, source) for name, source in columns.items()}
            for _ in range(count)
        ]
        return self.with_copies(rows) if copies else rows

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows

    def keyed(self, key, ids, **columns):
        return [
            {key: row_id} | row
            for row_id, row in zip(ids, self.rows(len(ids), copies=False, **columns))
        ]

    def moment(self, day):
        return datetime.combine(
            day, self.choice([time(0), time(0), time(9), time(0, 0, 0, 1), time.max])
        )


def _date_range(start_date, count):
    return [date.fromisoformat(start_date) + timedelta(days=n) for n in range(count)]


SALE_DAYS = (
    _date_range("2021-12-30", 25)
    + _date_range("2022-10-30", 4)
    + _date_range("2022-11-28", 15)
)


def _sales(rng):
    amounts = ["0", "1.50", "1.50", "-4.25", "20", "99.99", "1234.56"]
    older_dates = (
        _date_range("2020-01-31", 3)
        + _date_range("2020-11-29", 3)
        + _date_range("2020-12-31", 2)
        + _date_range("2021-11-15", 1)
    )
    return rng.rows(
        2500,
        filled=["load_date"],
        sale_date=SALE_DAYS + older_dates,
        sku_id=[*SKUS, 99],
        store_id=[*STORES, 99],
        vendor_id=range(1, 7),
        amount=[*amounts, None],
        units=range(-1, 8),
        return_amount=["0", "0", "-1.50"],
        return_units=[0, -1],
        ly_amount=amounts,
        ly_units=range(3),
        load_date=_date_range("2022-12-09", 6),
    )


def _generate_promotions(rng):
    rows = rng.rows(
        400,
        copies=False,
        promo_id=range(1, 6),
        sku_id=SKUS[:-1],
        store_id=STORES,
        promo_price=["1", "2"],
        promo_name=EDGE_CASE_STRINGS,
        promo_type=["A", "B"],
        short_desc=EDGE_CASE_STRINGS,
        long_desc=EDGE_CASE_STRINGS,
        markdown_amount=["1", "2"],
        markdown_pct=[-5.0, 0.0, 10.0, 10.0, 25.5, 60.0, 75.0, NAN],
        effective_price=["1", "2"],
        clearance=[True, False],
        deleted=[True, False, False],
        deleted_date=SALE_DAYS[:2],
    )
    for row in rows:
        start_date = rng.choice(SALE_DAYS)
        end_dates = [
            start_date + timedelta(days=n) for n in (-1, 0, 1, 2, 3, 3, 6, 6, 9)
        ] + [date(2099, 12, 31)]
        (timestamps,) = rng.rows(
            1,
            copies=False,
            **{
                name: [rng.moment(start_date)]
                for name in ("begin_ts", "effective_begin_ts", "updated_ts")
            },
            **{
                name: list(map(rng.moment, end_dates))
                for name in ("end_ts", "effective_end_ts")
            },
        )
        row |= timestamps
    updated_rows = [
        row | {rng.choice(["long_desc", "promo_name"]): rng.choice(EDGE_CASE_STRINGS)}
        for row in rows[:80]
    ]
    return rng.with_copies(rows + updated_rows)


def _generate_promotion_changes(rng):
    """Generate several changes per key, with ``change_id`` order independent of load order."""
    rows = _generate_promotions(rng)[:150]
    rows_with_ids = zip(rng.sample(range(1000), len(rows)), rows)
    return rng.with_copies(
        [
            {"change_id": change_id, "load_no": rng.randrange(5)} | row
            for change_id, row in rows_with_ids
        ]
    )


def _generate_assortment(rng):
    run_dates = [
        date(2021, 12, 31),
        date(2022, 1, 1),
        *_date_range("2022-12-12", 3),
        date(2022, 12, 13),
        date(2022, 12, 13),
    ]
    boundary_prices = [
        "-0.5",
        "0",
        "0.004",
        "99.9949",
        "99.995",
        "100",
        "100.0049",
        "100.005",
        "109.999",
        "113.9951",
    ]
    return rng.rows(
        900,
        filled=["run_ts"],
        sku_id=range(1, 15),
        store_id=STORES,
        vendor_id=[1, 2],
        dept_id=[1, 2],
        created_date=SALE_DAYS[:2],
        channel=EDGE_CASE_STRINGS,
        status=["ACTIVE", "ACTIVE", "ACTIVE", "active", "ACTIVE ", "N/A"],
        strategy=EDGE_CASE_STRINGS,
        price=["0", "9.99", "9.99", "120"],
        previous_price=["1", "2"],
        proposed_price=lambda: rng.choice(
            [
                rng.choice(boundary_prices),
                *(f"{rng.uniform(0, upper):.4f}" for upper in (6, 140)),
            ]
        ),
        msrp=["0", "10", "12"],
        assorted=[True, True, False],
        promoted=[True, True, False],
        begin_date=_date_range("2022-12-11", 4),
        end_date=_date_range("2022-12-12", 4),
        on_hand=range(-1, 5),
        on_order=range(4),
        run_ts=lambda: rng.moment(rng.choice(run_dates)),
        updated_ts=lambda: rng.moment(rng.choice(run_dates)),
    )


def _generate_price_ladder(rng):
    approved_prices = [49, 99, 149, 497, 5000, 9997]
    prices_in_cents = [
        cents
        for cents in [*range(1, 620), 5000, *range(9990, 10000)]
        if rng.random() < 0.95
    ]
    floors = (
        (
            cents,
            max((price for price in approved_prices if price <= cents), default=None),
        )
        for cents in prices_in_cents
    )
    return [
        (f"{cents / 100:.2f}", floor_price and f"{floor_price / 100:.2f}")
        for cents, floor_price in floors
    ]


def _generate_documents(rng):
    sundays = [day.isoformat() for day in SALE_DAYS if day.isoweekday() == 7] + [
        "2021-12-05",
        "2021-12-12",
    ]

    def generate_alert():
        sku = rng.choice(SKUS)
        deviation = rng.choice([5, 6.5] if sku == 1 else [sku, float(sku), None, "7"])
        fields = {
            "sku_id": rng.choice([sku, sku, str(sku)]),
            "deviation_pct": deviation,
        }
        if rng.random() < 0.1:
            fields = {"sku_id": rng.choice([None, "x1", True, 2**70])}
        optional_fields = {
            "note": [None, *EDGE_CASE_STRINGS[5:9], "it's"],
            "alert_week": [*sundays, "2022-02-30", None],
            "Note": [[1, 2]],
        }
        fields |= {
            key: rng.choice(values)
            for key, values in optional_fields.items()
            if rng.random() < 0.2
        }
        return dict(rng.sample(list(fields.items()), len(fields)))

    def generate_payload():
        alerts = [generate_alert() for _ in range(rng.randrange(6))]
        body = {
            "notification_count": rng.randrange(3),
            "sales_alert": alerts + alerts[:1],
        }
        if rng.random() < 0.15:
            body |= rng.choice(
                [
                    {"sales_alert": ["x"]},
                    {"notification_count": 2**31},
                    {"sales_alert": {}},
                ]
            )
        text = rng.choice([repr, json.dumps])(body)
        return rng.choice([None, "", "{}", text[:-3]]) if rng.random() < 0.15 else text

    weeks = [*sundays, "2022/01/09", "2022-01-10"]
    return rng.with_copies(
        [
            (week, user, generate_payload())
            for week, user in product(weeks, ["u1", "u2", "u3", " u4", ""])
        ]
    )


def _generate_tracts(rng):
    def generate_shapes(x, y):
        corners = [(x, y), (x + 1, y), (x + 1, y), (x + 1, y + 1), (x, y + 1), (x, y)][
            :: rng.choice([1, -1])
        ]
        ring = [
            {"lon": rng.choice([lon] * 20 + [None, NAN]), "lat": lat}
            for lon, lat in corners
        ]
        square = {"dim": 2, "rings": [ring]}
        common_cases = [
            [square],
            [square, {"dim": 0, "rings": [ring[:1]]}, None],
            [{"dim": 2, "rings": [ring, []]}],
        ]
        return rng.choice(
            common_cases * 4
            + [None, [], [{"dim": 1, "rings": [ring]}], [{"dim": 2, "rings": None}]]
        )

    grid = [
        (
            f"{n:03d}",
            x + rng.random(),
            rng.choice([y + rng.random()] * 15 + [None, NAN]),
            generate_shapes(x, y),
        )
        for n, (x, y) in enumerate(product(range(-4, 5), range(-4, 5)))
    ]
    return [*grid, ("far", 179.9, 10.0, None), ("pole", 0.0, 89.99, None)]


def _generate_tracking_and_labels(rng):
    plays = ["01_001", "01_002"]
    players = ["07", "7", "12", "G"]
    steps = [-2, -1, 0, 1, 2, 3, 10, 11, 5000, 9000]
    keys = [key for key in product(plays, players, steps) if rng.random() < 0.9]
    measures = [
        "x",
        "y",
        "speed",
        "distance",
        "direction",
        "orientation",
        "acceleration",
        "sa",
    ]
    samples = rng.rows(
        len(keys),
        copies=False,
        sample_ts=lambda: datetime(2022, 9, 4)
        + timedelta(microseconds=rng.randrange(300)),
        jersey=range(5),
        **dict.fromkeys(
            measures,
            lambda: NAN if rng.random() < 0.04 else round(rng.uniform(0, 2.5), 2),
        ),
    )
    tracking = [
        dict(zip(("play", "entity_id", "step"), key)) | sample
        for key, sample in zip(keys, samples)
    ]

    labels = []
    for play, step, (entity_1, entity_2) in product(
        plays, steps, combinations(players, 2)
    ):
        label_columns = {
            "step": [step],
            "entity_1": [entity_1],
            "entity_2": [entity_2],
            "contact": [0, 0, 0, 1, 1, 2, None, None],
        }
        labels += rng.keyed(
            "contact_id", [f"{play}_{step}_{entity_1}_{entity_2}"], **label_columns
        )
    for malformed_id in [
        "",
        "01_001_1_7",
        "01_001_1_7_12_G",
        "01__1_7_12",
        "01_001_+1_7_12",
        "01_001_1234567890_7_G",
    ]:
        labels += [
            (malformed_id, None, None, None, None),
            ("9" + malformed_id, 1, "7", "12", 1),
        ]
    return rng.with_copies(tracking), labels


def generate_edge_case_tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    tracking, labels = _generate_tracking_and_labels(rng)
    return {
        "daily_sales": _sales(rng),
        "promotions": _generate_promotions(rng),
        "products": rng.rows(
            70,
            filled=["sku_id"],
            sku_id=[*SKUS[1:], *range(-3, 30)],
            description=EDGE_CASE_STRINGS + [f"item {n}" for n in range(25)],
            created_date=SALE_DAYS[:3],
            category_name=["Tools", "TOOLS"],
            **dict.fromkeys(
                [
                    "sub_subclass_id",
                    "subclass_id",
                    "category_id",
                    "class_id",
                    "dept_id",
                ],
                range(3),
            ),
        ),
        "stores": rng.keyed(
            "store_id",
            range(2, 30),
            city=["Ab", "AB", "É"],
            market_name=EDGE_CASE_STRINGS,
            division_name=["North", "North", "South"],
            status_division=["North", "North", "closed stores", "CLOSED STORES"],
            office_name=["Office"],
            lon=[-3.0, -1.0, 0.0, 2.5, -179.9, NAN],
            lat=[-3.0, 0.5, 3.0],
            **dict.fromkeys(
                ["market_id", "district_id", "region_id", "division_id", "office_id"],
                range(2),
            ),
        ),
        "vendor_users": rng.rows(
            30,
            user_id=["u1", "u2", " u4", "", "u9"],
            vendor_id=range(2, 9),
            vendor_name=["Acme", "ACME"],
            parent_id=range(3),
            parent_name=["P", "p"],
            vendor_flag=["Y", "Y", "Y", "N", "y", "Y "],
        ),
        "assortment": _generate_assortment(rng),
        "price_ladder": _generate_price_ladder(rng),
        "anomalies": rng.rows(
            500,
            filled=["grain"],
            grain=["SKU", "STORE", "STORE", "STORE", "store"],
            week_end=[date(2022, 1, 9), date(2022, 1, 16), date(2022, 12, 4)],
            week_index=[1, 1, 1, 2],
            sku_id=SKUS,
            store_id=STORES,
            units=range(9),
            deviation=[0.0, 0.0, 0.25, -0.25, 3.5, -8.0, NAN],
            consecutive_count=[1, 2, 3],
            increase=[True, False],
        ),
        "alert_documents": _generate_documents(rng),
        "tracts": _generate_tracts(rng),
        "tracking": tracking,
        "contact_labels": labels,
        "promotion_changes": _generate_promotion_changes(rng),
    }
