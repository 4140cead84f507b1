"""Test the generic operators against brute-force references, on inputs that force multiple tasks and passes."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tests.support import assert_rows, make_df, get_physical_plan, collect_sorted_rows
from tillmark.functions.geo import EARTH_RADIUS_M
from tillmark.operators import components, frames, nearest, periods, ranking

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_first_per_key_drops_rows_before_shuffle(spark):
    result = ranking.first_per_key(
        spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], [desc("id")]
    )
    assert_rows(result, [(0, 98), (1, 99)])
    assert "Partial" in get_physical_plan(result).partition("Exchange")[2]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_splits_hot_key_when_joining_group_aggregates(spark, configure, how):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(0, 30_000, 1, 6).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS key"
    )
    joined = frames.join_skewed(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], how
    )
    assert Counter(collect_sorted_rows(joined, "count")) == {
        (10_000,): 10_000,
        (1,): 20_000,
    }
    assert "skew=true" in get_physical_plan(joined)


def test_latest_per_key_keeps_ties_and_groups_with_only_null_dates(spark):
    rows = [("a", 1), ("a", 2), ("a", 2), ("a", None), (None, None), (None, None)]
    latest = ranking.latest_per_key(
        make_df(spark, "key string, day int", rows), ["key"], "day", F.count("*")
    )
    assert_rows(latest, [("a", 2, 4)] * 2 + [(None, None, 2)] * 2)


@pytest.mark.parametrize("by_size", [False, True])
def test_ranks_across_partitions_match_brute_force(spark, by_size):
    rng = random.Random(0)
    values = [rng.choice([None, 7, rng.randrange(60)]) for _ in range(300)]
    df = make_df(spark, "v long", zip(values))
    order = ranking.descending("v")
    ranked = (
        ranking.with_size_rank(df, "v", "r")
        if by_size
        else ranking.with_rank(df, order, "r")
    )
    higher_counts = [
        sum(other is not None and (v is None or other > v) for other in values)
        for v in values
    ]
    assert_rows(ranked, [(v, 1 + count) for v, count in zip(values, higher_counts)])


def test_each_day_joins_to_highest_priority_covering_period(spark):
    rng = random.Random(0)
    base_date = date(1969, 6, 1)
    intervals = []
    for priority in range(150):
        first_day = base_date + timedelta(days=rng.randrange(1200))
        length = rng.choice([-1, 0, 1, 15, 16, 40] + [700] * (priority > 140))
        intervals.append(
            (rng.choice("ab"), first_day, first_day + timedelta(days=length), priority)
        )
    intervals += [
        ("a", base_date + timedelta(days=600), date.max, 999),
        *intervals[:20],
    ]
    days = [
        (key, base_date + timedelta(days=n))
        for key in ("a", "b", None)
        for n in range(1300)
    ] + [("a", None)]

    periods_df = make_df(
        spark, "key string, first_day date, last_day date, priority int", intervals
    )
    disjoint_periods = periods.resolve_overlaps(
        periods_df, ["key"], ranking.ascending("priority")
    )
    joined = periods.join_periods(
        make_df(spark, "key string, day date", days), disjoint_periods, ["key"], "day"
    )

    def get_expected_priority(key, day):
        return min(
            (
                p
                for k, first_day, last_day, p in intervals
                if day and k == key and first_day <= day <= last_day
            ),
            default=None,
        )

    assert_rows(
        joined, [(key, day, get_expected_priority(key, day)) for key, day in days]
    )


def _generate_graph(shape):
    rng = random.Random(1)
    ids = rng.sample(range(2**60, 2**60 + 10**6), 240)
    if shape == "path":
        return ids, list(zip(ids[:200], ids[1:201]))
    if shape == "hub":
        return (
            ids,
            [(ids[0], leaf) for leaf in ids[1:150]]
            + [(ids[200], ids[200]), (ids[201], ids[202])] * 2,
        )
    return [f"n{node_id}" for node_id in ids], [
        tuple(f"n{node_id}" for node_id in rng.sample(ids, 2)) for _ in range(150)
    ]


@pytest.mark.parametrize(
    ("shape", "edges_per_task"),
    [("path", 40), ("path", 999), ("hub", 40), ("random", 40)],
)
def test_connected_components_match_label_propagation(spark, shape, edges_per_task):
    nodes, edges = _generate_graph(shape)
    component_ids = {node: node for node in nodes}
    for _ in nodes:
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    sizes = Counter(component_ids.values())

    id_type = "string" if shape == "random" else "long"
    actual = components.with_component_aggregates(
        make_df(spark, f"id {id_type}", zip(nodes)),
        "id",
        make_df(spark, f"src {id_type}, dst {id_type}", edges),
        F.min("id"),
        F.count("*"),
        edges_per_task=edges_per_task,
    )
    assert_rows(
        actual,
        [(node, component_ids[node], sizes[component_ids[node]]) for node in nodes],
    )


def test_nodes_with_shared_value_form_star_graph(spark):
    nodes = spark.range(1000).selectExpr("id", "IF(id < 990, 'same', NULL) AS value")
    assert_rows(
        components.build_edges_by_shared_value(nodes, "id", ["value"]),
        [(0, n) for n in range(1, 990)],
    )


def _generate_points(rng, layout, count):
    if layout == "globe":
        return [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(count)]
    centres = [
        (179.99, 0.0, 0.5),
        (-180.0, 0.1, 0.01),
        (20.0, 89.0, 0.3),
        (5.0, 5.0, 1e-5),
    ]
    return [
        (rng.gauss(lon, stddev), rng.gauss(lat, stddev))
        for lon, lat, stddev in rng.choices(centres, k=count)
    ]


@pytest.mark.parametrize(
    ("layout", "count"), [("globe", 1), ("globe", 4000), ("clusters", 1500)]
)
def test_nearest_site_matches_brute_force(spark, layout, count):
    rng = random.Random(count)
    sites = _generate_points(rng, layout, count)
    sites += [sites[0]] * (count // 2)
    points = (
        _generate_points(rng, "globe", 150)
        + _generate_points(rng, "clusters", 150)
        + [sites[0], (0.0, -90.0)]
    )

    lon, lat = np.radians(sites).T
    expected = []
    for point_id, (x, y) in enumerate(np.radians(points)):
        haversine = (
            np.sin((lat - y) / 2) ** 2
            + np.cos(lat) * np.cos(y) * np.sin((lon - x) / 2) ** 2
        )
        distances_m = 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(haversine))
        expected.append(
            (point_id, int(distances_m.round(6).argmin()), float(distances_m.min()))
        )

    def make_locations_df(id_column, coords):
        invalid_coords = [(None, 0.0), (float("nan"), 0.0), (0.0, float("inf"))]
        return make_df(
            spark,
            f"{id_column} int, lon double, lat double",
            [(n, *p) for n, p in enumerate(coords + invalid_coords)],
        )

    actual = sorted(
        collect_sorted_rows(
            nearest.find_nearest_site(
                make_locations_df("point", points),
                "point",
                make_locations_df("site", sites),
                "site",
            )
        )
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-5
    )


def test_nearest_site_breaks_ties_by_lowest_id(spark):
    point = make_df(spark, "point int, lon double, lat double", [(0, 0.3, 10.0)])
    for west_id, east_id in ((1, 2), (2, 1)):
        sites = make_df(
            spark,
            "site int, lon double, lat double",
            [(west_id, 0.2, 10.0), (east_id, 0.4, 10.0)],
        )
        assert collect_sorted_rows(
            nearest.find_nearest_site(point, "point", sites, "site"), "site"
        ) == [(1,)]


def test_union_by_name_and_cast_yield_null_for_missing_or_invalid_values(spark):
    unioned = frames.union_all(
        [
            make_df(spark, "a string, b int", [("7", 1)]),
            make_df(spark, "a string", [("G",)] * 2),
        ]
    )
    assert_rows(
        frames.cast_columns(unioned, {"a": "int"}), [(7, 1), (None, None), (None, None)]
    )


def test_repartitions_only_when_scan_has_too_few_partitions(spark):
    assert "Exchange" in get_physical_plan(
        frames.repartition_if_needed(spark.range(0, 9, 1, 1), "id")
    )
    assert "Exchange" not in get_physical_plan(
        frames.repartition_if_needed(spark.range(0, 9, 1, 9), "id")
    )
