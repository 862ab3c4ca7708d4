"""Test the iterative jobs against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product
from statistics import median

import numpy as np
import pytest

from fareline.graphs.components import connected_components
from fareline.plans import routes
from fareline.plans.duplicates import near_duplicate_groups
from fareline.plans.outliers import iqr_until_stable
from tests.compare import assert_rows, run_query, collect_rows
from tests.tables import to_datetime, ride, write_tables, zone


def make_trips_from_legs(legs):
    """Build one trip for each (pickup location, dropoff location, seconds) tuple."""
    return [
        ride(trip_id, seconds=seconds, location=source, dropoff_location_id=target)
        for trip_id, (source, target, seconds) in enumerate(legs)
    ]


def test_pagerank_matches_exact_solution(spark, tmp_path):
    rng = random.Random(1)
    edges = [(rng.choice([0, 0, 0, 1, 2, 3]), rng.randrange(8)) for _ in range(60)]
    edges += [(8, 9), (9, 8), (10, 10), (11, 0)]
    trips = make_trips_from_legs(
        [(*edge, 600) for edge in edges] + [(None, 1, 600), (12, 1, -5)]
    )

    transitions = np.zeros((12, 12))
    for edge, count in Counter(edges).items():
        transitions[edge] = count
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(12) - 0.85 * transitions.T, np.full(12, 0.15 / 12)
    )
    actual = routes.zone_flow_pagerank(spark, write_tables(tmp_path, trips=trips))
    assert_rows(actual, enumerate(expected))


def test_fastest_paths_match_floyd_warshall(spark, tmp_path):
    rng = random.Random(2)
    legs = [
        (
            rng.randrange(7),
            rng.randrange(7),
            rng.choice([60, 100.1, 200.2, 300.3, 2000]),
        )
        for _ in range(170)
    ]
    chain_legs = [(n, n + 1, 61) for n in range(6, 11)]
    tied_legs = [(20, 21, 100.1), (21, 22, 200.2), (20, 22, 300.3), (None, 20, 100)]
    legs += 3 * (chain_legs + tied_legs)

    durations = defaultdict(list)
    for source, target, seconds in legs:
        if source not in (None, target) and seconds > 60:
            durations[source, target].append(round(seconds * 10))
    best = {
        route: (median(tenths), 1)
        for route, tenths in durations.items()
        if len(tenths) >= 3
    }
    for via, a, b in product(range(23), repeat=3):
        if a != b and (a, via) in best and (via, b) in best:
            candidate = tuple(map(sum, zip(best[a, via], best[via, b], strict=True)))
            best[a, b] = min(candidate, best.get((a, b), candidate))

    actual = routes.zone_fastest_paths(
        spark, write_tables(tmp_path, trips=make_trips_from_legs(legs))
    )
    assert_rows(
        actual, [(*route, tenths / 10, hops) for route, (tenths, hops) in best.items()]
    )


def modularity(edges, community):
    internal_fraction = sum(community[a] == community[b] for a, b in edges) / len(edges)
    degrees = Counter(community[node] for edge in edges for node in edge)
    return internal_fraction - sum(
        (degree / (2 * len(edges))) ** 2 for degree in degrees.values()
    )


def test_detects_communities_spanning_boroughs(spark, tmp_path):
    rng = random.Random(3)
    areas = [range(0, 6), range(6, 12), range(12, 18)]
    edges = [tuple(rng.sample(rng.choice(areas), 2)) for _ in range(400)]
    edges += [tuple(rng.sample(range(18), 2)) for _ in range(40)]
    boroughs = ["North", "N/A", None, "South", ""]
    data_dir = write_tables(
        tmp_path,
        trips=make_trips_from_legs(
            [(*edge, 600) for edge in [*edges, (1, 1), (1, 99), (None, 2)]]
        ),
        zone_lookup=[zone(n, boroughs[n // 4], str(n)) for n in range(20)],
    )
    true_labels = {node: area[0] for area in areas for node in area}
    expected = [
        (node, area, modularity(edges, true_labels))
        for node, area in true_labels.items()
    ]
    assert_rows(routes.zone_flow_communities(spark, data_dir), expected)


def test_community_modularity_is_locally_optimal(spark, small_city):
    edges = run_query(
        small_city,
        """SELECT a.locationid AS a, b.locationid AS b FROM valid
           JOIN zones a ON a.locationid = pickup_location_id
           JOIN zones b ON b.locationid = dropoff_location_id AND a.locationid <> b.locationid""",
    ).values.tolist()
    boroughs = dict(
        run_query(small_city, "SELECT locationid, borough FROM zone_lookup").values
    )
    rows = collect_rows(routes.zone_flow_communities(spark, small_city))
    labels = {node: community for node, community, _ in rows}
    score = modularity(edges, labels)
    assert rows[0][2] == pytest.approx(score) and score >= modularity(edges, boroughs)
    for node, community in product(labels, set(labels.values())):
        assert modularity(edges, labels | {node: community}) <= score + 0.001


def test_connected_components_on_long_shuffled_chain(spark):
    nodes = random.Random(4).sample(range(10, 310), 300)
    edges = [*zip(nodes, nodes[1:], strict=False), (1, 2), (2, 1), (3, 3)]
    actual = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    assert_rows(actual, [(node, 10) for node in range(11, 310)] + [(2, 1)])


def test_connected_components_with_low_middle_and_high_hub_ids(spark, as_if_large):
    hubs = {0: range(1, 400), 600: range(400, 800), 1199: range(800, 1199)}
    edges = [(hub, node) for hub, nodes in hubs.items() for node in nodes] + [
        (399, 1000)
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    expected = [
        (node, 400 if 400 < node < 800 else 0) for node in range(1, 1200) if node != 400
    ]
    assert_rows(actual, expected)


def test_near_duplicates_match_pairwise_comparison(spark, tmp_path, either_size):
    rng = random.Random(5)

    def random_offset():
        seconds = rng.randrange(0, 600, 20)
        return timedelta(seconds=seconds, microseconds=rng.choice([0, 0, 1]))

    start = to_datetime("2022-05-31 23:55")
    trips = [
        ride(
            trip_id,
            start + random_offset(),
            dropoff_datetime=start + timedelta(minutes=20) + random_offset(),
            vendor_id=rng.choice([*range(8), None]),
        )
        for trip_id in range(350)
    ]
    trips += [
        trips[0] | {"trip_id": trip_id, "vendor_id": 0} for trip_id in range(350, 500)
    ]

    groups = {trip["trip_id"]: {trip["trip_id"]} for trip in trips}
    for a, b in combinations(trips, 2):
        gaps = [
            abs(a[column] - b[column])
            for column in ("pickup_datetime", "dropoff_datetime")
        ]
        if a["vendor_id"] == b["vendor_id"] is not None and max(gaps) <= timedelta(
            seconds=60
        ):
            merged = groups[a["trip_id"]] | groups[b["trip_id"]]
            groups.update(dict.fromkeys(merged, merged))
    expected = [
        (n, min(group), len(group)) for n, group in groups.items() if len(group) > 1
    ]
    actual = near_duplicate_groups(
        spark, write_tables(tmp_path, trips=trips + trips[:200])
    )
    assert_rows(actual, expected)


def test_iterative_outlier_removal_matches_pandas(spark, tmp_path):
    rng = random.Random(6)
    amounts = [
        [round(8 * rng.lognormvariate(1, 0.7)) / 8 for _ in range(2)]
        for _ in range(200)
    ]
    trips = [
        ride(n, distance=distance, fare=fare)
        for n, (distance, fare) in enumerate(amounts)
    ]
    data_dir = write_tables(
        tmp_path, trips=trips + trips[:30] + [ride(999, fare=float("nan"))]
    )

    inliers = run_query(data_dir, "SELECT trip_distance, fare_amount FROM valid")
    expected = []
    while not expected or expected[-1][1] != expected[-1][2]:
        rows_in, upper_bounds = len(inliers), []
        for column in inliers.columns:
            q1, q3 = inliers[column].quantile([0.25, 0.75])
            upper_bounds.append(q3 + 1.5 * (q3 - q1))
            inliers = inliers[
                inliers[column].between(q1 - 1.5 * (q3 - q1), upper_bounds[-1])
            ]
        expected.append(
            (
                len(expected) + 1,
                rows_in,
                len(inliers),
                *upper_bounds,
                inliers.fare_amount.sum(),
            )
        )
    assert len(expected) > 2
    assert_rows(iqr_until_stable(spark, data_dir), expected)
