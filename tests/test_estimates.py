"""Tests that sketch, sample and bootstrap estimates stay within their stated error bounds."""

import random
from collections import Counter

import numpy as np
import pytest

from fareline.plans import efficiency, extracts, outliers, routes
from tests import awkward
from tests.compare import assert_rows, run_query, collect_rows
from tests.tables import ride, write_tables, zone


@pytest.fixture(params=["city", "awkward_city"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(values, estimate, probability, rank_error):
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def test_approximate_iqr_fences(spark, data_dir):
    remaining = run_query(data_dir, "SELECT trip_distance, fare_amount FROM valid")
    fences_by_column = {
        row.column_name: row
        for row in outliers.approx_iqr_fences(spark, data_dir).collect()
    }
    for column in remaining.columns:
        fence = fences_by_column[column]
        assert fence.rows_in == len(remaining)
        assert_near_rank(remaining[column], fence.q1, 0.25, 0.001)
        assert_near_rank(remaining[column], fence.q3, 0.75, 0.001)
        margin = 1.5 * (fence.q3 - fence.q1)
        assert (fence.lower_fence, fence.upper_fence) == (
            fence.q1 - margin,
            fence.q3 + margin,
        )
        remaining = remaining[
            remaining[column].between(fence.lower_fence, fence.upper_fence)
        ]
        assert fence.rows_kept == len(remaining)


def test_approximate_zone_percentiles(spark, data_dir):
    trips = run_query(
        data_dir,
        """SELECT coalesce(pickup_location_id, -99) AS id,
           fare_amount / trip_distance AS fare_per_mile,
           trip_distance / hours AS speed_mph FROM valid WHERE minutes > 1""",
    )
    estimates = (
        efficiency.approx_zone_percentiles(spark, data_dir).fillna(-99).collect()
    )
    assert {row.pickup_location_id: row.trips for row in estimates} == Counter(trips.id)
    for row in estimates:
        for metric in ("fare_per_mile", "speed_mph"):
            values = trips[metric][trips.id == row.pickup_location_id]
            assert_near_rank(values, row[f"{metric}_p50"], 0.5, 0.01)
            assert_near_rank(values, row[f"{metric}_p95"], 0.95, 0.01)


def test_approximate_distinct_routes(spark, data_dir):
    exact_counts = run_query(
        data_dir,
        """SELECT grain, date_trunc(grain, pickup_date)::DATE::VARCHAR, count(*),
           count(DISTINCT (pickup_location_id, dropoff_location_id))
           FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM valid)
           WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL GROUP BY ALL""",
    )
    estimates = collect_rows(routes.approx_distinct_routes(spark, data_dir))
    estimates_by_period = {
        (grain, str(start)): metrics for grain, start, *metrics in estimates
    }
    assert len(estimates) == len(exact_counts)
    for grain, start, trip_count, route_count in exact_counts.values:
        assert estimates_by_period[grain, start] == [
            trip_count,
            pytest.approx(route_count, rel=0.05, abs=2),
        ]


def test_heavy_hitter_routes(spark, data_dir):
    pairs = run_query(
        data_dir, "SELECT pickup_location_id, dropoff_location_id FROM valid"
    ).dropna()
    counts = Counter(map(tuple, pairs.astype(int).values.tolist()))
    heavy_hitters = [
        (*route, n, len(pairs)) for route, n in counts.items() if 500 * n >= len(pairs)
    ]
    assert_rows(routes.approx_heavy_routes(spark, data_dir), heavy_hitters)


def test_sample_covers_all_strata_and_preserves_time_distribution(spark, data_dir):
    trips = run_query(
        data_dir,
        "SELECT trip_id, coalesce(pickup_location_id, -99) AS id, pickup_datetime FROM valid_once",
    )
    sample = extracts.stratified_trip_sample(spark, data_dir).fillna(-99).toPandas()
    assert sample.trip_id.is_unique and sample.trip_id.isin(trips.trip_id).all()
    quotas = {stratum: min(size, 50) for stratum, size in Counter(trips.id).items()}
    assert Counter(sample.pickup_location_id) == quotas
    assert sample.weight.sum() == pytest.approx(len(trips))
    tolerance = max(0.05, 2.5 * np.linalg.norm(sample.weight) / len(trips))
    for cutoff in trips.pickup_datetime.quantile(np.linspace(0, 1, 50)):
        estimate = sample.weight[sample.pickup_datetime < cutoff].sum() / len(trips)
        assert estimate == pytest.approx(
            (trips.pickup_datetime < cutoff).mean(), abs=tolerance
        )


def test_sample_depends_on_seed_but_not_row_order(spark, awkward_city, tmp_path):
    sampled_rows = collect_rows(extracts.stratified_trip_sample(spark, awkward_city))
    reordered_dir = write_tables(
        tmp_path, trips=awkward.generate_tables()["trips"][::-1]
    )
    assert_rows(extracts.stratified_trip_sample(spark, reordered_dir), sampled_rows)
    assert set(
        collect_rows(extracts.stratified_trip_sample(spark, reordered_dir, seed=1))
    ) != set(sampled_rows)


def test_rank_stability_matches_per_trip_bootstrap(spark, tmp_path):
    fare_rng = random.Random(1)
    fares = {
        n: [fare_rng.randrange(8, 13) for _ in range(fare_rng.choice([2, 5, 40]))]
        for n in range(15)
    }
    fares |= {15: [13], 16: [13] * 3}
    trips = [
        ride(100 * n + fare, fare=fare, location=n) for n in fares for fare in fares[n]
    ]
    data_dir = write_tables(
        tmp_path,
        trips=[*trips, ride(1, location=None), ride(2, seconds=60), ride(3, fare=None)],
        zone_lookup=[zone(n, "North", str(n)) for n in fares],
    )

    bootstrap_rng = np.random.default_rng(2)
    means = []
    for values in fares.values():
        weights = bootstrap_rng.poisson(1, (20_000, len(values)))
        means.append(weights @ values / np.maximum(weights.sum(axis=1), 1))
    means = np.array(means)
    stability_df = efficiency.zone_rank_stability(spark, data_dir)
    stability_by_zone = {int(row.zone): row for row in stability_df.collect()}
    assert stability_by_zone.keys() == fares.keys()
    for n, values in fares.items():
        expected_share = ((means[n] > 0) & ((means > means[n]).sum(axis=0) < 10)).mean()
        assert stability_by_zone[n][2:4] == (
            len(values),
            pytest.approx(np.mean(values) / 2),
        )
        assert stability_by_zone[n].top_ten_share == pytest.approx(
            expected_share, abs=0.12
        )
