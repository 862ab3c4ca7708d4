"""Test the models against exact solutions, synthetic patterns and held-out trips."""

import random
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from fareline.models.tariffs import fit_robust_monthly_tariffs
from fareline.plans import modelling
from tests import awkward
from tests.compare import assert_rows, run_query, collect_rows
from tests.tables import to_datetime, ride, make_trips_df, write_tables

PLAUSIBLE_TRIP_FILTER = (
    "minutes > 1 AND minutes <= 180 AND trip_distance < 100 AND fare_amount < 500"
)


def build_regression_inputs(trips):
    return (
        np.c_[np.ones(len(trips)), trips.trip_distance, trips.minutes],
        trips.fare_amount.values,
    )


def test_zone_tariffs_match_least_squares(spark, awkward_city):
    expected = []
    trips = run_query(
        awkward_city,
        f"SELECT * EXCLUDE (source_row) FROM valid WHERE {PLAUSIBLE_TRIP_FILTER}",
    )
    for location, group in trips.groupby("pickup_location_id"):
        if len(group) >= 30:
            coefficients, (rss,), *_ = np.linalg.lstsq(*build_regression_inputs(group))
            expected.append(
                (int(location), len(group), *coefficients, np.sqrt(rss / len(group)))
            )
    assert len(expected) > 1
    assert_rows(modelling.zone_tariff_fit(spark, awkward_city), expected)


def test_tariff_is_null_for_collinear_features(spark, tmp_path):
    trips = [
        ride(n, seconds=100 + n, distance=0.7, fare=n, location=1) for n in range(1, 31)
    ]
    trips += [
        ride(50 + n, seconds=70 * n, distance=0.3 * n, location=2) for n in range(1, 31)
    ]
    actual = modelling.zone_tariff_fit(spark, write_tables(tmp_path, trips=trips))
    assert_rows(actual, [(location, 30, None, None, None, None) for location in (1, 2)])


def test_robust_tariffs_minimize_absolute_error(spark, tmp_path):
    rng = random.Random(1)
    trips = [ride(n, "2022-05-05") for n in range(30)]
    for month, size, outlier_rate in [
        (1, 40, 0.0),
        (2, 40, 0.15),
        (3, 30, 0.4),
        (4, 29, 0.0),
    ]:
        for _ in range(size):
            miles = rng.randrange(5, 150) / 10
            minutes = rng.randrange(3, 50)
            is_outlier = rng.random() < outlier_rate
            fare = (
                rng.choice([1, 52, 400])
                if is_outlier
                else month + 2.5 * miles + 0.5 * minutes
            )
            trips.append(
                ride(len(trips), f"2022-0{month}-09", 60 * minutes, miles, fare)
            )
    data_dir = write_tables(
        tmp_path, trips=[*trips, ride(999, fare=None), ride(998, seconds=60)]
    )

    fits = modelling.robust_tariff_fit(spark, data_dir).collect()
    assert {row.pickup_month.month: row.trips for row in fits} == {
        1: 40,
        2: 40,
        3: 30,
        5: 30,
    }
    for month, _, *coefficients, mae in fits:
        features, fares = build_regression_inputs(
            run_query(
                data_dir,
                f"SELECT * FROM valid WHERE {PLAUSIBLE_TRIP_FILTER} AND pickup_month = '{month}'",
            )
        )
        # At least one optimal L1 fit passes through three trips, so checking all triples suffices.
        triples = np.array(list(combinations(range(len(fares)), 3)))
        candidates = (np.linalg.pinv(features[triples]) @ fares[triples][..., None])[
            ..., 0
        ]
        min_mae = np.abs(fares - candidates @ features.T).mean(axis=1).min()
        assert mae == pytest.approx(
            np.abs(fares - features @ coefficients).mean(), abs=1e-9
        )
        assert mae <= min_mae + max(0.01 * min_mae, 0.001)


def test_duration_model_beats_constant_speed_baseline_on_holdout(spark, either_city):
    trips = run_query(
        either_city,
        f"SELECT * EXCLUDE (source_row) FROM valid_once WHERE {PLAUSIBLE_TRIP_FILTER}",
    )
    is_holdout = trips.pickup_datetime >= "2022-11-01"
    minutes_per_mile = (trips.minutes / trips.trip_distance)[~is_holdout].median()
    baseline_mae = (
        (trips.minutes - minutes_per_mile * trips.trip_distance)[is_holdout]
        .abs()
        .mean()
    )
    scored = modelling.trip_duration_model(spark, either_city).toPandas()
    assert sorted(scored.trip_id) == sorted(trips.trip_id[is_holdout])
    assert (
        scored.actual_minutes - scored.predicted_minutes
    ).abs().mean() <= 0.45 * baseline_mae


def test_duration_model_has_no_target_leakage(spark, tmp_path):
    same_feature_trips = [
        ride(9000, "2022-12-01", 300, fare=5, location=77, dropoff_location_id=None),
        ride(9001, "2022-12-01", 9000, fare=90, location=77, dropoff_location_id=None),
    ]
    data_dir = write_tables(
        tmp_path, trips=awkward.generate_tables()["trips"] + same_feature_trips
    )
    scored = (
        modelling.trip_duration_model(spark, data_dir).toPandas().set_index("trip_id")
    )
    assert scored.predicted_minutes.between(1, 180).all()
    assert scored.predicted_minutes[9000] == scored.predicted_minutes[9001]


def compute_roc_auc(scores, is_positive):
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_reject_risk_auc_and_calibration_on_holdout(spark, city):
    scored = modelling.reject_risk_model(spark, city).toPandas()
    labels = run_query(
        city,
        """SELECT DISTINCT trip_id, trip_id NOT IN (SELECT trip_id FROM valid) FROM raw
           WHERE pickup_date >= '2022-11-01'""",
    )
    assert_rows(scored[["trip_id", "rejected"]].values.tolist(), labels.values.tolist())
    assert compute_roc_auc(scored.risk, scored.rejected) >= 0.7
    assert scored.risk.mean() == pytest.approx(scored.rejected.mean(), rel=0.3)


def test_reject_risk_auc_is_comparable_to_vendor_and_flag_baseline(spark, either_city):
    rates = run_query(
        either_city,
        """SELECT trip_id, coalesce(
               avg(past) OVER (PARTITION BY vendor_id, store_and_fwd_flag), avg(past) OVER ()
           ) AS rate
           FROM (
               SELECT DISTINCT trip_id, vendor_id, store_and_fwd_flag, if(
                   pickup_date < '2022-11-01', trip_id NOT IN (SELECT trip_id FROM valid), NULL
               )::INTEGER AS past FROM raw
           )""",
    )
    scored = modelling.reject_risk_model(spark, either_city).toPandas().merge(rates)
    model_auc, baseline_auc = (
        compute_roc_auc(scored[name], scored.rejected) for name in ("risk", "rate")
    )
    assert model_auc >= baseline_auc - 0.02


def test_duration_model_raises_without_training_data(spark, tmp_path):
    with pytest.raises(ValueError, match="none before 2022-11-01"):
        modelling.trip_duration_model(
            spark, write_tables(tmp_path, trips=[ride(1, "2022-12-01")])
        )


def test_robust_tariff_fit_raises_when_not_converged(spark):
    trips = make_trips_df(
        spark, [ride(n, distance=1 + n % 7, fare=3 + n % 11) for n in range(60)]
    )
    with pytest.raises(RuntimeError, match="not settled after 1 passes"):
        fit_robust_monthly_tariffs(trips, min_trips=30, max_passes=1)


def test_reject_risk_is_low_when_training_data_has_no_rejects(spark, tmp_path):
    holdout = [
        ride(100 + fare, "2022-11-01", fare=fare, vendor_id=None) for fare in (0, 10)
    ]
    data_dir = write_tables(
        tmp_path, trips=[ride(n) for n in range(50)] + holdout + holdout
    )
    (_, first_rejected, first_risk), (_, second_rejected, second_risk) = sorted(
        collect_rows(modelling.reject_risk_model(spark, data_dir))
    )
    assert (
        first_rejected and not second_rejected and 0 < first_risk == second_risk < 0.1
    )


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, either_city):
    history = run_query(
        either_city,
        """SELECT pickup_location_id AS locationid, pickup_date, franja_horaria, count(*) AS trips
           FROM valid WHERE pickup_location_id IS NOT NULL GROUP BY ALL""",
    ).set_index(["locationid", "pickup_date", "franja_horaria"])["trips"]
    result = modelling.zone_demand_forecast(spark, either_city).toPandas()
    days = pd.to_datetime(result.pickup_date)
    start = pd.Timestamp("2022-12-04")

    def get_trip_counts(dates):
        slots = pd.MultiIndex.from_arrays(
            [result.locationid, dates, result.franja_horaria]
        )
        return history.reindex(slots, fill_value=0).values

    def rmse(forecast):
        return np.sqrt(np.mean((result.actual_trips - forecast) ** 2))

    last_week = get_trip_counts(
        start + pd.to_timedelta((days - start).dt.days % 7 - 7, unit="D")
    )
    totals = (
        history[history.index.get_level_values(1) < start].groupby("locationid").sum()
    )
    zone_mean = totals.reindex(result.locationid, fill_value=0).values / (337 * 5)
    assert (
        len(result) == 265 * 28 * 5
        and (result.actual_trips == get_trip_counts(days)).all()
    )
    assert (result.forecast_trips >= 0).all()
    assert result.forecast_trips.sum() == pytest.approx(
        result.actual_trips.sum(), rel=0.15
    )
    assert rmse(result.forecast_trips) < min(0.8 * rmse(last_week), rmse(zone_mean))


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark, tmp_path):
    mondays = [
        to_datetime("2022-06-06 08:00") + timedelta(weeks=week) for week in range(26)
    ]
    trips = [ride(n, monday) for n, monday in enumerate(mondays)]
    trips += [
        ride(99, "2022-12-06 08:00"),
        ride(98, location=None),
        ride(97, location=404),
    ] * 5
    actual = modelling.zone_demand_forecast(spark, write_tables(tmp_path, trips=trips))
    expected = [
        (1, date(2022, 12, day), "Mañana (Pico)", 0, 1.0) for day in (5, 12, 19, 26)
    ]
    assert_rows(actual.where("forecast_trips > 0"), expected)


def test_forecast_can_start_long_after_last_trip(spark, tmp_path):
    trips = [ride(day, f"2022-11-{day:02} 12:00") for day in range(1, 31)]
    data_dir = write_tables(tmp_path, trips=trips)
    actual = modelling.zone_demand_forecast(
        spark, data_dir, start=date(2023, 1, 1), days=7
    )
    assert_rows(
        actual.where("forecast_trips > 0").select("forecast_trips"), [(1.0,)] * 7
    )


def test_clusters_converge_with_low_inertia(spark, either_city):
    trips = run_query(either_city, "SELECT pickup_location_id, hour FROM valid")
    counts = pd.crosstab(trips.pickup_location_id, trips.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    actual = modelling.zone_demand_clusters(spark, either_city).toPandas()
    actual = actual.set_index("pickup_location_id").sort_index()
    assert dict(actual.trips) == dict(counts.sum(axis=1))

    profiles = counts.values / actual.trips.values[:, None]
    ids = sorted(set(actual.cluster_id))
    assert (
        ids == [actual.index[actual.cluster_id == n].min() for n in ids]
        and len(ids) == 4
    )
    centroids = np.array([profiles[actual.cluster_id == n].mean(axis=0) for n in ids])
    min_sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    assert actual.squared_distance.values == pytest.approx(min_sq_distances, abs=1e-9)
    assert (
        min_sq_distances.sum() <= 0.6 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_equal_profiles_share_a_cluster(spark, tmp_path):
    hours = {1: 8, 2: 8, 3: 22, None: 5}
    trips = [
        ride(n, f"2022-01-01 {hour:02}:00", location=location)
        for n, (location, hour) in enumerate(hours.items())
    ]
    actual = modelling.zone_demand_clusters(
        spark, write_tables(tmp_path, trips=trips * 20)
    )
    assert_rows(actual, [(1, 20, 1, 0.0), (2, 20, 1, 0.0), (3, 20, 3, 0.0)])


def test_detects_anomalies_within_iqr_bounds(spark, tmp_path):
    rng = random.Random(2)

    def make_trip(trip_id, route, miles=None, minutes=None, fare=None):
        miles = miles or route * rng.uniform(0.9, 1.1)
        minutes = minutes or 5 * miles * rng.uniform(0.8, 1.2)
        fare = fare or 3 + 2 * miles + 0.3 * minutes
        return ride(
            trip_id,
            seconds=60 * minutes,
            distance=miles,
            fare=fare,
            dropoff_location_id=route,
        )

    trips = [make_trip(n, route=rng.choice([1, 3, 6])) for n in range(600)]
    trips += [
        make_trip(600, route=3) | {"dropoff_location_id": None},
        ride(601, fare=None),
    ]
    anomalies = [
        make_trip(701, 1, miles=6),
        make_trip(702, 6, minutes=3),
        make_trip(703, 1, fare=24),
    ]
    scored = modelling.trip_anomaly_scores(
        spark, write_tables(tmp_path, trips=trips + anomalies * 2)
    )
    assert scored.count() == 604
    assert_rows(
        scored.where("is_anomaly").select("trip_id", "oddest_aspect", "is_trusted"),
        [(701, "distance", True), (702, "duration", True), (703, "fare", True)],
    )
