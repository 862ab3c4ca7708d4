"""Jobs for model training and scoring."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    greatest,
    hour,
    least,
    lit,
    sequence,
    weekday,
)

from fareline.functions import clock, trip
from fareline.models import (
    anomalies,
    day_shapes,
    demand_forecast,
    duration,
    reject_risk,
    tariffs,
)
from fareline.operators.cleaning import Cleaner
from fareline.operators.duplicates import deduplicate_by_id
from fareline.operators.quantiles import value_counts
from fareline.plans.inputs import read_raw, read_valid
from fareline.rules import DEFAULT_YEAR
from fareline.sources.outputs import OutputFolder, year_table_name
from fareline.sources.scratch import materialize
from fareline.sources.tables import filter_by_period, read_trips, read_zones

# Durations outside this range are more likely meter handling errors than real trips.
_SHORTEST_MINUTES, _LONGEST_MINUTES = 1.0, 180.0


def _read_plausible(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    minutes = trip.minutes()
    return read_valid(spark, data_dir, year).filter(
        trip.is_under_caps()
        & (minutes > _SHORTEST_MINUTES)
        & (minutes <= _LONGEST_MINUTES)
    )


def zone_tariff_fit(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR, min_trips: int = 30
) -> DataFrame:
    """Fit each pickup location's base fare, per-mile rate and per-minute rate by least squares."""
    trips_df = _read_plausible(spark, data_dir, year).dropna(
        subset=["pickup_location_id"]
    )
    return tariffs.fit_least_squares_tariffs(trips_df, "pickup_location_id", min_trips)


def robust_tariff_fit(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR, min_trips: int = 30
) -> DataFrame:
    """Estimate each month's meter tariff with a fit robust to flat, negotiated and faulty fares."""
    return tariffs.fit_robust_monthly_tariffs(
        _read_plausible(spark, data_dir, year), min_trips
    )


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    score_from: date = date(DEFAULT_YEAR, 11, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a duration model on the year's trips before ``score_from``; score the rest.

    Scoring uses the reloaded model, which also verifies the saved artifact. Raises ``ValueError``
    if there are trips to score but no training data.
    """
    input_columns = [
        *trip.ROUTE_COLUMNS,
        "pickup_datetime",
        "dropoff_datetime",
        "trip_distance",
    ]
    trips_df = deduplicate_by_id(
        _read_plausible(spark, data_dir, score_from.year), *input_columns
    )
    in_scoring_period = col("pickup_datetime") >= clock.date_to_timestamp(score_from)
    training_df = materialize(
        duration.aggregate_training_data(trips_df.filter(~in_scoring_period))
    )

    if not training_df.isEmpty():
        zones_df = read_zones(spark, data_dir)
        output = OutputFolder(spark, output_dir)
        with output.draft() as staging:
            duration.fit(training_df, zones_df).save(staging.path_for("duration_model"))
        model = PipelineModel.load((output / "duration_model").path)
        scored_df = duration.predict(
            model, trips_df.filter(in_scoring_period), zones_df
        )
    elif trips_df.isEmpty():
        scored_df = trips_df.withColumn("predicted_minutes", lit(None))
    else:
        raise ValueError(
            f"There are trips to score, but none before {score_from} to learn from"
        )

    lower_clipped_minutes = greatest("predicted_minutes", lit(_SHORTEST_MINUTES))
    return scored_df.select(
        "trip_id",
        trip.minutes().alias("actual_minutes"),
        least(lower_clipped_minutes, lit(_LONGEST_MINUTES)).alias("predicted_minutes"),
    )


def reject_risk_model(
    spark: SparkSession, data_dir: str, *, score_from: date = date(DEFAULT_YEAR, 11, 1)
) -> DataFrame:
    """Train a validation failure model on the year's rows before ``score_from``; score the rest."""
    features_df = reject_risk.with_features(read_raw(spark, data_dir, score_from.year))
    in_scoring_period = col("pickup_datetime") >= clock.date_to_timestamp(score_from)
    label = trip.is_not_true(trip.is_valid()).alias("rejected")
    training_df, scoring_df = (
        deduplicate_by_id(
            features_df.filter(period_filter), *reject_risk.FEATURE_COLUMNS, label
        )
        for period_filter in (~in_scoring_period, in_scoring_period)
    )
    return reject_risk.predict(reject_risk.fit(training_df), scoring_df)


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(DEFAULT_YEAR, 12, 4),
    days: int = 28,
) -> DataFrame:
    """Return forecast and actual valid pickups by day and time band for each zone in the lookup.

    The training period runs from the last January 1 before ``start`` up to ``start`` (exclusive).
    """
    end = start + timedelta(days=days)
    key_columns = ["locationid", "pickup_date", "franja_horaria"]
    training_start = date((start - timedelta(days=1)).year, 1, 1)
    counts_df = materialize(
        value_counts(
            filter_by_period(read_trips(spark, data_dir), training_start, end).filter(
                trip.is_valid()
            ),
            "pickup_location_id",
            trip.pickup_date(),
            clock.time_band(hour("pickup_datetime")),
        )
        .toDF(*key_columns, "trips")
        .join(read_zones(spark, data_dir), "locationid", "left_semi")
    )
    horizon_df = (
        read_zones(spark, data_dir)
        .withColumn("pickup_date", explode(sequence(lit(start), date_sub(lit(end), 1))))
        .withColumn("franja_horaria", explode(lit(list(clock.TIME_BANDS))))
        .withColumn("weekday", weekday("pickup_date"))
    )
    rates_df = demand_forecast.forecast_weekly_rates(counts_df, start)
    return (
        horizon_df.join(
            counts_df.filter(col("pickup_date") >= start), key_columns, "left"
        )
        .join(rates_df, ["locationid", "weekday", "franja_horaria"], "left")
        .select(*key_columns, col("trips").alias("actual_trips"), "forecast_trips")
        .fillna(0, ["actual_trips", "forecast_trips"])
    )


def zone_demand_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    clusters: int = 4,
    min_trips: int = 20,
) -> DataFrame:
    """Cluster pickup locations by hourly demand profile, e.g. office, residential or nightlife."""
    profiles_df = day_shapes.hourly_profiles(
        read_valid(spark, data_dir, year), min_trips
    )
    return day_shapes.cluster_profiles(profiles_df, clusters).drop("profile")


def trip_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    threshold: float = 6.0,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each valid trip's distance, duration and fare against its route and hour baseline.

    The fitted baselines are saved for scoring future trips. ``is_trusted`` marks trips that pass
    cleaning, so rows with both flags set are anomalies that the IQR fences miss.
    """
    valid_df = read_valid(spark, data_dir, year)
    trips_df = materialize(
        deduplicate_by_id(
            valid_df, *trip.REQUIRED_COLUMNS, *trip.ROUTE_COLUMNS, "rate_code"
        )
    )
    baselines_df = OutputFolder(spark, output_dir).replace(
        year_table_name("trip_norms", year),
        anomalies.fit_baselines(materialize(anomalies.count_by_peer_group(trips_df))),
    )
    return (
        anomalies.score(trips_df, baselines_df)
        .withColumns(
            {
                "is_anomaly": col("anomaly_score") > threshold,
                "is_trusted": Cleaner.fit(valid_df).is_trusted(),
            }
        )
        .drop(*trip.REQUIRED_COLUMNS, *trip.ROUTE_COLUMNS, "rate_code")
    )
