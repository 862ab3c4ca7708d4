"""Estimate the meter's tariff: fare = base_fare + per_mile * distance + per_minute * minutes."""

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    from_json,
    greatest,
    least,
    lit,
    log2,
    sqrt,
    try_element_at,
    var_pop,
    when,
)

from fareline.functions import trip

COEFFICIENTS = ("base_fare", "per_mile", "per_minute")

# Treat distance and minutes as collinear when 1 - r^2 is within floating-point error of zero.
_COLLINEARITY_TOLERANCE = 1e-12

# Decreasing widths, in dollars, over which the absolute error is smoothed around zero.
_SMOOTHING_SCHEDULE = 10.0 ** -np.arange(7)
_NEWTON_STEPS = 200


def fit_least_squares_tariffs(
    trips: DataFrame, group_key: str, min_trips: int
) -> DataFrame:
    """Return the ordinary least-squares tariff and its ``rmse`` per group; null if not unique.

    With two predictors the fit has a closed form in the covariances, so it is a single aggregate.
    """
    miles = col("trip_distance")
    minutes = col("minutes")
    fare = col("fare_amount")
    var_miles = var_pop(miles)
    var_minutes = var_pop(minutes)
    cov_miles_minutes = covar_pop(miles, minutes)
    cov_fare_miles = covar_pop(fare, miles)
    cov_fare_minutes = covar_pop(fare, minutes)

    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    predictors_vary = (F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))
    is_unique = predictors_vary & (
        determinant > _COLLINEARITY_TOLERANCE * var_miles * var_minutes
    )
    divisor = when(is_unique, determinant)
    per_mile = (
        cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes
    ) / divisor
    per_minute = (
        cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes
    ) / divisor
    base_fare = avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes)
    residual_variance = (
        var_pop(fare) - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    return (
        trips.withColumn("minutes", trip.minutes())
        .groupBy(group_key)
        .agg(
            count("*").alias("trips"),
            base_fare.alias("base_fare"),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            sqrt(F.abs(residual_variance)).alias("rmse"),
        )
        .filter(col("trips") >= min_trips)
    )


def fit_least_absolute_deviations(
    features: np.ndarray, fares: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the coefficients that minimise the weighted mean absolute error on a small dataset.

    Newton's method minimises the mean of ``sqrt(residual^2 + smoothing^2)`` with decreasing
    smoothing. The final error is within a millionth of a dollar of the minimum.
    """

    def compute_loss_reduction(
        residuals: np.ndarray, shift: np.ndarray, smoothing: float
    ) -> float:
        return weights @ (
            np.hypot(residuals, smoothing) - np.hypot(residuals - shift, smoothing)
        )

    # Orthonormalise the features so steps stay accurate if distance and minutes are nearly collinear.
    _, singular_values, right_vectors = np.linalg.svd(
        features * np.sqrt(weights)[:, None], full_matrices=False
    )
    is_above_cutoff = singular_values > 1e-10 * singular_values[0]
    basis = right_vectors[is_above_cutoff].T / singular_values[is_above_cutoff]
    features = features @ basis
    coefficients = np.zeros(basis.shape[1])
    for smoothing in _SMOOTHING_SCHEDULE:
        for _ in range(_NEWTON_STEPS):
            residuals = fares - features @ coefficients
            smoothed_errors = np.hypot(residuals, smoothing)
            neg_gradient = features.T @ (weights * residuals / smoothed_errors)
            hessian = (
                features.T * (weights * smoothing**2 / smoothed_errors**3) @ features
            )
            step = np.linalg.lstsq(hessian, neg_gradient, rcond=1e-14)[0]
            if step @ neg_gradient <= 1e-4 * smoothing:
                break
            while (
                compute_loss_reduction(residuals, features @ step, smoothing)
                < step @ neg_gradient / 4
            ):
                step /= 2
            coefficients = coefficients + step
        else:
            raise RuntimeError("The fit of least absolute error does not converge")
    return basis @ coefficients


@dataclass
class _TariffSearch:
    """One month's trial tariffs, the best so far, and a lower bound on the error of any tariff."""

    trials: list[np.ndarray] = field(
        default_factory=lambda: [np.zeros(len(COEFFICIENTS))]
    )
    best: np.ndarray | None = None
    error: float = np.inf
    floor: float = 0.0

    def advance(self, cells: np.ndarray) -> None:
        """Evaluate the latest trial, fit the next one and update the lower bound.

        Each row of ``cells`` holds a trip count and the sums of miles, minutes and fares, as
        aggregated for the latest trial.
        """
        weights = cells[:, 0] / cells[:, 0].sum()
        means = cells / cells[:, :1]
        features, fares = means[:, :-1], means[:, -1]
        if (error := weights @ np.abs(fares - features @ self.trials[-1])) < self.error:
            self.best, self.error = self.trials[-1], error
        self.trials.append(fit_least_absolute_deviations(features, fares, weights))
        lower_bound = (
            weights @ np.abs(fares - features @ self.trials[-1])
            - 2 * _SMOOTHING_SCHEDULE[-1]
        )
        self.floor = max(self.floor, lower_bound)


def fit_robust_monthly_tariffs(
    trips: DataFrame, min_trips: int, tolerance: float = 0.002, max_passes: int = 20
) -> DataFrame:
    """Fit a tariff per pickup month by least absolute deviations, which is robust to fare outliers.

    Each pass aggregates trips into a bounded number of cells, by distance, minutes and the sign of
    the residual under each trial tariff. The error on the cell means equals the trip-level error
    for those tariffs and never exceeds it for any other. The best fit to the cells therefore gives
    both the next trial and a lower bound on the minimum error. A month converges once its error is
    within the relative ``tolerance`` of that bound, usually after two or three passes.

    Raises ``RuntimeError`` if any month has not converged after ``max_passes``.
    """
    month = trip.pickup_month().alias("pickup_month")
    training_df = trips.select(
        month, "trip_distance", trip.minutes().alias("minutes"), "fare_amount"
    )
    searches: dict[date, _TariffSearch] = defaultdict(_TariffSearch)
    trial_df = training_df
    residuals = [col("fare_amount")]
    for pass_number in range(1, max_passes + 1):
        for pickup_month, cells in _aggregate_cells(trial_df, residuals).items():
            if cells[:, 0].sum() >= min_trips:
                searches[pickup_month].advance(cells)
        unconverged = {
            pickup_month: search.trials[1:]
            for pickup_month, search in searches.items()
            if search.error - search.floor > tolerance * max(search.floor, 0.1)
        }
        if not unconverged:
            break
        trial_df = _with_tariffs(training_df, unconverged)
        residuals = list(map(_residual, range(pass_number)))
    else:
        raise RuntimeError(
            f"{len(unconverged)} tariffs are not settled after {max_passes} passes"
        )

    return (
        _with_tariffs(
            training_df,
            {pickup_month: [s.best] for pickup_month, s in searches.items()},
        )
        .groupBy("pickup_month")
        .agg(
            count("*").alias("trips"),
            *(
                F.max(col("tariffs")[i]).alias(name)
                for i, name in enumerate(COEFFICIENTS)
            ),
            avg(F.abs(_residual(0))).alias("mean_abs_error"),
        )
    )


def _aggregate_cells(
    trial_df: DataFrame, residuals: list[Column]
) -> dict[date, np.ndarray]:
    """Aggregate each month's trips into cells and collect them to the driver.

    Cells are finest where the latest residual is near zero, since the next trial may flip its sign.
    """

    def to_log2_bucket(column: Column | str, min_value: float) -> Column:
        return F.floor(
            log2(least(greatest(F.abs(column), lit(min_value)), lit(1024.0)))
        )

    residual_signs = [residual > 0 for residual in residuals]
    buckets = map(
        to_log2_bucket, ("trip_distance", "minutes", residuals[-1]), (0.5, 2.0, 0.02)
    )
    aggregates = [count("*"), *map(F.sum, ("trip_distance", "minutes", "fare_amount"))]
    cells_by_month = defaultdict(list)
    for row in sorted(
        trial_df.groupBy("pickup_month", *residual_signs, *buckets)
        .agg(*aggregates)
        .collect()
    ):
        cells_by_month[row.pickup_month].append(row[-len(aggregates) :])
    return {month: np.array(rows) for month, rows in cells_by_month.items()}


def _with_tariffs(df: DataFrame, tariffs: Mapping[date, list[np.ndarray]]) -> DataFrame:
    """Filter to the given months and add each month's coefficients as a flat ``tariffs`` array."""
    coefficients_by_month = {
        str(month): np.concatenate(trials).tolist() for month, trials in tariffs.items()
    }
    tariff_map = from_json(
        lit(json.dumps(coefficients_by_month)), "map<string, array<double>>"
    )
    month_tariffs = try_element_at(tariff_map, col("pickup_month").cast("string"))
    return df.filter(col("pickup_month").isin(list(tariffs))).withColumn(
        "tariffs", month_tariffs
    )


def _residual(trial: int) -> Column:
    base_fare, per_mile, per_minute = (col("tariffs")[3 * trial + i] for i in range(3))
    predicted_fare = (
        base_fare + per_mile * col("trip_distance") + per_minute * col("minutes")
    )
    return col("fare_amount") - predicted_fare
