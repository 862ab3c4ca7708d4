"""Data quality rules that filter raw trips into trusted trips.

Rules run in order, each on the rows that passed the previous one:

1. ``time_order``: the pickup is before the dropoff.
2. ``not_positive``: distance and fare are above zero.
3. ``distance_outlier``: the distance is within its IQR fences.
4. ``fare_outlier``: the fare is within its IQR fences.
5. ``hard_cap``: distance and fare are under fixed limits.

A null value fails the rule that needs it. Cleaning takes two scans and never shuffles trip rows:
one counts the distinct pairs of distance and fare, which is enough to compute both fences, and one
applies the fences as constants.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from fareline.functions import trip
from fareline.operators.fences import FENCED_COLUMNS, Fence, fences_from_counts, within
from fareline.operators.quantiles import value_counts
from fareline.rules import DEFAULT_RULES, CleaningRules
from fareline.sources.scratch import cached, materialize

log = logging.getLogger(__name__)

VALIDATION_RULES = ("time_order", "not_positive")
LIMIT_RULES = ("distance_outlier", "fare_outlier", "hard_cap")
RULE_NAMES = VALIDATION_RULES + LIMIT_RULES


def with_default_passengers(
    trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Fill null passenger counts with the default. Zero counts are left unchanged."""
    return trips.fillna({"passenger_count": rules.default_passengers})


def _first_failed_rule(rule_names: Sequence[str], checks: Iterable[Column]) -> Column:
    failures = [
        when(trip.is_not_true(check), name)
        for name, check in zip(rule_names, checks, strict=True)
    ]
    return coalesce(*failures)


def failed_validation_rule() -> Column:
    """Return the name of the first validation rule that a trip fails; null for a valid trip."""
    return _first_failed_rule(
        VALIDATION_RULES, [trip.is_chronological(), trip.has_positive_amounts()]
    )


def count_by_rule_and_amounts(raw_trips: DataFrame) -> DataFrame:
    """Count trips by failed validation rule, distance and fare, the only inputs the rules need."""
    return value_counts(
        raw_trips, failed_validation_rule().alias("failed_rule"), *FENCED_COLUMNS
    )


@dataclass(frozen=True)
class Cleaner:
    """Cleaning rules with fitted outlier fences, for both batch and streaming DataFrames."""

    fences: tuple[Fence, ...]
    rules: CleaningRules = DEFAULT_RULES

    @classmethod
    def fit(
        cls, raw_trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
    ) -> "Cleaner":
        """Fit the fences to raw trips in one scan, and log how many trips fail validation."""
        with cached(count_by_rule_and_amounts(raw_trips)) as counts:
            return cls.from_counts(counts, rules)

    @classmethod
    def from_counts(
        cls, counts: DataFrame, rules: CleaningRules = DEFAULT_RULES
    ) -> "Cleaner":
        """Like ``fit``, but using the stored output of ``count_by_rule_and_amounts``."""
        rule_totals = (
            counts.groupBy("failed_rule").agg(count("*"), F.sum("trips")).collect()
        )
        pair_counts = {rule: num_pairs for rule, num_pairs, _ in rule_totals}
        rejected_counts = {rule: num_trips for rule, _, num_trips in rule_totals}
        for rule in VALIDATION_RULES:
            log.info("Rows rejected by %s: %d", rule, rejected_counts.get(rule, 0))

        valid_counts = counts.filter(col("failed_rule").isNull())
        fences = fences_from_counts(
            valid_counts, pair_counts.get(None, 0), rules.iqr_multiplier
        )
        for fence in fences:
            log.info(
                "%s fences: %s to %s",
                fence.column_name,
                fence.lower_fence,
                fence.upper_fence,
            )
        return cls(fences, rules)

    def is_trusted(self) -> Column:
        """Return whether a trip passes every rule."""
        return trip.is_valid() & within(self.fences) & trip.is_under_caps(self.rules)

    def failed_rule(self) -> Column:
        """Return the name of the first rule that a trip fails; null for a trusted trip."""
        return coalesce(failed_validation_rule(), self._failed_limit())

    def clean(self, raw_trips: DataFrame) -> DataFrame:
        """Return the trusted trips, with defaults filled in."""
        return with_default_passengers(raw_trips.filter(self.is_trusted()), self.rules)

    def outcomes(self, counts: DataFrame) -> DataFrame:
        """Extend ``failed_rule`` to all five rules and add each row's ``revenue``.

        ``counts`` is the output of ``count_by_rule_and_amounts``.
        """
        return counts.withColumns(
            {
                "failed_rule": coalesce("failed_rule", self._failed_limit()),
                "revenue": col("fare_amount") * col("trips"),
            }
        )

    def _failed_limit(self) -> Column:
        checks = [
            *(fence.admits() for fence in self.fences),
            trip.is_under_caps(self.rules),
        ]
        return _first_failed_rule(LIMIT_RULES, checks)


def clean(raw_trips: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Fit the fences to the raw trips and return the trips that pass every rule."""
    return Cleaner.fit(raw_trips, rules).clean(raw_trips)


def cleaning_outcomes(
    raw_trips: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``Cleaner.outcomes`` for raw trips, so summary reports need no second scan."""
    counts = materialize(count_by_rule_and_amounts(raw_trips))
    return Cleaner.from_counts(counts, rules).outcomes(counts)
