"""Incremental trusted layer refresh that matches a full rerun as each load shifts the IQR fences.

A load's valid trips are stored once, with value counts of their distances and fares. The counts
are enough to compute the exact fences after any load and to identify the changed partitions.
Fences shift only slightly, so trips well inside them (*core*) are partitioned by pickup and load
month. The rest share one *edge* partition per pickup month, and a later load usually rewrites
only those.
"""

import logging
from dataclasses import asdict, astuple, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count_distinct,
    when,
    xxhash64,
)

from fareline.functions import clock, trip
from fareline.functions.figures import sum_if
from fareline.operators.cleaning import Cleaner
from fareline.operators.digests import collect_digests_by_label
from fareline.operators.enrich import with_pickup_zone
from fareline.operators.fences import FENCED_COLUMNS, Fence, fences_from_counts, within
from fareline.operators.quantiles import value_counts
from fareline.rules import DEFAULT_RULES, DEFAULT_YEAR, CleaningRules
from fareline.sources.outputs import OutputFolder, year_table_name
from fareline.sources.schemas import require_columns
from fareline.sources.snapshots import SnapshotTable
from fareline.sources.tables import filter_by_year, read_trips, read_zones

log = logging.getLogger(__name__)

# The core band extends this fraction of the way from the quartiles to the first run's fences.
_CORE_RANGE_FACTOR = 2 / 3

_REFRESH_METRICS = ("added", "readmitted", "evicted", "trusted_rows", "net_revenue")
_HISTORY_SCHEMA = (
    "load_month date, distance_upper double, fare_upper double, added long, readmitted long,"
    " evicted long, trusted_rows long, net_revenue double"
)


def _partition_key() -> Column:
    suffix = when(col("band") == "core", col("load_month").cast("string")).otherwise(
        "edge"
    )
    return concat_ws("_", col("pickup_month").cast("string"), suffix)


class IncrementalTrustedLayer:
    """One year's trusted layer in ``refreshed/pickup_year=<year>/trusted`` and its refresh state.

    Applied loads are tracked in the snapshot metadata, so a load and its entry commit atomically.
    """

    def __init__(self, output: OutputFolder, year: int, rules: CleaningRules) -> None:
        self._output = OutputFolder(
            output.spark, (output / year_table_name("refreshed", year)).path
        )
        self._year, self._rules = year, rules
        self._table = SnapshotTable(self._output / "trusted")
        self._notes = self._table.notes() or {
            "rules": asdict(rules),
            "loads": {},
            "parts": {},
        }
        if self._notes["rules"] != asdict(rules):
            raise ValueError(
                f"This layer began with other rules: {self._notes['rules']}"
            )

    def read(self) -> DataFrame:
        """Read the trusted trips of all applied loads, with their pickup zone."""
        return self._table.read().drop("band")

    def refresh(self, trips: DataFrame, zones: DataFrame) -> None:
        """Apply loads in order, starting at the first that is new, unapplied or has changed ids."""
        loads = self._notes["loads"]
        source_digests = collect_digests_by_label(trips, trip.load_month(), "trip_id")
        stored_digests = {month: load["digest"] for month, load in loads.items()}
        stale_months = [
            month
            for month, digest in source_digests.items()
            if stored_digests.get(month) != digest
        ]
        stale_months += [month for month, load in loads.items() if "moves" not in load]
        if not stale_months:
            return
        valid, counts = self._store(trips, stale_months)
        max_cardinality = max(
            counts.select(*map(count_distinct, FENCED_COLUMNS)).first()
        )
        pending = {
            m: {"digest": d}
            for m, d in (stored_digests | source_digests).items()
            if m >= min(stale_months)
        }
        loads.update(pending)
        for month in sorted(pending):
            up_to_month = col("load_month") <= month
            self._apply(
                month,
                valid.filter(up_to_month),
                counts.filter(up_to_month),
                max_cardinality,
                zones,
            )

    def history(self) -> DataFrame:
        """Return the upper fences, row change counts and layer totals after each applied load."""
        rows = [
            (
                date.fromisoformat(month),
                *(fence[-1] for fence in load["fences"]),
                *load["moves"],
            )
            for month, load in sorted(self._notes["loads"].items())
            if "moves" in load
        ]
        return self._output.spark.createDataFrame(rows, _HISTORY_SCHEMA)

    def _store(
        self, trips: DataFrame, months: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Store the loads' new valid trips and value counts. Return all stored trips and counts."""
        self._output.recover("valid", "counts")
        in_months = clock.is_in_dates(col("load_month"), months)
        month_columns = {
            "load_month": trip.load_month(),
            "pickup_month": trip.pickup_month(),
        }
        incoming = (
            filter_by_year(trips, self._year)
            .withColumns(month_columns)
            .filter(trip.is_valid() & in_months)
        )
        if not self._notes.get("core"):
            core_rules = replace(
                self._rules,
                iqr_multiplier=_CORE_RANGE_FACTOR * self._rules.iqr_multiplier,
            )
            core_fences = Cleaner.fit(incoming, core_rules).fences
            self._notes["core"] = [
                astuple(fence) for fence in core_fences if fence.rows_in
            ]
        is_core = within(Fence(*fence) for fence in self._notes["core"])
        incoming = incoming.withColumn("band", when(is_core, "core").otherwise("edge"))

        # Duplicates of a trip arrive in the same load, so ids already stored can be skipped.
        existing = self._output.read("valid", incoming.schema).filter(in_months)
        merged = existing.unionByName(incoming.join(existing, "trip_id", "left_anti"))
        self._output.write_partitions("valid", merged, ["load_month", "band"])
        valid = self._output.read("valid", incoming.schema)
        counts = value_counts(
            valid.filter(in_months), *month_columns, "band", *FENCED_COLUMNS
        )
        rebalanced_counts = counts.hint("rebalance", "load_month")
        self._output.write_partitions("counts", rebalanced_counts, ["load_month"])
        return valid, self._output.read("counts", counts.schema)

    def _apply(
        self,
        month: str,
        valid: DataFrame,
        counts: DataFrame,
        max_cardinality: int,
        zones: DataFrame,
    ) -> None:
        """Update the layer to hold the trusted trips of all loads up to and including ``month``."""
        loads = self._notes["loads"]
        stored_digests = self._notes["parts"]
        fences = fences_from_counts(counts, max_cardinality, self._rules.iqr_multiplier)
        previous_month = max((m for m in loads if m < month), default=None)
        previous_fences = (
            [Fence(*fence) for fence in loads[previous_month]["fences"]]
            if previous_month
            else []
        )
        is_current_load = col("load_month") == month
        is_under_caps = trip.is_under_caps(self._rules)
        is_trusted = trip.is_true(is_under_caps & within(fences))
        was_trusted = trip.is_true(
            is_under_caps & within(previous_fences) & ~is_current_load
        )
        row_hash = xxhash64("load_month", *FENCED_COLUMNS, "trips")
        by_partition = counts.groupBy(_partition_key().alias("part")).agg(
            sum_if(is_trusted & is_current_load, "trips").alias("added"),
            sum_if(is_trusted & ~is_current_load & ~was_trusted, "trips").alias(
                "readmitted"
            ),
            sum_if(was_trusted & ~is_trusted, "trips").alias("evicted"),
            sum_if(is_trusted, "trips").alias("trusted_rows"),
            sum_if(is_trusted, col("trips") * col("fare_amount")).alias("net_revenue"),
            bit_xor(when(is_trusted, row_hash)).alias("digest"),
        )
        partition_stats = by_partition.collect()

        new_digests = {
            row.part: row.digest for row in partition_stats if row.trusted_rows
        }
        changed_keys = [
            key
            for key in new_digests | stored_digests
            if new_digests.get(key) != stored_digests.get(key)
        ]
        *row_counts, revenue = (
            sum(row[name] for row in partition_stats) for name in _REFRESH_METRICS
        )
        loads[month] |= {
            "fences": list(map(astuple, fences)),
            "moves": [*row_counts, float(revenue)],
        }
        self._notes["parts"] = new_digests

        core_loads = {key.partition("_")[2] for key in changed_keys} - {"edge"}
        may_change = (col("band") == "edge") | clock.is_in_dates(
            col("load_month"), core_loads
        )
        trusted = Cleaner(fences, self._rules).clean(
            valid.filter(may_change & _partition_key().isin(changed_keys))
        )
        trusted = with_pickup_zone(trusted, zones).hint(
            "rebalance", "pickup_month", "band"
        )
        self._table.replace_parts(
            trusted, _partition_key(), changed_keys, notes=self._notes
        )
        log.info(
            "Applied the load of %s, which changed %d parts", month, len(changed_keys)
        )


def trusted_layer_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the trusted layer incrementally, restoring or removing trips as the fences shift.

    A load is a calendar month of ``loaded_at``. A redelivered load only inserts new ids and never
    deletes a stored trip. Returns one row per load, including loads applied in earlier runs.
    """
    trips = require_columns(
        read_trips(spark, data_dir), ["trip_id", "loaded_at"], "trips"
    )
    layer = IncrementalTrustedLayer(OutputFolder(spark, output_dir), year, rules)
    layer.refresh(trips, read_zones(spark, data_dir))
    return layer.history()
