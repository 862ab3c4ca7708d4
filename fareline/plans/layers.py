"""Jobs that write the raw, trusted and refined layers and the quarantine table.

Each layer has one directory per pickup year, so rerunning a year overwrites only that year. Input
trips need only the six required columns; the ID and any other columns are passed through.
"""

import logging
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fareline.functions import trip
from fareline.functions.figures import total
from fareline.operators.cleaning import Cleaner, clean
from fareline.operators.enrich import ZONE_KEY, with_pickup_zone, with_time_columns
from fareline.plans.inputs import read_raw, read_trusted
from fareline.rules import DEFAULT_RULES, DEFAULT_YEAR, CleaningRules
from fareline.sources.files import Journal
from fareline.sources.outputs import OutputFolder, year_table_name
from fareline.sources.schemas import (
    TRIP_VALUE_COLUMNS,
    ZONE_LOOKUP,
    conform_trips,
    require_columns,
)
from fareline.sources.tables import filter_by_year, read_table, read_zones
from fareline.sources.warehouse import CATALOG, DatabaseConfig, read_warehouse_year

log = logging.getLogger(__name__)

LAYERS = ("raw", "trusted", "refined")


def _get_id_columns(trips: DataFrame) -> list[str]:
    return ["trip_id"] if "trip_id" in trips.columns else []


def raw_year_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    table: str | None = None,
    database: DatabaseConfig = CATALOG,
    output_dir: str | None = None,
) -> DataFrame:
    """Extract one pickup year from the warehouse to the raw layer, uncleaned and with all columns.

    ``table`` is the source table in the database at ``jdbc_url``, or otherwise in the Spark
    catalog. If neither is set, the trips in ``data_dir`` are registered in the catalog first.
    """
    raw_df = read_warehouse_year(spark, data_dir, year, table, database)
    return OutputFolder(spark, output_dir).replace(year_table_name("raw", year), raw_df)


def trusted_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the trusted layer: cleaned trips enriched with their pickup zone, where known.

    The layer keeps all source columns; the result selects those affected by cleaning and the join.
    """
    zones_df = read_zones(spark, data_dir)
    trusted_df = with_pickup_zone(read_trusted(spark, data_dir, year, rules), zones_df)
    written_df = OutputFolder(spark, output_dir).replace(
        year_table_name("trusted", year), trusted_df
    )
    return written_df.select(
        *_get_id_columns(written_df), *TRIP_VALUE_COLUMNS, *ZONE_LOOKUP.names
    )


def refined_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the refined layer: trusted trips with hour, weekday, duration and time band."""
    zones_df = read_zones(spark, data_dir)
    trusted_df = with_pickup_zone(read_trusted(spark, data_dir, year, rules), zones_df)
    output = OutputFolder(spark, output_dir)
    return output.replace(
        year_table_name("refined", year), with_time_columns(trusted_df)
    ).select(
        *_get_id_columns(trusted_df),
        "pickup_datetime",
        "trip_distance",
        "fare_amount",
        "borough",
        "zone",
        "hour",
        "day_of_week",
        "trip_duration",
        "trip_duration_hr",
        "franja_horaria",
    )


def rejected_trips(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine all trips rejected by cleaning, partitioned by the first failed rule."""
    raw_df = read_raw(spark, data_dir, year)
    tagged_df = raw_df.withColumn(
        "failed_rule", Cleaner.fit(raw_df, rules).failed_rule()
    )
    written_df = OutputFolder(spark, output_dir).replace(
        year_table_name("quarantine", year),
        tagged_df.dropna(subset=["failed_rule"]),
        ["failed_rule"],
    )
    return written_df.select(
        *_get_id_columns(written_df), "failed_rule", *trip.REQUIRED_COLUMNS
    )


def write_layers(
    trips: DataFrame,
    zones: DataFrame,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the trusted, refined and quarantine tables for trips from any source.

    Rows are classified only by their own values and the IQR fences, so no ID is required and
    duplicates are kept. The three tables are committed together once all are written. Returns
    every raw row as written, with either its zone and duration or its ``failed_rule``.
    """
    raw_df = filter_by_year(conform_trips(trips), year)
    require_columns(zones, ["locationid", *ZONE_KEY], "zone lookup")
    cleaner = Cleaner.fit(raw_df, rules)
    rejected_df = raw_df.withColumn("failed_rule", cleaner.failed_rule()).dropna(
        subset=["failed_rule"]
    )

    output = OutputFolder(trips.sparkSession, output_dir)
    table_names = {
        layer: year_table_name(layer, year)
        for layer in ("trusted", "refined", "quarantine")
    }
    with output.draft() as staging:
        trusted_df = staging.table(
            table_names["trusted"], with_pickup_zone(cleaner.clean(raw_df), zones)
        )
        refined_df = staging.table(
            table_names["refined"], with_time_columns(trusted_df)
        )
        staging.table(table_names["quarantine"], rejected_df, ["failed_rule"])
    return (
        output.read(table_names["refined"], refined_df.schema)
        .unionByName(
            output.read(table_names["quarantine"], rejected_df.schema),
            allowMissingColumns=True,
        )
        .select(
            *_get_id_columns(raw_df),
            *TRIP_VALUE_COLUMNS,
            "failed_rule",
            *ZONE_KEY,
            "trip_duration",
        )
    )


def cleaned_layers(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the trusted, refined and quarantine tables together in a single run."""
    trips = read_table(spark, data_dir, "trips")
    zones = read_zones(spark, data_dir)
    return write_layers(trips, zones, output_dir, year, rules)


class LayerRun:
    """A resumable run that builds the three layers over any number of sequential attempts.

    A layer is recorded in the journal only after it is fully written. Each attempt reads the
    completed layers and writes the rest, overwriting partial output from interrupted attempts.
    The run uses a dedicated directory so other jobs cannot put layers and journal out of sync.
    """

    def __init__(
        self,
        output: OutputFolder,
        data_dir: str,
        year: int = DEFAULT_YEAR,
        rules: CleaningRules = DEFAULT_RULES,
    ) -> None:
        self._output = OutputFolder(
            output.spark, (output / year_table_name("layer_run", year)).path
        )
        self._data_dir = data_dir
        self._year = year
        self._rules = rules

    def attempt(self, stop_after: str | None = None) -> None:
        """Build the pending layers in order, up to and including ``stop_after`` if given."""
        target_layers = (
            LAYERS if stop_after is None else LAYERS[: LAYERS.index(stop_after) + 1]
        )
        journal = self._journal()
        # Settings may change until the first layer completes, as no output can conflict with them.
        settings = {"data_dir": str(self._data_dir).rstrip("/"), **asdict(self._rules)}
        if LAYERS[0] in journal.state and journal.state["settings"] != settings:
            raise ValueError(
                f"This run began with other settings: {journal.state['settings']}"
            )
        pending_layers = [
            layer for layer in target_layers if layer not in journal.state
        ]
        if not pending_layers:
            return
        attempt_number = journal.state.get("attempts", 0) + 1
        journal.record({"attempts": attempt_number, "settings": settings})
        for layer in pending_layers:
            self._output.replace(layer, self._build(layer))
            journal.record({layer: attempt_number})
            log.info("Attempt %d finished the %s layer", attempt_number, layer)

    def summary(self) -> DataFrame:
        """Return each completed layer's row count, revenue and the attempt that completed it."""
        progress = self._journal().state
        layer_totals = [
            self._read(layer).agg(
                lit(layer).alias("layer"),
                count("*").alias("row_count"),
                total("fare_amount").alias("revenue"),
                lit(progress[layer]).alias("finished_in_attempt"),
            )
            for layer in LAYERS
            if layer in progress
        ]
        return reduce(DataFrame.union, layer_totals)

    def _build(self, layer: str) -> DataFrame:
        spark = self._output.spark
        if layer == "raw":
            return read_raw(spark, self._data_dir, self._year)
        if layer == "trusted":
            zones_df = read_zones(spark, self._data_dir)
            return with_pickup_zone(clean(self._read("raw"), self._rules), zones_df)
        return with_time_columns(self._read("trusted"))

    def _read(self, layer: str) -> DataFrame:
        return self._output.read(layer)

    def _journal(self) -> Journal:
        return Journal(self._output / "progress")


def resumed_layer_run(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    pause_after: str = "trusted",
    output_dir: str | None = None,
) -> DataFrame:
    """Write all three layers, resuming from the first incomplete layer after an interruption.

    The first attempt stops after the ``pause_after`` layer; a second builds the rest using only
    the state in the output directory. To rebuild completed layers, use a different directory.
    """
    run = LayerRun(OutputFolder(spark, output_dir), data_dir, year, rules)
    run.attempt(stop_after=pause_after)
    run.attempt()
    return run.summary()
