"""End-to-end yearly pipeline: extract, clean, publish the KPIs and write the execution report."""

import logging
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct

from fareline.operators import kpis, quality
from fareline.operators.cleaning import Cleaner, count_by_rule_and_amounts
from fareline.operators.enrich import ZONE_KEY
from fareline.rules import DEFAULT_RULES, DEFAULT_YEAR, CleaningRules
from fareline.sources.outputs import StagedOutput, OutputFolder
from fareline.sources.schemas import TRIP_VALUE_COLUMNS, conform_trips, require_columns
from fareline.sources.scratch import cached, materialize
from fareline.sources.tables import filter_by_year, read_trips, read_zones
from fareline.sources.warehouse import CATALOG, DatabaseConfig, read_warehouse_year
from fareline.sources.zone_csv import read_zone_csv

log = logging.getLogger(__name__)

# Consumers of the summary expect this exact wording.
SUCCESS_MESSAGE = "Consulta ejecutada correctamente. Total registros: "


@dataclass(frozen=True)
class RunOutputs:
    """The outputs of a run, each read back from the table of the same name."""

    demand_summary: DataFrame
    zone_kpis: DataFrame
    top_zones: DataFrame
    execution_report: DataFrame
    run_summary: DataFrame


def run_year(
    trips: DataFrame,
    zones: DataFrame,
    output_dir: str | None = None,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
) -> RunOutputs:
    """Clean one year of trips from any source and publish all reports.

    Outputs are written to a new folder ``runs/<year>-<start time>``, which becomes visible only
    once complete. The output folder's execution report is replaced at the same time.
    """
    raw = filter_by_year(conform_trips(trips), year)
    require_columns(zones, ["locationid", *ZONE_KEY], "zone lookup")
    output = OutputFolder(trips.sparkSession, output_dir)
    run = f"runs/{year:d}-{datetime.now():%Y%m%dT%H%M%S.%f}"
    return run_reports(raw, zones, output, run, "execution_report", rules)


def run_reports(
    raw: DataFrame,
    zones: DataFrame,
    output: OutputFolder,
    run: str,
    report_name: str,
    rules: CleaningRules,
) -> RunOutputs:
    """Clean raw trips; publish reports under ``run`` and the execution report as ``report_name``.

    The source is read once and materialized, so the outputs are consistent even if it changes
    during the run. If a stage fails, the original exception is re-raised with a note naming the
    stage, and nothing is published.
    """
    with output.draft() as staging:
        staged = _stage_reports(raw, zones, staging, run, report_name, rules)
    log.info("Stored the run in %s", (output / run).path)
    return RunOutputs(
        output.read(f"{run}/demand_summary", staged.demand_summary.schema),
        output.read(f"{run}/zone_kpis", staged.zone_kpis.schema),
        output.read(f"{run}/top_zones", staged.top_zones.schema),
        output.read_report(report_name, staged.execution_report.schema),
        output.read_report(f"{run}/run_summary", staged.run_summary.schema),
    )


def _stage_reports(
    raw: DataFrame,
    zones: DataFrame,
    staging: StagedOutput,
    run: str,
    report_name: str,
    rules: CleaningRules,
) -> RunOutputs:
    started_at = datetime.now()
    start = time.monotonic()
    seconds: dict[str, float] = {}
    with _timed_stage("extract", seconds):
        raw = materialize(raw.select(*TRIP_VALUE_COLUMNS))

    with cached(count_by_rule_and_amounts(raw)) as counts:
        with _timed_stage("transform", seconds):
            cleaner = Cleaner.from_counts(counts, rules)
            trusted = cleaner.clean(raw)

        with _timed_stage("load", seconds), cached(
            kpis.aggregate_for_report(trusted)
        ) as aggregates:
            demand = aggregates.groupBy(*kpis.DEMAND_KEY).agg(*kpis.demand_metrics())
            demand = staging.table(
                f"{run}/demand_summary",
                _sort_in_single_partition(demand, kpis.DEMAND_KEY),
            )
            by_zone = kpis.with_zone_ranks(
                kpis.zone_means(aggregates.filter("kpi_eligible"), zones)
            )
            by_zone = staging.table(
                f"{run}/zone_kpis", _sort_in_single_partition(by_zone, ZONE_KEY)
            )
            top_zones = staging.table(
                f"{run}/top_zones", kpis.get_most_profitable_zones(by_zone)
            )

        seconds["total"] = time.monotonic() - start
        impact = quality.compute_cleaning_impact(cleaner.outcomes(counts))
        summary = summarize_run(impact, kpis.city_means(by_zone), started_at, seconds)
        summary = staging.report(f"{run}/run_summary", summary)
    report = staging.report(report_name, summary.select("data_report.*"))
    return RunOutputs(demand, by_zone, top_zones, report, summary)


def _sort_in_single_partition(
    report: DataFrame, sort_columns: Sequence[str]
) -> DataFrame:
    """Sort a report with at most one row per zone, without the sampling pass of a global sort."""
    return report.coalesce(1).sortWithinPartitions(*sort_columns)


def summarize_run(
    impact: DataFrame,
    city_means: DataFrame,
    started_at: datetime,
    seconds: Mapping[str, float],
) -> DataFrame:
    """Build the one-row run summary, with the cleaning impact and execution report as structs.

    The report's ``corregidos`` duplicates the net revenue; despite its name it is not a count.
    """
    raw_count = col("total_registros_raw")
    record_stats = struct(
        raw_count.alias("total_procesados"),
        col("registros_descartados").alias("descartados"),
        "ingreso_bruto",
        "ingreso_neto",
        col("ingreso_total_limpio").alias("corregidos"),
        col("impacto_ingresos").alias("Impacto_ingresos_limpieza"),
    )
    timings = [
        lit(round(elapsed, 2)).alias(f"{name}_seconds")
        for name, elapsed in seconds.items()
    ]
    report = struct(
        lit(started_at.isoformat()).alias("fecha_ejecucion"),
        record_stats.alias("registros"),
        struct(*timings).alias("tiempos"),
        city_means.select(struct("*")).scalar().alias("KPIs"),
    )
    return impact.select(
        concat(lit(SUCCESS_MESSAGE), raw_count.cast("string")).alias("msg"),
        raw_count.alias("dataframe_count"),
        (raw_count - col("registros_descartados")).alias("processed_data"),
        struct("*").alias("data_quality_impact"),
        report.alias("data_report"),
    )


@contextmanager
def _timed_stage(name: str, seconds: dict[str, float]) -> Iterator[None]:
    start = time.monotonic()
    try:
        yield
    except Exception as error:
        error.add_note(f"The run failed in its {name} stage")
        raise
    seconds[name] = time.monotonic() - start
    log.info("Finished the %s stage in %.2f s", name, seconds[name])


def batch_run_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    table: str | None = None,
    database: DatabaseConfig = CATALOG,
    zones_csv: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the yearly pipeline and return its summary as one flattened row.

    If given, ``table`` and ``zones_csv`` override the trips and the zone lookup in ``data_dir``.
    The table is read from the database at ``jdbc_url`` if set, otherwise from the Spark catalog.
    See ``run_year`` for the outputs written.
    """
    trips = read_warehouse_year(spark, data_dir, year, table, database)
    zones = (
        read_zone_csv(spark, zones_csv) if zones_csv else read_zones(spark, data_dir)
    )
    summary = run_year(trips, zones, output_dir, year, rules).run_summary
    return summary.select(
        "msg",
        "dataframe_count",
        "processed_data",
        "data_quality_impact.*",
        "data_report.KPIs.*",
    ).drop("total_registros_raw", "ingreso_total_limpio")


def run_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the yearly pipeline and return its summary, nested as in the JSON file."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return run_year(trips, zones, output_dir, year, rules).run_summary


def run_report(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the yearly pipeline and return its execution report, nested as in the JSON file."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return run_year(trips, zones, output_dir, year, rules).execution_report


def execution_report_json(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = DEFAULT_YEAR,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the yearly pipeline, overwrite the JSON execution report and return it flattened."""
    report = run_report(spark, data_dir, year=year, rules=rules, output_dir=output_dir)
    return report.select(
        "fecha_ejecucion", "registros.*", "tiempos.*", "KPIs.*"
    ).withColumnRenamed("Impacto_ingresos_limpieza", "impacto_ingresos_limpieza")
