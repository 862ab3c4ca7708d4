"""End-to-end pipeline for published monthly files in their downloaded format."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fareline.operators import kpis
from fareline.operators.enrich import ZONE_KEY
from fareline.plans.yearly_run import run_reports
from fareline.rules import DEFAULT_RULES, CleaningRules
from fareline.sources.files import Folder, create_empty_df
from fareline.sources.monthly import parse_month_from_path, read_monthly_files
from fareline.sources.outputs import OutputFolder
from fareline.sources.schemas import TRIPS, require_columns
from fareline.sources.tables import filter_by_month, read_zones
from fareline.sources.zone_csv import read_zone_csv

log = logging.getLogger(__name__)


def process_monthly_files(
    paths: Sequence[str],
    zones: DataFrame,
    output_dir: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean and report on each file independently, and return zone rankings per ``file_month``.

    Each path is a Parquet file or directory named like ``trips_2022-12.parquet``; only trips
    picked up in that month are included. All files are validated before anything is written.
    Reports are written to ``monthly_runs/<month>``, overwriting that month's previous reports.
    """
    spark = zones.sparkSession
    require_columns(zones, ["locationid", *ZONE_KEY], "zone lookup")
    trips_by_month: dict[str, DataFrame] = {}
    for path in paths:
        month = parse_month_from_path(path.rstrip("/").rpartition("/")[2])
        if month is None or month in trips_by_month:
            raise ValueError(
                f"{path} is not named after a month of its own, such as 2022-12"
            )
        trips_by_month[month] = filter_by_month(
            read_monthly_files(spark, path, check_first=True), month
        )

    output = OutputFolder(spark, output_dir)
    rankings_df = _with_file_month(
        None, kpis.rank_zones(create_empty_df(spark, TRIPS), zones)
    )
    for month, raw_df in sorted(trips_by_month.items()):
        run_dir = f"monthly_runs/{month}"
        reports = run_reports(
            raw_df, zones, output, run_dir, f"{run_dir}/execution_report", rules
        )
        rankings_df = rankings_df.union(_with_file_month(month, reports.zone_kpis))
    return rankings_df


def _with_file_month(month: str | None, df: DataFrame) -> DataFrame:
    return df.select(lit(month).cast("string").alias("file_month"), "*")


def published_file_run(
    spark: SparkSession,
    data_dir: str,
    *,
    files: Sequence[str] = (),
    zones_csv: str | None = None,
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the full pipeline on each published monthly file, parsing the month from its name.

    ``files`` defaults to the files in ``data_dir`` whose names contain a month. ``zones_csv``
    overrides the zone lookup. See ``process_monthly_files`` for the outputs written.
    """
    folder = Folder(spark, data_dir)
    paths = files or [
        (folder / name).path for name in folder.names() if parse_month_from_path(name)
    ]
    if not paths:
        log.warning("%s has no files that are named after a month", data_dir)
    zones_df = (
        read_zone_csv(spark, zones_csv) if zones_csv else read_zones(spark, data_dir)
    )
    return process_monthly_files(paths, zones_df, output_dir, rules)
