"""Jobs that load, version and audit the zone lookup."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from fareline.functions.figures import sum_if
from fareline.functions.trip import ROUTE_COLUMNS
from fareline.operators.enrich import ZONE_KEY
from fareline.operators.quantiles import value_counts
from fareline.operators.zone_history import with_zone_at_pickup, build_zone_versions
from fareline.plans.inputs import read_valid
from fareline.rules import DEFAULT_YEAR
from fareline.sources.outputs import OutputFolder
from fareline.sources.schemas import ZONE_FILE_LINES
from fareline.sources.tables import (
    ZONE_NAME_COLUMNS,
    read_table,
    read_trips,
    read_zone_revisions,
    read_zones,
)
from fareline.sources.zone_csv import parse_zone_lines


def zone_csv_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load the lookup's CSV lines into a typed table and quarantine malformed lines.

    Deduplicates by location id, keeping the last line.
    """
    lines = parse_zone_lines(
        read_table(spark, data_dir, "zone_file_lines", ZONE_FILE_LINES.names)
    )
    output = OutputFolder(spark, output_dir)
    output.replace(
        "bad_zone_lines", lines.filter("not well_formed").select(ZONE_FILE_LINES.names)
    )
    zones = (
        lines.filter("well_formed")
        .groupBy("locationid")
        .agg(
            max_by(struct(*ZONE_NAME_COLUMNS, "line_no"), "line_no").alias("last_line")
        )
        .select("locationid", "last_line.*")
    )
    return output.replace("zone_lookup", zones)


def zone_lookup_history(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write every version of each zone with its validity period (SCD Type 2).

    A backdated revision can renumber later versions or turn a no-op into a change, so the history
    is always rebuilt from the full revision log. This makes the job idempotent.
    """
    versions = build_zone_versions(
        read_zones(spark, data_dir), read_zone_revisions(spark, data_dir)
    )
    return OutputFolder(spark, output_dir).replace("zone_history", versions)


def zone_revenue_as_of(
    spark: SparkSession, data_dir: str, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Aggregate valid trips and revenue by zone name as of pickup time."""
    trips_with_zone = with_zone_at_pickup(
        read_valid(spark, data_dir, year),
        read_zones(spark, data_dir),
        read_zone_revisions(spark, data_dir),
    )
    return trips_with_zone.groupBy(*ZONE_KEY).agg(
        count("*").alias("trips"),
        F.sum("fare_amount").alias("revenue"),
        count_if("is_revised").alias("revised_trips"),
    )


def zone_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between all trips and the zone lookup, in both directions.

    An id is ``missing`` (null), ``unlisted``, ``unnamed``, ``unused`` or ``ok``. ``ids_with_name``
    shows where several ids will merge in reports because they share a zone and borough.
    """
    is_pickup, is_dropoff = (col("end") == column for column in ROUTE_COLUMNS)
    usage = (
        value_counts(read_trips(spark, data_dir), *ROUTE_COLUMNS)
        .unpivot("trips", list(ROUTE_COLUMNS), "end", "locationid")
        .groupBy("locationid")
        .agg(
            sum_if(is_pickup, "trips").alias("pickups"),
            sum_if(is_dropoff, "trips").alias("dropoffs"),
        )
    )
    is_named = col("zone").isNotNull() & col("borough").isNotNull()
    lookup_ids = read_zones(spark, data_dir).select(
        "locationid",
        lit(True).alias("listed"),
        when(is_named, count("*").over(Window.partitionBy(*ZONE_KEY))).alias(
            "ids_with_name"
        ),
    )
    status = (
        when(isnull("locationid"), "missing")
        .when(isnull("listed"), "unlisted")
        .when(isnull("ids_with_name"), "unnamed")
        .when(col("pickups") + col("dropoffs") == 0, "unused")
        .otherwise("ok")
    )
    return (
        usage.join(lookup_ids, "locationid", "full")
        .fillna(0, ["pickups", "dropoffs"])
        .select(
            col("locationid").alias("location_id"),
            "pickups",
            "dropoffs",
            status.alias("status"),
            "ids_with_name",
        )
    )
