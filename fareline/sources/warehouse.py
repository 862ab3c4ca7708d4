"""Readers for trips in a SQL warehouse, through the Spark catalog or JDBC."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from fareline.functions import trip
from fareline.sources.schemas import conform_trips
from fareline.sources.tables import filter_by_year, read_table


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC connection settings for a warehouse.

    Attributes:
        jdbc_url: Connection URL. If unset, tables are looked up in the Spark catalog instead.
        jdbc_connections: Number of time ranges to split a year into for parallel reads.
        jdbc_options: Additional Spark JDBC reader options, each formatted as ``name=value``.
    """

    jdbc_url: str | None = field(default=None, repr=False)
    jdbc_connections: int = 12
    jdbc_options: Sequence[str] = field(default=(), repr=False)


CATALOG = DatabaseConfig()


def read_warehouse_year(
    spark: SparkSession,
    data_dir: str,
    year: int,
    table: str | None,
    database: DatabaseConfig,
) -> DataFrame:
    """Read one pickup year from a JDBC or catalog table, by default the trips in ``data_dir``."""
    if database.jdbc_url is None:
        return filter_by_year(
            read_catalog_trips(spark, table or register_trips(spark, data_dir)), year
        )
    if not all("=" in option for option in database.jdbc_options):
        raise ValueError("JDBC options are written name=value")
    options = dict(option.split("=", 1) for option in database.jdbc_options)
    num_partitions = database.jdbc_connections
    return read_jdbc_trips(
        spark, database.jdbc_url, table or "trips", year, num_partitions, options
    )


def register_trips(spark: SparkSession, data_dir: str) -> str:
    """Register the Parquet trips as a temporary view and return its name."""
    view_name = f"trips_{uuid.uuid5(uuid.NAMESPACE_URL, str(data_dir)).hex}"
    read_table(spark, data_dir, "trips").createOrReplaceTempView(view_name)
    return view_name


def read_catalog_trips(spark: SparkSession, table: str) -> DataFrame:
    """Read all trips from a catalog table, validating required columns and types."""
    return conform_trips(spark.read.table(table))


def read_jdbc_trips(
    spark: SparkSession,
    url: str,
    table: str,
    year: int,
    num_partitions: int = 12,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one pickup year over JDBC, with filter pushdown and one time range per connection.

    ``options``, such as credentials, are passed to Spark's JDBC reader. The reader interprets
    timezone-naive database timestamps in the JVM time zone, which must match the session time zone.
    """
    reader_options = {
        "url": url,
        "dbtable": table,
        "partitionColumn": "pickup_datetime",
        "lowerBound": f"{year:04d}-01-01 00:00:00",
        "upperBound": f"{year + 1:04d}-01-01 00:00:00",
        "numPartitions": str(num_partitions),
        "fetchsize": "10000",
        **(options or {}),
    }
    raw_df = spark.read.format("jdbc").options(**reader_options).load()
    return conform_trips(raw_df.filter(trip.picked_up_in_year(year)))
