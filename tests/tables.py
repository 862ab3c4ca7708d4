"""Helpers for building small input tables in tests."""

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fareline.session import BROADCAST_BYTES, ROWS_PER_TASK
from fareline.sources import schemas

# Force many partitions, distributed quantiles and shuffle joins, even on small tables.
LARGE_PATH_SETTINGS = {
    ROWS_PER_TASK: 20,
    BROADCAST_BYTES: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

SCHEMAS = {
    "trips": schemas.TRIPS,
    "monthly_trips": schemas.MONTHLY_TRIPS,
    "trip_corrections": schemas.TRIP_CORRECTIONS,
    "text_trips": schemas.TEXT_TRIPS,
    "trip_feed": schemas.TRIP_FEED,
    "zone_lookup": schemas.ZONE_LOOKUP,
    "zone_revisions": schemas.ZONE_REVISIONS,
    "zone_file_lines": schemas.ZONE_FILE_LINES,
}


def zone(location_id: int, borough: str | None, name: str | None) -> dict:
    return {
        "locationid": location_id,
        "borough": borough,
        "zone": name,
        "service_zone": "Core",
    }


ZONES = [
    zone(1, "North", "A"),
    zone(2, "North", "B"),
    zone(3, "North", "B"),
    zone(4, "South", "C"),
    zone(5, "Unknown", "N/A"),
    zone(6, "N/A", "Outside"),
]


def to_datetime(timestamp: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def ride(
    trip_id: int,
    pickup: str | datetime = "2022-01-04 12:00:00",
    seconds: float | None = 600,
    distance: float | None = 2.0,
    fare: float | None = 10.0,
    location: int | None = 1,
    **others: object,
) -> dict:
    """Build a row for the trips table from valid defaults and any overrides."""
    pickup = to_datetime(pickup)
    return {
        "trip_id": trip_id,
        "vendor_id": 1,
        "pickup_datetime": pickup,
        "dropoff_datetime": (
            None if seconds is None else pickup + timedelta(seconds=seconds)
        ),
        "passenger_count": 1,
        "trip_distance": distance,
        "rate_code": 1,
        "fare_amount": fare,
        "pickup_location_id": location,
        "dropoff_location_id": 4,
        "loaded_at": pickup.replace(hour=2, minute=0, second=0, microsecond=0)
        + timedelta(days=1),
        **others,
    }


def make_monthly_row(file_month: str, trip: dict) -> dict:
    """Convert a trip to a row for the monthly files."""
    source_fields = {
        source_name: trip[warehouse_name]
        for source_name, warehouse_name in schemas.WAREHOUSE_NAMES.items()
    }
    return {**trip, **source_fields, "file_month": file_month}


def make_correction(
    change_id: int, changed_at: str | datetime, change_type: str | None, trip: dict
) -> dict:
    """Build a corrections log row from a trip and its change metadata."""
    return trip | {
        "change_id": change_id,
        "changed_at": to_datetime(changed_at),
        "change_type": change_type,
    }


def make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_trips_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return schemas.conform_trips(
        spark.createDataFrame(make_arrow_table("trips", rows), schemas.TRIPS)
    )


def add_file(data_dir: str | Path, table_name: str, rows: Sequence[dict]) -> None:
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Readers skip hidden files, so a running stream never sees a partially written file.
    pq.write_table(make_arrow_table(table_name, rows), table_dir / ".incoming")
    (table_dir / ".incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(base_dir: Path, **rows_by_table: Sequence[dict]) -> str:
    """Write all input tables. Omitted tables are empty, except for a small default zone lookup."""
    data_dir = base_dir / f"data-{uuid.uuid4().hex}"
    for table_name in SCHEMAS:
        add_file(
            data_dir,
            table_name,
            {"zone_lookup": ZONES, **rows_by_table}.get(table_name, []),
        )
    return str(data_dir)
