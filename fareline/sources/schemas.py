"""Input table schemas, and the validation and casts that conform trips to the warehouse schema."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from fareline.functions import casts

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIPS = build_schema(
    trip_id=LONG,
    vendor_id=LONG,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    passenger_count=LONG,
    trip_distance=DOUBLE,
    rate_code=IntegerType(),
    store_and_fwd_flag=TEXT,
    payment_type=TEXT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    total_amount=DOUBLE,
    pickup_location_id=LONG,
    dropoff_location_id=LONG,
    remarks=TEXT,
    loaded_at=TIME,
)
MONTHLY_TRIPS = build_schema(
    file_month=TEXT,
    vendorid=LONG,
    tpep_pickup_datetime=TIME,
    tpep_dropoff_datetime=TIME,
    passenger_count=LONG,
    trip_distance=DOUBLE,
    pulocationid=LONG,
    dolocationid=LONG,
    payment_type=TEXT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    total_amount=DOUBLE,
)
TRIP_CORRECTIONS = build_schema(
    change_id=LONG,
    trip_id=LONG,
    changed_at=TIME,
    change_type=TEXT,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    passenger_count=LONG,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    pickup_location_id=LONG,
    reason=TEXT,
)
TEXT_TRIPS = build_schema(
    record_id=LONG,
    export_id=LONG,
    pickup_datetime=TEXT,
    dropoff_datetime=TEXT,
    passenger_count=TEXT,
    trip_distance=TEXT,
    fare_amount=TEXT,
    pickup_location_id=TEXT,
)
TRIP_FEED = build_schema(message_id=LONG, received_at=TIME, payload=TEXT)
ZONE_LOOKUP = build_schema(locationid=LONG, borough=TEXT, zone=TEXT, service_zone=TEXT)
ZONE_REVISIONS = build_schema(
    revision_id=LONG,
    effective_at=TIME,
    locationid=LONG,
    borough=TEXT,
    zone=TEXT,
    service_zone=TEXT,
)
ZONE_FILE_LINES = build_schema(line_no=LONG, line_text=TEXT)

# Trip columns required for cleaning and reporting. Any other columns are passed through.
TRIP_VALUE_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "pickup_location_id",
)

# Maps column names in the published monthly files to their warehouse names.
WAREHOUSE_NAMES = {
    "vendorid": "vendor_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}


class SchemaError(ValueError):
    """Raised when an input's schema does not meet a job's requirements."""


def to_warehouse_name(name: str) -> str:
    """Return a column's warehouse name, ignoring case. Unknown names are returned unchanged."""
    lower_name = name.lower()
    return (
        lower_name
        if lower_name in TRIPS.names
        else WAREHOUSE_NAMES.get(lower_name, name)
    )


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    """Return ``df``, or raise a ``SchemaError`` listing all missing required columns."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name not in present]
    if missing:
        raise SchemaError(f"{source} lacks required columns: {', '.join(missing)}")
    return df


def with_warehouse_names(trips: DataFrame) -> DataFrame:
    """Rename columns to their warehouse names. Raise ``SchemaError`` if two names collide."""
    source_names: dict[str, str] = {}
    for name in trips.columns:
        first_seen = source_names.setdefault(to_warehouse_name(name), name)
        if first_seen != name:
            raise SchemaError(
                f"trips has both spellings of a column: {first_seen} and {name}"
            )
    return trips if list(source_names) == trips.columns else trips.toDF(*source_names)


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, DoubleType | FloatType)
    ]
    return df.withColumns({name: casts.nan_to_null(col(name)) for name in float_cols})


def conform_trips(trips: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Conform trips from any source to warehouse names and types, replacing NaN with null.

    Timestamps and pickup location IDs that arrive as strings must be well formed, since a wrong
    guess would move a trip to another period or zone. A malformed amount or count becomes null.

    ``predicate`` is an optional filter that must reject nulls. It is also applied before NaN
    replacement, which would otherwise block predicate pushdown to the source.
    """
    trips = require_columns(with_warehouse_names(trips), TRIP_VALUE_COLUMNS, "trips")
    target_types = {name: TRIPS[name].dataType for name in TRIP_VALUE_COLUMNS}
    fields_to_cast = [
        f for f in trips.schema if target_types.get(f.name, f.dataType) != f.dataType
    ]
    if fields_to_cast:
        trips = trips.withColumns(
            {f.name: cast_field(f, target_types[f.name]) for f in fields_to_cast}
        )
    if predicate is None:
        return replace_nan_with_null(trips)
    return replace_nan_with_null(trips.filter(predicate)).filter(predicate)


def cast_field(field: StructField, target_type: DataType) -> Column:
    """Cast a column to ``target_type`` using the rules described in ``conform_trips``."""
    name, source_type = field.name, field.dataType
    if source_type == target_type or target_type == TEXT:
        return col(name).cast(target_type)
    if isinstance(source_type, StringType):
        if target_type == TIME:
            return casts.cast_strict(name, casts.to_time)
        if to_warehouse_name(name) == "pickup_location_id":
            return casts.cast_strict(name, casts.to_integer)
        return casts.to_number(col(name)).try_cast(target_type)
    if isinstance(source_type, DoubleType | FloatType) and target_type != TIME:
        return casts.nan_to_null(col(name)).cast(target_type)
    if isinstance(source_type, TimestampType if target_type == TIME else NumericType):
        return col(name).cast(target_type)
    raise SchemaError(
        f"{name} is {source_type.simpleString()}, expected {target_type.simpleString()}"
    )
