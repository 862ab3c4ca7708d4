"""Shared batch and streaming reader for the published monthly files.

Column names, integer widths and optional columns have drifted over the years, and most files
record their month only in the file name. They are read with an explicit schema that includes both
the published and warehouse column names. A column missing from a file is filled with a sentinel
instead of null, so the scan itself can distinguish it from null values and report the file.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnull,
    lit,
    nullif,
    raise_error,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructField, StructType

from fareline.sources import schemas
from fareline.sources.tables import get_table_location

REQUIRED_COLUMNS = ("file_month", *schemas.TRIP_VALUE_COLUMNS)

# Captures the month from a file or folder name like trips_2022-12.parquet or file_month=2022-12.
_PATH_MONTH_PATTERN = (
    r".*(?:file_month=|(?<!\d)(?=.{7}\.parquet(?:/|$)))(\d{4}-(?:0[1-9]|1[0-2]))"
)

# Sentinels by data type, chosen because they never occur in real meter data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775807L",
    "double": "-1.234567E307D",
    "string": "'<no such column>'",
    "timestamp": "TIMESTAMP '9999-01-01 00:00:00.000001Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-01-01 00:00:00.000001'",
}

# Source types that Spark's Parquet reader can widen to each declared type.
_NARROWER_TYPES = {"bigint": {"tinyint", "smallint", "int"}, "double": {"float"}}

_ERROR_COLUMN = "_fault"


def parse_month_from_path(path: str) -> str | None:
    """Extract ``YYYY-MM`` from the name of a file or one of its parent folders, if present."""
    match = re.match(_PATH_MONTH_PATTERN, path)
    return match and match[1]


def read_monthly_trips(
    spark: SparkSession,
    data_dir: str,
    month: str | None = None,
    check_first: bool = False,
) -> DataFrame:
    """Read the ``monthly_trips`` input table with ``read_monthly_files``."""
    path = get_table_location(spark, data_dir, "monthly_trips").path
    return read_monthly_files(spark, path, month, check_first)


def read_monthly_files(
    spark: SparkSession, path: str, month: str | None = None, check_first: bool = False
) -> DataFrame:
    """Read the files under a path with warehouse names and types, optionally for one ``month``.

    A file that lacks a required column or has both aliases of a column fails the job that reads
    it. With ``check_first``, an extra scan validates the files eagerly and raises ``SchemaError``.
    """
    paths_by_schema = defaultdict(list)
    for paths, file_schema in _read_footer_schemas(spark, [path]):
        paths_by_schema[build_read_schema(file_schema)] += paths

    def read_with_schema(schema: StructType, paths: list[str]) -> DataFrame:
        raw_df = spark.read.schema(schema).parquet(*paths)
        if month is None:
            return _conform_and_flag_errors(raw_df)
        # Predicate pushdown can only skip other months if the filter is on the source column.
        raw_df = raw_df.filter(
            col("file_month").isin(month, expr(_MISSING_COLUMN_SENTINELS["string"]))
        )
        return _conform_and_flag_errors(raw_df).filter(
            coalesce("file_month", lit(month)) == month
        )

    trips = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (read_with_schema(schema, paths) for schema, paths in paths_by_schema.items()),
    )
    if not check_first:
        return _raise_on_file_errors(trips)
    for (error_message,) in trips.select(_ERROR_COLUMN).dropna().take(1):
        raise schemas.SchemaError(unquote(error_message))
    return trips.drop(_ERROR_COLUMN)


def conform_monthly_files(raw_df: DataFrame) -> DataFrame:
    """Conform and validate data read with ``build_read_schema``, as ``read_monthly_files`` does."""
    return _raise_on_file_errors(_conform_and_flag_errors(raw_df))


def find_undeclared_columns(spark: SparkSession, path: str) -> StructType:
    """Return the columns in the files under a path that are not in the declared schema."""
    declared_names = build_read_schema(StructType()).names
    fields = {
        f.name.lower(): f
        for _, schema in _read_footer_schemas(spark, [path])
        for f in schema
    }
    return StructType(
        [field for name, field in fields.items() if name not in declared_names]
    )


def build_read_schema(file_schema: StructType) -> StructType:
    """The declared columns in both spellings, followed by any others that are stored.

    A column whose stored type the reader cannot widen is read as it is, and cast afterwards.
    """
    extra_fields = {field.name.lower(): field for field in file_schema}
    fields = []
    for declared in schemas.MONTHLY_TRIPS:
        for name in _get_column_aliases(declared.name):
            data_type = extra_fields.pop(name, declared).dataType
            narrower_types = _NARROWER_TYPES.get(declared.dataType.simpleString(), ())
            if name == "file_month" or data_type.simpleString() in {
                "void",
                *narrower_types,
            }:
                data_type = declared.dataType
            sentinel = _MISSING_COLUMN_SENTINELS.get(data_type.simpleString())
            fields.append(
                StructField(
                    name, data_type, True, sentinel and {"EXISTS_DEFAULT": sentinel}
                )
            )
    return StructType([*fields, *extra_fields.values()])


def _get_column_aliases(source_name: str) -> list[str]:
    return list(dict.fromkeys([source_name, schemas.to_warehouse_name(source_name)]))


def _read_footer_schemas(
    spark: SparkSession, paths: Sequence[str]
) -> Iterator[tuple[list[str], StructType]]:
    """Yield groups of compatible paths with their merged schema. Executors read the footers."""
    try:
        yield list(paths), spark.read.parquet(*paths, mergeSchema=True).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        # Types rarely change between months, so bisecting finds the boundaries in a few steps.
        files = spark.read.schema(schemas.MONTHLY_TRIPS).parquet(*paths).inputFiles()
        files = sorted(map(unquote, files))
        yield from _read_footer_schemas(spark, files[: len(files) // 2])
        yield from _read_footer_schemas(spark, files[len(files) // 2 :])


def _conform_and_flag_errors(raw_df: DataFrame) -> DataFrame:
    """Apply warehouse names and types, and flag each row with its file's schema error, if any."""

    def is_column_present(name: str) -> Column:
        sentinel = _MISSING_COLUMN_SENTINELS.get(
            raw_df.schema[name].dataType.simpleString()
        )
        return ~col(name).eqNullSafe(expr(sentinel)) if sentinel else lit(True)

    path = col("_metadata.file_path")
    path_month = nullif(regexp_extract(path, _PATH_MONTH_PATTERN, 1), lit(""))
    conformed_cols, missing_cols, duplicate_cols, known_aliases = [], [], [], []
    for declared in schemas.MONTHLY_TRIPS:
        aliases, warehouse_name = _get_column_aliases(
            declared.name
        ), schemas.to_warehouse_name(declared.name)
        presence_flags = list(map(is_column_present, aliases))
        candidates = [
            when(is_present, schemas.cast_field(raw_df.schema[name], declared.dataType))
            for name, is_present in zip(aliases, presence_flags, strict=True)
        ]
        if warehouse_name == "file_month":
            candidates.append(when(~presence_flags[0], path_month))
            presence_flags = [presence_flags[0] | path_month.isNotNull()]
        if warehouse_name in REQUIRED_COLUMNS:
            missing_cols.append(when(~reduce(or_, presence_flags), warehouse_name))
        if len(aliases) > 1:
            duplicate_cols.append(
                when(presence_flags[0] & presence_flags[1], " and ".join(aliases))
            )
        conformed_cols.append(coalesce(*candidates).alias(warehouse_name))
        known_aliases += aliases

    def build_error_message(description: str, columns: list[Column]) -> Column:
        message = concat(path, lit(description), concat_ws(", ", *columns))
        return when(coalesce(*columns).isNotNull(), message)

    error_message = coalesce(
        build_error_message(" lacks required columns: ", missing_cols),
        build_error_message(" has both spellings of a column: ", duplicate_cols),
    )
    extra_cols = [name for name in raw_df.columns if name not in known_aliases]
    return schemas.replace_nan_with_null(
        raw_df.select(*conformed_cols, *extra_cols, error_message.alias(_ERROR_COLUMN))
    )


def _raise_on_file_errors(trips: DataFrame) -> DataFrame:
    is_valid = when(isnull(_ERROR_COLUMN), True).otherwise(
        raise_error(col(_ERROR_COLUMN))
    )
    return trips.filter(is_valid).drop(_ERROR_COLUMN)
