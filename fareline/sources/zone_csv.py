"""Read and parse the zone lookup in its published format, a quoted CSV file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, when

from fareline.functions.casts import is_full_match
from fareline.sources.schemas import ZONE_LOOKUP
from fareline.sources.tables import replace_placeholders_with_null

# A quote inside a quoted field is escaped by doubling it.
_CSV_OPTIONS = {"quote": '"', "escape": '"'}

# Spark's CSV parser accepts unterminated quotes and signed IDs, so the line format is
# validated separately.
_ID_PATTERN = r'\d{1,9}|"\d{1,9}"'
_NAME_PATTERN = r'"(?:[^"]++|"")*+"|(?!")(?:[^",]++|"[^",]*+")*+'
_RECORD_PATTERN = rf"(?:{_ID_PATTERN})(?:,(?:{_NAME_PATTERN})){{3}}"


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone lookup CSV with a header line, failing on any malformed record."""
    zones = spark.read.options(**_CSV_OPTIONS).csv(
        path, ZONE_LOOKUP, header=True, mode="FAILFAST"
    )
    return replace_placeholders_with_null(zones)


def parse_zone_lines(lines: DataFrame) -> DataFrame:
    """Parse the numbered lines of a lookup file, skipping the header and empty lines.

    Adds ``well_formed`` and the lookup columns, which are null for a malformed line: one with an
    unterminated quote, a field count other than four, or an ID that is not one to nine digits.
    """
    text = col("line_text")
    header_line_no = lines.agg(F.min("line_no")).scalar()
    record = from_csv(text, ZONE_LOOKUP.simpleString(), _CSV_OPTIONS)
    return replace_placeholders_with_null(
        lines.filter((col("line_no") > header_line_no) & (text != ""))
        .withColumn("well_formed", is_full_match(text, _RECORD_PATTERN))
        .withColumn("record", when(col("well_formed"), record))
        .select("line_no", "line_text", "well_formed", "record.*")
    )
