"""Detect which parts of a table have changed using checksums, without shuffling its rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, isnull, try_sum, xxhash64


def aggregate_digest(*columns: Column | str) -> Column:
    """Return an aggregate checksum that changes when a row is added, removed, duplicated or updated."""
    # Hash functions skip nulls, so add null flags to distinguish the same values in different columns.
    hash_inputs = [*columns, *map(isnull, columns)]
    return xxhash64(
        count("*"), try_sum(F.hash(*hash_inputs)), bit_xor(xxhash64(*hash_inputs))
    )


def collect_digests_by_label(
    df: DataFrame, label: Column, *columns: Column | str
) -> dict[str, list[int]]:
    """Collect the row count and digest for each value of a low-cardinality label, such as month."""
    digests = df.groupBy(label.alias("label")).agg(
        count("*"), aggregate_digest(*columns)
    )
    digests = digests.withColumn("label", col("label").cast("string"))
    return {
        label_value: [row_count, digest]
        for label_value, row_count, digest in digests.collect()
    }
