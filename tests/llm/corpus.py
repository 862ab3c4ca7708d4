"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from fareline.llm.inputs import resolve_tokenizer_path

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block class_id copies count density digest dimension group ids key node number position rank"
    " redacted row rule score spans start token tokens toxic vector verdict _slice"
).split()

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa ré si tö vu".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a text of random pseudo-words. Different seeds give unrelated texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t \r\n",
    "a",
    "It's 12,345.67 -- they'll say: \"don't!\"  Twice...\n\n  and'S again   ",
    "naïve café e\u0301 İstanbul ΟΔΟΣ straße 東京 タワー\u3000 x\u00a0 y\u2003\n z\u0085 w",
    "👩‍👩‍👧 🇪🇸 \U0001d400\U0001d401 \ufeffmark \x00 null \x1c sep",
    "before<|endoftext|>after <|endoftext|> <|startoftext|>. <|endoftext",
    "x" * 40_000,
    " " * 3_000 + "!" * 3_000 + "७" * 3_000,
    generate_text(1, 30_000),
    "the same text",
    "the same text",
]
EDGE_CASE_ROWS = [
    *((10 * n - 30, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (500, "a repeated row"),
    (500, "a repeated row"),
    (501, generate_text(2, 4_000)),
    (501, generate_text(2, 4_000)),
    (502, "one id"),
    (502, "with two texts"),
    (None, "a text without an id"),
    (None, None),
    (2**62, generate_text(3, 300)),
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that expose name collisions."""
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in types
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs."""
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build an embeddings DataFrame from (vec_id, embedding) pairs."""
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def get_reference_token_ids(
    name: str, rows: Iterable[tuple]
) -> list[tuple[int | None, list[int]]]:
    """Return (doc_id, token ids) pairs, encoding each full text with the tokenizers library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for order-independent comparison, converting list values to tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
