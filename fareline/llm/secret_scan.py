"""Detect and redact credentials in a single scan, with built-in Spark functions and no shuffle.

Three regexes match the common formats. Any other long run of key characters is reported if the
randomness tests flag it, with the false discovery rate controlled per document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    get,
    greatest,
    inline,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from fareline.llm.expressions import distinct, let, find_matches, prefix_scan
from fareline.llm.inputs import select_id_and_text, text_or_empty
from fareline.llm.randomness import ordinary_text_p_value, apply_benjamini_hochberg

SECRET_KINDS = ("assign", "access", "hex", "random")

# A value assigned to a credential-like name, an access key id, and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
HEX_PATTERN = r"[0-9a-f]{32,}"
MIN_ASSIGNED_LENGTH = 8

# Randomness test candidates: runs of base64 characters, and the alphanumeric runs within them.
KEY_RUN_PATTERN = r"[A-Za-z0-9+/_-]{20,}"
ALPHANUMERIC_RUN_PATTERN = r"[A-Za-z0-9]{20,}"


def secret_spans(text: Column, false_discovery_rate: float = 0.01) -> Column:
    """Return the secret spans in non-null text, sorted by ``start``, then ``SECRET_KINDS`` order.

    Each span has a ``kind``, ``start`` and exclusive ``end``, in code points. Spans may overlap.
    """

    def has_min_length(match: Column) -> Column:
        return (
            F.length(regexp_extract(match["value"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def add_alphanumeric_runs(runs: Column) -> Column:
        has_separator = exists(runs, lambda run: run["value"].rlike("[+/_-]"))
        all_runs = distinct(concat(runs, find_matches(text, ALPHANUMERIC_RUN_PATTERN)))
        return when(has_separator, all_runs).otherwise(runs)

    def add_p_value(match: Column) -> Column:
        return match.withField("chance", ordinary_text_p_value(match["value"]))

    def to_spans(kind_index: int, matches: Column) -> Column:
        def to_span(match: Column) -> Column:
            kind = lit(kind_index).alias("kind")
            return struct(
                match["start"].alias("start"), kind, match["end"].alias("end")
            )

        return transform(matches, to_span)

    def resolve_kind_name(span: Column) -> Column:
        kind = get(lit(list(SECRET_KINDS)), span["kind"]).alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    candidates = let(find_matches(text, KEY_RUN_PATTERN), add_alphanumeric_runs)
    matches_by_kind = (
        F.filter(find_matches(text, ASSIGNMENT_PATTERN), has_min_length),
        find_matches(text, ACCESS_KEY_PATTERN),
        find_matches(text, HEX_PATTERN),
        apply_benjamini_hochberg(
            transform(candidates, add_p_value), false_discovery_rate
        ),
    )
    spans = concat(
        *(to_spans(index, matches) for index, matches in enumerate(matches_by_kind))
    )
    return transform(sort_array(spans), resolve_kind_name)


def find_secrets(docs: DataFrame, *, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return each document's ``doc_id`` and ``spans``, as computed by ``secret_spans``.

    Texts are scanned in full; null or empty text has no spans. Returns one row per input row,
    including duplicates and rows with a null id. Other columns are ignored.
    """
    spans = secret_spans(col("text"), false_discovery_rate)
    return select_id_and_text(docs).select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame,
    *,
    placeholder: str = "[REDACTED]",
    length_column: str | None = None,
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, merging overlapping or adjacent spans.

    If given, ``length_column`` is updated to the length of each redacted text. Rows without
    secrets, including those with null text, and all other columns are unchanged.
    """
    text = col("text")
    redacted = let(
        secret_spans(text_or_empty(), false_discovery_rate),
        lambda spans: when(size(spans) > 0, _redact_spans(text, spans, placeholder)),
    )
    row, new_text = col("row"), col("redacted")
    updated_row = row.withField("text", new_text)
    if length_column:
        length = F.length(new_text).cast(docs.schema[length_column].dataType)
        updated_row = updated_row.withField(length_column, length)
    rows = docs.select(struct("*").alias("row"), redacted.alias("redacted"))
    return rows.select(
        inline(array(when(new_text.isNull(), row).otherwise(updated_row)))
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    def rebuild_text(chars: Column, max_ends: Column) -> Column:
        def redact_segment(span: Column, index: Column) -> Column:
            start = coalesce(get(max_ends, index - 1), lit(0))
            gap = array_join(F.slice(chars, start + 1, span["start"] - start), "")
            return when(
                (index == 0) | (span["start"] > start), concat(gap, lit(placeholder))
            )

        suffix = substr(text, element_at(max_ends, -1) + 1)
        return concat(array_join(transform(spans, redact_segment), ""), suffix)

    # A character array can be sliced without scanning to the offset, unlike a UTF-8 string.
    max_ends = prefix_scan(spans["end"], greatest)
    return let(
        split(text, ""),
        lambda chars: let(max_ends, lambda ends: rebuild_text(chars, ends)),
    )
