"""Pack related documents into training sequences using a space-filling curve.

Each document's tokens are feature-hashed into a vector and randomly projected to a few dimensions.
Sorting by Hilbert key then places documents with similar vocabularies together. Documents are
concatenated in that order and split into sequences, so only the last sequence needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fareline.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    split_batches,
    to_bytes_and_offsets,
    concat_ranges,
)
from fareline.llm.hilbert import hilbert_keys
from fareline.llm.inputs import select_id_and_text
from fareline.llm.sharing import broadcast_helper
from fareline.llm.words import DocumentEncoder
from fareline.operators.ordered import add_running_totals

_NUM_FEATURES = 256

# Range partition boundaries are doubles, which represent integers exactly up to this many bits.
_POSITION_BITS = 53

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " curve_key long, ids binary"
)


class _HilbertProjector:
    """Computes Hilbert keys for documents from their token ids."""

    def __init__(self, vocab_size: int, dimensions: int, bits: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self._features = rng.integers(_NUM_FEATURES, size=vocab_size, dtype=np.uint8)
        directions = rng.standard_normal((_NUM_FEATURES, dimensions))
        # Remove the diagonal component, which all vectors share and so carries no information.
        self._directions = directions - directions.mean(axis=0)
        self._bits = bits

    def keys(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        bins = np.repeat(np.arange(len(lengths)) * _NUM_FEATURES, lengths)
        bins += self._features[ids]
        counts = np.bincount(bins, minlength=len(lengths) * _NUM_FEATURES).reshape(
            -1, _NUM_FEATURES
        )
        # Projections of unit vectors are roughly standard normal; tanh spreads them over the grid.
        points = np.tanh(np.sqrt(counts / lengths[:, None]) @ self._directions)
        cells = np.minimum((points + 1) * 2 ** (self._bits - 1), 2**self._bits - 1)
        return hilbert_keys(cells, self._bits)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_tokens: int = 1024,
    dimensions: int = 4,
    bits: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` and split them into pieces that fill sequences.

    Each piece has its ``doc_id``, ``start`` within the document, ``length``, ``sequence_id`` and
    ``offset`` within that sequence, the document's ``doc_tokens`` and ``curve_key``, and ``ids`` as
    little-endian unsigned 32-bit integers. ``bits`` is the curve's resolution per dimension.

    Null or empty text yields only ``end_id``, and long documents span as many sequences as needed.
    Documents with the same curve key, such as duplicates, are ordered by a hash of their id, which
    also spreads a skewed key across tasks. Every row is packed, including duplicates and rows with
    a null id. Other columns are ignored, and empty input produces no pieces.
    """
    salt_bits = _POSITION_BITS - dimensions * bits
    if sequence_tokens < 1 or salt_bits < 0:
        raise ValueError(
            f"A sequence needs a token, and a key at most {_POSITION_BITS} bits"
        )
    encoder = DocumentEncoder(tokenizer_path, end_id)
    dtype = encoder.dtype
    helpers = broadcast_helper(
        docs.sparkSession,
        (encoder, _HilbertProjector(encoder.id_count, dimensions, bits, seed)),
    )

    def encode_and_project(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_encoder, projector = helpers.value
        for batch in split_batches(batches, "text"):
            ids, offsets = doc_encoder.encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "curve_key": projector.keys(ids, np.diff(offsets)),
                    "doc_tokens": np.diff(offsets),
                    "ids": to_binary_column(ids, offsets),
                }
            )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            yield _split_at_sequence_boundaries(batch, dtype, sequence_tokens)

    encoded_df = select_id_and_text(docs).mapInArrow(
        encode_and_project, "doc_id long, curve_key long, doc_tokens long, ids binary"
    )
    position = shiftleft("curve_key", salt_bits) + pmod(
        xxhash64("doc_id"), 1 << salt_bits
    )
    encoded_df = encoded_df.withColumn("position", position)
    # Long documents have similar vectors and cluster on the curve, so balance tasks by token count.
    totals_df = add_running_totals(
        encoded_df,
        [],
        "position",
        ["doc_tokens"],
        ties=["doc_id", "ids"],
        weight="doc_tokens",
    )
    return totals_df.drop("position", "doc_tokens_total").mapInArrow(
        split_into_pieces, _PIECE_SCHEMA
    )


def _split_at_sequence_boundaries(
    docs: pa.RecordBatch, dtype: np.dtype, seq_len: int
) -> pa.RecordBatch:
    """Split documents at sequence boundaries, using their offsets in the token stream."""
    doc_tokens = docs["doc_tokens"].to_numpy()
    doc_ends = docs["doc_tokens_so_far"].to_numpy()
    doc_starts = doc_ends - doc_tokens
    piece_counts = (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
    doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
    sequence_ids = concat_ranges(doc_starts // seq_len, piece_counts)
    starts = np.maximum(doc_starts[doc_indices], sequence_ids * seq_len)
    lengths = np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * seq_len) - starts
    ids = to_bytes_and_offsets(docs["ids"])[0].view(dtype).astype("<u4")
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts - doc_starts[doc_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": starts % seq_len,
            "curve_key": docs["curve_key"].take(doc_indices),
            "ids": to_binary_column(ids, lengths_to_offsets(lengths)),
        }
    )


def build_sequences(
    pieces: DataFrame, *, pad_id: int, sequence_tokens: int = 1024
) -> DataFrame:
    """Assemble pieces into training rows: ``sequence_id``, ``n_tokens``, ``offsets`` and ``ids``.

    ``offsets`` holds the start of each piece, for masking attention between documents. A short
    sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_tokens
    )
    padded_ids = rpad(
        ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )
