"""Byte-level BPE tokeniser that parallelises long texts across tasks.

A text is split into overlapping chunks, and each chunk is pre-tokenised independently. A scan that
starts in the middle of a pre-token is misaligned at first, but the split pattern has no lookbehind,
so two scans agree after their first common boundary. Each chunk starts at a *split point*, one of
its own pre-token boundaries late in the overlap, and the previous chunk checks that it has the same
boundary. The pre-tokens between a chunk's two split points are then encoded. If the scans are not
aligned at a split point, e.g. when one pre-token covers the whole overlap, the rest of that text is
re-tokenised.
"""

import base64
import hashlib
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit
from pyspark.sql.types import StructType

from fareline.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    split_batches,
    to_bytes_and_offsets,
    to_list_column,
)
from fareline.llm.inputs import select_id_and_text
from fareline.llm.merging import merge_pairs
from fareline.llm.new_characters import UNASSIGNED, unknown_to_tiktoken
from fareline.llm.sharing import broadcast_helper
from fareline.llm.words import WordCache

# GPT-2 pre-tokenisation pattern: contractions, then letters, digits, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of trailing pre-tokens in a truncated text that could change if more text followed.
_UNSTABLE_PIECES = 3

# A task that encodes and decodes has two Python workers, so each gets smaller batches than usual.
_ENCODE_BATCH_BYTES = 1 << 21
_DECODE_BATCH_IDS = 1 << 18

_CHUNK_SCHEMA = "doc_id long, key binary, number int, is_last boolean, text string"
_ENCODED_CHUNK_SCHEMA = (
    "doc_id long, key binary, number int, in_step boolean, ids array<int>"
)
_ENCODED_SCHEMA = "doc_id long, ids array<int>"


class _Vocabulary:
    """Tokeniser state that tasks use to pre-tokenise, encode and decode."""

    def __init__(self, ranks_path: str, pattern: str) -> None:
        lines = map(
            bytes.split, filter(None, Path(ranks_path).read_bytes().splitlines())
        )
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )
        self._pattern = regex.compile(pattern)
        self._too_new = unknown_to_tiktoken()
        self._memo = WordCache(np.int32)

    def split(self, text: str) -> list[str]:
        """Pre-tokenise like ``tiktoken``, even for characters newer than its Unicode tables."""
        masked, num_masked = self._too_new.subn(UNASSIGNED, text)
        pieces = self._pattern.findall(masked, concurrent=False)
        if not num_masked:
            return pieces
        return [text[start:end] for start, end in pairwise(_piece_offsets(pieces))]

    def encode(self, pieces: Sequence[pa.Array]) -> pa.Array:
        """Return the token ids of each text, given one array of pre-tokens per text."""
        ids, offsets = self._memo.look_up(pa.concat_arrays(pieces), self._encode_pieces)
        return to_list_column(
            ids, offsets[lengths_to_offsets([len(text) for text in pieces])]
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count > ids.flatten().null_count:
            raise IndexError("An id is not in the vocabulary")
        data, offsets = to_bytes_and_offsets(tokens.fill_null(b""))
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        return to_binary_column(data, offsets[lengths_to_offsets(lengths)])

    def _encode_pieces(self, pieces: list[str]) -> Iterator[list[int]]:
        ranks = self._ranks
        byte_tokens = [bytes([byte]) for byte in range(256)]
        for piece in map(str.encode, pieces):
            symbols = (
                [piece] if piece in ranks else [byte_tokens[byte] for byte in piece]
            )
            merge_pairs(symbols, ranks, b"")
            yield [ranks[symbol] for symbol in symbols if symbol]


def _pieces_to_arrow(pieces: list[str]) -> pa.Array:
    """Convert pre-tokens to an Arrow array, which uses a fifth of the memory of Python strings."""
    return pa.array(pieces, pa.large_string())


def _piece_offsets(pieces: list[str]) -> list[int]:
    return list(accumulate(map(len, pieces), initial=0))


def _find_split_point(vocabulary: _Vocabulary, overlap: str) -> int:
    """Return the overlap offset where the later chunk starts. Both chunks get the same result."""
    return _piece_offsets(vocabulary.split(overlap)[:-_UNSTABLE_PIECES])[-1]


def _pretokenize_chunk(
    vocabulary: _Vocabulary, chunk: dict, chunk_chars: int, overlap_chars: int
) -> tuple[pa.Array, bool]:
    """Return the pre-tokens between a chunk's split points, and whether it is aligned at both."""
    text = chunk["text"]
    start = (
        _find_split_point(vocabulary, text[:overlap_chars]) if chunk["number"] else 0
    )
    end = (
        len(text)
        if chunk["is_last"]
        else chunk_chars + _find_split_point(vocabulary, text[chunk_chars:])
    )
    pieces = vocabulary.split(text)
    boundaries = _piece_offsets(pieces)
    if boundaries[-1] != len(text):
        raise ValueError("The split pattern must match every character")
    stable = boundaries if chunk["is_last"] else boundaries[:-_UNSTABLE_PIECES]
    if start in stable and end in stable:
        return _pieces_to_arrow(pieces[stable.index(start) : stable.index(end)]), True
    return _pieces_to_arrow(vocabulary.split(text[start:end])), False


def _merge_chunk_ids(
    vocabulary: _Vocabulary, chunks: list[tuple[bool, pa.Array]]
) -> pa.Array:
    """Concatenate the token ids of a text's chunks, re-encoding from the first misaligned one."""
    num_aligned = next(
        (i for i, (aligned, _) in enumerate(chunks) if not aligned), len(chunks)
    )
    parts = [ids.flatten() for _, ids in chunks[:num_aligned]]
    if num_aligned < len(chunks):
        tail = b"".join(
            vocabulary.decode(ids)[0].as_py() for _, ids in chunks[num_aligned:]
        )
        parts.append(
            vocabulary.encode(
                [_pieces_to_arrow(vocabulary.split(tail.decode()))]
            ).flatten()
        )
    ids = pa.concat_arrays(parts)
    return to_list_column(ids, [0, len(ids)])


class ByteBpe:
    """Byte-level BPE tokeniser backed by a ``.tiktoken`` rank file, without special tokens."""

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ) -> None:
        self._vocabulary = broadcast_helper(spark, _Vocabulary(ranks_path, pattern))

    def encode(
        self, docs: DataFrame, *, chunk_chars: int = 16384, overlap_chars: int = 512
    ) -> DataFrame:
        """Return each document's ``doc_id`` and token ``ids``, which do not depend on chunk size.

        A text that fits in one chunk is neither split nor shuffled. A null or empty text has no
        token ids. Every input row produces one output row, including duplicates and rows with a
        null id. Other columns are ignored.
        """
        if not 0 < overlap_chars <= chunk_chars:
            raise ValueError("The overlap must be positive and no longer than a chunk")
        vocab_bc = self._vocabulary
        window_chars = chunk_chars + overlap_chars

        def chunk_docs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for doc in (
                doc
                for batch in split_batches(batches, "text")
                for doc in batch.to_pylist()
            ):
                text = doc["text"]
                starts = range(0, len(text) - overlap_chars, chunk_chars)
                key = hashlib.sha256(f"{doc['doc_id']}:{text}".encode()).digest()
                yield pa.record_batch(
                    {
                        "doc_id": pa.array([doc["doc_id"]] * len(starts), pa.int64()),
                        "key": [key] * len(starts),
                        "number": pa.array(range(len(starts)), pa.int32()),
                        "is_last": [start == starts[-1] for start in starts],
                        "text": [
                            text[start : start + window_chars] for start in starts
                        ],
                    }
                )

        def encode_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text", _ENCODE_BATCH_BYTES):
                pieces, aligned = zip(
                    *(
                        _pretokenize_chunk(
                            vocab_bc.value, chunk, chunk_chars, overlap_chars
                        )
                        for chunk in batch.to_pylist()
                    )
                )
                chunks = batch.select(["doc_id", "key", "number"])
                chunks = chunks.append_column("in_step", pa.array(aligned))
                yield chunks.append_column("ids", vocab_bc.value.encode(pieces))

        def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (batch.slice(i, 1) for batch in batches for i in range(len(batch)))
            for _, doc_rows in groupby(rows, lambda row: row["key"][0].as_py()):
                chunks, row_count = {}, 0
                for row_count, row in enumerate(doc_rows, start=1):
                    chunks[row["number"][0].as_py()] = (
                        row["in_step"][0].as_py(),
                        row["ids"],
                    )
                ids = _merge_chunk_ids(vocab_bc.value, list(chunks.values()))
                # Duplicate input rows each contribute a full set of chunks; emit one row per set.
                for _ in range(row_count // len(chunks)):
                    yield pa.record_batch({"doc_id": row["doc_id"], "ids": ids})

        texts = select_id_and_text(docs)
        is_long = length("text") > window_chars
        single_chunk_cols = {"key": lit(b""), "number": lit(0), "is_last": lit(True)}
        short_texts = texts.filter(~is_long).withColumns(single_chunk_cols)
        chunks = (
            texts.filter(is_long)
            .mapInArrow(chunk_docs, _CHUNK_SCHEMA)
            .repartition("key", "number")
        )
        encoded_long = (
            chunks.mapInArrow(encode_chunks, _ENCODED_CHUNK_SCHEMA)
            .repartition("key")
            .sortWithinPartitions("key", "number")
            .mapInArrow(merge_chunks, _ENCODED_SCHEMA)
        )
        encoded_short = short_texts.mapInArrow(
            encode_chunks, _ENCODED_CHUNK_SCHEMA
        ).select("doc_id", "ids")
        return encoded_short.union(encoded_long)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Add or replace the binary column ``decoded`` with the concatenated bytes of ``ids``.

        The result may not be valid UTF-8, as a token can end mid-character. Null ids decode to no
        bytes; an out-of-vocabulary id raises an error.
        """
        vocab_bc = self._vocabulary
        encoded = encoded.drop("decoded")

        def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "ids", _DECODE_BATCH_IDS):
                yield batch.append_column(
                    "decoded", vocab_bc.value.decode(batch["ids"])
                )

        return encoded.mapInArrow(
            decode, StructType([*encoded.schema]).add("decoded", "binary")
        )
