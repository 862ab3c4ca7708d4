"""Store a tokenised corpus as binary shards with random access to any token.

A store is a folder with ``shards/*.dac`` and a Parquet ``manifest`` that lists each shard and its
offset in the corpus. Executors write the shards, using unique file names per task attempt, and the
manifest is written last. Orphan files from failed or retried tasks are never listed or read.

The shard format is little-endian: eight magic bytes, the section count and each section's size in
bytes (64 bits each), then the sections, each padded to a multiple of eight bytes:

1. document ids (64 bits);
2. a null mask with one byte per document, set to 1 if its id is null;
3. the offset of each document's first token, followed by the total token count (64 bits);
4. the token id of each code (32 bits), most frequent first, so that most tokens take one chunk;
5. onwards: the chunks, bitmap and rank directory of each level of the directly addressable codes.
"""

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, sequence, xxhash64

from fareline.llm.addressable_codes import Level, encode, decode_at, decode_range
from fareline.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    split_batches,
    find_run_offsets,
)
from fareline.llm.inputs import select_id_and_text
from fareline.llm.sharing import broadcast_helper
from fareline.llm.words import DocumentEncoder
from fareline.operators.ordered import add_running_totals
from fareline.session import get_shuffle_partitions
from fareline.sources.files import Folder
from fareline.sources.outputs import OutputFolder

MAGIC = b"TOKDAC01"

_TOKENS_PER_READ = 1 << 20
_SHARDS_PER_TASK = 1 << 24


class Shard(NamedTuple):
    """The contents of one shard file."""

    doc_ids: pa.Array
    borders: np.ndarray
    ids_by_code: np.ndarray
    levels: list[Level]

    @classmethod
    def of(
        cls, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> "Shard":
        """Build a shard from the documents' concatenated token ids."""
        counts = np.bincount(token_ids)
        ids_by_code = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        codes = np.zeros(len(counts), token_ids.dtype)
        codes[ids_by_code] = np.arange(len(ids_by_code))
        return cls(
            doc_ids,
            lengths_to_offsets(lengths),
            ids_by_code.astype("<u4"),
            encode(codes[token_ids]),
        )

    @classmethod
    def open(cls, uri: str) -> "Shard":
        """Memory-map a local shard or download a remote one, without decoding its tokens."""
        file_system, path = FileSystem.from_uri(uri)
        is_local = isinstance(file_system, LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as file:
            data = np.frombuffer(file.read_buffer(), np.uint8)
        if data[:8].tobytes() != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        sizes = np.frombuffer(data, "<i8", count=data[8:16].view("<i8")[0], offset=16)
        starts = 16 + sizes.nbytes + lengths_to_offsets(sizes + -sizes % 8)
        if starts[-1] != len(data):
            raise ValueError(f"{uri} has {len(data)} bytes instead of {starts[-1]}")
        doc_ids, is_null, offsets, ids_by_code, *rest = (
            data[start : start + size] for start, size in zip(starts, sizes)
        )
        levels = [
            Level(*rest[i : i + 2], rest[i + 2].view("<u4"))
            for i in range(0, len(rest), 3)
        ]
        doc_ids = pa.array(doc_ids.view("<i8"), mask=is_null.view(bool))
        return cls(doc_ids, offsets.view("<i8"), ids_by_code.view("<u4"), levels)

    def write(self, uri: str) -> None:
        """Write the shard to a new file at ``uri``."""
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.borders.astype("<i8"),
            self.ids_by_code,
            *(part for level in self.levels for part in level),
        ]
        sizes = np.array(
            [len(sections), *(section.nbytes for section in sections)], "<i8"
        )
        file_system, path = FileSystem.from_uri(uri)
        file_system.create_dir(path.rpartition("/")[0])
        with file_system.open_output_stream(path) as file:
            file.write(MAGIC + sizes.tobytes())
            for section in sections:
                file.write(section.tobytes() + bytes(-section.nbytes % 8))

    def tokens_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions within the shard."""
        return self.ids_by_code[decode_at(self.levels, positions)]

    def tokens_between(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the range ``[start, end)``."""
        return self.ids_by_code[decode_range(self.levels, start, end)]


def _shards(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[Shard]:
    """Encode documents in order, starting a new shard once ``shard_tokens`` is reached."""
    doc_ids, lengths, token_ids = [], [], []
    # A token spans at least one byte, so a shard overshoots by at most half the target size plus
    # one document.
    for batch in split_batches(batches, "text", max(1, shard_tokens // 2)):
        batch_token_ids, offsets = encoder.encode(batch["text"])
        doc_ids += batch["doc_id"].to_pylist()
        lengths.append(np.diff(offsets))
        token_ids.append(batch_token_ids)
        if sum(map(len, token_ids)) >= shard_tokens:
            yield Shard.of(
                pa.array(doc_ids, pa.int64()), np.concat(lengths), np.concat(token_ids)
            )
            doc_ids, lengths, token_ids = [], [], []
    if doc_ids:
        yield Shard.of(
            pa.array(doc_ids, pa.int64()), np.concat(lengths), np.concat(token_ids)
        )


class TokenStore:
    """A folder of token shards. It must be accessible to Spark and to PyArrow on the executors."""

    def __init__(self, folder: Folder) -> None:
        self._spark = folder.spark
        self._folder = OutputFolder(folder.spark, folder.path)
        self._shards = (folder / "shards").uri()

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        *,
        shard_tokens: int = 1 << 23,
    ) -> None:
        """Encode documents into a new store in ``doc_id`` order, appending ``end_id`` to each.

        Null or empty text encodes to just the end id, and documents never span shards. Null ids
        sort first. Every row is written, and rows with the same id are ordered by a hash of their
        text. Other columns are ignored. Empty input produces a store with no shards.
        """
        if (self._folder / "manifest").exists():
            raise FileExistsError(f"{self._folder.path} already holds token files")
        encoder = broadcast_helper(self._spark, DocumentEncoder(tokenizer_path, end_id))
        shards_uri = self._shards

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            attempt_id = uuid.uuid4().hex
            text_batches = split_batches(batches, "text")
            for shard_index, shard in enumerate(
                _shards(text_batches, encoder.value, shard_tokens)
            ):
                file_name = f"{partition_id:07d}-{shard_index:05d}-{attempt_id}.dac"
                shard.write(f"{shards_uri}/{file_name}")
                sort_key = partition_id * _SHARDS_PER_TASK + shard_index
                yield pa.record_batch(
                    {
                        "file": [file_name],
                        "turn": [sort_key],
                        "n_tokens": shard.borders[-1:],
                    }
                )

        sort_cols = ["doc_id", xxhash64("text")]
        sorted_docs = (
            select_id_and_text(docs)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        shard_files = sorted_docs.mapInArrow(
            write_shards, "file string, turn long, n_tokens long"
        )
        start = col("n_tokens_so_far") - col("n_tokens")
        manifest = add_running_totals(shard_files, [], "turn", ["n_tokens"])
        self._folder.replace(
            "manifest", manifest.select("file", start.alias("start"), "n_tokens")
        )

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``start`` offset in the corpus and ``n_tokens``."""
        return self._folder.read("manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, corpus offset (``start``), ``n_tokens`` and ``ids``.

        ``ids`` is a binary column of little-endian unsigned 32-bit integers.
        """
        shards_uri = self._shards

        def read_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                shard = Shard.open(f"{shards_uri}/{entry['file']}")
                run_offsets = find_run_offsets(shard.borders[:-1] // _TOKENS_PER_READ)
                for lo, hi in zip(run_offsets[:-1], run_offsets[1:]):
                    doc_offsets = shard.borders[lo : hi + 1]
                    token_ids = shard.tokens_between(doc_offsets[0], doc_offsets[-1])
                    yield pa.record_batch(
                        {
                            "doc_id": shard.doc_ids[lo:hi],
                            "start": entry["start"] + doc_offsets[:-1],
                            "n_tokens": np.diff(doc_offsets),
                            "ids": to_binary_column(
                                token_ids, doc_offsets - doc_offsets[0]
                            ),
                        }
                    )

        shard_files = self.manifest().repartition(get_shuffle_partitions(self._spark))
        return shard_files.mapInArrow(
            read_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token_id`` at each distinct ``position`` that is non-null and in range."""
        shards_uri = self._shards

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                run_offsets = find_run_offsets(batch["start"].to_numpy())
                for rows in (
                    batch[lo:hi] for lo, hi in zip(run_offsets[:-1], run_offsets[1:])
                ):
                    shard = Shard.open(f"{shards_uri}/{rows['file'][0]}")
                    token_ids = shard.tokens_at(
                        pc.subtract(rows["position"], rows["start"]).to_numpy()
                    )
                    yield rows.select(["position"]).append_column(
                        "token_id", token_ids.astype(np.int64)
                    )

        # Bucket the corpus offsets so that positions can be matched to shards with an equi-join.
        start = col("start")
        last = col("start") + col("n_tokens") - 1
        buckets = sequence(
            floor(start / _TOKENS_PER_READ), floor(last / _TOKENS_PER_READ)
        )
        return (
            positions.select(col("position").cast("long"))
            .distinct()
            .withColumn("stretch", floor(col("position") / _TOKENS_PER_READ))
            .join(self.manifest().withColumn("stretch", explode(buckets)), "stretch")
            .filter(col("position").between(start, last))
            .sortWithinPartitions("position")
            .mapInArrow(read_tokens, "position long, token_id long")
        )
