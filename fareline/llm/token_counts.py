"""Count tokens without producing token ids, as the number of symbols minus the number of merges."""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from fareline.llm.arrays import lengths_to_offsets, split_batches
from fareline.llm.inputs import select_id_and_text
from fareline.llm.merging import merge_pairs
from fareline.llm.sharing import broadcast_helper
from fareline.llm.words import WordCache, load_tokenizer, split_words


class _MergeCounter:
    """Counts tokens from a BPE merge list, using ``tokenizers`` only to normalise and split text."""

    def __init__(self, tokenizer_path: str) -> None:
        tokenizer = load_tokenizer(tokenizer_path)
        model = json.loads(tokenizer.to_str())["model"]
        is_plain = not (
            model.get("continuing_subword_prefix") or model.get("ignore_merges")
        )
        is_byte_bpe = model["type"] == "BPE" and set(ByteLevel.alphabet()) <= set(
            model["vocab"]
        )
        if not (is_plain and is_byte_bpe):
            raise ValueError(
                f"{tokenizer_path} is not a plain byte-level BPE tokenizer"
            )
        self._ranks = {
            " ".join(pair): rank for rank, pair in enumerate(model["merges"])
        }
        self._word_end = model["end_of_word_suffix"] or ""
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._memo = WordCache(np.int32)

    def count(self, texts: pa.Array) -> np.ndarray:
        words, doc_offsets = split_words(texts)
        counts, _ = self._memo.look_up(
            words, lambda uncached: ([self._count(word)] for word in uncached)
        )
        return np.diff(lengths_to_offsets(counts)[doc_offsets])

    def _count(self, word: str) -> int:
        parts = self._special.split(word)
        count = len(parts) - 1
        for part in (
            map(self._normalizer.normalize_str, parts) if self._normalizer else parts
        ):
            for piece, _ in self._pre_tokenizer.pre_tokenize_str(part):
                symbols = list(piece)
                symbols[-1] += self._word_end
                count += len(symbols) - merge_pairs(symbols, self._ranks, " ")
        return count


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` in a single scan.

    Counts match the ``tokenizers`` library with no special tokens added; a special token within the
    text counts as one. Null or empty text has zero tokens, and long text is not truncated. Returns
    one row per input row, including duplicates and rows with a null id. Other columns are ignored.
    """
    counter = broadcast_helper(docs.sparkSession, _MergeCounter(tokenizer_path))

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": counter.value.count(batch["text"]),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )
