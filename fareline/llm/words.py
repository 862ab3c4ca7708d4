"""Tokenising word by word, so that a word is worked out once however often it occurs."""

import os
from collections.abc import Callable, Iterable, Sequence
from itertools import chain
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fareline.llm.arrays import (
    lengths_to_offsets,
    to_bytes_and_offsets,
    concat_ranges,
    find_run_offsets,
)

_MAX_CACHE_BYTES = 32 * 1024 * 1024
_BYTES_PER_CALL = 1024

# Punctuation that is cut off the end of a word, which makes for a third fewer distinct words.
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?")#$%&*'))
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))

# Every kind of place at which a text is cut, among others at which it is not.
_PROBE_TEXT = (
    "One two.  It's 3 4,\nfive.\n\n six \n\tof the  end, (e) \u0301 a:b! ?\r\n"
)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts where white space follows a visible character or punctuation follows a letter.

    Returns the words, each with the white space that leads it, and the texts' borders among them.
    """
    data, borders = to_bytes_and_offsets(texts)
    before, after = data[:-1], data[1:]
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & (before > ord(" "))
    is_cut[1:-1] |= _IS_LETTER[before] & _IS_PUNCTUATION[after]
    # Beyond ASCII, all white space starts with one of the bytes C2, E1, E2 and E3.
    ends = np.flatnonzero(is_cut[1:] & (data >= 0x80))
    may_be_space = (data[ends - 1] == 0xC2) | np.isin(
        data[ends - 2], (0xE1, 0xE2, 0xE3)
    )
    is_cut[ends[may_be_space] + 1] = False
    is_cut[borders] = True
    cuts = np.flatnonzero(is_cut)
    words = pa.LargeStringArray.from_buffers(
        len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)
    )
    return words, np.searchsorted(cuts, borders)


class WordCache:
    """Remembers the numbers that belong to each word, in a bounded amount of memory."""

    def __init__(self, dtype: np.dtype, max_bytes: int = _MAX_CACHE_BYTES) -> None:
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._borders = np.zeros(1, np.int64)
        self._values = np.zeros(0, dtype)

    def look_up(
        self, words: pa.Array, work_out: Callable[[list[str]], Iterable[Sequence[int]]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words and each word's borders. ``work_out`` gets the new words."""
        encoded = pc.dictionary_encode(words)
        # Arrow keeps no hash table between calls, so it builds one of the smaller side: the batch.
        in_batch = pc.index_in(self._words, encoded.dictionary)
        entries = np.full(len(encoded.dictionary), -1)
        entries[in_batch.drop_null()] = pc.indices_nonzero(in_batch.is_valid())
        new = np.flatnonzero(entries < 0)
        entries[new] = len(self._words) + np.arange(len(new))
        self._add(encoded.dictionary.take(new), work_out)

        starts = self._borders[entries]
        uses = encoded.indices.to_numpy()
        lengths = (self._borders[entries + 1] - starts)[uses]
        values = self._values[concat_ranges(starts[uses], lengths)]
        self._shrink()
        pa.default_memory_pool().release_unused()
        return values, lengths_to_offsets(lengths)

    def _add(
        self, words: pa.Array, work_out: Callable[[list[str]], Iterable[Sequence[int]]]
    ) -> None:
        spelled = words.to_numpy(zero_copy_only=False).tolist()
        values = [self._values]
        lengths = []
        cuts = find_run_offsets(to_bytes_and_offsets(words)[1][:-1] // _BYTES_PER_CALL)
        for start, end in zip(cuts[:-1], cuts[1:]):
            results = list(work_out(spelled[start:end]))
            values.append(np.fromiter(chain.from_iterable(results), self._values.dtype))
            lengths += map(len, results)
        self._words = pa.concat_arrays([self._words, words])
        self._borders = np.append(
            self._borders, self._borders[-1] + lengths_to_offsets(lengths)[1:]
        )
        self._values = np.concatenate(values)

    def _shrink(self) -> None:
        """Forget the later words. Those seen first tend to be the frequent ones."""
        while (
            len(self._words)
            and self._words.nbytes + self._values.nbytes > self._max_bytes
        ):
            self._words = self._words[: len(self._words) // 2]
            self._borders = self._borders[: len(self._words) + 1]
            self._values = self._values[: self._borders[-1]]


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer without truncation or padding, checked to treat each word on its own."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    whole, *by_word = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [_PROBE_TEXT, *split_words(pa.array([_PROBE_TEXT]))[0].to_pylist()]
    )
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    is_special_cut = len(split_words(pa.array(special, pa.string()))[0]) > len(special)
    if is_special_cut or whole != list(chain(*by_word)):
        raise ValueError(
            f"{path} has tokens that reach across words, which is not supported"
        )
    return tokenizer


class DocumentEncoder:
    """Gives texts the ids that the ``tokenizers`` library gives them, followed by an end id."""

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self._tokenizer = load_tokenizer(tokenizer_path)
        self._end_id = end_id
        self.id_count = max(end_id, *self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.id_count <= 1 << 16 else "<u4")
        self._memo = WordCache(self.dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and each text's borders among them."""
        words, first_words = split_words(texts)
        ids, word_borders = self._memo.look_up(words, self._encode_words)
        borders = word_borders[first_words]
        return np.insert(ids, borders[1:], self._end_id), borders + np.arange(
            len(borders)
        )

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        # A task has one core, so the library should not start a thread for each of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]
