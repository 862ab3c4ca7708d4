"""Word shingling, MinHash signatures and exact shingle overlaps for batches of texts.

Texts are lowercased and split on whitespace. A text shorter than the shingle width yields a single
shingle containing all its words; a text with no words yields one empty shingle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fareline.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)

_SHINGLE_BATCH_SIZE = 1 << 16
_MAX_MATRIX_CELLS = 1 << 22

# Shingles above this document frequency are counted by matrix multiplication instead of pairwise.
_RARE_SHINGLE_CUTOFF = 16


def _words(
    texts: pa.Array, width: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, word ids, shingle start offsets and shingle count per text.

    Word ids start at 1. Short texts are zero-padded to the shingle width.
    """
    word_lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    words = pc.dictionary_encode(word_lists.flatten())
    lengths = pc.list_value_length(word_lists).to_numpy()
    offsets = lengths_to_offsets(np.maximum(lengths, width))
    word_ids = np.zeros(offsets[-1], np.int32)
    word_ids[concat_ranges(offsets[:-1], lengths)] = words.indices.to_numpy() + 1
    counts = np.diff(offsets) - width + 1
    return words.dictionary, word_ids, concat_ranges(offsets[:-1], counts), counts


def minhash(
    texts: pa.Array, width: int, n_hashes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's signature (the low 16 bits of ``n_hashes`` minima) and shingle count."""
    vocabulary, word_ids, starts, counts = _words(texts, width)
    vocab_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.array([0, *map(xxhash.xxh3_64_intdigest, vocab_bytes)], np.uint64)[
        word_ids
    ]
    rng = np.random.default_rng(seed)
    weights = rng.integers(1 << 64, size=width, dtype=np.uint64) | np.uint64(1)
    combined_hashes = sum(
        word_hashes[starts + i] * weight for i, weight in enumerate(weights)
    )
    shingle_hashes = (combined_hashes >> np.uint64(32)).astype(np.uint32)

    multipliers = rng.integers(1 << 32, size=n_hashes, dtype=np.uint32) | np.uint32(1)
    minima = np.empty((n_hashes, len(counts)), np.uint32)
    offsets = lengths_to_offsets(counts)
    batch_bounds = find_run_offsets(offsets[:-1] // _SHINGLE_BATCH_SIZE)
    for start, end in zip(batch_bounds[:-1], batch_bounds[1:]):
        batch = shingle_hashes[offsets[start] : offsets[end]]
        text_starts = offsets[start:end] - offsets[start]
        for row, multiplier in enumerate(multipliers):
            minima[row, start:end] = np.minimum.reduceat(
                batch * multiplier, text_starts
            )
    return np.ascontiguousarray(minima.T, np.uint16), counts


def count_shared_shingles(texts: pa.Array, width: int) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts; the diagonal holds the set sizes.

    Shingles are compared word by word, not by hash.
    """
    n_texts, (shingle_ids, text_ids) = len(texts), _build_postings(texts, width)
    doc_freq = np.diff(find_run_offsets(shingle_ids))
    doc_freq = np.repeat(doc_freq, doc_freq)

    is_rare = (doc_freq > 1) & (doc_freq <= _RARE_SHINGLE_CUTOFF)
    is_common = doc_freq > _RARE_SHINGLE_CUTOFF
    overlaps = _count_overlaps_by_pairs(
        shingle_ids[is_rare], text_ids[is_rare], n_texts
    )
    overlaps += _count_overlaps_by_matmul(
        shingle_ids[is_common], text_ids[is_common], n_texts
    )
    np.fill_diagonal(overlaps, np.bincount(text_ids, minlength=n_texts))
    return overlaps


def guaranteed_similar_mask(
    texts: pa.Array, width: int, in_sample: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of texts so close to the sample's consensus that any two must be similar.

    The consensus is the ``c`` shingles found in most sampled texts. If two texts lack ``m`` and
    ``n`` of them and have ``e`` and ``f`` extra shingles, their Jaccard similarity is at least
    ``(c - m - n) / (c + e + f)``. Each text may use half of the margin that ``threshold`` allows.
    """
    shingle_ids, text_ids = _build_postings(texts, width)
    sample_freq = np.bincount(
        shingle_ids[in_sample[text_ids]], minlength=shingle_ids[-1] + 1
    )
    in_consensus = 2 * sample_freq > np.count_nonzero(in_sample)
    n_consensus = np.count_nonzero(in_consensus)
    n_matched = np.bincount(text_ids[in_consensus[shingle_ids]], minlength=len(texts))
    n_missing = n_consensus - n_matched
    n_extra = np.bincount(text_ids) - n_matched
    return (n_consensus - 2 * n_missing) / (n_consensus + 2 * n_extra) > threshold


def _build_postings(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle id, text id) pairs as two parallel arrays."""
    _, word_ids, starts, counts = _words(texts, width)
    windows = np.lib.stride_tricks.sliding_window_view(word_ids, width)[starts]
    column = to_binary_column(windows.ravel(), np.arange(len(starts) + 1) * width)
    shingle_ids = pc.dictionary_encode(column).indices.to_numpy().astype(np.int64)
    postings = np.sort(
        shingle_ids * len(texts) + np.repeat(np.arange(len(texts)), counts)
    )
    return np.divmod(postings[find_run_offsets(postings)[:-1]], len(texts))


def _count_overlaps_by_pairs(
    shingle_ids: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    overlaps = np.zeros(n_texts * n_texts, np.int32)
    for lag in range(1, min(n_texts, _RARE_SHINGLE_CUTOFF)):
        is_match = shingle_ids[lag:] == shingle_ids[:-lag]
        np.add.at(
            overlaps,
            text_ids[lag:][is_match] * n_texts + text_ids[:-lag][is_match],
            np.int32(1),
        )
    overlaps = overlaps.reshape(n_texts, n_texts)
    return overlaps + overlaps.T


def _count_overlaps_by_matmul(
    shingle_ids: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    overlaps = np.zeros((n_texts, n_texts), np.int32)
    offsets = find_run_offsets(shingle_ids)
    batch_size = max(1, _MAX_MATRIX_CELLS // n_texts)
    for start in range(0, len(offsets) - 1, batch_size):
        batch_offsets = offsets[start : start + batch_size + 1]
        incidence = np.zeros((n_texts, len(batch_offsets) - 1), np.float32)
        incidence[
            text_ids[batch_offsets[0] : batch_offsets[-1]],
            np.repeat(np.arange(len(batch_offsets) - 1), np.diff(batch_offsets)),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
