"""The Hilbert space-filling curve, which orders grid cells so consecutive ones are adjacent."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates, with ``bits`` bits per coordinate.

    Based on Skilling, "Programming the Hilbert curve", 2004. A row must fit in 63 bits in total.
    """
    axes = list(coords.T.astype(np.int64))
    # Undo the reflections and axis swaps applied at each subcube level.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_bits)
            axis ^= swap_bits

    # The axes now hold the Gray code of the key; interleave their bits and decode it.
    keys = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
