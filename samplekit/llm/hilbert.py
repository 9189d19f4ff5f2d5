"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert Curve" (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given as a row of coordinates below ``2 ** bits``.

    Cells with consecutive indices are adjacent. Dimensions times ``bits`` must not exceed 63.
    """
    axes = cells.T.astype(np.int32, order="C")
    bit_masks = [1 << bit for bit in reversed(range(bits))]
    for bit_mask in bit_masks[:-1]:
        lower_mask = np.int32(bit_mask - 1)
        for axis in axes:
            is_bit_set = (axis & bit_mask) > 0
            swap_mask = (axes[0] ^ axis) & (lower_mask * ~is_bit_set)
            axes[0] ^= swap_mask | lower_mask * is_bit_set
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flip_mask = np.zeros_like(axes[0])
    for bit_mask in bit_masks[:-1]:
        flip_mask ^= np.int32(bit_mask - 1) * ((axes[-1] & bit_mask) > 0)
    axes ^= flip_mask

    keys = np.zeros(len(cells), np.int64)
    for bit_mask in bit_masks:
        for axis in axes:
            keys = keys << 1 | ((axis & bit_mask) > 0)
    return keys
