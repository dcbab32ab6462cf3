"""Hilbert curve indexing, following Skilling, "Programming the Hilbert Curve" (2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates. Cells with consecutive keys are adjacent.

    Each coordinate uses ``bits`` bits, and a row may use at most 63 bits in total.
    """
    if bits * cells.shape[1] > 63:
        raise ValueError("a Hilbert key holds at most 63 bits")
    axes = cells.T.astype(np.int64)
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            bit = axis >> level & 1
            # The bits processed so far are the Gray code of the key.
            keys = keys << 1 | (bit ^ keys & 1)
            # Transform the lower bits to the sub-cube's orientation: reflect the first axis, or swap with it.
            swap_mask = np.where(bit, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(bit, low_mask, swap_mask)
            axis ^= swap_mask
    return keys
