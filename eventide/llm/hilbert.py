"""Positions of grid cells along a Hilbert curve, for many cells at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of ``cells`` (integers below ``2**bits``) on the curve.

    Neighbouring positions are neighbouring cells.  ``bits`` times the number
    of columns must stay below 64.
    """
    axes = [column.astype(np.int64) for column in cells.T]
    # From the coarsest halving to the finest, mirror and swap each cell's
    # quadrant into the orientation in which the curve enters it.
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(axes)):
            upper = (axes[axis] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
            if axis:
                axes[axis] = axes[axis] ^ swap
    # The order of quadrants is a Gray code over the axes.
    for axis in range(1, len(axes)):
        axes[axis] = axes[axis] ^ axes[axis - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> level & 1, (1 << level) - 1, 0)
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for column in axes:
            keys = keys << 1 | (column ^ flip) >> level & 1
    return keys
