"""Shifted Hilbert curves over low-dimensional vector projections (Liao, Lopez and Leutenegger, ICDE 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

KEY_BITS = 60
# Grid width along each axis in standard deviations, before shifting. Outliers are clipped to the grid boundary.
GRID_DEVIATIONS = 6


@dataclass(frozen=True, eq=False)
class ShiftedCurves:
    """Hilbert curves, each defined by a matrix that projects centred vectors onto a unit grid, and a grid shift."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_curves: int, num_axes: int, seed: int = 0
    ) -> ShiftedCurves:
        """Fit projection axes as random linear combinations of sample rows, which favours high-variance directions."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        centred = sample - centre
        num_axes = min(num_axes, sample.shape[1])
        directions, _ = np.linalg.qr(
            centred.T @ rng.normal(size=(num_curves, len(sample), num_axes))
        )
        spans = GRID_DEVIATIONS * (centred @ directions).std(axis=1).max(axis=1)
        projections = directions / np.where(spans > 0, spans, 1)[:, None, None]
        # Shift the grids so that nearby points split by a cell boundary on one curve share a cell on the others.
        return cls(centre, projections, np.arange(num_curves) / num_curves)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each vector on each curve."""
        bits = min(KEY_BITS // self.projections.shape[2], 16)
        shifted = (
            (vectors - self.centre) @ self.projections
            + 0.5
            + self.shifts[:, None, None]
        ) / 2
        cells = np.clip(
            np.nan_to_num(shifted) * (1 << bits), 0, (1 << bits) - 1
        ).astype(np.int32)
        return hilbert_keys(cells.T, bits)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given its coordinates along the first axis (Skilling, 2004).

    Starting at the coarsest level, the low bits are inverted or swapped to match the orientation of their sub-cube.
    Interleaving the resulting bits gives the Gray code of the index.
    """
    axes = np.array(cells, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits_mask
            swap_mask = (axes[0] ^ axis) & (low_bits_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys = np.zeros(axes.shape[1:], np.int64)
    parity = 0
    for level in reversed(range(bits)):
        for axis in axes:
            parity = parity ^ axis >> level & 1
            keys = keys << 1 | parity
    return keys
