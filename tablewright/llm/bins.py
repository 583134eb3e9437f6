"""Best-fit decreasing bin packing for a single bounded partition, with a lower bound on the optimal bin count."""

import numpy as np

ROUNDING_STEPS = 12


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin id and its offset in that bin. Equal lengths are placed in input order.

    Items are placed longest first, each in the bin with the least free space that still fits it. Bit ``r`` of
    ``free_space_mask`` is set when some bin has exactly ``r`` free, so the best bin is found without a scan.
    """
    order = np.argsort(-lengths, kind="stable")
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity)]
    free_space_mask, num_bins, placements = 0, 0, []
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        placements.append((bin_id, capacity - free_space))
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    result = np.empty((len(lengths), 2), np.int64)
    result[order] = np.reshape(placements, (-1, 2))
    return result[:, 0], result[:, 1]


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed (Fekete and Schepers, Mathematical Programming 91, 2001).

    A dual feasible function rescales items so that any set that fit in one bin still fits, which makes the rescaled
    total a lower bound. This composes two families of such functions and takes the tightest bound. The first drops
    items below a threshold and assigns a full bin to items that leave less free space than the threshold. The second
    rounds sizes down to multiples of ``1 / (steps + 1)`` of a bin and scales each of those units to ``1 / steps``.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    full_bins = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    size_mappings = [sizes]
    for steps in range(1, ROUNDING_STEPS + 1):
        units, remainder = np.divmod(sizes * (steps + 1), capacity)
        size_mappings.append(np.where(remainder == 0, sizes * steps, units * capacity))

    def compute_bound(scaled_sizes: np.ndarray) -> int:
        prefix_sums = np.concatenate([[0], np.cumsum(counts * scaled_sizes)])
        medium_item_totals = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        return int((full_bins - (-medium_item_totals // scaled_sizes[capacity])).max())

    return max(map(compute_bound, size_mappings))
