"""Jaccard similarity join between two bounded collections of sets, using a trie built over one side."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby

import numpy as np


def trie_join(
    build_sets: Sequence[np.ndarray], probes: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each build-side set with matches, yield its index, the matching probe indices and the overlap sizes.

    Sets must be non-empty arrays sorted in the same global ascending order. Sorting the build side gives an implicit
    compressed trie: each node is a range of sets, and its edge is their common prefix beyond the parent node. A single
    traversal handles all probes. It tracks each probe's overlap with the current prefix, which all descendants share,
    and prunes probes that cannot reach the threshold even if all remaining elements match. Subtrees with no candidate
    probes are skipped.
    """
    vocabulary = np.unique(np.concatenate(build_sets))
    encoded_sets = [np.searchsorted(vocabulary, elements) for elements in build_sets]
    order = sorted(
        range(len(build_sets)),
        key=lambda index: encoded_sets[index].astype(">u4").tobytes(),
    )
    paths = [encoded_sets[index] for index in order]
    lengths = [len(path) for path in paths]
    probe_index = _ProbeIndex(probes, vocabulary)

    def meets_threshold(
        overlap: np.ndarray, candidates: np.ndarray, length: int
    ) -> np.ndarray:
        union = probe_index.sizes[candidates] + length - overlap
        return overlap * threshold.denominator >= union * threshold.numerator

    stack = [
        (0, len(paths), 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))
    ]
    while stack:
        low, high, parent_depth, candidates, overlap = stack.pop()
        depth = _common_prefix_length(paths[low], paths[high - 1])
        if depth > parent_depth:
            edge = paths[low][parent_depth:depth]
            overlap = overlap + probe_index.count_held(edge)[candidates]
            remaining = np.minimum(
                max(lengths[low:high]) - depth,
                probe_index.count_after(edge[-1], candidates),
            )
            can_match = meets_threshold(
                overlap + remaining, candidates, min(lengths[low:high])
            )
            candidates, overlap = candidates[can_match], overlap[can_match]
        if not len(candidates):
            continue
        while low < high and lengths[low] == depth:
            if (is_match := meets_threshold(overlap, candidates, depth)).any():
                yield order[low], candidates[is_match], overlap[is_match]
            low += 1
        for _, group in groupby(
            range(low, high), key=lambda path_index: paths[path_index][depth]
        ):
            child_indices = list(group)
            stack.append(
                (child_indices[0], child_indices[-1] + 1, depth, candidates, overlap)
            )


class _ProbeIndex:
    """Inverted index from trie elements to probes. Elements absent from the trie add no overlap and are omitted."""

    def __init__(self, probes: Sequence[np.ndarray], vocabulary: np.ndarray):
        self.sizes = np.array([len(elements) for elements in probes])
        self._stride = len(vocabulary)
        self._holders = np.zeros((len(vocabulary), (len(probes) + 7) // 8), np.uint8)
        composite_keys = []
        for probe_id, elements in enumerate(probes):
            ranks = np.searchsorted(vocabulary, elements)
            ranks = ranks[vocabulary.take(ranks, mode="clip") == elements]
            self._holders[ranks, probe_id // 8] |= 0x80 >> probe_id % 8
            composite_keys.append(probe_id * self._stride + ranks)
        self._keyed = np.concatenate(composite_keys)
        self._ends = np.cumsum([len(keys) for keys in composite_keys])

    def count_held(self, ranks: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._holders[ranks], axis=1).sum(axis=0, dtype=np.int32)

    def count_after(self, rank: int, probe_ids: np.ndarray) -> np.ndarray:
        return self._ends[probe_ids] - np.searchsorted(
            self._keyed, probe_ids * self._stride + rank, side="right"
        )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
