"""A distributed word-level suffix tree that is never fully materialized.

Variable-length prefixes partition the suffixes into groups that fit in task memory, and each task builds the subtrees
for its prefixes (Mansour, Allam, Skiadopoulos and Kalnis, VLDB 2011). Heavy prefixes, whose subtrees are too large for
one task, form the ``trunk`` and are stored only as 64-bit hashes. Below the trunk, words are compared directly.

A leaf has a ``path`` of ``n_words`` words, each followed by one space, and a list of its occurrences (``places``).
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.corpus import join_metadata
from tablewright.llm.words import (
    GOLDEN,
    WordSpans,
    map_texts,
    mix64,
    offsets,
    concat_ranges,
)
from tablewright.plans.lineage import Snapshot, store
from tablewright.plans.skew import get_fixed_partitions

LEAVES_SCHEMA = (
    "path binary, n_words int, places array<struct<text_id: bigint, start: int>>"
)

# Prefixes using at most this fraction of a group's word budget can be hash-partitioned into a group with others.
LIGHT_PREFIX_FRACTION = 0.25
BYTES_PER_WORD = 16


def deep_nodes(leaves: DataFrame, least_depth: int, group_words: int) -> DataFrame:
    """Return ``text_id``, ``start`` and ``depth`` for each occurrence under a node of depth ``least_depth`` or more.

    ``depth`` is that of the deepest such node: the longest prefix, in words, shared with any other occurrence. Every
    leaf must have at least ``least_depth`` words. Each task holds about ``group_words`` words in memory at a time.
    Additional fields in ``places`` are passed through.
    """
    weighted_leaves = leaves.withColumns(
        {"leaf_id": F.monotonically_increasing_id(), "weight": _leaf_weight()}
    )
    snapshot = Snapshot(weighted_leaves, weight=F.zeroifnull(F.sum("weight")))
    num_groups = max(
        math.ceil(snapshot.measures["weight"] / group_words),
        get_fixed_partitions(leaves.sparkSession),
    )
    with_trunk = with_trunk_depth(
        snapshot.rows, least_depth, LIGHT_PREFIX_FRACTION * group_words
    )

    # A leaf that ends on the trunk has no subtree, so it can be assigned to any group.
    partition_key = F.when(
        F.expr("n_words > trunk"), _prefix_hash("trunk + 1")
    ).otherwise(F.xxhash64("leaf_id"))
    with_group = with_trunk.select(
        F.pmod(partition_key, F.lit(num_groups)).cast("int").alias("group"),
        "path",
        "places",
        "trunk",
    )
    by_group = with_group.repartitionById(num_groups, "group").groupBy("group")
    parent_depths = by_group.applyInArrow(
        _compute_parent_depths,
        f"places {leaves.schema['places'].dataType.simpleString()}, depth int",
    )
    return parent_depths.where(F.col("depth") >= least_depth).select(
        F.inline("places"), "depth"
    )


def with_trunk_depth(leaves: DataFrame, least_depth: int, light: float) -> DataFrame:
    """Add ``trunk``, the word length of each leaf's longest trunk prefix. One more word identifies its subtree.

    A prefix is on the trunk if it has multiple leaves whose total weight exceeds ``light``. Prefixes shorter than
    ``least_depth`` also count as trunk, since shallower nodes are never queried.
    """
    keyed_leaves = leaves.withColumn("prefix", _prefix_hash(str(least_depth)))
    heavy_roots = Snapshot(_find_heavy_prefixes(keyed_leaves, light), size=F.count("*"))
    if not heavy_roots.measures["size"]:
        return leaves.withColumn("trunk", F.lit(least_depth - 1))
    hashes = map_texts(
        F.col("path"),
        partial(_longer_prefix_hashes, least_depth=least_depth),
        "array<bigint>",
    )
    hashed_leaves = store(
        keyed_leaves.join(heavy_roots.rows, "prefix", "semi").select(
            "leaf_id", "weight", hashes.alias("prefixes")
        )
    )
    prefixes = hashed_leaves.select(
        "leaf_id", "weight", F.explode("prefixes").alias("prefix")
    )
    trunk_prefixes = prefixes.join(
        store(_find_heavy_prefixes(prefixes, light)), "prefix", "semi"
    )
    with_counts = join_metadata(
        leaves, store(trunk_prefixes.groupBy("leaf_id").count()), "leaf_id", "left"
    )
    return with_counts.withColumn(
        "trunk", (F.zeroifnull("count") + least_depth - 1).cast("int")
    ).drop("count")


def _leaf_weight() -> Column:
    """Estimate a leaf's memory footprint in words, using byte length when the words are very long."""
    return F.greatest("n_words", F.floor(F.length("path") / BYTES_PER_WORD)) + F.size(
        "places"
    )


def _prefix_hash(length_expr: str) -> Column:
    return F.xxhash64(
        F.expr(f"substring_index(CAST(path AS string), ' ', {length_expr})")
    )


def _find_heavy_prefixes(prefixes: DataFrame, light: float) -> DataFrame:
    is_heavy = (F.count("*") > 1) & (F.sum("weight") > light)
    return (
        prefixes.groupBy("prefix")
        .agg(is_heavy.alias("is_heavy"))
        .where("is_heavy")
        .select("prefix")
    )


def _longer_prefix_hashes(paths: list[bytes], least_depth: int) -> pa.Array:
    """For each path, hash every prefix of at least ``least_depth`` words."""
    words = WordSpans(paths)
    depths = concat_ranges(np.ones_like(words.counts), words.counts)
    prefix_sums = np.append(
        np.uint64(0), np.cumsum(mix64(words.hashes() + depths.view(np.uint64) * GOLDEN))
    )
    hashes = prefix_sums[1:] - np.repeat(prefix_sums[words.bounds[:-1]], words.counts)
    bounds = offsets(words.counts - least_depth + 1)
    return pa.ListArray.from_arrays(
        bounds, hashes[depths >= least_depth].view(np.int64)
    )


def _compute_parent_depths(group: pa.Table) -> pa.Table:
    """Build a group's subtrees and return each leaf's ``places`` with the ``depth`` of their parent node.

    Subtrees are represented as sorted leaves and a longest common prefix (LCP) array. An internal node of depth ``d``
    is a run of LCP values of at least ``d``, so a leaf's parent depth is the larger of its two adjacent LCP values.
    A leaf with multiple occurrences is itself an internal node.
    """
    leaves = group.sort_by("path").combine_chunks()
    tokens = pc.split_pattern(leaves["path"].chunk(0), b" ")
    lengths = pc.list_value_length(tokens).to_numpy() - 1
    word_ids = tokens.flatten().dictionary_encode().indices.to_numpy()
    lcp = np.pad(_compute_lcp_array(word_ids, offsets(lengths + 1)[:-1], lengths), 1)
    base_depths = np.where(
        pc.list_value_length(leaves["places"]).to_numpy() > 1,
        lengths,
        leaves["trunk"].to_numpy(),
    )
    depths = np.maximum.reduce([base_depths, lcp[:-1], lcp[1:]])
    return pa.table({"places": leaves["places"], "depth": depths.astype(np.int32)})


def _compute_lcp_array(
    word_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix length, in words, for each pair of adjacent paths."""
    min_lengths = np.minimum(lengths[:-1], lengths[1:])
    is_mismatch = (
        word_ids[concat_ranges(starts[:-1], min_lengths)]
        != word_ids[concat_ranges(starts[1:], min_lengths)]
    )
    mismatches = np.flatnonzero(np.append(is_mismatch, True))
    pair_starts = offsets(min_lengths)[:-1]
    return np.minimum(
        mismatches[np.searchsorted(mismatches, pair_starts)] - pair_starts, min_lengths
    )
