"""Exact Jaccard similarity self-join of documents on word shingles, using prefix trees.

Each document is represented by its distinct shingles of ``width`` words, stored as sorted 64-bit hashes. Text is split
on ASCII whitespace and ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle.
A null text or one without words yields the empty set and matches nothing, not even another empty set. Two documents
match if the Jaccard similarity of their shingle sets is greater than or equal to ``threshold``.

1. Group documents with identical sets into equivalence classes and keep one representative set per class.
2. Prefilter on the smallest hashes of each set to drop sets that provably have no match.
3. Assign the remaining sets to blocks by their rarest shingles, at least one of which any match must share.
4. Prune the blocks. The smaller set of a pair needs proportionally more overlap, so it is an anchor in only a few of
   its blocks. A set is dropped from a block if it cannot match even the smallest anchor. This avoids comparing pages
   that share a template but too little other content.
5. Split blocks into tiles of bounded size. Each task joins two tiles using a trie (see ``set_trie``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.corpus import join_metadata, document_key
from tablewright.llm.set_trie import trie_join
from tablewright.llm.words import (
    WordSpans,
    map_texts,
    offsets,
    rolling_hashes,
    to_numpy_rows,
)
from tablewright.operators.components import label_components
from tablewright.plans.lineage import (
    Snapshot,
    materialize,
    store,
    materialize_with_cleanup,
)
from tablewright.plans.skew import partition_for_write, prepare_for_skew_join, spread

# Fraction of a set that must be shared to pass the prefilter. Higher values cost more but prune more sets.
PREFILTER_FRACTION = Fraction(1, 12)
TILE_SHINGLES = 500_000
EDGES_SCHEMA = "from_id bigint, to_id bigint, similarity double"
ROOTS_SCHEMA = "block bigint, set_id bigint, is_stored boolean, root bigint"


def shingle_set(text: Column, width: int) -> Column:
    """Return the distinct shingle hashes of a text as an array in ascending order."""
    return map_texts(
        text,
        lambda texts: _to_list_array(_build_shingle_sets(texts, width)),
        "array<bigint>",
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Jaccard self-join. Tiles are limited to roughly ``tile_sets`` sets, which bounds per-task work and memory.

    Each row is treated as a separate document, even if its id is null or duplicated, and texts are never truncated.
    Other columns are ignored, and empty input produces an empty result.
    """

    width: int = 5
    threshold: float = 0.8
    tile_sets: int = 256

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's smallest non-null id)."""

        def build_components() -> DataFrame:
            members = store(
                partition_for_write(
                    self._group_members(docs).select("group", "doc_id", "n_shingles")
                )
            )
            component_ids = members.groupBy("group").agg(
                F.min("doc_id").alias("component_id")
            )
            return partition_for_write(
                members.join(
                    prepare_for_skew_join(component_ids, ["group"]), "group"
                ).drop("group")
            )

        return materialize_with_cleanup(docs.sparkSession, build_components)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row of each component, with all its columns: that of the smallest id, nulls last."""

        def select_keys_to_keep() -> DataFrame:
            first_row = F.min(
                F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
            )
            return partition_for_write(
                self._group_members(docs)
                .groupBy("group")
                .agg(first_row["key"].alias("key"))
                .select("key")
            )

        keyed_docs = docs.select(
            document_key().alias("key"), F.struct("*").alias("row")
        )
        retained_docs = join_metadata(
            keyed_docs,
            materialize_with_cleanup(docs.sparkSession, select_keys_to_keep),
            "key",
            "semi",
        )
        return retained_docs.dropDuplicates(["key"]).select("row.*")

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Find all matching pairs, collapsing documents with identical sets into equivalence classes.

        Returns two DataFrames: ``doc_id`` and ``class_id`` (the smallest id with the same set) for each row, and
        ``class_id``, ``other_class_id`` and ``similarity`` once for each matching pair of classes. Unlike the output
        of ``components``, the number of pairs is quadratic in the size of a near-duplicate cluster.
        """
        documents, sets, tiled = self._prepare(docs)
        class_ids = store(
            documents.groupBy("set_id").agg(F.min("doc_id").alias("class_id"))
        )
        pairs = self._join_tiles(
            _assign_tile_pair_tasks(tiled.rows, tiled.rows),
            sets,
            _find_task_edges,
            EDGES_SCHEMA,
        ).distinct()
        from_classes = class_ids.toDF("from_id", "one")
        to_classes = class_ids.toDF("to_id", "other")
        class_pairs = (
            pairs.join(from_classes, "from_id")
            .join(to_classes, "to_id")
            .withColumn("ids", F.sort_array(F.array("one", "other")))
        )
        return (
            documents.join(class_ids, "set_id").select("doc_id", "class_id"),
            class_pairs.selectExpr(
                "ids[0] AS class_id", "ids[1] AS other_class_id", "similarity"
            ),
        )

    @property
    def _share(self) -> Fraction:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _group_members(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``key``, ``n_shingles`` and connected component label, ``group``.

        Connected components only need a spanning set of edges. Each tile is first joined with itself and with the
        first tile of its block, which takes linear work and already connects a large near-duplicate cluster to one
        root. In blocks with remaining tile pairs, anchors outside that cluster are then compared with every set in
        the block, and non-anchors outside it with every anchor. No edge that affects connectivity is missed.
        """
        documents, sets, tiled = self._prepare(docs)
        roots = self._join_tiles(
            _assign_first_tile_tasks(tiled.rows),
            sets,
            _find_task_components,
            ROOTS_SCHEMA,
        )
        if (tiled.measures["most_tiles"] or 0) > 2:
            roots = materialize(roots)
            pending_members = tiled.rows.where("tiles > 2")
            unmerged_members = _exclude_largest_component(
                pending_members.join(roots.where("is_stored"), ["block", "set_id"])
            )
            target_anchor_flags = F.expr(
                "explode(IF(is_anchor, array(true, false), array(true)))"
            )
            probe_members = pending_members.withColumn("is_anchor", target_anchor_flags)
            sides = (
                side.withColumn("block", F.xxhash64("block", "is_anchor"))
                for side in (unmerged_members, probe_members)
            )
            assignments = _assign_tile_pair_tasks(
                *(store(partition_for_write(self._tile(side))) for side in sides)
            )
            roots = roots.union(
                self._join_tiles(assignments, sets, _find_task_components, ROOTS_SCHEMA)
            )
        edges = (
            roots.where("set_id != root")
            .selectExpr("root AS from_id", "set_id AS to_id")
            .distinct()
        )
        labeled_docs = documents.join(
            label_components(edges).toDF("set_id", "group"), "set_id", "left"
        )
        return labeled_docs.withColumn("group", F.coalesce("group", "set_id"))

    def _prepare(self, docs: DataFrame) -> tuple[DataFrame, DataFrame, Snapshot]:
        """Return the rows with their class's ``set_id``, the prefiltered sets, and the block and tile assignments."""
        summary_schema = (
            "n_shingles bigint, digest binary, shingles array<bigint>, needed int"
        )
        summary = map_texts(
            F.col("text"),
            partial(_summarize_sets, width=self.width, threshold=self._share),
            summary_schema,
        )
        summarized = docs.select(
            "doc_id", document_key().alias("key"), summary.alias("summary")
        )
        row_id = F.monotonically_increasing_id().alias("row_id")
        snapshot = Snapshot(summarized.select(row_id, "doc_id", "key", "summary.*"))

        classes = (
            snapshot.rows.where("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("row_id").alias("set_id"))
        )
        with_classes = snapshot.rows.join(
            prepare_for_skew_join(classes, ["digest"]), "digest", "left"
        )
        set_id = F.coalesce("set_id", "row_id").alias("set_id")
        documents = store(
            partition_for_write(
                with_classes.select("row_id", "doc_id", "key", "n_shingles", set_id)
            )
        )
        representatives = documents.where("row_id = set_id").select("key", "set_id")
        prefixes = join_metadata(
            snapshot.rows.withColumnRenamed("row_id", "set_id"),
            representatives,
            "set_id",
            "semi",
        )
        candidates = store(
            representatives.join(_assign_candidate_blocks(prefixes), "set_id", "semi")
        )
        snapshot.discard()

        texts = join_metadata(
            docs.select(document_key().alias("key"), "text"), candidates, "key"
        ).dropDuplicates(["key"])
        sets = store(
            texts.select(
                "set_id", shingle_set(F.col("text"), self.width).alias("shingles")
            )
        )
        return (
            documents,
            sets,
            Snapshot(
                partition_for_write(self._tile(self._members(sets))),
                most_tiles=F.max("tiles"),
            ),
        )

    def _members(self, sets: DataFrame) -> DataFrame:
        """Return one row per set and candidate ``block``, with an ``is_anchor`` flag.

        Applies a positional filter. At threshold t, two sets match if their overlap is at least t / (1 + t) of their
        combined size. If their first common shingle belongs to a block, the overlap is bounded by each set's ``rest``,
        the number of shingles it has from that block's first shingle onward.
        """
        numerator = self._share.numerator
        denominator = self._share.denominator

        def can_reach_threshold(other_size_col: str) -> Column:
            return F.expr(
                f"rest * {numerator + denominator}L >= (n_shingles + {other_size_col}) * {numerator}L"
            )

        min_overlap = F.expr(
            f"int((size(shingles) * {numerator}L + {denominator - 1}) div {denominator})"
        )
        with_sizes = spread(sets, "set_id").withColumns(
            {"needed": min_overlap, "n_shingles": F.size("shingles")}
        )
        suffix_lengths_sql = "transform(blocks, block -> struct(block, size(shared) - array_position(shared, block) + 1))"
        candidates = _assign_candidate_blocks(with_sizes).selectExpr(
            "set_id", "n_shingles", f"inline({suffix_lengths_sql}) AS (block, rest)"
        )
        members = store(
            candidates.withColumn("is_anchor", can_reach_threshold("n_shingles"))
        )
        min_anchor_sizes = (
            members.where("is_anchor")
            .groupBy("block")
            .agg(F.min("n_shingles").alias("smallest"))
        )
        return store(
            members.join(
                prepare_for_skew_join(min_anchor_sizes, ["block"]), "block"
            ).where(can_reach_threshold("smallest"))
        )

    def _tile(self, members: DataFrame) -> DataFrame:
        """Assign each member a ``tile`` and add its block's ``tiles`` and ``sets`` counts.

        The smallest anchor goes in the first tile because it can match the most other sets.
        """
        num_tiles = F.ceil(
            F.greatest(
                F.count("*") / self.tile_sets, F.sum("n_shingles") / TILE_SHINGLES
            )
        )
        smallest_anchor = F.min_by(
            "set_id", F.when(F.col("is_anchor"), F.struct("n_shingles", "set_id"))
        )
        block_stats = members.groupBy("block").agg(
            num_tiles.alias("tiles"),
            F.count("*").alias("sets"),
            smallest_anchor.alias("leader"),
        )
        with_stats = members.select("block", "set_id", "n_shingles", "is_anchor").join(
            prepare_for_skew_join(block_stats, ["block"]), "block"
        )
        return with_stats.withColumn(
            "tile", F.expr("IF(set_id = leader, 0, pmod(xxhash64(set_id), tiles))")
        ).drop("leader")

    def _join_tiles(
        self, seats: DataFrame, sets: DataFrame, join_fn: Callable, schema: str
    ) -> DataFrame:
        task_keys = ("block", "stored_tile", "probe_tile")
        threshold = self._share
        by_task = spread(seats.join(sets, "set_id"), *task_keys).groupBy(*task_keys)
        return by_task.applyInArrow(lambda rows: join_fn(rows, threshold), schema)


def _build_shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    words = WordSpans([text.lower() for text in texts])
    hashes = words.hashes()
    shingles = rolling_hashes(hashes, width).view(np.int64)
    sets = []
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count < width:
            sets.append(
                rolling_hashes(hashes[start : start + count], max(count, 1)).view(
                    np.int64
                )
            )
        else:
            sorted_shingles = np.sort(shingles[start : start + count - width + 1])
            sets.append(
                sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]
            )
    return sets


def _to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        offsets([len(shingles) for shingles in sets]), np.concatenate(sets)
    )


def _summarize_sets(texts: list[bytes], width: int, threshold: Fraction) -> pa.Array:
    """Return each set's size, digest, prefix of smallest hashes (``shingles``) and required overlap (``needed``).

    A matching set can miss at most ``size - min_overlap`` of a set's shingles, so a prefix of that length plus ``n``
    contains the first ``n`` common shingles. ``n`` is ``PREFILTER_FRACTION`` of the size, and a matching set has at
    least ``min_overlap`` shingles.
    """

    def ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
        return -(-sizes * fraction.numerator // fraction.denominator)

    sets = _build_shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    min_overlap = ceil_fraction(sizes, threshold)
    prefix_lengths = sizes - min_overlap + ceil_fraction(sizes, PREFILTER_FRACTION)
    fields = {
        "n_shingles": sizes,
        "digest": pa.array(
            [blake2b(shingles, digest_size=16).digest() for shingles in sets],
            pa.binary(),
        ),
        "shingles": _to_list_array(
            [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
        ),
        "needed": ceil_fraction(min_overlap, PREFILTER_FRACTION).astype(np.int32),
    }
    return pa.record_batch(fields).to_struct_array()


def _assign_candidate_blocks(sets: DataFrame) -> DataFrame:
    """Return the sets that may share ``needed`` of their ``shingles`` with another, and their candidate ``blocks``.

    Uses prefix filtering: with shingles sorted by ascending frequency, the first shingle two such sets share comes
    before the last ``needed - 1`` of either set. That suffix, which holds the boilerplate, generates no candidates.
    Every other shingle uses the smallest id of the sets containing it as its blocking key, so near-duplicates are
    compared in a few blocks rather than once per shingle.
    """
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("block")
    )
    shared_postings = join_metadata(
        postings,
        prepare_for_skew_join(shingle_stats.where("holders > 1"), ["shingle"]),
        "shingle",
    )
    # Shingles with the same frequency and block are interchangeable here, so no further tiebreaker is needed.
    blocks_by_frequency = F.sort_array(F.collect_list(F.struct("holders", "block")))[
        "block"
    ]
    shared_by_set = (
        shared_postings.groupBy("set_id")
        .agg(blocks_by_frequency.alias("shared"))
        .join(sets.drop("shingles"), "set_id")
    )
    prefix = F.slice(
        "shared", 1, F.greatest(F.size("shared") - F.col("needed") + 1, F.lit(0))
    )
    candidates = shared_by_set.where(F.size("shared") >= F.col("needed"))
    return candidates.select(
        "set_id", "n_shingles", "shared", F.array_distinct(prefix).alias("blocks")
    )


def _assign_first_tile_tasks(tiled: DataFrame) -> DataFrame:
    """Assign sets to tasks so that each tile is probed by itself and by the first tile of its block."""
    stored_tiles_sql = (
        "explode(IF(tile = 0, sequence(0, tiles - 1), array(tile))) AS stored_tile"
    )
    assignments = tiled.where("sets > 1").selectExpr(
        "block",
        "set_id",
        "tile",
        stored_tiles_sql,
        "0 AS probe_tile",
        "true AS is_probe",
    )
    return assignments.withColumn("is_stored", F.col("tile") == F.col("stored_tile"))


def _assign_tile_pair_tasks(build_side: DataFrame, probe_side: DataFrame) -> DataFrame:
    """Assign sets to tasks so that each ``build_side`` tile is probed by every ``probe_side`` tile in its block."""

    def assign_tasks(
        side: DataFrame, role: str, other_side: DataFrame, other_role: str
    ) -> DataFrame:
        other_tiles = other_side.select(
            "block", F.col("tile").alias(f"{other_role}_tile")
        ).distinct()
        assignments = side.select(
            "block", "set_id", "tile", F.col("tile").alias(f"{role}_tile")
        ).join(other_tiles, "block")
        return assignments.withColumns(
            {f"is_{role}": F.lit(True), f"is_{other_role}": F.lit(False)}
        )

    return assign_tasks(build_side, "stored", probe_side, "probe").unionByName(
        assign_tasks(probe_side, "probe", build_side, "stored")
    )


def _exclude_largest_component(members: DataFrame) -> DataFrame:
    component_sizes = members.groupBy("block", "root").count()
    largest = component_sizes.groupBy("block").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    return members.join(prepare_for_skew_join(largest, ["block"]), "block").where(
        "root != largest"
    )


def _find_matches(
    seats: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row index, matching row indices, similarities) for each build-side set in a task that has matches."""
    sets = to_numpy_rows(seats["shingles"])
    sizes = np.array([len(shingles) for shingles in sets])
    build_rows, probe_rows = (
        np.flatnonzero(seats[role].to_numpy()) for role in ("is_stored", "is_probe")
    )
    if len(build_rows) and len(probe_rows):
        for build_index, probe_indices, overlaps in trie_join(
            [sets[i] for i in build_rows], [sets[i] for i in probe_rows], threshold
        ):
            row = build_rows[build_index]
            matched_rows = probe_rows[probe_indices]
            yield row, matched_rows, overlaps / (
                sizes[row] + sizes[matched_rows] - overlaps
            )


def _find_task_components(seats: pa.Table, threshold: Fraction) -> pa.Table:
    """Label each row with its ``root``: the first set, by tile and id, in its task-local connected component."""
    seats, roots = seats.sort_by(
        [("tile", "ascending"), ("set_id", "ascending")]
    ), np.arange(len(seats))
    for row, matched_rows, _ in _find_matches(seats, threshold):
        roots_to_merge = roots[np.append(matched_rows, row)]
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return seats.select(["block", "set_id", "is_stored"]).append_column(
        "root", seats["set_id"].take(roots)
    )


def _find_task_edges(seats: pa.Table, threshold: Fraction) -> pa.Table:
    set_ids = seats["set_id"].to_pylist()
    edges = [
        {
            "from_id": set_ids[row],
            "to_id": set_ids[matched_row],
            "similarity": similarity,
        }
        for row, matched_rows, similarities in _find_matches(seats, threshold)
        for matched_row, similarity in zip(matched_rows, similarities)
        if set_ids[row] < set_ids[matched_row]
    ]
    return pa.Table.from_pylist(
        edges, pa.schema({"from_id": "int64", "to_id": "int64", "similarity": "double"})
    )
