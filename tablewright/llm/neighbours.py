"""Approximate k-nearest-neighbour search using shifted space-filling curves.

All vectors are sorted along several Hilbert curves (see ``hilbert``), and each ordering is range-partitioned into
equal-sized segments. On each curve, a query probes the segments that overlap its search window and is compared with
the rows in that window. The top candidates from all probes are then merged by exact distance.

The required window size depends on the data: small for clustered vectors, but a large fraction of the table for
vectors spread evenly across many dimensions. It is therefore calibrated by finding the exact neighbours of a small
sample by brute force and choosing the smallest window that achieves the target recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.hilbert import ShiftedCurves
from tablewright.operators.joins import union_all
from tablewright.operators.ordering import with_exclusive_prefix_sum
from tablewright.plans.lineage import Snapshot, store, materialize_with_cleanup
from tablewright.plans.skew import partition_for_write, spread

# Ties on a curve key sort by role, then id, so queries and calibration samples (TRIAL) precede indexed rows.
QUERY, TRIAL, ROW = range(3)
VISITS_PER_TASK = 512
NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class HilbertKnnSearch:
    """Approximate Euclidean k-NN search over ``curves`` Hilbert curves of ``axes`` dimensions each.

    Projections are fitted on at most ``fit_rows`` rows, and the search window is calibrated on at most ``trial_rows``
    rows to achieve the target ``recall``. Every row is indexed. A task holds ``segment_rows`` rows at a time.
    ``curves_per_pass`` orderings are on disk at once, which trades disk space for runtime without affecting results.
    """

    k: int = 10
    curves: int = 8
    axes: int = 12
    recall: float = 0.97
    fit_rows: int = 4_096
    trial_rows: int = 256
    segment_rows: int = 4_096
    curves_per_pass: int = 2

    def nearest(self, rows: DataFrame, queries: DataFrame) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact distance in double precision.

        Both inputs require ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id.
        Ties go to the smaller id, and all candidates are returned if there are fewer than ``k``. Rows are skipped if
        their id is null, or their vector is null, empty, all zeros, or has a null or non-finite component. Shorter
        vectors are zero-padded. Duplicate ids are returned once, with their minimum distance. The result is empty if
        either input is empty.
        """
        return materialize_with_cleanup(
            rows.sparkSession,
            partial(
                self._search,
                _filter_valid_vectors(rows, ROW),
                _filter_valid_vectors(queries, QUERY),
            ),
        )

    def _search(self, rows: DataFrame, queries: DataFrame) -> DataFrame:
        sample_queries = _sample(rows, self.trial_rows).withColumn("role", F.lit(TRIAL))
        with_ids = (
            rows.union(queries)
            .union(sample_queries)
            .withColumn("point", F.monotonically_increasing_id())
        )
        points = Snapshot(
            with_ids,
            size=F.count_if(F.col("role") == ROW),
            dimensions=F.max(F.size("embedding")),
        )
        row_count = points.measures["size"]
        dimensions = points.measures["dimensions"]
        if not row_count:
            return _select_top_k(
                rows.selectExpr("vec_id AS query_id", "vec_id", "0D AS score"), self.k
            )

        fit_sample = _sample(
            points.rows.where(F.col("role") == ROW), self.fit_rows
        ).toArrow()
        curves = ShiftedCurves.fit(
            _to_matrix(fit_sample["embedding"], dimensions), self.curves, self.axes
        )
        positions = materialize_with_cleanup(
            rows.sparkSession,
            partial(_assign_curve_positions, points.rows, curves, row_count),
        )
        radius = self._measure_reach(points.rows, positions, dimensions)
        return self._scan_curves(
            points.rows, self._seats(positions, radius, row_count), radius, dimensions
        )

    def _scan_curves(
        self, points: DataFrame, assignments: DataFrame, radius: int, dimensions: int
    ) -> DataFrame:
        """Return the top k across all windows, shuffling a few curves per pass and storing only each pass's top k."""
        k = self.k
        task_keys = ("curve", "segment", "turn")
        pass_results = []
        for start in range(0, self.curves, self.curves_per_pass):
            assigned = assignments.where(
                F.col("curve").between(start, start + self.curves_per_pass - 1)
            ).join(points, "point")
            by_task = spread(assigned, *task_keys).groupBy(*task_keys)
            candidates = by_task.applyInArrow(
                lambda rows: _scan_windows(rows, radius, k, dimensions),
                NEIGHBOURS_SCHEMA,
            )
            pass_results.append(
                store(partition_for_write(_select_top_k(candidates, k)))
            )
        return _select_top_k(union_all(pass_results), k)

    def _measure_reach(
        self, points: DataFrame, places: DataFrame, dimensions: int
    ) -> int:
        """Estimate the window radius, in rows on each side of a query, needed to achieve the target recall."""
        sample_queries = points.where(F.col("role") == TRIAL).toArrow()
        scan = partial(_brute_force_search, sample_queries, self.k, dimensions)
        ground_truth = _select_top_k(
            points.where(F.col("role") == ROW).mapInArrow(scan, NEIGHBOURS_SCHEMA),
            self.k,
        )
        query_positions = places.where(F.col("role") == TRIAL).selectExpr(
            "vec_id AS query_id", "curve", "position AS origin"
        )
        # Safe to broadcast: the sample size is bounded, and each query has k true neighbours per curve.
        true_neighbours = F.broadcast(ground_truth.join(query_positions, "query_id"))
        pairs = places.where(F.col("role") == ROW).join(
            true_neighbours, ["vec_id", "curve"]
        )
        min_radius = F.min(
            F.expr("greatest(position - origin + 1, origin - position)")
        ).alias("needed")
        radii = (
            pairs.groupBy("query_id", "vec_id")
            .agg(min_radius)
            .toArrow()["needed"]
            .to_numpy()
        )
        return max(
            int(np.quantile(radii, self.recall, method="higher")) if len(radii) else 0,
            2 * self.k,
        )

    def _seats(self, places: DataFrame, radius: int, row_count: int) -> DataFrame:
        """Assign points to tasks. For hot segments, salt the queries and replicate the indexed rows for each salt."""

        def segment_at(position: Column) -> Column:
            return F.floor(
                F.least(F.greatest(position, F.lit(0)), F.lit(row_count - 1))
                / self.segment_rows
            )

        position = F.col("position")
        probed_segments = F.sequence(
            segment_at(position - radius), segment_at(position + radius - 1)
        )
        probes = places.where(F.col("role") == QUERY).withColumn(
            "segment", F.explode(probed_segments)
        )
        salt_counts = store(
            probes.groupBy("curve", "segment").agg(
                F.ceil(F.count("*") / VISITS_PER_TASK).alias("turns")
            )
        )
        indexed_rows = places.where(F.col("role") == ROW).withColumn(
            "segment", segment_at(position)
        )
        all_salts = F.sequence(F.lit(0), F.col("turns") - 1)
        query_salt = F.array(F.pmod(F.xxhash64("point"), "turns"))
        salt = F.explode(
            F.when(F.col("role") == ROW, all_salts).otherwise(query_salt)
        ).alias("turn")
        in_probed_segments = indexed_rows.union(probes).join(
            salt_counts, ["curve", "segment"]
        )
        return in_probed_segments.select("point", "curve", "segment", "position", salt)


def _filter_valid_vectors(vectors: DataFrame, role: int) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.where(is_valid).select(
        F.col("vec_id").cast("bigint"), "embedding", F.lit(role).alias("role")
    )


def _sample(rows: DataFrame, size: int) -> DataFrame:
    return rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(size)


def _assign_curve_positions(
    points: DataFrame, curves: ShiftedCurves, row_count: int
) -> DataFrame:
    """Compute each point's ``position`` on each ``curve``, defined as the number of indexed rows before it."""

    def compute_curve_keys(vectors: pa.Array) -> pa.Array:
        keys = curves.keys(_to_matrix(vectors, len(curves.centre)))
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    keys = F.posexplode(
        F.arrow_udf(compute_curve_keys, "array<bigint>")("embedding")
    ).alias("curve", "key")
    keyed = store(points.select("point", "role", "vec_id", keys))
    is_indexed = (F.col("role") == ROW).cast("int")
    ordered = with_exclusive_prefix_sum(
        keyed, ["curve", "key", "role", "vec_id", "point"], is_indexed, "before"
    )
    position = F.col("before") - F.col("curve").cast("bigint") * row_count
    return ordered.select(
        "point", "role", "vec_id", "curve", position.alias("position")
    )


def _select_top_k(found: DataFrame, k: int) -> DataFrame:
    deduplicated = found.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _scan_windows(group: pa.Table, radius: int, k: int, dimensions: int) -> pa.Table:
    rows = group.filter(pc.field("role") == ROW).sort_by("position")
    queries = group.filter(pc.field("role") == QUERY)
    windows = np.searchsorted(
        rows["position"].to_numpy(),
        queries["position"].to_numpy()[:, None] + [-radius, radius],
    )
    return _rerank(queries, rows, windows, k, dimensions)


def _brute_force_search(
    queries: pa.Table, k: int, dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _rerank(
            queries, batch, np.tile([0, len(batch)], (len(queries), 1)), k, dimensions
        ).to_batches()


def _rerank(
    queries: pa.Table,
    rows: pa.Table | pa.RecordBatch,
    windows: np.ndarray,
    k: int,
    dimensions: int,
) -> pa.Table:
    """Return the ``k`` nearest rows in each query's window.

    Candidates are prefiltered using dot products, with a tolerance for rounding error, then ranked by exact distance.
    """
    query_vectors = _to_matrix(queries["embedding"], dimensions)
    vectors = _to_matrix(rows["embedding"], dimensions)
    query_ids = queries["vec_id"].to_numpy()
    ids = rows["vec_id"].to_numpy()
    squared_norms = (vectors**2).sum(axis=1)
    results = {"query_id": [], "vec_id": [], "score": []}
    for query_id, query, (start, end) in zip(query_ids, query_vectors, windows):
        candidates = start + np.flatnonzero(ids[start:end] != query_id)
        if len(candidates) > k:
            estimates = (squared_norms[start:end] - 2 * (vectors[start:end] @ query))[
                candidates - start
            ]
            cutoff = np.partition(estimates, k - 1)[k - 1] + 1e-12 * (
                squared_norms[start:end].max() + query @ query
            )
            candidates = candidates[~(estimates > cutoff)]
        distances = np.sqrt(((vectors[candidates] - query) ** 2).sum(axis=1))
        top_k = np.lexsort((ids[candidates], distances))[:k]
        results["query_id"] += [query_id] * len(top_k)
        results["vec_id"] += ids[candidates[top_k]].tolist()
        results["score"] += distances[top_k].tolist()
    return pa.table(
        results,
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ),
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    has_value = (
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix
