"""Product quantization of vectors into compact codes, using integer arithmetic for deterministic results.

Each vector is split into subvectors, and each subvector is encoded as the index of the nearest centroid in its
subspace's codebook. The search uses slicing (Nene and Nayar, PAMI 1997), with bitmasks for the candidate sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MASK_BITS = 64
# Maximum number of (point coordinate, centroid) pairs that a search holds in memory at once.
SEARCH_CELLS = 1 << 21


class SlicedCodebook:
    """A single codebook with its centroids sorted along each dimension.

    ``_before[d, i]`` is a prefix bitmask of the ``i`` lowest centroids in dimension ``d``. A range query on one
    coordinate is the difference of two masks, and a hypercube query is the AND of those differences.
    """

    def __init__(self, centroids: np.ndarray):
        self._entries = centroids
        self._order = np.argsort(centroids.T, axis=1, kind="stable")
        self._sorted = np.take_along_axis(centroids.T, self._order, axis=1)
        index = np.arange(len(centroids))
        bits = np.zeros((len(centroids), math.ceil(len(centroids) / MASK_BITS)), "<u8")
        bits[index, index // MASK_BITS] = np.uint64(1) << (index % MASK_BITS).astype(
            np.uint64
        )
        self._before = np.pad(
            np.bitwise_or.accumulate(bits[self._order], axis=1),
            ((0, 0), (1, 0), (0, 0)),
        )

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance. Ties go to the lowest index."""
        point_idx, centroid_idx = self.within(points, self._initial_radius(points))
        distances = _squared_norms(points[point_idx] - self._entries[centroid_idx])
        starts = np.searchsorted(point_idx, np.arange(len(points)))
        min_dist = np.minimum.reduceat(distances, starts)
        return (
            np.minimum.reduceat(
                np.where(
                    distances == min_dist[point_idx], centroid_idx, len(self._entries)
                ),
                starts,
            ),
            min_dist,
        )

    def within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point, centroid) index pairs that are within the point's radius in every dimension."""
        masks = np.tile(self._before[0, -1], (len(points), 1))
        for coords, sorted_coords, prefix_masks in zip(
            points.T, self._sorted, self._before, strict=True
        ):
            low = sorted_coords.searchsorted(coords - radius)
            high = sorted_coords.searchsorted(coords + radius, "right")
            masks &= prefix_masks[high] ^ prefix_masks[low]
        return np.nonzero(
            np.unpackbits(
                masks.view(np.uint8),
                axis=1,
                count=len(self._entries),
                bitorder="little",
            )
        )

    def _initial_radius(self, points: np.ndarray) -> np.ndarray:
        """Return an upper bound on the nearest-centroid distance, using the next centroid along each dimension."""
        candidates = (
            order.take(sorted_coords.searchsorted(coords), mode="clip")
            for coords, sorted_coords, order in zip(
                points.T, self._sorted, self._order, strict=True
            )
        )
        min_dist = np.min(
            [
                _squared_norms(points - self._entries[candidate])
                for candidate in candidates
            ],
            axis=0,
        )
        return np.ceil(np.sqrt(min_dist)).astype(np.int64)


@dataclass(frozen=True)
class Codebooks:
    """Centroids ``entries[subspace, index]`` for vectors of length ``dimensions``, quantized as ``floor(scale * x)``."""

    entries: np.ndarray
    dimensions: int
    scale: int

    @classmethod
    def train(
        cls,
        df: DataFrame,
        parts: int = 8,
        size: int = 16,
        passes: int = 6,
        scale: int = 4096,
    ) -> Codebooks:
        """Train codebooks of up to ``size`` centroids with Lloyd's algorithm on all (``vec_id``, ``embedding``) rows.

        Centroids are initialized from the vectors with the smallest ids, with null ids last and ties broken by vector.
        Each iteration sets a centroid to the floored mean of its assigned subvectors, if it has any.

        Vectors that are null, empty or contain a null or non-finite component are excluded, as are those that do not
        have the most common length (the longest on ties). Vectors are zero-padded if ``parts`` does not divide that
        length. Rows are not deduplicated. If there are no valid vectors, the codebooks are empty and encode nothing.
        """
        if not 1 <= size <= 256:
            raise ValueError(
                "A code has one byte for each part, so a codebook has 1 to 256 entries"
            )
        length_counts = (
            df.where(_is_finite()).groupBy(F.size("embedding").alias("length")).count()
        )
        dimensions = (
            length_counts.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
            or 0
        )
        codebooks = cls(
            np.zeros((parts, 0, math.ceil(dimensions / parts)), np.int64),
            dimensions,
            scale,
        )
        if not dimensions:
            return codebooks
        vectors = df.where(codebooks._fits()).select("vec_id", "embedding")
        seed_rows = vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding").take(size)
        codebooks = cls(
            codebooks._parts(pa.array([row.embedding for row in seed_rows])),
            dimensions,
            scale,
        )
        for _ in range(passes):
            codebooks = cls(codebooks._means(vectors), dimensions, scale)
        return codebooks

    @classmethod
    def from_table(cls, df: DataFrame) -> Codebooks:
        """Load codebooks serialized by ``to_table``, to decode stored codes or encode new vectors consistently."""
        if len(rows := df.select("entries", "dimensions", "scale").take(2)) != 1:
            raise ValueError("A table of codebooks has exactly one row")
        entries, dimensions, scale = rows[0]
        shape = len(entries), len(entries[0]), math.ceil(dimensions / len(entries))
        return cls(np.array(entries, np.int64).reshape(shape), dimensions, scale)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize to a single-row DataFrame. Store it with the codes, which cannot be decoded without it."""
        schema = "entries array<array<array<bigint>>>, dimensions int, scale bigint"
        return spark.createDataFrame(
            [(self.entries.tolist(), self.dimensions, self.scale)], schema
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Return the original ``row``, its ``code`` and its ``error`` for each row whose vector is valid for training.

        The code has one byte per subvector, and the error is the sum of the subvectors' squared distances. Components
        that could overflow a 64-bit sum raise an error: with 64 dimensions and the default scale, the limit is about
        46,000.
        """

        def encode_batch(vectors: pa.Array) -> pa.Array:
            indexes, errors = self._assign(self._parts(vectors))
            codes = pa.array(map(bytes, indexes.T.astype(np.uint8)), pa.binary())
            return pa.StructArray.from_arrays(
                [codes, errors.sum(axis=0)], ["code", "error"]
            )

        encoded_col = F.arrow_udf(
            encode_batch, "code binary, error bigint"
        ).asNondeterministic()("embedding")
        encoded_df = df.where(self._fits()).select(
            F.struct("*").alias("row"), encoded_col.alias("coded")
        )
        return encoded_df.select("row", "coded.*")

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, on the original scale.

        Return null if the code is null, has the wrong length or contains an out-of-range index.
        """
        parts, size, _ = self.entries.shape
        if not size:
            return F.lit(None).cast("array<double>")

        def decode_batch(codes: pa.Array) -> pa.Array:
            has_valid_length = pc.equal(pc.binary_length(codes), parts).fill_null(False)
            code_bytes = b"".join(
                pc.if_else(has_valid_length, codes, bytes(parts)).to_pylist()
            )
            indexes = (
                np.frombuffer(code_bytes, np.uint8).astype(np.int64).reshape(-1, parts)
            )
            is_invalid = ~np.asarray(has_valid_length) | (indexes >= size).any(axis=1)
            padded = np.hstack(
                [
                    codebook[idx % size]
                    for codebook, idx in zip(self.entries, indexes.T, strict=True)
                ]
            )
            components = (padded[:, : self.dimensions].ravel() + 0.5) / self.scale
            offsets = np.arange(len(codes) + 1) * self.dimensions
            return pa.ListArray.from_arrays(
                offsets, components, mask=pa.array(is_invalid)
            )

        return F.arrow_udf(decode_batch, "array<double>")(code)

    def _fits(self) -> Column:
        return _is_finite() & (F.size("embedding") == self.dimensions)

    def _parts(self, vectors: pa.Array) -> np.ndarray:
        """Split vectors into integer subvectors, indexed by subspace, vector and position within the subvector."""
        parts, _, width = self.entries.shape
        scaled = np.floor(
            pc.list_flatten(vectors).to_numpy().astype(np.float64) * self.scale
        )
        if np.abs(scaled).max(initial=0) >= math.isqrt(2**61 // self.dimensions):
            raise ValueError(
                "Components this large need a smaller scale, or their squared distances would overflow"
            )
        padded = np.pad(
            scaled.reshape(-1, self.dimensions),
            ((0, 0), (0, parts * width - self.dimensions)),
        )
        return padded.astype(np.int64).reshape(-1, parts, width).swapaxes(0, 1)

    def _assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest centroid indexes and squared distances, indexed by subspace and vector."""
        indexes, errors = np.zeros((2, *points.shape[:2]), np.int64)
        block_size = max(SEARCH_CELLS // self.entries[0].size, 1)
        for subspace, codebook in enumerate(map(SlicedCodebook, self.entries)):
            for start in range(0, points.shape[1], block_size):
                block = subspace, slice(start, start + block_size)
                indexes[block], errors[block] = codebook.nearest(points[block])
        return indexes, errors

    def _means(self, vectors: DataFrame) -> np.ndarray:
        """Run one Lloyd iteration. Tasks pre-aggregate, so only codebook-sized sums are shuffled and collected."""

        def sum_by_centroid(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros((2, *self.entries.shape), np.int64)
            for batch in batches:
                points = self._parts(batch["embedding"])
                assignments = np.arange(len(points))[:, None], self._assign(points)[0]
                np.add.at(totals, assignments, points)
                np.add.at(counts, assignments, 1)
            used = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "cell": used,
                    "total": totals.ravel()[used],
                    "points": counts.ravel()[used],
                }
            )

        partial_sums = vectors.select("embedding").mapInArrow(
            sum_by_centroid, "cell bigint, total bigint, points bigint"
        )
        cell_totals = partial_sums.groupBy("cell").agg(
            F.sum(F.col("total").cast("decimal(28,0)")), F.sum("points")
        )
        means = self.entries.copy()
        for cell, total, num_points in cell_totals.collect():
            means.flat[cell] = int(total) // num_points
        return means


def _is_finite() -> Column:
    def is_finite_component(component: Column) -> Column:
        return component.isNotNull() & (F.abs(component) < math.inf)

    return (F.size("embedding") > 0) & F.forall("embedding", is_finite_component)


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)
