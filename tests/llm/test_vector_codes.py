import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablewright.llm.queries import embedding_codes
from tablewright.llm.vector_codes import Codebooks, SlicedCodebook
from tests.llm.texts import with_conflicting_columns
from tests.support import arrow_table, to_multiset

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_nearest(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_quantization(
    vectors: list[list[float]], parts: int, size: int
) -> tuple[list, list[bytes], list[int]]:
    """Return the product quantization codebooks, codes and errors. Vectors must be sorted by id."""
    fixed_point = np.array(
        [
            [math.floor(4096 * x) for x in vector] + [0] * (-len(vector) % parts)
            for vector in vectors
        ]
    )
    codebooks, assignments, errors = [], [], 0
    for subvectors in np.split(fixed_point, parts, axis=1):
        centroids = subvectors[:size].copy()
        for _ in range(6):
            nearest, _ = brute_force_nearest(subvectors, centroids)
            for index in set(nearest):
                centroids[index] = (
                    subvectors[nearest == index].sum(axis=0) // (nearest == index).sum()
                )
        nearest, distances = brute_force_nearest(subvectors, centroids)
        codebooks = [*codebooks, centroids.tolist()]
        assignments = [*assignments, nearest.tolist()]
        errors = errors + distances
    return codebooks, list(map(bytes, zip(*assignments))), errors.tolist()


@pytest.mark.parametrize(
    "size, width, spread",
    [(1, 1, 5), (16, 8, 2_000), (64, 3, 3), (256, 4, 50), (70, 2, 10**8)],
)
def test_sliced_codebook_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    size, width, spread
):
    rng = np.random.default_rng(size)
    centroids = rng.integers(-spread, spread, (size, width))
    points = rng.integers(-2 * spread, 2 * spread, (3_000, width))
    np.testing.assert_array_equal(
        SlicedCodebook(centroids).nearest(points),
        brute_force_nearest(points, centroids),
    )


def test_within_returns_exactly_the_centroids_inside_hypercube():
    rng = np.random.default_rng(0)
    centroids = rng.integers(0, 40, (200, 3))
    points = rng.integers(0, 40, (300, 3))
    radius = rng.integers(0, 12, 300)
    in_hypercube = (
        np.abs(points[:, None] - centroids[None]).max(axis=2) <= radius[:, None]
    )
    np.testing.assert_array_equal(
        SlicedCodebook(centroids).within(points, radius), np.nonzero(in_hypercube)
    )


def test_skips_invalid_vectors_and_keeps_duplicates_and_null_ids(frame):
    vectors = np.random.default_rng(1).normal(size=(90, 7)).round(1).tolist()
    rows = [(0, vectors[0]), *enumerate(vectors), (95, [0.0] * 7), (None, [-1e-9] * 7)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 3,
        *([0.5] * 6 + [value] for value in (None, math.nan, math.inf, -math.inf)),
    ]
    vectors_df = with_conflicting_columns(
        frame(VECTORS_SCHEMA, [(-1, vector) for vector in invalid_vectors] + rows[::-1])
    )
    codebooks = Codebooks.train(vectors_df, parts=4, size=5)
    expected_codebooks, codes, errors = reference_quantization(
        [vector for _, vector in rows], parts=4, size=5
    )
    assert codebooks.entries.tolist() == expected_codebooks
    encoded_df = (
        codebooks.encode(vectors_df)
        .where("error >= 0")
        .select("row.vec_id", "row.row", "code", "error")
    )
    assert to_multiset(encoded_df) == to_multiset(
        (vec_id, "own row", *encoding)
        for (vec_id, _), *encoding in zip(rows, codes, errors)
    )


def test_codes_round_trip_with_fewer_vectors_than_centroids(frame):
    vectors_df = frame(
        VECTORS_SCHEMA, [(1, [0.25, -3.0, 1.0]), (2, [7.5, 0.0, -0.125])]
    )
    codebooks = Codebooks.train(vectors_df, parts=2)
    decoded_cols = [
        codebooks.decode(code_col)
        for code_col in (F.col("code"), F.when(F.col("error") > 0, F.col("code")))
    ]
    rows = (
        codebooks.encode(vectors_df)
        .select("row.embedding", "error", *decoded_cols)
        .collect()
    )
    for vector, error, decoded, decoded_null in rows:
        assert (error, decoded_null) == (0, None) and decoded == pytest.approx(
            vector, abs=1 / 4096
        )


@pytest.mark.parametrize("count", [0, 40])
def test_reloaded_codebooks_encode_and_decode_identically(
    spark, frame, tmp_path, count
):
    vectors_df = frame(
        VECTORS_SCHEMA,
        list(enumerate(np.random.default_rng(2).normal(size=(count, 5)).tolist())),
    )
    trained = Codebooks.train(vectors_df, parts=2, size=4, passes=1, scale=100)
    trained.to_table(spark).write.parquet(str(tmp_path / "codebooks"))
    stored_df = spark.read.parquet(str(tmp_path / "codebooks"))
    loaded = Codebooks.from_table(stored_df)
    np.testing.assert_array_equal(loaded.entries, trained.entries, strict=True)
    expected_df, actual_df = (
        codebooks.encode(vectors_df).select("*", codebooks.decode(F.col("code")))
        for codebooks in (trained, loaded)
    )
    assert expected_df.collect() == actual_df.collect()
    with pytest.raises(ValueError, match="exactly one row"):
        Codebooks.from_table(stored_df.union(stored_df))


def test_incompatible_codes_decode_to_null_without_affecting_other_rows(frame):
    codebooks = Codebooks(np.array([[[0], [2]], [[4], [6]]]), dimensions=2, scale=1)
    codes_df = frame(
        "code binary",
        [(code,) for code in (b"\0", b"\1\0", b"\0\0\0", b"\0\2", b"", None, b"\0\1")],
    )
    decoded = [
        vector
        for (vector,) in codes_df.coalesce(1)
        .select(codebooks.decode(F.col("code")))
        .collect()
    ]
    assert decoded == [None, [2.5, 4.5], None, None, None, None, [0.5, 6.5]]


def test_rejects_components_that_would_overflow_distances(frame):
    with pytest.raises(ValueError, match="smaller scale"):
        Codebooks.train(frame(VECTORS_SCHEMA, [(1, [1e30] * 8)]))


@pytest.mark.parametrize("size", [0, 300])
def test_embedding_codes_matches_reference_and_groups_null_labels(
    spark, data_dir, tmp_path, size
):
    rows = (
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")
        .to_pylist()[:size]
    )
    rows = [row | {"label": row["label"] or None} for row in rows]
    table = arrow_table(
        "vec_id bigint, embedding array<float>, label int",
        [{"vec_id": -1, "label": 1}, *rows],
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    codebooks, codes, errors = (
        reference_quantization([row["embedding"] for row in rows], 8, 16)
        if rows
        else ([], [], [])
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    assert to_multiset(embedding_codes(spark, str(tmp_path))) == to_multiset(
        (row["vec_id"], code.hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(rows, codes, errors)
    )
