from itertools import product

import numpy as np
import pytest

from tablewright.llm import neighbours
from tablewright.llm.hilbert import hilbert_keys
from tablewright.llm.neighbours import HilbertKnnSearch
from tests.llm.texts import with_conflicting_columns
from tests.support import to_multiset

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(
    result_rows: list, vectors: np.ndarray, query_ids: range, k: int = 10
) -> float:
    """Validate the scores and rank order of each query's results, then return recall@k."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        query_rows = sorted(row for row in result_rows if row.query_id == query_id)
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert [row.score for row in query_rows] == pytest.approx(
            [distances[row.vec_id] for row in query_rows], rel=1e-12
        )
        assert query_rows == sorted(query_rows, key=lambda row: (row.score, row.vec_id))
        true_neighbours = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:k]
        hits += len({row.vec_id for row in query_rows}.intersection(true_neighbours))
    return hits / (k * len(query_ids))


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    "shape, widest_reach", [("even", 3_000), ("clustered", 60), ("third_alike", 3_000)]
)
def test_recall_against_brute_force(frame, monkeypatch, shape, widest_reach):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 24)).astype(np.float32)
    if shape == "clustered":
        vectors += 12 * rng.normal(size=(100, 24))[rng.integers(100, size=3_000)]
    if shape == "third_alike":
        vectors[::3] = vectors[0]
    search_radii = []
    original_method = HilbertKnnSearch._seats
    monkeypatch.setattr(neighbours, "VISITS_PER_TASK", 16)
    monkeypatch.setattr(
        HilbertKnnSearch,
        "_seats",
        lambda *args: search_radii.append(args[2]) or original_method(*args),
    )
    vectors_df = frame(VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    result = (
        HilbertKnnSearch(segment_rows=500)
        .nearest(vectors_df, vectors_df.where("vec_id % 50 = 0"))
        .collect()
    )
    assert compute_recall(result, vectors, range(0, 3_000, 50)) >= 0.9
    assert search_radii[0] <= widest_reach


def test_results_are_independent_of_pass_count(frame):
    vectors_df = frame(
        VECTORS_SCHEMA,
        list(enumerate(np.random.default_rng(2).normal(size=(400, 16)).tolist())),
    )
    searches = (
        HilbertKnnSearch(curves=3, recall=0.6, curves_per_pass=curves)
        for curves in (2, 3)
    )
    multi_pass, single_pass = (
        to_multiset(search.nearest(vectors_df, vectors_df.where("vec_id % 50 = 0")))
        for search in searches
    )
    assert multi_pass == single_pass and len(single_pass) == 80


def test_handles_invalid_vectors_ties_and_duplicate_rows(frame):
    invalid_rows = [
        *enumerate([None, [], [0, 0], [1, None], [1, np.nan], [-np.inf, 1]], start=10),
        (None, [1, 1]),
    ]
    valid_rows = [
        (0, [1, 1]),
        (3, [1, 2]),
        (2, [2, 1]),
        (2, [2, 1]),
        (1, [1]),
        (4, [4, 5]),
    ]
    vectors_df = with_conflicting_columns(
        frame(VECTORS_SCHEMA, valid_rows + invalid_rows)
    )
    result = HilbertKnnSearch().nearest(
        vectors_df, vectors_df.where("vec_id = 0 OR vec_id >= 10 OR vec_id IS NULL")
    )
    assert to_multiset(result) == to_multiset(
        [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 1.0), (0, 4, 4, 5.0)]
    )


def test_handles_separate_query_table_and_empty_inputs(frame):
    vectors_df = frame(VECTORS_SCHEMA, [(1, [3, 4])])
    queries_df = frame(VECTORS_SCHEMA, [(9, [3, 2])])
    empty_df = frame(VECTORS_SCHEMA, [])
    assert to_multiset(
        HilbertKnnSearch().nearest(vectors_df, queries_df.union(vectors_df))
    ) == to_multiset([(9, 1, 1, 2.0)])
    assert (
        HilbertKnnSearch().nearest(empty_df, queries_df).collect()
        == HilbertKnnSearch().nearest(vectors_df, empty_df).collect()
        == []
    )
