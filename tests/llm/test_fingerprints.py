import random

import pytest
from pyspark.sql import functions as F

from tablewright.llm.fingerprints import OrderMinHash
from tests.llm.texts import (
    edited,
    make_edge_case_rows,
    random_words,
    with_conflicting_columns,
)


def compute_similarities(
    frame, hasher: OrderMinHash, pairs: list[tuple]
) -> list[float]:
    fingerprints = {side: hasher.fingerprint(F.col(side)) for side in ("one", "other")}
    fingerprints_df = frame("one string, other string", pairs).withColumns(fingerprints)
    return [
        row[0]
        for row in fingerprints_df.select(
            hasher.likeness(F.col("one"), F.col("other"))
        ).collect()
    ]


def simulate_similarity(left: str, right: str, kmer: int, tuple_size: int) -> float:
    """Estimate the Order MinHash collision probability using random permutations of occurrence-indexed k-mers."""

    def index_kmers(text: str) -> list[tuple[str, int]]:
        kmers = [text[i : i + kmer] for i in range(len(text) - kmer + 1)]
        return [(value, kmers[:i].count(value)) for i, value in enumerate(kmers)]

    rng = random.Random(1)
    sequences = (index_kmers(left), index_kmers(right))
    collisions = 0
    for _ in range(4_000):
        ranks = {element: rng.random() for seq in sequences for element in seq}
        min_kmers = [set(sorted(seq, key=ranks.get)[:tuple_size]) for seq in sequences]
        first, second = (
            [element[0] for element in seq if element in selected]
            for seq, selected in zip(sequences, min_kmers)
        )
        collisions += first == second
    return collisions / 4_000


def test_similarity_matches_simulated_collision_rate(frame):
    pairs = [
        ("abcabcabcxyz", "abcxyzabcabc"),
        ("aaaaaaaabbbb", "aaaabbbbbbbb"),
        ("the quick fox", "the quack fox"),
    ]
    estimates = compute_similarities(frame, OrderMinHash(kmer=2, values=4_000), pairs)
    assert estimates == pytest.approx(
        [simulate_similarity(*pair, kmer=2, tuple_size=2) for pair in pairs], abs=0.04
    )


def test_similarity_decreases_with_edit_count(frame):
    words = random_words(1, 400)
    pairs = [
        (" ".join(words), " ".join(edited(words, edits, 2)))
        for edits in (0, 10, 40, 120, 400)
    ]
    scores = compute_similarities(frame, OrderMinHash(values=256), pairs)
    assert (
        scores == sorted(set(scores), reverse=True)
        and scores[0] == 1
        and scores[-1] < 0.02
    )


def test_reordering_and_repetition_reduce_similarity_despite_shared_kmers(frame):
    first = " ".join(random_words(1, 300))
    second = " ".join(random_words(2, 300)).upper()
    pairs = [(first + second, second + first), (first, first * 3)]
    swapped, tripled = compute_similarities(frame, OrderMinHash(values=256), pairs)
    assert swapped == pytest.approx(1 / 2, abs=0.12) and tripled < 0.25


def test_edge_case_fingerprints_match_iff_texts_match(corpus):
    rows = [
        *make_edge_case_rows(),
        (1, "a"),
        (2, "a\x00"),
        (3, "12345678"),
        (4, "123456789"),
    ]
    result = (
        with_conflicting_columns(corpus(rows))
        .select("text", OrderMinHash().fingerprint(F.col("text")))
        .collect()
    )
    pairs = {(text or "", bytes(fingerprint)) for text, fingerprint in result}
    assert len(result) == len(rows) and {
        len(fingerprint) for _, fingerprint in pairs
    } == {256}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert corpus([]).select(OrderMinHash().fingerprint(F.col("text"))).collect() == []
