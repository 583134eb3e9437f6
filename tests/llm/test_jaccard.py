import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.jaccard import JaccardJoin
from tablewright.llm.set_trie import trie_join
from tests.llm.texts import (
    edited,
    make_edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import to_multiset

SETS = st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=1, max_size=12)


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    )


def similarity(left: frozenset, right: frozenset) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def brute_force(rows: list[tuple], join: JaccardJoin) -> list[tuple]:
    sets, labels = [shingles(text, join.width) for _, text in rows], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and similarity(sets[i], sets[j]) >= Fraction(
            str(join.threshold)
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    members = [
        {doc_id for (doc_id, _), doc_label in zip(rows, labels) if doc_label == label}
        - {None}
        for label in labels
    ]
    return [
        (doc_id, len(shingle_set), min(ids, default=None))
        for (doc_id, _), shingle_set, ids in zip(rows, sets, members)
    ]


def make_near_duplicates(count: int, max_edits: int) -> list[tuple]:
    """Generate lightly edited copies of a text and of earlier copies, so that some are connected only transitively."""
    rng = random.Random(count)
    texts = [random_words(1, 200)]
    while len(texts) < count:
        texts.append(
            edited(
                rng.choice([texts[0], texts[0], texts[-1]]),
                rng.randint(0, max_edits),
                len(texts),
            )
        )
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@settings(max_examples=300, deadline=None, database=None)
@given(SETS, SETS, st.fractions(Fraction(1, 10), 1, max_denominator=12))
def test_trie_join_matches_brute_force(indexed, probes, threshold):
    arrays = (
        [np.array(sorted(elements)) for elements in side] for side in (indexed, probes)
    )
    actual = [
        (i, *match)
        for i, *matches in trie_join(*arrays, threshold)
        for match in zip(*matches)
    ]
    pairs = ((i, a, j, b) for i, a in enumerate(indexed) for j, b in enumerate(probes))
    assert sorted(actual) == [
        (i, j, len(a & b)) for i, a, j, b in pairs if similarity(a, b) >= threshold
    ]


def test_chains_ties_short_texts_and_edge_cases_match_brute_force(corpus):
    chain = random_words(1, 400)
    at_threshold = random_words(2, 23)
    near_miss = random_words(3, 103)
    texts = [
        *(chain[shift : shift + 200] for shift in range(0, 120, 12)),
        at_threshold,
        at_threshold[:20],
        near_miss,
        near_miss[:87],
    ]
    rows = [(50 - doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    rows += [
        (60, "Hello  World"),
        (61, "hello\nworld"),
        (62, "hello"),
        (63, "É"),
        (64, "é"),
        *make_edge_case_rows(),
    ]
    join = JaccardJoin(width=4, threshold=0.85)
    expected = brute_force(rows, join)
    assert {
        (40, 20, 39),
        (38, 100, 38),
        (50, 197, 41),
        (61, 1, 60),
        (9001, 0, 9001),
    } <= set(expected)
    assert to_multiset(
        join.components(with_conflicting_columns(corpus(rows)))
    ) == to_multiset(expected)


def test_group_spanning_many_tiles_matches_brute_force(corpus, tiny_tasks):
    rows = make_near_duplicates(150, 6)
    join = JaccardJoin(width=4, threshold=0.85, tile_sets=6)
    assert to_multiset(join.components(corpus(rows))) == to_multiset(
        brute_force(rows, join)
    )


def make_templated_pages(
    unique_word_counts: list[int], template: int = 1
) -> list[tuple]:
    """Generate pages that share a 93-word template, each followed by the given number of unique words."""
    pages = (
        [f"own{template}-{page}-{word}" for word in range(count)]
        for page, count in enumerate(unique_word_counts)
    )
    return [
        (template * 10**6 + page, " ".join(random_words(template, 93) + words))
        for page, words in enumerate(pages)
    ]


@pytest.mark.parametrize(
    "further, components", [([], 1_200), ([0], 1), ([6] * 300, 1_201)]
)
def test_join_scales_linearly_on_templated_pages(
    corpus, monkeypatch, further, components
):
    tile_row_counts = []
    join_tiles = JaccardJoin._join_tiles
    monkeypatch.setattr(
        JaccardJoin,
        "_join_tiles",
        lambda *args: tile_row_counts.append(args[1].count()) or join_tiles(*args),
    )
    rows = make_templated_pages([10] * 1_200 + further)
    result = JaccardJoin(width=4, threshold=0.85, tile_sets=32).components(corpus(rows))
    assert result.select("component_id").distinct().count() == components
    assert sum(tile_row_counts) <= 3 * len(rows)


def test_templates_with_mixed_sizes_and_multiple_groups_match_brute_force(corpus):
    rng = random.Random(5)
    rows = make_templated_pages(
        [rng.randint(4, 18) for _ in range(90)]
    ) + make_templated_pages([8, 9, 9, 10, 12, 15], template=2)
    rows += [
        (-doc_id * 10 - copy, f"{text} more{copy}")
        for doc_id, text in rows[-12:]
        for copy in range(7)
    ]
    join = JaccardJoin(width=4, threshold=0.85, tile_sets=5)
    assert to_multiset(join.components(corpus(rows))) == to_multiset(
        brute_force(rows, join)
    )


def test_links_returns_all_similar_pairs_of_distinct_sets(corpus):
    rows = make_near_duplicates(60, 4)
    join = JaccardJoin(tile_sets=8)
    canonical_ids = {}
    for doc_id, text in rows:
        canonical_ids.setdefault(shingles(text, 5), doc_id)
    scored = [
        (canonical_ids[a], canonical_ids[b], similarity(a, b))
        for a, b in combinations(canonical_ids, 2)
    ]
    members, pairs = join.links(corpus(rows))
    assert to_multiset(members) == to_multiset(
        (doc_id, canonical_ids[shingles(text, 5)]) for doc_id, text in rows
    )
    assert to_multiset(pairs) == to_multiset(
        (left, right, float(score))
        for left, right, score in scored
        if score >= Fraction(4, 5)
    )


def test_deduplicate_keeps_one_full_row_per_component(corpus):
    words = random_words(1, 200)
    rows = [
        (None, " ".join(words)),
        (7, " ".join(words)),
        (3, " ".join(edited(words, 1, 1))),
        *make_edge_case_rows(100),
    ]
    deduplicated = JaccardJoin().deduplicate(with_conflicting_columns(corpus(rows)))
    assert to_multiset(deduplicated) == to_multiset(
        with_conflicting_columns(corpus(list(set(rows[2:]))))
    )


def test_handles_empty_input_and_rejects_invalid_threshold(corpus):
    assert JaccardJoin().components(corpus([])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0).components(corpus([]))
