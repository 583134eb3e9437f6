import os.path
import random
from collections import Counter

import pytest

from tablewright.llm import repeats
from tablewright.llm.repeats import (
    find_maximal_repeats,
    remove_repeats,
    find_repeated_spans,
)
from tablewright.llm.suffix_tree import LEAVES_SCHEMA, deep_nodes, with_trunk_depth
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    edited,
    make_edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import to_multiset


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [word.decode() for word in (text or "").encode().split()])
        for doc_id, text in rows
    ]
    ngrams_per_doc = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for _, words in tokenized_docs
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    results = []
    for (doc_id, words), ngrams in zip(tokenized_docs, ngrams_per_doc):
        removed = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append((doc_id, len(words), len(removed), cleaned_text))
    return results


def collect_cleaned_docs(docs, window: int, **options):
    result = remove_repeats(docs, window, keep_layout=False, **options)
    return to_multiset(
        result.select("document.doc_id", "n_words", "n_removed", "kept_text")
    )


def test_injected_repeats_and_edge_cases_match_brute_force(corpus):
    passage = random_words(1, 60)
    article = random_words(2, 400)
    texts = [
        random_words(3, 80) + passage + random_words(4, 20),
        passage + random_words(5, 50),
        random_words(6, 40) + passage[10:45],
        passage[5:39] + random_words(7, 40),
        [word.upper() for word in passage],
        random_words(8, 40) * 2,
        ["la"] * 35,
        ["lu"] * 36,
        article,
        edited(article, 6, 1),
    ]
    rows = [
        *(
            (doc_id, " \n"[doc_id % 2].join(words))
            for doc_id, words in enumerate(texts)
        ),
        *make_edge_case_rows(),
    ]
    assert collect_cleaned_docs(
        with_conflicting_columns(corpus(rows)), 35
    ) == to_multiset(brute_force(rows, 35))


@pytest.mark.parametrize("window, vocabulary", [(1, 3_000), (6, 4), (13, 2)])
def test_small_groups_with_skewed_input_match_brute_force(corpus, window, vocabulary):
    rng = random.Random(window)
    texts = [
        [f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(30))]
        for _ in range(240)
    ]
    rows = [
        (doc_id, " ".join(words + random_words(1, 15) * (doc_id % 3 == 0)))
        for doc_id, words in enumerate(texts)
    ]
    assert collect_cleaned_docs(corpus(rows), window, group_words=120) == to_multiset(
        brute_force(rows, window)
    )


def test_extends_only_prefixes_above_weight_threshold(frame):
    paths = [b"a a a a "] * 5 + [
        b"a a b c ",
        b"a a b d ",
        b"a c x x ",
        b"b x x x ",
        b"b y y y ",
    ]
    leaves = frame(
        "leaf_id bigint, path binary, weight int",
        [(*leaf, 1) for leaf in enumerate(paths)],
    )
    result = with_trunk_depth(leaves, least_depth=1, light=2)
    assert to_multiset(result.select("path", "trunk")) == to_multiset(
        zip(paths, [4] * 5 + [2, 2, 1, 0, 0])
    )


@pytest.mark.parametrize(
    "group_words", [60, repeats.GROUP_WORDS], ids=["long trunk", "no trunk"]
)
def test_leaf_depth_equals_longest_common_prefix(frame, group_words):
    rng = random.Random(1)
    paths = [
        rng.choices(["a", "ab", "a\x01", "é"], [6, 1, 1, 1], k=rng.randrange(3, 12))
        for _ in range(80)
    ]
    rows = [
        (f"{' '.join(path)} ".encode(), len(path), [(text_id, 0)])
        for text_id, path in enumerate(paths)
    ]
    depths = [
        max(
            len(os.path.commonprefix([path, other]))
            for other in paths
            if other is not path
        )
        for path in paths
    ]
    expected = [
        (text_id, 0, depth) for text_id, depth in enumerate(depths) if depth >= 3
    ]
    assert to_multiset(
        deep_nodes(frame(LEAVES_SCHEMA, rows), 3, group_words)
    ) == to_multiset(expected)


def test_long_shared_passage_is_one_maximal_repeat(corpus):
    passage = random_words(1, 200)
    other = random_words(2, 90)
    texts = [
        ["x", "y", *passage, "z"],
        passage,
        ["u", *passage[50:120], "v"],
        other,
        other[:60],
        other[20:],
    ]
    rows = [*enumerate(" ".join(words) for words in texts), (6, None), (7, "")]
    expected = [
        (0, 2, 202),
        (1, 0, 200),
        (2, 1, 71),
        (3, 0, 60),
        (3, 20, 90),
        (4, 0, 60),
        (5, 0, 70),
    ]
    assert to_multiset(
        find_maximal_repeats(with_conflicting_columns(corpus(rows)))
    ) == to_multiset(expected)


def test_large_near_duplicate_cluster_matches_brute_force(corpus):
    article = random_words(1, 300)
    rows = [(doc_id, " ".join(edited(article, 4, doc_id))) for doc_id in range(150)]
    assert collect_cleaned_docs(corpus(rows), 35) == to_multiset(brute_force(rows, 35))


def test_node_count_stays_linear_when_some_duplicates_are_edited(corpus, monkeypatch):
    passage, node_counts = random_words(1, 200), []
    texts = [[f"before{i}", *passage, f"after{i}"] for i in range(600)]
    texts += [
        [*passage[:pos], f"edit{pos}", *passage[pos + 1 :]] for pos in range(40, 160, 2)
    ]

    def deep_nodes_spy(*args):
        nodes = deep_nodes(*args)
        node_counts.append(nodes.count())
        return nodes

    monkeypatch.setattr(repeats, "deep_nodes", deep_nodes_spy)
    rows = list(enumerate(" ".join(words) for words in texts))
    assert collect_cleaned_docs(corpus(rows), 35) == to_multiset(brute_force(rows, 35))
    assert len(rows) <= sum(node_counts) < 10 * len(rows)


def test_opening_count_scales_additively_with_duplicates_and_edits(corpus, monkeypatch):
    passage = random_words(1, 600)
    original_openings = repeats._openings
    opening_counts = []
    copies = [passage] * 200 + [edited(passage, 1, seed) for seed in range(100)]
    rows = [
        (i, " ".join([f"before{i // 2}", *words, f"after{i}"]))
        for i, words in enumerate(copies)
    ]

    def openings_spy(spans):
        result = original_openings(spans)
        opening_counts.extend(len(row.openings) for row in result.collect())
        return result

    monkeypatch.setattr(repeats, "_openings", openings_spy)
    assert collect_cleaned_docs(corpus(rows), 35) == to_multiset(brute_force(rows, 35))
    assert 0 < sum(opening_counts) < 20 * len(rows)


def test_concatenated_excerpts_and_periodic_text_match_brute_force(corpus):
    rng = random.Random(1)
    sources = [
        random_words(1, 120),
        random_words(2, 120),
        ["la"] * 120,
        ["to", "and", "fro"] * 40,
    ]

    def sample_excerpt() -> list[str]:
        start = rng.randrange(0, 100, 7)
        return rng.choice(sources)[start : start + rng.randrange(3, 60)] + [
            f"w{rng.randrange(40)}"
        ] * rng.randrange(3)

    rows = [
        (
            doc_id,
            " ".join(
                word for _ in range(rng.randint(1, 4)) for word in sample_excerpt()
            ),
        )
        for doc_id in range(200)
    ]
    assert collect_cleaned_docs(corpus(rows), 8) == to_multiset(brute_force(rows, 8))


def test_spans_are_maximal_and_surrounding_layout_is_preserved(corpus):
    rows = [
        (1, " Title\n\na b\tc d  end.\n"),
        (2, "x a b c y\nb c d"),
        (3, None),
        (4, "left  alone\n"),
    ]
    docs = with_conflicting_columns(corpus(rows))
    assert to_multiset(find_repeated_spans(docs, 3)) == to_multiset(
        [(1, 1, 5), (2, 1, 4), (2, 5, 8)]
    )
    result = remove_repeats(docs, 3)
    assert to_multiset(result.select("document.doc_id", "kept_text")) == to_multiset(
        [(1, " Title\n\nend.\n"), (2, "x y\n"), *rows[2:]]
    )
    assert result.select("document.*").columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMN_NAMES,
    ]


def test_empty_table(corpus):
    assert remove_repeats(corpus([])).collect() == []
