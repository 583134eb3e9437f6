import math
import re
from collections import Counter, defaultdict

import pytest

from tablewright.llm import lexical_search
from tablewright.llm.lexical_search import LexicalSearch, TermAutomaton
from tests.llm.texts import make_edge_case_rows, random_words, with_conflicting_columns
from tests.support import to_multiset

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_ranking(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    n_docs = len(term_counts)
    total_terms = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)
    terms_by_item = defaultdict(set)
    rows = []
    for item_id, text in items:
        terms_by_item[item_id].update(tokenize(text))

    def score_document(terms: set[str], counts: Counter) -> int:
        length_norm = 10 + 90 * counts.total() * n_docs // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in terms
        }
        return sum(
            weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * length_norm))
            for term, weight in idf.items()
        )

    for item_id, terms in terms_by_item.items():
        hits = [
            (doc_id, score)
            for doc_id, counts in term_counts
            if (score := score_document(terms, counts)) > 0
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        rows += [(item_id, rank, *hit) for rank, hit in enumerate(hits[:k], start=1)]
    return rows


def test_automaton_counts_whole_terms_only():
    matches = TermAutomaton([["he", "she"], ["hé", "he"]]).scan(
        [b"she He_he,HE", b"", "ushers hé HÉ".encode(), b"he"]
    )
    assert matches.lengths.tolist() == [4, 0, 3, 1]
    assert list(zip(*matches[1:])) == [(0, 0, 3), (0, 1, 1), (2, 2, 1), (3, 0, 1)]


@pytest.mark.parametrize("batch_bytes, cells", [(2_000_000, 1 << 21), (700, 500)])
def test_ranking_matches_reference_with_ties_and_edge_cases(
    corpus, frame, monkeypatch, batch_bytes, cells
):
    monkeypatch.setattr(lexical_search, "SCORING_CELLS", cells)
    duplicate_text = "The-copied_TEXT " + " ".join(random_words(0, 20))
    docs = [
        (2**62 + i, " ".join(random_words(i, 5 + i))) for i in range(120)
    ] + make_edge_case_rows()
    docs += [(doc_id, duplicate_text) for doc_id in (*range(60, -3, -1), None)] + [
        (None, "lonely"),
        (7_000, "LONELY"),
    ]
    items = [(item_id, " ".join(random_words(item_id, 12))) for item_id in range(12)]
    items += [
        (20, duplicate_text),
        (20, "漢字"),
        (None, "Lonely!"),
        (21, None),
        (22, "?"),
        (23, "absent"),
        items[0],
    ]
    items += [(24, " ".join(random_words(903, 3_000)))]
    search = LexicalSearch(k=5, batch_bytes=batch_bytes)
    ranked = search.rank(
        with_conflicting_columns(corpus(docs)),
        with_conflicting_columns(frame(ITEMS_SCHEMA, items)),
    )
    assert ranked.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert to_multiset(ranked) == to_multiset(reference_ranking(docs, items, k=5))


def test_term_in_every_document_of_large_corpus_returns_no_hits(corpus, frame):
    docs = corpus([(doc_id, "common") for doc_id in range(600)])
    assert (
        LexicalSearch().rank(docs, frame(ITEMS_SCHEMA, [(1, "common")])).collect() == []
    )


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_documents_or_items_return_no_hits(corpus, frame, docs, items):
    assert (
        LexicalSearch().rank(corpus(docs), frame(ITEMS_SCHEMA, items)).collect() == []
    )


def test_rejects_item_too_large_to_broadcast(corpus, frame, monkeypatch):
    monkeypatch.setattr(lexical_search, "MOST_ITEM_BYTES", 5)
    with pytest.raises(ValueError, match="one item"):
        LexicalSearch().rank(corpus([]), frame(ITEMS_SCHEMA, [(1, "one two")]))
