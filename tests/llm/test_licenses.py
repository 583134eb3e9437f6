import random
import re
from itertools import product

import pytest

from tablewright.llm import licenses
from tablewright.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from tablewright.llm.licenses import NAME_TEMPLATES, Template, scan_licenses
from tests.llm.texts import make_edge_case_rows, random_words, with_conflicting_columns
from tests.support import to_multiset


def find_license_names(text: str | None) -> tuple[int, tuple]:
    """Return the word count and the (start, label) of each license name, using a brute-force scan."""
    words = re.findall(
        r"[a-z0-9\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )
    candidates = (
        (pos, name, label)
        for pos in range(len(words))
        for name, label in LICENSE_NAMES.items()
    )
    matches = (
        (pos, label)
        for pos, name, label in candidates
        if words[pos : pos + len(name.split())] == name.split()
    )
    return len(words), tuple(matches)


def test_license_names_match_brute_force_with_edge_cases(corpus):
    rng = random.Random(1)
    words = [
        "MIT",
        "mit",
        "License",
        "license",
        "Apache",
        "General Public",
        "public",
        "licenses",
        "émit",
        "MİT",
    ]
    separators = [" ", "-", "_", ".\n", " "]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(i % 25))
        for i in range(300)
    ]
    rows = [
        *enumerate(texts),
        (400, "mit license " * 4),
        (401, "x " * 100_000 + "MIT license"),
        *make_edge_case_rows(),
    ]
    result = scan_licenses(
        with_conflicting_columns(corpus(rows)), NAME_TEMPLATES
    ).collect()
    summary = [
        (
            row.doc_id,
            row.n_words,
            tuple((span.first_word, span.label) for span in row.spans),
        )
        for row in result
    ]
    assert to_multiset(summary) == to_multiset(
        (doc_id, *find_license_names(text)) for doc_id, text in rows
    )


def test_edited_notices_are_found_across_neighbouring_diagonals(corpus):
    notice = Template("", LICENSE_NOTICES["mit-notice"]).words
    prefix = random_words(1, 7)
    trigrams = [notice[pos : pos + 3] for pos in range(0, len(notice), 3)]
    texts = [
        prefix + notice + prefix + notice,
        prefix + notice[:15] + ["two", "more"] + notice[15:30] + notice[31:],
        notice[:20],
        [word for trigram in reversed(trigrams) for word in trigram],
    ]
    result = scan_licenses(
        corpus([(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)])
    ).collect()
    spans = {
        row.doc_id: [(*span[:2], span.label, span.score) for span in row.spans]
        for row in result
    }
    notice_len = len(notice)
    assert spans == {
        0: [
            (7, 6 + notice_len, "mit-notice", 1),
            (14 + notice_len, 13 + 2 * notice_len, "mit-notice", 1),
        ],
        1: [(7, 7 + notice_len, "mit-notice", (notice_len - 1) / (notice_len + 1))],
        2: [],
        3: [],
    }


def find_notice_spans(words: list[str], notice: list[str]) -> list[tuple]:
    """Return the spans that match a notice by comparing every text trigram with every notice trigram."""
    position_pairs = product(range(len(words) - 2), range(len(notice) - 2))
    bands, spans = [], []
    for diagonal, text_pos, notice_pos in sorted(
        (i - j, i, j)
        for i, j in position_pairs
        if words[i : i + 3] == notice[j : j + 3]
    ):
        if not bands or diagonal - bands[-1][-1][2] > len(notice) / 5:
            bands.append([])
        bands[-1].append((text_pos, notice_pos, diagonal))
    for band in bands:
        aligned = [(-1, -1)]
        for text_pos, notice_pos, _ in sorted(band):
            last_text_pos, last_notice_pos = aligned[-1]
            aligned += [
                (text_pos + i, notice_pos + i)
                for i in range(3)
                if text_pos + i > last_text_pos and notice_pos + i > last_notice_pos
            ]
        first, last = aligned[1][0], aligned[-1][0]
        spans.append(
            (first, last, (len(aligned) - 1) / max(len(notice), last - first + 1))
        )
    return [span for span in spans if span[2] >= 0.6]


def test_randomly_edited_notices_match_brute_force(corpus):
    rng = random.Random(3)
    templates = [
        Template(label, notice, 0.6) for label, notice in LICENSE_NOTICES.items()
    ]

    def make_edited_notice() -> list[str]:
        keep_weight = rng.choice([8, 20, 60])
        words = rng.choice(templates).words
        return [
            token
            for word in words
            for token in rng.choice([[], ["x"], [word, "y"], *[[word]] * keep_weight])
        ]

    texts = [
        make_edited_notice() + random_words(i, i % 9) + make_edited_notice()
        for i in range(120)
    ]
    docs = corpus(list(enumerate(map(" ".join, texts))))
    result = scan_licenses(docs, templates).selectExpr("doc_id", "inline(spans)")
    pairs = product(enumerate(texts), templates)
    expected = [
        (doc_id, template.label, *span)
        for (doc_id, words), template in pairs
        for span in find_notice_spans(words, template.words)
    ]
    assert 100 < len(expected) < 240
    assert to_multiset(
        result.select("doc_id", "label", "first_word", "last_word", "score")
    ) == to_multiset(expected)


def test_plan_uses_broadcast_join_and_single_shuffle(corpus):
    plan = (
        scan_licenses(corpus([(1, "text")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1 and "BroadcastHashJoin" in plan


def test_handles_empty_inputs_and_enforces_template_word_limit(corpus, monkeypatch):
    assert scan_licenses(corpus([])).collect() == []
    assert scan_licenses(corpus([(1, "MIT License")]), []).collect() == [(1, 2, [])]
    monkeypatch.setattr(licenses, "MAX_TEMPLATE_WORDS", 10)
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(corpus([]))
