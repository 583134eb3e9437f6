import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.corpus import sample_labelled_docs
from tablewright.llm.quality import Ftrl, HashedNgrams, train_quality_model
from tablewright.llm.words import WordSpans, mix64, rolling_hashes
from tests.llm.texts import make_edge_case_rows, random_words, with_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, label int"


def make_synthetic_text(doc_id: int) -> str:
    """Generate a synthetic document. Every fourth ID gets one of three kinds of low-quality text."""
    words = random_words(doc_id, 30 + doc_id % 50)
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:3] for _ in range(20)),
    ]
    return (
        " ".join(words).capitalize() + "."
        if doc_id % 4
        else low_quality_texts[doc_id % 3]
    )


def test_ftrl_matches_published_per_coordinate_update_rule():
    rng = np.random.default_rng(1)
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0.3, l2=0.1)
    state = np.zeros((2, 12))
    z = defaultdict(float)
    n = defaultdict(float)

    def compute_weight(i: int) -> float:
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return (
            0
            if abs(z[i]) <= ftrl.l1
            else -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator
        )

    for _ in range(60):
        features, values, label = (
            rng.choice(12, 4, replace=False),
            rng.random(4),
            rng.integers(2),
        )
        ftrl.learn(state, features, values, label)
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(i) * x for i, x in zip(features, values))
                )
            )
            - label
        )
        for i, gradient in zip(features, error * values):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / ftrl.alpha * compute_weight(i)
            n[i] += gradient**2
    assert ftrl.weights(*state) == pytest.approx([compute_weight(i) for i in range(12)])
    assert 0 in ftrl.weights(*state)


def test_features_are_independent_of_other_texts_in_batch():
    texts = [b"end same", b"same start, Same\nline", b"", b"x"]
    offsets, features, values = HashedNgrams().vectors(texts)
    for text, start, end in zip(texts, offsets, offsets[1:]):
        _, expected_features, expected_values = HashedNgrams().vectors([text])
        assert (features[start:end] == expected_features).all() and (
            values[start:end] == expected_values
        ).all()


def reference_features(text: str, ngrams: HashedNgrams) -> np.ndarray:
    """Build a dense feature vector token by token, reusing only the library's hash functions."""

    def classify_byte(byte: int) -> int:
        patterns = (
            rb"\n",
            rb"[^\x80-\xff0-9a-zA-Z]",
            rb"[a-z]",
            rb"[A-Z]",
            rb"[0-9]",
            rb"[\x80-\xff]",
        )
        return next(
            class_id
            for class_id, pattern in enumerate(patterns, start=1)
            if re.match(pattern, bytes([byte]))
        )

    tokens = re.findall(
        rb"\n+|[\x80-\xff0-9a-zA-Z]+|[^\s\x80-\xff0-9a-zA-Z]+", text.encode()
    )
    token_hashes = [
        WordSpans([token], bytes(byte != 32 for byte in range(256))).hashes()[0]
        for token in tokens
    ]
    shapes = [
        16 * classify_byte(token[0]) + 2 * classify_byte(token[-1]) + (token == prev)
        for token, prev in zip(tokens, [b"", *tokens])
    ]
    counts = Counter(
        int(rolling_hashes(symbols[pos : pos + length], length)[0])
        >> (64 - ngrams.bits)
        for symbols in (np.array(token_hashes), mix64(np.array(shapes, np.uint64)))
        for length in (1, 2)
        for pos in range(len(tokens) - length + 1)
    )
    return np.array(
        [
            *(
                math.sqrt(counts[feature] / (counts.total() + 1))
                for feature in range(ngrams.size - 1)
            ),
            1,
        ]
    )


def test_scores_match_dense_reference_with_shard_averaging(corpus, frame):
    ngrams, ftrl = HashedNgrams(bits=8), Ftrl()
    docs = corpus(
        [(doc_id, make_synthetic_text(doc_id) + "\n\n7 Up") for doc_id in range(60)]
    )
    labels = frame(
        LABELS_SCHEMA, [(doc_id, min(doc_id % 4, 1)) for doc_id in range(60)]
    )
    sharded_docs = docs.selectExpr(
        "*", "xxhash64(doc_id, text) AS turn", "pmod(hash(turn), 3) AS shard"
    )
    rows = sharded_docs.orderBy("turn").collect()
    dense_features, state = {
        row.doc_id: reference_features(row.text, ngrams) for row in rows
    }, np.zeros((2, ngrams.size))
    for _ in range(2):
        shard_states = [state.copy() for _ in range(3)]
        for row in rows:
            ftrl.learn(
                shard_states[row.shard],
                np.arange(ngrams.size),
                dense_features[row.doc_id],
                min(row.doc_id % 4, 1),
            )
        state = np.mean(shard_states, axis=0)
    model = train_quality_model(
        docs, labels, shard_examples=20, passes=2, ngrams=ngrams
    )
    expected = {
        doc_id: 1 / (1 + math.exp(-ftrl.weights(*state) @ features))
        for doc_id, features in dense_features.items()
    }
    assert dict(
        docs.select("doc_id", model.score(F.col("text"))).collect()
    ) == pytest.approx(expected, rel=1e-4)


def test_classifies_held_out_texts_and_scores_edge_cases(corpus, frame):
    docs = with_conflicting_columns(
        corpus(
            [
                *((doc_id, make_synthetic_text(doc_id)) for doc_id in range(600)),
                *make_edge_case_rows(),
            ]
        )
    )
    edge_case_labels = [
        (9000, 1),
        (9004, 1),
        (9004, 1),
        (9005, None),
        (None, 0),
        (9003, 7),
        (12345, 0),
    ]
    labels = frame(
        LABELS_SCHEMA,
        [*((doc_id, min(doc_id % 4, 1)) for doc_id in range(300)), *edge_case_labels],
    )
    model = train_quality_model(docs, labels, shard_examples=100)
    scores = docs.select("doc_id", model.score(F.col("text"))).collect()
    assert len(scores) == 609 and all(0 <= score <= 1 for _, score in scores)
    score_by_id = dict(scores)
    assert [score_by_id[doc_id] >= 0.3 for doc_id in range(300, 600)] == [
        doc_id % 4 > 0 for doc_id in range(300, 600)
    ]
    assert score_by_id[9000] == score_by_id[9001] == score_by_id[9002] == 0


def test_score_is_one_half_without_training_examples(corpus, frame):
    model = train_quality_model(corpus([]), frame(LABELS_SCHEMA, []))
    assert (
        corpus([(1, "any text")]).select(model.score(F.col("text"))).first()[0] == 0.5
    )
    assert corpus([]).select(model.score(F.col("text"))).collect() == []


def test_sample_limit_counts_only_existing_documents(corpus, frame):
    docs = corpus([(doc_id, "text") for doc_id in range(30)])
    labels = frame(LABELS_SCHEMA, [(n, 1) for n in range(300)])
    assert sample_labelled_docs(docs.union(docs), labels, 20).count() == 20
