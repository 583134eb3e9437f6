"""All URLs in this module are synthetic."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablewright.llm.boosting import GradientBoosting
from tablewright.llm.queries import label_urls, url_verdicts
from tablewright.llm.urls import (
    ALLOW,
    BLOCK,
    NUM_FOLDS,
    UrlRule,
    UrlModel,
    _with_features,
    classify_urls,
    with_matching_rule,
)
from tests.llm.texts import with_conflicting_columns
from tests.support import arrow_table, to_multiset

PAGES = "page_id bigint, url string"
LABELLED = "url string, label int"
RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/de/"),
    UrlRule(BLOCK, "com", "/de/"),
)

EXPECTED_BY_URL = {
    "https://WWW.Example.ORG/en/12?x=/#y": (
        "www.example.org",
        "/en/12",
        "example.org/en/1",
        BLOCK,
    ),
    "http://example.org/en/1": ("example.org", "/en/1", "example.org/en/1", BLOCK),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
    "http://badexample.org/en/1": ("badexample.org", "/en/1", "org/", ALLOW),
    "http://example.org?to=http://other.org/": ("example.org", "", None, None),
    "http://example.org:80/": ("example.org:80", "/", None, None),
    "x\n://É.com/de/\nmore#top": ("É.com", "/de/\nmore", "com/de/", BLOCK),
    "http://example.net/"
    + "a/" * 50_000: ("example.net", "/" + "a/" * 50_000, None, None),
    "example.org/en/1": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def made_up_url(number: int) -> tuple[str, int]:
    """Generate a URL and its label: 1 (block) for a .biz suffix, many query parameters or a long digit sequence."""
    rng = random.Random(number)
    suffix, num_params, num_digits = map(
        rng.choice, (["com", "org", "net", "biz"], [0, 0, 1, 2, 6], [1, 2, 3, 25])
    )
    query = "&".join(f"p={rng.choice('abc')}" for _ in range(num_params))
    url = f"https://{'w' * rng.randint(3, 30)}.{suffix}/{'a/' * rng.randint(0, 3)}{rng.randrange(10**num_digits)}?{query}"
    return url, int(suffix == "biz" or num_params > 3 or num_digits > 10)


def test_longest_matching_rule_takes_precedence(frame):
    rows = with_matching_rule(
        frame(PAGES, list(enumerate(EXPECTED_BY_URL))), RULES
    ).collect()
    assert {row.url: row[2:] for row in rows} == EXPECTED_BY_URL


def test_extracts_expected_url_features(frame):
    url = "ab://a-b.c/12/x?p=1&q"
    fold_counts = (
        [
            count * (fold == zlib.crc32(b"a-b.c") % NUM_FOLDS)
            for fold in range(NUM_FOLDS)
        ]
        for count in (80, 70)
    )
    suffixes_df = frame(
        "level int, suffix string, urls array<bigint>, blocked array<bigint>",
        [(0, "c", *fold_counts)],
    )
    row = _with_features(
        frame("url string", [(url,)]), suffixes_df, blocked_share=0.5
    ).first()
    entropy = -sum(
        url.count(char) / 21 * math.log2(url.count(char) / 21) for char in set(url)
    )
    assert row[1:] == pytest.approx(
        (21, 5, 2, 1, 2, 3 / 21, entropy, 2, math.log(81), 0.8, 0, 0.5)
    )


def test_single_stump_leaf_values_equal_newton_step(frame):
    train_df = frame("x double, label int", [(1, 0)] * 20 + [(2, 1)] * 20)
    (stump,) = (
        GradientBoosting(trees=1, depth=1, learning_rate=1).fit(train_df, ["x"]).trees
    )
    assert stump.splits == {1: ("x", 1)} and (
        stump.values[2],
        stump.values[3],
    ) == pytest.approx((-10 / 6, 10 / 6))


def test_gradient_boosting_matches_numpy_reference(frame):
    rng = np.random.default_rng(3)
    boosting = GradientBoosting(trees=4)
    features = rng.integers(0, 6, (900, 3)).astype(float)
    labels = (
        features[:, 0] * features[:, 1] + rng.normal(0, 3, 900) > 2 * features[:, 2]
    ).astype(int)

    def fit_predict_tree(node_mask: np.ndarray, depth: int) -> np.ndarray:
        def score_node(mask: np.ndarray) -> float:
            return gradient[mask].sum() ** 2 / (hessian[mask].sum() + boosting.l2)

        candidate_masks = [
            node_mask & (column <= threshold)
            for column in features.T
            for threshold in range(5)
        ]
        left_mask = max(
            candidate_masks,
            key=lambda mask: score_node(mask) + score_node(node_mask & ~mask),
        )
        if (
            depth
            and score_node(left_mask)
            + score_node(node_mask & ~left_mask)
            - score_node(node_mask)
            >= boosting.min_gain
        ):
            return fit_predict_tree(left_mask, depth - 1) + fit_predict_tree(
                node_mask & ~left_mask, depth - 1
            )
        return (
            node_mask
            * -boosting.learning_rate
            * gradient[node_mask].sum()
            / (hessian[node_mask].sum() + boosting.l2)
        )

    logits = np.full(900, math.log((labels.sum() + 1) / (900 - labels.sum() + 1)))
    for _ in range(boosting.trees):
        probabilities = 1 / (1 + np.exp(-logits))
        gradient, hessian = probabilities - labels, probabilities * (1 - probabilities)
        logits += fit_predict_tree(np.ones(900, bool), boosting.depth)
    train_df = frame(
        "a double, b double, c double, label int", zip(*features.T, labels)
    )
    actual = train_df.select(
        boosting.fit(train_df, ["a", "b", "c"]).probability()
    ).collect()
    assert np.ravel(actual) == pytest.approx(1 / (1 + np.exp(-logits)))


def test_host_labels_do_not_leak_into_own_features(frame):
    labelled_df = frame(
        LABELLED,
        [(f"http://only.biz/{i}", 1) for i in range(50)] + [("http://a.org/", 0)] * 50,
    )
    model = UrlModel.train(labelled_df, boosting=GradientBoosting(trees=0))
    features_df = _with_features(labelled_df, model.suffixes, model.blocked_share)
    assert {row[-4:] for row in features_df.collect()} == {(0, 0.5) * 2}


def test_few_blocked_hosts_do_not_block_entire_tld(spark, tmp_path):
    urls = [
        f"https://site{i % 200}.{tld}/en/{i}"
        for tld in ("org", "net")
        for i in range(2_000)
    ]
    urls += [f"https://poker{i}.net/en/{i}" for i in range(40)]
    pq.write_table(arrow_table(PAGES, enumerate(urls)), tmp_path / "pages.parquet")
    assert to_multiset(
        url_verdicts(spark, str(tmp_path)).where("host LIKE 'site%'").select("verdict")
    ) == {(ALLOW,): 4_000}


def test_model_generalizes_to_unseen_hosts(spark, data_root):
    labelled_df = label_urls(spark.read.parquet(str(data_root / "sf0.1/pages.parquet")))
    held_out_df = labelled_df.where("crc32(host) % 3 = 0")
    scored_rows = (
        UrlModel.train(labelled_df.exceptAll(held_out_df))
        .with_score(held_out_df)
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    (row.score >= 0.8) == label
                    for row in scored_rows
                    if row.label == label
                ]
            )
            >= 0.95
        )


def test_classifies_held_out_urls_without_python_udfs(frame):
    model = UrlModel.train(
        frame(
            LABELLED,
            [*map(made_up_url, range(1_500)), (None, 0), ("http://a.biz", None)],
        )
    )
    held_out = {page_id: made_up_url(page_id) for page_id in range(2_000, 2_500)}
    pages_df = frame(PAGES, [(page_id, url) for page_id, (url, _) in held_out.items()])
    classified_df = classify_urls(pages_df, [], model, block_from=0.5)
    assert (
        sum(
            (row.verdict == BLOCK) == held_out[row.page_id][1]
            for row in classified_df.collect()
        )
        >= 490
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        classified_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_model_trained_on_empty_input_classifies_edge_case_rows(frame):
    model = UrlModel.train(frame(LABELLED, []))
    rows = [(None, url) for url in EXPECTED_BY_URL] * 2
    classified_df = classify_urls(
        with_conflicting_columns(frame(PAGES, rows)), RULES, model
    )
    assert to_multiset(classified_df) == to_multiset(
        (None, *EXPECTED_BY_URL[url][:3], EXPECTED_BY_URL[url][3] or ALLOW, 0.5)
        for _, url in rows
    )
    assert classify_urls(frame(PAGES, []), RULES, model).collect() == []
