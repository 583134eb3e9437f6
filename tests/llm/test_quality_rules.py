"""The low-quality texts in this module are synthetic test data."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import regex
from pyspark.sql import functions as F

from tablewright.llm.cascade import FilterCascade, CascadeProfile, Step
from tablewright.llm.quality_rules import BASE_MEASURES, REPETITIVE, RULES, TOO_SHORT
from tablewright.llm.queries import rule_verdicts
from tests.llm.texts import make_edge_case_rows, random_words, with_conflicting_columns
from tests.support import to_multiset

CLEAN_WORDS = [word[:6] for word in random_words(1, 40)]
FAILING_TEXT_BY_RULE = {
    "too_short": " ".join(CLEAN_WORDS[:9]),
    "repetitive": " ".join(CLEAN_WORDS + CLEAN_WORDS[:5]),
    "odd_word_length": " ".join(word * 3 for word in CLEAN_WORDS),
    "many_symbols": "# ".join(CLEAN_WORDS),
    "repeated_lines": "\nread more\n".join(
        f"{word}{i}" for i, word in enumerate(CLEAN_WORDS)
    ),
    "few_letters": " ".join(f"{word} {i}00" for i, word in enumerate(CLEAN_WORDS)),
    "shouting": " ".join(CLEAN_WORDS).upper(),
    "bullet_list": "\n".join(f" •{word}{i}" for i, word in enumerate(CLEAN_WORDS)),
    "cut_off_lines": "\n".join(f"{word}{i}…\r" for i, word in enumerate(CLEAN_WORDS)),
    "placeholder": " ".join([*CLEAN_WORDS, "Lorem ipsum"]),
    None: " ".join(CLEAN_WORDS),
}


def reference_quality_check(text: str | None) -> tuple[tuple, list[str]]:
    """Return a text's base measures and the names of all rules it violates."""
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_words, n_chars, n_symbols = (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
    )
    n_duplicate_lines = len(lines) - len(set(lines))
    stripped_lines = [line.strip(" \t\v\f\r") for line in lines]
    violations = {
        "too_short": n_words < 10,
        "repetitive": 5 * n_repeated_words > n_words,
        "odd_word_length": not 3 * n_words <= n_chars <= 10 * n_words,
        "many_symbols": 10 * n_symbols > n_words,
        "repeated_lines": 10 * n_duplicate_lines > 3 * len(lines),
        "few_letters": 5 * sum(any(map(str.isalpha, word)) for word in words)
        < 4 * n_words,
        "shouting": 2
        * sum(bool(regex.fullmatch(r"\p{Lu}{2}\P{Ll}*", word)) for word in words)
        > n_words,
        "bullet_list": 10 * sum(line[0] in "-*•" for line in stripped_lines)
        > 9 * len(lines),
        "cut_off_lines": 10
        * sum(line.endswith(("...", "…")) for line in stripped_lines)
        > 3 * len(lines),
        "placeholder": "lorem ipsum" in text.lower(),
    }
    return (n_words, n_chars, n_symbols, n_duplicate_lines, n_repeated_words), [
        name for name, is_violated in violations.items() if is_violated
    ]


def test_each_rule_rejects_its_failing_example(corpus):
    verdicts = FilterCascade(RULES).judge(
        corpus(list(enumerate(FAILING_TEXT_BY_RULE.values())))
    )
    assert (
        dict(verdicts.select("rejected_by", "document.text").collect())
        == FAILING_TEXT_BY_RULE
    )


def test_measures_and_verdicts_match_reference_on_edge_cases(corpus):
    rng = random.Random(2)
    fragments = ["a ", "a ", "bé\t", "\U0001f600<\n", "\n", " \r\n", "c d\v"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 60)))
        for doc_id in range(300)
    ]
    rows += [
        *make_edge_case_rows(),
        (1, "echo " * 100_000),
        (2, "a a a a a"),
        (3, "a a a a a a"),
        *enumerate(FAILING_TEXT_BY_RULE.values()),
    ]
    docs = with_conflicting_columns(corpus(rows)).withColumn(
        "rejected_by", F.lit("own")
    )
    cascade = FilterCascade(RULES, BASE_MEASURES).tuned(docs, sample_rows=100)

    def compute_expected(text: str | None) -> tuple:
        measures, violations = reference_quality_check(text)
        return *measures, next(
            (rule.name for rule in cascade.rules if rule.name in violations), None
        )

    verdicts = cascade.judge(docs).select("document.doc_id", "*").drop("document")
    assert to_multiset(verdicts) == to_multiset(
        (doc_id, *compute_expected(text)) for doc_id, text in rows
    )
    assert to_multiset(FilterCascade(RULES[::-1]).keep(docs)) == to_multiset(
        row for row in docs.collect() if not reference_quality_check(row.text)[1]
    )


def test_cascade_short_circuits_after_first_rejection(corpus):
    raising_step = Step(
        "trap",
        lambda text: F.when(F.length(text) < 20, F.raise_error(text)).otherwise(1),
    )
    cascade = FilterCascade(
        (TOO_SHORT, Step("never", lambda value: value + value < 0, (raising_step,)))
    )
    docs = corpus([(1, "short"), (2, FAILING_TEXT_BY_RULE[None])]).repartition(2)
    assert [row.doc_id for row in cascade.keep(docs).collect()] == [2]


def test_ordering_accounts_for_overlapping_rules_and_shared_measures():
    measure = Step("measure", F.length)
    broad, redundant, rare = (Step(name, F.isnull) for name in ("wide", "twin", "rare"))
    costly_common, costly_rare = (
        Step(name, F.isnull, (measure,)) for name in ("costly", "rider")
    )
    outcomes = {
        ("wide", "twin"): 500,
        ("wide",): 10,
        ("costly",): 300,
        ("rider",): 4,
        ("rare",): 2,
        (): 184,
    }
    costs = {
        "wide": 10,
        "twin": 10,
        "rare": 10,
        "costly": 1,
        "rider": 1,
        "measure": 100,
    }
    profile = CascadeProfile(
        costs, {frozenset(violations): count for violations, count in outcomes.items()}
    )
    rules = (redundant, rare, costly_rare, costly_common, broad)
    assert FilterCascade(rules).ordered(profile).rules == (
        broad,
        costly_common,
        costly_rare,
        rare,
        redundant,
    )
    assert (
        FilterCascade(rules, reported=(measure,)).ordered(profile).rules[0]
        == costly_common
    )


def test_profiling_orders_equally_selective_rules_by_cost(corpus):
    docs = corpus([(doc_id, "echo " * 5_000) for doc_id in range(200)])
    size_rule = Step("large", lambda text: F.octet_length(text) > 999)
    cascade = FilterCascade((REPETITIVE, size_rule))
    profile = cascade.profile(docs, sample_rows=100)
    assert 50 < profile.rejections(size_rule) == profile.rejections(REPETITIVE) < 150
    assert cascade.ordered(profile).rules == (size_rule, REPETITIVE)


def test_tuning_on_empty_input_preserves_rule_order(corpus):
    cascade = FilterCascade(RULES).tuned(corpus([]))
    assert cascade.rules == RULES and cascade.judge(corpus([])).collect() == []


def test_query_matches_reference_without_python_udfs_or_shuffle(spark, data_dir):
    verdicts = rule_verdicts(spark, data_dir)
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    reference_results = [
        (row["doc_id"], *reference_quality_check(row["text"])) for row in docs
    ]
    assert to_multiset(verdicts) == to_multiset(
        (
            doc_id,
            *measures,
            bool({"too_short", "repetitive"} & set(violations)),
            not violations,
        )
        for doc_id, measures, violations in reference_results
    )
    plan = verdicts.where("kept")._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("Python|Pandas|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 2
    )
