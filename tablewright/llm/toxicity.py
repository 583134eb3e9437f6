"""Toxicity scoring based on clauses matched by a weighted finite-state grammar (see ``clause_grammar``)."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.clause_grammar import (
    ENGLISH_WORDS,
    ClauseWeights,
    Symbol,
    Transducer,
)
from tablewright.llm.corpus import sample_labelled_docs
from tablewright.llm.jaccard import shingle_set
from tablewright.llm.quality import sigmoid
from tablewright.llm.words import map_texts, offsets
from tablewright.plans.lineage import (
    Snapshot,
    releasing_shuffles,
    store,
    temporary_snapshots,
)
from tablewright.plans.skew import spread

# Words are alphanumeric, with optional internal apostrophes. WORD is the Spark regex; TOKEN_PATTERN is the Python
# equivalent, which also matches punctuation.
WORD = r"[\p{L}\p{N}]+(?:'[\p{L}\p{N}]+)*"
TOKEN_PATTERN = re.compile(r"[^\W_]+(?:'[^\W_]+)*|[.!?;,:\"“”„«»\n]")
# A clause can span a line break, but not a blank line.
PARAGRAPH_BREAK = "\n\n"

STEM_WILDCARD = "*"
STEM_LENGTHS = range(3, 9)
# Minimum toxicity odds ratio for a term, and the z-score of the lower confidence bound at which it must hold.
LEAST_ODDS_RATIO, CAUTION = 3.0, 3.0
# Minimum count and fraction of toxic texts that must contain the term. Rarer terms can pass by chance.
FEWEST_TOXIC_TEXTS = 3
LEAST_TOXIC_TEXT_SHARE = 0.005
SHINGLE_WORDS = 5
# Weights are fixed-point integers with this scale, so sums do not depend on aggregation order.
WEIGHT_SCALE = 1 << 24

CLAUSES_SCHEMA = "array<struct<start: int, end: int, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a grammar and a logistic regression that maps a text's matched clauses to a toxicity probability.

    ``insults`` extends the lexicon with words and stems (ending in ``*``), each with a weight of at most 1.
    ``coefficients`` correspond to the intercept, the total clause weight and the weight per thousand characters; the
    last two features are log-scaled. The defaults require no training and support English only.
    """

    words: Mapping[Symbol, str] = field(default_factory=lambda: ENGLISH_WORDS)
    insults: Mapping[str, float] = field(default_factory=dict)
    grammar: Transducer = ClauseWeights().grammar()
    coefficients: tuple[float, float, float] = (-4.0, 3.0, 1.0)

    def clauses(self, text: Column) -> Column:
        """Return ``start``, ``end`` (zero-based code point offsets) and ``weight`` of every clause with an attack."""
        return map_texts(F.make_valid_utf8(text), self._match_block, CLAUSES_SCHEMA)

    def score(self, text: Column) -> Column:
        """Return the probability that a text of any length is toxic.

        Null and empty texts score the same as texts with no matched clauses. The score depends only on the text, not
        on ids or other columns. Empty input produces an empty result.
        """
        logit = sum(
            coefficient * feature
            for coefficient, feature in zip(self.coefficients, self.features(text))
        )
        return 1 / (1 + F.exp(-logit))

    def features(self, text: Column) -> list[Column]:
        total_weight = F.aggregate(
            self.clauses(text)["weight"], F.lit(0.0), lambda acc, weight: acc + weight
        )
        length_in_thousands = F.greatest(F.length(text), F.lit(200)) / 1000
        return [
            F.lit(1.0),
            F.log1p(total_weight),
            F.log1p(total_weight / length_in_thousands),
        ]

    def _match_block(self, texts: list[bytes]) -> pa.Array:
        """Match clauses in a block of texts. Skips paragraphs with no insult or violence term, as attacks need one."""
        lexicon = {
            term: (Symbol.INSULT, weight) for term, weight in self.insults.items()
        }
        lexicon |= {
            word: (symbol, 1.0)
            for symbol, words in self.words.items()
            for word in words.split(" ")
        }
        trigger_symbols = (Symbol.INSULT, Symbol.VIOLENCE)
        triggers = [
            term.rstrip(STEM_WILDCARD)
            for term, (symbol, _) in lexicon.items()
            if symbol in trigger_symbols
        ]

        @cache
        def lookup_token(token: str) -> tuple[Symbol, float]:
            terms = (
                token,
                *(token[:length] + STEM_WILDCARD for length in reversed(STEM_LENGTHS)),
            )
            return next(
                (lexicon[term] for term in terms if term in lexicon), (Symbol.WORD, 1.0)
            )

        normalized = pc.replace_substring(
            pc.utf8_lower(pa.array(texts, pa.string())), "’", "'"
        )
        split_texts = pc.split_pattern(normalized, PARAGRAPH_BREAK)
        paragraphs = split_texts.values
        row_indices = split_texts.value_parent_indices().to_numpy()
        list_offsets = split_texts.offsets.to_numpy()
        starts = offsets(pc.utf8_length(paragraphs).to_numpy() + len(PARAGRAPH_BREAK))
        has_trigger = pc.match_substring_regex(
            paragraphs, f"(?:^|[^a-z])(?:{'|'.join(map(re.escape, triggers))})"
        )
        matches = [[] for _ in texts]
        for index in np.flatnonzero(has_trigger):
            paragraph_offset = starts[index] - starts[list_offsets[row_indices[index]]]
            for start, end, weight in self._match_paragraph(
                paragraphs[index].as_py(), lookup_token
            ):
                matches[row_indices[index]].append(
                    (paragraph_offset + start, paragraph_offset + end, weight)
                )
        return pa.array(
            matches,
            pa.list_(
                pa.struct(
                    {"start": pa.int32(), "end": pa.int32(), "weight": pa.float64()}
                )
            ),
        )

    def _match_paragraph(
        self, paragraph: str, lookup_token: Callable[[str], tuple]
    ) -> Iterator[tuple[int, int, float]]:
        tokens = list(TOKEN_PATTERN.finditer(paragraph))
        entries = [lookup_token(token[0]) for token in tokens]
        clause_start, clause_weight = 0, 0.0
        for index, (output, weight) in enumerate(
            self.grammar.run(symbol for symbol, _ in entries)
        ):
            if output == Symbol.ATTACK:
                clause_weight += weight * entries[index][1]
            if output == Symbol.STOP or index == len(tokens) - 1:
                if clause_weight:
                    yield tokens[clause_start].start(), tokens[
                        index
                    ].end(), clause_weight
                clause_start, clause_weight = index + 1, 0.0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    base_model: ToxicityModel = ToxicityModel(),
) -> ToxicityModel:
    """Extend the lexicon and fit the coefficients on up to ``max_examples`` ids from ``sample_labelled_docs``.

    The grammar is unchanged. Every sampled text is used, but duplicates and near-duplicates share the weight of a
    single example. The sample also bounds the lexicon size. With no examples, the result equals ``base_model``.
    """
    with releasing_shuffles(docs.sparkSession), temporary_snapshots():
        sample = store(sample_labelled_docs(docs, labels, max_examples))
        weighted_sample = Snapshot(
            _with_weights(sample), toxic=F.zeroifnull(_weighted_sum("label"))
        )
        examples = spread(weighted_sample.rows, "doc_id")
        min_doc_freq = max(
            FEWEST_TOXIC_TEXTS,
            LEAST_TOXIC_TEXT_SHARE * weighted_sample.measures["toxic"],
        )
        model = replace(
            base_model,
            insults={**_learn_insults(examples, min_doc_freq), **base_model.insults},
        )
        table = examples.select(
            "label", "weight", F.array(*model.features(F.col("text"))).alias("features")
        ).toArrow()
    features = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .reshape(-1, len(model.coefficients))
    )
    targets = table["label"].to_numpy()
    weights = table["weight"].to_numpy() / WEIGHT_SCALE
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            features, targets, weights, np.array(model.coefficients)
        ),
    )


def _with_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` inversely proportional to the median document frequency of each text's shingles.

    Without this, every word in a heavily duplicated toxic text would appear toxic.
    """
    shingles = store(
        examples.select(
            "doc_id",
            F.explode(shingle_set(F.col("text"), SHINGLE_WORDS)).alias("shingle"),
        )
    )
    shared_shingles = store(shingles.groupBy("shingle").count().where("count > 1"))
    by_doc = (
        shingles.join(shared_shingles, "shingle", "left")
        .fillna(1, ["count"])
        .groupBy("doc_id")
    )
    copy_counts = by_doc.agg(F.median("count").alias("copies"))
    weight = F.ceil(WEIGHT_SCALE / F.coalesce("copies", F.lit(1)))
    return (
        examples.join(copy_counts, "doc_id", "left")
        .withColumn("weight", weight)
        .drop("copies")
    )


def _weighted_sum(value_expr: str = "1") -> Column:
    return F.sum(F.expr(value_expr) * F.col("weight")) / WEIGHT_SCALE


def _learn_insults(examples: DataFrame, min_doc_freq: float) -> dict[str, float]:
    """Return words and stems significantly overrepresented in toxic texts, weighted by their toxic occurrence rate.

    Each word is assigned to its highest-confidence term. Terms are then re-evaluated on their assigned words only, so
    a short stem cannot qualify just because it is a prefix of one insult.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0))
    doc_words = examples.select(
        "doc_id", "label", "weight", F.explode(words).alias("word")
    )
    occurrences = Snapshot(
        doc_words, toxic_share=F.try_divide(_weighted_sum("label"), _weighted_sum())
    )
    word_counts = store(
        occurrences.rows.groupBy("word").agg(
            _weighted_sum("label").alias("toxic"), _weighted_sum().alias("all")
        )
    )
    stems = (
        F.concat(F.substring("word", 1, length), F.lit(STEM_WILDCARD))
        for length in STEM_LENGTHS
    )
    terms = word_counts.withColumn(
        "term", F.explode(F.array_distinct(F.array("word", *stems)))
    )

    def select_significant_terms(counts: DataFrame) -> DataFrame:
        term_counts = counts.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("all").alias("all")
        )
        scored_terms = term_counts.withColumn(
            "certainty", _wilson_lower_bound(F.col("toxic"), F.col("all"))
        )
        base_rate = occurrences.measures["toxic_share"] or 0
        min_toxic_rate = (
            LEAST_ODDS_RATIO
            * base_rate
            / (LEAST_ODDS_RATIO * base_rate + 1 - base_rate)
        )
        is_mostly_toxic = F.col("toxic") / F.col("all") >= (1 + base_rate) / 2
        return scored_terms.where(
            is_mostly_toxic & (F.col("certainty") >= min_toxic_rate)
        )

    ranking_key = F.struct(
        "certainty", F.length(F.rtrim("term", F.lit(STEM_WILDCARD))), -F.length("term")
    )
    candidates = terms.join(
        store(select_significant_terms(terms).select("term", "certainty")), "term"
    )
    assignments = store(
        candidates.groupBy("word", "toxic", "all").agg(
            F.max_by("term", ranking_key).alias("term")
        )
    )
    toxic_occurrences = (
        occurrences.rows.where("label = 1")
        .join(assignments, "word")
        .select("term", "doc_id", "weight")
        .distinct()
    )
    doc_freqs = toxic_occurrences.groupBy("term").agg(
        _weighted_sum().alias("documents")
    )
    learned_terms = (
        select_significant_terms(assignments)
        .join(doc_freqs, "term")
        .where(F.col("documents") >= min_doc_freq)
    )
    return {row["term"]: row["toxic"] / row["all"] for row in learned_terms.collect()}


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval."""
    margin = CAUTION * F.sqrt(
        successes * (trials - successes) / trials + CAUTION**2 / 4
    )
    return (successes + CAUTION**2 / 2 - margin) / (trials + CAUTION**2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> tuple[float, ...]:
    """Fit a weighted logistic regression using damped Newton steps, with L2 regularization towards ``prior``."""
    coefficients, l2_penalty = prior.copy(), 0.25
    for _ in range(100):
        predictions = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (predictions - labels)) + l2_penalty * (
            coefficients - prior
        )
        hessian = features.T * (
            weights * predictions * (1 - predictions)
        ) @ features + l2_penalty * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max() * 2, 1)
    return tuple(coefficients.round(9).tolist())
