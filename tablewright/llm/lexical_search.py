"""Rank documents for a table of query items using integer BM25, scanning the texts without building an index.

Query terms are compiled into an Aho-Corasick automaton, each wrapped in separators so that only whole terms match.
The corpus is scanned twice: once to compute corpus statistics and once to score. Only per-term counts and each
task's top-k documents are shuffled.

A term is a run of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.corpus import ascii_lower
from tablewright.llm.words import blocks, offsets, concat_ranges, to_utf8
from tablewright.operators.joins import union_all
from tablewright.operators.ordering import with_exclusive_prefix_sum
from tablewright.plans.lineage import Snapshot, store, materialize_with_cleanup

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TERM_SEPARATOR = b" "
# Equivalent of TERM_PATTERN for UTF-8 bytes: lowercase term bytes and map all other bytes to the separator.
BYTE_NORMALIZATION_TABLE = b"".join(
    bytes([code]).lower() if code >= 0x80 or chr(code).isalnum() else TERM_SEPARATOR
    for code in range(256)
)

# Maximum number of (document, item term) pairs that a task scores at once.
SCORING_CELLS = 1 << 21
# All terms of an item must fit in one automaton. This limit allows a few million distinct terms.
MOST_ITEM_BYTES = 20_000_000
HIT_DTYPE = np.dtype(
    [
        ("item", np.int64),
        ("score", np.int64),
        ("unnamed", np.bool_),
        ("doc_id", np.int64),
    ]
)
# Reserved indices in the per-term counts: the number of documents with terms, and the total term count.
DOCUMENTS, ALL_TERMS = -2, -1


class TermFrequencies(NamedTuple):
    """The length of each text in terms, and the frequency of each (``text``, ``term``) pair, sorted by text."""

    lengths: np.ndarray
    text: np.ndarray
    term: np.ndarray
    frequency: np.ndarray


class TermAutomaton:
    """Matches query terms in texts and maps each term to its items. Terms and items are indexed from 0."""

    def __init__(self, terms_by_item: Sequence[Sequence[str]]):
        items_by_term: dict[str, list[int]] = {}
        for item_index, terms in enumerate(terms_by_item):
            for term in terms:
                items_by_term.setdefault(term, []).append(item_index)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_index, term in enumerate(items_by_term):
            self._automaton.add_word(
                (TERM_SEPARATOR + term.encode() + TERM_SEPARATOR).decode("latin-1"),
                term_index,
            )
        self._automaton.make_automaton()
        self._holders = np.fromiter(
            chain.from_iterable(items_by_term.values()), np.int64
        )
        self._first_holder = offsets([len(items) for items in items_by_term.values()])
        self.items, self.terms, self.pairs = (
            len(terms_by_item),
            len(items_by_term),
            len(self._holders),
        )

    def scan(self, texts: list[bytes]) -> TermFrequencies:
        normalized = TERM_SEPARATOR.join([b"", *texts, b""]).translate(
            BYTE_NORMALIZATION_TABLE
        )
        text_offsets = offsets([len(text) + 1 for text in texts])
        in_term = np.frombuffer(normalized, np.uint8) != ord(TERM_SEPARATOR)
        lengths = np.diff(
            np.flatnonzero(in_term[1:] > in_term[:-1]).searchsorted(text_offsets)
        )

        matches = np.fromiter(
            chain.from_iterable(self._automaton.iter(normalized.decode("latin-1"))),
            np.int64,
        )
        text_indices = text_offsets.searchsorted(matches[::2]) - 1
        term_indices = matches[1::2]
        pairs, frequency = np.unique(
            text_indices * self.terms + term_indices, return_counts=True
        )
        return TermFrequencies(lengths, *np.divmod(pairs, self.terms), frequency)

    def sum_by_item(
        self, matches: TermFrequencies, values: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Sum match values per text and item, yielding (first text index, text-by-item sums) for each text chunk."""
        chunk_size = max(SCORING_CELLS // self.pairs, 1)
        for chunk_start in range(0, len(matches.lengths), chunk_size):
            chunk = slice(
                *matches.text.searchsorted([chunk_start, chunk_start + chunk_size])
            )
            starts = self._first_holder[matches.term[chunk]]
            item_counts = self._first_holder[matches.term[chunk] + 1] - starts
            item_indices = self._holders[concat_ranges(starts, item_counts)]
            flat_indices = (
                np.repeat((matches.text[chunk] - chunk_start) * self.items, item_counts)
                + item_indices
            )
            sums = np.zeros(
                min(chunk_size, len(matches.lengths) - chunk_start) * self.items,
                np.int64,
            )
            np.add.at(sums, flat_indices, np.repeat(values[chunk], item_counts))
            yield chunk_start, sums.reshape(-1, self.items)


class CorpusStats(NamedTuple):
    """The number of ``documents`` with terms, the total number of ``terms``, and each query term's IDF weight."""

    documents: int
    terms: int
    weights: np.ndarray


@dataclass(frozen=True)
class LexicalSearch:
    """BM25 search for the top ``k`` documents per item, with ``k1 = k1_tenths / 10`` and ``b = b_percent / 100``.

    Given N documents with terms and L terms in total, a term with document frequency df has the IDF weight
    floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms has the length normalization factor
    m = 100 - b_percent + b_percent n N div L. Each distinct item term with term frequency tf adds its weight times
    10^9 tf div (1000 tf + k1_tenths m) to the document's score.

    Items are batched so that each automaton holds ``batch_bytes`` of terms plus at most one more item. This bounds the
    data collected and broadcast; each extra batch rescans the corpus. An item over ``MOST_ITEM_BYTES`` raises an error.
    """

    k: int = 10
    k1_tenths: int = 8
    b_percent: int = 90
    batch_bytes: int = 2_000_000

    def rank(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score`` for each item's top-k hits scoring above 0.

        ``items`` has ``item_id`` and ``text``. Rows with the same id, including null, are merged into a single item.
        Each row of ``docs`` is a separate document, regardless of length. Ties are broken by ascending id, nulls last.
        Null and empty texts have no terms. Other columns are ignored, and empty input produces an empty result.
        """

        def build_rankings() -> DataFrame:
            texts = docs.select(F.col("doc_id").cast("bigint"), to_utf8(F.col("text")))
            batched = self._batched(items)
            batches = [
                batched.rows.where(F.col("batch") == batch_id)
                for batch_id in sorted(batched.measures["batches"])
            ]
            empty_hits = docs.sparkSession.range(0).selectExpr(
                "id AS item", "id AS doc_id", "id AS score"
            )
            hits = union_all(
                [
                    empty_hits,
                    *(
                        self._hits(texts.toDF("doc_id", "text"), batch)
                        for batch in batches
                    ),
                ]
            )
            rank_window = Window.partitionBy("item").orderBy(
                F.desc("score"), F.asc_nulls_last("doc_id")
            )
            ranked = hits.withColumn("rank", F.row_number().over(rank_window)).where(
                F.col("rank") <= self.k
            )
            return ranked.join(batched.rows, "item").select(
                "item_id", "rank", "doc_id", "score"
            )

        return materialize_with_cleanup(docs.sparkSession, build_rankings)

    def _batched(self, items: DataFrame) -> Snapshot:
        """Assign a surrogate key, ``item``, and a ``batch`` to each ``item_id`` that has ``terms``."""
        terms = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(TERM_PATTERN), 0)
        by_id = items.select("item_id", F.explode(terms).alias("term")).groupBy(
            "item_id"
        )
        item_terms = by_id.agg(F.collect_set("term").alias("terms"))
        item_bytes = F.octet_length(F.array_join("terms", " "))
        batch_id = F.expr(f"item div {self.batch_bytes}")
        with_batch_ids = with_exclusive_prefix_sum(
            item_terms, ["item_id"], item_bytes, "item"
        ).withColumn("batch", batch_id)
        batched = Snapshot(
            with_batch_ids,
            batches=F.collect_set("batch"),
            too_large=F.count_if(item_bytes > MOST_ITEM_BYTES),
        )
        if batched.measures["too_large"]:
            raise ValueError(
                f"The different terms of one item may have {MOST_ITEM_BYTES} bytes at most"
            )
        return batched

    def _hits(self, texts: DataFrame, batch: DataFrame) -> DataFrame:
        """Return each task's top-k documents for one batch of items."""
        item_keys, terms = zip(*batch.select("item", "terms").collect(), strict=True)
        automaton = texts.sparkSession.sparkContext.broadcast(TermAutomaton(terms))
        score_partition = partial(
            self._best_in_task,
            automaton,
            _compute_corpus_stats(texts, automaton),
            np.array(item_keys),
        )
        hits = store(
            texts.mapInArrow(
                score_partition, "item bigint, doc_id bigint, score bigint"
            )
        )
        automaton.unpersist()
        return hits

    def _best_in_task(
        self,
        automaton: Broadcast,
        corpus_stats: CorpusStats,
        numbers: np.ndarray,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_hits = np.zeros(0, HIT_DTYPE)
        min_scores = np.ones(len(numbers), np.int64)
        for docs, matches in _scan_batches(automaton.value, batches):
            ids = docs["doc_id"].fill_null(0).to_numpy()
            is_null_id = np.asarray(docs["doc_id"].is_null())
            for chunk_start, scores in automaton.value.sum_by_item(
                matches, self._term_scores(matches, corpus_stats)
            ):
                text_indices, item_indices = np.nonzero(scores >= min_scores)
                if len(item_indices):
                    hits = np.rec.fromarrays(
                        [
                            item_indices,
                            scores[text_indices, item_indices],
                            is_null_id[chunk_start + text_indices],
                            ids[chunk_start + text_indices],
                        ],
                        HIT_DTYPE,
                    )
                    top_hits = self._best_of(
                        np.concatenate([top_hits, hits]), min_scores
                    )
        doc_id = pa.array(top_hits["doc_id"].copy(), mask=top_hits["unnamed"].copy())
        yield pa.record_batch(
            {
                "item": numbers[top_hits["item"]],
                "doc_id": doc_id,
                "score": top_hits["score"].copy(),
            }
        )

    def _term_scores(
        self, matches: TermFrequencies, corpus_stats: CorpusStats
    ) -> np.ndarray:
        length_scale = self.b_percent * corpus_stats.documents
        relative_lengths = np.array(
            [
                length_scale * length // max(corpus_stats.terms, 1)
                for length in matches.lengths.tolist()
            ],
            np.int64,
        )
        length_norm = self.k1_tenths * (
            100 - self.b_percent + relative_lengths[matches.text]
        )
        return corpus_stats.weights[matches.term] * (
            10**9 * matches.frequency // (1000 * matches.frequency + length_norm)
        )

    def _best_of(self, hits: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return each item's top ``k`` hits, updating ``min_scores`` in place to its k-th score if it has one."""
        hits = hits[
            np.lexsort((hits["doc_id"], hits["unnamed"], -hits["score"], hits["item"]))
        ]
        ranks = np.arange(len(hits)) - hits["item"].searchsorted(hits["item"])
        kth_hits = hits[ranks == self.k - 1]
        min_scores[kth_hits["item"]] = kth_hits["score"]
        return hits[ranks < self.k]


def _scan_batches(
    automaton: TermAutomaton, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, TermFrequencies]]:
    for batch in batches:
        for block in blocks(batch["text"]):
            yield batch[block], automaton.scan(batch["text"][block].to_pylist())


def _compute_corpus_stats(texts: DataFrame, automaton: Broadcast) -> CorpusStats:
    num_terms = automaton.value.terms

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_terms + 2, np.int64)
        for _, matches in _scan_batches(automaton.value, batches):
            np.add.at(counts, matches.term, 1)
            counts[[DOCUMENTS, ALL_TERMS]] += (
                np.count_nonzero(matches.lengths),
                matches.lengths.sum(),
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = [0] * (num_terms + 2)
    by_term = (
        texts.select("text")
        .mapInArrow(count_partition, "term bigint, count bigint")
        .groupBy("term")
    )
    for term_index, count in by_term.sum("count").collect():
        totals[term_index] = count
    idf_weights = [
        math.floor(1000 * math.log((2 * totals[DOCUMENTS] + 2) / (2 * doc_freq + 1)))
        for doc_freq in totals[:num_terms]
    ]
    return CorpusStats(
        totals[DOCUMENTS], totals[ALL_TERMS], np.array(idf_weights, np.int64)
    )
