"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

Each document's word n-grams are joined to the template n-grams. A hit votes for its diagonal (document position minus
template position), which is the same for all hits of an unedited occurrence. Insertions and deletions shift later
hits to a nearby diagonal, so nearby diagonals are merged before the span they cover is verified.

A word is a run of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.corpus import ascii_lower
from tablewright.llm.license_texts import (
    EXTRA_LICENSE_NAMES,
    LICENSE_NAMES,
    LICENSE_NOTICES,
)

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Templates are broadcast, so their size is capped. The full texts of all well-known licenses fit within this limit.
MAX_TEMPLATE_WORDS = 2_000_000
# Allow a one-word gap between merged diagonals per this many template words. License names must match exactly.
WORDS_PER_EDIT = 5

TEMPLATE_NGRAM_SCHEMA = "template int, label string, template_words int, min_score double, at int, expected string"


@dataclass(frozen=True)
class Template:
    """A text to search for. A span is accepted if its score (fraction of matching words) is at least ``min_score``."""

    label: str
    text: str
    min_score: float = 1.0

    @property
    def words(self) -> list[str]:
        return re.findall(WORD, self.text.encode().lower().decode())


NAME_TEMPLATES = tuple(Template(label, name) for name, label in LICENSE_NAMES.items())
DEFAULT_TEMPLATES = (
    *NAME_TEMPLATES,
    *(Template(label, name) for name, label in EXTRA_LICENSE_NAMES.items()),
    *(
        Template(label, notice, min_score=0.6)
        for label, notice in LICENSE_NOTICES.items()
    ),
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = DEFAULT_TEMPLATES, gram: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the verified ``spans``, in text order, for each row of ``docs``.

    Each span has ``first_word`` and ``last_word`` (0-based), ``template`` (its index), ``label`` and ``score``. N-grams
    have ``gram`` words; a shorter template forms a single n-gram. Spans from different templates may overlap or tie.
    Null and empty texts have no words or spans, and texts are never truncated. Each row is scanned independently, even
    if its id is null or duplicated. Other columns are ignored, and empty input produces an empty result.
    """
    widths = sorted(
        {min(gram, len(template.words)) for template in templates} - {0}
    ) or [gram]
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, gram)
    # Shuffle only the hits, plus one row per document to preserve documents without hits. Row ids can change when a
    # task is retried, so they are excluded from the partition key.
    hits = (
        _build_document_ngrams(docs, widths)
        .join(
            F.broadcast(template_ngrams),
            F.xxhash64("found") == F.xxhash64("expected"),
            "left",
        )
        .where("template IS NOT NULL OR opens_document")
        .repartition("doc_id", "n_words")
    )
    doc_cols = ("row", "doc_id", "n_words")
    template_cols = ("template", "label", "template_words", "min_score")
    verified_hit = F.when(
        F.col("found") == F.col("expected"), F.struct("position", "at", "width")
    )
    by_diagonal = hits.groupBy(
        *doc_cols, *template_cols, (F.col("position") - F.col("at")).alias("diagonal")
    )
    votes = by_diagonal.agg(F.collect_list(verified_hit).alias("hits"))

    diagonal_window = Window.partitionBy(*doc_cols, "template").orderBy("diagonal")
    max_gap = F.when(
        F.col("min_score") < 1, F.col("template_words") / WORDS_PER_EDIT
    ).otherwise(0)
    is_band_start = F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > max_gap,
        F.lit(True),
    )
    banded = votes.withColumn("band", F.count_if(is_band_start).over(diagonal_window))
    merged_hits = F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    bands = banded.groupBy(*doc_cols, *template_cols, "band").agg(merged_hits)

    aligned = bands.withColumn("chain", _align_hits(F.col("hits")))
    score = F.try_divide(
        "chain.matched",
        F.greatest("template_words", F.col("chain.end") - F.col("chain.start")),
    )
    span = F.struct(
        F.col("chain.start").cast("bigint").alias("first_word"),
        (F.col("chain.end") - 1).cast("bigint").alias("last_word"),
        "template",
        "label",
        score.alias("score"),
    )
    spans = F.sort_array(F.collect_list(F.when(score >= F.col("min_score"), span)))
    return aligned.groupBy(*doc_cols).agg(spans.alias("spans")).drop("row")


def _build_document_ngrams(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the n-grams (``found``) at each ``position``, or null if the text is empty or too few words remain."""
    words = F.regexp_extract_all(
        ascii_lower(F.coalesce("text", F.lit(""))), F.lit(WORD), 0
    )
    tokenized = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", words.alias("words")
    )
    shifted = (
        F.slice("words", shift + 1, F.size("words")).alias(f"word_{shift}")
        for shift in range(max(widths))
    )
    n_words = F.size("words").cast("bigint").alias("n_words")
    positions = tokenized.select(
        "row", "doc_id", n_words, F.arrays_zip(*shifted).alias("ahead")
    ).select(
        "row",
        "doc_id",
        "n_words",
        F.posexplode_outer("ahead").alias("position", "next"),
    )

    def build_ngram(width: int) -> Column:
        ngram_words = [F.col(f"next.word_{shift}") for shift in range(width)]
        return F.when(
            (F.col("width") == width) & ngram_words[-1].isNotNull(),
            F.concat_ws(" ", *ngram_words),
        )

    return positions.withColumn("width", F.explode(F.lit(widths))).withColumns(
        {
            "found": F.coalesce(*map(build_ngram, widths)),
            "opens_document": (F.zeroifnull("position") == 0)
            & (F.col("width") == widths[0]),
        }
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], gram: int
) -> DataFrame:
    if sum(len(template.words) for template in templates) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"The templates hold more than {MAX_TEMPLATE_WORDS} words")
    rows = []
    for index, template in enumerate(templates):
        words = template.words
        metadata = dict(
            template=index,
            label=template.label,
            template_words=len(words),
            min_score=template.min_score,
        )
        positions = range(max(len(words) - gram, 0) + 1) if words else ()
        rows += [
            metadata | {"at": start, "expected": " ".join(words[start : start + gram])}
            for start in positions
        ]
    schema = f"array<struct<{TEMPLATE_NGRAM_SCHEMA}>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(rows)), schema))
    )


def _align_hits(hits: Column) -> Column:
    """Greedily chain hits that advance in both the document and the template, counting the ``matched`` words."""

    def extend_chain(chain: Column, hit: Column) -> Column:
        end = hit["position"] + hit["width"]
        template_end = hit["at"] + hit["width"]
        added_words = F.least(
            hit["width"], end - chain["end"], template_end - chain["template_end"]
        )
        extended_chain = build_state(
            F.coalesce(chain["start"], hit["position"]),
            end,
            template_end,
            chain["matched"] + added_words,
        )
        return F.when(added_words > 0, extended_chain).otherwise(chain)

    def build_state(*values: Column) -> Column:
        return F.struct(*values).cast(
            "struct<start: int, end: int, template_end: int, matched: int>"
        )

    return F.aggregate(
        hits, build_state(F.lit(None), F.lit(0), F.lit(0), F.lit(0)), extend_chain
    )
