"""Entry points that run each operator with its production parameters, given a Spark session and an input directory.

Full texts and token ids are reported as digests so that results are cheap to compare across runs.
"""

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.logic import any_of
from tablewright.llm.bpe import BpeTokenizer, token_count
from tablewright.llm.cascade import FilterCascade
from tablewright.llm.fingerprints import OrderMinHash
from tablewright.llm.jaccard import JaccardJoin
from tablewright.llm.lexical_search import LexicalSearch
from tablewright.llm.licenses import NAME_TEMPLATES, scan_licenses
from tablewright.llm.neighbours import HilbertKnnSearch
from tablewright.llm.packing import chunk_documents, pack_chunks
from tablewright.llm.quality import QualityModel, train_quality_model
from tablewright.llm.quality_rules import BASE_MEASURES, BASE_RULES, RULES
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.toxicity import ToxicityModel, train_toxicity_model
from tablewright.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    classify_urls,
    with_matching_rule,
)
from tablewright.llm.vector_codes import Codebooks
from tablewright.plans.lineage import store
from tablewright.plans.skew import prepare_for_skew_join
from tablewright.session import SQL_DEFAULTS, apply_sql_defaults
from tablewright.sources.tables import table_path

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
REPEAT_WORDS = 35
DECISION_THRESHOLD = 0.3

# One fold of the labels is held out for evaluation: (number of folds, held-out fold index).
QUALITY_FOLDS = (5, 0)
TOXICITY_FOLDS = (4, 2)

URL_RULES = (
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
# Hostname keywords that label a URL as blocked for training. They are not used as model features.
BLOCKED_HOST_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

CORPUS_DEFAULTS = {**SQL_DEFAULTS, "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_corpus_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a corpus table, limiting Arrow batches to a few megabytes unless the session config overrides it."""
    apply_sql_defaults(spark, CORPUS_DEFAULTS)
    return spark.read.parquet(table_path(input_dir, table))


def load_tokenizer(name: str, tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load a tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return BpeTokenizer(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    return chunk_documents(
        docs,
        load_tokenizer("byte_bpe_50k.json", tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )


def build_quality_model(spark: SparkSession, input_dir: str) -> QualityModel:
    docs = read_corpus_table(spark, input_dir, "documents")
    return train_quality_model(
        docs, _read_training_labels(spark, input_dir, "quality", QUALITY_FOLDS)
    )


def build_toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    docs = read_corpus_table(spark, input_dir, "documents")
    return train_toxicity_model(
        docs, _read_training_labels(spark, input_dir, "toxic", TOXICITY_FOLDS)
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk's position and token id checksum."""
    chunks = build_training_chunks(
        read_corpus_table(spark, input_dir, "documents"), tokenizer_dir
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute an order-sensitive MinHash fingerprint for each document."""
    docs = read_corpus_table(spark, input_dir, "documents")
    return docs.select(
        "doc_id", OrderMinHash().fingerprint(F.col("text")).alias("fingerprint")
    )


def texts_without_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove duplicated 35-word spans and return each document's word counts and a digest of the remaining text."""
    cleaned = remove_repeats(
        read_corpus_table(spark, input_dir, "documents"),
        REPEAT_WORDS,
        keep_layout=False,
    )
    return cleaned.select(
        "document.doc_id",
        "n_words",
        "n_removed",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding itself."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    return HilbertKnnSearch(k=10).nearest(
        embeddings, queries=embeddings.where(F.col("vec_id") % 100 == 0)
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for quality using a model trained without the held-out labels."""
    return _score_documents(
        spark, input_dir, build_quality_model(spark, input_dir), QUALITY_FOLDS
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the held-out labels."""
    return _score_documents(
        spark, input_dir, build_toxicity_model(spark, input_dir), TOXICITY_FOLDS
    )


def license_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the positions of the three base license names, all detected labels and the top span score per document."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    base_spans = F.filter("spans", lambda span: span["template"] < len(NAME_TEMPLATES))
    return scan_licenses(read_corpus_table(spark, input_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("bigint").alias("n_base"),
        F.array_min(base_spans["first_word"]).alias("first_word"),
        F.array_max(base_spans["first_word"]).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find connected components of documents whose 4-word shingle sets have a Jaccard similarity of at least 0.85."""
    return JaccardJoin(width=4, threshold=0.85).components(
        read_corpus_table(spark, input_dir, "documents")
    )


def label_urls(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``label`` to each page. The label is 1 if the host contains a blocked keyword, otherwise 0."""
    has_blocked_keyword = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(list(BLOCKED_HOST_KEYWORDS))
    )
    return with_matching_rule(pages, ()).withColumn(
        "label", has_blocked_keyword.cast("int")
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a trained tree-based classifier when no rule matches."""
    pages = read_corpus_table(spark, input_dir, "pages")
    return classify_urls(pages, URL_RULES, UrlModel.train(label_urls(pages)))


def token_round_trips(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    tokenizer = load_tokenizer("word_bpe_49k.json", tokenizer_dir)
    docs = read_corpus_table(spark, input_dir, "documents")
    return docs.select(
        "doc_id", tokenizer.encode(F.col("text")).alias("token_ids")
    ).select(
        "doc_id",
        token_count(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text metrics, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    cascade = FilterCascade(RULES, reported=(*BASE_MEASURES, *BASE_RULES)).tuned(docs)
    return cascade.judge(docs).select(
        "document.doc_id",
        *(metric.name for metric in BASE_MEASURES),
        any_of(F.col(rule.name) for rule in BASE_RULES).alias("base_failed"),
        F.isnull("rejected_by").alias("kept"),
    )


def embedding_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quantize each embedding to eight codebook indices.

    Returns each embedding's code and quantization error, the total error for its label, and a digest of the codebooks.
    """
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    codebooks = Codebooks.train(embeddings, parts=8, size=16, passes=6, scale=4096)
    encoded = store(
        codebooks.encode(embeddings).select("row.vec_id", "row.label", "code", "error")
    )
    label_errors = encoded.groupBy(F.col("label").alias("group")).agg(
        F.sum("error").alias("label_error")
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return encoded.join(
        prepare_for_skew_join(label_errors, ["group"]),
        F.col("label").eqNullSafe(F.col("group")),
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def best_documents_by_item(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    docs, items = (
        read_corpus_table(spark, input_dir, table)
        for table in ("documents", "benchmark")
    )
    return LexicalSearch(k=10, k1_tenths=8, b_percent=90).rank(docs, items)


def _is_held_out(folds: tuple[int, int]) -> Column:
    num_folds, held_out_fold = folds
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == held_out_fold


def _read_training_labels(
    spark: SparkSession, input_dir: str, label_col: str, folds: tuple[int, int]
) -> DataFrame:
    labels = read_corpus_table(spark, input_dir, "labels")
    return labels.where(~_is_held_out(folds)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _score_documents(
    spark: SparkSession,
    input_dir: str,
    model: QualityModel | ToxicityModel,
    folds: tuple[int, int],
) -> DataFrame:
    docs = read_corpus_table(spark, input_dir, "documents")
    scored = docs.select(
        "doc_id",
        _is_held_out(folds).alias("held_out"),
        model.score(F.col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )
