"""Pipeline from raw documents to packed training sequences: two filters, two deduplication stages, and packing.

Each stage takes a session, the previous stage's output, and the input directory, whose ``documents`` and ``labels``
tables are used to train the filters. All stages except the last preserve their input columns, regardless of name.
Every stage handles nulls, duplicate rows and text of any length, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.jaccard import JaccardJoin
from tablewright.llm.packing import pack_chunks
from tablewright.llm.repeats import remove_repeats
from tablewright.plans.lineage import Snapshot, releasing_shuffles, temporary_snapshots


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality classifier, scored on text only. Null, empty and blank texts are dropped."""
    return docs.where(
        queries.build_quality_model(spark, sf_dir).score(F.col("text"))
        >= queries.DECISION_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by the toxicity grammar, scored on text only. Null text is treated as empty."""
    return docs.where(
        queries.build_toxicity_model(spark, sf_dir).score(F.col("text"))
        < queries.DECISION_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per cluster. Texts with no words are not clustered."""
    return JaccardJoin(width=5, threshold=0.8).deduplicate(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages, update ``n_chars``, and drop documents made up entirely of repeats.

    Rows with no repeated passages, including those with null or empty text, are returned unchanged.
    """
    cleaned = remove_repeats(docs, queries.REPEAT_WORDS)
    document = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    result = F.when(F.col("n_removed") == 0, F.col("document")).when(
        F.col("n_removed") < F.col("n_words"), document
    )
    # Drop documents via an empty array: a filter would be pushed down and evaluate the passage removal twice.
    return cleaned.select(F.inline(F.array_compact(F.array(result))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    chunks = queries.build_training_chunks(docs).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    return pack_chunks(chunks, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared directory for the next stage to read."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in STAGES:
        with releasing_shuffles(spark), temporary_snapshots():
            snapshot = Snapshot(stage(spark, docs, sf_dir))
            snapshot.outlive_block()
        if previous_snapshot is not None:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.rows, snapshot
    return docs
