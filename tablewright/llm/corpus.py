"""Hash key, join and sampling helpers for document tables."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.plans.skew import estimate_size_bytes, get_shuffle_partitions

MAX_HASH_JOIN_BYTES = 32 << 20


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(value: Column) -> Column:
    """Return the SHA-256 hash of a string or binary value, truncated to 128 bits."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def text_digest() -> Column:
    """Return a content hash of the ``text`` column, treating null as an empty string."""
    return digest(F.coalesce("text", F.lit("")))


def document_key() -> Column:
    """Return a row key that tolerates null or duplicate ids. Including the id avoids skew from duplicate texts."""
    return digest(F.concat_ws("", F.col("doc_id").cast("string"), F.lit(":"), "text"))


def join_metadata(
    docs: DataFrame, metadata: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join narrow metadata (one row per key) to documents, preferring a shuffle hash join to avoid sorting the text.

    The hash table cannot spill to disk, so the hint is only applied when the metadata per partition is small.
    """
    fits_in_memory = estimate_size_bytes(
        metadata
    ) <= MAX_HASH_JOIN_BYTES * get_shuffle_partitions(metadata.sparkSession)
    return docs.join(
        metadata.hint("shuffle_hash") if fits_in_memory else metadata, key, how
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` labelled ids, sampled by lowest hash.

    ``labels`` must have ``doc_id`` and ``label``. Null ids and labels other than 0 or 1 are dropped, and conflicting
    labels resolve to 1. Duplicate ids keep the maximum text. The row limit makes the broadcast safe.
    """
    valid_labels = labels.where(F.col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
