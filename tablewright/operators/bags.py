"""Multiset (bag) operations: collapse duplicate rows into counts and expand them again."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.plans.skew import spread

COPIES_PER_CHUNK = 4096


def count_duplicates(df: DataFrame, count_col: str) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``count_col``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))


def same_rows(one: DataFrame, other: DataFrame) -> bool:
    """Return whether two DataFrames with the same columns contain the same rows, including duplicate counts."""
    signed = one.withColumn("_sign", F.lit(1)).unionByName(
        other.withColumn("_sign", F.lit(-1))
    )
    return (
        signed.groupBy(*one.columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .where("_surplus != 0")
        .isEmpty()
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Large counts are split across tasks to avoid skew."""
    chunks = df.where(F.col(count_col) > 0).withColumn(
        "_done",
        F.explode(F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_CHUNK))),
    )
    chunk_size = F.least(F.col(count_col) - F.col("_done"), F.lit(COPIES_PER_CHUNK))
    copies = spread(chunks, *chunks.columns).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), chunk_size))
    )
    return copies.drop(count_col, "_done", "_copy")
