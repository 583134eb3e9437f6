"""Filters and joins that ignore case, accents and trailing spaces. Joins remain equi-joins, on ``normalize_text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import normalize_text
from tablewright.plans.skew import prepare_for_skew_join


def equals_normalized(text: Column, value: str) -> Column:
    return normalize_text(text) == normalize_text(F.lit(value))


def with_min_match(
    df: DataFrame, lookup_df: DataFrame, join_key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` in ``lookup_df`` per normalized ``join_key``, or null. Preserves the row count."""
    min_values = lookup_df.groupBy(
        normalize_text(F.col(join_key)).alias("_folded")
    ).agg(F.min(value_col).alias(output_col))
    keyed = df.withColumn("_folded", normalize_text(F.col(join_key)))
    return keyed.join(
        prepare_for_skew_join(min_values, ["_folded"]), "_folded", "left"
    ).drop("_folded")
