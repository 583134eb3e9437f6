"""Aggregations that compare a row or group with all the others."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Side = Literal["lowest", "highest"]


def get_strict_extremes(
    df: DataFrame, value_col: str, side: Side, by: Sequence[str] = ()
) -> DataFrame:
    """Return the strict minimum or maximum of each group, with SQL ``< ALL`` and ``> ALL`` semantics.

    Unlike ``min`` or ``max``, the result is null if the extreme is tied or any value in the group is null.
    """
    extreme_fn = {"lowest": F.min, "highest": F.max}[side]
    extreme_by_fn = {"lowest": F.min_by, "highest": F.max_by}[side]
    value_counts = df.groupBy(*by, value_col).agg(F.count("*").alias("_holders"))
    is_strict = (extreme_by_fn("_holders", value_col) == 1) & F.bool_and(
        F.isnotnull(value_col)
    )
    return value_counts.groupBy(*by).agg(
        F.when(is_strict, extreme_fn(value_col)).alias(value_col)
    )


def get_strict_extreme_row(df: DataFrame, value_col: str, side: Side) -> DataFrame:
    """Return the row with the strict minimum or maximum value, if there is one."""
    return df.where(
        F.col(value_col) == get_strict_extremes(df, value_col, side).scalar()
    )


def is_below_mean(amount: Column, population: DataFrame, value_col: str) -> Column:
    """Return whether ``amount`` is below the mean of ``value_col``. Avoids division so decimals compare exactly."""
    stats = population.agg(
        F.struct(F.sum(value_col).alias("total"), F.count(value_col).alias("size"))
    ).scalar()
    return amount * stats["size"] < stats["total"]


def compare_cohort_means(
    df: DataFrame, value_col: str, cohort_col: str, cutoff
) -> DataFrame:
    """Return the means of ``value_col`` after and before a cutoff, and their difference. Excludes rows at the cutoff."""
    avg_after = F.avg(F.when(F.col(cohort_col) > cutoff, F.col(value_col)))
    avg_before = F.avg(F.when(F.col(cohort_col) < cutoff, F.col(value_col)))
    return df.agg(
        avg_after.alias("avg_after"),
        avg_before.alias("avg_before"),
        (avg_after - avg_before).alias("gap"),
    )
