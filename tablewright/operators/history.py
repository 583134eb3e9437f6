"""Time series patterns in dated observations that share a key, such as one person's ratings of one movie.

Rows with a null key are excluded. Duplicate rows are counted separately, and each forms its own pairs.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.logic import all_of
from tablewright.operators.bags import count_duplicates, repeat_rows
from tablewright.operators.inequality import inequality_join
from tablewright.plans.lineage import Snapshot, store
from tablewright.plans.skew import get_max_task_rows


def latest_at_peak(
    rows: DataFrame, key: Sequence[str], value: str, day: str
) -> DataFrame:
    """Return the rows of multi-row groups that have both the group's maximum value and its latest date."""
    peaks_df = (
        _summarize_multi_row_groups(rows, key, value, day)
        .select(*key, "_highest", "_last")
        .toDF(*key, value, day)
    )
    return rows.join(store(peaks_df), peaks_df.columns, "left_semi")


def later_and_higher(
    rows: DataFrame, key: Sequence[str], value: str, day: str
) -> DataFrame:
    """Return every pair of rows in a group where the second has a strictly later date and a strictly higher value.

    The output has the key columns, ``first_value``, ``first_day``, ``second_value`` and ``second_day``.
    """
    candidate_groups_df = _summarize_multi_row_groups(rows, key, value, day).where(
        "_lowest < _highest AND _first < _last"
    )
    pattern = _PairPattern(
        first="_value < _highest", second="_value > _lowest", rising=("_value", "_day")
    )
    return _join_chronological_pairs(
        _select_observations(rows, key, value, day), candidate_groups_df, key, pattern
    )


def trough_then_peak(
    rows: DataFrame, key: Sequence[str], value: str, day: str
) -> DataFrame:
    """Return every pair of a row with its group's minimum value and a strictly later row with the maximum.

    The schema matches ``later_and_higher``. Rows with a null date count toward the min and max but are never paired.
    """
    candidate_groups_df = _summarize_multi_row_groups(rows, key, value, day).where(
        "_first < _last"
    )
    pattern = _PairPattern(
        first="_value = _lowest", second="_value = _highest", rising=("_day",)
    )
    return _join_chronological_pairs(
        _select_observations(rows, key, value, day), candidate_groups_df, key, pattern
    )


class _PairPattern(NamedTuple):
    """SQL predicates for a pair's ``first`` and ``second`` rows, and the ``rising`` columns that must increase."""

    first: str
    second: str
    rising: Sequence[str]


def _select_observations(
    rows: DataFrame, key: Sequence[str], value: str, day: str
) -> DataFrame:
    return rows.select(
        *key, F.col(value).alias("_value"), F.col(day).alias("_day")
    ).dropna()


def _summarize_multi_row_groups(
    rows: DataFrame, key: Sequence[str], value: str, day: str
) -> DataFrame:
    """Return the row count, value range and date range of each multi-row group.

    Once materialized, the result is often small enough to avoid a second shuffle.
    """
    group_stats_df = (
        rows.dropna(subset=list(key))
        .groupBy(*key)
        .agg(
            F.count("*").alias("_size"),
            F.min(value).alias("_lowest"),
            F.max(value).alias("_highest"),
            F.min(day).alias("_first"),
            F.max(day).alias("_last"),
        )
    )
    return group_stats_df.where("_size > 1")


def _join_chronological_pairs(
    observations_df: DataFrame,
    group_stats_df: DataFrame,
    key: Sequence[str],
    pattern: _PairPattern,
) -> DataFrame:
    """Pair rows with a plain self-join for groups whose pairs fit in one task, and an inequality join for the rest."""

    def build_join_sides(rows: DataFrame, *columns: str) -> list[DataFrame]:
        return [
            rows.where(condition).select(
                *key, *(F.col(name).alias(side + name) for name in columns)
            )
            for side, condition in (
                ("first", pattern.first),
                ("second", pattern.second),
            )
        ]

    less_than_columns = {f"first{name}": f"second{name}" for name in pattern.rising}
    is_large = F.col("_size") > math.isqrt(
        get_max_task_rows(group_stats_df.sparkSession)
    )
    stats_snapshot = Snapshot(
        group_stats_df.drop("_first", "_last"), large=F.count_if(is_large)
    )
    first_df, second_df = build_join_sides(
        observations_df.join(stats_snapshot.rows.where(~is_large), list(key)),
        "_value",
        "_day",
    )
    pairs_df = first_df.join(second_df, list(key)).where(
        all_of(F.col(low) < F.col(high) for low, high in less_than_columns.items())
    )
    if not stats_snapshot.measures["large"]:
        return pairs_df
    counts_df = count_duplicates(
        observations_df.join(stats_snapshot.rows.where(is_large), list(key)), "_copies"
    )
    joined_df = inequality_join(
        *build_join_sides(counts_df, "_value", "_day", "_copies"),
        key,
        less_than_columns,
    )
    weighted_pairs_df = joined_df.select(
        *pairs_df.columns, F.expr("first_copies * second_copies AS _copies")
    )
    return pairs_df.unionByName(repeat_rows(weighted_pairs_df, "_copies"))
