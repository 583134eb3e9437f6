"""Inequality ("less than") joins whose cost scales with the number of matching pairs rather than the cross product.

Each compared value is replaced by its sort rank. Two different ranks share a binary prefix, followed by a 0 in the
lower rank and a 1 in the higher. A left row is therefore keyed by each prefix of its rank that is followed by 0, and a
right row by each prefix followed by 1. They share exactly one key if the left rank is lower, and none otherwise.
Repeating this for each inequality yields cells in which every left row matches every right row: an ordinary equi-join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.logic import all_of
from tablewright.operators.joins import union_all
from tablewright.operators.ordering import number_rows
from tablewright.plans.lineage import store
from tablewright.plans.skew import prepare_for_skew_join, spread

ROWS_PER_LANE = 256


def inequality_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], less_than: Mapping[str, str]
) -> DataFrame:
    """Join rows with equal ``keys`` where each left column in ``less_than`` is strictly less than its right column.

    The sides must have no other column names in common. Values may be of any orderable type; nulls never match.
    """
    rank_cols = [f"_rank_{index}" for index in range(len(less_than))]

    def nest_side(rows: DataFrame, side: str, compare_cols: Sequence[str]) -> DataFrame:
        payload = F.struct(*rows.drop(*keys).columns).alias(side)
        return rows.select(
            *keys,
            payload,
            *(
                F.col(name).alias(rank_col)
                for name, rank_col in zip(compare_cols, rank_cols)
            ),
        ).dropna()

    rows = store(
        union_all(
            [
                nest_side(left, "_left", list(less_than)),
                nest_side(right, "_right", list(less_than.values())),
            ]
        )
    )
    ranked = rows
    for rank_col in rank_cols:
        rank_lookup = number_rows(
            rows.select(rank_col).distinct(), [rank_col], "_number"
        )
        ranked = (
            ranked.join(rank_lookup, rank_col)
            .withColumn(rank_col, F.col("_number"))
            .drop("_number")
        )

    cell = list(keys)
    for index, rank_col in enumerate(rank_cols):
        ranked = _explode_rank_prefixes(
            _prune_by_bounds(store(ranked), cell, rank_cols[index:]), rank_col
        )
        cell.append(rank_col)
    return _salted_join(store(ranked), cell).select(*keys, "_left.*", "_right.*")


def _is_left() -> Column:
    return F.isnotnull("_left")


def _prune_by_bounds(
    rows: DataFrame, cell: Sequence[str], rank_cols: Sequence[str]
) -> DataFrame:
    """Drop rows ruled out by the other side's min or max ranks in their cell, and add the first rank's ``_range``."""
    bounds = {
        f"_range{rank_col}": F.struct(
            F.min(F.when(_is_left(), F.col(rank_col))),
            F.max(F.when(~_is_left(), F.col(rank_col))),
        )
        for rank_col in rank_cols
    }
    cell_bounds = rows.groupBy(*cell).agg(
        *(
            min_max.cast("struct<low: bigint, high: bigint>").alias(name)
            for name, min_max in bounds.items()
        )
    )
    within_bounds = all_of(
        F.expr(
            f"IF(_left IS NULL, {rank_col} > _range{rank_col}.low, {rank_col} < _range{rank_col}.high)"
        )
        for rank_col in rank_cols
    )
    pruned = rows.join(prepare_for_skew_join(cell_bounds, cell), list(cell)).where(
        within_bounds
    )
    return pruned.select(*rows.columns, F.col(f"_range{rank_cols[0]}").alias("_range"))


def _explode_rank_prefixes(rows: DataFrame, rank_col: str) -> DataFrame:
    """Explode a rank into the bit prefixes used as join keys. A leading 1 distinguishes different prefix lengths."""
    bit_width = "length(bin(_range.high - _range.low))"
    encoded_rank = f"shiftleft(1L, {bit_width}) + {rank_col} - _range.low"
    exploded = rows.selectExpr(
        "*",
        f"{encoded_rank} AS _path",
        f"explode(sequence(0, {bit_width} - 1)) AS _bit",
    )
    prefix_rows = exploded.where(F.expr("getbit(_path, _bit) = 0") == _is_left())
    return prefix_rows.withColumn(rank_col, F.expr("shiftright(_path, _bit + 1)")).drop(
        "_range", "_path", "_bit"
    )


def _salted_join(rows: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Salt both sides of each cell and join on each pair of salts, so a large cell is distributed across tasks."""
    salt_counts = {
        f"{side}_lanes": F.ceil(F.count(side) / ROWS_PER_LANE)
        for side in ("_left", "_right")
    }
    by_cell = rows.groupBy(*cell).agg(
        *(count.alias(name) for name, count in salt_counts.items())
    )
    with_salt_counts = rows.join(
        store(by_cell.where("_left_lanes > 0 AND _right_lanes > 0")), list(cell)
    )
    join_keys = [*cell, "_left_lane", "_right_lane"]

    def salt_side(side: str, other_side: str) -> DataFrame:
        salt_exprs = (
            f"pmod(xxhash64({side}), {side}_lanes) AS {side}_lane",
            f"explode(sequence(0, {other_side}_lanes - 1)) AS {other_side}_lane",
        )
        return spread(
            with_salt_counts.where(F.isnotnull(side)).select(
                *cell, side, *map(F.expr, salt_exprs)
            ),
            *join_keys,
        )

    return salt_side("_left", "_right").join(salt_side("_right", "_left"), join_keys)
