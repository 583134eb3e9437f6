"""Row numbering, ranking and running aggregates that never put a whole table or a hot group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.plans.lineage import materialize, store
from tablewright.plans.skew import (
    SLICE,
    TIE_BREAKER,
    find_hot_groups,
    join_slices,
    repartition_by_slice,
    slice_hot_groups,
    get_max_task_rows,
)

# monotonically_increasing_id() stores the row index in the lower 33 bits and the partition ID in the upper bits.
ROW_BITS = 33

# Maps each output column name to the expression to aggregate.
Aggregates = Mapping[str, Column] | None


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global row number that starts at 1 and has no gaps. Tied rows get consecutive numbers.

    Range partitions are sorted and numbered in parallel, then offset by the row counts of the preceding
    partitions. Tied rows share a partition, so end ``order_by`` with a tie breaker if many rows can tie.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = store(sorted_df.withColumn("_place", F.monotonically_increasing_id()))
    partition_id = F.shiftright("_place", ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    local_index = F.col("_place") % (1 << ROW_BITS)
    return indexed_df.withColumn(
        output_col, _range_start(sizes, partition_id) + local_index
    ).drop("_place")


def rank_rows(
    df: DataFrame, value_col: str, direction: Callable[[str], Column], output_col: str
) -> DataFrame:
    """Add a global SQL ``RANK`` by ``value_col``. ``direction`` is a sort function such as ``F.desc_nulls_last``."""
    counts = df.groupBy(F.col(value_col).alias("_value")).agg(
        F.count("*").alias("_rows")
    )
    ranged = materialize(
        counts.repartitionByRange(direction("_value")).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    sizes = dict(ranged.groupBy("_range").sum("_rows").collect())
    offset = F.sum("_rows").over(
        preceding_rows_window(["_range"], [direction("_value")])
    )
    ranks = ranged.select(
        "_value",
        (_range_start(sizes, F.col("_range")) + F.zeroifnull(offset)).alias(output_col),
    )
    return df.join(ranks, F.col(value_col).eqNullSafe(F.col("_value"))).drop("_value")


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of a non-null integer ``value`` over all preceding rows, processing range partitions in parallel."""
    ranged = store(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_sums = dict(ranged.groupBy("_range").agg(F.sum(value)).collect())
    partition_offset = _range_start(partition_sums, F.col("_range")) - 1
    local_sum = F.zeroifnull(
        F.sum(value).over(preceding_rows_window(["_range"], order_by))
    )
    partitioned_df = ranged.repartitionById(
        max(partition_sums, default=0) + 1, "_range"
    )
    return partitioned_df.withColumn(output_col, partition_offset + local_sum).drop(
        "_range"
    )


def preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order`` (ascending, nulls first), for skew-aware running aggregates.

    Ordinary groups use a plain window. Hot groups are split into slices; each slice is windowed separately and
    combined with the aggregates carried over from the preceding slices.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        at_most: int | None = None,
    ) -> OrderedGroups:
        """Detect hot groups and split them into slices.

        Detection costs an extra scan of ``df``, so materialize it if it is expensive to compute. The scan is
        skipped if ``at_most``, an upper bound on the row count, is too low for any group to be hot.
        """
        fits_single_task = at_most is not None and at_most <= get_max_task_rows(
            df.sparkSession
        )
        is_hot, hot_row_count = (
            (None, 0) if fits_single_task else find_hot_groups(df, keys)
        )
        if not hot_row_count:
            return cls(tuple(keys), tuple(order_by), df, None)
        hot_df = slice_hot_groups(df.where(is_hot), keys, order_by, hot_row_count)
        return cls(tuple(keys), tuple(order_by), df.where(~is_hot), hot_df)

    @property
    def hot_order(self) -> tuple[str, ...]:
        return (*self.order, TIE_BREAKER)

    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.hot is None
            else self.ordinary.unionByName(self.hot.drop(SLICE, TIE_BREAKER))
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a function that filters rows or adds columns to both ordinary and hot groups."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            hot=None if self.hot is None else func(self.hot),
        )

    def with_earlier(
        self,
        totals: Aggregates = None,
        nearest: Aggregates = None,
        highest: Aggregates = None,
    ) -> OrderedGroups:
        """Add running aggregates over the preceding rows in each group.

        ``totals`` adds sums (0 if there are no values), ``nearest`` the closest non-null values and ``highest`` maxima.
        """
        return self._scan(totals or {}, nearest or {}, highest or {}, F.asc, F.max_by)

    def with_later(
        self,
        totals: Aggregates = None,
        nearest: Aggregates = None,
        highest: Aggregates = None,
    ) -> OrderedGroups:
        """Add the same aggregates as ``with_earlier``, but over the following rows in each group."""
        return self._scan(totals or {}, nearest or {}, highest or {}, F.desc, F.min_by)

    def _scan(
        self,
        totals: Mapping,
        nearest: Mapping,
        highest: Mapping,
        direction: Callable,
        last_by: Callable,
    ) -> OrderedGroups:
        def build_window_exprs(
            values: Mapping, keys: Sequence[str], order_by: Sequence[str]
        ) -> dict:
            window = preceding_rows_window(
                keys, [direction(column) for column in order_by]
            )
            return (
                {
                    name: F.zeroifnull(F.sum(values[name]).over(window))
                    for name in totals
                }
                | {
                    name: F.last(values[name], ignorenulls=True).over(window)
                    for name in nearest
                }
                | {name: F.max(values[name]).over(window) for name in highest}
            )

        inputs = {**totals, **nearest, **highest}
        ordinary_df = self.ordinary.withColumns(
            build_window_exprs(inputs, self.keys, self.order)
        )
        if self.hot is None:
            return replace(self, ordinary=ordinary_df)

        sort_key = F.struct(*self.hot_order)
        carry = {name: f"_carry_{name}" for name in inputs}
        slice_aggs = self.hot.groupBy(*self.keys, SLICE).agg(
            *(F.sum(value).alias(carry[name]) for name, value in totals.items()),
            *(
                last_by(value, F.when(value.isNotNull(), sort_key)).alias(carry[name])
                for name, value in nearest.items()
            ),
            *(F.max(value).alias(carry[name]) for name, value in highest.items()),
        )
        carry_exprs = {
            carry[name]: expr
            for name, expr in build_window_exprs(carry, self.keys, [SLICE]).items()
        }
        windowed_df = repartition_by_slice(self.hot).withColumns(
            build_window_exprs(inputs, [SLICE], self.hot_order)
        )
        hot_df = (
            join_slices(
                windowed_df, slice_aggs.withColumns(carry_exprs).drop(*self.keys)
            )
            .withColumns({name: F.col(name) + F.col(carry[name]) for name in totals})
            .withColumns({name: F.coalesce(name, carry[name]) for name in nearest})
            .withColumns({name: F.greatest(name, carry[name]) for name in highest})
            .drop(*carry.values())
        )
        return replace(self, ordinary=ordinary_df, hot=materialize(hot_df))


def flag_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Flag every row except the first in each group. Exactly one stays unflagged, even among identical rows."""
    counted_df = (
        OrderedGroups.of(df, keys, order_by)
        .with_earlier(totals={output_col: F.lit(1)})
        .rows()
    )
    return counted_df.withColumn(output_col, F.col(output_col) > 0)


def _range_start(sizes: Mapping[int, int], partition_id: Column) -> Column:
    """Return 1 plus the total size of the preceding range partitions. ``sizes`` has one entry per shuffle partition."""
    starts = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    return F.expr(f"array({', '.join(f'{start}L' for start in starts)})")[partition_id]
