"""Conditional running totals, where each row is accepted or rejected based on the current total.

Window functions cannot fully express this: from a balance of 10, debits of 8, 5 and 2 accept the first and the third.
They do resolve most rows, and only the rest of a group is streamed through Python. A hot group's slices are replayed in
parallel once each slice's opening total is known; the two public functions differ in how they compute those totals.

Both add ``accepted`` and ``total_after`` columns. If a group's opening total is null, all its rows are rejected.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.ordering import OrderedGroups, preceding_rows_window
from tablewright.plans.lineage import materialize
from tablewright.plans.skew import SLICE, TIE_BREAKER, join_slices, repartition_by_slice

MIN_TOTAL = -(2**63)
MAX_TOTAL = 2**63 - 1
OPERANDS = ("_opening", "_delta", "_low", "_high")


def compute_guarded_totals(
    groups: OrderedGroups, opening: Column, delta: Column, refuse: tuple[Column, Column]
) -> DataFrame:
    """Add each row's ``delta`` to its group's total, unless the total is between the two ``refuse`` bounds.

    All values are integers, and both bounds are inclusive. A row with a null delta is rejected.
    """
    is_valid = opening.isNotNull() & delta.isNotNull()
    low = F.when(is_valid, refuse[0]).otherwise(MIN_TOTAL)
    high = F.when(is_valid, refuse[1]).otherwise(MAX_TOTAL)
    groups = _with_operands(groups, opening, F.zeroifnull(delta), low, high)
    openings_df = None if groups.hot is None else _openings_by_iteration(groups)
    return _replay_groups(groups, openings_df, accept_between=False)


def replay_versions(
    groups: OrderedGroups, opening: Column, version: Column
) -> DataFrame:
    """Accept each row whose ``version`` equals its group's current version, then increment the current version."""
    is_valid = opening.isNotNull() & version.isNotNull()
    low = F.when(is_valid, version).otherwise(MAX_TOTAL)
    high = F.when(is_valid, version).otherwise(MIN_TOTAL)
    groups = _with_operands(groups, opening, F.lit(1), low, high)
    openings_df = None if groups.hot is None else _openings_by_transitions(groups)
    return _replay_groups(groups, openings_df, accept_between=True)


def _with_operands(groups: OrderedGroups, *values: Column) -> OrderedGroups:
    operands = {
        name: value.cast("bigint") for name, value in zip(OPERANDS, values, strict=True)
    }
    return groups.transform(lambda rows: rows.withColumns(operands))


def _replay_groups(
    groups: OrderedGroups, openings_df: DataFrame | None, accept_between: bool
) -> DataFrame:
    replayed_df = _replay(groups.ordinary, groups.keys, groups.order, accept_between)
    if openings_df is not None:
        replayed_df = replayed_df.unionByName(
            _replay_slices(groups, openings_df, accept_between).drop(SLICE, TIE_BREAKER)
        )
    return replayed_df.drop(*OPERANDS)


def _replay_slices(
    groups: OrderedGroups, openings_df: DataFrame, accept_between: bool
) -> DataFrame:
    with_openings_df = join_slices(
        groups.hot.drop("_opening"), openings_df.select(SLICE, "_opening")
    )
    return _replay(
        repartition_by_slice(with_openings_df),
        [SLICE],
        groups.hot_order,
        accept_between,
    )


def _replay(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    accept_between: bool,
) -> DataFrame:
    """Accept or reject each group's rows in order.

    The total is a running sum until the first rejection, then stays constant until the next acceptance. Window
    functions find both points, which resolves the rows up to that acceptance. Later rows are replayed sequentially.
    """

    def is_accepted(total: Column) -> Column:
        return total.between(F.col("_low"), F.col("_high")) == accept_between

    def get_first_preceding(condition: Column, value: Column) -> Column:
        return F.first(F.when(condition & (delta != 0), value), ignorenulls=True).over(
            window
        )

    window = preceding_rows_window(keys, order)
    delta = F.col("_delta")
    optimistic_total = F.col("_hoped")
    total_at_rejection = F.col("_stuck")
    marked_df = materialize(
        rows.withColumn(
            "_hoped",
            F.try_add(
                F.zeroifnull("_opening"), F.zeroifnull(F.try_sum(delta).over(window))
            ),
        )
        .withColumn(
            "_stuck",
            get_first_preceding(~is_accepted(optimistic_total), optimistic_total),
        )
        .withColumn(
            "_resumed",
            get_first_preceding(
                is_accepted(total_at_rejection), total_at_rejection + delta
            ),
        )
        .withColumn("_place", F.monotonically_increasing_id())
    )
    total = F.coalesce(total_at_rejection, optimistic_total)
    total_after = F.when(
        F.isnotnull("_opening"), total + F.when(is_accepted(total), delta).otherwise(0)
    )
    resolved_df = marked_df.where("_resumed IS NULL").select(
        *rows.columns, is_accepted(total), total_after
    )
    unresolved_df = marked_df.where("_resumed IS NOT NULL").select(
        *rows.columns, "_place", "_resumed"
    )
    return _replay_one_by_one(unresolved_df, accept_between).union(resolved_df)


def _replay_one_by_one(rows: DataFrame, accept_between: bool) -> DataFrame:
    """Replay each group from its ``_resumed`` total, keeping only one Arrow batch and one total in memory.

    The rows are already sorted and exclude each group's first row, so a gap in ``_place`` marks a new group.
    """

    def replay_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, next_row_id = 0, None
        for batch in batches:
            accepted_flags, totals = [], []
            columns = (
                batch[name].to_numpy().tolist()
                for name in ("_place", "_resumed", "_delta", "_low", "_high")
            )
            for row_id, resumed_total, delta, low, high in zip(*columns, strict=True):
                if row_id != next_row_id:
                    total = resumed_total
                next_row_id = row_id + 1
                accepted = (low <= total <= high) == accept_between
                if accepted:
                    total += delta
                accepted_flags.append(accepted)
                totals.append(total)
            flagged_batch = batch.append_column(
                "accepted", pa.array(accepted_flags, pa.bool_())
            )
            yield flagged_batch.append_column(
                "total_after", pa.array(totals, pa.int64())
            )

    schema = (
        StructType(list(rows.schema))
        .add("accepted", "boolean")
        .add("total_after", "long")
    )
    return rows.mapInArrow(replay_batches, schema).drop("_place", "_resumed")


@dataclass(frozen=True)
class _SliceReplay:
    """The result of replaying a slice. Any opening total from ``lowest`` to ``highest`` accepts the same rows.

    ``spent`` and ``withheld`` are the absolute sums of its accepted and rejected negative deltas.
    """

    lowest: int
    highest: int
    moved: int
    spent: int
    withheld: int

    def holds_for(self, opening: int) -> bool:
        return self.lowest <= opening <= self.highest

    def closing(self, opening: int) -> int:
        """Return the closing total, which is exact if ``holds_for(opening)`` and an estimate otherwise.

        The estimate assumes that a lower opening accepts fewer debits, and a higher one accepts some rejected debits.
        """
        if opening < self.lowest:
            return min(opening + self.spent, self.lowest) + self.moved
        if opening > self.highest:
            return max(opening - self.withheld, self.highest) + self.moved
        return opening + self.moved


def _openings_by_iteration(groups: OrderedGroups) -> DataFrame:
    """Estimate each slice's opening total, replay the slices, refine the estimates from the closing totals, and repeat.

    A slice is replayed again only if its new opening could change which rows it accepts. Once no slice needs a replay,
    all openings are exact. Each iteration resolves at least one more slice per group, and a few usually resolve all.
    Only per-slice aggregates are collected to the driver, and there are at most two slices per shuffle partition.
    """
    groups = replace(
        groups, hot=groups.hot.select(SLICE, *groups.keys, *groups.hot_order, *OPERANDS)
    )
    group_slices_df = (
        _get_slices(groups)
        .groupBy(*groups.keys, "_stored")
        .agg(F.sort_array(F.collect_list(SLICE)))
    )
    group_slices = group_slices_df.drop(*groups.keys).collect()

    replays: dict[int, _SliceReplay] = {}
    openings = {
        slice_id: group_opening
        for group_opening, slice_ids in group_slices
        for slice_id in slice_ids
    }
    pending = dict(openings)
    while pending:
        replays |= _evaluate_openings(groups, pending)
        pending = {}
        for total, slice_ids in (
            group for group in group_slices if group["_stored"] is not None
        ):
            for slice_id in slice_ids:
                openings[slice_id] = total
                if not replays[slice_id].holds_for(total):
                    pending[slice_id] = total
                total = replays[slice_id].closing(total)
    return _openings_to_df(groups, openings)


def _evaluate_openings(
    groups: OrderedGroups, openings: Mapping[int, int]
) -> dict[int, _SliceReplay]:
    replayed_df = _replay_slices(
        groups, _openings_to_df(groups, openings), accept_between=False
    )
    # Convert each row's bounds to bounds on the opening total. A bound that overflows is treated as unbounded.
    bounds_df = replayed_df.selectExpr(
        "*",
        "total_after - IF(accepted, _delta, 0) - _opening AS _before",
        "try_subtract(_low, _before) AS _from",
        "try_subtract(_high, _before) AS _to",
    )
    agg_exprs = [
        f"coalesce(max(CASE WHEN NOT accepted THEN _from WHEN _to < _opening THEN _to + 1 END), {MIN_TOTAL})",
        f"coalesce(min(CASE WHEN NOT accepted THEN _to WHEN _from > _opening THEN _from - 1 END), {MAX_TOTAL})",
        "sum(IF(accepted, _delta, 0))",
        "sum(IF(accepted, greatest(-_delta, 0), 0))",
        "sum(IF(accepted, 0, greatest(-_delta, 0)))",
    ]
    slice_stats = bounds_df.groupBy(SLICE).agg(*map(F.expr, agg_exprs)).collect()
    return {slice_id: _SliceReplay(*values) for slice_id, *values in slice_stats}


def _openings_to_df(groups: OrderedGroups, openings: Mapping[int, int]) -> DataFrame:
    columns = {
        SLICE: pa.array(openings.keys(), pa.int32()),
        "_opening": pa.array(openings.values(), pa.int64()),
    }
    return groups.hot.sparkSession.createDataFrame(pa.table(columns))


def _openings_by_transitions(groups: OrderedGroups) -> DataFrame:
    """Reduce each slice to a transition table from opening version to closing version, then chain the transitions.

    Iterative estimation would resolve only one slice per pass here, as an off-by-one version changes every decision.
    """

    def build_transitions(rows: pa.Table) -> pa.Table:
        closing_versions: dict[int, int] = {}
        for version in reversed(rows.sort_by("_turn")["_low"].to_numpy().tolist()):
            closing_versions[version] = closing_versions.get(version + 1, version + 1)
        deltas = [closing - opening for opening, closing in closing_versions.items()]
        return pa.table(
            {
                SLICE: pa.repeat(rows[SLICE][0], len(deltas)),
                "_low": list(closing_versions),
                "_delta": deltas,
            }
        )

    candidates_df = repartition_by_slice(
        groups.hot.where("_low = _high AND _low >= _opening")
    )
    row_number = F.row_number().over(
        Window.partitionBy(SLICE).orderBy(*groups.hot_order)
    )
    by_slice = candidates_df.select(SLICE, "_low", row_number.alias("_turn")).groupBy(
        SLICE
    )
    slices_df = materialize(_get_slices(groups))
    transitions_df = join_slices(
        by_slice.applyInArrow(
            build_transitions, f"{SLICE} int, _low long, _delta long"
        ),
        slices_df,
    )
    steps_df = transitions_df.withColumns(
        {"_opening": F.col("_stored"), "_high": F.col("_low")}
    )
    # Versions only increase, so replaying a slice's transitions in descending order applies at most one of them.
    replayed_df = _replay(
        steps_df, groups.keys, [SLICE, F.desc("_low")], accept_between=True
    )
    slices_df = slices_df.join(
        _sum_deltas_by_slice(replayed_df, "_moved"), SLICE, "left"
    )
    return materialize(slices_df.withColumn("_opening", _slice_opening_total(groups)))


def _get_slices(groups: OrderedGroups) -> DataFrame:
    return groups.hot.groupBy(*groups.keys, SLICE).agg(
        F.first("_opening").alias("_stored")
    )


def _sum_deltas_by_slice(replayed_df: DataFrame, name: str) -> DataFrame:
    return replayed_df.groupBy(SLICE).agg(
        F.expr("sum(IF(accepted, _delta, 0))").alias(name)
    )


def _slice_opening_total(groups: OrderedGroups) -> Column:
    return F.col("_stored") + F.zeroifnull(
        F.sum("_moved").over(preceding_rows_window(groups.keys, [SLICE]))
    )
