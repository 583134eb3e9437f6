"""Convert a change log into validity periods (SCD Type 2) or daily totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.joins import union_all
from tablewright.operators.ordering import OrderedGroups


def build_state_periods(
    events: DataFrame,
    key: Sequence[str],
    state: Column,
    time_col: str,
    tie_breaker: str,
) -> DataFrame:
    """Return one row per key and state period, with ``period_no``, the state fields, ``valid_from`` and ``valid_to``.

    ``state`` is a struct, or null for a delete event; periods in which the key is absent produce no row. Events that
    repeat the current state are ignored. An event with a null time represents the initial state before the log.
    """
    states = events.select(
        *key, time_col, tie_breaker, F.struct(state.alias("value")).alias("_state")
    )
    is_present = F.isnotnull("_state.value")
    periods = (
        OrderedGroups.of(states, key, [time_col, tie_breaker])
        .with_earlier(nearest={"_previous": F.col("_state")})
        .transform(lambda df: df.where("NOT _state <=> _previous"))
        .with_earlier(totals={"_earlier_periods": is_present.cast("int")})
        .with_later(nearest={"valid_to": F.col(time_col)})
        .rows()
    )
    return periods.where(is_present).select(
        *key,
        (F.col("_earlier_periods") + 1).cast("int").alias("period_no"),
        "_state.value.*",
        F.col(time_col).alias("valid_from"),
        "valid_to",
    )


def compute_daily_totals(
    writes: DataFrame,
    days: DataFrame,
    key: Sequence[str],
    sequence: str,
    measures: Sequence[str],
) -> DataFrame:
    """For each row of ``days``, sum ``measures`` over the latest visible write per key as of that ``day``.

    A write is visible from ``shown`` (inclusive) to ``hidden`` (exclusive); a null bound is open-ended. The latest
    write has the highest ``sequence``, with nulls lowest. Any other columns of ``days`` identify separate views of
    the writes.

    Writes are first deduplicated per key and visibility interval, and only the deltas between consecutive visible
    writes are summed, so no group grows with the number of writes per key.
    """
    view_cols = [name for name in days.columns if name != "day"]
    spans = writes.groupBy(*view_cols, *key, "shown", "hidden").agg(
        F.max(F.struct(sequence, *measures)).alias("state")
    )
    per_key = spans.groupBy(*view_cols, *key).agg(
        F.collect_list(F.struct("shown", "hidden", "state")).alias("_spans")
    )
    boundary_days = F.explode(F.array_union("_spans.shown", "_spans.hidden"))
    visible_sql = "filter(_spans, span -> (span.shown IS NULL OR span.shown <= day) AND (span.hidden <= day) IS NOT TRUE)"
    boundaries = per_key.withColumn("day", boundary_days)
    states = boundaries.selectExpr(
        *view_cols, *key, "day", f"array_max({visible_sql}.state) AS now"
    )

    lagged_df = states.withColumn(
        "before", F.lag("now").over(Window.partitionBy(*view_cols, *key).orderBy("day"))
    )
    deltas = [
        (F.zeroifnull(f"now.{name}") - F.zeroifnull(f"before.{name}")).alias(name)
        for name in measures
    ]
    calendar = days.withColumn("_wanted", F.lit(True))
    by_day = union_all([lagged_df.select(*days.columns, *deltas), calendar]).groupBy(
        *days.columns
    )
    daily_deltas = by_day.agg(
        F.bool_or("_wanted").alias("_wanted"),
        *(F.sum(name).alias(name) for name in measures),
    )
    cumulative_window = Window.partitionBy(*view_cols).orderBy("day")
    totals = daily_deltas.withColumns(
        {name: F.zeroifnull(F.sum(name).over(cumulative_window)) for name in measures}
    )
    return totals.where("_wanted").drop("_wanted")
