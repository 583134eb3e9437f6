"""Merge rows and change logs into a table with a unique key, and diff two snapshots of such a table.

Given the number of ``buckets`` that the table is stored in (see ``sources.buckets``), a merge shuffles only the changes
and keeps each row in its bucket's partition, ready to be written with the same bucketing.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.logic import (
    all_matching_labels,
    all_of,
    first_matching_label,
)
from tablewright.operators.dml import update, widen_columns
from tablewright.operators.joins import flag_matching


def latest_per_key(
    changes: DataFrame, key: Sequence[str], sequence: Column | str, **aggregates: Column
) -> DataFrame:
    """Return each key's change with the highest ``sequence``, plus any ``aggregates`` over all its changes.

    Null keys are dropped. Partial aggregation runs before the shuffle, so a key with many changes does not cause skew.
    """
    latest = F.max_by(
        F.struct(*(name for name in changes.columns if name not in key)), sequence
    )
    agg_exprs = [
        aggregate.alias(name)
        for name, aggregate in {"_latest": latest, **aggregates}.items()
    ]
    return (
        changes.dropna(subset=list(key))
        .groupBy(*key)
        .agg(*agg_exprs)
        .select(*key, "_latest.*", *aggregates)
    )


def nest_rows(df: DataFrame, key: Sequence[str], struct_col: str) -> DataFrame:
    """Select the key and the whole row as a struct. After an outer join, a null struct marks a missing row."""
    return df.select(*key, F.struct("*").alias(struct_col))


def null_safe_equal(
    left_struct: str, right_struct: str, columns: Sequence[str]
) -> Column:
    """Return whether two struct columns are equal in the given fields, treating two nulls as equal."""
    return all_of(
        F.col(left_struct)[name].eqNullSafe(F.col(right_struct)[name])
        for name in columns
    )


def upsert(
    table: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    defaults: Mapping[str, str] | None = None,
    action_col: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Insert source rows with new keys, and update the rows whose keys already exist.

    A source row sets every column in the source, including nulls. The table's other columns keep their values on
    update, and get their ``defaults`` on insert. A duplicate key in the source is an error. ``action_col`` names
    an optional output column that records whether each row was 'inserted', 'updated' or 'kept'.
    """
    target = nest_rows(_repartition_by_bucket(table, key, buckets), key, "_stored")
    joined = target.join(
        _nest_unique_rows(_repartition_by_bucket(source, key, buckets), key, "_source"),
        list(key),
        "full",
    )
    columns = _merged_columns(table, source, key, defaults or {})
    if action_col:
        merge_action = first_matching_label(
            {"inserted": F.isnull("_stored"), "updated": F.isnotnull("_source")}, "kept"
        )
        columns.append(merge_action.alias(action_col))
    return joined.select(*columns)


def apply_changes(
    table: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    sequence: str,
    removal: Column,
    defaults: Mapping[str, str] | None = None,
    increments: DataFrame | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Apply a change log: each key's latest change either deletes its row or is upserted.

    Reinserting a key cancels its delete, so the row keeps its values for columns that are not in the changes. Deletes
    leave no tombstone; use ``upsert_if_newer`` for a log that arrives in several batches.

    ``increments`` has keys, which may repeat, and deltas named after the table's columns. These are added to
    the merged rows in the same join. A null delta adds nothing, and a null value stays null.
    """
    per_key = nest_rows(
        latest_per_key(changes.withColumn("_removes", removal), key, sequence),
        key,
        "_source",
    )
    delta_cols = (
        {}
        if increments is None
        else {name: f"_more_{name}" for name in increments.columns if name not in key}
    )
    if delta_cols:
        totals = increments.groupBy(*key).agg(
            *(F.sum(name).alias(delta_col) for name, delta_col in delta_cols.items())
        )
        per_key = per_key.join(totals, list(key), "full")
    remaining = _join_stored_rows(table, per_key, key, buckets).where(
        "coalesce(NOT _source._removes, _stored IS NOT NULL)"
    )
    merged = remaining.select(
        *_merged_columns(table, changes, key, defaults or {}), *delta_cols.values()
    )
    assignments = {
        name: F.col(name) + F.zeroifnull(delta_col)
        for name, delta_col in delta_cols.items()
    }
    return update(merged, assignments).select(*table.columns)


def upsert_if_newer(
    table: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    sequence: str,
    defaults: Mapping[str, str] | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert each key's latest change, unless the stored row has an equal or higher ``sequence``.

    If deletes are soft deletes that set a tombstone column, the merge is idempotent and order-independent: a log
    gives the same table however it is batched, reordered or replayed.
    """
    joined = _join_stored_rows(
        table,
        nest_rows(latest_per_key(changes, key, sequence), key, "_source"),
        key,
        buckets,
    )
    source_if_newer = F.expr(
        f"IF(_stored.`{sequence}` >= _source.`{sequence}`, NULL, _source)"
    )
    return joined.withColumn("_source", source_if_newer).select(
        *_merged_columns(table, changes, key, defaults or {})
    )


def snapshot_diff(
    old: DataFrame, new: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compare two snapshots on ``columns`` and return one row per changed key.

    ``change_type`` is 'inserted', 'deleted' or 'updated'. ``changed_columns`` lists the columns in which an updated
    row differs, and ``old`` and ``new`` hold the two versions of the row.
    """
    old = old.select(*key, *columns)
    new = new.select(*key, *columns)
    joined = nest_rows(old, key, "old").join(
        nest_rows(new, key, "new"), list(key), "full"
    )
    changed_columns = all_matching_labels(
        {name: ~null_safe_equal("old", "new", [name]) for name in columns}
    )
    compared = joined.withColumn(
        "changed_columns",
        F.when(F.isnotnull("old") & F.isnotnull("new"), changed_columns),
    )
    change_types = {
        "inserted": F.isnull("old"),
        "deleted": F.isnull("new"),
        "updated": F.size("changed_columns") > 0,
    }
    return compared.withColumn("change_type", first_matching_label(change_types)).where(
        "change_type IS NOT NULL"
    )


def refresh_copies(
    copies: DataFrame, table: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` of each working copy with the table's values.

    ``status`` is 'vanished' if the table has no such row, 'same' if nothing differed, and 'refreshed' otherwise.
    """
    joined = copies.withColumn("_copy", F.struct(*columns)).join(
        nest_rows(table, key, "_stored"), list(key), "left"
    )
    statuses = {
        "vanished": F.isnull("_stored"),
        "same": null_safe_equal("_copy", "_stored", columns),
    }
    refreshed = joined.withColumns({name: F.col("_stored")[name] for name in columns})
    widened = widen_columns(
        refreshed,
        **{name: sql_type for name, sql_type in copies.dtypes if name in columns},
    )
    return widened.select(
        *copies.columns, first_matching_label(statuses, "refreshed").alias("status")
    )


def merge_unprotected(
    table: DataFrame,
    updates: DataFrame,
    protected: DataFrame,
    key: Sequence[str],
    sequence: str,
) -> DataFrame:
    """Apply each stored row's latest update, skipping updates that match a row of ``protected`` on all its columns.

    No rows are inserted. ``skipped`` counts the skipped updates for each row.
    """
    update_cols = [
        name for name in updates.columns if name in table.columns and name not in key
    ]
    flagged = flag_matching(updates, protected, protected.columns, "_protected")
    per_key = flagged.groupBy(*key).agg(
        F.max_by(
            F.struct(*update_cols), F.when(~F.col("_protected"), F.col(sequence))
        ).alias("_edit"),
        F.count_if("_protected").alias("skipped"),
    )
    joined = table.join(per_key, list(key), "left").fillna(0, ["skipped"])
    updated = update(
        joined,
        {name: F.col("_edit")[name] for name in update_cols},
        F.isnotnull("_edit"),
    )
    return updated.select(*table.columns, "skipped")


def add_deltas(
    table: DataFrame,
    deltas: DataFrame,
    key: Sequence[str],
    target_col: str,
    delta_col: str,
    guard: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Add the sum of each key's deltas to ``target_col``, if ``guard(stored value, sum)`` is true or there is no guard.

    Every row also gets its ``old_value``, ``delta_count`` and ``total_delta``, and whether the sum was ``applied``.
    """
    totals = deltas.groupBy(*key).agg(
        F.count(delta_col).alias("delta_count"), F.sum(delta_col).alias("total_delta")
    )
    joined = (
        table.join(totals, list(key), "left")
        .fillna(0, ["delta_count"])
        .withColumn("old_value", F.col(target_col))
    )
    total = F.col("total_delta")
    should_apply = (
        total.isNotNull()
        if guard is None
        else total.isNotNull() & guard(F.col(target_col), total)
    )
    return update(
        joined, {target_col: F.col(target_col) + total}, should_apply, flag="applied"
    )


def _repartition_by_bucket(
    df: DataFrame, key: Sequence[str], buckets: int | None
) -> DataFrame:
    return df if buckets is None else df.repartition(buckets, *key)


def _join_stored_rows(
    table: DataFrame, per_key: DataFrame, key: Sequence[str], buckets: int | None
) -> DataFrame:
    """Full outer join the table and its changes, co-partitioned so Spark does not shuffle the table to match them."""
    target = nest_rows(_repartition_by_bucket(table, key, buckets), key, "_stored")
    return target.join(_repartition_by_bucket(per_key, key, buckets), list(key), "full")


def _merged_columns(
    table: DataFrame, source: DataFrame, key: Sequence[str], defaults: Mapping[str, str]
) -> list[Column]:
    """Build the table's output columns from the ``_source`` and ``_stored`` structs."""

    def build_column_sql(name: str) -> str:
        if name in key:
            return f"`{name}`"
        if name in source.columns:
            return f"IF(_source IS NULL, _stored.`{name}`, _source.`{name}`)"
        return f"IF(_stored IS NULL, {defaults.get(name, 'NULL')}, _stored.`{name}`)"

    return [
        F.expr(f"CAST({build_column_sql(name)} AS {sql_type}) AS `{name}`")
        for name, sql_type in table.dtypes
    ]


def _nest_unique_rows(df: DataFrame, key: Sequence[str], struct_col: str) -> DataFrame:
    """Nest rows, failing at run time on a duplicate key. The check shares the downstream join's shuffle and sort."""
    is_first = F.row_number().over(Window.partitionBy(*key).orderBy(*key)) == 1
    error_message = F.concat(
        F.lit("The source holds a key more than once: "), F.to_json(F.struct(*key))
    )
    flagged = nest_rows(df, key, struct_col).withColumn("_first", is_first)
    return flagged.where(F.isnull(F.assert_true("_first", error_message))).drop(
        "_first"
    )
