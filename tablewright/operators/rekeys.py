"""Key updates with foreign key ``ON UPDATE`` actions: restrict, cascade and set null."""

from collections import deque
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.logic import all_of, any_null
from tablewright.model.rules import ReferentialAction, ForeignKey
from tablewright.operators.referential import (
    CLEARED,
    CascadeResult,
    Tables,
    clear_reference,
)
from tablewright.plans.lineage import store

# Struct column that holds the row's values before the update.
BEFORE = "_before"


def update_keys(
    tables: Tables,
    table: str,
    key_map: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    clear_orphans: bool = False,
) -> CascadeResult:
    """Update keys of ``table`` simultaneously and apply each foreign key's ``on_update`` action.

    ``key_map`` has one row per old key, with the key columns and a ``new_``-prefixed column for each. Mappings that
    are no-ops, match no row or contain a null are ignored. Distinct keys must remain distinct; collisions are
    reported under the blocker ``<table>_key``. Updates cascade further wherever an updated column is itself referenced.

    Rows are marked with ``BEFORE`` and ``CLEARED``. With ``clear_orphans``, cascading foreign keys that were already
    orphaned are set to null so that they cannot accidentally match a new key.
    """
    marked = unchanged(tables)
    key = [name for name in key_map.columns if f"new_{name}" in key_map.columns]
    new_key = [F.col(f"new_{name}").alias(name) for name in key]
    changes = key_map.dropna().select(
        F.struct(*key).alias("_old"), F.struct(*new_key).alias("_new")
    )
    column_map = {name: name for name in key}
    marked[table] = _apply_new_keys(
        _join_key_changes(marked[table], changes, column_map), column_map
    ).drop("_old", "_new")
    collisions = _find_key_collisions(marked[table], key)
    result = cascade_updates(tables, marked, table, key, foreign_keys, clear_orphans)
    return replace(result, blockers={f"{table}_key": collisions, **result.blockers})


def unchanged(tables: Tables) -> dict[str, DataFrame]:
    """Return the tables with the ``BEFORE`` and ``CLEARED`` marker columns initialized."""
    markers = [F.struct("*").alias(BEFORE), F.lit(False).alias(CLEARED)]
    return {name: df.select("*", *markers) for name, df in tables.items()}


def cascade_updates(
    tables: Tables,
    marked: Tables,
    table: str,
    columns: Collection[str],
    foreign_keys: Sequence[ForeignKey],
    clear_orphans: bool = False,
) -> CascadeResult:
    """Apply the ``on_update`` actions triggered by updates to ``columns`` of ``marked[table]``."""
    marked, blockers = dict(marked), {}
    queue = deque([(table, frozenset(columns))])
    visited = set(queue)
    while queue:
        parent, changed_cols = queue.popleft()
        referencing_fks = [
            fk
            for fk in foreign_keys
            if fk.parent == parent and changed_cols & set(fk.parent_columns)
        ]
        changes = {
            parent_cols: store(
                _moves(marked[parent], parent_cols, keep_unchanged=clear_orphans)
            )
            for parent_cols in {fk.parent_columns for fk in referencing_fks}
        }
        for fk in referencing_fks:
            child_df = _join_key_changes(
                marked[fk.table], changes[fk.parent_columns], fk.column_pairs
            )
            if fk.on_update is ReferentialAction.RESTRICT:
                blockers[fk.name] = child_df.where(_moved()).select(f"{BEFORE}.*")
                continue
            marked[fk.table] = _apply_on_update(child_df, fk, clear_orphans).drop(
                "_old", "_new"
            )
            if (
                child_update := (fk.table, _affected_columns(fk, changed_cols))
            ) not in visited:
                visited.add(child_update)
                queue.append(child_update)
    return CascadeResult(
        tables,
        marked,
        {name: df.drop(BEFORE, CLEARED) for name, df in marked.items()},
        blockers,
    )


def before(column: str) -> Column:
    """Return the pre-update value of ``column`` in a marked row."""
    return F.col(BEFORE)[column]


def _moves(df: DataFrame, columns: Sequence[str], keep_unchanged: bool) -> DataFrame:
    """Return the distinct ``_old`` and ``_new`` value pairs for ``columns`` of a marked table."""
    old_key = F.struct(*(before(name).alias(name) for name in columns))
    changes = df.select(old_key.alias("_old"), F.struct(*columns).alias("_new"))
    return (changes if keep_unchanged else changes.where(_moved())).distinct()


def _moved() -> Column:
    return F.col("_old") != F.col("_new")


def _join_key_changes(
    df: DataFrame, changes: DataFrame, column_map: Mapping[str, str]
) -> DataFrame:
    return df.join(
        changes,
        all_of(
            before(col) == F.col("_old")[ref_col] for col, ref_col in column_map.items()
        ),
        "left",
    )


def _apply_new_keys(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {
            col: F.when(_moved(), F.col("_new")[ref_col]).otherwise(F.col(col))
            for col, ref_col in column_map.items()
        }
    )


def _apply_on_update(df: DataFrame, key: ForeignKey, clear_orphans: bool) -> DataFrame:
    if key.on_update is ReferentialAction.SET_NULL:
        return clear_reference(df, key, _moved())
    if clear_orphans:
        df = clear_reference(df, key, F.isnull("_old") & ~any_null(key.columns))
    return _apply_new_keys(df, key.column_pairs)


def _affected_columns(key: ForeignKey, changed_cols: Collection[str]) -> frozenset[str]:
    """Return the foreign key columns that may change when the given parent columns are updated."""
    if key.on_update is ReferentialAction.SET_NULL:
        return frozenset(key.columns)
    return frozenset(
        col for col, ref_col in key.column_pairs.items() if ref_col in changed_cols
    )


def _find_key_collisions(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the new keys that multiple distinct old keys map to, with their count in ``old_keys``."""
    key_counts = (
        _moves(df, key, keep_unchanged=True)
        .groupBy("_new")
        .agg(F.count("*").alias("old_keys"))
    )
    return key_counts.where("old_keys > 1").select("_new.*", "old_keys")
