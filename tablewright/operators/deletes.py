"""Deletes with foreign key actions: RESTRICT, CASCADE to any depth, and SET NULL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.logic import all_of, any_null
from tablewright.model.rules import ReferentialAction, ForeignKey
from tablewright.operators.dml import Selection, flag_selected
from tablewright.operators.joins import union_all
from tablewright.operators.reachability import compute_min_depths
from tablewright.operators.referential import (
    CLEARED,
    CascadeResult,
    Tables,
    clear_reference,
)
from tablewright.plans.lineage import store

# Minimum number of cascade steps from a selected row to a deleted row. Null for rows that are not deleted.
DEPTH = "_depth"


def delete_rows(
    tables: Tables, table: str, where: Selection, foreign_keys: Sequence[ForeignKey]
) -> CascadeResult:
    """Delete the selected rows of ``table`` and apply each foreign key's ``on_delete`` action.

    Rows are marked with ``DEPTH`` and ``CLEARED``. A referenced value counts as deleted once no remaining parent row
    has it, and a deleted child row never triggers RESTRICT. Cyclic cascades must reference keys.
    """
    deletion = _CascadeDelete(tables, table, where)
    affected = deletion.cascade(
        table, [fk for fk in foreign_keys if fk.on_delete is ReferentialAction.CASCADE]
    )

    marked = {
        name: df.withColumn(CLEARED, F.lit(False))
        for name, df in deletion.marked.items()
    }
    blockers = {}
    for fk in foreign_keys:
        if fk.parent in affected and fk.on_delete is ReferentialAction.RESTRICT:
            remaining = deletion.marked[fk.table].where(F.isnull(DEPTH)).drop(DEPTH)
            blockers[fk.name] = deletion.with_parent_depth(remaining, fk, "left_semi")
        elif fk.parent in affected and fk.on_delete is ReferentialAction.SET_NULL:
            df = deletion.with_parent_depth(marked[fk.table], fk)
            is_orphaned = F.isnotnull("_parent_depth") & F.isnull(DEPTH)
            marked[fk.table] = clear_reference(df, fk, is_orphaned).drop(
                "_parent_depth"
            )
    proposed = {
        name: df.where(F.isnull(DEPTH)).drop(DEPTH, CLEARED)
        for name, df in marked.items()
    }
    return CascadeResult(tables, marked, proposed, blockers)


class _CascadeDelete:
    """Tracks each table's ``DEPTH`` column as a delete cascades from parents to children."""

    def __init__(self, tables: Tables, table: str, where: Selection):
        self._gone: dict[tuple, DataFrame] = {}
        self.marked = {
            name: df.withColumn(DEPTH, F.lit(None).cast("int"))
            for name, df in tables.items()
        }
        self.marked[table] = flag_selected(tables[table], where, DEPTH).withColumn(
            DEPTH, F.when(F.col(DEPTH), 0)
        )

    def cascade(self, root_table: str, cascade_fks: Sequence[ForeignKey]) -> set[str]:
        """Mark all rows deleted by the cascade and return the names of the tables that may be affected."""
        processed: set[str] = set()
        for group in _topological_table_groups(root_table, cascade_fks):
            group_fks = [fk for fk in cascade_fks if fk.table in group]
            for fk in (fk for fk in group_fks if fk.parent in processed):
                df = self.with_parent_depth(self.marked[fk.table], fk)
                depth = F.least(DEPTH, F.col("_parent_depth") + 1)
                self.marked[fk.table] = df.withColumn(DEPTH, depth).drop(
                    "_parent_depth"
                )
            if cyclic_fks := [fk for fk in group_fks if fk.parent in group]:
                self.marked |= _CascadeCycle(self.marked, cyclic_fks).spread()
            processed |= group
        return processed

    def with_parent_depth(
        self, df: DataFrame, key: ForeignKey, how: str = "left"
    ) -> DataFrame:
        """Join ``_parent_depth`` to the rows whose parent is deleted. The parent table's ``DEPTH`` must be final."""
        cache_key = (key.parent, key.parent_columns)
        if cache_key not in self._gone:
            self._gone[cache_key] = store(self._gone_values(key))
        join_condition = all_of(
            F.col(child) == F.col("_gone")[parent]
            for child, parent in key.column_pairs.items()
        )
        return df.join(self._gone[cache_key], join_condition, how).drop("_gone")

    def _gone_values(self, key: ForeignKey) -> DataFrame:
        df = self.marked[key.parent]
        if not key.to_key:
            all_deleted = F.bool_and(F.isnotnull(DEPTH))
            df = df.groupBy(*key.parent_columns).agg(
                F.when(all_deleted, F.max(DEPTH)).alias(DEPTH)
            )
        deleted = df.where(F.isnotnull(DEPTH))
        return deleted.select(
            F.struct(*key.parent_columns).alias("_gone"),
            F.col(DEPTH).alias("_parent_depth"),
        )


class _CascadeCycle:
    """Resolves cyclic cascades by treating the rows of all tables in the cycle as nodes of one graph."""

    def __init__(self, marked: Tables, cascade_fks: Sequence[ForeignKey]):
        if invalid_fks := [fk.name for fk in cascade_fks if not fk.to_key]:
            raise ValueError(
                f"Cascades in a circle must refer to keys, unlike {', '.join(invalid_fks)}"
            )
        self._marked = marked
        self._cascades = cascade_fks
        self._identity = {fk.parent: fk.parent_columns for fk in cascade_fks}

    def spread(self) -> dict[str, DataFrame]:
        """Return the tables in the cycle, with ``DEPTH`` propagated to every row reachable from a marked row."""
        edges = union_all(
            self._links(fk).withColumn("lane", F.lit(fk_index))
            for table in self._identity
            for fk_index, fk in enumerate(
                fk for fk in self._cascades if fk.table == table
            )
        )
        nodes = {
            table: self._marked[table].withColumn("_node", self._node(table))
            for table in self._identity
        }
        seeds = union_all(df.select("_node", DEPTH) for df in nodes.values()).where(
            F.isnotnull(DEPTH)
        )
        depths = compute_min_depths(edges, seeds.toDF("node", "depth")).toDF(
            "_node", DEPTH
        )
        return {
            table: df.drop(DEPTH).join(depths, "_node", "left").drop("_node")
            for table, df in nodes.items()
        }

    def _links(self, key: ForeignKey) -> DataFrame:
        child_rows = self._marked[key.table].where(~any_null(key.columns))
        parent_key_exprs = [
            F.col(child).alias(parent) for child, parent in key.column_pairs.items()
        ]
        edges = child_rows.select(
            self._node(key.table).alias("_node"), *parent_key_exprs
        )
        if key.parent_columns != self._identity[key.parent]:
            edges = edges.join(self._marked[key.parent], list(key.parent_columns))
        return edges.select(
            self._node(key.parent).alias("parent"), F.col("_node").alias("node")
        )

    def _node(self, table: str) -> Column:
        """Build a node ID in a schema shared across the cycle: a struct of all tables' keys, null for other tables."""
        fields = [
            (
                F.col(column)
                if name == table
                else F.lit(None).cast(self._marked[name].schema[column].dataType)
            )
            for name, columns in self._identity.items()
            for column in columns
        ]
        return F.struct(
            *(field.alias(f"key_{index}") for index, field in enumerate(fields))
        )


def _topological_table_groups(
    root_table: str, cascade_fks: Sequence[ForeignKey]
) -> list[frozenset[str]]:
    """Return the tables reachable by a delete as strongly connected components, in topological order (parents first)."""

    def find_reachable(table: str) -> set[str]:
        visited = {table}
        while (
            frontier := {fk.table for fk in cascade_fks if fk.parent in visited}
            - visited
        ):
            visited |= frontier
        return visited

    groups = {
        frozenset(
            other for other in find_reachable(table) if table in find_reachable(other)
        )
        for table in find_reachable(root_table)
    }
    return sorted(
        groups, key=lambda group: (-len(find_reachable(min(group))), min(group))
    )
