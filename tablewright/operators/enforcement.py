"""Inserts, updates and deletes on related tables, with constraint enforcement.

A statement's effect on all tables is planned first, including referential actions. Only changed rows are materialized
and validated (see ``incremental``). If any row would violate a rule, the statement is rejected and no table is written.

As with NOT VALID constraints in a database, existing violations are tolerated: a rule is enforced on a row if the
statement inserts the row, assigns one of the rule's columns in it, or makes it violate a rule it previously satisfied.
Conditions and values are evaluated for validation and again for the write, so they must be deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.logic import all_matching_labels
from tablewright.model.rules import ReferentialAction, ForeignKey, Rule
from tablewright.model.table import TableSpec
from tablewright.operators.deletes import DEPTH, delete_rows
from tablewright.operators.dml import Selection, flag_selected
from tablewright.operators.incremental import ChangeBatch
from tablewright.operators.joins import semi_join, union_all
from tablewright.operators.referential import Tables
from tablewright.operators.rekeys import BEFORE, cascade_updates, unchanged
from tablewright.plans.concurrency import Result, run_concurrently
from tablewright.plans.lineage import Snapshot, temporary_snapshots

# Marker column on directly written rows: lists a ``<column>_fits`` rule for each value that fails its column's cast.
UNFIT = "_unfit"


class _Plan(NamedTuple):
    """All ``marked`` rows of the tables that may change, and the ``blockers`` whose references prevent an update."""

    marked: Tables
    blockers: Tables


class _ChangeStats(NamedTuple):
    """A statement's planned effect on one table: row counts, and the columns that are ``altered`` in any row."""

    inserted: int = 0
    updated: int = 0
    deleted: int = 0
    unfit: int = 0
    altered: Sequence[str] = ()


@dataclass(frozen=True)
class Insert:
    """Append rows by column name. An omitted column gets its default."""

    table: str
    rows: DataFrame

    def plan(
        self, tables: Tables, spec: TableSpec, foreign_keys: Sequence[ForeignKey]
    ) -> _Plan:
        target_df = tables[self.table]
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in target_df.schema
        ]
        values = {name: F.expr(default) for name, default in spec.defaults.items()}
        values |= {name: F.col("_given")[name] for name in self.rows.columns}
        inserted_df = _assign(
            self.rows.select(F.struct("*").alias("_given"), *null_columns),
            values,
            F.lit(True),
        ).drop("_given")
        return _Plan(
            {self.table: union_all([unchanged(tables)[self.table], inserted_df])}, {}
        )


@dataclass(frozen=True)
class Update:
    """Set columns on the selected rows. All assignments are evaluated against the pre-update row."""

    table: str
    assignments: Mapping[str, Column]
    where: Selection = None

    def plan(
        self, tables: Tables, spec: TableSpec, foreign_keys: Sequence[ForeignKey]
    ) -> _Plan:
        baseline = unchanged(tables)
        flagged_df = flag_selected(baseline[self.table], self.where, "_selected")
        updated_df = _assign(flagged_df, self.assignments, F.col("_selected"))
        effect = cascade_updates(
            tables,
            baseline | {self.table: updated_df},
            self.table,
            self.assignments,
            foreign_keys,
        )
        marked = {
            name: df for name, df in effect.marked.items() if df is not baseline[name]
        }
        # Foreign key validation finds the other blockers, but misses those whose key is reassigned to another parent.
        reassigned_key_blockers = {
            fk.name: semi_join(
                effect.blockers[fk.name], effect.proposed[fk.parent], fk.column_pairs
            )
            for fk in foreign_keys
            if fk.name in effect.blockers
        }
        return _Plan(marked, reassigned_key_blockers)


@dataclass(frozen=True)
class Delete:
    table: str
    where: Selection = None

    def plan(
        self, tables: Tables, spec: TableSpec, foreign_keys: Sequence[ForeignKey]
    ) -> _Plan:
        propagating_fks = [
            fk for fk in foreign_keys if fk.on_delete is not ReferentialAction.RESTRICT
        ]
        delete_targets, cascade_fks = {self.table}, [
            fk for fk in propagating_fks if fk.on_delete is ReferentialAction.CASCADE
        ]
        while (
            new_targets := {
                fk.table for fk in cascade_fks if fk.parent in delete_targets
            }
            - delete_targets
        ):
            delete_targets |= new_targets
        affected_tables = delete_targets | {
            fk.table for fk in propagating_fks if fk.parent in delete_targets
        }
        effect = delete_rows(unchanged(tables), self.table, self.where, propagating_fks)
        return _Plan(
            {name: df for name, df in effect.marked.items() if name in affected_tables},
            {},
        )


Statement = Insert | Update | Delete


class TableCounts(NamedTuple):
    """Counts for one table: rows that would violate a rule, rows actually changed, and rows after the statement."""

    violations: int
    inserted: int
    updated: int
    deleted: int
    rows_after: int


@dataclass(frozen=True)
class StatementResult:
    """A statement's outcome. ``offending`` holds the proposed rows that caused a rejection, with the ``rule_name``."""

    counts: Mapping[str, TableCounts]
    offending: Tables

    @property
    def applied(self) -> bool:
        return not self.offending


class EnforcedTables:
    """Tables that enforce their specs' ``rules`` over a sequence of statements. The inputs are never modified."""

    def __init__(self, tables: Tables, specs: Sequence[TableSpec]):
        self.tables = dict(tables)
        self._specs = {spec.name: spec for spec in specs}
        self._foreign_keys = [fk for spec in specs for fk in spec.foreign_keys.values()]
        self._spark = next(iter(tables.values())).sparkSession
        self._sizes = self._for_each(tables, lambda name: tables[name].count())
        self._versions: dict[str, Snapshot] = {}

    def execute(self, statement: Statement) -> StatementResult:
        """Apply a statement and all its referential actions, or reject it without changing any table."""
        with temporary_snapshots():
            plan = statement.plan(
                self.tables, self._specs[statement.table], self._foreign_keys
            )
            marked = {
                name: _with_marker_columns(df) for name, df in plan.marked.items()
            }
            changes = self._for_each(
                marked,
                lambda name: _snapshot_changes(marked[name], self.tables[name].columns),
            )
            batch = ChangeBatch(
                self.tables, {name: snapshot.rows for name, snapshot in changes.items()}
            )
            stats = dict.fromkeys(self.tables, _ChangeStats())
            stats |= {
                name: _ChangeStats(**snapshot.measures)
                for name, snapshot in changes.items()
            }
            check_results = self._for_each(
                self.tables,
                partial(self._offending, statement, batch, stats, plan.blockers),
            )
            violations = {
                name: snapshot
                for name, snapshot in check_results.items()
                if snapshot and snapshot.measures["size"]
            }
            return (
                self._refuse(violations) if violations else self._apply(marked, stats)
            )

    def _offending(
        self,
        statement: Statement,
        batch: ChangeBatch,
        stats: Mapping[str, _ChangeStats],
        blockers: Tables,
        table: str,
    ) -> Snapshot | None:
        spec, violation_dfs = self._specs[table], []
        assignments = (
            statement.assignments
            if isinstance(statement, Update) and statement.table == table
            else {}
        )
        strict_rules = [
            name
            for name, rule in spec.rules.items()
            if _columns_overlap(rule.columns, assignments)
        ]
        rules = {
            name: rule
            for name, rule in spec.rules.items()
            if name in strict_rules or _may_violate(rule, table, stats)
        }
        if rules:
            violation_dfs.append(
                batch.verdicts(table, rules, strict_rules)
                .where("is_broken")
                .drop("is_broken")
            )
        if stats[table].unfit:
            violation_dfs.append(
                batch.changes[table].select(
                    "new.*", F.explode(UNFIT).alias("rule_name")
                )
            )
        for name, fk in spec.foreign_keys.items():
            if fk.name in blockers:
                violation_dfs.append(
                    blockers[fk.name].withColumn("rule_name", F.lit(name))
                )
        return (
            Snapshot(union_all(violation_dfs), size=F.count("*"))
            if violation_dfs
            else None
        )

    def _refuse(self, violations: Mapping[str, Snapshot]) -> StatementResult:
        for snapshot in violations.values():
            snapshot.outlive_block()
        violation_counts = self._for_each(
            violations, lambda name: _count_violating_rows(violations[name].rows)
        )
        counts = {
            name: TableCounts(violation_counts.get(name, 0), 0, 0, 0, size)
            for name, size in self._sizes.items()
        }
        return StatementResult(
            counts, {name: snapshot.rows for name, snapshot in violations.items()}
        )

    def _apply(
        self, marked: Tables, stats: Mapping[str, _ChangeStats]
    ) -> StatementResult:
        def rewrite_table(name: str) -> Snapshot:
            return Snapshot(
                marked[name].where(F.isnull(DEPTH)).select(*self.tables[name].columns)
            )

        counts = {
            name: TableCounts(
                0, inserted, updated, deleted, self._sizes[name] + inserted - deleted
            )
            for name, (inserted, updated, deleted, *_) in stats.items()
        }
        changed_tables = [
            name
            for name, count in counts.items()
            if count.inserted or count.updated or count.deleted
        ]
        for name, version in self._for_each(changed_tables, rewrite_table).items():
            version.outlive_block()
            if name in self._versions:
                self._versions[name].discard()
            self._versions[name], self.tables[name], self._sizes[name] = (
                version,
                version.rows,
                counts[name].rows_after,
            )
        return StatementResult(counts, {})

    def _for_each(
        self, names: Collection[str], action: Callable[[str], Result]
    ) -> dict[str, Result]:
        return dict(
            zip(
                names,
                run_concurrently(
                    self._spark, [partial(action, name) for name in names]
                ),
                strict=True,
            )
        )


def _assign(
    df: DataFrame, values: Mapping[str, Column], condition: Column
) -> DataFrame:
    """Assign values, cast to their columns' types. A failed cast yields null and is recorded in ``UNFIT``."""
    if unknown_columns := values.keys() - set(df.columns):
        raise ValueError(
            f"The table has no column {', '.join(sorted(unknown_columns))}"
        )
    cast_values = {
        name: value.try_cast(df.schema[name].dataType) for name, value in values.items()
    }
    cast_failures = all_matching_labels(
        {
            f"{name}_fits": cast_values[name].isNull() & value.isNotNull()
            for name, value in values.items()
        }
    )
    assignments = {
        name: F.when(condition, value).otherwise(F.col(name))
        for name, value in cast_values.items()
    }
    return df.withColumns(assignments | {UNFIT: F.when(condition, cast_failures)})


def _with_marker_columns(df: DataFrame) -> DataFrame:
    null_markers = {
        DEPTH: F.lit(None).cast("int"),
        UNFIT: F.lit(None).cast("array<string>"),
    }
    return df.withColumns(
        {
            name: marker
            for name, marker in null_markers.items()
            if name not in df.columns
        }
    )


def _snapshot_changes(marked_df: DataFrame, columns: Sequence[str]) -> Snapshot:
    """Snapshot the written, modified or deleted rows as ``old`` and ``new`` structs."""
    is_unchanged = F.isnotnull(BEFORE) & F.expr(
        " AND ".join(f"{BEFORE}.`{name}` <=> `{name}`" for name in columns)
    )
    affected_df = marked_df.where(
        F.isnotnull(UNFIT) | F.isnotnull(DEPTH) | ~is_unchanged
    )
    return Snapshot(
        affected_df.select(
            F.col(BEFORE).alias("old"),
            F.when(F.isnull(DEPTH), F.struct(*columns)).alias("new"),
            UNFIT,
        ),
        inserted=F.count_if(F.isnull("old")),
        updated=F.count_if(F.expr("old != new")),
        deleted=F.count_if(F.isnull("new")),
        unfit=F.count_if(F.size(UNFIT) > 0),
        altered=all_matching_labels(
            {
                name: F.expr(f"any(old != new AND NOT old.`{name}` <=> new.`{name}`)")
                for name in columns
            }
        ),
    )


def _may_violate(rule: Rule, table: str, stats: Mapping[str, _ChangeStats]) -> bool:
    """Return whether a row could newly violate a rule. Cascading or nulling a foreign key cannot orphan a row."""
    if stats[table].inserted or _columns_overlap(rule.columns, stats[table].altered):
        return True
    if not isinstance(rule, ForeignKey):
        return False
    parent_stats = stats[rule.parent]
    events = [
        (rule.on_delete, parent_stats.deleted),
        (rule.on_update, _columns_overlap(rule.parent_columns, parent_stats.altered)),
    ]
    return any(
        action is ReferentialAction.RESTRICT and triggered
        for action, triggered in events
    )


def _columns_overlap(columns: Collection[str], other_columns: Collection[str]) -> bool:
    return bool(
        {name.lower() for name in columns} & {name.lower() for name in other_columns}
    )


def _count_violating_rows(violations_df: DataFrame) -> int:
    """Count violating rows, including duplicates. A row that violates several rules counts once."""
    columns = violations_df.drop("rule_name").columns
    rule_counts_df = violations_df.groupBy(
        F.struct(*columns).alias("row"), "rule_name"
    ).count()
    return (
        rule_counts_df.groupBy("row")
        .agg(F.max("count").alias("copies"))
        .agg(F.sum("copies"))
        .first()[0]
    )
