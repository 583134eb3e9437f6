"""Incremental constraint validation, with a cost that scales with the change batch rather than the tables.

A table's changes are rows with two structs: ``old`` is null for an insert, and ``new`` is null for a delete. Row-level
rules need only the changes. Unique and foreign key constraints depend only on the row count per key value, and a batch
can change that count only for the values it contains. The stored tables are therefore filtered to those values, and
never fully aggregated or joined with each other. The post-batch tables never have to be computed.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.logic import all_matching_labels, all_of
from tablewright.model.rules import ForeignKey, PrimaryKey, Rule, Unique
from tablewright.operators.joins import union_all
from tablewright.operators.referential import Tables
from tablewright.plans.concurrency import run_concurrently
from tablewright.plans.lineage import Snapshot

VALUE_CHANGED = "NOT _from <=> _to"


@dataclass(frozen=True)
class ChangeBatch:
    """The stored ``tables`` and the ``changes`` to some of them. Persist the changes first, as they are read often."""

    tables: Tables
    changes: Tables

    def verdicts(
        self, table_name: str, rules: Mapping[str, Rule], strict: Collection[str] = ()
    ) -> DataFrame:
        """Return the violations that the batch introduces or resolves in one table.

        The result has the table's columns plus ``rule_name`` and ``is_broken``. A new violation has ``is_broken`` true
        and the row's new values. One that was fixed or deleted has ``is_broken`` false and the old values. Unchanged
        rows can also appear: another row may duplicate or stop duplicating their unique key, or their parent may be
        inserted or deleted. For the rules in ``strict``, a changed row is reported even if its violation is not new.
        """

        def check_key_rule(name: str) -> DataFrame:
            return self._by_value(table_name, rules[name], name in strict).withColumn(
                "rule_name", F.lit(name)
            )

        key_rule_names = [
            name
            for name, rule in rules.items()
            if isinstance(rule, Unique | ForeignKey)
        ]
        row_conditions = {
            name: rule.holds()
            for name, rule in rules.items()
            if name not in key_rule_names
        }
        key_results = run_concurrently(
            self.tables[table_name].sparkSession,
            [partial(check_key_rule, name) for name in key_rule_names],
        )
        results = union_all(
            [self._by_row(table_name, row_conditions, strict), *key_results]
        )
        return results.select("row.*", "rule_name", "is_broken")

    def _changes_of(self, table_name: str) -> DataFrame:
        if table_name in self.changes:
            return self.changes[table_name]
        return (
            self.tables[table_name]
            .limit(0)
            .select(F.struct("*").alias("old"), F.struct("*").alias("new"))
        )

    def _by_row(
        self, table_name: str, conditions: Mapping[str, Column], strict: Collection[str]
    ) -> DataFrame:
        df = self._changes_of(table_name).select(
            F.struct("old", "new").alias("_change")
        )
        for side in ("old", "new"):
            violated_rules = all_matching_labels(
                {
                    name: F.isnotnull(f"_change.{side}") & ~condition
                    for name, condition in conditions.items()
                }
            )
            df = df.select("*", f"_change.{side}.*").select(
                *df.columns, violated_rules.alias(f"_{side}")
            )
        name = F.col("rule_name")
        exploded = df.select(
            "_change.*",
            "_old",
            "_new",
            F.explode(F.array_union("_old", "_new")).alias("rule_name"),
        )
        violation_changes = _filter_violation_changes(
            exploded,
            F.array_contains("_old", name),
            F.array_contains("_new", name),
            name.isin(*strict),
        )
        return violation_changes.select("row", "rule_name", "is_broken")

    def _by_value(
        self, table_name: str, rule: Unique | ForeignKey, is_strict: bool
    ) -> DataFrame:
        key_changes = joined = self._moves(table_name, rule.columns, rule)
        states, any_state_changed = self._states(
            table_name,
            rule,
            key_changes if is_strict else key_changes.where(VALUE_CHANGED),
        )
        for key_col, state_col in (("_from", "_was_bad"), ("_to", "_is_bad")):
            joined = joined.join(
                states.select(F.col("_value").alias(key_col), state_col),
                key_col,
                "left",
            )
        null_is_violation = F.lit(isinstance(rule, PrimaryKey))
        was_violated = F.isnotnull("old") & F.coalesce("_was_bad", null_is_violation)
        is_violated = F.isnotnull("new") & F.coalesce("_is_bad", null_is_violation)
        direct_results = _filter_violation_changes(
            joined, was_violated, is_violated, F.lit(is_strict)
        ).select("row", "is_broken")
        if not any_state_changed:
            return direct_results

        changed_states = states.where("_was_bad != _is_bad").selectExpr(
            "_value", "_is_bad AS is_broken"
        )
        stored_rows = self.tables[table_name].select(
            F.struct("*").alias("row"), _value(rule, rule.columns).alias("_value")
        )
        old_rows = key_changes.selectExpr("old AS row", "_from AS _value")
        indirect_results = stored_rows.join(changed_states, "_value").exceptAll(
            old_rows.join(changed_states, "_value")
        )
        return direct_results.unionByName(indirect_results.drop("_value"))

    def _states(
        self, table_name: str, rule: Unique | ForeignKey, key_changes: DataFrame
    ) -> tuple[DataFrame, bool]:
        """Return ``_was_bad`` and ``_is_bad`` for each key ``_value`` in the batch, and whether any state changed."""
        is_foreign_key = isinstance(rule, ForeignKey)
        key_table, key_columns = (
            (rule.parent, rule.parent_columns)
            if is_foreign_key
            else (table_name, rule.columns)
        )
        count_deltas = (
            self._moves(key_table, key_columns, rule)
            .where(VALUE_CHANGED)
            .selectExpr("stack(2, _from, -1, _to, 1)")
        )
        batch_keys = key_changes.selectExpr(
            "stack(2, _from, 0, _to, 0) AS (_value, _shift)"
        )
        net_deltas = (
            batch_keys.union(count_deltas)
            .dropna()
            .groupBy("_value")
            .agg(F.sum("_shift").alias("_shift"))
        )
        affected_keys = (
            Snapshot(net_deltas, size=F.count("*"))
            if {table_name, key_table} & self.changes.keys()
            else None
        )
        if not affected_keys or not affected_keys.measures["size"]:
            return (
                net_deltas.limit(0).selectExpr(
                    "_value", "false AS _was_bad", "false AS _is_bad"
                ),
                False,
            )

        stored_keys = self.tables[key_table].select(
            _value(rule, key_columns).alias("_value")
        )
        matched_keys = stored_keys.join(affected_keys.rows, "_value", "left_semi")
        key_counts = affected_keys.rows.join(
            matched_keys.groupBy("_value").count(), "_value", "left"
        ).fillna(0, ["count"])
        violation_sql = "= 0" if is_foreign_key else "> 1"
        states = key_counts.selectExpr(
            "_value",
            f"count {violation_sql} AS _was_bad",
            f"count + _shift {violation_sql} AS _is_bad",
        )
        snapshot = Snapshot(states, turned=F.count_if(F.expr("_was_bad != _is_bad")))
        return snapshot.rows, snapshot.measures["turned"] > 0

    def _moves(
        self, table_name: str, columns: Sequence[str], rule: Unique | ForeignKey
    ) -> DataFrame:
        """Return a table's changes, with the old and new value of ``columns`` as ``_from`` and ``_to``."""
        coerced_keys = F.array(
            _value(rule, columns, "old."), _value(rule, columns, "new.")
        )
        return self._changes_of(table_name).withColumns(
            {"_from": coerced_keys[0], "_to": coerced_keys[1]}
        )


def _value(
    rule: Unique | ForeignKey, columns: Sequence[str], prefix: str = ""
) -> Column:
    """Combine ``columns`` into a single key, normalized as the rule compares them. It is null if any column is null."""
    parts = [rule.compared(F.col(f"{prefix}`{name}`")) for name in columns]
    if len(parts) == 1:
        return parts[0]
    fields = (part.alias(f"part_{index}") for index, part in enumerate(parts))
    return F.when(all_of(part.isNotNull() for part in parts), F.struct(*fields))


def _filter_violation_changes(
    changes: DataFrame, was_violated: Column, is_violated: Column, is_strict: Column
) -> DataFrame:
    """Return the changes to report. ``row`` holds the new values if ``is_broken``, and the old values otherwise."""
    reported = changes.where((was_violated != is_violated) | (is_violated & is_strict))
    output_columns = {
        "row": F.when(is_violated, F.col("new")).otherwise(F.col("old")),
        "is_broken": is_violated,
    }
    return reported.withColumns(output_columns)
