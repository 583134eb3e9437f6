"""Table-level constraint validation. Reports every rule that a row violates, not just the first."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.logic import (
    all_matching_labels,
    any_null,
    first_matching_label,
)
from tablewright.model.rules import (
    ReferentialAction,
    ForeignKey,
    PrimaryKey,
    Rule,
    Unique,
)
from tablewright.model.table import TableSpec
from tablewright.operators import dml
from tablewright.operators.incremental import ChangeBatch
from tablewright.operators.joins import flag_matching, semi_join, anti_join
from tablewright.operators.merges import snapshot_diff
from tablewright.plans.lineage import materialize, store

BROKEN_RULES = "broken_rules"


def flag_violations(
    df: DataFrame,
    rules: Mapping[str, Rule],
    parents: Mapping[str, DataFrame] | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that each row violates, in the order given.

    ``parents`` holds the tables referenced by foreign keys. If the rows will be appended to a ``stored`` table,
    uniqueness is also checked against it, looking up only the incoming values. All rows that share a duplicate value
    violate the unique constraint.
    """
    flagged, violations = df, {}
    for index, (name, rule) in enumerate(rules.items()):
        match_flag = f"_found_{index}"
        if isinstance(rule, ForeignKey):
            parent_keys = _select_comparison_keys(
                parents[rule.parent], rule, rule.parent_columns
            )
            flagged = _flag_values(
                flagged,
                rule,
                parent_keys,
                match_flag,
                unique=rule.to_key and not rule.folded,
            )
            violations[name] = ~(any_null(rule.columns) | F.col(match_flag))
        elif isinstance(rule, Unique):
            keys = _select_comparison_keys(df, rule, rule.columns)
            if stored is not None:
                existing_keys = _select_comparison_keys(stored, rule, rule.columns)
                incoming_keys = store(keys.distinct())
                keys = keys.union(
                    semi_join(existing_keys, incoming_keys, rule.columns, unique=True)
                )
            flagged = _flag_values(
                flagged,
                rule,
                find_key_violations(keys, replace(rule, folded=False)),
                match_flag,
            )
            violations[name] = (
                F.col(match_flag) | any_null(rule.columns)
                if isinstance(rule, PrimaryKey)
                else F.col(match_flag)
            )
        else:
            violations[name] = ~rule.holds()
    return flagged.select(
        *df.columns, all_matching_labels(violations).alias(BROKEN_RULES)
    )


def has_violations() -> Column:
    return F.size(BROKEN_RULES) > 0


def violates_any(*rule_names: str) -> Column:
    """Return whether a flagged row violates any of the named rules."""
    return F.arrays_overlap(BROKEN_RULES, F.lit(list(rule_names)).cast("array<string>"))


def count_violations(
    flagged: DataFrame, table_name: str, rule_names: Iterable[str]
) -> DataFrame:
    """Count ``violations`` in flagged rows per ``table_name`` and ``rule_name``, including zero counts."""
    counts = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(violates_any(name)).alias("violations"),
        )
        for name in rule_names
    ]
    totals = flagged.agg(F.array(*counts).alias("counts"))
    return totals.select(F.lit(table_name).alias("table_name"), F.inline("counts"))


def find_key_violations(df: DataFrame, rule: Unique) -> DataFrame:
    """Return the keys that violate the rule, each with its ``row_count`` and ``problem``: 'null_key' or 'duplicate'."""
    has_null = any_null(rule.columns)
    if not isinstance(rule, PrimaryKey):
        df = df.where(~has_null)
    violation_type = first_matching_label(
        {"null_key": has_null, "duplicate": F.col("row_count") > 1}
    )
    key_exprs = (rule.compared(F.col(name)).alias(name) for name in rule.columns)
    key_counts = df.groupBy(*key_exprs).agg(F.count("*").alias("row_count"))
    return key_counts.withColumn("problem", violation_type).where("problem IS NOT NULL")


def find_orphans(tables: Mapping[str, DataFrame], foreign_key: ForeignKey) -> DataFrame:
    """Return the child rows that reference a missing parent."""
    child_rows = tables[foreign_key.table].where(~any_null(foreign_key.columns))
    parent_keys = _select_comparison_keys(
        tables[foreign_key.parent], foreign_key, foreign_key.parent_columns
    )
    if foreign_key.folded:
        return (
            _flag_values(child_rows, foreign_key, parent_keys, "_found")
            .where("NOT _found")
            .drop("_found")
        )
    return anti_join(
        child_rows, parent_keys, foreign_key.columns, unique=foreign_key.to_key
    )


def assess_not_null_columns(
    df: DataFrame, columns: Sequence[str], foreign_keys: Iterable[ForeignKey] = ()
) -> DataFrame:
    """Check whether each column can be made NOT NULL, returning ``column_name``, ``null_rows`` and ``verdict``.

    The verdict is 'set_null_target' if a foreign key's SET NULL action targets it, else 'has_nulls' or 'allowed'.
    """
    set_null_fks = [
        fk
        for fk in foreign_keys
        if ReferentialAction.SET_NULL in (fk.on_delete, fk.on_update)
    ]
    set_null_columns = [name for fk in set_null_fks for name in fk.columns]
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("null_rows"),
        )
        for name in columns
    ]
    rejection_reasons = {
        "set_null_target": F.col("column_name").isin(set_null_columns),
        "has_nulls": F.col("null_rows") > 0,
    }
    null_counts = df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))
    return null_counts.withColumn(
        "verdict", first_matching_label(rejection_reasons, otherwise="allowed")
    )


@dataclass(frozen=True)
class CheckedInsertResult:
    """The ``table`` after a checked insert, and the ``candidates`` with ``broken_rules`` and ``refused`` columns."""

    table: DataFrame
    candidates: DataFrame


def checked_insert(
    table: DataFrame,
    candidates: DataFrame,
    unit: str,
    rules: Mapping[str, Rule],
    parents: Mapping[str, DataFrame] | None = None,
    defaults: Mapping[str, str] | None = None,
) -> CheckedInsertResult:
    """Insert candidates atomically per transaction (the ``unit`` column), rejecting any transaction with a violation."""
    flagged = materialize(flag_violations(candidates, rules, parents, stored=table))
    checked = flag_matching(flagged, flagged.where(has_violations()), unit, "refused")
    accepted = checked.where("NOT refused").select(
        *(name for name in candidates.columns if name in table.columns)
    )
    return CheckedInsertResult(dml.insert(table, accepted, defaults), checked)


def checked_write(
    tables: Mapping[str, DataFrame],
    spec: TableSpec,
    proposed: DataFrame,
    rules: Mapping[str, Rule],
    changes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Commit or roll back a change to a keyed table: return ``proposed`` if it adds no violations, else the original.

    Also returns the new violations as key columns and ``rule_name``. Pre-existing violations are allowed, and only
    rows that the change can affect are validated. Pass ``changes`` (``old`` and ``new`` rows) to skip the snapshot
    diff; ``proposed`` is then not computed unless it is committed.
    """
    current = tables[spec.name]
    if changes is None:
        changes = snapshot_diff(
            current,
            proposed,
            spec.key,
            [name for name in current.columns if name not in spec.key],
        )
    check_results = ChangeBatch(
        tables, {spec.name: store(changes.select("old", "new"))}
    ).verdicts(spec.name, rules)
    new_violations = materialize(
        check_results.where("is_broken").select(*spec.key, "rule_name")
    )
    return (proposed if new_violations.isEmpty() else current), new_violations


def _select_comparison_keys(
    df: DataFrame, rule: Unique | ForeignKey, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns``, normalized for comparison and aliased to the rule's column names."""
    return df.select(
        *(
            rule.compared(F.col(name)).alias(alias)
            for name, alias in zip(columns, rule.columns)
        )
    )


def _flag_values(
    df: DataFrame,
    rule: Unique | ForeignKey,
    lookup_keys: DataFrame,
    flag: str,
    unique: bool = False,
) -> DataFrame:
    if not rule.folded:
        return flag_matching(df, lookup_keys, rule.columns, flag, unique)
    join_keys = {f"_compared_{name}": name for name in rule.columns}
    normalized = df.withColumns(
        {alias: rule.compared(F.col(name)) for alias, name in join_keys.items()}
    )
    return flag_matching(normalized, lookup_keys, join_keys, flag, unique).drop(
        *join_keys
    )
