"""Bulk inserts, updates and deletes. Each returns a new DataFrame; nothing is changed in place.

A statement affects only the rows for which its condition is true, and every assignment reads the pre-update values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.logic import is_true
from tablewright.operators.joins import flag_matching, union_all
from tablewright.operators.ordering import number_rows

# A statement's target rows: a predicate, a DataFrame of keys using the table's column names, or None for all rows.
Selection = Column | DataFrame | None

ID_RANGE = range(-(2**63), 2**63)


def flag_selected(table: DataFrame, where: Selection, flag: str) -> DataFrame:
    if isinstance(where, DataFrame):
        return flag_matching(table, where, where.columns, flag)
    return table.withColumn(flag, F.lit(True) if where is None else is_true(where))


def widen_columns(table: DataFrame, **sql_types: str) -> DataFrame:
    """Widen each named column to also hold the given SQL type. Columns that are already wide enough are unchanged."""
    return table.withColumns(
        {
            name: F.coalesce(name, F.lit(None).cast(sql_type))
            for name, sql_type in sql_types.items()
        }
    )


def insert(
    table: DataFrame, new_rows: DataFrame, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Append rows by column name. Omitted columns get their default expression or null; explicit nulls are preserved."""
    if unknown_columns := set(new_rows.columns) - set(table.columns):
        raise ValueError(
            f"The table has no column {', '.join(sorted(unknown_columns))}"
        )
    value_exprs = dict(defaults or {}) | {
        name: f"`{name}`" for name in new_rows.columns
    }
    cast_exprs = [
        f"CAST({value_exprs.get(name, 'NULL')} AS {sql_type}) AS `{name}`"
        for name, sql_type in table.dtypes
    ]
    return table.union(new_rows.selectExpr(*cast_exprs))


def insert_by_position(
    table: DataFrame, new_rows: DataFrame, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Append rows, mapping their columns to the table's leading columns by position rather than by name."""
    return insert(
        table, new_rows.toDF(*table.columns[: len(new_rows.columns)]), defaults
    )


def update(
    table: DataFrame,
    assignments: Mapping[str, Column],
    where: Selection = None,
    flag: str | None = None,
) -> DataFrame:
    """Update columns on the selected rows, optionally marking those rows in a ``flag`` column.

    Values are cast to the column's type: decimals are rounded to its scale using HALF_UP, and overflow raises an error.
    """
    updated = _assign(
        flag_selected(table, where, "_selected"), assignments, "_selected"
    )
    return (
        updated.withColumnRenamed("_selected", flag)
        if flag
        else updated.drop("_selected")
    )


def delete(table: DataFrame, where: Selection = None) -> DataFrame:
    """Return the table without the selected rows. See ``operators.deletes`` for deletes with foreign key actions."""
    return (
        flag_selected(table, where, "_selected")
        .where("NOT _selected")
        .drop("_selected")
    )


def assign_ids(
    df: DataFrame, id_column: str, order: Sequence[str], table: DataFrame
) -> DataFrame:
    """Assign consecutive IDs in the given order, starting after the maximum ID in ``table``, or at 1 if it has none."""
    max_id = table.agg(F.zeroifnull(F.max(id_column))).scalar()
    return (
        number_rows(df, order, "_number")
        .withColumn(id_column, max_id + F.col("_number"))
        .drop("_number")
    )


def allocate_unused_ids(
    ids: DataFrame, new_column: str, used_id_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Map each distinct non-null ID to a new ID that is in none of the single-column ``used_id_dfs``.

    ``used_id_dfs`` must include the old IDs. New IDs go above the maximum, or below the minimum if that could overflow.
    """
    used_ids = union_all(df.toDF("id") for df in used_id_dfs)
    min_id, max_id, id_count = used_ids.agg(
        F.zeroifnull(F.min("id")), F.zeroifnull(F.max("id")), F.count("id")
    ).first()
    offset = F.col(new_column)
    new_id = max_id + offset if max_id + id_count in ID_RANGE else min_id - offset
    return number_rows(ids.dropna().distinct(), ids.columns, new_column).withColumn(
        new_column, new_id
    )


@dataclass(frozen=True)
class DmlScript:
    """A sequence of DML statements on one table, with an affected-row count for each.

    Rows are soft-deleted and each statement flags the rows it matched, so a single pass over the data computes the
    counts for all statements.
    """

    _tracked: DataFrame
    _columns: tuple[str, ...]
    _statements: int = 0

    @classmethod
    def on(cls, table: DataFrame) -> DmlScript:
        return cls(table.withColumn("_present", F.lit(True)), tuple(table.columns))

    @property
    def table(self) -> DataFrame:
        """The table with all statements so far applied."""
        return self._tracked.where("_present").select(*self._columns)

    def insert(
        self, new_rows: DataFrame, defaults: Mapping[str, str] | None = None
    ) -> DmlScript:
        flags = {"_present": "true", "_selected": "true"}
        existing = self._tracked.withColumn("_selected", F.lit(False))
        return self._then(insert(existing, new_rows, {**(defaults or {}), **flags}))

    def update(
        self, assignments: Mapping[str, Column], where: Selection = None
    ) -> DmlScript:
        return self._then(_assign(self._select(where), assignments, "_selected"))

    def delete(self, where: Selection = None) -> DmlScript:
        return self._then(
            self._select(where).withColumn(
                "_present", F.expr("_present AND NOT _selected")
            )
        )

    def row_counts(self) -> DataFrame:
        """Return ``affected_rows`` (matched or inserted) and ``rows_after`` (table size) per ``statement_no``."""
        counts = [
            F.struct(
                F.lit(statement_no).alias("statement_no"),
                F.count_if(f"_selected_{statement_no}").alias("affected_rows"),
                F.count_if(f"_present_{statement_no}").alias("rows_after"),
            )
            for statement_no in range(1, self._statements + 1)
        ]
        return self._tracked.agg(F.array(*counts).alias("counts")).select(
            F.inline("counts")
        )

    def _select(self, where: Selection) -> DataFrame:
        selected = flag_selected(self._tracked, where, "_selected")
        return selected.withColumn("_selected", F.expr("_present AND _selected"))

    def _then(self, tracked: DataFrame) -> DmlScript:
        statement_no = self._statements + 1
        flagged = tracked.withColumns(
            {
                f"{flag}_{statement_no}": F.col(flag)
                for flag in ("_selected", "_present")
            }
        )
        return DmlScript(flagged.drop("_selected"), self._columns, statement_no)


def _assign(df: DataFrame, assignments: Mapping[str, Column], flag: str) -> DataFrame:
    return df.withColumns(
        {
            name: F.when(F.col(flag), value.cast(df.schema[name].dataType)).otherwise(
                F.col(name)
            )
            for name, value in assignments.items()
        }
    )
