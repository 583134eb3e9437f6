"""Constraint types that a table can declare."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.text import normalize_text


@dataclass(frozen=True)
class Check:
    """A row-level SQL check constraint. Only a false result is a violation; a null result passes."""

    condition: str

    @property
    def columns(self) -> tuple[str, ...]:
        """All word tokens in the condition, a superset of the columns it references."""
        return tuple(
            token.strip("`").lower()
            for token in re.findall(r"`[^`]+`|\w+", self.condition)
        )

    def holds(self) -> Column:
        return F.expr(self.condition)


@dataclass(frozen=True)
class OneOf:
    """Restricts a column to the listed values or null."""

    column: str
    values: tuple

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.column,)

    def holds(self) -> Column:
        return F.col(self.column).isin(*self.values)


@dataclass(frozen=True, kw_only=True)
class _MatchingRule:
    """Base class for rules that compare values. If ``folded`` is set, case, accents and trailing spaces are ignored."""

    folded: bool = False

    def compared(self, value: Column) -> Column:
        return normalize_text(value.cast("string")) if self.folded else value


@dataclass(frozen=True)
class Unique(_MatchingRule):
    """A unique constraint on ``columns``. Keys that contain a null are exempt."""

    columns: tuple[str, ...]


@dataclass(frozen=True)
class PrimaryKey(Unique):
    """A unique constraint whose columns must also be non-null."""


class ReferentialAction(Enum):
    """The action applied to a child row when its parent is deleted or the parent key is updated."""

    RESTRICT = "restrict"
    CASCADE = "cascade"
    SET_NULL = "set_null"


@dataclass(frozen=True)
class ForeignKey(_MatchingRule):
    """Columns of ``table`` that must reference a row of ``parent``. Keys that contain a null are exempt.

    ``to_key`` declares that ``parent_columns`` are unique in the parent, which avoids grouping by them.
    """

    table: str
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]
    to_key: bool = False
    on_delete: ReferentialAction = ReferentialAction.RESTRICT
    on_update: ReferentialAction = ReferentialAction.RESTRICT

    def __post_init__(self):
        if self.folded and {self.on_delete, self.on_update} != {
            ReferentialAction.RESTRICT
        }:
            raise ValueError(
                "Referential actions follow exact values, so a folded reference can only restrict"
            )

    @property
    def name(self) -> str:
        return "_".join((self.table, *self.columns))

    @property
    def column_pairs(self) -> dict[str, str]:
        return dict(zip(self.columns, self.parent_columns, strict=True))

    def when_deleted(self, action: ReferentialAction) -> ForeignKey:
        return replace(self, on_delete=action)

    def when_updated(self, action: ReferentialAction) -> ForeignKey:
        return replace(self, on_update=action)


Rule = Check | OneOf | Unique | ForeignKey


def required(*columns: str) -> Check:
    """Require all the columns to be non-null. Empty strings are allowed."""
    return Check(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def max_length(column: str, limit: int) -> Check:
    """Require a string of at most ``limit`` code points, including padding."""
    return Check(f"length(`{column}`) <= {limit}")


def unsigned(column: str, bits: int | None = None) -> Check:
    """Require a non-negative number that fits the bit width, if given: 0 to 4294967295 for ``bits=32``."""
    return Check(
        f"`{column}` >= 0"
        if bits is None
        else f"`{column}` BETWEEN 0 AND {2**bits - 1}"
    )


def fits_type(column: str, sql_type: str) -> Check:
    """Require a value that can be cast to ``sql_type``, such as ``decimal(8,2)`` or ``smallint``."""
    return Check(
        f"`{column}` IS NULL OR try_cast(`{column}` AS {sql_type}) IS NOT NULL"
    )
