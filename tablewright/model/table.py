"""Declarative specification of a table's schema and constraints."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from tablewright.model.rules import Check, ForeignKey, Rule, max_length


@dataclass(frozen=True)
class TableSpec:
    """A table's name, its columns with their SQL types, and its constraints.

    ``key`` is the only trusted constraint: the source guarantees that it is unique and non-null.
    All other constraints are expectations, validated by ``operators.constraints``.
    ``defaults`` holds the default SQL expressions for columns omitted from an insert.
    ``growing`` lists the numeric columns that jobs may widen on output, since updates can overflow the declared type.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    rules: Mapping[str, Rule] = field(default_factory=dict)
    growing: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The DDL schema string. All columns are nullable so that rows violating a constraint can still be read."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def declaration(self) -> str:
        """The column definitions for ``CREATE TABLE``, including length limits and ``NOT NULL``."""
        return ", ".join(self._declare(name) for name in self.columns)

    @property
    def length_rules(self) -> dict[str, Check]:
        return {
            f"{name}_length": max_length(name, limit)
            for name, limit in self.lengths.items()
        }

    @property
    def foreign_keys(self) -> dict[str, ForeignKey]:
        return {
            name: rule
            for name, rule in self.rules.items()
            if isinstance(rule, ForeignKey)
        }

    def with_types(self, sql_types: Mapping[str, str]) -> TableSpec:
        """Return a copy of this spec with the given column types overridden."""
        return replace(self, columns={**self.columns, **sql_types})

    def requiring(self, columns: Iterable[str]) -> TableSpec:
        """Return a copy of this spec with additional required columns."""
        required_columns = {*self.required, *columns}
        return replace(
            self,
            required=tuple(name for name in self.columns if name in required_columns),
        )

    def _declare(self, name: str) -> str:
        sql_type = (
            f"varchar({self.lengths[name]})"
            if name in self.lengths
            else self.columns[name]
        )
        not_null = " NOT NULL" if name in self.required else ""
        default = f" DEFAULT {self.defaults[name]}" if name in self.defaults else ""
        return f"{name} {sql_type}{not_null}{default}"
