"""Parameterized SQL queries, run directly or saved under a name.

A query references tables in braces, as in ``SELECT * FROM {employees} WHERE last_name = :last_name``. Parameters
are bound as values, by name (``:name``) or by position (``?``), and are never interpolated into the SQL.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal, InvalidOperation
from string import Formatter

from pyspark.sql import DataFrame, SparkSession


def get_referenced_tables(sql: str) -> set[str]:
    return {name for _, name, _, _ in Formatter().parse(sql) if name}


def run_query(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | Sequence,
) -> DataFrame:
    return spark.sql(
        sql,
        args=dict(parameters) if isinstance(parameters, Mapping) else list(parameters),
        **tables,
    )


def parse_decimal(text: str) -> Decimal:
    """Parse a string parameter as a finite decimal, so that invalid input fails before any rows are read."""
    try:
        number = Decimal(text)
    except InvalidOperation:
        number = Decimal("NaN")
    if not number.is_finite():
        raise ValueError(f"{text!r} is not a number")
    return number


class SavedQueries:
    """A registry of named, reusable SQL queries."""

    def __init__(self):
        self._sql: dict[str, str] = {}

    def save(self, name: str, sql: str) -> None:
        if self._sql.setdefault(name, sql) != sql:
            raise ValueError(f"Another search is already saved as {name!r}")

    def run(
        self,
        spark: SparkSession,
        name: str,
        tables: Mapping[str, DataFrame],
        /,
        **parameters,
    ) -> DataFrame:
        if name not in self._sql:
            raise KeyError(
                f"No search is saved as {name!r}; there are {sorted(self._sql)}"
            )
        return run_query(spark, self._sql[name], tables, parameters)
