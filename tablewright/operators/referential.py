"""Shared helpers for propagating deletes and key updates through foreign keys.

Both operations are atomic: they first compute their full effect on all tables, and change nothing if it is blocked.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.logic import is_true
from tablewright.model.rules import ForeignKey

Tables = Mapping[str, DataFrame]

# Flags rows in which a foreign key was set to null.
CLEARED = "_cleared"


@dataclass(frozen=True)
class CascadeResult:
    """The result of a delete or key update.

    ``marked`` holds every row of every table, with the operation's marker columns. ``proposed`` holds the tables as
    they would be after the operation. ``blockers`` maps each rejection reason to the violating rows.
    """

    original: Tables
    marked: Tables
    proposed: Tables
    blockers: Tables

    @cached_property
    def refused(self) -> bool:
        return any(not df.isEmpty() for df in self.blockers.values())

    @property
    def tables(self) -> Tables:
        """The proposed tables, or the original tables if the operation is blocked."""
        return self.original if self.refused else self.proposed


def clear_reference(
    df: DataFrame, foreign_key: ForeignKey, condition: Column
) -> DataFrame:
    """Set the foreign key columns to null, and ``CLEARED`` to true, on rows that match ``condition``."""
    should_clear = is_true(condition)
    updates = {name: F.when(~should_clear, F.col(name)) for name in foreign_key.columns}
    return df.withColumns(updates | {CLEARED: F.col(CLEARED) | should_clear})
