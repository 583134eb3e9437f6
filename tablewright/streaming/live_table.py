"""A keyed merge-on-read table for streams, whose write cost scales with the update size rather than the table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewright.operators.joins import semi_join
from tablewright.plans.lineage import store
from tablewright.sources.output import StagedVersion, OutputVersion, VersionedOutput


@dataclass(frozen=True)
class LiveTable:
    """A table stored as per-batch deltas, with a full snapshot in the first and every ``rewrite_every``-th version.

    ``combine`` merges existing rows and updates, which share a schema and may be in any order, into the current rows.
    """

    output: VersionedOutput
    name: str
    initial: DataFrame
    combine: Callable[[DataFrame], DataFrame]
    rewrite_every: int = 16

    def read(self) -> DataFrame:
        """Return the table as of the latest version."""
        versions = self._parts()
        return (
            self.combine(self._rows(versions))
            if len(versions) > 1
            else self._rows(versions)
        )

    def parts_for(self, keys: DataFrame) -> DataFrame:
        """Return the unmerged snapshot and delta rows for the given keys."""
        return semi_join(
            self._rows(self._parts()), store(keys.distinct()), keys.columns, unique=True
        )

    def update(
        self, version: StagedVersion, updates: DataFrame, **other_tables: DataFrame
    ) -> None:
        """Write a batch's updates to its staged version, along with any other tables."""
        version.write(**self.staged(version, updates), **other_tables)

    def staged(
        self, version: StagedVersion, updates: DataFrame
    ) -> dict[str, DataFrame]:
        """Return the delta or snapshot to write, keyed by table name. Snapshots are flagged in the version's report."""
        versions = self._parts()
        if not versions or len(versions) >= self.rewrite_every:
            updates = self._rows(versions).unionByName(updates)
            version.report[self._whole_flag] = True
        return {self.name: self.combine(updates)}

    @property
    def _whole_flag(self) -> str:
        return f"{self.name}_is_whole"

    def _parts(self) -> list[OutputVersion]:
        """Return the versions from the newest back to the latest full snapshot, inclusive."""
        versions = []
        for label in reversed(self.output.labels()):
            versions.append(self.output.edition(label))
            if versions[-1].report.get(self._whole_flag):
                break
        return versions

    def _rows(self, versions: list[OutputVersion]) -> DataFrame:
        return (
            self.output.read_across(self.name, versions) if versions else self.initial
        )
