"""Process a log incrementally across runs, one calendar day at a time."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.plans.lineage import Snapshot
from tablewright.sources.output import StagedVersion, VersionedOutput

log = logging.getLogger(__name__)


class DailyLogProcessor:
    """Process a log in daily batches up to ``through``, storing each closed day as an output version labelled by date.

    Rows with the same ``id_column`` value are duplicates. Each version must store its day's IDs in a ``row_ids`` table.
    """

    def __init__(
        self,
        output: VersionedOutput,
        rows: DataFrame,
        id_column: str,
        time_column: str,
        through: date | None = None,
    ):
        self._output, self._id_column = output, id_column
        dated_rows = rows.withColumn("day", F.to_date(time_column))
        self._rows = (
            dated_rows if through is None else dated_rows.where(F.col("day") <= through)
        )
        self._closed = {date.fromisoformat(label) for label in output.labels()}

        checksum = F.sum(F.xxhash64(id_column).cast("decimal(20,0)")).cast("string")
        # Safe to collect: there is only one row per calendar day.
        daily_stats = self._rows.groupBy("day").agg(F.count("*"), checksum).collect()
        self._deliveries = {
            day: {"rows": count, "checksum": checksum}
            for day, count, checksum in daily_stats
        }
        self.open_days = sorted(
            day
            for day in self._deliveries
            if not self._closed or day > max(self._closed)
        )
        self.open_rows = (
            self._rows.where(F.col("day") > max(self._closed))
            if self._closed
            else self._rows
        )

    def rows_delivered(self, day: date) -> int:
        return self._deliveries[day]["rows"]

    @contextmanager
    def closing(self, day: date) -> Iterator[StagedVersion]:
        with self._output.drafting(day.isoformat()) as output_version:
            output_version.report["delivered"] = self._deliveries[day]
            yield output_version

    def publish_late_rows(self, table_name: str) -> None:
        """Publish deduplicated late-arriving rows to the ``late`` subdirectory, skipping those already published.

        A closed day is only rescanned if its row count or checksum has changed since it was closed.
        """
        past_days = self._deliveries.keys() - set(self.open_days)
        versions = {
            day: self._output.edition(day.isoformat())
            for day in past_days & self._closed
        }
        unchanged_days = {
            day
            for day, version in versions.items()
            if version.report["delivered"] == self._deliveries[day]
        }
        if past_days == unchanged_days:
            return
        late_output = VersionedOutput(
            self._rows.sparkSession, f"{self._output.folder}/late"
        )
        new_rows = self._rows.where(
            F.col("day").isin(*(past_days - unchanged_days))
        ).drop("day")
        processed_ids = self._output.read_across(
            "row_ids", [versions[day] for day in versions.keys() - unchanged_days]
        )
        for published in (processed_ids, late_output.read_across(table_name)):
            new_rows = (
                new_rows
                if published is None
                else new_rows.join(published, self._id_column, "left_anti")
            )
        late_snapshot = Snapshot(new_rows.distinct(), late_rows=F.count("*"))
        if late_snapshot.measures["late_rows"]:
            late_output.publish(
                {table_name: late_snapshot.rows}, **late_snapshot.measures
            )
            log.warning(
                "%s rows came after their day's close; see %s",
                late_snapshot.measures["late_rows"],
                late_output.folder,
            )
