"""A replica of the employees table that reflects only committed transactions (units of work)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.jobs.changes.log import (
    COMMIT,
    ENTITY_COLUMNS,
    RAISE,
    REMOVE,
    ROW_OPS,
    read_editable_employees,
)
from tablewright.model.staff import (
    EMPLOYEE_CHANGES,
    EMPLOYEES,
    ENTITY_FIELDS,
    UNIT_ENDINGS,
)
from tablewright.operators import dml
from tablewright.operators.joins import union_all
from tablewright.operators.merges import latest_per_key
from tablewright.plans.lineage import store, temporary_snapshots
from tablewright.plans.skew import prepare_for_skew_join
from tablewright.sources.output import StagedVersion, VersionedOutput
from tablewright.sources.tables import literal_table, stream_table
from tablewright.streaming.live_table import LiveTable
from tablewright.streaming.runner import run_available_now

CHANGE_COLUMNS = ("change_id", "unit_id", "op", *ENTITY_COLUMNS, "salary_delta")
RAISED_SALARY_TYPE = "decimal(28,2)"
COMMIT_ORDER = ("ended_at", "unit_id", "change_id")


@job
def stream_committed_replica(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None
) -> DataFrame:
    """Maintain the employees table from a stream of changes and a stream of commit and rollback events.

    A change is buffered until its transaction commits and discarded on rollback. Committed changes are applied in
    commit order, even if they are late, out of order or duplicated. Each batch publishes its updates to ``employees``,
    pending changes as ``changes_waiting``, and their counts per transaction as ``units_waiting``. A later run with the
    same output folder resumes from there. Returns the current employees, each with its last modifying transaction.
    """
    replica = Replica(
        VersionedOutput(spark, output_dir),
        read_editable_employees(spark, input_dir, RAISED_SALARY_TYPE),
    )
    changes = stream_table(spark, input_dir, EMPLOYEE_CHANGES, files_per_batch)
    outcomes = stream_table(spark, input_dir, UNIT_ENDINGS, files_per_batch)
    run_available_now(
        union_all([changes.select(*CHANGE_COLUMNS), outcomes]),
        replica.output,
        replica.take_batch,
    )
    return replica.read()


class Replica:
    """The replica and its state, stored in the output versions so that both commit atomically with each batch.

    A late update can fall between salary raises that were already applied. A journal therefore keeps each employee's
    latest full row and subsequent raises, and is replayed to recompute the employees affected by a batch. Entries
    before that row can no longer affect the result.
    """

    def __init__(self, output: VersionedOutput, stored: DataFrame):
        self.output = output
        empty_outcomes = literal_table(stored.sparkSession, UNIT_ENDINGS.columns, [])
        empty_changes = literal_table(
            stored.sparkSession, EMPLOYEE_CHANGES.columns, []
        ).select(*CHANGE_COLUMNS)
        entries = union_all(
            [
                empty_changes,
                empty_outcomes.select("ended_at"),
                stored.select(*ENTITY_COLUMNS),
            ]
        )
        initial_df = stored.selectExpr(
            *ENTITY_COLUMNS,
            "bigint(NULL) AS last_unit_id",
            "false AS removed",
            "0L AS edition_no",
        )
        self._endings = LiveTable(
            output, "endings", empty_outcomes, lambda df: df.distinct()
        )
        self._journal = LiveTable(output, "journal", entries, _compact_entries)
        keep_latest = partial(latest_per_key, key=EMPLOYEES.key, sequence="edition_no")
        self._employees = LiveTable(output, "employees", initial_df, keep_latest)

    def read(self) -> DataFrame:
        """Return the employees as of the latest version."""
        return self._employees.read().where("NOT removed").drop("removed", "edition_no")

    def take_batch(self, batch_df: DataFrame, version: StagedVersion) -> None:
        """Apply a batch, shuffling only new and pending changes. Past outcomes and entries are scanned for their keys."""
        previous = self.output.latest()
        version_number = previous.report["edition_no"] + 1 if previous else 1
        with temporary_snapshots():
            incoming = store(batch_df)
            outcomes = incoming.where("change_id IS NULL").select(*UNIT_ENDINGS.columns)
            pending = incoming.where("change_id IS NOT NULL").select(*CHANGE_COLUMNS)
            pending = (
                pending.union(previous.read("changes_waiting")) if previous else pending
            )
            known_outcomes = (
                self._endings.parts_for(pending.select("unit_id"))
                .union(outcomes)
                .distinct()
            )
            with_outcomes = store(
                pending.distinct().join(
                    prepare_for_skew_join(known_outcomes, ["unit_id"]),
                    "unit_id",
                    "left",
                )
            )

            has_effect = F.col("op").isin(*ROW_OPS) | (
                F.col("op") == RAISE
            ) & F.isnotnull("salary_delta")
            committed = with_outcomes.where(
                (F.col("ending") == COMMIT) & F.isnotnull("employee_id") & has_effect
            )
            entries = dml.insert(
                self._journal.initial.limit(0), committed.drop("ending")
            )
            updates = _replay(
                self._journal.parts_for(entries.select("employee_id")).unionByName(
                    entries
                )
            )
            still_pending = with_outcomes.where("ending IS NULL").select(
                *CHANGE_COLUMNS
            )
            version.write(
                **self._endings.staged(version, outcomes),
                **self._journal.staged(version, entries),
                **self._employees.staged(
                    version,
                    updates.withColumn(
                        "edition_no", F.lit(version_number).cast("bigint")
                    ),
                ),
                changes_waiting=still_pending,
                units_waiting=still_pending.groupBy("unit_id").agg(
                    F.count("*").alias("changes")
                ),
            )
        version.report.update(
            edition_no=version_number, units_waiting=version.row_count("units_waiting")
        )


def _compact_entries(entries: DataFrame) -> DataFrame:
    """Keep each employee's latest full row or delete, plus deduplicated later raises. Initial rows precede all changes."""
    commit_order = F.struct(*COMMIT_ORDER)
    latest = (
        entries.where(~F.col("op").eqNullSafe(RAISE))
        .groupBy("employee_id")
        .agg(F.max(commit_order).alias("latest"))
    )
    joined = entries.join(
        prepare_for_skew_join(latest, ["employee_id"]), "employee_id", "left"
    )
    return (
        joined.where(F.isnull("latest") | (commit_order >= F.col("latest")))
        .select(*entries.columns)
        .distinct()
    )


def _replay(entries: DataFrame) -> DataFrame:
    """Replay journal entries into one row per employee. Raises apply only to an existing, non-null salary."""
    is_raise = F.col("op").eqNullSafe(RAISE)
    is_removed = F.col("op").eqNullSafe(REMOVE).alias("removed")
    row_struct = F.struct(
        *ENTITY_FIELDS, F.col("unit_id").alias("last_unit_id"), is_removed
    )
    aggregated = (
        _compact_entries(entries)
        .groupBy("employee_id")
        .agg(
            F.max(F.when(~is_raise, row_struct)).alias("row"),
            F.sum(F.when(is_raise, F.col("salary_delta"))).alias("raised_by"),
            F.max_by("unit_id", F.struct(*COMMIT_ORDER)).alias("raised_in"),
        )
    )
    employees = aggregated.where("row IS NOT NULL").select(
        "employee_id", "row.*", "raised_by", "raised_in"
    )
    assignments = {
        "salary": F.expr("salary + raised_by"),
        "last_unit_id": F.col("raised_in"),
    }
    return dml.update(employees, assignments, assignments["salary"].isNotNull()).drop(
        "raised_by", "raised_in"
    )
