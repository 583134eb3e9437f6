"""Streaming change data capture (CDC) for the employees table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.jobs.changes.log import (
    ENTITY_COLUMNS,
    REMOVE,
    ROW_OPS,
    read_editable_employees,
)
from tablewright.model.staff import EMPLOYEE_CHANGES, EMPLOYEES
from tablewright.operators.merges import latest_per_key
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import stream_table
from tablewright.streaming.live_table import LiveTable
from tablewright.streaming.runner import run_available_now


@job
def stream_employee_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply each employee's latest change by change id, tolerating late, out-of-order and duplicate changes.

    Each batch publishes its updates to ``employees``. A deleted employee remains as a tombstone, flagged ``removed``,
    so that an older change arriving later cannot restore the row. Returns the current employees.
    """
    output = VersionedOutput(spark, output_dir)
    default_metadata = ["CAST(NULL AS bigint) AS last_change_id", "false AS removed"]
    initial_df = read_editable_employees(spark, input_dir).selectExpr(
        *ENTITY_COLUMNS, *default_metadata
    )
    # Wrap the id in a struct so that the initial rows' null id sorts below every change instead of being ignored.
    keep_latest = partial(
        latest_per_key, key=EMPLOYEES.key, sequence=F.struct("last_change_id")
    )
    employees = LiveTable(output, "employees", initial_df, keep_latest)

    changes = stream_table(spark, input_dir, EMPLOYEE_CHANGES, files_per_batch).where(
        F.col("op").isin(*ROW_OPS)
    )
    updates = changes.selectExpr(
        *ENTITY_COLUMNS, "change_id AS last_change_id", f"op = '{REMOVE}' AS removed"
    )
    run_available_now(
        updates, output, lambda batch_df, version: employees.update(version, batch_df)
    )
    return employees.read().where("NOT removed").drop("removed")
