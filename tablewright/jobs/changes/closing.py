"""Daily close: incrementally apply the change log to produce daily employee snapshots."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.jobs.changes.log import (
    ENTITY_COLUMNS,
    RAISE,
    ROW_OPS,
    read_editable_employees,
)
from tablewright.jobs.changes.merging import apply_change_log
from tablewright.jobs.changes.payroll import MONEY_TYPE
from tablewright.jobs.daily import DailyLogProcessor
from tablewright.model.staff import EMPLOYEE_CHANGES, EMPLOYEES
from tablewright.plans.lineage import Snapshot
from tablewright.sources.buckets import BucketSpec
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import conform_to_schema, literal_table, read_table

REPORT_COLUMNS = {
    "close_day": "date",
    "department_id": "bigint",
    "headcount": "bigint",
    "payroll": "decimal(28,2)",
    "joiners": "bigint",
    "leavers": "bigint",
}


@job
def staff_daily_close(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    through: date | None = None
) -> DataFrame:
    """Apply each calendar day's changes to the previous day's employee snapshot, up to ``through`` if given.

    Each employee's latest insert, update or delete of the day is applied, and then the day's raises are added. Each day
    is published as its own output version, labelled with the date: ``employees``, which other jobs can use as input,
    and the ``department_report``. A later run with the same output directory resumes at the first unprocessed day, and
    publishes late-arriving changes for processed days as ``changes_late`` under ``<output>/late``.
    Returns the reports for all processed days: headcount, payroll, joiners and leavers by department.

    The published employees are bucketed by id, so from the second day on only the day's changes are shuffled.
    """
    output = VersionedOutput(spark, output_dir)
    latest_version = output.latest()
    employees = read_editable_employees(
        spark,
        latest_version.folder if latest_version else input_dir,
        MONEY_TYPE,
        by_bucket=True,
    )
    processor = DailyLogProcessor(
        output,
        read_table(spark, input_dir, EMPLOYEE_CHANGES),
        "change_id",
        "changed_at",
        through,
    )
    processor.publish_late_rows("changes_late")
    pending_changes = processor.open_rows.select(
        "change_id", "op", *ENTITY_COLUMNS, "salary_delta", "day"
    ).distinct()
    changes_by_day = Snapshot(
        pending_changes.hint("rebalance", "day"), partition_by="day"
    )

    for day in processor.open_days:
        changes = changes_by_day.rows.where(F.col("day") == day)
        raises = changes.where(F.col("op") == RAISE).selectExpr(
            "employee_id", "salary_delta AS salary"
        )
        bucket_spec = BucketSpec.for_merging(employees, changes, EMPLOYEES.key)
        row_changes = changes.where(F.col("op").isin(*ROW_OPS))
        updated_employees = apply_change_log(
            employees, row_changes, increments=raises, buckets=bucket_spec.count
        )
        with processor.closing(day) as output_version:
            output_version.write(
                {"employees": bucket_spec},
                employees=updated_employees,
                row_ids=changes.select("change_id"),
            )
            previous_employees, employees = employees, output_version.read("employees")
            output_version.write(
                department_report=_build_report(previous_employees, employees, day)
            )

    reports = output.read_across("department_report")
    return literal_table(spark, REPORT_COLUMNS, []) if reports is None else reports


def _build_report(
    previous_employees: DataFrame, employees: DataFrame, day: date
) -> DataFrame:
    """Compute per-department metrics from two consecutive employee snapshots.

    Changes never move an employee to another department, so ``department_id`` can come from either snapshot.
    """
    joined = previous_employees.alias("old").join(
        employees.alias("new"), F.expr("old.employee_id = new.employee_id"), "full"
    )
    metrics = joined.groupBy(
        F.expr("coalesce(new.department_id, old.department_id) AS department_id")
    ).agg(
        F.expr("count(new.employee_id) AS headcount"),
        F.expr("coalesce(sum(new.salary), 0) AS payroll"),
        F.expr("count_if(old.employee_id IS NULL) AS joiners"),
        F.expr("count_if(new.employee_id IS NULL) AS leavers"),
    )
    return conform_to_schema(
        metrics.withColumn("close_day", F.lit(day)), REPORT_COLUMNS
    )
