"""Jobs that validate and insert new employees."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import get_current_date
from tablewright.functions.logic import all_matching_labels
from tablewright.jobs import job
from tablewright.jobs.changes.log import (
    ENTITY_COLUMNS,
    PERSIST,
    read_changes,
    read_editable_employees,
)
from tablewright.model.rules import Unique, required
from tablewright.model.staff import (
    EMAIL_UNIQUE,
    EMPLOYEE_JOB_FK,
    EMPLOYEES,
    ENTITY_FIELDS,
    JOBS,
    REQUIRED_FIELDS,
    SALARY_POSITIVE,
)
from tablewright.operators import dml
from tablewright.operators.constraints import (
    violates_any,
    has_violations,
    checked_insert,
    flag_violations,
)
from tablewright.plans.lineage import materialize
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import read_tables

APRIL_HIRE_DATE = date(2024, 4, 1)

HIRING_RULES = {
    "required": required("last_name", "job_id"),
    "job": EMPLOYEE_JOB_FK,
    "salary": SALARY_POSITIVE,
}

INSERT_RULES = {
    "email": EMAIL_UNIQUE,
    "job": EMPLOYEE_JOB_FK,
    "key": Unique(EMPLOYEES.key),
    "required": required(*REQUIRED_FIELDS),
    "salary": SALARY_POSITIVE,
}


@job
def hire_new_employees(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``hire_employees`` for the April 2024 intake, with a fixed run date so that the result is reproducible."""
    return hire_employees(spark, input_dir, output_dir, run_date=APRIL_HIRE_DATE)


@job
def hire_employees(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None
) -> DataFrame:
    """Insert valid new employees that have no id, assigning sequential ids above the current maximum in log order.

    A missing hire date becomes the run date, by default today, and a missing email is derived from the new id.
    Publishes ``employees`` with the hires appended and ``requests_refused``. Returns the hires.
    """
    employees = read_editable_employees(spark, input_dir)
    requests = (
        read_changes(spark, input_dir, PERSIST).where("employee_id IS NULL").distinct()
    )
    flagged_requests = materialize(
        flag_violations(requests, HIRING_RULES, read_tables(spark, input_dir, JOBS))
    )
    valid_requests = flagged_requests.where(~has_violations()).select(
        "change_id", *ENTITY_FIELDS
    )
    hires = dml.assign_ids(
        valid_requests, "employee_id", ["change_id"], employees
    ).withColumns(
        {
            "hire_date": F.coalesce(
                "hire_date", F.lit(run_date or get_current_date(spark))
            ),
            "email": F.coalesce("email", F.concat(F.lit("emp"), "employee_id")),
            "version": F.expr(EMPLOYEES.defaults["version"]).cast("smallint"),
        }
    )
    VersionedOutput(spark, output_dir).publish(
        {
            "employees": dml.insert(employees, hires.drop("change_id")),
            "requests_refused": flagged_requests.where(has_violations()),
        }
    )
    return hires.select("employee_id", "change_id", *ENTITY_FIELDS, "version")


@job
def employee_checked_insert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new employees with explicit ids, rejecting a whole transaction if any of its rows violates a constraint.

    Publishes ``employees`` and ``candidates_refused``, all rows of the rejected transactions. Returns a validation
    summary per transaction.
    """
    new_rows = read_changes(spark, input_dir, PERSIST).where("employee_id IS NOT NULL")
    result = checked_insert(
        read_editable_employees(spark, input_dir),
        new_rows.select("change_id", "unit_id", *ENTITY_COLUMNS).distinct(),
        unit="unit_id",
        rules=INSERT_RULES,
        parents=read_tables(spark, input_dir, JOBS),
        defaults=EMPLOYEES.defaults,
    )
    rejected_rows = result.candidates.where("refused").drop("refused")
    VersionedOutput(spark, output_dir).publish(
        {"employees": result.table, "candidates_refused": rejected_rows}
    )

    violated_rules = all_matching_labels(
        {name: F.bool_or(violates_any(name)) for name in sorted(INSERT_RULES)}
    )
    return result.candidates.groupBy("unit_id").agg(
        F.count("*").alias("candidates"),
        F.count_if(has_violations()).alias("bad_rows"),
        F.when(F.bool_or(has_violations()), F.array_join(violated_rules, ",")).alias(
            "reasons"
        ),
        (~F.bool_or(has_violations())).alias("committed"),
    )
