"""Apply edits with optimistic locking: an edit must match the row's current version, which prevents lost updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.logic import first_matching_label, is_true
from tablewright.jobs import job
from tablewright.jobs.changes.log import (
    ENTITY_COLUMNS,
    MERGE,
    REMOVE,
    read_changes,
    read_editable_employees,
)
from tablewright.model.rules import required
from tablewright.model.staff import (
    DEPARTMENTS,
    EMPLOYEE_JOB_FK,
    EMPLOYEES,
    ENTITY_FIELDS,
    JOB_HISTORY,
    JOBS,
    REQUIRED_FIELDS,
    SALARY_POSITIVE,
)
from tablewright.operators import merges
from tablewright.operators.conflicts import (
    check_transaction_versions,
    check_edit_versions,
)
from tablewright.operators.constraints import (
    BROKEN_RULES,
    has_violations,
    flag_violations,
)
from tablewright.operators.joins import flag_matching, union_all
from tablewright.plans.lineage import materialize
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import read_table, read_tables

EDIT_RULES = {
    "required": required(*REQUIRED_FIELDS),
    "job": EMPLOYEE_JOB_FK,
    "salary": SALARY_POSITIVE,
}


@job
def employee_versioned_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply edits in change log order if they match the row's current version, incrementing the version each time.

    Publishes ``employees`` and ``changes_rejected``. Returns each edit's status and the resulting version and salary.
    """
    employees = read_editable_employees(spark, input_dir)
    edits = _read_edits(spark, input_dir)
    validated = materialize(
        check_edit_versions(employees, edits, EMPLOYEES.key, "change_id", "version")
    )
    applied = validated.where("status = 'applied'")
    latest_rows = merges.latest_per_key(
        _to_saved_rows(applied), EMPLOYEES.key, "version"
    )
    VersionedOutput(spark, output_dir).publish(
        {
            "employees": merges.upsert(employees, latest_rows, EMPLOYEES.key),
            "changes_rejected": validated.where("status != 'applied'"),
        }
    )

    salary_by_version = union_all([employees, _to_saved_rows(applied)]).selectExpr(
        "employee_id", "version AS version_after", "salary AS salary_after"
    )
    join_condition = F.expr(
        "edit.employee_id = held.employee_id AND edit.version_after <=> held.version_after"
    )
    joined = validated.alias("edit").join(
        salary_by_version.alias("held"), join_condition, "left"
    )
    return joined.select(
        "change_id", "edit.employee_id", "status", "edit.version_after", "salary_after"
    )


@job
def employee_unit_commit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Commit each unit of work atomically: a version conflict rolls back all edits in the unit.

    Publishes ``employees`` and ``units_rejected`` (all edits from failed units). Returns each edit's status.
    """
    employees = read_editable_employees(spark, input_dir)
    edits = _read_edits(spark, input_dir).distinct()
    validated = check_transaction_versions(
        employees, edits, EMPLOYEES.key, "change_id", "version", "unit_id"
    )
    VersionedOutput(spark, output_dir).publish(
        {
            "employees": merges.upsert(
                employees,
                _to_saved_rows(validated.where("status = 'committed'")),
                EMPLOYEES.key,
            ),
            "units_rejected": validated.where("status != 'committed'").drop(
                "version_after"
            ),
        }
    )
    return validated.select(
        "change_id", "unit_id", "employee_id", "status", "version_after"
    )


@job
def employee_edit_commit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and commit the latest edit or delete for each existing employee.

    A no-op edit is 'unchanged'. A change with a version mismatch is 'stale', an edit that violates a constraint is
    'invalid', and a delete of an employee who is still referenced is 'blocked'. All other changes are applied.
    Publishes ``employees`` and ``changes_rejected``. Returns the outcomes.
    """
    employees = read_editable_employees(spark, input_dir)
    changes = read_changes(spark, input_dir, MERGE, REMOVE).select(
        "change_id", "op", "version", *ENTITY_COLUMNS
    )
    latest_changes = merges.latest_per_key(changes, EMPLOYEES.key, "change_id")
    joined = latest_changes.join(
        merges.nest_rows(employees, EMPLOYEES.key, "stored"), "employee_id"
    )
    joined = flag_matching(
        joined,
        _read_referenced_employee_ids(spark, input_dir),
        "employee_id",
        "is_referred_to",
    )
    flagged = flag_violations(joined, EDIT_RULES, read_tables(spark, input_dir, JOBS))

    is_edit = F.col("op") == MERGE
    outcome_conditions = {
        "unchanged": is_edit
        & merges.null_safe_equal("edited", "stored", ENTITY_FIELDS),
        "stale": ~is_true(F.col("version") == F.col("stored.version")),
        "invalid": is_edit & has_violations(),
        "updated": is_edit,
        "blocked": F.col("is_referred_to"),
    }
    validated = materialize(
        flagged.withColumn("edited", F.struct(*ENTITY_FIELDS))
        .withColumn("outcome", first_matching_label(outcome_conditions, "deleted"))
        .selectExpr(
            *changes.columns,
            "outcome",
            f"IF(outcome = 'invalid', {BROKEN_RULES}, NULL) AS {BROKEN_RULES}",
            "CASE outcome WHEN 'updated' THEN stored.version + 1 WHEN 'deleted' THEN NULL ELSE stored.version END"
            " AS version_after",
            "CASE outcome WHEN 'updated' THEN salary WHEN 'deleted' THEN NULL ELSE stored.salary END AS salary_after",
        )
    )

    accepted = _to_saved_rows(
        validated.where("outcome IN ('updated', 'deleted')"), "change_id", "op"
    )
    VersionedOutput(spark, output_dir).publish(
        {
            "employees": merges.apply_changes(
                employees, accepted, EMPLOYEES.key, "change_id", removal=~is_edit
            ),
            "changes_rejected": validated.where(
                "outcome IN ('stale', 'invalid', 'blocked')"
            ),
        }
    )
    return validated.select(
        "employee_id", "change_id", "outcome", "version_after", "salary_after"
    )


def _read_edits(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_changes(spark, input_dir, MERGE).select(
        "change_id", "unit_id", "version", *ENTITY_COLUMNS
    )


def _to_saved_rows(accepted_edits: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert accepted edits to employee rows with their new version."""
    return accepted_edits.select(
        *ENTITY_COLUMNS, F.col("version_after").alias("version"), *extra_columns
    )


def _read_referenced_employee_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the IDs of employees who manage a department or another employee, or who have job history."""
    references = [
        read_table(spark, input_dir, DEPARTMENTS).select("manager_id"),
        read_table(spark, input_dir, EMPLOYEES)
        .where("manager_id != employee_id")
        .select("manager_id"),
        read_table(spark, input_dir, JOB_HISTORY).select("employee_id"),
    ]
    return union_all(ids.toDF("employee_id") for ids in references)
