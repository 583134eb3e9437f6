"""Merge changes into the employees table using last-write-wins semantics, without version checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.jobs.changes.log import (
    ENTITY_COLUMNS,
    MERGE,
    REMOVE,
    ROW_OPS,
    read_changes,
    read_editable_employees,
)
from tablewright.model.rules import fits_type, required
from tablewright.model.staff import (
    DEPARTMENTS,
    EMPLOYEE_CHANGES,
    EMPLOYEES,
    ENTITY_FIELDS,
    JOBS,
)
from tablewright.operators import merges
from tablewright.operators.constraints import checked_write
from tablewright.operators.joins import semi_join
from tablewright.plans.lineage import materialize, store
from tablewright.sources.buckets import BucketSpec, union_bucketed
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import conform_to_schema, read_table, read_tables

STORAGE_RULES = {
    "required": required(*EMPLOYEES.required),
    **EMPLOYEES.length_rules,
    "salary_fits": fits_type("salary", EMPLOYEES.columns["salary"]),
    **EMPLOYEES.rules,
}


@job
def employee_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest edit per employee ID, overwriting all entity fields of existing rows.

    Publishes ``employees`` as a bucketed table so the next upsert only shuffles the edits. Returns every employee
    with the action taken.
    """
    edits = read_changes(spark, input_dir, MERGE).select("change_id", *ENTITY_COLUMNS)
    latest_edits = merges.latest_per_key(edits, EMPLOYEES.key, "change_id")
    employees = read_editable_employees(spark, input_dir, by_bucket=True)
    bucket_spec = BucketSpec.for_merging(employees, edits, EMPLOYEES.key)
    merged = materialize(
        merges.upsert(
            employees,
            latest_edits,
            EMPLOYEES.key,
            EMPLOYEES.defaults,
            "action",
            bucket_spec.count,
        )
    )
    VersionedOutput(spark, output_dir).publish(
        {"employees": merged.drop("action")}, {"employees": bucket_spec}
    )
    return merged.select(*ENTITY_COLUMNS, "department_id", "action")


@job
def employee_change_flush(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: int | None = None,
) -> DataFrame:
    """Apply the latest insert, update or delete per employee, up to change ID ``cutoff`` (inclusive) if given.

    Publishes ``employees`` and ``employees_removed`` with each row's ``last_change_id``, and reports the maximum as
    ``applied_through``. Later runs with the same output directory resume from these tables and compare each change
    with its target row's ``last_change_id``. As a result, late-arriving changes are still applied, an older change
    cannot undo a newer delete, and reinserting an ID restores the columns that the change log does not include.
    """
    output = VersionedOutput(spark, output_dir)
    if previous_version := output.latest():
        applied_through = previous_version.report["applied_through"]
        if None not in (cutoff, applied_through) and cutoff < applied_through:
            raise ValueError(
                f"Changes through {applied_through} are already applied, which is past the cutoff"
            )
        tombstones = previous_version.read("employees_removed").withColumn(
            "removed", F.lit(True)
        )
        target = union_bucketed(
            previous_version.read("employees").withColumn("removed", F.lit(False)),
            tombstones,
        )
    else:
        initial_metadata = {
            "last_change_id": F.lit(None).cast("bigint"),
            "removed": F.lit(False),
        }
        target = read_editable_employees(spark, input_dir, by_bucket=True).withColumns(
            initial_metadata
        )

    changes = read_changes(spark, input_dir, *ROW_OPS)
    if cutoff is not None:
        changes = changes.where(F.col("change_id") <= cutoff)
    updates = changes.selectExpr(
        *ENTITY_COLUMNS, "change_id AS last_change_id", f"op = '{REMOVE}' AS removed"
    )
    bucket_spec = BucketSpec.for_merging(target, updates, EMPLOYEES.key)
    merged = merges.upsert_if_newer(
        target,
        updates,
        EMPLOYEES.key,
        "last_change_id",
        EMPLOYEES.defaults,
        bucket_spec.count,
    )
    materialized = materialize(merged)
    conditions = {"employees": "NOT removed", "employees_removed": "removed"}
    tables = {
        name: materialized.where(condition).drop("removed")
        for name, condition in conditions.items()
    }
    max_change_id = materialized.agg(F.max("last_change_id")).first()[0]
    output_version = output.publish(
        tables, dict.fromkeys(tables, bucket_spec), applied_through=max_change_id
    )
    return output_version.read("employees").select(*ENTITY_COLUMNS, "last_change_id")


@job
def employee_checked_flush(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log as a single transaction, rolling back if it introduces a constraint violation.

    Checks the table's constraints: required values, lengths, salary type and sign, email uniqueness and foreign keys.
    Only employees in the change log, and those who share an email with them or report to them, are validated.
    Publishes ``employees`` and ``violations``, reports whether the transaction ``committed``, and returns the violations.
    """
    tables = read_tables(spark, input_dir, EMPLOYEES, JOBS, DEPARTMENTS)
    target = read_editable_employees(spark, input_dir)
    change_log = read_changes(spark, input_dir, *ROW_OPS)
    change_images = compute_change_images(target, change_log)
    employees, violations = checked_write(
        tables,
        EMPLOYEES,
        apply_change_log(target, change_log),
        STORAGE_RULES,
        change_images,
    )
    results = {
        "employees": conform_to_schema(employees, dict(tables[EMPLOYEES.name].dtypes)),
        "violations": violations,
    }
    VersionedOutput(spark, output_dir).publish(results, committed=violations.isEmpty())
    return violations


@job
def employee_protected_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each existing employee's latest edit, skipping edits from units of work where the employee is read-only.

    Publishes ``employees``. Returns every employee with the number of skipped edits.
    """
    edits = (
        read_changes(spark, input_dir, MERGE)
        .select("change_id", "unit_id", *ENTITY_COLUMNS)
        .distinct()
    )
    read_only_keys = (
        read_table(spark, input_dir, EMPLOYEE_CHANGES)
        .where("read_only")
        .select("unit_id", "employee_id")
    )
    employees = read_editable_employees(spark, input_dir)
    merged = materialize(
        merges.merge_unprotected(
            employees, edits, read_only_keys, EMPLOYEES.key, "change_id"
        )
    )
    VersionedOutput(spark, output_dir).publish({"employees": merged.drop("skipped")})
    return merged.select(*ENTITY_COLUMNS, "skipped")


@job
def compare_employee_snapshots(
    spark: SparkSession, input_dir: str, *, newer_dir: str
) -> DataFrame:
    """Return the employees inserted, updated or deleted between the snapshots in ``input_dir`` and ``newer_dir``."""
    return diff_employees(
        read_table(spark, input_dir, EMPLOYEES), read_table(spark, newer_dir, EMPLOYEES)
    )


@job
def employee_copy_refresh(spark: SparkSession, input_dir: str) -> DataFrame:
    """Discard unsaved edits by reloading each row from the stored table, flagging rows that differ or are missing."""
    edits = (
        read_changes(spark, input_dir, MERGE)
        .where("employee_id IS NOT NULL")
        .select("change_id", *ENTITY_COLUMNS)
    )
    employees = read_table(spark, input_dir, EMPLOYEES)
    return merges.refresh_copies(
        edits.distinct(), employees, EMPLOYEES.key, ENTITY_FIELDS
    )


def diff_employees(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per employee that differs between snapshots, with the changed entity fields and both salaries."""
    return merges.snapshot_diff(old, new, EMPLOYEES.key, ENTITY_FIELDS).selectExpr(
        "employee_id",
        "change_type",
        "array_join(changed_columns, ',') AS changed_columns",
        "old.salary AS old_salary",
        "new.salary AS new_salary",
    )


def compute_change_images(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` row images of each changed employee. Only keys in ``changes`` are compared."""
    affected = store(
        semi_join(
            employees,
            store(changes.select(*EMPLOYEES.key).distinct()),
            EMPLOYEES.key,
            unique=True,
        )
    )
    value_columns = affected.drop(*EMPLOYEES.key).columns
    return merges.snapshot_diff(
        affected, apply_change_log(affected, changes), EMPLOYEES.key, value_columns
    ).select("old", "new")


def apply_change_log(employees: DataFrame, changes: DataFrame, **options) -> DataFrame:
    """Apply inserts, updates and deletes to ``employees``. ``options`` are passed to ``merges.apply_changes``."""
    change_rows = changes.select(*ENTITY_COLUMNS, "op", "change_id")
    is_delete = F.col("op") == REMOVE
    return merges.apply_changes(
        employees,
        change_rows,
        EMPLOYEES.key,
        "change_id",
        is_delete,
        EMPLOYEES.defaults,
        **options,
    )
