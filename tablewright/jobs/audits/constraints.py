"""Jobs that report the rows and values that violate constraints."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.jobs.changes.log import MERGE, PERSIST, read_changes
from tablewright.jobs.loading.staff import read_staff_tables
from tablewright.model.bank import (
    ACCOUNTS,
    TRANSFER_DESTINATION,
    TRANSFER_SOURCE,
    TRANSFERS,
)
from tablewright.model.rules import (
    ReferentialAction,
    Check,
    PrimaryKey,
    Unique,
    max_length,
    required,
    unsigned,
)
from tablewright.model.school import (
    MOVIES,
    RATING_MOVIE_FK,
    RATING_STUDENT_FK,
    RATINGS,
    STUDENT_LINKS,
    STUDENTS,
)
from tablewright.model.staff import (
    DEPARTMENT_HEAD,
    DEPARTMENTS,
    EMAIL_UNIQUE,
    EMPLOYEE_DEPARTMENT_FK,
    EMPLOYEE_JOB_FK,
    EMPLOYEE_MANAGER_FK,
    EMPLOYEES,
    JOBS,
    REQUIRED_FIELDS,
    STAFF_TABLES,
)
from tablewright.operators import constraints
from tablewright.operators.joins import union_all
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import read_table, read_tables

# Validation rules for incoming employee rows, keyed by "<column>.<rule>".
INCOMING_ROW_RULES = {
    **{f"{column}.required": required(column) for column in REQUIRED_FIELDS},
    **{
        f"{column}.too_long": max_length(column, limit)
        for column, limit in EMPLOYEES.lengths.items()
    },
    "job_id.not_allowed": EMPLOYEE_JOB_FK,
    "salary.out_of_range": Check("salary > 0 AND salary < 1000000"),
    "employee_id.out_of_range": unsigned("employee_id"),
    "version.out_of_range": unsigned("version"),
    "salary.job_floor": Check("job_id != 'SW_DEV' OR salary > 5000"),
}

PROPOSED_KEYS = (
    (MOVIES, PrimaryKey(("movie_id",))),
    (STUDENTS, PrimaryKey(("student_id",))),
    (RATINGS, PrimaryKey(("reviewer_id", "movie_id"))),
    (EMPLOYEES, EMAIL_UNIQUE),
    (DEPARTMENTS, Unique(("manager_id",))),
)

CHECKED_FOREIGN_KEYS = {
    "rating_movie": RATING_MOVIE_FK,
    "rating_reviewer": RATING_STUDENT_FK,
    "transfer_from": TRANSFER_SOURCE,
    "transfer_to": TRANSFER_DESTINATION,
    "employee_manager": EMPLOYEE_MANAGER_FK,
    "department_head": DEPARTMENT_HEAD,
}

# A relaxed employees spec whose job and department foreign keys use ON DELETE SET NULL.
RELAXED_EMPLOYEES = replace(
    EMPLOYEES,
    required=EMPLOYEES.key,
    rules={
        key.name: key.when_deleted(ReferentialAction.SET_NULL)
        for key in (EMPLOYEE_JOB_FK, EMPLOYEE_DEPARTMENT_FK)
    },
)
PROPOSED_NOT_NULL_COLUMNS = (
    (RELAXED_EMPLOYEES, ("email", "job_id", "salary", "department_id")),
    (RATINGS, ("stars", "rating_date")),
    (STUDENT_LINKS, ("kind",)),
)


@job
def hr_constraint_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the rows that violate each constraint in the staff database, including constraints with no violations.

    Publishes ``<table>_violations``: the invalid rows, each with all the constraints it violates.
    """
    tables = read_staff_tables(spark, input_dir)
    specs = {f"{spec.name}_violations": spec for spec in STAFF_TABLES if spec.rules}
    violations = {
        name: constraints.flag_violations(tables[spec.name], spec.rules, tables)
        .where(constraints.has_violations())
        .select(*spec.columns, constraints.BROKEN_RULES)
        for name, spec in specs.items()
    }
    version = VersionedOutput(spark, output_dir).publish(violations)
    return union_all(
        constraints.count_violations(version.read(name), spec.name, spec.rules)
        for name, spec in specs.items()
    )


@job
def change_row_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the column and rule of every violation in the change log's inserted or updated employee rows."""
    changes = read_changes(spark, input_dir, PERSIST, MERGE)
    flagged = constraints.flag_violations(
        changes, INCOMING_ROW_RULES, read_tables(spark, input_dir, JOBS)
    )
    violations = flagged.select(
        "change_id", F.explode(constraints.BROKEN_RULES).alias("rule")
    ).distinct()
    return violations.selectExpr(
        "change_id",
        "split_part(rule, '.', 1) AS column_name",
        "split_part(rule, '.', 2) AS rule_name",
    )


@job
def duplicate_key_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the values that would violate proposed primary key and unique constraints, with their row counts."""
    return union_all(
        constraints.find_key_violations(read_table(spark, input_dir, spec), key).select(
            F.lit(spec.name).alias("table_name"),
            _concat_columns(key.columns).alias("key_text"),
            "problem",
            "row_count",
        )
        for spec, key in PROPOSED_KEYS
    )


@job
def student_name_surplus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the student row count with the distinct name count to show how far names are from being a unique key."""
    counts = read_table(spark, input_dir, STUDENTS).agg(
        F.count("*").alias("student_rows"),
        F.count_distinct("name").alias("distinct_names"),
    )
    return counts.withColumn("surplus", F.col("student_rows") - F.col("distinct_names"))


@job
def orphan_reference_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the foreign key values that have no parent row, with the child row count for each.

    Publishes the orphaned rows of each foreign key as a table named after it.
    """
    tables = read_tables(
        spark,
        input_dir,
        RATINGS,
        MOVIES,
        STUDENTS,
        TRANSFERS,
        ACCOUNTS,
        EMPLOYEES,
        DEPARTMENTS,
    )
    orphans = {
        name: constraints.find_orphans(tables, key)
        for name, key in CHECKED_FOREIGN_KEYS.items()
    }
    version = VersionedOutput(spark, output_dir).publish(orphans)
    missing_keys = union_all(
        version.read(name).select(
            F.lit(name).alias("reference_name"),
            _concat_columns(key.columns).alias("missing_key"),
        )
        for name, key in CHECKED_FOREIGN_KEYS.items()
    )
    return missing_keys.groupBy("reference_name", "missing_key").agg(
        F.count("*").alias("child_rows")
    )


@job
def make_columns_required(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check which proposed columns can be made NOT NULL: those with no nulls and no ON DELETE SET NULL action.

    Publishes ``verdicts`` and reports each table's updated declaration, with the eligible columns marked as required.
    """
    assessments = union_all(
        constraints.assess_not_null_columns(
            read_table(spark, input_dir, spec), columns, spec.foreign_keys.values()
        ).select(F.lit(spec.name).alias("table_name"), "*")
        for spec, columns in PROPOSED_NOT_NULL_COLUMNS
    )
    with VersionedOutput(spark, output_dir).drafting() as version:
        version.write(verdicts=assessments)
        # Safe to collect: at most one row per proposed column.
        eligible = version.read("verdicts").where("verdict = 'allowed'").collect()
        version.report["declarations"] = {
            spec.name: spec.requiring(
                row.column_name for row in eligible if row.table_name == spec.name
            ).declaration
            for spec, _ in PROPOSED_NOT_NULL_COLUMNS
        }
    return version.read("verdicts")


def _concat_columns(columns: Sequence[str]) -> Column:
    return F.concat_ws(
        "|", *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns)
    )
