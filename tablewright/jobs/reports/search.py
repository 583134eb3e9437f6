"""Employee key lookups, parameterized searches and ad hoc SQL queries."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import job
from tablewright.model import TABLES
from tablewright.model.staff import EMPLOYEE_CHANGES, EMPLOYEES
from tablewright.operators.joins import lookup
from tablewright.operators.searches import (
    SavedQueries,
    parse_decimal,
    run_query,
    get_referenced_tables,
)
from tablewright.sources.buckets import prune_buckets
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import read_table, read_tables

STAFF_SEARCHES = SavedQueries()
STAFF_SEARCHES.save(
    "by_full_name",
    "SELECT * FROM {employees} WHERE first_name = :first AND last_name = :last",
)

BY_FIRST_NAME_AND_PAY = """
    SELECT employee_id, first_name, last_name, job_id, salary
    FROM {employees}
    WHERE first_name = ? AND (job_id <> ? OR salary >= ?)
"""


@job
def employees_by_name(
    spark: SparkSession,
    input_dir: str,
    *,
    first_name: str = "Orlena",
    last_name: str = "Vespawick"
) -> DataFrame:
    """Find employees by exact first and last name using a saved query."""
    tables = read_tables(spark, input_dir, EMPLOYEES)
    return STAFF_SEARCHES.run(
        spark, "by_full_name", tables, first=first_name, last=last_name
    )


@job
def employees_by_first_name_and_pay(
    spark: SparkSession,
    input_dir: str,
    first_name: str = "Roskan",
    job_id: str = "WH_PICK",
    salary: str = "4000",
) -> DataFrame:
    """Find employees named ``first_name`` who have a job other than ``job_id`` or earn at least ``salary``.

    ``salary`` is passed as a string and parsed as a decimal; a non-numeric value raises an error.
    """
    parameters = [first_name, job_id, parse_decimal(salary)]
    return run_query(
        spark,
        BY_FIRST_NAME_AND_PAY,
        read_tables(spark, input_dir, EMPLOYEES),
        parameters,
    )


@job
def employee_lookup_by_key(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Look up the employees whose ids appear in the change log.

    Publishes unmatched ids as ``missing_keys``. In strict mode an unmatched id raises an error instead. If the
    employees table is bucketed, only matching buckets are read and it is never shuffled, whatever the number of ids.
    """
    changes = read_table(spark, input_dir, EMPLOYEE_CHANGES)
    employees = prune_buckets(
        read_table(spark, input_dir, EMPLOYEES, by_bucket=True), changes
    )
    matched, missing_keys = lookup(employees, changes, EMPLOYEES.key, strict)
    VersionedOutput(spark, output_dir).publish({"missing_keys": missing_keys})
    return matched


@job
def sql_search(
    spark: SparkSession,
    input_dir: str,
    *,
    query: str,
    parameters: Mapping | None = None
) -> DataFrame:
    """Run a Spark SQL query with ``{table}`` placeholders, binding its named or positional parameters."""
    specs = [TABLES[name] for name in get_referenced_tables(query)]
    return run_query(
        spark, query, read_tables(spark, input_dir, *specs), parameters or {}
    )
