"""Bulk updates and deletes on the employees table. Constraints are not enforced."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.jobs.changes.log import (
    ENTITY_COLUMNS,
    PERSIST,
    read_changes,
    read_editable_employees,
    read_removals,
)
from tablewright.model.staff import EMPLOYEES
from tablewright.operators import dml
from tablewright.operators.joins import anti_join
from tablewright.operators.merges import latest_per_key
from tablewright.sources.output import OutputVersion, VersionedOutput
from tablewright.sources.tables import read_table


@job
def job_salary_uplift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    job_id: str = "SW_DEV",
    factor: Decimal = Decimal("1.5"),
) -> DataFrame:
    """Multiply the salary of every employee with the given ``job_id`` by ``factor``, rounding to the nearest cent.

    Publishes ``employees`` and reports ``matched_rows``.
    """
    assignments = {"salary": F.col("salary") * Decimal(str(factor))}
    employees = dml.update(
        read_editable_employees(spark, input_dir),
        assignments,
        F.col("job_id") == job_id,
        flag="updated",
    )
    matched_rows = employees.where("updated").count()
    VersionedOutput(spark, output_dir).publish(
        {"employees": employees.drop("updated")}, matched_rows=matched_rows
    )
    return employees.select("employee_id", "job_id", "salary", "updated")


@job
def employee_bulk_delete(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    condition: str = "job_id = 'BK_AUDIT' OR commission_pct > 0.30",
) -> DataFrame:
    """Delete the employees that match a SQL condition, then those removed in the change log.

    Publishes the remaining ``employees``, which are returned, and the ``row_counts`` of the two deletes.
    """
    script = dml.DmlScript.on(read_table(spark, input_dir, EMPLOYEES))
    script = script.delete(F.expr(condition)).delete(read_removals(spark, input_dir))
    return _publish(script, VersionedOutput(spark, output_dir)).read("employees")


@job
def change_script_row_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run six DML statements in order on a copy of the employees table, and report how many rows each affects.

    Publishes the final ``employees`` and the ``row_counts``. Returns the row counts.
    """
    salary, job_id = F.col("salary"), F.col("job_id")
    inserts = read_changes(spark, input_dir, PERSIST).select(
        "change_id", *ENTITY_COLUMNS
    )
    new_rows = latest_per_key(inserts, EMPLOYEES.key, "change_id").select(
        *ENTITY_COLUMNS
    )

    script = dml.DmlScript.on(
        read_editable_employees(spark, input_dir, salary_type="decimal(18,2)")
    )
    script = script.update({"salary": salary + 1000}, job_id == "SW_DEV")
    script = script.delete(salary > 9000)
    script = script.insert(
        anti_join(new_rows, script.table, EMPLOYEES.key, unique=True),
        EMPLOYEES.defaults,
    )
    script = script.update({"salary": salary * Decimal("1.5")}, job_id == "TX_OPER")
    script = script.update({"salary": F.lit(2000)})
    script = script.delete((salary == 2000) & (job_id == "BK_AUDIT"))
    return _publish(script, VersionedOutput(spark, output_dir)).read("row_counts")


def _publish(script: dml.DmlScript, output: VersionedOutput) -> OutputVersion:
    return output.publish(
        {"employees": script.table, "row_counts": script.row_counts()}
    )
