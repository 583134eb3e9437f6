"""Apply salary raises from the change log, either unconditionally or only if non-negative and under 10%."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.logic import first_matching_label
from tablewright.functions.money import (
    from_cents,
    raise_allowed,
    rejected_raise_salary_range,
    to_cents,
)
from tablewright.jobs import job
from tablewright.jobs.changes.log import RAISE, read_changes, read_editable_employees
from tablewright.model.staff import EMPLOYEES
from tablewright.operators.folds import compute_guarded_totals
from tablewright.operators.merges import add_deltas
from tablewright.operators.ordering import OrderedGroups
from tablewright.plans.lineage import materialize
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import read_table

MONEY_TYPE = "decimal(18,2)"


@job
def payroll_planned_raises(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all planned salary changes, including decreases. Publishes ``employees``."""
    employees, raises = _read_payroll(spark, input_dir)
    updated = materialize(
        add_deltas(employees, raises, EMPLOYEES.key, "salary", "salary_delta")
    )
    VersionedOutput(spark, output_dir).publish(
        {"employees": updated.select(*EMPLOYEES.columns)}
    )
    return updated.select(
        "employee_id",
        F.col("old_value")
        .cast(read_table(spark, input_dir, EMPLOYEES).schema["salary"].dataType)
        .alias("old_salary"),
        F.col("delta_count").alias("raises"),
        F.col("salary").alias("new_salary"),
    )


@job
def payroll_guarded_raises(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each employee's total raise only if it is non-negative and under 10% of their salary.

    Publishes ``employees`` and ``raises_refused``. Returns the outcome for each employee with a raise request.
    """
    employees, raises = _read_payroll(spark, input_dir)
    updated = materialize(
        add_deltas(
            employees,
            raises,
            EMPLOYEES.key,
            "salary",
            "salary_delta",
            guard=raise_allowed,
        )
    )
    outcomes = updated.where("delta_count > 0").select(
        "employee_id",
        F.col("total_delta").cast(MONEY_TYPE),
        F.col("applied").alias("allowed"),
        F.col("salary").alias("new_salary"),
    )
    VersionedOutput(spark, output_dir).publish(
        {
            "employees": updated.select(*EMPLOYEES.columns),
            "raises_refused": outcomes.where("NOT allowed"),
        }
    )
    return outcomes


@job
def payroll_raises_in_order(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply raises in change log order, validating each against the employee's running salary.

    Publishes ``employees`` and ``raises_refused``. Returns each request's status and the resulting salary.
    """
    employees, raises = _read_payroll(spark, input_dir)
    salaries = employees.select("employee_id", "salary", F.lit(True).alias("is_known"))
    requests = materialize(raises.join(salaries, "employee_id", "left"))

    delta = F.col("salary_delta")
    running_totals = compute_guarded_totals(
        OrderedGroups.of(requests, EMPLOYEES.key, ["change_id"]),
        opening=to_cents(F.col("salary")),
        delta=F.when(delta >= 0, to_cents(delta)),
        refuse=rejected_raise_salary_range(delta),
    )
    status = first_matching_label(
        {"unknown_employee": F.isnull("is_known"), "applied": F.col("accepted")},
        "refused",
    )
    salary_after = from_cents(F.col("total_after"))
    outcomes = materialize(
        running_totals.select(
            *raises.columns, status.alias("status"), salary_after.alias("salary_after")
        )
    )

    updated = add_deltas(
        employees,
        outcomes.where("status = 'applied'"),
        EMPLOYEES.key,
        "salary",
        "salary_delta",
    )
    VersionedOutput(spark, output_dir).publish(
        {
            "employees": updated.select(*EMPLOYEES.columns),
            "raises_refused": outcomes.where("status != 'applied'"),
        }
    )
    return outcomes.drop("salary_delta")


def _read_payroll(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    raises = (
        read_changes(spark, input_dir, RAISE)
        .select("change_id", "employee_id", "salary_delta")
        .distinct()
    )
    return read_editable_employees(spark, input_dir, salary_type=MONEY_TYPE), raises
