"""Load data into a schema with a case- and accent-insensitive collation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.logic import first_matching_label, is_true
from tablewright.jobs import job
from tablewright.model.staff import EMPLOYEES, JOBS
from tablewright.operators.collation import equals_normalized, with_min_match
from tablewright.plans.lineage import materialize
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import read_table


@job
def employee_collated_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    last_name: str = "VESPAWICK"
) -> DataFrame:
    """Load employees, ignoring case, accents and trailing spaces when matching job codes and emails.

    An employee is rejected if their job code is unknown, or otherwise if an employee with a lower ID has a matching
    email. Publishes the loaded ``employees`` with their original text, and ``employees_refused``. Returns each
    employee's matched job code, the lowest ID with their email, their status, and whether a search of the loaded rows
    for ``last_name`` finds them.
    """
    employees = read_table(spark, input_dir, EMPLOYEES)
    with_job = with_min_match(
        employees,
        read_table(spark, input_dir, JOBS),
        "job_id",
        "job_id",
        "matched_job_id",
    )
    with_email_holder = with_min_match(
        with_job, employees, "email", "employee_id", "email_holder_id"
    )
    status_conditions = {
        "unknown_job": F.isnull("matched_job_id"),
        "duplicate_email": F.expr("email_holder_id != employee_id"),
    }
    validated = materialize(
        with_email_holder.withColumn(
            "status", first_matching_label(status_conditions, "loaded")
        )
    )
    is_loaded = F.col("status") == "loaded"
    VersionedOutput(spark, output_dir).publish(
        {
            "employees": validated.where(is_loaded).select(*employees.columns),
            "employees_refused": validated.where(~is_loaded),
        }
    )
    matches_search = is_loaded & is_true(
        equals_normalized(F.col("last_name"), last_name)
    )
    return validated.select(
        "employee_id",
        "matched_job_id",
        "email_holder_id",
        "status",
        matches_search.alias("found"),
    )
