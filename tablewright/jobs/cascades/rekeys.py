"""Jobs that update keys referenced by foreign keys, using RESTRICT, CASCADE or SET NULL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.jobs.cascades.common import (
    count_blocking_rows,
    read_departments_in_region,
    publish_cascade_result,
)
from tablewright.model import staff
from tablewright.model.rules import ReferentialAction
from tablewright.model.school import RATING_STUDENT_FK, RATINGS, STUDENTS
from tablewright.model.staff import DEPARTMENTS, EMPLOYEES, JOB_HISTORY, JOBS
from tablewright.operators.dml import allocate_unused_ids
from tablewright.operators.joins import union_all
from tablewright.operators.ordering import number_rows
from tablewright.operators.referential import CLEARED
from tablewright.operators.rekeys import before, update_keys
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import literal_table, read_tables

JOB_CODE_RENAMES = {
    "WH_PICK": "WH_DRIVE",
    "WH_DRIVE": "WH_PICK",
    "SW_DEV": "SW_ENG",
    "CS_LEAD": "CS_LEAD",
    "TR_AIDE": None,
}


@job
def department_rekey_restrict(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    region: str = "Sudmarch",
) -> DataFrame:
    """Assign new ids to a region's departments, unless an employee or job history row references any of them.

    Publishes the blocking rows, and ``departments`` only if there are none. Returns blocking row counts per department.
    """
    foreign_keys = {
        "employee_refs": staff.EMPLOYEE_DEPARTMENT_FK,
        "history_refs": staff.HISTORY_DEPARTMENT_FK,
    }
    tables = read_tables(spark, input_dir, DEPARTMENTS, EMPLOYEES, JOB_HISTORY)
    requested_ids = read_departments_in_region(spark, input_dir, region)
    key_map = allocate_unused_ids(
        requested_ids,
        "new_department_id",
        [df.select("department_id") for df in tables.values()],
    )
    result = update_keys(tables, "departments", key_map, list(foreign_keys.values()))
    output_version = publish_cascade_result(
        result, VersionedOutput(spark, output_dir), ["departments"]
    )
    return count_blocking_rows(requested_ids, output_version, foreign_keys, "refused")


@job
def job_code_rename_cascade(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    renames: Mapping[str, str | None] = JOB_CODE_RENAMES,
) -> DataFrame:
    """Rename job codes atomically, so that two can be swapped, and cascade to employees and job history.

    Publishes the three tables and returns one row per changed row. If the renames would create a duplicate code,
    nothing changes and no rows are returned.
    """
    tables = read_tables(spark, input_dir, JOBS, EMPLOYEES, JOB_HISTORY)
    key_map = literal_table(
        spark, {"job_id": "string", "new_job_id": "string"}, list(renames.items())
    )
    foreign_keys = [
        fk.when_updated(ReferentialAction.CASCADE)
        for fk in (staff.EMPLOYEE_JOB_FK, staff.HISTORY_JOB_FK)
    ]
    result = update_keys(tables, "jobs", key_map, foreign_keys)
    output_version = publish_cascade_result(result, VersionedOutput(spark, output_dir))

    job_codes = union_all(
        df.select(
            F.lit(name).alias("table_name"),
            *(["employee_id"] if "employee_id" in df.columns else []),
            before("job_id").alias("old_job_id"),
            F.col("job_id").alias("new_job_id"),
        )
        for name, df in result.marked.items()
    )
    changed = job_codes.where("old_job_id != new_job_id").where(
        F.lit(not output_version.report["refused"])
    )
    return changed.select("table_name", "employee_id", "old_job_id", "new_job_id")


@job
def employee_renumber_cascade(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Renumber employees from 1 in hire date order, and cascade the new ids to every referencing foreign key.

    Orphaned references are set to null, as they could otherwise match a newly assigned id. Publishes
    ``employee_ids``, the map from old to new ids, and the three tables. Returns the old and new ids of every row.
    """
    tables = read_tables(spark, input_dir, EMPLOYEES, DEPARTMENTS, JOB_HISTORY)
    sort_columns = ["hire_date", "employee_id"]
    key_map = number_rows(
        tables["employees"].select(*sort_columns), sort_columns, "new_employee_id"
    ).drop("hire_date")
    cascade_fks = [
        staff.EMPLOYEE_MANAGER_FK,
        staff.DEPARTMENT_MANAGER_FK,
        staff.HISTORY_EMPLOYEE_FK,
    ]
    foreign_keys = [fk.when_updated(ReferentialAction.CASCADE) for fk in cascade_fks]
    result = update_keys(tables, "employees", key_map, foreign_keys, clear_orphans=True)
    # Sequential ids cannot collide and no foreign key uses RESTRICT, so nothing can block this update.
    VersionedOutput(spark, output_dir).publish(
        {"employee_ids": key_map, **result.proposed}
    )

    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            before(df.columns[0]).alias("old_row_id"),
            F.col(df.columns[0]).alias("new_row_id"),
            *(
                [F.col("manager_id").alias("new_manager_id")]
                if "manager_id" in df.columns
                else []
            ),
        )
        for name, df in result.marked.items()
    )


@job
def student_rekey_set_null(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    grade: int = 12,
) -> DataFrame:
    """Assign new ids to the students in one grade, and set ``reviewer_id`` to null on their existing ratings.

    Publishes ``students`` and ``ratings``. Returns every rating and whether its ``reviewer_id`` was set to null.
    """
    tables = read_tables(spark, input_dir, STUDENTS, RATINGS)
    ids_to_rekey = (
        tables["students"].where(F.col("grade") == grade).select("student_id")
    )
    used_ids = [
        tables["students"].select("student_id"),
        tables["ratings"].select("reviewer_id"),
    ]
    key_map = allocate_unused_ids(ids_to_rekey, "new_student_id", used_ids)
    result = update_keys(
        tables,
        "students",
        key_map,
        [RATING_STUDENT_FK.when_updated(ReferentialAction.SET_NULL)],
    )
    # Unused ids cannot collide and no foreign key uses RESTRICT, so nothing can block this update.
    VersionedOutput(spark, output_dir).publish(result.proposed)
    return result.marked["ratings"].select(
        *RATINGS.columns, F.col(CLEARED).alias("cleared")
    )
