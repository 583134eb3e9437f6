"""Jobs that delete rows referenced by foreign keys, using RESTRICT, CASCADE or SET NULL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.logic import first_matching_label
from tablewright.jobs import job
from tablewright.jobs.cascades.common import (
    count_blocking_rows,
    read_departments_in_region,
    publish_cascade_result,
)
from tablewright.jobs.changes.log import read_removals
from tablewright.model import staff
from tablewright.model.rules import ReferentialAction
from tablewright.model.school import MOVIES, RATING_MOVIE_FK, RATINGS
from tablewright.model.staff import DEPARTMENTS, EMPLOYEES, JOB_HISTORY, LOCATIONS
from tablewright.operators.deletes import DEPTH, delete_rows
from tablewright.operators.joins import union_all
from tablewright.operators.referential import CLEARED
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import read_tables


@job
def employee_delete_restrict(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the employees removed in the change log, unless any of them is still referenced.

    Publishes the blocking rows, and ``employees`` only if there are none. Returns blocking row counts per employee.
    """
    foreign_keys = {
        "reports": staff.EMPLOYEE_MANAGER_FK,
        "departments_managed": staff.DEPARTMENT_MANAGER_FK,
        "history_rows": staff.HISTORY_EMPLOYEE_FK,
    }
    tables = read_tables(spark, input_dir, EMPLOYEES, DEPARTMENTS, JOB_HISTORY)
    result = delete_rows(
        tables,
        "employees",
        read_removals(spark, input_dir),
        list(foreign_keys.values()),
    )
    output_version = publish_cascade_result(
        result, VersionedOutput(spark, output_dir), ["employees"]
    )
    requested_ids = (
        result.marked["employees"].where(F.isnotnull(DEPTH)).select("employee_id")
    )
    return count_blocking_rows(requested_ids, output_version, foreign_keys, "blocked")


@job
def movie_delete_cascade(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    released_before: int = 1970
) -> DataFrame:
    """Delete movies released before the given year and cascade the delete to their ratings.

    Publishes ``movies`` and ``ratings`` and reports their ``deleted_rows``. Returns the remaining ratings.
    """
    tables = read_tables(spark, input_dir, MOVIES, RATINGS)
    is_old = F.col("release_year") < released_before
    result = delete_rows(
        tables,
        "movies",
        is_old,
        [RATING_MOVIE_FK.when_deleted(ReferentialAction.CASCADE)],
    )
    with VersionedOutput(spark, output_dir).drafting() as output_version:
        output_version.write(**result.tables)
        output_version.report["deleted_rows"] = {
            name: df.count() - output_version.row_count(name)
            for name, df in tables.items()
        }
    return output_version.read("ratings")


@job
def location_delete_cascade_multilevel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    region: str = "Sudmarch"
) -> DataFrame:
    """Delete a region's locations, cascading to departments, their employees and job history that references either.

    Remaining rows whose manager was deleted have ``manager_id`` set to null. Publishes all four tables, and returns
    one row per deleted or updated row.
    """
    cascade_fks = [
        staff.DEPARTMENT_LOCATION_FK,
        staff.EMPLOYEE_DEPARTMENT_FK,
        staff.HISTORY_EMPLOYEE_FK,
        staff.HISTORY_DEPARTMENT_FK,
    ]
    foreign_keys = [fk.when_deleted(ReferentialAction.CASCADE) for fk in cascade_fks]
    foreign_keys += [
        fk.when_deleted(ReferentialAction.SET_NULL)
        for fk in (staff.EMPLOYEE_MANAGER_FK, staff.DEPARTMENT_MANAGER_FK)
    ]
    tables = read_tables(
        spark, input_dir, LOCATIONS, DEPARTMENTS, EMPLOYEES, JOB_HISTORY
    )
    result = delete_rows(
        tables, "locations", F.col("region_name") == region, foreign_keys
    )
    publish_cascade_result(result, VersionedOutput(spark, output_dir))

    action = first_matching_label(
        {"deleted": F.isnotnull(DEPTH), "manager_cleared": F.col(CLEARED)}
    )
    return (
        _union_row_flags(result.marked)
        .select("table_name", "row_id", action.alias("action"))
        .where("action IS NOT NULL")
    )


@job
def team_delete_cascade_recursive(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the employees removed in the change log and, recursively, their reports in the same department.

    Publishes the remaining ``employees``. Returns the deleted employees with their cascade depth.
    """
    tables = read_tables(spark, input_dir, EMPLOYEES)
    foreign_keys = [staff.TEAM_LEAD.when_deleted(ReferentialAction.CASCADE)]
    result = delete_rows(
        tables, "employees", read_removals(spark, input_dir), foreign_keys
    )
    publish_cascade_result(result, VersionedOutput(spark, output_dir))
    return (
        result.marked["employees"]
        .select("employee_id", F.col(DEPTH).alias("depth"))
        .where("depth IS NOT NULL")
    )


@job
def hr_delete_cascade_cyclic(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the employees removed in the change log, cascading through cyclic foreign keys.

    Deletes cascade from managers to their reports and departments, and from departments to their employees. Publishes
    the remaining ``employees`` and ``departments``. Returns the deleted rows with their minimum cascade depth.
    """
    cyclic_fks = [
        staff.EMPLOYEE_MANAGER_FK,
        staff.DEPARTMENT_MANAGER_FK,
        staff.EMPLOYEE_DEPARTMENT_FK,
    ]
    foreign_keys = [fk.when_deleted(ReferentialAction.CASCADE) for fk in cyclic_fks]
    tables = read_tables(spark, input_dir, EMPLOYEES, DEPARTMENTS)
    result = delete_rows(
        tables, "employees", read_removals(spark, input_dir), foreign_keys
    )
    publish_cascade_result(result, VersionedOutput(spark, output_dir))
    deleted = _union_row_flags(result.marked).where(F.isnotnull(DEPTH))
    return deleted.select("table_name", "row_id", F.col(DEPTH).alias("depth"))


@job
def department_delete_set_null(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    region: str = "Ostrellia"
) -> DataFrame:
    """Delete a region's departments and set their employees' ``department_id`` to null.

    Publishes ``departments`` and ``employees``. Returns every employee's department and whether it was set to null.
    """
    tables = read_tables(spark, input_dir, DEPARTMENTS, EMPLOYEES)
    foreign_keys = [
        staff.EMPLOYEE_DEPARTMENT_FK.when_deleted(ReferentialAction.SET_NULL)
    ]
    result = delete_rows(
        tables,
        "departments",
        read_departments_in_region(spark, input_dir, region),
        foreign_keys,
    )
    publish_cascade_result(result, VersionedOutput(spark, output_dir))
    return result.marked["employees"].select(
        "employee_id", "department_id", F.col(CLEARED).alias("cleared")
    )


def _union_row_flags(flagged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``DEPTH`` and ``CLEARED`` columns of all tables, identifying rows by table name and first column."""
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.col(df.columns[0]).alias("row_id"),
            DEPTH,
            CLEARED,
        )
        for name, df in flagged_tables.items()
    )
