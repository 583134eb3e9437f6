"""Staffing reports on departments, reporting lines and work locations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.logic import any_of
from tablewright.functions.text import normalize_text
from tablewright.jobs import job
from tablewright.model.staff import DEPARTMENTS, EMPLOYEES, JOBS, LOCATIONS
from tablewright.operators.hierarchy import resolve_hierarchy
from tablewright.operators.joins import (
    natural_full_join_all,
    natural_join,
    not_in,
    anti_join,
    union_all,
)
from tablewright.sources.tables import read_table

DETAIL_COLUMNS = (
    "employee_id",
    "job_id",
    "manager_id",
    "department_id",
    "location_id",
    "country_id",
    "first_name",
    "last_name",
    "salary",
    "commission_pct",
    "department_name",
    "job_title",
    "city",
    "state_province",
    "country_name",
    "region_name",
)


@job
def employee_details_view(
    spark: SparkSession, input_dir: str, *, view: str = "employee_details"
) -> DataFrame:
    """Create a temp view of employees with their job, department, location, country and region.

    Employees are excluded if any of the five is null or unmatched.
    """
    locations = read_table(spark, input_dir, LOCATIONS).dropna(
        subset=["country_id", "region_name"]
    )
    details = (
        read_table(spark, input_dir, EMPLOYEES)
        .join(read_table(spark, input_dir, JOBS), "job_id")
        .join(
            join_department_locations(
                read_table(spark, input_dir, DEPARTMENTS), locations
            ),
            "department_id",
        )
    )
    details.select(*DETAIL_COLUMNS).createOrReplaceTempView(view)
    return spark.table(view)


@job
def employees_with_departments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Inner join employees to departments, adding the department's name, manager and location."""
    departments = read_table(spark, input_dir, DEPARTMENTS).withColumnRenamed(
        "manager_id", "department_manager_id"
    )
    joined = read_table(spark, input_dir, EMPLOYEES).join(departments, "department_id")
    return joined.select(
        *EMPLOYEES.columns, "department_name", "department_manager_id", "location_id"
    )


@job
def employees_under_department_head(spark: SparkSession, input_dir: str) -> DataFrame:
    """List employees who report directly to their department's manager, using a natural join of the two tables."""
    joined = natural_join(
        read_table(spark, input_dir, EMPLOYEES),
        read_table(spark, input_dir, DEPARTMENTS),
    )
    return joined.select(*EMPLOYEES.columns, "department_name", "location_id")


@job
def employee_work_locations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each employee's work address, excluding employees with no matching department or location."""
    locations = read_table(spark, input_dir, LOCATIONS)
    departments = join_department_locations(
        read_table(spark, input_dir, DEPARTMENTS), locations
    )
    employee_columns = ["employee_id", "first_name", "last_name"]
    address_columns = [
        "location_id",
        "street_address",
        "postal_code",
        "city",
        "country_id",
    ]
    joined = read_table(spark, input_dir, EMPLOYEES).join(departments, "department_id")
    return joined.select(
        *employee_columns, "department_id", "department_name", *address_columns
    )


@job
def department_managers(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every department with its manager's name, which is null if ``manager_id`` is null or unmatched."""
    names = read_table(spark, input_dir, EMPLOYEES).selectExpr(
        "employee_id AS manager_id", "first_name", "last_name"
    )
    joined = read_table(spark, input_dir, DEPARTMENTS).join(names, "manager_id", "left")
    return joined.select("department_id", "department_name", "first_name", "last_name")


@job
def department_manager_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the distinct combinations of department name and manager name, including nulls."""
    return department_managers(spark, input_dir).drop("department_id").distinct()


@job
def staffing_full_outer_chain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Full outer join employees, departments and locations, keeping unmatched rows from each table."""
    tables = [
        read_table(spark, input_dir, EMPLOYEES).select(
            "employee_id", "last_name", "department_id"
        ),
        read_table(spark, input_dir, DEPARTMENTS).select(
            "department_id", "department_name", "location_id"
        ),
        read_table(spark, input_dir, LOCATIONS).select("location_id", "city"),
    ]
    # Left and right nesting give the same result here. Right nesting joins the two smaller tables first.
    return natural_full_join_all(tables, "right")


@job
def full_join_nesting(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare left-nested and right-nested natural full outer joins of three overlapping relations.

    The relations map departments to locations, employees to departments, and managers to locations.
    """
    departments = read_table(spark, input_dir, DEPARTMENTS)
    relations = [
        departments.select("department_id", "location_id"),
        read_table(spark, input_dir, EMPLOYEES).select("employee_id", "department_id"),
        departments.selectExpr("manager_id AS employee_id", "location_id"),
    ]
    id_columns = ["employee_id", "department_id", "location_id"]
    return union_all(
        natural_full_join_all(relations, nesting).select(
            F.lit(nesting).alias("nesting"), *id_columns
        )
        for nesting in ("left", "right")
    )


@job
def departments_without_staff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find departments that have no employees, or whose manager is missing from the employees table.

    'no_staff' ignores employees with a null department. 'no_staff_strict' follows SQL NOT IN semantics, so a single
    such employee makes it return no rows. 'manager_unknown' excludes departments with a null manager.
    """
    employees = read_table(spark, input_dir, EMPLOYEES)
    departments = read_table(spark, input_dir, DEPARTMENTS)
    results_by_check = {
        "no_staff": anti_join(departments, employees, "department_id"),
        "no_staff_strict": not_in(
            departments, "department_id", employees, "department_id"
        ),
        "manager_unknown": not_in(departments, "manager_id", employees, "employee_id"),
    }
    return union_all(
        df.select(
            F.lit(check_name).alias("test_name"), "department_id", "department_name"
        )
        for check_name, df in results_by_check.items()
    )


@job
def large_departments(
    spark: SparkSession, input_dir: str, *, more_than: int = 20
) -> DataFrame:
    """Find departments whose headcount exceeds ``more_than``."""
    headcounts = (
        read_table(spark, input_dir, EMPLOYEES)
        .groupBy("department_id")
        .agg(F.count("*").alias("headcount"))
    )
    joined = read_table(spark, input_dir, DEPARTMENTS).join(
        headcounts.where(F.col("headcount") > more_than), "department_id"
    )
    return joined.select("department_id", "department_name", "headcount")


@job
def management_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each employee's management chain and count their direct and indirect reports.

    A chain ends at a root ('top'), at an unknown manager ('broken'), or in a cycle ('loop').
    """
    hierarchy = resolve_hierarchy(
        read_table(spark, input_dir, EMPLOYEES), "employee_id", "manager_id"
    )
    return hierarchy.withColumnsRenamed(
        {"top": "top_id", "descendants": "subordinates"}
    )


@job
def hires_of_two_years(
    spark: SparkSession, input_dir: str, *, one: int = 1996, other: int = 1997
) -> DataFrame:
    """List the distinct names and hire dates of employees hired in either of two years."""
    # Date range predicates are pushed down to the Parquet reader; year(hire_date) is not.
    in_either_year = any_of(
        F.col("hire_date").between(date(year, 1, 1), date(year, 12, 31))
        for year in (one, other)
    )
    hires = read_table(spark, input_dir, EMPLOYEES).where(in_either_year)
    return hires.select("first_name", "last_name", "hire_date").distinct()


@job
def last_name_spellings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group last names that differ only in case, accents or trailing spaces, and count their spellings.

    Each group uses the spelling of the employee with the lowest id.
    """
    spellings = (
        read_table(spark, input_dir, EMPLOYEES)
        .groupBy("last_name")
        .agg(F.min("employee_id").alias("first_id"), F.count("*").alias("employees"))
    )
    groups = spellings.groupBy(normalize_text(F.col("last_name")).alias("folded")).agg(
        F.min("first_id").alias("first_employee_id"),
        F.min_by("last_name", "first_id").alias("last_name"),
        F.sum("employees").alias("headcount"),
        F.count("*").alias("spellings"),
    )
    return groups.drop("folded")


def join_department_locations(
    departments: DataFrame, locations: DataFrame
) -> DataFrame:
    """Join departments to locations, dropping ``manager_id`` to avoid ambiguity in later joins with employees."""
    return departments.drop("manager_id").join(locations, "location_id")
