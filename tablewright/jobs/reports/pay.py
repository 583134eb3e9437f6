"""Salary reports by company, department, job and region. Null salaries are excluded from all salary statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.money import exact_mean
from tablewright.jobs import job
from tablewright.jobs.reports.staffing import join_department_locations
from tablewright.model.staff import DEPARTMENTS, EMPLOYEES, JOBS, LOCATIONS
from tablewright.operators.aggregates import (
    is_below_mean,
    get_strict_extreme_row,
    get_strict_extremes,
)
from tablewright.operators.ordering import rank_rows
from tablewright.plans.lineage import materialize
from tablewright.sources.tables import read_table

# The rank error of an approximate quantile is at most group size / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


@job
def salary_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the company's headcount, average and maximum salary, and maximum employee id."""
    return read_table(spark, input_dir, EMPLOYEES).agg(
        F.count("*").alias("headcount"),
        F.count("salary").alias("with_salary"),
        exact_mean(F.col("salary")).alias("avg_salary"),
        F.max("salary").alias("max_salary"),
        F.max("employee_id").alias("max_employee_id"),
    )


@job
def department_salary_range(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the minimum and maximum salary per department name, combining departments with the same name."""
    ranges = read_table(spark, input_dir, DEPARTMENTS).join(
        _compute_salary_ranges(spark, input_dir), "department_id"
    )
    return ranges.groupBy("department_name").agg(
        F.min("min_salary").alias("min_salary"), F.max("max_salary").alias("max_salary")
    )


@job
def departments_below_average_pay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find departments whose maximum salary is below the company average, which includes unassigned employees."""
    is_below_average = is_below_mean(
        F.col("max_salary"), read_table(spark, input_dir, EMPLOYEES), "salary"
    )
    ranges = read_table(spark, input_dir, DEPARTMENTS).join(
        _compute_salary_ranges(spark, input_dir), "department_id"
    )
    return ranges.where(is_below_average).select(
        "department_id", "department_name", "max_salary"
    )


@job
def sole_lowest_paid_employee(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the employee with the lowest non-null salary, or no rows if there is a tie."""
    return get_strict_extreme_row(
        read_table(spark, input_dir, EMPLOYEES).where("salary IS NOT NULL"),
        "salary",
        "lowest",
    )


@job
def department_top_salary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all departments by maximum salary. Departments with no salaries tie for last."""
    return _rank_departments(
        spark, input_dir, _compute_salary_ranges(spark, input_dir), "max_salary"
    )


@job
def department_sole_top_salary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank all departments by their strict maximum salary (one known to exceed all their others), if any."""
    top_salaries = get_strict_extremes(
        read_table(spark, input_dir, EMPLOYEES),
        "salary",
        "highest",
        by=["department_id"],
    )
    return _rank_departments(
        spark,
        input_dir,
        top_salaries.withColumnRenamed("salary", "top_salary"),
        "top_salary",
    )


@job
def regional_pay_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report headcount and salary statistics per region and job, with a count of salaries outside the pay band."""
    locations = read_table(spark, input_dir, LOCATIONS).where("region_name IS NOT NULL")
    employees = (
        read_table(spark, input_dir, EMPLOYEES)
        .join(read_table(spark, input_dir, JOBS), "job_id")
        .join(
            join_department_locations(
                read_table(spark, input_dir, DEPARTMENTS), locations
            ),
            "department_id",
        )
    )
    return employees.groupBy("region_name", "job_id").agg(
        F.count("*").alias("headcount"),
        F.min("salary").alias("lowest_salary"),
        F.max("salary").alias("highest_salary"),
        exact_mean(F.col("salary")).alias("avg_salary"),
        F.count_if(F.expr("salary < min_salary OR salary > max_salary")).alias(
            "outside_band"
        ),
    )


@job
def approx_salary_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each job's 10th, 50th and 90th percentile salary, for reviewing pay bands."""
    with_salary = read_table(spark, input_dir, EMPLOYEES).where("salary IS NOT NULL")
    quantiles = F.percentile_approx("salary", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    job_stats = with_salary.groupBy("job_id").agg(
        F.count("*").alias("salary_count"), quantiles.alias("at")
    )
    return job_stats.selectExpr(
        "job_id", "salary_count", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90"
    )


def _compute_salary_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    by_department = read_table(spark, input_dir, EMPLOYEES).groupBy("department_id")
    return by_department.agg(
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary")
    )


def _rank_departments(
    spark: SparkSession, input_dir: str, salary_stats: DataFrame, salary_column: str
) -> DataFrame:
    joined = read_table(spark, input_dir, DEPARTMENTS).join(
        salary_stats, "department_id", "left"
    )
    departments = materialize(
        joined.select("department_id", "department_name", salary_column)
    )
    return rank_rows(departments, salary_column, F.desc_nulls_last, "pay_rank")
