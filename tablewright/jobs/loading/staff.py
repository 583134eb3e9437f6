"""Load the staff database from raw data."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_date
from tablewright.functions.logic import first_matching_label
from tablewright.jobs import job
from tablewright.model.rules import required
from tablewright.model.staff import EMPLOYEES, JOB_HISTORY, STAFF_TABLES
from tablewright.model.table import TableSpec
from tablewright.operators.constraints import (
    BROKEN_RULES,
    violates_any,
    has_violations,
    count_violations,
    flag_violations,
)
from tablewright.operators.joins import union_all
from tablewright.operators.ordering import flag_duplicates
from tablewright.plans.concurrency import run_concurrently
from tablewright.plans.lineage import materialize
from tablewright.sources.catalog import recreate_schema
from tablewright.sources.output import OutputVersion, VersionedOutput
from tablewright.sources.tables import read_tables

HISTORY_ROW_RULES = {
    name: JOB_HISTORY.rules[name] for name in ("required", "date_format", "date_order")
}


def read_staff_tables(spark: SparkSession, input_dir: str) -> dict[str, DataFrame]:
    """Read the five staff tables, adding the parsed date columns that the job history validation rules require."""
    tables = read_tables(spark, input_dir, *STAFF_TABLES)
    date_columns = {
        "start_day": parse_date(F.col("start_date")),
        "end_day": parse_date(F.col("end_date")),
    }
    return tables | {
        JOB_HISTORY.name: tables[JOB_HISTORY.name].withColumns(date_columns)
    }


@job
def hr_database_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    schema: str = "staff",
) -> DataFrame:
    """Build the staff database from raw data and return the read, loaded and rejected row counts per table.

    Rows are rejected for exceeding a length limit, a non-positive salary, or an email used by an employee with a lower
    ID. Job history is also rejected for missing values, unparseable or reversed dates, or a duplicate key. Employees
    and departments reference each other, so foreign keys are checked after the load and do not reject rows.

    Publishes each table, its ``<table>_rejected`` rows with rejection reasons, and ``broken_references``. The loaded
    tables are registered in the catalog under ``schema``, which is dropped and recreated.
    """
    raw_tables = read_staff_tables(spark, input_dir)
    flagged_tables = run_concurrently(
        spark,
        [
            partial(_flag_invalid_rows, spec, raw_tables[spec.name])
            for spec in STAFF_TABLES
        ],
    )
    tables = {}
    for spec, flagged in zip(STAFF_TABLES, flagged_tables, strict=True):
        valid_rows = flagged.where(~has_violations())
        tables[spec.name] = (
            _select_typed_history(valid_rows)
            if spec is JOB_HISTORY
            else valid_rows.select(*spec.columns)
        )
        tables[f"{spec.name}_rejected"] = flagged.where(has_violations()).select(
            *spec.columns, BROKEN_RULES
        )

    with VersionedOutput(spark, output_dir).drafting() as output_version:
        output_version.write(**tables)
        output_version.write(
            broken_references=_count_foreign_key_violations(output_version)
        )
    recreate_schema(spark, schema, output_version, raw_tables)
    return union_all(
        _build_load_counts(name, df, output_version) for name, df in raw_tables.items()
    )


@job
def job_history_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw job history into a typed table keyed by employee and start date, and return each input row's status.

    The status is the first match among 'missing', 'bad_date', 'bad_interval', 'unknown_reference',
    'duplicate_key' and 'loaded'. Publishes ``job_history``, and ``job_history_rejected`` with the raw values.
    """
    tables = read_staff_tables(spark, input_dir)
    flagged = flag_violations(
        tables[JOB_HISTORY.name], HISTORY_ROW_RULES | JOB_HISTORY.foreign_keys, tables
    )
    status_conditions = {
        "missing": violates_any("required"),
        "bad_date": violates_any("date_format"),
        "bad_interval": violates_any("date_order"),
        "unknown_reference": violates_any(*JOB_HISTORY.foreign_keys),
        "duplicate_key": violates_any("primary_key"),
    }
    validated = materialize(
        _reject_duplicate_job_history(flagged).withColumn(
            "status", first_matching_label(status_conditions, "loaded")
        )
    )
    VersionedOutput(spark, output_dir).publish(
        {
            "job_history": _select_typed_history(validated.where("status = 'loaded'")),
            "job_history_rejected": validated.where("status != 'loaded'").select(
                *JOB_HISTORY.columns, "status"
            ),
        }
    )
    return _select_typed_history(validated, "status")


def _flag_invalid_rows(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Flag each row's violations, checking only the rules that cause a row to be rejected."""
    if spec is JOB_HISTORY:
        return materialize(
            _reject_duplicate_job_history(
                flag_violations(rows, spec.length_rules | HISTORY_ROW_RULES)
            )
        )
    rules = spec.length_rules | {"required": required(*spec.required)}
    if spec is EMPLOYEES:
        flagged = flag_violations(
            rows, rules | {"salary_positive": spec.rules["salary_positive"]}
        )
        return materialize(
            _reject_duplicates(flagged, "email_unique", ["email"], ["employee_id"])
        )
    return flag_violations(rows, rules)


def _reject_duplicate_job_history(flagged: DataFrame) -> DataFrame:
    """Flag duplicates among valid rows with the same employee and start date.

    The row with the latest end date is left unflagged, with ties broken by lowest job ID, then lowest department ID.
    """
    with_sort_key = materialize(flagged).withColumn(
        "latest_end_first", -F.unix_date("end_day")
    )
    key = JOB_HISTORY.rules["primary_key"].columns
    order_by = ["latest_end_first", "job_id", "department_id"]
    with_duplicate_flags = _reject_duplicates(
        with_sort_key.where(~has_violations()), "primary_key", key, order_by
    )
    return with_duplicate_flags.unionByName(with_sort_key.where(has_violations())).drop(
        "latest_end_first"
    )


def _reject_duplicates(
    flagged: DataFrame, rule_name: str, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    violations = F.when(
        F.col("is_repeat"), F.array_append(BROKEN_RULES, rule_name)
    ).otherwise(F.col(BROKEN_RULES))
    return (
        flag_duplicates(flagged, key, order_by, "is_repeat")
        .withColumn(BROKEN_RULES, violations)
        .drop("is_repeat")
    )


def _select_typed_history(rows: DataFrame, *extra_columns: str) -> DataFrame:
    date_columns = ["start_day AS start_date", "end_day AS end_date"]
    return rows.selectExpr(
        "employee_id", *date_columns, "job_id", "department_id", *extra_columns
    )


def _count_foreign_key_violations(output_version: OutputVersion) -> DataFrame:
    tables = {spec.name: output_version.read(spec.name) for spec in STAFF_TABLES}
    return union_all(
        count_violations(
            flag_violations(tables[spec.name], spec.foreign_keys, tables),
            spec.name,
            spec.foreign_keys,
        )
        for spec in STAFF_TABLES
        if spec.foreign_keys
    )


def _build_load_counts(
    table_name: str, raw_rows: DataFrame, output_version: OutputVersion
) -> DataFrame:
    return raw_rows.selectExpr(
        f"'{table_name}' AS table_name",
        "count(*) AS rows_read",
        f"{output_version.row_count(table_name)}L AS rows_loaded",
        f"{output_version.row_count(f'{table_name}_rejected')}L AS rows_rejected",
    )
