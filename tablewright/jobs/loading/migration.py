"""Migrate the staff tables to a stricter schema."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.logic import any_of, first_matching_label, is_true
from tablewright.jobs import job
from tablewright.model.rules import OneOf, Rule, required, unsigned
from tablewright.model.staff import EMPLOYEES, JOB_HISTORY, STAFF_TABLES
from tablewright.model.table import TableSpec
from tablewright.operators.constraints import (
    violates_any,
    has_violations,
    flag_violations,
    find_orphans,
)
from tablewright.operators.joins import union_all
from tablewright.plans.concurrency import run_concurrently
from tablewright.plans.lineage import Snapshot
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import read_tables

ID_BITS = 32

COMPATIBILITY_RULES = {
    "jobs": {
        "min_salary": unsigned("min_salary"),
        "max_salary": unsigned("max_salary"),
    },
    "locations": {"country_id": required("country_id")},
    "departments": {},
    "employees": {"salary": required("salary"), "version": unsigned("version")},
    "job_history": {"complete": required(*JOB_HISTORY.columns)},
}
# Required foreign keys by table. Any foreign key not listed here is optional.
REQUIRED_REFERENCES = {
    EMPLOYEES.name: ("job_id",),
    JOB_HISTORY.name: tuple(JOB_HISTORY.foreign_keys),
}


@job
def hr_strict_migration(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    allowed_jobs: Sequence | None = None,
) -> DataFrame:
    """Migrate the staff tables to a schema that enforces referential integrity, and return each input row's status.

    A row is 'unfit' if it violates a compatibility rule or is a job not in ``allowed_jobs`` (when given). It is
    'orphaned' if a required foreign key matches no migrated row. All other rows are migrated: 'cleared' if an optional
    foreign key was set to null, otherwise 'intact'. ``wide_id`` flags IDs outside the unsigned 32-bit range but does
    not reject the row.

    Publishes each table and its ``<table>_refused`` rows with rejection reasons. Nothing is published if a foreign key
    violation remains. Reports ``wide_id_columns``, the number of out-of-range values in each affected column.
    """
    tables = read_tables(spark, input_dir, *STAFF_TABLES)
    rules_by_table = dict(COMPATIBILITY_RULES)
    if allowed_jobs is not None:
        rules_by_table["jobs"] = {
            **rules_by_table["jobs"],
            "job_id": OneOf("job_id", tuple(allowed_jobs)),
        }

    # Required foreign keys only reference earlier tables in STAFF_TABLES, so one pass finds all rows to migrate.
    rows_to_migrate = {}
    for spec in STAFF_TABLES:
        required_fks = {
            name: spec.foreign_keys[name]
            for name in REQUIRED_REFERENCES.get(spec.name, ())
        }
        flagged = flag_violations(
            tables[spec.name], rules_by_table[spec.name] | required_fks, rows_to_migrate
        )
        rows_to_migrate[spec.name] = flagged.where(~has_violations())
    tasks = [
        partial(
            _validate_rows,
            spec,
            tables[spec.name],
            rules_by_table[spec.name],
            rows_to_migrate,
        )
        for spec in STAFF_TABLES
    ]
    validated = list(zip(STAFF_TABLES, run_concurrently(spark, tasks), strict=True))

    should_migrate = F.col("status").isin("cleared", "intact")
    with VersionedOutput(spark, output_dir).drafting() as output_version:
        output_version.write(
            **{
                spec.name: _cleared(spec, snapshot.rows.where(should_migrate))
                for spec, snapshot in validated
            },
            **{
                f"{spec.name}_refused": snapshot.rows.where(~should_migrate)
                for spec, snapshot in validated
            },
        )
        _check_references({name: output_version.read(name) for name in tables})
        counts = {
            f"{spec.name}.{name}": count
            for spec, snapshot in validated
            for name, count in snapshot.measures.items()
        }
        output_version.report["wide_id_columns"] = {
            column: count for column, count in counts.items() if count
        }
    return union_all(
        snapshot.rows.selectExpr(
            f"'{spec.name}' AS table_name",
            f"string({next(iter(spec.columns))}) AS row_key",
            "status",
            "wide_id",
        )
        for spec, snapshot in validated
    )


def _validate_rows(
    spec: TableSpec,
    rows: DataFrame,
    fitness: Mapping[str, Rule],
    moving: Mapping[str, DataFrame],
) -> Snapshot:
    """Add ``broken_rules``, ``status`` and ``wide_id`` columns, and count the out-of-range values per ID column."""
    status_conditions = {
        "unfit": violates_any(*fitness),
        "orphaned": violates_any(*REQUIRED_REFERENCES.get(spec.name, ())),
        "cleared": has_violations(),
    }
    id_columns = [
        name
        for name, sql_type in spec.columns.items()
        if name.endswith("_id") and sql_type == "bigint"
    ]
    out_of_range = {
        name: is_true(~unsigned(name, ID_BITS).holds()) for name in id_columns
    }
    result_columns = {
        "status": first_matching_label(status_conditions, "intact"),
        "wide_id": any_of([F.lit(False), *out_of_range.values()]),
    }
    flagged = flag_violations(rows, {**fitness, **spec.foreign_keys}, moving)
    return Snapshot(
        flagged.withColumns(result_columns),
        **{name: F.count_if(condition) for name, condition in out_of_range.items()},
    )


def _cleared(spec: TableSpec, flagged: DataFrame) -> DataFrame:
    def nullify_invalid_fk(name: str) -> Column:
        return (
            F.when(~violates_any(name), F.col(name)).alias(name)
            if name in spec.foreign_keys
            else F.col(name)
        )

    return flagged.select(*map(nullify_invalid_fk, spec.columns))


def _check_references(tables: Mapping[str, DataFrame]) -> None:
    foreign_keys = [fk for spec in STAFF_TABLES for fk in spec.foreign_keys.values()]
    if violation := union_all(
        find_orphans(tables, fk).select(F.lit(fk.name).alias("name"))
        for fk in foreign_keys
    ).first():
        raise RuntimeError(
            f"The migrated tables still break the reference {violation['name']}"
        )
