"""Run a DML script against the staff tables, enforcing constraints and referential actions."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.model.rules import ReferentialAction, PrimaryKey, required
from tablewright.model.staff import DEPARTMENTS, EMPLOYEES, JOB_HISTORY, JOBS
from tablewright.model.table import TableSpec
from tablewright.operators.enforcement import (
    Delete,
    EnforcedTables,
    Insert,
    Statement,
    TableCounts,
    Update,
)
from tablewright.operators.joins import union_all
from tablewright.operators.referential import Tables
from tablewright.operators.searches import run_query
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import literal_table, read_tables

SCRIPTED_TABLES = (JOBS, DEPARTMENTS, EMPLOYEES, JOB_HISTORY)

REORGANISATION_SCRIPT = {
    "statements": [
        {"update": "jobs", "set": {"job_id": "'SW_ENG'"}, "where": "job_id = 'SW_DEV'"},
        {"delete": "departments", "where": "manager_id IS NULL"},
        {
            "update": "employees",
            "set": {"salary": "salary - 2000"},
            "where": "job_id = 'WH_PICK'",
        },
        {"delete": "employees", "where": "department_id IS NULL"},
        {
            "update": "employees",
            "set": {"job_id": "'SW_DEV'"},
            "where": "job_id = 'SW_TEST'",
        },
        {"delete": "jobs", "where": "job_id = 'BK_AUDIT'"},
        {"delete": "departments", "where": "manager_id IS NULL"},
    ]
}

# Any action not listed here defaults to RESTRICT.
DEFAULT_REFERENTIAL_ACTIONS = {
    "departments_manager_id": {"on_delete": "set_null"},
    "employees_job_id": {"on_update": "cascade"},
    "employees_manager_id": {"on_delete": "set_null"},
    "employees_department_id": {"on_delete": "set_null"},
    "job_history_employee_id": {"on_delete": "cascade"},
    "job_history_job_id": {"on_update": "cascade"},
    "job_history_department_id": {"on_delete": "set_null"},
}

REPORT_COLUMNS = {"statement_no": "int", "table_name": "string", "applied": "boolean"}
REPORT_COLUMNS |= dict.fromkeys(TableCounts._fields, "bigint")


@job
def hr_enforced_script(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    script: Mapping | None = None,
    actions: Mapping | None = None,
) -> DataFrame:
    """Run DML statements on jobs, departments, employees and job history. Each is applied or rejected atomically.

    ``script`` is {"statements": [...]} and defaults to a seven-statement reorganisation. A statement is one of
    {"insert": table, "rows": query, "columns": [names]}, {"update": table, "set": {column: expression}, "where":
    condition} or {"delete": table, "where": condition}, in Spark SQL. "columns" and "where" are optional. A query is
    a VALUES list or references tables in braces. ``actions`` overrides referential actions per foreign key, for example
    {"employees_job_id": {"on_delete": "cascade", "on_update": "set_null"}}.

    Enforces primary keys, required columns, foreign keys between these tables, unique emails and positive salaries.
    Existing violations that a statement does not touch are ignored. Publishes the four tables, ``<table>_offending``
    (the rows that caused a rejection and the rules they violate) and ``row_counts``. Returns the status and row counts
    per statement and table.
    """
    tables = read_tables(spark, input_dir, *SCRIPTED_TABLES)
    database = EnforcedTables(tables, _build_enforced_specs(actions or {}))
    report_rows = []
    placeholder_columns = {
        "rule_name": F.lit(None).cast("string"),
        "statement_no": F.lit(0),
    }
    violations = {
        name: [df.limit(0).withColumns(placeholder_columns)]
        for name, df in tables.items()
    }
    for statement_no, raw_statement in enumerate(
        (script or REORGANISATION_SCRIPT)["statements"], start=1
    ):
        result = database.execute(
            _parse_statement(spark, raw_statement, database.tables)
        )
        report_rows += [
            (statement_no, name, result.applied, *counts)
            for name, counts in result.counts.items()
        ]
        for name, df in result.offending.items():
            violations[name].append(df.withColumn("statement_no", F.lit(statement_no)))

    violation_tables = {
        f"{name}_offending": union_all(dfs) for name, dfs in violations.items()
    }
    counts = {"row_counts": literal_table(spark, REPORT_COLUMNS, report_rows)}
    return (
        VersionedOutput(spark, output_dir)
        .publish(database.tables | violation_tables | counts)
        .read("row_counts")
        .drop("inserted")
    )


def _build_enforced_specs(actions: Mapping[str, Mapping[str, str]]) -> list[TableSpec]:
    if unknown_keys := actions.keys() - DEFAULT_REFERENTIAL_ACTIONS.keys():
        raise ValueError(
            f"There is no reference {', '.join(sorted(unknown_keys))}; choose from {', '.join(DEFAULT_REFERENTIAL_ACTIONS)}"
        )
    specs = []
    for spec in SCRIPTED_TABLES:
        # Keep only the foreign keys for job history, since its other rules depend on parsed dates.
        rules = dict(spec.foreign_keys if spec is JOB_HISTORY else spec.rules)
        for name, foreign_key in spec.foreign_keys.items():
            if foreign_key.name in DEFAULT_REFERENTIAL_ACTIONS:
                resolved_actions = {
                    **DEFAULT_REFERENTIAL_ACTIONS[foreign_key.name],
                    **actions.get(foreign_key.name, {}),
                }
                rules[name] = replace(
                    foreign_key,
                    **{
                        event: ReferentialAction(action)
                        for event, action in resolved_actions.items()
                    },
                )
            else:
                del rules[name]
        rules |= {
            f"{name}_required": required(name)
            for name in spec.required
            if name not in spec.key
        }
        specs.append(
            replace(
                spec,
                rules=rules
                | ({"primary_key": PrimaryKey(spec.key)} if spec.key else {}),
            )
        )
    return specs


def _parse_statement(
    spark: SparkSession, raw_statement: Mapping, tables: Tables
) -> Statement:
    """Parse a DML statement, rejecting unknown keys so that a misspelled "where" cannot delete all rows."""
    where = F.expr(raw_statement["where"]) if "where" in raw_statement else None
    match raw_statement:
        case {"insert": table, "rows": query, **others} if others.keys() <= {"columns"}:
            df = run_query(spark, query, tables, {})
            return Insert(
                table,
                df.toDF(
                    *others.get("columns", tables[table].columns[: len(df.columns)])
                ),
            )
        case {"update": table, "set": assignments, **others} if others.keys() <= {
            "where"
        }:
            return Update(
                table,
                {name: F.expr(value) for name, value in assignments.items()},
                where,
            )
        case {"delete": table, **others} if others.keys() <= {"where"}:
            return Delete(table, where)
    raise ValueError(f"This is no insert, update or delete: {raw_statement}")
