"""End-to-end job tests on the shared dataset, covering SQL equivalence, physical plans, and published tables."""

import inspect
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import duckdb
import pyarrow as pa
import pytest

from tablewright.jobs import get_equivalent_sql
from tablewright.jobs.loading.scripts import load_seed_script
from tablewright.model import TABLES
from tablewright.registry import JOBS
from tablewright.sources.output import OutputVersion, VersionedOutput
from tests.support import to_multiset

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_equivalent_sql(job)]
JOBS_WITH_DEFAULTS = [
    name
    for name, job in JOBS.items()
    if job is not load_seed_script
    and sum(
        parameter.default is parameter.empty
        for parameter in inspect.signature(job).parameters.values()
    )
    == 2
]
ENTITY_COLUMNS = (
    "employee_id, first_name, last_name, email, phone_number, hire_date, job_id, salary"
)


@dataclass
class Run:
    """A completed job run. DuckDB exposes its inputs, returned rows (``result``), and published tables (``new.*``)."""

    result: pa.Table
    edition: OutputVersion | None
    plans: list[dict]
    database: duckdb.DuckDBPyConnection

    def rows(self, sql: str):
        return to_multiset(self.database.sql(sql).fetchall())

    def value(self, sql: str):
        return self.database.sql(sql).fetchall()[0][0]


@pytest.fixture(scope="module")
def run(spark, data_dir, event_log_dir, tmp_path_factory):
    @cache
    def run_once(name: str) -> Run:
        output = VersionedOutput(spark, str(tmp_path_factory.mktemp(name)))
        job_kwargs = (
            {"output_dir": output.folder}
            if "output_dir" in inspect.signature(JOBS[name]).parameters
            else {}
        )
        with next(event_log_dir.glob("local-*")).open("rb") as event_log:
            event_log.seek(0, 2)
            result = JOBS[name](spark, data_dir, **job_kwargs).toArrow()
            complete_lines = [
                line
                for line in event_log
                if line.startswith(b'{"Event"') and line.endswith(b"\n")
            ]
        plans = [
            json.loads(line)["sparkPlanInfo"]
            for line in complete_lines
            if b'"sparkPlanInfo"' in line
        ]

        connection = duckdb.connect()
        connection.register("result", result)
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        connection.execute("CREATE SCHEMA new")
        output_version = output.latest()
        for table in output_version.table_names if output_version else []:
            connection.execute(
                f"CREATE VIEW new.{table} AS FROM '{output_version.path(table)}/*.parquet'"
            )
        return Run(result, output_version, plans, connection)

    return run_once


def iter_plan_operators(plan: dict) -> Iterator[dict]:
    yield plan
    for child in plan["children"]:
        yield from iter_plan_operators(child)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_result_matches_equivalent_sql(run, name):
    job = run(name)
    sql = get_equivalent_sql(JOBS[name])
    assert job.result.column_names == list(job.database.sql(sql).columns)
    assert to_multiset(job.result) == job.rows(sql)


@pytest.mark.parametrize("name", JOBS_WITH_DEFAULTS)
def test_plan_avoids_cross_joins_python_udfs_and_single_partition_windows(run, name):
    nodes = [
        operator for plan in run(name).plans for operator in iter_plan_operators(plan)
    ]
    assert nodes
    assert not {node["nodeName"] for node in nodes} & {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    }
    for window in (node for node in nodes if node["nodeName"] == "Window"):
        shuffles = [
            node["simpleString"]
            for node in iter_plan_operators(window)
            if node["nodeName"] == "Exchange"
        ]
        assert "SinglePartition" not in shuffles[0]


def test_database_load_splits_valid_and_rejected_rows_then_checks_foreign_keys(
    run, spark
):
    job = run("hr_database_load")
    for table in ("jobs", "locations", "departments", "employees"):
        union_sql = f"FROM new.{table} UNION ALL SELECT * EXCLUDE broken_rules FROM new.{table}_rejected"
        assert job.rows(union_sql) == job.rows(f"FROM {table}")
    assert job.value("SELECT count(DISTINCT email) = count(*) FROM new.employees")
    assert job.value(
        "SELECT count(DISTINCT (employee_id, start_date)) = count(*) FROM new.job_history"
    )
    assert job.value(
        "SELECT violations FROM new.broken_references WHERE rule_name = 'employee_id'"
    ) == job.value(
        "SELECT count(*) FROM new.job_history ANTI JOIN new.employees USING (employee_id)"
    )
    assert dict(spark.table("staff.job_history").dtypes)["start_date"] == "date"


def test_job_history_load_preserves_raw_text_of_rejected_rows(run):
    job = run("job_history_load")
    assert job.rows("FROM new.job_history") == job.rows(
        "SELECT * EXCLUDE status FROM result WHERE status = 'loaded'"
    )
    assert job.rows(
        "SELECT * EXCLUDE status FROM new.job_history_rejected"
    ) <= job.rows("FROM job_history")
    assert job.edition.row_count("job_history") + job.edition.row_count(
        "job_history_rejected"
    ) == len(job.result)


@pytest.mark.parametrize(
    ("name", "published", "returned"),
    [
        ("employee_upsert", ENTITY_COLUMNS, ENTITY_COLUMNS),
        ("employee_protected_merge", ENTITY_COLUMNS, ENTITY_COLUMNS),
        ("job_salary_uplift", "employee_id, salary", "employee_id, salary"),
        ("payroll_planned_raises", "employee_id, salary", "employee_id, new_salary"),
        (
            "department_delete_set_null",
            "employee_id, department_id",
            "employee_id, department_id",
        ),
    ],
)
def test_published_employees_match_result_and_preserve_other_columns(
    run, name, published, returned
):
    job = run(name)
    assert job.rows(f"SELECT {published} FROM new.employees") == job.rows(
        f"SELECT {returned} FROM result"
    )
    unchanged_sql = "SELECT employee_id, commission_pct, manager_id, version FROM {}"
    assert job.rows(unchanged_sql.format("employees")) <= job.rows(
        unchanged_sql.format("new.employees")
    )


@pytest.mark.parametrize(
    ("name", "final_salary", "refusals"),
    [
        ("payroll_guarded_raises", "max(new_salary)", "NOT allowed"),
        ("payroll_raises_in_order", "max(salary_after)", "status != 'applied'"),
    ],
)
def test_guarded_payroll_publishes_final_salaries_and_rejected_raises(
    run, name, final_salary, refusals
):
    job = run(name)
    assert job.rows("SELECT employee_id, salary FROM new.employees") == job.rows(
        f"SELECT employee_id, coalesce({final_salary}, max(salary))"
        " FROM employees LEFT JOIN result USING (employee_id) GROUP BY ALL"
    )
    assert job.edition.row_count("raises_refused") == job.value(
        f"SELECT count(*) FROM result WHERE {refusals}"
    )


@pytest.mark.parametrize(
    ("name", "saved", "deleted"),
    [
        ("employee_versioned_merge", "status = 'applied'", "false"),
        ("employee_unit_commit", "status = 'committed'", "false"),
        ("employee_edit_commit", "outcome = 'updated'", "outcome = 'deleted'"),
    ],
)
def test_versioned_writes_publish_exactly_the_accepted_changes(
    run, name, saved, deleted
):
    job = run(name)
    assert job.rows(f"SELECT {ENTITY_COLUMNS}, version FROM new.employees") == job.rows(
        f"""SELECT {ENTITY_COLUMNS}, version_after
            FROM employee_changes JOIN result USING (change_id, employee_id)
            WHERE {saved}
            QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY change_id DESC) = 1
            UNION ALL
            SELECT {ENTITY_COLUMNS}, version
            FROM employees ANTI JOIN (FROM result WHERE {saved} OR {deleted}) USING (employee_id)"""
    )


def test_hires_are_appended_with_nulls_for_omitted_columns(run):
    job = run("hire_new_employees")
    expected_sql = (
        "FROM employees UNION ALL BY NAME SELECT * EXCLUDE change_id FROM result"
    )
    assert job.rows("FROM new.employees") == job.rows(expected_sql)
    assert job.rows(
        "SELECT change_id FROM new.requests_refused UNION ALL SELECT change_id FROM result"
    ) == job.rows(
        "SELECT DISTINCT change_id FROM employee_changes WHERE op = 'persist' AND employee_id IS NULL"
    )


def test_checked_insert_appends_committed_transactions_and_quarantines_the_rest(run):
    job = run("employee_checked_insert")
    inserted_versions = job.rows(
        "SELECT version FROM new.employees ANTI JOIN employees USING (employee_id)"
    )
    assert inserted_versions == {
        (0,): job.value("SELECT sum(candidates) FROM result WHERE committed")
    }
    assert job.rows(
        "SELECT unit_id, count(*) FROM new.candidates_refused GROUP BY ALL"
    ) == job.rows("SELECT unit_id, candidates FROM result WHERE NOT committed")


@pytest.mark.parametrize(
    ("name", "blocking_rows"),
    [
        ("employee_delete_restrict", "reports + departments_managed + history_rows"),
        ("department_rekey_restrict", "employee_refs + history_refs"),
    ],
)
def test_rejected_change_publishes_only_blocking_rows(run, name, blocking_rows):
    job = run(name)
    assert job.edition.report["refused"]
    assert all(table.startswith("blocking_") for table in job.edition.table_names)
    written_count = sum(map(job.edition.row_count, job.edition.table_names))
    assert written_count == job.value(f"SELECT sum({blocking_rows}) FROM result")


@pytest.mark.parametrize(
    "name", ["location_delete_cascade_multilevel", "hr_delete_cascade_cyclic"]
)
def test_cascade_delete_creates_no_orphaned_rows(run, name):
    job = run(name)
    deleted_employees_sql = (
        "SELECT employee_id FROM employees EXCEPT SELECT employee_id FROM new.employees"
    )
    deleted_departments_sql = "SELECT department_id FROM departments EXCEPT SELECT department_id FROM new.departments"
    assert job.rows(deleted_employees_sql)
    assert not job.rows(
        f"FROM new.employees WHERE manager_id IN ({deleted_employees_sql}) OR department_id IN ({deleted_departments_sql})"
    )
    assert not job.rows(
        f"FROM new.departments WHERE manager_id IN ({deleted_employees_sql})"
    )


def test_job_code_rename_preserves_employee_job_titles(run):
    job = run("job_code_rename_cascade")
    titles_sql = (
        "SELECT employee_id, job_title FROM {0}employees JOIN {0}jobs USING (job_id)"
    )
    assert job.rows(titles_sql.format("new.")) == job.rows(titles_sql.format(""))


def test_employee_renumbering_preserves_manager_relationships(run):
    job = run("employee_renumber_cascade")
    managers_sql = "SELECT e.email, m.email FROM {0}employees e JOIN {0}employees m ON m.employee_id = e.manager_id"
    assert job.rows(managers_sql.format("new.")) == job.rows(managers_sql.format(""))
    assert job.rows("FROM new.employee_ids") == job.rows(
        "SELECT old_row_id, new_row_id FROM result WHERE table_name = 'employees'"
    )


def test_rekeyed_students_get_unused_ids(run):
    job = run("student_rekey_set_null")
    existing_ids_sql = (
        "SELECT student_id FROM students UNION SELECT reviewer_id FROM ratings"
    )
    assert not job.rows(
        f"FROM new.students WHERE grade = 12 AND student_id IN ({existing_ids_sql})"
    )
    counts_sql = "SELECT count(*), count(DISTINCT student_id) FROM {}students"
    assert job.rows(counts_sql.format("new.")) == job.rows(counts_sql.format(""))


def test_row_counts_are_reported(run):
    uplift_job = run("job_salary_uplift")
    cascade_job = run("movie_delete_cascade")
    delete_job = run("employee_bulk_delete")
    assert uplift_job.edition.report["matched_rows"] == uplift_job.value(
        "SELECT count(*) FROM result WHERE updated"
    )
    assert cascade_job.edition.report["deleted_rows"] == {
        "movies": cascade_job.value(
            "SELECT count(*) FROM movies WHERE release_year < 1970"
        ),
        "ratings": cascade_job.value("SELECT count(*) FROM ratings")
        - len(cascade_job.result),
    }
    deleted_count = delete_job.value("SELECT count(*) FROM employees") - len(
        delete_job.result
    )
    assert (
        delete_job.value("SELECT sum(affected_rows) FROM new.row_counts")
        == deleted_count
    )


def test_lookup_publishes_missing_keys(run):
    job = run("employee_lookup_by_key")
    assert job.rows("FROM new.missing_keys") == job.rows(
        "SELECT DISTINCT employee_id FROM employee_changes ANTI JOIN employees USING (employee_id)"
        " WHERE employee_id IS NOT NULL"
    )


def test_migration_publishes_exactly_the_cleared_and_intact_rows(run):
    job = run("hr_strict_migration")
    for table in ("jobs", "locations", "departments", "employees", "job_history"):
        counts_sql = f"SELECT count_if(status IN ('cleared', 'intact')), count(*) FROM result WHERE table_name = '{table}'"
        migrated_count = job.edition.row_count(table)
        assert job.rows(counts_sql) == to_multiset(
            [
                (
                    migrated_count,
                    migrated_count + job.edition.row_count(f"{table}_refused"),
                )
            ]
        )
    assert job.rows("SELECT employee_id, manager_id FROM new.employees") == job.rows(
        "SELECT e.employee_id, m.employee_id FROM employees e SEMI JOIN new.employees USING (employee_id)"
        " LEFT JOIN new.employees m ON m.employee_id = e.manager_id"
    )
