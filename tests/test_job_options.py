"""Tests for non-default job parameters, reruns, and command-line invocation."""

from decimal import Decimal

import pytest

from tablewright import cli
from tablewright.functions.dates import get_current_date
from tablewright.jobs.audits.constraints import make_columns_required
from tablewright.jobs.cascades.deletes import employee_delete_restrict
from tablewright.jobs.cascades.rekeys import job_code_rename_cascade
from tablewright.jobs.changes.bulk import employee_bulk_delete
from tablewright.jobs.changes.hiring import hire_employees
from tablewright.jobs.changes.merging import (
    compare_employee_snapshots,
    employee_change_flush,
)
from tablewright.jobs.changes.payroll import payroll_planned_raises
from tablewright.jobs.changes.versioned import employee_versioned_merge
from tablewright.jobs.loading.school import rating_database_refresh, social_graph_load
from tablewright.jobs.reports.search import (
    employees_by_first_name_and_pay,
    employees_by_name,
    sql_search,
)
from tablewright.model.staff import EMPLOYEES
from tablewright.registry import JOBS
from tablewright.sources.output import VersionedOutput
from tests.support import to_multiset, make_change, employee

DEVELOPER_JOB_ROW = ("SW_DEV", "Developer", None, None)


def test_incremental_flush_matches_single_flush(spark, deliver, output_dir):
    change_log = [
        make_change(1, "remove", 1),
        make_change(2, "merge", 2, salary=7),
        make_change(3, "persist", 1),
        make_change(4, "remove", 3),
    ]
    input_dir = deliver(
        employees=[
            employee(employee_id, department_id=50) for employee_id in (1, 2, 3)
        ],
        employee_changes=change_log,
    )
    first_flush_df = employee_change_flush(spark, input_dir, output_dir, cutoff=2)
    assert to_multiset(
        first_flush_df.select("employee_id", "last_change_id")
    ) == to_multiset([(2, 2), (3, None)])

    employee_change_flush(spark, input_dir, output_dir)
    employee_change_flush(spark, input_dir, f"{output_dir}-at-once")
    incremental_output, single_flush_output = (
        VersionedOutput(spark, path).latest()
        for path in (output_dir, f"{output_dir}-at-once")
    )
    assert to_multiset(incremental_output.read("employees")) == to_multiset(
        single_flush_output.read("employees")
    )
    with pytest.raises(ValueError, match="already applied"):
        employee_change_flush(spark, input_dir, output_dir, cutoff=3)


def test_snapshot_comparison_detects_inserts_updates_and_deletes(
    spark, frame, deliver, tmp_path
):
    newer_rows = [employee(1, first_name="Al", salary=1200), employee(2), employee(4)]
    frame(EMPLOYEES.schema, newer_rows).write.parquet(
        f"{tmp_path}/newer/employees.parquet"
    )
    input_dir = deliver(employees=[employee(1), employee(2, manager_id=1), employee(3)])
    expected = [
        (1, "updated", "first_name,salary", 1000, 1200),
        (3, "deleted", None, 1000, None),
    ]
    expected += [(4, "inserted", None, None, 1000)]
    assert to_multiset(
        compare_employee_snapshots(spark, input_dir, newer_dir=f"{tmp_path}/newer")
    ) == to_multiset(expected)


def test_planned_raises_are_idempotent(spark, deliver, output_dir):
    input_dir = deliver(
        employees=[employee(1)],
        employee_changes=[make_change(1, "raise", 1, salary_delta=50)] * 2,
    )
    for _ in range(2):
        payroll_planned_raises(spark, input_dir, output_dir)
    assert (
        VersionedOutput(spark, output_dir).latest().read("employees").first().salary
        == 1050
    )


def test_schema_rebuild_is_idempotent(spark, deliver, output_dir):
    input_dir = deliver(
        movies=[(1, "Tide", 1950, None)],
        ratings=[(1, 1, 4, None)],
        students=[],
        student_links=[(1, 2, "friend")],
    )
    for _ in range(2):
        rating_database_refresh(
            spark, input_dir, f"{output_dir}/movies", schema="films"
        )
        social_graph_load(spark, input_dir, f"{output_dir}/graph", schema="pupils")
    assert to_multiset(spark.table("films.movies")) == to_multiset(
        [(1, "Tide", 1975, None)]
    )
    assert to_multiset(spark.table("pupils.friends")) == to_multiset([(1, 2), (2, 1)])


def test_first_hire_gets_id_one_and_default_email_and_hire_date(spark, deliver):
    request = make_change(1, "persist", None, email=None, hire_date=None)
    min_hire_date = get_current_date(spark)
    (hire,) = hire_employees(
        spark,
        deliver(employees=[], employee_changes=[request], jobs=[DEVELOPER_JOB_ROW]),
    ).collect()
    assert (hire.employee_id, hire.email) == (1, "emp1")
    assert min_hire_date <= hire.hire_date <= get_current_date(spark)


def test_version_increment_does_not_overflow_stored_type(spark, deliver):
    change_log = [
        make_change(change_id, "merge", 1, version=32_767, salary=change_id)
        for change_id in (1, 2)
    ]
    result_df = employee_versioned_merge(
        spark,
        deliver(employees=[employee(1, version=32_767)], employee_changes=change_log),
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 1, "applied", 32_768, 1), (2, 1, "stale", 32_768, 1)]
    )


def test_delete_restrict_allows_circular_references_within_batch(
    spark, deliver, output_dir
):
    employees = [employee(1, manager_id=2), employee(2, manager_id=1), employee(3)]
    change_log = [make_change(1, "remove", 1), make_change(2, "remove", 2)]
    input_dir = deliver(
        employees=employees, employee_changes=change_log, departments=[], job_history=[]
    )
    assert (
        not employee_delete_restrict(spark, input_dir, output_dir)
        .where("blocked")
        .count()
    )
    assert to_multiset(
        VersionedOutput(spark, output_dir)
        .latest()
        .read("employees")
        .select("employee_id")
    ) == to_multiset([(3,)])


def test_renaming_job_to_existing_code_is_rejected(spark, deliver, output_dir):
    input_dir = deliver(
        jobs=[DEVELOPER_JOB_ROW, ("SW_ENG", "Engineer", None, None)],
        employees=[employee(1)],
        job_history=[],
    )
    assert not job_code_rename_cascade(spark, input_dir, output_dir).count()
    assert VersionedOutput(spark, output_dir).latest().table_names == [
        "blocking_jobs_key"
    ]


def test_only_eligible_columns_are_declared_not_null(spark, deliver, output_dir):
    make_columns_required(
        spark,
        deliver(employees=[], ratings=[(1, 1, 5, None)], student_links=[]),
        output_dir,
    )
    declarations = VersionedOutput(spark, output_dir).latest().report["declarations"]
    assert (
        declarations["ratings"]
        == "reviewer_id bigint, movie_id bigint, stars int NOT NULL, rating_date date"
    )
    for column_ddl in (
        "email varchar(25) NOT NULL,",
        "job_id varchar(10),",
        "department_id bigint,",
    ):
        assert column_ddl in declarations["employees"]


def test_search_parameters_are_safe_from_sql_injection(spark, deliver):
    # Synthetic value that mimics a SQL injection attempt.
    injection_payload = "x' OR '1' = '1 \\ :last ? {employees}"
    input_dir = deliver(
        employees=[
            employee(1, first_name=injection_payload, salary=10_000),
            employee(2, first_name="x"),
        ]
    )
    assert (
        employees_by_name(
            spark, input_dir, first_name=injection_payload, last_name="Doe"
        ).count()
        == 1
    )
    assert (
        employees_by_first_name_and_pay(
            spark, input_dir, injection_payload, "SW_DEV", "9e3"
        ).count()
        == 1
    )
    assert (
        employees_by_first_name_and_pay(
            spark, input_dir, injection_payload, "SW_DEV", "10000.001"
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="not a number"):
        employees_by_first_name_and_pay(spark, input_dir, "x", "SW_DEV", "NaN")


def test_sql_search_accepts_output_version_as_input_dir(spark, deliver, output_dir):
    input_dir = deliver(
        employees=[employee(1), employee(2), employee(3)],
        employee_changes=[make_change(1, "remove", 3)],
    )
    employee_bulk_delete(spark, input_dir, output_dir)
    query = "SELECT employee_id FROM {employees} WHERE employee_id > :lowest"
    result_df = sql_search(
        spark,
        VersionedOutput(spark, output_dir).latest().folder,
        query=query,
        parameters={"lowest": "1"},
    )
    assert to_multiset(result_df) == to_multiset([(2,)])


def test_cli_passes_typed_options_to_job(spark, deliver, output_dir, capsys):
    input_dir = deliver(employees=[employee(1, job_id="WH_PICK")])
    cli.main(
        [
            "job_salary_uplift",
            input_dir,
            "--output-dir",
            output_dir,
            "--job-id",
            "WH_PICK",
            "--factor",
            "1.25",
        ]
    )
    assert "1250.00" in capsys.readouterr().out
    assert VersionedOutput(spark, output_dir).latest().read(
        "employees"
    ).first().salary == Decimal("1250.00")


def test_cli_accepts_every_registered_job():
    parser = cli.build_parser()
    required_args = {
        "import_employees": ["--url", "jdbc:none"],
        "compare_employee_snapshots": ["--newer-dir", "newer"],
        "load_script_tables": ["--tables", '{"films": "id int"}'],
        "sql_search": ["--query", "SELECT :n", "--parameters", '{"n": 1}'],
    }
    assert all(
        parser.parse_args([name, "tables", *required_args.get(name, [])]).job == name
        for name in JOBS
    )
    with pytest.raises(SystemExit):
        parser.parse_args(["import_employees", "tables"])
