"""Tests for DML scripts with constraint enforcement."""

import json
from datetime import date
from decimal import Decimal

import duckdb
import pytest

from tablewright.cli import main
from tablewright.jobs import get_equivalent_sql
from tablewright.jobs.changes.enforced import SCRIPTED_TABLES, hr_enforced_script
from tablewright.sources.output import VersionedOutput
from tests.support import to_multiset, employee


def get_nonzero_counts(result_df) -> dict:
    """Return (violations, updated, deleted) counts by statement and table, omitting all-zero entries."""
    return {
        (row.statement_no, row.table_name): row[3:6]
        for row in result_df.collect()
        if any(row[3:6])
    }


def read_violations(snapshot, table: str, column: str):
    return to_multiset(
        snapshot.read(f"{table}_offending").select("statement_no", column, "rule_name")
    )


@pytest.fixture
def company(deliver):
    def write_hr_tables(*job_ids: str, picker_salary: str = "2500") -> str:
        employees = [
            employee(1, department_id=10),
            employee(
                2,
                department_id=20,
                manager_id=1,
                job_id="WH_PICK",
                salary=picker_salary,
            ),
            employee(3, department_id=30, manager_id=99, job_id="SW_TEST", salary=-5),
            employee(4, department_id=77, job_id="WH_PICK", salary=None, email="doe3"),
        ]
        history = [
            (1, "a", "b", "BK_AUDIT", 30),
            *[(3, None, None, "SW_DEV", 20)] * 2,
            (None, None, None, None, 10),
        ]
        return deliver(
            jobs=[(job_id, "Title", None, None) for job_id in job_ids],
            departments=[
                (10, "Idle", None, 5),
                (20, "Stores", 1, None),
                (30, "Tests", 3, None),
            ],
            employees=employees,
            job_history=history,
        )

    return write_hr_tables


def test_statements_see_earlier_referential_actions(spark, company, output_dir):
    result_df = hr_enforced_script(spark, company("SW_DEV", "BK_AUDIT"), output_dir)
    assert get_nonzero_counts(result_df) == {
        (1, "jobs"): (0, 1, 0),
        (1, "employees"): (0, 1, 0),
        (1, "job_history"): (0, 2, 0),
        (2, "departments"): (0, 0, 1),
        (2, "employees"): (0, 1, 0),
        (2, "job_history"): (0, 1, 0),
        (3, "employees"): (0, 1, 0),
        (4, "departments"): (0, 1, 0),
        (4, "employees"): (0, 1, 1),
        (4, "job_history"): (0, 0, 1),
        (5, "employees"): (1, 0, 0),
        (6, "jobs"): (0, 0, 1),
        (7, "departments"): (0, 0, 1),
        (7, "employees"): (0, 1, 0),
        (7, "job_history"): (0, 2, 0),
    }
    snapshot = VersionedOutput(spark, output_dir).latest()
    employees_df = snapshot.read("employees").select(
        "employee_id", "job_id", "salary", "manager_id", "department_id"
    )
    assert to_multiset(employees_df) == to_multiset(
        [
            (2, "WH_PICK", 500, None, None),
            (3, "SW_TEST", -5, 99, 30),
            (4, "WH_PICK", None, None, 77),
        ]
    )
    assert to_multiset(snapshot.read("job_history")) == to_multiset(
        [(3, None, None, "SW_ENG", None)] * 2 + [(None,) * 5]
    )
    assert read_violations(snapshot, "employees", "job_id") == to_multiset(
        [(5, "SW_DEV", "job_id")]
    )


def test_duplicate_key_and_overflow_rejections_match_equivalent_sql(spark, company):
    input_dir = company("SW_DEV", "SW_ENG", picker_salary="-999999.99")
    connection = duckdb.connect()
    for spec in SCRIPTED_TABLES:
        connection.execute(
            f"CREATE VIEW {spec.name} AS FROM '{input_dir}/{spec.name}.parquet/*.parquet'"
        )
    result_df = hr_enforced_script(spark, input_dir)
    assert to_multiset(result_df) == to_multiset(
        connection.sql(get_equivalent_sql(hr_enforced_script)).fetchall()
    )
    assert get_nonzero_counts(
        result_df.where("statement_no % 2 = 1 AND statement_no < 7")
    ) == {
        (1, "jobs"): (2, 0, 0),
        (3, "employees"): (1, 0, 0),
        (5, "employees"): (0, 1, 0),
    }


def test_inserts_apply_defaults_and_are_atomic(spark, company, output_dir):
    new_hire_sql = "('Roe', 5, 'roe', DATE '2024-04-01', 'SW_DEV', 1.005)"
    columns = ["last_name", "employee_id", "email", "hire_date", "job_id", "salary"]
    statements = [
        {
            "insert": "employees",
            "columns": columns,
            "rows": f"VALUES {new_hire_sql}, (NULL, 6, 'doe1', current_date, 'X', 0)",
        },
        {"insert": "employees", "columns": columns, "rows": f"VALUES {new_hire_sql}"},
        {
            "insert": "job_history",
            "rows": "SELECT employee_id, 'a' FROM {employees} WHERE employee_id > 3",
        },
        {"insert": "jobs", "rows": "VALUES ('RICH', 'Owner', 1e9)"},
    ]
    script = json.dumps({"statements": statements})
    main(
        [
            "hr_enforced_script",
            company("SW_DEV"),
            "--output-dir",
            output_dir,
            "--script",
            script,
            "--show",
            "0",
        ]
    )
    snapshot = VersionedOutput(spark, output_dir).latest()
    counts_df = snapshot.read("row_counts").where("violations + inserted > 0")
    assert to_multiset(
        counts_df.select("statement_no", "violations", "inserted", "rows_after")
    ) == to_multiset([(1, 2, 0, 4), (2, 0, 1, 5), (3, 0, 2, 6), (4, 1, 0, 1)])
    violated_rules = ["last_name_required", "email_unique", "job_id", "salary_positive"]
    expected_violations = [
        (1, 1, "email_unique"),
        *((1, 6, rule) for rule in violated_rules),
    ]
    assert read_violations(snapshot, "employees", "employee_id") == to_multiset(
        expected_violations
    )
    assert read_violations(snapshot, "jobs", "job_id") == to_multiset(
        [(4, "RICH", "min_salary_fits")]
    )
    assert snapshot.read("employees").where("employee_id > 4").collect() == [
        (
            5,
            None,
            "Roe",
            "roe",
            None,
            date(2024, 4, 1),
            "SW_DEV",
            Decimal("1.01"),
            None,
            None,
            None,
            0,
        )
    ]


def test_referential_actions_are_configurable_per_foreign_key_and_event(
    spark, company, output_dir
):
    statements = [
        {
            "update": "departments",
            "set": {"department_id": "50 - department_id"},
            "where": "department_id > 10",
        },
        {"update": "employees", "set": {"employee_id": "employee_id + 1"}},
        {"delete": "jobs", "where": "job_id = 'SW_DEV'"},
        {"delete": "departments", "where": "department_id = 10"},
    ]
    actions = {
        "employees_department_id": {"on_update": "cascade", "on_delete": "cascade"},
        "employees_manager_id": {"on_update": "cascade", "on_delete": "cascade"},
        "employees_job_id": {"on_delete": "set_null"},
        "departments_manager_id": {"on_update": "set_null"},
        "job_history_employee_id": {"on_update": "cascade"},
    }
    script = {"statements": statements}
    result_df = hr_enforced_script(
        spark, company("SW_DEV"), output_dir, script=script, actions=actions
    )
    assert get_nonzero_counts(result_df) == {
        (1, "job_history"): (3, 0, 0),
        (2, "departments"): (0, 2, 0),
        (2, "employees"): (0, 4, 0),
        (2, "job_history"): (0, 3, 0),
        (3, "employees"): (1, 0, 0),
        (3, "job_history"): (2, 0, 0),
        (4, "departments"): (0, 0, 1),
        (4, "employees"): (0, 0, 2),
        (4, "job_history"): (0, 1, 1),
    }
    assert read_violations(
        VersionedOutput(spark, output_dir).latest(), "employees", "employee_id"
    ) == to_multiset([(3, 2, "job_id_required")])


@pytest.mark.parametrize(
    "options",
    [
        {"script": {"statements": [{"delete": "jobs", "wehre": "false"}]}},
        {"script": {"statements": [{"update": "jobs", "set": {"colour": "1"}}]}},
        {"actions": {"employees_desk_id": {}}},
    ],
)
def test_invalid_script_raises_without_publishing(spark, company, output_dir, options):
    with pytest.raises(ValueError, match="no "):
        hr_enforced_script(spark, company(), output_dir, **options)
    assert VersionedOutput(spark, output_dir).latest() is None
