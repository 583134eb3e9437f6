"""Test that findings refreshed incrementally across change logs match a full audit of the database."""

from tablewright.jobs.audits.refresh import AUDITED_TABLES, hr_audit_refresh
from tablewright.jobs.loading.staff import read_staff_tables
from tablewright.model.staff import EMPLOYEE_CHANGES
from tablewright.operators import findings
from tablewright.sources.output import VersionedOutput
from tests.support import to_multiset, make_change, employee


def test_second_change_log_updates_previous_findings_incrementally(
    spark, frame, deliver, output_dir, tmp_path, monkeypatch
):
    history_row = (1, "01-JAN-2010", "01-JAN-2011", "SW_DEV", 50)
    input_dir = deliver(
        jobs=[("SW_DEV", "Developer", None, None)],
        locations=[],
        departments=[(50, "Tools", 1, None)],
        employees=[
            employee(1),
            employee(2, manager_id=1),
            employee(3, email="doe2", salary=-1),
        ],
        job_history=[history_row, history_row, (None,) * 5],
        employee_changes=[
            make_change(1, "remove", 1),
            make_change(1, "remove", 1),
            make_change(2, "merge", 3, salary=-2),
        ],
    )

    def refresh_and_get_deltas(input_dirs):
        return to_multiset(
            hr_audit_refresh(spark, input_dirs, output_dir).where(
                "added + resolved > 0"
            )
        )

    orphan_counts = [
        ("departments", "manager_id", 1),
        ("employees", "manager_id", 1),
        ("job_history", "employee_id", 2),
    ]
    resolved_duplicates = ("employees", "email_unique", 2, 0, 2, 0)
    assert refresh_and_get_deltas(input_dir) == to_multiset(
        [
            resolved_duplicates,
            *(
                (table, rule, 0, count, 0, count)
                for table, rule, count in orphan_counts
            ),
        ]
    )

    next_dir = str(tmp_path / "next")
    frame(EMPLOYEE_CHANGES.schema, [make_change(3, "persist", 1)]).write.parquet(
        f"{next_dir}/employee_changes.parquet"
    )
    with monkeypatch.context() as without_full_audit:
        without_full_audit.delattr(findings, "find_all")
        second_deltas = refresh_and_get_deltas(
            [VersionedOutput(spark, output_dir).latest().folder, next_dir, input_dir]
        )
    assert second_deltas == to_multiset(
        (table, rule, count, 0, count, 0) for table, rule, count in orphan_counts
    )

    version = VersionedOutput(spark, output_dir).latest()
    tables = read_staff_tables(spark, [version.folder, input_dir])
    for spec in AUDITED_TABLES:
        assert to_multiset(version.read(f"{spec.name}_findings")) == to_multiset(
            findings.find_all(tables, spec)
        )
    assert to_multiset(version.read("employees_findings")) == to_multiset(
        [(3, "salary_positive", 1)]
    )
