"""Tests for change log jobs against hand-computed rows or a day-by-day reference implementation."""

import random
from datetime import date, timedelta
from decimal import Decimal
from statistics import mean

import pytest

from tablewright.jobs.changes.closing import staff_daily_close
from tablewright.jobs.changes.history import (
    dirty_read_audit,
    unit_serializability_audit,
)
from tablewright.jobs.changes.merging import (
    employee_change_flush,
    employee_checked_flush,
    employee_upsert,
)
from tablewright.jobs.changes.payroll import payroll_planned_raises
from tablewright.jobs.reports.pay import salary_summary
from tablewright.plans.skew import TASK_ROWS_SETTING
from tablewright.sources.output import VersionedOutput
from tests.support import START, to_multiset, make_change, employee


def test_flush_with_late_arriving_changes_matches_full_recompute(
    spark, deliver, output_dir
):
    employees = [employee(employee_id, department_id=50) for employee_id in (1, 2, 3)]
    input_dir = deliver(
        employees=employees,
        employee_changes=[
            make_change(5, "merge", 1, salary=5),
            make_change(6, "remove", 3),
        ],
    )
    employee_change_flush(spark, input_dir, output_dir)
    deliver(
        employee_changes=[
            make_change(3, "remove", 2),
            make_change(2, "merge", 3),
            make_change(1, "merge", 1, salary=1),
        ]
    )
    incremental_df = employee_change_flush(spark, input_dir, output_dir)
    assert to_multiset(
        incremental_df.select("employee_id", "salary", "last_change_id")
    ) == to_multiset([(1, 5, 5)])
    assert to_multiset(incremental_df) == to_multiset(
        employee_change_flush(spark, input_dir)
    )


@pytest.mark.parametrize("cutoffs", [[None], [1, None]])
def test_cancelled_delete_preserves_department_manager_and_version(
    spark, deliver, output_dir, cutoffs
):
    employees = [employee(1, department_id=50, manager_id=9, version=7)]
    input_dir = deliver(
        employees=employees,
        employee_changes=[
            make_change(1, "remove", 1),
            make_change(2, "persist", 1, salary=2),
        ],
    )
    for cutoff in cutoffs:
        employee_change_flush(spark, input_dir, output_dir, cutoff=cutoff)
    (row,) = VersionedOutput(spark, output_dir).latest().read("employees").collect()
    assert (row.department_id, row.manager_id, row.version, row.salary) == (50, 9, 7, 2)


@pytest.mark.parametrize(
    ("log", "violations", "salaries"),
    [
        (
            [
                make_change(1, "merge", 1, salary=7),
                make_change(2, "merge", 3, salary=-2),
            ],
            [],
            [7, 1000, -2],
        ),
        (
            [make_change(1, "merge", 3, email="doe2"), make_change(2, "remove", 1)],
            [2, 2, 3],
            [1000, 1000, -1],
        ),
    ],
    ids=["commits", "rolls_back"],
)
def test_checked_flush_is_atomic(spark, deliver, output_dir, log, violations, salaries):
    employees = [employee(1), employee(2, manager_id=1), employee(3, salary=-1)]
    input_dir = deliver(
        employees=employees,
        employee_changes=log,
        jobs=[("SW_DEV", "Developer", 1, 2)],
        departments=[],
    )
    violation_rows = employee_checked_flush(spark, input_dir, output_dir).collect()
    assert sorted(row.employee_id for row in violation_rows) == violations
    snapshot = VersionedOutput(spark, output_dir).latest()
    assert snapshot.report["committed"] == (not violations)
    assert to_multiset(
        snapshot.read("employees").select("employee_id", "salary")
    ) == to_multiset(enumerate(salaries, start=1))


def test_upsert_output_is_readable_by_downstream_jobs(spark, deliver, output_dir):
    changes = [
        make_change(1, "merge", 2, salary=4_999_999_000),
        make_change(2, "raise", 2, salary_delta=1),
    ]
    input_dir = deliver(employees=[employee(1)], employee_changes=changes)
    employee_upsert(spark, input_dir, output_dir)
    snapshot_dir = VersionedOutput(spark, output_dir).latest().folder
    assert {2, 2_500_000_000, 4_999_999_000} <= set(
        salary_summary(spark, snapshot_dir).first()
    )
    raises_df = payroll_planned_raises(spark, [snapshot_dir, input_dir]).where(
        "employee_id = 2"
    )
    assert to_multiset(raises_df) == to_multiset([(2, 4_999_999_000, 1, 4_999_999_001)])


def test_daily_close_resumes_without_reapplying_raises(spark, deliver, output_dir):
    employees = [
        employee(1, department_id=50),
        employee(2, department_id=50),
        employee(3, department_id=60, salary=None),
    ]
    large_raise = Decimal("9999999999.99")
    day_one_changes = [
        make_change(1, "raise", 1, salary_delta=5),
        make_change(2, "remove", 1),
        make_change(3, "persist", 1, salary=10),
    ]
    day_one_changes += [
        make_change(4, "remove", 2),
        make_change(5, "raise", 3, salary_delta=5),
        make_change(6, "persist", None),
    ]
    day_two_changes = [make_change(25, "persist", 2), make_change(26, "remove", 3)]
    day_two_changes += [
        make_change(change_id, "raise", 1, salary_delta=large_raise)
        for change_id in (27, 28, 28)
    ]
    input_dir = deliver(
        employees=employees, employee_changes=[*day_one_changes, *day_two_changes]
    )
    monday = date(2024, 3, 4)
    tuesday = date(2024, 3, 5)
    staff_daily_close(spark, input_dir, output_dir, through=monday)
    deliver(employee_changes=[make_change(7, "raise", 1, salary_delta=1)])

    expected = [
        (monday, 50, 1, 15, 0, 1),
        (monday, 60, 1, 0, 0, 0),
        (tuesday, 50, 1, 15 + 2 * large_raise, 0, 0),
    ]
    expected += [(tuesday, 60, 0, 0, 0, 1), (tuesday, None, 1, 1000, 1, 0)]
    assert to_multiset(staff_daily_close(spark, input_dir, output_dir)) == to_multiset(
        expected
    )
    assert VersionedOutput(spark, f"{output_dir}/late").latest().report == {
        "late_rows": 1
    }
    assert 15 + 2 * large_raise in tuple(
        salary_summary(
            spark, VersionedOutput(spark, output_dir).latest().folder
        ).first()
    )


def test_dirty_read_audit_matches_daily_replay(spark, deliver):
    rng = random.Random(3)
    changes = [
        make_change(
            change_id,
            rng.choice(["merge", "merge", "persist", "remove", "raise"]),
            rng.choice([None, *range(8)]),
        )
        | {"unit_id": change_id % 20, "salary": rng.choice([None, *range(1, 9)])}
        | {
            "changed_at": START
            + timedelta(days=change_id % 20 // 5 * 5, hours=rng.randrange(48))
        }
        for change_id in rng.sample(range(200), 90)
    ]
    txn_outcomes = {
        txn_id: (
            START + timedelta(days=txn_id // 5 * 5, hours=rng.randrange(90)),
            rng.choice(["commit", "rollback"]),
        )
        for txn_id in range(19)
    }
    days_by_txn = {
        txn_id: [
            row["changed_at"].date() for row in changes if row["unit_id"] == txn_id
        ]
        for txn_id in range(20)
    }
    end_days = {
        txn_id: max([ended_at.date(), *days_by_txn[txn_id]])
        for txn_id, (ended_at, _) in txn_outcomes.items()
    }

    def compute_expected_row(isolation: str, day: date) -> tuple:
        completed_txns = {
            txn_id: outcome
            for txn_id, (_, outcome) in txn_outcomes.items()
            if end_days[txn_id] <= day
        }
        visible_outcomes = (
            {"commit"} if isolation == "read_committed" else {"commit", None}
        )
        salaries = dict.fromkeys(range(5), 1000)
        for row in sorted(changes, key=lambda row: row["change_id"]):
            if (
                row["changed_at"].date() <= day
                and completed_txns.get(row["unit_id"]) in visible_outcomes
                and row["op"] != "raise"
            ):
                salaries[row["employee_id"]] = (
                    "gone" if row["op"] == "remove" else row["salary"]
                )
        active_salaries = [
            salary
            for employee_id, salary in salaries.items()
            if salary != "gone" and employee_id is not None
        ]
        open_txn_count = sum(
            txn_id not in completed_txns and min(days) <= day
            for txn_id, days in days_by_txn.items()
            if days
        )
        return (
            isolation,
            day,
            len(active_salaries),
            float(mean(salary for salary in active_salaries if salary)),
            open_txn_count,
        )

    outcome_rows = [(txn_id, *outcome) for txn_id, outcome in txn_outcomes.items()]
    input_dir = deliver(
        employees=list(map(employee, range(5))),
        employee_changes=changes * 2,
        unit_endings=outcome_rows,
    )
    rows = dirty_read_audit(spark, input_dir).collect()
    days = [
        START.date() + timedelta(offset)
        for offset in range((max(end_days.values()) - START.date()).days + 1)
    ]
    assert to_multiset(rows) == to_multiset(
        compute_expected_row(level, day)
        for level in ("read_committed", "read_uncommitted")
        for day in days
    )
    stats_by_day = {day: {row[2:] for row in rows if row.day == day} for day in days}
    assert {len(stats_by_day[row.day]) for row in rows if not row.open_units} == {1}
    assert 2 in map(len, stats_by_day.values())


def test_transactions_in_write_conflict_cycle_are_not_serializable(spark, deliver):
    # Transaction IDs per employee, in write order. Transaction 9 is rolled back; otherwise 4 would join the cycle.
    txns_by_employee = {
        101: [1, 2],
        102: [2, 3, 3],
        103: [3, 1, 4],
        104: [4, 9],
        105: [9, 1],
        106: [5, 6, 5],
        None: [4, 1],
    }
    writes = [
        (employee_id, txn_id)
        for employee_id, txn_ids in txns_by_employee.items()
        for txn_id in txn_ids
    ]
    changes = [
        make_change(change_id, "raise", employee_id, unit_id=txn_id)
        for change_id, (employee_id, txn_id) in enumerate(writes)
    ]
    outcome_rows = [
        (txn_id, START, "rollback" if txn_id == 9 else "commit") for txn_id in range(10)
    ]
    audit_df = unit_serializability_audit(
        spark, deliver(employee_changes=changes * 2, unit_endings=outcome_rows)
    )
    expected = [
        (1, 1, 1, 3, False),
        (2, 1, 1, 3, False),
        (3, 1, 1, 3, False),
        (4, 1, 4, 1, True),
    ]
    assert to_multiset(audit_df) == to_multiset(
        [*expected, (5, 1, 5, 2, False), (6, 1, 5, 2, False)]
    )


def test_serializability_audit_bounds_query_count_for_hot_key(
    spark, deliver, recording, tiny_tasks
):
    spark.conf.set(TASK_ROWS_SETTING, 1000)
    txn_ids = random.Random(1).sample(range(10**6), 2500)
    cycle, tail = txn_ids[:2200], txn_ids[2200:]
    changes = [
        make_change(change_id, "raise", 101, unit_id=txn_id)
        for change_id, txn_id in enumerate([*cycle, cycle[0], *tail])
    ]
    input_dir = deliver(
        employee_changes=changes,
        unit_endings=[(txn_id, START, "commit") for txn_id in txn_ids],
    )
    with recording() as metrics:
        audit_rows = to_multiset(unit_serializability_audit(spark, input_dir))
    expected_cycle_rows = [
        (txn_id, 1, min(cycle), len(cycle), False) for txn_id in cycle
    ]
    assert audit_rows == to_multiset(
        [*expected_cycle_rows, *((txn_id, 1, txn_id, 1, True) for txn_id in tail)]
    )
    assert len(metrics.plans) < 42
