"""Test the lock contention audit and committed replica against pure-Python reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tablewright.jobs.changes.history import lock_contention_audit
from tablewright.jobs.changes.log import ENTITY_COLUMNS, ROW_OPS
from tablewright.sources.output import VersionedOutput
from tablewright.streaming.replica import Replica, stream_committed_replica
from tests.support import START, to_multiset, make_change, employee

EMPLOYEE_ROWS = [
    employee(number, salary=None if number == 3 else 1000) for number in range(8)
] + [employee(99)]


def generate_units_of_work(seed: int, ops: list[str]) -> tuple[list[dict], list[tuple]]:
    """Generate a shuffled change log and unit-of-work end events.

    The log is skewed toward one employee and contains timestamp ties and duplicates.
    A unit's end event may precede its changes or be missing.
    """
    rng = random.Random(seed)
    unit_ids = [-(2**63), *range(24)]
    change_log = [
        make_change(
            change_id,
            rng.choice(ops),
            rng.choice([None, 0, 0, 0, 0, *range(12)]),
            unit_id=rng.choice(unit_ids),
        )
        | {
            "changed_at": START + timedelta(seconds=rng.randrange(30) / 2),
            "read_only": rng.choice([None, False, True]),
        }
        | {
            "salary": rng.choice([None, 10, 20, 30]),
            "salary_delta": rng.choice([None, -1, 0, 2, 5]),
        }
        for change_id in range(160)
    ]
    outcomes = ["commit"] * 4 + ["rollback", "COMMIT"]
    end_events = [
        (unit_id, START + timedelta(seconds=rng.randrange(18)), rng.choice(outcomes))
        for unit_id in unit_ids[:-2]
    ]
    change_log += rng.sample(change_log, 40)
    return rng.sample(change_log, len(change_log)), rng.sample(
        end_events, len(end_events)
    )


def expected_replica_rows(
    change_log: list[dict], end_events: list[tuple]
) -> list[tuple]:
    commit_times = {
        unit_id: ended_at
        for unit_id, ended_at, outcome in end_events
        if outcome == "commit"
    }
    table = {row["employee_id"]: row for row in EMPLOYEE_ROWS}
    committed_changes = (row for row in change_log if row["unit_id"] in commit_times)
    changes_by_sort_key = {
        (commit_times[row["unit_id"]], row["unit_id"], row["change_id"]): row
        for row in committed_changes
    }
    for _, row in sorted(changes_by_sort_key.items()):
        key, current_row = row["employee_id"], table.get(row["employee_id"]) or {}
        if row["op"] in ROW_OPS:
            table[key] = None if row["op"] == "remove" else row
        elif row["op"] == "raise" and None not in (
            row["salary_delta"],
            current_row.get("salary"),
        ):
            table[key] = current_row | {
                "salary": current_row["salary"] + row["salary_delta"],
                "unit_id": row["unit_id"],
            }
    return [
        tuple(map(row.get, (*ENTITY_COLUMNS, "unit_id")))
        for key, row in table.items()
        if row and key is not None
    ]


def test_blocked_requests_match_pairwise_reference(spark, deliver, any_task_size):
    change_log, end_events = generate_units_of_work(1, ["merge", "detach"])
    end_times = {row["unit_id"]: datetime.max for row in change_log} | {
        unit_id: ended_at for unit_id, ended_at, _ in end_events
    }
    expected = set()
    for request in change_log:
        requested_at, key = request["changed_at"], request["employee_id"]
        earlier_requests = (
            row
            for row in change_log
            if (row["changed_at"], row["change_id"])
            < (requested_at, request["change_id"])
        )
        conflicts = (
            row
            for row in earlier_requests
            if row["employee_id"] == key
            and not (row["read_only"] and request["read_only"])
        )
        blockers = {
            row["unit_id"]
            for row in conflicts
            if end_times[row["unit_id"]] > requested_at
        } - {request["unit_id"]}
        if blockers and key is not None:
            last_blocker = max(sorted(blockers), key=end_times.get)
            lock_mode = "shared" if request["read_only"] else "exclusive"
            wait_seconds = (
                None
                if end_times[last_blocker] == datetime.max
                else (end_times[last_blocker] - requested_at).seconds
            )
            expected.add(
                (
                    request["change_id"],
                    request["unit_id"],
                    key,
                    lock_mode,
                    len(blockers),
                    last_blocker,
                    wait_seconds,
                )
            )
    assert to_multiset(
        lock_contention_audit(
            spark, deliver(employee_changes=change_log, unit_endings=end_events)
        )
    ) == to_multiset(expected)


def test_replica_matches_committed_state_after_each_run(spark, deliver, output_dir):
    change_log, end_events = generate_units_of_work(
        2, ["raise"] * 8 + ["merge", "merge", "persist", "remove", "MERGE"]
    )
    deliver(employees=EMPLOYEE_ROWS)
    for change_slice, end_event_slice in zip(
        map(slice, (0, 70, 120), (70, 120, 200)), map(slice, (0, 0, 12), (0, 12, 23))
    ):
        input_dir = deliver(
            employee_changes=change_log[change_slice],
            unit_endings=end_events[end_event_slice],
        )
        seen_changes, seen_end_events = (
            change_log[: change_slice.stop],
            end_events[: end_event_slice.stop],
        )
        assert to_multiset(
            stream_committed_replica(spark, input_dir, output_dir)
        ) == to_multiset(expected_replica_rows(seen_changes, seen_end_events))
        change_counts = Counter(
            {row["change_id"]: row["unit_id"] for row in seen_changes}.values()
        )
        open_units = [
            (unit_id, count)
            for unit_id, count in change_counts.items()
            if unit_id not in {row[0] for row in seen_end_events}
        ]
        assert to_multiset(
            VersionedOutput(spark, output_dir).latest().read("units_waiting")
        ) == to_multiset(open_units)


def test_salary_raises_are_applied_once_after_mid_batch_failure(
    spark, deliver, output_dir, monkeypatch
):
    change_log = [
        make_change(1, "raise", 1, salary_delta=1),
        make_change(3, "raise", 1, salary_delta=4),
    ]
    change_log.append(make_change(2, "merge", 1, salary=20))
    end_events = [
        (unit_id, START + timedelta(hours=unit_id), "commit") for unit_id in (1, 2, 3)
    ]
    deliver(
        employees=EMPLOYEE_ROWS[1:2],
        employee_changes=change_log[:2],
        unit_endings=end_events[:2],
    )
    input_dir = deliver(employee_changes=change_log, unit_endings=end_events[2:])
    original_take_batch = Replica.take_batch

    def fail_on_second_batch(replica, batch_df, version):
        original_take_batch(replica, batch_df, version)
        if replica.output.labels():
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(Replica, "take_batch", fail_on_second_batch)
        stream_committed_replica(spark, input_dir, output_dir, files_per_batch=1)
    assert VersionedOutput(spark, output_dir).latest().report["units_waiting"] == 1
    resumed_df = stream_committed_replica(
        spark, input_dir, output_dir, files_per_batch=1
    )
    assert resumed_df.select("salary", "last_unit_id").collect() == [(24, 3)]
    assert dict(resumed_df.dtypes)["salary"] == "decimal(28,2)"
