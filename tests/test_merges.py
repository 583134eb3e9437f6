import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablewright.operators import conflicts, merges
from tablewright.operators.periods import build_state_periods
from tests.support import to_multiset


@pytest.fixture
def table(frame):
    return frame(
        "id int, name string, version int",
        [(1, "Al", 0), (2, "Bo", 4), (3, None, None)],
    )


def test_upsert_overwrites_with_nulls_preserves_other_columns_and_is_idempotent(
    frame, table
):
    source_df = frame("id int, name string", [(1, None), (9, "Cy")])
    upserted_df = merges.upsert(table, source_df, ["id"])
    assert to_multiset(upserted_df) == to_multiset(
        [(1, None, 0), (2, "Bo", 4), (3, None, None), (9, "Cy", None)]
    )
    assert to_multiset(merges.upsert(upserted_df, source_df, ["id"])) == to_multiset(
        upserted_df
    )


def test_upsert_raises_on_duplicate_source_keys(frame, table):
    with pytest.raises(PySparkException, match="more than once"):
        merges.upsert(
            table, frame("id int, name string", [(1, "x"), (1, "y")]), ["id"]
        ).collect()


def test_reinsert_overrides_earlier_delete(frame, table):
    change_log = [
        (1, 1, None, True),
        (2, 1, "Al again", False),
        (3, 2, "x", False),
        (4, 2, None, True),
        (5, 8, None, True),
    ]
    changes_df = frame(
        "at int, id int, name string, gone boolean",
        [*change_log, change_log[1], (6, None, "nobody", False)],
    )
    result_df = merges.apply_changes(
        table, changes_df, ["id"], "at", removal=F.col("gone")
    )
    assert to_multiset(result_df.select("id", "name")) == to_multiset(
        [(1, "Al again"), (3, None)]
    )


def test_applying_diff_to_old_snapshot_reproduces_new_snapshot(frame, table):
    new_df = frame(
        "id int, name string, version int",
        [(2, None, 5), (3, None, None), (4, "Di", 0)],
    )
    diff_df = merges.snapshot_diff(table, new_df, ["id"], ["name", "version"])
    changes_by_id = {
        row.id: (row.change_type, row.changed_columns) for row in diff_df.collect()
    }
    assert changes_by_id == {
        1: ("deleted", None),
        2: ("updated", ["name", "version"]),
        4: ("inserted", None),
    }

    changes_df = diff_df.selectExpr(
        "id", "new.name", "new.version", "change_type", "1 AS at"
    )
    assert to_multiset(
        merges.apply_changes(
            table, changes_df, ["id"], "at", F.col("change_type") == "deleted"
        )
    ) == to_multiset(new_df)


def test_row_protection_is_scoped_to_transaction(frame, table):
    updates_df = frame(
        "at int, unit int, id int, name string",
        [(1, 7, 1, "kept"), (2, 8, 1, "skipped"), (3, 8, 9, "new")],
    )
    merged_df = merges.merge_unprotected(
        table, updates_df, frame("unit int, id int", [(8, 1)]), ["id"], "at"
    )
    assert to_multiset(merged_df.select("id", "name", "skipped")) == to_multiset(
        [(1, "kept", 1), (2, "Bo", 0), (3, None, 0)]
    )


def test_conflict_rolls_back_transaction_without_releasing_its_rows(frame, table):
    updates_df = frame(
        "at int, unit int, id int, version int",
        [(1, 7, 1, 0), (2, 7, 3, None), (3, 8, 1, 0), (4, 9, 2, 4)],
    )
    result_df = conflicts.check_transaction_versions(
        table, updates_df, ["id"], "at", "version", "unit"
    )
    expected = [
        (1, "rolled_back", None),
        (2, "conflict", None),
        (3, "conflict", None),
        (4, "committed", 5),
    ]
    assert to_multiset(
        result_df.select("at", "status", "version_after")
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("policy", "first_id", "names"),
    [
        ("apply_both", 1, ["x", "y"]),
        ("reject_second", 1, ["Al", "Bo"]),
        ("reject_second", 3, ["x", "y"]),
    ],
)
def test_batches_conflict_on_same_row_even_in_different_columns(
    frame, table, policy, first_id, names
):
    first_batch_df = frame("id int, version int", [(first_id, 99)])
    second_batch_df = frame("id int, name string", [(1, "x"), (2, "y")])
    resolved_df = conflicts.resolve_batch_conflicts(
        table,
        first_batch_df,
        second_batch_df,
        ["id"],
        [conflicts.ConflictPolicy(policy)],
    )
    rows_by_id = {row.id: row for row in resolved_df.collect()}
    assert (rows_by_id[first_id].version, [rows_by_id[1].name, rows_by_id[2].name]) == (
        99,
        names,
    )


def test_find_lost_updates_matches_brute_force(frame, any_task_size):
    rng = random.Random(7)
    start_times = {txn_id: rng.randrange(100) for txn_id in range(12)}
    txn_ids = rng.choices(list(start_times), weights=[20, *[1] * 11], k=150)
    writes = [
        (
            write_id,
            rng.choice([1, 1, 1, 2, 3]),
            txn_id,
            start_times[txn_id] + rng.randrange(60),
        )
        for write_id, txn_id in enumerate(txn_ids)
    ]
    expected = []
    for write_id, row_id, txn_id, write_time in writes:
        other_txn_times = [
            write[3] for write in writes if write[1] == row_id and write[2] != txn_id
        ]
        overwritten_times = [
            other_time
            for other_time in other_txn_times
            if start_times[txn_id] <= other_time < write_time
        ]
        if overwritten_times:
            expected.append(
                (
                    write_id,
                    row_id,
                    txn_id,
                    write_time,
                    len(overwritten_times),
                    max(overwritten_times),
                )
            )

    writes_df = frame("number int, id int, unit int, at int", writes)
    start_times_df = frame("unit int, at int", start_times.items())
    assert to_multiset(
        conflicts.find_lost_updates(writes_df, start_times_df, ["id"], "unit", "at")
    ) == to_multiset(expected)


def test_periods_merge_repeated_states_skip_deletions_and_allow_zero_length(
    frame, any_task_size
):
    pay_values = [5] * 30 + [None, None, "gone", "gone", 5, 6, 7]
    events = [
        (
            1,
            min(step, 35) or None,
            step,
            value == "gone",
            None if value == "gone" else value,
        )
        for step, value in enumerate(pay_values)
    ]
    events_df = frame(
        "id int, at int, step int, gone boolean, pay int",
        [*events, (2, 1, 1, True, None)],
    )
    periods_df = build_state_periods(
        events_df, ["id"], F.when(~F.col("gone"), F.struct("pay")), "at", "step"
    )
    expected = [
        (1, 5, None, 30),
        (2, None, 30, 32),
        (3, 5, 34, 35),
        (4, 6, 35, 35),
        (5, 7, 35, None),
    ]
    assert to_multiset(periods_df) == to_multiset((1, *period) for period in expected)
