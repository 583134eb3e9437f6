import random

from pyspark.sql import functions as F

from tablewright.operators import folds, ledger
from tablewright.operators.folds import (
    MIN_TOTAL,
    compute_guarded_totals,
    replay_versions,
)
from tablewright.operators.ordering import OrderedGroups
from tests.support import to_multiset

SCHEMA = "key int, at int, opening bigint, value bigint"


def debit(df):
    groups = OrderedGroups.of(df, ["key"], ["at"])
    return compute_guarded_totals(
        groups,
        F.col("opening"),
        -F.col("value"),
        refuse=(F.lit(MIN_TOTAL), F.col("value") - 1),
    )


def fold_sequentially(rows, should_accept, update_total):
    totals = {}
    for key, seq, initial_total, value in rows:
        total = totals.get(key, initial_total)
        accepted = None not in (total, value) and should_accept(total, value)
        totals[key] = update_total(total, value) if accepted else total
        yield key, seq, initial_total, value, accepted, totals[key]


def test_rejected_debit_does_not_block_later_rows(frame):
    result_df = debit(
        frame(SCHEMA, [(1, seq, 10, amount) for seq, amount in enumerate([8, 5, 2])])
    )
    assert to_multiset(
        result_df.select("value", "accepted", "total_after")
    ) == to_multiset([(8, True, 2), (5, False, 2), (2, True, 0)])


def test_guarded_totals_match_sequential_fold(frame, any_task_size):
    rng = random.Random(4)
    opening_balances = {1: 2500, 2: 90, 3: -5, 4: None, None: 300, 5: 7}
    keys = rng.choices(list(opening_balances), weights=[30, 8, 4, 4, 4, 1], k=400)
    rows = [
        (key, seq, opening_balances[key], rng.choice([None, 700, 2000, *range(1, 30)]))
        for seq, key in enumerate(keys)
    ]
    expected = fold_sequentially(
        rows,
        lambda total, amount: total >= amount,
        lambda total, amount: total - amount,
    )
    assert to_multiset(debit(frame(SCHEMA, rows))) == to_multiset(expected)


def test_guarded_totals_are_exact_for_hot_key_with_near_zero_balance(frame, tiny_tasks):
    rng = random.Random(13)
    rows = [
        (1, seq, 50, rng.choice([-40, -15, 2**31, *range(5, 60, 9)]))
        for seq in range(600)
    ]
    expected = fold_sequentially(
        rows,
        lambda total, amount: total >= amount,
        lambda total, amount: total - amount,
    )
    assert to_multiset(debit(frame(SCHEMA, rows))) == to_multiset(expected)


def test_accepts_totals_above_and_below_rejection_range(frame, tiny_tasks):
    rng = random.Random(14)
    rows = [
        (seq % 2, seq, [-400, 30][seq % 2], rng.choice([0, 1, 2, 5, 9, 60]))
        for seq in range(300)
    ]
    expected = fold_sequentially(
        rows,
        lambda total, delta: not 0 <= total <= 10 * delta,
        lambda total, delta: total + delta,
    )
    groups = OrderedGroups.of(frame(SCHEMA, rows), ["key"], ["at"])
    delta = F.col("value")
    assert to_multiset(
        compute_guarded_totals(
            groups, F.col("opening"), delta, refuse=(F.lit(0), delta * 10)
        )
    ) == to_multiset(expected)


def test_replay_versions_matches_sequential_fold(frame, any_task_size):
    rng = random.Random(5)
    initial_versions = {1: 0, 2: 30, 3: None, 4: -1}
    keys = rng.choices(list(initial_versions), weights=[30, 8, 4, 1], k=500)
    rows = [
        (
            key,
            seq,
            initial_versions[key],
            seq // 12 + rng.randint(-1, 2) if seq % 17 else None,
        )
        for seq, key in enumerate(keys)
    ]
    expected = list(
        fold_sequentially(
            rows,
            lambda current, version: current == version,
            lambda current, _: current + 1,
        )
    )
    assert max(row[-1] for row in expected if row[0] == 1) > 20

    groups = OrderedGroups.of(frame(SCHEMA, rows), ["key"], ["at"])
    assert to_multiset(
        replay_versions(groups, F.col("opening"), F.col("value"))
    ) == to_multiset(expected)


def test_running_total_carries_across_arrow_batches(spark):
    reject_first_expr = "IF(id = 0, 99999L, 1L) AS value"
    df = spark.range(25_000).selectExpr(
        "1 + id div 24000 AS key", "id AS at", "23000L AS opening", reject_first_expr
    )
    assert to_multiset(
        debit(df).where("accepted").groupBy("key").count()
    ) == to_multiset([(1, 23_000), (2, 1_000)])


def test_python_fallback_receives_only_projected_rows_after_two_acceptance_changes(
    frame, monkeypatch
):
    amounts_by_iban = {
        "COVERED": [3, 3, 4],
        "DRAINED": [9, 5, 5],
        "RECOVERS": [8, 5, 1, 7, 1],
    }
    rows = [
        (seq, iban, "B", amount, seq, 10, "memo")
        for iban, amounts in amounts_by_iban.items()
        for seq, amount in enumerate(amounts)
    ]
    schema = "transfer_id int, from_iban string, to_iban string, amount int, requested_at int, source_balance int"
    replay_inputs = []
    original_replay = folds._replay_one_by_one
    monkeypatch.setattr(
        folds,
        "_replay_one_by_one",
        lambda *args: replay_inputs.append(args[0]) or original_replay(*args),
    )
    result_df = ledger.authorize_transfers(frame(f"{schema}, memo string", rows))

    assert result_df.where("accepted").count() == 7
    assert to_multiset(
        replay_inputs[0].select("from_iban", "transfer_id")
    ) == to_multiset([("RECOVERS", 3), ("RECOVERS", 4)])
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    (arrow_node,) = [line for line in plan.splitlines() if "MapInArrow" in line]
    assert "memo" not in arrow_node
