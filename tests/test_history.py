import random
from datetime import date, timedelta
from operator import lt

import pytest
from pyspark.sql import functions as F

from tablewright.operators import history, inequality
from tablewright.plans.skew import get_fixed_partitions
from tests.support import to_multiset


@pytest.fixture(scope="module")
def observations():
    rng = random.Random(9)
    days = [
        None,
        *(date(year, month, 1) for year in (2019, 2020, 2023) for month in (1, 6, 12)),
    ]
    keys = [None, *[0] * 15, *range(1, 40)]
    rows = [
        (rng.choice(keys), rng.choice([None, -1, 2, 3, 10]), rng.choice(days))
        for _ in range(160)
    ]
    return rows + [(77, 4, days[1]), (77, 4, days[2]), (77, 4, days[2])]


def run(operator, frame, rows):
    return to_multiset(
        operator(frame("key int, value int, day date", rows), ["key"], "value", "day")
    )


def known(rows, key, column_index):
    return [
        row[column_index]
        for row in rows
        if row[0] == key and row[column_index] is not None
    ]


def expected_chronological_pairs(rows):
    non_null_rows = [row for row in rows if None not in row]
    return [
        (*left, *right[1:])
        for left in non_null_rows
        for right in non_null_rows
        if left[0] == right[0] and left[2] < right[2]
    ]


def test_later_and_higher_matches_brute_force(frame, observations, any_task_size):
    expected = [
        pair for pair in expected_chronological_pairs(observations) if pair[1] < pair[3]
    ]
    assert run(history.later_and_higher, frame, observations) == to_multiset(expected)


def test_trough_then_peak_matches_brute_force(frame, observations, any_task_size):
    def is_min_max_pair(key, low, _, high, __):
        return (low, high) == (
            min(known(observations, key, 1)),
            max(known(observations, key, 1)),
        )

    expected = [
        pair
        for pair in expected_chronological_pairs(observations)
        if is_min_max_pair(*pair)
    ]
    assert run(history.trough_then_peak, frame, observations) == to_multiset(expected)


def test_latest_at_peak_keeps_ties_and_excludes_single_row_groups(frame, observations):
    def is_latest_at_peak(key, value, day):
        peak = (max(known(observations, key, 1)), max(known(observations, key, 2)))
        return len(known(observations, key, 0)) > 1 and (value, day) == peak

    expected = [
        row for row in observations if None not in row and is_latest_at_peak(*row)
    ]
    assert run(history.latest_at_peak, frame, observations) == to_multiset(expected)


def test_later_and_higher_scales_near_linearly_on_decreasing_values(frame, recording):
    decreasing_rows = [
        (1, -step, date(1800, 1, 1) + timedelta(step)) for step in range(100_000)
    ]
    with recording() as metrics:
        actual = run(
            history.later_and_higher,
            frame,
            [*decreasing_rows, (1, -99_997, date(2100, 1, 1))],
        )
    assert actual == to_multiset(
        (*row, -99_997, date(2100, 1, 1)) for row in decreasing_rows[-2:]
    )
    assert metrics.most_rows_of_a_step < 40 * len(
        decreasing_rows
    ) and metrics.rows_shuffled < 40 * len(decreasing_rows)


def test_inequality_join_on_three_mixed_type_columns_matches_brute_force(
    frame, monkeypatch
):
    monkeypatch.setattr(inequality, "ROWS_PER_LANE", 2)
    rng = random.Random(4)
    choices = (
        [None, 1, 1, 2],
        [None, *"abcdeé"],
        [-(2**63), 0, 5, 2**63 - 1],
        [-0.5, 0.0, 1e9],
    )
    left_rows, right_rows = (
        [tuple(map(rng.choice, choices)) for _ in range(150)] for _ in range(2)
    )
    input_dfs = frame("key int, a string, b long, c double", left_rows), frame(
        "key int, x string, y long, z double", right_rows
    )
    candidate_pairs = [
        (left, right)
        for left in left_rows
        for right in right_rows
        if None not in left + right and left[0] == right[0]
    ]
    expected = [
        left + right[1:]
        for left, right in candidate_pairs
        if all(map(lt, left[1:], right[1:]))
    ]
    assert expected and to_multiset(
        inequality.inequality_join(*input_dfs, ["key"], {"a": "x", "b": "y", "c": "z"})
    ) == to_multiset(expected)


def test_inequality_join_balances_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(inequality, "ROWS_PER_LANE", 32)
    input_dfs = (
        spark.range(1_000).selectExpr("0 AS key", f"id AS {name}")
        for name in ("low", "high")
    )
    pairs_df = inequality.inequality_join(*input_dfs, ["key"], {"low": "high"})
    partition_sizes = [
        size for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 499_500 and max(partition_sizes) < 2 * sum(
        partition_sizes
    ) / get_fixed_partitions(spark)
