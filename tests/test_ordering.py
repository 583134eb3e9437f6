import random

import pytest
from pyspark.sql import functions as F

from tablewright.operators.bags import COPIES_PER_CHUNK, repeat_rows
from tablewright.operators.ordering import (
    OrderedGroups,
    flag_duplicates,
    number_rows,
    rank_rows,
)
from tablewright.plans.skew import SLICE
from tests.support import to_multiset


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that a small sort still spans multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_numbers_are_consecutive_across_partitions(frame, many_partitions):
    values = random.Random(1).choices(range(80), k=300)
    numbered_df = number_rows(
        frame("value int", zip([*values, None])), ["value"], "number"
    )
    assert to_multiset(numbered_df.select("number", "value")) == to_multiset(
        enumerate([None, *sorted(values)], start=1)
    )


def test_equal_values_and_nulls_share_a_rank(frame, many_partitions):
    values = random.Random(2).choices([None, *range(40)], k=200)
    preceding_counts = [
        sum(other is not None and (value is None or other > value) for other in values)
        for value in values
    ]
    ranked_df = rank_rows(
        frame("value int", zip(values)), "value", F.desc_nulls_last, "rank"
    )
    assert to_multiset(ranked_df) == to_multiset(
        (value, count + 1)
        for value, count in zip(values, preceding_counts, strict=True)
    )


def test_running_aggregates_do_not_depend_on_slicing(frame, any_task_size):
    rng = random.Random(3)
    rows = [
        (
            rng.choice([1, 1, 1, None, None, 2, 100 + i]),
            i,
            rng.choice([i, *[None] * 12]),
        )
        for i in range(250)
    ]
    value_col = F.col("value")
    groups = OrderedGroups.of(
        frame("key int, at int, value int", rows), ["key"], ["at"]
    )
    result = groups.with_earlier(
        {"sum": value_col}, nearest={"previous": value_col}
    ).with_later(nearest={"next": value_col})

    expected = []
    for key, i, value in rows:
        earlier = [row[2] for row in rows[:i] if row[0] == key and row[2] is not None]
        later = [
            row[2] for row in rows[i + 1 :] if row[0] == key and row[2] is not None
        ]
        expected.append(
            (
                key,
                i,
                value,
                sum(earlier),
                earlier[-1] if earlier else None,
                later[0] if later else None,
            )
        )
    assert to_multiset(result.rows()) == to_multiset(expected)


def test_hot_key_with_identical_rows_is_split_into_dedicated_slices(frame, tiny_tasks):
    df = frame("key int, at int", [(1, 0)] * 400 + [(2, 0)] * 30 + [(3, 0)] * 2)
    groups = OrderedGroups.of(df, ["key"], ["at"])
    slices = (
        groups.hot.groupBy(SLICE).agg(F.count("*"), F.count_distinct("key")).collect()
    )
    assert to_multiset(groups.ordinary) == to_multiset([(3, 0)] * 2)
    assert sum(row_count for _, row_count, _ in slices) == 430
    assert all(row_count < 100 and key_count == 1 for _, row_count, key_count in slices)


def test_flag_duplicates_leaves_one_row_per_key_unflagged_on_ties(frame, any_task_size):
    df = frame("key int, at int", [(1, 5)] * 40 + [(1, 9), (2, 1)])
    assert to_multiset(
        flag_duplicates(df, ["key"], ["at"], "repeat").where("NOT repeat")
    ) == to_multiset([(1, 5, False), (2, 1, False)])


def test_repeat_rows_returns_exact_counts_at_chunk_boundaries(frame):
    counts = [0, 1, COPIES_PER_CHUNK, COPIES_PER_CHUNK + 1, 3 * COPIES_PER_CHUNK - 1]
    repeated_df = repeat_rows(
        frame("id int, copies bigint", enumerate(counts)), "copies"
    )
    assert to_multiset(repeated_df) == {
        (row_id,): count for row_id, count in enumerate(counts) if count
    }
