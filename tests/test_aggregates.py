import operator
from itertools import product

import pytest
from pyspark.sql import functions as F

from tablewright.operators.aggregates import (
    is_below_mean,
    compare_cohort_means,
    get_strict_extreme_row,
    get_strict_extremes,
)
from tests.support import to_multiset


@pytest.mark.parametrize(
    ("side", "beats"), [("lowest", operator.lt), ("highest", operator.gt)]
)
def test_strict_extremes_match_pairwise_comparison_for_all_small_groups(
    frame, side, beats
):
    def find_strict_extreme(values):
        for index, value in enumerate(values):
            others = values[:index] + values[index + 1 :]
            if all(
                None not in (value, other) and beats(value, other) for other in others
            ):
                return value
        return None

    groups = [
        values
        for size in range(1, 5)
        for values in product([None, 1, 2, 3], repeat=size)
    ]
    df = frame(
        "id int, value int",
        [
            (group_id, value)
            for group_id, values in enumerate(groups)
            for value in values
        ],
    )
    assert to_multiset(
        get_strict_extremes(df, "value", side, by=["id"])
    ) == to_multiset(enumerate(map(find_strict_extreme, groups)))


def test_strict_extreme_row_is_empty_on_tie(frame):
    df = frame("id int, value int", [(1, 5), (2, 5), (3, 9)])
    assert not to_multiset(get_strict_extreme_row(df, "value", "lowest"))
    assert to_multiset(get_strict_extreme_row(df, "value", "highest")) == to_multiset(
        [(3, 9)]
    )


def test_is_below_mean_excludes_value_equal_to_mean(frame):
    df = frame("pay decimal(8,2)", [("0.10",), ("0.20",), ("0.30",), (None,)])
    assert df.where(is_below_mean(F.col("pay"), df, "pay")).count() == 1


def test_cutoff_value_is_excluded_from_both_cohorts(frame):
    df = frame(
        "year int, stars double",
        [(1979, 2.0), (1980, 5.0), (1981, 3.0), (1990, 4.0), (None, 1.0)],
    )
    assert to_multiset(compare_cohort_means(df, "stars", "year", 1980)) == to_multiset(
        [(3.5, 2.0, 1.5)]
    )
