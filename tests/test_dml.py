from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablewright.operators import dml
from tests.support import to_multiset


@pytest.fixture
def table(frame):
    return frame("id bigint, a int, b int", [(1, 10, 20), (2, None, 30), (3, 5, 40)])


def test_default_fills_omitted_column_but_not_explicit_null(frame, table):
    omitted_df = dml.insert(table, frame("id int", [(4,)]), {"b": "7"})
    explicit_null_df = dml.insert(
        omitted_df, frame("b int, id int", [(None, 5)]), {"b": "7"}
    )
    positional_df = dml.insert_by_position(
        explicit_null_df, frame("x int, y int", [(6, 60)]), {"b": "7"}
    )
    assert to_multiset(positional_df) - to_multiset(table) == to_multiset(
        [(4, None, 7), (5, None, None), (6, 60, 7)]
    )


def test_insert_rejects_unknown_column(frame, table):
    with pytest.raises(ValueError, match="no column c"):
        dml.insert(table, frame("c int", []))


def test_assignments_use_pre_update_values_and_null_predicate_does_not_match(table):
    swapped_df = dml.update(table, {"a": F.col("b"), "b": F.col("a")}, F.col("a") > 6)
    assert to_multiset(swapped_df) == to_multiset(
        [(1, 20, 10), (2, None, 30), (3, 5, 40)]
    )
    assert to_multiset(dml.delete(table, F.col("a") > 6).select("id")) == to_multiset(
        [(2,), (3,)]
    )


def test_delete_removes_matching_keys_or_all_rows(frame, table):
    assert to_multiset(
        dml.delete(table, frame("id int", [(1,), (1,), (9,), (None,)])).select("id")
    ) == to_multiset([(2,), (3,)])
    assert not to_multiset(dml.delete(table))


def test_update_rounds_decimals_half_away_from_zero(frame):
    pay_df = dml.update(
        frame("pay decimal(8,2)", [("0.01",), ("-0.03",)]),
        {"pay": F.col("pay") * Decimal("1.5")},
    )
    assert to_multiset(pay_df) == to_multiset([(Decimal("0.02"),), (Decimal("-0.05"),)])


def test_assign_ids_continues_after_max_or_starts_at_one(frame, table):
    df = frame("name string", [("b",), ("a",)])
    assert to_multiset(dml.assign_ids(df, "id", ["name"], table)) == to_multiset(
        [("a", 4), ("b", 5)]
    )
    assert to_multiset(
        dml.assign_ids(df, "id", ["name"], dml.delete(table))
    ) == to_multiset([("a", 1), ("b", 2)])


def test_allocates_unused_ids_below_min_to_avoid_overflow(frame):
    ids_df = frame("id bigint", [(5,), (5,), (2**63 - 2,), (None,)])
    assert to_multiset(
        dml.allocate_unused_ids(ids_df, "new_id", [ids_df])
    ) == to_multiset([(5, 4), (2**63 - 2, 3)])


def test_script_applies_statements_sequentially(frame, table):
    script = (
        dml.DmlScript.on(table).update({"a": F.col("a") + 1}).delete(F.col("a") > 10)
    )
    script = script.insert(frame("id int, a int", [(1, 99)])).update(
        {"b": F.lit(0)}, F.col("a") > 10
    )
    assert to_multiset(script.table) == to_multiset(
        [(1, 99, 0), (2, None, 30), (3, 6, 40)]
    )
    assert to_multiset(script.row_counts()) == to_multiset(
        [(1, 3, 3), (2, 1, 2), (3, 1, 3), (4, 1, 3)]
    )
