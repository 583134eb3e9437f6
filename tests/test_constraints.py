from tablewright.model.rules import (
    ReferentialAction,
    Check,
    ForeignKey,
    OneOf,
    PrimaryKey,
    Unique,
    fits_type,
    max_length,
    required,
    unsigned,
)
from tablewright.model.table import TableSpec
from tablewright.operators import constraints, dml
from tests.support import to_multiset

LEASES_SCHEMA = "id int, desk int, tenant string, plan string, fee decimal(12,2)"
CONSTRAINTS = {
    "key": PrimaryKey(("id",)),
    "desk_once": Unique(("desk",)),
    "desk_known": ForeignKey("leases", ("desk",), "desks", ("number",)),
    "id_unsigned": unsigned("id"),
    "tenant_given": required("tenant"),
    "tenant_short": max_length("tenant", 3),
    "plan_known": OneOf("plan", ("day", "year")),
    "fee_fits": fits_type("fee", "decimal(6,2)"),
    "yearly_fee": Check("plan != 'year' OR fee > 100"),
}


def test_flags_all_violations_per_row(frame):
    expected = {
        (1, None, "Al", "day", 10): "",
        (2, None, "𠮷𠮷𠮷", None, None): "",
        (3, 1, "", "year", 101): "",
        (4, 2, "Bo", "day", 10): "key,desk_once",
        (4, 2, "Cy", "day", 10): "key,desk_once",
        (None, 9, None, "Day", 10): "key,desk_known,tenant_given,plan_known",
        (-5, None, "Di  ", "year", 100): "id_unsigned,tenant_short,yearly_fee",
        (6, None, "Ed", "day", 10_000): "fee_fits",
    }
    desks_df = frame("number int", [(1,), (2,), (2,)])
    flagged_df = constraints.flag_violations(
        frame(LEASES_SCHEMA, expected), CONSTRAINTS, {"desks": desks_df}
    )
    assert {row[:-1]: ",".join(row[-1]) for row in flagged_df.collect()} == expected


def test_partially_null_composite_foreign_key_is_not_orphaned(frame):
    df = frame("a int, b int, c int", [(1, 1, 1), (2, 1, 1), (3, 2, None), (4, 2, 2)])
    foreign_key = ForeignKey("t", ("b", "c"), "t", ("a", "b"))
    assert to_multiset(constraints.find_orphans({"t": df}, foreign_key)) == to_multiset(
        [(4, 2, 2)]
    )


def test_checked_write_rolls_back_only_on_new_violations(frame):
    spec = TableSpec("t", {"id": "int", "desk": "int"}, key=("id",))
    rules = {"desk_once": Unique(("desk",))}
    current_df = frame(spec.schema, [(1, 7), (2, 7), (3, 8)])
    conflicting_df, non_conflicting_df = (
        dml.insert(current_df, frame(spec.schema, [(4, desk)])) for desk in (8, 9)
    )

    result_df, violations_df = constraints.checked_write(
        {"t": current_df}, spec, conflicting_df, rules
    )
    assert (to_multiset(result_df), to_multiset(violations_df)) == (
        to_multiset(current_df),
        to_multiset([(3, "desk_once"), (4, "desk_once")]),
    )
    result_df, violations_df = constraints.checked_write(
        {"t": current_df}, spec, non_conflicting_df, rules
    )
    assert (to_multiset(result_df), to_multiset(violations_df)) == (
        to_multiset(non_conflicting_df),
        to_multiset([]),
    )


def test_checked_insert_rejects_entire_transaction_on_invalid_row(frame):
    candidates_df = frame("unit int, id int", [(1, 2), (1, 1), (2, 3), (2, 4)])
    result = constraints.checked_insert(
        frame("id int", [(1,)]), candidates_df, "unit", {"key": Unique(("id",))}
    )
    assert to_multiset(result.table) == to_multiset([(1,), (3,), (4,)])


def test_not_null_is_disallowed_for_existing_nulls_or_set_null_targets(frame):
    df = frame("full int, holey int, cleared int", [(1, None, 1), (2, 2, 2)])
    foreign_key = ForeignKey(
        "t", ("cleared",), "p", ("id",), on_update=ReferentialAction.SET_NULL
    )
    expected = [
        ("full", 0, "allowed"),
        ("holey", 1, "has_nulls"),
        ("cleared", 0, "set_null_target"),
    ]
    assert to_multiset(
        constraints.assess_not_null_columns(df, df.columns, [foreign_key])
    ) == to_multiset(expected)


def test_unsigned_bit_width_enforces_upper_bound(frame):
    df = frame("id bigint", [(-1,), (0,), (2**32 - 1,), (2**32,), (None,)])
    assert to_multiset(df.where(~unsigned("id", bits=32).holds())) == to_multiset(
        [(-1,), (2**32,)]
    )
