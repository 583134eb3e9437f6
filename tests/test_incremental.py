"""Tests that incremental constraint validation matches full validation before and after a change batch."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.model.rules import Check, ForeignKey, PrimaryKey, Unique, required
from tablewright.operators.constraints import BROKEN_RULES, flag_violations
from tablewright.operators.incremental import ChangeBatch
from tablewright.plans.lineage import store
from tests.support import to_multiset

SCHEMAS = {
    "desks": "id int, floor int, number int",
    "people": "id int, badge int, mail string, boss int, floor int, desk int",
}
CONSTRAINTS = {
    "badge": PrimaryKey(("badge",)),
    "mail": Unique(("mail",), folded=True),
    "desk_once": Unique(("floor", "desk")),
    "desk_known": ForeignKey("people", ("floor", "desk"), "desks", ("floor", "number")),
    "boss": ForeignKey("people", ("boss",), "people", ("badge",)),
    "mail_given": required("mail"),
    "upstairs": Check("floor > 0"),
}


def generate_row(rng: random.Random, table: str, row_id: int) -> tuple:
    def random_nullable_int(limit: int) -> int | None:
        return rng.choice([None, *range(limit)])

    email = rng.choice(
        [None, *(f"{name}{rng.randrange(40)}" for name in ("zoe", "ZOË", "zoé"))]
    )
    desk_key = random_nullable_int(4), random_nullable_int(8)
    if table == "desks":
        return row_id, *desk_key
    return (
        row_id,
        rng.choice([None, *[random_nullable_int(60)] * 9]),
        email,
        random_nullable_int(60),
        *desk_key,
    )


def create_changes_df(frame, table: str, row_pairs: list[tuple]):
    fields = SCHEMAS[table].replace(" int", ": int").replace(" string", ": string")
    return frame(f"old struct<{fields}>, new struct<{fields}>", row_pairs)


@pytest.mark.parametrize(
    "seed, changed", [(1, ["people", "desks"]), (2, ["people"]), (3, ["desks"])]
)
def test_incremental_validation_matches_diff_of_full_validations(frame, seed, changed):
    rng = random.Random(seed)
    before = {
        table: {row_id: generate_row(rng, table, row_id) for row_id in range(50)}
        for table in SCHEMAS
    }
    after = {table: dict(rows) for table, rows in before.items()}
    changes = {}
    for table in changed:
        for row_id in rng.sample(range(60), 30):
            random_row = generate_row(rng, table, row_id)
            updated_row = tuple(
                map(rng.choice, zip(before[table].get(row_id, random_row), random_row))
            )
            after[table][row_id] = rng.choice([None, updated_row, updated_row])
        row_pairs = [
            (before[table].get(row_id), row) for row_id, row in after[table].items()
        ]
        changes[table] = create_changes_df(
            frame, table, [(old, new) for old, new in row_pairs if old != new]
        )

    def create_tables(state: dict) -> dict:
        return {
            table: frame(SCHEMAS[table], filter(None, rows.values()))
            for table, rows in state.items()
        }

    def find_all_violations(state: dict) -> Counter:
        return to_multiset(
            flag_violations(
                create_tables(state)["people"], CONSTRAINTS, create_tables(state)
            ).select("id", F.explode(BROKEN_RULES))
        )

    violations_before = find_all_violations(before)
    violations_after = find_all_violations(after)
    expected = [
        (*after["people"][row_id], rule, True)
        for row_id, rule in violations_after - violations_before
    ]
    expected += [
        (*before["people"][row_id], rule, False)
        for row_id, rule in violations_before - violations_after
    ]
    unchanged_row_flags = {
        row[-1]
        for row in expected
        if before["people"].get(row[0]) == after["people"][row[0]]
    }
    assert unchanged_row_flags == {True, False}
    assert to_multiset(
        ChangeBatch(create_tables(before), changes).verdicts("people", CONSTRAINTS)
    ) == to_multiset(expected)


def test_strict_constraints_report_existing_violations_only_for_changed_rows(frame):
    rows = [(1, 1, "a", 9, 0, None), (2, 2, "a", 9, 0, None)]
    tables = {
        "people": frame(SCHEMAS["people"], rows),
        "desks": frame(SCHEMAS["desks"], []),
    }
    batch = ChangeBatch(
        tables, {"people": create_changes_df(frame, "people", [(rows[0], rows[0])])}
    )
    violations_df = batch.verdicts(
        "people", CONSTRAINTS, strict=["badge", "mail", "upstairs"]
    )
    assert to_multiset(violations_df) == to_multiset(
        [(*rows[0], "mail", True), (*rows[0], "upstairs", True)]
    )


def test_small_batch_avoids_shuffling_large_table(spark, frame, recording, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "20k")
    ids_df = spark.range(100_000).selectExpr("int(id) AS id")
    tables = {
        "people": store(
            ids_df.selectExpr(
                "id",
                "id badge",
                "'m' || id mail",
                "int(id / 2) boss",
                "1 floor",
                "id desk",
            )
        ),
        "desks": store(ids_df.selectExpr("id", "1 floor", "id number")),
    }
    changes_df = create_changes_df(
        frame,
        "people",
        [((5, 5, "m5", 2, 1, 5), None), (None, (-1, -1, "M7", 0, 1, 5))],
    )
    with recording() as metrics:
        violations = to_multiset(
            ChangeBatch(tables, {"people": changes_df})
            .verdicts("people", CONSTRAINTS)
            .select("id", "rule_name")
        )
    assert violations == to_multiset(
        [(10, "boss"), (11, "boss"), (-1, "mail"), (7, "mail")]
    )
    assert metrics.rows_shuffled < 100
