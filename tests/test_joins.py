import pytest

from tablewright.operators import joins
from tests.support import to_multiset


def test_natural_full_join_is_not_associative(frame):
    tables = [
        frame("x int, y int", [(10, 20)]),
        frame("y int, z int", [(20, 30)]),
        frame("x int, z int", [(7, 8)]),
    ]
    left_nested_df, right_nested_df = (
        joins.natural_full_join_all(tables, nesting).select("x", "y", "z")
        for nesting in ("left", "right")
    )
    assert to_multiset(left_nested_df) == to_multiset([(10, 20, 30), (7, None, 8)])
    assert to_multiset(right_nested_df) == to_multiset(
        [(10, 20, None), (None, 20, 30), (7, None, 8)]
    )


def test_full_outer_join_matches_builtin_on_duplicate_and_null_keys(frame):
    left_df = frame("key int, a string", [(1, "a"), (1, "a"), (2, "b"), (None, "c")])
    right_df = frame("key int, b string", [(1, "x"), (1, "y"), (3, "z"), (None, "w")])
    assert to_multiset(
        joins.full_outer_join(left_df, right_df, ["key"])
    ) == to_multiset(left_df.join(right_df, "key", "full"))


def test_natural_join_raises_without_common_columns(frame):
    with pytest.raises(ValueError, match="share no column"):
        joins.natural_join(frame("a int", []), frame("b int", []))


@pytest.mark.parametrize(
    ("others", "kept"), [([1, 1], [2]), ([1, None], []), ([], [1, 2, None])]
)
def test_not_in_follows_three_valued_logic(frame, others, kept):
    left_df = frame("value int", [(1,), (2,), (None,)])
    right_df = frame("listed int", zip(others))
    assert to_multiset(
        joins.not_in(left_df, "value", right_df, "listed")
    ) == to_multiset(zip(kept))


def test_matches_are_flagged_and_counted_without_duplicating_rows(frame):
    left_df = frame("id int", [(1,), (1,), (2,), (None,)])
    right_df = frame("ref int", [(1,), (1,), (1,), (None,)])
    result_df = joins.count_matching(
        joins.flag_matching(left_df, right_df, {"id": "ref"}, "any"),
        right_df,
        {"id": "ref"},
        "number",
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, True, 3), (1, True, 3), (2, False, 0), (None, False, 0)]
    )


def test_left_join_on_any_emits_each_matching_pair_once(frame):
    people_df = frame("id int", [(1,), (2,), (3,), (None,)])
    likes_df = frame("a int, b int", [(1, 1), (1, 2), (None, 2)])
    expected = [
        (1, 1, 1),
        (1, 1, 2),
        (2, 1, 2),
        (2, None, 2),
        (3, None, None),
        (None, None, None),
    ]
    assert to_multiset(
        joins.left_join_on_any(people_df, "id", likes_df, ["a", "b"])
    ) == to_multiset(expected)


def test_lookup_returns_missing_keys_or_raises_in_strict_mode(frame):
    lookup_df = frame("id int, name string", [(1, "a"), (2, "b")])
    keys_df = frame("id int", [(1,), (1,), (9,), (None,)])
    matched_df, missing_df = joins.lookup(lookup_df, keys_df, ["id"])
    assert (to_multiset(matched_df), to_multiset(missing_df)) == (
        to_multiset([(1, "a")]),
        to_multiset([(9,)]),
    )
    with pytest.raises(KeyError, match="9"):
        joins.lookup(lookup_df, keys_df, ["id"], strict=True)


@pytest.mark.parametrize(
    "words, most_passing",
    [(1, 1003), (joins.FILTER_WORDS, 110)],
    ids=["full", "sparse"],
)
def test_bloom_filter_has_no_false_negatives(frame, monkeypatch, words, most_passing):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    left_keys = [*range(1000), 0, 1, None]
    right_keys = range(0, 1000, 10)
    left_df = frame("key bigint", zip(left_keys))
    right_df = frame("key int", zip([*right_keys, None]))
    candidates = to_multiset(joins.bloom_semi_join(left_df, right_df, ["key"]))
    assert (
        to_multiset((key,) for key in left_keys if key in right_keys) <= candidates
        and candidates.total() <= most_passing
    )
    assert to_multiset(
        joins.flag_matching_with_bloom(left_df, right_df, ["key"], "found")
    ) == to_multiset((key, key in right_keys) for key in left_keys)
