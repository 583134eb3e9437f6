import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tablewright.model.rules import ReferentialAction, ForeignKey
from tablewright.operators import reachability
from tablewright.operators.deletes import DEPTH, delete_rows
from tablewright.operators.rekeys import update_keys
from tests.support import to_multiset

CASCADE = ReferentialAction.CASCADE
SET_NULL = ReferentialAction.SET_NULL
BOOK_SHELF_FK = ForeignKey("books", ("shelf",), "shelves", ("shelf",))
NOTE_BOOK_FK = ForeignKey("notes", ("book",), "books", ("book",))
NOTE_SHELF_FK = ForeignKey("notes", ("pinned_to",), "shelves", ("shelf",))


@pytest.fixture
def library(frame):
    return {
        "shelves": frame("shelf string", [("A",), ("B",), ("C",)]),
        "books": frame(
            "book int, shelf string", [(1, "A"), (2, "B"), (3, None), (4, "lost")]
        ),
        "notes": frame("book int, pinned_to string", [(1, "A"), (1, "A"), (2, None)]),
    }


def test_referenced_row_blocks_entire_delete(library):
    result = delete_rows(library, "shelves", F.col("shelf") != "B", [BOOK_SHELF_FK])
    assert to_multiset(result.blockers["books_shelf"]) == to_multiset([(1, "A")])
    assert result.tables is library
    assert (
        delete_rows(library, "shelves", F.col("shelf") == "C", [BOOK_SHELF_FK])
        .tables["shelves"]
        .count()
        == 2
    )


def test_cascade_deleted_row_does_not_block_delete(library):
    foreign_keys = [
        BOOK_SHELF_FK.when_deleted(CASCADE),
        NOTE_BOOK_FK.when_deleted(CASCADE),
        NOTE_SHELF_FK,
    ]
    result = delete_rows(library, "shelves", F.col("shelf") == "A", foreign_keys)
    assert to_multiset(result.tables["books"].select("book")) == to_multiset(
        [(2,), (3,), (4,)]
    )
    assert to_multiset(result.marked["notes"].select("book", DEPTH)) == to_multiset(
        [(1, 2), (1, 2), (2, None)]
    )


def test_set_null_clears_only_references_to_deleted_rows(library):
    result = delete_rows(
        library,
        "shelves",
        F.col("shelf") == "A",
        [BOOK_SHELF_FK.when_deleted(SET_NULL)],
    )
    assert to_multiset(result.tables["books"]) == to_multiset(
        [(1, None), (2, "B"), (3, None), (4, "lost")]
    )


def test_child_rows_are_kept_when_duplicate_parent_key_remains(frame, library):
    library["shelves"] = frame(
        "shelf string, worn boolean", [("A", True), ("A", None), ("B", True)]
    )
    result = delete_rows(
        library, "shelves", F.col("worn"), [BOOK_SHELF_FK.when_deleted(CASCADE)]
    )
    assert to_multiset(result.tables["books"].select("book")) == to_multiset(
        [(1,), (3,), (4,)]
    )


def test_composite_foreign_key_cascades_from_self_referencing_row(frame):
    rows = [(i, max(i - 1, 0), max(i - 2, 0)) for i in range(7)] + [
        (50, 3, None),
        (60, 3, 9),
    ]
    foreign_key = ForeignKey(
        "t", ("b", "c"), "t", ("a", "b"), to_key=True, on_delete=CASCADE
    )
    result = delete_rows(
        {"t": frame("a int, b int, c int", rows)}, "t", F.col("a") == 0, [foreign_key]
    )
    expected = [(i, i) for i in range(7)] + [(50, None), (60, None)]
    assert to_multiset(result.marked["t"].select("a", DEPTH)) == to_multiset(expected)


def test_cyclic_foreign_keys_cascade_along_shortest_path(frame, any_task_size):
    rng = random.Random(6)
    people = [
        (person_id, rng.choice([None, *range(130)]), rng.choice([None, *"abcdefghijk"]))
        for person_id in range(120)
    ]
    teams = [(team, rng.choice([None, *range(130)])) for team in "abcdefghij"]
    parents = {person_id: {boss, team} for person_id, boss, team in people} | {
        team: {head} for team, head in teams
    }
    expected, frontier, depth = (
        {},
        {person_id for person_id in range(120) if person_id < 4},
        0,
    )
    while frontier:
        expected |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            node
            for node in parents
            if node not in expected and parents[node] & frontier
        }, depth + 1
    assert depth > 4

    tables = {
        "people": frame("id int, boss int, team string", people),
        "teams": frame("team string, head int", teams),
    }
    foreign_keys = [
        ForeignKey(
            "people", ("boss",), "people", ("id",), to_key=True, on_delete=CASCADE
        ),
        ForeignKey(
            "people", ("team",), "teams", ("team",), to_key=True, on_delete=CASCADE
        ),
        ForeignKey(
            "teams", ("head",), "people", ("id",), to_key=True, on_delete=CASCADE
        ),
    ]
    result = delete_rows(tables, "people", F.col("id") < 4, foreign_keys)
    actual = {
        row[0]: row[DEPTH]
        for df in result.marked.values()
        for row in df.dropna(subset=DEPTH).collect()
    }
    assert actual == expected


def test_foreign_key_cycle_can_reference_two_keys_of_same_table(frame):
    rows = [
        (1, "a", None, None),
        (2, "b", 1, None),
        (3, "c", None, "b"),
        (4, "d", 3, "x"),
        (5, "e", 9, "x"),
    ]
    tables = {"t": frame("id int, code string, by_id int, by_code string", rows)}
    id_fk = ForeignKey("t", ("by_id",), "t", ("id",), to_key=True, on_delete=CASCADE)
    code_fk = ForeignKey(
        "t", ("by_code",), "t", ("code",), to_key=True, on_delete=CASCADE
    )
    result = delete_rows(tables, "t", F.col("id") == 1, [id_fk, code_fk])
    assert to_multiset(result.marked["t"].select("id", DEPTH)) == to_multiset(
        [(1, 0), (2, 1), (3, 2), (4, 3), (5, None)]
    )
    with pytest.raises(ValueError, match="must refer to keys"):
        delete_rows(tables, "t", F.col("id") == 1, [replace(id_fk, to_key=False)])


def test_long_cycle_is_traversed_in_few_iterations(frame, monkeypatch):
    num_nodes, expand_calls = 1500, []
    # The cycle runs through each node's second parent; the first parent is unreachable.
    edges = [((node - 1) % num_nodes, node, 1) for node in range(num_nodes)] + [
        (-1, node, 0) for node in range(num_nodes)
    ]
    original_expand = reachability._expand
    monkeypatch.setattr(
        reachability,
        "_expand",
        lambda *args: expand_calls.append(1) or original_expand(*args),
    )
    depths_df = reachability.compute_min_depths(
        frame("parent int, node int, lane int", edges),
        frame("node int, depth int", [(0, 0)]),
    )
    assert to_multiset(depths_df) == to_multiset(
        (node, node) for node in range(num_nodes)
    )
    assert len(expand_calls) < 20


def test_converging_paths_are_deduplicated(frame, tiny_tasks, recording):
    width, num_layers = 10, 8
    children = range(width, width * num_layers)
    edges = [
        ((node // width - 1) * width + lane, node, lane)
        for node in children
        for lane in range(width)
    ]
    seeds_df = frame(
        "node int, depth int", [(node, 0) for node in range(width)] + [(35, 1), (55, 9)]
    )
    with recording() as metrics:
        depths = dict(
            reachability.compute_min_depths(
                frame("parent int, node int, lane int", edges), seeds_df
            ).collect()
        )
    depth_by_layer = [0, 1, 2, 3, 2, 3, 4, 5]
    assert depths == {
        node: depth_by_layer[node // width] for node in range(width * num_layers)
    } | {35: 1}
    # Without deduplication, four hops would produce 100,000 paths from the first layer alone.
    assert metrics.most_rows_of_a_step <= len(edges)


def test_update_keys_allows_swaps_and_ignores_noop_mappings(frame, library):
    key_map_df = frame(
        "shelf string, new_shelf string",
        [("A", "B"), ("B", "A"), ("C", None), ("lost", "found")],
    )
    result = update_keys(
        library, "shelves", key_map_df, [BOOK_SHELF_FK.when_updated(CASCADE)]
    )
    assert to_multiset(result.tables["shelves"]) == to_multiset(library["shelves"])
    assert to_multiset(result.tables["books"]) == to_multiset(
        [(1, "B"), (2, "A"), (3, None), (4, "lost")]
    )


def test_update_keys_rejects_key_collisions(frame, library):
    result = update_keys(
        library, "shelves", frame("shelf string, new_shelf string", [("A", "C")]), []
    )
    assert to_multiset(result.blockers["shelves_key"]) == to_multiset([("C", 2)])
    assert result.tables is library


def test_update_keys_applies_restrict_and_set_null_actions(frame, library):
    key_map_df = frame("shelf string, new_shelf string", [("A", "Z"), ("B", "B")])
    result = update_keys(
        library,
        "shelves",
        key_map_df,
        [BOOK_SHELF_FK.when_updated(SET_NULL), NOTE_SHELF_FK],
    )
    assert result.refused
    assert to_multiset(result.blockers["notes_pinned_to"]) == to_multiset(
        [(1, "A"), (1, "A")]
    )
    assert to_multiset(result.proposed["books"]) == to_multiset(
        [(1, None), (2, "B"), (3, None), (4, "lost")]
    )


def test_update_keys_cascades_transitively_through_referenced_columns(frame):
    tables = {
        "t": frame(
            "a int, b int, c int",
            [(0, 0, 0), (1, 0, 0), (2, 1, 0), (3, 2, 1), (4, 3, 2)],
        )
    }
    foreign_key = ForeignKey("t", ("b", "c"), "t", ("a", "b"), on_update=CASCADE)
    result = update_keys(
        tables, "t", frame("a int, new_a int", [(1, 11)]), [foreign_key]
    )
    assert to_multiset(result.tables["t"]) == to_multiset(
        [(0, 0, 0), (11, 0, 0), (2, 11, 0), (3, 2, 11), (4, 3, 2)]
    )
