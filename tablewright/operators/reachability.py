"""Multi-source reachability for graphs in which each node has only a few parents."""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import union_all
from tablewright.plans.concurrency import run_concurrently
from tablewright.plans.lineage import Snapshot, store
from tablewright.plans.skew import (
    get_fixed_partitions,
    prepare_for_skew_join,
    get_max_task_rows,
)

HOPS_PER_PASS = 4
# Most traversals finish within this many passes. Only longer ones incur the cost of building shortcut edges.
PASSES_WITHOUT_SHORTCUTS = 5


def compute_min_depths(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``depth``: a seed's depth plus the path length from that seed.

    ``seeds`` has ``node`` and ``depth`` columns. ``links`` holds edges from ``parent`` to ``node``, with a ``lane``
    (0, 1, ...) that distinguishes a node's parents. Cycles are allowed and depth is unbounded.

    Each pass expands the frontier by several hops and stores only new nodes and improved depths. Long traversals
    also use pointer jumping: shortcut edges that double in length each pass are followed from all new or improved
    nodes, so a chain of n edges takes about log n passes.
    """
    metrics = {"last_lane": F.max("lane"), "size": F.count("*")}
    store_links = partial(
        Snapshot, links.withColumn("hops", F.lit(1).cast("bigint")), **metrics
    )
    store_seeds = partial(
        Snapshot,
        seeds.groupBy("node").agg(F.min("depth").cast("bigint").alias("depth")),
    )
    stored_links, stored_seeds = run_concurrently(
        links.sparkSession, [store_links, store_seeds]
    )
    reached = frontier = stored_seeds.rows
    shortcuts: list[Snapshot] = []
    for pass_number in count(1):
        first_hops = union_all(
            [stored_links.rows, *(shortcut.rows for shortcut in shortcuts)]
        )
        updates = Snapshot(
            _expand(reached, frontier, first_hops, stored_links),
            unexplored=F.count_if("at_edge"),
        )
        reached = reached.unionByName(updates.rows.drop("at_edge"))
        if not updates.measures["unexplored"]:
            break
        if pass_number >= PASSES_WITHOUT_SHORTCUTS and _should_double_shortcuts(
            shortcuts
        ):
            pointers = (
                shortcuts[-1].rows
                if shortcuts
                else _build_parent_pointers(stored_links)
            )
            shortcuts.append(Snapshot(_jump_pointers(pointers), size=F.count("*")))
        frontier = updates.rows if shortcuts else updates.rows.where("at_edge")
    for snapshot in (stored_links, *shortcuts):
        snapshot.discard()
    return store(reached.groupBy("node").agg(F.min("depth").cast("int").alias("depth")))


def _expand(
    reached: DataFrame, frontier: DataFrame, first_hops: DataFrame, links: Snapshot
) -> DataFrame:
    """Expand the frontier by a few hops and return new or improved nodes. ``at_edge`` flags those not yet expanded."""
    candidates = []
    should_deduplicate = _has_many_paths(links)
    for hop in range(1, HOPS_PER_PASS + 1):
        joined = frontier.selectExpr("node AS parent", "depth").join(
            first_hops if hop == 1 else links.rows, "parent"
        )
        frontier = joined.selectExpr("node", "depth + hops AS depth")
        if should_deduplicate and hop < HOPS_PER_PASS:
            frontier = prepare_for_skew_join(
                frontier.groupBy("node").agg(F.min("depth").alias("depth")), ["node"]
            )
        candidates.append(frontier.withColumn("hop", F.lit(hop)))
    # Break ties on minimum depth by the earliest hop, since that candidate has already been expanded.
    at_edge = (
        F.min_by("hop", F.col("depth") * (HOPS_PER_PASS + 1) + F.col("hop"))
        == HOPS_PER_PASS
    )
    min_depths = (
        union_all(candidates)
        .groupBy("node")
        .agg(F.min("depth").alias("depth"), at_edge.alias("at_edge"))
    )
    return min_depths.join(
        reached.toDF("known", "known_depth"),
        F.expr("node = known AND depth >= known_depth"),
        "left_anti",
    )


def _has_many_paths(links: Snapshot) -> bool:
    """Return whether paths can converge in large enough numbers to justify a shuffle to deduplicate each hop."""
    spark = links.rows.sparkSession
    num_lanes = (links.measures["last_lane"] or 0) + 1
    max_paths = links.measures["size"] * num_lanes ** (HOPS_PER_PASS - 1)
    return num_lanes > 1 and max_paths > get_max_task_rows(
        spark
    ) * get_fixed_partitions(spark)


def _build_parent_pointers(links: Snapshot) -> DataFrame:
    """Select one parent per node and lane, falling back to the nearest lane, so that pointer jumping adds no rows."""
    lanes = F.explode(F.sequence(F.lit(0), F.lit(links.measures["last_lane"])))
    candidates = links.rows.select(
        "node", "parent", "hops", F.col("lane").alias("own_lane"), lanes.alias("lane")
    )
    parent = F.min_by("parent", F.abs(F.col("own_lane") - F.col("lane")))
    return candidates.groupBy("lane", "node", "hops").agg(parent.alias("parent"))


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    grandparents = pointers.selectExpr(
        "lane", "node AS parent", "parent AS grandparent"
    )
    joined = pointers.join(grandparents, ["lane", "parent"])
    return joined.selectExpr(
        "lane", "node", "grandparent AS parent", "hops * 2 AS hops"
    )


def _should_double_shortcuts(shortcuts: list[Snapshot]) -> bool:
    """Return whether an acyclic path of twice the current shortcut length can exist.

    That requires the number of nodes with a shortcut to exceed the current length.
    """
    return not shortcuts or shortcuts[-1].measures["size"] > 2 ** len(shortcuts)
