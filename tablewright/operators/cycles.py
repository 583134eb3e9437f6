"""Find the strongly connected components of a directed graph by splitting it until each subgraph fits in one task.

Each vertex gets two labels: the vertex with the lowest random priority that reaches it, and the lowest that it reaches.
Vertices in the same component share both labels, so edges whose endpoint labels differ are on no cycle and are dropped.
If a vertex's two labels are equal, its component is resolved. As in quicksort, each iteration is expected to shrink a
subgraph by a constant fraction (Fleischer, Hendrickson and Pinar, 2000, here with many pivots at once).

Edges are partitioned into blocks that fit in one task, and each pass propagates labels transitively within a block
rather than by a single hop. The number of passes therefore depends on how many blocks a path crosses, not its length.
"""

import math
from collections import defaultdict
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.graph import (
    ENDPOINT_COLUMNS,
    explode_endpoints,
    reverse_edges,
    join_endpoint_values,
)
from tablewright.operators.joins import semi_join, union_all
from tablewright.plans.concurrency import run_concurrently
from tablewright.plans.lineage import Snapshot, store, materialize_with_cleanup
from tablewright.plans.skew import prepare_for_skew_join, get_max_task_rows

# Keep trimming dead ends only while each pass removes at least this fraction of the edges.
MIN_TRIM_FRACTION = 0.1


def strongly_connected_components(
    edges: DataFrame, order: str = "from_id"
) -> DataFrame:
    """Return each ``id`` on a cycle of two or more vertices, with its component's ``lowest_id`` and ``size``.

    ``order`` is the column used to range-partition the edges. It should keep the edges of a long path close together,
    as a creation timestamp might. It affects only the number of passes.
    """
    keyed_edges = edges.select(*ENDPOINT_COLUMNS, F.col(order).alias("place"))
    return materialize_with_cleanup(
        edges.sparkSession, partial(_decompose_graph, keyed_edges)
    )


def _decompose_graph(edges: DataFrame) -> DataFrame:
    spark, components = edges.sparkSession, []
    edges = edges.withColumn("part", F.lit(0).cast("bigint"))
    for seed in count():
        trimmed = _trim_dead_ends(edges)
        sizes = trimmed.groupBy("part").count()
        large_subgraphs = Snapshot(
            sizes.where(F.col("count") > get_max_task_rows(spark)), size=F.sum("count")
        )
        components.append(
            _run_kosaraju(trimmed.join(large_subgraphs.rows, "part", "left_anti"))
        )
        if not large_subgraphs.measures["size"]:
            break
        num_blocks = math.ceil(
            large_subgraphs.measures["size"] / get_max_task_rows(spark)
        )
        partitioned = trimmed.join(
            large_subgraphs.rows, "part", "semi"
        ).repartitionByRange(num_blocks, "part", "place", *ENDPOINT_COLUMNS)
        block_edges = store(
            partitioned.select(
                *ENDPOINT_COLUMNS, "place", F.spark_partition_id().alias("block")
            )
        )
        searches = [
            partial(_propagate_min_labels, graph, num_blocks, seed)
            for graph in (block_edges, reverse_edges(block_edges))
        ]
        sources, sinks = run_concurrently(spark, searches)
        labels = sources.toDF("id", "source").join(sinks.toDF("id", "sink"), "id")
        components.append(
            labels.where("source = sink").selectExpr("id", "source AS group")
        )
        subgraph_ids = store(
            labels.where("source != sink").select(
                "id", F.xxhash64("source", "sink").alias("part")
            )
        )
        edges = store(
            join_endpoint_values(block_edges, subgraph_ids, "part", "other")
            .where("part = other")
            .drop("other", "block")
        )

    members = store(union_all(components))
    component_stats = members.groupBy("group").agg(
        F.min("id").alias("lowest_id"), F.count("*").alias("size")
    )
    return members.join(
        prepare_for_skew_join(component_stats.where("size > 1"), ["group"]), "group"
    ).drop("group")


def _trim_dead_ends(edges: DataFrame) -> DataFrame:
    """Drop edges with no predecessor or no successor until the rest fit in one task or a pass removes too few."""

    def trim(df: DataFrame) -> Snapshot:
        trimmed = semi_join(
            semi_join(df, df, {"from_id": "to_id"}), df, {"to_id": "from_id"}
        )
        return Snapshot(trimmed, size=F.count("*"))

    state = trim(edges)
    while state.measures["size"] > get_max_task_rows(edges.sparkSession):
        previous, state = state, trim(state.rows)
        previous.discard()
        if state.measures["size"] > (1 - MIN_TRIM_FRACTION) * previous.measures["size"]:
            break
    return state.rows


def _propagate_min_labels(edges: DataFrame, blocks: int, seed: int) -> DataFrame:
    """Return each ``id`` with the lowest-priority ``label`` that reaches it. Pointer jumping shortens long chains."""
    priority = F.xxhash64(F.lit(seed), "label")
    state = Snapshot(
        explode_endpoints(edges, "id")
        .distinct()
        .selectExpr("id", "id AS label", "true AS changed")
    )
    while state.measures.get("changes") != 0:
        labels = state.rows.select("id", "label")
        labelled = edges.join(labels.toDF("from_id", "label"), "from_id")
        by_block = labelled.select(
            *ENDPOINT_COLUMNS, "block", "label", priority.alias("priority")
        ).repartitionById(blocks, "block")
        candidate_labels = [
            labels.withColumn("before", F.col("label")),
            by_block.groupBy("block").applyInArrow(
                _propagate_block_labels, "id bigint, label bigint"
            ),
            labels.toDF("id", "via")
            .join(labels.toDF("via", "label"), "via")
            .drop("via"),
        ]
        min_label = F.min_by("label", priority)
        by_vertex = union_all(candidate_labels).groupBy("id")
        updated_labels = by_vertex.agg(
            min_label.alias("label"), (min_label != F.max("before")).alias("changed")
        )
        previous = state
        state = Snapshot(updated_labels, changes=F.count_if("changed"))
        previous.discard()
    return state.rows.drop("changed")


def _propagate_block_labels(block: pa.Table) -> pa.Table:
    """Return each target ``id`` with the lowest-priority ``label`` that reaches it within the block."""
    by_priority = block.sort_by("priority")
    successors = defaultdict(list)
    sources, targets, labels = (
        by_priority[name].to_numpy().tolist() for name in (*ENDPOINT_COLUMNS, "label")
    )
    for source, target in zip(sources, targets, strict=True):
        successors[source].append(target)

    vertex_labels = {}
    for source, label in zip(sources, labels, strict=True):
        stack = successors.pop(source, None)
        while stack:
            if (vertex := stack.pop()) not in vertex_labels:
                vertex_labels[vertex] = label
                stack += successors.pop(vertex, ())
    return pa.table(
        {
            "id": pa.array(vertex_labels.keys(), pa.int64()),
            "label": pa.array(vertex_labels.values(), pa.int64()),
        }
    )


def _run_kosaraju(edges: DataFrame) -> DataFrame:
    """Run Kosaraju's algorithm on each subgraph. Each must be small enough to fit in one task."""

    def find_components(subgraph: pa.Table) -> pa.Table:
        successors = defaultdict(list)
        predecessors = defaultdict(list)
        for source, target in zip(
            *(subgraph[endpoint].to_pylist() for endpoint in ENDPOINT_COLUMNS),
            strict=True,
        ):
            successors[source].append(target)
            predecessors[target].append(source)

        successors[None], path, visited, postorder = list(successors), [None], set(), []
        while path:
            if not successors[path[-1]]:
                postorder.append(path.pop())
            elif (vertex := successors[path[-1]].pop()) not in visited:
                visited.add(vertex)
                path.append(vertex)

        components = {}
        for root in reversed(postorder[:-1]):
            stack = [root]
            while stack:
                if (vertex := stack.pop()) not in components:
                    components[vertex] = root
                    stack += predecessors[vertex]
        return pa.table(
            {
                "id": pa.array(components.keys(), pa.int64()),
                "group": pa.array(components.values(), pa.int64()),
            }
        )

    return edges.groupBy("part").applyInArrow(
        find_components, "id bigint, group bigint"
    )
