"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.graph import (
    ENDPOINT_COLUMNS,
    symmetrize_edges,
    canonicalize_edges,
    join_endpoint_values,
)
from tablewright.plans.lineage import Snapshot, materialize, temporary_snapshots
from tablewright.plans.skew import (
    partition_for_write,
    prepare_for_skew_join,
    get_max_task_rows,
)


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct id in the single-column ``vertices`` with its component's ``lowest_id`` and ``size``.

    ``edges`` must be the output of ``to_simple_edges`` for those vertices.
    """
    id_col = vertices.columns[0]
    singletons = (
        vertices.dropna().distinct().toDF("id").withColumn("group", F.col("id"))
    )
    with temporary_snapshots():
        members = materialize(_compose_mappings(singletons, label_components(edges)))
    stats = members.groupBy("group").agg(
        F.min("id").alias("lowest_id"), F.count("*").alias("size")
    )
    return members.join(prepare_for_skew_join(stats, ["group"]), "group").selectExpr(
        f"id AS {id_col}", "lowest_id", "size"
    )


def label_components(edges: DataFrame) -> DataFrame:
    """Label each vertex ``id`` in ``edges`` with a ``group``, the id of a representative vertex in its component.

    Each iteration maps every vertex to the lowest-hashing vertex among itself and its neighbours, then contracts the
    graph to the edges between those groups. This removes a constant fraction of the vertices regardless of topology.
    Once the remaining graph fits in a single task, union-find completes the labelling.
    """
    mappings: list[Snapshot] = []
    graph = Snapshot(partition_for_write(edges), size=F.count("*"))
    while not mappings or graph.measures["size"] > get_max_task_rows(
        edges.sparkSession
    ):
        mappings.append(
            Snapshot(
                partition_for_write(_choose_groups(graph.rows, seed=len(mappings)))
            )
        )
        previous = graph
        graph = Snapshot(
            partition_for_write(_contract_edges(graph.rows, mappings[-1].rows)),
            size=F.count("*"),
        )
        previous.discard()

    groups = _run_union_find(graph.rows)
    for mapping in reversed(mappings):
        groups = _compose_mappings(mapping.rows, groups)
    return groups


def _choose_groups(edges: DataFrame, seed: int) -> DataFrame:
    def hash_vertex(vertex_col):
        return F.xxhash64(F.lit(seed), vertex_col)

    min_endpoint = F.when(
        hash_vertex("from_id") < hash_vertex("to_id"), F.col("from_id")
    ).otherwise(F.col("to_id"))
    candidates = symmetrize_edges(edges.withColumn("group", min_endpoint))
    return candidates.groupBy(F.col("from_id").alias("id")).agg(
        F.min_by("group", hash_vertex("group")).alias("group")
    )


def _contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    group_edges = join_endpoint_values(edges, groups, "one", "other").select(
        "one", "other"
    )
    return canonicalize_edges(group_edges.toDF(*ENDPOINT_COLUMNS)).distinct()


def _compose_mappings(mapping: DataFrame, next_mapping: DataFrame) -> DataFrame:
    """Compose two id-to-group mappings. A group missing from ``next_mapping`` is already a complete component."""
    joined = mapping.join(next_mapping.toDF("group", "larger_group"), "group", "left")
    return joined.select("id", F.coalesce("larger_group", "group").alias("group"))


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Run union-find on the remaining graph, which must be small enough for a single task."""

    def label_partition(batches):
        parents = {}

        def find_root(vertex):
            while (parent := parents.setdefault(vertex, vertex)) != vertex:
                parents[vertex] = parents[parent]
                vertex = parents[vertex]
            return vertex

        for batch in batches:
            for src, dst in batch.itertuples(index=False):
                parents[find_root(src)] = find_root(dst)
        if parents:
            yield pd.DataFrame(
                {
                    "id": list(parents),
                    "group": [find_root(vertex) for vertex in parents],
                }
            )

    return edges.coalesce(1).mapInPandas(
        label_partition, edges.toDF("id", "group").schema
    )
