"""Resolve parent-child hierarchies in a self-referencing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import flag_matching
from tablewright.plans.lineage import Snapshot
from tablewright.plans.skew import prepare_for_skew_join


def resolve_hierarchy(df: DataFrame, node_column: str, parent_column: str) -> DataFrame:
    """Return how each unique node's ancestor chain terminates and how many ``descendants`` the node has.

    ``ending`` is 'top' for a null parent, 'broken' for a missing parent, and 'loop' if the chain reaches a cycle.
    ``top`` is the chain's last node and ``depth`` is the distance to it; both are null for 'loop'.

    Pointer jumping doubles the distance covered in each iteration, so a chain of n nodes needs about log n iterations.
    """
    state = Snapshot(
        _init_ancestor_state(
            df.select(
                F.col(node_column).alias("node"), F.col(parent_column).alias("parent")
            )
        )
    )
    convergence_metrics = {
        "climbing": F.count("ancestor"),
        "landed_on": F.count("arrivals"),
        "relabelled": F.count_if(F.expr("arrivals IS NOT NULL AND saw_other_label")),
    }
    while True:
        previous_state = state
        state = Snapshot(_jump_pointers(state.rows), **convergence_metrics)
        previous_state.discard()
        # Once the set of jump targets stops shrinking, it contains exactly the nodes on cycles.
        only_cycles_remain = state.measures["landed_on"] == previous_state.measures.get(
            "landed_on"
        )
        if not state.measures["climbing"] or (
            only_cycles_remain and not state.measures["relabelled"]
        ):
            return _summarize_hierarchy(state.rows).withColumnRenamed(
                "node", node_column
            )


def _init_ancestor_state(df: DataFrame) -> DataFrame:
    """Initialize each node's traversal state with a jump distance of one.

    ``ancestor`` is the node one jump up, or null once the chain's end is reached. ``label`` is the minimum node id
    within the jump, which eventually identifies a cycle. ``below`` counts the node itself and its descendants less
    than one jump down.
    """
    return flag_matching(
        df, df, {"parent": "node"}, "continues", unique=True
    ).selectExpr(
        "node",
        "IF(continues, parent, NULL) AS ancestor",
        "CASE WHEN continues THEN 'loop' WHEN parent IS NULL THEN 'top' ELSE 'broken' END AS ending",
        "IF(continues, NULL, node) AS top",
        "IF(continues, 1L, 0L) AS depth",
        "node AS label",
        "1L AS below",
    )


def _jump_pointers(state_df: DataFrame) -> DataFrame:
    """Merge each node's state with its ancestor's, and propagate its ``below`` count to that ancestor."""
    active_df = state_df.where("ancestor IS NOT NULL")
    advanced_df = (
        active_df.alias("own")
        .join(state_df.alias("upper"), F.expr("own.ancestor = upper.node"))
        .selectExpr(
            "own.node",
            "upper.ancestor",
            "upper.ending",
            "upper.top",
            "own.depth + upper.depth AS depth",
            "least(own.label, upper.label) AS label",
            "own.below",
            "own.label != upper.label AS saw_other_label",
        )
    )
    resolved_df = (
        state_df.where("ancestor IS NULL")
        .drop("arrivals")
        .withColumn("saw_other_label", F.lit(False))
    )
    descendant_counts_df = active_df.groupBy(F.col("ancestor").alias("node")).agg(
        F.count("*").alias("arrivals"), F.sum("below").alias("further_below")
    )
    merged_df = advanced_df.unionByName(resolved_df).join(
        descendant_counts_df, "node", "left"
    )
    return merged_df.withColumn(
        "below", F.col("below") + F.zeroifnull("further_below")
    ).drop("further_below")


def _summarize_hierarchy(state_df: DataFrame) -> DataFrame:
    """Build the per-node result from the final traversal state.

    Every chain that enters a cycle visits all of its nodes, so they share one count: the sum of their ``arrivals``.
    """
    is_on_cycle = F.expr("arrivals IS NOT NULL AND ending = 'loop'")
    cycle_counts_df = (
        state_df.where(is_on_cycle)
        .groupBy("label")
        .agg(F.sum("arrivals").alias("below"))
    )
    cycle_nodes_df = (
        state_df.where(is_on_cycle)
        .drop("below")
        .join(prepare_for_skew_join(cycle_counts_df, ["label"]), "label")
    )
    return cycle_nodes_df.unionByName(state_df.where(~is_on_cycle)).selectExpr(
        "node",
        "ending",
        "top",
        "CAST(IF(ending = 'loop', NULL, depth) AS int) AS depth",
        "below - 1 AS descendants",
    )
