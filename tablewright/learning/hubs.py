"""Neighbourhoods of hubs: high-degree students with too many pairs of friends to enumerate.

Students with the same grade and the same set of adjacent hubs are equivalent for paths through hubs. Each such
equivalence class is called a *cell*, and a result for one pair from two cells applies to all pairs from those cells.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators import graph
from tablewright.operators.graph import ENDPOINT_COLUMNS
from tablewright.operators.ordering import OrderedGroups
from tablewright.plans.lineage import store

POSITIONS_PER_BLOCK = 32


class HubNeighbourhoods:
    """Hub neighbours grouped into cells, built from the hubs' outgoing edges (``with_degree``) and student grades."""

    def __init__(self, spokes: DataFrame, grades: DataFrame):
        self._spokes = spokes.select(*ENDPOINT_COLUMNS)
        self._hubs = store(
            spokes.selectExpr("from_id AS via_id", "degree AS via_degree").distinct()
        )
        memberships = self._spokes.toDF("via_id", "student_id")
        cell_id = F.xxhash64(F.bit_xor(F.xxhash64("via_id")), "grade").alias("cell")
        self._members = store(
            memberships.join(grades, "student_id")
            .groupBy("student_id", "grade")
            .agg(cell_id)
        )
        self._memberships = memberships.join(self._members, "student_id")

        hub_cells = store(
            self._memberships.selectExpr(
                "via_id AS from_id", "cell AS to_id"
            ).distinct()
        )
        inter_cell_paths = graph.find_two_hop_paths(
            graph.with_degree(hub_cells)
        ).select(*ENDPOINT_COLUMNS, "via_id")
        intra_cell_paths = hub_cells.selectExpr(
            "to_id AS from_id", "to_id", "from_id AS via_id"
        )
        self.cell_paths = store(
            inter_cell_paths.union(intra_cell_paths).join(self._hubs, "via_id")
        )

    def paths_between(self, pairs: DataFrame) -> DataFrame:
        """Return one row per student pair and shared hub, with the hub's ``via_degree``. ``pairs`` must be distinct."""
        common_hubs = graph.find_common_neighbours(
            pairs, graph.reverse_edges(self._spokes)
        )
        return common_hubs.select(
            *ENDPOINT_COLUMNS, F.col("neighbour_id").alias("via_id")
        ).join(self._hubs, "via_id")

    def with_pair_counts(self, cell_pairs: DataFrame) -> DataFrame:
        """Add ``from_grade``, ``to_grade`` and the number of student ``pairs`` to each pair of cells."""
        cell_stats = (
            self._members.groupBy("cell", "grade")
            .count()
            .select("cell", F.struct("grade", "count"))
        )
        return graph.join_endpoint_values(
            cell_pairs, cell_stats, "one", "other"
        ).selectExpr(
            *cell_pairs.columns,
            "one.grade AS from_grade",
            "other.grade AS to_grade",
            "IF(from_id = to_id, one.count * (one.count - 1) div 2, one.count * other.count) AS pairs",
        )

    def leading_pairs(self, limits: DataFrame) -> DataFrame:
        """Pair each ``student_id`` with positions 0 to ``last_place`` of each of its candidate lists, sorted by id.

        A student's candidate lists are the friends of each adjacent hub, the subset of those in the student's grade,
        and each cell that shares multiple hubs with the student. Every candidate connected only through hubs is thus on
        a list whose members all have at least as much in common with the student.
        """
        hub_grade_key = F.when(F.isnotnull("grade"), F.xxhash64("via_id", "grade"))
        list_key = F.explode(
            F.array_compact(F.array(F.xxhash64("via_id"), hub_grade_key))
        ).alias("list")
        hub_lists = self._memberships.select("student_id", list_key)
        student_cells = self._members.drop("grade")
        multi_hub_pairs = (
            self.cell_paths.groupBy(*ENDPOINT_COLUMNS)
            .count()
            .where("count > 1")
            .select(*ENDPOINT_COLUMNS)
        )
        cell_lists = student_cells.join(
            graph.symmetrize_edges(multi_hub_pairs).distinct().toDF("cell", "list"),
            "cell",
        ).drop("cell")

        sorted_lists = OrderedGroups.of(
            hub_lists.union(student_cells), ["list"], ["student_id"]
        )
        positions = (
            sorted_lists.with_earlier(totals={"place": F.lit(1)})
            .rows()
            .withColumnRenamed("student_id", "other_id")
        )
        candidates = positions.withColumn(
            "block", F.floor(F.col("place") / POSITIONS_PER_BLOCK)
        )
        blocks = F.explode(
            F.sequence(F.lit(0), F.floor(F.col("last_place") / POSITIONS_PER_BLOCK))
        )
        lookup_keys = (
            hub_lists.union(cell_lists)
            .join(limits, "student_id")
            .withColumn("block", blocks)
        )
        top_candidates = lookup_keys.join(candidates, ["list", "block"]).where(
            "place <= last_place"
        )
        return graph.canonicalize_edges(
            top_candidates.select("student_id", "other_id").toDF(*ENDPOINT_COLUMNS)
        )
