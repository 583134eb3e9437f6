"""Graph operators. Edges are rows of ``from_id`` and ``to_id``; duplicates are allowed unless stated otherwise."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tablewright.operators.bags import count_duplicates
from tablewright.operators.bitmaps import BitmapSets
from tablewright.operators.joins import semi_join, anti_join
from tablewright.plans.lineage import materialize
from tablewright.plans.skew import prepare_for_skew_join, spread

ENDPOINT_COLUMNS = ("from_id", "to_id")
NEIGHBOURS_PER_BLOCK = 256
PATHS_PER_EDGE = 32
# HyperLogLog sketches of 2**11 registers take about a kilobyte and have a standard error of about 2.3%.
REACH_SKETCH_BITS = 11


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"from_id": F.col("to_id"), "to_id": F.col("from_id")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return every edge and its reverse in a single pass, without deduplicating."""
    other_columns = [
        f"`{name}`" for name in edges.columns if name not in ENDPOINT_COLUMNS
    ]
    return edges.selectExpr(
        "stack(2, from_id, to_id, to_id, from_id) AS (from_id, to_id)", *other_columns
    )


def explode_endpoints(edges: DataFrame, output_column: str) -> DataFrame:
    """Return both endpoints of every edge in a single column."""
    return edges.select(F.explode(F.array(*ENDPOINT_COLUMNS)).alias(output_column))


def canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and put the lower id first in each edge."""
    return edges.where("from_id != to_id").select(
        F.least(*ENDPOINT_COLUMNS).alias("from_id"),
        F.greatest(*ENDPOINT_COLUMNS).alias("to_id"),
    )


def to_simple_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return distinct non-loop edges, lower id first, with both endpoints in the single-column table ``vertices``."""
    simple_edges = canonicalize_edges(edges).distinct()
    for endpoint in ENDPOINT_COLUMNS:
        simple_edges = semi_join(
            simple_edges, vertices, {endpoint: vertices.columns[0]}
        )
    return simple_edges


def returned(edges: DataFrame) -> DataFrame:
    """Return the reciprocated edges: those whose reverse also exists."""
    return semi_join(edges, reverse_edges(edges), ENDPOINT_COLUMNS)


def find_unreciprocated_edges(edges: DataFrame) -> DataFrame:
    return anti_join(edges, reverse_edges(edges), ENDPOINT_COLUMNS)


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return the out-degree of each ``from_id``, prepared for a join on skewed ids."""
    return prepare_for_skew_join(
        edges.groupBy("from_id").agg(F.count("*").alias("degree")), ["from_id"]
    )


def with_degree(edges: DataFrame) -> DataFrame:
    """Add the out-degree of each edge's source vertex as ``degree``."""
    return edges.join(out_degrees(edges), "from_id")


def join_endpoint_values(
    edges: DataFrame, lookup_df: DataFrame, from_column: str, to_column: str
) -> DataFrame:
    """Join both endpoints of each edge to an (id, value) lookup table. Edges with an unmatched endpoint are dropped."""
    return edges.join(lookup_df.toDF("from_id", from_column), "from_id").join(
        lookup_df.toDF("to_id", to_column), "to_id"
    )


def find_cross_attribute_edges(
    edges: DataFrame, vertices: DataFrame, vertex_id: str, attribute: str
) -> DataFrame:
    """Return edges whose endpoints have different non-null attributes in at least one pair of their vertex rows."""
    bounds = F.struct(F.min(attribute).alias("low"), F.max(attribute).alias("high"))
    ranges_df = prepare_for_skew_join(
        vertices.groupBy(vertex_id).agg(bounds), [vertex_id]
    )
    joined_df = join_endpoint_values(edges, ranges_df, "_from", "_to")
    return joined_df.where("_from.low != _to.high OR _from.high != _to.low").select(
        *edges.columns
    )


def find_common_neighbours(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each row of ``pairs`` with every ``neighbour_id`` to which both its endpoints have an edge.

    ``ways`` is the number of combinations of such edges. Neighbours are enumerated for the lower-degree endpoint and
    looked up for the other, so the cost of a pair with a hub is bounded by its other endpoint's degree.
    """
    edge_counts_df = materialize(
        count_duplicates(edges.select(*ENDPOINT_COLUMNS).dropna(), "_copies")
    )
    pair_degrees_df = join_endpoint_values(
        pairs, out_degrees(edge_counts_df), "_from_degree", "_to_degree"
    )
    oriented_df = pair_degrees_df.selectExpr(
        "*",
        "IF(_from_degree <= _to_degree, from_id, to_id) AS _small",
        "IF(_from_degree <= _to_degree, to_id, from_id) AS _large",
    )
    candidates_df = oriented_df.join(
        edge_counts_df.toDF("_small", "neighbour_id", "_small_copies"), "_small"
    )
    common_df = candidates_df.join(
        edge_counts_df.toDF("_large", "neighbour_id", "_large_copies"),
        ["_large", "neighbour_id"],
    )
    return common_df.select(
        *pairs.columns,
        "neighbour_id",
        F.expr("_small_copies * _large_copies").alias("ways"),
    )


def find_two_hop_paths(adjacency: DataFrame) -> DataFrame:
    """Return each pair of a vertex's neighbours, lower id first, with that vertex as ``via_id`` and its ``via_degree``.

    ``adjacency`` must hold distinct edges from ``with_degree``. Neighbours are hashed into blocks of a fixed target
    size and the block pairs are repartitioned, so generating the pairs around a hub is distributed across all tasks.
    """
    return _expand_block_paths(materialize(_neighbour_blocks(adjacency)))


def _block_count() -> Column:
    return F.ceil(F.col("degree") / NEIGHBOURS_PER_BLOCK)


def _neighbour_blocks(adjacency: DataFrame) -> DataFrame:
    bucketed_df = prepare_for_skew_join(
        adjacency.withColumn("_block", F.pmod(F.xxhash64("to_id"), _block_count())),
        ["from_id"],
    )
    return bucketed_df.groupBy("from_id", "degree", "_block").agg(
        F.collect_list("to_id").alias("_ids")
    )


def _expand_block_paths(blocks_df: DataFrame) -> DataFrame:
    block_pairs_df = blocks_df.withColumn(
        "_partner", F.explode(F.sequence(F.lit(0), _block_count() - 1))
    )
    left_df = block_pairs_df.selectExpr(
        "from_id AS _via",
        "_block",
        "_partner",
        "_ids AS _lower_ids",
        "degree AS via_degree",
    )
    right_df = block_pairs_df.selectExpr(
        "from_id AS _via",
        "_partner AS _block",
        "_block AS _partner",
        "_ids AS _higher_ids",
    )
    join_keys = ["_via", "_block", "_partner"]
    return (
        spread(left_df, *join_keys)
        .join(right_df, join_keys)
        .withColumn("from_id", F.explode("_lower_ids"))
        .withColumn("to_id", F.explode("_higher_ids"))
        .where("from_id < to_id")
        .select(*ENDPOINT_COLUMNS, F.col("_via").alias("via_id"), "via_degree")
    )


def find_pairs_at_distance_two(edges: DataFrame) -> DataFrame:
    """Return the distinct non-adjacent pairs that share a neighbour, in both orders. Takes ``to_simple_edges`` output.

    With up to ``PATHS_PER_EDGE`` paths per edge, the paths are enumerated. Otherwise, vertices with a degree above that
    threshold have their neighbours joined as bitmaps where they pack well, at a cost nearly independent of path count.
    """
    edges = materialize(edges)
    observation = Observation()
    is_high_degree = F.col("degree") > PATHS_PER_EDGE
    excess_paths = F.expr(
        f"zeroifnull(sum(double(degree - {PATHS_PER_EDGE}) * size(_ids))) AS excess_paths"
    )
    blocks_df = materialize(
        _neighbour_blocks(with_degree(symmetrize_edges(edges))).observe(
            observation, excess_paths
        )
    )
    if observation.get["excess_paths"] <= 0:
        candidates_df = _expand_block_paths(blocks_df).select(*ENDPOINT_COLUMNS)
    else:
        neighbour_sets_df = blocks_df.where(is_high_degree).selectExpr(
            "from_id AS set_id", "explode(_ids) AS member", "degree AS size"
        )
        bitmaps = BitmapSets(neighbour_sets_df)
        paths_df = _expand_block_paths(
            anti_join(blocks_df, bitmaps.set_ids, {"from_id": "set_id"}, unique=True)
        )
        candidates_df = paths_df.select(*ENDPOINT_COLUMNS).union(
            canonicalize_edges(bitmaps.pairs().toDF(*ENDPOINT_COLUMNS))
        )
    return symmetrize_edges(
        candidates_df.distinct().join(edges, list(ENDPOINT_COLUMNS), "left_anti")
    )


def approx_reach(edges: DataFrame) -> DataFrame:
    """Return each connected ``from_id`` with its exact ``degree`` and estimated ``reach`` (others within two hops).

    Takes ``to_simple_edges`` output. Each vertex propagates a HyperLogLog sketch of its neighbourhood along its edges,
    so the cost scales with the number of edges rather than the number of vertex pairs.
    """
    adjacency = symmetrize_edges(materialize(edges))
    sketches_df = (
        adjacency.select("to_id", F.explode(F.array(*ENDPOINT_COLUMNS)).alias("member"))
        .groupBy("to_id")
        .agg(F.hll_sketch_agg("member", REACH_SKETCH_BITS).alias("sketch"))
    )
    reach_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")) - 1
    sketches_by_vertex = adjacency.join(
        prepare_for_skew_join(sketches_df, ["to_id"]), "to_id"
    ).groupBy("from_id")
    return sketches_by_vertex.agg(
        F.count("*").alias("degree"),
        F.greatest(reach_estimate, F.count("*")).alias("reach"),
    )
