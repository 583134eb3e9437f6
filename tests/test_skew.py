"""Check that hot-key joins between tables too large to broadcast remain eligible for AQE skew join optimization."""

import pytest

from tablewright.operators import graph, joins

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}

JOINS = {
    "flag_matching": lambda skewed_df, other_df: joins.flag_matching(
        skewed_df, other_df, "from_id", "found"
    ),
    "count_matching": lambda skewed_df, other_df: joins.count_matching(
        skewed_df, other_df, "from_id", "partners"
    ),
    "not_in": lambda skewed_df, other_df: joins.not_in(
        skewed_df, "from_id", other_df, "from_id"
    ),
    "full_outer_join": lambda skewed_df, other_df: joins.full_outer_join(
        other_df, skewed_df, ["from_id"]
    ),
    "left_join_on_any": lambda skewed_df, other_df: joins.left_join_on_any(
        other_df.toDF("id"), "id", skewed_df, graph.ENDPOINT_COLUMNS
    ),
    "with_degree": lambda skewed_df, other_df: graph.with_degree(skewed_df),
}


@pytest.fixture
def large_tables(spark):
    for name, value in LARGE_TABLE_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name in LARGE_TABLE_SETTINGS:
        spark.conf.unset(name)


@pytest.mark.parametrize("name", JOINS)
def test_hot_key_triggers_skew_join_optimization(spark, large_tables, capsys, name):
    skewed_df = spark.range(9000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS from_id", "xxhash64(id) AS to_id"
    )
    joined_df = JOINS[name](
        skewed_df, spark.range(5000, numPartitions=2).selectExpr("id * 2 AS from_id")
    )
    assert joined_df.collect()
    joined_df.explain()
    plan = capsys.readouterr().out
    assert "skew=true" in plan
    assert "Broadcast" not in plan
