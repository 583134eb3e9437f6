from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.operators.ordering import with_exclusive_prefix_sum
from tablewright.plans.concurrency import run_concurrently
from tablewright.plans.lineage import (
    get_checkpoint_dir,
    store,
    materialize_with_cleanup,
)
from tests.support import to_multiset


@pytest.fixture
def new_snapshots(spark):
    def list_snapshots() -> set[Path]:
        return set(
            Path(get_checkpoint_dir(spark).removeprefix("file:")).glob(
                "tablewright/snapshot-*"
            )
        )

    get_checkpoint_dir(spark)
    existing_snapshots = list_snapshots()
    return lambda: len(list_snapshots() - existing_snapshots)


def test_job_retains_only_snapshots_referenced_by_result(spark, new_snapshots):
    @job
    def double_ids(spark):
        input_dfs = run_concurrently(
            spark, [lambda: store(spark.range(2)), lambda: store(spark.range(2, 4))]
        )
        return store(input_dfs[0].union(input_dfs[1]).selectExpr("id * 2"))

    result_df = double_ids(spark)
    assert new_snapshots() == 1 and to_multiset(result_df) == to_multiset(
        [(0,), (2,), (4,), (6,)]
    )


def test_job_retains_snapshot_referenced_only_by_subquery(spark):
    max_id_job = job(
        lambda spark: spark.range(1).select(
            store(spark.range(5)).agg(F.max("id")).scalar()
        )
    )
    assert to_multiset(max_id_job(spark)) == to_multiset([(4,)])


def test_materialized_result_is_readable_after_intermediate_cleanup(
    spark, new_snapshots
):
    totals_df = materialize_with_cleanup(
        spark,
        lambda: with_exclusive_prefix_sum(
            spark.range(100), [F.desc("id")], F.col("id") % 3, "total"
        ),
    )
    assert new_snapshots() == 1
    assert to_multiset(totals_df) == to_multiset(
        (row_id, sum(higher_id % 3 for higher_id in range(row_id + 1, 100)))
        for row_id in range(100)
    )
