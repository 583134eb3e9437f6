import pytest

from tablewright.llm.corpus import join_metadata


@pytest.mark.parametrize(
    "notes, join", [(10**7, "ShuffledHashJoin"), (10**10, "SortMergeJoin")]
)
def test_uses_hash_join_only_when_metadata_partition_fits_in_memory(spark, notes, join):
    assert (
        join
        in join_metadata(spark.range(10**10), spark.range(notes), "id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
