"""Utilities for mitigating data skew, so that a hot key is not processed by a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.plans.lineage import materialize
from tablewright.session import is_local_mode

SLICE = "_slice"
TIE_BREAKER = "_tie_breaker"

TASK_ROWS_SETTING = "spark.tablewright.taskRows"
DEFAULT_TASK_ROWS = 100_000
PARTITIONS_PER_FILE = 16


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is cheaper to process in one task than to split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_fixed_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE must not coalesce, capped at the core count in local mode."""
    configured = get_shuffle_partitions(spark)
    return (
        min(configured, spark.sparkContext.defaultParallelism)
        if is_local_mode(spark)
        else configured
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on input file sizes. It is far too high after an inner join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def prepare_for_skew_join(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Force a shuffle of a DataFrame just grouped by ``keys``, so that AQE can split hot keys in a join on them.

    AQE splits a skewed join only if both sides come directly from a shuffle, but Spark would reuse the aggregation's
    partitioning instead of shuffling. Wrapping the join keys in a no-op expression makes it reshuffle this side,
    which is the smaller one. Broadcast joins are not affected.
    """
    return df.withColumns({key: F.greatest(key, key) for key in keys})


def spread(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before a step that multiplies rows. AQE would coalesce the partitions, as they are still small."""
    return df.repartition(get_fixed_partitions(df.sparkSession), *keys)


def partition_for_write(df: DataFrame) -> DataFrame:
    """Coalesce a narrow table to avoid writing small files, since shuffle partitions are sized for wide rows.

    Keeps all cores busy and limits the partitions merged per task, so that task size does not grow with the table.
    """
    spark = df.sparkSession
    return df.coalesce(
        max(
            spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(spark) // PARTITIONS_PER_FILE,
        )
    )


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> tuple[Column, int]:
    """Return a predicate matching the rows of groups too large for one task, and their total row count.

    Selects at most one group per shuffle partition, largest first. No other group exceeds an average partition.
    """
    spark = df.sparkSession
    group_hash = F.xxhash64(*keys)
    counts_df = (
        df.groupBy(group_hash.alias("group"))
        .count()
        .where(F.col("count") > get_max_task_rows(spark))
    )
    hot_groups = counts_df.orderBy(F.desc("count")).take(get_shuffle_partitions(spark))
    return group_hash.isin([row["group"] for row in hot_groups]), sum(
        row["count"] for row in hot_groups
    )


def slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_count: int
) -> DataFrame:
    """Split the groups selected by ``find_hot_groups`` into contiguous slices, numbered in sort order by ``SLICE``.

    Each slice belongs to one group, and there are at most two per shuffle partition. ``TIE_BREAKER`` makes the
    ordering total, so that tied rows are also distributed and keep a stable order between steps.
    """
    spark = df.sparkSession
    num_ranges = min(
        get_shuffle_partitions(spark), math.ceil(row_count / get_max_task_rows(spark))
    )
    # Tie breakers and range bounds are nondeterministic, so materialize each before it is used.
    materialized_df = materialize(
        df.withColumns(
            {"_group": F.struct(*keys), TIE_BREAKER: F.monotonically_increasing_id()}
        )
    )
    partitioned_df = materialized_df.repartitionByRange(
        num_ranges, "_group", *order_by, TIE_BREAKER
    )

    # With the groups sorted, the group position plus the partition ID is unique for each slice.
    sorted_groups = materialized_df.agg(F.sort_array(F.collect_set("_group"))).scalar()
    slice_id = F.array_position(sorted_groups, F.col("_group")) + F.spark_partition_id()
    return materialize(
        partitioned_df.withColumn(SLICE, slice_id.cast("int")).drop("_group")
    )


def repartition_by_slice(df: DataFrame) -> DataFrame:
    """Assign slices to partitions round-robin. With so few slices, hash partitioning would often be uneven."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), SLICE)


def join_slices(df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
    """Broadcast join a table with one row per slice. Its size is bounded by the number of shuffle partitions."""
    return df.join(F.broadcast(per_slice_df), SLICE)
