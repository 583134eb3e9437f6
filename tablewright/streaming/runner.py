"""Run a streaming query so that each micro-batch is published exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.skew import get_fixed_partitions
from tablewright.sources.output import (
    StagedVersion,
    VersionedOutput,
    format_sortable_label,
)

# State is unbounded without a watermark, so it is kept on disk in RocksDB rather than on the executor heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    stream: DataFrame,
    output: VersionedOutput,
    write_batch: Callable[[DataFrame, StagedVersion], None],
) -> None:
    """Process all available data. ``write_batch`` writes each micro-batch's new or updated rows as one output version.

    The callback must evaluate the batch exactly once, normally by writing it, and then use the written data. This also
    moves processing back to a session with adaptive query execution, which Spark disables inside a stateful stream.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = format_sortable_label(batch_id)
        if output.has(label):
            # An earlier run published this batch and stopped. It must still be evaluated to rebuild the state.
            batch_df.write.format("noop").mode("append").save()
            return
        with output.drafting(label) as version:
            write_batch(batch_df, version)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .trigger(availableNow=True)
    )
    with _state_settings(stream.sparkSession):
        query = writer.option("checkpointLocation", f"{output.folder}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the config that a query copies on startup. Existing state store settings take precedence."""
    settings = {
        name: value
        for name, value in STATE_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    settings["spark.sql.shuffle.partitions"] = str(get_fixed_partitions(spark))
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
