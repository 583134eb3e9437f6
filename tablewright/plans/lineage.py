"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablewright.session import is_local_mode
from tablewright.sources.files import ManagedFolder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_open_scopes: ContextVar[tuple[list[ManagedFolder], ...]] = ContextVar(
    "open_scopes", default=()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Local mode falls back to a temporary one that is deleted at exit."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tablewright-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    return ManagedFolder(
        spark, f"{get_checkpoint_dir(spark).rstrip('/')}/tablewright", purpose
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame that is read several times or must not change between reads."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet.

    This is slower than a checkpoint, but enables column pruning and gives Spark accurate sizes for join planning.
    """
    return Snapshot(rows).rows


class Snapshot:
    """The state of one iteration, written as Parquet, with aggregate metrics observed during the write.

    Unlike a checkpoint, a snapshot gives the optimizer its actual size instead of an estimate that compounds
    with every iteration, and it can be deleted as soon as the next state is written.
    """

    def __init__(
        self, rows: DataFrame, *, partition_by: str | None = None, **measures: Column
    ):
        spark = rows.sparkSession
        self._folder = create_scratch_folder(spark, "snapshot")
        for scope_folders in _open_scopes.get():
            scope_folders.append(self._folder)
        observation = Observation()
        if measures:
            rows = rows.observe(
                observation,
                *(measure.alias(name) for name, measure in measures.items()),
            )
        rows.write.parquet(self._folder.path, partitionBy=partition_by)
        self.measures = observation.get if measures else {}
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def discard(self) -> None:
        self._folder.discard()

    def outlive_block(self) -> None:
        """Exempt this snapshot from cleanup by the innermost ``temporary_snapshots`` block, but not by outer blocks."""
        _open_scopes.get()[-1].remove(self._folder)


@contextmanager
def temporary_snapshots() -> Iterator[None]:
    """On exit, delete snapshots created in the block, but not those of unrelated threads. Consume results before exit."""
    scope_folders: list[ManagedFolder] = []
    token = _open_scopes.set((*_open_scopes.get(), scope_folders))
    try:
        yield
    finally:
        _open_scopes.reset(token)
        for folder in scope_folders:
            folder.discard()


def run_with_snapshot_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Run ``build_df`` and delete the snapshots it created, except those that its result still depends on."""
    with temporary_snapshots():
        result = build_df()
        scope_folders = _open_scopes.get()[-1]
        if scope_folders:
            # inputFiles() omits files read by subqueries, so keep all snapshots if the plan has any subqueries.
            has_no_subqueries = (
                result._jdf.queryExecution().analyzed().subqueriesAll().isEmpty()
            )
            path_parts = {
                part for path in result.inputFiles() for part in path.split("/")
            }
            scope_folders[:] = [
                folder
                for folder in scope_folders
                if has_no_subqueries and folder.name not in path_parts
            ]
    return result


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action so that disk usage does not accumulate across steps."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``build_df``, materialize its result, and delete its intermediate snapshots and shuffle files."""
    with releasing_shuffles(spark), temporary_snapshots():
        snapshot = Snapshot(build_df())
        snapshot.outlive_block()
    return snapshot.rows
