"""Atomically publish multiple tables as an immutable version.

Each run writes its tables as Parquet to a new folder and then creates one small manifest::

    <output>/data/<label>-<unique>/<table>.parquet/part-*.parquet
    <output>/editions/<label>.json

Creating the manifest commits the version. A run that fails before then leaves the previous version as the latest,
and a retry starts from scratch. Each output folder supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.plans.concurrency import run_concurrently
from tablewright.plans.lineage import create_scratch_folder
from tablewright.sources import files
from tablewright.sources.buckets import BucketSpec, read_parquet
from tablewright.sources.tables import table_path

log = logging.getLogger(__name__)


def format_sortable_label(number: int) -> str:
    """Zero-pad a number so that labels sort in numeric order."""
    return f"{number:010d}"


class OutputVersion:
    """A set of tables published together, with the metrics reported by the job."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict, report: dict):
        self._spark = spark
        self.folder = folder
        self._tables = tables
        self.report = report

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def path(self, table: str) -> str:
        return table_path(self.folder, table)

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def row_count(self, table: str) -> int:
        return self._tables[table]["rows"]

    def read(self, table: str) -> DataFrame:
        return read_parquet(self._spark, self.path(table), self.schema(table))


class StagedVersion(OutputVersion):
    """An uncommitted version, visible only to its writer."""

    def write(
        self,
        bucket_specs: Mapping[str, BucketSpec] | None = None,
        /,
        **tables: DataFrame,
    ) -> None:
        """Write tables concurrently, bucketing those in ``bucket_specs``. Repeated writes to an unbucketed table append."""
        writes = [
            partial(self._append, name, df, (bucket_specs or {}).get(name))
            for name, df in tables.items()
        ]
        run_concurrently(self._spark, writes)

    def manifest(self) -> dict:
        return {"tables": self._tables, "report": self.report}

    def _append(
        self, table: str, df: DataFrame, bucket_spec: BucketSpec | None
    ) -> None:
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        if bucket_spec:
            bucket_spec.write(observed_df, self.path(table))
        else:
            observed_df.write.mode("append").parquet(self.path(table))
        entry = self._tables.setdefault(
            table, {"schema": df.schema.jsonValue(), "rows": 0}
        )
        entry["rows"] += observation.get["rows"]


class VersionedOutput:
    """The editions in one folder. Without a folder, a new one under ``spark.checkpoint.dir`` is used."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else create_scratch_folder(spark, "output").path
        )

    def labels(self) -> list[str]:
        """Return the labels of all versions, oldest first."""
        names = files.list_names(self._spark, f"{self.folder}/editions")
        return [name.removesuffix(".json") for name in names if name.endswith(".json")]

    def has(self, label: str) -> bool:
        return files.exists(self._spark, self._manifest_path(label))

    def edition(self, label: str) -> OutputVersion:
        manifest = json.loads(files.read_text(self._spark, self._manifest_path(label)))
        return OutputVersion(
            self._spark,
            f"{self.folder}/data/{manifest['folder']}",
            manifest["tables"],
            manifest["report"],
        )

    def latest(self) -> OutputVersion | None:
        labels = self.labels()
        return self.edition(labels[-1]) if labels else None

    def read_across(
        self, table: str, versions: Sequence[OutputVersion] | None = None
    ) -> DataFrame | None:
        """Read a table across the given versions (all by default), or return None if there are no versions."""
        if versions is None:
            versions = [self.edition(label) for label in self.labels()]
        if not versions:
            return None
        return self._spark.read.schema(versions[0].schema(table)).parquet(
            *(version.path(table) for version in versions)
        )

    @contextmanager
    def drafting(self, label: str | None = None) -> Iterator[StagedVersion]:
        """Yield a staged version and commit it only if the block succeeds. Labels default to 1, 2, 3..."""
        label = label or format_sortable_label(int(max(self.labels(), default=0)) + 1)
        folder = files.ManagedFolder(self._spark, f"{self.folder}/data", label)
        staged = StagedVersion(self._spark, folder.path, {}, {})
        try:
            yield staged
        except Exception:
            folder.discard()
            raise
        manifest = json.dumps({"folder": folder.name, **staged.manifest()})
        files.create_text(
            self._spark, self._manifest_path(label), manifest, staging=folder
        )
        log.info(
            "Published %s in %s: %s",
            ", ".join(staged.table_names),
            folder.path,
            staged.report,
        )

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        bucket_specs: Mapping[str, BucketSpec] | None = None,
        **report,
    ) -> OutputVersion:
        """Write and publish tables in one step."""
        with self.drafting() as staged:
            staged.write(bucket_specs, **tables)
            staged.report.update(report)
        return staged

    def _manifest_path(self, label: str) -> str:
        return f"{self.folder}/editions/{label}.json"
