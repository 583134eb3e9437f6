"""Bucketed tables, hash-partitioned by key with one sorted file per bucket.

Spark can join a bucketed table on its key without a shuffle, and prune buckets when filtering on the key. It only
gets bucketing metadata from the catalog, so the folder is temporarily registered as a table for each read or write.
The bucket spec is saved in a sidecar file, and other readers can treat the data files as plain Parquet.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.plans.skew import estimate_size_bytes
from tablewright.sources import files

LAYOUT_FILE = "_buckets.json"
# Each bucket is read and written by one task. Small tables use smaller buckets to keep all cores busy.
SMALLEST_BUCKET_BYTES = 1 << 19
BUCKET_BYTES = 1 << 27
# A table is rebucketed once it needs more than this multiple of its current bucket count.
MAX_GROWTH_FACTOR = 4
# Extracts the bucket ID from the name of a file written by Spark.
BUCKET_ID_PATTERN = r"_([0-9]+)\."


@dataclass(frozen=True)
class BucketSpec:
    """A table's bucketing layout: ``count`` buckets on the ``key`` columns."""

    key: tuple[str, ...]
    count: int

    @classmethod
    def noted_in(cls, spark: SparkSession, folder: str) -> BucketSpec | None:
        """Read the bucket spec from a folder's sidecar file, or return None if the table is not bucketed."""
        if not files.exists(spark, f"{folder}/{LAYOUT_FILE}"):
            return None
        layout = json.loads(files.read_text(spark, f"{folder}/{LAYOUT_FILE}"))
        return cls(tuple(layout["key"]), layout["count"])

    @classmethod
    def of(cls, table: DataFrame) -> BucketSpec | None:
        """Return the bucket spec of a table read from a single folder, or None if it is not bucketed."""
        input_files = table.inputFiles()
        return (
            cls.noted_in(table.sparkSession, unquote(input_files[0].rpartition("/")[0]))
            if input_files
            else None
        )

    @classmethod
    def for_merging(
        cls, table: DataFrame, changes: DataFrame, key: Sequence[str]
    ) -> BucketSpec:
        """Choose a bucket spec for a merge, reusing the current one if its key matches and it has enough buckets.

        Both inputs must be read from files without a join, so that Spark's size estimates are reliable.
        """
        spark = table.sparkSession
        size_bytes = estimate_size_bytes(table) + estimate_size_bytes(changes)
        required_buckets = math.ceil(size_bytes / BUCKET_BYTES)
        current_spec = cls.of(table)
        if (
            current_spec
            and current_spec.key == tuple(key)
            and required_buckets <= MAX_GROWTH_FACTOR * current_spec.count
        ):
            return current_spec
        parallelism = min(
            size_bytes // SMALLEST_BUCKET_BYTES, spark.sparkContext.defaultParallelism
        )
        return cls(tuple(key), max(required_buckets, parallelism, 2))

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition into one partition per bucket. Spark skips the shuffle if the input is bucketed the same way."""
        return rows.repartition(self.count, *self.key)

    def write(self, rows: DataFrame, folder: str) -> None:
        """Write a new table. Any input works, but only ``arrange`` output, or joins of it, gives one file per bucket."""
        with self._named(rows.sparkSession, folder, rows.schema) as table_name:
            rows.write.insertInto(table_name)
        files.write_text(
            rows.sparkSession, f"{folder}/{LAYOUT_FILE}", json.dumps(asdict(self))
        )

    def read(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> DataFrame:
        with self._named(spark, folder, schema) as table_name:
            return spark.table(table_name)

    @contextmanager
    def _named(
        self, spark: SparkSession, folder: str, schema: StructType | str
    ) -> Iterator[str]:
        """Temporarily register the folder as an external table and yield its name. Dropping it deletes no files."""
        table_name = f"tablewright_{uuid.uuid4().hex}"
        key_columns = ", ".join(f"`{column}`" for column in self.key)
        columns_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        bucket_clause = f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {self.count} BUCKETS"
        spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_clause} LOCATION :folder",
            args={"folder": files.qualify_path(spark, folder)},
        )
        try:
            yield table_name
        finally:
            spark.sql(f"DROP TABLE {table_name}")


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet file or folder, as a bucketed table if it has a bucket spec."""
    spec = BucketSpec.noted_in(spark, path)
    return (
        spec.read(spark, path, schema)
        if spec
        else spark.read.schema(schema).parquet(path)
    )


def prune_buckets(table: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Restrict the scan of a table read directly from its folder to the buckets that may contain a key in ``keys_df``.

    Spark's built-in bucket pruning only handles literal values of a single-column key. This supports any number of
    keys, including composite ones, and collects at most one ID per bucket. The table is returned unchanged if it is
    not bucketed, or if ``keys_df`` lacks a bucket column or has it with another type, which would hash differently.
    """
    spec = BucketSpec.of(table)
    table_types = dict(table.dtypes)
    key_types = dict(keys_df.dtypes)
    if spec is None or any(
        table_types[name] != key_types.get(name) for name in spec.key
    ):
        return table
    bucket_ids_df = keys_df.select(
        F.pmod(F.hash(*(keys_df[f"`{name}`"] for name in spec.key)), spec.count)
    ).distinct()
    required_ids = {bucket_id for (bucket_id,) in bucket_ids_df.collect()}
    bucket_mask = bytes(bucket_id in required_ids for bucket_id in range(spec.count))
    file_bucket_id = F.regexp_extract(
        table.metadataColumn("_metadata")["file_name"], BUCKET_ID_PATTERN, 1
    ).cast("int")
    return table.where(
        F.substring(F.lit(bucket_mask), file_bucket_id + 1, 1) == bytes([True])
    )


def union_bucketed(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union two identically bucketed tables. Spark only preserves the bucketing if their columns are renamed."""
    temp_names = [f"column_{index}" for index in range(len(left_df.columns))]
    return (
        left_df.toDF(*temp_names)
        .union(right_df.select(*left_df.columns).toDF(*temp_names))
        .toDF(*left_df.columns)
    )
