"""Utilities for small files and folders on any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


class ManagedFolder:
    """A uniquely named folder owned by this run. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def discard(self) -> None:
        fs, path = _get_filesystem_and_path(self._spark, self.path)
        fs.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a new text file, failing if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def create_text(
    spark: SparkSession, location: str, text: str, staging: ManagedFolder
) -> None:
    """Create a text file atomically by staging and renaming it, failing if it already exists."""
    fs, target_path = _get_filesystem_and_path(spark, location)
    _, staged_path = _get_filesystem_and_path(
        spark, f"{staging.path}/{target_path.getName()}"
    )
    write_text(spark, staged_path.toString(), text)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(staged_path, target_path):
        raise FileExistsError(f"{location} was written by another run")


def read_footer_schema(spark: SparkSession, parquet_uri: str) -> StructType | None:
    """Read the schema from a Parquet footer without running a Spark job. Return None if Spark did not write the file."""
    fs, path = _get_filesystem_and_path(
        spark, _get_jvm_class(spark, "java.net.URI")(parquet_uri)
    )
    input_file = _get_jvm_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(path, fs.getConf())
    reader = _get_jvm_class(spark, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file
    )
    try:
        schema_json = (
            reader.getFileMetaData().getKeyValueMetaData().get(SPARK_SCHEMA_KEY)
        )
    finally:
        reader.close()
    return schema_json and StructType.fromJson(json.loads(schema_json))


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, location):
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
