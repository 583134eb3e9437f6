"""Read declared tables from Parquet and build small DataFrames from literal rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.model.table import TableSpec
from tablewright.sources import files
from tablewright.sources.buckets import read_parquet


def table_path(folder: str, table: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{folder}/{table}.parquet"


def find_table_folder(
    spark: SparkSession, folders: str | Sequence[str], table: str
) -> str:
    """Return the first folder containing the table, or else the last, so an output version can overlay older input."""
    *overlays, base = folders if isinstance(folders, list | tuple) else [folders]
    return next(
        (
            folder
            for folder in overlays
            if files.exists(spark, table_path(folder, table))
        ),
        base,
    )


def read_table(
    spark: SparkSession,
    folder: str | Sequence[str],
    spec: TableSpec,
    by_bucket: bool = False,
) -> DataFrame:
    """Read a table with its declared schema. Columns in ``spec.growing`` keep the type they were written with.

    ``by_bucket`` uses the table's bucketing, if any. Enable it only for joins on unique keys, since Spark cannot
    split a skewed key in a join that has no shuffle.
    """
    path = table_path(find_table_folder(spark, folder, spec.name), spec.name)

    def read_with_schema(schema: str) -> DataFrame:
        return (
            read_parquet(spark, path, schema)
            if by_bucket
            else spark.read.schema(schema).parquet(path)
        )

    df = read_with_schema(spec.schema)
    if (
        spec.growing
        and (input_files := df.inputFiles())
        and (file_schema := files.read_footer_schema(spark, input_files[0]))
    ):
        widened_types = {
            field.name: field.dataType.simpleString()
            for field in file_schema
            if field.name in spec.growing
        }
        return read_with_schema(spec.with_types(widened_types).schema)
    return df


def read_tables(
    spark: SparkSession, folder: str, *specs: TableSpec
) -> dict[str, DataFrame]:
    return {spec.name: read_table(spark, folder, spec) for spec in specs}


def stream_table(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream that processes each file once."""
    reader = spark.readStream.schema(spec.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source requires a plain path to be a folder. A glob pattern can also match a single file.
    return reader.parquet(
        f"{find_table_folder(spark, folder, spec.name)}/{{{spec.name}.parquet}}"
    )


def literal_table(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Sequence]
) -> DataFrame:
    """Build a typed DataFrame from a few literal rows, which may contain nulls. Its size is known to the optimizer."""
    row_type = ", ".join(f"`{name}`: {sql_type}" for name, sql_type in columns.items())
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{row_type}>") for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(F.array(*structs).cast(f"array<struct<{row_type}>>"))
    )


def conform_to_schema(
    df: DataFrame,
    columns: Mapping[str, str],
    source_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast ``columns``. ``source_names`` maps output names to input names where they differ."""
    source_names = source_names or {}
    return df.selectExpr(
        *(
            f"CAST(`{source_names.get(name, name)}` AS {sql_type}) AS `{name}`"
            for name, sql_type in columns.items()
        )
    )
