"""Register published tables in the session catalog so they can be queried with SQL."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tablewright.plans.lineage import create_scratch_folder
from tablewright.sources.output import OutputVersion

OWNER_MARKER = "Published by tablewright"


def recreate_schema(
    spark: SparkSession, schema: str, version: OutputVersion, tables: Iterable[str]
) -> None:
    """Drop ``schema`` if it exists and recreate it with typed external tables backed by the version's files."""
    drop_schema(spark, schema)
    # Dropping a schema deletes its location. Use a placeholder that is removed at once, so a drop cannot delete data.
    placeholder = create_scratch_folder(spark, "schema")
    spark.sql(
        "CREATE SCHEMA IDENTIFIER(:schema) COMMENT :mark LOCATION :location",
        args={"schema": schema, "mark": OWNER_MARKER, "location": placeholder.path},
    )
    placeholder.discard()
    for table in tables:
        spark.catalog.createTable(
            f"{schema}.{table}", version.path(table), "parquet", version.schema(table)
        )


def drop_schema(spark: SparkSession, schema: str) -> None:
    """Drop a schema created by ``recreate_schema``, if it exists. Removes catalog entries but keeps the data files.

    Raises ValueError if the schema was not created by tablewright or contains a managed table, because dropping it
    would delete someone else's data.
    """
    if not spark.catalog.databaseExists(schema):
        return
    has_other_owner = spark.catalog.getDatabase(schema).description != OWNER_MARKER
    if has_other_owner or any(
        table.tableType == "MANAGED" for table in spark.catalog.listTables(schema)
    ):
        raise ValueError(
            f"Schema {schema} holds data that tablewright did not publish; choose another name"
        )
    spark.sql("DROP SCHEMA IDENTIFIER(:schema) CASCADE", args={"schema": schema})
