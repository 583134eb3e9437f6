"""Export the staff tables as a SQL seed script, and load staff or user-defined tables from SQL scripts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.model.staff import DEPARTMENTS, EMPLOYEES, JOB_HISTORY, JOBS, LOCATIONS
from tablewright.model.table import TableSpec
from tablewright.operators.bags import same_rows
from tablewright.operators.joins import union_all
from tablewright.plans.concurrency import run_concurrently
from tablewright.sources import sql_script
from tablewright.sources.output import StagedVersion, OutputVersion, VersionedOutput
from tablewright.sources.quoting import STANDARD_QUOTING, Quoting
from tablewright.sources.tables import literal_table, read_tables

LOAD_ORDER = (LOCATIONS, DEPARTMENTS, JOBS, EMPLOYEES, JOB_HISTORY)
TYPED_TABLES = (
    *LOAD_ORDER[:-1],
    JOB_HISTORY.with_types({"start_date": "date", "end_date": "date"}),
)
SKIPPED_TABLE = "statements_skipped"
QUARANTINE_TABLE = "statements_quarantined"


@job
def hr_dump_and_restore(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    backslash_escapes: bool = False,
) -> DataFrame:
    """Dump the staff tables as a script of positional INSERT statements and verify it with a round-trip restore.

    The script is written as text files under ``script/<load order>_<table>`` in the output version's directory.
    Publishes the five restored tables and ``statements_unreadable``. Nothing is published if a restored table differs
    from its input. Returns every statement with its table name and load order.

    Set ``backslash_escapes`` when targeting MySQL, which would otherwise misinterpret backslashes in string literals.
    """
    tables = read_tables(spark, input_dir, *LOAD_ORDER)
    quoting = Quoting(backslash_escapes)
    specs = [spec.with_types(dict(tables[spec.name].dtypes)) for spec in LOAD_ORDER]
    statements = [
        tables[spec.name].select(
            F.lit(position).alias("load_order"),
            F.lit(spec.name).alias("table_name"),
            sql_script.to_insert_statement(spec, quoting).alias("statement"),
        )
        for position, spec in enumerate(specs, start=1)
    ]
    with VersionedOutput(spark, output_dir).drafting() as output_version:
        paths = [
            f"{output_version.folder}/script/{position}_{name}"
            for position, name in enumerate(tables, start=1)
        ]
        writes = zip(statements, paths, strict=True)
        run_concurrently(
            spark,
            [
                partial(sql_script.write_script, df.select("statement"), path)
                for df, path in writes
            ],
        )
        restore_script(spark, paths, specs, output_version, quoting)
        matches = run_concurrently(
            spark,
            [
                partial(same_rows, df, output_version.read(name))
                for name, df in tables.items()
            ],
        )
        if mismatched_tables := [
            name for name, is_equal in zip(tables, matches, strict=True) if not is_equal
        ]:
            raise RuntimeError(
                f"The script does not restore {', '.join(mismatched_tables)}"
            )
    return union_all(statements)


@job
def load_seed_script(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    backslash_escapes: bool = False,
) -> DataFrame:
    """Load the staff tables from a SQL seed script or a directory of scripts.

    INSERT statements may use any column order, multiple rows, schema-qualified names, and PostgreSQL, MySQL or H2 date
    conversions. An invalid date rejects the whole statement, but constraints are not checked. Publishes the five typed
    tables, ``statements_skipped`` (non-INSERT statements) and ``statements_quarantined`` (rejected or unparseable
    statements). Returns every INSERT row with its table name and its statement's row count and status.

    Set ``backslash_escapes`` when loading a MySQL dump.
    """
    script, _ = _load(
        spark, input_dir, output_dir, TYPED_TABLES, Quoting(backslash_escapes)
    )
    output_columns = ("row.*", "statement_rows", "status")
    return union_all(
        df.select(F.lit(name).alias("table_name"), *output_columns)
        for name, df in script.rows.items()
    )


@job
def load_script_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    tables: Mapping[str, str],
    backslash_escapes: bool = False,
) -> DataFrame:
    """Load user-defined tables from a SQL script or dump, or a directory of them.

    ``tables`` maps table names to ordered DDL schemas, such as ``{"films": "id int, title string, seen timestamp"}``.
    Scripts are parsed as in ``load_seed_script``, and inserts into any other table are quarantined. Publishes the typed
    tables, ``statements_skipped`` and ``statements_quarantined``, and returns the row count of each.
    """
    specs = [sql_script.table_spec_from_ddl(*table) for table in tables.items()]
    if not specs or len(
        {spec.name for spec in specs} - {SKIPPED_TABLE, QUARANTINE_TABLE}
    ) < len(specs):
        raise ValueError(
            f"Name one or more different tables, other than {SKIPPED_TABLE} and {QUARANTINE_TABLE}"
        )
    _, output_version = _load(
        spark, input_dir, output_dir, specs, Quoting(backslash_escapes)
    )
    counts = [
        (name, output_version.row_count(name)) for name in output_version.table_names
    ]
    return literal_table(spark, {"table_name": "string", "row_count": "bigint"}, counts)


def restore_script(
    spark: SparkSession,
    paths: Iterable[str],
    specs: Sequence[TableSpec],
    output_version: StagedVersion,
    quoting: Quoting = STANDARD_QUOTING,
) -> None:
    """Restore typed tables from a script, writing any statements that were not loaded to ``statements_unreadable``."""
    script = sql_script.LoadedScript.read(spark, paths, specs, quoting)
    output_version.write(
        **script.tables, statements_unreadable=script.set_aside.select("statement")
    )


def _load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    specs: Sequence[TableSpec],
    quoting: Quoting,
) -> tuple[sql_script.LoadedScript, OutputVersion]:
    paths = input_dir if isinstance(input_dir, list | tuple) else [input_dir]
    script = sql_script.LoadedScript.read(spark, paths, specs, quoting)
    is_skipped = F.col("status") == sql_script.SKIPPED
    with VersionedOutput(spark, output_dir).drafting() as output_version:
        filters = {SKIPPED_TABLE: is_skipped, QUARANTINE_TABLE: ~is_skipped}
        output_version.write(
            **script.tables,
            **{
                name: script.set_aside.where(condition)
                for name, condition in filters.items()
            },
        )
        output_version.report.update(
            {name: output_version.row_count(name) for name in filters}
        )
    return script, output_version
