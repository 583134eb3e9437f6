"""Write and load tables as SQL scripts of INSERT statements, in parallel.

Only data is loaded: ``INSERT INTO [schema.]table [(columns)] VALUES (row), ...`` with literals, ``NULL``, ``DEFAULT``
and dates. Each statement is loaded atomically. If it is not loaded, its ``status`` gives the reason.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.functions.dates import DATE_FORMAT, parse_date, parse_iso_date
from tablewright.functions.logic import any_of, first_matching_label
from tablewright.model.table import TableSpec
from tablewright.operators.joins import union_all
from tablewright.plans.concurrency import run_concurrently
from tablewright.plans.lineage import Snapshot, store
from tablewright.sources.quoting import COMMENT, STANDARD_QUOTING, Quoting
from tablewright.sources.statements import read_statements

STATEMENT_END = "\n"
STATEMENT_KEY = ["script", "statement_no"]

# A statement is skipped if it is not an INSERT, and refused if it contains an invalid or malformed date. It is
# unreadable if its syntax, table or a column is unrecognized, or if its values do not match the column count or types.
LOADED = "loaded"
REFUSED = "refused"
SKIPPED = "skipped"
UNREADABLE = "unreadable"

# Date parsing functions in PostgreSQL, MySQL and H2, and their format strings for 07-MAR-1994 and 1994-03-07.
DATE_FUNCTIONS = "(?i:TO_DATE|STR_TO_DATE|PARSEDATETIME)"
NAMED_MONTH_FORMATS = "(?i:dd-MON-yyyy)|%d-%[Mb]-%Y|dd-MMM-yyyy"
ISO_FORMATS = "(?i:yyyy-mm-dd)|%Y-%m-%d"

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# Types that accept any value Spark can cast to them.
CAST_TYPES = ("boolean", "float", "double")
TIME_TYPES = ("timestamp", "timestamp_ntz")
LOADABLE_TYPES = ("string", "date", "decimal", *INTEGER_TYPES, *CAST_TYPES, *TIME_TYPES)

NUMBER = r"[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]{1,3})?"
IDENTIFIER = r"""(?:\w++|"[^"]++"|`[^`]++`)"""
INSERT_HEADER = (
    rf"(?i)\AINSERT\s++INTO\b\s*+(?:{IDENTIFIER}\s*+\.\s*+)*+({IDENTIFIER})\s*+"
    rf"(\(\s*+{IDENTIFIER}(?:\s*+,\s*+{IDENTIFIER})*+\s*+\))?\s*+VALUES\b"
)


def table_spec_from_ddl(name: str, schema: str) -> TableSpec:
    """Build a table spec from DDL such as ``id int, title string``. Names are lowercased to match parsed scripts."""
    fields = StructType.fromDDL(schema).fields
    columns = {field.name.lower(): field.dataType.simpleString() for field in fields}
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII) or len(columns) < len(fields):
        raise ValueError(
            f"Table {name!r} needs a plain name, and different names for its columns"
        )
    if unsupported := [
        sql_type
        for sql_type in columns.values()
        if sql_type.partition("(")[0] not in LOADABLE_TYPES
    ]:
        raise ValueError(
            f"A script cannot fill {', '.join(unsupported)} in {name}; use {', '.join(LOADABLE_TYPES)}"
        )
    return TableSpec(name.lower(), columns)


def to_sql_literal(
    name: str, sql_type: str, quoting: Quoting = STANDARD_QUOTING
) -> Column:
    """Format a column as a SQL literal, with dates like '07-MAR-1994'. Null values stay null."""
    text = (
        F.upper(F.date_format(name, DATE_FORMAT))
        if sql_type == "date"
        else F.col(name).cast("string")
    )
    return quoting.quote(text) if sql_type in ("string", "date") else text


def to_insert_statement(spec: TableSpec, quoting: Quoting = STANDARD_QUOTING) -> Column:
    """Format each row as a statement like ``INSERT INTO jobs VALUES ('AB_CD', 'Clerk''s Aide', 1900, NULL);``."""
    values = (
        F.coalesce(to_sql_literal(*column, quoting), F.lit("NULL"))
        for column in spec.columns.items()
    )
    return F.concat(
        F.lit(f"INSERT INTO {spec.name} VALUES ("),
        F.concat_ws(", ", *values),
        F.lit(");"),
    )


def write_script(statements: DataFrame, folder: str) -> None:
    """Write a single-column DataFrame of statements as text files in a new folder."""
    statements.write.text(folder, lineSep=STATEMENT_END)


@dataclass(frozen=True)
class LoadedScript:
    """A parsed script. For each table, ``rows`` holds every typed ``row`` with its ``status`` and ``statement_rows``.

    Those two columns give the status and row count of the source statement. ``set_aside`` holds each ``statement``
    that was not loaded, with comments stripped, and its position in the script.
    """

    rows: Mapping[str, DataFrame]
    set_aside: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        locations: Iterable[str],
        specs: Sequence[TableSpec],
        quoting: Quoting = STANDARD_QUOTING,
    ) -> LoadedScript:
        """Load files or folders. Identifiers are case-insensitive and may be quoted; omitted columns get their defaults."""
        inserts_df, table_names = _parse_inserts(
            read_statements(spark, locations, quoting), specs, quoting
        )
        typed_dfs = {
            spec.name: _parse_rows(inserts_df, spec, quoting) for spec in specs
        }
        stored_dfs = run_concurrently(
            spark, [partial(store, typed_dfs[name]) for name in table_names]
        )
        typed_dfs = {name: df.limit(0) for name, df in typed_dfs.items()} | dict(
            zip(table_names, stored_dfs, strict=True)
        )

        # Summarize only failed and multi-portion statements, to avoid grouping all rows by statement.
        extra_counts_df = inserts_df.where("continues").select(
            *STATEMENT_KEY, F.size("rows").alias("more_rows")
        )
        error_dfs = [
            df.select(*STATEMENT_KEY, "fault").dropna()
            for df in (inserts_df, *typed_dfs.values())
        ]
        by_statement = union_all([extra_counts_df, *error_dfs]).groupBy(*STATEMENT_KEY)
        summary_df = store(
            by_statement.agg(
                F.max("fault").alias("status"), F.sum("more_rows").alias("more_rows")
            )
        )
        result_exprs = [
            "first_rows + zeroifnull(more_rows) AS statement_rows",
            f"coalesce(status, '{LOADED}') AS status",
        ]
        rejected_df = inserts_df.join(
            summary_df.where("status IS NOT NULL"), STATEMENT_KEY
        )
        return cls(
            {
                name: df.join(summary_df, STATEMENT_KEY, "left").selectExpr(
                    "row", *result_exprs
                )
                for name, df in typed_dfs.items()
            },
            rejected_df.select(*STATEMENT_KEY, "portion", "status", "statement"),
        )

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The successfully loaded rows, keyed by table name."""
        is_loaded = F.col("status") == LOADED
        return {
            name: df.where(is_loaded).select("row.*") for name, df in self.rows.items()
        }


def _value_pattern(quoting: Quoting) -> str:
    string_literal = quoting.text
    formats = f"'(?:{NAMED_MONTH_FORMATS}|{ISO_FORMATS})'"
    date_call = rf"{DATE_FUNCTIONS}\s*+\(\s*+(?:{string_literal}|(?i:NULL))\s*+,\s*+{formats}\s*+\)"
    return rf"{string_literal}|{NUMBER}|{date_call}|(?i:NULL|DEFAULT|TRUE|FALSE|(?:DATE|TIMESTAMP)\s*+{string_literal})"


def _parse_inserts(
    statements: DataFrame, specs: Sequence[TableSpec], quoting: Quoting
) -> tuple[DataFrame, list[str]]:
    """Parse each portion into ``table_name``, ``columns``, ``rows`` and ``fault``. Also return the table names found."""

    def extract_identifiers(group: int) -> Column:
        names = F.regexp_extract_all(
            F.lower(F.regexp_extract("header", INSERT_HEADER, group)),
            F.lit(IDENTIFIER),
            0,
        )
        return F.transform(names, lambda name: F.btrim(name, F.lit('"`')))

    statement = F.col("statement")
    table_name = F.col("table_name")
    values_text = F.col("rest")
    value_pattern = _value_pattern(quoting)
    row_pattern = rf"\(\s*+(?:{value_pattern})(?:\s*+,\s*+(?:{value_pattern}))*+\s*+\)"
    up_to_comment = rf"(?s)\G((?:{quoting.uncommented})*+)(?:{COMMENT})"
    is_complete = statement.rlike(rf"(?s)\A{quoting.closed_text}(?:;|\\|\z)")
    uncommented = F.regexp_replace(F.concat("text", F.lit("\n")), up_to_comment, "$1 ")
    # Drop blank statements by exploding an empty array. A filter would be pushed down and rerun the comment regex.
    non_blank = F.array_except(
        F.array(F.btrim(uncommented, F.lit(" \t\r\n"))), F.lit(["", ";"])
    )
    after_header = F.concat(F.lit(","), F.substr(statement, F.length("header") + 1))
    error_conditions = {
        SKIPPED: ~F.col("continues")
        & ~statement.rlike(r"(?i)\AINSERT\b")
        & is_complete,
        UNREADABLE: ~(F.col("continues") | table_name.isNotNull())
        | ~values_text.rlike(rf"\A(?:,\s*+{row_pattern}\s*+)*+;?\z"),
    }
    parsed_df = (
        statements.withColumn("statement", F.explode(non_blank))
        .withColumn("header", F.regexp_extract(statement, INSERT_HEADER, 0))
        .withColumn(
            "table_name",
            F.get(
                F.array_intersect(
                    extract_identifiers(1), F.lit([spec.name for spec in specs])
                ),
                0,
            ),
        )
        .withColumn(
            "rest", F.when(F.col("continues"), statement).otherwise(after_header)
        )
        .withColumns(
            {
                "columns": extract_identifiers(2),
                "rows": F.regexp_extract_all(values_text, F.lit(row_pattern), 0),
            }
        )
        .withColumns(
            {
                "fault": first_matching_label(error_conditions),
                "first_rows": F.size("rows"),
            }
        )
        .drop("text", "header", "rest")
    )
    snapshot = Snapshot(
        parsed_df, tables=F.collect_set("table_name"), continued=F.count_if("continues")
    )
    portions_df = snapshot.rows.where("NOT continues")
    if snapshot.measures["continued"]:
        inherited_cols = ["table_name", "columns", "first_rows"]
        continued_df = snapshot.rows.where("continues").drop(*inherited_cols)
        portions_df = portions_df.unionByName(
            continued_df.join(
                portions_df.select(*STATEMENT_KEY, *inherited_cols), STATEMENT_KEY
            )
        )
    return portions_df, snapshot.measures["tables"]


def _parse_rows(inserts_df: DataFrame, spec: TableSpec, quoting: Quoting) -> DataFrame:
    """Parse the values inserted into a table as typed ``row`` structs, setting ``fault`` on invalid rows."""
    rows_df = inserts_df.where(F.col("table_name") == spec.name).withColumn(
        "row", F.explode("rows")
    )
    num_cols = F.size("columns")
    num_values = F.size("values")
    num_known = F.size(F.array_intersect("columns", F.lit(list(spec.columns))))
    schema_errors = [
        F.when(num_cols == 0, num_values > len(spec.columns)).otherwise(
            (num_values != num_cols) | (num_known != num_cols)
        )
    ]
    literals = {}
    values = []
    date_errors = [F.lit(False)]
    for position, (name, sql_type) in enumerate(spec.columns.items()):
        index = F.when(num_cols == 0, position).otherwise(
            F.array_position("columns", name) - 1
        )
        literals[f"literal_{position}"] = F.coalesce(
            F.get("values", index.cast("int")), F.lit("DEFAULT")
        )
        literal = F.col(f"literal_{position}")
        value = _parse_literal(literal, sql_type, quoting)
        default = F.expr(spec.defaults.get(name, "NULL")).cast(sql_type)
        values.append(
            F.when(literal.rlike(r"(?i)\ADEFAULT"), default)
            .otherwise(value)
            .alias(name)
        )
        parse_failed = F.col("row")[name].isNull() & ~literal.rlike(
            rf"(?i)\A(?:DEFAULT|(?:{DATE_FUNCTIONS}[\s(]++)?NULL)"
        )
        (date_errors if sql_type in ("date", *TIME_TYPES) else schema_errors).append(
            parse_failed
        )
    error_status = first_matching_label(
        {UNREADABLE: any_of(schema_errors), REFUSED: any_of(date_errors)}
    ).alias("fault")
    tokenized_df = rows_df.withColumn(
        "values", F.regexp_extract_all("row", F.lit(_value_pattern(quoting)), 0)
    )
    typed_df = tokenized_df.withColumns(literals).withColumn("row", F.struct(*values))
    return typed_df.select(*STATEMENT_KEY, "first_rows", "row", error_status)


def _parse_literal(literal: Column, sql_type: str, quoting: Quoting) -> Column:
    """Parse a SQL literal, returning null if ``sql_type`` cannot represent it exactly. Numbers may be quoted."""
    if sql_type == "string":
        return F.when(literal.startswith("'"), quoting.unquote(literal))
    if sql_type in CAST_TYPES:
        return F.btrim(literal, F.lit("'")).try_cast(sql_type)
    if sql_type in TIME_TYPES:
        # Require a full date prefix, because Spark would fill in the missing fields of a bare year or time.
        timestamp = F.regexp_extract(
            literal, r"\A[^']*+'([0-9]{4}-[0-9]{2}-[0-9]{2}[^']*+)'\z", 1
        ).try_cast(sql_type)
        return F.coalesce(
            timestamp, _parse_literal(literal, "date", quoting).cast(sql_type)
        )
    if sql_type == "date":

        def extract_date_text(formats: str) -> Column:
            return F.regexp_extract(
                literal, rf"\A[^']*+'([^']*+)'(?:\s*+,\s*+'(?:{formats})'\s*+\))?\z", 1
            )

        return F.coalesce(
            parse_date(extract_date_text(NAMED_MONTH_FORMATS)),
            parse_iso_date(extract_date_text(ISO_FORMATS)),
        )
    number = F.btrim(literal, F.lit("'"))
    scale = (
        0 if sql_type in INTEGER_TYPES else int(sql_type.rstrip(")").rpartition(",")[2])
    )
    return F.when(
        _decimal_places(number) <= scale,
        number.try_cast(f"decimal(38,{scale})").try_cast(sql_type),
    )


def _decimal_places(number: Column) -> Column:
    """Return the minimum decimal scale of a numeric literal, which is negative for nonzero multiples of ten."""
    mantissa, exponent = (
        F.split_part(F.lower(F.trim(number)), F.lit("e"), F.lit(part))
        for part in (1, 2)
    )
    digits = F.translate(mantissa, "+-.", "")
    significant = F.regexp_replace(digits, r"(?<!0)0++\z", "")
    scale = (
        F.length(F.split_part(mantissa, F.lit("."), F.lit(2)))
        - F.length(digits)
        + F.length(significant)
    )
    return (
        F.when(significant == "", 0)
        .when(exponent == "", scale)
        .otherwise(scale - exponent.try_cast("smallint"))
    )
