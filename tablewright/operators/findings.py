"""A findings table of constraint violations, computed once and then updated incrementally from each change batch.

A finding identifies a row by the table's key, or by all its columns if the table has no key. It also holds a
``rule_name`` and the number of matching ``rows`` that violate the rule.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.model.table import TableSpec
from tablewright.operators.bags import count_duplicates
from tablewright.operators.constraints import BROKEN_RULES, flag_violations
from tablewright.operators.incremental import ChangeBatch
from tablewright.operators.referential import Tables


def find_all(tables: Tables, spec: TableSpec) -> DataFrame:
    """Validate the full table and return its findings."""
    flagged_df = flag_violations(tables[spec.name], spec.rules, tables)
    return count_duplicates(
        flagged_df.select(*_identity(spec), F.explode(BROKEN_RULES).alias("rule_name")),
        "rows",
    )


def compute_finding_deltas(batch: ChangeBatch, spec: TableSpec) -> DataFrame:
    """Return the findings added (positive ``rows``) or resolved (negative ``rows``) by changes to any table."""
    deltas_df = batch.verdicts(spec.name, spec.rules).withColumn(
        "rows", F.expr("IF(is_broken, 1, -1)")
    )
    return _sum_deltas(deltas_df.select(*_identity(spec), "rule_name", "rows"))


def apply_finding_deltas(findings: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge deltas into the findings. Equivalent to ``find_all`` on the changed tables, without reading them."""
    return _sum_deltas(findings.unionByName(changes))


def _identity(spec: TableSpec) -> tuple[str, ...]:
    return spec.key or tuple(spec.columns)


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    return (
        deltas_df.groupBy(*deltas_df.drop("rows").columns)
        .agg(F.sum("rows").alias("rows"))
        .where(F.col("rows") != 0)
    )
