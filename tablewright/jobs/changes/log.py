"""Readers for the change log and for the employees table, widened to fit the log's values.

The log may deliver a change twice, as identical rows. Jobs that count or sum changes deduplicate them; jobs that
use only the latest change or a set of ids do not need to.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.model.staff import EMPLOYEE_CHANGES, EMPLOYEES, ENTITY_FIELDS
from tablewright.operators import dml
from tablewright.sources.tables import read_table

PERSIST = "persist"
MERGE = "merge"
REMOVE = "remove"
RAISE = "raise"
COMMIT, ROLLBACK = "commit", "rollback"
# Operations that write or delete a whole row.
ROW_OPS = (PERSIST, MERGE, REMOVE)
ENTITY_COLUMNS = ("employee_id", *ENTITY_FIELDS)


def read_changes(spark: SparkSession, input_dir: str, *ops: str) -> DataFrame:
    """Read the changes whose operation exactly matches one of ``ops``."""
    return read_table(spark, input_dir, EMPLOYEE_CHANGES).where(F.col("op").isin(*ops))


def read_removals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``employee_id`` of every removal in the change log."""
    return read_changes(spark, input_dir, REMOVE).select("employee_id")


def read_editable_employees(
    spark: SparkSession,
    input_dir: str,
    salary_type: str = "decimal(12,2)",
    by_bucket: bool = False,
) -> DataFrame:
    """Read employees, widening ``salary`` to fit any value in the log and ``version`` to avoid overflow."""
    return dml.widen_columns(
        read_table(spark, input_dir, EMPLOYEES, by_bucket),
        salary=salary_type,
        version="int",
    )
