"""Helpers shared by the delete and key update jobs."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.logic import any_of
from tablewright.model.rules import ForeignKey
from tablewright.model.staff import DEPARTMENTS, LOCATIONS
from tablewright.operators.joins import count_matching
from tablewright.operators.referential import CascadeResult
from tablewright.sources.output import OutputVersion, VersionedOutput
from tablewright.sources.tables import read_table


def read_departments_in_region(
    spark: SparkSession, input_dir: str, region: str
) -> DataFrame:
    """Return the ``department_id`` of each department located in ``region``."""
    locations = read_table(spark, input_dir, LOCATIONS).where(
        F.col("region_name") == region
    )
    return (
        read_table(spark, input_dir, DEPARTMENTS)
        .join(locations, "location_id", "left_semi")
        .select("department_id")
    )


def publish_cascade_result(
    result: CascadeResult,
    output: VersionedOutput,
    table_names: Iterable[str] | None = None,
) -> OutputVersion:
    """Publish blocking rows as ``blocking_<reason>``. If there are none, also publish the result tables (default: all).

    The report's ``refused`` field records whether the change was blocked.
    """
    with output.drafting() as version:
        version.write(
            **{f"blocking_{reason}": df for reason, df in result.blockers.items()}
        )
        version.report["refused"] = any(
            version.row_count(name) for name in version.table_names
        )
        if not version.report["refused"]:
            version.write(
                **{
                    name: result.proposed[name]
                    for name in table_names or result.proposed
                }
            )
    return version


def count_blocking_rows(
    requested_keys: DataFrame,
    version: OutputVersion,
    foreign_keys: Mapping[str, ForeignKey],
    flag_column: str,
) -> DataFrame:
    """Add to each requested key a blocking row count per foreign key, and a flag set if any count is nonzero."""
    for count_column, key in foreign_keys.items():
        join_keys = dict(zip(key.parent_columns, key.columns, strict=True))
        requested_keys = count_matching(
            requested_keys,
            version.read(f"blocking_{key.name}"),
            join_keys,
            count_column,
        )
    return requested_keys.withColumn(
        flag_column, any_of(F.col(count_column) > 0 for count_column in foreign_keys)
    )
