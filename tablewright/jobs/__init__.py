"""Jobs: functions that take a session and an input directory and return a DataFrame.

The input directory contains one ``<table>.parquet`` per table and is read-only. A job that modifies data takes an
``output_dir`` and publishes its tables there as a single output version (see ``sources.output``). Results depend only
on the input, so jobs are idempotent: a rerun, even after an interruption, never applies a change twice.

The input may also be a list of directories, in which case each table is read from the first one that contains it. This
lets a job build on a version published by another job.

If a job can be expressed in SQL, ``<job>.sql`` next to its module holds the equivalent query in DuckDB's dialect.
"""

import inspect
from collections.abc import Callable
from functools import wraps
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.lineage import run_with_snapshot_cleanup
from tablewright.session import apply_sql_defaults


def job(function: Callable) -> Callable:
    """Mark a function as a job, exposing it as a CLI command and cleaning up its intermediate tables on return."""

    @wraps(function)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        apply_sql_defaults(spark)
        return run_with_snapshot_cleanup(lambda: function(spark, *args, **kwargs))

    wrapper.is_job = True
    return wrapper


def get_equivalent_sql(function: Callable) -> str | None:
    """Return the SQL equivalent of a job run with default parameters, or None if it has no SQL file."""
    path = Path(inspect.getfile(inspect.unwrap(function))).with_name(
        f"{function.__name__}.sql"
    )
    return path.read_text(encoding="utf-8") if path.exists() else None
