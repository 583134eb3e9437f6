"""Helpers for parsing date strings and getting the run date."""

from datetime import date

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Full match of a two-digit day, an English month abbreviation and a four-digit year. Year 0000 is invalid.
DATE_PATTERN = r"\A[0-9]{2}-[A-Za-z]{3}-(?!0000)[0-9]{4}\z"
DATE_FORMAT = "dd-MMM-yyyy"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column) -> Column:
    """Parse a date like ``07-MAR-1994`` (case-insensitive). Return null for other formats and invalid dates."""
    return F.try_to_date(F.when(text.rlike(DATE_PATTERN), text), DATE_FORMAT)


def parse_iso_date(text: Column) -> Column:
    """Parse an ISO date like ``1994-03-07``. Return null for other formats and invalid dates."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text).try_cast("date")


def get_current_date(spark: SparkSession) -> date:
    """Return the current date in the session time zone, evaluated once so a run spanning midnight uses one date."""
    return spark.sql("SELECT current_date()").first()[0]
