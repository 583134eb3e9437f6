"""Rating listings and patterns in a student's rating history for a movie.

Names and titles are added with inner joins: unmatched students or movies are dropped, and duplicate ids fan out rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.model.school import MOVIES, RATINGS, STUDENTS
from tablewright.operators import history
from tablewright.operators.ordering import number_rows
from tablewright.sources.tables import read_table

RATING_KEY = ("reviewer_id", "movie_id")
RATING_KEY_WITH_NAMES = (*RATING_KEY, "name", "title")


@job
def rating_listing_sorted(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all ratings with a row number ordered by name, title, date and stars, nulls first."""
    # Generated directly on the scan, the tie breaker is stable across retries. It avoids skew from duplicate ratings.
    valid_ratings = read_table(spark, input_dir, RATINGS).where(
        "reviewer_id IS NOT NULL AND movie_id IS NOT NULL"
    )
    ratings = valid_ratings.withColumn("tie_breaker", F.monotonically_increasing_id())
    sort_columns = ["name", "title", "rating_date", "stars", "tie_breaker"]
    numbered = number_rows(
        _with_names(spark, input_dir, ratings).select(*sort_columns),
        sort_columns,
        "position",
    )
    return numbered.select("position", "name", "title", "stars", "rating_date")


@job
def later_higher_ratings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find all pairs of ratings for the same student and movie where the later rating is higher."""
    pairs = history.later_and_higher(
        read_table(spark, input_dir, RATINGS), RATING_KEY, "stars", "rating_date"
    )
    return _with_names(spark, input_dir, pairs).selectExpr(
        *RATING_KEY_WITH_NAMES,
        "first_day AS earlier_date",
        "first_value AS earlier_stars",
        "second_day AS later_date",
        "second_value AS later_stars",
    )


@job
def latest_rating_is_peak(spark: SparkSession, input_dir: str) -> DataFrame:
    """For student-movie pairs with multiple ratings, find the ratings that are both the latest and the highest."""
    peaks = history.latest_at_peak(
        read_table(spark, input_dir, RATINGS), RATING_KEY, "stars", "rating_date"
    )
    return _with_names(spark, input_dir, peaks).select(
        *RATING_KEY_WITH_NAMES, "stars", "rating_date"
    )


@job
def trough_before_peak(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find all cases where a student's lowest rating of a movie precedes their highest."""
    pairs = history.trough_then_peak(
        read_table(spark, input_dir, RATINGS), RATING_KEY, "stars", "rating_date"
    )
    return _with_names(spark, input_dir, pairs).selectExpr(
        *RATING_KEY_WITH_NAMES,
        "first_value AS min_stars",
        "second_value AS max_stars",
        "first_day AS low_date",
        "second_day AS high_date",
    )


def _with_names(spark: SparkSession, input_dir: str, df: DataFrame) -> DataFrame:
    titles = read_table(spark, input_dir, MOVIES).select("movie_id", "title")
    names = read_table(spark, input_dir, STUDENTS).selectExpr(
        "student_id AS reviewer_id", "name"
    )
    return df.join(titles, "movie_id").join(names, "reviewer_id")
