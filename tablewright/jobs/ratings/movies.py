"""Per-movie rating statistics. All ratings are included, even duplicates and values outside the 1 to 5 star range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.model.school import MOVIES, RATINGS
from tablewright.operators.aggregates import compare_cohort_means
from tablewright.plans.skew import prepare_for_skew_join
from tablewright.sources.tables import read_table

# HyperLogLog sketches with 2**13 registers have about 1.2% standard error and stay small for movies with few ratings.
AUDIENCE_SKETCH_BITS = 13


@job
def movie_average_stars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each distinct rated movie with its rating count and average rating."""
    movies = read_table(spark, input_dir, MOVIES).distinct()
    return movies.join(_compute_movie_stats(spark, input_dir), "movie_id").drop(
        "last_rating_date"
    )


@job
def rating_era_gap(
    spark: SparkSession, input_dir: str, *, year: int = 1980
) -> DataFrame:
    """Compare the average rating of movies released before and after ``year``, weighting each movie equally."""
    movies = (
        read_table(spark, input_dir, MOVIES)
        .select("movie_id", "release_year")
        .distinct()
    )
    return compare_cohort_means(
        movies.join(_compute_movie_stats(spark, input_dir), "movie_id"),
        "avg_stars",
        "release_year",
        year,
    )


@job
def approx_reviewers_per_movie(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the approximate distinct reviewer count and exact rating count for each movie."""
    approx_reviewers = F.hll_sketch_estimate(
        F.hll_sketch_agg("reviewer_id", AUDIENCE_SKETCH_BITS)
    )
    by_movie = (
        read_table(spark, input_dir, RATINGS)
        .where("movie_id IS NOT NULL")
        .groupBy("movie_id")
    )
    return by_movie.agg(
        F.count("*").alias("rating_count"), approx_reviewers.alias("approx_reviewers")
    )


def movie_figures(ratings: DataFrame) -> DataFrame:
    """Compute each movie's rating count, average rating and latest rating date from a batch or streaming DataFrame."""
    return (
        ratings.where("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("rating_count"),
            F.avg("stars").alias("avg_stars"),
            F.max("rating_date").alias("last_rating_date"),
        )
    )


def _compute_movie_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return prepare_for_skew_join(
        movie_figures(read_table(spark, input_dir, RATINGS)), ["movie_id"]
    )
