"""Streaming jobs for movie ratings and student likes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import job
from tablewright.jobs.ratings.movies import movie_figures
from tablewright.model.school import RATINGS, STUDENT_LINKS
from tablewright.operators.graph import ENDPOINT_COLUMNS, canonicalize_edges
from tablewright.operators.merges import latest_per_key
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import literal_table, stream_table
from tablewright.streaming.live_table import LiveTable
from tablewright.streaming.runner import run_available_now


@job
def stream_movie_averages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None
) -> DataFrame:
    """Maintain each movie's rating count, average stars and latest rating date.

    Each batch publishes the movies it changed to ``movie_figures``. Returns the current statistics.
    """
    output = VersionedOutput(spark, output_dir)
    empty_stats = movie_figures(literal_table(spark, RATINGS.columns, []))
    # A movie's rating count increases monotonically, so the row with the highest count is the latest.
    keep_latest = partial(latest_per_key, key=["movie_id"], sequence="rating_count")
    movie_stats = LiveTable(output, "movie_figures", empty_stats, keep_latest)

    updates = movie_figures(stream_table(spark, input_dir, RATINGS, files_per_batch))
    run_available_now(
        updates, output, lambda batch_df, version: movie_stats.update(version, batch_df)
    )
    return movie_stats.read()


@job
def stream_mutual_likes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None
) -> DataFrame:
    """Emit each pair of students once, in the batch where their like first becomes mutual.

    Each batch publishes its new pairs as ``announcements``. Returns all announcements so far.
    """
    output = VersionedOutput(spark, output_dir)
    likes = stream_table(spark, input_dir, STUDENT_LINKS, files_per_batch).where(
        "kind = 'like'"
    )
    # Directed edges are deduplicated, so a pair's count is updated to 2 in exactly one batch.
    edges = canonicalize_edges(likes.dropDuplicates(list(ENDPOINT_COLUMNS))).toDF(
        "low_id", "high_id"
    )
    mutual_likes = (
        edges.groupBy("low_id", "high_id").count().where("count = 2").drop("count")
    )
    run_available_now(
        mutual_likes,
        output,
        lambda batch_df, version: version.write(announcements=batch_df),
    )

    announcements = output.read_across("announcements")
    return (
        literal_table(spark, dict(mutual_likes.dtypes), [])
        if announcements is None
        else announcements
    )
