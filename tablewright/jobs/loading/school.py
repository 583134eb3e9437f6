"""Rebuild the movie and student schemas from the input data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.jobs.social.links import read_friendships, read_likes
from tablewright.model.school import MOVIES, RATINGS, STUDENTS
from tablewright.operators import dml, graph
from tablewright.plans.lineage import materialize
from tablewright.sources.catalog import recreate_schema
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import read_table


@job
def rating_database_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    schema: str = "movie_ratings",
    min_average: int = 4,
    added_years: int = 25,
) -> DataFrame:
    """Rebuild the movie tables, adding ``added_years`` to the release year of movies averaging at least ``min_average``.

    Publishes ``movies`` and ``ratings`` and registers them under ``schema``. Returns movies with an ``updated`` flag.
    """
    ratings = read_table(spark, input_dir, RATINGS)
    rating_flags = ratings.groupBy("movie_id").agg(
        (F.sum("stars") >= F.count("stars") * min_average).alias("well_rated")
    )
    assignments = {"release_year": F.col("release_year") + added_years}
    well_rated_ids = rating_flags.where("well_rated").select("movie_id")
    movies = materialize(
        dml.update(
            read_table(spark, input_dir, MOVIES),
            assignments,
            well_rated_ids,
            flag="updated",
        )
    )

    output_version = VersionedOutput(spark, output_dir).publish(
        {"movies": movies.drop("updated"), "ratings": ratings}
    )
    recreate_schema(spark, schema, output_version, output_version.table_names)
    return movies


@job
def social_graph_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    schema: str = "social_graph",
) -> DataFrame:
    """Load the student graph, making friendships symmetric by appending the reverse of each edge.

    Publishes ``students``, ``friends`` and ``likes`` and registers them under ``schema``. Returns ``friends``.
    """
    students = read_table(spark, input_dir, STUDENTS)
    friends = read_friendships(spark, input_dir)
    with VersionedOutput(spark, output_dir).drafting() as output_version:
        output_version.write(
            students=students, friends=friends, likes=read_likes(spark, input_dir)
        )
        output_version.write(
            friends=graph.reverse_edges(output_version.read("friends"))
        )
    recreate_schema(spark, schema, output_version, output_version.table_names)
    return output_version.read("friends")
