"""Likes graph analysis. Students and links have no primary key, so results preserve duplicates unless noted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.jobs.social.links import read_friendships, read_likes
from tablewright.model.school import STUDENTS
from tablewright.operators import graph
from tablewright.operators.bags import count_duplicates, repeat_rows
from tablewright.operators.joins import (
    count_matching,
    left_join_on_any,
    semi_join,
    anti_join,
)
from tablewright.sources.tables import read_table


@job
def mutual_likes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List pairs of students who like each other, with each pair ordered so that ``a_name < b_name``.

    Pairs with equal names or a null name cannot be ordered and are excluded.
    """
    mutual_edges = graph.returned(read_likes(spark, input_dir))
    return _with_students(spark, input_dir, mutual_edges, a="from_id", b="to_id").where(
        "a_name < b_name"
    )


@job
def students_without_likes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find students with no incoming or outgoing likes."""
    endpoints = graph.explode_endpoints(read_likes(spark, input_dir), "student_id")
    return anti_join(read_table(spark, input_dir, STUDENTS), endpoints, "student_id")


@job
def likes_on_either_side(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join students to the likes they gave or received. Students with no likes appear once, with nulls."""
    students = read_table(spark, input_dir, STUDENTS)
    return left_join_on_any(
        students, "student_id", read_likes(spark, input_dir), graph.ENDPOINT_COLUMNS
    )


@job
def students_liked_repeatedly(
    spark: SparkSession, input_dir: str, *, more_than: int = 1
) -> DataFrame:
    """Find the distinct students who received more than a given number of likes."""
    students = read_table(spark, input_dir, STUDENTS).distinct()
    like_counts = count_matching(
        students,
        read_likes(spark, input_dir),
        {"student_id": "to_id"},
        "likes_received",
    )
    return like_counts.where(F.col("likes_received") > more_than)


@job
def unreturned_likes_between_friends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find unreciprocated likes between friends."""
    friends = graph.symmetrize_edges(read_friendships(spark, input_dir))
    return semi_join(
        graph.find_unreciprocated_edges(read_likes(spark, input_dir)),
        friends,
        graph.ENDPOINT_COLUMNS,
    )


@job
def like_introducers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where student A likes B but they are not friends, find each mutual friend C who could introduce them."""
    friends = graph.symmetrize_edges(read_friendships(spark, input_dir))
    non_friend_likes = anti_join(
        count_duplicates(read_likes(spark, input_dir), "likes"),
        friends,
        graph.ENDPOINT_COLUMNS,
    )
    triples = graph.find_common_neighbours(non_friend_likes, friends).withColumn(
        "copies", F.col("likes") * F.col("ways")
    )
    return _with_students(
        spark,
        input_dir,
        repeat_rows(triples, "copies"),
        a="from_id",
        b="to_id",
        c="neighbour_id",
    )


def _with_students(
    spark: SparkSession, input_dir: str, df: DataFrame, **id_columns: str
) -> DataFrame:
    """Join students on each id column and select their id, name and grade, prefixed with that column's keyword."""
    students = read_table(spark, input_dir, STUDENTS)
    output_columns = []
    for prefix, id_column in id_columns.items():
        prefixed_students = students.toDF(
            f"{prefix}_id", f"{prefix}_name", f"{prefix}_grade"
        )
        df = df.join(prefixed_students, F.col(id_column) == F.col(f"{prefix}_id"))
        output_columns += prefixed_students.columns
    return df.select(*output_columns)
