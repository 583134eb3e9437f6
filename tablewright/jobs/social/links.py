"""Readers for the vertices and edges of the student graph."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.model.school import STUDENT_LINKS, STUDENTS
from tablewright.operators import graph
from tablewright.sources.tables import read_table


def read_likes(spark: SparkSession, input_dir: str) -> DataFrame:
    return (
        read_table(spark, input_dir, STUDENT_LINKS).where("kind = 'like'").drop("kind")
    )


def read_friendships(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw friendship edges, most of which are stored in one direction only."""
    return (
        read_table(spark, input_dir, STUDENT_LINKS)
        .where("kind = 'friend'")
        .drop("kind")
    )


def read_members(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the distinct non-null ``student_id`` values."""
    return (
        read_table(spark, input_dir, STUDENTS)
        .select("student_id")
        .where("student_id IS NOT NULL")
        .distinct()
    )


def read_friend_pairs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read deduplicated friendship edges between known students, lower id first, excluding self-loops."""
    return graph.to_simple_edges(
        read_friendships(spark, input_dir), read_members(spark, input_dir)
    )
