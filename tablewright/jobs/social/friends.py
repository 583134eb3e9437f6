"""Friendship graph analysis. Friendships are undirected, regardless of the direction in which they are stored."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.jobs import job
from tablewright.jobs.social.links import (
    read_friend_pairs,
    read_friendships,
    read_members,
)
from tablewright.model.school import STUDENTS
from tablewright.operators import graph
from tablewright.operators.components import connected_components
from tablewright.operators.joins import not_in
from tablewright.plans.lineage import materialize
from tablewright.sources.tables import read_table


@job
def same_grade_friends_only(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find students with no friends in another grade, including students with no friends at all.

    Follows SQL NOT IN semantics: a student with a null id is returned only if there are no cross-grade friendships.
    """
    students = read_table(spark, input_dir, STUDENTS)
    cross_grade = graph.find_cross_attribute_edges(
        read_friendships(spark, input_dir), students, "student_id", "grade"
    )
    return not_in(
        students,
        "student_id",
        graph.explode_endpoints(materialize(cross_grade), "mixer_id"),
        "mixer_id",
    )


@job
def friends_of_friends(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all pairs of students who have a mutual friend but are not friends themselves, in both directions."""
    return graph.find_pairs_at_distance_two(read_friend_pairs(spark, input_dir)).toDF(
        "student_id", "other_id"
    )


@job
def friend_circles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph, each identified by its lowest student id."""
    components = connected_components(
        read_members(spark, input_dir), read_friend_pairs(spark, input_dir)
    )
    return components.toDF("student_id", "circle_id", "circle_size")


@job
def approx_friend_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the number of other students within two hops of each student, without enumerating the pairs."""
    reach = graph.approx_reach(read_friend_pairs(spark, input_dir)).toDF(
        "student_id", "friends", "approx_reach"
    )
    return (
        read_members(spark, input_dir)
        .join(reach, "student_id", "left")
        .fillna(0, ["friends", "approx_reach"])
    )
