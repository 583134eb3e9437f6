"""Friend recommendations."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.jobs.social.links import read_friend_pairs, read_likes
from tablewright.learning.friend_model import FriendModel, SocialGraph, find_contenders
from tablewright.model.school import STUDENTS
from tablewright.operators import graph
from tablewright.operators.bags import count_duplicates
from tablewright.plans.concurrency import run_concurrently
from tablewright.plans.lineage import Snapshot
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import read_table


@job
def learned_friend_suggestions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    per_student: int = 10
) -> DataFrame:
    """Train a model on friendships, likes and grades, and recommend the top friends of friends for each student.

    Publishes and returns the ``suggestions``, and reports the model parameters and AUC on held-out friendships.
    """
    likes = count_duplicates(
        graph.canonicalize_edges(read_likes(spark, input_dir).distinct()), "likes"
    )
    grades = (
        read_table(spark, input_dir, STUDENTS)
        .groupBy("student_id")
        .agg(F.max("grade").alias("grade"))
    )
    friends = read_friend_pairs(spark, input_dir)
    snapshots = run_concurrently(
        spark, [partial(Snapshot, df) for df in (friends, likes, grades)]
    )
    network = SocialGraph(*(snapshot.rows for snapshot in snapshots))

    tasks = [
        partial(FriendModel.fit, network),
        partial(find_contenders, network, per_student),
    ]
    model, candidates = run_concurrently(spark, tasks)
    for snapshot in snapshots:
        snapshot.discard()
    suggestions = model.suggest(candidates, per_student)
    return (
        VersionedOutput(spark, output_dir)
        .publish({"suggestions": suggestions}, **asdict(model))
        .read("suggestions")
    )
