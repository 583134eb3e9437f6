"""Link prediction: rank friends of friends by their probability of being friends.

A logistic regression is trained to predict masked friendship edges from two students' mutual friends, their grades and
the likes between them.

Every mutual friend contributes a weight that decreases smoothly with that friend's degree. Hubs produce too many pairs
to enumerate, so those pairs are counted in aggregate for training, and pruned from the ranking only when enough other
candidates provably rank higher (see ``hubs``). The hub threshold affects neither the examples nor the suggestions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.learning.hubs import HubNeighbourhoods
from tablewright.operators import graph
from tablewright.operators.graph import ENDPOINT_COLUMNS
from tablewright.operators.joins import flag_matching, union_all
from tablewright.plans.lineage import Snapshot, materialize

FEATURES = ("shared_friends", "closeness", "same_grade", "likes")
HUB_DEGREE_THRESHOLD = 1_000
# Fixed-point scale for closeness. Integer sums are order-independent, so ties stay exact.
CLOSENESS_SCALE = 2**32
# One in N friendships is masked, and one in N examples is held out as the test set.
HOLDOUT_MODULUS = 5

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SocialGraph:
    """Student graph data used to train the model and generate candidates.

    ``friends`` is the output of ``graph.to_simple_edges``. ``likes`` has edges in the same form, with the number of
    directions in a ``likes`` column. ``grades`` has one ``grade`` per ``student_id``. A student with more than
    ``hub_degree`` friends is a hub.
    """

    friends: DataFrame
    likes: DataFrame
    grades: DataFrame
    hub_degree: int = HUB_DEGREE_THRESHOLD


@dataclass(frozen=True)
class FriendModel:
    """Logistic regression with non-negative weights, so increasing a feature never lowers the score."""

    weights: Mapping[str, float]
    intercept: float = 0.0
    is_learned: bool = False
    held_out_auc: float | None = None

    @classmethod
    def fit(cls, network: SocialGraph) -> FriendModel:
        """Fit the weights. If the training set lacks either class, all weights are 1 and ``is_learned`` is False.

        ``held_out_auc`` is None unless the test set also contains both classes.
        """
        examples = materialize(count_examples(network))
        num_classes_by_split = dict(
            examples.groupBy("is_test").agg(F.count_distinct("label")).collect()
        )
        if num_classes_by_split.get(False) != 2:
            log.warning(
                "The network is too small to learn from, so all features weigh the same"
            )
            return cls(dict.fromkeys(FEATURES, 1.0))
        regression = LogisticRegression(
            weightCol="copies",
            regParam=1e-6,
            maxIter=30,
            tol=1e-4,
            lowerBoundsOnCoefficients=Matrices.dense(
                1, len(FEATURES), [0.0] * len(FEATURES)
            ),
        )
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        lr_model = regression.fit(assembler.transform(examples.where("NOT is_test")))
        weights = dict(
            zip(FEATURES, lr_model.coefficients.toArray().tolist(), strict=True)
        )
        model = cls(weights, lr_model.intercept, is_learned=True)
        if num_classes_by_split.get(True) != 2:
            return model
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", weightCol="copies"
        )
        auc = evaluator.evaluate(
            examples.where("is_test").withColumn("score", model.score())
        )
        return replace(model, held_out_auc=auc)

    def score(self) -> Column:
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))

    def suggest(self, candidates: DataFrame, per_student: int) -> DataFrame:
        """Return each student's top candidates with their ``rank`` and ``score``, breaking ties by lowest id."""
        scored = graph.symmetrize_edges(
            candidates.select(*ENDPOINT_COLUMNS, self.score().alias("score"))
        )
        rank = F.row_number().over(
            Window.partitionBy("from_id").orderBy(F.desc("score"), "to_id")
        )
        # Spark applies this limit in every task before the shuffle, so no task receives all of a student's candidates.
        top_k = scored.withColumn("rank", rank).where(F.col("rank") <= per_student)
        return top_k.selectExpr(
            "from_id AS student_id", "rank", "to_id AS suggested_id", "score"
        )


def find_contenders(network: SocialGraph, per_student: int) -> DataFrame:
    """Return features for all friends of friends who could rank in a student's top ``per_student`` under any model.

    A candidate is pruned only if they share nothing but hubs with the student and are preceded by more than
    ``degree + per_student`` entries in a list of students who have at least as much in common with that student.
    """
    paths, hubs = _find_two_hop_paths(network)
    if hubs:
        degrees = graph.out_degrees(graph.symmetrize_edges(network.friends))
        limits = degrees.selectExpr(
            "from_id AS student_id", f"degree + {per_student} AS last_place"
        )
        explicit_pairs = (
            union_all([paths, network.likes, hubs.leading_pairs(limits)])
            .select(*ENDPOINT_COLUMNS)
            .distinct()
        )
        paths = paths.unionByName(hubs.paths_between(explicit_pairs))
    return materialize(
        _build_features(network, paths).select(*ENDPOINT_COLUMNS, *FEATURES)
    )


def count_examples(network: SocialGraph) -> DataFrame:
    """Mask a sample of friendships and build examples from all friends of friends, labelling masked edges 1.

    Examples with the same features, ``label`` and ``is_test`` are aggregated into a ``copies`` weight. Positives are
    assigned to the test set by hash. Negatives, which need not be enumerated, are split into train and test by weight.
    """
    is_masked = (
        F.pmod(F.xxhash64(F.lit("hide"), *ENDPOINT_COLUMNS), HOLDOUT_MODULUS) == 0
    )
    is_test = F.col("label") & (
        F.pmod(F.xxhash64(F.lit("test"), *ENDPOINT_COLUMNS), HOLDOUT_MODULUS) == 0
    )
    observed = replace(network, friends=network.friends.where(~is_masked))
    (paths, hubs), hub_examples = _find_two_hop_paths(observed), []
    if hubs:
        explicit_pairs = (
            union_all([paths, network.likes, network.friends])
            .select(*ENDPOINT_COLUMNS)
            .distinct()
        )
        hub_paths = materialize(hubs.paths_between(explicit_pairs))
        paths = paths.unionByName(hub_paths)
        hub_examples = [_count_hub_only_examples(network, hubs, hub_paths)]
    labelled = flag_matching(
        _build_features(observed, paths),
        network.friends.where(is_masked),
        ENDPOINT_COLUMNS,
        "label",
        unique=True,
    )
    examples = union_all(
        [labelled.withColumns({"is_test": is_test, "pairs": F.lit(1)}), *hub_examples]
    )
    test_weight = f"IF(label, IF(is_test, pairs, 0), pairs / {HOLDOUT_MODULUS})"
    split_expr = f"stack(2, true, {test_weight}, false, pairs - {test_weight}) AS (is_test, copies)"
    example_counts = examples.groupBy(*FEATURES, "label", "is_test").agg(
        F.sum("pairs").alias("pairs")
    )
    return example_counts.selectExpr(
        *FEATURES, "double(label) AS label", split_expr
    ).where("copies > 0")


def _count_hub_only_examples(
    network: SocialGraph, hubs: HubNeighbourhoods, explicit_paths: DataFrame
) -> DataFrame:
    """Count the pairs connected only through hubs: all hub pairs minus the enumerated ones. All are negatives."""
    explicit_pairs = graph.join_endpoint_values(
        _aggregate_path_features(explicit_paths),
        network.grades,
        "from_grade",
        "to_grade",
    )
    signed_counts = union_all(
        [
            hubs.with_pair_counts(_aggregate_path_features(hubs.cell_paths)),
            explicit_pairs.withColumn("pairs", F.lit(-1)),
        ]
    )
    example_columns = {
        "same_grade": _same_grade(),
        "likes": F.lit(0),
        "label": F.lit(False),
        "is_test": F.lit(False),
    }
    return signed_counts.withColumns(example_columns)


def _find_two_hop_paths(
    network: SocialGraph,
) -> tuple[DataFrame, HubNeighbourhoods | None]:
    """Return the two-hop paths through non-hub students, and the hub neighbourhoods (None if there are no hubs)."""
    is_hub = F.col("degree") > network.hub_degree
    adjacency = Snapshot(
        graph.with_degree(graph.symmetrize_edges(network.friends)),
        spokes=F.count_if(is_hub),
    )
    hubs = (
        HubNeighbourhoods(adjacency.rows.where(is_hub), network.grades)
        if adjacency.measures["spokes"]
        else None
    )
    return graph.find_two_hop_paths(adjacency.rows.where(~is_hub)), hubs


def _build_features(network: SocialGraph, paths: DataFrame) -> DataFrame:
    """Build features for each pair connected by ``paths``, excluding existing friends."""
    candidates = (
        _aggregate_path_features(paths)
        .join(network.friends, list(ENDPOINT_COLUMNS), "left_anti")
        .join(network.likes, list(ENDPOINT_COLUMNS), "left")
    )
    with_grades = graph.join_endpoint_values(
        candidates, network.grades, "from_grade", "to_grade"
    )
    return with_grades.withColumns(
        {"same_grade": _same_grade(), "likes": F.zeroifnull("likes")}
    )


def _aggregate_path_features(paths: DataFrame) -> DataFrame:
    closeness = F.sum(F.expr(f"{CLOSENESS_SCALE} div via_degree")) / CLOSENESS_SCALE
    return paths.groupBy(*ENDPOINT_COLUMNS).agg(
        F.log1p(F.count("*")).alias("shared_friends"), closeness.alias("closeness")
    )


def _same_grade() -> Column:
    return F.expr("IF(from_grade = to_grade, 1, 0)")
