import math
import random
from collections import Counter
from datetime import date
from itertools import combinations
from operator import mul
from statistics import mean

import pytest

from tablewright.jobs.ratings.prediction import predict_ratings
from tablewright.jobs.social.suggestions import learned_friend_suggestions
from tablewright.learning.friend_model import (
    FEATURES,
    FriendModel,
    SocialGraph,
    count_examples,
    find_contenders,
)
from tablewright.learning.star_model import RatingModel
from tablewright.sources.output import VersionedOutput
from tests.support import to_multiset, build_friend_sets, generate_social_network

EARLIER = date(2023, 12, 31)
LATER = date(2024, 1, 1)


def test_rating_model_beats_movie_mean_baseline_without_data_leakage(
    spark, deliver, output_dir, monkeypatch
):
    rng = random.Random(11)
    days = [EARLIER] * 4 + [LATER]
    ratings = [
        (
            student,
            movie,
            min(5, 1 + student % 3 + movie % 3 + (rng.random() < 0.2)),
            rng.choice(days),
        )
        for student in range(30)
        for movie in range(20)
    ]
    invalid_ratings = [
        (None, 1, 3, LATER),
        (1, None, 3, LATER),
        (50, 1, 10, LATER),
        (51, 1, None, LATER),
        (52, 1, 3, None),
    ]
    input_dir = deliver(
        ratings=[*ratings, *invalid_ratings, (99, 99, 1, LATER), (99, 99, 2, LATER)]
    )
    predictions = predict_ratings(spark, input_dir, output_dir).collect()

    held_out = {row[:2]: row[2] for row in ratings if row[3] == LATER} | {(99, 99): 1.5}
    assert {row[:2]: row.actual_stars for row in predictions} == held_out
    assert all(1 <= row.predicted_stars <= 5 for row in predictions)
    training_rows = [row for row in ratings if row[3] == EARLIER]
    movie_means = {
        movie: mean(row[2] for row in training_rows if movie in (row[1], 99))
        for _, movie in held_out
    }
    baseline_rmse = math.sqrt(
        mean(
            (movie_means[movie] - stars) ** 2 for (_, movie), stars in held_out.items()
        )
    )
    model_rmse = math.sqrt(
        mean((row.predicted_stars - row.actual_stars) ** 2 for row in predictions)
    )
    assert model_rmse < 0.7 * baseline_rmse
    report = VersionedOutput(spark, output_dir).latest().report
    assert (report["model_rmse"], report["baseline_rmse"]) == pytest.approx(
        (model_rmse, baseline_rmse)
    )

    deliver(ratings=[(*pair, 5, LATER) for pair in held_out])
    expected = to_multiset((*row[:2], row.predicted_stars) for row in predictions)
    assert (
        to_multiset(predict_ratings(spark, input_dir).drop("actual_stars")) == expected
    )
    monkeypatch.delattr(RatingModel, "fit")
    assert (
        to_multiset(
            predict_ratings(spark, input_dir, model_dir=output_dir).drop("actual_stars")
        )
        == expected
    )


def test_suggestions_recover_held_out_friendships(spark, deliver, output_dir):
    rng = random.Random(12)
    students = [
        (student_id, "Ann", 9 + student_id // 8 % 4) for student_id in range(240)
    ] + [(None, None, None), (0, "Twin", None)]
    clique_edges = [
        pair
        for start in range(0, 240, 8)
        for pair in combinations(range(start, start + 8), 2)
    ]
    held_out = set(rng.sample(clique_edges, 80))
    links = [(*pair, "friend") for pair in clique_edges if pair not in held_out]
    links += [
        (rng.randrange(240), rng.choice([None, 999, *range(240)]), "friend")
        for _ in range(300)
    ]
    links += [(*pair, "like") for pair in rng.sample(clique_edges, 200)]
    input_dir = deliver(students=students, student_links=links)
    suggestions = learned_friend_suggestions(
        spark, input_dir, output_dir, per_student=3
    ).collect()

    friends = build_friend_sets(students, links)
    for student, _, candidate, _ in suggestions:
        assert (
            candidate not in friends[student] | {student}
            and friends[student] & friends[candidate]
        )
    assert len(
        held_out & {(row.student_id, row.suggested_id) for row in suggestions}
    ) > 0.9 * len(held_out)
    assert VersionedOutput(spark, output_dir).latest().report["held_out_auc"] > 0.85


class SampleNetwork:
    """A test graph with two overlapping hubs and brute-force features for friend-of-friend pairs."""

    def __init__(self, frame, hub_degree: int):
        students, links = generate_social_network(seed=4, size=150, links=240)
        links += [(1, dst, "friend") for dst in range(10, 110)] + [
            (2, dst, "friend") for dst in range(50, 150)
        ]
        self.friends = build_friend_sets(students, links)
        self.grades = {row[0]: row[2] for row in students[:150]}
        like_edges = (
            row[:2]
            for row in set(links)
            if row[2] == "like" and len({*row[:2]} - {None}) == 2
        )
        self.likes = Counter(tuple(sorted(pair)) for pair in like_edges)
        friend_edges = [
            (src, dst)
            for src, neighbors in self.friends.items()
            for dst in neighbors
            if src < dst
        ]
        self.network = SocialGraph(
            frame("from_id bigint, to_id bigint", friend_edges),
            frame(
                "from_id bigint, to_id bigint, likes bigint",
                [(*pair, count) for pair, count in self.likes.items()],
            ),
            frame("student_id bigint, grade int", self.grades.items()),
            hub_degree,
        )

    def candidates(self, src: int) -> set[int]:
        return (
            set().union(*(self.friends[neighbor] for neighbor in self.friends[src]))
            - self.friends[src]
            - {src}
        )

    def features(self, src: int, dst: int) -> tuple:
        degrees = [
            len(self.friends[neighbor])
            for neighbor in self.friends[src] & self.friends[dst]
        ]
        resource_allocation = sum(2**32 // degree for degree in degrees) / 2**32
        same_grade = (
            self.grades[src] is not None and self.grades[src] == self.grades[dst]
        )
        return (
            math.log1p(len(degrees)),
            resource_allocation,
            same_grade,
            self.likes[min(src, dst), max(src, dst)],
        )


@pytest.mark.parametrize("hub_degree", [4, 50, 1_000])
def test_top_k_suggestions_match_brute_force(frame, hub_degree):
    graph = SampleNetwork(frame, hub_degree)
    weights = (0.9, 0.2, 0.3, 0.6)
    expected = []
    for src in graph.friends:
        ranked = sorted(
            (-sum(map(mul, weights, graph.features(src, dst))), dst)
            for dst in graph.candidates(src)
        )
        expected += [
            (src, rank, dst) for rank, (_, dst) in enumerate(ranked[:3], start=1)
        ]
    suggestions_df = FriendModel(dict(zip(FEATURES, weights))).suggest(
        find_contenders(graph.network, 3), per_student=3
    )
    assert to_multiset(suggestions_df.drop("score")) == to_multiset(expected)


def test_weighted_examples_account_for_all_hub_neighbor_pairs(frame):
    graph = SampleNetwork(frame, hub_degree=50)
    masked_edges = set(
        graph.network.friends.where(
            "pmod(xxhash64('hide', from_id, to_id), 5) = 0"
        ).collect()
    )
    for src, dst in masked_edges:
        graph.friends[src].remove(dst)
        graph.friends[dst].remove(src)
    pairs = [
        (src, dst)
        for src in graph.friends
        for dst in graph.candidates(src)
        if src < dst
    ]
    example_counts = (
        count_examples(graph.network)
        .groupBy(*FEATURES, "label")
        .sum("copies")
        .collect()
    )
    actual = [row[:-1] for row in example_counts for _ in range(round(row[-1]))]
    assert to_multiset(actual) == to_multiset(
        (*graph.features(*pair), pair in masked_edges) for pair in pairs
    )


def test_model_weights_are_independent_of_hub_degree_threshold(frame):
    reference_model, *other_models = (
        FriendModel.fit(SampleNetwork(frame, hub_degree).network)
        for hub_degree in (4, 50, 1_000)
    )
    assert reference_model.is_learned
    for model in other_models:
        assert (*model.weights.values(), model.intercept) == pytest.approx(
            (*reference_model.weights.values(), reference_model.intercept)
        )


def test_reports_untrained_model_when_graph_is_too_small(spark, deliver, output_dir):
    students = [(student_id, "Ann", 9) for student_id in range(3)]
    input_dir = deliver(
        students=students, student_links=[(0, 1, "friend"), (1, 2, "friend")]
    )
    assert to_multiset(
        learned_friend_suggestions(spark, input_dir, output_dir).drop("score")
    ) == to_multiset([(0, 1, 2), (2, 1, 0)])
    assert not VersionedOutput(spark, output_dir).latest().report["is_learned"]
