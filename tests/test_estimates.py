"""Tests for approximate aggregation jobs against exact results."""

import random
from decimal import Decimal

import pytest

from tablewright.jobs.ratings.movies import approx_reviewers_per_movie
from tablewright.jobs.reports.pay import approx_salary_quantiles
from tablewright.jobs.social.friends import approx_friend_reach
from tests.support import employee, build_friend_sets, generate_social_network


def test_approx_reviewer_counts_are_within_five_percent_and_ignore_duplicates(
    spark, deliver
):
    reviewer_counts = {1: 0, 2: 1, 3: 40, 4: 900, 5: 20_000}
    unique_ratings = [
        (2**40 + i, movie_id, None, None)
        for movie_id, count in reviewer_counts.items()
        for i in range(count)
    ]
    ratings = unique_ratings * 2 + [
        (None, movie_id, 3, None) for movie_id in [*reviewer_counts, None]
    ]
    estimates = approx_reviewers_per_movie(spark, deliver(ratings=ratings)).collect()
    assert all(
        row.rating_count == 2 * reviewer_counts[row.movie_id] + 1 for row in estimates
    )
    assert {row.movie_id: row.approx_reviewers for row in estimates} == pytest.approx(
        reviewer_counts, rel=0.05
    )


def test_approx_reach_is_within_ten_percent_with_high_degree_vertex(spark, deliver):
    students, links = generate_social_network(seed=3, size=2500, links=6000)
    friends = build_friend_sets(students, links)
    exact_reach = {
        student_id: len(
            neighbors.union(*(friends[friend_id] for friend_id in neighbors))
            - {student_id}
        )
        for student_id, neighbors in friends.items()
    }
    estimates = approx_friend_reach(
        spark, deliver(students=students, student_links=links)
    ).collect()
    assert {row.student_id: row.friends for row in estimates} == {
        student_id: len(neighbors) for student_id, neighbors in friends.items()
    }
    assert {row.student_id: row.approx_reach for row in estimates} == pytest.approx(
        exact_reach, rel=0.1
    )


def test_approx_quantiles_are_input_values_within_one_percent_rank_error(
    spark, deliver
):
    rng = random.Random(10)
    salaries = {
        "MANY": [Decimal(rng.randrange(-1000, 10**8)) / 100 for _ in range(12_000)],
        "many": [Decimal("999999.99")],
        "TIED": [Decimal("0.07")] * 8 + [Decimal(0), Decimal(9)],
    }
    job_salary_pairs = [
        (job, salary)
        for job, amounts in (salaries | {"UNPAID": []}).items()
        for salary in [*amounts, None]
    ]
    employees = [
        employee(employee_id, job_id=job, salary=salary)
        for employee_id, (job, salary) in enumerate(job_salary_pairs)
    ]
    estimates = approx_salary_quantiles(spark, deliver(employees=employees)).collect()
    assert {row.job_id: row.salary_count for row in estimates} == {
        job: len(salaries[job]) for job in salaries
    }
    for job, count, *quantiles in estimates:
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            assert estimate in salaries[job]
            assert (
                sum(salary < estimate for salary in salaries[job]) / count
                <= probability + 0.01
            )
            assert (
                sum(salary <= estimate for salary in salaries[job]) / count
                >= probability - 0.01
            )
