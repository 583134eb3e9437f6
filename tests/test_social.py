"""Compare the social jobs with Python reference implementations on a small student dataset covering edge cases."""

import pytest

from tablewright.registry import JOBS
from tests.support import to_multiset, build_friend_sets, generate_social_network

STUDENTS, LINKS = generate_social_network(seed=7, size=25, links=170)
LIKES = [link[:2] for link in LINKS if link[2] == "like"]
FRIENDSHIPS = [
    pair
    for link in LINKS
    if link[2] == "friend" and None not in link
    for pair in (link[:2], link[1::-1])
]


def get_student_rows(student_id: int | None) -> list[tuple]:
    return [row for row in STUDENTS if row[0] == student_id and student_id is not None]


def get_student_likes(student: tuple) -> list[tuple]:
    return [like for like in LIKES if student[0] is not None and student[0] in like]


def mutual_likes():
    reciprocal_likes = [(src, dst) for src, dst in LIKES if (dst, src) in LIKES]
    pairs = [
        (a, b)
        for src, dst in reciprocal_likes
        for a in get_student_rows(src)
        for b in get_student_rows(dst)
    ]
    return [(*a, *b) for a, b in pairs if None not in (a[1], b[1]) and a[1] < b[1]]


def students_without_likes():
    return [student for student in STUDENTS if not get_student_likes(student)]


def likes_on_either_side():
    return [
        (*student, *like)
        for student in STUDENTS
        for like in get_student_likes(student) or [(None, None)]
    ]


def students_liked_repeatedly():
    like_counts = [
        (*student, sum(like[1] == student[0] for like in get_student_likes(student)))
        for student in set(STUDENTS)
    ]
    return [row for row in like_counts if row[-1] > 1]


def unreturned_likes_between_friends():
    return [like for like in LIKES if like in FRIENDSHIPS and like[::-1] not in LIKES]


def same_grade_friends_only():
    pairs = [
        (a, b)
        for src, dst in FRIENDSHIPS
        for a in get_student_rows(src)
        for b in get_student_rows(dst)
    ]
    cross_grade_ids = {
        a[0] for a, b in pairs if None not in (a[2], b[2]) and a[2] != b[2]
    }
    return [
        student for student in STUDENTS if student[0] not in {*cross_grade_ids, None}
    ]


def like_introducers():
    non_friend_likes = [like for like in LIKES if like not in FRIENDSHIPS]
    candidate_paths = [
        (src, dst, via)
        for src, dst in non_friend_likes
        for start, via in FRIENDSHIPS
        if start == src
    ]
    triples = [
        path for path in candidate_paths for _ in range(FRIENDSHIPS.count(path[1:]))
    ]
    return [
        (*a, *b, *c)
        for src, dst, via in triples
        for a in get_student_rows(src)
        for b in get_student_rows(dst)
        for c in get_student_rows(via)
    ]


def friends_of_friends():
    friends = build_friend_sets(STUDENTS, LINKS)
    pairs = {
        (src, dst)
        for neighbors in friends.values()
        for src in neighbors
        for dst in neighbors
    }
    return [(src, dst) for src, dst in pairs if src != dst and dst not in friends[src]]


@pytest.mark.parametrize(
    "by_loops",
    [
        mutual_likes,
        students_without_likes,
        likes_on_either_side,
        students_liked_repeatedly,
        unreturned_likes_between_friends,
        same_grade_friends_only,
        like_introducers,
        friends_of_friends,
    ],
)
def test_job_matches_reference_implementation(spark, deliver, by_loops):
    result_df = JOBS[by_loops.__name__](
        spark, deliver(students=STUDENTS, student_links=LINKS)
    )
    assert by_loops() and to_multiset(result_df) == to_multiset(by_loops())
