"""Table definitions for the school dataset: students, their friendships and likes, and their movie ratings.

None of these tables has a primary key. Duplicate rows and ids are allowed, and every column is nullable.
"""

from tablewright.model.rules import ForeignKey
from tablewright.model.table import TableSpec

RATING_MOVIE_FK = ForeignKey("ratings", ("movie_id",), "movies", ("movie_id",))
RATING_STUDENT_FK = ForeignKey("ratings", ("reviewer_id",), "students", ("student_id",))

STUDENTS = TableSpec(
    "students", columns={"student_id": "bigint", "name": "string", "grade": "int"}
)

STUDENT_LINKS = TableSpec(
    "student_links", columns={"from_id": "bigint", "to_id": "bigint", "kind": "string"}
)

MOVIES = TableSpec(
    "movies",
    columns={
        "movie_id": "bigint",
        "title": "string",
        "release_year": "int",
        "director": "string",
    },
)

RATINGS = TableSpec(
    "ratings",
    columns={
        "reviewer_id": "bigint",
        "movie_id": "bigint",
        "stars": "int",
        "rating_date": "date",
    },
    rules={"movie_id": RATING_MOVIE_FK, "reviewer_id": RATING_STUDENT_FK},
)
