"""Table definitions: the schema of each table and the constraints its rows should satisfy."""

from tablewright.model.school import MOVIES, RATINGS, STUDENT_LINKS, STUDENTS
from tablewright.model.staff import EMPLOYEE_CHANGES, STAFF_TABLES, UNIT_ENDINGS

_SPECS = (
    *STAFF_TABLES,
    EMPLOYEE_CHANGES,
    UNIT_ENDINGS,
    STUDENTS,
    STUDENT_LINKS,
    MOVIES,
    RATINGS,
)
TABLES = {spec.name: spec for spec in _SPECS}
