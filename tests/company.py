"""A small synthetic company and movie ratings dataset with nulls, duplicates, ties and dangling foreign keys."""

import random
from collections import namedtuple
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tablewright.model import TABLES
from tests.support import START, arrow_table

_rng = random.Random(11)


def _random_table(table: str, keys: list, **choices: list) -> list:
    """Generate one row per key. Other columns are sampled from ``choices``, or null if none are given."""
    row_type = namedtuple("Row", TABLES[table].columns)
    return [
        row_type(
            key,
            *(_rng.choice(choices.get(name, [None])) for name in row_type._fields[1:]),
        )
        for key in keys
    ]


_CODES = ["SW_DEV", "SW_DEV", "BK_AUDIT", "TX_OPER", "sw_dev"]
_DAYS = [
    None,
    "07-MAR-1994",
    "07-Mar-1994",
    "01-JAN-2001",
    "30-FEB-1994",
    " 07-MAR-1994",
]
_PERSON_CHOICES = {
    "first_name": [None, "Ann", "ann"],
    "last_name": ["Doe", "Roe"],
    "hire_date": [
        date(1995, 12, 31),
        date(1996, 1, 1),
        date(1997, 12, 31),
        date(1998, 1, 1),
    ],
    "job_id": _CODES,
    "salary": [None, 0, 900, 5000, 5000, 8000, 8500, 9500],
}

JOBS = _random_table(
    "jobs", _CODES[1:4], job_title="AB", min_salary=[None, 900], max_salary=[None, 8000]
)
LOCATIONS = _random_table(
    "locations",
    range(8),
    city="AB",
    country_id=[None, *"XYZ"],
    region_name=[None, "North", "north"],
)
DEPARTMENTS = _random_table(
    "departments",
    range(30),
    department_name="AaBCD",
    manager_id=[None, 1, 2, 3, 999],
    location_id=[None, *range(1, 9)],
)
EMPLOYEES = _random_table(
    "employees",
    range(100),
    **_PERSON_CHOICES,
    email=[f"mail{number}" for number in range(300)],
    manager_id=[None, 1, 2, 3, 999],
    department_id=[None, 77, *range(26), *[4] * 12],
)
EMPLOYEES[1:4] = [
    row._replace(department_id=4, manager_id=max(row.employee_id - 1, 1))
    for row in EMPLOYEES[1:4]
]
EMPLOYEES[9] = EMPLOYEES[9]._replace(salary=-1)
HISTORY = _random_table(
    "job_history",
    [None, 1, 2, 999] * 10,
    start_date=_DAYS,
    end_date=_DAYS,
    job_id=[None, *_CODES],
    department_id=[None, 1, 77],
)
CHANGES = _random_table(
    "employee_changes",
    range(150),
    first_name=_PERSON_CHOICES["first_name"],
    last_name=[None, "Doe", "D" * 26],
    hire_date=_PERSON_CHOICES["hire_date"],
    job_id=[None, "ELEVEN_LONG", *_CODES],
    salary=[None, 0, 5000, 10**6],
    unit_id=range(25),
    op=["merge", "merge", "persist", "raise", "MERGE"],
    changed_at=[START + timedelta(hours=hour) for hour in range(20)],
    employee_id=[None, -1, 500, *range(1, 7)],
    email=[None, "", "mail"],
    version=[None, -1, 0],
)
CHANGES[:2] = [
    row._replace(op="remove", employee_id=key) for row, key in zip(CHANGES, (1, 500))
]
CHANGES[2] = CHANGES[2]._replace(
    op="merge", **dict(zip(CHANGES[2]._fields[4:12], EMPLOYEES[5]))
)
STUDENTS = (
    _random_table("students", [None, 1, 1, 2, 3, 4], name=[None, "", "Bo", "bo", "Åsa"])
    * 2
)
MOVIES = _random_table(
    "movies",
    [None, 1, 1, 2, 3, 4, 5, 6, 7],
    title=[None, "Up", "up"],
    release_year=[1979, 1980, 1981],
)
MOVIES.append(MOVIES[3])
RATINGS = _random_table(
    "ratings",
    [None, 1, 2, 3, 9] * 20,
    movie_id=[None, 99, *range(1, 7)],
    stars=[None, 1, 3, 3, 9],
    rating_date=[None, *(date(2020, 1, day) for day in (1, 2, 3))],
)
RATINGS += RATINGS[:15]
ACCOUNTS = _random_table("accounts", ["A", "B"], owner=["Doe"], balance=[0])
TRANSFERS = (
    _random_table(
        "transfers",
        range(9),
        from_iban=[None, "A", "a"],
        to_iban=["B", "B "],
        requested_at=[START],
    )
    * 2
)


def write_company(folder: Path) -> str:
    tables = {
        "jobs": JOBS,
        "locations": LOCATIONS,
        "departments": DEPARTMENTS,
        "employees": EMPLOYEES,
    }
    tables |= {
        "job_history": HISTORY,
        "employee_changes": CHANGES + CHANGES[::4],
        "students": STUDENTS,
    }
    tables |= {
        "movies": MOVIES,
        "ratings": RATINGS,
        "accounts": ACCOUNTS,
        "transfers": TRANSFERS,
    }
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(TABLES[name].schema, rows), folder / f"{name}.parquet"
        )
    return str(folder)
