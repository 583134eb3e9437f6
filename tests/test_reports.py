"""Compare report and audit jobs with same-named Python reference implementations on synthetic company data."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from contextlib import suppress
from datetime import datetime
from itertools import groupby, product
from statistics import fmean

import pytest

from tablewright.registry import JOBS as ALL_JOBS
from tests.company import (
    ACCOUNTS,
    CHANGES,
    DEPARTMENTS,
    EMPLOYEES,
    HISTORY,
    JOBS,
    LOCATIONS,
    MOVIES,
    RATINGS,
    STUDENTS,
    TRANSFERS,
    write_company,
)
from tests.support import to_multiset

JOB, LOCATION, DEPARTMENT, EMPLOYEE = (
    {row[0]: row for row in rows} for rows in (JOBS, LOCATIONS, DEPARTMENTS, EMPLOYEES)
)
EMPLOYEES_WITH_DEPARTMENT = [
    (e, DEPARTMENT[e.department_id]) for e in EMPLOYEES if e.department_id in DEPARTMENT
]
EMPLOYEES_WITH_LOCATION = [
    (e, d, LOCATION[d.location_id])
    for e, d in EMPLOYEES_WITH_DEPARTMENT
    if d.location_id in LOCATION
]
SALARIES_BY_DEPARTMENT = {
    d: [
        e.salary for e, employee_dept in EMPLOYEES_WITH_DEPARTMENT if employee_dept == d
    ]
    for d in DEPARTMENTS
}
MERGE_CHANGES = [c for c in CHANGES if c.op == "merge" and c.employee_id is not None]
REFERENCE_IMPLEMENTATIONS: dict[str, Callable[[], Iterable]] = {}


def loop(function: Callable[[], Iterable]) -> Callable[[], Iterable]:
    REFERENCE_IMPLEMENTATIONS[function.__name__] = function
    return function


def known(values: Iterable) -> list:
    return [value for value in values if value is not None]


def aggregate_non_null(aggregate: Callable, values: Iterable):
    return aggregate(values) if (values := known(values)) else None


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def day(text: str | None) -> datetime | None:
    with suppress(ValueError):
        return (
            datetime.strptime(text, "%d-%b-%Y")
            if re.fullmatch(r"\d\d-\w{3}-\d{4}", text or "")
            else None
        )


def full_outer_join(left: list[dict], right: list[dict]) -> list[dict]:
    join_keys = left[0].keys() & right[0].keys()
    null_row = dict.fromkeys([*left[0], *right[0]])
    pairs = [
        (a, b)
        for a, b in product(left, right)
        if all(a[key] == b[key] is not None for key in join_keys)
    ]
    matched_ids = {id(row) for pair in pairs for row in pair}
    unmatched_rows = [row for row in left + right if id(row) not in matched_ids]
    return [a | b for a, b in pairs] + [null_row | row for row in unmatched_rows]


def columns(rows: list, *names: str) -> list[dict]:
    return [{name: getattr(row, name) for name in names} for row in rows]


def rank_departments(top_salaries: dict) -> Iterable[tuple]:
    for d, salary in top_salaries.items():
        yield *d[:2], salary, 1 + sum(
            salary is None or other > salary for other in known(top_salaries.values())
        )


def iter_ratings_by_student_and_movie() -> Iterable[tuple[tuple, list]]:
    """Yield each (student, movie) pair with non-null IDs, along with that student's ratings of the movie."""
    for s, m in product(STUDENTS, MOVIES):
        if None not in (key := (s.student_id, m.movie_id)):
            yield (*key, s.name, m.title), [r for r in RATINGS if r[:2] == key]


def get_chronological_pairs(ratings: list) -> list[tuple]:
    return [
        (a, b)
        for a, b in product(ratings, ratings)
        if None not in a + b and a.rating_date < b.rating_date
    ]


@loop
def hr_constraint_audit():
    parents = {
        "job_id": JOB,
        "manager_id": EMPLOYEE,
        "department_id": DEPARTMENT,
        "location_id": LOCATION,
    }
    for table, rows in {
        "employees": EMPLOYEES,
        "departments": DEPARTMENTS,
        "job_history": HISTORY,
    }.items():
        for name in parents.keys() & rows[0]._fields[1:]:
            yield table, name, sum(
                value not in parents[name]
                for value in known(getattr(row, name) for row in rows)
            )
    email_counts = Counter(e.email for e in EMPLOYEES)
    pk_counts = Counter((h.employee_id, day(h.start_date)) for h in HISTORY)
    date_ranges = [(day(h.start_date), day(h.end_date)) for h in HISTORY]
    yield "employees", "salary_positive", sum(
        salary <= 0 for salary in known(e.salary for e in EMPLOYEES)
    )
    yield "employees", "email_unique", sum(
        count for count in email_counts.values() if count > 1
    )
    yield "job_history", "employee_id", sum(
        key not in EMPLOYEE for key in known(h.employee_id for h in HISTORY)
    )
    yield "job_history", "required", sum(None in h[:4] for h in HISTORY)
    yield "job_history", "date_format", sum(
        not all(map(day, known(h[1:3]))) for h in HISTORY
    )
    yield "job_history", "date_order", sum(
        end <= start for start, end in date_ranges if start and end
    )
    yield "job_history", "primary_key", sum(
        count for key, count in pk_counts.items() if count > 1 and None not in key
    )


@loop
def change_row_violations():
    max_lengths = {
        "first_name": 20,
        "phone_number": 20,
        "last_name": 25,
        "email": 25,
        "job_id": 10,
    }
    for c in (c for c in CHANGES if c.op in ("persist", "merge")):
        for name, value in c._asdict().items():
            violations = {
                "required": name in ("last_name", "email", "hire_date", "job_id")
            }
            if value is not None:
                is_negative = name in ("employee_id", "version") and value < 0
                in_range = 0 < value < 10**6 if name == "salary" else not is_negative
                violations = {
                    "too_long": name in max_lengths and len(value) > max_lengths[name],
                    "out_of_range": not in_range,
                }
                violations["not_allowed"] = name == "job_id" and value not in JOB
                violations["job_floor"] = (
                    name == "salary" and c.job_id == "SW_DEV" and value <= 5000
                )
            yield from (
                (c.change_id, name, rule) for rule in violations if violations[rule]
            )


@loop
def duplicate_key_report():
    keys = {"movies": [m[:1] for m in MOVIES], "students": [s[:1] for s in STUDENTS]}
    keys["ratings"] = [r[:2] for r in RATINGS]
    keys |= {
        "employees": zip(e.email for e in EMPLOYEES),
        "departments": zip(known(d.manager_id for d in DEPARTMENTS)),
    }
    for table, values in keys.items():
        for key, count in Counter(values).items():
            if None in key or count > 1:
                key_text = "|".join("" if part is None else str(part) for part in key)
                yield table, key_text, "null_key" if None in key else "duplicate", count


@loop
def student_name_surplus():
    names = set(known(s.name for s in STUDENTS))
    yield len(STUDENTS), len(names), len(STUDENTS) - len(names)


@loop
def orphan_reference_report():
    references = {
        "rating_movie": ([r[1:2] for r in RATINGS], MOVIES),
        "rating_reviewer": ([r[:1] for r in RATINGS], STUDENTS),
        "transfer_from": ([t[1:2] for t in TRANSFERS], ACCOUNTS),
        "transfer_to": ([t[2:3] for t in TRANSFERS], ACCOUNTS),
        "employee_manager": ([(e.manager_id,) for e in EMPLOYEES], EMPLOYEES),
        "department_head": (
            [(d.manager_id, d[0]) for d in DEPARTMENTS],
            [(e[0], e.department_id) for e in EMPLOYEES],
        ),
    }
    for name, (values, parents) in references.items():
        for key, count in Counter(values).items():
            if None not in key and all(parent[: len(key)] != key for parent in parents):
                yield name, "|".join(map(str, key)), count


@loop
def employee_details_view():
    for e, d, loc in EMPLOYEES_WITH_LOCATION:
        if e.job_id in JOB and loc.country_id and loc.region_name:
            keys = (
                e.employee_id,
                e.job_id,
                e.manager_id,
                d.department_id,
                loc.location_id,
                loc.country_id,
            )
            names = d.department_name, JOB[e.job_id].job_title, *loc[3:5], *loc[6:]
            yield *keys, e.first_name, e.last_name, e.salary, e.commission_pct, *names


@loop
def employees_with_departments():
    return ((*e, *d[1:]) for e, d in EMPLOYEES_WITH_DEPARTMENT)


@loop
def employees_under_department_head():
    return (
        (*e, d.department_name, d.location_id)
        for e, d in EMPLOYEES_WITH_DEPARTMENT
        if e.manager_id == d.manager_id is not None
    )


@loop
def employee_work_locations():
    return (
        (*e[:3], *d[:2], *loc[:4], loc.country_id)
        for e, d, loc in EMPLOYEES_WITH_LOCATION
    )


@loop
def department_managers():
    return ((*d[:2], *EMPLOYEE.get(d.manager_id, [None] * 3)[1:3]) for d in DEPARTMENTS)


@loop
def department_manager_names():
    return {row[1:] for row in department_managers()}


@loop
def staffing_full_outer_chain():
    employees = columns(EMPLOYEES, "employee_id", "last_name", "department_id")
    joined_rows = full_outer_join(
        employees,
        columns(DEPARTMENTS, "department_id", "department_name", "location_id"),
    )
    return (
        row.values()
        for row in full_outer_join(
            joined_rows, columns(LOCATIONS, "location_id", "city")
        )
    )


@loop
def full_join_nesting():
    departments = columns(DEPARTMENTS, "department_id", "location_id")
    employees = columns(EMPLOYEES, "employee_id", "department_id")
    managers = [
        {"employee_id": d.manager_id, "location_id": d.location_id} for d in DEPARTMENTS
    ]
    rows_by_nesting = {
        "left": full_outer_join(full_outer_join(departments, employees), managers),
        "right": full_outer_join(departments, full_outer_join(employees, managers)),
    }
    for nesting, rows in rows_by_nesting.items():
        yield from (
            (nesting, row["employee_id"], row["department_id"], row["location_id"])
            for row in rows
        )


@loop
def departments_without_staff():
    assert any(e.department_id is None for e in EMPLOYEES)
    yield from (
        ("no_staff", *d[:2]) for d in DEPARTMENTS if not SALARIES_BY_DEPARTMENT[d]
    )
    yield from (
        ("manager_unknown", *d[:2])
        for d in DEPARTMENTS
        if d.manager_id not in (None, *EMPLOYEE)
    )


@loop
def large_departments():
    return (
        (*d[:2], len(salaries))
        for d, salaries in SALARIES_BY_DEPARTMENT.items()
        if len(salaries) > 20
    )


@loop
def hires_of_two_years():
    return {
        (e.first_name, e.last_name, e.hire_date)
        for e in EMPLOYEES
        if e.hire_date.year in (1996, 1997)
    }


@loop
def department_salary_range():
    salaries_by_name = group_by_key(
        (d.department_name, e.salary) for e, d in EMPLOYEES_WITH_DEPARTMENT
    )
    return (
        (name, aggregate_non_null(min, salaries), aggregate_non_null(max, salaries))
        for name, salaries in salaries_by_name.items()
    )


@loop
def departments_below_average_pay():
    avg_salary = aggregate_non_null(fmean, (e.salary for e in EMPLOYEES))
    return (
        (*d[:2], max(known(salaries)))
        for d, salaries in SALARIES_BY_DEPARTMENT.items()
        if known(salaries) and max(known(salaries)) < avg_salary
    )


@loop
def sole_lowest_paid_employee():
    with_salary = [e for e in EMPLOYEES if e.salary is not None]
    return (
        e
        for e in with_salary
        if all(e.salary < other.salary for other in with_salary if other != e)
    )


@loop
def department_top_salary():
    return rank_departments(
        {
            d: aggregate_non_null(max, salaries)
            for d, salaries in SALARIES_BY_DEPARTMENT.items()
        }
    )


@loop
def department_sole_top_salary():
    has_unique_max = {
        d: salaries and None not in salaries and salaries.count(max(salaries)) == 1
        for d, salaries in SALARIES_BY_DEPARTMENT.items()
    }
    return rank_departments(
        {
            d: max(salaries) if has_unique_max[d] else None
            for d, salaries in SALARIES_BY_DEPARTMENT.items()
        }
    )


@loop
def regional_pay_report():
    salaries_by_region_and_job = group_by_key(
        ((loc.region_name, e.job_id), e.salary) for e, _, loc in EMPLOYEES_WITH_LOCATION
    )
    for (region, job_id), salaries in salaries_by_region_and_job.items():
        if region and job_id in JOB:
            min_salary, max_salary = JOB[job_id][2:]
            out_of_range_count = sum(
                bool(
                    min_salary
                    and salary < min_salary
                    or max_salary
                    and salary > max_salary
                )
                for salary in known(salaries)
            )
            yield region, job_id, len(salaries), *(
                aggregate_non_null(aggregate, salaries)
                for aggregate in (min, max, fmean)
            ), out_of_range_count


@loop
def change_script_row_counts():
    yield 1, sum(e.job_id == "SW_DEV" for e in EMPLOYEES), len(EMPLOYEES)
    remaining = {
        e[0]: e.job_id
        for e in EMPLOYEES
        if (e.salary or 0) + 1000 * (e.job_id == "SW_DEV") <= 9000
    }
    yield 2, len(EMPLOYEES) - len(remaining), len(remaining)
    inserted = {
        c.employee_id: c.job_id
        for c in CHANGES
        if c.op == "persist" and c.employee_id not in (None, *remaining)
    }
    job_counts = Counter((remaining | inserted).values())
    yield from (
        (*counts, job_counts.total())
        for counts in [
            (3, len(inserted)),
            (4, job_counts["TX_OPER"]),
            (5, job_counts.total()),
        ]
    )
    yield 6, job_counts["BK_AUDIT"], job_counts.total() - job_counts["BK_AUDIT"]


@loop
def employee_copy_refresh():
    for c in MERGE_CHANGES:
        stored = EMPLOYEE.get(c.employee_id, [None] * 8)[1:8]
        status = (
            "vanished"
            if c.employee_id not in EMPLOYEE
            else "same" if stored == c[5:12] else "refreshed"
        )
        yield c.change_id, c.employee_id, *stored, status


@loop
def employee_state_history():
    events = [(e.employee_id, ((e.job_id, e.salary), None)) for e in EMPLOYEES]
    for c in sorted(CHANGES, key=lambda c: c.changed_at):
        if c.employee_id is not None and c.op in ("persist", "merge", "remove"):
            events.append(
                (
                    c.employee_id,
                    (None if c.op == "remove" else (c.job_id, c.salary), c.changed_at),
                )
            )
    for employee_id, employee_events in group_by_key(events).items():
        transitions = [
            next(run) for _, run in groupby(employee_events, key=lambda event: event[0])
        ]
        end_times = [*(start for _, start in transitions[1:]), None]
        periods = [
            (*state, start, end)
            for (state, start), end in zip(transitions, end_times)
            if state
        ]
        yield from (
            (employee_id, version, *period)
            for version, period in enumerate(periods, start=1)
        )


@loop
def lost_update_audit():
    for c in MERGE_CHANGES:
        unit_start = min(
            other.changed_at for other in CHANGES if other.unit_id == c.unit_id
        )
        other_write_times = [
            m.changed_at
            for m in MERGE_CHANGES
            if m.employee_id == c.employee_id and m.unit_id != c.unit_id
        ]
        if lost_update_times := [
            ts for ts in other_write_times if unit_start <= ts < c.changed_at
        ]:
            yield c.change_id, c.unit_id, c.employee_id, len(lost_update_times), max(
                lost_update_times
            )


@loop
def team_delete_cascade_recursive():
    depths = {
        EMPLOYEE[c.employee_id]: 0
        for c in CHANGES
        if c.op == "remove" and c.employee_id in EMPLOYEE
    }
    for manager in (queue := list(depths)):
        for e in EMPLOYEES:
            in_team = (
                e.manager_id == manager.employee_id
                and e.department_id == manager.department_id is not None
            )
            if in_team and e not in depths:
                depths[e] = depths[manager] + 1
                queue.append(e)
    return ((e.employee_id, depth) for e, depth in depths.items())


@loop
def movie_average_stars():
    stars = group_by_key(
        (r.movie_id, r.stars) for r in RATINGS if r.movie_id is not None
    )
    return (
        (*m, len(stars[m[0]]), aggregate_non_null(fmean, stars[m[0]]))
        for m in set(MOVIES)
        if m.movie_id in stars
    )


@loop
def rating_era_gap():
    movies = {
        (movie_id, year, average)
        for movie_id, _, year, _, _, average in movie_average_stars()
    }
    avg_after = aggregate_non_null(
        fmean, (average for _, year, average in movies if year > 1980)
    )
    avg_before = aggregate_non_null(
        fmean, (average for _, year, average in movies if year < 1980)
    )
    yield avg_after, avg_before, avg_after - avg_before


@loop
def rating_listing_sorted():
    rows = [
        (*student_movie[2:], r.rating_date, r.stars)
        for student_movie, ratings in iter_ratings_by_student_and_movie()
        for r in ratings
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return (
        (row_number, name, title, stars, rating_date)
        for row_number, (name, title, rating_date, stars) in enumerate(rows, start=1)
    )


@loop
def later_higher_ratings():
    for student_movie, ratings in iter_ratings_by_student_and_movie():
        increasing_pairs = (
            (a, b) for a, b in get_chronological_pairs(ratings) if a.stars < b.stars
        )
        yield from (
            (*student_movie, a.rating_date, a.stars, b.rating_date, b.stars)
            for a, b in increasing_pairs
        )


@loop
def latest_rating_is_peak():
    for student_movie, ratings in iter_ratings_by_student_and_movie():
        max_stars_and_date = aggregate_non_null(
            max, (r.stars for r in ratings)
        ), aggregate_non_null(max, (r.rating_date for r in ratings))
        yield from (
            (*student_movie, *max_stars_and_date)
            for r in ratings
            if len(ratings) > 1 and None not in r and r[2:] == max_stars_and_date
        )


@loop
def trough_before_peak():
    for student_movie, ratings in iter_ratings_by_student_and_movie():
        min_max_stars = tuple(
            aggregate_non_null(aggregate, (r.stars for r in ratings))
            for aggregate in (min, max)
        )
        min_max_pairs = (
            (a, b)
            for a, b in get_chronological_pairs(ratings)
            if (a.stars, b.stars) == min_max_stars
        )
        yield from (
            (*student_movie, *min_max_stars, a.rating_date, b.rating_date)
            for a, b in min_max_pairs
        )


@pytest.fixture(scope="module")
def company_dir(spark, tmp_path_factory) -> str:
    return write_company(tmp_path_factory.mktemp("company"))


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(spark, company_dir, name):
    expected = to_multiset(REFERENCE_IMPLEMENTATIONS[name]())
    assert expected and to_multiset(ALL_JOBS[name](spark, company_dir)) == expected
