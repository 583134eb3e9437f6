"""Table definitions for the staff database and its log of employee change requests."""

from dataclasses import replace

from tablewright.model.rules import Check, ForeignKey, Unique, required
from tablewright.model.table import TableSpec

DEPARTMENT_MANAGER_FK = ForeignKey(
    "departments", ("manager_id",), "employees", ("employee_id",), to_key=True
)
DEPARTMENT_LOCATION_FK = ForeignKey(
    "departments", ("location_id",), "locations", ("location_id",), to_key=True
)
EMPLOYEE_JOB_FK = ForeignKey("employees", ("job_id",), "jobs", ("job_id",), to_key=True)
EMPLOYEE_MANAGER_FK = ForeignKey(
    "employees", ("manager_id",), "employees", ("employee_id",), to_key=True
)
EMPLOYEE_DEPARTMENT_FK = ForeignKey(
    "employees", ("department_id",), "departments", ("department_id",), to_key=True
)
HISTORY_EMPLOYEE_FK = ForeignKey(
    "job_history", ("employee_id",), "employees", ("employee_id",), to_key=True
)
HISTORY_JOB_FK = ForeignKey(
    "job_history", ("job_id",), "jobs", ("job_id",), to_key=True
)
HISTORY_DEPARTMENT_FK = ForeignKey(
    "job_history", ("department_id",), "departments", ("department_id",), to_key=True
)

# Stricter foreign keys that require the manager to be in the same department.
TEAM_LEAD = ForeignKey(
    "employees",
    ("manager_id", "department_id"),
    "employees",
    ("employee_id", "department_id"),
    to_key=True,
)
DEPARTMENT_HEAD = replace(TEAM_LEAD, table="departments")

SALARY_POSITIVE = Check("salary > 0")
EMAIL_UNIQUE = Unique(("email",))

# Employee fields that writers load, edit and save as a single entity.
ENTITY_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "hire_date",
    "job_id",
    "salary",
)
REQUIRED_FIELDS = ("last_name", "email", "hire_date", "job_id")

JOBS = TableSpec(
    "jobs",
    columns={
        "job_id": "string",
        "job_title": "string",
        "min_salary": "decimal(6,0)",
        "max_salary": "decimal(6,0)",
    },
    key=("job_id",),
    required=("job_id", "job_title"),
    lengths={"job_id": 10, "job_title": 35},
)

LOCATIONS = TableSpec(
    "locations",
    columns={
        "location_id": "bigint",
        "street_address": "string",
        "postal_code": "string",
        "city": "string",
        "state_province": "string",
        "country_id": "string",
        "country_name": "string",
        "region_name": "string",
    },
    key=("location_id",),
    required=("location_id", "city"),
    lengths={"street_address": 40, "postal_code": 12, "city": 30, "state_province": 25},
)

DEPARTMENTS = TableSpec(
    "departments",
    columns={
        "department_id": "bigint",
        "department_name": "string",
        "manager_id": "bigint",
        "location_id": "bigint",
    },
    key=("department_id",),
    required=("department_id", "department_name"),
    lengths={"department_name": 30},
    rules={"manager_id": DEPARTMENT_MANAGER_FK, "location_id": DEPARTMENT_LOCATION_FK},
)

EMPLOYEES = TableSpec(
    "employees",
    columns={
        "employee_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone_number": "string",
        "hire_date": "date",
        "job_id": "string",
        "salary": "decimal(8,2)",
        "commission_pct": "decimal(2,2)",
        "manager_id": "bigint",
        "department_id": "bigint",
        "version": "smallint",
    },
    key=("employee_id",),
    required=("employee_id", *REQUIRED_FIELDS),
    lengths={
        "first_name": 20,
        "last_name": 25,
        "email": 25,
        "phone_number": 20,
        "job_id": 10,
    },
    defaults={"version": "0"},
    rules={
        "job_id": EMPLOYEE_JOB_FK,
        "manager_id": EMPLOYEE_MANAGER_FK,
        "department_id": EMPLOYEE_DEPARTMENT_FK,
        "salary_positive": SALARY_POSITIVE,
        "email_unique": EMAIL_UNIQUE,
    },
    growing=("salary", "version"),
)

# Dates arrive as strings. The rules also reference start_day and end_day, which hold the parsed dates.
JOB_HISTORY = TableSpec(
    "job_history",
    columns={
        "employee_id": "bigint",
        "start_date": "string",
        "end_date": "string",
        "job_id": "string",
        "department_id": "bigint",
    },
    lengths={"job_id": 10},
    rules={
        "employee_id": HISTORY_EMPLOYEE_FK,
        "job_id": HISTORY_JOB_FK,
        "department_id": HISTORY_DEPARTMENT_FK,
        "required": required("employee_id", "start_date", "end_date", "job_id"),
        "date_format": Check(
            "isnull(start_day) = isnull(start_date) AND isnull(end_day) = isnull(end_date)"
        ),
        "date_order": Check("end_day > start_day"),
        "primary_key": Unique(("employee_id", "start_day")),
    },
)

EMPLOYEE_CHANGES = TableSpec(
    "employee_changes",
    columns={
        "change_id": "bigint",
        "unit_id": "bigint",
        "op": "string",
        "changed_at": "timestamp_ntz",
        "employee_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "email": "string",
        "phone_number": "string",
        "hire_date": "date",
        "job_id": "string",
        "salary": "decimal(12,2)",
        "version": "smallint",
        "salary_delta": "decimal(12,2)",
        "read_only": "boolean",
    },
    required=("change_id", "unit_id", "op", "changed_at"),
)

# The end time and outcome ('commit' or 'rollback') of each unit of work. A unit without a row is still open.
UNIT_ENDINGS = TableSpec(
    "unit_endings",
    columns={"unit_id": "bigint", "ended_at": "timestamp_ntz", "ending": "string"},
    key=("unit_id",),
    required=("unit_id", "ended_at", "ending"),
)

STAFF_TABLES = (JOBS, LOCATIONS, DEPARTMENTS, EMPLOYEES, JOB_HISTORY)
