"""Helpers for building test data and comparing results. All names, addresses and accounts in the tests are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

START = datetime(2024, 3, 4)


@dataclass
class EventLogMetrics:
    """Metrics computed from a segment of the Spark event log."""

    events: list[dict] = field(default_factory=list)

    @property
    def rows_read(self) -> int:
        return sum(task["Input Metrics"]["Records Read"] for task in self._tasks)

    @property
    def rows_shuffled(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in self._tasks
        )

    @property
    def bytes_shuffled(self) -> int:
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in self._tasks
        )

    @property
    def plans(self) -> list[dict]:
        """The final physical plan of each query execution."""
        plan_events = (event for event in self.events if "sparkPlanInfo" in event)
        return list(
            {
                event["executionId"]: event["sparkPlanInfo"] for event in plan_events
            }.values()
        )

    @property
    def most_rows_of_a_step(self) -> int:
        stages = (
            event["Stage Info"]
            for event in self.events
            if event["Event"] == "SparkListenerStageCompleted"
        )
        metrics = (metric for stage in stages for metric in stage["Accumulables"])
        return max(
            int(metric["Value"])
            for metric in metrics
            if metric["Name"] == "number of output rows"
        )

    @property
    def _tasks(self) -> list[dict]:
        return [
            event["Task Metrics"] for event in self.events if "Task Metrics" in event
        ]


def arrow_table(schema: str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become null; decimals may be strings or integers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            dict(row)
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    for name in (
        column.name for column in arrow_schema if pa.types.is_decimal(column.type)
    ):
        for record in records:
            record[name] = None if record.get(name) is None else Decimal(record[name])
    return pa.Table.from_pylist(records, arrow_schema)


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison, rounding floats to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def employee(employee_id: int | None, **values) -> dict:
    defaults = {
        "last_name": "Doe",
        "email": f"doe{employee_id}",
        "hire_date": date(2020, 1, 1),
        "job_id": "SW_DEV",
        "salary": 1000,
        "version": 0,
    }
    return defaults | {"employee_id": employee_id} | values


def make_change(change_id: int, op: str, employee_id: int | None, **values) -> dict:
    metadata = {
        "change_id": change_id,
        "unit_id": change_id,
        "op": op,
        "changed_at": START + timedelta(hours=change_id),
    }
    return employee(employee_id) | metadata | values


def make_transfer(
    transfer_id: int,
    source: str | None,
    destination: str | None,
    amount: int | None,
    hour: int = 0,
) -> tuple:
    return transfer_id, source, destination, amount, START + timedelta(hours=hour), None


def random_bank_data(
    seed: int, size: int = 300, num_hours: int = 72
) -> tuple[list, list]:
    """Generate accounts and transfers with a hot account, timestamp ties, duplicates and every kind of invalid transfer."""
    rng = random.Random(seed)
    accounts = [(f"A{i}", "Doe", rng.choice([-20, 0, 5, 40, 150])) for i in range(14)]
    accounts += [("BUSY", "Roe", 700), ("FULL", "Roe", 2**31 - 1), ("IDLE", "Roe", 3)]
    ibans = (
        [iban for iban, _, _ in accounts[:-1]] + ["BUSY"] * 8 + [None, "busy", "A1 "]
    )
    amounts = [*range(1, 40), None, 0, -5, 2**31 - 1]
    transfers = [
        make_transfer(
            2**40 + i,
            rng.choice(ibans),
            rng.choice(ibans),
            rng.choice(amounts),
            rng.randrange(num_hours),
        )
        for i in range(size)
    ]
    return accounts, transfers + rng.sample(transfers, size // 10)


def sorted_valid_transfers(accounts: list, transfers: list) -> list[tuple]:
    known_ibans = {iban for iban, _, _ in accounts}
    valid_transfers = {
        row
        for row in transfers
        if row[1] in known_ibans and row[2] in known_ibans and (row[3] or 0) > 0
    }
    return sorted(valid_transfers, key=lambda row: (row[4], row[0]))


def generate_social_network(
    seed: int, size: int = 60, links: int = 120
) -> tuple[list, list]:
    """Generate students and links with a high-degree node, duplicate rows and ids, nulls, unknown ids and self-loops."""
    rng = random.Random(seed)
    students = [
        (student_id, rng.choice(["Ann", "Bo", None]), rng.choice([9, 10, 11, None]))
        for student_id in range(size)
    ]
    students += [students[3], (4, "Other", 12), (None, "Nobody", 9)]
    ids = [*range(size - 5), *[0] * (size // 5), None, size + 1]
    edges = [
        (rng.choice(ids), rng.choice(ids), rng.choice(["friend", "friend", "like"]))
        for _ in range(links)
    ]
    return students, [
        *edges,
        *edges[:10],
        (7, 7, "friend"),
        (8, 8, "like"),
        (1, 2, "FRIEND"),
        (2, 3, None),
    ]


def build_friend_sets(students: list, links: list) -> dict[int, set[int]]:
    friends = {row[0]: set() for row in students if row[0] is not None}
    for src, dst, link_type in links:
        if link_type == "friend" and src != dst and src in friends and dst in friends:
            friends[src].add(dst)
            friends[dst].add(src)
    return friends
