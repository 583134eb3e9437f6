"""Jobs that derive employee history and transaction concurrency audits from the change log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.money import exact_ratio
from tablewright.jobs import job
from tablewright.jobs.changes.log import (
    COMMIT,
    MERGE,
    PERSIST,
    RAISE,
    REMOVE,
    ROLLBACK,
    ROW_OPS,
    read_changes,
    read_editable_employees,
)
from tablewright.model.staff import EMPLOYEE_CHANGES, EMPLOYEES, UNIT_ENDINGS
from tablewright.operators.conflicts import find_lost_updates
from tablewright.operators.cycles import strongly_connected_components
from tablewright.operators.joins import union_all
from tablewright.operators.locks import find_blocked_requests
from tablewright.operators.ordering import OrderedGroups
from tablewright.operators.periods import compute_daily_totals, build_state_periods
from tablewright.plans.lineage import store
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import read_table

DIRTY = "read_uncommitted"
CLEAN = "read_committed"


@job
def employee_state_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each employee's job and salary from the base table and the change log.

    Changes are ordered by timestamp, then id. The initial state has no start time, and the current one no end time.
    Publishes and returns ``employee_history``.
    """
    tracked_columns = ["employee_id", "job_id", "salary"]
    initial_rows = read_editable_employees(spark, input_dir).select(
        *tracked_columns, F.lit(PERSIST).alias("op")
    )
    changes = read_changes(spark, input_dir, *ROW_OPS).where("employee_id IS NOT NULL")
    events = union_all(
        [
            initial_rows,
            changes.select(*tracked_columns, "op", "changed_at", "change_id"),
        ]
    )
    state = F.when(F.col("op") != REMOVE, F.struct("job_id", "salary"))
    history = build_state_periods(
        events, EMPLOYEES.key, state, "changed_at", "change_id"
    )
    return (
        VersionedOutput(spark, output_dir)
        .publish({"employee_history": history})
        .read("employee_history")
    )


@job
def lost_update_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find updates that overwrite what another transaction wrote to the same employee while their own was open.

    A transaction starts at its earliest change of any kind.
    """
    change_log = read_table(spark, input_dir, EMPLOYEE_CHANGES)
    transaction_starts = change_log.groupBy("unit_id").agg(
        F.min("changed_at").alias("changed_at")
    )
    updates = read_changes(spark, input_dir, MERGE).where("employee_id IS NOT NULL")
    writes = updates.select(
        "change_id", "unit_id", "employee_id", "changed_at"
    ).distinct()
    return find_lost_updates(
        writes, transaction_starts, EMPLOYEES.key, "unit_id", "changed_at"
    ).drop("changed_at")


@job
def lock_contention_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the changes that row locks would have blocked if each transaction had held its locks until it ended.

    A read-only change requests a shared lock on its employee; any other requests an exclusive lock. Logged timestamps
    are used as is, so waits do not delay later changes. Returns each blocked change with the number of blocking
    transactions, the blocker that ends last, and the wait in whole seconds, which is null if that blocker never ends.
    """
    changes = read_table(spark, input_dir, EMPLOYEE_CHANGES).where(
        "employee_id IS NOT NULL"
    )
    lock_requests = changes.selectExpr(
        "employee_id",
        "unit_id",
        "changed_at AS at",
        "change_id AS sequence",
        "read_only IS NOT TRUE AS is_exclusive",
    )
    transaction_ends = read_table(spark, input_dir, UNIT_ENDINGS).drop("ending")
    return find_blocked_requests(
        store(lock_requests.distinct()), transaction_ends, EMPLOYEES.key
    ).selectExpr(
        "sequence AS change_id",
        "unit_id",
        "employee_id",
        "IF(is_exclusive, 'exclusive', 'shared') AS lock_mode",
        "blockers",
        "last_blocker_id",
        "bigint(blocked_until - at) AS wait_seconds",
    )


@job
def dirty_read_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the headcount and average salary that a report would read at the end of each day, by isolation level.

    Both levels use each employee's visible change with the highest id; they differ only in what is visible. Under
    'read_uncommitted' a change is visible from when it is made until its transaction is rolled back, if ever. Under
    'read_committed' it is visible once its transaction commits. A transaction ends no earlier than its last change, and
    one with no commit or rollback stays open. Both levels cover every day from the first change to the last change or
    transaction end, and they agree on days when ``open_units`` is zero.
    """
    time_bounds = [
        F.min("changed_at").alias("first"),
        F.max("changed_at").alias("last"),
    ]
    transaction_spans = (
        read_table(spark, input_dir, EMPLOYEE_CHANGES)
        .groupBy("unit_id")
        .agg(*time_bounds)
    )
    transactions = store(
        transaction_spans.join(
            read_table(spark, input_dir, UNIT_ENDINGS), "unit_id", "left"
        ).selectExpr(
            "unit_id",
            "ending",
            "date(first) AS opened",
            "date(greatest(last, ended_at)) AS last_day",
        )
    )
    changes = (
        read_changes(spark, input_dir, *ROW_OPS)
        .where("employee_id IS NOT NULL")
        .join(transactions, "unit_id")
    )
    initial_rows = read_editable_employees(spark, input_dir).select(
        "employee_id", "salary", F.lit(COMMIT).alias("ending")
    )
    writes = union_all([initial_rows, changes]).selectExpr(
        f"""stack(2,
            '{DIRTY}', true, date(changed_at), IF(ending = '{ROLLBACK}', last_day, NULL),
            '{CLEAN}', ending = '{COMMIT}', last_day, NULL
        ) AS (isolation, is_seen, shown, hidden)""",
        "employee_id",
        "change_id",
        f"IF(op = '{REMOVE}', 0, 1) AS headcount",
        f"IF(op = '{REMOVE}' OR salary IS NULL, 0, 1) AS earners",
        f"IF(op = '{REMOVE}', NULL, salary) AS payroll",
    )
    days = store(_count_open_transactions_by_day(transactions))
    measures = ["headcount", "earners", "payroll"]
    totals = compute_daily_totals(
        writes.where("is_seen"),
        days.drop("open_units"),
        EMPLOYEES.key,
        "change_id",
        measures,
    )
    avg_salary = exact_ratio(F.col("payroll"), F.col("earners")).alias("avg_salary")
    return totals.join(days, ["isolation", "day"]).select(
        "isolation", "day", "headcount", avg_salary, "open_units"
    )


@job
def unit_serializability_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check committed transactions for conflict serializability, and group those that form precedence cycles.

    A transaction precedes another if it wrote some employee before the other did. Each strongly connected component of
    the precedence graph forms a group, identified by its lowest id; a transaction alone in its group is ``serializable``.
    ``follows`` counts the other transactions that wrote an employee immediately before this one did.
    """
    committed = read_table(spark, input_dir, UNIT_ENDINGS).where(
        F.col("ending") == COMMIT
    )
    changes = read_changes(spark, input_dir, *ROW_OPS, RAISE).where(
        "employee_id IS NOT NULL"
    )
    writes = store(
        changes.select("unit_id", "employee_id", "change_id").join(
            committed, "unit_id", "left_semi"
        )
    )
    # Edges between consecutive writes are enough, since they transitively connect any two writes to an employee.
    ordered_writes = OrderedGroups.of(
        writes, EMPLOYEES.key, ["change_id"]
    ).with_earlier(nearest={"before": F.col("unit_id")})
    write_pairs = ordered_writes.rows().selectExpr(
        "nullif(before, unit_id) AS from_id", "unit_id AS to_id", "change_id"
    )
    edges = store(
        write_pairs.groupBy("from_id", "to_id").agg(
            F.min("change_id").alias("change_id")
        )
    )

    in_degrees = edges.groupBy(F.col("to_id").alias("id")).agg(
        F.count("from_id").alias("follows")
    )
    return in_degrees.join(
        strongly_connected_components(edges.dropna(), order="change_id"), "id", "left"
    ).selectExpr(
        "id AS unit_id",
        "follows",
        "coalesce(lowest_id, id) AS group_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(size, 1) = 1 AS serializable",
    )


def _count_open_transactions_by_day(transactions: DataFrame) -> DataFrame:
    """Count the transactions open at the end of each day of the log, with one row per day and isolation level."""
    has_ended = F.col("ending").isin(COMMIT, ROLLBACK)
    deltas = [
        transactions.selectExpr("opened AS day", "1 AS step"),
        transactions.where(has_ended).selectExpr("last_day AS day", "-1 AS step"),
        transactions.selectExpr(
            "explode(sequence(min(opened), max(last_day))) AS day", "0 AS step"
        ),
    ]
    daily_deltas = union_all(deltas).groupBy("day").agg(F.sum("step").alias("step"))
    deltas_by_level = daily_deltas.withColumn(
        "isolation", F.explode(F.lit([DIRTY, CLEAN]))
    )
    cumulative_window = Window.partitionBy("isolation").orderBy("day")
    return deltas_by_level.select(
        "isolation", "day", F.sum("step").over(cumulative_window).alias("open_units")
    )
