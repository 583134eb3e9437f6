"""Tests for bucketed tables: round trips, shuffle avoidance in merges, and bucket pruning in lookups."""

from collections.abc import Iterator
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablewright.jobs.changes.closing import staff_daily_close
from tablewright.jobs.changes.merging import employee_change_flush, employee_upsert
from tablewright.jobs.reports.search import employee_lookup_by_key
from tablewright.operators import joins
from tablewright.sources import buckets
from tablewright.sources.buckets import BucketSpec, prune_buckets
from tablewright.sources.output import VersionedOutput
from tests.support import to_multiset, make_change, employee

EMPLOYEE_ROWS = [employee(i, department_id=i % 3) for i in range(5_000)]
DAY_ONE_CHANGES = [
    make_change(1, "merge", 1, salary=7),
    make_change(2, "remove", 2),
    make_change(3, "merge", 9_000),
]
DAY_TWO_CHANGES = [
    make_change(25, "merge", 2),
    make_change(26, "raise", 1, salary_delta=5),
    make_change(27, "raise", -1, salary_delta=5),
]


def find_operators_before_joins(
    plan: dict, ancestors: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    """Yield the plan operators between each employees scan and its nearest downstream join."""
    if "Scan" in plan["nodeName"] and "department_id" in plan["metadata"].get(
        "ReadSchema", ""
    ):
        yield ancestors
    for child in plan["children"]:
        yield from find_operators_before_joins(
            child, () if "Join" in plan["nodeName"] else (*ancestors, plan["nodeName"])
        )


def assert_employees_not_shuffled(metrics, snapshot) -> None:
    operator_paths = [
        operators
        for plan in metrics.plans
        for operators in find_operators_before_joins(plan)
    ]
    assert operator_paths and not {"Exchange", "BroadcastExchange"} & set().union(
        *operator_paths
    )
    assert metrics.rows_shuffled < 100
    assert len(list(Path(snapshot.path("employees")).glob("*.parquet"))) == 2


def test_bucketed_table_is_plain_parquet_without_catalog_entry(spark, frame, tmp_path):
    rows = [(i or None, f"{i}") for i in range(200)]
    tables_before = spark.catalog.listTables()
    bucket_spec = BucketSpec(("odd key",), 4)
    output = VersionedOutput(spark, str(tmp_path / "it's 100% odd"))
    output.publish(
        {"t": bucket_spec.arrange(frame("`odd key` bigint, note string", rows))},
        {"t": bucket_spec},
    )
    snapshot = output.latest()
    assert (
        to_multiset(snapshot.read("t"))
        == to_multiset(pq.read_table(snapshot.path("t")))
        == to_multiset(rows)
    )
    assert snapshot.row_count("t") == 200 and len(snapshot.read("t").inputFiles()) == 4
    assert (
        BucketSpec.for_merging(snapshot.read("t"), spark.range(1), bucket_spec.key)
        == bucket_spec
    )
    assert spark.catalog.listTables() == tables_before


def test_bucketed_joins_handle_unsorted_and_empty_inputs(spark, output_dir, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = {"many": spark.range(300, 0, -1, 3), "none": spark.range(0)}
    snapshot = VersionedOutput(spark, output_dir).publish(
        tables, dict.fromkeys(tables, BucketSpec(("id",), 4))
    )
    assert snapshot.read("many").join(spark.range(0, 400, 2), "id").count() == 150
    assert (
        snapshot.read("many").join(snapshot.read("none"), "id", "full").count() == 300
    )
    assert snapshot.row_count("none") == 0


def test_bucket_count_increases_only_above_size_threshold(
    spark, output_dir, monkeypatch
):
    bucket_spec = BucketSpec(("id",), 3)
    bucketed_df = (
        VersionedOutput(spark, output_dir)
        .publish({"t": spark.range(10)}, {"t": bucket_spec})
        .read("t")
    )
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 80_000)
    assert (
        BucketSpec.for_merging(bucketed_df, spark.range(100_000), ["id"]) == bucket_spec
    )
    assert (
        BucketSpec.for_merging(bucketed_df, spark.range(1_000_000), ["id"]).count == 101
    )


def test_incremental_daily_close_shuffles_only_changes(
    spark, deliver, output_dir, recording
):
    input_dir = deliver(
        employees=EMPLOYEE_ROWS, employee_changes=DAY_ONE_CHANGES + DAY_TWO_CHANGES
    )
    staff_daily_close(spark, input_dir, output_dir, through=date(2024, 3, 4))
    with recording() as metrics:
        staff_daily_close(spark, input_dir, output_dir)
    snapshot = VersionedOutput(spark, output_dir).latest()
    assert_employees_not_shuffled(metrics, snapshot)
    assert not any(
        "Sort" in operators
        for plan in metrics.plans
        for operators in find_operators_before_joins(plan)
    )
    expected_salaries = dict.fromkeys([*range(5_000), 9_000], 1000) | {1: 12}
    assert to_multiset(
        snapshot.read("employees").select("employee_id", "salary")
    ) == to_multiset(expected_salaries.items())


def test_upsert_into_published_table_shuffles_only_changes(
    spark, deliver, output_dir, recording
):
    input_dir = deliver(employees=EMPLOYEE_ROWS, employee_changes=DAY_ONE_CHANGES)
    employee_upsert(spark, input_dir, output_dir)
    deliver(employee_changes=DAY_TWO_CHANGES)
    with recording() as metrics:
        upserted_df = employee_upsert(
            spark,
            [VersionedOutput(spark, output_dir).latest().folder, input_dir],
            output_dir,
        )
    assert_employees_not_shuffled(metrics, VersionedOutput(spark, output_dir).latest())
    assert to_multiset(upserted_df.drop("action")) == to_multiset(
        employee_upsert(spark, input_dir).drop("action")
    )


def test_incremental_flush_shuffles_only_change_log(
    spark, deliver, output_dir, recording
):
    input_dir = deliver(
        employees=EMPLOYEE_ROWS, employee_changes=DAY_ONE_CHANGES + DAY_TWO_CHANGES
    )
    employee_change_flush(spark, input_dir, output_dir, cutoff=3)
    with recording() as metrics:
        incremental_df = employee_change_flush(spark, input_dir, output_dir)
    assert_employees_not_shuffled(metrics, VersionedOutput(spark, output_dir).latest())
    assert to_multiset(incremental_df) == to_multiset(
        employee_change_flush(spark, input_dir)
    )


@pytest.mark.parametrize(
    "listed_keys, is_bucketed", [(1_000, True), (2, True), (2, False)]
)
def test_key_lookup_prunes_files_when_bucketed(
    spark,
    deliver,
    output_dir,
    recording,
    setting,
    monkeypatch,
    listed_keys,
    is_bucketed,
):
    monkeypatch.setattr(joins, "MOST_LISTED_KEYS", listed_keys)
    # Disable Parquet predicate pushdown so rows read reflects how many of the 32 files were scanned.
    setting("spark.sql.parquet.filterPushdown", False)
    input_dir = deliver(employees=EMPLOYEE_ROWS, employee_changes=DAY_ONE_CHANGES)
    bucket_spec = BucketSpec(("employee_id",), 32)
    employees_df = bucket_spec.arrange(
        spark.read.parquet(f"{input_dir}/employees.parquet")
    )
    snapshot = VersionedOutput(spark).publish(
        {"employees": employees_df}, {"employees": bucket_spec} if is_bucketed else None
    )
    matched_df = employee_lookup_by_key(spark, [snapshot.folder, input_dir], output_dir)
    with recording() as metrics:
        assert to_multiset(matched_df.select("employee_id")) == to_multiset(
            [(1,), (2,)]
        )
    assert (metrics.rows_read < len(EMPLOYEE_ROWS) * 4 / 32) == is_bucketed
    assert VersionedOutput(spark, output_dir).latest().read(
        "missing_keys"
    ).collect() == [(9_000,)]


def test_prunes_buckets_by_composite_key(spark, frame, output_dir, recording):
    schema = "`team.name` string, id int"
    bucket_spec = BucketSpec(("team.name", "id"), 64)
    rows = [(f"team {i % 7}" if i % 5 else None, i) for i in range(6_400)]
    bucketed_df = (
        VersionedOutput(spark, output_dir)
        .publish({"t": frame(schema, rows).coalesce(1)}, {"t": bucket_spec})
        .read("t")
    )
    keys_df = frame(schema, rows[:3] * 2 + [("nobody", -1)])
    pruned_df = prune_buckets(bucketed_df, keys_df)
    with recording() as metrics:
        assert set(rows[:3]) <= set(map(tuple, pruned_df.collect()))
    assert metrics.rows_read < len(rows) * 6 / 64
    assert prune_buckets(bucketed_df, keys_df.limit(0)).isEmpty()
    for incompatible_keys_df in (
        keys_df.drop("id"),
        keys_df.withColumn("id", keys_df.id.cast("bigint")),
    ):
        assert prune_buckets(bucketed_df, incompatible_keys_df) is bucketed_df
