"""Tests for streaming jobs with multi-file input, out-of-order and duplicate records, and restarts."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tablewright.sources import files
from tablewright.sources.output import VersionedOutput
from tablewright.streaming.employees import stream_employee_changes
from tablewright.streaming.live_table import LiveTable
from tablewright.streaming.students import stream_movie_averages, stream_mutual_likes
from tablewright.streaming.transfers import (
    stream_account_balances,
    stream_transfer_authorization,
)
from tests.support import (
    to_multiset,
    make_change,
    employee,
    random_bank_data,
    make_transfer,
    sorted_valid_transfers,
)


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_batch_is_applied_exactly_once_after_failure(
    spark, deliver, output_dir, monkeypatch, published
):
    first_transfer = make_transfer(1, "A", "B", 30, hour=900)
    late_transfer = make_transfer(2, "B", "B", 5)
    input_dir = deliver(
        accounts=[("A", "Doe", 10), ("B", "Roe", 0), ("C", "Poe", 1)],
        transfers=[first_transfer],
    )
    original_create_text = files.create_text

    def failing_create_text(*args, **kwargs):
        if published:
            original_create_text(*args, **kwargs)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "create_text", failing_create_text)
        stream_account_balances(spark, input_dir, output_dir)

    deliver(
        transfers=[first_transfer, late_transfer, make_transfer(3, "A", "nowhere", 1)]
    )
    balances_df = stream_account_balances(spark, input_dir, output_dir)
    assert to_multiset(balances_df) == to_multiset(
        [
            ("A", -20, 1, 0, first_transfer[4]),
            ("B", 30, 1, 2, first_transfer[4]),
            ("C", 1, 0, 0, None),
        ]
    )
    assert (
        VersionedOutput(spark, output_dir).read_across("transfers_invalid").count() == 1
    )
    state_df = spark.read.format("statestore").load(f"{output_dir}/progress")
    assert (
        state_df.select("key.*").columns == ["transfer_id"]
        and "memo" not in state_df.schema.simpleString()
    )


def test_authorization_preserves_balances_and_decisions_across_runs(
    spark, deliver, output_dir
):
    accounts, transfers = random_bank_data(seed=3)
    available_balances, accepted_ids, seen = (
        {iban: balance for iban, _, balance in accounts},
        set(),
        set(),
    )
    input_dir = deliver(accounts=accounts)
    for batch in (transfers[:100], transfers[80:]):
        for transfer_id, source_iban, _, amount, *_ in sorted_valid_transfers(
            accounts, list(set(batch) - seen)
        ):
            if available_balances[source_iban] >= amount:
                available_balances[source_iban] -= amount
                accepted_ids.add(transfer_id)
        seen |= set(batch)
        valid_transfers = set(sorted_valid_transfers(accounts, list(seen)))

        deliver(transfers=batch)
        decisions_df = stream_transfer_authorization(spark, input_dir, output_dir)
        assert to_multiset(decisions_df) == to_multiset(
            (row[0], row[1], row[3], row in valid_transfers, row[0] in accepted_ids)
            for row in seen
        )


def test_late_change_does_not_overwrite_newer_change(spark, deliver, output_dir):
    newer_changes = [
        make_change(5, "remove", 1),
        make_change(6, "merge", 2, last_name=None),
        make_change(7, "MERGE", 3),
    ]
    input_dir = deliver(
        employees=[employee(1), employee(2), employee(3)],
        employee_changes=newer_changes,
    )
    stream_employee_changes(spark, input_dir, output_dir)
    deliver(
        employee_changes=[
            make_change(2, "merge", 1),
            make_change(3, "remove", 2),
            make_change(4, "persist", None),
        ]
    )
    deliver(employee_changes=[*newer_changes, make_change(1, "persist", 4)])

    employees_df = stream_employee_changes(
        spark, input_dir, output_dir, files_per_batch=1
    )
    expected = [(2, None, 6), (3, "Doe", None), (4, "Doe", 1)]
    assert to_multiset(
        employees_df.select("employee_id", "last_name", "last_change_id")
    ) == to_multiset(expected)
    assert len(VersionedOutput(spark, output_dir).labels()) == 3


def test_ratings_from_previous_runs_are_counted_once(spark, deliver, output_dir):
    rating_date = date(2024, 5, 1)
    input_dir = deliver(
        ratings=[
            (1, 7, 5, rating_date),
            (1, 7, 5, rating_date),
            (2, 8, None, None),
            (3, None, 1, rating_date),
        ]
    )
    stream_movie_averages(spark, input_dir, output_dir)
    deliver(ratings=[(None, 7, -1, date(2015, 1, 1))])
    assert to_multiset(
        stream_movie_averages(spark, input_dir, output_dir)
    ) == to_multiset([(7, 3, 3.0, rating_date), (8, 1, None, None)])


def test_pair_is_emitted_once_when_like_becomes_mutual(spark, deliver, output_dir):
    initial_links = [
        (1, 2, "like"),
        (2, 1, "like"),
        (4, 3, "like"),
        (5, 6, "like"),
        (7, 7, "like"),
        (None, 1, "like"),
    ]
    input_dir = deliver(student_links=initial_links)
    assert to_multiset(
        stream_mutual_likes(spark, input_dir, output_dir)
    ) == to_multiset([(1, 2)])
    deliver(student_links=[*initial_links, (3, 4, "like"), (6, 5, "friend")])
    assert to_multiset(
        stream_mutual_likes(spark, input_dir, output_dir)
    ) == to_multiset([(1, 2), (3, 4)])


def test_live_table_appends_deltas_between_periodic_compactions(
    spark, frame, output_dir
):
    output = VersionedOutput(spark, output_dir)
    schema = "key int, total bigint"
    initial_df = frame(schema, [(key, 0) for key in range(5)])
    table = LiveTable(
        output,
        "t",
        initial_df,
        lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
        2,
    )
    for amount in (1, 10, 100, 1000):
        with output.drafting() as version:
            table.update(version, frame(schema, [(0, amount)]))
    assert [output.edition(label).row_count("t") for label in output.labels()] == [
        5,
        1,
        5,
        1,
    ]
    assert to_multiset(table.read()) == to_multiset(
        [(0, 1111), *((key, 0) for key in range(1, 5))]
    )
