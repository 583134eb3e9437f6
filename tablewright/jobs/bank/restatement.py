"""Daily close and balance restatement with late-arriving transfers."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.jobs.bank.posting import (
    get_invalid_transfers,
    total_of,
    with_memos,
    write_balanced,
)
from tablewright.model.bank import ACCOUNTS, TRANSFERS
from tablewright.operators import ledger
from tablewright.plans.lineage import Snapshot, store
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import read_table


@job
def bank_late_restatement(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Book each transfer on its arrival date, and restate closed days as if no transfer had arrived late.

    Transfers arrive in id order. A transfer's value date is its request date, and its booking date is the latest value
    date seen so far. Transfers are not checked for sufficient funds.

    Each day is published as a version that reports its ``close_day`` and contains ``accounts`` (carried forward from
    the previous version), ``transfers_booked``, and ``transfers_late`` with its row count. Later runs with the same
    output directory book only new transfers. If any belong to the last closed day, a new version is published for that
    day and the earlier one is left unchanged. Every run then publishes ``balances_restated`` and ``transfers_invalid``
    under ``<output>/restatements``. Returns the published and restated balances per day and account.
    """
    output = VersionedOutput(spark, output_dir)
    initial_accounts = read_table(spark, input_dir, ACCOUNTS)
    raw_transfers = read_table(spark, input_dir, TRANSFERS)
    unbooked, accounts, last_closed = (
        raw_transfers.select(*ledger.TRANSFER_COLUMNS),
        initial_accounts,
        date.min,
    )
    if latest := output.latest():
        unbooked = unbooked.join(
            output.read_across("transfers_booked"), "transfer_id", "left_anti"
        )
        accounts, last_closed = latest.read("accounts"), date.fromisoformat(
            latest.report["close_day"]
        )

    validated = store(ledger.deduplicate_and_validate(initial_accounts, unbooked))
    valid = validated.where("is_valid").select(
        *ledger.TRANSFER_COLUMNS, F.to_date("requested_at").alias("value_day")
    )
    # Safe to collect: one row per calendar day.
    min_id_by_day = dict(valid.groupBy("value_day").agg(F.min("transfer_id")).collect())
    booked = valid.withColumn(
        "booking_day", _running_max_value_date(min_id_by_day, last_closed)
    )
    partitioned = Snapshot(booked, partition_by="booking_day").rows

    opening_total = total_of(initial_accounts)
    for day in sorted({max(day, last_closed) for day in min_id_by_day}):
        transfers = partitioned.where(F.col("booking_day") == day)
        late = transfers.where("value_day < booking_day")
        closing = ledger.post_transfers(accounts, transfers).select(*ACCOUNTS.columns)
        with output.drafting() as version:
            write_balanced(
                version,
                opening_total,
                closing,
                transfers_booked=transfers,
                transfers_late=late,
            )
            version.report.update(
                close_day=day.isoformat(),
                late_transfers=version.row_count("transfers_late"),
            )
        accounts = version.read("accounts")

    journal = output.read_across("transfers_booked")
    journal = booked if journal is None else journal
    value_days = sorted(
        row[0] for row in journal.select("value_day").distinct().collect()
    )
    restatement = {
        "balances_restated": _restate_balances(initial_accounts, journal, value_days),
        "transfers_invalid": get_invalid_transfers(
            with_memos(validated.where("NOT is_valid"), raw_transfers)
        ),
    }
    return (
        VersionedOutput(spark, f"{output.folder}/restatements")
        .publish(restatement)
        .read("balances_restated")
    )


def _running_max_value_date(
    min_id_by_day: Mapping[date, int], last_closed: date
) -> Column:
    """Return the running maximum value date. It only increases at a day's lowest id, so transfers need no sorting."""
    latest_first = sorted(min_id_by_day.items(), reverse=True)
    cases = (
        F.when(F.col("transfer_id") >= min_id, max(day, last_closed))
        for day, min_id in latest_first
    )
    return F.coalesce(*cases, F.lit(None).cast("date"))


def _restate_balances(
    accounts: DataFrame, journal: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Compute daily account balances: restated balances by value date and published balances by booking date."""
    legs = ledger.explode_legs(journal).withColumn(
        "once", F.expr("IF(side = 'debit' OR from_iban != to_iban, 1L, 0L)")
    )
    deltas = legs.selectExpr(
        "iban",
        """stack(2,
            value_day, 0L, signed_amount, once,
            booking_day, signed_amount, 0L, -once
        ) AS (close_day, published_balance, restated_balance, late_transfers)""",
    )
    date_spine = accounts.select(
        "*",
        F.posexplode(F.lit(list(days)).cast("array<date>")).alias("index", "close_day"),
    )
    opening = F.expr("IF(index = 0, balance, 0L)")
    metric_columns = deltas.columns[2:]
    grouped = deltas.union(
        date_spine.select("iban", "close_day", opening, opening, F.lit(0))
    ).groupBy("close_day", "iban")
    cumulative_window = Window.partitionBy("iban").orderBy("close_day")
    return grouped.agg(
        *(
            F.sum(F.sum(name)).over(cumulative_window).alias(name)
            for name in metric_columns
        )
    )
