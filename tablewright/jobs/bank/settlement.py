"""Daily settlement of transfers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.jobs.bank.posting import (
    get_invalid_transfers,
    get_refused_transfers,
    total_of,
    write_balanced,
)
from tablewright.jobs.daily import DailyLogProcessor
from tablewright.model.bank import ACCOUNTS, TRANSFERS
from tablewright.operators import ledger
from tablewright.plans.lineage import Snapshot, materialize
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import literal_table, read_table

SETTLEMENT_COLUMNS = {
    "settlement_day": "date",
    "iban": "string",
    "debited": "bigint",
    "credited": "bigint",
    "refused": "bigint",
    "closing_balance": "bigint",
}


@job
def bank_daily_settlement(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    through: date | None = None,
) -> DataFrame:
    """Settle each calendar day's transfers as one batch with a funds check, up to the optional ``through`` date.

    Each day opens with the previous day's closing balances, so received funds become available the next day.
    Each day is published as its own version, labelled with the date: all ``accounts`` with their closing balance and
    daily debit and credit totals, ``transfers_refused`` and ``transfers_invalid``. Later runs with the same output
    directory resume at the first unsettled day. Late-arriving transfers for a settled day do not affect balances:
    they are published as ``transfers_late``, with their count, under ``<output>/late``.
    Returns one row per settled day and account involved.
    """
    output = VersionedOutput(spark, output_dir)
    latest_version = output.latest()
    accounts = (
        latest_version.read("accounts")
        if latest_version
        else read_table(spark, input_dir, ACCOUNTS)
    )
    processor = DailyLogProcessor(
        output,
        read_table(spark, input_dir, TRANSFERS),
        "transfer_id",
        "requested_at",
        through,
    )
    processor.publish_late_rows("transfers_late")
    snapshot = Snapshot(
        ledger.deduplicate_and_validate(accounts, processor.open_rows).drop(
            "source_balance"
        ),
        partition_by="day",
    )

    opening_total = total_of(accounts)
    for day in processor.open_days:
        transfers = snapshot.rows.where(F.col("day") == day)
        decisions, closing = _settle_day(
            accounts.select(*ACCOUNTS.columns), transfers, processor.rows_delivered(day)
        )
        with processor.closing(day) as version:
            write_balanced(
                version,
                opening_total,
                closing.withColumn("settlement_day", F.lit(day)),
                transfers_refused=get_refused_transfers(decisions, transfers),
                transfers_invalid=get_invalid_transfers(transfers),
                row_ids=transfers.select("transfer_id"),
            )
        accounts = version.read("accounts")

    if (history := output.read_across("accounts")) is None:
        return literal_table(spark, SETTLEMENT_COLUMNS, [])
    return (
        history.where("is_involved")
        .withColumnRenamed("balance", "closing_balance")
        .select(*SETTLEMENT_COLUMNS)
    )


def _settle_day(
    opening: DataFrame, transfers: DataFrame, transfer_count: int
) -> tuple[DataFrame, DataFrame]:
    """Settle one day's transfers and return the authorization decisions and the closing account balances."""
    source_balances = opening.selectExpr(
        "iban AS from_iban", "balance AS source_balance"
    )
    with_balances = transfers.where("is_valid").join(source_balances, "from_iban")
    decisions = materialize(
        ledger.authorize_transfers(with_balances, at_most=transfer_count)
    )
    closing = ledger.post_transfers(opening, decisions, accepted=F.col("accepted"))
    return decisions, closing.select(
        *ACCOUNTS.columns, "is_involved", "debited", "credited", "refused"
    )
