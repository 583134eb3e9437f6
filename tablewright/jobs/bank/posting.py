"""Jobs that process all transfers in a single batch."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.logic import first_matching_label
from tablewright.jobs import job
from tablewright.model.bank import ACCOUNTS, TRANSFERS
from tablewright.operators import ledger
from tablewright.operators.joins import union_all
from tablewright.operators.serial_ledger import execute_serially
from tablewright.plans.concurrency import run_concurrently, meanwhile
from tablewright.plans.lineage import Snapshot, materialize
from tablewright.sources.output import StagedVersion, VersionedOutput
from tablewright.sources.tables import read_table

# Maximum number of transfer ids to broadcast (8 MB). Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000


@job
def bank_post_transfers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Post every valid transfer without checking for sufficient funds.

    Publishes ``accounts`` and ``transfers_invalid``. Returns each account's total debits, credits and closing balance.
    """
    batch = _TransferBatch(spark, input_dir)
    with batch.publishing(VersionedOutput(spark, output_dir)) as write:
        posted = materialize(ledger.post_transfers(batch.accounts, batch.valid))
        write(posted)
    return posted.selectExpr(
        "iban", "debited", "credited", "balance AS closing_balance"
    )


@job
def bank_guarded_batch(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Authorize transfers in order against the remaining opening balance of their source account.

    Funds received in a batch cannot be spent in the same batch. Publishes ``accounts``, ``transfers_refused`` and
    ``transfers_invalid``. Returns each transfer's status and the remaining available balance of its source account.
    """
    batch = _TransferBatch(spark, input_dir)
    with batch.publishing(VersionedOutput(spark, output_dir)) as write:
        decisions = Snapshot(
            ledger.authorize_transfers(batch.valid, at_most=batch.size),
            refused=F.count_if(~F.col("accepted")),
        )
        refused = get_refused_transfers(
            decisions.rows, batch.delivered, decisions.measures["refused"]
        )
        write(
            ledger.post_transfers(batch.accounts, decisions.rows.where("accepted")),
            transfers_refused=refused,
        )
    status = first_matching_label(
        {"invalid": F.isnull("accepted"), "accepted": F.col("accepted")}, "refused"
    )
    outcomes = union_all([decisions.rows, batch.screened.where("NOT is_valid")])
    return outcomes.select("transfer_id", status.alias("status"), "available_after")


@job
def bank_serial_transfers(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Execute transfers with serial semantics, accepting each only if its source has sufficient funds at that point.

    Received funds are available immediately. Publishes ``accounts``, ``transfer_outcomes`` and ``transfers_invalid``.
    Returns each account's closing balance and its accepted and refused transfer counts.
    """
    batch = _TransferBatch(spark, input_dir)
    with batch.publishing(VersionedOutput(spark, output_dir)) as write:
        decisions = execute_serially(
            batch.accounts, batch.valid.select(*ledger.TRANSFER_COLUMNS)
        )
        posted = materialize(
            ledger.post_transfers(batch.accounts, decisions, accepted=F.col("accepted"))
        )
        write(posted, transfer_outcomes=decisions)
    return posted.selectExpr(
        "iban", "balance AS closing_balance", "sent AS accepted", "refused"
    )


def total_of(accounts: DataFrame) -> int:
    return int(accounts.agg(ledger.total_balance()).first()[0])


def write_balanced(
    version: StagedVersion,
    opening_total: int,
    accounts: DataFrame,
    **other_tables: DataFrame,
) -> None:
    """Write ``accounts`` and other tables, failing the staged version if the total balance has changed."""
    observation = Observation()
    version.write(
        accounts=accounts.observe(observation, ledger.total_balance()), **other_tables
    )
    if (closing_total := observation.get["total_balance"]) != opening_total:
        raise ledger.LedgerError(
            f"The balances total {closing_total} after posting, but {opening_total} before"
        )
    version.report["total_balance"] = opening_total


def get_invalid_transfers(validated: DataFrame) -> DataFrame:
    return validated.where("NOT is_valid").select(*TRANSFERS.columns)


def get_refused_transfers(
    decisions: DataFrame, raw_transfers: DataFrame, row_count: int | None = None
) -> DataFrame:
    refused = with_memos(decisions.where("NOT accepted"), raw_transfers, row_count)
    return refused.select(
        *TRANSFERS.columns, F.col("available_after").alias("available")
    )


def with_memos(
    transfers: DataFrame, raw_transfers: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Join memos back onto transfers that are published with all columns. Memos are not needed for processing.

    If ``row_count`` is known and small, the ids are broadcast so that unrelated memos are never shuffled.
    """
    ids = transfers.select("transfer_id")
    ids = (
        F.broadcast(ids)
        if row_count is not None and row_count <= MAX_BROADCAST_IDS
        else ids
    )
    memos = (
        raw_transfers.where("memo IS NOT NULL")
        .select("transfer_id", "memo")
        .join(ids, "transfer_id", "left_semi")
    )
    return transfers.join(memos.distinct(), "transfer_id", "left")


class _TransferBatch:
    """Accounts, raw transfers (``delivered``), and deduplicated, validated transfers without memos (``screened``)."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.accounts = read_table(spark, input_dir, ACCOUNTS)
        self.delivered = read_table(spark, input_dir, TRANSFERS)
        validated = ledger.deduplicate_and_validate(
            self.accounts, self.delivered.select(*ledger.TRANSFER_COLUMNS)
        )
        counts = {
            "valid": F.count_if("is_valid"),
            "invalid": F.count_if(~F.col("is_valid")),
        }
        tasks = [
            partial(Snapshot, validated, **counts),
            partial(total_of, self.accounts),
        ]
        snapshot, self._total = run_concurrently(spark, tasks)
        self.screened = snapshot.rows
        self.valid = snapshot.rows.where("is_valid")
        self.size = snapshot.measures["valid"]
        self._invalid = snapshot.measures["invalid"]

    @contextmanager
    def publishing(self, output: VersionedOutput) -> Iterator[Callable]:
        """Write invalid transfers concurrently with the ``with`` block. Yield a function that writes posted results."""

        def write_invalid() -> None:
            invalid = with_memos(
                self.screened.where("NOT is_valid"), self.delivered, self._invalid
            )
            version.write(transfers_invalid=get_invalid_transfers(invalid))

        def write_posted(posted: DataFrame, **tables: DataFrame) -> None:
            write_balanced(
                version, self._total, posted.select(*ACCOUNTS.columns), **tables
            )

        with output.drafting() as version, meanwhile(
            self.accounts.sparkSession, write_invalid
        ):
            yield write_posted
