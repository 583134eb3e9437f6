"""Streaming jobs for transfers. Every transfer id is kept in state, so duplicates are dropped however late they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.jobs.bank.posting import get_invalid_transfers
from tablewright.model.bank import ACCOUNTS, TRANSFERS
from tablewright.operators import ledger
from tablewright.operators.joins import union_all
from tablewright.plans.lineage import materialize
from tablewright.plans.skew import prepare_for_skew_join
from tablewright.sources.output import StagedVersion, VersionedOutput
from tablewright.sources.tables import literal_table, read_table, stream_table
from tablewright.streaming.live_table import LiveTable
from tablewright.streaming.runner import run_available_now

DECISION_COLUMNS = {
    "transfer_id": "bigint",
    "from_iban": "string",
    "amount": "int",
    "is_valid": "boolean",
    "accepted": "boolean",
}


@job
def stream_account_balances(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None
) -> DataFrame:
    """Maintain account balances by posting each valid transfer once, without checking for sufficient funds.

    Each batch publishes its ``transfers``, its ``transfers_invalid`` and its updates to ``balances``.
    Returns the current balances.
    """
    output = VersionedOutput(spark, output_dir)
    accounts = read_table(spark, input_dir, ACCOUNTS)
    opening_balances = accounts.selectExpr(
        "iban",
        "CAST(balance AS bigint)",
        "0L AS sent",
        "0L AS received",
        "CAST(NULL AS timestamp_ntz) AS last_activity",
    )
    balances = LiveTable(output, "balances", opening_balances, _sum_movements)

    def post_batch(batch_df: DataFrame, version: StagedVersion) -> None:
        version.write(transfers=batch_df)
        validated = materialize(
            ledger.validate_transfers(accounts, version.read("transfers"))
        )
        deltas = ledger.compute_turnover(validated.where("is_valid")).withColumn(
            "balance", F.expr("credited - debited")
        )
        balances.update(
            version,
            deltas.select(*opening_balances.columns),
            transfers_invalid=get_invalid_transfers(validated),
        )

    run_available_now(
        _read_deduplicated_transfers(spark, input_dir, files_per_batch),
        output,
        post_batch,
    )
    return balances.read()


@job
def stream_transfer_authorization(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None
) -> DataFrame:
    """Authorize each valid transfer on arrival if its source account has sufficient funds, excluding incoming credits.

    Within a batch, transfers are processed in timestamp order. Each batch publishes its ``transfers``, its ``decisions``
    and its updates to ``available`` atomically, so a decision and its debit are always committed together.
    Returns all decisions so far.
    """
    output = VersionedOutput(spark, output_dir)
    opening_balances = read_table(spark, input_dir, ACCOUNTS).selectExpr(
        "iban", "CAST(balance AS bigint)"
    )
    available = LiveTable(output, "available", opening_balances, _sum_balances)

    def authorize_batch(batch_df: DataFrame, version: StagedVersion) -> None:
        version.write(transfers=batch_df)
        transfers = version.read("transfers").select(*ledger.TRANSFER_COLUMNS)
        validated = materialize(
            ledger.validate_transfers(
                prepare_for_skew_join(available.read(), ["iban"]), transfers
            )
        )
        invalid = validated.where("NOT is_valid").withColumn("accepted", F.lit(False))
        valid_decisions = ledger.authorize_transfers(
            validated.where("is_valid"), at_most=version.row_count("transfers")
        )
        decisions = union_all(
            [valid_decisions.withColumn("is_valid", F.lit(True)), invalid]
        )
        version.write(decisions=decisions.select(*DECISION_COLUMNS))
        accepted = version.read("decisions").where("accepted")
        available.update(
            version,
            accepted.selectExpr(
                "from_iban AS iban", "-CAST(amount AS bigint) AS balance"
            ),
        )

    run_available_now(
        _read_deduplicated_transfers(spark, input_dir, files_per_batch),
        output,
        authorize_batch,
    )
    decisions = output.read_across("decisions")
    return (
        literal_table(spark, DECISION_COLUMNS, []) if decisions is None else decisions
    )


def _read_deduplicated_transfers(
    spark: SparkSession, input_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream transfers deduplicated by id. Rows that share an id are identical, so the state holds only the id."""
    return stream_table(spark, input_dir, TRANSFERS, files_per_batch).dropDuplicates(
        ["transfer_id"]
    )


def _sum_movements(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("balance", "sent", "received")]
    return rows.groupBy("iban").agg(
        *sums, F.max("last_activity").alias("last_activity")
    )


def _sum_balances(rows: DataFrame) -> DataFrame:
    return rows.groupBy("iban").agg(F.sum("balance").alias("balance"))
