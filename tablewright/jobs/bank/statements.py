"""Reports on how balances would be affected if the funds check were skipped or subject to a race condition."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.model.bank import ACCOUNTS, TRANSFERS
from tablewright.operators import ledger
from tablewright.operators.serial_ledger import execute_serially
from tablewright.plans.lineage import materialize
from tablewright.sources.tables import read_table


@job
def account_statements(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each account's debits and credits with a running balance and an overdraft flag."""
    entries = ledger.compute_running_balances(
        *_read_accounts_and_valid_transfers(spark, input_dir)
    )
    statement = entries.select(
        "transfer_id", "side", "iban", "requested_at", "signed_amount", "balance_after"
    )
    return statement.withColumn("overdrawn", F.col("balance_after") < 0)


@job
def transfer_race_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find concurrent transfers from one account that would each pass a funds check but together overdraw it.

    They are all checked against the balance left by executing earlier transfers serially, skipping those with
    insufficient funds. Returns one row per transfer involved in a race condition.
    """
    accounts, transfers = _read_accounts_and_valid_transfers(spark, input_dir)
    return ledger.find_concurrent_overdrafts(
        accounts, execute_serially(accounts, transfers)
    )


def _read_accounts_and_valid_transfers(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    accounts = read_table(spark, input_dir, ACCOUNTS)
    validated = ledger.deduplicate_and_validate(
        accounts,
        read_table(spark, input_dir, TRANSFERS).select(*ledger.TRANSFER_COLUMNS),
    )
    return accounts, materialize(
        validated.where("is_valid").select(*ledger.TRANSFER_COLUMNS)
    )
