"""Validate, authorize and post transfers between accounts. Output balances are 64-bit integers.

Accounts have ``iban`` and ``balance``. Transfers have at least ``TRANSFER_COLUMNS``, and are ordered by time, then id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.logic import is_true
from tablewright.operators.folds import MIN_TOTAL, compute_guarded_totals
from tablewright.operators.joins import bloom_semi_join
from tablewright.operators.ordering import OrderedGroups
from tablewright.plans.lineage import materialize, store
from tablewright.plans.skew import prepare_for_skew_join

TRANSFER_COLUMNS = ("transfer_id", "from_iban", "to_iban", "amount", "requested_at")
TRANSFER_ORDER = ("requested_at", "transfer_id")


class LedgerError(RuntimeError):
    """Raised when continuing the job would leave the ledger inconsistent."""


def deduplicate_and_validate(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Drop exact duplicate transfers and validate the rest."""
    return validate_transfers(accounts, transfers.distinct())


def validate_transfers(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add ``source_balance`` and ``is_valid``. A transfer is valid if it has a positive amount and known accounts."""
    sources = accounts.selectExpr(
        "iban AS from_iban", "CAST(balance AS bigint) AS source_balance"
    )
    destinations = accounts.selectExpr("iban AS to_iban", "true AS _destination_known")
    joined = transfers.join(sources, "from_iban", "left").join(
        destinations, "to_iban", "left"
    )
    is_valid = is_true(
        F.expr("amount > 0 AND source_balance IS NOT NULL AND _destination_known")
    )
    return joined.select(
        *transfers.columns, "source_balance", is_valid.alias("is_valid")
    )


def explode_legs(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into a 'debit' and a 'credit' leg, each with ``side``, ``iban`` and ``signed_amount``."""
    legs_sql = """stack(2,
        'debit', from_iban, -CAST(amount AS bigint),
        'credit', to_iban, CAST(amount AS bigint)
    ) AS (side, iban, signed_amount)"""
    return transfers.selectExpr("*", legs_sql)


def compute_turnover(transfers: DataFrame, accepted: Column | None = None) -> DataFrame:
    """Aggregate valid transfers per account. All transfers count as accepted unless ``accepted`` is given.

    ``debited`` and ``credited`` sum the accepted amounts, and ``sent`` and ``received`` count them. ``refused``
    counts the rejected outgoing transfers. ``last_activity`` is the time of the latest accepted transfer.
    """
    legs = explode_legs(
        transfers.withColumn("_accepted", F.lit(True) if accepted is None else accepted)
    )
    aggregates = {
        "debited": "sum(IF(_accepted AND side = 'debit', amount, 0))",
        "credited": "sum(IF(_accepted AND side = 'credit', amount, 0))",
        "sent": "count_if(_accepted AND side = 'debit')",
        "received": "count_if(_accepted AND side = 'credit')",
        "refused": "count_if(NOT _accepted AND side = 'debit')",
        "last_activity": "max(IF(_accepted, requested_at, NULL))",
    }
    return legs.groupBy("iban").agg(
        *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )


def post_transfers(
    accounts: DataFrame, transfers: DataFrame, accepted: Column | None = None
) -> DataFrame:
    """Return every account with its new ``balance`` and its turnover, which is 0 where ``is_involved`` is false."""
    joined = accounts.join(
        compute_turnover(transfers, accepted), "iban", "left"
    ).withColumn("is_involved", F.isnotnull("sent"))
    with_turnover = joined.fillna(
        0, ["debited", "credited", "sent", "received", "refused"]
    )
    return with_turnover.withColumn("balance", F.expr("balance - debited + credited"))


def total_balance() -> Column:
    """Return an aggregate that sums all balances. Posting transfers must leave this total unchanged."""
    return F.zeroifnull(F.sum(F.col("balance").cast("decimal(28,0)"))).alias(
        "total_balance"
    )


def compute_running_balances(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return both legs of each valid transfer with the running ``balance_after``. A debit precedes its own credit."""
    legs = (
        explode_legs(transfers)
        .drop("from_iban", "to_iban")
        .withColumn("_is_credit", F.col("side") == "credit")
    )
    opening_balances = _with_balance_before(
        accounts, legs, [*TRANSFER_ORDER, "_is_credit"], F.col("signed_amount")
    )
    closing_balances = opening_balances.withColumn(
        "balance_after", F.col("balance_before") + F.col("signed_amount")
    )
    return closing_balances.drop("_is_credit", "balance_before")


def find_concurrent_overdrafts(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Find transfers with the same source and timestamp that fit the balance individually but overdraw it together.

    ``transfers`` holds valid transfers with an ``accepted`` column. ``balance_before`` reflects all accepted transfers
    with earlier timestamps. ``requests`` and ``requested`` are the count and sum of the concurrent transfers.
    Self-transfers and transfers that exceed the balance on their own are excluded.
    """
    legs = explode_legs(transfers.where("from_iban != to_iban"))
    group_keys = ["iban", "requested_at"]
    debits = legs.where("side = 'debit'")
    # Running balances are needed only for accounts with concurrent debits.
    concurrent_keys = store(
        debits.groupBy(*group_keys).count().where("count > 1").select(*group_keys)
    )
    grouped_legs = bloom_semi_join(legs, concurrent_keys, ["iban"]).groupBy(*group_keys)
    net_changes = grouped_legs.agg(
        F.expr("sum(IF(accepted, signed_amount, 0)) AS _net"),
        F.expr("count_if(side = 'debit') AS _debits"),
    )
    opening_balances = _with_balance_before(
        accounts, materialize(net_changes), ["requested_at"], F.col("_net")
    ).where("_debits > 1")
    covered_debits = store(
        bloom_semi_join(debits, concurrent_keys, group_keys)
        .join(opening_balances, group_keys)
        .where("amount <= balance_before")
    )
    totals = covered_debits.groupBy(*group_keys).agg(
        F.count("*").alias("requests"), F.sum("amount").alias("requested")
    )
    overdrafts = covered_debits.join(
        prepare_for_skew_join(totals, group_keys), group_keys
    ).where("requested > balance_before")
    return overdrafts.select(
        "transfer_id", *group_keys, "amount", "balance_before", "requests", "requested"
    )


def authorize_transfers(transfers: DataFrame, at_most: int | None = None) -> DataFrame:
    """Process each source's valid transfers in order, accepting those that its remaining ``source_balance`` covers.

    Incoming funds cannot be spent. Returns the ``TRANSFER_COLUMNS`` with ``accepted`` and ``available_after``, the
    balance left after the decision. ``at_most`` is an upper bound on the number of transfers, if one is known.
    """
    projected = transfers.select(*TRANSFER_COLUMNS, "source_balance")
    groups = OrderedGroups.of(projected, ["from_iban"], TRANSFER_ORDER, at_most)
    amount = F.col("amount").cast("bigint")
    decisions = compute_guarded_totals(
        groups, F.col("source_balance"), -amount, refuse=(F.lit(MIN_TOTAL), amount - 1)
    )
    return decisions.withColumnRenamed("total_after", "available_after").drop(
        "source_balance"
    )


def _with_balance_before(
    accounts: DataFrame, entries: DataFrame, order_by: Sequence[str], delta: Column
) -> DataFrame:
    groups = OrderedGroups.of(entries, ["iban"], order_by).with_earlier(
        totals={"_moved": delta}
    )
    # Join before the skewed rows are unioned back in, so the non-skewed rows reuse their window's shuffle.
    with_opening_balance = groups.transform(
        lambda df: df.join(accounts.selectExpr("iban", "balance AS _opening"), "iban")
    )
    return (
        with_opening_balance.rows()
        .withColumn("balance_before", F.expr("_opening + _moved"))
        .drop("_opening", "_moved")
    )
