"""Accept or reject transfers with serial semantics, so that received funds are available to the very next transfer.

Each decision depends only on earlier ones, so any self-consistent set of decisions equals the serial result. This
fixed point is found by assuming that every transfer is accepted and iterating in parallel. There are two strategies:

* By account. Replay each account's full history with the credits currently assumed to be accepted. Only receivers of
  changed decisions need another pass, so this converges quickly unless the same funds move along a long chain.
* By period. Replay each period (a range of the transfer order) from its estimated opening balances. Every pass
  finalizes at least one more period, regardless of the data.

The first strategy is almost always enough. If it has not converged after a fixed number of passes, only unsettled
transfers are processed further. An account whose balance covers all its debits propagates no uncertainty, so the
remaining accounts form independent connected components (groups). Groups unaffected by the last pass's changes are
final, as is everything before the earliest such change. Of the remaining groups, small ones are replayed in a single
pass and only large ones are processed by period.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.components import connected_components
from tablewright.operators.folds import MIN_TOTAL, compute_guarded_totals
from tablewright.operators.graph import to_simple_edges
from tablewright.operators.joins import (
    flag_matching_with_bloom,
    semi_join,
    anti_join,
    bloom_semi_join,
    union_all,
)
from tablewright.operators.ledger import (
    TRANSFER_COLUMNS,
    TRANSFER_ORDER,
    explode_legs,
    post_transfers,
)
from tablewright.operators.ordering import OrderedGroups, preceding_rows_window
from tablewright.plans.lineage import Snapshot, store, temporary_snapshots
from tablewright.plans.skew import prepare_for_skew_join, get_max_task_rows

MAX_PASSES_BY_ACCOUNT = 16
# A period must fit in one task's memory. This caps its size as a multiple of the normal per-task row limit.
MAX_TASKS_PER_PERIOD = 20


def execute_serially(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Add an ``accepted`` column to valid transfers, true if the source account has sufficient funds at that point."""
    at_risk = store(_find_accounts_at_risk(accounts, transfers))
    estimates = _estimate_rejections_by_account(at_risk, transfers)
    flagged = flag_matching_with_bloom(
        transfers, estimates.rows.where("refused"), ["transfer_id"], "_refused"
    )
    tentative = flagged.withColumn("accepted", ~F.col("_refused")).drop("_refused")
    if not estimates.measures["changed"]:
        return tentative
    changes = estimates.rows.where("changed")
    changed = semi_join(
        bloom_semi_join(transfers, changes, ["transfer_id"]),
        changes,
        "transfer_id",
        unique=True,
    )
    decisions = _settle_groups(
        *_get_unsettled_groups(at_risk, tentative, store(changed))
    )
    corrected = tentative.join(
        decisions.selectExpr("transfer_id", "accepted AS _decided"),
        "transfer_id",
        "left",
    )
    return corrected.select(
        *transfers.columns, F.coalesce("_decided", "accepted").alias("accepted")
    )


def _get_unsettled_groups(
    at_risk: DataFrame, tentative: DataFrame, changed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the accounts of each unsettled ``_group`` with their last finalized balances, and their later transfers.

    Credits from settled accounts are included as transfers with a null source.
    """
    vertices = at_risk.select("iban")
    sort_key = F.struct(*TRANSFER_ORDER)
    edges = to_simple_edges(
        tentative.selectExpr("from_iban AS from_id", "to_iban AS to_id"), vertices
    )
    groups = store(
        connected_components(vertices, edges).selectExpr(
            "iban", "xxhash64(lowest_id) AS _group"
        )
    )
    unsettled = store(
        semi_join(groups, semi_join(groups, changed, {"iban": "to_iban"}), "_group")
    )

    joined = tentative.join(unsettled.toDF("from_iban", "_from"), "from_iban", "left")
    joined = joined.join(unsettled.toDF("to_iban", "_to"), "to_iban", "left")
    relevant = joined.where(
        "_from IS NOT NULL OR (_to IS NOT NULL AND accepted)"
    ).withColumns(
        {
            "_group": F.coalesce("_from", "_to"),
            "from_iban": F.when(F.isnotnull("_from"), F.col("from_iban")),
        }
    )
    is_final = sort_key <= changed.agg(F.min(sort_key)).scalar()
    transfers = store(
        relevant.select(
            *TRANSFER_COLUMNS, "accepted", "_group", is_final.alias("_is_certain")
        )
    )
    balances = post_transfers(
        at_risk.join(unsettled, "iban"), transfers.where("_is_certain AND accepted")
    )
    return store(balances.select("_group", "iban", "balance")), transfers.where(
        "NOT _is_certain"
    ).drop("_is_certain")


def _settle_groups(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Finalize the decisions in each group.

    A group that fits in one task is replayed as a single period with exact opening balances. Larger groups are
    settled by period.
    """
    sizes = transfers.groupBy("_group").count()
    large = Snapshot(
        sizes.where(F.col("count") > get_max_task_rows(transfers.sparkSession)),
        size=F.sum("count"),
    )
    small = (
        anti_join(df, large.rows, "_group", unique=True) for df in (transfers, accounts)
    )
    decisions = [
        _replay_periods(*(df.withColumnRenamed("_group", "_period") for df in small))
    ]
    if size := large.measures["size"]:
        balances, tentative = (
            semi_join(df, large.rows, "_group", unique=True)
            for df in (accounts, transfers)
        )
        decisions.append(
            _settle_by_period(
                balances,
                tentative.drop("_group"),
                _choose_period_count(transfers.sparkSession, size),
            )
        )
    return store(union_all(df.select("transfer_id", "accepted") for df in decisions))


def _choose_period_count(spark: SparkSession, transfers: int) -> int:
    """Return the smallest period count that keeps all cores busy and each period within a task's memory."""
    num_tasks = math.ceil(transfers / get_max_task_rows(spark))
    return max(
        1,
        min(num_tasks, spark.sparkContext.defaultParallelism),
        math.ceil(num_tasks / MAX_TASKS_PER_PERIOD),
    )


def _estimate_rejections_by_account(
    at_risk: DataFrame, transfers: DataFrame
) -> Snapshot:
    """Return the transfers that are tentatively ``refused`` or whose decision ``changed`` in the last pass.

    If no decision changed, the iteration has converged and the result is final.
    """
    entries = Snapshot(_entries(at_risk, transfers), size=F.count("*"))
    statements = OrderedGroups.of(
        entries.rows, ["iban"], TRANSFER_ORDER, at_most=entries.measures["size"]
    )
    state = None
    for _ in range(MAX_PASSES_BY_ACCOUNT):
        previous = state
        with temporary_snapshots():
            state = Snapshot(
                _replay_accounts(statements, previous and previous.rows),
                changed=F.count_if("changed"),
            )
            state.outlive_block()
        if previous:
            previous.discard()
        if not state.measures["changed"]:
            break
    entries.discard()
    return state


def _find_accounts_at_risk(accounts: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return accounts whose total debits exceed their opening balance. Only these can have a transfer rejected."""
    outgoing = transfers.groupBy(F.col("from_iban").alias("iban")).agg(
        F.sum("amount").alias("outgoing")
    )
    return (
        accounts.join(outgoing, "iban")
        .where("outgoing > balance")
        .select("iban", "balance")
    )


def _entries(at_risk: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return the debit and credit entries of at-risk accounts. A debit stores only a hash of its ``receiver``."""
    # A self-transfer requires sufficient funds but has no net effect, so its debit represents both legs.
    legs = bloom_semi_join(
        explode_legs(transfers).where("side = 'debit' OR from_iban != to_iban"),
        at_risk,
        ["iban"],
    )
    return legs.join(prepare_for_skew_join(at_risk, ["iban"]), "iban").selectExpr(
        "iban",
        "balance",
        *TRANSFER_ORDER,
        "IF(side = 'debit', hash(to_iban), NULL) AS receiver",
        "IF(from_iban = to_iban, 0, signed_amount) AS moves",
        "IF(side = 'debit', amount, NULL) AS needs",
    )


def _select_entries_to_replay(
    statements: OrderedGroups, estimates: DataFrame | None
) -> OrderedGroups:
    """Return the entries to replay, excluding tentatively rejected credits and flagging debits with ``was_refused``.

    Only receivers of changed decisions are replayed; other entries are filtered out before the shuffle. Hash false
    positives may include extra accounts, but always with all their entries, so their decisions stay the same.
    """
    if estimates is None:
        return statements.transform(
            lambda entries: entries.withColumn("was_refused", F.lit(False))
        )
    receivers = estimates.where("changed").selectExpr("receiver AS _account")

    def apply_estimates(entries: DataFrame) -> DataFrame:
        affected = bloom_semi_join(
            entries.withColumn("_account", F.hash("iban")), receivers, ["_account"]
        )
        rejected = estimates.where("refused")
        flagged = flag_matching_with_bloom(
            affected.drop("_account"), rejected, ["transfer_id"], "was_refused"
        )
        return flagged.where("needs IS NOT NULL OR NOT was_refused")

    groups = statements.transform(apply_estimates)
    if groups.hot is None:
        return groups
    # Materialize the slices, since they are reread for each estimate of their opening balances.
    hot_snapshot = Snapshot(groups.hot, size=F.count("*"))
    return replace(
        groups, hot=hot_snapshot.rows if hot_snapshot.measures["size"] else None
    )


def _replay_accounts(
    statements: OrderedGroups, estimates: DataFrame | None
) -> DataFrame:
    """Run one pass by account and return the transfers that are ``refused`` or whose decision ``changed``."""
    reject_range = (F.lit(MIN_TOTAL), F.coalesce(F.col("needs") - 1, F.lit(MIN_TOTAL)))
    decisions = compute_guarded_totals(
        _select_entries_to_replay(statements, estimates),
        F.col("balance"),
        F.col("moves"),
        refuse=reject_range,
    )
    changes = decisions.where("accepted = was_refused").selectExpr(
        "transfer_id", "receiver", "NOT accepted AS refused", "true AS changed"
    )
    if estimates is None:
        return changes
    merged = changes.unionByName(
        estimates.where("refused").withColumn("changed", F.lit(False))
    )
    return merged.groupBy("transfer_id", "receiver").agg(
        F.bool_and("refused").alias("refused"), F.bool_or("changed").alias("changed")
    )


def _settle_by_period(
    accounts: DataFrame, tentative: DataFrame, num_periods: int
) -> DataFrame:
    """Correct tentative decisions. Each pass finalizes all periods up to and including the first with a change.

    A pass replays at most one open period per core. Finalized transfers are stored once, posted to the balances and
    not read again here, so the work is linear rather than quadratic in the number of periods.
    """
    ranged = tentative.repartitionByRange(num_periods, *TRANSFER_ORDER).withColumn(
        "_period", F.spark_partition_id()
    )
    initial = Snapshot(ranged, partition_by="_period")
    period = F.col("_period")
    balances = Snapshot(accounts.select("iban", "balance"))
    latest = Snapshot(initial.rows.limit(0))
    settled = []
    first_open = first_unprocessed = 0
    while first_open < num_periods:
        batch_end = min(
            first_open + tentative.sparkSession.sparkContext.defaultParallelism,
            num_periods,
        )
        retries = latest.rows.where(period >= first_open).drop("_changed")
        batch = retries.unionByName(
            initial.rows.where(period.between(first_unprocessed, batch_end - 1))
        )
        next_open = F.coalesce(
            F.min(F.when(F.col("_changed"), period + 1)), F.lit(batch_end)
        )
        replayed = Snapshot(
            _replay_periods(batch, _period_opening_balances(balances.rows, batch)),
            first_open=next_open,
        )
        first_open = replayed.measures["first_open"]
        first_unprocessed = batch_end

        settled.append(
            store(replayed.rows.where(period < first_open).select(*tentative.columns))
        )
        posted = Snapshot(
            post_transfers(
                balances.rows, settled[-1], accepted=F.col("accepted")
            ).select("iban", "balance")
        )
        for stale_snapshot in (balances, latest):
            stale_snapshot.discard()
        balances, latest = posted, replayed
    return union_all(settled)


def _period_opening_balances(accounts: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return each account's opening ``balance`` for every period in which it has debits, given current decisions."""
    per_period = (
        explode_legs(decisions)
        .groupBy("iban", "_period")
        .agg(
            F.expr("sum(IF(accepted, signed_amount, 0)) AS net"),
            F.expr("bool_or(side = 'debit') AS sends"),
        )
    )
    prior_net = F.zeroifnull(
        F.sum("net").over(preceding_rows_window(["iban"], ["_period"]))
    )
    senders = per_period.withColumn("moved_before", prior_net).where("sends")
    return senders.join(accounts, "iban").selectExpr(
        "_period", "iban", "balance + moved_before AS balance"
    )


def _replay_periods(transfers: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Replay each period's transfers in order from its opening balances, flagging changed decisions in ``_changed``."""
    sort_keys = [(name, "ascending") for name in TRANSFER_ORDER]

    def replay(period: pa.Table, senders: pa.Table) -> pa.Table:
        period = period.sort_by(sort_keys)
        # The last balance is a sentinel for all other accounts: receive-only accounts and settled sources.
        balances = [*senders["balance"].to_numpy().tolist(), math.inf]
        sources, destinations = (
            pc.index_in(period[name], senders["iban"]).fill_null(-1).to_numpy().tolist()
            for name in ("from_iban", "to_iban")
        )
        accepted = np.zeros(period.num_rows, dtype=bool)
        for index, amount in enumerate(period["amount"].to_numpy().tolist()):
            if balances[sources[index]] >= amount:
                balances[sources[index]] -= amount
                balances[destinations[index]] += amount
                accepted[index] = True
        decisions = period.drop_columns("accepted").append_column(
            "accepted", [accepted]
        )
        return decisions.append_column(
            "_changed", [accepted != period["accepted"].to_numpy()]
        )

    schema = transfers.withColumn("_changed", F.lit(None).cast("boolean")).schema
    renamed = opening_balances.toDF("_opening_period", "iban", "balance")
    return (
        transfers.groupBy("_period")
        .cogroup(renamed.groupBy("_opening_period"))
        .applyInArrow(replay, schema)
    )
