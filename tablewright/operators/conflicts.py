"""Optimistic concurrency control for batches: version checks, transactions and write-conflict detection."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.logic import first_matching_label
from tablewright.operators.dml import update
from tablewright.operators.folds import replay_versions
from tablewright.operators.joins import flag_matching
from tablewright.operators.merges import nest_rows
from tablewright.operators.ordering import OrderedGroups
from tablewright.plans.lineage import Snapshot, materialize
from tablewright.plans.skew import prepare_for_skew_join


class ConflictPolicy(Enum):
    """How to handle the second of two update batches when both update the same row."""

    APPLY_BOTH = "apply_both"
    REJECT_SECOND = "reject_second"


def check_edit_versions(
    table: DataFrame, edits: DataFrame, key: Sequence[str], sequence: str, version: str
) -> DataFrame:
    """Replay each row's edits in ``sequence`` order, accepting those that match its current version.

    Each accepted edit increments the version by 1. Adds ``status`` ('applied', 'stale', or 'missing' if the row is not
    in the table) and ``version_after``, the row's version after the edit. A null version never matches. Edits are
    deduplicated on ``sequence``, so it is the only join key needed to attach the results to the edits.
    """
    stored_versions = table.select(
        *key, F.col(version).alias("_stored_version"), F.lit(True).alias("_is_stored")
    )
    edit_versions = Snapshot(
        edits.select(*key, sequence, version).distinct(), size=F.count("*")
    )
    groups = OrderedGroups.of(
        edit_versions.rows, key, [sequence], at_most=edit_versions.measures["size"]
    )
    joined = groups.transform(lambda df: df.join(stored_versions, list(key), "left"))
    replayed = replay_versions(joined, F.col("_stored_version"), F.col(version))
    status = first_matching_label(
        {"missing": F.isnull("_is_stored"), "applied": F.col("accepted")}, "stale"
    )
    results = replayed.select(
        sequence,
        status.alias("status"),
        F.col("total_after").cast("int").alias("version_after"),
    )
    return edits.dropDuplicates([sequence]).join(results, sequence)


def check_transaction_versions(
    table: DataFrame,
    edits: DataFrame,
    key: Sequence[str],
    sequence: str,
    version: str,
    txn_id: str,
) -> DataFrame:
    """Check edits against the stored versions, committing or rolling back each transaction atomically.

    Among a row's edits that match its stored version, the one with the lowest ``sequence`` (which must be unique) wins;
    all other edits get ``status`` 'conflict'. A winner is 'committed' if its transaction has no conflict, and
    'rolled_back' otherwise. A rollback does not promote a later edit. ``version_after`` is set on committed edits only.
    """
    matching_edits = edits.join(
        table.select(*key, version), [*key, version], "left_semi"
    )
    winners = matching_edits.groupBy(*key).agg(F.min(sequence).alias(sequence))
    flagged = materialize(flag_matching(edits, winners, sequence, "_wins", unique=True))
    checked = flag_matching(flagged, flagged.where("NOT _wins"), txn_id, "_unit_fails")
    status = first_matching_label(
        {"conflict": ~F.col("_wins"), "rolled_back": F.col("_unit_fails")}, "committed"
    )
    version_after = F.when(status == "committed", F.col(version).cast("int") + 1)
    return checked.select(
        *edits.columns, status.alias("status"), version_after.alias("version_after")
    )


def resolve_batch_conflicts(
    table: DataFrame,
    first_batch: DataFrame,
    second_batch: DataFrame,
    key: Sequence[str],
    policies: Sequence[ConflictPolicy],
) -> DataFrame:
    """Return the table rows matched by either update batch, with their resulting values under each ``policy``.

    Each batch contains unique keys and the columns to update. A row in both batches is a ``conflict``, even if they
    update different columns. To apply a policy, upsert its rows into the table.
    """
    joined = table.join(nest_rows(first_batch, key, "_first"), list(key), "left")
    joined = joined.join(nest_rows(second_batch, key, "_second"), list(key), "left")
    in_first = F.isnotnull("_first")
    in_second = F.isnotnull("_second")
    affected = materialize(
        joined.where(in_first | in_second).withColumn("conflict", in_first & in_second)
    )

    resolved = affected.withColumn(
        "policy", F.explode(F.lit([policy.value for policy in policies]))
    )
    apply_second = (F.col("policy") == ConflictPolicy.APPLY_BOTH.value) | ~affected.agg(
        F.bool_or("conflict")
    ).scalar()
    for name, batch, condition in (
        ("_first", first_batch, in_first),
        ("_second", second_batch, in_second & apply_second),
    ):
        resolved = update(
            resolved,
            {
                column: F.col(name)[column]
                for column in batch.columns
                if column not in key
            },
            condition,
        )
    return resolved.select("policy", "conflict", *table.columns)


def find_lost_updates(
    writes: DataFrame, txn_starts: DataFrame, key: Sequence[str], txn_id: str, time: str
) -> DataFrame:
    """Find writes that overwrite changes made to the same row by other transactions since their own began.

    ``txn_starts`` gives each transaction's start ``time``. Adds ``overwritten``, the number of such writes at or after
    the transaction start and strictly before this write, and ``last_overwritten_at``.

    Running counts avoid a self-join: ``overwritten`` is the number of earlier writes to the row, minus those before
    the transaction started, minus the transaction's own.
    """
    joined = writes.join(
        prepare_for_skew_join(
            txn_starts.select(txn_id, F.col(time).alias("_opened")), [txn_id]
        ),
        txn_id,
    )
    events = joined.selectExpr(
        "*", f"stack(2, `{time}`, true, _opened, false) AS (_at, _is_save)"
    )
    order = ["_at", "_is_save"]
    write_count = {"_count": F.col("_is_save").cast("int")}
    last_write = {
        "_last": F.expr(f"IF(_is_save, struct(_at AS at, `{txn_id}` AS unit), NULL)")
    }

    by_row = OrderedGroups.of(materialize(events), key, order).with_earlier(
        write_count, last_write
    )
    other_txn_write_time = F.expr(
        f"IF(_is_save AND _last.unit != `{txn_id}`, _last.at, NULL)"
    )
    by_row = by_row.with_earlier(nearest={"_before_handover": other_txn_write_time})
    by_row = _with_prior_aggregate(
        by_row, "_row", F.struct("_count", "_last", "_before_handover")
    )

    by_txn = OrderedGroups.of(
        materialize(by_row.rows().select(*events.columns, "_row")),
        [*key, txn_id],
        order,
    )
    by_txn = by_txn.with_earlier(
        write_count,
        last_write | {"_before_opening": F.expr("IF(_is_save, NULL, _row._count)")},
    )
    counted = _with_prior_aggregate(by_txn, "_own", F.col("_count")).rows()

    overwrite_stats = counted.where("_is_save").select(
        *writes.columns,
        F.expr("_row._count - _before_opening - _own").alias("overwritten"),
        F.expr(
            f"IF(_row._last.unit = `{txn_id}`, _row._before_handover, _row._last.at)"
        ).alias("last_overwritten_at"),
    )
    return overwrite_stats.where("overwritten > 0")


def _with_prior_aggregate(
    events: OrderedGroups, name: str, aggregate: Column
) -> OrderedGroups:
    """Add a running aggregate as of the first write at each timestamp, so simultaneous writes exclude each other."""
    first_value = F.when(F.expr("(_last.at = _at) IS NOT TRUE"), aggregate)
    forward_filled = events.with_earlier(nearest={name: first_value})
    return forward_filled.transform(
        lambda df: df.withColumn(name, F.coalesce(first_value, name))
    )
