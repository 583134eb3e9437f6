"""Detect the requests in a log that would have been blocked by a row lock held by another unit of work."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import union_all
from tablewright.operators.ordering import OrderedGroups
from tablewright.plans.lineage import Snapshot, store


def find_blocked_requests(
    requests: DataFrame, end_times: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the requests that follow a conflicting request for the same ``key`` by another, still active unit of work.

    ``requests`` also has ``unit_id``, ``at``, a unique ``sequence`` tiebreaker, and ``is_exclusive``; two requests
    conflict unless both are shared. ``end_times`` has ``unit_id`` and ``ended_at``; a unit with no end time stays
    active. Adds ``blockers`` (the number of blocking units), ``last_blocker_id`` (the blocker that ends last, with
    ties going to the lowest id) and ``blocked_until`` (that blocker's end time).

    Uses a sweep line instead of a self-join. Each key has two timelines: exclusive requests are checked against all
    locks, and shared requests against exclusive locks only. A unit acquires a lock once per timeline and releases it
    when it ends, so a running sum counts the lock holders. Running maxima track the two holders that end last; the
    second is used for requests made by the first, since a unit cannot block itself.
    """
    timeline_keys = [*key, "is_exclusive"]
    request_order = F.struct("at", "sequence")
    conflicting_modes = F.expr(
        "explode(IF(is_exclusive, array(true, false), array(true)))"
    )
    first_requests = (
        requests.withColumn("is_exclusive", conflicting_modes)
        .groupBy(*timeline_keys, "unit_id")
        .agg(F.min(request_order).alias("_since"))
    )
    locks = store(
        first_requests.join(end_times, "unit_id", "left").where(
            "ended_at IS NULL OR ended_at > _since.at"
        )
    )

    already_holds_lock = F.expr(
        "_since < struct(at, sequence) AND (ended_at > at) IS NOT FALSE"
    )
    flagged_requests = requests.join(locks, [*timeline_keys, "unit_id"], "left").select(
        *requests.columns, already_holds_lock.alias("_holds_too")
    )
    holder_sort_key = (
        "struct(ended_at IS NULL AS never, ended_at, ~unit_id AS inverse_id) AS _claim"
    )
    events = Snapshot(
        union_all(
            [
                flagged_requests.withColumn("_step", F.lit(0)),
                locks.selectExpr(
                    *timeline_keys, "_since.*", "1 AS _step", holder_sort_key
                ),
                locks.where("ended_at IS NOT NULL").selectExpr(
                    *timeline_keys, "ended_at AS at", "-1 AS _step"
                ),
            ]
        ),
        size=F.count("*"),
    )
    # Within a timestamp, releases sort first as their sequence is null. A request sorts before its own acquisition.
    timelines = OrderedGroups.of(
        events.rows,
        timeline_keys,
        ["at", "sequence", "_step"],
        at_most=events.measures["size"],
    )
    timelines = timelines.with_earlier(
        totals={"_holders": F.col("_step")}, highest={"_last": F.col("_claim")}
    )
    second_max_candidate = F.when(
        F.isnotnull("_claim") & F.isnotnull("_last"), F.least("_claim", "_last")
    )
    request_events = (
        timelines.with_earlier(highest={"_second": second_max_candidate})
        .rows()
        .where("_step = 0")
    )

    last_blocker = F.expr("IF(_last.inverse_id = ~unit_id, _second, _last)")
    return request_events.select(
        *requests.columns,
        F.expr("_holders - IF(_holds_too, 1, 0) AS blockers"),
        F.bitwise_not(last_blocker["inverse_id"]).alias("last_blocker_id"),
        last_blocker["ended_at"].alias("blocked_until"),
    ).where("blockers > 0")
