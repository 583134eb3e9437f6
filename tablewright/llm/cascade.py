"""Short-circuiting cascade of text filters, ordered by rejections per unit cost. No Python runs on the executors.

Rules and the metrics they depend on are ``Step``s. A metric is computed when a rule first needs it, and only for rows
that passed all earlier rules. Ordering uses the greedy algorithm for correlated filters (Babu et al., SIGMOD 2004).
The order affects the cost and which rule a rejection is attributed to, but never which rows are kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.logic import all_matching_labels


@dataclass(frozen=True)
class Step:
    """A named expression computed from other steps, or from the ``text`` column if it has no inputs.

    A rule is a step that evaluates to true for rows to reject. A null result does not reject the row.
    """

    name: str
    compute: Callable[..., Column]
    inputs: tuple[Step, ...] = ()

    @property
    def column(self) -> str:
        return f"step_{self.name}"

    def value(self) -> Column:
        return self.compute(
            *map(F.col, [step.column for step in self.inputs] or ["text"])
        )


@dataclass(frozen=True)
class CascadeProfile:
    """Sample statistics: the cost of each step in nanoseconds and the row count per combination of failed rules."""

    costs: Mapping[str, int]
    outcomes: Mapping[frozenset[str], int]

    def rejections(self, rule: Step, prior_rules: Sequence[Step] = ()) -> int:
        """Count the rows that pass all ``prior_rules`` and are rejected by ``rule``."""
        passed = {prior_rule.name for prior_rule in prior_rules}
        return sum(
            count
            for failed, count in self.outcomes.items()
            if rule.name in failed and not failed & passed
        )


@dataclass(frozen=True)
class FilterCascade:
    """Filter ``rules`` in evaluation order, plus the ``reported`` metrics, which are computed for every row."""

    rules: tuple[Step, ...]
    reported: tuple[Step, ...] = ()

    def tuned(self, docs: DataFrame, sample_rows: int = 5_000) -> FilterCascade:
        """Return a copy with the rule order optimized for ``docs``, based on about ``sample_rows`` sampled rows."""
        return self.ordered(self.profile(docs, sample_rows))

    def profile(self, docs: DataFrame, sample_rows: int) -> CascadeProfile:
        """Run and time every step on a sample. Collects at most one row per sampled document to the driver."""
        sample_df = docs.sample(min(sample_rows / max(docs.count(), 1), 1.0), seed=0)
        df = sample_df.select(_text_or_empty())
        steps = resolve_dependencies(self.rules)
        for step in steps:
            timed = F.struct(
                _nano_time().alias("start"),
                step.value().alias("value"),
                _nano_time().alias("end"),
            )
            step_cols = {
                step.column: F.col("timed.value"),
                f"cost_{step.name}": F.expr("timed.end - timed.start"),
            }
            df = df.withColumn("timed", timed).withColumns(step_cols)
        failed_rules = all_matching_labels(
            {rule.name: F.col(rule.column) for rule in self.rules}
        ).alias("broken")
        costs = F.array(*(F.sum(f"cost_{step.name}") for step in steps)).alias("costs")
        outcomes = (
            df.groupBy(failed_rules).agg(F.count("*").alias("texts"), costs).collect()
        )
        return CascadeProfile(
            {
                step.name: sum(outcome.costs[i] for outcome in outcomes)
                for i, step in enumerate(steps)
            },
            {frozenset(outcome.broken): outcome.texts for outcome in outcomes},
        )

    def ordered(self, profile: CascadeProfile) -> FilterCascade:
        """Order rules greedily by remaining rows rejected per unit cost, breaking ties by lowest cost.

        A rule's cost excludes metrics that are reported or already computed for an earlier rule.
        """
        selected, remaining = [], list(self.rules)

        def score_rule(rule: Step) -> tuple[float, int]:
            computed = resolve_dependencies([*self.reported, *selected])
            cost = 1 + sum(
                profile.costs[step.name]
                for step in resolve_dependencies([rule])
                if step not in computed
            )
            return profile.rejections(rule, selected) / cost, -cost

        while remaining:
            selected.append(max(remaining, key=score_rule))
            remaining.remove(selected[-1])
        return replace(self, rules=tuple(selected))

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row as a ``document`` struct, with the reported metrics and a ``rejected_by`` column.

        ``rejected_by`` is the first failed rule, or null if the row passes. Only the full text is evaluated, with null
        treated as empty, so ids, duplicates and other columns have no effect. Empty input produces empty output.
        """
        is_passing = F.isnull("rejected_by")
        df = docs.select(
            F.struct("*").alias("document"),
            _text_or_empty(),
            F.lit(None).cast("string").alias("rejected_by"),
        )
        eager_steps = resolve_dependencies(self.reported)
        for step in resolve_dependencies([*self.reported, *self.rules]):
            df = df.withColumn(
                step.column,
                (
                    step.value()
                    if step in eager_steps
                    else F.when(is_passing, step.value())
                ),
            )
            if step in self.rules:
                df = df.withColumn(
                    "rejected_by",
                    F.coalesce("rejected_by", F.when(F.col(step.column), step.name)),
                )
        metrics = (F.col(step.column).alias(step.name) for step in self.reported)
        # The generator blocks predicate pushdown, which would make a downstream filter recompute every step.
        return df.select(
            F.inline(F.array(F.struct("document", *metrics, "rejected_by")))
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, with all their original columns."""
        return self.judge(docs).where("rejected_by IS NULL").select("document.*")


def resolve_dependencies(steps: Iterable[Step]) -> list[Step]:
    """Return the steps and their transitive dependencies, deduplicated and in topological order."""
    return list(
        dict.fromkeys(
            dep for step in steps for dep in (*resolve_dependencies(step.inputs), step)
        )
    )


def _text_or_empty() -> Column:
    return F.coalesce("text", F.lit("")).alias("text")


def _nano_time() -> Column:
    return F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")
