"""Gradient-boosted trees for binary classification, trained and scored using only built-in Spark functions.

Trees are grown level-wise from gradient histograms, with Newton steps as leaf values (Chen and Guestrin, KDD 2016).
Spark aggregates the histograms, whose size depends only on the parameters. Each tree compiles to a nested SQL ``IF``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.plans.lineage import Snapshot, temporary_snapshots
from tablewright.plans.skew import get_max_task_rows

ROOT = 1


@dataclass(frozen=True)
class Tree:
    """Decision tree with leaf values. Node ``n`` routes to ``2n`` if feature <= threshold, otherwise to ``2n + 1``."""

    splits: Mapping[int, tuple[str, float]]
    values: Mapping[int, float]

    def as_sql(self, node: int = ROOT) -> str:
        if node not in self.splits:
            return f"{float(self.values[node])!r}D"
        feature, threshold = self.splits[node]
        return f"IF(`{feature}` <= {threshold!r}D, {self.as_sql(2 * node)}, {self.as_sql(2 * node + 1)})"


@dataclass(frozen=True)
class TreeEnsemble:
    prior: float
    trees: tuple[Tree, ...] = ()

    def probability(self) -> Column:
        """Return the predicted probability of label 1. The input must contain the feature columns."""
        logit = " + ".join(
            [f"{self.prior!r}D", *(tree.as_sql() for tree in self.trees)]
        )
        return F.expr(f"1 / (1 + exp(-({logit})))")


@dataclass(frozen=True)
class GradientBoosting:
    """Trains ``trees`` of ``depth`` levels on ``bins`` feature quantiles, regularized by ``l2`` and ``min_gain``."""

    trees: int = 8
    depth: int = 3
    learning_rate: float = 0.6
    bins: int = 32
    l2: float = 1.0
    min_gain: float = 4.0

    def fit(self, train_df: DataFrame, features: Sequence[str]) -> TreeEnsemble:
        """Fit a model for the 0/1 ``label`` on finite, non-null features. With no training rows, it predicts 0.5."""
        with temporary_snapshots():
            binned = Snapshot(
                self._bin(train_df, features),
                size=F.count("*"),
                all=F.sum("_all"),
                ones=F.sum("_ones"),
            )
            positives = binned.measures["ones"] or 0
            total = binned.measures["all"] or 0
            model = TreeEnsemble(math.log((positives + 1) / (total - positives + 1)))
            binned_df = binned.rows.coalesce(
                binned.measures["size"] // get_max_task_rows(train_df.sparkSession) + 1
            )
            while (
                len(model.trees) < self.trees
                and (tree := self._grow(binned_df, features, model)).splits
            ):
                model = TreeEnsemble(model.prior, (*model.trees, tree))
        return model

    def _bin(self, train_df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Round features up to quantile bin edges, then count rows and positive labels per combination of bins."""
        fractions = [i / self.bins for i in range(1, self.bins + 1)]
        quantiles = train_df.agg(
            *(F.percentile(name, fractions) for name in features)
        ).first()

        def bucketize(name: str, edges: list[float] | None) -> Column:
            sorted_edges = F.array(*map(F.lit, sorted(set(edges or [0.0]))))
            return F.array_min(
                F.filter(sorted_edges, lambda edge: edge >= F.col(name))
            ).alias(name)

        grouped = train_df.groupBy(*map(bucketize, features, quantiles))
        return grouped.agg(F.count("*").alias("_all"), F.sum("label").alias("_ones"))

    def _grow(
        self, binned_df: DataFrame, features: Sequence[str], model: TreeEnsemble
    ) -> Tree:
        gradients_df = binned_df.withColumn("_p", model.probability()).selectExpr(
            "*", "_all * _p - _ones AS _gradient", "_all * _p * (1 - _p) AS _curvature"
        )
        splits, values, frontier = {}, {ROOT: 0.0}, [ROOT]
        for _ in range(self.depth):
            node_col = (
                F.expr(Tree(splits, {node: node for node in values}).as_sql())
                .cast("int")
                .alias("_node")
            )
            exploded_df = gradients_df.select(
                node_col, "_gradient", "_curvature", F.posexplode(F.array(*features))
            )
            histogram_df = exploded_df.groupBy("_node", "pos", "col").sum(
                "_gradient", "_curvature"
            )
            histograms = defaultdict(list)
            for node, feature_index, threshold, gradient, hessian in sorted(
                histogram_df.collect()
            ):
                histograms[node, features[feature_index]].append(
                    (threshold, gradient, hessian)
                )

            parents, frontier = frontier, []
            for node in parents:
                candidates = [
                    (*split, name)
                    for name in features
                    for split in self._splits(histograms[node, name])
                ]
                gain, threshold, left_value, right_value, name = max(
                    candidates, default=(-math.inf, *[None] * 4)
                )
                if gain >= self.min_gain:
                    splits[node] = name, threshold
                    values |= {2 * node: left_value, 2 * node + 1: right_value}
                    frontier += [2 * node, 2 * node + 1]
            if not frontier:
                break
        return Tree(splits, values)

    def _splits(
        self, histogram: Sequence[tuple[float, float, float]]
    ) -> list[tuple[float, float, float, float]]:
        """Return (gain, threshold, left leaf value, right leaf value) for each candidate split in a histogram."""
        total_gradient, total_hessian = (
            sum(entry[column] for entry in histogram) for column in (1, 2)
        )
        candidates = []
        left_gradient = 0.0
        left_hessian = 0.0
        for threshold, gradient, hessian in histogram[:-1]:
            left_gradient = left_gradient + gradient
            left_hessian = left_hessian + hessian
            sides = (
                (left_gradient, left_hessian),
                (total_gradient - left_gradient, total_hessian - left_hessian),
            )
            gain = sum(
                g * g / (h + self.l2) for g, h in sides
            ) - total_gradient**2 / (total_hessian + self.l2)
            candidates.append(
                (
                    round(gain, 6),
                    threshold,
                    *(-self.learning_rate * g / (h + self.l2) for g, h in sides),
                )
            )
        return candidates
