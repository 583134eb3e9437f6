"""Predict star ratings as the global mean plus a movie bias and a student bias.

Movie biases are fitted first, then student biases are fitted on the residuals (the baseline predictors of
Koren, "Factor in the Neighbors", 2010). Both are sums with map-side partial aggregation, so skew from a heavily rated
movie needs no special handling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.plans.lineage import Snapshot, store
from tablewright.sources.output import StagedVersion, OutputVersion

MIN_STARS, MAX_STARS = 1, 5
# Regularization: each bias is shrunk toward 0 as if there were this many extra ratings with zero residual.
PRIOR_RATING_COUNT = 3


@dataclass(frozen=True)
class RatingModel:
    mean_stars: float
    movie_effects: DataFrame
    student_effects: DataFrame

    @classmethod
    def fit(cls, ratings: DataFrame) -> RatingModel:
        """Fit on ratings without nulls. Ratings for the same student and movie are averaged into one observation."""
        by_pair = ratings.groupBy("reviewer_id", "movie_id")
        pair_means = Snapshot(
            by_pair.agg(F.avg("stars").alias("stars")), mean=F.avg("stars")
        )
        mean = pair_means.measures["mean"] or (MIN_STARS + MAX_STARS) / 2
        movie_biases = _fit_biases(pair_means.rows, "movie_id", F.col("stars") - mean)
        student_biases = _fit_biases(
            pair_means.rows.join(movie_biases, "movie_id"),
            "reviewer_id",
            F.expr("stars - effect") - mean,
        )
        pair_means.discard()
        return cls(mean, movie_biases, student_biases)

    @classmethod
    def load(cls, version: OutputVersion) -> RatingModel:
        return cls(
            version.report["mean_stars"],
            version.read("movie_effects"),
            version.read("student_effects"),
        )

    def save(self, version: StagedVersion, **extra_tables: DataFrame) -> None:
        version.write(
            movie_effects=self.movie_effects,
            student_effects=self.student_effects,
            **extra_tables,
        )
        version.report["mean_stars"] = self.mean_stars

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_stars``. Movies and students not seen in training get a bias of 0."""
        with_movie_bias = pairs.join(
            self.movie_effects.toDF("movie_id", "_movie"), "movie_id", "left"
        )
        with_biases = with_movie_bias.join(
            self.student_effects.toDF("reviewer_id", "_student"), "reviewer_id", "left"
        )
        prediction = F.zeroifnull("_movie") + F.zeroifnull("_student") + self.mean_stars
        clipped = F.least(F.greatest(prediction, F.lit(MIN_STARS)), F.lit(MAX_STARS))
        return with_biases.select(*pairs.columns, clipped.alias("predicted_stars"))


def _fit_biases(ratings: DataFrame, key_column: str, residual: Column) -> DataFrame:
    regularized_mean = F.sum(residual) / (F.count("*") + PRIOR_RATING_COUNT)
    return store(ratings.groupBy(key_column).agg(regularized_mean.alias("effect")))
