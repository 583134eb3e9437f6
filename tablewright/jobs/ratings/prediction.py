"""Rating prediction with a time-based train/test split."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs import job
from tablewright.learning.star_model import MAX_STARS, MIN_STARS, RatingModel
from tablewright.model.school import RATINGS
from tablewright.plans.skew import prepare_for_skew_join
from tablewright.sources.output import VersionedOutput
from tablewright.sources.tables import read_table


@job
def predict_ratings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    held_out_from: date = date(2024, 1, 1),
    model_dir: str | None = None,
) -> DataFrame:
    """Train on ratings before ``held_out_from`` and predict stars for each student-movie pair rated on or after it.

    Ratings with nulls or out-of-range stars are dropped. Publishes the model and the ``predictions``, and reports
    ``model_rmse`` along with ``baseline_rmse``, the error of predicting each movie's mean. If ``model_dir`` points to
    a previous run's output directory, that model is loaded instead of training a new one.
    """
    valid_ratings = (
        read_table(spark, input_dir, RATINGS)
        .dropna()
        .where(F.col("stars").between(MIN_STARS, MAX_STARS))
    )
    train_df = valid_ratings.where(F.col("rating_date") < held_out_from)
    test_df = valid_ratings.where(F.col("rating_date") >= held_out_from)
    test_pairs = test_df.groupBy("reviewer_id", "movie_id").agg(
        F.avg("stars").alias("actual_stars")
    )

    model = (
        RatingModel.fit(train_df)
        if model_dir is None
        else _load_model(VersionedOutput(spark, model_dir))
    )
    with VersionedOutput(spark, output_dir).drafting() as version:
        model.save(version, predictions=model.predict(test_pairs))
        version.report.update(
            _compute_error_metrics(version.read("predictions"), train_df)
        )
    return version.read("predictions")


def _load_model(output: VersionedOutput) -> RatingModel:
    if (version := output.latest()) is None:
        raise FileNotFoundError(f"No model was published in {output.folder}")
    return RatingModel.load(version)


def _compute_error_metrics(
    predictions: DataFrame, train_df: DataFrame
) -> dict[str, float | None]:
    movie_means = prepare_for_skew_join(
        train_df.groupBy("movie_id").agg(F.avg("stars").alias("movie_mean")),
        ["movie_id"],
    )
    baseline = F.coalesce("movie_mean", train_df.agg(F.avg("stars")).scalar())
    with_baseline = predictions.join(movie_means, "movie_id", "left").withColumn(
        "baseline_stars", baseline
    )
    metrics = with_baseline.selectExpr(
        "sqrt(avg(pow(predicted_stars - actual_stars, 2))) AS model_rmse",
        "sqrt(avg(pow(baseline_stars - actual_stars, 2))) AS baseline_rmse",
    )
    return metrics.first().asDict()
