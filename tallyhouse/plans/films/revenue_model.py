"""Film revenue prediction.

Log revenue is regressed on log budget, log votes, score and genre. Feature transformations are
stateless and row-wise, so only the regression model needs to be saved.
"""

import math

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit, log, when

from tallyhouse.session import resolve_output_dir
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.models import get_latest_model_path, save_model

FIRST_PREDICTED_YEAR = 2018

_GENRE_BUCKETS = 128
# Just enough regularization to keep the normal equations solvable with constant or collinear features.
_RIDGE_REG_PARAM = 1e-3
# Clip log predictions to this magnitude so that exp() stays finite and positive.
_MAX_LOG_GROSS = 700.0


def _is_positive_finite(name: str) -> Column:
    return (col(name) > 0) & (col(name) < math.inf)


def _with_features(movies: DataFrame) -> DataFrame:
    valid_score = when(col("score").between(1, 10), col("score"))
    numeric_features = {
        "log_budget": log("budget"),
        "log_votes": log("votes"),
        "known_score": coalesce(valid_score, lit(0.0)),
        "lacks_score": valid_score.isNull().cast("double"),
    }
    genre_hasher = FeatureHasher(
        inputCols=["genre"], outputCol="genres", numFeatures=_GENRE_BUCKETS
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "genres"], outputCol="features"
    )
    valid_df = movies.filter(
        _is_positive_finite("budget") & _is_positive_finite("votes")
    )
    return assembler.transform(
        genre_hasher.transform(valid_df.withColumns(numeric_features))
    )


def fit_revenue_model(movies: DataFrame) -> LinearRegressionModel | None:
    """Fit the model in one pass on films with positive budget, votes and gross. Return None if there are none."""
    training_df = _with_features(movies.filter(_is_positive_finite("gross"))).select(
        "features", log("gross").alias("label")
    )
    if training_df.isEmpty():
        return None
    return LinearRegression(solver="normal", regParam=_RIDGE_REG_PARAM).fit(training_df)


def predict_revenue(
    model: LinearRegressionModel | None, movies: DataFrame
) -> DataFrame:
    """Return ``predicted_gross`` for each film with positive budget and votes, or no rows if ``model`` is None."""
    output_columns = ["title", "year", "budget", "votes", "gross"]
    if model is None:
        return movies.select(
            *output_columns, lit(None).cast("double").alias("predicted_gross")
        ).limit(0)
    clipped_log_gross = greatest(
        lit(-_MAX_LOG_GROSS), least(lit(_MAX_LOG_GROSS), "prediction")
    )
    return model.transform(_with_features(movies)).select(
        *output_columns, exp(clipped_log_gross).alias("predicted_gross")
    )


def gross_revenue_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    from_year: int = FIRST_PREDICTED_YEAR,
) -> DataFrame:
    """Train on films before ``from_year``, save the ``model``, and predict on the holdout from that year onward."""
    movies = read_input(spark, data_dir, "movies")
    model = fit_revenue_model(movies.filter(col("year") < from_year))
    if model is not None:
        save_model(spark, model, f"{resolve_output_dir(spark, output_dir)}/model")
    return predict_revenue(
        model, movies.filter((col("year") >= from_year) & _is_positive_finite("gross"))
    )


def predict_with_revenue_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Predict revenue with the latest saved model, including for films that have no gross yet."""
    model = LinearRegressionModel.load(get_latest_model_path(spark, model_dir))
    return predict_revenue(model, read_input(spark, data_dir, "movies"))
