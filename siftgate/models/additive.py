"""Linear models over categorical features, fitted with Spark ML.

All features are categorical, with numeric values bucketed first. This makes null just another category and
limits the influence of outliers on predictions. Categories not seen in training have no effect.
"""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftgate.functions.sqltext import sql_array
from siftgate.sources.files import materialize

# Regularization strength: each coefficient is shrunk as if this many extra rows had shown no effect.
PRIOR_ROWS = 2.0

# Clamp exponents to this magnitude to avoid double underflow or overflow.
_MAX_LOGARITHM = 700
# Spark's maximum vector size. By default, the encoder would keep only the most frequent categories.
_MAX_CATEGORIES = 2**31 - 1


def predict_positive(
    df: DataFrame, target: str, features: Sequence[str], is_train: str, output_col: str
) -> DataFrame:
    """Fit a log-linear model of a positive target and return the non-training rows with predictions in `output_col`.

    `target`, `features` and the `is_train` condition are SQL expressions. If there is no training data,
    the prediction is 1.
    """
    train_df, predict_df = _split_train_predict(df, f"ln({target})", features, is_train)
    moments = [f"sum(weight * pow(label, {power})) / sum(weight)" for power in (1, 2)]
    count, mean, mean_square = train_df.selectExpr("sum(weight)", *moments).first()
    stddev = math.sqrt(max(mean_square - mean**2, 0.0)) if count else 0.0
    if stddev < 1e-5:
        return predict_df.select(
            *df.columns, F.exp(F.lit(mean or 0.0)).alias(output_col)
        )
    # Spark divides the regularization parameter by the label's standard deviation.
    reg_param = PRIOR_ROWS * stddev / count
    regression = LinearRegression(
        solver="l-bfgs", regParam=reg_param, standardization=False, weightCol="weight"
    )
    prediction = F.expr(
        f"exp(least(greatest(prediction, -{_MAX_LOGARITHM}), {_MAX_LOGARITHM}))"
    )
    return (
        _fit(regression, train_df)
        .transform(predict_df)
        .select(*df.columns, prediction.alias(output_col))
    )


def predict_probability(
    df: DataFrame, target: str, features: Sequence[str], is_train: str, output_col: str
) -> DataFrame:
    """Fit a logistic regression and return the non-training rows with the probability of `target` in `output_col`.

    Falls back to the smoothed base rate unless both classes occur in the training data.
    """
    train_df, predict_df = _split_train_predict(
        df, f"CAST({target} AS DOUBLE)", features, is_train
    )
    count, positives = train_df.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(weight * label), 0)"
    ).first()
    if positives in (0, count):
        return predict_df.select(
            *df.columns, F.lit((positives + 1) / (count + 2)).alias(output_col)
        )
    stack_expr = (
        "stack(2, 1D, weight * label, 0D, weight * (1 - label)) AS (label, weight)"
    )
    per_class_df = train_df.selectExpr("categories", stack_expr).filter("weight > 0")
    regression = LogisticRegression(
        regParam=PRIOR_ROWS / count, standardization=False, weightCol="weight", tol=1e-3
    )
    probability = vector_to_array(F.col("probability"))[1]
    return (
        _fit(regression, per_class_df)
        .transform(predict_df)
        .select(*df.columns, probability.alias(output_col))
    )


def _split_train_predict(
    df: DataFrame, label: str, features: Sequence[str], is_train: str
) -> tuple[DataFrame, DataFrame]:
    """Split the input into aggregated training rows and rows to score, both with a `categories` column.

    Training rows are grouped by their categories, with the mean as `label` and the row count as `weight`.
    This gives the same fit and saves the solver from repeatedly scanning every row.
    """
    categories = sql_array(
        f"concat_ws(':', '{index}', string({feature}))"
        for index, feature in enumerate(features)
    )
    prepared_df = df.selectExpr(
        "*", f"IF({is_train}, {label}, NULL) AS label", f"{categories} AS categories"
    )
    prepared_df = materialize(prepared_df, "model-rows")
    grouped = prepared_df.filter("label IS NOT NULL").groupBy("categories")
    train_df = grouped.agg(F.avg("label").alias("label"), F.count("*").alias("weight"))
    return materialize(train_df, "model-patterns"), prepared_df.filter("label IS NULL")


def _fit(estimator: Estimator, train_df: DataFrame) -> PipelineModel:
    encoder = CountVectorizer(
        vocabSize=_MAX_CATEGORIES, inputCol="categories", outputCol="features"
    )
    return Pipeline(stages=[encoder, estimator]).fit(train_df)
