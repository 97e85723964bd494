"""Fit linear models with MLlib and apply them as native column expressions.

A fitted model has only a few coefficients, so scoring needs no UDF or join. Coefficients are rounded to
remove floating-point noise from parallel summation, which makes predictions reproducible across runs.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import sum_columns, clamp
from touchline.session import run_concurrently

NUM_FOLDS = 5
REG_PARAM = 1e-3

_COEFFICIENT_DECIMALS = 6
_LOGIT_LIMIT = 15.0


def _build_training_set(
    df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    priors: int,
    weight: float,
) -> DataFrame:
    """Build labelled feature vectors, plus zero vectors labelled ``0 .. priors - 1`` so a model can always be fit."""
    feature_array = F.array(*(F.col(name).cast("double") for name in feature_cols))
    observed_df = df.select(feature_array, label.cast("double"), F.lit(1.0)).toDF(
        "features", "label", "weight"
    )
    prior_df = df.sparkSession.range(priors, numPartitions=1).select(
        F.lit([0.0] * len(feature_cols)), F.col("id").cast("double"), F.lit(weight)
    )
    return (
        observed_df.dropna(subset=["label"])
        .union(prior_df)
        .withColumn("features", array_to_vector("features"))
    )


def _linear_predictor(
    intercept: float, weights: Iterable[float], feature_cols: Sequence[str]
) -> Column:
    terms = (
        round(float(weight), _COEFFICIENT_DECIMALS) * F.col(name)
        for weight, name in zip(weights, feature_cols)
    )
    return round(float(intercept), _COEFFICIENT_DECIMALS) + sum_columns(terms)


def fit_regression(
    df: DataFrame, feature_cols: Sequence[str], target: Column
) -> Column:
    """Fit ridge regression in one pass over rows with a non-null target, and return the prediction column."""
    estimator = LinearRegression(
        regParam=REG_PARAM, solver="normal", weightCol="weight"
    )
    model = estimator.fit(
        _build_training_set(df, feature_cols, target, priors=1, weight=1e-9)
    )
    return _linear_predictor(model.intercept, model.coefficients, feature_cols)


def fit_classifier(
    df: DataFrame, feature_cols: Sequence[str], label: Column, classes: Sequence[str]
) -> list[Column]:
    """Fit multinomial logistic regression on rows whose label is in ``classes``, and return one logit per class."""
    label_index = F.nullif(F.array_position(F.lit(list(classes)), label), F.lit(0)) - 1
    estimator = LogisticRegression(
        regParam=REG_PARAM, family="multinomial", tol=1e-4, weightCol="weight"
    )
    model = estimator.fit(
        _build_training_set(
            df, feature_cols, label_index, priors=len(classes), weight=1.0
        )
    )
    coefficients = zip(model.interceptVector, model.coefficientMatrix.toArray())
    return [
        _linear_predictor(intercept, weights, feature_cols)
        for intercept, weights in coefficients
    ]


def softmax(logits: Sequence[Column]) -> list[Column]:
    """Convert logits to probabilities that sum to 1 and lie strictly between 0 and 1."""
    exp_logits = [F.exp(clamp(logit, -_LOGIT_LIMIT, _LOGIT_LIMIT)) for logit in logits]
    return [exp_logit / sum_columns(exp_logits) for exp_logit in exp_logits]


def assign_fold(key_col: str) -> Column:
    """Assign a cross-validation ``fold`` from an integer key. It is stable when other rows are added or removed."""
    return F.pmod(key_col, F.lit(NUM_FOLDS)).cast("int").alias("fold")


def cross_fit(df: DataFrame, fit_fn: Callable[[DataFrame], Column]) -> Column:
    """Return out-of-fold predictions: each row is scored by a model that ``fit_fn`` trained on the other folds."""
    fold = F.col("fold")
    predictions = run_concurrently(
        df.sparkSession,
        lambda held_out: fit_fn(df.filter(fold != held_out)),
        range(NUM_FOLDS),
    )
    return F.coalesce(
        *(
            F.when(fold == held_out, prediction)
            for held_out, prediction in predictions.items()
        )
    )
