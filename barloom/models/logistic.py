"""Market-wide ridge logistic regression, used as a baseline for the random forests."""

import logging

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.features import TARGET_COLUMN, input_columns
from barloom.sources.folders import create_empty_df

log = logging.getLogger(__name__)

# L2 penalty. The objective is mean log loss + RIDGE_PENALTY * sum of squared feature weights.
RIDGE_PENALTY = 0.005

_WEIGHTS_SCHEMA = "term STRING, input_mean DOUBLE, input_sd DOUBLE, weight DOUBLE"

# The indicators are strongly correlated, so MLlib's default tolerance stops short of the optimum.
_TOLERANCE = 1e-9
_MAX_PASSES = 500


def fit_weights(train_df: DataFrame) -> DataFrame:
    """Fit the model and return each feature's standardised coefficient, plus the intercept.

    The result is empty unless both classes occur. The input is scanned three times, so
    materialise it first.
    """
    spark = train_df.sparkSession
    feature_columns = input_columns(train_df)
    positive_rate, means, stddevs = train_df.agg(
        F.avg(TARGET_COLUMN),
        F.array(*map(F.avg, feature_columns)),
        F.array(*map(F.stddev_samp, feature_columns)),
    ).first()
    if positive_rate in (None, 0, 1):
        return create_empty_df(spark, _WEIGHTS_SCHEMA)

    standardised = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(feature_columns, means, stddevs)
    ]
    model = LogisticRegression(
        labelCol=TARGET_COLUMN,
        regParam=2 * RIDGE_PENALTY,
        standardization=False,
        tol=_TOLERANCE,
        maxIter=_MAX_PASSES,
    ).fit(
        train_df.select(
            TARGET_COLUMN, array_to_vector(F.array(standardised)).alias("features")
        )
    )
    if model.summary.totalIterations >= _MAX_PASSES:
        log.warning("The weights had not settled after %d passes", _MAX_PASSES)
    terms = {
        "term": [*feature_columns, "intercept"],
        "input_mean": [*means, None],
        "input_sd": [*stddevs, None],
        "weight": [*model.coefficients.toArray(), model.intercept],
    }
    return spark.createDataFrame(pa.table(terms), _WEIGHTS_SCHEMA)
