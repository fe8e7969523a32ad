"""Click propensity: learn P(click | impression context) from history, score the stream.

Training rows are history impressions (label 0) and clicks (label 1).
Features: product (one-hot), UTC hour of day and day of week (one-hot), and
the user's activity level (log of its history rows).  Spark ML's logistic
regression trains distributed; the per-user feature is one aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _context(df: DataFrame, ts_col: str) -> DataFrame:
    return df.withColumn("hour", F.hour(ts_col).cast("double")).withColumn(
        "dow", F.dayofweek(ts_col).cast("double")
    )


def _with_activity(df: DataFrame, activity: DataFrame) -> DataFrame:
    return df.join(activity, "user_id", "left").withColumn(
        "activity", F.log1p(F.coalesce(F.col("user_rows"), F.lit(0)).cast("double"))
    )


def training_rows(history: DataFrame) -> DataFrame:
    rows = history.where(
        F.col("event_type").isin("impression", "click") & F.col("event_timestamp").isNotNull()
    ).withColumn("label", (F.col("event_type") == "click").cast("double"))
    return _context(rows, "event_timestamp")


def user_activity(history: DataFrame) -> DataFrame:
    return history.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("user_rows"))


def pipeline() -> Pipeline:
    product = StringIndexer(inputCol="product_id", outputCol="product_ix", handleInvalid="keep")
    onehot = OneHotEncoder(
        inputCols=["product_ix", "hour", "dow"], outputCols=["product_vec", "hour_vec", "dow_vec"], handleInvalid="keep"
    )
    features = VectorAssembler(inputCols=["product_vec", "hour_vec", "dow_vec", "activity"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[product, onehot, features, model])


class PropensityModel:
    def __init__(self, fitted: PipelineModel, activity: DataFrame):
        self.fitted = fitted
        self.activity = activity


def train(history: DataFrame) -> PropensityModel:
    activity = user_activity(history)
    rows = _with_activity(training_rows(history), activity).fillna({"product_id": "None"})
    return PropensityModel(pipeline().fit(rows), activity)


def score(model: PropensityModel, events: DataFrame) -> DataFrame:
    """Click probability for each impression event (event_timestamp in epoch seconds)."""
    imps = events.where(F.col("event_type") == "impression").withColumn(
        "ts", F.timestamp_micros(F.expr("try_cast(event_timestamp * 1000000D AS BIGINT)"))
    )
    rows = _with_activity(_context(imps, "ts"), model.activity).fillna({"product_id": "None"})
    scored = model.fitted.transform(rows)
    return scored.select(
        "message_id",
        "user_id",
        "product_id",
        "event_timestamp",
        vector_to_array("probability")[1].alias("click_probability"),
    )
