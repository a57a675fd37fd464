"""Next-day return model over end-of-day snapshot features.

Features come from each share's last intraday snapshot of a day; the label is
the next trading day's close-to-close return (a look-ahead value, so it is
only ever a label). Rows are split by date, never at random, so the model is
always evaluated on days after the ones it learned from. Fitting uses Spark
ML's linear regression, whose solver aggregates across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["day_return", "last_minute_return", "flow_ratio", "range_pct", "log_volume"]


def daily_features(snapshots: DataFrame) -> DataFrame:
    """One row per (code, date): features of the day's last snapshot and the next day's return."""
    snap = snapshots.withColumn("date", F.to_date("datetime"))
    last = snap.groupBy("code", "date").agg(F.max_by(F.struct(*snap.columns), "datetime").alias("s")).select("s.*")
    feats = last.select(
        "code",
        "date",
        F.col("dchgpct").alias("day_return"),
        F.col("chgpct_1m").alias("last_minute_return"),
        F.try_divide(F.col("money_flow"), F.col("amount")).alias("flow_ratio"),
        F.try_divide(F.col("high") - F.col("low"), F.col("close")).alias("range_pct"),
        F.log1p(F.greatest(F.col("volume"), F.lit(0.0))).alias("log_volume"),
        F.col("dchgpct_next0").alias("same_day_return"),
    )
    nxt = Window.partitionBy("code").orderBy("date")
    return feats.withColumn("label", F.lead("same_day_return").over(nxt)).drop("same_day_return")


def split_by_date(rows: DataFrame, train_fraction: float = 0.7) -> DataFrame:
    """Mark rows ``train`` or ``test``: the earliest dates, by count of distinct dates, train."""
    dates = rows.select("date").distinct()
    ranked = dates.withColumn("__r", F.percent_rank().over(Window.orderBy("date")))
    return rows.join(ranked, "date").withColumn(
        "split", F.when(F.col("__r") < train_fraction, F.lit("train")).otherwise(F.lit("test"))
    ).drop("__r")


def fit(train: DataFrame, features: Sequence[str] = FEATURES, label: str = "label") -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(features), outputCol="__raw", handleInvalid="skip")
    scaler = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True)
    reg = LinearRegression(featuresCol="__features", labelCol=label, predictionCol="prediction", regParam=1e-3)
    return Pipeline(stages=[assembler, scaler, reg]).fit(train)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).drop("__raw", "__features")


def complete_rows(rows: DataFrame, features: Sequence[str] = FEATURES, label: str = "label") -> DataFrame:
    cond = F.col(label).isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return rows.where(cond)


def evaluate(predictions: DataFrame, label: str = "label") -> DataFrame:
    """Per split: row count, RMSE of the model, RMSE of always predicting zero, and R²."""
    y = F.col(label)
    err = F.col("prediction") - y
    total = F.sum(y * y) - F.count(F.lit(1)) * F.avg(y) * F.avg(y)
    return predictions.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sqrt(F.avg(y * y)).alias("zero_rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), total)).alias("r2"),
    )
