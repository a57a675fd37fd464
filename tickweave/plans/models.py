"""Modelling jobs over share snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.models import returns as R
from tickweave.operators.bars import snapshots
from tickweave.plans.shares import minute_bars
from tickweave.session import prepare


def next_day_return_model(spark: SparkSession, root: str, train_fraction: float = 0.7) -> DataFrame:
    """Predicted next-day return per (code, date), learned on earlier dates.

    Returns every complete row with its split, label and prediction; the
    held-out rows (``split = 'test'``) measure the model.
    """
    prepare(spark)
    rows = R.complete_rows(R.daily_features(snapshots(minute_bars(spark, root))))
    split = R.split_by_date(rows, train_fraction).persist()
    train = split.where(F.col("split") == "train")
    if train.isEmpty():
        return split.withColumn("prediction", F.lit(None).cast("double"))
    model = R.fit(train)
    out = R.predict(model, split)
    return out.select("code", "date", "split", *R.FEATURES, "label", "prediction")
