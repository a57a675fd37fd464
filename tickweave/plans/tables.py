"""Reads over stored tables: parameterized SQL over landed tables, and range
scans of month-partitioned bar tables with partition pruning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.session import prepare
from tickweave.sources.tables import read_table


def sql_read(
    spark: SparkSession, root: str, sql: str, tables: Sequence[str], args: dict | None = None
) -> DataFrame:
    """Run ``sql`` with named parameters (``:name``) over the landed tables it names.

    Each table is registered as a temporary view under its own name; values
    are bound by Spark, never pasted into the text.
    """
    prepare(spark)
    for t in tables:
        read_table(spark, root, t).createOrReplaceTempView(t)
    return spark.sql(sql, args=args or {})


def _month(value: str | datetime) -> int:
    d = datetime.fromisoformat(str(value))
    return d.year * 100 + d.month


def scan_stored_range(
    spark: SparkSession,
    path: str,
    start: str | datetime,
    end: str | datetime,
    codes: Sequence[str] | None = None,
    time_col: str = "datetime",
) -> DataFrame:
    """Rows of a month-partitioned bar table with ``start <= time < end``.

    The month range derived from the bounds is stated on the partition
    column, so only the folders of those months are listed and read; the
    exact time bounds and the code list go to the Parquet scan.
    """
    prepare(spark)
    df = spark.read.parquet(path)
    ts = F.col(time_col)
    df = df.where(F.col("month").between(_month(start), _month(end)))
    df = df.where((ts >= F.to_timestamp(F.lit(str(start)))) & (ts < F.to_timestamp(F.lit(str(end)))))
    if codes is not None:
        df = df.where(F.col("code").isin(list(codes)))
    return df
