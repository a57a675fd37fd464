"""Declared bar tables: vendor feeds in, one typed Parquet table per declaration out.

A table's columns, types and vendor labels are those of
:data:`tickweave.schemas.BAR_TABLES`. Tables are laid out by month, so reads of
a time range open only the months they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.schemas import BAR_TABLES, conform, to_labels
from tickweave.sinks.parquet import read_back, write_partitioned


def time_column(table: str) -> str:
    """The column that orders a table and gives its months."""
    return "datetime" if "datetime" in BAR_TABLES[table].names else "open_time"


def _month(time: Column) -> Column:
    return F.date_format(time, "yyyyMM").cast("int")


def store_feed(feed: DataFrame, root: str, table: str) -> None:
    """Append a labelled feed to its declared table under ``root``.

    Empty text is null, text that does not parse as the declared type too.
    Columns not declared are dropped. A declared one that the feed lacks raises
    an error that names it, before anything is written.
    """
    blank = {name: F.when(F.col(name) != "", F.col(name)).alias(name) for name, kind in feed.dtypes if kind == "string"}
    rows = conform(feed.select(*[blank.get(c, F.col(c)) for c in feed.columns]), BAR_TABLES[table])
    time = time_column(table)
    write_partitioned(rows.select("*", _month(F.col(time)).alias("month")), f"{root}/{table}", ["month"], [time, "code"])


def read_bars(spark: SparkSession, root: str, table: str, start: str | None = None, end: str | None = None, labelled: bool = False) -> DataFrame:
    """A declared table, or its rows from ``start`` to before ``end``; with ``labelled`` under the vendor's labels."""
    declared = BAR_TABLES[table]
    stored = T.StructType([*declared.fields, T.StructField("month", T.IntegerType())])
    rows = read_back(spark, f"{root}/{table}", spark.createDataFrame([], stored))
    time, month = F.col(time_column(table)), F.col("month")
    if start is not None:
        first = F.lit(start).cast("timestamp")
        rows = rows.where((month >= _month(first)) & (time >= first))
    if end is not None:
        last = F.lit(end).cast("timestamp")
        rows = rows.where((month <= _month(last)) & (time < last))
    rows = rows.select(*declared.names)
    return to_labels(rows, declared) if labelled else rows
