"""Folders of binary minute-bar files (``<sh|sz|bj><code>.lc1`` or ``.lc5``).

Each file is a run of 32-byte little-endian records ``<HHfffffII``: packed
date, minutes since midnight (the bar's close), open, high, low, close and
amount as float32, volume as uint32, and an unused word. The packed date ``n``
gives year ``n div 2048 + 2004`` and ``n mod 2048 = month * 100 + day``.

Records are unpacked with NumPy on the executors, one file per task step;
dates, codes and times are built with Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD = np.dtype(
    [("date", "<u2"), ("minute", "<u2"), ("open", "<f4"), ("high", "<f4"), ("low", "<f4"), ("close", "<f4"),
     ("amount", "<f4"), ("volume", "<u4"), ("unused", "<u4")]
)
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("packed_date", T.IntegerType()),
        T.StructField("minute", T.IntegerType()),
        T.StructField("open", T.FloatType()),
        T.StructField("high", T.FloatType()),
        T.StructField("low", T.FloatType()),
        T.StructField("close", T.FloatType()),
        T.StructField("amount", T.FloatType()),
        T.StructField("volume", T.LongType()),
    ]
)
_ARROW = pa.schema(
    [("path", pa.string()), ("packed_date", pa.int32()), ("minute", pa.int32()), ("open", pa.float32()),
     ("high", pa.float32()), ("low", pa.float32()), ("close", pa.float32()), ("amount", pa.float32()),
     ("volume", pa.int64())]
)
FILE_PATTERN = r"(sh|sz|bj)([0-9]{6})\.lc([15])$"
EXCHANGES = {"sh": "SHSE", "sz": "SZSE", "bj": "BJSE"}
YEAR_BASE = 2004
YEAR_DIVISOR = 2048


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            usable = len(content) - len(content) % RECORD.itemsize
            rec = np.frombuffer(content[:usable], dtype=RECORD)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([path] * len(rec), pa.string()),
                    pa.array(rec["date"].astype(np.int32)),
                    pa.array(rec["minute"].astype(np.int32)),
                    pa.array(rec["open"]),
                    pa.array(rec["high"]),
                    pa.array(rec["low"]),
                    pa.array(rec["close"]),
                    pa.array(rec["amount"]),
                    pa.array(rec["volume"].astype(np.int64)),
                ],
                schema=_ARROW,
            )


def minute_records(spark: SparkSession, folder: str, pattern: str = "*.lc[15]") -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInArrow(_unpack, RECORD_SCHEMA)


def bars_from_records(records: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Bars with qualified code, close time from the record, open time one period earlier."""
    market = F.regexp_extract("path", FILE_PATTERN, 1)
    digits = F.regexp_extract("path", FILE_PATTERN, 2)
    period = F.regexp_extract("path", FILE_PATTERN, 3).try_cast("int")
    exchange = F.create_map(*[x for k, v in EXCHANGES.items() for x in (F.lit(k), F.lit(v))])[market]
    n = F.col("packed_date")
    mmdd = n % YEAR_DIVISOR
    # A corrupt record's date reads as null instead of failing the job.
    day = F.try_to_date(
        F.format_string(
            "%04d-%02d-%02d",
            (F.floor(n / YEAR_DIVISOR) + YEAR_BASE).cast("int"), F.floor(mmdd / 100).cast("int"), (mmdd % 100).cast("int"),
        ),
        "yyyy-MM-dd",
    )
    close_s = F.unix_date(day).cast("long") * 86400 + F.col("minute").cast("long") * 60
    out = records.select(
        F.concat(exchange, F.lit("."), digits).alias("code"),
        day.alias("__day"),
        F.timestamp_seconds(close_s - period.cast("long") * 60).alias("open_time"),
        F.timestamp_seconds(close_s).alias("close_time"),
        *[F.col(c).cast("double").alias(c) for c in ("open", "high", "low", "close", "amount")],
        F.col("volume"),
    )
    if start is not None:
        out = out.where(F.col("__day") >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.where(F.col("__day") <= F.to_date(F.lit(end)))
    return out.drop("__day")


def read_minute_bar_files(
    spark: SparkSession, folder: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Bar table from every ``.lc1``/``.lc5`` file under ``folder``, optionally within a date range."""
    return bars_from_records(minute_records(spark, folder), start, end)
