"""Zipped CSV bar archives, as published per symbol, interval and month.

Files are named ``<symbol>-<interval>-<yyyy-MM[-dd]>.zip`` and hold one CSV of
the same stem; the folder above names the market. Some archives start with a
header line and some do not, so header lines are recognised by content (a
first field that is not an integer). Files that are not readable zips are
reported, not fatal.

Unzipping runs in Python on the executors, one file at a time; splitting and
typing the CSV lines happens in Spark expressions.
"""

from __future__ import annotations

import io
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.sinks.parquet import read_back, write_partitioned

# Column order of bar archives; the trailing ``ignore`` column is dropped.
ARCHIVE_BAR_FIELDS = [
    ("open_time", "long"),
    ("open", "double"),
    ("high", "double"),
    ("low", "double"),
    ("close", "double"),
    ("volume", "double"),
    ("close_time", "long"),
    ("quote_volume", "double"),
    ("count", "long"),
    ("taker_buy_volume", "double"),
    ("taker_buy_quote_volume", "double"),
    ("ignore", "double"),
]
NAME_PATTERN = r"([^/]+)-([0-9]+[smhdwM])-([0-9]{4}-[0-9]{2}(?:-[0-9]{2})?)\.zip$"

LINE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
_ARROW_LINES = pa.schema(
    [("path", pa.string()), ("line_no", pa.int64()), ("line", pa.string()), ("error", pa.string())]
)

# What damaged, truncated, encrypted or unknown kinds of archives raise.
UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, NotImplementedError, ValueError, OSError)


def _unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = batch.column("path").to_pylist()
        contents = batch.column("content").to_pylist()
        for path, content in zip(paths, contents):
            out_path, out_no, out_line, out_err = [], [], [], []
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    members = [n for n in zf.namelist() if n.lower().endswith(".csv")]
                    if not members:
                        raise ValueError("no CSV member")
                    text = zf.read(members[0]).decode("utf-8")
                for i, line in enumerate(text.splitlines()):
                    if line.strip():
                        out_path.append(path)
                        out_no.append(i)
                        out_line.append(line)
                        out_err.append(None)
            except UNREADABLE as exc:
                out_path, out_no, out_line, out_err = [path], [None], [None], [f"{type(exc).__name__}: {exc}"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(out_path, pa.string()), pa.array(out_no, pa.int64()), pa.array(out_line, pa.string()),
                 pa.array(out_err, pa.string())],
                schema=_ARROW_LINES,
            )


def archive_lines(spark: SparkSession, folder: str, pattern: str = "*.zip") -> DataFrame:
    """Text lines of every archive under ``folder``; unreadable files give one row with ``error``."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    return files.mapInArrow(_unzip, LINE_SCHEMA)


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Typed bars from archive lines, with market, symbol, interval and month from the path.

    Header lines are left out. The row of an unreadable file stays, with its path and error.
    """
    fields = F.split(F.col("line"), ",")
    first = F.trim(F.try_element_at(fields, F.lit(1)))
    data = lines.where(first.rlike("^-?[0-9]+$") | F.col("error").isNotNull())
    typed = [
        F.trim(F.try_element_at(fields, F.lit(i + 1))).try_cast(t).alias(name)
        for i, (name, t) in enumerate(ARCHIVE_BAR_FIELDS)
    ]
    name = F.col("path")
    return data.select(
        F.regexp_extract(name, r"/([^/]+)/[^/]+$", 1).alias("market"),
        F.regexp_extract(name, NAME_PATTERN, 1).alias("symbol"),
        F.regexp_extract(name, NAME_PATTERN, 2).alias("interval"),
        F.regexp_extract(name, NAME_PATTERN, 3).alias("month"),
        *typed,
        "path",
        "error",
    ).drop("ignore")


def convert_archives(spark: SparkSession, folder: str, table: str, pattern: str = "*.zip") -> tuple[DataFrame, DataFrame]:
    """Store the bars of every archive under ``folder`` and a report of the files that could not be read.

    Both come from one pass over the archives and lie in ``table``, the report
    as its partition ``unreadable=true``. Returns the stored bars and the report.
    """
    rows = parse_bar_lines(archive_lines(spark, folder, pattern)).withColumn("unreadable", F.col("error").isNotNull())
    write_partitioned(rows, table, ["unreadable"], ["market", "symbol", "interval", "open_time"])
    stored = read_back(spark, table, rows)
    bars = stored.where(~F.col("unreadable")).drop("path", "error", "unreadable")
    return bars, stored.where("unreadable").select("path", "error")
