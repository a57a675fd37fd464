"""Crypto trade and aggregated-trade CSVs from exchange archives.

Files carry no reliable header, so both are read with declared schemas; a
header line, if present, fails the integer cast of its first field and is
dropped. Epochs are cut to milliseconds and turned into UTC timestamps. The
symbol comes from a ``symbol=<name>`` folder level when files are laid out
that way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.functions.times import epoch_ms, ms_to_ts
from tickweave.sinks.parquet import read_stored, replace_partitions

#: Symbol and day in the name of a file of aggregated trades.
AGG_TRADE_FILE = r"^(.+)-aggTrades-(\d{4}-\d{2}-\d{2})\.csv$"

TRADE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("qty", T.StringType()),
        T.StructField("quote_qty", T.StringType()),
        T.StructField("time", T.StringType()),
        T.StructField("is_buyer_maker", T.StringType()),
    ]
)
AGG_TRADE_SCHEMA = T.StructType(
    [
        T.StructField("agg_trade_id", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("qty", T.StringType()),
        T.StructField("first_trade_id", T.StringType()),
        T.StructField("last_trade_id", T.StringType()),
        T.StructField("transact_time", T.StringType()),
        T.StructField("is_buyer_maker", T.StringType()),
    ]
)


def _read(spark: SparkSession, folder: str | list[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", False).csv(folder)


def _symbol(df: DataFrame) -> list:
    return [F.col("symbol")] if "symbol" in df.columns else []


def read_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Trades with typed fields and a UTC ``time``, ordered by (symbol, id).

    The ordering is a global range-partitioned sort, so a busy symbol is
    spread over several tasks.
    """
    raw = _read(spark, folder, TRADE_SCHEMA)
    ms = epoch_ms(F.col("time").try_cast("long"))
    typed = raw.select(
        *_symbol(raw),
        F.col("id").try_cast("long").alias("id"),
        F.col("price").try_cast("double").alias("price"),
        F.col("qty").try_cast("double").alias("qty"),
        F.col("quote_qty").try_cast("double").alias("quote_qty"),
        ms_to_ts(ms).alias("time"),
        F.lower(F.trim("is_buyer_maker")).try_cast("boolean").alias("is_buyer_maker"),
    ).where(F.col("id").isNotNull())
    return typed.orderBy(*_symbol(raw), "id")


def read_agg_trades(spark: SparkSession, files: str | list[str]) -> DataFrame:
    """Aggregated trades with typed fields and a UTC ``transact_time``, from a folder or from single files.

    The symbol comes from file names like ``BTCUSDT-aggTrades-2025-01-31.csv``
    where they have this form, else from the folder level.
    """
    raw = _read(spark, files, AGG_TRADE_SCHEMA)
    named = F.nullif(F.regexp_extract("_metadata.file_name", AGG_TRADE_FILE, 1), F.lit(""))
    symbol = F.coalesce(named, *_symbol(raw))
    ms = epoch_ms(F.col("transact_time").try_cast("long"))
    return raw.select(
        symbol.alias("symbol"),
        F.col("agg_trade_id").try_cast("long").alias("agg_trade_id"),
        F.col("price").try_cast("double").alias("price"),
        F.col("qty").try_cast("double").alias("qty"),
        F.col("first_trade_id").try_cast("long").alias("first_trade_id"),
        F.col("last_trade_id").try_cast("long").alias("last_trade_id"),
        ms_to_ts(ms).alias("transact_time"),
        F.lower(F.trim("is_buyer_maker")).try_cast("boolean").alias("is_buyer_maker"),
    ).where(F.col("agg_trade_id").isNotNull())


def convert_agg_trades(spark: SparkSession, folder: str, table: str) -> int:
    """Add the trades of files under ``folder`` that are not converted yet to ``table``; returns the number of files.

    ``<table>-files`` lists the converted files with their size and time, so a
    rerun opens only files that are new or have changed since. A file's rows
    are the table's partition of its symbol and day, which is written whole: a
    run that died before it could list its files does them again, without
    doubling a row. Listing reads no file content.
    """
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*-aggTrades-*.csv").option("recursiveFileLookup", "true").load(folder)
    files = found.select("path", "length", "modificationTime")
    ledger = read_stored(spark, f"{table}-files", files)
    fresh = files if ledger is None else files.join(ledger, files.columns, "left_anti")
    # Spark's reader takes file names from the driver, which holds the listing anyway.
    new = fresh.collect()
    if not new:
        return 0
    day = F.regexp_extract("_metadata.file_name", AGG_TRADE_FILE, 2).alias("day")
    rows = read_agg_trades(spark, [r["path"] for r in new]).select("*", day)
    replace_partitions(rows, table, ["symbol", "day"], ["agg_trade_id"])
    spark.createDataFrame(new, files.schema).coalesce(1).write.mode("append").parquet(f"{table}-files")
    return len(new)
