"""Streaming jobs over the landed kline message table.

Both read the messages with Structured Streaming, process everything landed
(``availableNow``) in checkpointed micro-batches, and return what their sink
tables read back as.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.times import literal_ms
from tickweave.operators import klines as K
from tickweave.plans.crypto import DEFAULT_AS_OF, crypto_bars
from tickweave.session import prepare, run_dir
from tickweave.sinks.parquet import read_back
from tickweave.streaming import klines as S

# Landed message files in the data folder, or folders of such files.
MESSAGES = "kline_messages*.parquet"
LIVE_COLUMNS = [
    "symbol", "interval", "open_time", "close_time", "open", "high", "low", "close", "volume", "quote_volume",
    "count", "taker_buy_volume", "taker_buy_quote_volume", "event_time",
]


def stream_closed_bars(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Typed closed bars from the message stream, one row per (pair, interval, open time).

    Malformed messages are counted per micro-batch in a metrics table beside
    the bar table; they never stop the stream.
    """
    prepare(spark)
    base = store or run_dir(spark, "closed_bars")
    sink = S.closed_bar_sink(spark, f"{base}/bars", f"{base}/metrics")
    S.run_available(spark, root, MESSAGES, f"{base}/checkpoint", sink)
    empty = spark.createDataFrame([], S.STORED_BAR_SCHEMA).withColumnRenamed("symbol", "pair")
    return read_back(spark, f"{base}/bars", empty).select(*S.CLOSED_BAR_COLUMNS)


def stored_minute_history(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stored one-minute perpetual bars: finished, one row per key, the latest fetch."""
    b = crypto_bars(spark, root).where((F.col("market") == "um") & (F.col("interval") == "1m"))
    clean = K.latest_fetch(K.finished(b, literal_ms(as_of)))
    return clean.select(
        "symbol",
        "interval",
        F.timestamp_millis("open_ms").alias("open_time"),
        F.timestamp_millis("close_ms").alias("close_time"),
        "open", "high", "low", "close", "volume", "quote_volume", "count", "taker_buy_volume", "taker_buy_quote_volume",
    )


def live_bar_stream(
    spark: SparkSession, root: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Closed streamed bars stored when their pair's batch is continuous with
    stored history; the other pairs' bars go to a quarantine table.

    Returns the accepted streamed rows of the bar table.
    """
    prepare(spark)
    base = store or run_dir(spark, "live_bars")
    table = f"{base}/bars"
    if not store or S.read_stored(spark, table) is None:
        S.seed_bar_table(stored_minute_history(spark, root), table)
    sink = S.gated_sink(spark, table, f"{base}/quarantine")
    S.run_available(spark, root, MESSAGES, f"{base}/checkpoint", sink, max_files_per_trigger)
    stored = read_back(spark, table, spark.createDataFrame([], S.STORED_BAR_SCHEMA))
    return stored.where(F.col("event_time").isNotNull()).select(*LIVE_COLUMNS)
