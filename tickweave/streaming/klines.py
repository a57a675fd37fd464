"""Structured Streaming over landed kline messages.

Messages are JSON, either ``{"stream": ..., "data": {...}}`` or the bare data
object, with the bar under ``k``. Keys differ only by case (``v``/``V``,
``q``/``Q``, ``t``/``T``), so fields are read through variant paths, which are
case-sensitive, instead of struct fields. Text that is not JSON parses to null
and is dropped.

Sinks are ``foreachBatch`` functions that write keyed upserts, so a replayed
micro-batch (after a restart from the checkpoint) leaves the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.functions.times import DAY_MS, SECOND_MS, interval_ms, ms_to_ts, ts_to_ms
from tickweave.sinks.parquet import overwrite, read_back, read_stored, staged, upsert_keep_latest, write_partitioned

# Text fields of a kline and the output column each becomes.
PRICE_FIELDS = {"o": "open", "c": "close", "h": "high", "l": "low", "v": "volume", "q": "quote_volume",
                "V": "taker_buy_volume", "Q": "taker_buy_quote_volume"}
BAR_KEY = ["pair", "interval", "open_time"]
CLOSED_BAR_COLUMNS = [
    "pair", "interval", "event_time", "open_time", "close_time", "open", "close", "high", "low", "volume",
    "quote_volume", "taker_buy_volume", "taker_buy_quote_volume", "count",
]
# A pair whose stored history ends more than this before its first streamed bar is rejected.
STALE_HISTORY_MS = 30 * DAY_MS
# The first streamed bar may open at most this long after the stored last close.
RESUME_SLACK_MS = SECOND_MS


def _get(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Typed kline fields of every message, with three flags.

    ``closed`` tells whether the bar is final, ``has_bar`` whether the message
    is JSON with a bar in it, and ``valid`` whether that bar has all its fields.
    """
    v = F.try_parse_json(F.col("payload"))
    data = F.coalesce(_get(v, "$.data", "variant"), v)
    k = _get(data, "$.k", "variant")
    fields = [
        _get(k, "$.s", "string").alias("pair"),
        _get(k, "$.i", "string").alias("interval"),
        _get(data, "$.E", "bigint").alias("event_ms"),
        _get(k, "$.t", "bigint").alias("open_ms"),
        _get(k, "$.T", "bigint").alias("close_ms"),
        *[_get(k, f"$.{src}", "string").try_cast("double").alias(dst) for src, dst in PRICE_FIELDS.items()],
        _get(k, "$.n", "bigint").alias("count"),
        _get(k, "$.x", "boolean").alias("closed"),
    ]
    has_bar = k.isNotNull() & ~F.coalesce(F.is_variant_null(k), F.lit(True))
    parsed = messages.select("msg_offset", "received_at", *fields, has_bar.alias("has_bar"))
    required = ["pair", "interval", "event_ms", "open_ms", "close_ms", "count", "closed", *PRICE_FIELDS.values()]
    valid = F.lit(True)
    for c in required:
        valid = valid & F.col(c).isNotNull()
    return parsed.withColumn("valid", valid)


def closed_bars(parsed: DataFrame, whole: bool = True) -> DataFrame:
    """Closed bars, typed, one row per message; with ``whole`` only those that have all their fields."""
    ok = parsed.where(F.col("valid" if whole else "has_bar") & F.col("closed"))
    return ok.select(
        "pair",
        "interval",
        ms_to_ts(F.col("event_ms")).alias("event_time"),
        ms_to_ts(F.col("open_ms")).alias("open_time"),
        ms_to_ts(F.col("close_ms")).alias("close_time"),
        "open",
        "close",
        "high",
        "low",
        "volume",
        "quote_volume",
        "taker_buy_volume",
        "taker_buy_quote_volume",
        "count",
        F.to_date(ms_to_ts(F.col("open_ms"))).alias("date"),
    )


def closed_bar_sink(spark: SparkSession, table: str, metrics: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: upsert the batch's closed bars and log its malformed count.

    A bar that lacks a field or has one that does not parse is kept, with a null.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_messages(batch).persist()
        try:
            bars = closed_bars(parsed, whole=False).dropDuplicates(BAR_KEY)
            upsert_keep_latest(spark, bars, table, BAR_KEY, ["date"], sort_cols=["pair", "open_time"])
            counts = parsed.agg(
                F.lit(batch_id).cast("long").alias("batch_id"),
                F.count(F.lit(1)).alias("messages"),
                F.count(F.when(~F.col("has_bar"), 1)).alias("malformed"),
            )
            upsert_keep_latest(spark, counts.withColumn("part", F.lit(0)), metrics, ["batch_id"], ["part"])
        finally:
            parsed.unpersist()

    return write


def continuity_gate(bars: DataFrame, stored_last: DataFrame) -> DataFrame:
    """Flag each pair's streamed bars ``accepted`` or not.

    A pair is accepted only if its consecutive open times never differ by
    more than one step, its first bar opens at most 1 s after the stored last
    close (an overlap passes), and that close lies within 30 days before the
    first streamed bar. ``bars`` has one row per key; ``stored_last`` has
    (symbol, interval, last_close_ms).
    """
    b = bars.withColumn("__open_ms", ts_to_ms(F.col("open_time"))).withColumn(
        "__step", interval_ms(F.col("interval"))
    )
    w = Window.partitionBy("pair", "interval").orderBy("__open_ms")
    b = b.withColumn("__gap", F.col("__open_ms") - F.lag("__open_ms").over(w))
    per_pair = b.groupBy("pair", "interval").agg(
        F.max("__gap").alias("__max_gap"), F.min("__open_ms").alias("__first_ms"), F.first("__step").alias("__s")
    )
    last = stored_last.select(F.col("symbol").alias("pair"), "interval", "last_close_ms")
    decision = per_pair.join(last, ["pair", "interval"], "left").select(
        "pair",
        "interval",
        F.coalesce(
            (F.coalesce(F.col("__max_gap"), F.lit(0)) <= F.col("__s"))
            & (F.col("__first_ms") <= F.col("last_close_ms") + RESUME_SLACK_MS)
            & (F.col("last_close_ms") >= F.col("__first_ms") - STALE_HISTORY_MS),
            F.lit(False),
        ).alias("accepted"),
    )
    return bars.join(decision, ["pair", "interval"], "left")


def last_closes(spark: SparkSession, table: str) -> DataFrame:
    """Latest close per (symbol, interval) of a gated bar table, from the small table kept beside it.

    Where that does not exist yet, it is made from the bars, once.
    """
    closes = read_stored(spark, f"{table}-closes")
    if closes is None:
        bars = read_back(spark, table, spark.createDataFrame([], STORED_BAR_SCHEMA))
        found = bars.groupBy("symbol", "interval").agg(F.max(ts_to_ms(F.col("close_time"))).alias("last_close_ms"))
        return staged(found, f"{table}-closes")
    return closes


def gated_sink(spark: SparkSession, table: str, quarantine: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function: accept continuous pairs into ``table`` (incoming
    wins), send the rest to ``quarantine``.

    A batch reads one row per pair to decide, and of the bars only the days it
    writes to. The closes move on last, and only for accepted pairs, so a batch
    that is played again decides as before and leaves the same tables.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        bars = closed_bars(parse_messages(batch)).dropDuplicates(BAR_KEY).persist()
        try:
            if bars.isEmpty():
                return
            closes = last_closes(spark, table)
            gated = continuity_gate(bars, closes).persist()
            accepted = gated.where(F.col("accepted")).drop("accepted").withColumnRenamed("pair", "symbol")
            rejected = gated.where(~F.col("accepted")).drop("accepted").withColumn("batch_id", F.lit(batch_id))
            upsert_keep_latest(
                spark, accepted, table, ["symbol", "interval", "open_time"], ["date"], sort_cols=["symbol", "open_time"]
            )
            upsert_keep_latest(spark, rejected, quarantine, BAR_KEY, ["date"])
            reached = accepted.select("symbol", "interval", ts_to_ms(F.col("close_time")).alias("last_close_ms"))
            latest = closes.unionByName(reached).groupBy("symbol", "interval").agg(F.max("last_close_ms").alias("last_close_ms"))
            overwrite(latest, f"{table}-closes")
            gated.unpersist()
        finally:
            bars.unpersist()

    return write


def run_available(
    spark: SparkSession,
    folder: str,
    pattern: str,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> None:
    """Process the Parquet files landed in ``folder`` whose name matches
    ``pattern``, or that lie in folders with such names; a rerun resumes from
    ``checkpoint`` and only sees files landed since. By default everything
    available is processed and the query stops; pass
    ``trigger={"processingTime": "1 minute"}`` to keep it running.
    """
    landed = f"{folder.rstrip('/')}/{pattern}"
    reader = spark.readStream.schema(spark.read.parquet(landed).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landed)
    q = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    q.awaitTermination()


STORED_BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("open_time", T.TimestampType()),
        T.StructField("close_time", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("quote_volume", T.DoubleType()),
        T.StructField("taker_buy_volume", T.DoubleType()),
        T.StructField("taker_buy_quote_volume", T.DoubleType()),
        T.StructField("count", T.LongType()),
        T.StructField("date", T.DateType()),
    ]
)


def seed_bar_table(history: DataFrame, table: str) -> None:
    """Write stored history rows (no event time) in the gated table's layout."""
    rows = history.select(
        "symbol",
        "interval",
        F.lit(None).cast("timestamp").alias("event_time"),
        "open_time",
        "close_time",
        "open",
        "close",
        "high",
        "low",
        "volume",
        "quote_volume",
        "taker_buy_volume",
        "taker_buy_quote_volume",
        F.col("count").cast("long").alias("count"),
        F.to_date("open_time").alias("date"),
    )
    write_partitioned(rows, table, ["date"], sort_cols=["symbol", "open_time"])
