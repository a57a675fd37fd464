"""Tick-trade jobs: normalization, time-of-day slices, minute bars from
ticks, buy/sell flow, imbalance factors and trade-size profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.operators import orderflow as OF
from tickweave.operators.bars import minute_bars_from_trades
from tickweave.session import prepare, run_dir
from tickweave.sinks.parquet import append_new_partitions, missing_partitions, read_back
from tickweave.sources.tables import table_path
from tickweave.sources.ticks import TICK_TRADES_SCHEMA, normalize_trades, parse_time_of_day, select_trades

TRADE_COLUMNS = ["code", "datetime", "ex_order_id", "cancel", "bs", "price", "volume", "sell_id", "buy_id"]
SESSION_OPEN = "09:30:00.000"
SESSION_SLICE_END = "10:00:00.000"


def raw_trades(spark: SparkSession, root: str) -> DataFrame:
    """Landed tick rows read with their declared schema."""
    return spark.read.schema(TICK_TRADES_SCHEMA).parquet(table_path(root, "tick_trades"))


def trades(
    spark: SparkSession,
    root: str,
    codes: Sequence[str] | None = None,
    start: str | None = None,
    end: str | None = None,
    fills_only: bool = False,
) -> DataFrame:
    """Normalized trades, narrowed in the scan by code, time of day and fill flag."""
    start_ms = parse_time_of_day(start) if start else None
    end_ms = parse_time_of_day(end) if end else None
    return normalize_trades(select_trades(raw_trades(spark, root), codes, start_ms, end_ms, fills_only))


def tick_trades_ingest(spark: SparkSession, root: str, force: bool = False, store: str | None = None) -> DataFrame:
    """Typed trade table partitioned by trade date; dates already stored are not read again unless forced."""
    prepare(spark)
    path = store or run_dir(spark, "trades")
    raw = raw_trades(spark, root)
    missing = None if force else missing_partitions(raw.select("trade_date"), path)
    normalized = normalize_trades(raw if missing is None else raw.where(F.col("trade_date").isin(missing)))
    append_new_partitions(spark, normalized, path, "trade_date", sort_cols=["code", "datetime"], force=force)
    return read_back(spark, path, normalized).select(*TRADE_COLUMNS)


def filter_time_of_day(
    spark: SparkSession,
    root: str,
    codes: Sequence[str] | None = None,
    start: str = SESSION_OPEN,
    end: str = SESSION_SLICE_END,
    fills_only: bool = False,
) -> DataFrame:
    """Trades of the chosen codes within an inclusive time-of-day range, with ``amt``."""
    prepare(spark)
    t = trades(spark, root, codes, start, end, fills_only)
    return t.select(
        "code", "datetime", "ex_order_id", "bs", "price", "volume", (F.col("price") * F.col("volume")).alias("amt")
    )


def minute_bars_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars from fills, labelled by the right edge of the minute."""
    prepare(spark)
    out = minute_bars_from_trades(trades(spark, root, fills_only=True))
    return out.select("code", "datetime", "open", "high", "low", "close", "volume", "amount", "trades")


def side_flow(spark: SparkSession, root: str, start: str = SESSION_OPEN, end: str = SESSION_SLICE_END) -> DataFrame:
    """Buy and sell amount per share and minute over a session slice; one-sided minutes dropped."""
    prepare(spark)
    minutes = OF.side_amounts(trades(spark, root, start=start, end=end, fills_only=True))
    return minutes.where((F.col("buy") > 0) & (F.col("sell") > 0)).select("code", "minute", "buy", "sell")


def order_flow_report(
    spark: SparkSession, root: str, start: str = SESSION_OPEN, end: str = SESSION_SLICE_END
) -> DataFrame:
    """Per share, statistics of the minute buy/sell imbalance over a session window."""
    prepare(spark)
    minutes = OF.side_amounts(trades(spark, root, start=start, end=end, fills_only=True))
    both = minutes.where(F.col("buy").isNotNull() & F.col("sell").isNotNull())
    return OF.imbalance_factors(both)


def _fill_amounts(spark: SparkSession, root: str) -> DataFrame:
    return trades(spark, root, fills_only=True).select("code", (F.col("price") * F.col("volume")).alias("amt"))


def trade_size_profile(spark: SparkSession, root: str, bins: int = 200) -> DataFrame:
    """Per-share trade amount statistics and an equal-width histogram."""
    prepare(spark)
    return OF.size_histogram(_fill_amounts(spark, root), bins)


def trade_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-share p50, p90 and p99 of trade amount, with exact counts."""
    prepare(spark)
    return OF.amount_quantiles(_fill_amounts(spark, root))
