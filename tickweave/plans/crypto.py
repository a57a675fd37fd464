"""Crypto derivative jobs over landed exchange bars, contracts, funding,
positioning and the coin catalog.

Times in the landed tables are epoch integers that mix milliseconds and
microseconds; every job cuts them to milliseconds before use and returns UTC
timestamps. ``as_of`` and other times are arguments, never the clock.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickweave.functions.codes import base_asset, unlevered
from tickweave.functions.times import epoch_ms, literal_ms, ms_to_ts, ts_to_ms
from tickweave.operators import enrich as EN
from tickweave.operators import klines as K
from tickweave.operators.sequence import latest_per_key
from tickweave.session import prepare, run_dir
from tickweave.sinks.parquet import export_csv, merge_keep_existing, read_back, staged, upsert_keep_latest
from tickweave.sources.tables import read_table

DEFAULT_AS_OF = "2025-02-01 00:00:00"
DEFAULT_START = "2024-11-01 00:00:00"
SYNC_INTERVALS = ["1m", "1h", "1d"]
# More than this many steps behind means the range comes from monthly archives.
ARCHIVE_STEPS = 720


def crypto_bars(spark: SparkSession, root: str) -> DataFrame:
    return K.with_ms(read_table(spark, root, "crypto_bars"))


def contracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "contracts")


def _month(ms_col: str = "open_ms"):
    ts = ms_to_ts(F.col(ms_col))
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def normalize_times(spark: SparkSession, root: str) -> DataFrame:
    """Every bar row with millisecond epochs, UTC times, close boundary and date key."""
    prepare(spark)
    b = crypto_bars(spark, root)
    return b.select(
        "symbol",
        "market",
        "interval",
        F.col("open_ms"),
        ms_to_ts(F.col("open_ms")).alias("open_time"),
        ms_to_ts(F.col("close_ms")).alias("close_time"),
        ms_to_ts(F.col("close_ms") + 1).alias("close_boundary"),
        F.date_format(ms_to_ts(F.col("open_ms")), "yyyy-MM-dd").alias("open_date"),
    )


def drop_zero_volume(spark: SparkSession, root: str) -> DataFrame:
    """Bars with positive quote volume; 1s and 1m bars are all kept."""
    prepare(spark)
    b = read_table(spark, root, "crypto_bars")
    return K.drop_zero_volume(b).select("symbol", "interval", "market", "open_time", "quote_volume", "volume")


def read_bars(
    spark: SparkSession,
    root: str,
    start: str = "2025-01-31 00:00:00",
    end: str = "2025-01-31 12:00:00",
    columns: Sequence[str] | None = None,
    filters: dict[str, str] | None = None,
) -> DataFrame:
    """Bars with ``start - 2 s < open_time <= end`` meeting equality filters, projected.

    The window is also stated on the raw epoch column, once per epoch unit, so
    the Parquet scan can skip row groups; the exact test runs after the cut to
    milliseconds.
    """
    prepare(spark)
    lo = literal_ms(start) - 2000
    hi = literal_ms(end)
    raw = read_table(spark, root, "crypto_bars")
    ot = F.col("open_time")
    pushable = ((ot > lo) & (ot <= hi)) | ((ot >= (lo + 1) * 1000) & (ot < (hi + 1) * 1000))
    df = raw.where(pushable)
    for k, v in (filters or {}).items():
        df = df.where(F.col(k) == F.lit(v))
    ms = epoch_ms(ot)
    df = df.where((ms > lo) & (ms <= hi)).withColumn("open_time", ms_to_ts(ms))
    cols = list(columns) if columns else ["symbol", "interval", "market", "open_time", "open", "high", "low", "close", "volume"]
    return df.select(*cols)


UPSERT_COLUMNS = [
    "symbol", "market", "interval", "open_time", "close_time", "open", "high", "low", "close", "volume",
    "quote_volume", "count", "ingested_at",
]


def bars_upsert_latest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Keyed upsert of bars where the most recently fetched row wins.

    The stored table is partitioned by (market, interval, month); a batch
    rewrites only the partitions it touches.
    """
    prepare(spark)
    latest = K.latest_fetch(crypto_bars(spark, root))
    batch = latest.select(
        "symbol", "market", "interval",
        ms_to_ts(F.col("open_ms")).alias("open_time"), ms_to_ts(F.col("close_ms")).alias("close_time"),
        "open", "high", "low", "close", "volume", "quote_volume", "count", "ingested_at",
        _month().alias("month"),
    )
    path = store or run_dir(spark, "bars_latest")
    upsert_keep_latest(spark, batch, path, ["symbol", "market", "interval", "open_time"], ["market", "interval", "month"])
    return read_back(spark, path, batch).select(*UPSERT_COLUMNS)


HISTORY_COLUMNS = [
    "symbol", "market", "interval", "open_time", "close_time", "open", "high", "low", "close", "volume",
    "quote_volume", "count", "taker_buy_volume", "taker_buy_quote_volume", "synthetic",
]


def repaired_history(bars: DataFrame, as_of_ms: int, drop_zero: bool = False) -> DataFrame:
    """Finished, deduplicated bars with interior holes filled by synthetic bars."""
    done = K.finished(bars, as_of_ms)
    clean = K.latest_fetch(K.bucketed(done))
    if drop_zero:
        # Which bars stay is known only once the latest fetch is.
        return K.drop_zero_volume(K.fill_gaps(K.drop_zero_volume(clean)))
    return K.fill_gaps(clean, K.edge_times(done))


def crypto_history_sync(
    spark: SparkSession,
    root: str,
    as_of: str = DEFAULT_AS_OF,
    drop_zero_volume: bool = False,
    store: str | None = None,
) -> DataFrame:
    """Cleaned, gap-free bar history merged into the stored table (stored rows win)."""
    prepare(spark)
    as_of_ms = literal_ms(as_of)
    repaired = repaired_history(crypto_bars(spark, root), as_of_ms, drop_zero_volume)
    rows = K.history_rows(repaired).withColumn("month", (F.year("open_time") * 100 + F.month("open_time")).cast("int"))
    path = store or run_dir(spark, "bar_history")
    merge_keep_existing(
        spark, rows, path, ["symbol", "market", "interval", "open_time"], ["market", "interval", "month"],
        sort_cols=["symbol", "open_time"], before=F.col("open_time") < ms_to_ts(F.lit(as_of_ms)),
    )
    return read_back(spark, path, rows).select(*HISTORY_COLUMNS)


def detect_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each hole in a bar series with the open times on either side."""
    prepare(spark)
    landed = crypto_bars(spark, root).select(*K.SERIES, "open_ms")
    g = K.gaps(K.bucketed(landed).distinct(), K.edge_times(landed))
    return g.select(
        *K.SERIES,
        ms_to_ts(F.col("prev_ms")).alias("prev_open_time"),
        ms_to_ts(F.col("next_ms")).alias("next_open_time"),
        "missing",
    )


def hourly_perp_bars(spark: SparkSession, root: str) -> DataFrame:
    """Finished hourly perpetual bars, re-fetched ones included, with their boundary ``t_ms`` (close + 1 ms)."""
    b = K.finished(crypto_bars(spark, root), None).where((F.col("market") == "um") & (F.col("interval") == "1h"))
    return b.select("symbol", (F.col("close_ms") + 1).alias("t_ms"), "open_ms", "close", "volume", "ingested_at")


def perp_bar_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Hourly perpetual bars with funding rate, funding interval, open interest
    and long/short ratio attached by bar boundary; one row per bar."""
    prepare(spark)
    funding, metrics = read_table(spark, root, "funding_rates"), read_table(spark, root, "market_metrics")
    out = EN.attach_derivatives(hourly_perp_bars(spark, root), "ingested_at", funding, metrics)
    return out.select(
        "symbol", ms_to_ts(F.col("open_ms")).alias("open_time"), "close", "volume", "funding_rate", "mark_price",
        "funding_interval", "open_interest", "oi_value", "long_short_account",
    )


def attach_spot_existence(spark: SparkSession, root: str) -> DataFrame:
    """Hourly futures bars flagged with whether spot bars of the symbol exist,
    spot volume carried forward up to 30 days."""
    prepare(spark)
    out = EN.spot_existence(crypto_bars(spark, root).where(F.col("interval") == "1h"))
    return out.select("symbol", ms_to_ts(F.col("open_ms")).alias("open_time"), "spot_volume", "has_spot")


def funding_events(spark: SparkSession, root: str) -> DataFrame:
    """Landed funding rows, one per symbol and second (``funding_ms``)."""
    f = read_table(spark, root, "funding_rates").withColumn(
        "funding_ms", F.col("calc_time") - F.pmod(F.col("calc_time"), F.lit(1000))
    )
    return latest_per_key(f, ["symbol", "funding_ms"], "calc_time")


def funding_history_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Typed funding rows, one per (symbol, funding second), merged into stored history (stored wins)."""
    prepare(spark)
    rows = funding_events(spark, root).select(
        "symbol",
        ms_to_ts(F.col("funding_ms")).alias("funding_time"),
        F.col("funding_interval_hours").cast("int").alias("funding_interval_hours"),
        F.col("last_funding_rate").try_cast("double").alias("funding_rate"),
        F.col("mark_price").try_cast("double").alias("mark_price"),
        _month("funding_ms").alias("month"),
    )
    path = store or run_dir(spark, "funding")
    merge_keep_existing(spark, rows, path, ["symbol", "funding_time"], ["month"], sort_cols=["symbol", "funding_time"])
    return read_back(spark, path, rows).select(
        "symbol", "funding_time", "funding_interval_hours", "funding_rate", "mark_price"
    )


POSITIONING_VALUES = [
    "sum_open_interest", "sum_open_interest_value", "count_toptrader_long_short_ratio",
    "sum_toptrader_long_short_ratio", "count_long_short_ratio", "sum_taker_long_short_vol_ratio",
]


def positioning_ingest(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Five-minute positioning rows keyed by (symbol, floored time), upserted (incoming wins)."""
    prepare(spark)
    slots = EN.positioning_slots(read_table(spark, root, "market_metrics"))
    rows = slots.select(
        "symbol", ms_to_ts(F.col("slot_ms")).alias("datetime"), *POSITIONING_VALUES, _month("slot_ms").alias("month")
    )
    path = store or run_dir(spark, "positioning")
    upsert_keep_latest(spark, rows, path, ["symbol", "datetime"], ["month"], sort_cols=["symbol", "datetime"])
    return read_back(spark, path, rows).select("symbol", "datetime", *POSITIONING_VALUES)


def contract_universe(spark: SparkSession, root: str) -> DataFrame:
    """Live trading USDT perpetuals and the history set of perpetuals less USDC pairs."""
    prepare(spark)
    c = contracts(spark, root)
    perp = F.col("contract_type") == "PERPETUAL"
    live = perp & (F.col("status") == "TRADING") & (F.col("quote_asset") == "USDT")
    history = perp & (F.col("quote_asset") != "USDC")
    agg = c.groupBy("symbol").agg(F.bool_or(live).alias("live"), F.bool_or(history).alias("history"))
    return agg.where(F.col("live") | F.col("history"))


def union_universe(spark: SparkSession, root: str) -> DataFrame:
    """One perpetual row per symbol: the live listing when present, else the hand-kept one."""
    prepare(spark)
    c = contracts(spark, root).where(F.col("contract_type") == "PERPETUAL")
    row = F.struct("status", "onboard_date", "delivery_date", "listing_source")
    pick = F.max_by(row, (F.col("listing_source") == "live").cast("int")).alias("r")
    return c.groupBy("symbol").agg(pick).select("symbol", "r.*")


def futures_with_spot(spark: SparkSession, root: str) -> DataFrame:
    """Live USDT futures that trade and whose pair also trades on spot with spot permission.

    Dated contracts, whose symbols end with a date, have no spot pair of their own.
    """
    prepare(spark)
    c = contracts(spark, root)
    has_spot = F.exists(F.col("spot_permissions"), lambda perms: F.array_contains(perms, "SPOT"))
    ok = (
        F.col("symbol").endswith("USDT")
        & (F.col("listing_source") == "live")
        & (F.col("status") == "TRADING")
        & (F.col("quote_asset") == "USDT")
        & (F.col("spot_status") == "TRADING")
        & has_spot
    )
    return c.where(ok).select("symbol", "base_asset", "quote_asset").dropDuplicates(["symbol"])


def missing_symbols(spark: SparkSession, root: str, at: str = "2025-01-31 23:00:00") -> DataFrame:
    """Stored symbols absent from the listing, and trading perpetuals with no hourly bar at ``at``."""
    prepare(spark)
    bars = crypto_bars(spark, root).where(F.col("market") == "um")
    c = contracts(spark, root)
    listed = c.select("symbol").distinct()
    unlisted = bars.select("symbol").distinct().join(listed, "symbol", "left_anti").withColumn("kind", F.lit("unlisted"))
    trading = c.where((F.col("status") == "TRADING") & (F.col("contract_type") == "PERPETUAL")).select("symbol").distinct()
    at_bars = bars.where((F.col("interval") == "1h") & (F.col("open_ms") == F.lit(literal_ms(at)))).select("symbol")
    no_bar = trading.join(at_bars, "symbol", "left_anti").withColumn("kind", F.lit("no_bar"))
    return unlisted.unionByName(no_bar)


def _perpetual_symbols(c: DataFrame) -> DataFrame:
    return c.where(F.col("contract_type") == "PERPETUAL").select("symbol").distinct()


def high_water_marks(spark: SparkSession, root: str, default_start: str = DEFAULT_START) -> DataFrame:
    """Latest stored close time per perpetual and interval, or a default start when none."""
    prepare(spark)
    universe = _perpetual_symbols(contracts(spark, root)).select(
        "symbol", F.explode(F.array(*[F.lit(i) for i in SYNC_INTERVALS])).alias("interval")
    )
    latest = (
        crypto_bars(spark, root)
        .where(F.col("market") == "um")
        .groupBy("symbol", "interval")
        .agg(F.max("close_ms").alias("latest_ms"))
    )
    j = universe.join(latest, ["symbol", "interval"], "left")
    return j.select(
        "symbol",
        "interval",
        F.coalesce(ms_to_ts(F.col("latest_ms")), F.to_timestamp(F.lit(default_start))).alias("latest"),
        F.col("latest_ms").isNotNull().alias("stored"),
    )


def stale_ranges(
    spark: SparkSession,
    root: str,
    start: str = DEFAULT_START,
    as_of: str = DEFAULT_AS_OF,
    interval: str = "1h",
    max_lookback_days: int | None = None,
) -> DataFrame:
    """Missing (symbol, from, to) ranges per perpetual, clipped to listing and delivery dates.

    ``max_lookback_days`` clips ranges for feeds that only serve recent
    history (positioning data reaches back 29 days).
    """
    prepare(spark)
    c = contracts(spark, root).where((F.col("contract_type") == "PERPETUAL") & ~F.col("symbol").endswith("USDC"))
    dates = F.struct(ts_to_ms(F.col("onboard_date")).alias("on"), ts_to_ms(F.col("delivery_date")).alias("off"))
    per = c.groupBy("symbol").agg(F.max_by(dates, (F.col("listing_source") == "live").cast("int")).alias("d"))
    latest = (
        crypto_bars(spark, root)
        .where((F.col("market") == "um") & (F.col("interval") == interval))
        .groupBy("symbol")
        .agg(F.max("close_ms").alias("latest_ms"))
    )
    step = F.lit(interval_ms_of(interval)).cast("long")
    floor_ms = literal_ms(start)
    if max_lookback_days is not None:
        floor_ms = max(floor_ms, literal_ms(as_of) - max_lookback_days * 86_400_000)
    j = per.join(latest, "symbol", "left").select(
        "symbol",
        F.greatest(F.lit(floor_ms), F.col("d.on"), F.coalesce("latest_ms", F.lit(floor_ms))).alias("f"),
        F.least(F.lit(literal_ms(as_of)), F.col("d.off")).alias("t"),
    )
    span = F.col("t") - F.col("f")
    return j.where(span >= step).select(
        "symbol",
        ms_to_ts(F.col("f")).alias("from_time"),
        ms_to_ts(F.col("t")).alias("to_time"),
        F.when(span > step * ARCHIVE_STEPS, F.lit("archive")).otherwise(F.lit("api")).alias("source"),
    )


def interval_ms_of(interval: str) -> int:
    from tickweave.functions.times import INTERVAL_MS

    return INTERVAL_MS[interval]


def completeness_check(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, interval: str = "1h", allow_missing: int = 1
) -> DataFrame:
    """Whether the newest bar time of a sync has enough distinct contracts."""
    prepare(spark)
    as_of_ms = literal_ms(as_of)
    step = interval_ms_of(interval)
    recent = crypto_bars(spark, root).where(
        (F.col("market") == "um")
        & (F.col("interval") == interval)
        & (F.col("close_ms") > as_of_ms - 2 * step)
        & (F.col("close_ms") <= as_of_ms)
    )
    per_time = recent.groupBy("close_ms").agg(F.countDistinct("symbol").alias("n"))
    newest = per_time.agg(F.max_by("n", "close_ms").alias("present"), F.max("close_ms").alias("newest_ms"))
    expected = (
        contracts(spark, root)
        .where((F.col("status") == "TRADING") & (F.col("contract_type") == "PERPETUAL"))
        .agg(F.countDistinct("symbol").alias("expected"))
    )
    j = newest.withColumn("__k", F.lit(1)).join(expected.withColumn("__k", F.lit(1)), "__k")
    return j.select(
        ms_to_ts(F.col("newest_ms")).alias("newest"),
        F.col("present").cast("long").alias("present"),
        F.col("expected").cast("long").alias("expected"),
        F.coalesce(F.col("present") >= F.col("expected") - allow_missing, F.lit(False)).alias("complete"),
    )


def coin_ticker_map(coins: DataFrame) -> DataFrame:
    """Per non-empty lower-cased ticker, the coin with the largest market cap (ties: smaller id)."""
    c = coins.withColumn("ticker", F.lower(F.col("symbol"))).where(
        F.col("ticker").isNotNull() & (F.col("ticker") != "")
    )
    rank = F.struct(F.col("market_cap").isNull().alias("n"), (-F.col("market_cap")).alias("m"), F.col("id").alias("i"))
    row = F.struct(F.col("id").alias("coin_id"), "market_cap", "total_supply", "circulating_supply")
    return c.groupBy("ticker").agg(F.min_by(row, rank).alias("r")).select("ticker", "r.*")


def top_coin_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """The largest coin of each non-empty lower-cased ticker."""
    prepare(spark)
    return coin_ticker_map(read_table(spark, root, "coin_markets")).select("ticker", "coin_id", "market_cap")


def base_assets(spark: SparkSession, root: str) -> DataFrame:
    """Base asset and unlevered form of every distinct contract symbol."""
    prepare(spark)
    s = contracts(spark, root).select("symbol").distinct()
    return s.select("symbol", base_asset(F.col("symbol")).alias("base"), unlevered(F.col("symbol")).alias("unlevered"))


MAPPING_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("base", T.StringType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("total_supply", T.DoubleType()),
        T.StructField("circulating_supply", T.DoubleType()),
    ]
)


def market_cap_mapping_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each contract mapped to the largest coin sharing its base ticker, exported as CSV."""
    prepare(spark)
    tickers = coin_ticker_map(read_table(spark, root, "coin_markets"))
    s = contracts(spark, root).select("symbol").distinct().withColumn("base", base_asset(F.col("symbol")))
    mapped = s.join(tickers, F.lower(F.col("base")) == F.col("ticker")).select(
        "symbol", "base", "coin_id", "market_cap", "total_supply", "circulating_supply"
    )
    path = out or run_dir(spark, "market_cap_mapping")
    export_csv(mapped, path, ["symbol"])
    return spark.read.schema(MAPPING_SCHEMA).option("header", True).csv(path)


def normalize_market_caps(spark: SparkSession, root: str) -> DataFrame:
    """Coin catalog with upper-case tickers and the market-cap to diluted-value ratio."""
    prepare(spark)
    c = read_table(spark, root, "coin_markets")
    t = F.upper(F.trim(F.col("symbol")))
    fdv = F.col("fully_diluted_valuation")
    ratio = (
        F.when(fdv.isNull() | (fdv == 0), F.lit(1.0))
        .when(F.col("market_cap").isNull(), F.lit(None).cast("double"))
        .otherwise(F.col("market_cap") / fdv)
    )
    return c.select(
        "id",
        F.when(t != "", t).alias("ticker"),
        "name",
        "current_price",
        "market_cap",
        "market_cap_rank",
        "total_supply",
        "circulating_supply",
        ratio.alias("mcap_fdv_ratio"),
    )


def supply_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Daily supply rows per contract: the mapped coin's total supply and
    market-cap to diluted-value ratio on the catalog's update date."""
    coins = read_table(spark, root, "coin_markets")
    tickers = coin_ticker_map(coins).join(
        coins.select(
            F.col("id").alias("coin_id"),
            "last_updated",
            F.try_divide(F.col("market_cap"), F.col("fully_diluted_valuation")).alias("mcap_fdv_ratio"),
        ),
        "coin_id",
    )
    s = contracts(spark, root).select("symbol").distinct().withColumn("base", base_asset(F.col("symbol")))
    mapped = s.join(tickers, F.lower(F.col("base")) == F.col("ticker"))
    day = F.date_trunc("day", F.col("last_updated"))
    rows = mapped.select("symbol", ts_to_ms(day).alias("t_ms"), "total_supply", "mcap_fdv_ratio", "last_updated")
    return latest_per_key(rows, ["symbol", "t_ms"], "last_updated").drop("last_updated")


def attach_supply(spark: SparkSession, root: str, back_fill: bool = True, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily perpetual bars with the mapped coin's supply and diluted-value ratio
    attached as of the bar's date (see ``operators.enrich.attach_supply``)."""
    prepare(spark)
    b = crypto_bars(spark, root).where((F.col("market") == "um") & (F.col("interval") == "1d"))
    bars = K.latest_fetch(K.finished(b, literal_ms(as_of))).select(
        "symbol", F.col("open_ms").alias("t_ms"), "close", "volume"
    )
    out = EN.attach_supply(bars, supply_snapshots(spark, root), back_fill)
    return out.select(
        "symbol", ms_to_ts(F.col("t_ms")).alias("open_time"), "close", "volume", "total_supply", "mcap_fdv_ratio"
    )


def export_jdbc_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bars prepared for a relational load: UTC times, one row per (code, close
    time), the most recently fetched row kept."""
    prepare(spark)
    b = crypto_bars(spark, root)
    one = latest_per_key(b, ["symbol", "market", "interval", "close_ms"], "ingested_at")
    return one.select(
        F.col("symbol").alias("code"), "market", "interval",
        ms_to_ts(F.col("open_ms")).alias("open_time"), ms_to_ts(F.col("close_ms")).alias("close_time"),
        "open", "high", "low", "close", "volume", "quote_volume", "count", "taker_buy_volume",
        "taker_buy_quote_volume",
    )


def merge_statement(table: str, staging: str, columns: Sequence[str], keys: Sequence[str]) -> str:
    """The database-side MERGE that loads ``staging`` into ``table`` (incoming rows win)."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in columns if c not in keys)
    return (
        f"MERGE INTO {table} t USING {staging} s ON ({on}) "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(columns)}) VALUES ({', '.join('s.' + c for c in columns)})"
    )


def export_jdbc(rows: DataFrame, url: str, table: str, keys: Sequence[str], properties: dict[str, str]) -> None:
    """Load ``rows`` into ``table`` through a staging table and one database-side merge.

    The staging table is written in parallel by Spark's JDBC writer; the
    merge (insert of keys not yet present, update of the others) is one
    statement run by the database over a JDBC connection opened in the Spark
    driver's JVM, so a failed load leaves ``table`` as it was. One load per
    table at a time: the staging table is shared.
    """
    staging = f"{table}_staging"
    rows.write.jdbc(url, staging, mode="overwrite", properties=properties)
    statement = merge_statement(table, staging, rows.columns, keys)
    jvm = rows.sparkSession.sparkContext._gateway.jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, properties.get("user"), properties.get("password"))
    try:
        conn.createStatement().execute(statement)
    finally:
        conn.close()


def archive_coverage(
    spark: SparkSession, root: str, start: str = DEFAULT_START, as_of: str = DEFAULT_AS_OF, interval: str = "1h"
) -> DataFrame:
    """Per perpetual, the monthly archive files in range plus daily files after
    the last complete month, each marked stored, available or absent.

    A file is ``stored`` when the bar table holds bars of every day of its
    period on which the contract was listed, ``available`` when the contract
    was listed at some time in the period (so the exchange publishes it), else
    ``absent``.
    """
    prepare(spark)
    lo, hi = literal_ms(start), literal_ms(as_of)
    c = contracts(spark, root).where(F.col("contract_type") == "PERPETUAL")
    dates = F.struct(ts_to_ms(F.col("onboard_date")).alias("on"), ts_to_ms(F.col("delivery_date")).alias("off"))
    per = c.groupBy("symbol").agg(F.max_by(dates, (F.col("listing_source") == "live").cast("int")).alias("d"))
    start_d = F.to_date(ms_to_ts(F.lit(lo)))
    end_d = F.to_date(ms_to_ts(F.lit(hi)))
    last_full_month = F.trunc(end_d, "month")
    months = per.select(
        "symbol", "d",
        F.explode(
            F.when(
                F.trunc(start_d, "month") <= F.add_months(last_full_month, -1),
                F.sequence(F.trunc(start_d, "month"), F.add_months(last_full_month, -1), F.expr("interval 1 month")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("p"),
    ).select("symbol", "d", "p", F.lit("monthly").alias("kind"), F.add_months("p", 1).alias("p_end"))
    days = per.select(
        "symbol", "d",
        F.explode(
            F.when(
                last_full_month <= F.date_sub(end_d, 1),
                F.sequence(last_full_month, F.date_sub(end_d, 1), F.expr("interval 1 day")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("p"),
    ).select("symbol", "d", "p", F.lit("daily").alias("kind"), F.date_add("p", 1).alias("p_end"))
    files = months.unionByName(days)
    stored = (
        crypto_bars(spark, root)
        .where((F.col("market") == "um") & (F.col("interval") == interval))
        .select("symbol", F.to_date(ms_to_ts(F.col("open_ms"))).alias("day"))
        .distinct()
    )
    p_lo = ts_to_ms(F.col("p").cast("timestamp"))
    p_hi = ts_to_ms(F.col("p_end").cast("timestamp"))
    # Each stored day names the two files that would hold it; an equi-join on
    # that name marks files as stored without pairing files with days.
    stored_files = (
        stored.select("symbol", F.lit("monthly").alias("kind"), F.trunc("day", "month").alias("p"))
        .unionByName(stored.select("symbol", F.lit("daily").alias("kind"), F.col("day").alias("p")))
        .groupBy("symbol", "kind", "p")
        .agg(F.count("*").alias("days"))
    )
    out = files.join(stored_files, ["symbol", "kind", "p"], "left")
    first, last = F.greatest(p_lo, F.col("d.on")), F.least(p_hi, F.col("d.off"))
    listed_days = F.date_diff(ms_to_ts(last - 1).cast("date"), ms_to_ts(first).cast("date")) + 1
    status = (
        F.when(F.col("days") >= F.greatest(listed_days, F.lit(1)), F.lit("stored"))
        .when((F.col("d.on") < p_hi) & (F.col("d.off") > p_lo), F.lit("available"))
        .otherwise(F.lit("absent"))
    )
    name = F.concat_ws(
        "-", "symbol", F.lit(interval),
        F.when(F.col("kind") == "monthly", F.date_format("p", "yyyy-MM")).otherwise(F.date_format("p", "yyyy-MM-dd")),
    )
    return out.select("symbol", "kind", F.col("p").alias("period_start"), F.concat(name, F.lit(".zip")).alias("file"),
                      status.alias("status"))


def resolve_asset_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each contract's base asset (free text) matched to the ranked coin catalog."""
    prepare(spark)
    from tickweave.operators.assets import resolve

    queries = contracts(spark, root).select(base_asset(F.col("symbol")).alias("query"))
    return resolve(queries, read_table(spark, root, "coin_markets"))


# Finer interval whose complete periods patch holes of a coarser one.
PATCH_SOURCES = {"1h": ("1m", 60), "1d": ("1h", 24)}


def fill_gaps(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Repaired bar history: holes patched from a second source, the rest synthesized.

    The second source for an hourly hole is the hour rolled up from stored
    one-minute bars, for a daily hole the day rolled up from hourly bars, when
    the finer bars cover the whole period. Remaining interior holes get
    zero-volume bars copying the previous bar's prices.
    """
    prepare(spark)
    done = K.finished(crypto_bars(spark, root), literal_ms(as_of))
    fine = K.latest_fetch(K.bucketed(done.where(F.col("interval").isin([fine for fine, _ in PATCH_SOURCES.values()]))))
    # A small table, used twice below: written, so that the finer bars are rolled up once.
    patches = staged(K.within_series(K.rollup(fine, PATCH_SOURCES), done), run_dir(spark, "bar_patches"))
    patched = K.add_patches(K.latest_fetch(K.bucketed(done)), patches)
    times = done.select(*K.SERIES, "open_ms").unionByName(patches.select(*K.SERIES, "open_ms"))
    return K.history_rows(K.fill_gaps(patched, K.edge_times(times)))


def attach_funding(spark: SparkSession, root: str) -> DataFrame:
    """Hourly perpetual bars with the funding rate and mark price at their
    boundary and the funding interval filled over each symbol's bars."""
    prepare(spark)
    out = EN.attach_derivatives(hourly_perp_bars(spark, root), "ingested_at", funding=read_table(spark, root, "funding_rates"))
    return out.select("symbol", ms_to_ts(F.col("open_ms")).alias("open_time"), "close", "funding_rate", "mark_price", "funding_interval")


def attach_positioning(spark: SparkSession, root: str) -> DataFrame:
    """Hourly perpetual bars with open interest and the account long/short
    ratio of the five-minute slot at their boundary."""
    prepare(spark)
    out = EN.attach_derivatives(hourly_perp_bars(spark, root), "ingested_at", metrics=read_table(spark, root, "market_metrics"))
    return out.select(
        "symbol", ms_to_ts(F.col("open_ms")).alias("open_time"), "close", "open_interest", "oi_value", "long_short_account"
    )


def _holders(spark: SparkSession, root: str) -> DataFrame:
    """Landed holder snapshots, reloaded copies left out."""
    return read_table(spark, root, "token_holders").dropDuplicates(["datetime", "code", "chain", "wallet_address"])


def top_holders(spark: SparkSession, root: str) -> DataFrame:
    """The twenty largest balances per snapshot, token and supported chain."""
    prepare(spark)
    return EN.top_holders(_holders(spark, root))


def attach_holders(spark: SparkSession, root: str) -> DataFrame:
    """Daily perpetual bars with that day's sums over all holders of the token."""
    prepare(spark)
    bars = K.with_ms(read_table(spark, root, "crypto_bars")).where((F.col("market") == "um") & (F.col("interval") == "1d"))
    days = K.latest_fetch(bars).select(
        F.col("symbol").alias("code"), F.to_date(F.timestamp_millis("open_ms")).alias("date"), "close", "volume"
    )
    return days.join(EN.holder_rollup(_holders(spark, root)), ["code", "date"], "left")


def holder_addresses(spark: SparkSession, root: str) -> DataFrame:
    """The wallets that held each token on each day, as rows."""
    prepare(spark)
    return EN.holder_addresses(read_table(spark, root, "token_holders"))
