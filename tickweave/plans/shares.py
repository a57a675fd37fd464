"""Share bar jobs over landed minute and daily bars.

Each job takes a session and the folder holding the landed tables, and returns
a lazy DataFrame. Jobs that store a table write it under the session's shared
folder and return what the stored table reads back as.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.codes import six_digits
from tickweave.operators import bars as B
from tickweave.operators.sequence import fill_nulls
from tickweave.session import prepare, run_dir
from tickweave.sinks.parquet import append_new_partitions, missing_partitions, read_back, write_partitioned
from tickweave.sources.tables import read_table

BAR_COLUMNS = ["datetime", "code", "open", "high", "low", "close", "volume", "amount"]


def minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed one-minute bars with copies removed, partitioned by (code, date), with ``date``."""
    return B.day_partitioned(read_table(spark, root, "minute_bars"))


def scan_range(
    spark: SparkSession,
    root: str,
    start: str | datetime = "2024-12-31 09:30:00",
    end: str | datetime = "2024-12-31 13:00:00",
    codes: Sequence[str] | None = None,
) -> DataFrame:
    """Minute bars with ``start <= datetime < end`` and, optionally, code in ``codes``.

    Predicates are on bare columns, so they are pushed into the Parquet scan.
    """
    prepare(spark)
    df = read_table(spark, root, "minute_bars")
    ts = F.col("datetime")
    df = df.where((ts >= F.to_timestamp(F.lit(str(start)))) & (ts < F.to_timestamp(F.lit(str(end)))))
    if codes is not None:
        df = df.where(F.col("code").isin(list(codes)))
    return df.select(*BAR_COLUMNS)


def returns_money_flow(spark: SparkSession, root: str) -> DataFrame:
    """Per-bar return against the previous bar's close (across days) and money flow."""
    prepare(spark)
    out = B.with_returns(minute_bars(spark, root))
    return out.select("code", "datetime", "close", "amount", "chgpct", "money_flow")


def daily_bars_from_minutes(spark: SparkSession, root: str, force: bool = False, store: str | None = None) -> DataFrame:
    """Daily bars with money flow from minute bars, appended for dates not yet stored.

    The stored table is partitioned by date; ``force`` rewrites the dates present.
    Dates to add are found first, and of the minute bars only theirs are read:
    the closes of the days before are in the stored table.
    """
    prepare(spark)
    path = store or run_dir(spark, "daily_bars")
    landed, known = read_table(spark, root, "minute_bars"), None
    date = F.to_date("datetime").alias("date")
    missing = None if force else missing_partitions(landed.select(date), path)
    if missing is not None:
        first, last = (F.lit(f(missing, default=None)).cast("timestamp") for f in (min, max))
        days = (F.col("datetime") >= first) & (F.col("datetime") < last + F.expr("interval 1 day"))
        landed = landed.where(days & F.to_date("datetime").isin(missing))
        known = spark.read.parquet(path).select("code", "date", F.col("close").alias("dclose"))
    daily = B.daily_from_minutes(B.day_partitioned(landed, known=known))
    append_new_partitions(spark, daily, path, "date", sort_cols=["code"], force=force)
    cols = ["code", "date", "open", "high", "low", "close", "first_time", "last_time"]
    cols += ["volume", "amount", "money_flow", "quote_volume"]
    return read_back(spark, path, daily).select(*cols).withColumn("date", F.col("date").cast("date")).select(*cols)


def intraday_snapshots(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Day-so-far OHLCV, money flow and day return at each minute bar, stored by date."""
    prepare(spark)
    snap = B.snapshots(minute_bars(spark, root))
    path = store or run_dir(spark, "snapshots")
    write_partitioned(snap, path, ["date"], sort_cols=["code", "datetime"], mode="overwrite")
    cols = ["code", "datetime", "open", "high", "low", "close", "volume", "amount", "money_flow"]
    cols += ["chgpct_1m", "dclose", "dclose_lag1", "dchgpct", "dchgpct_next0"]
    return read_back(spark, path, snap).select(*cols)


def resample_bars(spark: SparkSession, root: str, width_minutes: int = 15) -> DataFrame:
    """Minute bars rolled into ``width``-minute bars closed and labelled on the right."""
    prepare(spark)
    out = B.resample(read_table(spark, root, "minute_bars"), width_minutes)
    return out.select("code", "datetime", "open", "high", "low", "close", "volume", "amount")


def fill_missing(spark: SparkSession, root: str, order: str = "forward_first") -> DataFrame:
    """Per-code fill of null ``amount`` in time order, forward then backward by default."""
    prepare(spark)
    if order not in ("forward_first", "backward_first"):
        raise ValueError("order must be forward_first or backward_first")
    direction = "forward_then_backward" if order == "forward_first" else "backward_then_forward"
    landed = read_table(spark, root, "minute_bars").select("code", "datetime", "amount")
    bars = B.day_partitioned(landed, closes=False).withColumn("__orig", F.col("amount"))
    edges = landed.withColumn("date", F.to_date("datetime"))
    out = fill_nulls(bars, ["code"], ["datetime"], ["amount"], "date", direction, edges)
    return out.select(
        "code", "datetime", "amount", (F.col("__orig").isNull() & F.col("amount").isNotNull()).alias("filled")
    )


def latest_n_per_key(
    spark: SparkSession,
    root: str,
    start: str | None = "2024-01-01 00:00:00",
    end: str | None = None,
    n: int = 1,
) -> DataFrame:
    """Newest ``n`` bars per code within ``[start, end]``, ranked newest first.

    The rank is filtered against a literal, so Spark keeps only the top rows
    per code in each task before the shuffle.
    """
    prepare(spark)
    ts = F.col("datetime")
    bars = read_table(spark, root, "minute_bars")
    if start is not None:
        bars = bars.where(ts >= F.to_timestamp(F.lit(start)))
    if end is not None:
        bars = bars.where(ts <= F.to_timestamp(F.lit(end)))
    # Copies share a dense rank, so ranking needs no prior dedup; the few
    # ranked rows are deduplicated after the per-code top-n.
    w = Window.partitionBy("code").orderBy(F.col("datetime").desc())
    ranked = bars.withColumn("row_n", F.dense_rank().over(w)).where(F.col("row_n") <= n)
    ranked = ranked.dropDuplicates(["code", "datetime"])
    return ranked.select("code", "datetime", "close", "volume", F.col("row_n").cast("int").alias("row_n"))


def latest_and_next_record(spark: SparkSession, root: str, at: str = "2024-12-31 11:00:00") -> DataFrame:
    """Per code, the newest bar and the first bar strictly after ``at``."""
    prepare(spark)
    bars = read_table(spark, root, "minute_bars")
    ts = F.col("datetime")
    row = F.struct(ts.alias("t"), F.col("close").alias("c"))
    after = F.when(ts > F.to_timestamp(F.lit(at)), ts)
    agg = bars.groupBy("code").agg(F.max_by(row, ts).alias("latest"), F.min_by(row, after).alias("next"))
    return agg.select(
        "code",
        F.col("latest.t").alias("latest_time"),
        F.col("latest.c").alias("latest_close"),
        F.col("next.t").alias("next_time"),
        F.col("next.c").alias("next_close"),
    )


def write_partitioned_bars(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append minute bars to a month-partitioned, zstd Parquet table sorted by (datetime, code)."""
    prepare(spark)
    bars = read_table(spark, root, "minute_bars").withColumn(
        "month", (F.year("datetime") * 100 + F.month("datetime")).cast("int")
    )
    path = store or run_dir(spark, "minute_bars_by_month")
    write_partitioned(bars, path, ["month"], sort_cols=["datetime", "code"])
    return read_back(spark, path, bars).select(*BAR_COLUMNS, F.col("month").cast("int"))


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Trading dates seen in daily share bars (non-zero open, bonds excluded), numbered from 0.

    The distinct dates are a calendar-sized set (a few hundred per year), so
    numbering them in one ordered window is cheap.
    """
    prepare(spark)
    bars = read_table(spark, root, "daily_bars")
    digits = six_digits(F.col("code"))
    is_bond = (F.col("code").startswith("SHSE.") & digits.startswith("11")) | (
        F.col("code").startswith("SZSE.") & digits.startswith("12")
    )
    dates = bars.where(~is_bond & (F.col("open") != 0)).select("date").distinct()
    return dates.select("date", (F.row_number().over(Window.orderBy("date")) - 1).cast("int").alias("day_index"))


def share_sync_completeness(
    spark: SparkSession, root: str, as_of: str = "2024-12-31 15:00:00", min_ratio: float = 0.98
) -> DataFrame:
    """Whether the newest minute of a share sync has enough shares.

    Rows of the minute bars with datetime in (as_of - 2 minutes, as_of]; the
    newest such minute; present = distinct codes at it; expected = shares of
    the four main boards in the master. Complete when present reaches
    ``min_ratio`` of expected; false with nulls when no row is in range.
    """
    prepare(spark)
    from tickweave.functions.codes import MAIN_BOARDS, board_of

    ts = F.col("datetime")
    hi = F.to_timestamp(F.lit(as_of))
    recent = read_table(spark, root, "minute_bars").where((ts > hi - F.expr("INTERVAL 2 MINUTES")) & (ts <= hi))
    per_time = recent.groupBy("datetime").agg(F.countDistinct("code").alias("n"))
    newest = per_time.agg(F.max("datetime").alias("newest"), F.max_by("n", "datetime").alias("present"))
    sec = read_table(spark, root, "securities")
    expected = sec.where((F.col("kind") == "share") & board_of(F.col("code")).isin(MAIN_BOARDS)).agg(
        F.countDistinct("code").alias("expected")
    )
    j = newest.withColumn("__k", F.lit(1)).join(expected.withColumn("__k", F.lit(1)), "__k")
    return j.select(
        "newest",
        F.col("present").cast("long").alias("present"),
        F.col("expected").cast("long").alias("expected"),
        F.coalesce(F.col("present") >= F.col("expected") * F.lit(min_ratio), F.lit(False)).alias("complete"),
    )
