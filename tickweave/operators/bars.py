"""Bar operators: returns and money flow, OHLCV rollups, resampling and
day-so-far snapshots.

Bars are keyed by ``(code, datetime)``; ``datetime`` is the right edge of the
bar in exchange wall clock. Bars are shuffled once, by ``(code, trading day)``;
windows and rollups then run within that partitioning, so a busy instrument
never lands in a single task. Values that cross a day edge come from a small
per-day summary joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


MICROS_PER_MINUTE = 60_000_000


def money_flow(ret: Column, amount: Column) -> Column:
    """Signed money-flow proxy ``log2(1 + 10 * ret) * amount``; null where undefined."""
    arg = F.lit(1.0) + F.lit(10.0) * ret
    return F.when(ret.isNotNull() & amount.isNotNull() & (arg > 0), F.log2(arg) * amount)


def day_partitioned(bars: DataFrame, code: str = "code", time: str = "datetime", closes: bool = True, known: DataFrame | None = None) -> DataFrame:
    """Bars with a ``date`` column, one row per (code, time), hash-partitioned by (code, date).

    Rows equal on (code, time) are copies. This is the only full shuffle of
    the minute-bar jobs: dedup, per-day windows and per-day rollups all group
    by supersets of (code, date), so Spark reuses this partitioning for them.
    A busy code spreads over one task per trading day. With ``closes`` each
    bar carries the columns of :func:`day_closes`, taken from the bars before
    they are shuffled.
    """
    dated = bars.withColumn("date", F.to_date(F.col(time)))
    others = [c for c in bars.columns if c not in (code, time)]
    one = dated.repartition(code, "date").groupBy(code, "date", time).agg(*[F.max(c).alias(c) for c in others])
    return one.join(day_closes(dated, code, time, known), [code, "date"], "left") if closes else one


def day_closes(bars: DataFrame, code: str = "code", time: str = "datetime", known: DataFrame | None = None) -> DataFrame:
    """Per (code, date): the day's last close and the last close of the code's previous date present.

    Every task reduces its bars to one row per trading day before they move,
    so the per-code window runs over a small table. ``known`` (code, date,
    dclose) adds days that have been rolled up before.
    """
    days = bars.groupBy(code, "date").agg(F.max_by("close", time).alias("dclose"))
    if known is not None:
        days = days.unionByName(known)
    return days.withColumn("dclose_lag1", F.lag("dclose").over(Window.partitionBy(code).orderBy("date")))


def with_returns(bars: DataFrame, code: str = "code", time: str = "datetime") -> DataFrame:
    """Add ``chgpct`` (close over the previous bar's close, across days) and ``money_flow``.

    ``bars`` comes from :func:`day_partitioned`. Within a day the previous
    close is a lag over (code, date); the first bar of a day takes the
    previous date's last close.
    """
    w = Window.partitionBy(code, "date").orderBy(time)
    prev_in_day = F.lag(F.struct(F.col("close").alias("c"))).over(w)
    prev = F.when(prev_in_day.isNull(), F.col("dclose_lag1")).otherwise(prev_in_day.getField("c"))
    out = bars.withColumn("__prev_close", prev)
    p = F.col("__prev_close")
    ret = F.when(p != 0, F.col("close") / p - F.lit(1.0))
    return (
        out.withColumn("chgpct", ret)
        .withColumn("money_flow", money_flow(F.col("chgpct"), F.col("amount")))
        .drop("__prev_close")
    )


def ohlcv_aggs(time: str = "datetime") -> list[Column]:
    """First open, max high, min low, last close and summed volume and amount."""
    t = F.col(time)
    return [
        F.min_by("open", t).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", t).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("amount").alias("amount"),
    ]


def daily_from_minutes(bars: DataFrame) -> DataFrame:
    """Roll one-minute bars (from :func:`day_partitioned`) into daily bars with money flow."""
    flows = with_returns(bars)
    return (
        flows.groupBy("code", "date")
        .agg(
            *ohlcv_aggs()[:4],
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
            F.sum("volume").alias("volume"),
            F.sum("amount").alias("amount"),
            F.sum("money_flow").alias("money_flow"),
        )
        .withColumn("quote_volume", F.col("amount"))
    )


def right_edge_label(ts: Column, width_minutes: int) -> Column:
    """The smallest multiple of ``width`` since midnight that is at or after ``ts``."""
    width = width_minutes * MICROS_PER_MINUTE
    day_start = F.unix_micros(F.date_trunc("day", ts))
    offset = F.unix_micros(ts) - day_start
    steps = F.floor((offset + F.lit(width - 1)) / F.lit(width))
    return F.timestamp_micros(day_start + steps * F.lit(width))


def resample(bars: DataFrame, width_minutes: int = 15) -> DataFrame:
    """Roll bars into ``width``-minute buckets closed and labelled on the right.

    Copies are removed and buckets built after one shuffle on ``(code, label)``:
    both the dedup and the rollup group by supersets of that key.
    """
    labelled = bars.withColumn("__label", right_edge_label(F.col("datetime"), width_minutes))
    clustered = labelled.repartition("code", "__label")
    dedup = clustered.groupBy("code", "__label", "datetime").agg(
        *[F.max(c).alias(c) for c in ("open", "high", "low", "close", "volume", "amount")]
    )
    return dedup.groupBy("code", F.col("__label").alias("datetime")).agg(*ohlcv_aggs())


def snapshots(bars: DataFrame) -> DataFrame:
    """Day-so-far OHLCV, money flow and day return at each bar.

    One row per input bar (``bars`` comes from :func:`day_partitioned`).
    ``dclose`` is the day's last close and ``dclose_lag1`` the last close of
    the code's previous trading date present; ``dchgpct_next0`` looks ahead
    and is a label, not a feature.
    """
    flows = with_returns(bars)
    running = (
        Window.partitionBy("code", "date")
        .orderBy("datetime")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    lag1 = F.col("dclose_lag1")
    return flows.select(
        "code",
        "datetime",
        F.first("open").over(running).alias("open"),
        F.max("high").over(running).alias("high"),
        F.min("low").over(running).alias("low"),
        F.col("close"),
        F.sum("volume").over(running).alias("volume"),
        F.sum("amount").over(running).alias("amount"),
        F.sum("money_flow").over(running).alias("money_flow"),
        F.col("chgpct").alias("chgpct_1m"),
        "dclose",
        "dclose_lag1",
        F.when(lag1 != 0, F.col("close") / lag1 - 1.0).alias("dchgpct"),
        F.when(lag1 != 0, F.col("dclose") / lag1 - 1.0).alias("dchgpct_next0"),
        "date",
    )


def minute_bars_from_trades(trades: DataFrame) -> DataFrame:
    """One-minute bars from normalized fills, labelled by the minute's right edge.

    A trade at ``t`` belongs to the smallest whole minute strictly after ``t``,
    or to ``t`` when ``t`` is itself a whole minute. Grouped aggregation only:
    each task pre-aggregates before the shuffle, so a hot share costs no more
    than its minute count.
    """
    us = F.unix_micros("datetime")
    label = F.timestamp_micros(
        F.when(us % MICROS_PER_MINUTE == 0, us).otherwise((F.floor(us / MICROS_PER_MINUTE) + 1) * MICROS_PER_MINUTE)
    )
    first_key = F.struct("datetime", F.col("ex_order_id"))
    last_key = F.struct("datetime", -F.col("ex_order_id"))
    return trades.groupBy("code", label.alias("datetime")).agg(
        F.min_by("price", first_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", last_key).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("amount"),
        F.count(F.lit(1)).alias("trades"),
    )
