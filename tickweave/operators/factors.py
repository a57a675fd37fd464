"""Research operators over perpetual contracts: ranked factor groups and the premium over spot.

Bars here are an hour or longer, so all of a contract's bars fit one task, and
so do all contracts at one time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Multiplier prefixes of contract base assets in the order they are tried.
MULTIPLIERS = {"1000000": 1_000_000, "1000": 1000, "100": 100, "1MIL": 1_000_000}


def return_factor(bars: DataFrame, step_ms: int, lookback: int) -> DataFrame:
    """(symbol, open_ms, factor, target): the return over ``lookback`` steps and that of the next step.

    ``bars`` has one ``close`` per (symbol, open_ms). Prices come from bars at
    exactly those times; where one is missing or a divisor is 0, so is the row.
    """
    by_time = Window.partitionBy("symbol").orderBy("open_ms")

    def close_at(steps: int) -> Column:
        return F.max("close").over(by_time.rangeBetween(steps * step_ms, steps * step_ms))

    priced = bars.select("symbol", "open_ms", "close", close_at(-lookback).alias("before"), close_at(1).alias("after"))
    factor = F.try_divide("close", "before") - 1
    target = F.try_divide("after", "close") - 1
    return priced.select("symbol", "open_ms", factor.alias("factor"), target.alias("target")).where("factor IS NOT NULL AND target IS NOT NULL")


def group_returns(scores: DataFrame, groups: int) -> DataFrame:
    """Per ``open_ms``, how well ``factor`` ranks ``target``, and the mean target of its highest and lowest group.

    Equal values share their mean rank. Twice a mean rank is a whole number,
    so the sums behind the correlation are exact.
    """
    at = Window.partitionBy("open_ms")

    def double_rank(c: str) -> Column:
        return 2 * F.rank().over(at.orderBy(c)) + F.count("*").over(Window.partitionBy("open_ms", c)) - 1

    place = F.row_number().over(at.orderBy("factor", "symbol"))
    n = F.count("*").over(at)
    ranked = scores.select(
        "open_ms", "target", double_rank("factor").alias("x"), double_rank("target").alias("y"),
        F.floor((place - 1) * groups / n).alias("group"),
    )

    def spread(a: str, b: str) -> Column:
        return F.count("*") * F.sum(F.col(a) * F.col(b)) - F.sum(a) * F.sum(b)

    rank_ic = F.try_divide(spread("x", "y").cast("double"), F.sqrt(spread("x", "x").cast("double")) * F.sqrt(spread("y", "y").cast("double")))
    per_time = ranked.groupBy("open_ms").agg(
        F.count("*").alias("n"),
        F.round(rank_ic, 9).alias("rank_ic"),
        F.avg(F.when(F.col("group") == groups - 1, F.col("target"))).alias("top_return"),
        F.avg(F.when(F.col("group") == 0, F.col("target"))).alias("bottom_return"),
    )
    return per_time.where(F.col("n") >= groups).withColumn("long_short", F.col("top_return") - F.col("bottom_return"))


def spot_pairs(contracts: DataFrame) -> DataFrame:
    """(symbol, spot_symbol, multiplier): the spot pair behind each contract and how many of its coins a contract's unit holds."""
    prefix = F.regexp_extract("base_asset", f"^({'|'.join(MULTIPLIERS)})", 1)
    multiplier = F.coalesce(*[F.when(prefix == p, F.lit(float(m))) for p, m in MULTIPLIERS.items()], F.lit(1.0))
    coin = F.substring(F.col("base_asset"), F.length(prefix) + 1, F.length("base_asset"))
    return contracts.select("symbol", F.concat(coin, "quote_asset").alias("spot_symbol"), multiplier.alias("multiplier")).dropDuplicates(["symbol"])


def daily_premium(bars: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per contract and UTC date, its premium over spot in the hours that have a bar of both.

    ``bars`` has one row per (market, symbol, open_ms); ``pairs`` comes from :func:`spot_pairs`.
    """
    perp = bars.where(F.col("market") == "um").select("symbol", "open_ms", "close").join(pairs, "symbol")
    spot = bars.where(F.col("market") == "spot").select(F.col("symbol").alias("spot_symbol"), "open_ms", F.col("close").alias("spot_close"))
    premium = F.try_divide(F.col("close"), F.col("multiplier") * F.col("spot_close")) - 1
    hours = perp.join(spot, ["spot_symbol", "open_ms"]).withColumn("premium", premium)
    return hours.groupBy("symbol", F.to_date(F.timestamp_millis("open_ms")).alias("date"), "spot_symbol").agg(
        F.count("*").alias("hours"),
        F.avg("premium").alias("premium_mean"),
        F.min("premium").alias("premium_min"),
        F.max("premium").alias("premium_max"),
        F.max_by("premium", "open_ms").alias("premium_last"),
    )
