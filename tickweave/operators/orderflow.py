"""Order-flow operators over normalized trades: buy/sell split per minute,
imbalance statistics, trade-size histograms and trade-amount quantiles.

All are grouped aggregations. Spark reduces each task's rows before the
shuffle, so a share with a large part of all trades costs a few partial
aggregates, not one oversized task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.sources.ticks import PRICE_SCALE


def side_amounts(trades: DataFrame) -> DataFrame:
    """Per ``(code, minute)`` the traded amount of buys and of sells (null when absent)."""
    amt = F.col("price") * F.col("volume")
    return trades.groupBy("code", F.date_trunc("minute", "datetime").alias("minute")).agg(
        F.sum(F.when(F.col("bs") == "B", amt)).alias("buy"),
        F.sum(F.when(F.col("bs") == "S", amt)).alias("sell"),
    )


def sample_excess_kurtosis(x: Column, n: Column, std: Column) -> Column:
    """Sample excess kurtosis from Spark's population form ``g``.

    ``((n + 1) g + 6)(n - 1) / ((n - 2)(n - 3))``; null when fewer than four
    values or no spread.
    """
    g = F.kurtosis(x)
    return F.when(
        (n >= 4) & std.isNotNull() & (std != 0),
        ((n + 1) * g + 6) * (n - 1) / ((n - 2) * (n - 3)),
    )


def imbalance_factors(minutes: DataFrame) -> DataFrame:
    """Per code, statistics of the minute imbalance ``(buy - sell) / (buy + sell)``."""
    ratio = F.try_divide(F.col("buy") - F.col("sell"), F.col("buy") + F.col("sell"))
    net = F.col("buy") - F.col("sell")
    m = minutes.select("code", ratio.alias("ratio"), net.alias("net"))
    n = F.count(F.lit(1))
    std = F.stddev_samp("ratio")
    net_std = F.stddev_samp("net")
    return m.groupBy("code").agg(
        n.alias("n_minutes"),
        F.sum("ratio").alias("ratio_sum"),
        F.avg("ratio").alias("ratio_mean"),
        std.alias("ratio_std"),
        sample_excess_kurtosis(F.col("ratio"), n, std).alias("ratio_kurt"),
        F.when(net_std.isNotNull() & (net_std != 0), F.avg("net") / net_std).alias("net_ir"),
    )


def size_histogram(amounts: DataFrame, bins: int = 200) -> DataFrame:
    """Equal-width histogram of ``amt`` per code, with the code's summary statistics.

    Per-code statistics are one row per instrument; they are joined back to
    the trades (adaptive execution broadcasts them once their measured size
    is small) and carried through the second grouping as keys, so no further
    join is needed.
    """
    stats = amounts.groupBy("code").agg(
        F.min("amt").alias("lo"),
        F.max("amt").alias("hi"),
        F.count(F.lit(1)).alias("code_count"),
        F.avg("amt").alias("code_mean"),
        F.stddev_samp("amt").alias("code_std"),
    )
    stats = stats.withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    joined = amounts.join(stats, "code")
    raw_bin = F.floor((F.col("amt") - F.col("lo")) / F.col("width")).cast("int") + 1
    bin_ = (
        F.when(F.col("width") == 0, F.lit(1))
        .when(F.col("amt") == F.col("hi"), F.lit(bins))
        .otherwise(F.least(raw_bin, F.lit(bins)))
    )
    hist = joined.groupBy(
        "code", bin_.alias("bin"), "lo", "width", "code_count", "code_mean", "code_std"
    ).agg(F.count(F.lit(1)).alias("n"))
    return hist.select(
        "code",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_low"),
        "n",
        "code_count",
        "code_mean",
        "code_std",
    )


def large_orders(fills: DataFrame, threshold: int) -> DataFrame:
    """Per code and date, the amount that parent orders of at least ``threshold`` traded on either side.

    An order is all fills of a code and date with its id. A fill without an id
    counts in ``amount`` only. Amounts are added as whole ten-thousandths, so
    sums and comparisons are exact.
    """
    size = F.round(F.col("price") * PRICE_SCALE).cast("long") * F.col("volume")
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(c).alias("id")) for side, c in (("B", "buy_id"), ("S", "sell_id"))])
    each = fills.select("code", F.to_date("datetime").alias("date"), size.alias("size"), F.explode(sides).alias("order"))
    orders = each.groupBy("code", "date", "order.side", "order.id").agg(F.sum("size").alias("size"))
    large = F.col("id").isNotNull() & (F.col("size") >= threshold * PRICE_SCALE)
    buy, sell = (F.col("side") == "B", F.col("side") == "S")

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("size")).otherwise(0))

    per_day = orders.groupBy("code", "date").agg(
        total(buy).alias("all"),
        total(large & buy).alias("bought"),
        total(large & sell).alias("sold"),
        F.count_if(large & buy).alias("buy_orders"),
        F.count_if(large & sell).alias("sell_orders"),
    )
    scale = F.lit(float(PRICE_SCALE))
    net = F.col("bought") - F.col("sold")
    return per_day.select(
        "code", "date", (F.col("all") / scale).alias("amount"), (F.col("bought") / scale).alias("large_buy"),
        (F.col("sold") / scale).alias("large_sell"), "buy_orders", "sell_orders", (net / scale).alias("net"),
        F.try_divide(net, F.col("all")).alias("net_share"),
    )


def markouts(fills: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Per code, date and horizon in seconds, the mean move from a trade's price to the last one within the horizon.

    A move counts as positive when it goes with the trade: up after a buy,
    down after a sell. A task holds one code's fills of one day.
    """
    timed = fills.select(
        "code", F.to_date("datetime").alias("date"), F.unix_millis("datetime").alias("ms"), "ex_order_id", "bs", "price",
        (F.col("price") * F.col("volume")).alias("amt"),
    )
    by_time = Window.partitionBy("code", "date").orderBy("ms")

    def within(seconds: int) -> Column:
        return F.max(F.struct("ms", "ex_order_id", "price")).over(by_time.rangeBetween(Window.unboundedPreceding, 1000 * seconds))

    seen = timed.select("*", *[within(h).alias(f"after_{h}") for h in horizons]).where(F.col("bs").isin("B", "S"))
    later = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"after_{h}.price").alias("price")) for h in horizons]))
    each = seen.select("code", "date", "bs", "price", "amt", later.alias("later"))
    ratio = F.col("later.price") / F.col("price")
    moves = each.select("code", "date", "later.horizon", "amt", F.when(F.col("bs") == "B", ratio - 1).otherwise(1 - ratio).alias("move"))
    return moves.groupBy("code", "date", "horizon").agg(
        F.count("*").alias("fills"),
        F.sum("amt").alias("amount"),
        F.round(F.avg("move"), 12).alias("move_mean"),
        F.round(F.try_divide(F.sum(F.col("move") * F.col("amt")), F.sum("amt")), 12).alias("move_weighted"),
        (F.count_if(F.col("move") < 0) / F.count("*")).alias("adverse"),
    )


def amount_quantiles(amounts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of ``amt`` per code with an exact count.

    ``percentile_approx`` keeps a mergeable sketch per task, so the work is
    distributed; its rank error is at most ``n / accuracy`` and every returned
    value is an actual amount.
    """
    q = F.percentile_approx("amt", [0.5, 0.9, 0.99], accuracy)
    agg = amounts.groupBy("code").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("code", "n", *[F.col("q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])
