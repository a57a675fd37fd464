"""Enrichment of perpetual bars: funding, positioning, spot existence,
token supply and holder roll-ups.

Bars meet other tables at their boundary, the close + 1 ms. Bars here are an
hour or longer, of which a symbol has at most 9,000 a year, so all of a
symbol's rows fit one task. The tables are therefore laid on top of each other
and shuffled once, by symbol; matches, looks back and fills are then windows
within that partitioning, and no join moves the bars again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickweave.functions.times import DAY_MS, HOUR_MS, MINUTE_MS, ts_to_ms
from tickweave.operators.sequence import fill_nulls, latest_per_key

FIVE_MINUTES_MS = 5 * MINUTE_MS
SPOT_LOOKBACK_MS = 30 * DAY_MS


def _slots(metrics: DataFrame) -> DataFrame:
    """Positioning rows with ``created_ms`` and the five-minute slot that it falls in."""
    created = ts_to_ms(F.try_to_timestamp(F.col("create_time"), F.lit("yyyy-MM-dd HH:mm:ss")))
    m = metrics.withColumn("created_ms", created).where(F.col("created_ms").isNotNull())
    return m.withColumn("slot_ms", F.col("created_ms") - F.pmod(F.col("created_ms"), F.lit(FIVE_MINUTES_MS)))


def positioning_slots(metrics: DataFrame) -> DataFrame:
    """Five-minute positioning rows keyed by (symbol, slot), the latest create time per slot."""
    return latest_per_key(_slots(metrics), ["symbol", "slot_ms"], "created_ms").drop("created_ms")


def _beside(bars: DataFrame, version: str, **others: tuple[DataFrame, str]) -> DataFrame:
    """Bars and rows of other tables at the same symbol and ``t_ms``, as one struct column each.

    Of several rows of a table at one time, the one with the greatest version
    column stays. Times without a bar stay too, with a null ``bar``.
    """
    tables = {"bar": (bars, version), **others}

    def alone(name: str) -> DataFrame:
        table, order = tables[name]
        values = F.struct(*[c for c in table.columns if c not in ("symbol", "t_ms")])
        return table.select("symbol", "t_ms", F.struct(F.col(order).cast("double").alias("version"), values.alias("row")).alias(name))

    laid = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(alone, tables))
    latest = [F.max_by(F.col(name)["row"], F.col(name)["version"]).alias(name) for name in tables]
    return laid.repartition("symbol").groupBy("symbol", "t_ms").agg(*latest)


def attach_derivatives(bars: DataFrame, version: str, funding: DataFrame | None = None, metrics: DataFrame | None = None) -> DataFrame:
    """Add to hourly bars what the landed ``funding`` and ``metrics`` tables say at their boundary.

    ``bars`` has symbol, ``t_ms`` (the boundary) and any other columns; of bars
    with one boundary the latest by ``version`` stays. ``funding`` adds
    funding_rate, mark_price and funding_interval, the hours since the funding
    before, filled forward then backward over the symbol's bars. ``metrics``
    adds open_interest, oi_value and long_short_account of the five-minute slot.
    """
    others = {}
    if funding is not None:
        hour = F.col("calc_time") - F.pmod(F.col("calc_time"), F.lit(HOUR_MS))
        rates = [F.col(c).try_cast("double").alias(name) for c, name in (("last_funding_rate", "funding_rate"), ("mark_price", "mark_price"))]
        others["funding"] = funding.select("symbol", hour.alias("t_ms"), "calc_time", *rates), "calc_time"
    if metrics is not None:
        # Hourly bars meet one slot in twelve; the others need not move.
        slots = _slots(metrics).where(F.pmod(F.col("slot_ms"), F.lit(HOUR_MS)) == 0)
        names = {"sum_open_interest": "open_interest", "sum_open_interest_value": "oi_value", "count_long_short_ratio": "long_short_account"}
        values = [F.col(c).alias(name) for c, name in names.items()]
        others["slot"] = slots.select("symbol", F.col("slot_ms").alias("t_ms"), "created_ms", *values), "created_ms"
    out = _beside(bars, version, **others)
    added = [F.col(f"slot.{c}") for c in ("open_interest", "oi_value", "long_short_account")] if metrics is not None else []
    if funding is not None:
        by_time = Window.partitionBy("symbol").orderBy("t_ms")
        funded = F.when(F.col("funding").isNotNull(), F.col("t_ms"))
        before = F.last(funded, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1))
        out = out.withColumn("hours", F.when(F.col("bar").isNotNull(), F.floor((funded - before) / F.lit(HOUR_MS)).cast("int")))
        so_far = F.last("hours", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        first = F.min_by("hours", F.when(F.col("hours").isNotNull(), F.col("t_ms"))).over(Window.partitionBy("symbol"))
        out = out.withColumn("funding_interval", F.coalesce(so_far, first))
        added = ["funding.funding_rate", "funding.mark_price", "funding_interval", *added]
    return out.where(F.col("bar").isNotNull()).select("symbol", "t_ms", "bar.*", *added)


def spot_time(close_ms: Column) -> Column:
    """A spot bar's time: its close + 1 s, rounded to the nearest minute."""
    return F.floor((close_ms + F.lit(1000 + MINUTE_MS // 2)) / F.lit(MINUTE_MS)) * F.lit(MINUTE_MS)


def spot_existence(bars: DataFrame) -> DataFrame:
    """Futures bars with the volume of the latest spot bar up to 30 days before, and whether there is one.

    ``bars`` holds the hourly bars of both markets, re-fetched ones included. A
    spot bar at a futures bar's own boundary counts.
    """
    spot = F.col("market") == "spot"
    time = F.when(spot, spot_time(F.col("close_ms"))).otherwise(F.col("close_ms") + 1)
    timed = bars.select("symbol", "market", "open_ms", time.alias("t_ms"), "volume", "ingested_at").repartition("symbol")
    one = latest_per_key(timed, ["symbol", "market", "open_ms"], "ingested_at")
    order = Window.partitionBy("symbol").orderBy("t_ms", F.when(spot, 0).otherwise(1))
    seen = F.last(F.when(spot, F.struct("t_ms", "volume")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = one.withColumn("seen", seen).where(F.col("market") == "um")
    near = F.when(F.col("seen.t_ms") >= F.col("t_ms") - F.lit(SPOT_LOOKBACK_MS), F.col("seen.volume"))
    return out.select("symbol", "open_ms", near.alias("spot_volume"), near.isNotNull().alias("has_spot"))


def attach_supply(bars: DataFrame, supply: DataFrame, back_fill: bool = True) -> DataFrame:
    """Token supply and market-cap to diluted-value ratio attached to bars by date.

    ``bars`` has (symbol, t_ms, ...); ``supply`` has (symbol, t_ms,
    total_supply, mcap_fdv_ratio), one row per symbol and day. Without
    ``back_fill`` each bar takes the latest supply row at or before it. With
    ``back_fill`` (the default) it takes the nearest row at or after it, and
    bars after the last row take that row: this looks ahead, so it suits
    labelling, not features. A missing ratio counts as 1.
    """
    cols = ["total_supply", "mcap_fdv_ratio"]
    s = supply.select(
        "symbol", "t_ms", *cols, F.lit(0).alias("__fwd_side"), F.lit(1).alias("__bwd_side"), F.lit(False).alias("__bar")
    )
    extra = [c for c in bars.columns if c not in ("symbol", "t_ms")]
    b = bars.select(
        "symbol", "t_ms", *[F.lit(None).cast("double").alias(c) for c in cols],
        F.lit(1).alias("__fwd_side"), F.lit(0).alias("__bwd_side"), F.lit(True).alias("__bar"), *extra,
    )
    s = s.select(*s.columns, *[F.lit(None).cast(bars.schema[c].dataType).alias(c) for c in extra])
    both = b.unionByName(s)
    if back_fill:
        both = fill_nulls(both, ["symbol"], ["t_ms", "__bwd_side"], cols, None, "backward")
    both = fill_nulls(both, ["symbol"], ["t_ms", "__fwd_side"], cols, None, "forward")
    out = both.where(F.col("__bar")).withColumn("mcap_fdv_ratio", F.coalesce("mcap_fdv_ratio", F.lit(1.0)))
    return out.select("symbol", "t_ms", *extra, *cols)


def holder_rollup(holders: DataFrame) -> DataFrame:
    """Per (code, date): summed amount and USD value, distinct chains and distinct wallets of all holders.

    A wallet is counted once per chain; wallets are summed first, so that a
    token with very many holders is spread over tasks.
    """
    wallets = holders.groupBy("code", F.to_date("datetime").alias("date"), "chain", "wallet_address").agg(
        F.sum("amount").alias("amount"), F.sum("usd_value").alias("usd_value")
    )
    return wallets.groupBy("code", "date").agg(
        F.sum("amount").alias("holder_amount"),
        F.sum("usd_value").alias("holder_usd_value"),
        F.countDistinct("chain").alias("holder_chains"),
        F.count("*").alias("holder_wallets"),
    )


def holder_addresses(holders: DataFrame) -> DataFrame:
    """The wallets behind each roll-up, one row per (code, date, chain, wallet_address)."""
    return holders.select("code", F.to_date("datetime").alias("date"), "chain", "wallet_address").distinct()


# Chains whose holder lists are kept: the nine supported networks.
KNOWN_CHAINS = ["ETHEREUM", "POLYGON", "BSC", "AVALANCHE", "ARBITRUM_ONE", "OPTIMISM", "BASE", "ZKSYNC", "MERLIN"]
TOP_HOLDERS = 20


def chain_key(chain: Column) -> Column:
    """Chain name normalized like the supported-network names (upper case, blanks to underscores)."""
    return F.regexp_replace(F.upper(F.trim(chain)), " ", "_")


def top_holders(holders: DataFrame, n: int = TOP_HOLDERS) -> DataFrame:
    """The ``n`` largest balances per (snapshot, code, chain), skipping blank
    addresses and chains outside the supported networks.

    The rank is filtered against a literal, so each task keeps only its local
    top ``n`` per group before the shuffle.
    """
    kept = holders.where(
        F.col("wallet_address").isNotNull()
        & (F.trim(F.col("wallet_address")) != "")
        & chain_key(F.col("chain")).isin(KNOWN_CHAINS)
    )
    w = Window.partitionBy("datetime", "code", "chain").orderBy(F.col("amount").desc(), F.col("wallet_address"))
    return kept.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
