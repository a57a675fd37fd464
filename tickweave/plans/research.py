"""Research jobs: parent orders and price moves behind tick trades, factor tests,
carry screens and holder flows over the landed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.functions.times import INTERVAL_MS, ms_to_ts
from tickweave.operators import factors, holders
from tickweave.operators import klines as K
from tickweave.operators import orderflow as OF
from tickweave.plans.crypto import contracts, crypto_bars, funding_events
from tickweave.plans.ticks import trades
from tickweave.session import prepare, run_dir
from tickweave.sinks.parquet import staged
from tickweave.sources.tables import read_table


def large_order_flow(spark: SparkSession, root: str, threshold: int = 200_000) -> DataFrame:
    """Per share and day, what parent orders of at least ``threshold`` bought and sold.

    Large orders reach the market in many fills; putting them together again
    shows which side the big money was on.
    """
    prepare(spark)
    return OF.large_orders(trades(spark, root, fills_only=True), threshold)


def trade_markouts(spark: SparkSession, root: str, horizons: Sequence[int] = (1, 10, 60)) -> DataFrame:
    """Per share, day and horizon in seconds, how far prices move with a trade after it.

    Moves against the trade (below 0) mean that waiting would have been cheaper;
    moves with it mean that those who traded knew something.
    """
    prepare(spark)
    return OF.markouts(trades(spark, root, fills_only=True).where(F.col("price") > 0), horizons)


def _latest_bars(spark: SparkSession, root: str, markets: Sequence[str], interval: str) -> DataFrame:
    wanted = F.col("market").isin(*markets) & (F.col("interval") == interval)
    return K.latest_fetch(crypto_bars(spark, root).where(wanted).select(*K.SERIES, "open_ms", "close", "ingested_at"))


def factor_group_returns(spark: SparkSession, root: str, interval: str = "1h", lookback: int = 24, groups: int = 3) -> DataFrame:
    """Whether a contract's past return foretells its next one, tested at every bar time across all contracts."""
    prepare(spark)
    scores = factors.return_factor(_latest_bars(spark, root, ["um"], interval), INTERVAL_MS[interval], lookback)
    tested = factors.group_returns(scores, groups)
    return tested.select(ms_to_ts(F.col("open_ms")).alias("open_time"), "n", "rank_ic", "top_return", "bottom_return", "long_short")


def perp_spot_carry(spark: SparkSession, root: str) -> DataFrame:
    """Per live perpetual and day, its premium over spot and the funding paid: what holding spot against it would earn."""
    prepare(spark)
    live = contracts(spark, root).where((F.col("listing_source") == "live") & (F.col("contract_type") == "PERPETUAL"))
    premium = factors.daily_premium(_latest_bars(spark, root, ["um", "spot"], "1h"), factors.spot_pairs(live))
    rate = F.col("last_funding_rate").try_cast("double")
    paid = funding_events(spark, root).groupBy("symbol", F.to_date(ms_to_ts(F.col("funding_ms"))).alias("date")).agg(F.round(F.sum(rate), 10).alias("funding"))
    return premium.join(paid, ["symbol", "date"], "left").select(
        "symbol", "date", "spot_symbol", "hours", "premium_mean", "premium_min", "premium_max", "premium_last", "funding"
    )


def holder_flows(spark: SparkSession, root: str) -> DataFrame:
    """Per token, chain and snapshot, what new, leaving, buying and selling wallets moved since the snapshot before."""
    prepare(spark)
    landed = read_table(spark, root, "token_holders").dropDuplicates(["datetime", "code", "chain", "wallet_address"])
    held = holders.balances(landed)
    # Written, so that Spark knows how small it is.
    times = staged(holders.snapshots(holders.balances(read_table(spark, root, "token_holders"))), run_dir(spark, "holder_snapshots"))
    return holders.flows(held, times)
