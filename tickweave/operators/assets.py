"""Matching free-text asset names to a ranked coin catalog.

A query matches a coin when, lower-cased and trimmed, it equals or is
contained in the coin's name or ticker; equality beats containment, then
the catalog rank decides (market-cap rank, unranked last, then id).

Containment is turned into an equi-join: an index holds the best coin for every
substring of a name or ticker that is no longer than the longest query. It has
one row per substring, reduced before it is shuffled, so a query of one letter,
which nearly every coin contains, meets one row like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalized(c) -> "F.Column":
    return F.lower(F.trim(c))


def best_by_substring(coins: DataFrame, max_len: int) -> DataFrame:
    """For every substring up to ``max_len`` of the coins' names and tickers, the coin that a query for it meets.

    Returns key, coin_id, exact (whether a name or ticker is the substring) and market_cap_rank.
    """
    keys = coins.select(
        "id", "market_cap_rank",
        F.explode(F.array_distinct(F.array(normalized(F.col("name")), normalized(F.col("symbol"))))).alias("full"),
    ).where(F.col("full").isNotNull() & (F.col("full") != ""))
    subs = F.expr(
        f"array_distinct(flatten(transform(sequence(1, length(full)), i -> "
        f"transform(sequence(1, least({max_len}, length(full) - i + 1)), k -> substring(full, i, k)))))"
    )
    rows = keys.select("id", "market_cap_rank", "full", F.explode(subs).alias("key"))
    exact = F.col("full") == F.col("key")
    priority = F.struct(~exact, F.col("market_cap_rank").isNull(), "market_cap_rank", "id")
    coin = F.struct(F.col("id").alias("coin_id"), exact.alias("exact"), "market_cap_rank")
    return rows.groupBy("key").agg(F.min_by(coin, priority).alias("coin")).select("key", "coin.*")


def resolve(queries: DataFrame, coins: DataFrame, query_col: str = "query") -> DataFrame:
    """Best catalog match per distinct query: (query, coin_id, match, market_cap_rank); unmatched queries keep nulls."""
    q = queries.select(F.col(query_col).alias("query")).where(F.col("query").isNotNull()).distinct()
    q = q.withColumn("key", normalized(F.col("query"))).where(F.col("key") != "")
    max_len = q.agg(F.max(F.length("key"))).first()[0] or 1
    match = F.when(F.col("exact"), F.lit("exact")).when(F.col("coin_id").isNotNull(), F.lit("contains"))
    return q.join(best_by_substring(coins, max_len), "key", "left").select("query", "coin_id", match.alias("match"), "market_cap_rank")
