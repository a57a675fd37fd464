"""How token balances move between wallets from one holder snapshot to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SNAPSHOT = ["code", "chain"]


def balances(holders: DataFrame) -> DataFrame:
    """(code, chain, wallet, datetime, amount): one row per wallet and snapshot.

    Spellings of a chain or an address that differ in case or outer blanks are
    one. Blank addresses and amounts that are not above 0 are left out.
    """
    wallet = F.lower(F.trim("wallet_address"))
    kept = holders.where((wallet != "") & (F.col("amount") > 0))
    return kept.groupBy("code", F.lower(F.trim("chain")).alias("chain"), wallet.alias("wallet"), "datetime").agg(F.sum("amount").alias("amount"))


def snapshots(held: DataFrame) -> DataFrame:
    """Every snapshot with the times of the one before and the one after; a small table."""
    by_time = Window.partitionBy(*SNAPSHOT).orderBy("datetime")
    times = held.select(*SNAPSHOT, "datetime").distinct()
    return times.select("*", F.lag("datetime").over(by_time).alias("before"), F.lead("datetime").over(by_time).alias("after"))


def flows(held: DataFrame, times: DataFrame) -> DataFrame:
    """Per snapshot, its holders and what wallets moved since the one before.

    A balance is compared with the same wallet's neighbouring ones, so rows
    move by wallet and no token is a hot spot. A wallet missing from the next
    snapshot counts there, under ``left``.
    """
    by_time = Window.partitionBy(*SNAPSHOT, "wallet").orderBy("datetime")
    near = held.select("*", *[f("datetime").over(by_time).alias(f"{name}_at") for name, f in (("last", F.lag), ("next", F.lead))],
                       F.lag("amount").over(by_time).alias("had"))
    placed = near.join(times, [*SNAPSHOT, "datetime"])
    stayed = F.col("last_at").eqNullSafe(F.col("before"))
    change = F.when(stayed, F.col("amount") - F.col("had"))
    zero = F.lit(0.0)

    def row(at: Column, amount: Column, entered: Column, left: Column, change: Column) -> Column:
        named = {"datetime": at, "amount": amount, "entered": entered, "left": left, "change": change}
        return F.struct(*[c.alias(name) for name, c in named.items()])

    nothing = F.lit(None).cast("double")
    here = row(F.col("datetime"), F.col("amount"), F.when(stayed, zero).otherwise(F.col("amount")), zero, change)
    gone = F.col("after").isNotNull() & ~F.col("next_at").eqNullSafe(F.col("after"))
    there = F.when(gone, row(F.col("after"), nothing, zero, F.col("amount"), nothing))
    moved = placed.select(*SNAPSHOT, F.explode(F.array_compact(F.array(here, there))).alias("m")).select(*SNAPSHOT, "m.*")
    sums = moved.groupBy(*SNAPSHOT, "datetime").agg(
        F.count("amount").alias("holders"),
        F.sum("amount").alias("amount"),
        (F.sum(F.col("amount") * F.col("amount")) / (F.sum("amount") * F.sum("amount"))).alias("concentration"),
        F.sum("entered").alias("entered"),
        F.sum("left").alias("left"),
        F.sum(F.greatest(F.coalesce("change", zero), zero)).alias("bought"),
        F.sum(F.greatest(-F.coalesce("change", zero), zero)).alias("sold"),
    )
    first = times.select(*SNAPSHOT, "datetime", F.col("before").isNull().alias("first"))
    since = [F.when(~F.col("first"), F.round(c, 4)).alias(c) for c in ("entered", "left", "bought", "sold")]
    return sums.join(first, [*SNAPSHOT, "datetime"]).select(*SNAPSHOT, "datetime", "holders", "amount", "concentration", *since)
