"""Sector membership cleaning and per-minute sector indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.functions.codes import pad_code, six_digits

MIN_MEMBERS = 3


def constituents(members: DataFrame, min_members: int = MIN_MEMBERS) -> DataFrame:
    """Distinct (sector, six-digit code) pairs of sectors with at least ``min_members`` codes.

    Membership lists are catalog-sized, not fact-sized; the per-sector count
    is a window over the distinct pairs.
    """
    pairs = members.select(F.trim(F.col("sector")).alias("sector"), pad_code(F.col("code")).alias("code")).distinct()
    counted = pairs.withColumn("member_count", F.count(F.lit(1)).over(Window.partitionBy("sector")))
    return counted.where(F.col("member_count") >= min_members)


def minute_index(snapshots: DataFrame, members: DataFrame) -> DataFrame:
    """Per (sector, datetime): summed member day returns, volume, amount,
    money flow, and breadth over all listed members.

    Absent members count in ``member_count`` only. The member list is joined
    by broadcast when a count proves it small; the rollup is one grouping
    with partial aggregation, so a large sector does not make a hot task.
    """
    keyed = snapshots.select(
        six_digits(F.col("code")).alias("code"), "datetime", "dchgpct", "volume", "amount", "money_flow"
    )
    joined = keyed.join(members, "code")
    up = F.count(F.when(F.col("dchgpct") > 0, 1))
    down = F.count(F.when(F.col("dchgpct") < 0, 1))
    return joined.groupBy("sector", "datetime", "member_count").agg(
        F.sum("dchgpct").alias("chgpct"),
        F.sum("volume").alias("volume"),
        F.sum("amount").alias("amount"),
        F.sum("money_flow").alias("money_flow"),
        ((up - down) / F.col("member_count")).alias("breadth"),
    )
