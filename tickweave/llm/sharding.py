"""Sharding by sampled splitters: shards of equal bytes, equal texts side by side.

Documents are ordered by a hash of their text. A sample, drawn in proportion
to size, gives quantile boundaries that cut this order into many small ranges;
runs of ranges become shards. A text with so many copies that it overfills its
range is taken out and placed whole, and split by document only when it would
fill a large part of a shard by itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges to cut the order into, and documents per range beyond which more are used.
RANGES = 2048
RANGE_ROWS = 1_000_000
#: Sampled documents per range.
SAMPLES = 16
#: A group of equal texts larger than this part of a shard is split.
WHOLE = 0.5


def size_of(text: Column) -> Column:
    """UTF-8 bytes of the text plus one; a null text counts as none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _range(key: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``key``, looked up in two steps."""
    step = max(1, math.isqrt(len(bounds)))
    blocks = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    if not blocks:
        return F.lit(0)
    longs = "array<bigint>"
    first = F.from_json(F.lit(str([b[0] for b in blocks])), longs)
    nested = F.from_json(F.lit(str(blocks)), f"array<{longs}>")
    block = F.size(F.filter(first, lambda b: b <= key)) - 1
    inside = F.size(F.filter(F.get(nested, block), lambda b: b <= key))
    return F.when(block < 0, 0).otherwise(block * step + inside).cast("int")


def _splitters(keyed: DataFrame, total: int, ranges: int) -> list[int]:
    """Quantiles of the keys in a sample that takes documents in proportion to their size."""
    u = F.pmod(F.xxhash64("_key", "doc_id", F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = keyed.where(u < F.col("_size") * F.lit(ranges * SAMPLES / total))
    at = [i / ranges for i in range(1, ranges)]
    found = sample.agg(F.percentile_approx("_key", at, 20 * ranges)).first()[0]
    return sorted(set(found or []))


def _place(blocks: list[dict], shards: int) -> list[tuple]:
    """Shard and first slot of every block: groups first, largest to the emptiest shard, then ranges in order."""
    total = sum(b["bytes"] for b in blocks)
    room = [total / shards] * shards
    for b in sorted((b for b in blocks if b["_hot"] is not None), key=lambda b: (-b["bytes"], b["_hot"], b["_part"])):
        b["shard"] = max(range(shards), key=lambda s: room[s])
        room[b["shard"]] -= b["bytes"]
    at = 0
    for b in sorted((b for b in blocks if b["_hot"] is None), key=lambda b: b["_range"]):
        while at < shards - 1 and room[at] < b["bytes"] / 2:
            # What one shard takes too much or too little, the next one evens out.
            room[at + 1] += room[at]
            at += 1
        b["shard"] = at
        room[at] -= b["bytes"]
    taken = [0] * shards
    out = []
    for b in blocks:
        out.append((b["_range"], b["_hot"], b["_part"], b["shard"], taken[b["shard"]]))
        taken[b["shard"]] += b["n"]
    return out


def shard(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every document.

    Shards hold nearly equal ``size`` sums. ``slot`` numbers a shard's rows
    from 0 without gaps. Equal texts share a shard unless they would fill half
    of one; null texts are equal to each other. Only the plan, a few rows per
    range, passes through the driver. An empty table stays empty.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    keyed = docs.select(*columns, F.xxhash64("text").alias("_key"), size_of(F.col("text")).alias("_size"))
    all_rows = keyed.agg(F.count("*").alias("n"), F.sum("_size").alias("bytes")).first()
    total = all_rows["bytes"] or 1
    ranges = max(RANGES, all_rows["n"] // RANGE_ROWS)
    ranged = keyed.withColumn("_range", _range(F.col("_key"), _splitters(keyed, total, ranges)))

    full = total / ranges
    overfull = ranged.groupBy("_range").agg(F.sum("_size").alias("bytes")).where(F.col("bytes") > 2 * full)
    groups = (
        ranged.join(F.broadcast(overfull.select("_range")), "_range", "left_semi")
        .groupBy("_key")
        .agg(F.sum("_size").alias("bytes"))
        .where(F.col("bytes") > full)
    )
    # A group of over a range's bytes: there are fewer of them than ranges.
    most = WHOLE * total / shards
    hot = [(r["_key"], 1 if r["bytes"] <= most else math.ceil(r["bytes"] / (full * 4))) for r in groups.collect()]
    hot_keys = spark.createDataFrame(hot, "_hot bigint, _parts int")
    split = ranged.join(F.broadcast(hot_keys), F.col("_key") == F.col("_hot"), "left").withColumn(
        "_part", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("_parts")), F.lit(0)).cast("int")
    ).withColumn("_range", F.when(F.col("_hot").isNull(), F.col("_range")).otherwise(-1))
    block = ["_range", "_hot", "_part"]
    counted = split.groupBy(*block).agg(F.sum("_size").alias("bytes"), F.count("*").alias("n"))
    plan = _place([r.asDict() for r in counted.orderBy(*block).collect()], shards)
    placed = spark.createDataFrame(plan, "r int, h bigint, p int, shard int, first bigint")
    order = Window.partitionBy(*block).orderBy("_key", "doc_id")
    same = (F.col("_range") == F.col("r")) & F.col("_hot").eqNullSafe(F.col("h")) & (F.col("_part") == F.col("p"))
    return (
        split.withColumn("_nth", F.row_number().over(order) - 1)
        .join(F.broadcast(placed), same)
        .select(*columns, F.col("_size").alias("size"), "shard", (F.col("first") + F.col("_nth")).alias("slot"))
    )
