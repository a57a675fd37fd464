"""Document fingerprints from closed syncmers.

A text is a row of words. Of all runs of five words, a closed syncmer is one
whose smallest word, by hash, stands first or last in it. Whether a run is
chosen depends on the run alone, so an edit moves no choice elsewhere in the
text, and equal passages give equal anchors wherever they stand. The
fingerprint keeps the smallest hashes of the chosen runs, from which the
likeness of two texts follows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in a run, and hashes in a fingerprint.
RUN = 5
KEPT = 64

#: Where words part: at white space, and after each sign of scripts that set no blanks.
_PARTS = "[\\x20\\x09-\\x0D]+|(?<=[\\u3040-\\u30FF\\u3400-\\u9FFF])"


def anchors(text: Column, run: int = RUN) -> Column:
    """An array of (position, hash) of the text's closed syncmers, positions in words from 0.

    A text shorter than a run is one anchor; a null text or one without words has none.
    """
    words = F.filter(F.split(F.lower(text), _PARTS), lambda w: w != "")

    def chosen(hashes: Column) -> Column:
        def at(i: Column) -> Column:
            window = [F.get(hashes, i + j) for j in range(run)]
            least = F.least(*window)
            return F.when((least == window[0]) | (least == window[-1]), F.struct(i.alias("position"), F.xxhash64(*window).alias("hash")))

        short = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(hashes).alias("hash")))
        long = F.filter(F.transform(F.sequence(F.lit(0), F.size(hashes) - run), at), lambda s: s.isNotNull())
        return F.when(F.size(hashes) == 0, F.slice(short, 1, 0)).when(F.size(hashes) < run, short).otherwise(long)

    # A one-element array binds the hashes, which would else be worked out at every use.
    bound = F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), chosen)
    return F.coalesce(F.get(bound, F.lit(0)), F.array().cast("array<struct<position:int,hash:bigint>>"))


def fingerprint(text: Column, kept: int = KEPT) -> Column:
    """The smallest ``kept`` distinct 32-bit anchor hashes, ascending; empty for a text without words."""
    short = F.transform(anchors(text), lambda a: F.shiftrightunsigned(a["hash"], 32).cast("long"))
    return F.slice(F.sort_array(F.array_distinct(short)), 1, kept)


def as_text(print_: Column) -> Column:
    """A fingerprint as eight hexadecimal digits a hash."""
    return F.array_join(F.transform(print_, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(a: Column, b: Column, kept: int = KEPT) -> Column:
    """Share of the smallest hashes of both texts together that both have: an estimate of their Jaccard similarity.

    Two texts without words are alike; a text without words is like no other.
    """
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, kept)
    common = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(common / F.size(union))


def with_next(docs: DataFrame, columns: list[str], per_block: int = 1000, most_blocks: int = 100_000) -> DataFrame:
    """Add ``next_<column>`` of the following row by ascending ``doc_id``; after the last comes the first.

    Quantiles of ``doc_id`` cut the order into blocks, so rows move once and
    no task sorts them all. The first row of each block is also handed to the
    block before it. Rows without an id come first.
    """
    n = docs.count()
    blocks = min(most_blocks, n // per_block) + 1
    at = [i / blocks for i in range(1, blocks)]
    found = docs.agg(F.percentile_approx("doc_id", at, 10 * blocks)).first()[0] if at else []
    bounds = sorted(set(found or []))
    step = max(1, math.isqrt(len(bounds)))
    groups = [bounds[i : i + step] for i in range(0, len(bounds), step)]

    def block(id_: Column) -> Column:
        if not groups:
            return F.lit(0)
        heads = F.from_json(F.lit(str([g[0] for g in groups])), "array<bigint>")
        nested = F.from_json(F.lit(str(groups)), "array<array<bigint>>")
        major = F.size(F.filter(heads, lambda b: b <= id_)) - 1
        minor = F.size(F.filter(F.get(nested, major), lambda b: b <= id_))
        return F.when(F.coalesce(major, F.lit(-1)) < 0, 0).otherwise(major * step + minor)

    placed = docs.withColumn("_block", block(F.col("doc_id")).cast("int"))
    firsts = placed.groupBy("_block").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("has"), "doc_id")).alias("f"))
    heads = sorted((r["_block"], r["f"]["doc_id"]) for r in firsts.collect())
    before = [(doc_id, heads[i - 1][0], int(i == 0)) for i, (_, doc_id) in enumerate(heads)] or [(None, 0, 0)]
    guests = docs.sparkSession.createDataFrame(before, "_id bigint, _before int, _wraps int")
    twice = placed.join(F.broadcast(guests), F.col("doc_id").eqNullSafe(F.col("_id")), "left").withColumn(
        "_seat",
        F.explode(
            F.array_compact(
                F.array(
                    F.struct(F.col("_block").alias("block"), F.lit(0).alias("late"), F.lit(False).alias("guest")),
                    F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("block"), (F.col("_wraps") + 1).alias("late"), F.lit(True).alias("guest"))),
                )
            )
        ),
    )
    order = Window.partitionBy("_seat.block").orderBy("_seat.late", "doc_id")
    followed = twice.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return followed.where(~F.col("_seat.guest")).select(*docs.columns, *[f"next_{c}" for c in columns])
