"""Exchange bar (kline) operators: cleaning, keyed dedup, gap detection and
gap filling.

Bars are keyed by ``(symbol, market, interval, open_ms)``. Series windows use
the two-level neighbour operator with buckets of a fixed number of steps, so a
long or busy series never needs a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.functions.times import INTERVAL_MS, epoch_ms, interval_ms, ms_to_ts, ts_to_ms
from tickweave.operators.sequence import latest_per_key, with_neighbors

SERIES = ["symbol", "market", "interval"]
VALUE_COLUMNS = [
    "open", "high", "low", "close", "volume", "quote_volume", "count", "taker_buy_volume", "taker_buy_quote_volume",
]
ZERO_COLUMNS = ["volume", "quote_volume", "count", "taker_buy_volume", "taker_buy_quote_volume"]
# Intervals whose zero-volume bars are kept by the zero-volume filter.
FINE_INTERVALS = ["1s", "1m"]
# Series windows run over buckets of this many steps.
BUCKET_STEPS = 4096
# Synthetic bars made from one array.
HOLE_BLOCK = 10_000


def with_ms(bars: DataFrame) -> DataFrame:
    """Add ``open_ms`` and ``close_ms``: epochs cut to milliseconds."""
    return bars.withColumn("open_ms", epoch_ms(F.col("open_time"))).withColumn(
        "close_ms", epoch_ms(F.col("close_time"))
    )


def finished(bars: DataFrame, as_of_ms: int | None) -> DataFrame:
    """Drop bars that were not closed when fetched or that close after ``as_of``."""
    done = F.col("close_ms") <= ts_to_ms(F.col("ingested_at"))
    if as_of_ms is not None:
        done = done & (F.col("close_ms") <= F.lit(as_of_ms))
    return bars.where(done)


def latest_fetch(bars: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per bar key, the most recently fetched one.

    On a :func:`bucketed` frame the bucket joins the key, so the dedup reuses
    the bucket partitioning.
    """
    default = [*SERIES, BUCKET, "open_ms"] if BUCKET in bars.columns else [*SERIES, "open_ms"]
    return latest_per_key(bars, keys or default, "ingested_at")


def drop_zero_volume(bars: DataFrame) -> DataFrame:
    """Keep bars with positive quote volume; fine intervals keep every bar."""
    return bars.where((F.col("quote_volume") > 0) | F.col("interval").isin(FINE_INTERVALS))


BUCKET = "series_bucket"


def series_bucket(step: Column) -> Column:
    return F.floor(F.col("open_ms") / (step * F.lit(BUCKET_STEPS)))


def bucketed(bars: DataFrame) -> DataFrame:
    """Bars with ``step`` and a series bucket, hash-partitioned by (series, bucket).

    Keyed dedup, neighbour windows and their join-back all group by supersets
    of (series, bucket), so this is the only full shuffle of a repair; each
    bucket holds at most ``BUCKET_STEPS`` steps of one series.
    """
    b = bars.withColumn("step", interval_ms(F.col("interval")))
    b = b.withColumn(BUCKET, series_bucket(F.col("step")))
    return b.repartition(*SERIES, BUCKET)


def _bucket_of(df: DataFrame):
    return BUCKET if BUCKET in df.columns else series_bucket(F.col("step"))


def edge_times(bars: DataFrame) -> DataFrame:
    """What the ends of series buckets are reduced from: the keys of bars before any shuffle."""
    keys = bars.select(*SERIES, "open_ms", interval_ms(F.col("interval")).alias("step"))
    return keys.withColumn(BUCKET, series_bucket(F.col("step")))


def gaps(times: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Holes in each series of distinct ``open_ms`` values.

    One row per pair of consecutive open times further apart than the step:
    ``prev_ms``, ``next_ms`` and ``missing`` bars. Leading and trailing
    absence is not a hole.
    """
    t = times if "step" in times.columns else times.withColumn("step", interval_ms(F.col("interval")))
    t = t.where(F.col("step").isNotNull())
    t = with_neighbors(t, SERIES, "open_ms", _bucket_of(t), next={"next_ms": "open_ms"}, edges=edges)
    diff = F.col("next_ms") - F.col("open_ms")
    return t.where(diff > F.col("step")).select(
        *SERIES,
        F.col("open_ms").alias("prev_ms"),
        "next_ms",
        (F.floor(diff / F.col("step")) - 1).cast("long").alias("missing"),
    )


def fill_gaps(bars: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Add one synthetic bar per missing step inside each series.

    ``bars`` holds one row per key with ``open_ms`` and the value columns.
    Synthetic bars copy open, high, low and close of the bar before the hole,
    have zero volumes and count, close at ``open + step - 1 ms`` and are
    flagged ``synthetic``. Each bar yields itself and those of the hole after
    it, in blocks, so one pass serves both and no array grows with a hole.
    ``edges`` comes from :func:`edge_times`.
    """
    b = bars if "step" in bars.columns else bars.withColumn("step", interval_ms(F.col("interval")))
    b = with_neighbors(b, SERIES, "open_ms", _bucket_of(b), next={"next_ms": "open_ms"}, edges=edges)
    steps = F.floor((F.col("next_ms") - F.col("open_ms")) / F.col("step")).cast("long")
    last = F.greatest(F.coalesce(steps, F.lit(1)), F.lit(1)) - 1
    blocks = b.withColumn("__last", last).withColumn("__at", F.explode(F.expr(f"sequence(0L, __last, {HOLE_BLOCK}L)")))
    k = F.col("__k")
    rows = blocks.withColumn("__k", F.explode(F.expr(f"sequence(__at, least(__last, __at + {HOLE_BLOCK - 1}L))")))
    real = k == 0
    open_ms = F.when(real, F.col("open_ms")).otherwise(F.col("open_ms") + k * F.col("step"))
    return rows.select(
        *SERIES,
        open_ms.alias("open_ms"),
        F.when(real, F.col("close_ms")).otherwise(F.col("open_ms") + (k + 1) * F.col("step") - 1).alias("close_ms"),
        "open",
        "high",
        "low",
        "close",
        *[F.when(real, F.col(c)).otherwise(F.lit(0)).cast("long" if c == "count" else "double").alias(c) for c in ZERO_COLUMNS],
        *([(real & F.col("patched")).alias("patched")] if "patched" in bars.columns else []),
        (~real).alias("synthetic"),
    )


def history_rows(bars: DataFrame) -> DataFrame:
    """Typed output rows of a repaired history: UTC times and the value columns."""
    return bars.select(
        *SERIES,
        ms_to_ts(F.col("open_ms")).alias("open_time"),
        ms_to_ts(F.col("close_ms")).alias("close_time"),
        *VALUE_COLUMNS,
        "synthetic",
        *(["patched"] if "patched" in bars.columns else []),
    )


def rollup(bars: DataFrame, sources: dict[str, tuple[str, int]]) -> DataFrame:
    """Bars of coarser intervals rolled up from finer bars of the same series.

    ``sources`` maps a coarse interval to the finer one and its bars per
    period. Only complete periods give a bar, so a patch never stands in for a
    period the finer source only partly covers.
    """

    def of(value) -> Column:
        pairs = [F.when(F.col("interval") == fine, F.lit(value(coarse, steps))) for coarse, (fine, steps) in sources.items()]
        return F.coalesce(*pairs)

    step = of(lambda coarse, _: INTERVAL_MS[coarse])
    t = F.col("open_ms")
    named = bars.select("*", of(lambda coarse, _: coarse).alias("__coarse"), step.alias("__step"), of(lambda _, steps: steps).alias("__steps"))
    agg = named.where(F.col("__coarse").isNotNull()).groupBy(
        "symbol", "market", F.col("__coarse").alias("interval"), "__step", "__steps", (t - F.pmod(t, F.col("__step"))).alias("start_ms")
    ).agg(
        F.min_by("open", t).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", t).alias("close"),
        *[F.sum(c).alias(c) for c in ZERO_COLUMNS],
        F.count(F.lit(1)).alias("__n"),
    )
    return agg.where(F.col("__n") == F.col("__steps")).select(
        *SERIES, F.col("start_ms").alias("open_ms"), (F.col("start_ms") + F.col("__step") - 1).alias("close_ms"),
        "open", "high", "low", "close", *ZERO_COLUMNS,
    )


def within_series(patch: DataFrame, bars: DataFrame) -> DataFrame:
    """The second-source bars that lie strictly between the first and the last bar of their series.

    ``bars`` may hold copies; each task reduces them to two times a series before they move.
    """
    ends = bars.groupBy(*SERIES).agg(F.min("open_ms").alias("__lo"), F.max("open_ms").alias("__hi"))
    inside = (F.col("open_ms") > F.col("__lo")) & (F.col("open_ms") < F.col("__hi"))
    return patch.join(ends, SERIES).where(inside).drop("__lo", "__hi")


def add_patches(bars: DataFrame, patch: DataFrame) -> DataFrame:
    """Add second-source bars whose key is not stored; those added are flagged ``patched``."""
    patch = bucketed(patch) if BUCKET in bars.columns else patch
    key = [*SERIES, *([BUCKET] if BUCKET in bars.columns else []), "open_ms"]
    cols = [*key, "close_ms", "open", "high", "low", "close", *ZERO_COLUMNS]
    both = bars.select(*cols, F.lit(False).alias("patched")).unionByName(patch.select(*cols, F.lit(True).alias("patched")))
    return latest_per_key(both, key, "patched", keep="first")
