"""Ordered operators over per-key series: neighbours, fills and keyed dedup.

A window over a whole series puts every row of a key into one task, and one
key may hold a large share of the data. These operators therefore work in two
levels: windows run over ``(keys, bucket)`` where the bucket is a coarse time
slice (a trading day, a month), and a small per-bucket summary carries values
across bucket edges. The big table is shuffled once on ``(keys, bucket)``; only
the summary, one row per bucket, is windowed per key.

Where the rows come out of a shuffle, pass the same rows from before it as
``edges``: the summary then needs no second shuffle of them, since every task
reduces its rows to one per bucket before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__bucket"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def with_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: Column | str | None,
    prev: dict[str, str] | None = None,
    next: dict[str, str] | None = None,
    edges: DataFrame | None = None,
) -> DataFrame:
    """Add values of the previous and/or next row of each series.

    ``order`` must be unique within a series. ``prev`` and ``next`` map output
    names to source columns. ``bucket`` must not decrease as ``order`` grows.
    ``edges`` may hold copies of rows, but no others than ``df``.
    """
    prev = prev or {}
    next = next or {}
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(order)
        out = df
        for alias, c in prev.items():
            out = out.withColumn(alias, F.lag(c).over(w))
        for alias, c in next.items():
            out = out.withColumn(alias, F.lead(c).over(w))
        return out

    d, b, added = _bucketed(df, bucket)
    w = Window.partitionBy(*keys, b).orderBy(order)
    prev_struct = F.struct(*[F.col(c).alias(a) for a, c in prev.items()]) if prev else None
    next_struct = F.struct(*[F.col(c).alias(a) for a, c in next.items()]) if next else None
    if prev:
        d = d.withColumn("__prev_in", F.lag(prev_struct).over(w))
    if next:
        d = d.withColumn("__next_in", F.lead(next_struct).over(w))

    aggs = []
    if prev:
        aggs.append(F.max_by(prev_struct, F.col(order)).alias("__last"))
    if next:
        aggs.append(F.min_by(next_struct, F.col(order)).alias("__first"))
    ends = df if edges is None else edges
    summary = (ends.withColumn(_B, bucket) if added else ends).groupBy(*keys, b).agg(*aggs)
    ws = Window.partitionBy(*keys).orderBy(b)
    carried = [F.col(k) for k in keys] + [F.col(b)]
    if prev:
        carried.append(F.lag("__last").over(ws).alias("__prev_b"))
    if next:
        carried.append(F.lead("__first").over(ws).alias("__next_b"))
    summary = summary.select(*carried)

    out = d.join(summary, [*keys, b], "left")
    extra = []
    if prev:
        p = F.coalesce(F.col("__prev_in"), F.col("__prev_b"))
        extra += [p.getField(a).alias(a) for a in prev]
    if next:
        n = F.coalesce(F.col("__next_in"), F.col("__next_b"))
        extra += [n.getField(a).alias(a) for a in next]
    keep = [c for c in df.columns if c not in prev and c not in next]
    return out.select(*keep, *extra)


def _bucketed(df: DataFrame, bucket: Column | str) -> tuple[DataFrame, str, bool]:
    """Attach the bucket column; returns (frame, bucket column name, whether it was added)."""
    if isinstance(bucket, str):
        return df, bucket, False
    return df.withColumn(_B, bucket), _B, True


def fill_nulls(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    bucket: Column | str | None,
    direction: str = "forward",
    edges: DataFrame | None = None,
) -> DataFrame:
    """Replace nulls in ``cols`` with the nearest non-null value of the series.

    ``forward`` takes the nearest earlier value, ``backward`` the nearest later
    one, ``forward_then_backward`` and ``backward_then_forward`` run both
    passes in the given order (in one pass over the data). Each column is
    filled on its own. Rows are never added or removed. ``bucket`` is a
    column (or column name) that does not decrease along ``order``. ``edges``
    may hold copies of rows, but no others than ``df``.
    """
    passes = {
        "forward": ["forward"],
        "backward": ["backward"],
        "forward_then_backward": ["forward", "backward"],
        "backward_then_forward": ["backward", "forward"],
    }
    if direction not in passes:
        raise ValueError(f"unknown fill direction {direction!r}")
    wanted = passes[direction]
    frame = (Window.unboundedPreceding, Window.currentRow)

    def ordering(fwd: bool):
        return _cols(order) if fwd else [F.col(o).desc() for o in order]

    if bucket is None:
        filled = {}
        for d in wanted:
            w = Window.partitionBy(*keys).orderBy(*ordering(d == "forward")).rowsBetween(*frame)
            filled[d] = {c: F.last(c, ignorenulls=True).over(w) for c in cols}
        return df.select(
            *[F.coalesce(*[filled[d][c] for d in wanted]).alias(c) if c in cols else F.col(c) for c in df.columns]
        )

    d, b, added = _bucketed(df, bucket)
    pos = F.struct(*_cols(order))
    inner = []
    aggs = []
    for dr in wanted:
        fwd = dr == "forward"
        w = Window.partitionBy(*keys, b).orderBy(*ordering(fwd)).rowsBetween(*frame)
        inner += [F.last(c, ignorenulls=True).over(w).alias(f"__in_{dr}_{c}") for c in cols]
        pick = F.max_by if fwd else F.min_by
        aggs += [pick(F.col(c), F.when(F.col(c).isNotNull(), pos)).alias(f"__edge_{dr}_{c}") for c in cols]
    d = d.select(*d.columns, *inner)
    ends = df if edges is None else edges
    summary = ends.withColumn(_B, bucket) if added else ends
    summary = summary.groupBy(*keys, b).agg(*aggs)
    carried = []
    for dr in wanted:
        fwd = dr == "forward"
        ws = Window.partitionBy(*keys).orderBy(F.col(b) if fwd else F.col(b).desc()).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carried += [F.last(f"__edge_{dr}_{c}", ignorenulls=True).over(ws).alias(f"__carry_{dr}_{c}") for c in cols]
    summary = summary.select(*keys, b, *carried)
    out = d.join(summary, [*keys, b], "left")
    result = {
        c: F.coalesce(*[x for dr in wanted for x in (F.col(f"__in_{dr}_{c}"), F.col(f"__carry_{dr}_{c}"))])
        for c in cols
    }
    return out.select(*[result[c].alias(c) if c in cols else F.col(c) for c in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str, keep: str = "last") -> DataFrame:
    """One row per key: the row with the greatest ``version`` (``keep="last"``)
    or the smallest (``keep="first"``).

    Written as a grouped ``max_by``/``min_by`` so that each task reduces its
    rows before the shuffle; rows tied on the version must be identical.
    """
    if keep not in ("last", "first"):
        raise ValueError("keep must be last or first")
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*_cols(others))
    pick = F.max_by if keep == "last" else F.min_by
    return (
        df.groupBy(*keys)
        .agg(pick(packed, F.col(version)).alias("__row"))
        .select(*keys, *[F.col("__row").getField(c).alias(c) for c in others])
        .select(*df.columns)
    )
