"""Forward price adjustment for dividends, bonus shares and rights issues,
with float shares, float market cap and turnover.

Event values are per ten shares. For each code the timeline is its bar dates
plus every ex-date from its first bar on. With ``close[t-1]`` the previous
raw close on that timeline (ex-dates without a bar carry the previous prices)::

    preclose[t] = (10 * close[t-1] - cash + rights * rights_price) / (10 + rights + bonus)
    adj[t]      = product over s >= t of preclose[s + 1] / close[s]   (missing ratio = 1)

Adjusted prices are ``rint(raw * adj * 100) / 100``. Daily series hold one
row per trading day, so per-code windows stay small; the reverse product is
a running product over a descending frame rather than a frame to the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickweave.functions.codes import six_digits

EX_RIGHTS = "ex_rights"
# Categories whose values are float and total shares before and after.
FLOAT_CATEGORIES = ["rights_listing", "capital_change", "transfer_rights_listing"]
# Capital-change values are in units of 10,000 shares.
FLOAT_UNIT = 10_000.0


def _ex_date(col: str = "ex_date"):
    return F.try_to_date(F.col(col).cast("string"), "yyyyMMdd")


def ex_rights_events(actions: DataFrame) -> DataFrame:
    """Per (six-digit code, date): summed cash, rights price, bonus and rights per ten shares."""
    ev = actions.dropDuplicates().where(F.col("category") == EX_RIGHTS)
    return ev.groupBy(F.col("code").alias("six"), _ex_date().alias("date")).agg(
        F.sum(F.coalesce("dividend_or_float_before", F.lit(0.0))).alias("cash"),
        F.sum(F.coalesce("rights_price_or_total_before", F.lit(0.0))).alias("rights_price"),
        F.sum(F.coalesce("bonus_or_float_after", F.lit(0.0))).alias("bonus"),
        F.sum(F.coalesce("rights_or_total_after", F.lit(0.0))).alias("rights"),
    )


def float_events(actions: DataFrame) -> DataFrame:
    """Per (six-digit code, date): the largest float after a capital change, in shares."""
    ev = actions.where(F.col("category").isin(FLOAT_CATEGORIES))
    return ev.groupBy(F.col("code").alias("six"), _ex_date().alias("date")).agg(
        (F.max("bonus_or_float_after") * FLOAT_UNIT).alias("float_event")
    )


def report_floats(bars: DataFrame, reports: DataFrame) -> DataFrame:
    """Per (six-digit code, bar date): the float from periodic reports.

    ``reports`` has (six, report_date, float_shares). A non-zero value dated
    within the code's bar span lands on the first bar on or after its report
    date; when several land on one bar, the latest report wins.
    """
    span = bars.groupBy("six").agg(F.min("date").alias("__lo"), F.max("date").alias("__hi"))
    r = reports.where(F.col("float_shares") != 0).join(span, "six").where(
        (F.col("report_date") >= F.col("__lo")) & (F.col("report_date") <= F.col("__hi"))
    )
    rows = bars.select("six", "date", F.col("date").alias("__bar"), F.lit(None).cast("double").alias("__v"),
                       F.lit(None).cast("date").alias("__rd"), F.lit(1).alias("__side")).unionByName(
        r.select("six", F.col("report_date").alias("date"), F.lit(None).cast("date").alias("__bar"),
                 F.col("float_shares").cast("double").alias("__v"), F.col("report_date").alias("__rd"),
                 F.lit(0).alias("__side"))
    )
    w = Window.partitionBy("six").orderBy(F.col("date").desc(), F.col("__side").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    landed = rows.withColumn("__land", F.last("__bar", ignorenulls=True).over(w)).where(F.col("__v").isNotNull())
    return landed.groupBy("six", F.col("__land").alias("date")).agg(F.max_by("__v", "__rd").alias("report_float"))


def forward_adjust(
    daily: DataFrame,
    actions: DataFrame,
    start: str | None = None,
    end: str | None = None,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Adjusted OHLC, factor, float shares, float cap and turnover per (code, date).

    ``daily`` holds one row per (code, date) of shares. Zero-open rows and
    ex-dates without a bar give no output row. The date range applies last,
    since filtering earlier would lose later events and change the factors.
    With ``reports`` (six, report_date, float_shares), report floats land on
    the first bar on or after their date and win over capital changes there.
    """
    bars = daily.withColumn("six", six_digits(F.col("code")))
    first = bars.groupBy("six").agg(F.min("date").alias("first_date"))
    events = ex_rights_events(actions).join(first, "six").where(F.col("date") >= F.col("first_date")).drop("first_date")

    timeline = bars.withColumn("is_bar", F.lit(True)).join(events, ["six", "date"], "full")
    by_code = Window.partitionBy("six").orderBy("date")
    carried = timeline.withColumn(
        "raw_close",
        F.last("close", ignorenulls=True).over(by_code.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    cash = F.coalesce("cash", F.lit(0.0))
    rights_price = F.coalesce("rights_price", F.lit(0.0))
    bonus = F.coalesce("bonus", F.lit(0.0))
    rights = F.coalesce("rights", F.lit(0.0))
    prev_close = F.lag("raw_close").over(by_code)
    preclose = F.try_divide(10.0 * prev_close - cash + rights * rights_price, F.lit(10.0) + rights + bonus)
    with_pre = carried.withColumn("preclose", preclose)
    ratio = F.coalesce(F.try_divide(F.lead("preclose").over(by_code), F.col("raw_close")), F.lit(1.0))
    with_ratio = with_pre.withColumn("ratio", ratio)
    backwards = Window.partitionBy("six").orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    adjusted = with_ratio.withColumn("adj", F.product("ratio").over(backwards)).where(F.col("is_bar"))

    floats = float_events(actions)
    with_float = adjusted.join(floats, ["six", "date"], "left")
    if reports is not None:
        landed = report_floats(bars.select("six", "date"), reports)
        with_float = with_float.join(landed, ["six", "date"], "left").withColumn(
            "float_event", F.coalesce("report_float", "float_event")
        ).drop("report_float")
    filled = with_float.withColumn(
        "float_shares",
        F.coalesce(
            F.last("float_event", ignorenulls=True).over(
                by_code.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            F.last("float_event", ignorenulls=True).over(
                Window.partitionBy("six")
                .orderBy(F.col("date").desc())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        ),
    )

    def rounded(c: str):
        return (F.rint(F.col(c) * F.col("adj") * 100.0) / 100.0).alias(f"{c}_adj")

    out = filled.where(F.col("open") != 0).select(
        "code",
        "date",
        "open",
        "high",
        "low",
        "close",
        "adj",
        rounded("open"),
        rounded("high"),
        rounded("low"),
        rounded("close"),
        "volume",
        "amount",
        "float_shares",
    )
    out = out.withColumn("float_cap", F.col("float_shares") * F.col("close_adj")).withColumn(
        "turnover",
        F.rint(F.try_divide(F.col("volume"), F.col("float_shares")) * 100.0 * 1e5) / 1e5,
    )
    if start is not None:
        out = out.where(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.where(F.col("date") <= F.to_date(F.lit(end)))
    return out


def action_marks(actions: DataFrame, reports: DataFrame | None = None) -> DataFrame:
    """(six, mark): a hash of all that adjusts a code. It changes with any entry, however far back its date."""
    values = ["dividend_or_float_before", "rights_price_or_total_before", "bonus_or_float_after", "rights_or_total_after"]
    used = actions.where(F.col("category").isin(EX_RIGHTS, *FLOAT_CATEGORIES))
    entries = used.select(F.col("code").alias("six"), F.xxhash64("category", "ex_date", *values).alias("entry"))
    if reports is not None:
        entries = entries.unionByName(reports.select("six", F.xxhash64("report_date", "float_shares").alias("entry")))
    return entries.groupBy("six").agg(F.xxhash64(F.array_sort(F.collect_set("entry"))).alias("mark"))


def refresh_adjusted(
    stored: DataFrame, applied: DataFrame, daily: DataFrame, actions: DataFrame, reports: DataFrame | None = None
) -> DataFrame:
    """The stored adjusted table brought up to date with ``daily`` and ``actions``.

    ``applied`` holds the :func:`action_marks` that the stored table was made
    with. Only codes whose mark differs, or that are not stored, are adjusted
    anew. All others keep their rows, since later bars alone never change a
    factor, and gain those of their new bars, which start from the stored float.
    """
    six = six_digits(F.col("code")).alias("six")
    bars = daily.select("*", six)
    last = stored.groupBy(six).agg(F.max("date").alias("last_date"), F.max_by("float_shares", "date").alias("last_float"))
    marks = action_marks(actions, reports).join(applied.withColumnRenamed("mark", "old"), "six", "full")
    changed = marks.where(~F.col("mark").eqNullSafe(F.col("old"))).select("six")
    unknown = bars.select("six").distinct().join(last, "six", "left_anti")
    redo = changed.unionByName(unknown).distinct()
    kept = stored.select("*", six).join(redo, "six", "left_anti").drop("six")
    anew = forward_adjust(bars.join(redo, "six", "left_semi").drop("six"), actions, reports=reports)

    # The last stored bar comes along for its close and float.
    recent = bars.join(last, "six").where(F.col("date") >= F.col("last_date")).join(redo, "six", "left_anti")
    floats = last.select("six", F.col("last_date").alias("report_date"), F.col("last_float").alias("float_shares"))
    if reports is not None:
        later = reports.join(last.select("six", "last_date"), "six").where(F.col("report_date") > F.col("last_date"))
        floats = floats.unionByName(later.select(*floats.columns))
    added = forward_adjust(recent.select(*daily.columns), actions, reports=floats)
    added = added.select("*", six).join(last.select("six", "last_date"), "six").where(F.col("date") > F.col("last_date"))
    return kept.unionByName(anew.select(*kept.columns)).unionByName(added.select(*kept.columns))


def backward_adjust(forward: DataFrame) -> DataFrame:
    """Backward-adjusted prices from a forward-adjusted table.

    Backward adjustment keeps each code's first price and scales later prices
    up: its factor is the forward factor divided by the code's first forward
    factor. Prices are rounded like the forward ones.
    """
    first = forward.groupBy("code").agg(F.min_by("adj", "date").alias("__first_adj"))
    out = forward.join(first, "code").withColumn("hfq", F.try_divide(F.col("adj"), F.col("__first_adj")))

    def rounded(c: str):
        return (F.rint(F.col(c) * F.col("hfq") * 100.0) / 100.0).alias(f"{c}_hfq")

    return out.select(
        "code", "date", "open", "high", "low", "close", "hfq",
        rounded("open"), rounded("high"), rounded("low"), rounded("close"),
    )
