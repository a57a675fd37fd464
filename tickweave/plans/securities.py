"""Jobs over the instrument master, corporate actions, sector lists and
daily bars: code qualification, boards, universes, bonds, sector indices and
forward-adjusted daily bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickweave.functions.codes import MAIN_BOARDS, board_of, exchange_of, qualify, six_digits
from tickweave.operators import adjust as ADJ
from tickweave.operators import bonds as BONDS
from tickweave.operators import sectors as SECT
from tickweave.operators.bars import snapshots
from tickweave.plans.shares import minute_bars, trading_calendar
from tickweave.session import prepare, run_dir
from tickweave.sinks.parquet import overwrite, read_back, read_stored, replace_snapshot, write_partitioned
from tickweave.sources.tables import read_table

ADJUSTED_COLUMNS = [
    "code", "date", "open", "high", "low", "close", "adj", "open_adj", "high_adj", "low_adj", "close_adj",
    "volume", "amount", "float_shares", "float_cap", "turnover",
]


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed daily bars with copies removed (rows equal on code and date are copies)."""
    return read_table(spark, root, "daily_bars").dropDuplicates(["code", "date"])


def share_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "securities").where(F.col("kind") == "share")


def qualify_codes(spark: SparkSession, root: str) -> DataFrame:
    """Exchange and qualified code of every security."""
    prepare(spark)
    sec = read_table(spark, root, "securities")
    return sec.select("code", exchange_of(F.col("code")).alias("exchange"), qualify(F.col("code")).alias("qualified"))


def classify_boards(spark: SparkSession, root: str) -> DataFrame:
    """Listing board of every share code by prefix, else null."""
    prepare(spark)
    return share_codes(spark, root).select("code", board_of(F.col("code")).alias("board"))


def share_universe(spark: SparkSession, root: str) -> DataFrame:
    """Tradable list: indices dropped, ETFs kept by name, main-board shares kept."""
    prepare(spark)
    sec = read_table(spark, root, "securities")
    not_index = (F.col("kind") != "index") & ~F.col("name").contains("指数")
    keep = F.col("name").contains("ETF") | ((F.col("kind") == "share") & board_of(F.col("code")).isin(MAIN_BOARDS))
    return sec.where(not_index & keep).select("code", "name", "kind")


def bond_master(spark: SparkSession, root: str, as_of: str = "2024-12-31", mode: str = "exclude") -> DataFrame:
    """Listed convertible bonds; ``exclude`` drops bonds being called."""
    prepare(spark)
    return BONDS.bond_master(read_table(spark, root, "securities"), as_of, mode)


def redemption_status(spark: SparkSession, root: str) -> DataFrame:
    """Redemption trigger ratio, unsafe days, status and at-risk flag per bond."""
    prepare(spark)
    return BONDS.redemption_status(read_table(spark, root, "securities"))


def convertible_valuation(spark: SparkSession, root: str, premium_scale: float = 1.0) -> DataFrame:
    """Daily bond value, premium, double low and size against the underlying's close."""
    prepare(spark)
    bonds = read_table(spark, root, "securities").where(F.col("kind") == "bond")
    return BONDS.valuation(bonds, daily_bars(spark, root), premium_scale)


def bars_with_master(spark: SparkSession, root: str, offset: int = 0) -> DataFrame:
    """Daily share bars tagged with name and industry; ``offset=-n`` keeps each code's n latest dates."""
    prepare(spark)
    master = share_codes(spark, root).select(
        F.col("code").alias("six"), F.rtrim(F.col("name")).alias("name"), "industry"
    )
    bars = daily_bars(spark, root).withColumn("six", six_digits(F.col("code")))
    out = bars.join(master, "six")
    if offset < 0:
        w = Window.partitionBy("code").orderBy(F.col("date").desc())
        out = out.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= -offset)
    return out.select("code", "date", "name", "industry", "open", "high", "low", "close", "volume", "amount")


def ingest_corporate_actions(spark: SparkSession, root: str) -> DataFrame:
    """Decoded share-capital history split into ex-rights events and float changes."""
    prepare(spark)
    acts = read_table(spark, root, "corporate_actions").dropDuplicates()
    kind = F.when(F.col("category") == ADJ.EX_RIGHTS, F.lit("xdxr")).when(
        F.col("category").isin(ADJ.FLOAT_CATEGORIES), F.lit("float")
    )
    return acts.withColumn("kind", kind).where(F.col("kind").isNotNull()).select(
        "code",
        F.try_to_date(F.col("ex_date").cast("string"), "yyyyMMdd").alias("ex_date"),
        "category",
        "kind",
        F.col("dividend_or_float_before").alias("v1"),
        F.col("rights_price_or_total_before").alias("v2"),
        F.col("bonus_or_float_after").alias("v3"),
        F.col("rights_or_total_after").alias("v4"),
    )


def sector_constituents(spark: SparkSession, root: str) -> DataFrame:
    """Clean (sector, code) pairs of sectors with at least three members."""
    prepare(spark)
    return SECT.constituents(read_table(spark, root, "sector_members")).select("sector", "code", "member_count")


def sector_minute_index(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per sector and minute: summed member day returns, flows and breadth; stored by date."""
    prepare(spark)
    members = SECT.constituents(read_table(spark, root, "sector_members"))
    index = SECT.minute_index(snapshots(minute_bars(spark, root)), members)
    path = store or run_dir(spark, "sector_index")
    dated = index.withColumn("date", F.to_date("datetime"))
    write_partitioned(dated, path, ["date"], sort_cols=["sector", "datetime"], mode="overwrite")
    return read_back(spark, path, dated).select(
        "sector", "datetime", "chgpct", "volume", "amount", "money_flow", "breadth", "member_count"
    )


def adjusted_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    shares = share_codes(spark, root).select(F.col("code").alias("__six"))
    bars = daily_bars(spark, root)
    bars = bars.join(shares, six_digits(F.col("code")) == F.col("__six"), "left_semi")
    return bars, read_table(spark, root, "corporate_actions")


def report_float_table(spark: SparkSession, reports_dir: str, field: int = 239) -> DataFrame:
    """(six, report_date, float_shares) from a folder of binary report files.

    ``field`` is the report field read as the float; 239 by default (238 holds
    total shares).
    """
    from tickweave.sources import reports as REP

    wide = REP.report_arrays(spark, reports_dir)
    return REP.pick_fields(wide, {"float_shares": field}).select(F.col("code").alias("six"), "report_date", "float_shares")


def adjusted_daily_refresh(
    spark: SparkSession,
    root: str,
    start: str | None = None,
    end: str | None = None,
    store: str | None = None,
    reports_dir: str | None = None,
    float_field: int = 239,
) -> DataFrame:
    """Forward-adjusted share bars with float shares, float cap and turnover.

    The stored table is replaced unless its first and last dates are
    unchanged. ``<table>-actions`` tells which corporate actions it was made
    with, so a refresh adjusts only codes with new ones, late ones included.
    ``start`` and ``end`` filter what is returned, never what is stored.
    """
    prepare(spark)
    bars, actions = adjusted_inputs(spark, root)
    reports = report_float_table(spark, reports_dir, float_field) if reports_dir else None
    path = store or run_dir(spark, "adjusted_daily")
    stored, applied = read_stored(spark, path), read_stored(spark, f"{path}-actions")
    if stored is None or applied is None:
        result = ADJ.forward_adjust(bars, actions, reports=reports)
    else:
        result = ADJ.refresh_adjusted(stored, applied, bars, actions, reports)
    result = result.select(*ADJUSTED_COLUMNS)
    if replace_snapshot(spark, result, path, "date") or applied is None:
        overwrite(ADJ.action_marks(actions, reports), f"{path}-actions")
    out = read_back(spark, path, result).select(*ADJUSTED_COLUMNS)
    if start is not None:
        out = out.where(F.col("date") >= F.to_date(F.lit(start)))
    if end is not None:
        out = out.where(F.col("date") <= F.to_date(F.lit(end)))
    return out


def align_raw_adjusted(spark: SparkSession, root: str) -> DataFrame:
    """Backward-adjusted and raw daily OHLC side by side per (code, date).

    The backward factor is derived from the corporate actions (the forward
    factor over the code's first one), so raw and adjusted prices come from
    one timeline and are joined on (code, date), never by row position.
    """
    prepare(spark)
    bars, actions = adjusted_inputs(spark, root)
    adjusted = ADJ.backward_adjust(ADJ.forward_adjust(bars, actions)).select(
        "code", "date", "hfq", "open_hfq", "high_hfq", "low_hfq", "close_hfq"
    )
    raw = bars.where(F.col("open") != 0).select("code", "date", "open", "high", "low", "close", "volume", "amount")
    return raw.join(adjusted, ["code", "date"], "left")


def convertible_history(spark: SparkSession, root: str, as_of: str = "2024-12-31") -> DataFrame:
    """Listed bonds' daily bars with their valuation and the underlying share's bar.

    Bond prices are rescaled from reader units; ``amount`` is the mean of
    open, high, low and close times volume; ``premium_pct`` is the conversion
    premium in percent and ``double_low`` = close + premium_pct. The share's
    bar is joined on date (left), never aligned by row position.
    """
    prepare(spark)
    sec = read_table(spark, root, "securities")
    listed = BONDS.bond_master(sec, as_of, "include").select("bond_code", "bond_name", "stock_code", "size")
    daily = daily_bars(spark, root)
    keyed = daily.withColumn("six", six_digits(F.col("code")))
    scale = BONDS.BOND_PRICE_SCALE
    bond_bars = keyed.join(listed, F.col("six") == F.col("bond_code")).select(
        "bond_code", "bond_name", "stock_code", "size", "date",
        *[(F.col(c) / scale).alias(c) for c in ("open", "high", "low", "close")],
        (F.col("volume") * BONDS.BOND_VOLUME_SCALE).alias("volume"),
    )
    bonds = sec.where(F.col("kind") == "bond")
    vals = BONDS.valuation(bonds, daily).select("bond_code", "date", "value", "premium")
    with_val = bond_bars.join(vals, ["bond_code", "date"])
    shares = keyed.select(
        F.col("six").alias("stock_code"), "date",
        F.col("open").alias("stock_open"), F.col("close").alias("stock_close"), F.col("volume").alias("stock_volume"),
    )
    out = with_val.join(shares, ["stock_code", "date"], "left")
    mean_price = (F.col("open") + F.col("high") + F.col("low") + F.col("close")) / 4.0
    return out.select(
        "bond_code", "date", "bond_name", "stock_code", "open", "high", "low", "close", "volume",
        (mean_price * F.col("volume")).alias("amount"), "value",
        (F.col("premium") * 100.0).alias("premium_pct"),
        (F.col("close") + F.col("premium") * 100.0).alias("double_low"),
        "size", "stock_open", "stock_close", "stock_volume",
    )


def share_master(spark: SparkSession, root: str) -> DataFrame:
    """The instrument master with exchange, qualified code, listing board,
    trimmed name and the trading-day number of the listing date.

    ``list_day_index`` is the number (from 0) of the first trading date on or
    after the listing date in the calendar of daily share bars; it is found by
    a backward fill over the dates, never by pairing securities with dates.
    """
    prepare(spark)
    from tickweave.operators.sequence import fill_nulls

    sec = read_table(spark, root, "securities")
    cal = trading_calendar(spark, root)
    rows = sec.select(
        F.lit("all").alias("__k"), F.col("list_date").alias("__d"), F.lit(0).alias("__side"),
        F.lit(None).cast("int").alias("day_index"), "code",
    ).unionByName(
        cal.select(F.lit("all").alias("__k"), F.col("date").alias("__d"), F.lit(1).alias("__side"),
                   "day_index", F.lit(None).cast("string").alias("code"))
    )
    filled = fill_nulls(rows, ["__k"], ["__d", "__side"], ["day_index"], F.year("__d"), "backward")
    index = filled.where(F.col("code").isNotNull()).select("code", F.col("day_index").alias("list_day_index"))
    board = F.when(F.col("kind") == "share", board_of(F.col("code")))
    return sec.join(index, "code", "left").select(
        "code",
        exchange_of(F.col("code")).alias("exchange"),
        qualify(F.col("code")).alias("qualified"),
        board.alias("board"),
        F.rtrim(F.col("name")).alias("name"),
        "kind",
        "industry",
        "list_date",
        "delist_date",
        "list_day_index",
    )
