"""Cleaning of saved vendor responses (payload tables) into typed tables.

Each function takes a DataFrame of saved response bodies and returns typed
rows; JSON is parsed with Spark's ``from_json`` and fields are typed with
``try_cast`` so that blank or malformed values become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.functions.codes import qualify
from tickweave.functions.times import ms_to_ts
from tickweave.operators.sequence import latest_per_key

# Positional fields of an exchange bar array.
EXCHANGE_BAR_FIELDS = [
    ("open_time", "long"),
    ("open", "double"),
    ("high", "double"),
    ("low", "double"),
    ("close", "double"),
    ("volume", "double"),
    ("close_time", "long"),
    ("quote_volume", "double"),
    ("count", "long"),
    ("taker_buy_volume", "double"),
    ("taker_buy_quote_volume", "double"),
    ("ignore", "double"),
]
# Comma-packed daily share bar strings; note close comes before high and low.
PACKED_SHARE_BAR_FIELDS = [
    "date", "open", "close", "high", "low", "volume", "amount", "amplitude", "pct_change", "change", "turnover",
]


def exchange_bars(payloads: DataFrame, as_of_ms: int, order: str) -> DataFrame:
    """Bars from saved positional-array responses ``(symbol, body, <order>)``.

    Unfinished bars (closing after ``as_of``) are dropped. One row per
    (symbol, close time): the row from the latest payload by ``order`` wins,
    then the later position within it.
    """
    arrays = payloads.select(
        "symbol", F.col(order).alias("__order"),
        F.posexplode(F.from_json("body", "array<array<string>>")).alias("__pos", "a"),
    )
    typed = arrays.select(
        "symbol", "__order", "__pos",
        *[F.try_element_at("a", F.lit(i + 1)).try_cast(t).alias(name) for i, (name, t) in enumerate(EXCHANGE_BAR_FIELDS)],
    ).where(F.col("close_time") <= F.lit(as_of_ms))
    typed = typed.withColumn("__version", F.struct("__order", "__pos"))
    one = latest_per_key(typed, ["symbol", "close_time"], "__version")
    return one.select(
        "symbol",
        ms_to_ts(F.col("open_time")).alias("open_time"),
        ms_to_ts(F.col("close_time")).alias("close_time"),
        "open", "high", "low", "close", "volume", "quote_volume", "count", "taker_buy_volume", "taker_buy_quote_volume",
    )


def packed_share_bars(docs: DataFrame, body: str = "body") -> DataFrame:
    """Daily share bars from ``{"data": {"code", "klines": [..]}}`` documents."""
    parsed = docs.select(F.from_json(body, "struct<data:struct<code:string,klines:array<string>>>").alias("d"))
    rows = parsed.select(F.col("d.data.code").alias("code"), F.explode("d.data.klines").alias("k"))
    f = F.split(F.col("k"), ",")
    pos = {name: i for i, name in enumerate(PACKED_SHARE_BAR_FIELDS)}
    return rows.select(
        qualify(F.col("code")).alias("code"),
        F.try_to_date(F.trim(F.try_element_at(f, F.lit(pos["date"] + 1))), "yyyy-MM-dd").alias("date"),
        *[
            F.trim(F.try_element_at(f, F.lit(pos[c] + 1))).try_cast("double").alias(c)
            for c in ("open", "high", "low", "close", "volume", "amount")
        ],
    )


DAY_END_OFFSET = "INTERVAL '23:59:59' HOUR TO SECOND"


def compact_instrument(symbol) -> "F.Column":
    """``BASE/QUOTE:SETTLE`` becomes ``BASEQUOTE``."""
    return F.regexp_replace(F.substring_index(symbol, ":", 1), "/", "")


def swap_bars(payloads: DataFrame) -> DataFrame:
    """Daily swap bars from saved ``[open_time, open, high, low, close, volume]`` arrays.

    Quote volume is volume times the mean of open, high, low and close; the
    bar closes at open + 23:59:59; rows are keyed by the compacted symbol and
    exact repeats are dropped.
    """
    rows = payloads.select(
        compact_instrument(F.col("symbol")).alias("code"),
        F.explode(F.from_json("body", "array<array<string>>")).alias("a"),
    )
    typed = rows.select(
        "code",
        ms_to_ts(F.try_element_at("a", F.lit(1)).try_cast("long")).alias("open_time"),
        *[
            F.try_element_at("a", F.lit(i + 1)).try_cast("double").alias(c)
            for i, c in enumerate(["open", "high", "low", "close", "volume"], 1)
        ],
    ).dropDuplicates()
    mean = (F.col("open") + F.col("high") + F.col("low") + F.col("close")) / 4.0
    return typed.select(
        "code", "open_time", (F.col("open_time") + F.expr(DAY_END_OFFSET)).alias("close_time"),
        "open", "high", "low", "close", "volume", (F.col("volume") * mean).alias("quote_volume"),
    )


# Fund net-value columns as the vendor labels them, and their open statuses.
FUND_LABELS = {
    "净值日期": "date", "单位净值": "net_value", "累计净值": "cumsum_value", "日增长率": "daily_growth",
    "申购状态": "subscription", "赎回状态": "redemption",
}
SUBSCRIPTION_OPEN = "开放申购"
REDEMPTION_OPEN = "开放赎回"


def fund_values(rows: DataFrame) -> DataFrame:
    """Fund net values with ``tradable`` = subscription and redemption both open."""
    r = rows.select("code", *[F.col(k).alias(v) for k, v in FUND_LABELS.items()])
    return r.select(
        "code",
        F.try_to_date(F.col("date")).alias("date"),
        F.col("net_value").try_cast("double").alias("net_value"),
        F.col("cumsum_value").try_cast("double").alias("cumsum_value"),
        F.col("daily_growth").try_cast("double").alias("daily_growth"),
        ((F.col("subscription") == SUBSCRIPTION_OPEN) & (F.col("redemption") == REDEMPTION_OPEN)).alias("tradable"),
    )


LIMIT_UP_POOL_SCHEMA = (
    "struct<data:struct<pool:array<struct<c:string,m:int,n:string,p:long,zdp:double,amount:double,"
    "ltsz:double,tshare:double,hs:double,lbc:int,fbt:int,lbt:int,fund:double,zbc:int,hybk:string,"
    "zttj:struct<days:int,ct:int>>>>>"
)
# Vendor prices in the pool are scaled by 1,000; seal times are HHmmss without leading zeros.
POOL_PRICE_SCALE = 1000.0


def limit_up_pool(payloads: DataFrame) -> DataFrame:
    """Daily limit-up lists ``(date, body)``: position from 1 in list order, price / 1000,
    seal times padded to six digits, streak as ``days/count``."""
    parsed = payloads.select("date", F.from_json("body", LIMIT_UP_POOL_SCHEMA).alias("j"))
    rows = parsed.select("date", F.posexplode("j.data.pool").alias("pos", "e"))
    return rows.select(
        F.try_to_date(F.col("date").cast("string"), "yyyyMMdd").alias("date"),
        (F.col("pos") + 1).cast("int").alias("position"),
        qualify(F.col("e.c")).alias("code"),
        F.col("e.n").alias("name"),
        F.col("e.zdp").alias("pct_change"),
        (F.col("e.p") / POOL_PRICE_SCALE).alias("price"),
        F.col("e.amount").alias("amount"),
        F.col("e.ltsz").alias("float_cap"),
        F.col("e.tshare").alias("total_cap"),
        F.col("e.hs").alias("turnover"),
        F.col("e.fund").alias("seal_fund"),
        F.lpad(F.col("e.fbt").cast("string"), 6, "0").alias("first_seal_time"),
        F.lpad(F.col("e.lbt").cast("string"), 6, "0").alias("last_seal_time"),
        F.col("e.zbc").alias("broken_count"),
        F.concat_ws("/", F.col("e.zttj.days").cast("string"), F.col("e.zttj.ct").cast("string")).alias("streak"),
        F.col("e.lbc").alias("consecutive_limits"),
        F.col("e.hybk").alias("industry"),
    )


# The 22 kept fields of an analyst rating record, in the vendor's names.
ANALYST_FIELDS = [
    "title", "stockName", "stockCode", "orgSName", "publishDate", "predictNextTwoYearEps", "predictNextTwoYearPe",
    "predictNextYearEps", "predictNextYearPe", "predictThisYearEps", "predictThisYearPe", "indvInduCode",
    "indvInduName", "emRatingName", "lastEmRatingName", "researcher", "indvAimPriceT", "indvAimPriceL",
    "sRatingName", "market", "authorID", "count",
]


def analyst_reports(pages: DataFrame, body: str = "body") -> DataFrame:
    """Union of saved rating pages ``{"data": [records]}``: the 22 kept fields,
    ``trade_date`` from the publish date, qualified code, author ids as text,
    newest first (a range-partitioned global sort)."""
    record = "struct<" + ",".join(f"{f}:string" for f in ANALYST_FIELDS if f != "authorID") + ",authorID:array<string>>"
    rows = pages.select(F.explode(F.from_json(body, f"struct<data:array<{record}>>").getField("data")).alias("r"))
    cols = [F.col(f"r.{f}").alias("trade_date" if f == "publishDate" else f) for f in ANALYST_FIELDS if f != "authorID"]
    out = rows.select(
        *cols,
        F.array_join(F.col("r.authorID"), ",").alias("authorID"),
        qualify(F.col("r.stockCode")).alias("code"),
    )
    numeric = [f for f in ANALYST_FIELDS if f.startswith("predict") or f.startswith("indvAimPrice") or f == "count"]
    for f in numeric:
        out = out.withColumn(f, F.col(f).try_cast("double"))
    return out.withColumn("trade_date", F.try_to_timestamp(F.col("trade_date"))).orderBy(F.col("trade_date").desc())


# Columns of all-string daily share rows as one vendor returns them; blank means null.
STRING_SHARE_BAR_FIELDS = ["date", "code", "open", "high", "low", "close", "preclose", "volume", "amount",
                           "adjustflag", "turn", "tradestatus", "pctChg", "isST"]


def string_share_bars(rows: DataFrame) -> DataFrame:
    """Daily share bars from all-string rows (``sh.600000`` style codes); blank or bad values become null."""
    def num(c: str):
        return F.when(F.trim(F.col(c)) != "", F.trim(F.col(c)).try_cast("double"))

    code = F.regexp_replace(F.col("code"), r"\.", "")
    return rows.select(
        qualify(code).alias("code"),
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        *[num(c).alias(c) for c in ("open", "high", "low", "close", "preclose", "volume", "amount", "turn")],
        F.when(F.trim(F.col("tradestatus")) != "", F.col("tradestatus").try_cast("int")).alias("tradestatus"),
        F.when(F.trim(F.col("isST")) != "", F.col("isST").try_cast("int")).alias("is_st"),
    )
