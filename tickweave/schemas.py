"""Declared table schemas with vendor labels.

Each canonical column is a ``StructField`` whose metadata holds the label the
vendor uses for it. ``conform`` renames labelled input to canonical names,
casts, orders and drops extras, and fails when a label is missing;
``to_labels`` renames canonical columns back to labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LABEL = "label"


def field(name: str, dtype: T.DataType, label: str) -> T.StructField:
    return T.StructField(name, dtype, True, {LABEL: label})


# Five-minute positioning archive: canonical name, type, landed label.
POSITIONING = T.StructType(
    [
        field("datetime", T.TimestampType(), "create_time"),
        field("code", T.StringType(), "symbol"),
        field("open_interest", T.DoubleType(), "sum_open_interest"),
        field("open_interest_value", T.DoubleType(), "sum_open_interest_value"),
        field("top_trader_account_ratio", T.DoubleType(), "count_toptrader_long_short_ratio"),
        field("top_trader_position_ratio", T.DoubleType(), "sum_toptrader_long_short_ratio"),
        field("long_short_account_ratio", T.DoubleType(), "count_long_short_ratio"),
        field("taker_buy_sell_ratio", T.DoubleType(), "sum_taker_long_short_vol_ratio"),
    ]
)
# Funding records: the rate and mark price arrive as text.
FUNDING = T.StructType(
    [
        field("code", T.StringType(), "symbol"),
        field("calc_time_ms", T.LongType(), "calc_time"),
        field("funding_interval_hours", T.IntegerType(), "funding_interval_hours"),
        field("funding_rate", T.DoubleType(), "last_funding_rate"),
        field("mark_price", T.DoubleType(), "mark_price"),
    ]
)
# Coin catalog snapshot.
COIN_MARKETS = T.StructType(
    [
        field("coin_id", T.StringType(), "id"),
        field("ticker", T.StringType(), "symbol"),
        field("name", T.StringType(), "name"),
        field("price", T.DoubleType(), "current_price"),
        field("market_cap", T.DoubleType(), "market_cap"),
        field("market_cap_rank", T.LongType(), "market_cap_rank"),
        field("fdv", T.DoubleType(), "fully_diluted_valuation"),
        field("total_supply", T.DoubleType(), "total_supply"),
        field("circulating_supply", T.DoubleType(), "circulating_supply"),
        field("max_supply", T.DoubleType(), "max_supply"),
        field("updated_at", T.TimestampType(), "last_updated"),
    ]
)


def share_bars() -> T.StructType:
    """Share and fund bars as the vendor labels them, times at the bar's end."""
    labels = {"open": "开盘", "high": "最高", "low": "最低", "close": "收盘", "volume": "成交量", "amount": "成交额", "turn": "换手率"}
    values = [field(name, T.DoubleType(), label) for name, label in labels.items()]
    return T.StructType([field("datetime", T.TimestampType(), "日期"), field("code", T.StringType(), "代码"), *values])


def bond_bars() -> T.StructType:
    """Convertible-bond bars, which keep both ends of a bar."""
    times = [field(name, T.TimestampType(), name) for name in ("open_time", "close_time")]
    values = [field(name, T.DoubleType(), name) for name in ("open", "high", "low", "close", "volume", "amount")]
    return T.StructType([*times, field("code", T.StringType(), "code"), *values])


def exchange_bars() -> T.StructType:
    """Bars of a crypto exchange; ``datetime`` is the time at which a bar closes."""
    prices = [field(name, T.DoubleType(), name) for name in ("open", "high", "low", "close", "volume")]
    flows = [field(name, T.DoubleType(), name) for name in ("quote_volume", "taker_buy_volume", "taker_buy_quote_volume")]
    return T.StructType(
        [
            field("code", T.StringType(), "jj_code"),
            field("open_time", T.TimestampType(), "open_time"),
            *prices,
            field("datetime", T.TimestampType(), "close_time"),
            *flows,
            field("count", T.LongType(), "count"),
        ]
    )


# Bar tables: the name tells the market, the bar's length and, for shares, the adjustment
# (nfq: none, hfq: backward).
BAR_TABLES = {
    **{
        name: share_bars()
        for name in ("kline_daily_nfq", "kline_daily_hfq", "stock_kline_5m", "stock_kline_15m", "stock_kline_hfq_15m", "fund_kline_daily_hfq")
    },
    "bond_kline_5m": bond_bars(),
    **{
        name: exchange_bars()
        for name in ("kline_futures_5m", "kline_futures_15m", "kline_futures_1h", "kline_futures_4h", "kline_futures_1d", "kline_spot_1h")
    },
}
DECLARED = {"positioning": POSITIONING, "funding": FUNDING, "coin_markets": COIN_MARKETS, **BAR_TABLES}


class MissingColumnError(ValueError):
    pass


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select each declared field from its label, cast to its type and name it canonically.

    Text that does not parse as the declared type becomes null. Columns not
    declared are dropped; a declared label absent from ``df`` raises.
    """
    missing = [f.metadata[LABEL] for f in schema.fields if f.metadata[LABEL] not in df.columns]
    if missing:
        raise MissingColumnError(f"missing columns: {missing}")
    return df.select(*[F.col(f.metadata[LABEL]).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def to_labels(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename canonical columns back to their labels; other columns keep their names."""
    mapping = {f.name: f.metadata[LABEL] for f in schema.fields if f.name in df.columns}
    return df.withColumnsRenamed(mapping)
