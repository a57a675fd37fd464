"""Market-wide share quotes, saved as JSON responses whose fields carry code numbers.

A response holds one object per share under ``data.diff``. Any value may be a
number, text or ``-``, which the vendor writes where it has none, as for
suspended shares; types are therefore settled here, value by value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.functions.codes import qualify

#: Column -> vendor field and type, in the order of the quote table.
QUOTE_FIELDS = {
    "code": ("f12", "code"),
    "name": ("f14", "string"),
    "price": ("f2", "double"),
    "pct_change": ("f3", "double"),
    "change": ("f4", "double"),
    "volume": ("f5", "double"),
    "amount": ("f6", "double"),
    "amplitude": ("f7", "double"),
    "turnover": ("f8", "double"),
    "volume_ratio": ("f10", "double"),
    "open": ("f17", "double"),
    "high": ("f15", "double"),
    "low": ("f16", "double"),
    "prev_close": ("f18", "double"),
    "speed": ("f22", "double"),
    "change_5m": ("f11", "double"),
    "pct_60d": ("f24", "double"),
    "pct_ytd": ("f25", "double"),
    "pe_dynamic": ("f9", "double"),
    "pe_ttm": ("f115", "double"),
    "pe_static": ("f114", "double"),
    "pb": ("f23", "double"),
    "eps": ("f112", "double"),
    "net_assets_ps": ("f113", "double"),
    "reserve_ps": ("f61", "double"),
    "undistributed_ps": ("f48", "double"),
    "roe": ("f37", "double"),
    "gross_margin": ("f49", "double"),
    "debt_ratio": ("f57", "double"),
    "revenue": ("f40", "double"),
    "revenue_growth": ("f41", "double"),
    "net_profit": ("f45", "double"),
    "profit_growth": ("f46", "double"),
    "report_date": ("f221", "date"),
    "total_shares": ("f38", "double"),
    "float_shares": ("f39", "double"),
    "market_cap": ("f20", "double"),
    "float_cap": ("f21", "double"),
    "industry": ("f100", "string"),
    "list_date": ("f26", "date"),
}
MISSING = "-"

_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def typed(value: Column, kind: str) -> Column:
    """A vendor value, given as text, in its column's type; null where it has none or it does not parse."""
    if kind == "double":
        # The cast alone would also take endings such as 1.5d.
        return F.when(value.rlike(_NUMBER), value.try_cast("double"))
    given = F.when(~F.trim(value).isin("", MISSING), value)
    if kind == "date":
        return F.try_to_date(F.trim(given), "yyyyMMdd")
    return qualify(given) if kind == "code" else given


def share_quotes(responses: DataFrame) -> DataFrame:
    """One row per object in the saved responses ``(date, body)``, with the columns of :data:`QUOTE_FIELDS`.

    Fields may come in any order, be absent or be unknown. A value that cannot
    be read is null and never costs the row; a body that is no JSON, or holds
    no objects, gives no rows.
    """
    objects = F.from_json("body", "struct<data:struct<diff:array<map<string,string>>>>")["data"]["diff"]
    rows = responses.select("date", F.explode(objects).alias("quote"))
    return rows.select("date", *[typed(F.col("quote")[field], kind).alias(c) for c, (field, kind) in QUOTE_FIELDS.items()])
