"""Column expressions for security codes and contract symbols.

All are built from Spark's own functions so that they stay inside generated
code; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exchange prefixes for six-digit codes, checked in this order after an explicit
# sh/sz marker: Shanghai, then Shenzhen, then Shanghai again by first digit,
# then Beijing. Anything else falls back to Shanghai.
SHSE_PREFIXES = ["50", "51", "60", "68", "90", "110", "113", "132", "204"]
SZSE_PREFIXES = ["00", "12", "13", "15", "16", "18", "20", "30", "39", "115"]
SHSE_FIRST_DIGITS = ["5", "6", "7", "9"]
BJSE_FIRST_DIGITS = ["4", "8"]

# Listing boards by code prefix, first match wins.
BOARD_PREFIXES = [
    (["600", "601", "602", "603", "605"], "sh_main"),
    (["000", "001", "003"], "sz_main"),
    (["002"], "sme"),
    (["30"], "chinext"),
    (["688"], "star"),
    (["4"], "neeq_old"),
    (["8"], "neeq"),
    (["900"], "sh_b"),
    (["200"], "sz_b"),
    (["730"], "ipo_subscription"),
    (["700", "080"], "rights_subscription"),
]
MAIN_BOARDS = ["sh_main", "sz_main", "sme", "chinext"]

# Quote-asset suffixes stripped from contract symbols (first match, in order),
# then multiplier prefixes (first match, in order).
QUOTE_SUFFIXES = ["USDT", "USDC", "BUSD", "FDUSD", "TUSD", "DAI", "USD", "EUR", "BNB", "BTC", "ETH"]
MULTIPLIER_PREFIXES = ["1000000", "1000", "100", "1MIL"]
# Leveraged-token endings, each followed by USDT.
LEVERAGED_SUFFIXES = ["UP", "DOWN", "BULL", "BEAR", "HEDGE"]

# Vendor exchange suffix of tick symbols to the qualified exchange name.
VENDOR_EXCHANGES = {"SH": "SHSE", "SZ": "SZSE", "BJ": "BJSE"}


def _starts_any(c: Column, prefixes: list[str]) -> Column:
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | c.startswith(p)
    return cond


def six_digits(code: Column) -> Column:
    """The six-digit part of a qualified code such as ``SHSE.600000``."""
    return F.substring_index(code, ".", -1)


def pad_code(code: Column) -> Column:
    """Trim and keep the last six characters of ``'000000' || code``."""
    return F.right(F.concat(F.lit("000000"), F.trim(code)), F.lit(6))


def exchange_of(code: Column) -> Column:
    """Exchange of a security code by the first matching prefix rule."""
    c = F.trim(code)
    low = F.lower(c)
    return (
        F.when(low.startswith("sh"), F.lit("SHSE"))
        .when(low.startswith("sz"), F.lit("SZSE"))
        .when(_starts_any(c, SHSE_PREFIXES), F.lit("SHSE"))
        .when(_starts_any(c, SZSE_PREFIXES), F.lit("SZSE"))
        .when(_starts_any(c, SHSE_FIRST_DIGITS), F.lit("SHSE"))
        .when(_starts_any(c, BJSE_FIRST_DIGITS), F.lit("BJSE"))
        .otherwise(F.lit("SHSE"))
    )


def qualify(code: Column) -> Column:
    """``EXCHANGE.dddddd`` for a six-digit code, with or without an sh/sz marker."""
    digits = F.right(F.trim(code), F.lit(6))
    return F.concat(exchange_of(code), F.lit("."), digits)


def board_of(code: Column) -> Column:
    expr = None
    for prefixes, board in BOARD_PREFIXES:
        cond = _starts_any(code, prefixes)
        expr = F.when(cond, F.lit(board)) if expr is None else expr.when(cond, F.lit(board))
    return expr.otherwise(F.lit(None).cast("string"))


def vendor_to_qualified(symbol: Column) -> Column:
    """``600001.SH`` becomes ``SHSE.600001``."""
    suffix = F.substring_index(symbol, ".", -1)
    exchange = F.when(suffix == "SH", F.lit("SHSE")).when(suffix == "SZ", F.lit("SZSE")).when(
        suffix == "BJ", F.lit("BJSE")
    )
    return F.concat(exchange, F.lit("."), F.substring_index(symbol, ".", 1))


def qualified_to_vendor(code: str) -> str:
    """Inverse of :func:`vendor_to_qualified` for a literal, used to push code lists into scans."""
    exchange, digits = code.split(".", 1)
    back = {v: k for k, v in VENDOR_EXCHANGES.items()}
    return f"{digits}.{back[exchange]}"


def base_asset(symbol: Column) -> Column:
    """Strip the first matching quote suffix, then the first matching multiplier prefix."""
    stripped = None
    for q in QUOTE_SUFFIXES:
        cond = symbol.endswith(q) & (F.length(symbol) > len(q))
        value = F.substring(symbol, F.lit(1), F.length(symbol) - len(q))
        stripped = F.when(cond, value) if stripped is None else stripped.when(cond, value)
    stripped = stripped.otherwise(symbol)
    out = None
    for p in MULTIPLIER_PREFIXES:
        cond = stripped.startswith(p)
        value = F.substring(stripped, len(p) + 1, 1 << 30)
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(stripped)


def unlevered(symbol: Column) -> Column:
    """A leveraged-token symbol such as ``BTCUPUSDT`` without its ``UPUSDT`` ending."""
    out = None
    for s in LEVERAGED_SUFFIXES:
        ending = s + "USDT"
        cond = symbol.endswith(ending) & (F.length(symbol) > len(ending))
        value = F.substring(symbol, F.lit(1), F.length(symbol) - len(ending))
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return out.otherwise(symbol)
