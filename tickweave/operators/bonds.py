"""Convertible-bond operators: the listed-bond master, redemption status and
daily valuation against the underlying share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.functions.codes import six_digits

# Redemption flags of the bond master and what each means.
REDEMPTION_STATUS = {"R": "announced", "O": "will_announce", "G": "not_calling", "B": "condition_met"}
AT_RISK_FLAGS = ["R", "O", "B"]
CALLED_FLAGS = ["R", "O"]
# Unsafe-day count assumed when the text carries no "days/window" figure.
DEFAULT_UNSAFE_DAYS = 30
# Bond reader units: prices are x10 and volumes in thousands.
BOND_PRICE_SCALE = 10.0
BOND_VOLUME_SCALE = 1000.0


def bond_exchange(code: Column) -> Column:
    return F.when(code.startswith("11"), F.lit("SHSE")).when(code.startswith("12"), F.lit("SZSE"))


def bond_master(securities: DataFrame, as_of: str = "2024-12-31", mode: str = "exclude") -> DataFrame:
    """Listed bonds with underlying, conversion price, sizes, exchange and redemption flag.

    ``exclude`` drops bonds being called (flags R and O); ``include`` keeps them.
    """
    if mode not in ("exclude", "include"):
        raise ValueError("mode must be exclude or include")
    bonds = securities.where(
        (F.col("kind") == "bond")
        & (F.trim(F.col("name")) != "")
        & (F.col("list_date") <= F.to_date(F.lit(as_of)))
    )
    if mode == "exclude":
        bonds = bonds.where(~F.coalesce(F.col("redeem_flag").isin(CALLED_FLAGS), F.lit(False)))
    return bonds.select(
        F.col("code").alias("bond_code"),
        bond_exchange(F.col("code")).alias("exchange"),
        F.col("name").alias("bond_name"),
        F.col("underlying_code").alias("stock_code"),
        "conversion_price",
        "issued_size",
        F.coalesce("remaining_size", "issued_size").alias("size"),
        F.col("list_date").alias("listing_date"),
        "redeem_flag",
    )


def redemption_status(securities: DataFrame) -> DataFrame:
    """Trigger ratio, unsafe-day count, status and at-risk flag of every bond."""
    ratio = F.regexp_replace(F.col("trigger_ratio"), r"[\s%]", "").try_cast("double")
    text = F.regexp_replace(F.coalesce(F.col("redeem_count_text"), F.lit("")), "<[^>]*>", "")
    days = F.when(text.contains("/"), F.trim(F.substring_index(text, "/", 1)).try_cast("int")).otherwise(
        F.lit(DEFAULT_UNSAFE_DAYS)
    )
    flag = F.col("redeem_flag")
    status = None
    for k, v in REDEMPTION_STATUS.items():
        status = F.when(flag == k, F.lit(v)) if status is None else status.when(flag == k, F.lit(v))
    status = status.otherwise(F.lit("none"))
    return securities.where(F.col("kind") == "bond").select(
        F.col("code").alias("bond_code"),
        ratio.alias("trigger_ratio"),
        days.cast("int").alias("unsafe_days"),
        status.alias("status"),
        F.coalesce(flag.isin(AT_RISK_FLAGS), F.lit(False)).alias("at_risk"),
    )


def valuation(bonds: DataFrame, daily: DataFrame, premium_scale: float = 1.0) -> DataFrame:
    """Daily conversion value, premium, double low and size of each bond.

    ``bonds`` is the bond master (one row per bond); ``daily`` holds one row
    per (code, date). Bond bars come in reader units and are rescaled.
    Bars are keyed by their six digits; the bond side and the underlying side
    are two joins on (six digits, date) against the same bar table.
    """
    keyed = daily.select(six_digits(F.col("code")).alias("six"), "date", "close", "volume")
    bond_bars = keyed.join(
        bonds.select(
            F.col("code").alias("six"),
            F.col("code").alias("bond_code"),
            F.col("underlying_code").alias("stock_code"),
            "conversion_price",
            F.coalesce("remaining_size", "issued_size").alias("size"),
        ),
        "six",
    ).select(
        "bond_code",
        "date",
        "stock_code",
        (F.col("close") / BOND_PRICE_SCALE).alias("close"),
        (F.col("volume") * BOND_VOLUME_SCALE).alias("volume"),
        "conversion_price",
        "size",
    )
    shares = keyed.select(F.col("six").alias("stock_code"), "date", F.col("close").alias("share_close"))
    joined = bond_bars.join(shares, ["stock_code", "date"])
    value = F.try_divide(F.lit(100.0), F.col("conversion_price")) * F.col("share_close")
    value = F.when(value != 0, value)
    premium = F.try_divide(F.col("close"), F.col("value")) - 1.0
    return (
        joined.withColumn("value", value)
        .withColumn("premium", premium)
        .select(
            "bond_code",
            "date",
            "stock_code",
            "close",
            "volume",
            "share_close",
            "value",
            "premium",
            (F.col("close") + F.col("premium") * F.lit(premium_scale)).alias("double_low"),
            "size",
        )
    )
