"""Daily cost-distribution snapshots: one CSV per date whose column labels
carry the date (``平均成本[20240102]``).

Each file's header is matched to fixed columns by label with the file's date;
a missing column becomes 0. Money flows written with ``万`` (ten thousand) or
``亿`` (hundred million) suffixes are scaled to plain numbers, and repeated
rows are dropped. Decoding and matching run as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Canonical column and its label; "{d}" stands for the file's yyyyMMdd date.
COST_LABELS = {
    "code": "股票代码",
    "close": "最新价",
    "chg_pct": "最新涨跌幅",
    "price_avg": "平均成本[{d}]",
    "benefit_pct": "收盘获利[{d}]",
    "found_in": "资金流向[{d}]",
    "found_in_master": "主力资金流向[{d}]",
    "big_order_dde_pct": "dde大单净量[{d}]",
    "retail_investor_dde": "dde散户数量[{d}]",
    "concentration_70": "集中度70[{d}]",
    "concentration_90": "集中度90[{d}]",
    "ceil_price_90": "90%成本上限[{d}]",
    "floor_price_90": "90%成本下限[{d}]",
}
MONEY_COLUMNS = ["found_in", "found_in_master"]
# Unit suffixes of money amounts.
UNITS = {"万": 1e4, "亿": 1e8}
# Dashes in the big-order column stand for no big orders.
NO_VALUE = "^[-\u2013\u2014]+$"


def money(text: Column) -> Column:
    t = F.trim(text)
    out = t.try_cast("double")
    for unit, scale in UNITS.items():
        out = F.when(t.endswith(unit), F.regexp_replace(t, unit, "").try_cast("double") * scale).otherwise(out)
    return out


def read_cost_snapshots(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
        .load(folder)
    )
    c = F.col("content")
    text = F.when(F.is_valid_utf8(c), F.decode(c, "UTF-8")).otherwise(F.decode(c, "GBK"))
    lines = F.filter(F.split(F.regexp_replace(text, "\r", ""), "\n"), lambda x: F.trim(x) != "")
    per_file = files.select(lines.alias("lines")).select(
        F.split(F.try_element_at("lines", F.lit(1)), ",").alias("head"), F.col("lines"),
    )
    per_file = per_file.withColumn(
        "d", F.regexp_extract(F.array_join("head", ","), r"\[([0-9]{8})\]", 1)
    )
    rows = per_file.select("head", "d", F.posexplode("lines").alias("pos", "line")).where(F.col("pos") > 0)
    fields = F.split(F.col("line"), ",")

    def typed(name: str, v: Column) -> Column:
        if name == "code":
            return v
        if name in MONEY_COLUMNS:
            return money(v)
        if name == "big_order_dde_pct":
            return F.when(F.trim(v).rlike(NO_VALUE), F.lit(0.0)).otherwise(v.try_cast("double"))
        return v.try_cast("double")

    out = []
    for name, label in COST_LABELS.items():
        wanted = F.replace(F.lit(label), F.lit("{d}"), F.col("d")) if "{d}" in label else F.lit(label)
        pos = F.array_position(F.col("head"), wanted).cast("int")
        value = typed(name, F.try_element_at(fields, F.greatest(pos, F.lit(1))))
        missing = F.lit(None).cast("string") if name == "code" else F.lit(0.0)
        out.append(F.when(pos > 0, value).otherwise(missing).alias(name))
    snap = rows.select(F.try_to_date(F.col("d"), "yyyyMMdd").alias("date"), *out)
    return snap.dropDuplicates()
