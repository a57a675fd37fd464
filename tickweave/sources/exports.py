"""Text bar exports: one file per code, UTF-8 or GBK.

Line 1 is ``code name period adjustment`` separated by single spaces, line 2
a column header, then ``MM-dd-yyyy,open,high,low,close,volume,amount`` rows
(with an ``HHmm`` field after the date in intraday exports), then one footer
line. Decoding, splitting and typing all run as Spark expressions: the
charset is chosen per file by checking that the bytes are valid UTF-8.
Inputs are only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUMERIC_FIELDS = ["open", "high", "low", "close", "volume", "amount"]


# Any character but ASCII, Chinese signs, their punctuation and full-width forms.
NOT_CHINESE = "[^\\x00-\\x7F\\u3000-\\u303F\\u4E00-\\u9FFF\\uFF00-\\uFFEF]"


def export_text(spark: SparkSession, folder: str, pattern: str = "*.txt") -> DataFrame:
    """(path, text) of every export under ``folder``, decoded as UTF-8 or else GBK."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    c = F.col("content")
    utf8, gbk = F.decode(c, "UTF-8"), F.decode(c, "GBK")
    # Some GBK names are valid UTF-8, too: then the reading whose other letters are all Chinese counts.
    text = (
        F.when(~F.is_valid_utf8(c), gbk).when(~utf8.rlike(NOT_CHINESE), utf8).when(~gbk.rlike(NOT_CHINESE), gbk).otherwise(utf8)
    )
    return files.select("path", text.alias("text"))


def parse_exports(texts: DataFrame) -> DataFrame:
    """Bars of every data line, tagged with the file's code, name, period and adjustment."""
    lines = F.filter(F.split(F.regexp_replace("text", "\r", ""), "\n"), lambda x: F.trim(x) != "")
    per_file = texts.select("path", lines.alias("lines")).select(
        "path", F.split(F.try_element_at("lines", F.lit(1)), " ").alias("head"), F.size("lines").alias("n"), "lines"
    )
    rows = per_file.select(
        "path", "head", "n", F.posexplode("lines").alias("pos", "line")
    ).where((F.col("pos") >= 2) & (F.col("pos") < F.col("n") - 1))
    f = F.split(F.col("line"), ",")
    intraday = F.size(f) >= 8
    shift = F.when(intraday, 1).otherwise(0)
    values = [
        F.trim(F.try_element_at(f, (shift + F.lit(i + 2)).cast("int"))).try_cast("double").alias(name)
        for i, name in enumerate(NUMERIC_FIELDS)
    ]
    return rows.select(
        *[F.try_element_at("head", F.lit(i + 1)).alias(c) for i, c in enumerate(["code", "name", "period", "adjustment"])],
        F.try_to_date(F.trim(F.try_element_at(f, F.lit(1))), "MM-dd-yyyy").alias("date"),
        *values,
    )


def read_exported_bars(spark: SparkSession, folder: str, pattern: str = "*.txt") -> DataFrame:
    return parse_exports(export_text(spark, folder, pattern))
