"""Shared helpers: reading documents, storing intermediate tables, words of a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.session import prepare, run_dir
from tickweave.sources.tables import read_table

#: Documents and bytes per Arrow batch: bound what a Python worker holds at once. A longer text comes alone.
BATCH_ROWS = 1000
BATCH_BYTES = 8 << 20

#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = "[\\x20\\x09-\\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The landed documents, with Arrow batches kept small enough for long texts."""
    prepare(spark)
    small_batches(spark)
    return read_table(spark, root, "documents")


def small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Cuts the lineage: later steps re-read files that outlive any executor.
    """
    spark = df.sparkSession
    path = run_dir(spark, f"llm-{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def utf8(text: Column) -> Column:
    """The text's bytes; null reads as empty."""
    return F.coalesce(text.cast("binary"), F.lit(b""))


def in_share(doc_id: Column, of: int, part: int) -> Column:
    """Whether a document falls in one of ``of`` stable shares of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % of == part, F.lit(False))


def frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows of ``counts`` with the greatest ``n``: all from some count up, and at most ``most``.

    A histogram of the counts finds that limit, so no task or driver ranks all rows.
    """
    top = 10_000
    histogram = counts.groupBy(F.least("n", F.lit(top)).alias("n")).agg(F.count("*").alias("rows")).collect()
    least, total = top + 1, 0
    for row in sorted(histogram, key=lambda r: -r["n"]):
        total += row["rows"]
        if total > most:
            break
        least = row["n"]
    return counts.where(F.col("n") >= least)


class Remembered(dict):
    """What ``make`` gives for each key met, worked out once; starts anew when ``most`` keys are held."""

    def __init__(self, make: Callable, most: int = 400_000) -> None:
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.make(key)
        return value

    def __reduce__(self):
        return Remembered, (self.make, self.most)
