"""Sector and index member lists landed as one CSV per group.

The group is the file's name without its extension; each file has a header
and a code column (name given as an argument). Codes are cleaned and small
groups dropped by ``operators.sectors.constituents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickweave.operators.sectors import MIN_MEMBERS, constituents


def read_member_csvs(spark: SparkSession, folder: str, code_column: str = "code", pattern: str = "*.csv") -> DataFrame:
    """(sector, code, source_file) of every member row; codes read as text, never as numbers."""
    raw = (
        spark.read.option("header", True)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .csv(folder)
        .select(F.col(code_column).alias("code"), F.col("_metadata.file_name").alias("source_file"))
    )
    return raw.select(F.regexp_replace("source_file", r"\.[^.]*$", "").alias("sector"), "code", "source_file")


def member_csv_constituents(
    spark: SparkSession, folder: str, code_column: str = "code", min_members: int = MIN_MEMBERS
) -> DataFrame:
    return constituents(read_member_csvs(spark, folder, code_column), min_members)
