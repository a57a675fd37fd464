"""Readers for landed Parquet tables.

A data set is a folder holding one ``<name>.parquet`` per table (or a folder of
files per table). Readers return lazy DataFrames so that filters and column
selections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
