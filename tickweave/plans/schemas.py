"""Jobs that apply declared schemas to landed tables and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickweave import schemas as S
from tickweave.session import prepare
from tickweave.sources.tables import read_table

# Which landed table each declared schema applies to.
SOURCES = {"positioning": "market_metrics", "funding": "funding_rates", "coin_markets": "coin_markets"}


def conform_schema(spark: SparkSession, root: str, table: str = "positioning") -> DataFrame:
    """A landed table renamed to canonical columns, cast, ordered, extras dropped."""
    prepare(spark)
    return S.conform(read_table(spark, root, SOURCES[table]), S.DECLARED[table])


def rename_to_labels(spark: SparkSession, root: str, table: str = "positioning") -> DataFrame:
    """The conformed table with its columns renamed back to the landed labels."""
    prepare(spark)
    return S.to_labels(conform_schema(spark, root, table), S.DECLARED[table])
