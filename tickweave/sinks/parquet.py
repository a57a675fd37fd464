"""Parquet table sinks: partitioned appends, incremental appends, snapshot
replacement, keyed merges and upserts, and CSV export.

Plain Parquet has no transactions; these sinks assume a single writer per
table. Upserts never overwrite a path they are reading: merged partitions are
staged first, then swapped in with dynamic partition overwrite, so a failed
run leaves the stored table as it was or with whole partitions replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

COMPRESSION = "zstd"


def read_stored(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame | None:
    """The stored table at ``path``, or ``None`` when nothing was written yet.

    Partition values are folder names, whose types Spark would guess (``1d``
    reads as a number); ``like`` tells them, and the types of all its columns.
    """
    try:
        stored = spark.read.parquet(path)
        if like is None:
            return stored
        types = {f.name: f.dataType for f in like.schema}
        fields = [StructField(f.name, types.get(f.name, f.dataType)) for f in stored.schema]
        return spark.read.schema(StructType(fields)).parquet(path)
    except AnalysisException:
        return None


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored table at ``path``; an empty frame shaped like ``like`` when nothing was written."""
    stored = read_stored(spark, path, like)
    if stored is None:
        return spark.createDataFrame([], like.schema)
    return stored


def staged(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so that later steps don't compute it again."""
    df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _staging(df: DataFrame, path: str) -> Iterator[DataFrame]:
    """``df``, written to a folder of its own beside ``path``, which is removed again at the end."""
    spark = df.sparkSession
    folder = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    try:
        yield staged(df, folder)
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def overwrite(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``, which may read that table."""
    with _staging(df, path) as rows:
        rows.write.option("compression", COMPRESSION).mode("overwrite").parquet(path)


def _writer(df: DataFrame, partition_cols: Sequence[str], sort_cols: Sequence[str] | None):
    """A Parquet writer laid out by partition and sort columns.

    A rebalance on the partition columns groups each output partition (a
    day, a month) into few files, and adaptive execution splits a partition
    that is too large into several tasks and merges small ones, so no task
    holds a whole busy day and no job re-reads its input to sample it. Rows
    are sorted within files, which keeps row-group statistics tight for later
    range reads.
    """
    out = df.hint("rebalance", *partition_cols) if partition_cols else df
    order = [*partition_cols, *(sort_cols or [])]
    if order:
        out = out.sortWithinPartitions(*order)
    w = out.write.option("compression", COMPRESSION)
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    return w


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    sort_cols: Sequence[str] | None = None,
    mode: str = "append",
) -> None:
    """Append ``df`` to a partitioned table, rows sorted by ``sort_cols`` within files.

    Sorting within files keeps row-group statistics tight, so later range
    reads skip most of each file. Empty input adds no partition and no row
    (the input is not computed twice to find that out).
    """
    _writer(df, partition_cols, sort_cols).mode(mode).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], sort_cols: Sequence[str] | None = None) -> None:
    """Write ``df`` over the partitions that it has rows in; all others stay."""
    _writer(df, partition_cols, sort_cols).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def append_new_partitions(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_col: str,
    sort_cols: Sequence[str] | None = None,
    force: bool = False,
) -> None:
    """Write only the partition values not stored yet; ``force`` rewrites the given ones.

    The stored side contributes only its partition column, which Spark reads
    from folder names without opening a data file.
    """
    stored = read_stored(spark, path)
    if force:
        replace_partitions(df, path, [partition_col], sort_cols)
        return
    fresh = df
    if stored is not None:
        seen = stored.select(partition_col).distinct()
        fresh = df.join(seen, [partition_col], "left_anti")
    write_partitioned(fresh, path, [partition_col], sort_cols)


def missing_partitions(landed: DataFrame, path: str) -> list | None:
    """The values of a one-column frame for which the table at ``path`` has no partition; ``None`` if nothing is stored.

    Found from that one column and from folder names, so that a job can narrow
    its scan to them before it reads anything else.
    """
    stored = read_stored(landed.sparkSession, path)
    if stored is None:
        return None
    (name,) = landed.columns
    return [r[0] for r in landed.distinct().join(stored.select(name).distinct(), name, "left_anti").collect()]


def replace_snapshot(spark: SparkSession, df: DataFrame, path: str, date_col: str) -> bool:
    """Replace the whole stored table unless its first and last dates are unchanged.

    The new table is computed once, into a staging folder beside the stored
    one (it may read the stored table, which cannot be overwritten while being
    read); its date span comes from the staged files. Returns True when the
    stored table was replaced.
    """
    stored = read_stored(spark, path)
    if stored is None:
        df.write.option("compression", COMPRESSION).mode("overwrite").parquet(path)
        return True
    with _staging(df, path) as rows:
        span = rows.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
        old = stored.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi")).first()
        if (old["lo"], old["hi"]) == (span["lo"], span["hi"]):
            return False
        rows.write.option("compression", COMPRESSION).mode("overwrite").parquet(path)
    return True


def merge_keep_existing(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    sort_cols: Sequence[str] | None = None,
    before: Column | None = None,
) -> None:
    """Add incoming rows whose key is not stored; on a clash the stored row wins.

    ``before`` limits the incoming rows (for example to times before the end
    of the requested range). Only the stored partitions the batch touches are
    read for the key check (a semi-join on the partition columns, which Spark
    turns into partition pruning). Rerunning with the same input adds nothing.
    """
    incoming = new if before is None else new.where(before)
    stored = read_stored(spark, path, new)
    if stored is not None:
        touched = incoming.select(*partition_cols).distinct()
        stored_keys = stored.join(touched, list(partition_cols), "left_semi").select(*keys)
        incoming = incoming.join(stored_keys, list(keys), "left_anti")
    write_partitioned(incoming, path, partition_cols, sort_cols)


def upsert_keep_latest(
    spark: SparkSession,
    new: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    sort_cols: Sequence[str] | None = None,
) -> None:
    """Keyed upsert in which the incoming row wins, rewriting only touched partitions.

    Stored rows of the touched partitions that the batch does not replace are
    merged with the batch in a staging folder, which then overwrites exactly
    those partitions. Applying the same batch twice gives the same table.
    """
    stored = read_stored(spark, path, new)
    if stored is None:
        write_partitioned(new, path, partition_cols, sort_cols)
        return
    touched = new.select(*partition_cols).distinct()
    kept = stored.join(touched, list(partition_cols), "left_semi").join(
        new.select(*keys), list(keys), "left_anti"
    )
    merged = kept.unionByName(new.select(*stored.columns))
    with _staging(merged, path) as rows:
        replace_partitions(rows, path, partition_cols, sort_cols)


def export_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """UTF-8 CSV with a header line, globally ordered by ``order_by``.

    The sort range-partitions the rows, so part files read in name order give
    the whole ordering without funnelling rows through one task.
    """
    df.orderBy(*order_by).write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
