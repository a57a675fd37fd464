"""Binary periodic-report files (``gpcw<yyyyMMdd>.dat``).

Layout: a 20-byte header ``<hIHLLL`` whose third value is the number of codes
and fifth the bytes per report; then one 11-byte index entry ``<6scL`` per
code (six-digit code, one byte, file offset); then, at each offset, the
report's float32 values. Fields are numbered from 1.

Files are decoded with NumPy on the executors, one file per step; the result
is long (one row per code, date and field) or wide (one array per report).
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER_FORMAT = "<hIHLLL"
ENTRY_FORMAT = "<6scL"
# Field numbers of total shares and float shares in a report.
TOTAL_SHARES_FIELD = 238
FLOAT_SHARES_FIELD = 239

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("fields", T.ArrayType(T.FloatType())),
    ]
)
_ARROW = pa.schema([("path", pa.string()), ("code", pa.string()), ("fields", pa.list_(pa.float32()))])


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    head = struct.calcsize(HEADER_FORMAT)
    entry = struct.calcsize(ENTRY_FORMAT)
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            _, _, count, _, size, _ = struct.unpack_from(HEADER_FORMAT, content, 0)
            n_fields = size // 4
            codes, values = [], []
            for i in range(count):
                code, _, offset = struct.unpack_from(ENTRY_FORMAT, content, head + i * entry)
                codes.append(code.decode("ascii"))
                values.append(np.frombuffer(content, dtype="<f4", count=n_fields, offset=offset))
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(codes), pa.string()), pa.array(codes, pa.string()),
                 pa.array([v.tolist() for v in values], pa.list_(pa.float32()))],
                schema=_ARROW,
            )


def report_arrays(spark: SparkSession, folder: str, pattern: str = "gpcw*.dat") -> DataFrame:
    """Wide form: (code, report_date, fields) with ``fields[0]`` holding field 1."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
        .load(folder).select("path", "content")
    )
    decoded = files.mapInArrow(_decode, REPORT_SCHEMA)
    date = F.try_to_date(F.regexp_extract("path", r"gpcw([0-9]{8})\.dat$", 1), "yyyyMMdd")
    return decoded.select("code", date.alias("report_date"), "fields")


def report_fields(wide: DataFrame) -> DataFrame:
    """Long form: one row per (code, report_date, field number) with the value widened to double."""
    return wide.select(
        "code", "report_date", F.posexplode("fields").alias("pos", "value")
    ).select("code", "report_date", (F.col("pos") + 1).alias("field"), F.col("value").cast("double").alias("value"))


def pick_fields(wide: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """Chosen fields by number as named double columns (null when a report is shorter)."""
    return wide.select(
        "code", "report_date",
        *[F.try_element_at("fields", F.lit(n)).cast("double").alias(name) for name, n in numbers.items()],
    )
