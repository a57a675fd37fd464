"""Tick-trade jobs against reference SQL, worked cases and a brute-force check."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tests.oracle import duck
from tickweave.operators import orderflow as OF
from tickweave.plans import ticks


def test_imbalance_worked_case(spark):
    minutes = spark.createDataFrame(
        [("SHSE.600000", dt.datetime(2024, 1, 2, 9, 31), 300.0, 100.0)],
        "code string, minute timestamp, buy double, sell double",
    )
    row = OF.imbalance_factors(minutes).first()
    assert row.n_minutes == 1 and row.ratio_sum == pytest.approx(0.5)
    assert row.ratio_std is None and row.ratio_kurt is None


def test_sample_kurtosis_matches_worked_value(spark):
    df = spark.createDataFrame([(float(x),) for x in (1, 2, 4, 9, 20)], "x double")
    from pyspark.sql import functions as F

    n = F.count(F.lit(1))
    out = df.agg(OF.sample_excess_kurtosis(F.col("x"), n, F.stddev_samp("x")).alias("k")).first().k
    assert out == pytest.approx(1.895432, abs=1e-6)


def test_quantiles_are_actual_amounts_within_rank_tolerance(spark, data_root):
    got = ticks.trade_amount_quantiles(spark, data_root).toPandas().set_index("code")
    amounts = duck(
        data_root,
        """SELECT CASE split_part(symbol, '.', 2) WHEN 'SH' THEN 'SHSE' WHEN 'SZ' THEN 'SZSE' ELSE 'BJSE' END
                  || '.' || split_part(symbol, '.', 1) AS code, price_raw / 10000 * volume AS amt
           FROM (SELECT DISTINCT * FROM tick_trades) WHERE exec_type = 'F'""",
    )
    for code, grp in amounts.groupby("code"):
        values = sorted(grp["amt"].tolist())
        n = len(values)
        assert got.loc[code, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got.loc[code, col]
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, f"{col} of {code} is not an actual amount"
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1e-9


def test_histogram_bins_cover_every_fill(spark):
    rows = [("A", 1.0), ("A", 2.0), ("A", 3.0), ("A", 3.0), ("B", 5.0), ("B", 5.0)]
    amounts = spark.createDataFrame(rows, "code string, amt double")
    hist = OF.size_histogram(amounts, bins=2).toPandas().sort_values(["code", "bin"])
    assert hist[hist.code == "A"][["bin", "n"]].values.tolist() == [[1, 1], [2, 3]]
    assert hist[hist.code == "B"][["bin", "n"]].values.tolist() == [[1, 2]]
    assert pd.isna(hist[hist.code == "A"].code_std.iloc[0]) is False
