"""Parameterized SQL reads and partition-pruned range scans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from tickweave.plans import shares, tables


def test_sql_read_binds_parameters(spark, data_root):
    df = tables.sql_read(
        spark, data_root, "SELECT symbol, count(*) AS n FROM crypto_bars WHERE interval = :iv GROUP BY symbol",
        ["crypto_bars"], {"iv": "1d"},
    )
    assert df.count() > 0 and set(df.columns) == {"symbol", "n"}


def test_range_scan_prunes_months(spark, data_root, tmp_path):
    store = str(tmp_path / "bars")
    shares.write_partitioned_bars(spark, data_root, store=store)
    df = tables.scan_stored_range(spark, store, "2024-12-30 09:30:00", "2024-12-30 10:00:00")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert "PartitionFilters: [isnotnull(month" in plan and "202412" in plan
    rows = df.collect()
    assert rows and all(dt.datetime(2024, 12, 30, 9, 30) <= r.datetime < dt.datetime(2024, 12, 30, 10) for r in rows)
