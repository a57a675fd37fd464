"""Crypto bar, contract, funding and coin jobs against reference SQL and worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows
from tickweave.operators import enrich as EN
from tickweave.operators import klines as K
from tickweave.plans import crypto

JOBS = [
    ("normalize_times", crypto.normalize_times),
    ("drop_zero_volume", crypto.drop_zero_volume),
    ("read_table", crypto.read_bars),
    ("bars_upsert_latest", crypto.bars_upsert_latest),
    ("crypto_history_sync", crypto.crypto_history_sync),
    ("detect_gaps", crypto.detect_gaps),
    ("perp_bar_enrichment", crypto.perp_bar_enrichment),
    ("attach_spot_existence", crypto.attach_spot_existence),
    ("funding_history_ingest", crypto.funding_history_ingest),
    ("positioning_ingest", crypto.positioning_ingest),
    ("contract_universe", crypto.contract_universe),
    ("union_universe", crypto.union_universe),
    ("futures_with_spot", crypto.futures_with_spot),
    ("missing_symbols", crypto.missing_symbols),
    ("high_water_marks", crypto.high_water_marks),
    ("stale_ranges", crypto.stale_ranges),
    ("completeness_check", crypto.completeness_check),
    ("top_coin_per_ticker", crypto.top_coin_per_ticker),
    ("base_assets", crypto.base_assets),
    ("market_cap_mapping_export", crypto.market_cap_mapping_export),
    ("normalize_market_caps", crypto.normalize_market_caps),
    ("attach_funding", crypto.attach_funding),
    ("attach_positioning", crypto.attach_positioning),
    ("fill_gaps", crypto.fill_gaps),
]


def _bars(spark, rows):
    schema = (
        "symbol string, market string, interval string, open_ms long, close_ms long, open double, high double, "
        "low double, close double, volume double, quote_volume double, count long, taker_buy_volume double, "
        "taker_buy_quote_volume double"
    )
    return spark.createDataFrame(rows, schema)


def test_gap_fill_worked_case(spark):
    h = 3_600_000
    t0 = 1_704_067_200_000
    rows = [
        ("X", "um", "1h", t0, t0 + h - 1, 10.0, 12.0, 9.0, 11.0, 5.0, 50.0, 3, 1.0, 10.0),
        ("X", "um", "1h", t0 + 3 * h, t0 + 4 * h - 1, 11.0, 11.0, 11.0, 11.0, 1.0, 11.0, 1, 0.0, 0.0),
    ]
    filled = K.fill_gaps(_bars(spark, rows)).orderBy("open_ms").collect()
    assert [r.open_ms for r in filled] == [t0, t0 + h, t0 + 2 * h, t0 + 3 * h]
    for r in filled[1:3]:
        assert (r.open, r.high, r.low, r.close) == (10.0, 12.0, 9.0, 11.0)
        assert r.volume == 0 and r["count"] == 0 and r.synthetic
        assert r.close_ms == r.open_ms + h - 1
    gaps = K.gaps(_bars(spark, rows).select(*K.SERIES, "open_ms")).collect()
    assert len(gaps) == 1 and gaps[0].missing == 2
    assert K.gaps(K.fill_gaps(_bars(spark, rows)).select(*K.SERIES, "open_ms")).count() == 0


def test_funding_interval_worked_case(spark):
    h = 3_600_000
    t0 = 1_704_067_200_000
    bars = spark.createDataFrame(
        [("X", t0 + i * h - h, t0 + i * h) for i in range(10)], "symbol string, open_ms long, t_ms long"
    )
    funding = spark.createDataFrame(
        [("X", t0 - 8 * h + 3, 8, "0.1", "1"), ("X", t0 + 5, 8, "0.2", ""), ("X", t0 + 8 * h + 2, 8, "0.3", "2")],
        "symbol string, calc_time long, funding_interval_hours byte, last_funding_rate string, mark_price string",
    )
    out = EN.attach_derivatives(bars, "open_ms", funding).orderBy("t_ms").collect()
    assert sum(r.funding_rate is not None for r in out) == 2
    assert {r.funding_interval for r in out} == {8}
    assert out[0].mark_price is None


def test_upsert_is_idempotent(spark, data_root, tmp_path):
    store = str(tmp_path / "bars")
    first = crypto.bars_upsert_latest(spark, data_root, store=store).toPandas()
    again = crypto.bars_upsert_latest(spark, data_root, store=store).toPandas()
    assert_same_rows(again, first)


def test_history_merge_keeps_stored_rows(spark, data_root, tmp_path):
    store = str(tmp_path / "history")
    first = crypto.crypto_history_sync(spark, data_root, store=store).toPandas()
    again = crypto.crypto_history_sync(spark, data_root, store=store).toPandas()
    assert_same_rows(again, first)


def test_merge_and_upsert_worked_case(spark, tmp_path):
    from tickweave.sinks.parquet import merge_keep_existing, upsert_keep_latest

    old = spark.createDataFrame([("k", 1, 1)], "key string, v int, p int")
    new = spark.createDataFrame([("k", 2, 1)], "key string, v int, p int")
    keep = str(tmp_path / "keep")
    merge_keep_existing(spark, old, keep, ["key"], ["p"])
    merge_keep_existing(spark, new, keep, ["key"], ["p"])
    assert [r.v for r in spark.read.parquet(keep).collect()] == [1]
    latest = str(tmp_path / "latest")
    upsert_keep_latest(spark, old, latest, ["key"], ["p"])
    upsert_keep_latest(spark, new, latest, ["key"], ["p"])
    assert [r.v for r in spark.read.parquet(latest).collect()] == [2]


def test_read_window_excludes_two_seconds_before(spark, tmp_path):
    # Bars made up for the test: one 2 s and one 1 s before the window start.
    t = 1_738_324_800_000
    rows = [("X", "1m", "um", t - 2000, 1.0, 1.0, 1.0, 1.0, 1.0), ("X", "1m", "um", (t - 1000) * 1000, 2.0, 2.0, 2.0, 2.0, 2.0)]
    df = spark.createDataFrame(
        rows, "symbol string, interval string, market string, open_time long, open double, high double, "
        "low double, close double, volume double"
    )
    path = str(tmp_path / "landed")
    df.write.parquet(f"{path}/crypto_bars.parquet")
    got = crypto.read_bars(spark, path, start="2025-01-31 12:00:00", end="2025-01-31 13:00:00").collect()
    assert [r.close for r in got] == [2.0]
    assert got[0].open_time == dt.datetime(2025, 1, 31, 11, 59, 59)


def test_patch_from_finer_bars_then_synthesize(spark):
    h, m = 3_600_000, 60_000
    t0 = 1_704_067_200_000
    coarse = [
        ("X", "um", "1h", t0, t0 + h - 1, 10.0, 12.0, 9.0, 11.0, 5.0, 50.0, 3, 1.0, 10.0),
        ("X", "um", "1h", t0 + 3 * h, t0 + 4 * h - 1, 11.0, 11.0, 11.0, 11.0, 1.0, 11.0, 1, 0.0, 0.0),
    ]
    fine = [("X", "um", "1m", t0 + h + i * m, t0 + h + (i + 1) * m - 1, 20.0 + i, 30.0, 1.0, 21.0 + i, 1.0, 2.0, 1, 0.5, 1.0)
            for i in range(60)]
    fine += [("X", "um", "1m", t0 + 2 * h, t0 + 2 * h + m - 1, 5.0, 5.0, 5.0, 5.0, 1.0, 1.0, 1, 0.0, 0.0)]
    bars = _bars(spark, coarse + fine)
    patch = K.rollup(bars, {"1h": ("1m", 60)})
    stored = bars.where("interval = '1h'")
    out = K.fill_gaps(K.add_patches(stored, K.within_series(patch, stored))).orderBy("open_ms").collect()
    assert [r.open_ms for r in out] == [t0 + k * h for k in range(4)]
    patched = out[1]
    assert patched.patched and not patched.synthetic
    assert (patched.open, patched.close, patched.volume, patched["count"]) == (20.0, 80.0, 60.0, 60)
    assert out[2].synthetic and out[2].close == 80.0


def test_zero_volume_filter_removes_synthetic_coarse_bars(spark, data_root):
    out = crypto.crypto_history_sync(spark, data_root, drop_zero_volume=True).toPandas()
    coarse = out[~out.interval.isin(["1s", "1m"])]
    assert (coarse.quote_volume > 0).all()
    assert not coarse.synthetic.any()


def test_stale_ranges_lookback_clip(spark, data_root):
    full = {r.symbol: r for r in crypto.stale_ranges(spark, data_root, interval="1d").collect()}
    clipped = {r.symbol: r for r in crypto.stale_ranges(spark, data_root, interval="1d", max_lookback_days=29).collect()}
    floor = dt.datetime(2025, 2, 1) - dt.timedelta(days=29)
    for sym, r in clipped.items():
        assert r.from_time >= floor and sym in full


def test_merge_statement_updates_non_keys_and_inserts_all():
    sql = crypto.merge_statement("bars", "bars_staging", ["code", "close_time", "close"], ["code", "close_time"])
    assert sql.startswith("MERGE INTO bars t USING bars_staging s ON (t.code = s.code AND t.close_time = s.close_time)")
    assert "UPDATE SET close = s.close" in sql
    assert "INSERT (code, close_time, close) VALUES (s.code, s.close_time, s.close)" in sql
