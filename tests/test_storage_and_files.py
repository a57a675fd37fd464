"""Stored tables keep all rows and their types; damaged and ambiguous files are read for what they hold."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from tickweave.plans import crypto, securities
from tickweave.sinks.parquet import read_stored, upsert_keep_latest
from tickweave.sources.archives import convert_archives
from tickweave.sources.exports import export_text


def test_upserting_daily_bars_twice_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "bars")
    bars = spark.createDataFrame([("ZAB", "1d", 1.0), ("ZCD", "1d", 2.0)], "symbol string, interval string, close double")
    for _ in range(2):
        upsert_keep_latest(spark, bars, path, ["symbol", "interval"], ["interval"])
    stored = read_stored(spark, path, bars)
    assert sorted((r["symbol"], r["interval"]) for r in stored.collect()) == [("ZAB", "1d"), ("ZCD", "1d")]


def test_date_filter_leaves_the_stored_table_whole(spark, data_root, tmp_path):
    store = str(tmp_path / "adjusted")
    part = securities.adjusted_daily_refresh(spark, data_root, start="2024-12-01", store=store)
    assert part.agg({"date": "min"}).first()[0] >= dt.date(2024, 12, 1)
    whole = securities.adjusted_daily_refresh(spark, data_root, store=store)
    assert whole.count() > part.count()


def test_damaged_archives_are_reported(spark, tmp_path):
    folder = tmp_path / "um"
    folder.mkdir()
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.csv", "1,2,3\n" * 500)
    # Deliberately corrupted for the test: the compressed data, not the directory at the end.
    body = bytearray(packed.getvalue())
    body[36:50] = b"\xff" * 14
    (folder / "ZABUSDT-1h-2024-12.zip").write_bytes(bytes(body))
    bars, unreadable = convert_archives(spark, str(tmp_path), f"{tmp_path}-bars")
    assert bars.count() == 0
    assert unreadable.count() == 1


def test_names_read_alike_from_both_encodings(spark, tmp_path):
    for code in ("gbk", "utf-8"):
        (tmp_path / f"{code}.txt").write_bytes("Talfen 实业".encode(code))
    assert {r["text"] for r in export_text(spark, str(tmp_path), "*.txt").collect()} == {"Talfen 实业"}


def test_month_of_listing_is_available(spark, data_root):
    covered = crypto.archive_coverage(spark, data_root).where("kind = 'monthly'")
    listed = crypto.contracts(spark, data_root).where("contract_type = 'PERPETUAL'").selectExpr(
        "symbol", "date(date_trunc('month', onboard_date)) as period_start"
    )
    assert covered.join(listed, ["symbol", "period_start"]).where("status = 'absent'").count() == 0
