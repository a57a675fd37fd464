"""File and payload readers on literal bytes written by the tests."""

from __future__ import annotations

import datetime as dt
import io
import struct
import zipfile

import pytest

from tickweave.functions.times import literal_ms
from tickweave.sources.archives import convert_archives
from tickweave.sources.exports import read_exported_bars
from tickweave.sources.feeds import exchange_bars, packed_share_bars
from tickweave.sources.minute_files import read_minute_bar_files


def test_minute_record_worked_case(spark, tmp_path):
    folder = tmp_path / "bars"
    folder.mkdir()
    record = struct.pack("<HHfffffII", 41061, 575, 10.5, 11.0, 10.0, 10.75, 1234.5, 300, 0)
    (folder / "sh600000.lc5").write_bytes(record + record[:10])
    rows = read_minute_bar_files(spark, str(folder)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.code == "SHSE.600000"
    assert r.close_time == dt.datetime(2024, 1, 1, 9, 35)
    assert r.open_time == dt.datetime(2024, 1, 1, 9, 30)
    assert (r.open, r.close, r.amount, r.volume) == (10.5, 10.75, 1234.5, 300)
    assert read_minute_bar_files(spark, str(folder), start="2024-01-02").count() == 0


def test_exports_in_both_encodings_read_the_same(spark, tmp_path):
    # Export files made up for the test.
    text = "600000 浦发银行 day none\ndate,open,high,low,close,volume,amount\n01-02-2024,1.5,2,1,1.75,100,175.5\nfooter\n"
    (tmp_path / "a.txt").write_bytes(text.encode("gbk"))
    (tmp_path / "b.txt").write_bytes(text.replace("600000", "600001").encode("utf-8"))
    rows = sorted(read_exported_bars(spark, str(tmp_path)).collect(), key=lambda r: r.code)
    assert [r.code for r in rows] == ["600000", "600001"]
    for r in rows:
        assert r.name == "浦发银行" and r.period == "day" and r.adjustment == "none"
        assert r.date == dt.date(2024, 1, 2) and r.close == 1.75 and r.amount == 175.5


def test_archive_header_detected_by_content(spark, tmp_path):
    (tmp_path / "um").mkdir()
    (tmp_path / "spot").mkdir()
    line = "1704067200000,1.0,2.0,0.5,1.5,10.0,1704067259999,15.0,3,5.0,7.5,0"
    for market, header in (("um", True), ("spot", False)):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            body = ("open_time,open,high,low,close,volume,close_time,quote_volume,count,taker_buy_volume,"
                    "taker_buy_quote_volume,ignore\n" if header else "") + line + "\n"
            zf.writestr("AUSDT-1m-2024-01.csv", body)
        (tmp_path / market / "AUSDT-1m-2024-01.zip").write_bytes(buf.getvalue())
    (tmp_path / "um" / "BUSDT-1m-2024-01.zip").write_bytes(b"not a zip")
    bars, bad = convert_archives(spark, str(tmp_path), f"{tmp_path}-bars")
    rows = bars.orderBy("market").collect()
    assert [(r.market, r.symbol, r.interval, r.month) for r in rows] == [
        ("spot", "AUSDT", "1m", "2024-01"), ("um", "AUSDT", "1m", "2024-01")]
    assert rows[0].open_time == 1704067200000 and rows[0]["count"] == 3
    assert bad.count() == 1


def test_exchange_payload_later_row_wins_and_unfinished_dropped(spark):
    first = '[[1704067200000,"1","2","0.5","1.5","10",1704070799999,"15",3,"5","7.5","0"]]'
    later = ('[[1704067200000,"1","2","0.5","1.5","11",1704070799999,"16",4,"5","7.5","0"],'
             '[1704070800000,"1","2","0.5","1.5","","1704074399999","16",4,"5","7.5","0"]]')
    payloads = spark.createDataFrame([("A", 1, first), ("A", 2, later)], "symbol string, saved long, body string")
    rows = exchange_bars(payloads, literal_ms("2024-01-01 01:00:00"), "saved").collect()
    assert len(rows) == 1 and rows[0].volume == 11.0 and rows[0]["count"] == 4
    both = exchange_bars(payloads, literal_ms("2024-01-02 00:00:00"), "saved").orderBy("open_time").collect()
    assert len(both) == 2 and both[1].volume is None


def test_packed_share_bar_order(spark):
    doc = '{"data": {"code": "000001", "klines": ["2024-01-02,10,11,12,9,100,1000,1,2,3,4", "2024-01-03,,11,12,9,x,1,,,,"]}}'
    rows = packed_share_bars(spark.createDataFrame([(doc,)], "body string")).orderBy("date").collect()
    assert rows[0].code == "SZSE.000001"
    assert (rows[0].open, rows[0].high, rows[0].low, rows[0].close) == (10.0, 12.0, 9.0, 11.0)
    assert rows[1].open is None and rows[1].volume is None and rows[1].amount == 1.0


def test_member_csvs_group_from_file_name(spark, tmp_path):
    from tickweave.sources.constituents import member_csv_constituents

    # Member lists made up for the test: one group with three codes, one with two.
    (tmp_path / "BK1001.csv").write_text("code,name\n600000,a\n1,b\n 000002,c\n000002,c\n")
    (tmp_path / "BK1002.csv").write_text("code,name\n600000,a\n600001,b\n")
    rows = sorted((r.sector, r.code, r.member_count) for r in member_csv_constituents(spark, str(tmp_path)).collect())
    assert rows == [("BK1001", "000001", 3), ("BK1001", "000002", 3), ("BK1001", "600000", 3)]


def test_corrupt_minute_record_date_reads_as_null(spark, tmp_path):
    folder = tmp_path / "bars"
    folder.mkdir()
    good = struct.pack("<HHfffffII", 41061, 575, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 0)
    bad = struct.pack("<HHfffffII", 41099, 575, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 0)
    (folder / "sz000001.lc1").write_bytes(good + bad)
    rows = read_minute_bar_files(spark, str(folder)).orderBy("close_time").collect()
    assert len(rows) == 2 and rows[0].close_time is None and rows[1].close_time == dt.datetime(2024, 1, 1, 9, 35)
