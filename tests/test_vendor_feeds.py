"""Coded quotes, declared bar tables and aggregated-trade files on small made-up inputs."""

from __future__ import annotations

import datetime as dt

import pytest

from tickweave import schemas
from tickweave.sinks.declared import read_bars, store_feed
from tickweave.sources.quotes import QUOTE_FIELDS, share_quotes
from tickweave.sources.trades import convert_agg_trades


def test_quotes_keep_every_row_whatever_its_values(spark):
    body = """{"rc": 0, "data": {"total": 5, "diff": [
        {"f2": 12.5, "f12": "600001", "f14": "Ka  ", "f5": "1.2e3", "f26": 19991110, "f221": "20240331", "f100": "-", "f999": [1, {"a": 2}]},
        {"f14": "-", "f12": "000002", "f2": "-", "f5": "", "f26": "-", "f221": 0},
        {"f12": "830003", "f2": "12,5", "f5": "7d", "f6": null, "f9": -0.5, "f26": "2024-01-01", "f3": true, "f4": {"x": 1}},
        {"f12": 300004}, {}]}}"""
    days = [(dt.date(2024, 5, 6), body), (dt.date(2024, 5, 7), '{"data": null}'), (dt.date(2024, 5, 8), "<html>"), (dt.date(2024, 5, 9), None)]
    rows = share_quotes(spark.createDataFrame(days, "date date, body string")).collect()
    assert [r["code"] for r in rows] == ["SHSE.600001", "SZSE.000002", "BJSE.830003", "SZSE.300004", None]
    assert list(rows[0].asDict()) == ["date", *QUOTE_FIELDS] and len(QUOTE_FIELDS) == len({f for f, _ in QUOTE_FIELDS.values()}) == 40
    assert (rows[0]["price"], rows[0]["volume"], rows[0]["name"], rows[0]["industry"]) == (12.5, 1200.0, "Ka  ", None)
    assert (rows[0]["list_date"], rows[0]["report_date"]) == (dt.date(1999, 11, 10), dt.date(2024, 3, 31))
    assert all(v is None for c, v in rows[1].asDict().items() if c not in ("date", "code"))
    assert {c: v for c, v in rows[2].asDict().items() if v is not None} == {"date": dt.date(2024, 5, 6), "code": "BJSE.830003", "pe_dynamic": -0.5}


def feed(spark, **changes):
    """Two days of one share under vendor labels, every value as text."""
    row = {"代码": "SHSE.600001", "备注": "x", "日期": "2024-01-31", "开盘": "1", "最高": "2.5", "最低": "", "收盘": "abc", "成交量": "10", "成交额": "15", "换手率": ""}
    rows = [row | changes, row | {"日期": "2024-02-01"}, row | {"日期": "2024-02-01"}]
    return spark.createDataFrame([tuple(r.values()) for r in rows], list(rows[0]))


def test_declared_tables_keep_types_labels_and_repeats(spark, tmp_path):
    root = str(tmp_path)
    assert read_bars(spark, root, "kline_daily_nfq").count() == 0
    store_feed(feed(spark, 代码=""), root, "kline_daily_nfq")
    store_feed(feed(spark).limit(1), root, "kline_daily_nfq")
    stored = read_bars(spark, root, "kline_daily_nfq")
    assert [(f.name, f.dataType) for f in stored.schema] == [(f.name, f.dataType) for f in schemas.BAR_TABLES["kline_daily_nfq"]]
    rows = stored.orderBy("datetime", "code").collect()
    assert [r["code"] for r in rows] == [None, *["SHSE.600001"] * 3]
    assert (rows[1]["datetime"], rows[1]["high"], rows[1]["low"], rows[1]["close"], rows[1]["turn"]) == (dt.datetime(2024, 1, 31), 2.5, None, None, None)
    assert read_bars(spark, root, "kline_daily_nfq", start="2024-02-01").count() == 2
    assert read_bars(spark, root, "kline_daily_nfq", end="2024-02-01").count() == 2
    assert set(read_bars(spark, root, "kline_daily_nfq", labelled=True).columns) == set(feed(spark).columns) - {"备注"}


def test_a_missing_column_is_named_and_nothing_is_written(spark, tmp_path):
    with pytest.raises(schemas.MissingColumnError, match="收盘"):
        store_feed(feed(spark).drop("收盘"), str(tmp_path), "kline_daily_hfq")
    assert list(tmp_path.iterdir()) == []


def test_converted_trade_files_are_not_opened_again(spark, tmp_path):
    folder, table = tmp_path / "in", str(tmp_path / "trades")
    folder.mkdir()
    head = "agg_trade_id,price,quantity,first_trade_id,last_trade_id,transact_time,is_buyer_maker\n"
    (folder / "A-USDT-aggTrades-2025-01-31.csv").write_text(head + "1,0.5,2,10,12,1738281600000,True\n2,0.5,2,13,13,1738281600001000,false\n")
    (folder / "BUSDT-aggTrades-2025-01-31.csv").write_text("1,7,1,1,1,1738281600000,false\n")
    (folder / "notes.csv").write_text("1,2,3,4,5,6,true\n")

    def stored():
        return sorted((r["symbol"], r["agg_trade_id"], r["qty"]) for r in spark.read.parquet(table).collect())

    assert convert_agg_trades(spark, str(folder), table) == 2
    first = [("A-USDT", 1, 2.0), ("A-USDT", 2, 2.0), ("BUSDT", 1, 1.0)]
    assert stored() == first
    made = {p.name for p in (tmp_path / "trades").rglob("*.parquet")}
    assert convert_agg_trades(spark, str(folder), table) == 0
    (folder / "BUSDT-aggTrades-2025-02-01.csv").write_text("2,7,3,2,2,1738368000000,true\n")
    (folder / "A-USDT-aggTrades-2025-01-31.csv").write_text("1,0.5,9,10,12,1738281600000,true\n")
    assert convert_agg_trades(spark, str(folder), table) == 2
    assert stored() == [("A-USDT", 1, 9.0), ("BUSDT", 1, 1.0), ("BUSDT", 2, 3.0)]
    kept = {p.name for p in (tmp_path / "trades").rglob("*.parquet")}
    assert len(made & kept) == 1
