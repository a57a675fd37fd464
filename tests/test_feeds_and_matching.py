"""Payload feeds, report files, trade CSVs, holder ranking and asset matching on small literal inputs."""

from __future__ import annotations

import datetime as dt
import struct

import pytest

from tickweave.operators import enrich as EN
from tickweave.operators.assets import resolve
from tickweave.sources import feeds, reports, trades


def test_report_file_decodes_to_numbered_fields(spark, tmp_path):
    head = struct.pack(reports.HEADER_FORMAT, 1, 20240331, 2, 0, 240 * 4, 0)
    start = len(head) + 2 * struct.calcsize(reports.ENTRY_FORMAT)
    entries = struct.pack(reports.ENTRY_FORMAT, b"600000", b"\x00", start) + struct.pack(
        reports.ENTRY_FORMAT, b"000001", b"\x00", start + 240 * 4)
    a = [0.0] * 240
    a[237], a[238] = 5.0e6, 4.0e6
    b = [float(i) for i in range(240)]
    (tmp_path / "gpcw20240331.dat").write_bytes(head + entries + struct.pack("<240f", *a) + struct.pack("<240f", *b))
    wide = reports.report_arrays(spark, str(tmp_path))
    picked = {r.code: r for r in reports.pick_fields(wide, {"total": 238, "float": 239, "beyond": 500}).collect()}
    assert picked["600000"].total == 5.0e6 and picked["600000"].float == 4.0e6
    assert picked["600000"].report_date == dt.date(2024, 3, 31) and picked["000001"].beyond is None
    long = reports.report_fields(wide).where("code = '000001' AND field = 10").first()
    assert long.value == 9.0


def test_trade_csv_with_and_without_header(spark, tmp_path):
    (tmp_path / "symbol=AUSDT").mkdir()
    (tmp_path / "symbol=AUSDT" / "a.csv").write_text(
        "id,price,qty,quote_qty,time,is_buyer_maker\n2,1.5,2,3,1704067200000123,True\n1,1.25,1,1.25,1704067199000,false\n")
    rows = trades.read_trades(spark, str(tmp_path)).collect()
    assert [r.id for r in rows] == [1, 2]
    assert rows[1].time == dt.datetime(2024, 1, 1) and rows[1].is_buyer_maker is True
    assert rows[0].symbol == "AUSDT"


def test_swap_bar_worked_case(spark):
    body = "[[1704067200000,\"10\",\"12\",\"8\",\"10\",\"5\"],[1704067200000,\"10\",\"12\",\"8\",\"10\",\"5\"]]"
    rows = feeds.swap_bars(spark.createDataFrame([("BTC/USDT:USDT", body)], "symbol string, body string")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.code == "BTCUSDT" and r.quote_volume == 50.0
    assert r.close_time == dt.datetime(2024, 1, 1, 23, 59, 59)


def test_fund_tradable_needs_both_open(spark):
    rows = [
        ("F1", "2024-01-02", "1.1", "2.2", "", feeds.SUBSCRIPTION_OPEN, feeds.REDEMPTION_OPEN),
        ("F1", "2024-01-03", "1.2", "2.3", "0.5", "暂停申购", feeds.REDEMPTION_OPEN),
    ]
    cols = ["code", *feeds.FUND_LABELS]
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in cols))
    out = feeds.fund_values(df).orderBy("date").collect()
    assert [r.tradable for r in out] == [True, False]
    assert out[0].daily_growth is None and out[1].net_value == 1.2


def test_limit_up_positions_and_padding(spark):
    # A limit-up list made up for the test.
    body = ('{"data": {"pool": [{"c": "600000", "n": "A", "p": 10230, "fbt": 93500, "lbt": 145700,'
            ' "zttj": {"days": 3, "ct": 2}}, {"c": "000001", "n": "B", "p": 5000, "fbt": 100000, "lbt": 100000,'
            ' "zttj": {"days": 1, "ct": 1}}]}}')
    out = feeds.limit_up_pool(spark.createDataFrame([("20240102", body)], "date string, body string")).collect()
    assert [(r.position, r.code) for r in out] == [(1, "SHSE.600000"), (2, "SZSE.000001")]
    assert out[0].price == 10.23 and out[0].first_seal_time == "093500" and out[0].streak == "3/2"


def test_top_holders_skip_blank_and_unknown_chains(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(t, "X", "Ethereum", f"0x{i:02d}", float(i), float(i)) for i in range(25)]
    rows += [(t, "X", "ethereum", "  ", 1000.0, 1.0), (t, "X", "solana", "0xff", 5000.0, 1.0)]
    rows += [(t, "X", "arbitrum one", "0xaa", 1.0, 1.0)]
    df = spark.createDataFrame(rows, "datetime timestamp, code string, chain string, wallet_address string, "
                                     "amount double, usd_value double")
    out = EN.top_holders(df).toPandas()
    eth = out[out.chain == "Ethereum"].sort_values("rank")
    assert len(eth) == 20 and eth.amount.iloc[0] == 24.0
    assert set(out.chain) == {"Ethereum", "arbitrum one"}


def test_resolve_prefers_exact_then_rank(spark):
    coins = spark.createDataFrame(
        [("bitcoin", "btc", "Bitcoin", 1), ("wrapped-bitcoin", "wbtc", "Wrapped Bitcoin", 20),
         ("btc-fork", "btcf", "BTC Fork", 500), ("unranked", "zz", "Zeta", None)],
        "id string, symbol string, name string, market_cap_rank long",
    )
    queries = spark.createDataFrame([("BTC",), (" coin ",), ("zet",), ("nothing",)], "query string")
    got = {r.query: (r.coin_id, r.match) for r in resolve(queries, coins).collect()}
    assert got["BTC"] == ("bitcoin", "exact")
    assert got[" coin "] == ("bitcoin", "contains")
    assert got["zet"] == ("unranked", "contains")
    assert got["nothing"] == (None, None)


def test_analyst_pages_union_newest_first(spark):
    # Rating pages made up for the test.
    def rec(code, date, authors):
        return ('{"title": "t", "stockName": "n", "stockCode": "%s", "orgSName": "o", "publishDate": "%s",'
                ' "predictThisYearEps": "1.5", "authorID": %s, "count": "2", "extra": 1}' % (code, date, authors))
    pages = [(1, '{"data": [%s]}' % rec("600000", "2024-01-02 00:00:00", '["a", "b"]')),
             (2, '{"data": [%s, %s]}' % (rec("000001", "2024-03-01 00:00:00", '["c"]'),
                                         rec("830001", "2024-02-01 00:00:00", "[]")))]
    out = feeds.analyst_reports(spark.createDataFrame(pages, "page int, body string")).collect()
    assert [r.code for r in out] == ["SZSE.000001", "BJSE.830001", "SHSE.600000"]
    assert out[2].authorID == "a,b" and out[1].authorID == ""
    assert out[0].predictThisYearEps == 1.5 and len(out[0]) == 23


def test_cost_snapshot_labels_units_and_missing_columns(spark, tmp_path):
    from tickweave.sources.costs import read_cost_snapshots

    # A daily cost file made up for the test; two columns are absent and one row repeats.
    text = ("股票代码,最新价,最新涨跌幅,平均成本[20240102],资金流向[20240102],主力资金流向[20240102],dde大单净量[20240102]\n"
            "SHSE.600000,10.5,1.2,10.1,1.5亿,-2.5万,0.3\n"
            "SHSE.600000,10.5,1.2,10.1,1.5亿,-2.5万,0.3\n"
            "SZSE.000001,3.2,-0.5,3.0,1200,,--------------\n")
    (tmp_path / "c.csv").write_bytes(text.encode("gbk"))
    rows = {r.code: r for r in read_cost_snapshots(spark, str(tmp_path)).collect()}
    assert len(rows) == 2
    a, b = rows["SHSE.600000"], rows["SZSE.000001"]
    assert a.date == dt.date(2024, 1, 2) and a.found_in == 1.5e8 and a.found_in_master == -2.5e4
    assert a.benefit_pct == 0.0 and a.concentration_90 == 0.0
    assert b.found_in == 1200.0 and b.found_in_master is None and b.big_order_dde_pct == 0.0


def test_agg_trade_csv(spark, tmp_path):
    (tmp_path / "symbol=AUSDT").mkdir()
    (tmp_path / "symbol=AUSDT" / "a.csv").write_text(
        "agg_trade_id,price,qty,first_trade_id,last_trade_id,transact_time,is_buyer_maker\n"
        "7,1.5,2,10,12,1704067200000,false\n")
    rows = trades.read_agg_trades(spark, str(tmp_path)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.agg_trade_id, r.first_trade_id, r.last_trade_id, r.is_buyer_maker) == (7, 10, 12, False)
    assert r.transact_time == dt.datetime(2024, 1, 1) and r.symbol == "AUSDT"


def test_string_share_rows(spark):
    rows = [("2024-01-02", "sh.600000", "10.1", "10.5", "9.9", "10.2", "10.0", "1000", "", "3", "0.5", "1", "2.0", "0"),
            ("2024-01-03", "sz.000001", "", "x", "1", "1", "1", "1", "1", "3", "", "", "", "1")]
    out = feeds.string_share_bars(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in feeds.STRING_SHARE_BAR_FIELDS)))
    got = {r.code: r for r in out.collect()}
    assert got["SHSE.600000"].close == 10.2 and got["SHSE.600000"].amount is None
    assert got["SZSE.000001"].open is None and got["SZSE.000001"].high is None and got["SZSE.000001"].is_st == 1
