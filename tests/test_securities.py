"""Master, bond, sector and adjustment jobs against reference SQL and worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows
from tickweave.operators import adjust as ADJ
from tickweave.operators import bonds as BONDS
from tickweave.plans import securities


def test_qualify_worked_case(spark):
    from tickweave.functions.codes import exchange_of

    df = spark.createDataFrame([(c,) for c in ["600000", "000001", "132001", "131800", "830001"]], "code string")
    got = [r.e for r in df.select(exchange_of(df.code).alias("e")).collect()]
    assert got == ["SHSE", "SZSE", "SHSE", "SZSE", "BJSE"]


def test_forward_adjust_worked_case(spark):
    bars = spark.createDataFrame(
        [
            ("SHSE.600000", dt.date(2024, 1, 2), 20.0, 20.0, 20.0, 20.0, 100.0, 1.0),
            ("SHSE.600000", dt.date(2024, 1, 3), 22.0, 22.0, 22.0, 22.0, 100.0, 1.0),
            ("SHSE.600000", dt.date(2024, 1, 4), 10.5, 10.5, 10.5, 10.5, 25000.0, 1.0),
        ],
        "code string, date date, open double, high double, low double, close double, volume double, amount double",
    )
    actions = spark.createDataFrame(
        [
            ("600000", 20240104, "ex_rights", 20.0, None, 10.0, None),
            ("600000", 20240102, "capital_change", 1.0, 2.0, 500.0, 600.0),
        ],
        "code string, ex_date int, category string, dividend_or_float_before double, "
        "rights_price_or_total_before double, bonus_or_float_after double, rights_or_total_after double",
    )
    out = ADJ.forward_adjust(bars, actions).orderBy("date").collect()
    assert [r.adj for r in out] == pytest.approx([10 / 22, 10 / 22, 1.0])
    assert [r.close_adj for r in out] == pytest.approx([9.09, 10.0, 10.5])
    assert out[2].float_shares == pytest.approx(5_000_000)
    assert out[2].turnover == pytest.approx(0.5)


def test_no_events_means_unit_factor(spark, data_root):
    bars, _ = securities.adjusted_inputs(spark, data_root)
    none = spark.createDataFrame(
        [], "code string, ex_date int, category string, dividend_or_float_before double, "
        "rights_price_or_total_before double, bonus_or_float_after double, rights_or_total_after double"
    )
    adj = [r.adj for r in ADJ.forward_adjust(bars, none).select("adj").distinct().collect()]
    assert adj and all(a == pytest.approx(1.0, abs=1e-12) for a in adj)


def test_valuation_worked_case(spark):
    bonds = spark.createDataFrame(
        [("110001", "600000", 10.0, 5.0, None)],
        "code string, underlying_code string, conversion_price double, issued_size double, remaining_size double",
    )
    daily = spark.createDataFrame(
        [("SHSE.110001", dt.date(2024, 1, 2), 1320.0, 2.0), ("SHSE.600000", dt.date(2024, 1, 2), 12.0, 9.0)],
        "code string, date date, close double, volume double",
    )
    row = BONDS.valuation(bonds, daily).first()
    assert row.value == pytest.approx(120.0)
    assert row.premium == pytest.approx(0.1)
    assert row.double_low == pytest.approx(132.1)
    assert row.volume == pytest.approx(2000.0) and row.size == 5.0


def test_adjusted_refresh_is_stable_on_rerun(spark, data_root, tmp_path):
    store = str(tmp_path / "adjusted")
    first = securities.adjusted_daily_refresh(spark, data_root, store=store).toPandas()
    second = securities.adjusted_daily_refresh(spark, data_root, store=store).toPandas()
    assert_same_rows(second, first)


def test_share_master_listing_day_index(spark, data_root):
    master = securities.share_master(spark, data_root).toPandas().set_index("code")
    cal = securities.trading_calendar(spark, data_root).toPandas().sort_values("date")
    for code, r in master.iterrows():
        later = cal[cal.date >= r.list_date] if r.list_date is not None else cal.iloc[0:0]
        want = None if later.empty else int(later.day_index.iloc[0])
        got = None if r.list_day_index != r.list_day_index or r.list_day_index is None else int(r.list_day_index)
        assert got == want, code


def test_report_float_lands_on_next_bar_and_wins(spark):
    bars = spark.createDataFrame(
        [("SHSE.600000", dt.date(2024, 1, d), 10.0, 10.0, 10.0, 10.0, 25000.0, 1.0) for d in (2, 3, 5)],
        "code string, date date, open double, high double, low double, close double, volume double, amount double",
    )
    actions = spark.createDataFrame(
        [("600000", 20240102, "capital_change", 1.0, 2.0, 500.0, 600.0)],
        "code string, ex_date int, category string, dividend_or_float_before double, "
        "rights_price_or_total_before double, bonus_or_float_after double, rights_or_total_after double",
    )
    reports = spark.createDataFrame(
        [("600000", dt.date(2024, 1, 4), 1_000_000.0), ("600000", dt.date(2024, 2, 1), 7.0)],
        "six string, report_date date, float_shares double",
    )
    out = ADJ.forward_adjust(bars, actions, reports=reports).orderBy("date").collect()
    assert [r.float_shares for r in out] == [5_000_000.0, 5_000_000.0, 1_000_000.0]
    assert out[2].turnover == pytest.approx(2.5)
