"""Research jobs against reference SQL, and worked cases on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows, duck
from tickweave.operators import factors, holders
from tickweave.operators import orderflow as OF
from tickweave.plans import reference_sql, research

FILLS = "code string, datetime timestamp, ex_order_id bigint, bs string, price double, volume bigint, buy_id bigint, sell_id bigint"


@pytest.mark.parametrize(
    "name, job",
    [
        ("large_order_flow", research.large_order_flow),
        ("trade_markouts", research.trade_markouts),
        ("factor_group_returns", research.factor_group_returns),
        ("perp_spot_carry", research.perp_spot_carry),
        ("holder_flows", research.holder_flows),
    ],
)
@pytest.mark.parametrize("which", ["data_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, job):
    root = request.getfixturevalue(which)
    assert_same_rows(job(spark, root).toPandas(), duck(root, reference_sql(name)), rel=1e-7)


def test_parent_orders_are_put_together_from_their_fills(spark):
    t = dt.datetime(2024, 1, 2, 9, 31)
    fills = spark.createDataFrame(
        [("A", t, 1, "B", 10.0, 60, 1, 7), ("A", t, 2, "B", 10.0, 40, 1, 8), ("A", t, 3, "S", 10.0, 50, None, 9)], FILLS
    )
    day = OF.large_orders(fills, 1000).first()
    assert (day.amount, day.large_buy, day.large_sell, day.buy_orders, day.sell_orders) == (1500.0, 1000.0, 0.0, 1, 0)
    assert day.net_share == pytest.approx(2 / 3)
    # Without a threshold every order counts, and each fill that has an id counts once a side.
    day = OF.large_orders(fills, 0).first()
    assert (day.large_buy, day.large_sell, day.sell_orders) == (1000.0, 1500.0, 3)


def test_markouts_follow_the_last_price_within_the_horizon(spark):
    t = dt.datetime(2024, 1, 2, 9, 31)
    late = t + dt.timedelta(seconds=1)
    rows = [("A", t, 1, "B", 10.0, 1, 1, 1), ("A", late, 3, "N", 11.0, 1, 1, 1), ("A", late, 2, "N", 9.0, 1, 1, 1)]
    got = {r.horizon: r for r in OF.markouts(spark.createDataFrame(rows, FILLS), [0, 1]).collect()}
    assert got[0].move_mean == 0 and got[1].move_mean == pytest.approx(0.1)
    sold = spark.createDataFrame([(*r[:3], "S" if r[3] == "B" else "N", *r[4:]) for r in rows], FILLS)
    assert OF.markouts(sold, [1]).first().move_mean == pytest.approx(-0.1)


def test_rank_correlation_is_one_for_rising_targets_and_null_for_constant_ones(spark):
    rows = [(t, s, float(i), float(i * i) if t else 1.0) for t in (0, 1) for i, s in enumerate("abcd")]
    got = factors.group_returns(spark.createDataFrame(rows, "open_ms bigint, symbol string, factor double, target double"), 2)
    constant, rising = got.orderBy("open_ms").collect()
    assert constant.rank_ic is None and rising.rank_ic == 1.0
    assert (rising.bottom_return, rising.top_return) == (0.5, 6.5)


def test_multiplier_prefixes_lead_to_the_spot_pair(spark):
    c = spark.createDataFrame([(b + "USDT", b, "USDT") for b in ("1000000MOG", "1000PEPE", "1MILX", "BTC")], "symbol string, base_asset string, quote_asset string")
    got = {r.spot_symbol: r.multiplier for r in factors.spot_pairs(c).collect()}
    assert got == {"MOGUSDT": 1e6, "PEPEUSDT": 1000, "XUSDT": 1e6, "BTCUSDT": 1}


def test_wallets_that_skip_a_snapshot_leave_and_enter_again(spark):
    days = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [("T", "Eth", " A ", days[0], 5.0), ("T", "eth", "b", days[0], 3.0), ("T", "eth", "B", days[1], 4.0), ("T", "eth", "a", days[2], 6.0), ("T", "eth", "", days[2], 9.0)]
    held = holders.balances(spark.createDataFrame(rows, "code string, chain string, wallet_address string, datetime timestamp, amount double"))
    first, second, third = holders.flows(held, holders.snapshots(held)).orderBy("datetime").collect()
    assert (first.holders, first.amount, first.entered, first.left) == (2, 8.0, None, None)
    assert (second.entered, second.left, second.bought, second.sold) == (0.0, 5.0, 1.0, 0.0)
    assert (third.holders, third.entered, third.left, third.bought) == (1, 6.0, 4.0, 0.0)
