"""Share bar jobs against their reference SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows, duck
from tickweave.plans import reference_sql, shares


@pytest.mark.parametrize(
    "name, job",
    [
        ("daily_bars_from_minutes", shares.daily_bars_from_minutes),
        ("returns_money_flow", shares.returns_money_flow),
        ("intraday_snapshots", shares.intraday_snapshots),
        ("resample_bars", shares.resample_bars),
        ("fill_missing", shares.fill_missing),
        ("scan_range", shares.scan_range),
        ("latest_n_per_key", shares.latest_n_per_key),
        ("latest_and_next_record", shares.latest_and_next_record),
        ("write_partitioned", shares.write_partitioned_bars),
        ("trading_calendar", shares.trading_calendar),
    ],
)
def test_matches_reference_sql(spark, data_root, name, job):
    actual = job(spark, data_root).toPandas()
    expected = duck(data_root, reference_sql(name))
    assert_same_rows(actual, expected)


def test_money_flow_worked_case(spark):
    rows = [
        ("SHSE.600000", dt.datetime(2024, 1, 2, 9, 31), 100.0, 50.0),
        ("SHSE.600000", dt.datetime(2024, 1, 2, 9, 32), 110.0, 50.0),
        ("SHSE.600000", dt.datetime(2024, 1, 3, 9, 31), 88.0, 50.0),
    ]
    df = spark.createDataFrame(rows, "code string, datetime timestamp, close double, amount double")
    from tickweave.operators.bars import day_partitioned, with_returns

    out = with_returns(day_partitioned(df)).orderBy("datetime").collect()
    assert out[0].money_flow is None
    assert out[1].money_flow == pytest.approx(50.0)
    assert out[2].chgpct == pytest.approx(-0.2)
    assert out[2].money_flow is None


def test_last_snapshot_of_a_day_equals_the_daily_bar(spark, data_root):
    snaps = shares.intraday_snapshots(spark, data_root)
    daily = shares.daily_bars_from_minutes(spark, data_root).toPandas().set_index(["code", "date"])
    from pyspark.sql import functions as F

    last = (
        snaps.withColumn("date", F.to_date("datetime"))
        .groupBy("code", "date")
        .agg(F.max_by(F.struct("open", "high", "low", "close", "volume", "amount", "money_flow"), "datetime").alias("s"))
        .select("code", "date", "s.*")
        .toPandas()
    )
    assert len(last) == len(daily)
    for r in last.itertuples():
        d = daily.loc[(r.code, r.date)]
        for c in ("open", "high", "low", "close", "volume", "amount"):
            assert getattr(r, c) == pytest.approx(d[c])


def test_fill_missing_backward_first(spark, data_root):
    fwd = shares.fill_missing(spark, data_root).toPandas()
    bwd = shares.fill_missing(spark, data_root, order="backward_first").toPandas()
    assert len(fwd) == len(bwd)
    assert fwd.filled.sum() == bwd.filled.sum()


def test_share_sync_completeness(spark, data_root):
    row = shares.share_sync_completeness(spark, data_root).first()
    want = duck(
        data_root,
        """WITH r AS (SELECT code, timezone('UTC', datetime) AS t FROM minute_bars
                      WHERE timezone('UTC', datetime) > TIMESTAMP '2024-12-31 14:58:00'
                        AND timezone('UTC', datetime) <= TIMESTAMP '2024-12-31 15:00:00')
           SELECT max(t) AS newest, (SELECT count(DISTINCT code) FROM r WHERE t = (SELECT max(t) FROM r)) AS present
           FROM r""",
    )
    assert row.newest == want.newest[0].to_pydatetime()
    assert row.present == int(want.present[0])
    assert row.complete == (row.present >= row.expected * 0.98)


def test_snapshot_worked_case(spark):
    from tickweave.operators.bars import day_partitioned, snapshots

    rows = [("SHSE.600000", dt.datetime(2024, 1, 1, 15, 0), 10.0, 10.0, 10.0, 10.0, 5.0, 50.0)]
    rows += [("SHSE.600000", dt.datetime(2024, 1, 2, 9, 30 + i), c, c, c, c, v, c * v)
             for i, (c, v) in enumerate([(10.0, 1.0), (12.0, 2.0), (11.0, 3.0)], 1)]
    df = spark.createDataFrame(
        rows, "code string, datetime timestamp, open double, high double, low double, close double, volume double, amount double"
    )
    out = snapshots(day_partitioned(df)).where("date = '2024-01-02'").orderBy("datetime").collect()
    assert [r.volume for r in out] == [1.0, 3.0, 6.0]
    assert [r.dchgpct for r in out] == pytest.approx([0.0, 0.2, 0.1])
    assert all(r.dchgpct_next0 == pytest.approx(0.1) for r in out)
    assert [r.high for r in out] == [10.0, 12.0, 12.0] and out[2].low == 10.0


def test_resample_worked_case(spark):
    from tickweave.operators.bars import resample

    rows = [("SHSE.600000", dt.datetime(2024, 1, 2, 9, m), float(m), float(m), float(m), float(m), 1.0, 1.0)
            for m in (35, 40, 45, 50)]
    df = spark.createDataFrame(
        rows, "code string, datetime timestamp, open double, high double, low double, close double, volume double, amount double"
    )
    out = {r.datetime.strftime("%H:%M"): r for r in resample(df, 15).collect()}
    assert sorted(out) == ["09:45", "10:00"]
    assert out["09:45"].volume == 3.0 and out["09:45"].open == 35.0 and out["09:45"].close == 45.0
    assert out["10:00"].volume == 1.0


def test_sector_index_worked_case(spark):
    from tickweave.operators.sectors import minute_index

    t = dt.datetime(2024, 1, 2, 9, 31)
    snaps = spark.createDataFrame(
        [("SHSE.600001", t, 0.02, 1.0, 10.0, 1.0), ("SHSE.600002", t, 0.01, 2.0, 20.0, None),
         ("SHSE.600003", t, -0.01, 3.0, 30.0, -1.0)],
        "code string, datetime timestamp, dchgpct double, volume double, amount double, money_flow double",
    )
    members = spark.createDataFrame(
        [("S", c, 4) for c in ("600001", "600002", "600003", "600004")], "sector string, code string, member_count long"
    )
    row = minute_index(snaps, members).first()
    assert row.chgpct == pytest.approx(0.02) and row.breadth == pytest.approx(0.25) and row.member_count == 4
    assert row.volume == 6.0 and row.money_flow == 0.0
