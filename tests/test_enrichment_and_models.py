"""Supply attachment, backward adjustment, bond history, declared schemas,
archive coverage and the return model."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duck
from tickweave import schemas as S
from tickweave.models import returns as R
from tickweave.operators import enrich as EN
from tickweave.plans import crypto, schemas, securities

DAY = 86_400_000


def test_supply_worked_case(spark):
    t0 = 1_704_067_200_000
    bars = spark.createDataFrame([("X", t0 + i * DAY, float(i)) for i in range(4)], "symbol string, t_ms long, close double")
    supply = spark.createDataFrame(
        [("X", t0, 100.0, None), ("X", t0 + 2 * DAY, 200.0, 0.5)],
        "symbol string, t_ms long, total_supply double, mcap_fdv_ratio double",
    )
    with_back = [r.total_supply for r in EN.attach_supply(bars, supply, True).orderBy("t_ms").collect()]
    without = EN.attach_supply(bars, supply, False).orderBy("t_ms").collect()
    assert with_back == [100.0, 200.0, 200.0, 200.0]
    assert [r.total_supply for r in without] == [100.0, 100.0, 200.0, 200.0]
    assert [r.mcap_fdv_ratio for r in without] == [1.0, 1.0, 0.5, 0.5]


def test_supply_keeps_bar_count(spark, data_root):
    out = crypto.attach_supply(spark, data_root)
    bars = duck(
        data_root,
        """SELECT count(DISTINCT (symbol, open_time)) AS n FROM crypto_bars
           WHERE market = 'um' AND interval = '1d' AND close_time <= epoch_ms(ingested_at)""",
    )
    assert out.count() == int(bars.n[0])


def test_backward_factor_starts_at_one(spark, data_root):
    out = securities.align_raw_adjusted(spark, data_root)
    first = out.groupBy("code").agg(F.min_by("hfq", "date").alias("f")).collect()
    assert first and all(r.f == pytest.approx(1.0) for r in first)
    raw = duck(
        data_root,
        """SELECT count(*) AS n FROM (SELECT DISTINCT * FROM daily_bars) b JOIN securities s
           ON split_part(b.code, '.', 2) = s.code AND s.kind = 'share' WHERE b.open <> 0""",
    )
    assert out.count() == int(raw.n[0])


def test_bond_history_amount_and_double_low(spark, data_root):
    rows = securities.convertible_history(spark, data_root).limit(50).collect()
    assert rows
    for r in rows:
        assert r.amount == pytest.approx((r.open + r.high + r.low + r.close) / 4 * r.volume)
        if r.premium_pct is not None:
            assert r.double_low == pytest.approx(r.close + r.premium_pct)


def test_conform_round_trip_and_missing_column(spark, data_root):
    conformed = schemas.conform_schema(spark, data_root)
    assert conformed.columns == [f.name for f in S.POSITIONING.fields]
    back = schemas.rename_to_labels(spark, data_root).toPandas()
    original = duck(
        data_root,
        """SELECT CAST(create_time AS TIMESTAMP) AS create_time, symbol, sum_open_interest, sum_open_interest_value,
                  count_toptrader_long_short_ratio, sum_toptrader_long_short_ratio, count_long_short_ratio,
                  sum_taker_long_short_vol_ratio FROM market_metrics""",
    )
    assert_same_rows(back, original)
    with pytest.raises(S.MissingColumnError):
        S.conform(spark.createDataFrame([("x",)], "symbol string"), S.POSITIONING)


def test_archive_coverage_marks_stored_months(spark, data_root):
    cov = crypto.archive_coverage(spark, data_root).toPandas()
    assert set(cov.status) <= {"stored", "available", "absent"}
    assert (cov.status == "stored").any()
    stored = duck(
        data_root,
        """SELECT symbol, strftime(t, '%Y-%m') AS m, count(DISTINCT CAST(t AS DATE)) AS days, max(day(last_day(t))) AS of
           FROM (SELECT symbol, make_timestamp(CASE WHEN open_time >= 10000000000000
                   THEN open_time // 1000 ELSE open_time END * 1000) AS t
                 FROM crypto_bars WHERE market = 'um' AND interval = '1h') GROUP BY ALL""",
    )
    monthly = cov[(cov.kind == "monthly") & (cov.status == "stored")]
    got = {(r.symbol, r.file.split("-1h-")[1][:7]) for r in monthly.itertuples()}
    begun = {(r.symbol, r.m) for r in stored.itertuples() if r.m < "2025-02"}
    whole = {(r.symbol, r.m) for r in stored.itertuples() if r.m < "2025-02" and r.days == r.of}
    # A month counts as stored with a bar on each of its days, or of those on which the contract was listed.
    assert whole <= got <= begun
    assert got != begun


def test_export_rows_one_per_close(spark, data_root):
    rows = crypto.export_jdbc_rows(spark, data_root)
    assert rows.count() == rows.select("code", "market", "interval", "close_time").distinct().count()


def test_return_model_held_out_accuracy(spark):
    rng = random.Random(7)
    rows = []
    start = dt.date(2024, 1, 1)
    for d in range(60):
        for code in ("A", "B", "C"):
            x = [rng.gauss(0, 1) for _ in R.FEATURES]
            y = 0.5 * x[0] - 0.25 * x[2] + 0.1 * x[4] + rng.gauss(0, 0.01)
            rows.append((code, start + dt.timedelta(days=d), *x, y))
    schema = "code string, date date, " + ", ".join(f"{c} double" for c in R.FEATURES) + ", label double"
    df = R.split_by_date(spark.createDataFrame(rows, schema))
    train = df.where("split = 'train'")
    test = df.where("split = 'test'")
    assert train.agg(F.max("date")).first()[0] < test.agg(F.min("date")).first()[0]
    pred = R.predict(R.fit(train), test).toPandas()
    rmse = ((pred.prediction - pred.label) ** 2).mean() ** 0.5
    assert rmse < 0.05
    scores = R.evaluate(R.predict(R.fit(train), test)).first()
    assert scores.rmse == pytest.approx(rmse) and scores.rmse < scores.zero_rmse and scores.r2 > 0.9


def test_return_model_job_runs(spark, data_root):
    from tickweave.plans import models

    out = models.next_day_return_model(spark, data_root).toPandas()
    assert set(out.split) <= {"train", "test"}


def test_holder_sums_cover_every_wallet(spark):
    data_root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # smaller tables have no bar on a holder's day
    rows = spark.read.parquet(f"{data_root}/token_holders.parquet").toPandas()
    rows = rows.drop_duplicates(["datetime", "code", "chain", "wallet_address"])
    rows["date"] = rows.datetime.dt.date
    want = rows.groupby(["code", "date"]).agg(amount=("amount", "sum"), chains=("chain", "nunique"))
    got = crypto.attach_holders(spark, data_root).where("holder_amount is not null").collect()
    assert got
    for r in got:
        assert r.holder_amount == pytest.approx(want.loc[(r.code, r.date)].amount)
        assert r.holder_chains == want.loc[(r.code, r.date)].chains
    wallets = rows[["code", "date", "chain", "wallet_address"]].drop_duplicates()
    assert crypto.holder_addresses(spark, data_root).count() == len(wallets)
