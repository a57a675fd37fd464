"""Runs over stored tables do only what is new, and end where a fresh run would. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tickweave.plans import securities, shares
from tickweave.streaming import klines as S

DAYS = [dt.date(2024, 5, d) for d in (6, 7, 8, 9, 10)]
ACTIONS = (
    "code string, ex_date int, category string, dividend_or_float_before double, rights_price_or_total_before double, "
    "bonus_or_float_after double, rights_or_total_after double"
)


def land_daily(spark, root, days, actions):
    bars = [(d, f"SHSE.60000{c}", 10.0 + i, 11.0 + i, 9.0 + i, 10.5 + i + c, 100.0 * c, 1e3) for i, d in enumerate(DAYS[:days]) for c in (1, 2, 3)]
    spark.createDataFrame(bars, "date date, code string, open double, high double, low double, close double, volume double, amount double").write.parquet(f"{root}/daily_bars.parquet")
    spark.createDataFrame([(f"60000{c}", "share") for c in (1, 2, 3)], "code string, kind string").write.parquet(f"{root}/securities.parquet")
    spark.createDataFrame(actions, ACTIONS).write.parquet(f"{root}/corporate_actions.parquet")


def test_a_late_action_readjusts_its_own_code_only(spark, tmp_path):
    known = [(f"60000{c}", 20240507, "ex_rights", float(c), 0.0, 0.0, 0.0) for c in (1, 2)] + [("600002", 20240507, "capital_change", None, None, 500.0, None)]
    late = [("600001", 20240508, "ex_rights", 2.0, None, 5.0, None)]
    store = str(tmp_path / "store")
    land_daily(spark, tmp_path / "a", 4, known)
    land_daily(spark, tmp_path / "b", 5, known + late)
    assert securities.adjusted_daily_refresh(spark, str(tmp_path / "a"), store=store).count() == 12
    # Marks in the stored rows show which of them are computed again.
    marked = spark.read.parquet(store).withColumn("amount", F.lit(-1.0)).toPandas()
    spark.createDataFrame(marked).write.mode("overwrite").parquet(store)
    found = securities.adjusted_daily_refresh(spark, str(tmp_path / "b"), store=store)
    assert {(r["code"], r["date"]) for r in found.where("amount = -1").collect()} == {(f"SHSE.60000{c}", d) for c in (2, 3) for d in DAYS[:4]}
    fresh = securities.adjusted_daily_refresh(spark, str(tmp_path / "b"))
    assert_same_rows(found.drop("amount").toPandas(), fresh.drop("amount").toPandas())
    assert not list(tmp_path.glob("*.staging-*"))


def test_new_dates_are_rolled_up_from_their_own_bars(spark, tmp_path):
    def land(folder, days, closes):
        rows = [(dt.datetime(2024, 5, d, 10, m), "SHSE.600001", c, c, c, c + m, 1.0, 10.0) for d, c in zip(days, closes, strict=True) for m in (1, 2)]
        schema = "datetime timestamp, code string, open double, high double, low double, close double, volume double, amount double"
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{folder}/minute_bars.parquet")
        return str(tmp_path / folder)

    store = str(tmp_path / "store")
    shares.daily_bars_from_minutes(spark, land("a", [6, 8], [10.0, 12.0]), store=store)
    whole = land("b", [6, 7, 8, 9], [10.0, 11.0, 12.0, 13.0])
    # The bars of stored dates have changed since; they are not read for the new ones.
    changed = land("c", [6, 7, 8, 9], [99.0, 11.0, 99.0, 13.0])
    found = shares.daily_bars_from_minutes(spark, changed, store=store).where("day(date) in (7, 9)")
    assert_same_rows(found.toPandas(), shares.daily_bars_from_minutes(spark, whole).where("day(date) in (7, 9)").toPandas())
    assert shares.daily_bars_from_minutes(spark, changed, store=store).count() == 4


def test_closed_bars_stay_when_a_field_is_missing(spark):
    whole = '{"E": 5, "k": {"s": "A", "i": "1m", "t": 0, "T": 59999, "x": true, "o": "1", "c": "1", "h": "1", "l": "1", "v": "1", "q": "1", "V": "1", "Q": "1", "n": 2}}'
    payloads = [whole, whole.replace(', "n": 2', ""), whole.replace('"o": "1"', '"o": ""'), '{"E": 5}', '{"k": null}', "{", whole.replace("true", "false")]
    rows = [(i, dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)]
    parsed = S.parse_messages(spark.createDataFrame(rows, "msg_offset long, received_at timestamp, payload string"))
    assert sorted((r["open"] or 0, r["count"] or 0) for r in S.closed_bars(parsed, whole=False).collect()) == [(0, 2), (1, 0), (1, 2)]
    assert S.closed_bars(parsed).count() == 1
    assert parsed.where(~F.col("has_bar")).count() == 3
