"""How often the ordered jobs move their rows, with every join planned as for large tables."""

from __future__ import annotations

import re

import pytest

from tickweave.plans import crypto, shares

#: Job -> most hash shuffles.
MOST = {
    crypto.fill_gaps: 6,
    crypto.attach_supply: 10,
    crypto.perp_bar_enrichment: 1,
    crypto.attach_funding: 1,
    crypto.attach_spot_existence: 1,
    shares.returns_money_flow: 4,
    shares.fill_missing: 4,
}


@pytest.fixture
def large_tables(spark, monkeypatch):
    from tickweave import session

    monkeypatch.setitem(session.SESSION_SETTINGS, "spark.sql.adaptive.enabled", "false")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    monkeypatch.undo()
    session.prepare(spark)


def test_ordered_jobs_move_their_rows_once(spark, odd_root, large_tables):
    for job, most in MOST.items():
        plan = job(spark, odd_root)._jdf.queryExecution().executedPlan().toString()
        shuffles = re.findall(r"Exchange hashpartitioning\((.*)", plan)
        assert 0 < len(shuffles) <= most, job.__name__
        # Rows move whole only where repartition() asks for it; all else is reduced first.
        assert sum("REPARTITION_BY_COL" in s for s in shuffles) <= 2, job.__name__


def test_only_live_undated_contracts_have_spot_pairs(spark, tmp_path):
    permissions = [["SPOT", "MARGIN"]]
    rows = [
        ("AUSDT", "live", "TRADING", "TRADING", permissions), ("AUSDT", "live", "TRADING", "TRADING", permissions),
        ("BUSDT_250328", "live", "TRADING", "TRADING", permissions), ("CUSDT", "manual", "TRADING", "TRADING", permissions),
        ("DUSDT", "live", "SETTLING", "TRADING", permissions), ("EUSDT", "live", "TRADING", None, permissions),
        ("FUSDT", "live", "TRADING", "TRADING", None), ("GUSDT", "live", "TRADING", "TRADING", [["MARGIN"], []]),
    ]
    schema = "symbol string, listing_source string, status string, spot_status string, spot_permissions array<array<string>>, base_asset string, quote_asset string"
    spark.createDataFrame([(*r, r[0][0], "USDT") for r in rows], schema).write.parquet(f"{tmp_path}/contracts.parquet")
    assert [tuple(r) for r in crypto.futures_with_spot(spark, str(tmp_path)).collect()] == [("AUSDT", "A", "USDT")]
