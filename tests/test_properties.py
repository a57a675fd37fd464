"""Properties of the ordered operators against brute force on generated series,
and plan checks: pushdown, no Python row functions, no unpartitioned windows."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickweave.operators.sequence import fill_nulls, with_neighbors

series = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C"]),
        st.integers(min_value=0, max_value=200),
        st.one_of(st.none(), st.integers(min_value=-50, max_value=50)),
    ),
    min_size=1,
    max_size=60,
    unique_by=lambda t: (t[0], t[1]),
)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    return spark.createDataFrame(rows, "k string, t long, v long")


@SLOW
@given(rows=series, width=st.integers(min_value=1, max_value=40))
def test_neighbors_match_brute_force(spark, rows, width):
    df = _frame(spark, rows)
    got = with_neighbors(df, ["k"], "t", F.floor(F.col("t") / width), prev={"pv": "v", "pt": "t"}, next={"nt": "t"})
    got = {(r.k, r.t): (r.pv, r.pt, r.nt) for r in got.collect()}
    want = {}
    for k, grp in pd.DataFrame(rows, columns=["k", "t", "v"]).groupby("k"):
        g = grp.sort_values("t").reset_index(drop=True)
        for i, r in g.iterrows():
            prev = g.iloc[i - 1] if i > 0 else None
            nxt = g.iloc[i + 1] if i + 1 < len(g) else None
            pv = None if prev is None or pd.isna(prev.v) else int(prev.v)
            want[(k, int(r.t))] = (pv, None if prev is None else int(prev.t), None if nxt is None else int(nxt.t))
    assert got == want


@SLOW
@given(rows=series, width=st.integers(min_value=1, max_value=40),
       direction=st.sampled_from(["forward", "backward", "forward_then_backward", "backward_then_forward"]))
def test_fill_matches_brute_force(spark, rows, width, direction):
    df = _frame(spark, rows)
    got = fill_nulls(df, ["k"], ["t"], ["v"], F.floor(F.col("t") / width), direction)
    got = {(r.k, r.t): r.v for r in got.collect()}
    want = {}
    for k, grp in pd.DataFrame(rows, columns=["k", "t", "v"]).groupby("k"):
        g = grp.sort_values("t").reset_index(drop=True)
        f, b = g.v.ffill(), g.v.bfill()
        steps = {"forward": [f], "backward": [b], "forward_then_backward": [f, b], "backward_then_forward": [b, f]}
        filled = steps[direction][0]
        for other in steps[direction][1:]:
            filled = filled.fillna(other)
        for t, v in zip(g.t, filled):
            want[(k, int(t))] = None if pd.isna(v) else int(v)
    assert got == want


def test_daily_rollup_ignores_partitioning(spark, data_root):
    from tickweave.operators.bars import daily_from_minutes, day_partitioned
    from tickweave.sources.tables import read_table

    raw = read_table(spark, data_root, "minute_bars")
    a = daily_from_minutes(day_partitioned(raw)).toPandas().sort_values(["code", "date"]).reset_index(drop=True)
    b = daily_from_minutes(day_partitioned(raw.repartition(7).orderBy(F.rand(3)))).toPandas()
    b = b.sort_values(["code", "date"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-12)


def _plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_time_of_day_and_code_filters_reach_the_scan(spark, data_root):
    from tickweave.plans import crypto, ticks

    plan = _plan(ticks.filter_time_of_day(spark, data_root, codes=["SHSE.600001"]))
    assert "EqualTo(symbol,600001.SH)" in plan and "GreaterThanOrEqual(trade_time,93000000)" in plan
    plan = _plan(crypto.read_bars(spark, data_root, filters={"interval": "1h"}))
    assert "EqualTo(interval,1h)" in plan and "GreaterThan(open_time," in plan


def test_jobs_use_no_python_row_functions_or_global_windows(spark, data_root):
    from tickweave.plans import crypto, securities, shares, ticks

    jobs = [
        shares.returns_money_flow, shares.resample_bars, shares.fill_missing, ticks.order_flow_report,
        ticks.minute_bars_from_ticks, securities.convertible_valuation, crypto.perp_bar_enrichment,
        crypto.attach_spot_existence, crypto.detect_gaps, crypto.fill_gaps,
    ]
    for job in jobs:
        plan = _plan(job(spark, data_root))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
        assert "SinglePartition" not in plan, job.__name__


def test_hot_code_spreads_over_day_partitions(spark):
    import datetime as dt

    from tickweave.operators.bars import day_partitioned, with_returns

    # Made-up bars: one code holds nearly all rows, over twenty trading days.
    rows = []
    for d in range(20):
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=d)
        rows += [("HOT", day + dt.timedelta(minutes=m), 10.0 + m % 7, 1.0) for m in range(1, 241)]
    rows.append(("COLD", dt.datetime(2024, 1, 1, 9, 31), 5.0, 1.0))
    df = spark.createDataFrame(rows, "code string, datetime timestamp, close double, amount double")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = with_returns(day_partitioned(df)).withColumn("pid", F.spark_partition_id())
        parts = out.where(F.col("code") == "HOT").select("pid").distinct().count()
    finally:
        spark.conf.set(key, old)
    assert parts > 1
    assert out.where(F.col("chgpct").isNull()).count() == 2


def test_keyed_dedup_keeps_first_or_last(spark):
    from tickweave.operators.sequence import latest_per_key

    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "z"), ("a", 2, "y"), ("b", 5, "q")], "k string, v int, s string")
    last = {r.k: r.s for r in latest_per_key(df, ["k"], "v").collect()}
    first = {r.k: r.s for r in latest_per_key(df, ["k"], "v", keep="first").collect()}
    assert last == {"a": "z", "b": "q"} and first == {"a": "x", "b": "q"}


def test_bar_repair_ignores_row_order_and_partitioning(spark, data_root):
    from tickweave.operators import klines as K
    from tickweave.plans import crypto
    from tickweave.sources.tables import read_table

    raw = read_table(spark, data_root, "crypto_bars")
    cols = ["symbol", "market", "interval", "open_time", "synthetic", "open", "close", "volume"]

    def run(df):
        out = K.history_rows(crypto.repaired_history(K.with_ms(df), 1738368000000))
        return out.select(*cols).toPandas().sort_values(cols[:4]).reset_index(drop=True)

    a = run(raw)
    b = run(raw.repartition(5).orderBy(F.rand(11)))
    pd.testing.assert_frame_equal(a, b)


@SLOW
@given(
    micros=st.lists(st.integers(min_value=0, max_value=86_400_000_000 * 3 - 1), min_size=1, max_size=40),
    width=st.sampled_from([1, 5, 15, 30, 60]),
)
def test_bucket_labels_match_brute_force(spark, micros, width):
    import datetime as dt

    from tickweave.operators.bars import right_edge_label

    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(base + dt.timedelta(microseconds=m),) for m in micros], "t timestamp")
    got = [r.l for r in df.select(right_edge_label(F.col("t"), width).alias("l")).collect()]
    w = width * 60_000_000
    want = []
    for m in micros:
        day, off = divmod(m, 86_400_000_000)
        steps = -(-off // w)
        want.append(base + dt.timedelta(microseconds=day * 86_400_000_000 + steps * w))
    assert got == want
