"""Streaming jobs: reference SQL, restart from the checkpoint, replay and the continuity gate."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.oracle import assert_same_rows, duck
from tickweave.plans import reference_sql, streams
from tickweave.streaming import klines as S


@pytest.mark.parametrize(
    "name, job", [("stream_closed_bars", streams.stream_closed_bars), ("live_bar_stream", streams.live_bar_stream)]
)
@pytest.mark.parametrize("which", ["data_root", "odd_root"])
def test_matches_reference_sql(spark, request, which, name, job):
    root = request.getfixturevalue(which)
    actual = job(spark, root).toPandas()
    expected = duck(root, reference_sql(name))
    assert_same_rows(actual, expected)


def _message(symbol, open_ms, closed=True, wrapped=True, v="5"):
    # Kline messages made up for the test.
    data = {
        "E": open_ms + 60_005,
        "k": {"t": open_ms, "T": open_ms + 59_999, "s": symbol, "i": "1m", "o": "1", "c": "2", "h": "3", "l": "0.5",
              "v": v, "q": "10", "V": "2", "Q": "4", "n": 7, "x": closed},
    }
    return json.dumps({"stream": symbol.lower() + "@kline_1m", "data": data} if wrapped else data)


def _land(spark, folder, name, payloads, start=0):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "msg_offset": pa.array([start + i for i in range(len(payloads))], pa.int64()),
            "received_at": pa.array([dt.datetime(2025, 1, 1)] * len(payloads), pa.timestamp("us", tz="UTC")),
            "payload": pa.array(payloads, pa.string()),
        }
    )
    pq.write_table(table, f"{folder}/{name}")


def test_parse_tells_case_apart_and_drops_malformed(spark):
    t0 = 1_704_067_200_000
    rows = [(1, dt.datetime(2025, 1, 1), _message("AUSDT", t0, v="5")), (2, dt.datetime(2025, 1, 1), '{"k": {"t": 1'),
            (3, dt.datetime(2025, 1, 1), _message("AUSDT", t0 + 60_000, wrapped=False)),
            (4, dt.datetime(2025, 1, 1), _message("AUSDT", t0 + 120_000, closed=False))]
    df = spark.createDataFrame(rows, "msg_offset long, received_at timestamp, payload string")
    parsed = S.parse_messages(df)
    assert parsed.where(~parsed.valid).count() == 1
    bars = S.closed_bars(parsed).orderBy("open_time").collect()
    assert len(bars) == 2
    assert bars[0].volume == 5.0 and bars[0].taker_buy_volume == 2.0
    assert bars[0].quote_volume == 10.0 and bars[0].taker_buy_quote_volume == 4.0
    assert bars[0].close_time == dt.datetime(2024, 1, 1, 0, 0, 59, 999000)


def test_restart_resumes_without_loss_or_double_rows(spark, tmp_path):
    t0 = 1_704_067_200_000
    landed = str(tmp_path / "landed")
    store = str(tmp_path / "store")
    _land(spark, landed, "kline_messages_1.parquet", [_message("AUSDT", t0 + i * 60_000) for i in range(3)])
    first = streams.stream_closed_bars(spark, landed, store=store)
    assert first.count() == 3
    _land(spark, landed, "kline_messages_2.parquet", [_message("AUSDT", t0 + i * 60_000) for i in range(2, 5)], 10)
    second = streams.stream_closed_bars(spark, landed, store=store)
    assert second.count() == 5
    assert second.select("open_time").distinct().count() == 5


@pytest.mark.parametrize("job", [streams.stream_closed_bars, streams.live_bar_stream])
def test_messages_may_lie_in_a_folder_of_files(spark, data_root, tmp_path, job):
    landed = tmp_path / "landed"
    landed.mkdir()
    (landed / "crypto_bars.parquet").symlink_to(f"{data_root}/crypto_bars.parquet")
    messages = spark.read.parquet(f"{data_root}/kline_messages.parquet")
    messages.repartition(3).write.parquet(str(landed / "kline_messages.parquet"))
    expected = job(spark, data_root).toPandas()
    assert len(expected)
    assert_same_rows(job(spark, str(landed)).toPandas(), expected)


def test_replayed_batch_leaves_same_table(spark, tmp_path):
    t0 = 1_704_067_200_000
    rows = [(i, dt.datetime(2025, 1, 1), _message("AUSDT", t0 + i * 60_000)) for i in range(4)]
    batch = spark.createDataFrame(rows, "msg_offset long, received_at timestamp, payload string")
    sink = S.closed_bar_sink(spark, str(tmp_path / "bars"), str(tmp_path / "metrics"))
    sink(batch, 0)
    once = spark.read.parquet(str(tmp_path / "bars")).toPandas()
    sink(batch, 0)
    twice = spark.read.parquet(str(tmp_path / "bars")).toPandas()
    assert_same_rows(twice[once.columns.tolist()], once)


def test_gate_worked_case(spark):
    h = 3_600_000
    base = 1_704_067_200_000
    stored_close = base + h - 1
    opens = {"A": [1, 2], "B": [1, 3], "C": [2]}
    rows = []
    for pair, hours in opens.items():
        for k in hours:
            rows.append((pair, "1h", dt.datetime.fromtimestamp((base + k * h) / 1000, dt.UTC).replace(tzinfo=None)))
    rows.append(("D", "1h", dt.datetime(2024, 1, 1, 1)))
    bars = spark.createDataFrame(rows, "pair string, interval string, open_time timestamp")
    last = spark.createDataFrame(
        [(p, "1h", stored_close) for p in "ABC"], "symbol string, interval string, last_close_ms long"
    )
    decision = {r.pair: r.accepted for r in S.continuity_gate(bars, last).select("pair", "accepted").distinct().collect()}
    assert decision == {"A": True, "B": False, "C": False, "D": False}


def test_gated_batch_replay_and_malformed_count(spark, tmp_path):
    import pyspark.sql.functions as F

    t0 = 1_704_067_200_000
    stored = spark.createDataFrame(
        [("AUSDT", "1m", dt.datetime(2024, 1, 1, 0, 0) - dt.timedelta(minutes=1), dt.datetime(2023, 12, 31, 23, 59, 59, 999000),
          1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1)],
        "symbol string, interval string, open_time timestamp, close_time timestamp, open double, close double, "
        "high double, low double, volume double, quote_volume double, taker_buy_volume double, "
        "taker_buy_quote_volume double, count long",
    )
    table = str(tmp_path / "bars")
    S.seed_bar_table(stored, table)
    rows = [(i, dt.datetime(2025, 1, 1), _message("AUSDT", t0 + i * 60_000)) for i in range(3)]
    rows += [(9, dt.datetime(2025, 1, 1), "not json"), (10, dt.datetime(2025, 1, 1), _message("BUSDT", t0))]
    batch = spark.createDataFrame(rows, "msg_offset long, received_at timestamp, payload string")
    sink = S.gated_sink(spark, table, str(tmp_path / "quarantine"))
    sink(batch, 0)
    once = spark.read.parquet(table).toPandas()
    sink(batch, 0)
    twice = spark.read.parquet(table).toPandas()
    assert_same_rows(twice[once.columns.tolist()], once)
    assert len(once) == 4
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert [r.pair for r in quarantined.select("pair").distinct().collect()] == ["BUSDT"]

    closed = S.closed_bar_sink(spark, str(tmp_path / "closed"), str(tmp_path / "metrics"))
    closed(batch, 3)
    m = spark.read.parquet(str(tmp_path / "metrics")).where(F.col("batch_id") == 3).first()
    assert m.messages == 5 and m.malformed == 1


def test_gate_carries_accepted_bars_into_the_next_batch(spark, tmp_path):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    t0 = 1_738_368_000_000
    landed = str(tmp_path / "landed")
    os.makedirs(landed)
    # Stored one-minute history made up for the test: the pair's last bar closes just before t0.
    bars = pa.table({
        "symbol": ["AUSDT"], "interval": ["1m"], "market": ["um"], "open_time": [t0 - 60_000],
        "open": [1.0], "high": [1.0], "low": [1.0], "close": [1.0], "volume": [1.0], "close_time": [t0 - 1],
        "quote_volume": [1.0], "count": [1], "taker_buy_volume": [1.0], "taker_buy_quote_volume": [1.0],
        "ignore": [0.0], "ingested_at": pa.array([dt.datetime(2025, 2, 1)], pa.timestamp("us", tz="UTC")),
    })
    pq.write_table(bars, f"{landed}/crypto_bars.parquet")
    _land(spark, landed, "kline_messages_1.parquet", [_message("AUSDT", t0 + i * 60_000) for i in range(3)])
    _land(spark, landed, "kline_messages_2.parquet", [_message("AUSDT", t0 + i * 60_000) for i in range(3, 6)], 10)
    # The file source takes files in landing (modification time) order; make that order explicit.
    os.utime(f"{landed}/kline_messages_1.parquet", (1_700_000_000, 1_700_000_000))
    os.utime(f"{landed}/kline_messages_2.parquet", (1_700_000_100, 1_700_000_100))
    out = streams.live_bar_stream(spark, landed, store=str(tmp_path / "store"), max_files_per_trigger=1)
    assert out.count() == 6
