"""Message decoding against a plain-Python reading, and stream queries replayed from
files in several micro-batches, stopped and restarted, against batch answers."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile
from collections import defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from wager_analytics.schemas import EVENTS
from wager_analytics.sources.tables import open_tables
from wager_analytics.streaming import queries as Q
from wager_analytics.streaming.batch_log import BatchLog
from wager_analytics.streaming.enrich import catalog_game_id
from wager_analytics.streaming.io import  read_topics


def route_py(topic):
    for part, route in (("bet", "BET"), ("transaction", "TRANSACTION"), ("activity", "ACTIVITY")):
        if part in topic:
            return route
    return "UNKNOWN"


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def test_catalog_game_id():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([("G000007",), ("G0007",), ("G123456",), ("X1",), (None,)], "g string")
    assert [r[0] for r in df.select(catalog_game_id(F.col("g"))).collect()] == ["G0007", "G0007", "G123456", "X1", None]


# ----------------------------------------------------------------- replayed streams


def split_messages(spark, root, parts: int = 4) -> tuple[str, list[str]]:
    """Copy the stored messages into ``parts`` files in arrival (broker time) order,
    as a broker would deliver them over time."""
    from pyspark.sql import Window

    src = open_tables(spark, root).messages
    src = src.withColumn("_chunk", F.ntile(parts).over(Window.orderBy("timestamp", "topic", "partition", "offset")))
    staging = tempfile.mkdtemp(prefix="msgs-")
    paths = []
    for i in range(parts):
        p = os.path.join(staging, f"chunk{i}")
        src.where(F.col("_chunk") == i + 1).drop("_chunk").coalesce(1).write.parquet(p)
        paths.append(p)
    return staging, paths


def replay(spark, paths, start, stop_after_files: int):
    """Feed files into a fresh source folder; run once on the first files, then
    restart on the same checkpoint after the rest arrive."""
    feed = tempfile.mkdtemp(prefix="feed-")
    for i, p in enumerate(paths[:stop_after_files]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(feed, f"m{i}.parquet"))
    stream = read_topics(spark, feed, max_files_per_trigger=1)
    Q.run_until_idle(start(stream))
    for i, p in enumerate(paths[stop_after_files:], start=stop_after_files):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(feed, f"m{i}.parquet"))
    stream = read_topics(spark, feed, max_files_per_trigger=1)
    Q.run_until_idle(start(stream))


@pytest.fixture(scope="module")
def chunks(spark, small_root):
    return split_messages(spark, small_root)


def test_topic_counts_continue_after_restart(spark, small_root, chunks):
    base = tempfile.mkdtemp(prefix="counts-")
    replay(spark, chunks[1], lambda s: Q.start_topic_counts(s, f"{base}/out", f"{base}/cp"), 1)
    msgs = open_tables(spark, small_root).messages
    expect = {r.topic: r["count"] for r in msgs.groupBy("topic").count().collect()}
    expect[None] = msgs.count()
    assert {r.topic: r.messages for r in Q.topic_counts(spark, f"{base}/out").collect()} == expect


def _ts(text):
    if not isinstance(text, str):
        return None
    try:
        return dt.datetime.fromisoformat(text).replace(tzinfo=None)
    except ValueError:
        return None


def _dec(v, places):
    try:
        return D(str(v)).quantize(D(1).scaleb(-places)) if v is not None and not isinstance(v, bool) else None
    except Exception:
        return None


def _decimal_text(v):
    import re

    if v is None or isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    return bool(re.match(r"^[+-]?[0-9]+(\.[0-9]+)?$", str(v).strip()))


def _dated_bet(offset, day, **data):
    data = {"bet_id": f"b{offset}", "player_id": "p", "bet_amount": "1.00", "bet_status": "won", "game_id": "g", "bet_timestamp": f"{day}T10:00:00"} | data
    return None, json.dumps({"data": data}).encode(), "gambling-bets", 0, offset, dt.datetime(2026, 1, 1), 0


def _events(spark, root):
    rows = open_tables(spark, root).events.collect()
    uniq = {}
    for r in rows:
        uniq.setdefault(r.event_id, r)
    return list(uniq.values())


def _event_stream(spark, root):
    return spark.readStream.schema(EVENTS.schema).option("pathGlobFilter", "activity_events.parquet").parquet(root)


def test_burst_alerts_brute_force(spark, small_root):
    base = tempfile.mkdtemp(prefix="burst-")
    Q.run_until_idle(Q.start_burst_counts(_event_stream(spark, small_root), f"{base}/out", f"{base}/cp"))
    times = defaultdict(list)
    for e in _events(spark, small_root):
        if e.event_type == "failed_login" and e.player_id is not None:
            times[e.player_id].append(e.event_timestamp)
    want = {}
    for p, ts in times.items():
        starts = set()
        for t in ts:
            m = t.replace(second=0, microsecond=0)
            for k in range(5):
                starts.add(m - dt.timedelta(minutes=k))
        for s in starts:
            n = sum(1 for t in ts if s <= t < s + dt.timedelta(minutes=5))
            if n >= 5:
                want[(p, s)] = n
    out = Q.burst_alerts(spark, f"{base}/out")
    got = {(r.player_id, r.window_start): r.events for r in out.collect()}
    assert got == want


@pytest.mark.parametrize("batches", [1, 6])
def test_runs_dont_depend_on_batches(spark, root, batches, tmp_path):
    feed = str(tmp_path / "feed")
    shuffled = open_tables(spark, root).events.repartition(batches, F.rand(3))
    half = F.spark_partition_id() < batches // 2
    for part in (shuffled.where(half), shuffled.where(~half)):  # the query stops in between
        part.write.mode("append").parquet(feed)
        stream = spark.readStream.schema(EVENTS.schema).option("maxFilesPerTrigger", 1).parquet(feed)
        Q.run_until_idle(Q.start_sessionize(stream, str(tmp_path / "out"), str(tmp_path / "cp")))
    times = defaultdict(list)
    for e in _events(spark, root):
        if e.player_id is not None:
            times[e.player_id].append(e.event_timestamp)
    want = set()
    gap = dt.timedelta(minutes=30)
    for p, ts in times.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if t - prev >= gap:
                want.add((p, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.add((p, start, prev, n))
    got = {tuple(r) for r in Q.activity_runs(spark, str(tmp_path / "out")).collect()}
    assert got == want


def test_bounded_consumer_takes_exactly_n(spark, small_root):
    base = tempfile.mkdtemp(prefix="bounded-")
    stream = read_topics(spark, small_root, glob="stream_messages.parquet")
    Q.run_until_idle(Q.start_bounded(stream, f"{base}/out", f"{base}/cp", max_messages=50))
    out = spark.read.parquet(f"{base}/out")
    assert out.count() == 50
    assert out.select("topic", "partition", "offset").distinct().count() == 50


def test_progress_rates_report_each_batch(spark, small_root, chunks):
    base = tempfile.mkdtemp(prefix="rates-")
    feed = tempfile.mkdtemp(prefix="feed-")
    for i, p in enumerate(chunks[1]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(feed, f"m{i}.parquet"))
    stream = read_topics(spark, feed, max_files_per_trigger=1)
    q = Q.run_until_idle(Q.start_topic_counts(stream, f"{base}/out", f"{base}/cp"))
    rates = Q.progress_rates(q)
    assert sum(r["input_rows"] for r in rates) == open_tables(spark, small_root).messages.count()
    assert len([r for r in rates if r["input_rows"]]) == len(chunks[1])


def _bet_message(offset: int, bet_id: str, ts: dt.datetime, amount: str) -> tuple:
    # Made-up bet messages for a replay.
    data = {"bet_id": bet_id, "player_id": "P1", "bet_amount": amount, "bet_status": "lost", "game_id": "G000001", "payout_amount": "0.0000", "bet_timestamp": ts.isoformat()}
    value = json.dumps({"event_type": "bet", "timestamp": ts.isoformat(), "data": data}).encode()
    return (bet_id.encode(), value, "gambling-bets", 0, offset, ts, 0)


def hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def test_a_batch_that_runs_again_counts_once(spark, tmp_path):
    log = BatchLog(str(tmp_path / "log"), "n long")
    assert log.read(spark).count() == 0
    for batch_id, rows in ((0, 3), (1, 5), (1, 4)):
        log.write(spark.range(rows).toDF("n"), batch_id)
    assert {r.batch_id: r["count"] for r in log.read(spark).groupBy("batch_id").count().collect()} == {0: 3, 1: 4}
