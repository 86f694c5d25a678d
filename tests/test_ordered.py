"""The bucketed per-key computations equal plain per-key windows, including for a
key that holds most rows, spans many days and has gaps and ties."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import Window
from pyspark.sql import functions as F

from wager_analytics.operators import ordered as O


def _rows(spark):
    # Made-up activity: one key with most rows over 40 days (with idle days and equal
    # times), plus a few light keys.
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(3000):
        key = "hot" if i % 10 else f"k{i % 7}"
        day = rnd.choice([d for d in range(40) if d % 9 != 3])
        ts = t0 + dt.timedelta(days=day, seconds=rnd.randrange(0, 86400, 600))
        rows.append((f"r{i:05d}", key, ts, D(rnd.randrange(1, 100000)) / 100))
    return spark.createDataFrame(rows, "id string, key string, ts timestamp, v decimal(18,2)")


def test_lookback_matches_window(spark):
    df = _rows(spark)
    w = Window.partitionBy("key").orderBy("ts", "id").rowsBetween(-20, -1)
    want = {r.id: (r.n, r.s) for r in df.select("id", F.count(F.lit(1)).over(w).alias("n"), F.sum("v").over(w).alias("s")).collect()}
    got = {r.id: (r.history, r.history_sum) for r in O.lookback_stats(df, "key", ["ts", "id"], "v", 20).collect()}
    assert got == want


def test_previous_and_earlier_max_match_windows(spark):
    df = _rows(spark)
    w = Window.partitionBy("key").orderBy("ts", "id")
    want_prev = {r.id: r.p for r in df.select("id", F.lag("v").over(w).alias("p")).collect()}
    got_prev = {r.id: r.p for r in O.previous_value(df, "key", ["ts", "id"], "v", "p").collect()}
    assert got_prev == want_prev
    wm = w.rowsBetween(Window.unboundedPreceding, -1)
    want_max = {r.id: r.m for r in df.select("id", F.max("v").over(wm).alias("m")).collect()}
    got_max = {r.id: r.m for r in O.earlier_max(df, "key", ["ts", "id"], "v", "m").collect()}
    assert got_max == want_max


def test_hot_key_spreads_over_buckets(spark):
    df = _rows(spark)
    plan = O.lookback_stats(df, "key", ["ts", "id"], "v", 20)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(key#" in plan and "_bk" in plan


def _exchanged_types(df):
    """Types of all columns that the plan of ``df`` shuffles."""
    types, nodes = [], [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            types += [node.output().apply(i).dataType().simpleString() for i in range(node.output().size())]
    return types


def test_only_values_are_carried_between_days(spark):
    types = _exchanged_types(O.lookback_stats(_rows(spark), "key", ["ts", "id"], "v", 20))
    assert "array<decimal(18,2)>" in types
    assert not any("struct" in t for t in types)


def test_lookback_with_null_values_and_keys(spark):
    # Made-up rows on three days: a null value counts as a row, and rows without a key see only their own day.
    days = [dt.datetime(2026, 1, d) for d in (1, 1, 3, 4)]
    values = [D("1.00"), None, D("4.00"), D("8.00")]
    rows = [(f"{key}{i}", key, ts, v) for key in ("a", None) for i, (ts, v) in enumerate(zip(days, values))]
    df = spark.createDataFrame(rows, "id string, key string, ts timestamp, v decimal(18,2)")
    got = {r.id: (r.history, r.history_sum) for r in O.lookback_stats(df, "key", ["ts", "id"], "v", 2).collect()}
    assert [got[f"a{i}"] for i in range(4)] == [(0, None), (1, D("1.00")), (2, D("1.00")), (2, D("4.00"))]
    assert [got[f"None{i}"] for i in range(4)] == [(0, None), (1, D("1.00")), (0, None), (0, None)]
