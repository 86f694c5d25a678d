"""Loading whole landing folders, their field profile, and the nightly restatement of days."""

from __future__ import annotations

import datetime as dt
import json
import os

from compare import assert_same
from datasets import duck_connect
from pyspark.sql import functions as F

from wager_analytics.schemas import entity
from wager_analytics.sources import restate
from wager_analytics.sources.tables import open_tables
from wager_analytics.plans import storage

KEYS = {"players": "player_id", "sessions": "session_id", "bets": "bet_id", "transactions": "transaction_id", "events": "event_id"}


def test_restated_days_match_sql_and_stay(spark, root, tmp_path):
    con = duck_connect(root)
    assert_same(storage.restate_late_days(spark, root, target=str(tmp_path)), con, restate.RESTATE_LATE_DAYS_SQL)
    rows = spark.read.parquet(str(tmp_path / "bets")).count()
    files = {os.path.join(d, f) for d, _, names in os.walk(tmp_path) for f in names if f.endswith(".parquet")}
    assert_same(storage.restate_late_days(spark, root, target=str(tmp_path)), con, restate.RESTATE_LATE_DAYS_SQL)
    assert spark.read.parquet(str(tmp_path / "bets")).count() == rows
    after = {os.path.join(d, f) for d, _, names in os.walk(tmp_path) for f in names if f.endswith(".parquet")}
    assert files <= after


def test_days_without_new_bets_are_left_alone(spark, small_root, tmp_path):
    bets = open_tables(spark, small_root).bets
    storage.restate_late_days(spark, small_root, target=str(tmp_path))
    folders = {p.name.removeprefix("bet_date="): len(list(p.glob("*.parquet"))) for p in (tmp_path / "bets").glob("bet_date=*")}
    late = bets.where(F.col("created_at") >= "2026-06-15").select(F.to_date("bet_timestamp").cast("string").alias("d")).distinct()
    gained = {r.d for r in late.collect()}
    assert gained and all(n == 1 for day, n in folders.items() if day not in gained)
