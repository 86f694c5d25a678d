"""The withdrawal check against a plain reading of all messages, however they arrive."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import shutil
from decimal import Decimal as D

import pytest

from wager_analytics.sources.tables import open_tables
from wager_analytics.streaming.io import MESSAGE_SCHEMA, read_topics
from wager_analytics.streaming.play_check import start_play_check, withdrawal_play
from wager_analytics.streaming.queries import run_until_idle

T0 = dt.datetime(2026, 3, 10, 12, 0)


def message(topic: str, minutes: int, **data) -> dict:
    # Made-up payments and bets.
    time = "bet_timestamp" if topic == "gambling-bets" else "transaction_timestamp"
    at = (T0 + dt.timedelta(minutes=minutes)).isoformat()
    return {"topic": topic, "value": {"event_type": "x", "timestamp": at, "data": {**data, time: at}}}


def bet(number, player, minutes, amount):
    return message("gambling-bets", minutes, bet_id=f"B{number}", player_id=player, bet_amount=amount, bet_status="lost", game_id="G1")


def payment(number, player, minutes, amount, kind, status="completed"):
    return message("gambling-transactions", minutes, transaction_id=f"T{number}", player_id=player, transaction_type=kind, amount=amount, status=status)


def made_up(seed: int) -> list[dict]:
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        player, minutes = rng.choice(["P1", "P1", "P2", "P3"]), rng.choice([0, 30, 60, 61, rng.randint(0, 6000)])
        amount = rng.choice(["1.00", "2.50", "0.07", "12,50", None])
        kind = rng.choice(["deposit", "withdrawal", "bonus"])
        rows.append(bet(i, player, minutes, amount) if i % 2 else payment(i, player, minutes, amount, kind, rng.choice(["completed", "pending"])))
    rows += [payment(900, None, 5, "1.00", "withdrawal")]
    return rows + rng.sample(rows, 60)  # delivered again


def expected(rows: list[dict]) -> dict:
    seen, moves = set(), []
    for row in rows:
        data = row["value"]["data"]
        number = data.get("bet_id") or data.get("transaction_id")
        if data["player_id"] is None or number in seen:
            continue
        seen.add(number)
        staked = "bet_id" in data
        text = data["bet_amount" if staked else "amount"]
        amount = D(text) if text and "," not in text else None
        at = dt.datetime.fromisoformat(data["bet_timestamp" if staked else "transaction_timestamp"])
        kind = "bet" if staked else data["transaction_type"]
        moves.append((kind, data.get("status"), number, data["player_id"], at, amount))
    want = {}
    for kind, _, number, player, at, amount in moves:
        if kind != "withdrawal":
            continue
        before = [m for m in moves if m[3] == player and m[4] <= at]
        deposited = sum((m[5] or D(0) for m in before if m[0] == "deposit" and m[1] == "completed"), D(0))
        wagered = sum((m[5] or D(0) for m in before if m[0] == "bet"), D(0))
        want[number] = (player, at, amount, deposited, wagered, wagered < deposited)
    return want


@pytest.mark.parametrize("batches", [1, 6])
def test_any_order_and_restarts_give_the_same_rows(spark, tmp_path, batches):
    rows = made_up(batches)
    want = expected(rows)
    random.Random(batches).shuffle(rows)
    feed = tmp_path / "feed"
    feed.mkdir()
    for i in range(batches):
        part = [
            (None, json.dumps(r["value"]).encode(), r["topic"], 0, i * 1000 + j, T0, 0)
            for j, r in enumerate(rows[i::batches])
        ]
        out = tmp_path / f"part{i}"
        spark.createDataFrame(part, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(out))
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                shutil.copy(out / name, feed / f"{i}.parquet")
        if i in (1, batches - 1):  # the query stops after two files and goes on with the rest
            stream = read_topics(spark, str(feed), max_files_per_trigger=1)
            run_until_idle(start_play_check(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    got = {r.transaction_id: tuple(r)[1:] for r in withdrawal_play(spark, str(tmp_path / "out")).collect()}
    assert got == want and any(w[3] and w[4] for w in want.values())


def test_stored_messages(spark, root, tmp_path):
    """Withdrawals of the stored messages; every one appears once."""
    stream = read_topics(spark, root, glob="stream_messages.parquet")
    run_until_idle(start_play_check(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")))
    got = withdrawal_play(spark, str(tmp_path / "out")).collect()
    want = set()
    for m in open_tables(spark, root).messages.where("topic = 'gambling-transactions'").collect():
        try:
            data = json.loads(bytes(m.value))["data"]
        except (ValueError, KeyError, TypeError):
            continue
        if {"transaction_id", "player_id", "amount", "status"} <= data.keys() and data.get("transaction_type") == "withdrawal":
            if data["transaction_id"] is not None and data["player_id"] is not None:
                want.add(data["transaction_id"])
    assert sorted(r.transaction_id for r in got) == sorted(want)
