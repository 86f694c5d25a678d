"""Recommendations against the games that players took up later."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from datasets import data_dir
from pyspark.sql import functions as F

from wager_analytics.operators.recommend import game_recommendations
from wager_analytics.sources.tables import open_tables

CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def hits(bets, games, got, n=10):
    """Games taken up later that the recommendations and a plain list of favourites have."""
    before, later = {}, {}
    counts, seen = Counter(), set()
    for bet, player, game, at in bets:
        if bet in seen:
            continue
        seen.add(bet)
        (before if at < CUTOFF.replace(tzinfo=None) else later).setdefault(player, set()).add(game)
        counts[game] += at < CUTOFF.replace(tzinfo=None)
    active = sorted((g for g, status in games if status == "active"), key=lambda g: (-counts[g], g))
    own: dict = {}
    for r in got:
        own.setdefault(r.player_id, []).append(r)
    before.pop(None, None)
    assert set(own) == set(before)
    found = plain = 0
    for player, played in before.items():
        rows = sorted(own[player], key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, min(n, len(set(active) - played)) + 1))
        assert not {r.game_id for r in rows} & played and {r.game_id for r in rows} <= set(active)
        assert len({r.game_id for r in rows}) == len(rows) and all(a.score >= b.score for a, b in zip(rows, rows[1:]))
        new = later.get(player, set()) - played
        found += len(new & {r.game_id for r in rows})
        plain += len(new & set([g for g in active if g not in played][:n]))
    return found, plain


def test_given_bets_reach_nine_tenths_of_the_plain_list(spark):
    t = open_tables(spark, data_dir("sf0.01"))
    got = game_recommendations(t.bets, t.games, CUTOFF).collect()
    bets = [tuple(r) for r in t.bets.select("bet_id", "player_id", "game_id", "bet_timestamp").collect()]
    found, plain = hits(bets, [(r.game_id, r.status) for r in t.games.collect()], got)
    assert found >= 0.9 * plain and plain > 0


def test_tastes_are_learned(spark):
    # Made-up players who only like one of four kinds of games.
    rng = random.Random(1)
    games = [(f"G{i:03}", "closed" if i % 25 == 7 else "active") for i in range(100)]
    rows = []
    for player in range(300):
        liked = [g for g, _ in games[player % 4 :: 4]]
        for day in sorted(rng.sample(range(150), 14)):
            rows.append((f"B{len(rows)}", f"P{player}", rng.choice(liked), dt.datetime(2026, 2, 1) + dt.timedelta(days=day)))
    rows += [("X", "P0", "G900", dt.datetime(2026, 2, 1)), ("Y", None, "G001", dt.datetime(2026, 2, 1)), rows[0]]
    bets = spark.createDataFrame(rows, "bet_id string, player_id string, game_id string, bet_timestamp timestamp")
    got = game_recommendations(bets, spark.createDataFrame(games, "game_id string, status string"), CUTOFF).collect()
    found, plain = hits(rows, games, got)
    assert found > 1.5 * plain
    assert game_recommendations(bets.where(F.lit(False)), spark.createDataFrame(games, "game_id string, status string"), CUTOFF).count() == 0
