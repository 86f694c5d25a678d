"""Property: a bet written in wire form and read back with the declared schema is the
same bet."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import norm_rows
from wager_analytics.schemas import BETS
from wager_analytics.sources.jsonl import read_jsonl, write_jsonl

text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
money = st.one_of(st.none(), st.decimals(min_value=D("-99999999.99"), max_value=D("99999999.99"), places=2))
payout = st.one_of(st.none(), st.decimals(min_value=D("-9999999.9999"), max_value=D("9999999.9999"), places=4))
multiplier = st.one_of(st.none(), st.decimals(min_value=D("0"), max_value=D("999999.999999"), places=6))
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)))
payload = st.one_of(st.none(), st.just('{"result": "win", "symbols": ["a", "b"], "win_line": 3}'), st.just("not json"))


@st.composite
def bets(draw):
    # Made-up bets with odd values in every column.
    n = draw(st.integers(1, 8))
    rows = []
    for i in range(n):
        rows.append(
            {
                "bet_id": f"B{i}",
                "player_id": draw(text),
                "game_id": draw(text),
                "session_id": draw(text),
                "bet_amount": draw(money),
                "currency": draw(text),
                "bet_type": draw(text),
                "bet_status": draw(text),
                "payout_amount": draw(payout),
                "win_multiplier": draw(multiplier),
                "bet_details": draw(payload),
                "is_jackpot": draw(st.one_of(st.none(), st.booleans())),
                "jackpot_amount": draw(money),
                "bonus_used": draw(text),
                "bet_timestamp": draw(times),
                "settled_timestamp": draw(times),
                "round_id": draw(text),
                "outcome": draw(payload),
                "created_at": draw(times),
            }
        )
    return rows


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(bets())
def test_wire_round_trip(spark, rows):
    df = spark.createDataFrame(rows, BETS.schema)
    path = os.path.join(tempfile.mkdtemp(prefix="wire-"), "bets")
    write_jsonl(df, path, "bets")
    back = read_jsonl(spark, path, "bets")
    plain = [c for c in BETS.columns if c not in ("bet_details", "outcome")]
    assert sorted(norm_rows(back.select(*plain).collect()), key=repr) == sorted(norm_rows(df.select(*plain).collect()), key=repr)
    got = {r.bet_id: (r.bet_details, r.outcome) for r in back.collect()}
    for r in rows:
        for col, value in zip(("bet_details", "outcome"), got[r["bet_id"]]):
            want = r[col]
            if want is None or want == "not json":
                assert value == want
            else:
                assert json.loads(value) == json.loads(want)
