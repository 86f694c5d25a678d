"""Roll-ups and integrity checks against SQL, and planted faults on small tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from compare import assert_same
from datasets import duck_connect
from wager_analytics.operators import quality as Q
from wager_analytics.schemas import BETS, TRANSACTIONS
from wager_analytics.sources.tables import open_tables

CASES = [
    (lambda t: Q.session_rollup(t.sessions, t.bets), Q.SESSION_ROLLUP_SQL, "session_rollup"),
    (lambda t: Q.game_rollup(t.games, t.bets), Q.GAME_ROLLUP_SQL, "game_rollup"),
    (lambda t: Q.player_rollup(t.players, t.bets, t.transactions), Q.PLAYER_ROLLUP_SQL, "player_rollup"),
    (lambda t: Q.check_references(t.entity_tables()), Q.CHECK_REFERENCES_SQL, "check_references"),
    (lambda t: Q.check_bet_limits(t.bets, t.games), Q.CHECK_BET_LIMITS_SQL, "check_bet_limits"),
    (lambda t: Q.check_ledger(t.transactions), Q.CHECK_LEDGER_SQL, "check_ledger"),
    (lambda t: Q.check_payouts(t.bets), Q.CHECK_PAYOUTS_SQL, "check_payouts"),
    (lambda t: Q.check_currency(t.players, t.bets, t.transactions), Q.CHECK_CURRENCY_SQL, "check_currency"),
    (lambda t: Q.check_timestamps(t.bets, t.sessions), Q.CHECK_TIMESTAMPS_SQL, "check_timestamps"),
    (lambda t: Q.check_fields(t.entity_tables()), Q.CHECK_FIELDS_SQL, "check_fields"),
    (lambda t: Q.check_domains(t.entity_tables()), Q.CHECK_DOMAINS_SQL, "check_domains"),
    (lambda t: Q.session_total_mismatches(t.sessions, t.bets), Q.SESSION_TOTAL_MISMATCHES_SQL, "session_total_mismatches"),
]


@pytest.mark.parametrize("run,sql", [c[:2] for c in CASES], ids=[c[2] for c in CASES])
def test_check_matches_sql(spark, root, run, sql):
    t = open_tables(spark, root)
    assert_same(run(t), duck_connect(root), sql)


def test_fields_and_domains_brute_force(spark, root):
    """Recompute both checks row by row in plain Python over the collected tables."""
    from wager_analytics.schemas import DOMAINS, entity

    t = open_tables(spark, root)
    tables = t.entity_tables()
    want_fields, want_domains = set(), set()
    for table, required in Q.REQUIRED_COLUMNS.items():
        rows = [r.asDict() for r in tables[table].collect()]
        key = entity(table).key
        seen = {}
        for r in rows:
            for c in required:
                if r[c] is None:
                    want_fields.add((table, r[key], f"missing_{c}"))
            if table in ("bets",) and r["bet_amount"] is not None and r["bet_amount"] <= 0:
                want_fields.add((table, r[key], "non_positive_amount"))
            if table == "wallet_transactions" and r["amount"] is not None and r["amount"] <= 0:
                want_fields.add((table, r[key], "non_positive_amount"))
            if table == "games" and None not in (r["max_bet"], r["min_bet"]) and r["max_bet"] <= r["min_bet"]:
                want_fields.add((table, r[key], "bad_limits"))
            if table == "game_sessions" and None not in (r["games_played"], r["total_bets"]) and r["games_played"] > r["total_bets"]:
                want_fields.add((table, r[key], "games_over_bets"))
            if r[key] is not None:
                k = (r[key], r["updated_at"]) if table == "wallet_transactions" else r[key]
                seen[k] = seen.get(k, 0) + 1
        for k, n in seen.items():
            if n > 1:
                want_fields.add((table, k[0] if isinstance(k, tuple) else k, "duplicate_key"))
        for column, allowed in DOMAINS.get(table, {}).items():
            for r in rows:
                if r[column] is not None and r[column] not in allowed:
                    want_domains.add((table, r[key], column, r[column]))
    got_fields = {tuple(r) for r in Q.check_fields(tables).collect()}
    got_domains = {tuple(r) for r in Q.check_domains(tables).collect()}
    assert got_fields == want_fields
    assert got_domains == want_domains


def _df(spark, ent, records):
    return spark.createDataFrame([{f: r.get(f) for f in ent.columns} for r in records], ent.schema)


def test_ledger_example_passes_and_faults_are_found(spark):
    t0 = dt.datetime(2026, 1, 1)
    base = {"player_id": "P1", "status": "completed", "fee": D(0), "updated_at": t0}
    good = [
        base | {"transaction_id": "T1", "transaction_type": "deposit", "amount": D("500.00"), "balance_before": D("100.00"), "balance_after": D("600.00"), "transaction_timestamp": t0},
        base | {"transaction_id": "T2", "transaction_type": "withdrawal", "amount": D("200.00"), "balance_before": D("600.00"), "balance_after": D("400.00"), "transaction_timestamp": t0 + dt.timedelta(hours=1)},
    ]
    assert Q.check_ledger(_df(spark, TRANSACTIONS, good)).count() == 0
    bad = good + [
        base | {"transaction_id": "T3", "transaction_type": "bonus", "amount": D("10.00"), "balance_before": D("390.00"), "balance_after": D("401.00"), "transaction_timestamp": t0 + dt.timedelta(hours=2), "net_amount": D("9.99")},
    ]
    got = {(r.id, r.rule) for r in Q.check_ledger(_df(spark, TRANSACTIONS, bad)).collect()}
    assert got == {("T3", "balance_mismatch"), ("T3", "chain_break"), ("T3", "net_mismatch")}


def test_rollup_examples(spark):
    bets = _df(
        spark,
        BETS,
        [
            {"bet_id": f"B{i}", "session_id": "S1", "game_id": "G1", "bet_amount": D(10), "payout_amount": D(20) if i % 2 else D(0)}
            for i in range(10)
        ]
        + [{"bet_id": "B1", "session_id": "S1", "game_id": "G1", "bet_amount": D(10), "payout_amount": D(20)}],
    )
    sessions = spark.createDataFrame([("S1",), ("S2",)], "session_id string")
    got = {r.session_id: tuple(r)[1:] for r in Q.session_rollup(sessions, bets).collect()}
    assert got["S1"] == (10, D("100.00"), D("100.00"), D("0.00"))
    assert got["S2"] == (0, D("0.00"), D("0.00"), D("0.00"))


def test_session_total_mismatches_flags_only_differences(spark, root):
    t = open_tables(spark, root)
    out = Q.session_total_mismatches(t.sessions, t.bets)
    recomputed = {r.session_id: r for r in Q.session_rollup(t.sessions, t.bets).collect()}
    stored = {r.session_id: r for r in t.sessions.collect()}
    want = set()
    for sid, s in stored.items():
        if s.session_status == "active":
            continue
        r = recomputed[sid]
        for f in ("total_bets", "total_wagered", "total_won"):
            if D(getattr(s, f)) != D(getattr(r, f)):
                want.add((sid, f))
    assert {(r.session_id, r.field) for r in out.collect()} == want
