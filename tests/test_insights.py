"""Insights and risk signals against SQL, brute force and hand cases."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from datasets import duck_connect
from wager_analytics.operators import insights as I
from wager_analytics.operators import risk as K
from wager_analytics.sources.tables import open_tables

CASES = [
    ("churn_risk", lambda t: I.churn_risk(t.bets), I.CHURN_RISK_SQL),
    ("geographic_distribution", lambda t: I.geographic_distribution(t.players, t.bets), I.GEOGRAPHIC_DISTRIBUTION_SQL),
    ("rtp_validation", lambda t: I.rtp_validation(t.bets, t.games), I.RTP_VALIDATION_SQL),
    ("game_popularity_trends", lambda t: I.game_popularity_trends(t.bets), I.GAME_POPULARITY_TRENDS_SQL),
    ("provider_performance", lambda t: I.provider_performance(t.bets, t.games), I.PROVIDER_PERFORMANCE_SQL),
    ("revenue_rollup", lambda t: I.revenue_rollup(t.bets), I.REVENUE_ROLLUP_SQL),
    ("payment_method_analysis", lambda t: I.payment_method_analysis(t.transactions), I.PAYMENT_METHOD_ANALYSIS_SQL),
    ("retention_cohorts", lambda t: I.retention_cohorts(t.sessions), I.RETENTION_COHORTS_SQL),
    ("latest_transaction_state", lambda t: I.latest_transaction_state(t.transactions), I.LATEST_TRANSACTION_STATE_SQL),
    ("player_activity_summary", lambda t: I.player_activity_summary(t.players, t.sessions, t.bets, t.transactions, t.events), I.PLAYER_ACTIVITY_SUMMARY_SQL),
    ("unusual_bets", lambda t: K.unusual_bets(t.bets), K.UNUSUAL_BETS_SQL),
    ("multi_account_pairs", lambda t: K.multi_account_pairs(t.sessions), K.MULTI_ACCOUNT_PAIRS_SQL),
    ("transaction_alerts", lambda t: K.transaction_alerts(t.transactions), K.TRANSACTION_ALERTS_SQL),
    ("session_anomalies", lambda t: K.session_anomalies(t.sessions), K.SESSION_ANOMALIES_SQL),
]


@pytest.mark.parametrize("run,sql", [c[1:] for c in CASES], ids=[c[0] for c in CASES])
def test_insight_matches_sql(spark, root, run, sql):
    t = open_tables(spark, root)
    assert_same(run(t), duck_connect(root), sql)


def test_stake_quantiles_rank_error(spark, root):
    t = open_tables(spark, root)
    got = {r.game_type: r for r in I.stake_quantiles_by_game_type(t.bets, t.games).collect()}
    con = duck_connect(root)
    stakes = {}
    for gt, amount in con.execute(
        "SELECT g.game_type, b.bet_amount FROM (SELECT DISTINCT ON (bet_id) * FROM bets) b "
        "JOIN games g USING (game_id)"
    ).fetchall():
        stakes.setdefault(gt, []).append(amount)
    assert set(got) == set(stakes)
    for gt, values in stakes.items():
        values.sort()
        n = len(values)
        assert got[gt].bets == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[gt][col]
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (gt, col, v)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def _components_brute_force(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_shared_ip_groups_match_union_find(spark, root):
    t = open_tables(spark, root)
    pairs = [(r.player_a, r.player_b) for r in K.multi_account_pairs(t.sessions).collect()]
    got = {r.player_id: (r.group_id, r.group_size) for r in K.shared_ip_account_groups(t.sessions).collect()}
    assert got == _components_brute_force(pairs)


def test_connected_components_long_chain(spark):
    # A path graph is the slowest case for label propagation.
    n = 200
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n - 1)], "u string, v string")
    labels = {r.node: r.component for r in K.connected_components(edges).collect()}
    assert len(labels) == n and set(labels.values()) == {"n0000"}


def test_unusual_bet_hand_case(spark):
    from wager_analytics.schemas import BETS

    t0 = dt.datetime(2026, 1, 1)
    stakes = [D(10)] * 5 + [D(51), D(10), D(10)] + [D(49)]
    rows = [
        {f: None for f in BETS.columns}
        | {"bet_id": f"B{i:02d}", "player_id": "P1", "bet_amount": s, "bet_timestamp": t0 + dt.timedelta(minutes=i)}
        for i, s in enumerate(stakes)
    ]
    got = {r.bet_id: (r.baseline, r.history) for r in K.unusual_bets(spark.createDataFrame(rows, BETS.schema)).collect()}
    assert got == {"B05": (D("10.00"), 5)}


def test_payment_alerts_come_from_one_pass(spark):
    from wager_analytics.schemas import TRANSACTIONS

    # Made-up payments of known and unknown players: a repeated row, an older version, and rows without amount or time.
    t0 = dt.datetime(2026, 1, 1, 20)
    rows = []
    for p in ("P1", None):
        for i, kind, amount, hours in [(0, "deposit", 3000, 0), (1, "deposit", 2500, 6), (1, "deposit", 2500, 6), (2, "deposit", None, 7), (3, "withdrawal", 10, 29), (4, "withdrawal", 10, 32), (5, "deposit", 100, None), (6, "withdrawal", 10, None)]:
            at = None if hours is None else t0 + dt.timedelta(hours=hours)
            row = {"transaction_id": f"{p}-{i}", "player_id": p, "transaction_type": kind, "amount": None if amount is None else D(amount), "transaction_timestamp": at, "updated_at": t0, "status": "completed"}
            rows.append({f: None for f in TRANSACTIONS.columns} | row)
        rows.append(rows[-8] | {"amount": D(9000), "updated_at": t0 - dt.timedelta(days=1)})
    alerts = K.transaction_alerts(spark.createDataFrame(rows, TRANSACTIONS.schema))
    plan = alerts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(player_id") == 1
    assert plan.count("Sort [player_id") == 1
    got = sorted((r.transaction_id, r.alert, r.amount, r.window_total) for r in alerts.collect() if r.transaction_id[-1] != "2")
    total = D("5500.00")
    want = [(f"{p}-{i}", *rest) for p in ("P1", None) for i, *rest in [(1, "deposit_velocity", D("2500.00"), total), (3, "quick_withdrawal", D("10.00"), D("2500.00"))]]
    assert got == sorted(want, key=lambda r: r[0])
    assert [(r.amount, r.window_total) for r in alerts.collect() if r.transaction_id[-1] == "2"] == [(None, total)] * 2


def test_risk_profile_counts(spark, root):
    t = open_tables(spark, root)
    out = K.player_risk_flags(t.bets, t.transactions, t.sessions)
    ub = {}
    for r in K.unusual_bets(t.bets).collect():
        ub[r.player_id] = ub.get(r.player_id, 0) + 1
    rows = {r.player_id: r for r in out.collect()}
    for p, n in ub.items():
        assert rows[p].unusual_bets == n
    assert all(any(v for k, v in r.asDict().items() if k != "player_id") for r in rows.values())


def test_state_merge_in_steps_equals_one_merge(spark, root):
    import tempfile

    from compare import norm_rows
    from wager_analytics.sources.state import current_state, merge_latest_state

    t = open_tables(spark, root)
    tx = t.transactions
    base = tempfile.mkdtemp(prefix="state-")
    cut = tx.agg(F.expr("percentile_approx(unix_micros(updated_at), 0.5)").alias("m")).first().m
    merge_latest_state(spark, tx.where(F.unix_micros("updated_at") <= cut), base)
    stepped = merge_latest_state(spark, tx.where(F.unix_micros("updated_at") > cut), base)
    once = I.latest_transaction_state(tx)
    assert Counter(norm_rows(stepped.collect())) == Counter(norm_rows(once.select(*stepped.columns).collect()))
    assert Counter(norm_rows(current_state(spark, base).collect())) == Counter(norm_rows(stepped.collect()))
    ids = [r.transaction_id for r in stepped.select("transaction_id").collect()]
    assert len(ids) == len(set(ids))


def test_arrival_delays_exact_parts(spark, root):
    t = open_tables(spark, root)
    got = {(r.entity, r.event_date): r for r in I.arrival_delays(t.bets, t.events).collect()}
    con = duck_connect(root)
    for entity, table, key, ts in (("bets", "bets", "bet_id", "bet_timestamp"), ("activity_events", "activity_events", "event_id", "event_timestamp")):
        rows = con.execute(
            f"""SELECT CAST(timezone('UTC', {ts}) AS DATE) AS d, count(*) AS n,
                       max(epoch(created_at)::BIGINT - epoch({ts})::BIGINT) AS mx,
                       count(*) FILTER (WHERE epoch(created_at)::BIGINT - epoch({ts})::BIGINT > 86400) AS late
                FROM (SELECT DISTINCT {key}, {ts}, created_at FROM {table}
                      WHERE {ts} IS NOT NULL AND created_at IS NOT NULL) GROUP BY 1"""
        ).fetchall()
        assert {k[1] for k in got if k[0] == entity} == {r[0] for r in rows}
        for d, n, mx, late in rows:
            g = got[(entity, d)]
            assert (g.records, g.over_one_day) == (n, late)
            assert abs(g.max_delay_seconds - mx) <= 1
            assert g.p50_delay_seconds <= g.p99_delay_seconds <= g.max_delay_seconds
