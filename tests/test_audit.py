"""Audit jobs and the dashboard cube against SQL and made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest
from compare import assert_same
from datasets import duck_connect
from pyspark.sql import functions as F

from wager_analytics.operators import audit, dashboard
from wager_analytics.operators.numbering import numbered
from wager_analytics.plans import reports
from wager_analytics.sources.tables import open_tables

STATED = {
    "dashboard_revenue_cube": dashboard.DASHBOARD_REVENUE_CUBE_SQL,
    "event_log_caps": audit.NUMBERED_EVENT_LOG_SQL,
    "bet_audit_sample": audit.BET_AUDIT_SAMPLE_SQL,
    "reconcile_bet_payments": audit.RECONCILE_BET_PAYMENTS_SQL,
}


@pytest.mark.parametrize("name", STATED)
def test_jobs_match_sql(spark, root, name):
    assert_same(getattr(reports, name)(spark, root), duck_connect(root), STATED[name])


def test_numbers_have_no_gaps(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("key"), F.lit("x").alias("value")).repartition(13)
    got = numbered(rows, ["key"], first=5).orderBy("key").collect()
    assert [(r.key, r.number) for r in got] == [(i, i + 5) for i in range(1000)]


def test_event_data_is_json(spark, small_root):
    events = reports.event_log_caps(spark, small_root)
    row = events.where("event_type = 'bet_placed'").first()
    bet = open_tables(spark, small_root).bets.where(F.col("bet_id") == row.bet_id).first()
    assert json.loads(row.event_data) == {"amount": f"{bet.bet_amount:.2f}", "status": bet.bet_status}
    assert events.where("event_type = 'login' AND event_data IS NOT NULL").count() == 0


def test_sample_doesnt_depend_on_other_rows(spark, small_root):
    t = open_tables(spark, small_root)

    def draw(bets, seed=42):
        return {r.bet_id for r in audit.bet_audit_sample(bets, t.games, n=3, seed=seed).collect()}

    first = draw(t.bets)
    assert first == draw(t.bets.unionByName(t.bets).repartition(7))
    assert first != draw(t.bets, seed=7)


def test_payments_of_unknown_bets_and_other_players(spark):
    # Made-up payments.
    at = dt.datetime(2026, 1, 1)
    rows = [
        ("T1", at, "completed", "bet", "B1", "P1", D("5.00")),
        ("T2", at, "pending", "bet", "B1", "P1", D("5.00")),
        ("T3", at, "completed", "payout", "B1", "P2", D("9.00")),
        ("T4", at, "completed", "bet", "B9", "P1", D("1.00")),
        ("T5", at, "completed", "bet", "B2", None, D("2.00")),
        ("T6", at, "completed", "bet", "B3", "P1", D("2.00")),
        ("T6", at + dt.timedelta(hours=1), "failed", "bet", "B3", "P1", D("2.00")),
    ]
    wallet = spark.createDataFrame(rows, "transaction_id string, updated_at timestamp, status string, transaction_type string, bet_id string, player_id string, amount decimal(18,2)")
    bets = spark.createDataFrame(
        [("B1", "P1", D("5.00"), D("9.0050")), ("B2", "P1", D("2.00"), None), ("B3", "P1", D("2.00"), None)] * 2,
        "bet_id string, player_id string, bet_amount decimal(18,2), payout_amount decimal(18,4)",
    )
    got = {r.bet_id: tuple(r)[1:] for r in audit.reconcile_bet_payments(wallet, bets).collect()}
    assert got == {
        "B1": (D("5.00"), D("5.00"), D("0.00"), D("9.01"), D("9.00"), D("-0.01"), False),
        "B9": (None, D("1.00"), None, None, None, None, None),
        "B2": (D("2.00"), D("2.00"), D("0.00"), None, None, None, False),
    }
