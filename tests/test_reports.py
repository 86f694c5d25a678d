"""Each standard report against its SQL statement run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from datasets import duck_connect
from wager_analytics.operators import reports as R
from wager_analytics.sources.tables import open_tables

CASES = [
    # (report, tables it takes, SQL, result order matters)
    (R.betting_summary, ["bets"], R.BETTING_SUMMARY_SQL, True),
    (R.bet_status_counts, ["bets"], R.BET_STATUS_COUNTS_SQL, False),
    (R.bet_overview, ["bets"], R.BET_OVERVIEW_SQL, True),
    (R.house_totals, ["bets"], R.HOUSE_TOTALS_SQL, True),
    (R.jackpot_list, ["bets"], R.JACKPOT_LIST_SQL, False),
    (R.top_wagerers, ["bets"], R.TOP_WAGERERS_SQL, True),
    (R.top_settled_wagerers, ["bets"], R.TOP_SETTLED_WAGERERS_SQL, True),
    (R.daily_betting_trends, ["bets"], R.DAILY_BETTING_TRENDS_SQL, True),
    (R.top_players, ["bets", "players"], R.TOP_PLAYERS_SQL, True),
    (R.player_bet_stats, ["players", "bets"], R.PLAYER_BET_STATS_SQL, True),
    (R.vip_tier_analysis, ["players", "bets"], R.VIP_TIER_ANALYSIS_SQL, True),
    (R.top_games_by_revenue, ["bets", "games"], R.TOP_GAMES_BY_REVENUE_SQL, True),
    (R.game_performance, ["bets", "games"], R.GAME_PERFORMANCE_SQL, False),
    (R.daily_revenue_by_game_type, ["bets", "games"], R.DAILY_REVENUE_BY_GAME_TYPE_SQL, False),
    (R.jackpot_wins, ["bets", "players", "games"], R.JACKPOT_WINS_SQL, True),
    (R.device_platform_sessions, ["game_sessions"], R.DEVICE_PLATFORM_SESSIONS_SQL, True),
    (R.device_session_averages, ["game_sessions"], R.DEVICE_SESSION_AVERAGES_SQL, False),
    (R.transaction_summary, ["wallet_transactions"], R.TRANSACTION_SUMMARY_SQL, True),
    (R.vip_tier_distribution, ["players"], R.VIP_TIER_DISTRIBUTION_SQL, True),
    (R.player_status_counts, ["players"], R.PLAYER_STATUS_COUNTS_SQL, True),
    (R.top_countries, ["players"], R.TOP_COUNTRIES_SQL, True),
    (R.game_type_counts, ["games"], R.GAME_TYPE_COUNTS_SQL, True),
    (R.top_providers, ["games"], R.TOP_PROVIDERS_SQL, True),
]


@pytest.mark.parametrize("report,tables,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, root, report, tables, sql, ordered):
    t = open_tables(spark, root)
    got = report(*[t[name] for name in tables])
    assert_same(got, duck_connect(root), sql, ordered=ordered)


def test_betting_summary_hand_case(spark):
    from decimal import Decimal as D

    from wager_analytics.schemas import BETS

    rows = []
    for i, amount in enumerate([10, 20, 30, 40, 50]):
        won = i in (1, 3)
        rows.append(
            {
                "bet_id": f"B{i}",
                "bet_status": "won" if won else "lost",
                "bet_amount": D(amount),
                "payout_amount": D(amount * 2) if won else D(0),
            }
        )
    full = [{f: r.get(f) for f in BETS.columns} for r in rows]
    df = spark.createDataFrame(full, BETS.schema)
    got = {r["bet_status"]: tuple(r)[1:] for r in R.betting_summary(df).collect()}
    assert got["lost"] == (3, D("90.00"), D("0.00"))
    assert got["won"] == (2, D("60.00"), D("120.00"))


def test_house_totals_keeps_four_places(spark):
    from decimal import Decimal as D

    from wager_analytics.schemas import BETS

    rows = [
        {f: None for f in BETS.columns} | {"bet_id": f"B{i}", "bet_amount": D(1), "payout_amount": D("0.1250"), "is_jackpot": False}
        for i in range(2)
    ]
    df = spark.createDataFrame(rows, BETS.schema)
    (row,) = R.house_totals(df).collect()
    assert row["total_payout"] == D("0.2500")
    (g,) = R.game_performance(
        df.withColumn("game_id", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("G1")),
        spark.createDataFrame([("G1", "n", "t")], "game_id string, game_name string, game_type string"),
    ).collect()
    assert g["paid_out"] == D("0.26")
