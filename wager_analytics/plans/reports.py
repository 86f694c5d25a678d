"""Runnable report jobs: each takes a Spark session and a dataset root and returns the
report as a DataFrame (nothing is collected)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wager_analytics.operators import audit, dashboard, derive, reports
from wager_analytics.sources.tables import open_tables


def betting_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.betting_summary(open_tables(spark, root).bets)


def top_players(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return reports.top_players(t.bets, t.players)


def top_games_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return reports.top_games_by_revenue(t.bets, t.games)


def vip_tier_analysis(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return reports.vip_tier_analysis(t.players, t.bets)


def device_platform_sessions(spark: SparkSession, root: str) -> DataFrame:
    return reports.device_platform_sessions(open_tables(spark, root).sessions)


def jackpot_wins(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return reports.jackpot_wins(t.bets, t.players, t.games)


def transaction_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.transaction_summary(open_tables(spark, root).transactions)


def bet_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.bet_overview(open_tables(spark, root).bets)


def house_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.house_totals(open_tables(spark, root).bets)


def jackpot_list(spark: SparkSession, root: str) -> DataFrame:
    return reports.jackpot_list(open_tables(spark, root).bets)


def vip_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.vip_tier_distribution(open_tables(spark, root).players)


def player_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.player_status_counts(open_tables(spark, root).players)


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_countries(open_tables(spark, root).players)


def game_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.game_type_counts(open_tables(spark, root).games)


def top_providers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_providers(open_tables(spark, root).games)


def bet_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.bet_status_counts(open_tables(spark, root).bets)


def top_wagerers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_wagerers(open_tables(spark, root).bets)


def top_settled_wagerers(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_settled_wagerers(open_tables(spark, root).bets)


def game_performance(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return reports.game_performance(t.bets, t.games)


def daily_betting_trends(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_betting_trends(open_tables(spark, root).bets)


def player_bet_stats(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return reports.player_bet_stats(t.players, t.bets)


def daily_revenue_by_game_type(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return reports.daily_revenue_by_game_type(t.bets, t.games)


def device_session_averages(spark: SparkSession, root: str) -> DataFrame:
    return reports.device_session_averages(open_tables(spark, root).sessions)


# ----------------------------------------------------------------- derivations


def bet_net_profit(spark: SparkSession, root: str) -> DataFrame:
    return derive.bet_net_profit(open_tables(spark, root).bets)


def session_net_result(spark: SparkSession, root: str) -> DataFrame:
    return derive.session_net_result(open_tables(spark, root).sessions)


def close_sessions(spark: SparkSession, root: str) -> DataFrame:
    return derive.close_sessions(open_tables(spark, root).sessions)


def settle_bets(spark: SparkSession, root: str) -> DataFrame:
    return derive.settle_bets(open_tables(spark, root).bets)


def withdrawal_fees(spark: SparkSession, root: str) -> DataFrame:
    return derive.withdrawal_fees(open_tables(spark, root).transactions)


def player_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    return derive.player_lifetime_value(open_tables(spark, root).players)


def extract_bet_payload(spark: SparkSession, root: str) -> DataFrame:
    return derive.extract_bet_payload(open_tables(spark, root).bets)


def games_with_tag(spark: SparkSession, root: str) -> DataFrame:
    return derive.games_with_tag(open_tables(spark, root).games)


def assign_vip_tier(spark: SparkSession, root: str) -> DataFrame:
    return derive.assign_vip_tier(open_tables(spark, root).players)


def derive_event_log(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return derive.derive_event_log(t.sessions, t.bets, t.transactions)


def dashboard_revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Bets, players and revenue by month, game type, country and device, with every subtotal."""
    t = open_tables(spark, root)
    return dashboard.dashboard_revenue_cube(t.bets, t.games, t.players, t.sessions)


def event_log_caps(spark: SparkSession, root: str) -> DataFrame:
    """The audit log as numbered event records: every login, bet and money movement."""
    t = open_tables(spark, root)
    return audit.numbered_event_log(t.sessions, t.bets, t.transactions)


def bet_audit_sample(spark: SparkSession, root: str) -> DataFrame:
    """A random sample of bets from each game type that can be drawn again."""
    t = open_tables(spark, root)
    return audit.bet_audit_sample(t.bets, t.games)


def reconcile_bet_payments(spark: SparkSession, root: str) -> DataFrame:
    """What the wallet debited and credited for each bet against its stake and payout."""
    t = open_tables(spark, root)
    return audit.reconcile_bet_payments(t.transactions, t.bets)
