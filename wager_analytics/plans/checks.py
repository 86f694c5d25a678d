"""Runnable roll-up, data-quality and insight jobs over a dataset root."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wager_analytics.operators import days, insights, quality, risk
from wager_analytics.session import work_dir
from wager_analytics.sources.tables import open_tables


def session_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return quality.session_rollup(t.sessions, t.bets)


def game_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return quality.game_rollup(t.games, t.bets)


def player_rollup(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return quality.player_rollup(t.players, t.bets, t.transactions)


def session_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return quality.session_total_mismatches(t.sessions, t.bets)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_references(open_tables(spark, root).entity_tables())


def check_bet_limits(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return quality.check_bet_limits(t.bets, t.games)


def check_ledger(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_ledger(open_tables(spark, root).transactions)


def check_payouts(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_payouts(open_tables(spark, root).bets)


def check_currency(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return quality.check_currency(t.players, t.bets, t.transactions)


def check_fields(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_fields(open_tables(spark, root).entity_tables())


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_domains(open_tables(spark, root).entity_tables())


def check_timestamps(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return quality.check_timestamps(t.bets, t.sessions)


def data_quality_report(spark: SparkSession, root: str, quality_dir: str | None = None) -> DataFrame:
    """Run every check, write the offending rows of all checks in one job to
    ``<quality_dir>/check=<name>/``, and return the scorecard counted from the written
    rows."""
    from pyspark.sql import functions as F

    out = quality_dir or work_dir(spark, "quality")
    checks = quality.quality_checks(open_tables(spark, root).entity_tables())
    offences = reduce(
        DataFrame.unionByName,
        [df.select("entity", "id", "rule", F.lit(name).alias("check")) for name, df in checks.items()],
    )
    offences.write.mode("errorifexists").partitionBy("check").parquet(out)
    return quality.quality_scorecard(spark.read.parquet(out))


# ---------------------------------------------------------------------- insights


def churn_risk(spark: SparkSession, root: str) -> DataFrame:
    return insights.churn_risk(open_tables(spark, root).bets)


def geographic_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return insights.geographic_distribution(t.players, t.bets)


def rtp_validation(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return insights.rtp_validation(t.bets, t.games)


def game_popularity_trends(spark: SparkSession, root: str) -> DataFrame:
    return insights.game_popularity_trends(open_tables(spark, root).bets)


def provider_performance(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return insights.provider_performance(t.bets, t.games)


def revenue_rollup(spark: SparkSession, root: str) -> DataFrame:
    return insights.revenue_rollup(open_tables(spark, root).bets)


def payment_method_analysis(spark: SparkSession, root: str) -> DataFrame:
    return insights.payment_method_analysis(open_tables(spark, root).transactions)


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return insights.retention_cohorts(open_tables(spark, root).sessions)


def stake_quantiles_by_game_type(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return insights.stake_quantiles_by_game_type(t.bets, t.games)


def arrival_delays(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return insights.arrival_delays(t.bets, t.events)


def player_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return insights.player_activity_summary(t.players, t.sessions, t.bets, t.transactions, t.events)


def daily_player_funds(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return days.daily_player_funds(t.transactions, t.players)


def player_daily_features(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return days.player_daily_features(t.bets, t.transactions)


def latest_transaction_state(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Merge all transaction versions into a current-state table keyed by transaction
    id and return that table."""
    from wager_analytics.sources.state import merge_latest_state

    path = state_dir or work_dir(spark, "transaction_state")
    return merge_latest_state(spark, open_tables(spark, root).transactions, path)


# -------------------------------------------------------------------------- risk


def unusual_bets(spark: SparkSession, root: str) -> DataFrame:
    return risk.unusual_bets(open_tables(spark, root).bets)


def multi_account_pairs(spark: SparkSession, root: str) -> DataFrame:
    return risk.multi_account_pairs(open_tables(spark, root).sessions)


def shared_ip_account_groups(spark: SparkSession, root: str) -> DataFrame:
    return risk.shared_ip_account_groups(open_tables(spark, root).sessions)


def transaction_alerts(spark: SparkSession, root: str) -> DataFrame:
    return risk.transaction_alerts(open_tables(spark, root).transactions)


def session_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return risk.session_anomalies(open_tables(spark, root).sessions)


def player_risk_flags(spark: SparkSession, root: str) -> DataFrame:
    t = open_tables(spark, root)
    return risk.player_risk_flags(t.bets, t.transactions, t.sessions)
