"""Composite runs: the batch analytics run, the dataset profile, and the churn model.

The analytics run and the profile bundle reports of different shapes into one
``report, row`` frame, each row as JSON text, so one action materialises them all
and the caller can route or print them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_analytics.operators import recommend, reports
from wager_analytics.operators.joins import copies_once
from wager_analytics.sources.catalog import register_views, sample_records, table_summary
from wager_analytics.session import work_dir
from wager_analytics.sources.tables import open_tables


def _as_rows(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))


def standard_reports(spark: SparkSession) -> dict[str, DataFrame]:
    """The seven standard reports over the registered views ``bets``, ``players``,
    ``games``, ``game_sessions`` and ``wallet_transactions``."""
    bets, players, games = spark.table("bets"), spark.table("players"), spark.table("games")
    return {
        "betting_summary": reports.betting_summary(bets),
        "top_players": reports.top_players(bets, players),
        "top_games_by_revenue": reports.top_games_by_revenue(bets, games),
        "vip_tier_analysis": reports.vip_tier_analysis(players, bets),
        "device_platform_sessions": reports.device_platform_sessions(spark.table("game_sessions")),
        "jackpot_wins": reports.jackpot_wins(bets, players, games),
        "transaction_summary": reports.transaction_summary(spark.table("wallet_transactions")),
    }


def analytics_report_run(spark: SparkSession, root: str) -> DataFrame:
    """Load the six tables, register them as views, and produce the seven standard
    reports as ``report, row`` (row as JSON)."""
    register_views(open_tables(spark, root).entity_tables())
    parts = [_as_rows(name, df) for name, df in standard_reports(spark).items()]
    return reduce(DataFrame.unionByName, parts)


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profile of a dataset: table summary, first bets, bet overview, jackpots,
    and the tier, status, country, game type and provider counts."""
    t = open_tables(spark, root)
    sections = {
        "table_summary": table_summary(t.entity_tables()),
        "sample_bets": sample_records(t.bets),
        "bet_overview": reports.bet_overview(t.bets),
        "jackpots": reports.jackpot_list(t.bets),
        "vip_tier_distribution": reports.vip_tier_distribution(t.players),
        "player_status_counts": reports.player_status_counts(t.players),
        "top_countries": reports.top_countries(t.players),
        "game_type_counts": reports.game_type_counts(t.games),
        "top_providers": reports.top_providers(t.games),
    }
    return reduce(DataFrame.unionByName, [_as_rows(n, df) for n, df in sections.items()])


# ------------------------------------------------------------------- churn model

CHURN_FEATURES = [
    "bets",
    "wagered",
    "avg_stake",
    "active_days",
    "days_since_last_bet",
    "games_played",
    "win_rate",
    "net_result",
    "sessions",
    "avg_session_minutes",
    "deposits",
    "withdrawals",
    "failed_payments",
    "tenure_days",
    "kyc_verified",
]


def churn_features(
    players: DataFrame, bets: DataFrame, sessions: DataFrame, transactions: DataFrame, cutoff: dt.date
) -> DataFrame:
    """Per-player behaviour before ``cutoff`` (UTC midnight): betting, sessions and
    payments, each aggregated per player before joining."""
    cut = F.lit(cutoff).cast("timestamp")
    b = copies_once(
        bets.where(F.col("bet_timestamp") < cut),
        "bet_id", "player_id", "game_id", "bet_amount", "payout_amount", "bet_status", "bet_timestamp",
    )
    per_day = b.groupBy("player_id", F.to_date("bet_timestamp").alias("d")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("bet_amount").alias("w"),
        F.sum(F.coalesce(F.round("payout_amount", 2), F.lit(0))).alias("p"),
        F.count_if(F.col("bet_status") == "won").alias("won"),
        F.count_if(F.col("bet_status").isin("won", "lost")).alias("settled"),
        F.max("bet_timestamp").alias("last"),
    )
    bet_f = per_day.groupBy("player_id").agg(
        F.sum("n").alias("bets"),
        F.sum("w").cast("double").alias("wagered"),
        F.count(F.lit(1)).alias("active_days"),
        (F.sum("p") - F.sum("w")).cast("double").alias("net_result"),
        (F.sum("won") / F.greatest(F.sum("settled"), F.lit(1))).alias("win_rate"),
        F.max("last").alias("_last"),
    )
    games = b.select("player_id", "game_id").distinct().groupBy("player_id").agg(F.count(F.lit(1)).alias("games_played"))
    s = sessions.where(F.col("session_start") < cut).groupBy("player_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.col("session_duration_seconds") / 60.0).alias("avg_session_minutes"),
    )
    tx = copies_once(
        transactions.where((F.col("transaction_timestamp") < cut) & (F.col("updated_at") < cut)),
        "transaction_id", "updated_at", "player_id", "transaction_type", "status", "amount",
    )
    pay = tx.groupBy("player_id").agg(
        F.sum(F.when((F.col("transaction_type") == "deposit") & (F.col("status") == "completed"), F.col("amount"))).cast("double").alias("deposits"),
        F.sum(F.when((F.col("transaction_type") == "withdrawal") & (F.col("status") == "completed"), F.col("amount"))).cast("double").alias("withdrawals"),
        F.count_if(F.col("status") == "failed").alias("failed_payments"),
    )
    base = players.select(
        "player_id",
        F.datediff(F.lit(cutoff), F.to_date("registration_date")).alias("tenure_days"),
        F.col("kyc_verified").cast("double").alias("kyc_verified"),
    )
    joined = (
        base.join(bet_f, "player_id")
        .join(games, "player_id", "left")
        .join(s, "player_id", "left")
        .join(pay, "player_id", "left")
    )
    return joined.select(
        "player_id",
        *[
            F.coalesce(
                {
                    "avg_stake": F.col("wagered") / F.col("bets"),
                    "days_since_last_bet": F.datediff(F.lit(cutoff), F.to_date("_last")),
                }.get(c, F.col(c)).cast("double"),
                F.lit(0.0),
            ).alias(c)
            for c in CHURN_FEATURES
        ],
    )


def player_churn_model(spark: SparkSession, root: str, horizon_days: int = 30, cutoff=None) -> DataFrame:
    """Learn each bettor's likelihood of lapsing: no bet within ``horizon_days`` after
    a cutoff date, from behaviour before it.

    The cutoff defaults to ``horizon_days`` before the last bet day in the data.
    Players are split 80/20 by a hash of their id; a logistic regression (Spark ML,
    trained in parallel over partitions) is fitted on the training players and
    scored on all.  Output: ``player_id``, the features, ``lapsed`` (the observed
    label), ``split``, ``churn_probability`` and ``holdout_auc`` (area under the ROC
    curve on the held-out players).
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    t = open_tables(spark, root)
    if cutoff is None:
        last_day = t.bets.agg(F.max(F.to_date("bet_timestamp")).alias("d")).first().d
        cutoff = last_day - dt.timedelta(days=horizon_days)
    elif not isinstance(cutoff, dt.date):
        cutoff = dt.date.fromisoformat(str(cutoff)[:10])
    start = F.lit(cutoff).cast("timestamp")
    end = F.lit(cutoff + dt.timedelta(days=horizon_days)).cast("timestamp")
    later = (
        t.bets.where((F.col("bet_timestamp") >= start) & (F.col("bet_timestamp") < end))
        .select("player_id")
        .distinct()
        .withColumn("_active", F.lit(1))
    )
    feats = churn_features(t.players, t.bets, t.sessions, t.transactions, cutoff)
    table = f"{work_dir(spark, 'churn')}/labelled"
    labelled = feats.join(later, "player_id", "left").select(
        "*",
        F.when(F.col("_active").isNull(), 1.0).otherwise(0.0).alias("lapsed"),
        F.when(F.pmod(F.xxhash64("player_id"), F.lit(10)) < 8, "train").otherwise("test").alias("split"),
    ).drop("_active")
    # Fitting, evaluation and scoring all read this table, which is one row per player.
    labelled.write.parquet(table)
    labelled = spark.read.parquet(table)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="lapsed", maxIter=25, regParam=0.01),
        ]
    ).fit(labelled.where(F.col("split") == "train"))
    # A stored model has no training summary, which would tie its tasks to this session.
    fitted = f"{work_dir(spark, 'churn')}/model"
    model.write().save(fitted)
    scored = PipelineModel.load(fitted).transform(labelled)
    test = scored.where(F.col("split") == "test")
    auc = None
    if test.select("lapsed").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="lapsed", rawPredictionCol="rawPrediction").evaluate(test)
    return scored.select(
        "player_id",
        *CHURN_FEATURES,
        "lapsed",
        "split",
        vector_to_array("probability")[1].alias("churn_probability"),
        F.lit(auc).cast("double").alias("holdout_auc"),
    )


def game_recommendations(spark: SparkSession, root: str, cutoff: str = "2026-06-01", n: int = 10) -> DataFrame:
    """Ten new games for every player, from what all players bet on before the cutoff."""
    t = open_tables(spark, root)
    start = dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc)
    return recommend.game_recommendations(t.bets, t.games, start, n)
