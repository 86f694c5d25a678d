"""The revenue table behind business dashboards, with every subtotal.

Sums add up from level to level, distinct players don't.  So each player's bets are first
reduced to one row for each combination of dimension values.  Of the rows that a subtotal
puts together, one is marked as the player's first there; adding the marks then counts each
player once.  Only the small table of combinations is repeated for the sixteen levels, never
the bets or the players.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wager_analytics.functions.money import cents
from wager_analytics.operators.joins import copies_once
from wager_analytics.schemas import MONEY

UNKNOWN = "unknown"
# A player has one country, so it never splits the bets of a player.
WITHIN_PLAYER = ["month", "game_type", "device_type"]
DIMENSIONS = ["month", "game_type", "country", "device_type"]
LEVELS = [part for size in range(len(WITHIN_PLAYER) + 1) for part in combinations(WITHIN_PLAYER, size)]


def _mark(level: tuple[str, ...]) -> str:
    return "first_of_" + ("_".join(level) or "all")


def dashboard_revenue_cube(bets: DataFrame, games: DataFrame, players: DataFrame, sessions: DataFrame) -> DataFrame:
    """Bets, players and revenue by month, game type, country and device, at all levels.

    A dimension that is null means all of its values.  Missing values, and those of missing
    games, players or sessions, are ``unknown``, so that no bet drops out.  Each bet counts
    once, and payouts are rounded to cents one by one.
    """
    once = copies_once(bets, "bet_id", "player_id", "game_id", "session_id", "bet_amount", "payout_amount", "bet_timestamp")
    measures = {"bets": F.sum("bets"), "wagered": F.sum("wagered"), "paid_out": F.sum("paid_out")}
    sums = [total.alias(name) for name, total in measures.items()]
    by_session = once.groupBy("player_id", "session_id", "game_id", F.trunc("bet_timestamp", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bets"),
        F.sum("bet_amount").alias("wagered"),
        F.sum(F.coalesce(cents("payout_amount"), F.lit(0))).alias("paid_out"),
    )
    known = (
        by_session.join(games.select("game_id", "game_type"), "game_id", "left")
        .join(sessions.select("session_id", "device_type"), "session_id", "left")
        .groupBy(
            "player_id",
            F.coalesce(F.col("month").cast("string"), F.lit(UNKNOWN)).alias("month"),
            *(F.coalesce(c, F.lit(UNKNOWN)).alias(c) for c in ("game_type", "device_type")),
        )
        .agg(*sums)
        .join(players.select("player_id", "country"), "player_id", "left")
        .withColumn("country", F.coalesce("country", F.lit(UNKNOWN)))
        .repartition("player_id")
    )
    for level in LEVELS:
        rows = Window.partitionBy("player_id", *level).orderBy(*WITHIN_PLAYER)
        first = F.col("player_id").isNotNull() & (F.row_number().over(rows) == 1)
        known = known.withColumn(_mark(level), first.cast("long"))
    cells = known.groupBy(*DIMENSIONS).agg(*sums, *(F.sum(_mark(level)).alias(_mark(level)) for level in LEVELS))

    cube = cells.cube(*DIMENSIONS).agg(
        *sums, *(F.sum(_mark(level)).alias(_mark(level)) for level in LEVELS), *(F.grouping(c).alias(f"all_{c}") for c in DIMENSIONS)
    )
    counted = F.lit(None).cast("long")
    for level in LEVELS:
        here = F.lit(True)
        for c in WITHIN_PLAYER:
            here &= F.col(f"all_{c}") == (0 if c in level else 1)
        counted = F.when(here, F.col(_mark(level))).otherwise(counted)
    return cube.select(
        F.col("month").try_cast("date").alias("month"),
        "game_type",
        "country",
        "device_type",
        F.col("bets").cast("long").alias("bets"),
        counted.alias("players"),
        F.col("wagered").cast(MONEY).alias("wagered"),
        F.col("paid_out").cast(MONEY).alias("paid_out"),
        (F.col("wagered") - F.col("paid_out")).cast(MONEY).alias("revenue"),
    )


DASHBOARD_REVENUE_CUBE_SQL = """
WITH b AS (SELECT DISTINCT ON (bet_id) * FROM bets),
facts AS (
  SELECT CAST(date_trunc('month', timezone('UTC', b.bet_timestamp)) AS DATE) AS month,
         coalesce(g.game_type, 'unknown') AS game_type, coalesce(p.country, 'unknown') AS country,
         coalesce(s.device_type, 'unknown') AS device_type, b.player_id, b.bet_amount,
         coalesce(round(b.payout_amount, 2), 0) AS paid
  FROM b LEFT JOIN games g ON b.game_id = g.game_id LEFT JOIN players p ON b.player_id = p.player_id
  LEFT JOIN game_sessions s ON b.session_id = s.session_id)
SELECT month, game_type, country, device_type, count(*)::BIGINT AS bets, count(DISTINCT player_id)::BIGINT AS players,
       sum(bet_amount)::DECIMAL(18,2) AS wagered, sum(paid)::DECIMAL(18,2) AS paid_out,
       (sum(bet_amount) - sum(paid))::DECIMAL(18,2) AS revenue
FROM facts GROUP BY CUBE (month, game_type, country, device_type)
"""
