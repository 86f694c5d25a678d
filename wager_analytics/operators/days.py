"""Daily books and features: what holds on a date because of the days before it.

Rows are first reduced to one for each player and day.  Nothing is repeated for the days
on which a balance or a window merely goes on: changes are added up over time instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wager_analytics.operators.joins import copies_once
from wager_analytics.operators.quality import latest_versions
from wager_analytics.schemas import MONEY

UNKNOWN = "unknown"
MONTH_DAYS = 30
WEEK_DAYS = 7


def daily_player_funds(transactions: DataFrame, players: DataFrame) -> DataFrame:
    """What the house holds for its players at the end of every day, per currency.

    A player's balance is that after their last completed transaction and holds until the
    next one.  Debts don't lower ``funds``; they are added up in ``overdrawn``.
    """
    columns = ["transaction_id", "player_id", "status", "balance_after", "transaction_timestamp", "updated_at"]
    last = F.max(F.struct("transaction_timestamp", "transaction_id", "balance_after"))
    closing = (
        latest_versions(transactions.select(*columns))
        .where("status = 'completed'")
        .groupBy("player_id", F.to_date("transaction_timestamp").alias("date"))
        .agg(last["balance_after"].alias("balance"))
    )
    before = F.lag("balance").over(Window.partitionBy("player_id").orderBy("date"))
    changes = closing.withColumn("before", before).select(
        "player_id",
        "date",
        F.col("before").isNull().cast("int").alias("players"),
        (_above_zero(F.col("balance")) - _above_zero(F.col("before"))).alias("funds"),
        (_above_zero(-F.col("balance")) - _above_zero(-F.col("before"))).alias("overdrawn"),
    )
    by_currency = (
        changes.join(players.select("player_id", "currency"), "player_id", "left")
        .groupBy(F.coalesce("currency", F.lit(UNKNOWN)).alias("currency"), "date")
        .agg(*(F.sum(c).alias(c) for c in ("players", "funds", "overdrawn")))
    )
    # From here on there is one row for each currency and day.
    in_order = Window.partitionBy("currency").orderBy("date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.date_sub(F.lead("date").over(in_order), 1), F.max("date").over(Window.partitionBy(F.lit(0))))
    totals = by_currency.select(
        F.sequence("date", until).alias("dates"),
        "currency",
        F.sum("players").over(so_far).alias("players"),
        *(F.sum(c).over(so_far).cast(MONEY).alias(c) for c in ("funds", "overdrawn")),
    )
    return totals.select(F.explode("dates").alias("date"), "currency", "players", "funds", "overdrawn")


def _above_zero(amount: Column) -> Column:
    return F.greatest(amount, F.lit(0))


DAILY_PLAYER_FUNDS_SQL = """
WITH latest AS (
    SELECT DISTINCT ON (transaction_id) * FROM wallet_transactions ORDER BY transaction_id, updated_at DESC
), closing AS (
    SELECT DISTINCT ON (player_id, date) player_id, transaction_timestamp::date AS date, balance_after AS balance
    FROM latest WHERE status = 'completed'
    ORDER BY player_id, date, transaction_timestamp DESC, transaction_id DESC
), held AS (
    SELECT player_id, balance, date AS since, lead(date) OVER (PARTITION BY player_id ORDER BY date) AS until
    FROM closing
), days AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::date AS date FROM closing
)
SELECT date, coalesce(currency, 'unknown') AS currency, count(*) AS players,
       sum(greatest(held.balance, 0))::DECIMAL(18,2) AS funds, sum(greatest(-held.balance, 0))::DECIMAL(18,2) AS overdrawn
FROM days JOIN held ON date >= since AND (until IS NULL OR date < until) LEFT JOIN players USING (player_id)
GROUP BY ALL
"""


def player_daily_features(bets: DataFrame, transactions: DataFrame) -> DataFrame:
    """Recent play and deposits of each player on every day with a bet, and how many bets
    followed in the next thirty days (null where the table ends before they do)."""
    day = F.unix_date(F.to_date("bet_timestamp"))
    by_game = (
        copies_once(bets, "bet_id", "player_id", "game_id", "bet_amount", "bet_timestamp")
        .groupBy("player_id", "game_id", day.alias("day"))
        .agg(F.count(F.lit(1)).alias("bets"), F.sum("bet_amount").alias("wagered"))
    )
    # A game counts from a day with a bet on it until thirty days later or its next such day.
    again = F.lead("day").over(Window.partitionBy("player_id", "game_id").orderBy("day"))
    by_game = by_game.withColumn("leaves", F.least(F.col("day") + MONTH_DAYS, again))
    nothing = F.lit(0)
    steps = F.array(
        F.struct("day", "bets", "wagered", F.lit(1).alias("games")),
        F.struct(
            F.col("leaves").alias("day"),
            nothing.cast("long").alias("bets"),
            nothing.cast("decimal(28,2)").alias("wagered"),
            F.lit(-1).alias("games"),
        ),
    )
    play = by_game.select("player_id", F.explode(steps).alias("step")).select(
        "player_id", "step.*", nothing.cast(MONEY).alias("deposits")
    )
    columns = ["transaction_id", "player_id", "transaction_type", "status", "amount", "transaction_timestamp", "updated_at"]
    deposits = (
        latest_versions(transactions.select(*columns))
        .where("transaction_type = 'deposit' AND status = 'completed'")
        .select(
            "player_id",
            F.unix_date(F.to_date("transaction_timestamp")).alias("day"),
            nothing.alias("bets"),
            nothing.alias("wagered"),
            nothing.alias("games"),
            F.col("amount").alias("deposits"),
        )
    )
    days = (
        play.unionByName(deposits)
        .groupBy("player_id", "day")
        .agg(*(F.sum(c).alias(c) for c in ("bets", "wagered", "games", "deposits")))
        .withColumn("active", F.when(F.col("bets") > 0, F.col("day")))
    )
    order = Window.partitionBy("player_id").orderBy("day")
    month = order.rangeBetween(1 - MONTH_DAYS, 0)
    following = F.coalesce(F.sum("bets").over(order.rangeBetween(1, MONTH_DAYS)), nothing)
    last_day = bets.agg(F.max(day)).scalar()
    return (
        days.select(
            "player_id",
            F.date_from_unix_date("day").alias("activity_date"),
            F.sum("bets").over(order.rangeBetween(1 - WEEK_DAYS, 0)).alias("bets_7d"),
            F.sum("bets").over(month).alias("bets_30d"),
            F.sum("wagered").over(month).cast(MONEY).alias("wagered_30d"),
            F.sum("games").over(order.rangeBetween(Window.unboundedPreceding, 0)).alias("games_30d"),
            F.count("active").over(month).alias("active_days_30d"),
            F.sum("deposits").over(month).cast(MONEY).alias("deposits_30d"),
            (F.col("day") - F.max("active").over(order.rowsBetween(Window.unboundedPreceding, -1))).alias("days_since_previous"),
            F.when(F.col("day") + MONTH_DAYS <= last_day, following).alias("bets_next_30d"),
            "active",
        )
        .where(F.col("active").isNotNull())
        .drop("active")
    )


PLAYER_DAILY_FEATURES_SQL = """
WITH once AS (
    SELECT DISTINCT bet_id, player_id, game_id, bet_amount, bet_timestamp::date AS date FROM bets
), active AS (
    SELECT player_id, date, lag(date) OVER (PARTITION BY player_id ORDER BY date) AS previous
    FROM (SELECT DISTINCT player_id, date FROM once)
), latest AS (
    SELECT DISTINCT ON (transaction_id) * FROM wallet_transactions ORDER BY transaction_id, updated_at DESC
), recent AS (
    SELECT a.player_id, a.date, count(*) FILTER (b.date > a.date - 7 AND b.date <= a.date) AS bets_7d,
           count(*) FILTER (b.date <= a.date) AS bets_30d, sum(bet_amount) FILTER (b.date <= a.date) AS wagered_30d,
           count(DISTINCT game_id) FILTER (b.date <= a.date) AS games_30d,
           count(DISTINCT b.date) FILTER (b.date <= a.date) AS active_days_30d,
           count(*) FILTER (b.date > a.date) AS bets_next_30d
    FROM active a JOIN once b ON a.player_id = b.player_id AND b.date > a.date - 30 AND b.date <= a.date + 30
    GROUP BY ALL
), paid AS (
    SELECT a.player_id, a.date, sum(amount) AS deposits
    FROM active a JOIN latest t ON a.player_id = t.player_id AND t.transaction_timestamp::date > a.date - 30
         AND t.transaction_timestamp::date <= a.date
    WHERE transaction_type = 'deposit' AND status = 'completed' GROUP BY ALL
)
SELECT player_id, date AS activity_date, bets_7d, bets_30d, wagered_30d, games_30d, active_days_30d,
       coalesce(deposits, 0) AS deposits_30d, date - previous AS days_since_previous,
       CASE WHEN date + 30 <= (SELECT max(date) FROM once) THEN bets_next_30d END AS bets_next_30d
FROM recent JOIN active USING (player_id, date) LEFT JOIN paid USING (player_id, date)
"""
