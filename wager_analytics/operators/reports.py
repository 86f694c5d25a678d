"""The standard wagering reports: revenue, players, games, sessions and money movements.

Each report is a pure function from DataFrames to a DataFrame.  Conventions:

* Every stored row counts, repeated rows included, unless a report says otherwise.
* Groups use values exactly as stored: case, white space and nulls form their own groups.
* Payouts are rounded half up to cents per row before summing (``paid_out``), stakes are
  summed exactly; all money stays decimal.
* Top-k reports break ties by the group key, ascending, so results are stable.

Plans: bets are aggregated before they meet ``players`` (one row per player instead of
one per bet), and Spark broadcasts the fixed-size game catalog, so the
only shuffle of the fact table is the partial aggregate's.

Each ``*_SQL`` constant states the same report in plain SQL over tables of the same
names; tests run it with DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wager_analytics.functions.money import (
    cents,
    mean_money,
    mean_of,
    percent,
    sum_cents,
    sum_money,
    to_money,
)
from wager_analytics.schemas import MONEY, PAYOUT

TIER_ORDER = ["platinum", "gold", "silver", "basic"]


def sql_mean(total: str, count: str) -> str:
    """SQL for ``total / count`` rounded half up to six places, then to two, in exact
    integer arithmetic (``total`` has two decimal places)."""
    c = f"(({total}) * 100)::HUGEINT"
    n = f"({count})::HUGEINT"
    micro = f"(sign({c}) * ((abs({c}) * 20000 + {n}) // (2 * {n})))"
    cents_ = f"(sign({micro}) * ((abs({micro}) * 2 + 10000) // 20000))"
    return f"(CASE WHEN {n} > 0 THEN ({cents_}::DECIMAL(38,0) / 100) END)::DECIMAL(18,2)"



def _bet_date(col: str = "bet_timestamp"):
    return F.to_date(F.col(col))


# --------------------------------------------------------------------------- bets


def betting_summary(bets: DataFrame) -> DataFrame:
    """Bets, stake and payout per bet status, busiest status first."""
    return (
        bets.groupBy("bet_status")
        .agg(
            F.count(F.lit(1)).alias("count"),
            sum_money("bet_amount").alias("total_wagered"),
            sum_cents("payout_amount").alias("total_payout"),
        )
        .orderBy(F.desc("count"), F.asc_nulls_first("bet_status"))
    )


BETTING_SUMMARY_SQL = """
SELECT bet_status, count(*)::BIGINT AS count,
       sum(bet_amount)::DECIMAL(18,2) AS total_wagered,
       sum(round(payout_amount, 2))::DECIMAL(18,2) AS total_payout
FROM bets GROUP BY bet_status ORDER BY count DESC, bet_status NULLS FIRST
"""


def bet_status_counts(bets: DataFrame) -> DataFrame:
    """Number of bets per status as stored."""
    return bets.groupBy("bet_status").agg(F.count(F.lit(1)).alias("bet_count"))


BET_STATUS_COUNTS_SQL = """
SELECT bet_status, count(*)::BIGINT AS bet_count FROM bets GROUP BY bet_status
"""


def bet_overview(bets: DataFrame) -> DataFrame:
    """One-row profile: outcome counts and shares, money totals, jackpot count.

    Shares are ``count x 100 / all bets`` to one place (null when there are no bets);
    payout and house revenue are summed exactly and rounded once.
    """
    agg = bets.agg(
        F.count(F.lit(1)).alias("total_bets"),
        F.count_if(F.col("bet_status") == "won").alias("won_bets"),
        F.count_if(F.col("bet_status") == "lost").alias("lost_bets"),
        F.count_if(F.col("bet_status") == "pending").alias("pending_bets"),
        F.sum("bet_amount").alias("_wagered"),
        F.sum("payout_amount").alias("_payout"),
        F.count_if(F.col("is_jackpot")).alias("jackpot_count"),
    )
    pct_type = T.DecimalType(4, 1)
    return agg.select(
        "total_bets",
        "won_bets",
        "lost_bets",
        "pending_bets",
        percent("won_bets", "total_bets").cast(pct_type).alias("won_pct"),
        percent("lost_bets", "total_bets").cast(pct_type).alias("lost_pct"),
        percent("pending_bets", "total_bets").cast(pct_type).alias("pending_pct"),
        to_money("_wagered").alias("total_wagered"),
        cents("_payout").alias("total_payout"),
        cents(F.col("_wagered") - F.col("_payout")).alias("house_revenue"),
        "jackpot_count",
    )


BET_OVERVIEW_SQL = """
WITH a AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE bet_status = 'won') AS won,
         count(*) FILTER (WHERE bet_status = 'lost') AS lost,
         count(*) FILTER (WHERE bet_status = 'pending') AS pending,
         sum(bet_amount) AS w, sum(payout_amount) AS p,
         count(*) FILTER (WHERE is_jackpot) AS j
  FROM bets)
SELECT n::BIGINT AS total_bets, won::BIGINT AS won_bets, lost::BIGINT AS lost_bets,
       pending::BIGINT AS pending_bets,
       CASE WHEN n > 0 THEN round(won::DECIMAL(38,10) * 100 / n, 1) END::DECIMAL(4,1) AS won_pct,
       CASE WHEN n > 0 THEN round(lost::DECIMAL(38,10) * 100 / n, 1) END::DECIMAL(4,1) AS lost_pct,
       CASE WHEN n > 0 THEN round(pending::DECIMAL(38,10) * 100 / n, 1) END::DECIMAL(4,1) AS pending_pct,
       w::DECIMAL(18,2) AS total_wagered, round(p, 2)::DECIMAL(18,2) AS total_payout,
       round(w - p, 2)::DECIMAL(18,2) AS house_revenue, j::BIGINT AS jackpot_count
FROM a
"""


def house_totals(bets: DataFrame) -> DataFrame:
    """Exact stake, payout (four places, no rounding), house revenue and jackpot count."""
    return bets.agg(
        F.sum("bet_amount").alias("_w"),
        F.sum("payout_amount").alias("_p"),
        F.count_if(F.col("is_jackpot")).alias("jackpot_count"),
    ).select(
        to_money("_w").alias("total_wagered"),
        F.col("_p").cast(PAYOUT).alias("total_payout"),
        (F.col("_w") - F.col("_p")).cast(PAYOUT).alias("house_revenue"),
        "jackpot_count",
    )


HOUSE_TOTALS_SQL = """
SELECT sum(bet_amount)::DECIMAL(18,2) AS total_wagered,
       sum(payout_amount)::DECIMAL(18,4) AS total_payout,
       (sum(bet_amount) - sum(payout_amount))::DECIMAL(18,4) AS house_revenue,
       (count(*) FILTER (WHERE is_jackpot))::BIGINT AS jackpot_count
FROM bets
"""


def jackpot_list(bets: DataFrame) -> DataFrame:
    """Every jackpot bet with its stored jackpot amount, no joins."""
    return bets.where(F.col("is_jackpot")).select("bet_id", "jackpot_amount")


JACKPOT_LIST_SQL = """
SELECT bet_id, jackpot_amount::DECIMAL(18,2) AS jackpot_amount FROM bets WHERE is_jackpot
"""


def _top_by_stake(bets: DataFrame, n: int) -> DataFrame:
    return (
        bets.groupBy("player_id")
        .agg(sum_money("bet_amount").alias("total_wagered"))
        .orderBy(F.desc_nulls_last("total_wagered"), F.asc_nulls_first("player_id"))
        .limit(n)
    )


def top_wagerers(bets: DataFrame, n: int = 10) -> DataFrame:
    """The n player ids with the largest total stake, known players or not."""
    return _top_by_stake(bets, n)


TOP_WAGERERS_SQL = """
SELECT player_id, sum(bet_amount)::DECIMAL(18,2) AS total_wagered
FROM bets GROUP BY player_id
ORDER BY total_wagered DESC NULLS LAST, player_id NULLS FIRST LIMIT 10
"""

SETTLED_STATUSES = ["won", "lost"]


def top_settled_wagerers(bets: DataFrame, n: int = 10) -> DataFrame:
    """``top_wagerers`` over settled bets, meaning status exactly won or lost."""
    return _top_by_stake(bets.where(F.col("bet_status").isin(SETTLED_STATUSES)), n)


TOP_SETTLED_WAGERERS_SQL = """
SELECT player_id, sum(bet_amount)::DECIMAL(18,2) AS total_wagered
FROM bets WHERE bet_status IN ('won', 'lost') GROUP BY player_id
ORDER BY total_wagered DESC NULLS LAST, player_id NULLS FIRST LIMIT 10
"""


def daily_betting_trends(bets: DataFrame) -> DataFrame:
    """Bets, stake and mean stake per UTC calendar day."""
    return (
        bets.groupBy(_bet_date().alias("bet_date"))
        .agg(
            F.count(F.lit(1)).alias("bets"),
            sum_money("bet_amount").alias("wagered"),
            mean_money("bet_amount").alias("avg_bet"),
        )
        .orderBy("bet_date")
    )


DAILY_BETTING_TRENDS_SQL = f"""
SELECT CAST(timezone('UTC', bet_timestamp) AS DATE) AS bet_date, count(*)::BIGINT AS bets,
       sum(bet_amount)::DECIMAL(18,2) AS wagered,
       {sql_mean("sum(bet_amount)", "count(*)")} AS avg_bet
FROM bets GROUP BY 1 ORDER BY 1
"""

# ------------------------------------------------------------------ bets x players


def _stake_per_player(bets: DataFrame) -> DataFrame:
    """Bets pre-aggregated to one row per player id (rows, stake)."""
    return bets.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("_bets"), F.sum("bet_amount").alias("_stake")
    )


def top_players(bets: DataFrame, players: DataFrame, n: int = 10) -> DataFrame:
    """The n known players with the largest stake, with their bet counts.

    Bets are aggregated per player before the join, so the join sees one row per
    bettor and a player holding a large share of all bets costs nothing extra.
    """
    per_player = _stake_per_player(bets)
    return (
        per_player.join(players.select("player_id", "username", "vip_tier"), "player_id")
        .select(
            "player_id",
            "username",
            "vip_tier",
            F.col("_bets").alias("total_bets"),
            to_money("_stake").alias("total_wagered"),
        )
        .orderBy(F.desc_nulls_last("total_wagered"), F.asc("player_id"))
        .limit(n)
    )


TOP_PLAYERS_SQL = """
SELECT p.player_id, p.username, p.vip_tier, count(*)::BIGINT AS total_bets,
       sum(b.bet_amount)::DECIMAL(18,2) AS total_wagered
FROM bets b JOIN players p ON b.player_id = p.player_id
GROUP BY p.player_id, p.username, p.vip_tier
ORDER BY total_wagered DESC NULLS LAST, p.player_id LIMIT 10
"""


def player_bet_stats(players: DataFrame, bets: DataFrame, n: int = 20) -> DataFrame:
    """The n players with the largest stake through a left join; non-bettors rank last."""
    per_player = _stake_per_player(bets)
    return (
        players.select("player_id", "username", "vip_tier")
        .join(per_player, "player_id", "left")
        .select(
            "player_id",
            "username",
            "vip_tier",
            F.coalesce(F.col("_bets"), F.lit(0).cast("bigint")).alias("total_bets"),
            to_money("_stake").alias("total_wagered"),
        )
        .orderBy(F.desc_nulls_last("total_wagered"), F.asc("player_id"))
        .limit(n)
    )


PLAYER_BET_STATS_SQL = """
SELECT p.player_id, p.username, p.vip_tier, count(b.bet_id)::BIGINT AS total_bets,
       sum(b.bet_amount)::DECIMAL(18,2) AS total_wagered
FROM players p LEFT JOIN bets b ON b.player_id = p.player_id
GROUP BY p.player_id, p.username, p.vip_tier
ORDER BY total_wagered DESC NULLS LAST, p.player_id LIMIT 20
"""


def vip_tier_analysis(players: DataFrame, bets: DataFrame) -> DataFrame:
    """Players, bets and stake per VIP tier, counting players who never bet.

    The mean stake is rebuilt from per-player partial sums exactly as ``avg`` would
    give it (six places, then two).  Tiers outside the documented four come first,
    then platinum, gold, silver, basic.
    """
    per_player = _stake_per_player(bets)
    joined = players.select("player_id", "vip_tier").join(per_player, "player_id", "left")
    agg = joined.groupBy("vip_tier").agg(
        F.count_distinct("player_id").alias("player_count"),
        F.sum("_bets").alias("_n"),
        F.sum("_stake").alias("_stake"),
    )
    rank = F.coalesce(
        F.array_position(F.array(*[F.lit(t) for t in TIER_ORDER]), F.col("vip_tier")),
        F.lit(0),
    )
    return (
        agg.select(
            "vip_tier",
            "player_count",
            F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("total_bets"),
            mean_of("_stake", "_n").alias("avg_bet"),
            to_money("_stake").alias("total_wagered"),
            rank.alias("_rank"),
        )
        .orderBy("_rank", F.asc_nulls_first("vip_tier"))
        .drop("_rank")
    )


VIP_TIER_ANALYSIS_SQL = f"""
SELECT p.vip_tier, count(DISTINCT p.player_id)::BIGINT AS player_count,
       count(b.bet_id)::BIGINT AS total_bets,
       {sql_mean("sum(b.bet_amount)", "count(b.bet_amount)")} AS avg_bet,
       sum(b.bet_amount)::DECIMAL(18,2) AS total_wagered
FROM players p LEFT JOIN bets b ON p.player_id = b.player_id
GROUP BY p.vip_tier
ORDER BY CASE p.vip_tier WHEN 'platinum' THEN 1 WHEN 'gold' THEN 2 WHEN 'silver' THEN 3
         WHEN 'basic' THEN 4 ELSE 0 END, p.vip_tier NULLS FIRST
"""

# -------------------------------------------------------------------- bets x games


def _with_game(bets: DataFrame, games: DataFrame, *cols: str) -> DataFrame:
    catalog = games.select("game_id", *cols)
    return bets.join(catalog, "game_id")


def top_games_by_revenue(bets: DataFrame, games: DataFrame, n: int = 10) -> DataFrame:
    """The n game titles (name and type) that earned the house most."""
    joined = _with_game(bets, games, "game_name", "game_type")
    agg = joined.groupBy("game_name", "game_type").agg(
        F.count(F.lit(1)).alias("plays"),
        sum_money("bet_amount").alias("wagered"),
        sum_cents("payout_amount").alias("paid_out"),
    )
    return (
        agg.withColumn("revenue", (F.col("wagered") - F.col("paid_out")).cast(MONEY))
        .orderBy(
            F.desc_nulls_last("revenue"),
            F.asc_nulls_first("game_name"),
            F.asc_nulls_first("game_type"),
        )
        .limit(n)
    )


TOP_GAMES_BY_REVENUE_SQL = """
SELECT g.game_name, g.game_type, count(*)::BIGINT AS plays,
       sum(b.bet_amount)::DECIMAL(18,2) AS wagered,
       sum(round(b.payout_amount, 2))::DECIMAL(18,2) AS paid_out,
       (sum(b.bet_amount) - sum(round(b.payout_amount, 2)))::DECIMAL(18,2) AS revenue
FROM bets b JOIN games g ON b.game_id = g.game_id
GROUP BY g.game_name, g.game_type
ORDER BY revenue DESC NULLS LAST, g.game_name, g.game_type LIMIT 10
"""


def game_performance(bets: DataFrame, games: DataFrame) -> DataFrame:
    """Plays, stake, payout and revenue of every game title, without a limit.

    Revenue sums per-row differences, so a row with a null payout adds nothing to it
    even though its stake counts in ``wagered``.
    """
    joined = _with_game(bets, games, "game_name", "game_type")
    return joined.groupBy("game_name", "game_type").agg(
        F.count(F.lit(1)).alias("plays"),
        sum_money("bet_amount").alias("wagered"),
        sum_cents("payout_amount").alias("paid_out"),
        F.sum(F.col("bet_amount") - cents("payout_amount")).cast(MONEY).alias("revenue"),
    )


GAME_PERFORMANCE_SQL = """
SELECT g.game_name, g.game_type, count(*)::BIGINT AS plays,
       sum(b.bet_amount)::DECIMAL(18,2) AS wagered,
       sum(round(b.payout_amount, 2))::DECIMAL(18,2) AS paid_out,
       sum(b.bet_amount - round(b.payout_amount, 2))::DECIMAL(18,2) AS revenue
FROM bets b JOIN games g ON b.game_id = g.game_id
GROUP BY g.game_name, g.game_type
"""


def daily_revenue_by_game_type(bets: DataFrame, games: DataFrame) -> DataFrame:
    """House revenue (stake minus payout in cents) per game type and UTC day."""
    joined = _with_game(bets, games, "game_type")
    return joined.groupBy("game_type", _bet_date().alias("bet_date")).agg(
        F.sum(F.col("bet_amount") - cents("payout_amount")).cast(MONEY).alias("net_revenue")
    )


DAILY_REVENUE_BY_GAME_TYPE_SQL = """
SELECT g.game_type, CAST(timezone('UTC', b.bet_timestamp) AS DATE) AS bet_date,
       sum(b.bet_amount - round(b.payout_amount, 2))::DECIMAL(18,2) AS net_revenue
FROM bets b JOIN games g ON b.game_id = g.game_id GROUP BY 1, 2
"""


def jackpot_wins(bets: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """Jackpot bets with player name and game title, largest win first.

    The jackpot filter runs before both joins, so only jackpot rows are shuffled.
    """
    jackpots = bets.where(F.col("is_jackpot")).select(
        "bet_id", "player_id", "game_id", "bet_amount", "jackpot_amount", "bet_timestamp"
    )
    with_game = jackpots.join(games.select("game_id", "game_name"), "game_id")
    return (
        with_game.join(players.select("player_id", "username"), "player_id")
        .select(
            "bet_id",
            "player_id",
            "username",
            "game_name",
            "bet_amount",
            F.col("jackpot_amount").cast(MONEY).alias("jackpot_won"),
            "bet_timestamp",
        )
        .orderBy(F.desc_nulls_last("jackpot_won"), F.asc("bet_id"))
    )


JACKPOT_WINS_SQL = """
SELECT b.bet_id, b.player_id, p.username, g.game_name, b.bet_amount,
       b.jackpot_amount::DECIMAL(18,2) AS jackpot_won, b.bet_timestamp
FROM bets b JOIN players p ON b.player_id = p.player_id JOIN games g ON b.game_id = g.game_id
WHERE b.is_jackpot ORDER BY jackpot_won DESC NULLS LAST, b.bet_id
"""

# ------------------------------------------------------------------------ sessions


def _exact_mean_2dp(total, count):
    """Mean of whole numbers rounded half up (away from zero) to two places, computed in
    integer arithmetic so no binary fraction decides the rounding: with
    ``a = |total| x 200 + count`` and ``b = 2 x count``, the rounded mean in hundredths
    is ``floor(a / b) = (a - a mod b) / b``, an exact quotient."""
    a = (F.abs(total) * 200 + count).cast("long")
    b = (F.lit(2) * count).cast("long")
    hundredths = ((a - F.pmod(a, b)) / b).cast("long")
    return F.when(count > 0, F.signum(total) * hundredths / 100.0)


def device_platform_sessions(sessions: DataFrame) -> DataFrame:
    """Ended sessions per device and platform with mean bets and stake per session."""
    return (
        sessions.where(F.col("session_status") == "ended")
        .groupBy("device_type", "platform")
        .agg(
            F.count(F.lit(1)).alias("session_count"),
            _exact_mean_2dp(F.sum("total_bets"), F.count("total_bets")).alias("avg_bets_per_session"),
            mean_money("total_wagered").alias("avg_wagered"),
        )
        .orderBy(F.desc("session_count"), "device_type", "platform")
    )


DEVICE_PLATFORM_SESSIONS_SQL = f"""
SELECT device_type, platform, count(*)::BIGINT AS session_count,
       round(sum(total_bets)::DECIMAL(38,10) / count(*), 2)::DOUBLE AS avg_bets_per_session,
       {sql_mean("sum(total_wagered)", "count(*)")} AS avg_wagered
FROM game_sessions WHERE session_status = 'ended'
GROUP BY device_type, platform ORDER BY session_count DESC, device_type, platform
"""


def device_session_averages(sessions: DataFrame) -> DataFrame:
    """Mean session minutes, bets and stake per device type over all sessions."""
    return sessions.groupBy("device_type").agg(
        F.avg(F.col("session_duration_seconds") / F.lit(60.0)).alias("avg_session_minutes"),
        F.avg(F.col("total_bets").cast("double")).alias("avg_bets_per_session"),
        F.avg(F.col("total_wagered").cast("double")).alias("avg_wagered_per_session"),
    )


DEVICE_SESSION_AVERAGES_SQL = """
SELECT device_type, avg(session_duration_seconds / 60.0)::DOUBLE AS avg_session_minutes,
       avg(total_bets)::DOUBLE AS avg_bets_per_session,
       avg(total_wagered::DOUBLE)::DOUBLE AS avg_wagered_per_session
FROM game_sessions GROUP BY device_type
"""

# -------------------------------------------------------------------- transactions


def transaction_summary(transactions: DataFrame) -> DataFrame:
    """Count and signed amount per transaction type and status, every version counted."""
    return (
        transactions.groupBy("transaction_type", "status")
        .agg(F.count(F.lit(1)).alias("count"), sum_money("amount").alias("total_amount"))
        .orderBy(F.asc_nulls_first("transaction_type"), F.desc("count"), F.asc_nulls_first("status"))
    )


TRANSACTION_SUMMARY_SQL = """
SELECT transaction_type, status, count(*)::BIGINT AS count,
       sum(amount)::DECIMAL(18,2) AS total_amount
FROM wallet_transactions GROUP BY 1, 2
ORDER BY transaction_type NULLS FIRST, count DESC, status NULLS FIRST
"""

# ------------------------------------------------------------------- players, games


def vip_tier_distribution(players: DataFrame) -> DataFrame:
    """Players and their percentage per VIP tier; the share uses a window over the
    handful of tier groups, not a second pass over players."""
    from pyspark.sql import Window

    counts = players.groupBy("vip_tier").agg(F.count(F.lit(1)).alias("player_count"))
    total = F.sum("player_count").over(Window.partitionBy(F.lit(1)))
    return (
        counts.select(
            "vip_tier",
            "player_count",
            percent("player_count", total).cast(T.DecimalType(4, 1)).alias("pct"),
        ).orderBy(F.asc_nulls_first("vip_tier"))
    )


VIP_TIER_DISTRIBUTION_SQL = """
SELECT vip_tier, count(*)::BIGINT AS player_count,
       round(count(*)::DECIMAL(38,10) * 100 / sum(count(*)) OVER (), 1)::DECIMAL(4,1) AS pct
FROM players GROUP BY vip_tier ORDER BY vip_tier NULLS FIRST
"""


def player_status_counts(players: DataFrame) -> DataFrame:
    """Players per account status, alphabetical."""
    return (
        players.groupBy("status")
        .agg(F.count(F.lit(1)).alias("player_count"))
        .orderBy(F.asc_nulls_first("status"))
    )


PLAYER_STATUS_COUNTS_SQL = """
SELECT status, count(*)::BIGINT AS player_count FROM players GROUP BY status
ORDER BY status NULLS FIRST
"""


def top_countries(players: DataFrame, n: int = 5) -> DataFrame:
    """The n countries (exact text) with the most players."""
    return (
        players.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("player_count"))
        .orderBy(F.desc("player_count"), F.asc("country"))
        .limit(n)
    )


TOP_COUNTRIES_SQL = """
SELECT country, count(*)::BIGINT AS player_count FROM players WHERE country IS NOT NULL
GROUP BY country ORDER BY player_count DESC, country LIMIT 5
"""


def game_type_counts(games: DataFrame) -> DataFrame:
    """Catalog games per game type, alphabetical."""
    return (
        games.groupBy("game_type")
        .agg(F.count(F.lit(1)).alias("game_count"))
        .orderBy(F.asc_nulls_first("game_type"))
    )


GAME_TYPE_COUNTS_SQL = """
SELECT game_type, count(*)::BIGINT AS game_count FROM games GROUP BY game_type
ORDER BY game_type NULLS FIRST
"""


def top_providers(games: DataFrame, n: int = 5) -> DataFrame:
    """The n providers (exact text) with the most catalog games."""
    return (
        games.groupBy("provider")
        .agg(F.count(F.lit(1)).alias("game_count"))
        .orderBy(F.desc("game_count"), F.asc_nulls_first("provider"))
        .limit(n)
    )


TOP_PROVIDERS_SQL = """
SELECT provider, count(*)::BIGINT AS game_count FROM games GROUP BY provider
ORDER BY game_count DESC, provider NULLS FIRST LIMIT 5
"""


def daily_partition_totals(partitioned_bets: DataFrame) -> DataFrame:
    """Stake, payout in cents and bet count per ``bet_date`` partition.

    ``partitioned_bets`` is a scan of the date-partitioned bets layout; grouping on the
    partition column needs no per-row date computation.
    """
    return partitioned_bets.groupBy("bet_date").agg(
        sum_money("bet_amount").alias("total_wagered"),
        sum_cents("payout_amount").alias("total_payout"),
        F.count(F.lit(1)).alias("bet_count"),
    )


DAILY_PARTITION_TOTALS_SQL = """
SELECT CAST(timezone('UTC', bet_timestamp) AS DATE) AS bet_date,
       sum(bet_amount)::DECIMAL(18,2) AS total_wagered,
       sum(round(payout_amount, 2))::DECIMAL(18,2) AS total_payout,
       count(*)::BIGINT AS bet_count
FROM bets GROUP BY 1
"""
