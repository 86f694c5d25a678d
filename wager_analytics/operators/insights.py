"""Player, game and payment insights built from the facts.

Each fact is first reduced to one row per business key ("each bet_id once"), then
aggregated per entity before any join, so joins see one row per player or game and
never a whole fact table.  Multi-level summaries (day, month, total) aggregate the
fact once to the finest level and roll the small result up.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wager_analytics.functions.money import cents, exact_round_ratio, ratio
from wager_analytics.operators.joins import copies_once
from wager_analytics.operators.quality import latest_versions
from wager_analytics.schemas import MONEY, PAYOUT


def _zero():
    return F.lit(0).cast(MONEY)


def _paid_cents():
    return F.coalesce(cents("payout_amount"), _zero())


def _once(bets: DataFrame, *columns: str) -> DataFrame:
    """Each bet once, projected to ``columns`` (the bet id always included)."""
    return copies_once(bets, "bet_id", *[c for c in columns if c != "bet_id"])


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def churn_risk(bets: DataFrame, as_of="2026-06-01", idle_days: int = 30) -> DataFrame:
    """Idle days, active days and stake per bettor as of a date, with an at-risk flag.

    Only bets placed before ``as_of`` (UTC midnight) count, each bet id once.  The
    fact is reduced to (player, day) first, so the per-player step reads at most one
    row per active day.
    """
    cutoff = _as_date(as_of)
    cutoff_ts = F.lit(cutoff).cast("timestamp")
    early = _once(bets.where(F.col("bet_timestamp") < cutoff_ts), "player_id", "bet_amount", "bet_timestamp")
    per_day = early.groupBy("player_id", F.to_date("bet_timestamp").alias("d")).agg(
        F.max("bet_timestamp").alias("_last"), F.sum("bet_amount").alias("_stake")
    )
    per_player = per_day.groupBy("player_id").agg(
        F.max("_last").alias("last_bet_at"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("_stake").cast(MONEY).alias("total_wagered"),
    )
    days_idle = F.datediff(F.lit(cutoff), F.to_date("last_bet_at")).cast("int")
    return per_player.select(
        "player_id",
        "last_bet_at",
        days_idle.alias("days_idle"),
        "active_days",
        "total_wagered",
        (days_idle >= idle_days).alias("at_risk"),
    )


CHURN_RISK_SQL = """
WITH b AS (SELECT DISTINCT ON (bet_id) * FROM bets
           WHERE bet_timestamp < TIMESTAMPTZ '2026-06-01 00:00:00+00')
SELECT player_id, max(bet_timestamp) AS last_bet_at,
       (DATE '2026-06-01' - CAST(timezone('UTC', max(bet_timestamp)) AS DATE))::INTEGER AS days_idle,
       count(DISTINCT CAST(timezone('UTC', bet_timestamp) AS DATE))::BIGINT AS active_days,
       sum(bet_amount)::DECIMAL(18,2) AS total_wagered,
       (DATE '2026-06-01' - CAST(timezone('UTC', max(bet_timestamp)) AS DATE)) >= 30 AS at_risk
FROM b GROUP BY player_id
"""


def geographic_distribution(players: DataFrame, bets: DataFrame) -> DataFrame:
    """Players, bettors, stake and house revenue per country (as stored, null a group)."""
    per_player = _once(bets, "player_id", "bet_amount", "payout_amount").groupBy("player_id").agg(
        F.sum("bet_amount").alias("_stake"), F.sum(_paid_cents()).alias("_paid")
    )
    joined = players.select("player_id", "country").join(per_player, "player_id", "left")
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("players"),
        F.count("_stake").alias("bettors"),
        F.coalesce(F.sum("_stake"), _zero()).cast(MONEY).alias("wagered"),
        F.coalesce(F.sum(F.col("_stake") - F.col("_paid")), _zero()).cast(MONEY).alias("revenue"),
    )


GEOGRAPHIC_DISTRIBUTION_SQL = """
WITH b AS (SELECT DISTINCT ON (bet_id) * FROM bets),
pp AS (SELECT player_id, sum(bet_amount) AS s, sum(coalesce(round(payout_amount, 2), 0)) AS p
       FROM b GROUP BY player_id)
SELECT country, count(*)::BIGINT AS players, count(pp.s)::BIGINT AS bettors,
       coalesce(sum(pp.s), 0)::DECIMAL(18,2) AS wagered,
       coalesce(sum(pp.s - pp.p), 0)::DECIMAL(18,2) AS revenue
FROM players LEFT JOIN pp USING (player_id) GROUP BY country
"""


def rtp_validation(
    bets: DataFrame, games: DataFrame, tolerance="5.00", min_plays: int = 1000
) -> DataFrame:
    """Observed return to player on settled bets against each game's advertised RTP.

    Flags games with at least ``min_plays`` settled bets whose observed RTP is more
    than ``tolerance`` percentage points away from the advertised figure.
    """
    settled = bets.where(F.col("bet_status").isin("won", "lost") & F.col("payout_amount").isNotNull())
    per_game = _once(settled, "game_id", "bet_amount", "payout_amount").groupBy("game_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.sum("bet_amount").cast(MONEY).alias("wagered"),
        F.sum("payout_amount").cast(PAYOUT).alias("paid"),
    )
    catalog = games.select("game_id", F.col("rtp").alias("advertised_rtp"))
    out = per_game.join(catalog, "game_id")
    observed = exact_round_ratio(F.col("paid") * F.lit(100), F.col("wagered"), 2, num_scale=4, den_scale=2).cast(MONEY)
    deviation = (observed - F.col("advertised_rtp")).cast(MONEY)
    tol = F.lit(Decimal(str(tolerance)))
    return out.select(
        "game_id",
        "plays",
        "wagered",
        "paid",
        observed.alias("observed_rtp"),
        "advertised_rtp",
        deviation.alias("deviation"),
        F.coalesce((F.col("plays") >= min_plays) & (F.abs(deviation) > tol), F.lit(False)).alias("flagged"),
    )


RTP_VALIDATION_SQL = """
WITH b AS (SELECT DISTINCT ON (bet_id) * FROM bets
           WHERE bet_status IN ('won', 'lost') AND payout_amount IS NOT NULL),
g AS (SELECT game_id, count(*) AS plays, sum(bet_amount) AS w, sum(payout_amount) AS p
      FROM b GROUP BY game_id),
o AS (SELECT g.*, games.rtp,
             round(p::DECIMAL(38,10) * 100 / nullif(w, 0), 2)::DECIMAL(18,2) AS obs
      FROM g JOIN games USING (game_id))
SELECT game_id, plays::BIGINT AS plays, w::DECIMAL(18,2) AS wagered, p::DECIMAL(18,4) AS paid,
       obs AS observed_rtp, rtp AS advertised_rtp, (obs - rtp)::DECIMAL(18,2) AS deviation,
       coalesce(plays >= 1000 AND abs(obs - rtp) > 5.00, false) AS flagged
FROM o
"""


def game_popularity_trends(bets: DataFrame) -> DataFrame:
    """Weekly plays per game id, its dense rank within the week, and the change from
    the game's previous week with play.  Windows run over the (week, game) summary."""
    week = F.to_date(F.date_trunc("week", F.col("bet_timestamp")))
    weekly = _once(bets, "game_id", "bet_timestamp").groupBy(
        week.alias("week_start"), "game_id"
    ).agg(F.count(F.lit(1)).alias("plays"))
    in_week = Window.partitionBy("week_start").orderBy(F.desc("plays"))
    by_game = Window.partitionBy("game_id").orderBy("week_start")
    prev = F.lag("plays").over(by_game)
    return weekly.select(
        "week_start",
        "game_id",
        "plays",
        F.dense_rank().over(in_week).cast("int").alias("rank"),
        prev.alias("prev_plays"),
        (F.col("plays") - prev).alias("change"),
    )


GAME_POPULARITY_TRENDS_SQL = """
WITH b AS (SELECT DISTINCT ON (bet_id) * FROM bets),
w AS (SELECT CAST(date_trunc('week', timezone('UTC', bet_timestamp)) AS DATE) AS week_start,
             game_id, count(*) AS plays FROM b GROUP BY 1, 2)
SELECT week_start, game_id, plays::BIGINT AS plays,
       dense_rank() OVER (PARTITION BY week_start ORDER BY plays DESC)::INTEGER AS rank,
       lag(plays) OVER (PARTITION BY game_id ORDER BY week_start)::BIGINT AS prev_plays,
       (plays - lag(plays) OVER (PARTITION BY game_id ORDER BY week_start))::BIGINT AS change
FROM w
"""


def provider_performance(bets: DataFrame, games: DataFrame) -> DataFrame:
    """Games played, players, stake, revenue and RTP per provider (exact text).

    Bets are first reduced to one row per (game, player) so the two distinct counts
    work on that summary rather than on every bet.
    """
    per_pair = _once(bets, "game_id", "player_id", "bet_amount", "payout_amount").groupBy("game_id", "player_id").agg(
        F.sum("bet_amount").alias("_stake"), F.sum(_paid_cents()).alias("_paid")
    )
    catalog = games.select("game_id", "provider")
    agg = per_pair.join(catalog, "game_id").groupBy("provider").agg(
        F.count_distinct("game_id").alias("games_played"),
        F.count_distinct("player_id").alias("players"),
        F.sum("_stake").cast(MONEY).alias("wagered"),
        F.sum("_paid").cast(MONEY).alias("paid"),
    )
    rtp = exact_round_ratio(F.col("paid") * F.lit(100), F.col("wagered"), 2, num_scale=2, den_scale=2)
    return agg.select(
        "provider",
        "games_played",
        "players",
        "wagered",
        "paid",
        (F.col("wagered") - F.col("paid")).cast(MONEY).alias("revenue"),
        F.when(F.col("wagered") != 0, rtp).cast(MONEY).alias("rtp"),
    )


PROVIDER_PERFORMANCE_SQL = """
WITH b AS (SELECT DISTINCT ON (bet_id) * FROM bets),
a AS (SELECT g.provider, count(DISTINCT b.game_id) AS gp, count(DISTINCT b.player_id) AS pl,
             sum(b.bet_amount) AS w, sum(coalesce(round(b.payout_amount, 2), 0)) AS p
      FROM b JOIN games g USING (game_id) GROUP BY g.provider)
SELECT provider, gp::BIGINT AS games_played, pl::BIGINT AS players, w::DECIMAL(18,2) AS wagered,
       p::DECIMAL(18,2) AS paid, (w - p)::DECIMAL(18,2) AS revenue,
       round(p::DECIMAL(38,10) * 100 / nullif(w, 0), 2)::DECIMAL(18,2) AS rtp
FROM a
"""


def revenue_rollup(bets: DataFrame) -> DataFrame:
    """House revenue by day, by month and in total, in one result.

    Bets are reduced to one row per day first; ``rollup`` over that small summary
    produces the month and total levels from the same numbers.
    """
    revenue = F.col("bet_amount") - _paid_cents()
    daily = _once(bets, "bet_amount", "payout_amount", "bet_timestamp").groupBy(F.to_date("bet_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("_bets"), F.sum(revenue).alias("_rev")
    )
    rolled = (
        daily.withColumn("month", F.trunc("day", "month"))
        .rollup("month", "day")
        .agg(F.sum("_bets").alias("bets"), F.sum("_rev").cast(MONEY).alias("revenue"), F.grouping_id().alias("_g"))
    )
    level = F.when(F.col("_g") == 0, "day").when(F.col("_g") == 1, "month").otherwise("total")
    period = F.when(F.col("_g") == 0, F.col("day")).when(F.col("_g") == 1, F.col("month"))
    return rolled.select(
        level.alias("level"), period.alias("period_start"), F.col("bets").cast("bigint"), "revenue"
    )


REVENUE_ROLLUP_SQL = """
WITH b AS (SELECT DISTINCT ON (bet_id) *, CAST(timezone('UTC', bet_timestamp) AS DATE) AS d FROM bets),
r AS (SELECT d, bet_amount - coalesce(round(payout_amount, 2), 0) AS rev FROM b)
SELECT 'day' AS level, d AS period_start, count(*)::BIGINT AS bets, sum(rev)::DECIMAL(18,2) AS revenue
FROM r GROUP BY d
UNION ALL
SELECT 'month', CAST(date_trunc('month', d) AS DATE), count(*)::BIGINT, sum(rev)::DECIMAL(18,2)
FROM r GROUP BY 2
UNION ALL
SELECT 'total', NULL, count(*)::BIGINT, sum(rev)::DECIMAL(18,2) FROM r
"""


def payment_method_analysis(transactions: DataFrame) -> DataFrame:
    """Count, volume, fees and completion rate per payment method and type, using the
    latest version of each transaction id."""
    latest = latest_versions(
        transactions.select("transaction_id", "payment_method", "transaction_type", "status", "amount", "fee", "updated_at")
    ).where(F.col("payment_method").isNotNull())
    done = F.col("status") == "completed"
    agg = latest.groupBy("payment_method", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(done).alias("completed"),
        F.coalesce(F.sum(F.when(done, F.col("amount"))), _zero()).cast(MONEY).alias("volume"),
        F.coalesce(F.sum(F.when(done, F.col("fee"))), _zero()).cast(MONEY).alias("fees"),
    )
    return agg.withColumn(
        "completion_rate", ratio("completed", "transactions", 4).cast(T.DecimalType(5, 4))
    )


PAYMENT_METHOD_ANALYSIS_SQL = """
WITH l AS (SELECT DISTINCT ON (transaction_id) * FROM wallet_transactions
           ORDER BY transaction_id, updated_at DESC)
SELECT payment_method, transaction_type, count(*)::BIGINT AS transactions,
       count(*) FILTER (WHERE status = 'completed')::BIGINT AS completed,
       coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0)::DECIMAL(18,2) AS volume,
       coalesce(sum(fee) FILTER (WHERE status = 'completed'), 0)::DECIMAL(18,2) AS fees,
       round((count(*) FILTER (WHERE status = 'completed'))::DECIMAL(38,10) / count(*), 4)::DECIMAL(5,4)
         AS completion_rate
FROM l WHERE payment_method IS NOT NULL GROUP BY 1, 2
"""


def retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Share of each first-session month's players who play again k months later,
    for every k up to the last month with any session."""
    month = F.trunc(F.to_date("session_start"), "month")
    player_months = sessions.select("player_id", month.alias("month")).distinct()
    cohorts = player_months.groupBy("player_id").agg(F.min("month").alias("cohort_month"))
    months_after = F.months_between("month", "cohort_month").cast("int")
    active = (
        player_months.join(cohorts, "player_id")
        .groupBy("cohort_month", months_after.alias("months_after"))
        .agg(F.count(F.lit(1)).alias("active_players"))
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_players"))
    last_month = player_months.groupBy("month").agg(F.lit(1).alias("_one"))
    last = last_month.select(F.max("month").over(Window.partitionBy("_one")).alias("_last"), "month")
    grid = sizes.join(last, sizes.cohort_month == last.month).select(
        "cohort_month",
        "cohort_players",
        F.explode(F.sequence(F.lit(0), F.months_between("_last", "cohort_month").cast("int"))).alias("months_after"),
    )
    out = grid.join(active, ["cohort_month", "months_after"], "left")
    active_n = F.coalesce(F.col("active_players"), F.lit(0)).cast("bigint")
    return out.select(
        "cohort_month",
        F.col("months_after").cast("int"),
        "cohort_players",
        active_n.alias("active_players"),
        ratio(active_n, "cohort_players", 4).cast(T.DecimalType(5, 4)).alias("retention"),
    )


RETENTION_COHORTS_SQL = """
WITH pm AS (SELECT DISTINCT player_id, CAST(date_trunc('month', timezone('UTC', session_start)) AS DATE) AS m
            FROM game_sessions),
c AS (SELECT player_id, min(m) AS cm FROM pm GROUP BY player_id),
sz AS (SELECT cm, count(*) AS n FROM c GROUP BY cm),
lastm AS (SELECT max(m) AS lm FROM pm),
grid AS (SELECT cm, n, k FROM sz, lastm,
         range(0, CAST(date_diff('month', cm, lm) + 1 AS BIGINT)) t(k)),
act AS (SELECT c.cm, date_diff('month', c.cm, pm.m) AS k, count(*) AS a
        FROM pm JOIN c USING (player_id) GROUP BY 1, 2)
SELECT grid.cm AS cohort_month, grid.k::INTEGER AS months_after, grid.n::BIGINT AS cohort_players,
       coalesce(a, 0)::BIGINT AS active_players,
       round(coalesce(a, 0)::DECIMAL(38,10) / grid.n, 4)::DECIMAL(5,4) AS retention
FROM grid LEFT JOIN act ON grid.cm = act.cm AND grid.k = act.k
"""


def stake_quantiles_by_game_type(bets: DataFrame, games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile stake per game type.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/``accuracy`` of the group size) and merges sketches across partitions, so a game
    type with a third of all bets needs no single-task sort.
    """
    catalog = games.select("game_id", "game_type")
    joined = _once(bets, "game_id", "bet_amount").join(catalog, "game_id")
    q = F.percentile_approx("bet_amount", [0.5, 0.9, 0.99], accuracy)
    return joined.groupBy("game_type").agg(F.count(F.lit(1)).alias("bets"), q.alias("_q")).select(
        "game_type",
        "bets",
        F.col("_q")[0].cast(MONEY).alias("p50"),
        F.col("_q")[1].cast(MONEY).alias("p90"),
        F.col("_q")[2].cast(MONEY).alias("p99"),
    )


def latest_transaction_state(transactions: DataFrame) -> DataFrame:
    """The current state of every money movement: its latest version by ``updated_at``."""
    cols = [
        "transaction_id",
        "player_id",
        "transaction_type",
        "amount",
        "status",
        "fee",
        "net_amount",
        "balance_before",
        "balance_after",
        "transaction_timestamp",
        "completed_timestamp",
        "updated_at",
    ]
    return latest_versions(transactions.select(*cols)).select(*cols)


LATEST_TRANSACTION_STATE_SQL = """
SELECT DISTINCT ON (transaction_id) transaction_id, player_id, transaction_type, amount, status, fee,
       net_amount, balance_before, balance_after, transaction_timestamp, completed_timestamp, updated_at
FROM wallet_transactions ORDER BY transaction_id, updated_at DESC
"""


def player_activity_summary(
    players: DataFrame,
    sessions: DataFrame,
    bets: DataFrame,
    transactions: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """One activity line per known player across sessions, bets, payments and audit
    events.  Each fact is aggregated per player on its own, then the four small
    summaries are joined to the player list."""
    s = sessions.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.min("session_start").alias("_s0"),
        F.max("session_start").alias("_s1"),
    )
    b = _once(bets, "player_id", "bet_amount", "bet_timestamp").groupBy("player_id").agg(
        F.count(F.lit(1)).alias("bets"),
        F.sum("bet_amount").alias("_wagered"),
        F.min("bet_timestamp").alias("_b0"),
        F.max("bet_timestamp").alias("_b1"),
    )
    completed_deposits = latest_versions(
        transactions.where((F.col("status") == "completed") & (F.col("transaction_type") == "deposit")).select(
            "transaction_id", "player_id", "amount", "updated_at"
        )
    ).groupBy("player_id").agg(F.sum("amount").alias("_deposits"))
    t = transactions.groupBy("player_id").agg(
        F.min("transaction_timestamp").alias("_t0"), F.max("transaction_timestamp").alias("_t1")
    )
    e = (
        events.where(F.col("player_id").isNotNull())
        .select("event_id", "player_id", "event_timestamp")
        .distinct()
        .groupBy("player_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min("event_timestamp").alias("_e0"),
            F.max("event_timestamp").alias("_e1"),
        )
    )
    joined = (
        players.select("player_id")
        .join(s, "player_id", "left")
        .join(b, "player_id", "left")
        .join(completed_deposits, "player_id", "left")
        .join(t, "player_id", "left")
        .join(e, "player_id", "left")
    )
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "player_id",
        F.coalesce("sessions", zero).alias("sessions"),
        F.coalesce("bets", zero).alias("bets"),
        F.coalesce(F.col("_wagered"), _zero()).cast(MONEY).alias("wagered"),
        F.coalesce(F.col("_deposits"), _zero()).cast(MONEY).alias("deposits"),
        F.coalesce("events", zero).alias("events"),
        F.least("_s0", "_b0", "_t0", "_e0").alias("first_seen"),
        F.greatest("_s1", "_b1", "_t1", "_e1").alias("last_seen"),
    )


PLAYER_ACTIVITY_SUMMARY_SQL = """
WITH b AS (SELECT DISTINCT ON (bet_id) * FROM bets),
e AS (SELECT DISTINCT ON (event_id) * FROM activity_events WHERE player_id IS NOT NULL),
d AS (SELECT DISTINCT ON (transaction_id) * FROM wallet_transactions
      WHERE status = 'completed' AND transaction_type = 'deposit'
      ORDER BY transaction_id, updated_at DESC),
times AS (SELECT player_id, session_start AS ts FROM game_sessions
          UNION ALL SELECT player_id, bet_timestamp FROM bets
          UNION ALL SELECT player_id, transaction_timestamp FROM wallet_transactions
          UNION ALL SELECT player_id, event_timestamp FROM activity_events)
SELECT p.player_id,
       (SELECT count(*) FROM game_sessions s WHERE s.player_id = p.player_id)::BIGINT AS sessions,
       (SELECT count(*) FROM b WHERE b.player_id = p.player_id)::BIGINT AS bets,
       coalesce((SELECT sum(bet_amount) FROM b WHERE b.player_id = p.player_id), 0)::DECIMAL(18,2) AS wagered,
       coalesce((SELECT sum(amount) FROM d WHERE d.player_id = p.player_id), 0)::DECIMAL(18,2) AS deposits,
       (SELECT count(*) FROM e WHERE e.player_id = p.player_id)::BIGINT AS events,
       (SELECT min(ts) FROM times WHERE times.player_id = p.player_id) AS first_seen,
       (SELECT max(ts) FROM times WHERE times.player_id = p.player_id) AS last_seen
FROM players p
"""


def arrival_delays(bets: DataFrame, events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How late rows arrive: per entity and UTC event day, the number of distinct
    records, the median, 99th percentile and largest delay in seconds between event
    time and arrival (``created_at``), and how many arrived more than a day late.

    Stream jobs bound their state with a watermark; these figures show which delay
    keeps which share of late rows.  Quantiles are approximate (a mergeable sketch per
    day, rank error about 1/``accuracy``); counts and maxima are exact.
    """

    def per_day(df: DataFrame, name: str, key: str, ts: str) -> DataFrame:
        rows = copies_once(df, key, ts, "created_at").where(F.col(ts).isNotNull() & F.col("created_at").isNotNull())
        delay = F.unix_seconds("created_at") - F.unix_seconds(ts)
        return rows.groupBy(F.to_date(ts).alias("event_date")).agg(
            F.count(F.lit(1)).alias("records"),
            F.percentile_approx(delay, [0.5, 0.99], accuracy).alias("_q"),
            F.max(delay).alias("max_delay_seconds"),
            F.count_if(delay > 86400).alias("over_one_day"),
        ).select(
            F.lit(name).alias("entity"),
            "event_date",
            "records",
            F.col("_q")[0].cast("bigint").alias("p50_delay_seconds"),
            F.col("_q")[1].cast("bigint").alias("p99_delay_seconds"),
            F.col("max_delay_seconds").cast("bigint"),
            "over_one_day",
        )

    return per_day(bets, "bets", "bet_id", "bet_timestamp").unionByName(
        per_day(events, "activity_events", "event_id", "event_timestamp")
    )
