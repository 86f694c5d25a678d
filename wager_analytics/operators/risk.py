"""Risk signals: unusual stakes, shared-IP accounts, payment alerts and session
anomalies, and one risk profile per flagged player.

Ordered, per-player computations use windows partitioned by player; bounded frames
(the last ``lookback`` bets, a trailing 24 hours) keep each window's state small.
Account linking builds a bounded edge list (crowded addresses are dropped before the
self-join, so each address yields at most ``n(n-1)/2`` pairs for ``n`` at most
``max_accounts_per_ip``) and finds connected components with the alternating
large-star / small-star method (Kiveris et al., "Connected Components in MapReduce
and Beyond", SoCC 2014), which converges in a logarithmic number of join rounds.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wager_analytics.functions.money import exact_round_ratio
from wager_analytics.operators.joins import copies_once
from wager_analytics.operators.ordered import DAY_SECONDS, earlier_max, lookback_stats
from wager_analytics.operators.quality import latest_versions
from wager_analytics.schemas import MONEY


def unusual_bets(
    bets: DataFrame,
    lookback: int = 20,
    factor: float | int | Decimal = 5,
    min_history: int = 5,
    bucket_seconds: int = DAY_SECONDS,
) -> DataFrame:
    """Stakes above ``factor`` times the mean of the player's previous ``lookback``
    stakes (by time, then bet id), given at least ``min_history`` earlier bets.

    The comparison is exact: ``stake x history > factor x sum of earlier stakes``.
    The lookback runs per (player, day) with a carry from earlier days, so a player
    holding a large share of all bets is spread over many tasks.
    """
    once = copies_once(bets, "bet_id", "player_id", "bet_amount", "bet_timestamp")
    hist = lookback_stats(
        once, "player_id", ["bet_timestamp", "bet_id"], "bet_amount", lookback, bucket_seconds, "history", "_sum"
    )
    k = F.lit(Decimal(str(factor)))
    unusual = (F.col("history") >= min_history) & (
        F.col("bet_amount") * F.col("history") > k * F.col("_sum")
    )
    baseline = exact_round_ratio(F.col("_sum"), F.col("history"), 2, num_scale=2)
    return hist.where(unusual).select(
        "bet_id",
        "player_id",
        "bet_amount",
        baseline.cast(MONEY).alias("baseline"),
        F.col("history").cast("int"),
    )


UNUSUAL_BETS_SQL = """
WITH b AS (SELECT DISTINCT ON (bet_id) bet_id, player_id, bet_amount, bet_timestamp FROM bets),
h AS (SELECT *, count(bet_amount) OVER w AS history, sum(bet_amount) OVER w AS s FROM b
      WINDOW w AS (PARTITION BY player_id ORDER BY bet_timestamp, bet_id
                   ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT bet_id, player_id, bet_amount,
       ((((s * 100)::BIGINT * 2 + history) // (2 * history))::DECIMAL(18,0) / 100)::DECIMAL(18,2) AS baseline,
       history::INTEGER AS history
FROM h WHERE history >= 5 AND bet_amount * history > 5 * s
"""


def _shared_addresses(sessions: DataFrame, max_accounts_per_ip: int) -> DataFrame:
    """(ip, player, sessions) for addresses used by at most ``max_accounts_per_ip`` players."""
    per_player = (
        sessions.where(F.col("ip_address").isNotNull())
        .groupBy("ip_address", "player_id")
        .agg(F.count(F.lit(1)).alias("_sessions"))
    )
    crowd = per_player.groupBy("ip_address").agg(F.count(F.lit(1)).alias("_players"))
    kept = crowd.where((F.col("_players") <= max_accounts_per_ip) & (F.col("_players") > 1))
    return per_player.join(kept.select("ip_address"), "ip_address")


def multi_account_pairs(sessions: DataFrame, max_accounts_per_ip: int = 10) -> DataFrame:
    """Unordered pairs of players sharing at least one not-crowded IP address, with the
    number of shared addresses and both players' sessions on them."""
    used = _shared_addresses(sessions, max_accounts_per_ip)
    a = used.select("ip_address", F.col("player_id").alias("player_a"), F.col("_sessions").alias("_sa"))
    b = used.select("ip_address", F.col("player_id").alias("player_b"), F.col("_sessions").alias("_sb"))
    pairs = a.join(b, "ip_address").where(F.col("player_a") < F.col("player_b"))
    return pairs.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("shared_ips"),
        F.sum(F.col("_sa") + F.col("_sb")).alias("sessions"),
    )


MULTI_ACCOUNT_PAIRS_SQL = """
WITH pp AS (SELECT ip_address, player_id, count(*) AS n FROM game_sessions
            WHERE ip_address IS NOT NULL GROUP BY 1, 2),
ok AS (SELECT ip_address FROM pp GROUP BY 1 HAVING count(*) <= 10)
SELECT a.player_id AS player_a, b.player_id AS player_b, count(*)::BIGINT AS shared_ips,
       sum(a.n + b.n)::BIGINT AS sessions
FROM pp a JOIN pp b ON a.ip_address = b.ip_address AND a.player_id < b.player_id
WHERE a.ip_address IN (SELECT ip_address FROM ok)
GROUP BY 1, 2
"""


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = both.join(mins, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    mins = oriented.groupBy("u").agg(F.min("v").alias("m"))
    spokes = oriented.join(mins, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    hubs = mins.select("u", F.col("m").alias("v"))
    out = spokes.unionByName(hubs)
    return out.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, max_rounds: int = 64, checkpoint: bool = True) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has columns ``u`` and ``v``.  Returns ``node, component``.  Each round's
    edge list is checkpointed to the cluster's checkpoint folder so the lineage stays
    short and a lost executor only recomputes one round.
    """
    current = edges.select("u", "v").where(F.col("u") != F.col("v")).distinct()
    if checkpoint:
        from wager_analytics.session import checkpoint_dir

        checkpoint_dir(current.sparkSession)
        current = current.checkpoint()
    for _ in range(max_rounds):
        step = _small_star(_large_star(current))
        if checkpoint:
            step = step.checkpoint()
        changed = step.exceptAll(current).limit(1).count() + current.exceptAll(step).limit(1).count()
        current = step
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    # After convergence every edge points a node at its component's smallest node.
    nodes = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))


def shared_ip_account_groups(sessions: DataFrame, max_accounts_per_ip: int = 10) -> DataFrame:
    """Groups of accounts linked directly or through others by shared IP addresses.

    One row per player in a group of two or more: the group id is the group's
    smallest player id.
    """
    pairs = multi_account_pairs(sessions, max_accounts_per_ip)
    labels = connected_components(pairs.select(F.col("player_a").alias("u"), F.col("player_b").alias("v")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("player_id"), F.col("component").alias("group_id"), "group_size"
    )


def transaction_alerts(transactions: DataFrame, limit="5000.00", hours: int = 24) -> DataFrame:
    """Heavy deposit activity within ``hours``, and withdrawals soon after a deposit.

    Completed rows only, latest version of each id.  ``deposit_velocity`` flags a
    deposit whose player's deposits in ``(t - hours, t]`` sum above ``limit``;
    ``quick_withdrawal`` flags a withdrawal whose player's latest deposit at or before
    it lies within ``hours`` before it.

    Windows run per (player, ``hours``-long time bucket).  Every deposit also appears,
    marked as look-back only, in the next bucket, which is all a row can reach within
    ``hours``; so a player's rows are spread over their active buckets, and each row
    still sees every deposit it needs.  Both alerts come from one pass over these rows.
    """
    cols = ["transaction_id", "player_id", "transaction_type", "amount", "transaction_timestamp", "updated_at", "status"]
    done = latest_versions(transactions.where(F.col("status") == "completed").select(*cols))
    span = hours * 3600 * 1_000_000
    t = F.unix_micros("transaction_timestamp")
    is_dep = F.col("_kind") == 0
    moves = done.where(F.col("transaction_type").isin("deposit", "withdrawal")).select(
        "transaction_id",
        "player_id",
        "amount",
        t.alias("_t"),
        F.when(F.col("transaction_type") == "deposit", 0).otherwise(1).alias("_kind"),
    )
    buckets_on = F.when(is_dep, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = moves.select("*", F.explode(buckets_on).alias("_on")).select(
        "*", (F.floor(F.col("_t") / F.lit(span)).cast("bigint") + F.col("_on")).alias("_bk")
    )
    bucket = Window.partitionBy("player_id", "_bk")
    upto = bucket.orderBy("_t", "_kind", "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    trailing = bucket.orderBy("_t").rangeBetween(-(span - 1), 0)
    # In this order, the rows that the first windows have sorted serve the second as they are.
    latest = rows.select(
        "*",
        F.last(F.when(is_dep, F.col("_t")), ignorenulls=True).over(upto).alias("_dep_t"),
        F.last(F.when(is_dep, F.col("amount")), ignorenulls=True).over(upto).alias("_dep_amount"),
    )
    marked = latest.select("*", F.sum(F.when(is_dep, F.col("amount"))).over(trailing).alias("_trailing"))
    heavy = F.when(F.col("_trailing") > F.lit(Decimal(str(limit))), F.lit("deposit_velocity"))
    quick = F.when(F.col("_t") - F.col("_dep_t") <= span, F.lit("quick_withdrawal"))
    alerts = marked.where(F.col("_on") == 0).select(
        "transaction_id",
        "player_id",
        F.when(is_dep, heavy).otherwise(quick).alias("alert"),
        "amount",
        F.when(is_dep, F.col("_trailing")).otherwise(F.col("_dep_amount")).cast(MONEY).alias("window_total"),
    )
    return alerts.where(F.col("alert").isNotNull())


TRANSACTION_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT ON (transaction_id) * FROM wallet_transactions WHERE status = 'completed'
           ORDER BY transaction_id, updated_at DESC),
dep AS (SELECT * FROM d WHERE transaction_type = 'deposit'),
v AS (SELECT a.transaction_id, a.player_id, a.amount,
             (SELECT sum(b.amount) FROM dep b WHERE b.player_id = a.player_id
                AND b.transaction_timestamp > a.transaction_timestamp - INTERVAL 24 HOUR
                AND b.transaction_timestamp <= a.transaction_timestamp) AS total
      FROM dep a),
w AS (SELECT x.transaction_id, x.player_id, x.amount,
             (SELECT b.amount FROM dep b WHERE b.player_id = x.player_id
                AND b.transaction_timestamp <= x.transaction_timestamp
              ORDER BY b.transaction_timestamp DESC, b.transaction_id DESC LIMIT 1) AS dep_amount,
             (SELECT max(b.transaction_timestamp) FROM dep b WHERE b.player_id = x.player_id
                AND b.transaction_timestamp <= x.transaction_timestamp) AS dep_t,
             x.transaction_timestamp AS t
      FROM d x WHERE x.transaction_type = 'withdrawal')
SELECT transaction_id, player_id, 'deposit_velocity' AS alert, amount,
       total::DECIMAL(18,2) AS window_total FROM v WHERE total > 5000.00
UNION ALL
SELECT transaction_id, player_id, 'quick_withdrawal', amount, dep_amount::DECIMAL(18,2)
FROM w WHERE dep_t IS NOT NULL AND t - dep_t <= INTERVAL 24 HOUR
"""


def session_anomalies(sessions: DataFrame, max_seconds: int = 14400, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Ended sessions that ran longer than ``max_seconds`` or began before an earlier
    session of the same player had ended (the latest end among the player's earlier
    sessions, by start then id, carried across days)."""
    ended = sessions.where((F.col("session_status") == "ended") & F.col("session_end").isNotNull()).select(
        "session_id", "player_id", "session_start", "session_end"
    )
    with_prev = earlier_max(ended, "player_id", ["session_start", "session_id"], "session_end", "_prev_end", bucket_seconds)
    span = F.unix_micros("session_end") - F.unix_micros("session_start")
    marked = with_prev.select(
        "session_id",
        "player_id",
        (span / F.lit(1_000_000)).cast("bigint").alias("seconds"),
        F.array(
            F.when(span > F.lit(max_seconds * 1_000_000), F.lit("overlong")),
            F.when(F.col("session_start") < F.col("_prev_end"), F.lit("overlap")),
        ).alias("_a"),
    )
    return marked.select("session_id", "player_id", F.explode("_a").alias("anomaly"), "seconds").where(
        F.col("anomaly").isNotNull()
    )


SESSION_ANOMALIES_SQL = """
WITH e AS (SELECT session_id, player_id, session_start, session_end,
                  max(session_end) OVER (PARTITION BY player_id ORDER BY session_start, session_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end,
                  CAST(trunc((epoch_us(session_end) - epoch_us(session_start)) / 1000000) AS BIGINT) AS seconds,
                  epoch_us(session_end) - epoch_us(session_start) AS us
           FROM game_sessions WHERE session_status = 'ended' AND session_end IS NOT NULL)
SELECT session_id, player_id, 'overlong' AS anomaly, seconds FROM e WHERE us > 14400::BIGINT * 1000000
UNION ALL
SELECT session_id, player_id, 'overlap', seconds FROM e WHERE session_start < prev_end
"""


def player_risk_flags(bets: DataFrame, transactions: DataFrame, sessions: DataFrame) -> DataFrame:
    """One risk profile per player flagged by any risk signal, with counts per signal.

    The signals are stacked as (player, metric counts) rows and summed per player, so
    no outer joins are needed and a player with many flags stays one group.
    """
    metrics = ["unusual_bets", "deposit_velocity", "quick_withdrawals", "overlapping_sessions", "overlong_sessions", "linked_accounts"]

    def stack(df: DataFrame, **values) -> DataFrame:
        return df.select(
            "player_id",
            *[(values[m] if m in values else F.lit(0)).cast("bigint").alias(m) for m in metrics],
        )

    ub = unusual_bets(bets)
    alerts = transaction_alerts(transactions)
    anomalies = session_anomalies(sessions)
    groups = shared_ip_account_groups(sessions)
    parts = [
        stack(ub, unusual_bets=F.lit(1)),
        stack(alerts, deposit_velocity=(F.col("alert") == "deposit_velocity").cast("int"), quick_withdrawals=(F.col("alert") == "quick_withdrawal").cast("int")),
        stack(anomalies, overlapping_sessions=(F.col("anomaly") == "overlap").cast("int"), overlong_sessions=(F.col("anomaly") == "overlong").cast("int")),
        stack(groups, linked_accounts=F.col("group_size") - 1),
    ]
    stacked = reduce(DataFrame.unionByName, parts).where(F.col("player_id").isNotNull())
    return stacked.groupBy("player_id").agg(*[F.sum(m).cast("bigint").alias(m) for m in metrics])
