"""Work for auditors: the numbered event log, repeatable samples of bets, and the wallet's
payments against the bets that they belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wager_analytics.functions.money import cents
from wager_analytics.operators.joins import copies_once
from wager_analytics.operators.numbering import numbered
from wager_analytics.operators.quality import latest_versions
from wager_analytics.schemas import MONEY

SALTS = 64


def numbered_event_log(sessions: DataFrame, bets: DataFrame, transactions: DataFrame) -> DataFrame:
    """One event for every login, bet and money movement, numbered from ``E00000001`` on.

    Sessions come first, by id, then bets by id, then transactions by id and version.
    Numbers have no gaps; from a hundred million on they have more than eight digits.
    """

    def details(amount: str, status: str) -> Column:
        fields = F.struct(F.col(amount).cast(MONEY).cast("string").alias("amount"), F.col(status).alias("status"))
        return F.to_json(fields, {"ignoreNullFields": "false"})

    columns = {
        "event_type": "string", "event_category": "string", "player_id": "string", "session_id": "string",
        "game_id": "string", "bet_id": "string", "transaction_id": "string", "event_data": "string",
        "ip_address": "string", "device_type": "string", "country": "string", "event_timestamp": "timestamp",
    }

    def events(df: DataFrame, source: int, key: str, version: Column, **values: Column) -> DataFrame:
        cells = [values.get(c, F.lit(None)).cast(t).alias(c) for c, t in columns.items()]
        return df.select(F.lit(source).alias("source_no"), F.col(key).alias("key"), version.alias("version"), *cells)

    def same(*names: str) -> dict[str, Column]:
        return {name: F.col(name) for name in names}

    none = F.lit(None).cast("timestamp")
    log = (
        events(
            sessions, 1, "session_id", none, event_type=F.lit("login"), event_category=F.lit("player"),
            event_timestamp=F.col("session_start"), **same("player_id", "session_id", "ip_address", "device_type", "country"),
        )
        .unionByName(
            events(
                bets, 2, "bet_id", none, event_type=F.lit("bet_placed"), event_category=F.lit("game"),
                event_data=details("bet_amount", "bet_status"), event_timestamp=F.col("bet_timestamp"),
                **same("player_id", "session_id", "game_id", "bet_id"),
            )
        )
        .unionByName(
            events(
                transactions, 3, "transaction_id", F.col("updated_at"),
                event_type=F.concat(F.lit("transaction_"), F.col("transaction_type")), event_category=F.lit("transaction"),
                event_data=details("amount", "status"), event_timestamp=F.col("transaction_timestamp"),
                **same("player_id", "transaction_id"),
            )
        )
    )
    number = F.col("number").cast("string")
    event_id = F.concat(F.lit("E"), F.when(F.length(number) < 8, F.lpad(number, 8, "0")).otherwise(number))
    before = list(columns)[: list(columns).index("ip_address")]
    return numbered(log, ["source_no", "key", "version"]).select(
        event_id.alias("event_id"),
        *before,
        F.lit("info").alias("severity"),
        F.lit("system").alias("source"),
        "ip_address",
        "device_type",
        "country",
        "event_timestamp",
    )


NUMBERED_EVENT_LOG_SQL = """
WITH log AS (
  SELECT 1 AS source_no, session_id AS key, NULL::TIMESTAMPTZ AS version, 'login' AS event_type, 'player' AS event_category,
         player_id, session_id, NULL AS game_id, NULL AS bet_id, NULL AS transaction_id, NULL AS event_data,
         ip_address, device_type, country, session_start AS event_timestamp
  FROM game_sessions
  UNION ALL
  SELECT 2, bet_id, NULL, 'bet_placed', 'game', player_id, session_id, game_id, bet_id, NULL,
         '{"amount":"' || bet_amount || '","status":"' || bet_status || '"}', NULL, NULL, NULL, bet_timestamp
  FROM bets
  UNION ALL
  SELECT 3, transaction_id, updated_at, 'transaction_' || transaction_type, 'transaction', player_id, NULL, NULL, NULL,
         transaction_id, '{"amount":"' || amount || '","status":"' || status || '"}', NULL, NULL, NULL, transaction_timestamp
  FROM wallet_transactions)
SELECT 'E' || lpad(row_number() OVER (ORDER BY source_no, key, version)::VARCHAR, 8, '0') AS event_id, event_type,
       event_category, player_id, session_id, game_id, bet_id, transaction_id, event_data, 'info' AS severity,
       'system' AS source, ip_address, device_type, country, event_timestamp
FROM log
"""


def bet_audit_sample(bets: DataFrame, games: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """``n`` random bets of each game type, the same ones whenever they are drawn again.

    A bet's ``draw`` is a digest of the seed and its id, and the smallest draws win, so the
    sample depends on nothing else.  Each game type is first cut down in ``SALTS`` shares,
    whose winners then meet: no task sorts a whole type.
    """
    columns = ["bet_id", "player_id", "bet_amount", "payout_amount", "bet_status"]
    once = copies_once(bets, *columns, "game_id").join(games.select("game_id", "game_type"), "game_id", "left")
    drawn = once.select(
        "bet_id",
        F.coalesce("game_type", F.lit("unknown")).alias("game_type"),
        F.md5(F.concat(F.lit(f"{seed}:"), F.col("bet_id")).cast("binary")).alias("draw"),
        *columns[1:],
    )
    sizes = drawn.groupBy("game_type").agg(F.count(F.lit(1)).alias("group_bets"))
    share = Window.partitionBy("game_type", F.pmod(F.xxhash64("bet_id"), F.lit(SALTS))).orderBy("draw", "bet_id")
    whole = Window.partitionBy("game_type").orderBy("draw", "bet_id")
    winners = drawn.withColumn("place", F.row_number().over(share)).where(F.col("place") <= n)
    winners = winners.withColumn("place", F.row_number().over(whole)).where(F.col("place") <= n)
    return winners.join(sizes, "game_type").select("bet_id", "game_type", "draw", "group_bets", *columns[1:])


BET_AUDIT_SAMPLE_SQL = """
WITH b AS (SELECT DISTINCT ON (bet_id) * FROM bets),
d AS (SELECT b.*, coalesce(g.game_type, 'unknown') AS game_type, md5('42:' || b.bet_id) AS draw
      FROM b LEFT JOIN games g ON b.game_id = g.game_id),
r AS (SELECT *, row_number() OVER (PARTITION BY game_type ORDER BY draw, bet_id) AS place,
             count(*) OVER (PARTITION BY game_type) AS group_bets FROM d)
SELECT bet_id, game_type, draw, group_bets::BIGINT AS group_bets, player_id, bet_amount, payout_amount, bet_status
FROM r WHERE place <= 1000
"""


def reconcile_bet_payments(transactions: DataFrame, bets: DataFrame) -> DataFrame:
    """What the wallet debited and credited for each bet that it names, against the bet.

    Only the latest version of a transaction counts, and only if it is completed.  The
    wallet is reduced to one row for each bet before it meets the bets, of which only the
    named ones go on.
    """
    columns = ["transaction_id", "updated_at", "status", "transaction_type", "bet_id", "player_id", "amount"]
    kind = F.col("transaction_type")
    final = latest_versions(transactions.select(*columns)).where(
        (F.col("status") == "completed") & kind.isin("bet", "payout") & F.col("bet_id").isNotNull()
    )
    paid = final.groupBy("bet_id").agg(
        F.sum(F.when(kind == "bet", F.col("amount"))).cast(MONEY).alias("debited"),
        F.sum(F.when(kind == "payout", F.col("amount"))).cast(MONEY).alias("credited"),
        F.min("player_id").alias("payer"),
        ((F.min("player_id") == F.max("player_id")) & (F.count("player_id") == F.count(F.lit(1)))).alias("one_payer"),
    )
    named = bets.select("bet_id", "player_id", "bet_amount", "payout_amount").join(paid.select("bet_id"), "bet_id", "left_semi")
    own = copies_once(named, "bet_id", "player_id", "bet_amount", "payout_amount").select(
        "bet_id",
        F.lit(True).alias("known"),
        "player_id",
        F.col("bet_amount").alias("stake"),
        cents("payout_amount").alias("payout"),
    )
    same_player = F.coalesce(F.col("one_payer") & (F.col("payer") == F.col("player_id")), F.lit(False))
    return paid.join(own, "bet_id", "left").select(
        "bet_id",
        "stake",
        "debited",
        (F.col("debited") - F.col("stake")).cast(MONEY).alias("stake_gap"),
        "payout",
        "credited",
        (F.col("credited") - F.col("payout")).cast(MONEY).alias("payout_gap"),
        F.when(F.col("known"), same_player).alias("same_player"),
    )


RECONCILE_BET_PAYMENTS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM wallet_transactions ORDER BY transaction_id, updated_at DESC),
w AS (SELECT * FROM t WHERE status = 'completed' AND transaction_type IN ('bet', 'payout') AND bet_id IS NOT NULL),
b AS (SELECT DISTINCT ON (bet_id) bet_id, player_id, bet_amount AS stake, round(payout_amount, 2)::DECIMAL(18,2) AS payout FROM bets),
s AS (SELECT w.bet_id, any_value(b.stake) AS stake, sum(w.amount) FILTER (w.transaction_type = 'bet') AS debited,
             any_value(b.payout) AS payout, sum(w.amount) FILTER (w.transaction_type = 'payout') AS credited,
             bool_and(coalesce(w.player_id = b.player_id, false)) AS same_player, count(b.bet_id) > 0 AS known
      FROM w LEFT JOIN b ON w.bet_id = b.bet_id GROUP BY w.bet_id)
SELECT bet_id, stake, debited::DECIMAL(18,2) AS debited, (debited - stake)::DECIMAL(18,2) AS stake_gap, payout,
       credited::DECIMAL(18,2) AS credited, (credited - payout)::DECIMAL(18,2) AS payout_gap,
       CASE WHEN known THEN same_player END AS same_player
FROM s
"""
