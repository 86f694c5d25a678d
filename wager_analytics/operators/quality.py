"""Roll-ups recomputed from the facts, and table-wide data-quality checks.

Checks never raise: each returns the offending rows, most as ``entity, id, rule``
(``entity`` is the table name, ``id`` its key), one row per distinct offence, so
repeated rows collapse.  ``data_quality_report`` runs them all and counts offenders.

Scale notes: where a fact holds copies of a row ("each bet_id once") it is
de-duplicated by key with a hash shuffle on that near-unique key, which spreads evenly
however hot a player or game is; roll-ups then aggregate partially before their
shuffle.  Reference checks are anti joins planned by Spark (adaptive execution turns a
small parent into a broadcast and splits a skewed key); so is the small game
catalog.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wager_analytics.functions.money import cents
from wager_analytics.operators.joins import copies_once
from wager_analytics.operators.ordered import previous_value
from wager_analytics.schemas import DOMAINS, MONEY, entity


def _zero():
    return F.lit(0).cast(MONEY)


def _bet_totals(bets: DataFrame, key: str) -> DataFrame:
    """Per ``key``: distinct bets, stake, and payouts in cents with nulls as zero."""
    return (
        copies_once(bets, "bet_id", key, "bet_amount", "payout_amount")
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("bet_amount").alias("_stake"),
            F.sum(F.coalesce(cents("payout_amount"), _zero())).alias("_paid"),
        )
    )


def latest_versions(transactions: DataFrame) -> DataFrame:
    """One row per transaction id: the version with the greatest ``updated_at``.

    The latest time per id is a hash aggregate; a semi join keeps the rows of that
    version, and since rows equal in (id, ``updated_at``) are copies, a ``distinct``
    (already clustered by the join's shuffle) keeps one of them.
    """
    latest = transactions.groupBy("transaction_id").agg(F.max("updated_at").alias("updated_at"))
    return transactions.join(latest, ["transaction_id", "updated_at"], "left_semi").distinct()


def _completed_once(transactions: DataFrame) -> DataFrame:
    completed = transactions.where(F.col("status") == "completed")
    return latest_versions(completed)


# ------------------------------------------------------------------------ roll-ups


def session_rollup(sessions: DataFrame, bets: DataFrame) -> DataFrame:
    """Each session's bet count, stake, winnings and net result recomputed from bets."""
    totals = _bet_totals(bets, "session_id")
    return sessions.select("session_id").join(totals, "session_id", "left").select(
        "session_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("total_bets"),
        F.coalesce(F.col("_stake"), _zero()).cast(MONEY).alias("total_wagered"),
        F.coalesce(F.col("_paid"), _zero()).cast(MONEY).alias("total_won"),
        (F.coalesce(F.col("_paid"), _zero()) - F.coalesce(F.col("_stake"), _zero())).cast(MONEY).alias("net_result"),
    )


SESSION_ROLLUP_SQL = """
WITH b AS (SELECT DISTINCT ON (bet_id) * FROM bets),
t AS (SELECT session_id, count(*) AS n, sum(bet_amount) AS w,
             sum(coalesce(round(payout_amount, 2), 0)) AS p FROM b GROUP BY session_id)
SELECT s.session_id, coalesce(n, 0)::BIGINT AS total_bets,
       coalesce(w, 0)::DECIMAL(18,2) AS total_wagered, coalesce(p, 0)::DECIMAL(18,2) AS total_won,
       (coalesce(p, 0) - coalesce(w, 0))::DECIMAL(18,2) AS net_result
FROM game_sessions s LEFT JOIN t ON s.session_id = t.session_id
"""


def game_rollup(games: DataFrame, bets: DataFrame) -> DataFrame:
    """Each catalog game's plays, stake and payout recomputed from bets."""
    totals = _bet_totals(bets, "game_id")
    return games.select("game_id").join(totals, "game_id", "left").select(
        "game_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("total_plays"),
        F.coalesce(F.col("_stake"), _zero()).cast(MONEY).alias("total_wagered"),
        F.coalesce(F.col("_paid"), _zero()).cast(MONEY).alias("total_paid"),
    )


GAME_ROLLUP_SQL = """
WITH b AS (SELECT DISTINCT ON (bet_id) * FROM bets),
t AS (SELECT game_id, count(*) AS n, sum(bet_amount) AS w,
             sum(coalesce(round(payout_amount, 2), 0)) AS p FROM b GROUP BY game_id)
SELECT g.game_id, coalesce(n, 0)::BIGINT AS total_plays,
       coalesce(w, 0)::DECIMAL(18,2) AS total_wagered, coalesce(p, 0)::DECIMAL(18,2) AS total_paid
FROM games g LEFT JOIN t ON g.game_id = t.game_id
"""


def player_rollup(players: DataFrame, bets: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each player's lifetime deposits, withdrawals, stake and winnings from the facts.

    Bets count once per id; transactions count once per id among completed rows.
    """
    bet_totals = _bet_totals(bets, "player_id")
    money = _completed_once(transactions).groupBy("player_id").agg(
        F.sum(F.when(F.col("transaction_type") == "deposit", F.col("amount"))).alias("_dep"),
        F.sum(F.when(F.col("transaction_type") == "withdrawal", F.col("amount"))).alias("_wd"),
    )
    return (
        players.select("player_id")
        .join(money, "player_id", "left")
        .join(bet_totals, "player_id", "left")
        .select(
            "player_id",
            F.coalesce(F.col("_dep"), _zero()).cast(MONEY).alias("total_deposits"),
            F.coalesce(F.col("_wd"), _zero()).cast(MONEY).alias("total_withdrawals"),
            F.coalesce(F.col("_stake"), _zero()).cast(MONEY).alias("total_wagered"),
            F.coalesce(F.col("_paid"), _zero()).cast(MONEY).alias("total_won"),
        )
    )


PLAYER_ROLLUP_SQL = """
WITH b AS (SELECT DISTINCT ON (bet_id) * FROM bets),
bt AS (SELECT player_id, sum(bet_amount) AS w, sum(coalesce(round(payout_amount, 2), 0)) AS p
       FROM b GROUP BY player_id),
tx AS (SELECT DISTINCT ON (transaction_id) * FROM wallet_transactions WHERE status = 'completed'
       ORDER BY transaction_id, updated_at DESC),
tt AS (SELECT player_id, sum(amount) FILTER (WHERE transaction_type = 'deposit') AS d,
              sum(amount) FILTER (WHERE transaction_type = 'withdrawal') AS wd
       FROM tx GROUP BY player_id)
SELECT p.player_id, coalesce(d, 0)::DECIMAL(18,2) AS total_deposits,
       coalesce(wd, 0)::DECIMAL(18,2) AS total_withdrawals,
       coalesce(w, 0)::DECIMAL(18,2) AS total_wagered, coalesce(bt.p, 0)::DECIMAL(18,2) AS total_won
FROM players p LEFT JOIN bt ON p.player_id = bt.player_id LEFT JOIN tt ON p.player_id = tt.player_id
"""


def session_total_mismatches(sessions: DataFrame, bets: DataFrame) -> DataFrame:
    """Closed sessions whose stored bet count, stake or winnings disagree with the
    totals recomputed from bets; one row per session and differing field."""
    recomputed = session_rollup(sessions, bets)
    stored = sessions.where(~(F.col("session_status") == "active") | F.col("session_status").isNull())
    joined = stored.select(
        "session_id",
        F.col("total_bets").alias("s_bets"),
        F.col("total_wagered").alias("s_wagered"),
        F.col("total_won").alias("s_won"),
    ).join(recomputed, "session_id")
    pairs = F.array(
        *[
            F.struct(
                F.lit(name).alias("field"),
                F.col(s).cast(MONEY).alias("stored"),
                F.col(r).cast(MONEY).alias("recomputed"),
            )
            for name, s, r in [
                ("total_bets", "s_bets", "total_bets"),
                ("total_wagered", "s_wagered", "total_wagered"),
                ("total_won", "s_won", "total_won"),
            ]
        ]
    )
    return (
        joined.select("session_id", F.explode(pairs).alias("p"))
        .select("session_id", "p.field", "p.stored", "p.recomputed")
        .where(~F.col("stored").eqNullSafe(F.col("recomputed")))
        .withColumn("difference", (F.col("stored") - F.col("recomputed")).cast(MONEY))
    )


SESSION_TOTAL_MISMATCHES_SQL = """
WITH b AS (SELECT DISTINCT ON (bet_id) * FROM bets),
t AS (SELECT session_id, count(*) AS n, sum(bet_amount) AS w,
             sum(coalesce(round(payout_amount, 2), 0)) AS p FROM b GROUP BY session_id),
r AS (SELECT s.session_id, s.total_bets::DECIMAL(18,2) AS sb, s.total_wagered AS sw, s.total_won AS sp,
             coalesce(t.n, 0)::DECIMAL(18,2) AS rb, coalesce(t.w, 0)::DECIMAL(18,2) AS rw,
             coalesce(t.p, 0)::DECIMAL(18,2) AS rp
      FROM game_sessions s LEFT JOIN t ON s.session_id = t.session_id
      WHERE s.session_status IS DISTINCT FROM 'active')
SELECT session_id, 'total_bets' AS field, sb AS stored, rb AS recomputed, (sb - rb)::DECIMAL(18,2) AS difference
FROM r WHERE sb IS DISTINCT FROM rb
UNION ALL
SELECT session_id, 'total_wagered', sw, rw, (sw - rw)::DECIMAL(18,2) FROM r WHERE sw IS DISTINCT FROM rw
UNION ALL
SELECT session_id, 'total_won', sp, rp, (sp - rp)::DECIMAL(18,2) FROM r WHERE sp IS DISTINCT FROM rp
"""


# --------------------------------------------------------------------------- checks


def _offences(df: DataFrame, entity_name: str, id_col: str, rule) -> DataFrame:
    return df.select(
        F.lit(entity_name).alias("entity"),
        F.col(id_col).alias("id"),
        (F.lit(rule) if isinstance(rule, str) else rule).alias("rule"),
    )


def _missing_references(child: DataFrame, id_col: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``(id, column)`` of child rows whose non-null reference in ``column`` is absent
    from that column's parent keys (``parents`` maps column -> one-column key frame).

    One pass over the child yields its (column, value) pairs; their distinct values (a
    partial aggregate, so a value carried by a third of all rows costs one row per
    task) are anti-joined with each parent, and only the few missing values are joined
    back to the child's pairs, which adaptive execution turns into a broadcast when
    they are small.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("ref"), F.col(c).cast("string").alias("value")) for c in parents])
    )
    refs = child.select(F.col(id_col).alias("id"), pairs.alias("_p")).select("id", "_p.ref", "_p.value").where(
        F.col("value").isNotNull()
    )
    values = refs.select("ref", "value").distinct()
    missing = reduce(
        DataFrame.unionByName,
        [
            values.where(F.col("ref") == c).join(keys.select(F.col(keys.columns[0]).alias("value")), "value", "left_anti")
            for c, keys in parents.items()
        ],
    )
    return refs.join(missing, ["ref", "value"], "left_semi").select("id", "ref")


def check_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null references to missing parents, and bets whose session belongs to a
    different player.  ``tables`` maps table names to DataFrames."""
    parents = {
        "players": ("players", "player_id"),
        "games": ("games", "game_id"),
        "sessions": ("game_sessions", "session_id"),
        "bets": ("bets", "bet_id"),
        "transactions": ("wallet_transactions", "transaction_id"),
    }
    parts = []
    for table in ("bets", "game_sessions", "wallet_transactions", "activity_events"):
        ent = entity(table)
        keys = {}
        for column, parent_entity in ent.references.items():
            parent_table, parent_key = parents[parent_entity]
            k = tables[parent_table].select(F.col(parent_key).alias(column))
            keys[column] = k if parent_table == "games" else k
        missing = _missing_references(tables[table], ent.key, keys)
        parts.append(
            missing.select(
                F.lit(table).alias("entity"), "id", F.concat(F.col("ref"), F.lit("_missing")).alias("rule")
            )
        )
    bets = tables["bets"].select("bet_id", "session_id", "player_id")
    owners = tables["game_sessions"].select("session_id", F.col("player_id").alias("_owner"))
    # Distinct (session, player) pairs meet the sessions first; only foreign pairs are
    # joined back to the bets.
    pairs = bets.select("session_id", "player_id").distinct()
    foreign_pairs = pairs.join(owners, "session_id").where(~F.col("player_id").eqNullSafe(F.col("_owner")))
    foreign = bets.join(foreign_pairs.select("session_id", "player_id"), ["session_id", "player_id"], "left_semi")
    parts.append(_offences(foreign, "bets", "bet_id", "player_not_session_player"))
    return reduce(DataFrame.unionByName, parts).distinct()


CHECK_REFERENCES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'bets' AS entity, bet_id AS id, 'player_id_missing' AS rule FROM bets
   WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players)
  UNION ALL SELECT 'bets', bet_id, 'game_id_missing' FROM bets
   WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games)
  UNION ALL SELECT 'bets', bet_id, 'session_id_missing' FROM bets
   WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM game_sessions)
  UNION ALL SELECT 'game_sessions', session_id, 'player_id_missing' FROM game_sessions
   WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players)
  UNION ALL SELECT 'wallet_transactions', transaction_id, 'player_id_missing' FROM wallet_transactions
   WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players)
  UNION ALL SELECT 'wallet_transactions', transaction_id, 'session_id_missing' FROM wallet_transactions
   WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM game_sessions)
  UNION ALL SELECT 'wallet_transactions', transaction_id, 'bet_id_missing' FROM wallet_transactions
   WHERE bet_id IS NOT NULL AND bet_id NOT IN (SELECT bet_id FROM bets)
  UNION ALL SELECT 'wallet_transactions', transaction_id, 'game_id_missing' FROM wallet_transactions
   WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games)
  UNION ALL SELECT 'activity_events', event_id, 'player_id_missing' FROM activity_events
   WHERE player_id IS NOT NULL AND player_id NOT IN (SELECT player_id FROM players)
  UNION ALL SELECT 'activity_events', event_id, 'session_id_missing' FROM activity_events
   WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM game_sessions)
  UNION ALL SELECT 'activity_events', event_id, 'game_id_missing' FROM activity_events
   WHERE game_id IS NOT NULL AND game_id NOT IN (SELECT game_id FROM games)
  UNION ALL SELECT 'activity_events', event_id, 'bet_id_missing' FROM activity_events
   WHERE bet_id IS NOT NULL AND bet_id NOT IN (SELECT bet_id FROM bets)
  UNION ALL SELECT 'activity_events', event_id, 'transaction_id_missing' FROM activity_events
   WHERE transaction_id IS NOT NULL AND transaction_id NOT IN (SELECT transaction_id FROM wallet_transactions)
  UNION ALL SELECT 'bets', b.bet_id, 'player_not_session_player' FROM bets b
   JOIN game_sessions s ON b.session_id = s.session_id WHERE b.player_id IS DISTINCT FROM s.player_id
)
"""


def check_bet_limits(bets: DataFrame, games: DataFrame) -> DataFrame:
    """Bets whose stake is outside their game's inclusive minimum and maximum."""
    limits = games.select("game_id", "min_bet", "max_bet")
    out = bets.select("bet_id", "game_id", "bet_amount").join(limits, "game_id")
    out = out.where((F.col("bet_amount") < F.col("min_bet")) | (F.col("bet_amount") > F.col("max_bet")))
    return out.select("bet_id", "game_id", "bet_amount", "min_bet", "max_bet").distinct()


CHECK_BET_LIMITS_SQL = """
SELECT DISTINCT ON (b.bet_id) b.bet_id, b.game_id, b.bet_amount, g.min_bet, g.max_bet
FROM bets b JOIN games g ON b.game_id = g.game_id
WHERE b.bet_amount < g.min_bet OR b.bet_amount > g.max_bet
"""

CREDIT_TYPES = ["deposit", "payout", "bonus", "refund"]
DEBIT_TYPES = ["withdrawal", "bet"]


def check_ledger(transactions: DataFrame) -> DataFrame:
    """Balance arithmetic, balance chaining and net amounts of money movements.

    ``balance_mismatch``: a completed credit (deposit, payout, bonus, refund) or debit
    (withdrawal, bet) whose closing balance is not opening plus or minus the amount.
    ``chain_break``: a completed row opening at something other than the previous
    completed row's closing balance (per player, by time then id).
    ``net_mismatch``: any row whose net amount is set and differs from amount - fee.
    """
    versions = copies_once(
        transactions,
        "transaction_id",
        "updated_at",
        "player_id",
        "transaction_type",
        "status",
        "amount",
        "fee",
        "net_amount",
        "balance_before",
        "balance_after",
        "transaction_timestamp",
    )
    completed = versions.where(F.col("status") == "completed").select(
        "transaction_id",
        "player_id",
        "transaction_type",
        "amount",
        "balance_before",
        "balance_after",
        "transaction_timestamp",
    )
    kind = F.col("transaction_type")
    expected = (
        F.when(kind.isin(CREDIT_TYPES), F.col("balance_before") + F.col("amount"))
        .when(kind.isin(DEBIT_TYPES), F.col("balance_before") - F.col("amount"))
    )
    chained = previous_value(
        completed, "player_id", ["transaction_timestamp", "transaction_id"], "balance_after", "_prev_after"
    )
    checked = chained.select(
        "transaction_id",
        F.when(
            expected.isNotNull() & ~F.col("balance_after").eqNullSafe(expected), F.lit("balance_mismatch")
        ).alias("r1"),
        F.when(
            F.col("_prev_after").isNotNull() & ~F.col("balance_before").eqNullSafe(F.col("_prev_after")),
            F.lit("chain_break"),
        ).alias("r2"),
    )
    balance_rules = checked.select(
        "transaction_id", F.explode(F.array("r1", "r2")).alias("rule")
    ).where(F.col("rule").isNotNull())
    net = versions.where(
        F.col("net_amount").isNotNull()
        & ~F.col("net_amount").eqNullSafe(F.col("amount") - F.col("fee"))
    ).select("transaction_id", F.lit("net_mismatch").alias("rule"))
    return (
        balance_rules.unionByName(net)
        .select(F.lit("wallet_transactions").alias("entity"), F.col("transaction_id").alias("id"), "rule")
        .distinct()
    )


CHECK_LEDGER_SQL = """
WITH v AS (SELECT DISTINCT ON (transaction_id, updated_at) * FROM wallet_transactions),
c AS (SELECT *, lag(balance_after) OVER (PARTITION BY player_id
                ORDER BY transaction_timestamp, transaction_id) AS prev_after
      FROM v WHERE status = 'completed')
SELECT DISTINCT 'wallet_transactions' AS entity, id, rule FROM (
  SELECT transaction_id AS id, 'balance_mismatch' AS rule FROM c
   WHERE (transaction_type IN ('deposit','payout','bonus','refund')
          AND balance_after IS DISTINCT FROM balance_before + amount)
      OR (transaction_type IN ('withdrawal','bet')
          AND balance_after IS DISTINCT FROM balance_before - amount)
  UNION ALL SELECT transaction_id, 'chain_break' FROM c
   WHERE prev_after IS NOT NULL AND balance_before IS DISTINCT FROM prev_after
  UNION ALL SELECT transaction_id, 'net_mismatch' FROM v
   WHERE net_amount IS NOT NULL AND net_amount IS DISTINCT FROM amount - fee)
"""


def check_payouts(bets: DataFrame) -> DataFrame:
    """Bets whose payout breaks the settlement rules for losses, wins and jackpots."""
    status, payout = F.col("bet_status"), F.col("payout_amount")
    settled = status.isin("won", "lost")
    missing = settled & payout.isNull()
    stake_x = F.col("bet_amount") * F.col("win_multiplier")
    rules = F.array(
        F.when(missing, F.lit("payout_missing")),
        F.when(~missing & (status == "lost") & (payout != 0), F.lit("lost_paid")),
        F.when(~missing & (status == "won") & (payout < F.col("bet_amount")), F.lit("win_below_stake")),
        F.when(
            ~missing
            & (status == "won")
            & (F.col("is_jackpot") == F.lit(False))
            & (F.col("win_multiplier").isNull() | (payout != stake_x)),
            F.lit("win_not_stake_times_multiplier"),
        ),
        F.when(
            ~missing
            & F.col("is_jackpot")
            & (F.col("jackpot_amount").isNull() | ~payout.eqNullSafe(F.col("jackpot_amount"))),
            F.lit("jackpot_amount_mismatch"),
        ),
    )
    out = bets.select("bet_id", F.explode(rules).alias("rule")).where(F.col("rule").isNotNull())
    return out.select(F.lit("bets").alias("entity"), F.col("bet_id").alias("id"), "rule").distinct()


CHECK_PAYOUTS_SQL = """
WITH m AS (SELECT *, bet_status IN ('won','lost') AND payout_amount IS NULL AS missing FROM bets)
SELECT DISTINCT 'bets' AS entity, id, rule FROM (
  SELECT bet_id AS id, 'payout_missing' AS rule FROM m WHERE missing
  UNION ALL SELECT bet_id, 'lost_paid' FROM m
   WHERE NOT missing AND bet_status = 'lost' AND payout_amount <> 0
  UNION ALL SELECT bet_id, 'win_below_stake' FROM m
   WHERE NOT missing AND bet_status = 'won' AND payout_amount < bet_amount
  UNION ALL SELECT bet_id, 'win_not_stake_times_multiplier' FROM m
   WHERE NOT missing AND bet_status = 'won' AND is_jackpot = false
     AND (win_multiplier IS NULL OR payout_amount <> bet_amount * win_multiplier)
  UNION ALL SELECT bet_id, 'jackpot_amount_mismatch' FROM m
   WHERE NOT missing AND is_jackpot
     AND (jackpot_amount IS NULL OR payout_amount IS DISTINCT FROM jackpot_amount))
"""


def check_currency(players: DataFrame, bets: DataFrame, transactions: DataFrame) -> DataFrame:
    """Bets and transactions in a currency other than their player's (exact text).

    Each fact is reduced to its distinct (player, currency) pairs before meeting the
    players; only mismatching pairs are joined back to the fact rows.
    """
    pc = players.select("player_id", F.col("currency").alias("player_currency"))

    def side(df: DataFrame, name: str, key: str) -> DataFrame:
        rows = df.select(key, "player_id", F.col("currency").alias("row_currency"))
        pairs = rows.select("player_id", "row_currency").distinct().join(pc, "player_id")
        bad = pairs.where(~F.col("row_currency").eqNullSafe(F.col("player_currency"))).select(
            F.col("player_id").alias("_p"), F.col("row_currency").alias("_c"), "player_currency"
        )
        flagged = rows.join(bad, (F.col("player_id") == F.col("_p")) & F.col("row_currency").eqNullSafe(F.col("_c")))
        return flagged.select(F.lit(name).alias("entity"), F.col(key).alias("id"), "row_currency", "player_currency")

    return side(bets, "bets", "bet_id").unionByName(
        side(transactions, "wallet_transactions", "transaction_id")
    ).distinct()


CHECK_CURRENCY_SQL = """
SELECT DISTINCT 'bets' AS entity, b.bet_id AS id, b.currency AS row_currency, p.currency AS player_currency
FROM bets b JOIN players p ON b.player_id = p.player_id WHERE b.currency IS DISTINCT FROM p.currency
UNION
SELECT DISTINCT 'wallet_transactions', t.transaction_id, t.currency, p.currency
FROM wallet_transactions t JOIN players p ON t.player_id = p.player_id
WHERE t.currency IS DISTINCT FROM p.currency
"""

# Columns that must hold a value, per table, for a record to be usable.
REQUIRED_COLUMNS = {
    "players": ["player_id", "username", "email", "registration_date", "country"],
    "games": ["game_id", "game_name", "game_type", "provider", "rtp", "volatility", "min_bet", "max_bet"],
    "game_sessions": ["session_id", "player_id", "session_start"],
    "bets": ["bet_id", "player_id", "game_id", "session_id", "bet_amount"],
    "wallet_transactions": ["transaction_id", "player_id", "transaction_type", "amount"],
}


def check_fields(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing required values, non-positive amounts, inverted stake limits, more games
    than bets in a session, and keys stored on more than one row."""
    extra = {
        "games": [(F.col("max_bet") <= F.col("min_bet"), "bad_limits")],
        "game_sessions": [(F.col("games_played") > F.col("total_bets"), "games_over_bets")],
        "bets": [(F.col("bet_amount") <= 0, "non_positive_amount")],
        "wallet_transactions": [(F.col("amount") <= 0, "non_positive_amount")],
    }
    parts = []
    for table, required in REQUIRED_COLUMNS.items():
        df = tables[table]
        key = entity(table).key
        conds = [(F.col(c).isNull(), f"missing_{c}") for c in required] + extra.get(table, [])
        rules = F.array(*[F.when(cond, F.lit(rule)) for cond, rule in conds])
        flagged = df.select(F.col(key).alias("id"), F.explode(rules).alias("rule")).where(
            F.col("rule").isNotNull()
        )
        parts.append(flagged.select(F.lit(table).alias("entity"), "id", "rule"))
        dup_keys = [key, "updated_at"] if table == "wallet_transactions" else [key]
        dups = (
            df.where(F.col(key).isNotNull())
            .groupBy(*dup_keys)
            .count()
            .where(F.col("count") > 1)
        )
        parts.append(dups.select(F.lit(table).alias("entity"), F.col(key).alias("id"), F.lit("duplicate_key").alias("rule")))
    return reduce(DataFrame.unionByName, parts).distinct()


def _fields_sql() -> str:
    extra = {
        "games": [("max_bet <= min_bet", "bad_limits")],
        "game_sessions": [("games_played > total_bets", "games_over_bets")],
        "bets": [("bet_amount <= 0", "non_positive_amount")],
        "wallet_transactions": [("amount <= 0", "non_positive_amount")],
    }
    parts = []
    for table, required in REQUIRED_COLUMNS.items():
        key = entity(table).key
        rules = [(f"{c} IS NULL", f"missing_{c}") for c in required] + extra.get(table, [])
        for cond, rule in rules:
            parts.append(f"SELECT '{table}' AS entity, {key} AS id, '{rule}' AS rule FROM {table} WHERE {cond}")
        group = f"{key}, updated_at" if table == "wallet_transactions" else key
        parts.append(
            f"SELECT '{table}', {key}, 'duplicate_key' FROM {table} WHERE {key} IS NOT NULL "
            f"GROUP BY {group} HAVING count(*) > 1"
        )
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


# The same rules as ``check_fields``, stated in SQL over tables of the same names.
CHECK_FIELDS_SQL = _fields_sql()


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null values outside their documented domain, compared exactly.

    One pass per table: each row yields an array of (column, value) pairs for its
    out-of-domain values, exploded into offences.
    """
    parts = []
    for table, columns in DOMAINS.items():
        df = tables[table]
        key = entity(table).key
        pairs = F.array(
            *[
                F.when(
                    F.col(column).isNotNull() & ~F.col(column).isin(allowed),
                    F.struct(F.lit(column).alias("column"), F.col(column).cast("string").alias("bad_value")),
                )
                for column, allowed in columns.items()
            ]
        )
        bad = df.select(F.col(key).alias("id"), F.explode(pairs).alias("_p")).where(F.col("_p").isNotNull())
        parts.append(bad.select(F.lit(table).alias("entity"), "id", "_p.column", "_p.bad_value"))
    return reduce(DataFrame.unionByName, parts).distinct()


def _domains_sql() -> str:
    parts = []
    for table, columns in DOMAINS.items():
        key = entity(table).key
        for column, allowed in columns.items():
            values = ", ".join(f"'{v}'" for v in allowed)
            parts.append(
                f"SELECT '{table}' AS entity, {key} AS id, '{column}' AS \"column\", CAST({column} AS VARCHAR) AS bad_value "
                f"FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({values})"
            )
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


# The same domains as ``check_domains``, stated in SQL over tables of the same names.
CHECK_DOMAINS_SQL = _domains_sql()


def check_timestamps(bets: DataFrame, sessions: DataFrame) -> DataFrame:
    """Bets placed outside their session's interval, or settled before placed."""
    spans = sessions.select("session_id", "session_start", "session_end")
    b = bets.select("bet_id", "session_id", "bet_timestamp", "settled_timestamp")
    j = b.join(spans, "session_id", "left")
    rules = F.array(
        F.when(F.col("bet_timestamp") < F.col("session_start"), F.lit("before_session")),
        F.when(
            F.col("session_end").isNotNull() & (F.col("bet_timestamp") > F.col("session_end")),
            F.lit("after_session"),
        ),
        F.when(
            F.col("settled_timestamp").isNotNull() & (F.col("settled_timestamp") < F.col("bet_timestamp")),
            F.lit("settled_before_placed"),
        ),
    )
    out = j.select("bet_id", F.explode(rules).alias("rule")).where(F.col("rule").isNotNull())
    return out.select(F.lit("bets").alias("entity"), F.col("bet_id").alias("id"), "rule").distinct()


CHECK_TIMESTAMPS_SQL = """
SELECT DISTINCT 'bets' AS entity, id, rule FROM (
  SELECT b.bet_id AS id, 'before_session' AS rule FROM bets b JOIN game_sessions s USING (session_id)
   WHERE b.bet_timestamp < s.session_start
  UNION ALL SELECT b.bet_id, 'after_session' FROM bets b JOIN game_sessions s USING (session_id)
   WHERE s.session_end IS NOT NULL AND b.bet_timestamp > s.session_end
  UNION ALL SELECT bet_id, 'settled_before_placed' FROM bets
   WHERE settled_timestamp IS NOT NULL AND settled_timestamp < bet_timestamp)
"""


def quality_checks(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every check with its default parameters, in the common ``entity, id, rule`` form."""
    t = tables
    limits = check_bet_limits(t["bets"], t["games"])
    currency = check_currency(t["players"], t["bets"], t["wallet_transactions"])
    domains = check_domains(t)
    return {
        "references": check_references(t),
        "bet_limits": limits.select(F.lit("bets").alias("entity"), F.col("bet_id").alias("id"), F.lit("outside_limits").alias("rule")),
        "ledger": check_ledger(t["wallet_transactions"]),
        "payouts": check_payouts(t["bets"]),
        "currency": currency.select("entity", "id", F.lit("currency_mismatch").alias("rule")),
        "fields": check_fields(t),
        "domains": domains.select("entity", "id", F.concat(F.lit("bad_"), F.col("column")).alias("rule")),
        "timestamps": check_timestamps(t["bets"], t["game_sessions"]),
    }


def quality_scorecard(offences: DataFrame) -> DataFrame:
    """Distinct offending ids per (entity, rule)."""
    return offences.groupBy("entity", "rule").agg(F.count_distinct("id").alias("offending_ids"))
