"""One registry for the six wagering entities.

Every reader, writer, default filler, wire encoder and field check derives from the
``Field`` lists below, so a column is described once: its Spark type, whether a record
is unusable without it, its default when a landing record leaves it out, and its
documented value domain.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PAYOUT = T.DecimalType(18, 4)
MULTIPLIER = T.DecimalType(18, 6)
RTP = T.DecimalType(5, 2)

# Marker for "defaults to the instant the loading run started".
NOW = "__now__"


@dataclass(frozen=True)
class Field:
    name: str
    dtype: T.DataType
    required: bool = False
    default: object = None
    json: bool = False


@dataclass(frozen=True)
class Entity:
    name: str
    table: str
    fields: tuple[Field, ...]
    key: str
    time_column: str
    partition_column: str | None = None
    version_column: str | None = None
    references: dict[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.dtype, True) for f in self.fields])

    @property
    def required(self) -> list[str]:
        return [f.name for f in self.fields if f.required]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)


S, B, L, TS = T.StringType(), T.BooleanType(), T.LongType(), T.TimestampType()

PLAYERS = Entity(
    name="players",
    table="players",
    key="player_id",
    time_column="registration_date",
    fields=(
        Field("player_id", S, required=True),
        Field("username", S, required=True),
        Field("email", S, required=True),
        Field("registration_date", TS, required=True),
        Field("country", S, required=True),
        Field("balance", MONEY, default="0"),
        Field("currency", S, default="USD"),
        Field("status", S, default="active"),
        Field("kyc_verified", B, default=False),
        Field("last_login", TS),
        Field("vip_tier", S, default="basic"),
        Field("total_deposits", MONEY, default="0"),
        Field("total_withdrawals", MONEY, default="0"),
        Field("total_wagered", MONEY, default="0"),
        Field("total_won", MONEY, default="0"),
        Field("created_at", TS, default=NOW),
        Field("updated_at", TS, default=NOW),
    ),
)

GAMES = Entity(
    name="games",
    table="games",
    key="game_id",
    time_column="release_date",
    fields=(
        Field("game_id", S, required=True),
        Field("game_name", S, required=True),
        Field("game_type", S, required=True),
        Field("provider", S, required=True),
        Field("rtp", RTP, required=True),
        Field("volatility", S, required=True),
        Field("min_bet", MONEY, required=True),
        Field("max_bet", MONEY, required=True),
        Field("currency", S, default="USD"),
        Field("status", S, default="active"),
        Field("features", S, json=True),
        Field("max_win", MONEY),
        Field("lines", L),
        Field("reels", L),
        Field("tags", T.ArrayType(S)),
        Field("release_date", TS),
        Field("total_plays", L, default=0),
        Field("total_wagered", MONEY, default="0"),
        Field("total_paid", MONEY, default="0"),
        Field("created_at", TS, default=NOW),
        Field("updated_at", TS, default=NOW),
    ),
)

SESSIONS = Entity(
    name="sessions",
    table="game_sessions",
    key="session_id",
    time_column="session_start",
    partition_column="session_date",
    references={"player_id": "players"},
    fields=(
        Field("session_id", S, required=True),
        Field("player_id", S, required=True),
        Field("session_start", TS, required=True),
        Field("session_end", TS),
        Field("device_type", S, default="desktop"),
        Field("platform", S, default="web"),
        Field("ip_address", S),
        Field("country", S),
        Field("user_agent", S),
        Field("starting_balance", MONEY, default="0"),
        Field("ending_balance", MONEY),
        Field("total_bets", L, default=0),
        Field("total_wagered", MONEY, default="0"),
        Field("total_won", MONEY, default="0"),
        Field("total_lost", MONEY, default="0"),
        Field("games_played", L, default=0),
        Field("session_status", S, default="active"),
        Field("session_duration_seconds", L),
        Field("created_at", TS, default=NOW),
        Field("updated_at", TS, default=NOW),
    ),
)

BETS = Entity(
    name="bets",
    table="bets",
    key="bet_id",
    time_column="bet_timestamp",
    partition_column="bet_date",
    references={"player_id": "players", "game_id": "games", "session_id": "sessions"},
    fields=(
        Field("bet_id", S, required=True),
        Field("player_id", S, required=True),
        Field("game_id", S, required=True),
        Field("session_id", S, required=True),
        Field("bet_amount", MONEY, required=True),
        Field("currency", S, default="USD"),
        Field("bet_type", S, default="standard"),
        Field("bet_status", S, default="pending"),
        Field("payout_amount", PAYOUT, default="0"),
        Field("win_multiplier", MULTIPLIER),
        Field("bet_details", S, json=True),
        Field("is_jackpot", B, default=False),
        Field("jackpot_amount", MONEY),
        Field("bonus_used", S),
        Field("bet_timestamp", TS, default=NOW),
        Field("settled_timestamp", TS),
        Field("round_id", S),
        Field("outcome", S, json=True),
        Field("created_at", TS, default=NOW),
    ),
)

TRANSACTIONS = Entity(
    name="transactions",
    table="wallet_transactions",
    key="transaction_id",
    time_column="transaction_timestamp",
    partition_column="transaction_date",
    version_column="updated_at",
    references={
        "player_id": "players",
        "session_id": "sessions",
        "bet_id": "bets",
        "game_id": "games",
    },
    fields=(
        Field("transaction_id", S, required=True),
        Field("player_id", S, required=True),
        Field("transaction_type", S, required=True),
        Field("amount", MONEY, required=True),
        Field("currency", S, default="USD"),
        Field("status", S, default="pending"),
        Field("payment_method", S),
        Field("payment_provider", S),
        Field("provider_transaction_id", S),
        Field("balance_before", MONEY, default="0"),
        Field("balance_after", MONEY, default="0"),
        Field("session_id", S),
        Field("bet_id", S),
        Field("game_id", S),
        Field("bonus_id", S),
        Field("description", S),
        Field("metadata", S, json=True),
        Field("fee", MONEY, default="0"),
        Field("net_amount", MONEY),
        Field("processing_time_seconds", L),
        Field("error_code", S),
        Field("error_message", S),
        Field("transaction_timestamp", TS, default=NOW),
        Field("completed_timestamp", TS),
        Field("created_at", TS, default=NOW),
        Field("updated_at", TS, default=NOW),
    ),
)

EVENTS = Entity(
    name="events",
    table="activity_events",
    key="event_id",
    time_column="event_timestamp",
    references={
        "player_id": "players",
        "session_id": "sessions",
        "game_id": "games",
        "bet_id": "bets",
        "transaction_id": "transactions",
    },
    fields=(
        Field("event_id", S, required=True),
        Field("event_type", S, required=True),
        Field("event_category", S, required=True),
        Field("player_id", S),
        Field("session_id", S),
        Field("game_id", S),
        Field("bet_id", S),
        Field("transaction_id", S),
        Field("event_data", S, json=True),
        Field("severity", S, default="info"),
        Field("source", S, default="system"),
        Field("ip_address", S),
        Field("user_agent", S),
        Field("device_type", S),
        Field("country", S),
        Field("event_timestamp", TS, default=NOW),
        Field("created_at", TS, default=NOW),
    ),
)

ENTITIES: dict[str, Entity] = {
    e.name: e for e in (PLAYERS, GAMES, SESSIONS, BETS, TRANSACTIONS, EVENTS)
}
BY_TABLE: dict[str, Entity] = {e.table: e for e in ENTITIES.values()}


def entity(name: str) -> Entity:
    """Look an entity up by its short name (``sessions``) or table name (``game_sessions``)."""
    if name in ENTITIES:
        return ENTITIES[name]
    if name in BY_TABLE:
        return BY_TABLE[name]
    raise KeyError(f"unknown entity {name!r}")


# Documented value domains of the enumerated columns, as the source system defines them.
COUNTRIES = ["US", "UK", "CA", "AU", "DE", "FR", "ES", "IT", "NL", "SE"]
CURRENCIES = ["USD", "EUR", "GBP", "CAD", "AUD"]
PLAYER_STATUSES = ["active", "suspended", "banned", "closed"]
VIP_TIERS = ["basic", "silver", "gold", "platinum"]
VOLATILITIES = ["low", "medium", "high"]
GAME_STATUSES = ["active", "inactive", "maintenance"]
DEVICE_TYPES = ["desktop", "mobile", "tablet"]
PLATFORMS = ["web", "ios", "android"]
SESSION_STATUSES = ["active", "ended", "timeout", "forced_logout"]
BET_TYPES = ["standard", "bonus", "free_spin", "jackpot"]
BET_STATUSES = ["pending", "won", "lost", "cancelled", "void"]
TRANSACTION_TYPES = ["deposit", "withdrawal", "bet", "payout", "bonus", "refund", "adjustment"]
TRANSACTION_STATUSES = ["pending", "completed", "failed", "cancelled", "processing"]

# Which domain each checked column must respect, per table.
DOMAINS: dict[str, dict[str, list[str]]] = {
    "players": {
        "country": COUNTRIES,
        "currency": CURRENCIES,
        "status": PLAYER_STATUSES,
        "vip_tier": VIP_TIERS,
    },
    "games": {"volatility": VOLATILITIES, "status": GAME_STATUSES},
    "game_sessions": {
        "device_type": DEVICE_TYPES,
        "platform": PLATFORMS,
        "session_status": SESSION_STATUSES,
    },
    "bets": {"currency": CURRENCIES, "bet_type": BET_TYPES, "bet_status": BET_STATUSES},
    "wallet_transactions": {
        "transaction_type": TRANSACTION_TYPES,
        "status": TRANSACTION_STATUSES,
        "currency": CURRENCIES,
    },
}
