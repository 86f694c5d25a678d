"""Where the test datasets are, and DuckDB views over them."""

from __future__ import annotations

import os

ENTITY_TABLES = [
    "players",
    "games",
    "game_sessions",
    "bets",
    "wallet_transactions",
    "activity_events",
    "stream_messages",
    "raw_records",
]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_connect(root: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ENTITY_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
