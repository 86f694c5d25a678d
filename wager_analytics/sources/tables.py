"""Typed access to a dataset root holding one Parquet table per entity.

A dataset root is any Hadoop-compatible folder (local, HDFS, object store) holding
``players``, ``games``, ``game_sessions``, ``bets``, ``wallet_transactions``,
``activity_events``, ``stream_messages`` and ``raw_records`` as ``<name>.parquet``
(a file or a folder of part files).  Scans are lazy: a job that reads two columns of
``bets`` only reads those two columns, and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wager_analytics.schemas import entity


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table of a dataset root.

    Entity tables are read with the registry's schema (no footer-driven inference
    across files, and a stable column order); other tables as stored.
    """
    path = table_path(root, table)
    try:
        ent = entity(table)
    except KeyError:
        return spark.read.parquet(path)
    return spark.read.schema(ent.schema).parquet(path)


class Tables:
    """Lazily opened tables of one dataset root, by table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.root, table)
        return self._cache[table]

    players = property(lambda self: self["players"])
    games = property(lambda self: self["games"])
    sessions = property(lambda self: self["game_sessions"])
    bets = property(lambda self: self["bets"])
    transactions = property(lambda self: self["wallet_transactions"])
    events = property(lambda self: self["activity_events"])
    messages = property(lambda self: self["stream_messages"])
    raw_records = property(lambda self: self["raw_records"])

    def entity_tables(self) -> dict[str, DataFrame]:
        """The six entity tables keyed by table name."""
        return {
            name: self[name]
            for name in (
                "players",
                "games",
                "game_sessions",
                "bets",
                "wallet_transactions",
                "activity_events",
            )
        }


def open_tables(spark: SparkSession, root: str) -> Tables:
    from wager_analytics.session import configure

    configure(spark)
    return Tables(spark, root)
