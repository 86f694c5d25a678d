"""The date-partitioned Parquet layout of the fact tables.

Bets, sessions and transactions are stored under ``<root>/<entity>/<date column>=<day>/``
with the UTC day of their event time as the partition value, so date-range reads
prune whole folders before any file is opened.  A write into an existing layout
either adds new days only (the default: a day already stored is an error) or, when
the caller asks to ``replace``, uses dynamic partition overwrite, so only the days
present in the new data are replaced and other days are left untouched.

Before writing, rows are rebalanced on the partition column: adaptive execution
packs quiet days together and splits a busy day over several tasks (each writing its
own file), targeting ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` per task,
and ``max_records_per_file`` caps file size.  A day holding a third of all rows is
therefore written by many tasks in parallel, not by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_analytics.schemas import entity

# Entity short name -> (table name, partition column, event time column).
PARTITIONED_FACTS = {
    "bets": ("bets", "bet_date", "bet_timestamp"),
    "sessions": ("game_sessions", "session_date", "session_start"),
    "transactions": ("wallet_transactions", "transaction_date", "transaction_timestamp"),
}


def with_partition_date(df: DataFrame, entity_name: str) -> DataFrame:
    _, part, ts = PARTITIONED_FACTS[entity_name]
    return df.withColumn(part, F.to_date(F.col(ts)))


def write_partitioned(
    df: DataFrame,
    root: str,
    entity_name: str,
    max_records_per_file: int = 5_000_000,
    replace: bool = False,
) -> str:
    """Write one fact table into the date-partitioned layout; returns its folder.

    Without ``replace`` the folder must not exist yet.  With it, the days present in
    ``df`` replace the stored days of the same date (dynamic partition overwrite).
    """
    _, part, _ = PARTITIONED_FACTS[entity_name]
    path = f"{root.rstrip('/')}/{entity_name}"
    (
        with_partition_date(df, entity_name)
        .hint("rebalance", part)
        .write.mode("overwrite" if replace else "errorifexists")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(part)
        .parquet(path)
    )
    return path


def partition_row_counts(spark: SparkSession, root: str, entity_name: str, dates: DataFrame | None = None) -> DataFrame:
    """Rows per partition of a stored fact table, read from the layout itself."""
    _, part, _ = PARTITIONED_FACTS[entity_name]
    stored = spark.read.parquet(f"{root.rstrip('/')}/{entity_name}")
    if dates is not None:
        stored = stored.join(dates, part, "left_semi")
    return stored.groupBy(part).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(entity_name).alias("entity"), F.col(part).alias("partition_date"), "rows"
    )


def write_partitioned_facts(
    spark: SparkSession, tables: dict[str, DataFrame], root: str, replace: bool = False
) -> DataFrame:
    """Store bets, sessions and transactions partitioned by UTC event date.

    Returns ``entity, partition_date, rows`` for the partitions this write touched.
    The counts come from a second, column-pruned pass over the input (only the event
    time column is read), which equals what each partition received.
    """
    out = None
    for name, (table, part, ts) in PARTITIONED_FACTS.items():
        df = tables[table]
        write_partitioned(df, root, name, replace=replace)
        counts = df.groupBy(F.to_date(ts).alias("partition_date")).agg(F.count(F.lit(1)).alias("rows"))
        counts = counts.select(F.lit(name).alias("entity"), "partition_date", "rows")
        out = counts if out is None else out.unionByName(counts)
    return out


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def read_partitioned(spark: SparkSession, root: str, entity_name: str, start=None, end=None) -> DataFrame:
    """Scan a fact table of the layout, optionally only days ``start``..``end``
    (inclusive).  The range is a filter on the partition column, which Spark turns
    into folder pruning."""
    table, part, _ = PARTITIONED_FACTS[entity_name]
    ent = entity(table)
    df = spark.read.parquet(f"{root.rstrip('/')}/{entity_name}")
    if start is not None:
        df = df.where(F.col(part) >= F.lit(_as_date(start)))
    if end is not None:
        df = df.where(F.col(part) <= F.lit(_as_date(end)))
    return df.select(*ent.columns, part)


def read_bet_date_range(spark: SparkSession, root: str, start="2026-03-01", end="2026-03-31") -> DataFrame:
    """Bets of an inclusive date range, reading only the partitions in the range."""
    return read_partitioned(spark, root, "bets", start, end).select("bet_id", "bet_date", "player_id", "bet_amount")


READ_BET_DATE_RANGE_SQL = """
SELECT bet_id, CAST(timezone('UTC', bet_timestamp) AS DATE) AS bet_date, player_id, bet_amount
FROM bets
WHERE CAST(timezone('UTC', bet_timestamp) AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
"""
