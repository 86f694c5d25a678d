"""A current-state table keyed by transaction id, maintained by merging new versions.

The table is partitioned by a hash of the id.  A merge reads the shares that the new
versions fall into, keeps the latest version of each id, and replaces these shares (Spark's
dynamic partition overwrite).  What replaces them is stored beforehand, so running a merge
again after a failure gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_analytics.operators.insights import latest_transaction_state
from wager_analytics.schemas import entity
from wager_analytics.session import work_dir
from wager_analytics.streaming.io import path_exists

SHARES = 64
TRANSACTIONS = entity("transactions")
STATE_COLUMNS = [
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


def _stored(spark: SparkSession, path: str) -> DataFrame:
    columns = ", ".join(f"{c} {TRANSACTIONS.schema[c].dataType.simpleString()}" for c in STATE_COLUMNS)
    return spark.read.schema(f"{columns}, share int").parquet(path)


def current_state(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest version of every transaction merged so far; None before the first merge."""
    return _stored(spark, path).drop("share") if path_exists(spark, path) else None


def merge_latest_state(spark: SparkSession, incoming: DataFrame, path: str) -> DataFrame:
    """Merge ``incoming`` transaction versions into the state at ``path``; returns the
    new current state."""
    share = F.pmod(F.xxhash64("transaction_id"), F.lit(SHARES)).cast("int").alias("share")
    staged = work_dir(spark, "merged_state")
    new = incoming.select(*STATE_COLUMNS)
    if path_exists(spark, path):
        touched = [row["share"] for row in new.select(share).distinct().collect()]
        new = new.unionByName(_stored(spark, path).where(F.col("share").isin(touched)).select(*STATE_COLUMNS))
    latest_transaction_state(new).select("*", share).write.parquet(staged)
    (
        spark.read.parquet(staged)
        .hint("rebalance", "share")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("share")
        .parquet(path)
    )
    return current_state(spark, path)
