"""Runnable stream jobs over a dataset root.

Each job reads the stored messages (or activity events) of the root as a stream,
runs the streaming query over everything available now with a checkpoint under the
cluster's checkpoint folder, and returns the query's result table.  Message
decoding, routing and flattening are plain transforms, returned as such.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_analytics.schemas import EVENTS
from wager_analytics.session import work_dir
from wager_analytics.sources.tables import open_tables
from wager_analytics.streaming import messages as M
from wager_analytics.streaming import play_check
from wager_analytics.streaming import queries as Q
from wager_analytics.streaming.io import (
    MESSAGE_SCHEMA,
    encode_envelopes,
    read_stored_table,
    write_topics,
)


def _messages_stream(spark: SparkSession, root: str) -> DataFrame:
    open_tables(spark, root)
    return read_stored_table(spark, root, "stream_messages", MESSAGE_SCHEMA)


def _events_stream(spark: SparkSession, root: str) -> DataFrame:
    open_tables(spark, root)
    return read_stored_table(spark, root, "activity_events", EVENTS.schema)


# ------------------------------------------------------------ per-message transforms


def decode_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return M.decode_envelopes(open_tables(spark, root).messages)


def route_messages(spark: SparkSession, root: str) -> DataFrame:
    return M.route_messages(open_tables(spark, root).messages)


def project_bet_events(spark: SparkSession, root: str) -> DataFrame:
    return M.project_bet_events(open_tables(spark, root).messages)


def project_transaction_events(spark: SparkSession, root: str) -> DataFrame:
    return M.project_transaction_events(open_tables(spark, root).messages)


def project_activity_events(spark: SparkSession, root: str) -> DataFrame:
    return M.project_activity_events(open_tables(spark, root).messages)


def sample_messages(spark: SparkSession, root: str) -> DataFrame:
    return M.sample_messages(open_tables(spark, root).messages)


def publish_record_stream(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """Encode bets, transactions and activity events as keyed messages, publish them
    to the topic folders under ``sink`` (or a broker, see ``write_topics``) and return
    the published messages."""
    t = open_tables(spark, root)
    messages = (
        encode_envelopes(t.bets, "bets")
        .unionByName(encode_envelopes(t.transactions, "transactions"))
        .unionByName(encode_envelopes(t.events, "events"))
    )
    out = sink or work_dir(spark, "topics")
    write_topics(messages, out)
    published = spark.read.parquet(out)
    return published.select("topic", "key", F.col("key").cast("string").alias("record_id"), "value")


# --------------------------------------------------------------------- stream jobs


def consume_wagering_stream(spark: SparkSession, root: str) -> DataFrame:
    """Consume every stored message as a stream: route, record id and error per message, unusable ones quarantined, running counts per topic."""
    base = work_dir(spark, "consumer")
    Q.run_until_idle(Q.start_consumer(_messages_stream(spark, root), f"{base}/out", f"{base}/checkpoint"))
    return Q.consumer_outcomes(spark, f"{base}/out")


def topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count of messages per topic and in total (null topic), kept as checkpointed state."""
    base = work_dir(spark, "topic_counts")
    Q.run_until_idle(Q.start_topic_counts(_messages_stream(spark, root), f"{base}/out", f"{base}/checkpoint"))
    return Q.topic_counts(spark, f"{base}/out")


def consume_bounded(spark: SparkSession, root: str, max_messages: int | None = 1000) -> DataFrame:
    """Consume at most ``max_messages`` messages unchanged, then stop."""
    base = work_dir(spark, "bounded")
    Q.run_until_idle(
        Q.start_bounded(_messages_stream(spark, root), f"{base}/out", f"{base}/checkpoint", max_messages)
    )
    return spark.read.parquet(f"{base}/out")


def windowed_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Bets, stake, payout and house revenue per event-time hour of the bet stream."""
    base = work_dir(spark, "windowed_revenue")
    Q.run_until_idle(Q.start_windowed_revenue(_messages_stream(spark, root), f"{base}/out", f"{base}/checkpoint"))
    return Q.windowed_revenue(spark, f"{base}/out", ended=True)


def windowed_distinct_bettors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct bettors per event-time hour of the bet stream."""
    base = work_dir(spark, "distinct_bettors")
    Q.run_until_idle(Q.start_distinct_bettors(_messages_stream(spark, root), f"{base}/out", f"{base}/checkpoint"))
    return Q.distinct_bettors(spark, f"{base}/out")


def running_player_totals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-player running totals of streamed bets, each bet id once, surviving restarts."""
    base = work_dir(spark, "player_totals")
    Q.run_until_idle(Q.start_player_totals(_messages_stream(spark, root), f"{base}/out", f"{base}/checkpoint"))
    return Q.player_totals(spark, f"{base}/out")


def ingest_stream_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Land streamed bets in the date-partitioned bets layout, one row per bet id."""
    base = work_dir(spark, "ingest")
    table = f"{base}/bets"
    Q.run_until_idle(Q.start_bet_ingest(_messages_stream(spark, root), table, f"{base}/checkpoint"))
    return spark.read.parquet(table).select(*Q.INGEST_COLUMNS)


def burst_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Players with at least five failed logins within a sliding five-minute window."""
    base = work_dir(spark, "burst_alerts")
    Q.run_until_idle(Q.start_burst_counts(_events_stream(spark, root), f"{base}/out", f"{base}/checkpoint"))
    return Q.burst_alerts(spark, f"{base}/out")


def sessionize_activity(spark: SparkSession, root: str) -> DataFrame:
    """Runs of each player's activity separated by idle gaps of 30 minutes or more."""
    base = work_dir(spark, "sessionize")
    Q.run_until_idle(Q.start_sessionize(_events_stream(spark, root), f"{base}/out", f"{base}/checkpoint"))
    return Q.activity_runs(spark, f"{base}/out")


def enrich_bet_stream(spark: SparkSession, root: str) -> DataFrame:
    """Project streamed bets and enrich them with player and game attributes as a
    stream-static join."""
    t = open_tables(spark, root)
    base = work_dir(spark, "enrich")
    projected = M.project_bet_events(_messages_stream(spark, root))
    Q.run_until_idle(Q.start_enrich_bets(projected, t.players, t.games, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out")


def withdrawal_play_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each streamed withdrawal with what its player had deposited and wagered by then,
    marking withdrawals of money not yet played."""
    base = work_dir(spark, "withdrawal_play")
    Q.run_until_idle(play_check.start_play_check(_messages_stream(spark, root), f"{base}/out", f"{base}/checkpoint"))
    return play_check.withdrawal_play(spark, f"{base}/out")
