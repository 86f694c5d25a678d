"""Structured Streaming queries over wagering messages and activity events.

Each ``start_*`` function takes a streaming DataFrame and the folders to use, starts
the query and returns it; ``run_until_idle`` drives a query to the end of the input
available now.  Offsets and state live in the query's checkpoint folder, so stopping
a query and starting it again with the same checkpoint neither loses nor repeats
input.

Aggregating queries write what each micro-batch adds to a ``BatchLog`` under ``out_dir``;
the function named after the result reads it, at any time, with a ``groupBy``.  No message
is dropped for coming late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wager_analytics.functions.money import cents
from wager_analytics.operators.ordered import earlier_max
from wager_analytics.schemas import MONEY
from wager_analytics.streaming.batch_log import BatchLog
from wager_analytics.streaming.io import path_exists


def run_until_idle(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to finish; re-raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query


def _writer(df: DataFrame, checkpoint: str, available_now: bool, mode: str = "update"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w


def stop_after(query: StreamingQuery, max_rows: int, poll_seconds: float = 1.0) -> StreamingQuery:
    """Stop a running query once it has written ``max_rows`` rows in total."""
    written = 0
    seen = set()
    while query.isActive:
        for p in query.recentProgress:
            if p["batchId"] not in seen:
                seen.add(p["batchId"])
                written += p.get("numInputRows", 0) or 0
        if written >= max_rows:
            query.stop()
            break
        query.awaitTermination(poll_seconds)
    return query


def progress_rates(query: StreamingQuery) -> list[dict]:
    """Per micro-batch input and processing rates (rows per second) of a query, from
    its recent progress reports."""
    return [
        {
            "batch_id": p["batchId"],
            "input_rows": p.get("numInputRows", 0),
            "input_rows_per_second": p.get("inputRowsPerSecond", 0.0),
            "processed_rows_per_second": p.get("processedRowsPerSecond", 0.0),
        }
        for p in query.recentProgress
    ]


# ------------------------------------------------------------------ consume and count


def _consumed(out_dir: str) -> BatchLog:
    columns = "topic string, partition int, offset long, route string, record_id string, error string, key binary, value binary"
    return BatchLog(f"{out_dir}/messages", columns)


def _message_counts(out_dir: str) -> BatchLog:
    return BatchLog(f"{out_dir}/counts", "topic string, messages long")


def consumer_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Route, record id and error of every consumed message."""
    return _consumed(out_dir).read(spark).drop("batch_id", "key", "value")


def consumer_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The unusable messages with their raw key, value and error."""
    unusable = _consumed(out_dir).read(spark).where(F.col("error").isNotNull())
    return unusable.select("topic", "partition", "offset", "route", "key", "value", "error")


def consumer_running_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Messages per topic over all committed batches, plus a total row (null topic)."""
    return _message_counts(out_dir).read(spark).rollup("topic").agg(F.sum("messages").cast("bigint").alias("messages"))


def start_topic_counts(messages: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count of messages per topic, taken before any parsing and held as state in
    the checkpoint."""
    counts = messages.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))
    return _writer(counts, checkpoint, available_now).foreachBatch(_message_counts(out_dir).write).start()


def topic_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest count of every topic, which is its greatest, and their total (null topic)."""
    latest = _message_counts(out_dir).read(spark).groupBy("topic").agg(F.max("messages").alias("messages"))
    return latest.rollup("topic").agg(F.sum("messages").cast("bigint").alias("messages"))


def start_bounded(
    messages: DataFrame, sink: str, checkpoint: str, max_messages: int | None = 1000, available_now: bool = True
) -> StreamingQuery:
    """Consume at most ``max_messages`` messages (None or 0: no limit) into ``sink``."""
    stream = messages.select("topic", "partition", "offset", "key", "value")
    if max_messages:
        stream = stream.limit(max_messages)
    query = (
        _writer(stream, checkpoint, available_now, "append")
        .format("parquet")
        .option("path", sink)
        .start()
    )
    if max_messages and not available_now:
        stop_after(query, max_messages)
    return query


# ------------------------------------------------------------------- event-time views


def _revenue_parts(out_dir: str) -> BatchLog:
    columns = "window_start timestamp, window_end timestamp, bets long, wagered decimal(18,2), paid_out decimal(18,2), latest timestamp"
    return BatchLog(f"{out_dir}/revenue", columns)


def windowed_revenue(spark: SparkSession, out_dir: str, delay: str = "1 day", ended: bool = False) -> DataFrame:
    """Bets, stake, payout and house revenue of the windows that are due.

    A window is held back until an event ``delay`` past its end has been seen; bets that
    come later correct it.  Once the stream has ``ended``, the open windows are due too.
    """
    parts = _revenue_parts(out_dir).read(spark)
    windows = parts.groupBy("window_start").agg(
        F.max("window_end").alias("window_end"),
        F.sum("bets").cast("long").alias("bets"),
        F.sum("wagered").cast(MONEY).alias("wagered"),
        F.sum("paid_out").cast(MONEY).alias("paid_out"),
    )
    if not ended:
        latest = parts.agg(F.max("latest").alias("latest")).first()["latest"]
        windows = windows.where(F.col("window_end") + F.expr(f"INTERVAL {delay}") <= F.lit(latest))
    return windows.withColumn("revenue", (F.col("wagered") - F.col("paid_out")).cast(MONEY))


def _bettor_sketches(out_dir: str) -> BatchLog:
    return BatchLog(f"{out_dir}/bettors", "window_start timestamp, window_end timestamp, bettors binary")


def distinct_bettors(spark: SparkSession, out_dir: str) -> DataFrame:
    """Approximate number of distinct players per window over all batches."""
    merged = _bettor_sketches(out_dir).read(spark).groupBy("window_start", "window_end").agg(F.hll_union_agg("bettors").alias("bettors"))
    return merged.select("window_start", "window_end", F.hll_sketch_estimate("bettors").cast("double").alias("approx_bettors"))


def _burst_parts(out_dir: str) -> BatchLog:
    return BatchLog(f"{out_dir}/bursts", "player_id string, window_start timestamp, window_end timestamp, events long")


def start_burst_counts(
    events: DataFrame,
    out_dir: str,
    checkpoint: str,
    event_type: str = "failed_login",
    size: str = "5 minutes",
    slide: str = "1 minute",
    available_now: bool = True,
) -> StreamingQuery:
    """Each player's events of one type per sliding window.

    Only matching events enter the state, which keeps their ids for good, so each event
    counts once and however late it comes.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("player_id", F.window("event_timestamp", size, slide)).agg(F.count(F.lit(1)).alias("events"))
        window = [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]
        _burst_parts(out_dir).write(counts.select("player_id", *window, "events"), batch_id)

    matching = events.where((F.col("event_type") == event_type) & F.col("player_id").isNotNull())
    once = matching.select("event_id", "player_id", "event_timestamp").dropDuplicates(["event_id"])
    return _writer(once, checkpoint, available_now, "append").foreachBatch(handle).start()


def burst_alerts(spark: SparkSession, out_dir: str, threshold: int = 5) -> DataFrame:
    """Players and windows with at least ``threshold`` events so far."""
    counts = _burst_parts(out_dir).read(spark).groupBy("player_id", "window_start", "window_end")
    return counts.agg(F.sum("events").cast("long").alias("events")).where(F.col("events") >= threshold)


def merge_runs(runs: DataFrame, gap: str) -> DataFrame:
    """Runs of activity (``player_id, run_start, run_end, events``) joined where less than
    ``gap`` lies between them.

    Runs may overlap and come in any order, so those found in different batches merge into
    what one batch would have found.  A busy player's runs are spread over tasks by day.
    """
    order = ["run_start", "run_end"]
    reached = earlier_max(runs, "player_id", order, "run_end", "reached")
    apart = F.col("reached").isNull() | (F.col("run_start") >= F.col("reached") + F.expr(f"INTERVAL {gap}"))
    opened = reached.withColumn("opens", F.when(apart, F.col("run_start")))
    placed = earlier_max(opened, "player_id", order, "opens", "opened")
    return (
        placed.groupBy("player_id", F.coalesce("opens", "opened").alias("run_start"))
        .agg(F.max("run_end").alias("run_end"), F.sum("events").cast("long").alias("events"))
        .select("player_id", "run_start", "run_end", "events")
    )


def _run_parts(out_dir: str) -> BatchLog:
    return BatchLog(f"{out_dir}/runs", "player_id string, run_start timestamp, run_end timestamp, events long")


def start_sessionize(
    events: DataFrame, out_dir: str, checkpoint: str, gap: str = "30 minutes", available_now: bool = True
) -> StreamingQuery:
    """Runs of each player's activity separated by idle gaps of at least ``gap``.

    Each micro-batch writes the runs of its own events, each event id once; late events can
    extend or join runs of other batches whenever the result is read.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        moments = batch.groupBy("player_id", F.col("event_timestamp").alias("run_start")).agg(F.count(F.lit(1)).alias("events"))
        runs = merge_runs(moments.select("player_id", "run_start", F.col("run_start").alias("run_end"), "events"), gap)
        _run_parts(out_dir).write(runs, batch_id)

    active = events.where(F.col("player_id").isNotNull() & F.col("event_timestamp").isNotNull())
    once = active.select("event_id", "player_id", "event_timestamp").dropDuplicates(["event_id"])
    return _writer(once, checkpoint, available_now, "append").foreachBatch(handle).start()


def activity_runs(spark: SparkSession, out_dir: str, gap: str = "30 minutes") -> DataFrame:
    """The runs of all events so far."""
    return merge_runs(_run_parts(out_dir).read(spark).drop("batch_id"), gap)


def _player_parts(out_dir: str) -> BatchLog:
    columns = "player_id string, bets long, wagered decimal(18,2), paid_out decimal(18,2), net_result decimal(18,2), last_bet_at timestamp"
    return BatchLog(f"{out_dir}/players", columns)


def player_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest totals of every player."""
    totals = _player_parts(out_dir).read(spark)
    values = [c for c in totals.columns if c not in ("player_id", "batch_id")]
    latest = totals.groupBy("player_id").agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select("player_id", "latest.*")


# ------------------------------------------------------------------------- landing


INGEST_COLUMNS = ["bet_id", "player_id", "game_id", "bet_amount", "payout_amount", "bet_status", "bet_timestamp", "bet_date"]


def start_enrich_bets(
    projected: DataFrame, players: DataFrame, games: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Stream-static enrichment of projected bet events, written to ``sink``."""
    from wager_analytics.streaming.enrich import enrich_bet_stream

    out = enrich_bet_stream(projected, players, games)
    return _writer(out, checkpoint, available_now, "append").format("parquet").option("path", sink).start()
