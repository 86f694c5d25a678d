"""Stream sources and sinks: broker topics and stored-message replays.

``read_topics`` subscribes to broker topics from the earliest offset (resuming from
the checkpoint on restart), or replays stored messages with the same columns from a
folder.  ``write_topics`` publishes keyed messages with acknowledgement from all
in-sync replicas, three retries and one request in flight, or writes them to a
folder partitioned by topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wager_analytics.functions.wire import wire_struct, wire_time
from wager_analytics.schemas import entity

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

WAGERING_TOPICS = ["gambling-bets", "gambling-transactions", "gambling-player-activity"]

# Producer settings: acknowledgement from all in-sync replicas, three retries, and one
# request in flight so retries cannot reorder messages.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "1",
}


def read_topics(
    spark: SparkSession,
    source: str,
    topics: list[str] | None = None,
    bootstrap_servers: str | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of messages.

    With ``bootstrap_servers`` it subscribes to ``topics`` on the broker from the
    earliest offset (later runs resume from the checkpoint), reading at most
    ``max_offsets_per_trigger`` messages per micro-batch when given; otherwise
    ``source`` is a folder of stored messages (Parquet with the broker's columns),
    optionally narrowed by a file-name ``glob``.
    """
    topics = topics or WAGERING_TOPICS
    if bootstrap_servers:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def read_stored_table(
    spark: SparkSession, root: str, table: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a stored table ``<root>/<table>.parquet`` (a folder of part files, or a
    single file picked out of ``root`` by name)."""
    path = f"{root.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").load(root)


ENVELOPES = {
    "bets": ("gambling-bets", "bet"),
    "transactions": ("gambling-transactions", "transaction"),
    "events": ("gambling-player-activity", "player_activity"),
}


def encode_envelopes(df: DataFrame, entity_name: str, sent_at=None) -> DataFrame:
    """Wrap each record in the message envelope and pick its topic and key.

    Output: ``topic, key`` (the record id's UTF-8 bytes), ``record_id`` and ``value``
    (UTF-8 JSON ``{event_type, timestamp, data}`` with ``data`` in wire form).
    """
    ent = entity(entity_name)
    topic, event_type = ENVELOPES[ent.name]
    stamp = wire_time(sent_at if sent_at is not None else F.current_timestamp())
    envelope = F.struct(
        F.lit(event_type).alias("event_type"),
        stamp.alias("timestamp"),
        wire_struct(df, ent).alias("data"),
    )
    return df.select(
        F.lit(topic).alias("topic"),
        F.col(ent.key).cast("binary").alias("key"),
        F.col(ent.key).alias("record_id"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )


def write_topics(
    messages: DataFrame,
    sink: str,
    bootstrap_servers: str | None = None,
    checkpoint: str | None = None,
):
    """Publish ``topic, key, value`` messages.

    With ``bootstrap_servers`` they go to the broker with the producer settings above
    (a streaming frame needs ``checkpoint``); otherwise they are appended to the
    folder ``sink`` partitioned by topic.  Returns the streaming query, or None for a
    batch write.
    """
    out = messages.select("topic", "key", "value")
    if bootstrap_servers:
        opts = dict(PRODUCER_OPTIONS, **{"kafka.bootstrap.servers": bootstrap_servers})
        if out.isStreaming:
            return out.writeStream.format("kafka").options(**opts).option("checkpointLocation", checkpoint).start()
        out.write.format("kafka").options(**opts).save()
        return None
    if out.isStreaming:
        return (
            out.writeStream.format("parquet")
            .partitionBy("topic")
            .option("path", sink)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    out.write.mode("append").partitionBy("topic").parquet(sink)
    return None
