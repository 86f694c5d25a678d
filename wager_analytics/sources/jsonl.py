"""JSON Lines storage of the entity tables in wire form.

Folders are written by Spark's file writers, so ``root`` may be any Hadoop-compatible
URI (``hdfs://``, ``s3a://``, ``file:``); each task writes its own part file and a
failed task's attempt is discarded by the output committer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wager_analytics.functions.wire import wire_line
from wager_analytics.schemas import Entity, entity

# Folder name of each entity table under a published root.
PUBLISHED_FOLDERS = {
    "players": "players",
    "games": "games",
    "game_sessions": "sessions",
    "bets": "bets",
    "wallet_transactions": "transactions",
    "activity_events": "events",
}


def _ent(ent: Entity | str) -> Entity:
    return entity(ent) if isinstance(ent, str) else ent


def read_jsonl(spark: SparkSession, path: str, ent: Entity | str) -> DataFrame:
    """Typed scan of JSON Lines with the entity's declared schema (no inference pass).

    Unknown keys are ignored, absent keys read as null, quoted decimals and ISO times
    without zone (read as UTC) parse into their declared types, and embedded JSON
    objects in free-form columns come back as JSON text.
    """
    e = _ent(ent)
    return (
        spark.read.schema(e.schema)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .json(path)
    )


def read_jsonl_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Scan JSON Lines with a schema inferred from the data.

    Inference costs one extra pass over the files and reads quoted money as text; it
    is meant for exploring unfamiliar landing files, not for production jobs.
    """
    return spark.read.option("prefersDecimal", "false").json(path)


def write_mode(replace: bool) -> str:
    """``overwrite`` only when the caller asks to replace what is at the path; by
    default a write refuses to touch an existing path."""
    return "overwrite" if replace else "errorifexists"


def write_jsonl(df: DataFrame, path: str, ent: Entity | str, zero_as_null: bool = False, replace: bool = False) -> int:
    """Write ``path`` with one wire-form JSON object per line, null keys kept.

    With ``replace`` the folder's earlier contents are replaced; otherwise an existing
    folder is an error.  Returns the number of lines, counted while they are written.
    """
    written = Observation()
    lines = df.select(wire_line(df, _ent(ent), zero_as_null).alias("value"))
    lines.observe(written, F.count(F.lit(1)).alias("lines")).write.mode(write_mode(replace)).text(path)
    return written.get["lines"]


def publish_dataset(spark: SparkSession, tables: dict[str, DataFrame], root: str, replace: bool = False) -> DataFrame:
    """Write each entity table to ``<root>/<entity>/`` in wire form; returns
    ``entity, rows_written``.

    With ``replace`` each folder's earlier contents are replaced (the caller's explicit
    request to discard them); without it an existing folder is an error.
    """
    root = root.rstrip("/")
    rows = []
    for table, folder in PUBLISHED_FOLDERS.items():
        if table not in tables:
            continue
        rows.append((folder, write_jsonl(tables[table], f"{root}/{folder}", table, replace=replace)))
    return spark.createDataFrame(rows, "entity string, rows_written long")


def append_batch(
    spark: SparkSession, batch: DataFrame, table_path: str, staging_path: str
) -> DataFrame:
    """Append newly landed bets to a stored bets table so a retried batch adds nothing.

    A batch line (``line_id`` plus bet columns) is appended when its bet id is not in
    the table and no earlier line of the batch carries the same id.  The accepted lines
    are first written to ``staging_path`` (a fresh folder per run), then appended from
    there; the returned ``line_id, bet_id`` frame reads the staging copy, so it stays
    what this run appended even after the table has grown.

    The batch is stored before it meets the table, so that Spark knows its size: the ids of
    a small batch then go to the stored ids, which needn't be shuffled.
    """
    ent = entity("bets")
    staging_path = staging_path.rstrip("/")
    first_lines = batch.groupBy("bet_id").agg(F.min("line_id").alias("line_id"))
    earliest = batch.join(first_lines, ["bet_id", "line_id"]).select("line_id", *ent.columns)
    earliest.write.mode("errorifexists").parquet(f"{staging_path}/batch")
    earliest = spark.read.parquet(f"{staging_path}/batch")
    known = spark.read.parquet(table_path).select("bet_id").join(earliest.select("bet_id"), "bet_id", "left_semi")
    new = earliest.join(known.distinct(), "bet_id", "left_anti")
    new.select("line_id", *ent.columns).write.mode("errorifexists").parquet(f"{staging_path}/appended")
    staged = spark.read.parquet(f"{staging_path}/appended")
    staged.select(*ent.columns).write.mode("append").parquet(table_path)
    return staged.select("line_id", "bet_id")
