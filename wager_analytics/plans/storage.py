"""Runnable loading, storage and catalog jobs over a dataset root.

Jobs that write take their output folder as an optional argument and otherwise use
a fresh folder under the cluster's checkpoint folder, so repeated runs never collide
and nothing is written next to the input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wager_analytics.functions.wire import export_bet_wire_lines as _export
from wager_analytics.operators.reports import daily_partition_totals as _daily_partition_totals
from wager_analytics.schemas import entity
from wager_analytics.session import work_dir
from wager_analytics.sources import catalog, jsonl, landing, landing_load, layout, restate
from wager_analytics.sources.tables import open_tables
from wager_analytics.streaming.io import path_exists


def load_bet_lines(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed bets from the bets landing lines; rejected lines go to a quarantine."""
    records, rejected = landing.load_lines(open_tables(spark, root).raw_records, "bets")
    rejected.write.mode("errorifexists").parquet(quarantine_dir or work_dir(spark, "quarantine/bets"))
    return records


def load_player_lines(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Typed players from the players landing lines; rejected lines go to a quarantine."""
    records, rejected = landing.load_lines(open_tables(spark, root).raw_records, "players")
    rejected.write.mode("errorifexists").parquet(quarantine_dir or work_dir(spark, "quarantine/players"))
    return records.select("line_id", *landing.PLAYER_LINE_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, root: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write every rejected landing line with its reason and text to the quarantine
    folder and return the quarantined lines' ids, files and reasons as written."""
    out = quarantine_dir or work_dir(spark, "quarantine/all")
    rejected = landing.quarantine_bad_lines(open_tables(spark, root).raw_records, with_line=True)
    rejected.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("line_id", "source_file", "reason")


def infer_json_schema(spark: SparkSession, root: str, landing_dir: str | None = None) -> DataFrame:
    """Land every file's lines as JSON Lines and scan them with one inferred schema, which
    has the fields of all files and the ``source_file`` of each line.

    Blank and malformed lines come back in the ``_corrupt_record`` column, as Spark's
    permissive JSON reader reports them.
    """
    out = landing_dir or work_dir(spark, "landing/all")
    lines = open_tables(spark, root).raw_records.select("line", "source_file")
    lines.write.mode("errorifexists").partitionBy("source_file").text(out)
    return jsonl.read_jsonl_inferred(spark, out)


def export_bet_wire_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each bet as its wire-form JSON line."""
    return _export(open_tables(spark, root).bets)


def publish_dataset(spark: SparkSession, root: str, target: str | None = None, replace: bool = False) -> DataFrame:
    """Write the six entity tables as wire-form JSON Lines folders; rows written per entity.

    With ``replace``, what the folders in ``target`` held before is replaced.
    """
    return jsonl.publish_dataset(
        spark, open_tables(spark, root).entity_tables(), target or work_dir(spark, "published"), replace
    )


def append_bet_batch(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Append the accepted bets landing lines to the bets table in ``table_dir``; where it
    has no bets yet, they are stored first."""
    table = f"{(table_dir or work_dir(spark, 'bets_table')).rstrip('/')}/bets"
    t = open_tables(spark, root)
    if not path_exists(spark, table):
        t.bets.write.mode("errorifexists").parquet(table)
    return jsonl.append_batch(spark, landing.load_bet_lines(t.raw_records), table, work_dir(spark, "staging/bets"))


def write_partitioned_facts(spark: SparkSession, root: str, target: str | None = None, replace: bool = False) -> DataFrame:
    """Store bets, sessions and transactions partitioned by UTC event date; rows per partition.

    With ``replace``, the dates in the new data replace those that ``target`` held before,
    and its other dates stay.
    """
    return layout.write_partitioned_facts(
        spark, open_tables(spark, root).entity_tables(), target or work_dir(spark, "facts"), replace
    )


def _stored_bets(spark: SparkSession, root: str, target: str | None) -> str:
    base = target or work_dir(spark, "facts")
    tables = open_tables(spark, root)
    if not path_exists(spark, f"{base.rstrip('/')}/bets"):
        layout.write_partitioned(tables.bets, base, "bets")
    return base


def read_bet_date_range(spark: SparkSession, root: str, start="2026-03-01", end="2026-03-31", target: str | None = None) -> DataFrame:
    """Bets of a date range from the date-partitioned layout in ``target``; where it has
    no bets yet, they are stored first."""
    base = _stored_bets(spark, root, target)
    return layout.read_bet_date_range(spark, base, start, end)


def daily_partition_totals(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Totals of each partition of the date-partitioned layout in ``target``; where it has
    no bets yet, they are stored first."""
    base = _stored_bets(spark, root, target)
    return _daily_partition_totals(layout.read_partitioned(spark, base, "bets"))


def register_external_tables(spark: SparkSession, root: str, target: str | None = None, database: str = "wagering") -> DataFrame:
    """Publish the six tables, declare catalog tables over the folders, list them
    with their row counts."""
    base = target or work_dir(spark, "catalog")
    written = jsonl.publish_dataset(spark, open_tables(spark, root).entity_tables(), f"{base}/published")
    catalog.create_external_tables(spark, database, f"{base}/published", database_location=f"{base}/database")
    return catalog.table_row_counts(spark, database, written)


def register_partitioned_tables(spark: SparkSession, root: str, target: str | None = None, database: str = "wagering_by_day") -> DataFrame:
    """Store bets, sessions and transactions by date and the other tables whole, declare
    catalog tables over the folders so that a query on dates reads only their partitions,
    and list the tables with their row counts."""
    base = (target or work_dir(spark, "catalog_by_day")).rstrip("/")
    tables = open_tables(spark, root).entity_tables()
    for table, folder in jsonl.PUBLISHED_FOLDERS.items():
        if folder in layout.PARTITIONED_FACTS:
            layout.write_partitioned(tables[table], base, folder)
        else:
            tables[table].write.mode("errorifexists").parquet(f"{base}/{folder}")
    catalog.create_external_tables(spark, database, base, "parquet", f"{base}/database", partitioned=True)
    return catalog.table_row_counts(spark, database)


def run_sql_over_views(spark: SparkSession, root: str, text: str | None = None) -> DataFrame:
    """Register the six tables as views and run SQL over them (by default, bets and
    stake per game type and status)."""
    text = text or (
        "SELECT g.game_type, b.bet_status, count(*) AS bets, sum(b.bet_amount) AS wagered "
        "FROM bets b JOIN games g ON b.game_id = g.game_id GROUP BY g.game_type, b.bet_status"
    )
    return catalog.run_sql(spark, open_tables(spark, root).entity_tables(), text)


def table_summary(spark: SparkSession, root: str) -> DataFrame:
    """Row count and first ten column names of each entity table."""
    return catalog.table_summary(open_tables(spark, root).entity_tables())


def sample_records(spark: SparkSession, root: str) -> DataFrame:
    """The first five bets by bet id."""
    return catalog.sample_records(open_tables(spark, root).bets)


def landing_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Fields found in every landing file, their JSON types, and which are declared."""
    return landing.field_profile(open_tables(spark, root).raw_records)


def load_landing_dataset(spark: SparkSession, root: str, tables_dir: str | None = None) -> DataFrame:
    """Load all landing files into the tables in ``tables_dir`` and account for every line;
    tables missing there are stored first."""
    base = (tables_dir or work_dir(spark, "tables")).rstrip("/")
    t = open_tables(spark, root)
    tables = {name: f"{base}/{name}" for name in landing.LANDING_FILES.values()}
    for name, path in tables.items():
        if not path_exists(spark, path):
            t[entity(name).table].write.mode("errorifexists").parquet(path)
    return landing_load.load_landing_dataset(
        spark, t.raw_records, tables, work_dir(spark, "staging/landing"), work_dir(spark, "quarantine/landing")
    )


def restate_late_days(spark: SparkSession, root: str, since: str = "2026-06-15", target: str | None = None) -> DataFrame:
    """Add the bets that arrived from ``since`` on to the date-partitioned bets in ``target``
    and restate the days they change; where no bets are stored yet, earlier ones are first."""
    base = (target or work_dir(spark, "facts")).rstrip("/")
    bets = open_tables(spark, root).bets
    start = dt.datetime.fromisoformat(since).replace(tzinfo=dt.timezone.utc)
    if not path_exists(spark, f"{base}/bets"):
        layout.write_partitioned(bets.where(restate.arrived_before(start)), base, "bets")
    return restate.restate_late_days(spark, bets, f"{base}/bets", start)


def register_partitioned_warehouse(spark: SparkSession, root: str, target: str | None = None, database: str = "warehouse") -> DataFrame:
    """Declare the warehouse's tables over the Parquet folders in ``target``, facts by date,
    and count what each table and partition holds.  Folders that exist are declared as they
    are; missing ones are stored first."""
    base = (target or work_dir(spark, "warehouse")).rstrip("/")
    tables = open_tables(spark, root).entity_tables()
    for table, folder in catalog.WAREHOUSE.items():
        if path_exists(spark, f"{base}/{folder}"):
            continue
        if folder in layout.PARTITIONED_FACTS:
            layout.write_partitioned(tables[table], base, folder)
        else:
            tables[table].write.mode("errorifexists").parquet(f"{base}/{folder}")
    catalog.declare_warehouse(spark, database, base, f"{base}/database")
    return catalog.partition_counts(spark, database)
