"""Catalog tables over published folders, ad-hoc SQL over the entity tables, and
quick looks at a dataset (table summary, first records).

External tables are declared with ``USING json`` or ``USING parquet`` and a
``LOCATION``, so dropping a table never deletes its files, and no Hive SerDe is
needed.  The database itself gets an explicit location, so nothing is written to the
working directory of the application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_analytics.schemas import entity
from wager_analytics.sources.jsonl import PUBLISHED_FOLDERS

# Partition column of each published folder laid out by date.
PARTITION_COLUMNS = {"bets": "bet_date", "sessions": "session_date", "transactions": "transaction_date"}


def _ddl_columns(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_external_tables(
    spark: SparkSession,
    database: str,
    root: str,
    fmt: str = "json",
    database_location: str | None = None,
    partitioned: bool = False,
) -> None:
    """Create ``database`` if absent, then drop and recreate one external table per
    entity over ``<root>/<entity>/``.  With ``partitioned``, fact folders are read as
    the date-partitioned layout and their partitions are discovered."""
    root = root.rstrip("/")
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    for table, folder in PUBLISHED_FOLDERS.items():
        ent = entity(table)
        name = f"`{database}`.`{folder}`"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        cols = _ddl_columns(ent.schema)
        part = PARTITION_COLUMNS.get(folder) if partitioned else None
        options = ""
        if fmt == "json":
            options = " OPTIONS (timestampFormat \"yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]\")"
        if part:
            spark.sql(
                f"CREATE TABLE {name} ({cols}, `{part}` date) USING {fmt}{options} "
                f"PARTITIONED BY (`{part}`) LOCATION '{root}/{folder}'"
            )
            spark.catalog.recoverPartitions(f"{database}.{folder}")
        else:
            spark.sql(f"CREATE TABLE {name} ({cols}) USING {fmt}{options} LOCATION '{root}/{folder}'")


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of a database (temporary views, which belong to no database, left out)."""
    return spark.sql(f"SHOW TABLES IN `{database}`").where("NOT isTemporary")


def table_row_counts(spark: SparkSession, database: str, written: DataFrame | None = None) -> DataFrame:
    """``table_name, row_count`` for every table of a database, in one job.

    ``written`` (``entity, rows_written``, as ``publish_dataset`` returns it) has the tables
    that were counted while they were stored just now; only other tables are read.
    """
    names = [r.tableName for r in list_tables(spark, database).collect()]
    known = {r.entity: r.rows_written for r in written.collect()} if written is not None else {}
    one = spark.range(0, 1, numPartitions=1)
    out = None
    for n in sorted(names):
        if n in known:
            rows = one.select(F.lit(known[n]).cast("bigint").alias("row_count"))
        else:
            rows = spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count"))
        rows = rows.select(F.lit(n).alias("table_name"), "row_count")
        out = rows if out is None else out.unionByName(rows)
    return out


# Tables of the warehouse and their folders: the published ones without the event log.
WAREHOUSE = {table: folder for table, folder in PUBLISHED_FOLDERS.items() if folder in ("players", "games", "sessions", "bets", "transactions")}


def declare_warehouse(spark: SparkSession, database: str, root: str, database_location: str | None = None) -> None:
    """Create ``database`` if absent and declare its tables anew over ``<root>/<folder>/``.

    Dates are text, and every partition folder is made visible, whoever wrote it.  Tables
    are external: declaring them again keeps all files.
    """
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    for table, folder in WAREHOUSE.items():
        name, part = f"`{database}`.`{folder}`", PARTITION_COLUMNS.get(folder)
        columns = _ddl_columns(entity(table).schema) + (f", `{part}` string" if part else "")
        by_date = f" PARTITIONED BY (`{part}`)" if part else ""
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{by_date} LOCATION '{root.rstrip('/')}/{folder}'")
        if part:
            spark.catalog.recoverPartitions(f"{database}.{folder}")


def partition_counts(spark: SparkSession, database: str) -> DataFrame:
    """``table_name, partition_date, row_count`` of the warehouse's tables, counted by
    querying them; tables without partitions have a null date."""
    out = None
    for folder in WAREHOUSE.values():
        day = F.col(PARTITION_COLUMNS[folder]) if folder in PARTITION_COLUMNS else F.lit(None).cast("string")
        rows = spark.table(f"`{database}`.`{folder}`").groupBy(day.alias("partition_date")).agg(F.count(F.lit(1)).alias("row_count"))
        rows = rows.select(F.lit(folder).alias("table_name"), "partition_date", "row_count")
        out = rows if out is None else out.unionByName(rows)
    return out


def register_views(tables: dict[str, DataFrame]) -> None:
    """Register each table as a temporary view under its own name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], text: str) -> DataFrame:
    """Register the entity tables as views and run any SQL text over them."""
    register_views(tables)
    return spark.sql(text)


def table_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and first ten column names of each table, in one job."""
    parts = []
    for name, df in tables.items():
        first = F.array(*[F.lit(c) for c in df.columns[:10]])
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", first.alias("first_fields")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_records(bets: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` bets by bet id; a top-k, so no full sort is needed."""
    return bets.select("bet_id", "player_id", "game_id", "bet_amount", "bet_status").orderBy("bet_id").limit(n)


SAMPLE_RECORDS_SQL = """
SELECT bet_id, player_id, game_id, bet_amount, bet_status FROM bets ORDER BY bet_id LIMIT 5
"""
