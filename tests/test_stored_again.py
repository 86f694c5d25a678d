"""Storage jobs that write, or declare, the same place a second time."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from wager_analytics.plans import storage
from wager_analytics.sources.tables import open_tables


def test_publishing_again_replaces_each_folder(spark, small_root, root, tmp_path):
    storage.publish_dataset(spark, small_root, str(tmp_path))
    with pytest.raises(AnalysisException):
        storage.publish_dataset(spark, root, str(tmp_path))
    rows = {r.entity: r.rows_written for r in storage.publish_dataset(spark, root, str(tmp_path), replace=True).collect()}
    assert {name: spark.read.text(str(tmp_path / name)).count() for name in rows} == rows
    assert rows["bets"] == open_tables(spark, root).bets.count()


def test_writing_facts_again_replaces_only_their_dates(spark, small_root, tmp_path):
    storage.write_partitioned_facts(spark, small_root, str(tmp_path))
    bets = spark.read.parquet(str(tmp_path / "bets"))
    other = bets.where("bet_date = '2026-03-01'").drop("bet_date")
    added = other.count()
    other.write.parquet(str(tmp_path / "bets" / "bet_date=1999-01-01"))
    storage.write_partitioned_facts(spark, small_root, str(tmp_path), replace=True)
    again = spark.read.parquet(str(tmp_path / "bets"))
    given = open_tables(spark, small_root).bets.count()
    assert again.where("bet_date > '2000-01-01'").count() == given
    assert again.count() == given + added and added > 0


def test_warehouse_counts_every_partition(spark, root, tmp_path):
    t = open_tables(spark, root)

    def counts():
        rows = storage.register_partitioned_warehouse(spark, root, str(tmp_path), "warehouse_test").collect()
        return {(r.table_name, r.partition_date): r.row_count for r in rows}

    first = counts()
    for name, df in {"players": t.players, "games": t.games}.items():
        assert first[name, None] == df.count()
    for name, df, time in (("bets", t.bets, "bet_timestamp"), ("sessions", t.sessions, "session_start"), ("transactions", t.transactions, "transaction_timestamp")):
        want = {r.d: r.n for r in df.groupBy(df[time].cast("date").cast("string").alias("d")).agg({"*": "count"}).toDF("d", "n").collect()}
        assert {day: n for (table, day), n in first.items() if table == name} == want
    assert counts() == first
    t.bets.limit(3).coalesce(1).write.parquet(str(tmp_path / "bets" / "bet_date=1999-01-01"))
    assert counts() == first | {("bets", "1999-01-01"): 3}
    spark.sql("DROP DATABASE warehouse_test CASCADE")
    assert spark.read.parquet(str(tmp_path / "bets")).count() == t.bets.count() + 3
