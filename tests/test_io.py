"""Wire form, JSON Lines round trips, the partitioned layout and the catalog."""

from __future__ import annotations

import json
import os
import tempfile
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from compare import norm_rows
from wager_analytics.functions.wire import export_bet_wire_lines
from wager_analytics.plans import storage
from wager_analytics.schemas import BETS, entity
from wager_analytics.sources import catalog as C
from wager_analytics.sources import jsonl as J
from wager_analytics.sources import layout as Y
from wager_analytics.sources.tables import open_tables


def scratch():
    return tempfile.mkdtemp(prefix="wager-io-")


def test_bet_wire_lines_follow_the_format(spark, root):
    t = open_tables(spark, root)
    bets = {r.bet_id: r for r in t.bets.collect()}
    lines = export_bet_wire_lines(t.bets).collect()
    assert len(lines) == t.bets.count()
    for r in lines:
        obj = json.loads(r.line)
        b = bets[r.bet_id]
        assert set(obj) == set(BETS.columns)
        assert obj["bet_amount"] == f"{b.bet_amount:.2f}"
        assert obj["payout_amount"] == (None if b.payout_amount is None else f"{b.payout_amount:.4f}")
        assert obj["win_multiplier"] == (None if b.win_multiplier is None else f"{b.win_multiplier:.6f}")
        ts = b.bet_timestamp
        want = ts.strftime("%Y-%m-%dT%H:%M:%S") + (f".{ts.microsecond:06d}" if ts.microsecond else "")
        assert obj["bet_timestamp"] == want
        assert obj["is_jackpot"] is b.is_jackpot
        if b.outcome is not None:
            try:
                assert obj["outcome"] == json.loads(b.outcome)
            except ValueError:
                assert obj["outcome"] == b.outcome


def test_zero_as_null(spark):
    rows = [{f: None for f in BETS.columns} | {"bet_id": "b", "bet_amount": D(1), "jackpot_amount": D(0), "win_multiplier": D(0)}]
    df = spark.createDataFrame(rows, BETS.schema)
    (r,) = export_bet_wire_lines(df, zero_as_null=True).collect()
    obj = json.loads(r.line)
    assert obj["jackpot_amount"] is None and obj["win_multiplier"] is None
    (r,) = export_bet_wire_lines(df).collect()
    assert json.loads(r.line)["jackpot_amount"] == "0.00"


def test_publish_then_read_back_is_unchanged(spark, root):
    t = open_tables(spark, root)
    out = scratch()
    counts = {r.entity: r.rows_written for r in J.publish_dataset(spark, t.entity_tables(), out).collect()}
    for table, folder in J.PUBLISHED_FOLDERS.items():
        original = t[table]
        assert counts[folder] == original.count()
        back = J.read_jsonl(spark, os.path.join(out, folder), table)
        json_cols = [f.name for f in __import__("wager_analytics.schemas", fromlist=["entity"]).entity(table).fields if f.json]
        a = original.drop(*json_cols)
        b = back.drop(*json_cols)
        assert Counter(norm_rows(a.collect())) == Counter(norm_rows(b.collect()))
        for c in json_cols:
            got = Counter(_canon(r[0]) for r in back.select(c).collect())
            want = Counter(_canon(r[0]) for r in original.select(c).collect())
            assert got == want
    # Publishing again replaces the folders only when asked to.
    with pytest.raises(Exception):
        J.publish_dataset(spark, t.entity_tables(), out)
    again = {r.entity: r.rows_written for r in J.publish_dataset(spark, t.entity_tables(), out, replace=True).collect()}
    assert again == counts


def _canon(text):
    if text is None:
        return None
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except ValueError:
        return text


def test_partitioned_layout_prunes_and_overwrites_by_date(spark, root):
    t = open_tables(spark, root)
    base = scratch()
    counts = Y.write_partitioned_facts(spark, t.entity_tables(), base).collect()
    by_entity = Counter()
    for r in counts:
        by_entity[r.entity] += r.rows
    assert by_entity["bets"] == t.bets.count()
    assert by_entity["sessions"] == t.sessions.count()
    assert by_entity["transactions"] == t.transactions.count()
    ranged = Y.read_bet_date_range(spark, base)
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "bet_date" in plan
    want = t.bets.where(F.to_date("bet_timestamp").between("2026-03-01", "2026-03-31")).count()
    assert ranged.count() == want
    # Rewriting one day replaces that day only.
    day = t.bets.where(F.to_date("bet_timestamp") == "2026-03-02")
    Y.write_partitioned(day.limit(1), base, "bets", replace=True)
    stored = spark.read.parquet(os.path.join(base, "bets"))
    assert stored.where("bet_date = '2026-03-02'").count() == min(1, day.count())
    assert stored.where("bet_date = '2026-03-03'").count() == t.bets.where(F.to_date("bet_timestamp") == "2026-03-03").count()


def test_external_tables_list_counts(spark, root):
    t = open_tables(spark, root)
    base = scratch()
    J.publish_dataset(spark, t.entity_tables(), os.path.join(base, "published"))
    C.create_external_tables(spark, "wager_test", os.path.join(base, "published"), database_location=os.path.join(base, "db"))
    counts = {r.table_name: r.row_count for r in C.table_row_counts(spark, "wager_test").collect()}
    for table, folder in J.PUBLISHED_FOLDERS.items():
        assert counts[folder] == t[table].count()
    # Dropping and recreating keeps the files.
    C.create_external_tables(spark, "wager_test", os.path.join(base, "published"), database_location=os.path.join(base, "db"))
    assert C.table_row_counts(spark, "wager_test").where("table_name = 'bets'").first().row_count == t.bets.count()


def test_published_tables_are_not_read_again_to_count_them(spark):
    # Made-up players: two equal rows and one without fields; the other tables are empty.
    base = scratch()
    for name in J.PUBLISHED_FOLDERS:
        rows = [("p1",), ("p1",), (None,)] if name == "players" else []
        spark.createDataFrame(rows, f"{entity(name).key} string").write.parquet(f"{base}/{name}.parquet")
    spark.sql("CREATE DATABASE IF NOT EXISTS `wager_listed`")
    spark.range(7).write.saveAsTable("wager_listed.notes")
    listed = storage.register_external_tables(spark, base, f"{base}/out", "wager_listed")
    want = {folder: 0 for folder in J.PUBLISHED_FOLDERS.values()} | {"players": 3, "notes": 7}
    assert {r.table_name: r.row_count for r in listed.collect()} == want
    assert {n: spark.table(f"wager_listed.{n}").count() for n in want} == want
    assert all("/notes/" in f for f in listed.inputFiles())


def test_table_summary_and_samples(spark, root):
    t = open_tables(spark, root)
    rows = {r.table_name: r for r in C.table_summary(t.entity_tables()).collect()}
    assert rows["bets"].row_count == t.bets.count()
    assert rows["bets"].first_fields == t.bets.columns[:10]
    sample = [r.bet_id for r in C.sample_records(t.bets).collect()]
    assert sample == sorted(r.bet_id for r in t.bets.select("bet_id").collect())[:5]
    got = C.run_sql(spark, t.entity_tables(), "SELECT count(*) AS n FROM bets").first().n
    assert got == t.bets.count()


def test_appending_again_to_a_stored_table_adds_nothing(spark, small_root):
    base = scratch()
    assert storage.append_bet_batch(spark, small_root, base).count() > 0
    stored = spark.read.parquet(os.path.join(base, "bets")).count()
    assert storage.append_bet_batch(spark, small_root, base).count() == 0
    assert spark.read.parquet(os.path.join(base, "bets")).count() == stored


def test_publishing_an_empty_table_counts_no_rows(spark, small_root):
    empty = open_tables(spark, small_root).bets.limit(0)
    assert [tuple(r) for r in J.publish_dataset(spark, {"bets": empty}, scratch()).collect()] == [("bets", 0)]


def test_inferred_scan_covers_every_landing_file(spark, root):
    raw = open_tables(spark, root).raw_records
    found = storage.infer_json_schema(spark, root)
    lines = raw.where(F.trim("line") != "").groupBy("source_file").count()
    assert {tuple(r) for r in found.groupBy("source_file").count().collect()} == {tuple(r) for r in lines.collect()}
    types = dict(found.dtypes)
    assert {"bet_id", "player_id", "bet_amount"} <= set(types) and types["bet_amount"] == "string"


def test_external_tables_over_partitioned_parquet(spark, small_root):
    t = open_tables(spark, small_root)
    tables = t.entity_tables()
    found = storage.register_partitioned_tables(spark, small_root, scratch(), "wager_parquet")
    counts = {r.table_name: r.row_count for r in found.collect()}
    assert counts == {folder: tables[table].count() for table, folder in J.PUBLISHED_FOLDERS.items()}
    march = spark.table("wager_parquet.bets").where("bet_date BETWEEN '2026-03-01' AND '2026-03-31'")
    assert "PartitionFilters" in march._jdf.queryExecution().executedPlan().toString()
    assert march.count() == t.bets.where(F.to_date("bet_timestamp").between("2026-03-01", "2026-03-31")).count()


def test_every_entity_has_a_wire_form(spark, small_root):
    from wager_analytics.functions.wire import to_wire
    from wager_analytics.schemas import entity

    t = open_tables(spark, small_root)
    for table, df in t.entity_tables().items():
        ent = entity(table)
        rows = to_wire(df, table).collect()
        assert len(rows) == df.count()
        for r in rows[:50]:
            obj = json.loads(r.line)
            assert set(obj) == set(ent.columns) and obj[ent.key] == r[ent.key]


def test_samples_and_date_range_match_sql(spark, root):
    from compare import assert_same
    from datasets import duck_connect

    t = open_tables(spark, root)
    con = duck_connect(root)
    assert_same(C.sample_records(t.bets), con, C.SAMPLE_RECORDS_SQL, ordered=True)
    base = scratch()
    Y.write_partitioned(t.bets, base, "bets")
    assert_same(Y.read_bet_date_range(spark, base), con, Y.READ_BET_DATE_RANGE_SQL)
