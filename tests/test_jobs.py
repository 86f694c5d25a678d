"""Jobs without a SQL statement: brute-force and held-out checks."""

from __future__ import annotations

import json
import re
from collections import Counter

from datasets import data_dir
from wager_analytics.operators import quality as Q
from wager_analytics.plans import checks, runs, storage
from wager_analytics.sources.tables import open_tables
from wager_analytics.streaming.enrich import enrich_bet_stream


def _catalog_id(game):
    if game is None:
        return None
    m = re.fullmatch(r"G([0-9]+)", game)
    if not m:
        return game
    n = int(m.group(1))
    return f"G{n:04d}" if n <= 9999 else f"G{n}"


def _typed(obj, key, kinds):
    if not isinstance(obj, dict):
        return None
    v = obj.get(key)
    return v if isinstance(v, kinds) and not isinstance(v, bool) else None


def test_scorecard_counts_every_check(spark, small_root):
    out = checks.data_quality_report(spark, small_root)
    got = {(r.entity, r.rule): r.offending_ids for r in out.collect()}
    want = Counter()
    for df in Q.quality_checks(open_tables(spark, small_root).entity_tables()).values():
        for r in df.select("entity", "id", "rule").distinct().collect():
            if r.id is not None:
                want[(r.entity, r.rule)] += 1
    assert got == dict(want)


def test_churn_model_beats_chance_on_held_out_players(spark):
    storage.publish_dataset(spark, data_dir("sf0.001"))  # counts lines in this session
    scored = runs.player_churn_model(spark, data_dir("sf0.01"))
    rows = scored.select("split", "holdout_auc", "churn_probability").collect()
    assert {r.split for r in rows} == {"train", "test"}
    assert rows[0].holdout_auc is not None and rows[0].holdout_auc > 0.6
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
