"""Ranked search, the trie of conversation beginnings and document fingerprints against
brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wager_analytics.llm import lexical_search
from wager_analytics.llm.conversation_trie import prefix_trie, turn_sequences
from wager_analytics.llm.lexical_search import ranked_search
from wager_analytics.llm.merkle import edited_part, fingerprint, likeness, with_tree

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked_by_all(docs, items, k):
    counts = [(doc, Counter(terms(text))) for doc, text in docs if doc is not None]
    size, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    asked: dict = {}
    for item, text in items:
        if item is not None:
            asked.setdefault(item, set()).update(terms(text))
    want = set()
    for item, words in asked.items():
        found = []
        for doc, c in counts:
            damping = 10 + 90 * c.total() * size // total if c else 0
            score = sum(
                math.floor(1000 * math.log((2 * size + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damping))
                for t in words & c.keys()
            )
            if score > 0:
                found.append((-score, doc))
        want |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)}
    return want


def test_ranked_search_finds_the_best_of_all(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["É", "Straße", "x_y", "A1"]
    chances = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, chances, k=rng.choice([1, 5, 40, 300])))) for i in range(400)]
    # Copies with equal scores, texts without terms, a missing id, and a very long text.
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "-- !"), (None, "w1 w2"), (2003, "w3 " * 50_000)]
    items = [(i, " ".join(rng.choices(words, k=8))) for i in range(20)] + [(50, None), (51, "unheard"), (None, "w1"), (3, "w59"), (4, docs[7][1])]
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", 16)
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 70)  # several passes
    docs_df = spark.createDataFrame([(*d, 0.5) for d in docs], "doc_id long, text string, score double").repartition(5)
    got = ranked_search(docs_df, spark.createDataFrame(items, "item_id long, text string"), 5)
    assert {tuple(r) for r in got.collect()} == ranked_by_all(docs, items, 5)


def test_ranked_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for d, i in ((docs.limit(0), items), (docs, items.limit(0))):
        assert ranked_search(d, i).collect() == []


def nodes_of_all(turns):
    """The rows of every beginning, from ``{conv_id: [(role, text), ...]}``."""
    nodes: dict = {}
    for conv, said in turns.items():
        for depth in range(len(said) + 1):
            nodes.setdefault(tuple(said[:depth]), []).append(conv)
    leaves, saved, children = Counter(), Counter(), Counter(n[:-1] for n in nodes if n)
    for node in sorted(nodes, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(nodes[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return {
        (
            min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(c) for c in sorted(members) if len(turns[c]) == len(node)).encode()).hexdigest(),
        )
        for node, members in nodes.items()
    }


@pytest.mark.parametrize("partitions", [1, 7, 60])
def test_trie_has_every_beginning(spark, partitions):
    rng = random.Random(partitions)
    # Made-up turns; few different ones, so that many conversations share beginnings.
    said = {c: [(rng.choice(["user", ""]), "é" * rng.randint(0, 2)) for _ in range(rng.randint(1, 6))] for c in range(-5, 120)}
    said |= {c: [("user", "hello"), ("assistant", "hi")] for c in range(200, 260)}  # one large group
    said[300] = said[200] + [("user", "again")] * 700
    rows = [(c, i or None, r or None, t or None, "x") for c, turns in said.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "no id", "x"))
    sequences = turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string"))
    empty = spark.createDataFrame([(400, [])], sequences.schema)
    said[400] = []
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = prefix_trie(sequences.unionByName(empty)).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    want = nodes_of_all(said)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_trie_orders_turns_and_keeps_repeated_rows(spark):
    rows = [(1, 2, "b"), (1, None, "a"), (1, 2, "b"), (2, 1, "a"), (2, 5, "b")]
    turns = turn_sequences(spark.createDataFrame(rows, "conv_id long, turn long, text string").withColumn("role", F.lit("user")))
    nodes = {(r.conv_id, r.depth): r for r in prefix_trie(turns).collect()}
    assert set(nodes) == {(1, 0), (1, 1), (1, 2), (1, 3)}
    assert nodes[1, 2].n_convs == 2 and nodes[1, 2].saved_tokens == 1
    assert prefix_trie(turns.limit(0)).collect() == []


def test_fingerprints_tell_equality_likeness_and_place(spark):
    base = "".join(f"Section {s}.\n" + "".join(f"Line {s} {p}, of some words.\n" for p in range(4)) + " \n" for s in range(5))
    texts = {
        "same": base,
        "edited": base.replace("Line 2 3, of", "Line 2 3, off"),
        "longer": base + "More.",
        "spaces": base.replace("\n \n", "\n\n", 1),
        "other": "Nothing in common; at all",
        "empty": "",
        "null": None,
        "long": "word " * 200_000,
    }
    rows = [(i, name, base, text) for i, (name, text) in enumerate(texts.items())]
    docs = spark.createDataFrame(rows + rows[:1], "row int, digest string, text string, second string")
    trees = with_tree(with_tree(docs), "second", "other")
    prints = trees.select("*", fingerprint(F.col("tree")).alias("a"), fingerprint(F.col("other")).alias("b"))
    got = {
        r["digest"]: r
        for r in prints.select("digest", "a", "b", likeness(F.col("a"), F.col("b")).alias("near"), edited_part(F.col("tree"), F.col("other")).alias("edit")).collect()
    }
    assert got["same"].near == 1.0 and got["same"].a == got["same"].b and got["same"].edit is None
    assert len({r.b for r in got.values()}) == len(texts) - 1 and got["empty"].b == got["null"].b
    assert 0.9 < got["edited"].near < 1 and tuple(got["edited"].edit) == (3, 3, 5)
    assert got["longer"].near < 1 and got["longer"].edit.section == 6
    assert got["spaces"].near < 1 and got["spaces"].edit.section == 1
    assert got["other"].near == 0 and got["empty"].near == 0
    assert with_tree(docs.limit(0)).count() == 0
