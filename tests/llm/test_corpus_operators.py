"""Corpus operators against brute-force versions and exact round trips, on small rows made
up for these tests."""

from __future__ import annotations

import io
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wager_analytics.llm import (
    byte_bpe,
    line_dedup,
    line_rules,
    mixing,
    neighbours,
    passages,
    quality_model,
    simhash,
    stored,
    token_files,
    url_filter,
    warc,
    word_ids,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
DOC = "doc_id long, text string, fingerprint string, row int"
ODD = [(1, None, "x", 1), (2, "", None, 2), (None, "lone words without an id", "x", 3), (3, "a b", "x", 4), (3, "a b", "x", 4)]


def odd(spark):
    """Nulls, repeated rows, and columns named like those that operators add."""
    return spark.createDataFrame(ODD, DOC)


def texts(seed: int, n: int, words: list[str], longest: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)
    return [(i, "".join(rng.choice(words) for _ in range(rng.randint(0, longest)))) for i in range(n)]


def test_near_duplicates_match_all_pairs(spark):
    base = " ".join(f"w{i % 37}x{i % 11}" for i in range(300))
    rows = [(i, base.replace("w5x", f"w5x{i % 6}", i % 5)) for i in range(40)]
    rows += [(100 + i, t) for i, t in texts(1, 60, ["a ", "B ", "c\n", "é ", "d"], 12)] + [(300, None), (301, " \n")]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = {i: simhash.fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a], changed = group[b], True
    assert got == {i: (format(prints[i], "016x"), group[i]) for i in prints}


def test_fingerprint_lookups_are_not_broadcast(spark, capsys):
    # Spark expects these few rows to fit a broadcast, as it does for many look-ups.
    prints = spark.createDataFrame([(i * 2654435761, i) for i in range(50)], "bits long, node long")
    simhash.links(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_stages_keep_columns_of_odd_rows(spark):
    rows = odd(spark)
    for stage in (line_rules.keep_good_documents, line_dedup.without_repeated_lines, simhash.keep_one_of_each_group):
        for docs in (rows, rows.limit(0)):
            assert stage(docs).columns == rows.columns
            stage(docs).collect()
    assert [r.row for r in simhash.keep_one_of_each_group(rows).orderBy("row").collect()] == [1, 3, 4, 4]


def test_line_measures(spark):
    rows = texts(2, 150, ["a ", "b ", "c ", "d\t", "* ", "e\n", "\n", "|x ", "é "], 60)
    for r in line_rules.judge(spark.createDataFrame(rows, "doc_id long, text string")).select("row.*", "judged.*").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
        lines = [line for line in r.text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", r.text)), len(lines) - len(set(lines)))


def test_line_rules_remove_menus_and_notices(spark):
    prose = "The river rose in the night and the lower fields stood under water until noon."
    kept = f"{prose}\nHome | News | Sport | Contact\n{prose[::-1]}.\nAll rights reserved."
    menu = "\n".join(["one | two | three | four | five | six | seven"] * 4)
    docs = spark.createDataFrame([(1, kept), (2, menu), (3, None)], "doc_id long, text string")
    judged = {r.doc_id: r for r in line_rules.judge(docs).select("row.doc_id", "judged.*").collect()}
    assert judged[1].kept and judged[1].cleaned == f"{prose}\n{prose[::-1]}."
    assert not judged[2].kept and judged[3].base_failed


@pytest.mark.parametrize("min_words", [line_dedup.MIN_WORDS, 6, 13])
def test_repeated_runs_match_all_runs(spark, min_words):
    lines = ["a b c\n", "d e\n", "f\n", "g h i j\n", "k l m n o p q r\n", " s t\n", "\n", "u\n"]
    rows = texts(3, 70, lines, 12)
    rows += [(100 + i, rows[3 * i][1]) for i in range(12)]
    done = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_words)
    got = {r.doc_id: r.text for r in done.select("row.doc_id", "deduplicated.text").collect()}
    first: dict[tuple, tuple] = {}
    for doc, text in rows:
        split = text.split("\n")
        held = [i for i, line in enumerate(split) if line.strip()]
        gone: set[int] = set()
        for i in range(len(held)):
            for j in range(i + 1, len(held) + 1):
                run = tuple(split[x].strip() for x in held[i:j])
                if sum(len(line.split()) for line in run) >= min_words and first.setdefault(run, (doc, i)) != (doc, i):
                    gone.update(held[i:j])
        assert got[doc] == "\n".join(line for i, line in enumerate(split) if i not in gone)


def test_runs_are_as_long_as_their_earlier_copies(spark):
    rng = random.Random(5)
    source = [f"line {rng.randint(0, 30)}" for _ in range(90)]
    rows = []
    for doc in range(50):
        parts = [source[(i := rng.randint(0, 80)) : i + rng.choice([1, 2, 5, 11, 40])] + [f"own {doc}"] * rng.randint(0, 1) for _ in range(3)]
        rows.append((doc, "\n".join(sum(parts, []))))
    rows += [(50, rows[7][1]), (51, None), (52, None)]
    done = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: (r.n_runs, r.longest_run) for r in done.select("row.doc_id", "deduplicated.*").collect()}
    first: dict[tuple, tuple] = {}
    for doc, text in rows:
        lines, runs, reached = text.split("\n") if text else [], [], 0
        for i in range(len(lines)):
            # All runs from here on that started earlier; the longest one counts.
            later = [j for j in range(i + 1, len(lines) + 1) if first.setdefault(tuple(lines[i:j]), (doc, i)) != (doc, i)]
            if later and later[-1] > reached:
                reached = later[-1]
                runs.append(reached - i)
        assert got[doc] == (len(runs), max(runs, default=0)), doc
    assert max(longest for _, longest in got.values()) > 32


def test_document_stage_compares_runs_of_many_lines(spark, monkeypatch):
    lengths, ranked = [], line_dedup._ranked

    def counted(*args):
        found = ranked(*args)
        lengths.append(len(found))
        return found

    monkeypatch.setattr(line_dedup, "_ranked", counted)
    shared = "\n".join(f"line {i}" for i in range(20))
    rows = [(1, f"{shared}\nfirst"), (2, f"second\n{shared}"), (3, shared)]
    left = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, left.collect())) == [rows[0], (2, "second")]
    assert lengths == [5]  # runs of 1, 2, 4, 8 and 16 lines


def test_longer_runs_need_no_larger_plans(spark, monkeypatch):
    written, tables = stored._written, []

    def noted(df, path):
        if "/compared" in path:
            tables[-1].append(df._jdf.queryExecution().optimizedPlan().toString().count("Relation ["))
        return written(df, path)

    monkeypatch.setattr(stored, "_written", noted)
    for n in (8, 64):
        tables.append([])
        shared = "\n".join(f"line {i}" for i in range(n))
        rows = [(1, f"{shared}\nfirst"), (2, f"second\n{shared}")]
        done = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
        assert done.where("row.doc_id = 2").select("deduplicated.longest_run").first()[0] == n
    short, long = tables
    assert len(long) == len(short) + 3 and max(long) == max(short)


def test_stored_tables_leave_no_shuffle_files(spark):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in files.split("\n") if name.endswith(".data")}

    before = shuffled()
    stored.stored(spark.range(1000).repartition(7, "id"), "no_shuffle_files")
    until = time.time() + 20
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before


def test_later_copies_of_short_lines_go(spark):
    rows = [(1, "one\nshared line\ntwo"), (2, "three\n shared line\nfour"), (3, "shared line"), (4, "five\nfive")]
    done = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.text for r in done.select("row.doc_id", "deduplicated.text").collect()}
    assert got == {1: rows[0][1], 2: "three\nfour", 3: "", 4: "five"}


def test_passages_inside_lines_match_all_passages(spark):
    rng, size = random.Random(8), passages.PASSAGE_WORDS
    source = [f"w{rng.randint(0, 400)}é" for _ in range(600)] + ["la"] * 80
    rows = []
    for doc in range(60):
        start = rng.randint(0, 600)
        words = [f"x{doc}", *source[start : start + rng.randint(size - 3, size + 40)], f"y{doc}"]
        rows.append((doc, "".join(word + rng.choice(["\n", *"    " * 8]) for word in words)))
    done = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r.text.split() for r in done.select("row.doc_id", "deduplicated.text").collect()}
    first: dict[tuple, tuple] = {}
    for doc, text in rows:
        words, gone, at = text.split(), set(), 0
        for i in range(len(words) - size + 1):
            if first.setdefault(tuple(words[i : i + size]), (doc, i)) != (doc, i):
                gone.update(range(i, i + size))
        for line in filter(str.strip, text.split("\n")):
            n = len(line.split())
            if first.setdefault((line.strip(),), (doc, at)) != (doc, at):
                gone.update(range(at, at + n))
            at += n
        assert got[doc] == [word for i, word in enumerate(words) if i not in gone]


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_bpe_equals_merges(spark):
    import tiktoken

    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    rows = texts(4, 400, ["the", " in", "tion", "aaaa", " ", "  ", "\n", "é", "日本", "'s", "42", "!?", " ", "🙂"], 14)
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = byte_bpe.encode_and_decode(spark.createDataFrame([*rows, (999, None)], "doc_id long, text string"), path)
    for r, (_, text) in zip(coded.orderBy("doc_id").collect(), [*rows, (999, "")]):
        assert np.frombuffer(r.token_ids, "<u4").tolist() == plain.encode_ordinary(text) and r.decoded == text


def small_ranks() -> dict[bytes, int]:
    merged = [b"ab", b"ba", b" a", b"aba", b" ab", b"abab", b"bb", b" abb", b"cab", b"  ", b"  a"]
    return {token: i for i, token in enumerate([bytes((i,)) for i in range(256)] + merged)}


def test_bpe_machine_is_bounded_by_its_tokens():
    encoder = byte_bpe.Encoder(small_ranks())
    encoder.encode([text for _, text in texts(7, 3000, ["a", "b", "c", " "], 40)])
    machine = encoder.piece_ids.transducer
    assert len(machine.states) <= len(machine.prefixes)


def test_bpe_cuts_texts_at_single_spaces_only():
    import tiktoken

    encoder = byte_bpe.Encoder(small_ranks())
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=small_ranks(), special_tokens={})
    rows = [text for _, text in texts(8, 2000, ["ab", "a", " ", "  ", "\n", "\0", "\0s", "\0f", "\0m", "\xa0", "é", "."], 9)]
    for text, ids in zip(rows, encoder.encode(rows).to_pylist()):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)


def test_ids_of_words_looks_up_each_different_word_once():
    asked = []

    def look_up(words: list[str]) -> list[bytes]:
        asked.extend(words)
        return [word.upper().encode() for word in words]

    assert word_ids.ids_of_words(["a b a", "", "b  c"], look_up).to_pylist() == [b"ABA", b"", b"BC"]
    assert sorted(asked) == ["", "a", "b", "c"]
    assert word_ids.ids_of_words([], look_up).to_pylist() == []


def test_text_stream_never_cuts_characters():
    data, stream = "aé日🙂z".encode(), byte_bpe.Utf8Stream()
    parts = [stream.feed(data[i : i + 1]) for i in range(len(data))]
    assert [p for p in parts if p] == list("aé日🙂z")
    assert stream.feed(b"\xf0\x9f", last=True) == "�"


@pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
def test_token_files_hold_every_document_in_order(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = texts(5, 300, ["the ", "Dog's", "ΟΔΟΣ ", "don't\n", "é", "<|endoftext|>", "x1 ", "***", " ", "İ"], 9)
    docs = spark.createDataFrame([*rows[::-1], (1000, None)], "doc_id long, text string")
    start = 0
    for r, (_, text) in zip(token_files.token_file_report(docs, path).orderBy("doc_id").collect(), [*rows, (1000, "")]):
        ids = np.array([*plain.encode(text, add_special_tokens=False).ids, 1], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_file_frames(tmp_path):
    import zstandard

    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out)
    for doc in range(5):
        writer.add(doc * 7, bytes([doc, 0, 0, 0]) * doc)
    writer.close()
    data = out.getvalue()
    reader = token_files.TokenFileReader(io.BytesIO(data), len(data))
    assert reader.doc_ids.tolist() == [0, 7, 14, 21, 28] and reader.read(3) == bytes([3, 0, 0, 0]) * 3
    whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    assert whole == b"".join(reader.read(i) for i in range(5))
    broken = bytearray(data)
    broken[int(reader.offsets[4]) + 8] ^= 255
    with pytest.raises((ValueError, zstandard.ZstdError)):
        token_files.TokenFileReader(io.BytesIO(bytes(broken)), len(data)).read(4)


def test_mixture_shares_out_shortages():
    assert mixing.share_out(10, [1, 1, 2], [1, 100, 100]) == pytest.approx([1, 3, 6])
    budgets = mixing.leaf_budgets({("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100}, {("a",): 3.0}, 80, 1)
    assert budgets == pytest.approx({("a", "x"): 10, ("a", "y"): 50, ("b", "x"): 20})


def test_mixture_takes_prefixes_within_budget(spark):
    rows = [(i, "w " * (i % 7 + 1), "en" if i % 3 else None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    small = mixing.mix(docs, {"lang": docs["lang"]}, {("unknown",): 5.0}, 0.9, max_epochs=2).select("row.*", "mixed.*").collect()
    held = {lang: sum(len(t.split()) for _, t, x in rows if (x or "unknown") == lang) for lang in ("en", "unknown")}
    budgets = mixing.leaf_budgets({(k,): v for k, v in held.items()}, {("unknown",): 5.0}, 0.9 * sum(held.values()), 2)
    for lang in held:
        taken = sum(r.tokens for r in small if r.leaf.lang == lang)
        assert budgets[(lang,)] - 8 <= taken <= budgets[(lang,)]
    assert max(Counter((r.doc_id, r.epoch) for r in small).values()) == 1


def test_mixture_without_a_share_keeps_the_weights_and_uses_up_a_branch(spark):
    held = {("a", "x"): 10, ("a", "y"): 90, ("b", "x"): 100, ("c", "x"): 0, ("d", "x"): 50}
    weights = {("a",): 3.0, ("d",): 0.0}
    total = mixing.balanced_budget(held, weights, 1)
    budgets = mixing.leaf_budgets(held, weights, total, 1)
    assert total == pytest.approx(400 / 3) and mixing.balanced_budget({}, {}, 1) == 0
    assert budgets[("a", "x")] + budgets[("a", "y")] == pytest.approx(100)
    assert budgets[("b", "x")] == pytest.approx(100 / 3)

    rows = [(i, "w " * (i % 7 + 1), "en" if i % 3 else None) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = mixing.mixed_documents(docs, {"lang": docs["lang"]}, {("unknown",): 1.0, ("en",): 1.0})
    tokens = Counter()
    for r in mixed.collect():
        tokens[r.lang] += len(r.text.split())
    assert tokens[None] == sum(len(t.split()) for _, t, x in rows if x is None)
    assert tokens[None] - 7 < tokens["en"] <= tokens[None]
    assert mixing.mixed_documents(docs.limit(0), {"lang": docs["lang"]}, {}).count() == 0


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(200)] + [(200 + i, [1.0, 2.0, 3.0, 4.0]) for i in range(30)]
    bad = [(900, None), (910, [0.0] * 4), (920, [1.0, None, 1.0, 1.0]), (930, [float("nan")] * 4), (940, [1.0])]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    want = []
    for q, x in rows:
        if q % 10 == 0:
            far = sorted((float(np.sqrt(((np.array(x) - y) ** 2).sum())), i) for i, y in rows if i != q)[:10]
            want += [(q, n + 1, i) for n, (_, i) in enumerate(far)]
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == want
    assert neighbours.nearest(frame.limit(0), F.lit(True)).count() == 0


def test_url_rules_and_templates(spark):
    rules = [("allow", "com/"), ("block", "bad.com/x/"), ("block", "net/es/")]
    urls = {1: "http://A.bad.com/x/1?q", 2: "bad.com/x/", 3: None, 4: "https://n.net#f", 5: "ftp://b.net/es/1", 6: "http://xbad.com/x/1"}
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string"), rules).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in urls] == [
        ("a.bad.com", "/x/1", "bad.com/x/"), ("", "", None), ("", "", None),
        ("n.net", "", None), ("b.net", "/es/1", "net/es/"), ("xbad.com", "/x/1", "com/"),
    ]
    assert [got[i].verdict for i in (1, 5, 6)] == ["block", "block", "allow"]


def test_templates_block_what_looks_like_blocked_urls(spark):
    pages = [(i, f"http://h.org/{'ads' if i % 2 else 'news'}/{i}/{'a' if i % 20 else 'b'}") for i in range(400)]
    rules = [("block", f"h.org/ads/{n}") for n in range(1, 8)] + [("allow", f"h.org/news/{n}") for n in range(2, 8)]
    got = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).where("rule IS NULL")
    verdicts = Counter((r.path.split("/")[1], r.verdict) for r in got.collect())
    assert verdicts[("ads", "block")] > 0 and verdicts[("news", "block")] == 0


def test_few_blocked_urls_leave_other_sections_alone(spark):
    sections = {"es": 3, "fr": 2, "de": 4, "it": 1}
    paths = [f"{section}/{i}" for section, n in sections.items() for i in range(n)]
    pages = spark.createDataFrame([(i, f"http://h.net/{path}") for i, path in enumerate(paths)], "page_id long, url string")
    got = url_filter.judge_urls(pages, [("block", "net/es/"), ("block", "net/fr/")]).collect()
    assert {(r.path.split("/")[1], r.verdict) for r in got} == {("es", "block"), ("fr", "block"), ("de", "allow"), ("it", "allow")}


def test_quality_model_separates_held_out_texts(spark):
    rng = random.Random(6)
    good = lambda: " ".join(rng.choice(["river", "stone", "green", "walks", "over", "hill"]) for _ in range(30)) + "."
    junk = lambda: " ".join(rng.choice(["river!!", "$$$", "###", "win", "hill***"]) for _ in range(30))
    rows = [(i, good() if i % 3 else junk()) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5000, 1), (7, None)], "doc_id long, quality int")
    model = quality_model.learn(docs, labels)
    scores = {r.doc_id: r.score for r in quality_model.score_documents(docs, model).collect()}
    assert all((scores[i] > 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert 0 <= model.score(None) == model.score("") <= 1
    assert quality_model.learn(docs, labels.limit(0)).score("x") == 0.5


def test_warc_records_are_linked(spark):
    page = b"<title>T &amp; t</title><script>x</script><p>Hi <b>you</b></p><a href='/x'>l</a>"
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a.b/c\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n\r\n"
    record = head + b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    rows = [(record,), (None,), (b"",), (record.replace(b"response", b"request"),)]
    found = warc.derived_records(spark.createDataFrame(rows, "record binary")).orderBy("record_type").collect()
    assert [r.record_type for r in found] == ["conversion", "metadata"]
    for r in found:
        assert (r.refers_to, r.target_uri, r.record_date) == ("<urn:uuid:1>", "http://a.b/c", "2026-01-01T00:00:00Z")
        assert r.source_payload_digest == warc.digest(page) and r.block_digest == warc.digest(r.block.encode())
    assert "outlink: http://a.b/x" in found[1].block and "Hi you" in found[0].block and "x" not in found[0].block.split()


@pytest.mark.parametrize("tag", ["<script>", "<head>", "<title>", "<a ", "<", "<!--", "<p "])
def test_pages_of_unclosed_tags_take_linear_time(tag):
    page = f"<p>seen</p>{tag * 100_000}"
    started = time.process_time()
    assert warc.page_text(page).startswith("seen")
    warc.derive(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:x>\r\n\r\nHTTP/1.1 200 OK\r\n\r\n" + page.encode())
    assert time.process_time() - started < 5


def test_learning_ignores_columns_with_its_own_names(spark):
    docs = spark.createDataFrame([(i, f"text {i % 2} " * 9, i, "x") for i in range(20)], "doc_id long, text string, _id long, _quality string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_model.score_documents(docs, quality_model.learn(docs, labels)).collect()}
    assert len(scores) == 20 and scores[1] > scores[0]


def test_warc_metadata_keeps_all_source_headers():
    record = (
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Block-Digest: sha1:SOURCE\r\n"
        b"WARC-Truncated: length\r\n\r\nHTTP/1.1 200 OK\r\nLast-Modified: today\r\nVia: a\r\nVia: b\r\n\r\n<p>Hi"
    )
    metadata, conversion = warc.derive(record)
    for found in (metadata, conversion):
        assert found["headers"]["WARC-Source-Block-Digest"] == "sha1:SOURCE"
        assert found["headers"]["WARC-Block-Digest"] == warc.digest(found["block"].encode())
    lines = metadata["block"].splitlines()
    for line in ("WARC-Block-Digest: sha1:SOURCE", "WARC-Truncated: length", "http-Last-Modified: today", "http-Via: a", "http-Via: b"):
        assert f"source-{line}" in lines
