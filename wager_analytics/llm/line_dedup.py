"""Removal of repeated line runs by a distributed suffix array over line ids.

Every text is a sequence of line ids.  Suffixes that start with the same lines are
brought together by prefix doubling: the rank of a suffix by its first 2k lines is the
order of a pair of ranks by k lines.  Suffixes of equal rank form one interval of the
suffix array.  A suffix that is alone in its interval has no copy that long and leaves, so
doubling ends with the longest repeated run, however long the texts are.

The way back, from long ranks to short ones, finds how many lines from each line on occur
earlier as well: intervals are narrowed by the ranks that follow the lines already
compared.  The earliest member of an interval stays; in all later ones the run is deleted,
if it has ``min_words`` words.  By default every run counts, down to a single line.

Passages of 50 words or more that start or end inside a line are found by their words
(``passages``) and cut from later copies as well.

Lines that occur once can't be part of a repeated run, and texts that repeat as a whole
are examined once.  Both leave before the first sort.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wager_analytics.functions.rows import keep_rows
from wager_analytics.llm.passages import later_passages
from wager_analytics.llm.stored import passing_tables, stored

MIN_WORDS = 1
SPACES = " \t\n\x0b\f\r"


def _text_key(text: Column) -> list[Column]:
    text = F.coalesce(text.cast("string"), F.lit(""))
    return [F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("text_bytes")]


def _texts(docs: DataFrame, min_words: int) -> DataFrame:
    """Each different text once, with its first document and its lines that have words.

    Words are counted only if a run needs more than one; else every line counts as one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(SPACES)))

    def count(line: Column) -> Column:
        return F.regexp_count(line, F.lit(f"[{SPACES}]+")) + 1 if min_words > 1 else F.lit(1)

    lines = F.filter(
        F.transform(
            trimmed,
            lambda line, at: F.struct(
                at.alias("at"),
                F.xxhash64(line).alias("line"),
                F.when(line == "", 0).otherwise(count(line)).alias("words"),
            ),
        ),
        lambda line: line["words"] > 0,
    )
    return (
        docs.select(F.col("doc_id").cast("long").alias("doc"), *_text_key(F.col("text")), lines.alias("lines"))
        .groupBy("text_hash", "text_bytes")
        .agg(F.min("doc").alias("doc"), F.first("lines").alias("lines"))
    )


def _candidates(texts: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur twice or more, in unbroken stretches of ``min_words`` words.

    ``pos`` numbers them in the order of texts and lines, without gaps in a stretch;
    ``left`` counts the lines from here to the end of the stretch, ``through`` the words
    from the start of the text to the end of the line.
    """
    lines = texts.select("doc", "text_hash", F.posexplode("lines").alias("place", "l")).select(
        "doc", "text_hash", "place", "l.*"
    )
    again = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("line")
    in_text = Window.partitionBy("doc", "text_hash").orderBy("place")
    stretch = Window.partitionBy("doc", "text_hash", "stretch")
    return (
        lines.join(again, "line", "left_semi")
        .withColumn("stretch", F.col("place") - F.row_number().over(in_text))
        .withColumn("through", F.sum("words").over(in_text))
        .withColumn("left", F.row_number().over(stretch.orderBy(F.desc("place"))))
        .withColumn("total", F.sum("words").over(stretch))
        .where(F.col("total") >= min_words)
        # A text stays in one partition, so that its numbers have no gaps.
        .repartitionByRange("doc", "text_hash")
        .sortWithinPartitions("doc", "text_hash", "place")
        .select("doc", "text_hash", "at", "line", "words", "through", "left", F.monotonically_increasing_id().alias("pos"))
    )


def _ranked(lines: DataFrame, passing: Callable[[DataFrame, str], DataFrame]) -> list[DataFrame]:
    """The order of suffixes by their first 1, 2, 4, ... lines, one table for each length,
    with the suffixes that share so many lines with another one.  Equal ranks mean equal
    lines."""
    ranks = [lines.select("pos", "left", F.col("line").alias("rank"))]
    while not ranks[-1].isEmpty():
        half = 1 << (len(ranks) - 1)
        pairs = passing(
            ranks[-1]
            .where(F.col("left") >= 2 * half)
            .join(ranks[-1].select((F.col("pos") - half).alias("pos"), F.col("rank").alias("then")), "pos")
            .withColumnRenamed("rank", "old"),
            f"pairs{len(ranks)}",
        )
        # One row for each different pair, so a frequent pair is no burden to the sort.
        names = (
            pairs.groupBy("old", "then")
            .agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1")
            .orderBy("old", "then")
            .select("old", "then", F.monotonically_increasing_id().alias("rank"))
        )
        ranks.append(passing(pairs.join(names, ["old", "then"]).select("pos", "left", "rank"), f"ranks{len(ranks)}"))
    return ranks[:-1]


def _earlier_runs(lines: DataFrame) -> DataFrame:
    """``pos`` and ``length``: how many lines from ``pos`` on also occur from an earlier
    line on, for every line that has an earlier copy.

    Members of an interval share their first ``length`` lines; ``first`` is the earliest
    one.  With each shorter rank, members that go on alike form an interval of their own.
    The earliest of them also stays behind, for those that part from it sooner.  Lines
    without an earlier copy so far are members of an interval of no lines, from the longest
    rank on that they have.
    """
    with passing_tables(lines.sparkSession, "line_runs") as passing:
        ranks = _ranked(lines, passing)
        longest = lines.select("pos", "left", F.lit(0).alias("level"))
        for level in range(1, len(ranks)):
            longest = longest.unionByName(ranks[level].select("pos", "left", F.lit(level).alias("level")))
        longest = passing(
            longest.groupBy("pos").agg(F.max("left").alias("left"), F.max("level").alias("level")), "longest_ranks"
        )
        nowhere = F.lit(-1).cast("long")
        members = longest.select(nowhere.alias("first"), F.lit(0).alias("length"), "pos", "left").limit(0)
        for level in reversed(range(len(ranks))):
            size = 1 << level
            rank = ranks[level].select(F.col("pos").alias("next"), "rank")
            goes_on = (F.col("pos") + F.col("length") == F.col("next")) & (F.col("left") >= F.col("length") + size)
            fresh = longest.where(F.col("level") == level)
            compared = passing(
                members.unionByName(fresh.select(nowhere.alias("first"), F.lit(0).alias("length"), "pos", "left"))
                .join(rank, goes_on, "left")
                .drop("next"),
                f"compared{level}",
            )
            alike = ["first", "length", "rank"]
            intervals = (
                compared.where(F.col("rank").isNotNull())
                .groupBy(*alike)
                .agg(F.min("pos").alias("earliest"), F.count(F.lit(1)).alias("n"))
                .where("n > 1")
                .drop("n")
            )
            longer = F.struct(F.col("earliest").alias("first"), (F.col("length") + size).alias("length"))
            runs = F.array(
                F.when(F.col("earliest").isNotNull(), longer),
                F.when(F.coalesce(F.col("pos") == F.col("earliest"), F.lit(True)), F.struct("first", "length")),
            )
            members = (
                compared.join(intervals, alike, "left")
                .select(F.explode(F.array_compact(runs)).alias("run"), "pos", "left")
                .select("run.*", "pos", "left")
            )
        later = members.where((F.col("first") >= 0) & (F.col("first") != F.col("pos")))
        return stored(later.groupBy("pos").agg(F.max("length").alias("length")), "line_runs_found")


def _removed(lines: DataFrame, min_words: int) -> DataFrame:
    """For each text the lines to delete (``removed``), the number of runs that they form
    (``n_runs``; one that lies within another doesn't count) and the lines of the longest."""
    ends = lines.select(F.col("pos").alias("last"), F.col("through").alias("until"))
    runs = (
        _earlier_runs(lines)
        .join(lines.select("pos", (F.col("through") - F.col("words")).alias("before")), "pos")
        .join(ends, F.col("pos") + F.col("length") - 1 == F.col("last"))
        .where(F.col("until") - F.col("before") >= min_words)
        .select("pos", "length", (F.col("pos") + F.col("length")).alias("end"))
    )
    order = Window.partitionBy("doc", "text_hash").orderBy("pos")
    reached = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    return (
        lines.select("doc", "text_hash", "at", "pos")
        .join(runs, "pos", "left")
        .withColumn("reached", reached)
        .where(F.greatest("reached", "end") > F.col("pos"))
        .groupBy("doc", "text_hash")
        .agg(
            F.collect_list("at").alias("removed"),
            F.count_if(F.col("end") > F.col("reached")).alias("n_runs"),
            F.max("length").cast("long").alias("longest_run"),
        )
    )


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """What to delete from each different text that has a later copy of something.

    Returns ``text_hash`` and ``text_bytes`` of the text, ``first_doc`` (the smallest id
    that has it), ``whole`` (whether it is long enough for its further copies to go as a
    whole) and what to delete also in the first document: ``removed``, line numbers, and
    ``cuts``, passages by first byte and length.  ``n_runs`` and ``longest_run`` describe
    the runs that ``removed`` consists of.
    """
    docs = docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))))
    texts = stored(_texts(docs, min_words), "line_texts")
    removed = _removed(stored(_candidates(texts, min_words), "repeated_lines"), min_words)
    content = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    cuts = later_passages(docs.select(F.col("doc_id").alias("doc"), *_text_key(F.col("text")), content.alias("text")), texts)
    words = F.aggregate("lines", F.lit(0), lambda n, line: n + line["words"])
    return texts.join(removed, ["doc", "text_hash"], "left").join(cuts, ["text_hash", "text_bytes"], "left").select(
        "text_hash",
        "text_bytes",
        F.col("doc").alias("first_doc"),
        (words >= min_words).alias("whole"),
        F.transform("lines", lambda line: line["at"]).alias("worded"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_runs", "longest_run")),
        "cuts",
    )


def _without(text: Column, cuts: Column) -> Column:
    """``text`` without the passages in ``cuts``; their line breaks stay."""

    def cut(rest: Column, at: Column) -> Column:
        breaks = F.regexp_replace(F.substring(rest, at["start"] + 1, at["size"]).cast("string"), "[^\n]+", "")
        return F.overlay(rest, breaks.cast("binary"), at["start"] + 1, at["size"])

    return F.aggregate(cuts, text.cast("binary"), cut).cast("string")


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with an added column ``deduplicated``: a struct of the text without later
    copies of line runs and passages (``text``), ``n_lines`` with words, ``n_removed``,
    those of which no word is left, and the number of repeated line runs (``n_runs``) with
    the lines of the longest one (``longest_run``).  A copy of a whole text is one run.

    The order of documents is that of ``doc_id``, rows without an id first.  Lines are
    compared without the white space around them; lines without words are never removed
    and don't interrupt a run.  A null text gives an empty one.  Rows with the same id and
    text are the same document: none of them is a copy of another.
    """
    plan = repeated_lines(docs, min_words)
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    rows = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), *_text_key(docs["text"])
    ).join(plan, ["text_hash", "text_bytes"])
    is_copy = F.col("whole") & (F.coalesce(F.col("row.doc_id").cast("long"), F.lit(-(1 << 63))) != F.col("first_doc"))
    has_cuts = F.col("cuts").isNotNull() & ~is_copy
    rest = rows.withColumn("rest", F.when(has_cuts, F.split(_without(text, F.col("cuts")), "\n")).otherwise(F.split(text, "\n")))
    emptied = F.filter("worded", lambda at: F.trim(F.get("rest", at), F.lit(SPACES)) == "")
    gone = (
        F.when(is_copy, F.col("worded"))
        .when(has_cuts, F.array_union("removed", emptied))
        .otherwise(F.col("removed"))
    )
    n_lines = F.size("worded").cast("long")
    marked = rest.select(
        "row",
        "rest",
        gone.alias("gone"),
        n_lines.alias("n_lines"),
        F.when(is_copy, F.least(n_lines, F.lit(1))).otherwise(F.col("n_runs")).alias("n_runs"),
        F.when(is_copy, n_lines).otherwise(F.col("longest_run")).alias("longest_run"),
    )
    left = F.when(F.size("gone") == 0, F.col("rest")).otherwise(
        F.filter("rest", lambda line, at: ~F.array_contains("gone", at))
    )
    return marked.select(
        "row",
        F.struct(
            F.array_join(left, "\n").alias("text"),
            "n_lines",
            F.size("gone").cast("long").alias("n_removed"),
            "n_runs",
            "longest_run",
        ).alias("deduplicated"),
    )


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with later copies of line runs deleted from their texts.

    Columns stay as they are; ``n_chars``, where there is one, follows the new text.
    Documents of which no word is left are dropped.
    """
    done = remove_repeated_lines(docs, min_words)
    removed = F.col("deduplicated.n_removed")
    some_left = (removed == 0) | (removed < F.col("deduplicated.n_lines"))
    changed = {"text": F.col("deduplicated.text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("deduplicated.text").cast(docs.schema["n_chars"].dataType)
    return keep_rows(done, some_left, [changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
