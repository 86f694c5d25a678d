"""Line-first cleaning of documents, as Spark SQL expressions only.

Each line of a text is judged on its own: lines that are mostly punctuation marks, menus
of links, or known boilerplate are removed.  A document is rejected when too much of its
text went with them, or when its words fail the base rules (too few, or too many inside
repeated five-word passages).  Every rule works inside one row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wager_analytics.functions.rows import keep_rows

# ASCII white space separates words; everything else belongs to them.
SPACES = " \t\n\x0b\f\r"
SYMBOLS = r"[#*$%&|<>]"
MARKS = r"[!-/:-@\[-`{-~]"
# Marks that stand between the entries of a menu or a trail of links.
SEPARATORS = r"[|•·»›→]"
# Phrases of notices that sites repeat on every page.
BOILERPLATE = (
    r"(?i)all rights reserved|licensed under the|released under the \S+ licen[sc]e|terms of (use|service)"
    r"|privacy policy|cookie (policy|settings)|(accept|use|uses) cookies|enable javascript|^\s*(copyright|©)"
    r"|subscribe to our newsletter|click here to|lorem ipsum"
)
LONGEST_NOTICE = 200  # characters; longer lines are prose that mentions such a phrase
MOST_MARKS_PERCENT = 12
LEAST_CHARS_PER_SEPARATOR = 40
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_LOST_PERCENT = 50


def words_of(text: Column) -> Column:
    """Array of the words of a text that isn't null."""
    trimmed = F.trim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+"))


def line_fails(line: Column) -> Column:
    """Whether a line is removed: a short notice, a menu, or mostly punctuation marks."""
    notice = (F.length(line) <= LONGEST_NOTICE) & line.rlike(BOILERPLATE)
    marks = F.regexp_count(line, F.lit(MARKS))
    separators = F.regexp_count(line, F.lit(SEPARATORS))
    return (
        notice
        | ((marks > 3) & (100 * marks > MOST_MARKS_PERCENT * F.length(line)))
        | ((separators >= 2) & (LEAST_CHARS_PER_SEPARATOR * separators > F.length(line)))
    )


def judge(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of each text, its cleaned text and the verdict.

    Adds one struct column ``judged`` with ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words inside five-word passages that the text has twice or more),
    ``base_failed``, ``cleaned`` (the text without failed lines) and ``kept``.  A null or
    empty text has no words, fails, and is cleaned to an empty text.  Rows are judged
    alone: repeated rows and null ids make no difference.
    """
    columns = [F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row")]
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    lines = F.split(text, "\n")
    read = docs.select(*columns, text.alias("text"), words_of(text).alias("words"), lines.alias("lines"))

    w = F.col("words")
    worded = F.filter("lines", lambda line: F.trim(line, F.lit(SPACES)) != "")
    good = F.filter("lines", lambda line: ~line_fails(line))
    measured = read.select(
        "row",
        "text",
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.transform(w, lambda word: F.xxhash64(word)).alias("hashes"),
        worded.alias("worded"),
        F.array_join(good, "\n").alias("cleaned"),
    )

    h = F.col("hashes")
    passages = F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *(F.get(h, i + k) for k in range(1, WINDOW))),
    )
    # Only texts that repeat a passage need the places of their passages.
    p = F.col("passages")
    pairs = F.transform(p, lambda passage, i: F.struct(passage.alias("h"), i.alias("i")))
    places = F.when(F.size(F.array_distinct(p)) < F.size(p), F.sort_array(pairs))
    placed = measured.select("*", passages.alias("passages")).select("*", places.alias("places"))
    s = F.col("places")
    repeated = F.sort_array(
        F.filter(
            F.transform(
                s,
                lambda x, k: F.when(
                    (x["h"] == F.when(k > 0, F.get(s, k - 1)["h"])) | (x["h"] == F.get(s, k + 1)["h"]), x["i"]
                ),
            ),
            lambda i: i.isNotNull(),
        )
    )
    # Each passage adds the words that the one before it didn't cover.
    covered = F.aggregate(
        repeated,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
    )["n"]
    counted = placed.select(
        "row",
        "text",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0).cast("long")).alias("n_repeat_words"),
        "cleaned",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    lost = 100 * (F.length("text") - F.length("cleaned")) > MAX_LOST_PERCENT * F.length("text")
    judged = F.struct(
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        "cleaned",
        (~failed & ~lost).alias("kept"),
    )
    return counted.select("row", judged.alias("judged"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with failed lines removed from their texts.

    Columns stay as they are; ``n_chars``, where there is one, follows the new text.
    """
    changed = {"text": F.col("judged.cleaned")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("judged.cleaned").cast(docs.schema["n_chars"].dataType)
    return keep_rows(judge(docs), F.col("judged.kept"), [changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
