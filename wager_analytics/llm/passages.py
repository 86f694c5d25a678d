"""Repeated passages of words, wherever their lines break.

Every passage of ``PASSAGE_WORDS`` words is named by a fingerprint of its words; a longer
repeated passage is the union of such ones.  To fingerprint only what can repeat, each
text is first marked: among the ``MARKS_APART`` stretches of ``MARK_WORDS`` words in a
passage, the one with the smallest fingerprint is a mark.  The choice depends on the
passage alone, so equal passages have equal marks, and passages without a mark that occurs
twice are left out.

The neighbouring passages that share one mark are compared as a whole first.  Most repeat
together, so single passages are compared only where the words around a mark differ.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wager_analytics.llm.stored import passing_tables, stored

MARK_WORDS = 19
MARKS_APART = 32  # a power of two
PASSAGE_WORDS = MARK_WORDS + MARKS_APART - 1
ROWS_AT_ONCE = 50
BASE = 0x9E3779B97F4A7C15
KEY = ["text_hash", "text_bytes"]
CONTEXTS = """doc long, text_hash long, text_bytes int, start int, end int, context long,
    passages array<long>, starts array<int>, ends array<int>, mark long"""


def _fingerprints(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number for each ``values[start:end]``, equal for equal stretches."""
    up, down = (
        np.multiply.accumulate(np.full(len(values) + 1, base, np.uint64)) for base in (BASE, pow(BASE, -1, 1 << 64))
    )
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1], dtype=np.uint64)])
    x = (sums[ends] - sums[starts]) * down[starts]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _stretches(words: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all stretches of ``size`` words."""
    starts = np.arange(max(len(words) - size + 1, 0))
    return _fingerprints(words, starts, starts + size)


def _over_next(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``MARKS_APART`` neighbours."""
    step = 1
    while step < MARKS_APART:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _least_at(values: np.ndarray) -> np.ndarray:
    """Where the least of every ``MARKS_APART`` neighbours is, the first one of equals."""
    at, step = np.arange(len(values)), 1
    while step < MARKS_APART:
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        step *= 2
    return at


class Words:
    """The words of some texts one after the other: bounds in bytes, text and fingerprint."""

    def __init__(self, texts: list[bytes]):
        code = np.frombuffer(b"\n".join(texts), np.uint8)
        gap = np.ones(len(code) + 2, bool)
        gap[1:-1] = (code == 32) | ((code >= 9) & (code <= 13))
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edges[::2], edges[1::2]
        first = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.text = np.searchsorted(first, starts, "right") - 1
        self.starts, self.ends = starts - first[self.text], ends - first[self.text]
        self.prints = _fingerprints(code.astype(np.uint64) + np.uint64(1), starts, ends)
        last = PASSAGE_WORDS - 1
        # Whether a passage that starts at the word ends in the same text.
        self.whole = self.text[:-last] == self.text[last:]

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Text and fingerprint of every mark."""
        if not self.whole.any():
            return self.text[:0], self.prints[:0]
        stretches = _stretches(self.prints, MARK_WORDS)
        least = np.where(self.whole, _over_next(stretches, np.minimum), np.uint64(0))
        at = np.flatnonzero(_over_next(np.pad(least, MARKS_APART - 1), np.maximum) == stretches)
        return self.text[at], stretches[at]

    def contexts(self, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words of the passages with one of these marks, where in this list the
        passages of each mark begin, and the marks."""
        if not self.whole.any():
            none = np.zeros(0, np.int64)
            return none, none, self.prints[:0]
        stretches = _stretches(self.prints, MARK_WORDS)
        mark_at = _least_at(stretches)
        at = np.flatnonzero(self.whole & np.isin(stretches[mark_at], marks))
        begins = np.flatnonzero(np.diff(mark_at[at], prepend=-1))
        return at, begins, stretches[mark_at[at[begins]]]


def _by_rows(find: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield find(batch.slice(start, ROWS_AT_ONCE))

    return run


def _marks(rows: pa.RecordBatch) -> pa.RecordBatch:
    text, marks = Words(rows["text"].to_pylist()).marks()
    bounds = np.searchsorted(text, np.arange(rows.num_rows + 1)).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(marks.view(np.int64)))
    return pa.RecordBatch.from_arrays([rows["text_hash"], rows["text_bytes"], lists], [*KEY, "marks"])


def _contexts(rows: pa.RecordBatch) -> pa.RecordBatch:
    marks = rows["marks"].flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    words = Words(rows["text"].to_pylist())
    at, begins, found = words.contexts(marks)
    bounds = np.append(begins, len(at))
    first, last = at[begins], at[bounds[1:] - 1] + PASSAGE_WORDS - 1
    start, counts = words.starts[first], np.diff(bounds)
    ends = words.ends[at + PASSAGE_WORDS - 1]

    def lists(values: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))

    return pa.RecordBatch.from_arrays(
        [
            *(rows[c].take(pa.array(words.text[first])) for c in ("doc", *KEY)),
            pa.array(start.astype(np.int32)),
            pa.array(words.ends[last].astype(np.int32)),
            pa.array(_fingerprints(words.prints, first, last + 1).view(np.int64)),
            lists(_fingerprints(words.prints, at, at + PASSAGE_WORDS).view(np.int64)),
            lists((words.starts[at] - np.repeat(start, counts)).astype(np.int32)),
            lists((ends - np.repeat(start, counts)).astype(np.int32)),
            pa.array(found.view(np.int64)),
        ],
        ["doc", *KEY, "start", "end", "context", "passages", "starts", "ends", "mark"],
    )


def later_passages(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """What to cut from each different text because it occurs earlier.

    ``docs`` holds ``doc``, the text's key (``text_hash``, ``text_bytes``) and ``text`` as
    bytes; ``texts`` the key and first ``doc`` of each different text.  Returns the key and
    ``cuts``, the first byte and length of each cut, last one first.
    """
    with passing_tables(docs.sparkSession, "passages") as passing:
        return stored(_cuts(_later(docs, texts, passing)), "passage_cuts")


def _later(docs: DataFrame, texts: DataFrame, passing: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Key, first and last byte of passages that occur earlier; they can overlap."""
    long_enough = docs.where(F.col("text_bytes") >= 2 * PASSAGE_WORDS - 1)
    marks = passing(
        long_enough.select(*KEY, "text")
        .mapInArrow(_by_rows(_marks), "text_hash long, text_bytes int, marks array<long>")
        .groupBy(*KEY)
        .agg(F.first("marks").alias("marks")),
        "marks",
    ).select(*KEY, F.explode("marks").alias("mark"))
    again = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark")
    marked = marks.join(again, "mark", "left_semi").groupBy(*KEY).agg(F.collect_set("mark").alias("marks"))
    firsts = marked.join(texts.select("doc", *KEY), KEY)
    found = passing(
        long_enough.join(firsts, ["doc", *KEY])
        .select("doc", *KEY, "text", "marks")
        .mapInArrow(_by_rows(_contexts), CONTEXTS),
        "contexts",
    )
    place = F.struct("doc", "text_hash", "start")
    contexts = passing(found.groupBy("mark", "context").agg(F.min(place).alias("earliest")), "different_contexts")
    # Marks between different words: their passages one by one, from one copy of each context.
    several = contexts.groupBy("mark").agg((F.count(F.lit(1)) > 1).alias("several"))
    lists = F.when(F.col("first"), F.arrays_zip("passages", "starts", "ends"))
    compared = passing(
        found.join(contexts.join(several, "mark"), ["mark", "context"])
        .withColumn("first", place == F.col("earliest"))
        .where(F.col("several") | ~F.col("first"))
        .select("doc", *KEY, "start", "end", "first", lists.alias("passages")),
        "compared",
    )
    single = passing(
        compared.where("first")
        .select("doc", *KEY, "start", F.explode("passages").alias("p"))
        .select(
            "doc",
            *KEY,
            (F.col("start") + F.col("p.starts")).alias("start"),
            (F.col("start") + F.col("p.ends")).alias("end"),
            F.col("p.passages").alias("passage"),
        ),
        "single_passages",
    )
    repeated = single.groupBy("passage").agg(F.min(place).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (
        single.join(repeated, "passage")
        .where(place != F.col("earliest"))
        .select(*KEY, "start", "end")
        .unionByName(compared.where(~F.col("first")).select(*KEY, "start", "end"))
    )


def _cuts(later: DataFrame) -> DataFrame:
    """The passages of each text, overlapping ones as one cut."""
    order = Window.partitionBy(*KEY).orderBy("start")
    apart = F.col("start") > F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    return (
        later.withColumn("apart", apart.cast("int"))
        .withColumn("cut", F.sum("apart").over(order))
        .groupBy(*KEY, "cut")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("size"))), False).alias("cuts"))
    )
