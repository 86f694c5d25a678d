"""Exact ranked search by words, over documents in the order of their lengths as vectors.

A document's vector has one coordinate for each term: its impact, which grows with the
term's occurrences and shrinks with the size of the document.  A score is the product of
that vector with the weights of the asked terms.  Both sides take the root of the weight,
so that common terms make neither longer.

Documents are sorted by the lengths of their vectors and compared in buckets.  A bucket is
left out for every question whose length times the bucket's greatest can't reach the score
of the ``k``-th best document known so far.  Inside a bucket the coordinates of the
question's heaviest terms are looked at first; what they leave of both lengths bounds the
rest.  Only documents that pass get their exact score, in integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wager_analytics.llm.stored import stored

TERMS_AT_ONCE = 1_000_000  # of all questions that one pass over the documents answers
BUCKET_ROWS = 4096
SLACK = 1 + 1e-9  # bounds are computed in floating point

# Letters and digits make terms, and so does everything beyond ASCII.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, with A-Z in lower case."""
    return (text or b"").translate(TERM_BYTES).split()


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [(i, t) for i, text in zip(batch[0].to_pylist(), batch[1].to_pylist()) for t in set(terms_of(text))]
        yield pa.RecordBatch.from_pydict(
            {"item_id": pa.array([p[0] for p in pairs], pa.int64()), "term": pa.array([p[1] for p in pairs], pa.binary())}
        )


def _counted(docs: DataFrame, numbers) -> DataFrame:
    """``doc_id``, ``n_terms`` and the asked terms of each document with their counts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = numbers.value
        for batch in batches:
            sizes, held, terms, times = [], [0], [], []
            for text in batch[1]:
                words = terms_of(text.as_py())
                counts = Counter(words)
                found = counts.keys() & asked.keys()
                sizes.append(len(words))
                terms.extend([asked[t] for t in found])
                times.extend([counts[t] for t in found])
                held.append(len(terms))
            yield pa.RecordBatch.from_arrays(
                [
                    batch[0],
                    pa.array(sizes, pa.int64()),
                    *(pa.ListArray.from_arrays(pa.array(held, pa.int32()), pa.array(x, pa.int32())) for x in (terms, times)),
                ],
                ["doc_id", "n_terms", "terms", "times"],
            )

    return docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")
    ).mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<int>")


@dataclass
class Entries:
    """The coordinates of some documents: number of the document, term and impact."""

    doc: np.ndarray
    term: np.ndarray
    impact: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> Entries:
        sizes = rows["terms"].value_lengths().to_numpy()
        times = rows["times"].flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(rows.num_rows), sizes)
        damping = rows["damping"].to_numpy()[doc]
        return cls(doc, rows["terms"].flatten().to_numpy(), 1_000_000_000 * times // (1000 * times + 8 * damping))

    def by_term(self) -> Entries:
        order = np.argsort(self.term, kind="stable")
        return Entries(self.doc[order], self.term[order], self.impact[order])


@dataclass
class Question:
    """An item's terms, heaviest first; the first ``focus`` hold half of the weight."""

    item: int
    terms: np.ndarray
    weights: np.ndarray
    focus: int

    @classmethod
    def of(cls, item: int, terms: list[int], weight: np.ndarray) -> Question:
        numbers = np.array(terms)
        numbers = numbers[np.argsort(-weight[numbers], kind="stable")]
        weights = weight[numbers]
        focus = int(np.searchsorted(np.cumsum(weights), weights.sum() / 2)) + 1
        return cls(item, numbers, weights, focus)


class Best:
    """The ``k`` best documents for every question so far."""

    def __init__(self, floors: np.ndarray, k: int):
        self.floors, self.k = floors.copy(), k
        self.docs = [np.empty(0, np.int64) for _ in floors]
        self.scores = [np.empty(0, np.int64) for _ in floors]

    def add(self, question: int, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.append(self.docs[question], docs), np.append(self.scores[question], scores)
        order = np.lexsort((docs, -scores))[: self.k]
        self.docs[question], self.scores[question] = docs[order], scores[order]
        if len(order) == self.k:
            self.floors[question] = max(self.floors[question], scores[order[-1]])


def _scores(entries: Entries, bounds: tuple[np.ndarray, np.ndarray], question: Question, lengths: np.ndarray, floor: int):
    """Documents that can reach ``floor``, with their exact scores."""
    sizes = bounds[1] - bounds[0]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.repeat(bounds[0], sizes) + within
    doc, gain = entries.doc[at], np.repeat(question.weights, sizes) * entries.impact[at]
    first = sizes[: question.focus].sum()
    known = np.bincount(doc[:first], gain[:first], len(lengths))
    used = np.bincount(doc[:first], gain[:first] * entries.impact[at[:first]].astype(float), len(lengths))
    rest = np.sqrt(question.weights[question.focus :].sum() * np.maximum(lengths**2 * SLACK - used, 0))
    passing = (known + rest) * SLACK >= max(floor, 1)
    passing &= np.sqrt(question.weights.sum()) * lengths * SLACK >= floor
    kept = passing[doc]
    doc, gain = doc[kept], gain[kept]
    order = np.argsort(doc, kind="stable")
    doc, gain = doc[order], gain[order]
    starts = np.flatnonzero(np.diff(doc, prepend=-1))
    totals = np.add.reduceat(gain, starts) if len(starts) else gain
    good = totals >= max(floor, 1)
    return doc[starts][good], totals[good]


def _search(vectors: DataFrame, questions, k: int) -> DataFrame:
    """The best documents of each partition for every question, among them all of the ``k``
    best overall.  ``questions`` holds the questions and the scores to reach."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, floors = questions.value
        reach = np.sqrt(np.array([q.weights.sum() for q in asked], float))
        best = Best(floors, k)
        for batch in batches:
            for start in range(0, batch.num_rows, BUCKET_ROWS):
                rows = batch.slice(start, BUCKET_ROWS)
                lengths, ids = rows["length"].to_numpy(), rows["doc_id"].to_numpy()
                alive = np.flatnonzero(reach * lengths.max() * SLACK >= best.floors)
                if not len(alive):
                    continue
                entries = Entries.of(rows).by_term()
                for number in alive.tolist():
                    question = asked[number]
                    bounds = tuple(np.searchsorted(entries.term, question.terms, side) for side in ("left", "right"))
                    docs, scores = _scores(entries, bounds, question, lengths, best.floors[number])
                    if len(docs):
                        best.add(number, ids[docs], scores)
        sizes = [len(docs) for docs in best.docs]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat([q.item for q in asked], sizes)),
                    pa.array(np.concatenate(best.docs)),
                    pa.array(np.concatenate(best.scores)),
                ],
                schema=FOUND,
            )

    return vectors.mapInArrow(search, "item_id long, doc_id long, score long")


def _with_lengths(vectors: DataFrame, weights) -> DataFrame:
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = Entries.of(batch)
            squares = np.bincount(entries.doc, weights.value[entries.term] * entries.impact.astype(float) ** 2, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.sqrt(squares))], [*batch.schema.names, "length"])

    return vectors.mapInArrow(measure, "doc_id long, damping long, terms array<int>, times array<int>, length double")


def _top(found: DataFrame, k: int) -> DataFrame:
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def _answer(docs: DataFrame, items: dict[int, list[bytes]], k: int) -> DataFrame | None:
    """The best documents for some items; None if no document has a term."""
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    numbers = {term: i for i, term in enumerate({t for terms in items.values() for t in terms})}
    counted = stored(_counted(docs, share(numbers)), "asked_terms")
    size = counted.agg(F.count_if(F.col("n_terms") > 0).alias("docs"), F.sum("n_terms").alias("terms")).first()
    if not size["terms"]:
        return None
    in_docs = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.floor(1000 * F.log(F.lit(2.0 * size["docs"] + 2) / (2 * F.col("n") + 1)))
    weights = np.zeros(len(numbers), np.int64)
    for row in in_docs.select("term", rarity.alias("weight")).collect():
        weights[row["term"]] = row["weight"]

    damping = F.expr(f"10 + cast({90 * size['docs']} AS decimal(28, 0)) * n_terms div {size['terms']}").cast("long")
    vectors = counted.where(F.size("terms") > 0).select("doc_id", damping.alias("damping"), "terms", "times")
    by_length = (
        _with_lengths(vectors, share(weights))
        .repartitionByRange(F.desc("length"), "doc_id")
        .sortWithinPartitions(F.desc("length"), "doc_id")
        .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1))
    )
    vectors = stored(by_length, "impact_vectors")
    questions = [Question.of(item, [numbers[t] for t in terms], weights) for item, terms in items.items()]

    # The first bucket of every partition already gives scores that the others must reach.
    leading = _search(vectors.where(F.col("place") < BUCKET_ROWS), share((questions, np.zeros(len(questions), np.int64))), k)
    reached = {row["item_id"]: row["score"] for row in _top(leading, k).where(F.col("rank") == k).collect()}
    floors = np.array([reached.get(q.item, 0) for q in questions], np.int64)
    return _top(_search(vectors, share((questions, floors)), k), k)


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above zero for each item.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores are in the
    order of ``doc_id``.  Whole texts count.  Null and empty texts have no terms: such
    documents are never found, and such items find nothing.  Rows of ``items`` with the
    same id are one item, and rows of ``docs`` with the same id are documents of their own.
    Rows without an id are left out on both sides, other columns are ignored.

    Items may be many: they are answered in groups of about ``TERMS_AT_ONCE`` terms, with
    one pass over the documents for each.  Only such a group passes the driver.
    """
    spark = docs.sparkSession
    asked = stored(
        items.where(F.col("item_id").isNotNull())
        .select(F.col("item_id").cast("long"), F.col("text").cast("string").cast("binary"))
        .mapInArrow(_item_terms, "item_id long, term binary")
        .distinct(),
        "items",
    )
    groups = -(-asked.count() // TERMS_AT_ONCE)
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for group in range(groups):
        terms: dict[int, list[bytes]] = {}
        for row in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toLocalIterator():
            terms.setdefault(row["item_id"], []).append(bytes(row["term"]))
        best = _answer(docs, terms, k) if terms else None
        if best is not None:
            found = found.unionByName(best.select("item_id", "rank", "doc_id", "score"))
    return found
