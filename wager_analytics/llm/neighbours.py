"""Approximate nearest neighbours over learned partitions.

A neighbour graph of a bounded sample is cut into parts of equal size such that few
neighbours are separated.  A small softmax classifier learns which part a vector belongs
to.  It files every row under its most probable part and sends each query to several
probable ones, where all rows are compared exactly.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wager_analytics.llm.stored import stored

MAX_SAMPLE = 8192
ROWS_PER_PART = 800
MAX_PARTS = 128
GRAPH_NEIGHBOURS = 10
BLOCK_ROWS = 20_000  # rows, and queries, that one task compares at a time


def neighbour_graph(vectors: np.ndarray, k: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """Numbers of the ``k`` nearest other rows of each row."""
    k = min(k, len(vectors) - 1)
    norms = (vectors**2).sum(1)
    found = []
    for start in range(0, len(vectors), 1024):
        block = vectors[start : start + 1024]
        far = norms - 2 * block @ vectors.T
        far[np.arange(len(block)), np.arange(start, start + len(block))] = np.inf
        found.append(np.argpartition(far, k - 1, axis=1)[:, :k] if k else np.empty((len(block), 0), int))
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut the graph into ``parts`` parts of nearly equal size.

    Starts from median splits along the widest direction, then moves rows to the part of
    most of their neighbours while that part has room.
    """
    own = np.zeros(len(vectors), int)
    todo, label = [(np.arange(len(vectors)), parts)], 0
    while todo:
        rows, share = todo.pop()
        if share == 1:
            own[rows], label = label, label + 1
            continue
        centred = vectors[rows] - vectors[rows].mean(0)
        widest = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(centred @ widest, kind="stable")]
        cut = len(rows) * (share // 2) // share
        todo += [(order[:cut], share // 2), (order[cut:], share - share // 2)]

    room = int(np.ceil(1.1 * len(vectors) / parts))
    both = np.concatenate([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])
    other = np.concatenate([graph.ravel(), np.repeat(np.arange(len(graph)), graph.shape[1])])
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts), np.int32)
        np.add.at(votes, (both, own[other]), 1)
        best = votes.argmax(1)
        gain = votes[np.arange(len(own)), best] - votes[np.arange(len(own)), own]
        sizes, moved = np.bincount(own, minlength=parts), 0
        for row in np.argsort(-gain, kind="stable"):
            if gain[row] <= 0:
                break
            if sizes[best[row]] < room:
                sizes[own[row]] -= 1
                sizes[best[row]] += 1
                own[row] = best[row]
                moved += 1
        if not moved:
            break
    return own


@dataclass
class Router:
    """The classifier: a linear layer over standardised vectors."""

    centre: np.ndarray
    scale: float
    weights: np.ndarray
    bias: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.centre) / self.scale) @ self.weights + self.bias


def train_router(vectors: np.ndarray, parts: int, seed: int = 5, epochs: int = 40) -> Router:
    """Partition the sample's graph and fit the classifier by minibatch Adam steps."""
    vectors = vectors.astype(np.float64)
    own = balanced_parts(vectors, neighbour_graph(vectors), parts)
    centre = vectors.mean(0)
    scale = float(np.sqrt(((vectors - centre) ** 2).mean())) or 1.0
    inputs = np.column_stack([(vectors - centre) / scale, np.ones(len(vectors))])
    means = np.stack([inputs[own == p].mean(0) if (own == p).any() else np.zeros(inputs.shape[1]) for p in range(parts)])
    weights = 0.3 * means.T
    weights[-1] = -0.15 * (means[:, :-1] ** 2).sum(1)
    first, second, step = np.zeros_like(weights), np.zeros_like(weights), 0
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(inputs)), max(1, len(inputs) // 512)):
            step += 1
            chance = inputs[rows] @ weights
            chance = np.exp(chance - chance.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            chance[np.arange(len(rows)), own[rows]] -= 1
            slope = inputs[rows].T @ chance / len(rows) + 1e-4 * weights
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            weights -= 0.01 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Router(centre, scale, weights[:-1], weights[-1])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _compare(queries: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the rows that can be among its ``k`` nearest, with exact distances."""
    norms = (rows**2).sum(1)
    picked: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(queries), 512):
        block = queries[start : start + 512]
        own = (block**2).sum(1)[:, None]
        quick = own + norms - 2 * block @ rows.T
        # Fast distances are inexact: keep all within rounding of the k-th.
        limit = np.partition(quick, k - 1, axis=1)[:, k - 1 : k] if len(rows) > k else np.full((len(block), 1), np.inf)
        q, r = np.nonzero(quick <= limit + 1e-9 * (own + norms.max()))
        picked.append((q + start, r, np.sqrt(((block[q] - rows[r]) ** 2).sum(1))))
    return tuple(np.concatenate(x) for x in zip(*picked))


def _with_parts(df: DataFrame) -> T.StructType:
    return T.StructType([*df.schema.fields, T.StructField("parts", T.ArrayType(T.IntegerType()))])


def nearest(vectors: DataFrame, is_query, k: int = 10, probe_share: float = 0.65) -> DataFrame:
    """The ``k`` nearest other rows found for every row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance
    in double precision; ties go to the smaller id.  Each query visits the most probable
    ``probe_share`` of the parts.  Vectors that are null, zero, or hold a null or
    non-finite component take no part, nor do those whose length isn't the most common
    one, nor rows without an id.  Rows that share an id are one vector each.  Equal
    vectors are compared once, by their ``k + 1`` smallest ids: no others can be among the
    nearest.
    """
    spark = vectors.sparkSession
    e = F.col("embedding")
    usable = (
        F.col("vec_id").isNotNull()
        & e.isNotNull()
        & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists(e, lambda x: x != 0)
    )
    rows = vectors.select(F.col("vec_id").cast("long"), e.cast("array<double>"), is_query.alias("asks")).where(usable)
    lengths = rows.groupBy(F.size(e).alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    found_schema = "query_id long, rank int, vec_id long, score double"
    if not lengths:
        return spark.createDataFrame([], found_schema)
    rows = rows.where(F.size(e) == lengths[0]["n"]).select(
        "*", F.struct(F.xxhash64(e).alias("a"), F.hash(e).alias("b")).alias("key")
    )
    same = Window.partitionBy("key").orderBy("vec_id")
    places = rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
    distinct = stored(
        places.groupBy("key").agg(F.min_by("embedding", "place").alias("embedding"), F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "distinct_vectors",
    )
    asking = rows.where(F.col("asks")).select(F.col("vec_id").alias("query_id"), "key")

    total = distinct.count()
    parts = int(min(MAX_PARTS, max(1, total // ROWS_PER_PART)))

    # One task learns from the bounded sample; only the small router passes the driver.
    def learn(batches):
        held = [_matrix(batch.column(0)) for batch in batches if batch.num_rows]
        if held:
            found = train_router(np.concatenate(held), parts)
            yield pa.RecordBatch.from_pydict({"router": [pickle.dumps(found)]})

    sample = distinct.orderBy("key.a", "key.b").limit(MAX_SAMPLE).select("embedding")
    fitted = sample.repartition(1).mapInArrow(learn, "router binary").first()
    router = spark.sparkContext.broadcast(pickle.loads(fitted["router"]))
    probes = int(np.ceil(parts * probe_share))

    def route(count: int):
        def assign(batches):
            for batch in batches:
                if batch.num_rows:
                    logits = router.value.logits(_matrix(batch.column(1)))
                    best = np.argsort(-logits, axis=1, kind="stable")[:, :count].astype("<i4")
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(list(best), pa.list_(pa.int32()))], [*batch.schema.names, "parts"]
                    )

        return assign

    filed = stored(
        distinct.mapInArrow(route(1), _with_parts(distinct))
        .withColumn("part", F.col("parts")[0])
        .drop("parts"),
        "filed_vectors",
    )
    questions = distinct.join(asking.select("key").distinct(), "key", "left_semi").select("key", "embedding")
    sent = stored(
        questions.mapInArrow(route(probes), _with_parts(questions)).select(
            "key", "embedding", F.explode("parts").alias("part")
        ),
        "sent_queries",
    )

    # Large parts are compared in blocks: every block of rows meets every block of queries.
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    grid = F.broadcast(blocks(filed, "row_blocks").join(blocks(sent, "query_blocks"), "part"))

    def in_blocks(df: DataFrame, own: str, other: str) -> DataFrame:
        return (
            df.join(grid, "part")
            .withColumn(own, F.pmod(F.xxhash64("key"), F.col(f"{own}s")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
        )

    row_side = in_blocks(filed, "row_block", "query_block").select("part", "row_block", "query_block", "embedding", "ids")
    query_side = in_blocks(sent, "query_block", "row_block").select("part", "row_block", "query_block", "embedding", "key")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return answer_schema.empty_table()
        q, r, far = _compare(_matrix(right["embedding"]), _matrix(left["embedding"]), k + 1)
        ids = left["ids"].combine_chunks()
        counts = ids.value_lengths().to_numpy()
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        times = counts[r]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        vec = ids.flatten().to_numpy()[np.repeat(starts[r], times) + within]
        q, far = np.repeat(q, times), np.repeat(far, times)
        order = np.lexsort((vec, far, q))
        q, far, vec = q[order], far[order], vec[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        keep = place <= k
        keys = right["key"].combine_chunks().take(pa.array(q[keep]))
        return pa.table([keys, pa.array(vec[keep]), pa.array(far[keep])], schema=answer_schema)

    answer_schema = pa.schema(
        [("key", pa.struct([("a", pa.int64()), ("b", pa.int32())])), ("vec_id", pa.int64()), ("score", pa.float64())]
    )
    keys = ["part", "row_block", "query_block"]
    answers = row_side.groupBy(*keys).cogroup(query_side.groupBy(*keys)).applyInArrow(
        search, "key struct<a:long,b:int>, vec_id long, score double"
    )
    nearest_first = Window.partitionBy("key").orderBy("score", "vec_id")
    best = answers.withColumn("n", F.row_number().over(nearest_first)).where(F.col("n") <= k + 1).drop("n")
    of_query = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        asking.join(best, "key")
        .where(F.col("vec_id") != F.col("query_id"))
        .withColumn("rank", F.row_number().over(of_query))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
