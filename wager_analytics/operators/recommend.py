"""Games for players: what others with a similar taste play, and everyone's favourites.

A player's history is a vector over the catalog, which is small at any scale.  The main
directions in which histories differ from the average are the tastes; they come from one
matrix of games by games, to which every task adds its players.  A game's score is its
popularity, raised or lowered by how well it fits the player's tastes.  How much tastes
count is learned too: the last days before the cutoff tell which weight would have found
most of the games that players took up then.  Where tastes explain nothing, the weight is
zero and the popular games remain.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wager_analytics.operators.joins import copies_once
from wager_analytics.session import work_dir

MAX_GAMES = 20_000  # tasks hold a matrix of games by games
TASTES = 16
TRIED_WEIGHTS = (0.0, 0.1, 0.2, 0.4, 0.8)
CLEARLY_BETTER = 1.03  # hits that a weight must gain over plain popularity
TRIAL_DAYS = 30
PLAYERS_AT_ONCE = 1000
SUMMING_TASKS = 32


@dataclass
class Tastes:
    """Popularity of every game, the average history and the main directions around it."""

    popularity: np.ndarray
    average: np.ndarray
    directions: np.ndarray

    def scores(self, histories: np.ndarray, weight: float) -> np.ndarray:
        if not weight:
            return np.broadcast_to(self.popularity, histories.shape).copy()
        fit = (histories - self.average) @ self.directions @ self.directions.T
        spread = fit.std(1, keepdims=True)
        return self.popularity + weight * fit / np.where(spread > 0, spread, 1)


def _dense(games: pa.Array, size: int) -> np.ndarray:
    """One row for each list of game numbers, with 1 at each of them."""
    rows = np.zeros((len(games), size), np.float32)
    rows[np.repeat(np.arange(len(games)), games.value_lengths().to_numpy()), games.flatten().to_numpy()] = 1
    return rows


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PLAYERS_AT_ONCE):
            yield batch.slice(start, PLAYERS_AT_ONCE)


def _learn(histories: DataFrame, popularity: np.ndarray) -> Tastes:
    """Tastes of the players in ``histories`` (``played``, a list of game numbers)."""
    size = len(popularity)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, totals, count = np.zeros((size, size)), np.zeros(size), 0
        for block in _blocks(batches):
            rows = _dense(block["played"], size)
            products += rows.T @ rows
            totals += rows.sum(0)
            count += len(rows)
        yield pa.RecordBatch.from_pydict({"count": [count], "totals": [totals.tobytes()], "products": [products.tobytes()]})

    def find_directions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, totals, count = np.zeros((size, size)), np.zeros(size), 0
        for batch in batches:
            for row in range(batch.num_rows):
                count += batch["count"][row].as_py()
                totals += np.frombuffer(batch["totals"][row].as_py())
                products += np.frombuffer(batch["products"][row].as_py()).reshape(size, size)
        average = totals / max(count, 1)
        main = np.linalg.eigh(products / max(count, 1) - np.outer(average, average))[1][:, -TASTES:]
        yield pa.RecordBatch.from_pydict({"average": [average.tobytes()], "directions": [np.ascontiguousarray(main).tobytes()]})

    sums = histories.select("played").coalesce(SUMMING_TASKS).mapInArrow(add_up, "count long, totals binary, products binary")
    found = sums.repartition(1).mapInArrow(find_directions, "average binary, directions binary").first()
    return Tastes(popularity, np.frombuffer(found["average"]), np.frombuffer(found["directions"]).reshape(size, -1))


def _histories(bets: DataFrame, catalog: DataFrame, before: dt.datetime, until: dt.datetime) -> tuple[DataFrame, np.ndarray]:
    """Games that each player bet on before a time (``played``) and only from then until
    another (``taken_up``), and the bets on every game before."""
    spark, early = bets.sparkSession, F.col("bet_timestamp") < F.lit(before)
    pairs = (
        bets.where(F.col("bet_timestamp") < F.lit(until))
        .groupBy("player_id", "game_id")
        .agg(F.count_if(early).alias("before"))
        .join(catalog.select("game_id", "number"), "game_id", "left")
    )
    path = work_dir(spark, "game_histories")
    pairs.groupBy("player_id").agg(
        F.sum("before").alias("bets"),
        F.collect_list(F.when(F.col("before") > 0, F.col("number"))).alias("played"),
        F.collect_list(F.when(F.col("before") == 0, F.col("number"))).alias("taken_up"),
    ).where(F.col("bets") > 0).write.parquet(path)
    counts = np.zeros(catalog.count())
    for row in pairs.where(F.col("number").isNotNull()).groupBy("number").agg(F.sum("before").alias("n")).collect():
        counts[row["number"]] = row["n"]
    return spark.read.parquet(path), np.log1p(counts)


def _ranked(tastes: Tastes, played: np.ndarray, closed: np.ndarray, weight: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the ``n`` best games for each player; minus infinity if no more
    are left.  Equal scores are in the order of the games' numbers."""
    scores = tastes.scores(played, weight)
    scores[(played > 0) | closed] = -np.inf
    best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
    return best, np.take_along_axis(scores, best, 1)


def _best_weight(histories: DataFrame, tastes: Tastes, closed: np.ndarray, n: int) -> float:
    """The weight that finds most of the games taken up, if clearly more than none does."""

    def hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(TRIED_WEIGHTS), int)
        for block in _blocks(batches):
            played, later = (_dense(block[c], len(closed)) for c in ("played", "taken_up"))
            for i, weight in enumerate(TRIED_WEIGHTS):
                best, scores = _ranked(tastes, played, closed, weight, n)
                found[i] += int((np.take_along_axis(later, best, 1) * (scores > -np.inf)).sum())
        yield pa.RecordBatch.from_pydict({"weight": list(TRIED_WEIGHTS), "hits": found.tolist()})

    trials = histories.where(F.size("taken_up") > 0).select("played", "taken_up").mapInArrow(hits, "weight double, hits long")
    total = {row["weight"]: row["hits"] for row in trials.groupBy("weight").agg(F.sum("hits").alias("hits")).collect()}
    best = max(TRIED_WEIGHTS, key=lambda weight: (total.get(weight, 0), -weight))
    return best if total.get(best, 0) > CLEARLY_BETTER * total.get(0.0, 0) else 0.0


def game_recommendations(bets: DataFrame, games: DataFrame, cutoff: dt.datetime, n: int = 10) -> DataFrame:
    """``n`` active games for every player with a bet before ``cutoff``, best first.

    Returns ``player_id``, ``rank`` from 1, ``game_id`` and ``score``.  Players get no games
    that they bet on before the cutoff, and fewer than ``n`` only if no more are left.
    Later bets are never looked at.
    """
    spark = bets.sparkSession
    listed = games.where(F.col("game_id").isNotNull()).select("game_id", "status").orderBy("game_id").limit(MAX_GAMES + 1).collect()
    if len(listed) > MAX_GAMES:
        raise ValueError(f"the catalog has more than {MAX_GAMES} games")
    ids = pa.array([row["game_id"] for row in listed], pa.string())
    closed = np.array([row["status"] != "active" for row in listed], bool)
    catalog = spark.createDataFrame([(row["game_id"], i) for i, row in enumerate(listed)], "game_id string, number int")
    once = copies_once(bets.where(F.col("player_id").isNotNull()), "bet_id", "player_id", "game_id", "bet_timestamp")

    trial, popularity = _histories(once, catalog, cutoff - dt.timedelta(days=TRIAL_DAYS), cutoff)
    weight = _best_weight(trial, _learn(trial, popularity), closed, n)
    histories, popularity = _histories(once, catalog, cutoff, cutoff)
    none = np.zeros(len(listed))
    tastes = _learn(histories, popularity) if weight else Tastes(popularity, none, none[:, None])

    def recommend(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            best, scores = _ranked(tastes, _dense(block["played"], len(closed)), closed, weight, n)
            player, rank = np.nonzero(scores > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [
                    block["player_id"].take(pa.array(player)),
                    pa.array((rank + 1).astype(np.int32)),
                    ids.take(pa.array(best[player, rank])),
                    pa.array(scores[player, rank].astype(float)),
                ],
                ["player_id", "rank", "game_id", "score"],
            )

    return histories.select("player_id", "played").mapInArrow(recommend, "player_id string, rank int, game_id string, score double")
