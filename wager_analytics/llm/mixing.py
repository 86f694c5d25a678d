"""Mixing a corpus to target weights over a tree of sources.

The tree's levels are columns, such as domain, language and source.  A token budget is
shared out from the root: every branch gets its weight's share, and what a branch can't
supply goes to its siblings in proportion to their weights.  A branch's own budget never
exceeds what lies below it, so a shortage only reaches the next level up when all siblings
are exhausted.  A leaf supplies its documents in a seeded order, once in every epoch, and
gives the longest prefix of that order that fits its budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wager_analytics.llm.stored import stored

UNKNOWN = "unknown"


def word_count(text: Column) -> Column:
    """Words between white space, the default measure of a text's tokens."""
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"\S+")).cast("long")


def share_out(budget: float, weights: Sequence[float], supplies: Sequence[float]) -> list[float]:
    """Split a budget by weight; what one can't supply goes to the others by weight."""
    given = [0.0] * len(weights)
    open_ = [i for i, w in enumerate(weights) if w > 0 and supplies[i] > 0]
    left = min(budget, sum(supplies[i] for i in open_))
    while open_:
        total = sum(weights[i] for i in open_)
        short = [i for i in open_ if left * weights[i] / total >= supplies[i]]
        if not short:
            for i in open_:
                given[i] = left * weights[i] / total
            break
        for i in short:
            given[i] = supplies[i]
        left -= sum(supplies[i] for i in short)
        open_ = [i for i in open_ if i not in short]
    return given


def leaf_budgets(
    tokens: Mapping[tuple[str, ...], int],
    weights: Mapping[tuple[str, ...], float],
    budget: float,
    max_epochs: int,
) -> dict[tuple[str, ...], float]:
    """Budget of each leaf.  ``weights`` are keyed by path from the root; a branch that
    isn't named weighs 1."""

    def below(path: tuple[str, ...], amount: float) -> dict[tuple[str, ...], float]:
        depth = len(path)
        supply: dict[tuple[str, ...], float] = {}
        for leaf, held in tokens.items():
            if leaf[:depth] == path:
                branch = leaf[: depth + 1]
                supply[branch] = supply.get(branch, 0) + held * max_epochs
        if path in tokens:
            return {path: amount}
        branches = sorted(supply)
        shares = share_out(amount, [weights.get(b, 1.0) for b in branches], [supply[b] for b in branches])
        return {leaf: part for b, share in zip(branches, shares) for leaf, part in below(b, share).items()}

    return below((), budget) if tokens else {}


def balanced_budget(
    tokens: Mapping[tuple[str, ...], int], weights: Mapping[tuple[str, ...], float], max_epochs: int
) -> float:
    """The largest budget of which every branch below the root can supply its full share."""
    supply: dict[tuple[str, ...], float] = {}
    for leaf, held in tokens.items():
        supply[leaf[:1]] = supply.get(leaf[:1], 0) + held * max_epochs
    weighed = {b: weights.get(b, 1.0) for b, held in supply.items() if held > 0 and weights.get(b, 1.0) > 0}
    return min((supply[b] / w for b, w in weighed.items()), default=0.0) * sum(weighed.values())


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[tuple[str, ...], float],
    share: float | None,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """The rows of ``docs`` chosen for the mixture, with an added struct ``mixed``: the
    ``leaf`` values, the ``epoch`` from 0, and the row's ``tokens``.

    ``levels`` names the tree's levels from the root and gives each one's column; null
    values count as ``unknown``.  The budget is ``share`` of all tokens; without a share it is
    the largest one at which the first level still has its target weights.  A row occurs once
    in each epoch that its leaf reaches.  Rows are ordered by a hash of ``doc_id``, the
    epoch and the seed, then by id; repeated rows stand next to each other.  Texts without
    tokens cost nothing and come along where the prefix passes them.
    """
    tokens = word_count(docs["text"]) if tokens is None else tokens
    leaf = F.struct(*(F.coalesce(c.cast("string"), F.lit(UNKNOWN)).alias(name) for name, c in levels.items()))
    rows = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"), leaf.alias("leaf"), tokens.alias("tokens")
    )
    sizes = stored(rows.select("leaf", "tokens", F.col("row.doc_id").alias("id")), "mixing_sizes")

    # One row for each leaf: the tree itself, which people write weights for.
    held = {tuple(r["leaf"]): r["tokens"] for r in sizes.groupBy("leaf").agg(F.sum("tokens").alias("tokens")).collect()}
    total = balanced_budget(held, weights, max_epochs) if share is None else share * sum(held.values())
    plan = []
    for path, budget in leaf_budgets(held, weights, total, max_epochs).items():
        whole = min(max_epochs, int(budget // held[path])) if held[path] else 0
        plan.append((path, whole, int(budget - whole * held[path]) if whole < max_epochs else 0))
    names = ",".join(f"`{name}`:string" for name in levels)
    plans = docs.sparkSession.createDataFrame(plan, f"leaf struct<{names}>, whole int, rest long")

    # Where each leaf's prefix ends in its last epoch: first the bucket, then the row.
    at = F.struct(F.xxhash64("id", "whole", F.lit(seed)).alias("hash"), "id")
    ordered = sizes.join(F.broadcast(plans.where("rest > 0")), "leaf").select(
        "leaf", "rest", "tokens", at.alias("at"), F.shiftright(at["hash"], 52).alias("bucket")
    )
    by_bucket = Window.partitionBy("leaf").orderBy("bucket")
    cuts = (
        ordered.groupBy("leaf", "rest", "bucket")
        .agg(F.sum("tokens").alias("held"), F.max("at").alias("last"))
        .withColumn("through", F.sum("held").over(by_bucket))
        .withColumn("before", F.col("through") - F.col("held"))
    )
    whole_buckets = cuts.where("through <= rest").groupBy("leaf").agg(F.max("last").alias("last"))
    cut = cuts.where("before <= rest AND through > rest").select("leaf", "bucket", "before")
    # Rows that tie in hash and id are in or out together.
    in_cut = Window.partitionBy("leaf").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_bucket = (
        ordered.join(F.broadcast(cut), ["leaf", "bucket"])
        .withColumn("through", F.col("before") + F.sum("tokens").over(in_cut))
        .where("through <= rest")
        .groupBy("leaf")
        .agg(F.max("at").alias("last"))
    )
    ends = whole_buckets.unionByName(in_bucket).groupBy("leaf").agg(F.max("last").alias("last"))
    ends = stored(plans.join(ends, "leaf", "left"), "mixing_plan")

    here = F.struct(F.xxhash64("row.doc_id", "whole", F.lit(seed)).alias("hash"), F.col("row.doc_id").alias("id"))
    full = F.when(F.col("whole") > 0, F.sequence(F.lit(0), F.col("whole") - 1)).otherwise(F.array().cast("array<int>"))
    epochs = F.when(here <= F.col("last"), F.concat(full, F.array("whole"))).otherwise(full)
    chosen = rows.join(F.broadcast(ends), "leaf").select("row", "leaf", "tokens", F.explode(epochs).alias("epoch"))
    return chosen.select("row", F.struct("leaf", "epoch", "tokens").alias("mixed"))


def mixed_documents(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple[str, ...], float], seed: int = 0) -> DataFrame:
    """The largest mixture of one epoch that has the first level's target weights; the
    documents keep their columns as they are."""
    return mix(docs, levels, weights, None, 1, seed).select(*(F.col("row")[c].alias(c) for c in docs.columns))
