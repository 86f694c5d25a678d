"""The tree of shared beginnings of conversations.

Every different sequence of first turns is a node.  Turns are known by their digests, so
texts are read once and never shuffled.  The sequences are sorted over all partitions;
neighbours then share the longest beginnings.  Each partition joins its neighbours with a
union-find, deepest common beginning first: joining two components creates their branching
node, and the turns below it become the chains that lead there.

Nodes that reach a partition's first or last sequence may go on in the next partition.
Their closed branches are contracted to sums, and equal nodes of all partitions are merged.
There are at most two such chains for each partition, whatever the number of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wager_analytics.llm.stored import stored

ID_CHARS = 32  # of a turn's digest
IDS_IN_PIECE = 100_000
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
FOREST = pa.schema(
    [
        *((c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
        ("ends", pa.string()),
        ("chars", pa.int64()),
        ("node", pa.string()),
        ("parent", pa.string()),
        ("members", pa.string()),
    ]
)
FOREST_DDL = f"{NODE}, chars long, node string, parent string, members string"


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of every conversation, from one row for each turn.

    A turn is a struct of ``id``, a digest of role and text, and ``chars``, the code points
    of its text.  Turns are in the order of ``turn``, null first; those with equal numbers
    are in the order of their digests.  A null role or text counts as empty.  Repeated rows
    are turns of their own, rows without a ``conv_id`` are left out, and other columns are
    ignored.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.struct("turn", digest.alias("id"), F.length(text).alias("chars")).alias("t")
    )
    return turns.groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["id"], t["chars"])).alias("turns")
    )


def _shared_turns(a: str, b: str) -> int:
    """How many first turns two sequences have in common."""
    same, most, step = 0, min(len(a), len(b)) // ID_CHARS, 0
    while step != 1:
        step = 1
        while same + step <= most and a[same * ID_CHARS : (same + step) * ID_CHARS] == b[same * ID_CHARS : (same + step) * ID_CHARS]:
            same, step = same + step, 2 * step
    return same


def _names(key: str) -> list[str]:
    """A name for each of a sequence's beginnings, the empty one included."""
    digest = hashlib.md5()
    names = [digest.hexdigest()]
    for start in range(0, len(key), ID_CHARS):
        digest.update(key[start : start + ID_CHARS].encode())
        names.append(digest.copy().hexdigest())
    return names


class Forest:
    """The nodes above some sorted, different sequences of turns."""

    def __init__(self, keys: list[str], chars: list[np.ndarray], counts: list[int], convs: list[int]):
        self.chars = chars
        self.depth = [len(key) // ID_CHARS for key in keys]
        self.count, self.conv = list(counts), list(convs)
        self.sequence = list(range(len(keys)))  # one that passes the node
        self.parent = [-1] * len(keys)
        self.above = list(range(len(keys)))  # towards the top of the node's component
        self.same = list(range(len(keys)))  # the node that it was merged into
        shared = np.array([_shared_turns(a, b) for a, b in zip(keys, keys[1:])], int)
        for edge in np.argsort(-shared, kind="stable").tolist():
            self._join(edge, edge + 1, int(shared[edge]))
        self.root = self._lift(self._find(self.above, 0), 0)

    @staticmethod
    def _find(links: list[int], node: int) -> int:
        top = node
        while links[top] != top:
            top = links[top]
        while links[node] != top:
            links[node], node = top, links[node]
        return top

    def _lift(self, node: int, depth: int) -> int:
        """The node above at ``depth``, after adding the chain that leads there."""
        while self.depth[node] > depth:
            new = len(self.depth)
            self.depth.append(self.depth[node] - 1)
            for values in (self.count, self.conv, self.sequence):
                values.append(values[node])
            self.parent[node] = self.above[node] = new
            self.parent.append(-1)
            self.above.append(new)
            self.same.append(new)
            node = new
        return node

    def _join(self, left: int, right: int, depth: int) -> None:
        a, b = (self._lift(self._find(self.above, x), depth) for x in (left, right))
        self.above[b] = self.same[b] = a
        self.count[a] += self.count[b]
        self.conv[a] = min(self.conv[a], self.conv[b])

    def parent_of(self, node: int) -> int:
        return self._find(self.same, self.parent[node]) if self.parent[node] >= 0 else -1

    def path(self, sequence: int) -> list[int]:
        """The nodes from the root to the end of a sequence."""
        node, nodes = self._find(self.same, sequence), []
        while node >= 0:
            nodes.append(node)
            node = self.parent_of(node)
        return nodes[::-1]

    def last_chars(self, node: int) -> int:
        return int(self.chars[self.sequence[node]][self.depth[node] - 1]) if self.depth[node] else 0


def _forest_rows(keys: list[str], chars: list[np.ndarray], counts: list[int], convs: list[int], ends: list[str | None]) -> dict:
    """Columns of a partition's nodes: complete ones, and open ones with the sums of their
    complete branches."""
    forest = Forest(keys, chars, counts, convs)
    names: dict[int, str] = {}
    for edge in {0, len(keys) - 1}:
        names.update(zip(forest.path(edge), _names(keys[edge])))
    ended = {forest._find(forest.same, i): digest for i, digest in enumerate(ends)}
    size = len(forest.depth)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    rows: dict[str, list] = {name: [] for name in FOREST.names}
    for node in np.argsort(-np.array(forest.depth), kind="stable").tolist():
        if forest.same[node] != node:
            continue
        parent = forest.parent_of(node)
        if node not in names:
            leaves[node] = leaves[node] or 1
            saved[node] += (forest.count[node] - 1) * forest.last_chars(node)
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
        closed_parent = parent >= 0 and parent not in names
        row = (
            forest.conv[node], forest.depth[node], forest.conv[parent] if closed_parent else None, forest.count[node],
            children[node], leaves[node], saved[node], ended.get(node), forest.last_chars(node), names.get(node),
            names.get(parent), None,
        )
        for column, value in zip(rows.values(), row):
            column.append(value)
    return rows


def _members(key: str, ids: np.ndarray) -> dict:
    """Pieces of the member list of a sequence that may go on in another partition."""
    parts = [ids[i : i + IDS_IN_PIECE] for i in range(0, len(ids), IDS_IN_PIECE)]
    rows: dict[str, list] = {name: [None] * len(parts) for name in FOREST.names}
    return rows | {
        "conv_id": [int(part[0]) for part in parts],
        "node": [_names(key)[-1]] * len(parts),
        "members": [",".join(map(str, part.tolist())) for part in parts],
    }


def _partition_forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one partition of sorted rows ``key, conv_id, chars``."""
    keys: list[str] = []
    chars: list[np.ndarray] = []
    counts: list[int] = []
    convs: list[int] = []
    ends: list[str | None] = []
    ids: list[np.ndarray] = []  # members of the last key so far

    def finish() -> pa.RecordBatch | None:
        members = np.concatenate(ids)
        counts.append(len(members))
        convs.append(int(members[0]))
        ends.append(hashlib.sha256(",".join(map(str, members.tolist())).encode()).hexdigest() if len(keys) > 1 else None)
        ids.clear()
        return pa.RecordBatch.from_pydict(_members(keys[-1], members), FOREST) if len(keys) == 1 else None

    for batch in batches:
        if not batch.num_rows:
            continue
        names = batch["key"].to_pylist()
        conv_ids = batch["conv_id"].to_numpy()
        starts = [0, *(i for i in range(1, len(names)) if names[i] != names[i - 1]), len(names)]
        for start, end in zip(starts, starts[1:]):
            if not keys or names[start] != keys[-1]:
                if keys:
                    first = finish()
                    if first:
                        yield first
                keys.append(names[start])
                chars.append(np.array(batch["chars"][start].as_py(), np.int64))
            ids.append(conv_ids[start:end])
    if not keys:
        return
    last = np.concatenate(ids)
    first = finish()
    if first:
        yield first
    else:
        ends[-1] = None
        yield pa.RecordBatch.from_pydict(_members(keys[-1], last), FOREST)
    yield pa.RecordBatch.from_pydict(_forest_rows(keys, chars, counts, convs, ends), FOREST)


def _merge_open(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of the open nodes, from the deepest to the root."""
    rows = [row for batch in batches for row in batch.to_pylist()]
    nodes = {row["node"]: row for row in rows}
    for row in sorted(rows, key=lambda row: -row["depth"]):
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["chars"]
        parent = nodes.get(row["parent"])
        if parent:
            row["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += row["n_leaves"]
            parent["saved_tokens"] += row["saved_tokens"]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, FOREST)


def _member_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's member list, from its pieces in order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple[str, str]] = []
        for name, members in zip(batch["node"].to_pylist(), batch["members"]):
            if name == node:
                digest.update(b",")
            else:
                if node:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256()
            digest.update(members.as_py().encode())
        yield pa.RecordBatch.from_pydict({"node": [d[0] for d in done], "digest": [d[1] for d in done]}, DIGESTS)
    if node:
        yield pa.RecordBatch.from_pydict({"node": [node], "digest": [digest.hexdigest()]}, DIGESTS)


DIGESTS = pa.schema([("node", pa.string()), ("digest", pa.string())])


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row for each different beginning of the conversations in ``sequences``.

    ``sequences`` has one row for each conversation: ``conv_id`` and ``turns``, as
    ``turn_sequences`` makes them.  A conversation belongs to every node that it starts
    with; those without turns belong to the root alone.  Returns

    * ``conv_id``, the smallest member, and ``depth``, the number of turns: together they
      name the node, and its last turn is that turn of that conversation;
    * ``parent_conv_id``, null for the root;
    * ``n_convs``, members; ``n_children``; ``n_leaves``, childless nodes at or below it;
    * ``saved_tokens``, the code points that needn't be read again at or below it when each
      node's last text is read once for all members;
    * ``ends_sha256``, a digest of the ids of those that end here, in ascending order with
      commas between them.

    An empty table has no nodes.  Conversations of any length are one row each, so a very
    long one costs its task about 40 bytes a turn.
    """
    ordered = (
        sequences.select(
            F.array_join(F.transform("turns", lambda t: t["id"]), "").alias("key"),
            F.col("conv_id").cast("long").alias("conv_id"),
            F.transform("turns", lambda t: t["chars"]).alias("chars"),
        )
        .repartitionByRange("key", "conv_id")
        .sortWithinPartitions("key", "conv_id")
    )
    forests = stored(ordered.mapInArrow(_partition_forest, FOREST_DDL), "conversation_forests")
    nodes = forests.where(F.col("members").isNull())
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = (
        nodes.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.min("conv_id").alias("conv_id"), *sums, *(F.max(c).alias(c) for c in ("depth", "ends", "chars", "parent")))
        .withColumns({"parent_conv_id": F.lit(None).cast("long"), "members": F.lit(None).cast("string")})
        .select(*FOREST.names)
        .coalesce(1)
    )
    border = stored(merged.mapInArrow(_merge_open, FOREST_DDL), "conversation_borders")
    pieces = forests.where(F.col("members").isNotNull()).select("node", "conv_id", "members")
    digests = (
        pieces.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_member_digests, "node string, digest string")
    )
    whole = nodes.where(F.col("node").isNull()).join(
        border.select(F.col("node").alias("parent"), F.col("conv_id").alias("border_conv_id")), "parent", "left"
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return (
        whole.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "border_conv_id"))
        .select(*columns, "ends")
        .unionByName(border.join(digests, "node", "left").select(*columns, F.coalesce("ends", "digest").alias("ends")))
        .select(*columns, F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256"))
    )
