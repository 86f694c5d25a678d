"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A document's 64-bit fingerprint is the bitwise majority over the hashes of its word
shingles, so similar texts differ in few bits.  To find all fingerprints within
``max_bits`` of each other without comparing all pairs, the 64 bits are cut into
``max_bits // 2 + 1`` segments: two fingerprints that close agree up to one bit in at
least one segment.  Each segment value is a table key; a look-up enumerates the
Hamming ball of radius one around its own value, and every match is verified on the
complete fingerprint.  Equal fingerprints are collapsed first, so a group of copies of
any size is a single table entry, and a fingerprint has a bounded number of distinct
neighbours within a few bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wager_analytics.llm.stored import stored
from wager_analytics.operators.risk import connected_components

HASH_SEED = 42
_BLOCK = 65_536  # shingles whose bits are counted at once


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit fingerprint of one text; 0 for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _BLOCK):
        octets = hashes[start : start + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter(
                (fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), "<u8", batch.num_rows
            )
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("<i8"))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        compute, "doc_id long, bits long"
    )


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``u < v`` of nodes whose fingerprints differ in at most ``max_bits`` bits.

    ``prints`` has one row per distinct fingerprint: ``bits`` and ``node``.
    """
    segments = max_bits // 2 + 1
    width = 64 // segments
    cuts = [(s * width, 64 if s == segments - 1 else (s + 1) * width) for s in range(segments)]

    def value(start: int, end: int):
        mask = (1 << (end - start)) - 1
        return F.shiftrightunsigned("bits", start).bitwiseAND(F.lit(mask if mask < 1 << 63 else -1))

    table = prints.select(
        "bits",
        "node",
        F.posexplode(F.array(*(value(a, b) for a, b in cuts))).alias("segment", "key"),
    )
    # Values one bit apart have different parity: only odd ones look up their neighbours.
    flips = F.array(
        *(
            F.array(*(F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long") for bit in range(b - a)))
            for a, b in cuts
        )
    )
    around = F.when(
        (F.bit_count("key") % 2 == 1) & F.lit(max_bits > 0),
        F.concat(F.array(F.lit(0).cast("long")), F.get(flips, F.col("segment"))),
    ).otherwise(F.array(F.lit(0).cast("long")))
    probes = table.select(
        F.col("bits").alias("other_bits"),
        F.col("node").alias("other_node"),
        "segment",
        "key",
        F.explode(around).alias("flip"),
    ).select("other_bits", "other_node", "segment", F.col("key").bitwiseXOR(F.col("flip")).alias("key"))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits")))
    # Spark takes the look-ups to be as small as the fingerprints they come from.  Without
    # the hint it would broadcast them, dozens for each fingerprint, through the driver.
    return (
        table.join(probes.hint("merge"), ["segment", "key"])
        .where((F.col("node") != F.col("other_node")) & (near <= max_bits))
        .select(F.least("node", "other_node").alias("u"), F.greatest("node", "other_node").alias("v"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest id reachable over links of at most ``max_bits`` differing bits.
    Texts without words, null ones included, share the fingerprint zero.  Rows that
    share an id are one document with several fingerprints at most; a row without an id
    belongs to its group but never names it (its group is null if no row there has an
    id).  An empty table gives an empty result; other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    edges = stored(links(distinct.where(F.col("node").isNotNull()), max_bits), "fingerprint_links")
    groups = connected_components(edges)
    named = distinct.join(groups, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents left when each near-duplicate group keeps its smallest id.

    All columns stay as they are.  Rows that share an id stay or go together, and rows
    without an id stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["_copy"], "left_anti")
