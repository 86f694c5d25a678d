"""Fingerprints of documents as trees of digests, as Spark SQL expressions only.

A text is cut into sections, which end with an empty line, these into paragraphs, which end
with a line, and these into pieces of a sentence.  Nothing is left out, so that the digest
at the root tells whether two texts are equal.  Where roots differ, the first and last
branches that differ say where the edit is.  The fingerprint is the root followed by a
short mark for every piece: shared marks tell how much two texts have in common, wherever
it stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_ENDS = r"(?<=\n)(?<=\n[ \t\r]{0,9}\n)(?=\S)"
PARAGRAPH_ENDS = r"(?<=\n)"
# Up to 60 characters, and the marks after them.
PIECES = r"[^.,;:!?]{1,60}[.,;:!?]*|[.,;:!?]+"
MARK_DIGITS = 6


def _joined(digests: Column) -> Column:
    return F.md5(F.array_join(digests, "").cast("binary"))


def _digests(nodes: Column) -> Column:
    return F.transform(nodes, lambda node: node["digest"])


def with_tree(docs: DataFrame, text: str = "text", name: str = "tree") -> DataFrame:
    """``docs`` with an added struct column: the tree of the text in column ``text``.

    The tree has ``digest``, the root, and ``sections``, each with its ``digest`` and
    ``paragraphs``, which have theirs and ``pieces``, the digests of their pieces.  A null
    text counts as empty; an empty one has a single empty section.  Every row stands for
    itself, so repeated rows and null ids make no difference.
    """

    def paragraph(line: Column) -> Column:
        pieces = F.regexp_extract_all(line, F.lit(PIECES), F.lit(0))
        return F.transform(pieces, lambda piece: F.md5(piece.cast("binary")))

    def section(part: Column) -> Column:
        return F.transform(F.split(part, PARAGRAPH_ENDS), paragraph)

    content = F.coalesce(docs[f"`{text}`"].cast("string"), F.lit(""))
    columns = [docs[f"`{c}`"] for c in docs.columns if c != name]
    pieces = docs.select(F.struct(*columns).alias("row"), F.transform(F.split(content, SECTION_ENDS), section).alias("sections"))
    paragraphs = pieces.select(
        "row",
        F.transform(
            "sections", lambda s: F.transform(s, lambda p: F.struct(_joined(p).alias("digest"), p.alias("pieces")))
        ).alias("sections"),
    )
    sections = paragraphs.select(
        "row",
        F.transform("sections", lambda s: F.struct(_joined(_digests(s)).alias("digest"), s.alias("paragraphs"))).alias("sections"),
    )
    return sections.select("row.*", F.struct(_joined(_digests(F.col("sections"))).alias("digest"), "sections").alias(name))


def fingerprint(tree: Column) -> Column:
    """The root's digest and the marks of all pieces, with blanks between them."""
    pieces = F.flatten(F.transform(tree["sections"], lambda s: F.flatten(F.transform(s["paragraphs"], lambda p: p["pieces"]))))
    return F.array_join(F.concat(F.array(tree["digest"]), F.transform(pieces, lambda d: F.substring(d, 1, MARK_DIGITS))), " ")


def likeness(one: Column, other: Column) -> Column:
    """How much of two fingerprints' texts is the same, from 0 to 1.

    Equal texts have 1.  For others it is the share of different marks that both have, and
    below 1.
    """
    marks = [F.array_distinct(F.slice(F.split(f, " "), 2, F.greatest(F.size(F.split(f, " ")), F.lit(1)))) for f in (one, other)]
    both, total = F.size(F.array_intersect(*marks)), F.size(marks[0]) + F.size(marks[1])
    shared = F.when(total > 0, 2 * both / total).otherwise(0.0)
    return F.when(one == other, 1.0).otherwise(F.least(shared, F.lit(1 - 1e-6)))


def _same_first(one: Column, other: Column) -> Column:
    """How many first digests of two lists are the same."""
    differ = F.array_position(F.zip_with(one, other, lambda a, b: ~a.eqNullSafe(b)), True)
    return F.when(differ > 0, differ - 1).otherwise(F.size(one)).cast("int")


def edited_part(one: Column, other: Column) -> Column:
    """Where the text of tree ``one`` differs from the text of ``other``: numbers from 1 of
    the first and last sections that differ, and in the first of them of the first paragraph.
    Null if the texts are equal; if ``other`` only has more text, its first new branch."""
    sections = _digests(one["sections"]), _digests(other["sections"])
    first = _same_first(*sections)
    last = F.size(sections[0]) - _same_first(*(F.reverse(s) for s in sections))
    none = F.slice(_digests(one["sections"][0]["paragraphs"]), 1, 0)
    paragraphs = [F.coalesce(_digests(F.get(tree["sections"], first)["paragraphs"]), none) for tree in (one, other)]
    return F.when(
        one["digest"] != other["digest"],
        F.struct(
            (first + 1).alias("section"),
            F.greatest(last, first + 1).alias("last_section"),
            (_same_first(*paragraphs) + 1).alias("paragraph"),
        ),
    )
