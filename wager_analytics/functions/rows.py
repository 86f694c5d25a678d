"""Row selection that keeps an expensive per-row projection computed once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keep_rows(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``, as a generator.

    When ``df`` parses text once per row (JSON lines, message envelopes) and the
    condition refers to the parsed values, a plain filter is pushed below that
    projection and every reference is inlined, re-parsing the text once per
    reference.  A generator (``inline`` of a zero- or one-element array) is not pushed
    down, so the parse stays a single projection under it.
    """
    row = F.struct(*columns)
    empty = F.array().cast(T.ArrayType(df.select(row).schema[0].dataType))
    return df.select(F.inline(F.when(condition, F.array(row)).otherwise(empty)))
