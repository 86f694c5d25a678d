"""Helpers for tables whose rows repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame


def copies_once(df: DataFrame, *columns: str) -> DataFrame:
    """Keep one row of each group of copies, projected to ``columns``.

    The fact tables promise that rows equal in their key are exact copies, so a
    ``distinct`` over the columns a job needs keeps each key once.  Unlike
    ``dropDuplicates(key)``, which keeps the first row of each key with a sort-based
    aggregate, ``distinct`` is a hash aggregate that also drops copies map-side before
    the shuffle.
    """
    return df.select(*columns).distinct()
