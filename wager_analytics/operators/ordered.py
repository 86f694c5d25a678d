"""Per-key ordered computations that stay parallel when one key is huge.

A window partitioned by player alone sends all of a player's rows to one task; a
player with a third of all bets would turn a cluster job into a single-task job.
These helpers partition rows by (key, time bucket) instead, so a busy key is spread
over as many tasks as it has active buckets, and recover exactly what a per-key
window would see from earlier buckets through a small per-bucket summary that is
carried forward over buckets:

* ``lookback_stats``: count and sum of the up to ``lookback`` rows before each row
  (``rowsBetween(-lookback, -1)``).  Each bucket contributes its last ``lookback``
  rows as its tail; a bucket's carry is the last ``lookback`` rows of the tails of the
  ``lookback`` preceding non-empty buckets, and only a bucket's first ``lookback``
  rows need it.
* ``previous_value``: the value of the row just before each row (``lag(1)``); the
  carry is the last value of the previous non-empty bucket (a ``max_by`` aggregate).
* ``earlier_max``: the maximum of a value over all earlier rows; the carry is the
  running maximum of earlier buckets' maxima.

The bucket-level tables hold one row per (key, active bucket), far fewer than the
rows, and the per-bucket arrays are bounded by ``lookback``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_SECONDS = 86400


def _sum_type(dtype: T.DataType) -> T.DataType:
    """The type Spark gives a windowed ``sum`` of ``dtype``."""
    if isinstance(dtype, T.DecimalType):
        return T.DecimalType(min(38, dtype.precision + 10), dtype.scale)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return T.DoubleType()
    return T.LongType()


def time_bucket(ts: Column | str, seconds: int = DAY_SECONDS) -> Column:
    """The index of the ``seconds``-long UTC interval holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def lookback_stats(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    lookback: int,
    bucket_seconds: int = DAY_SECONDS,
    count_name: str = "history",
    sum_name: str = "history_sum",
) -> DataFrame:
    """Add the count and sum of ``value`` over the up to ``lookback`` rows before each
    row of the same ``key``, in ``order`` (the first column a timestamp; the order
    must be total).  Equivalent to a per-key ``rowsBetween(-lookback, -1)`` window.

    One window pass over (key, bucket) computes each row's in-bucket history; the
    bucket tails feed a small carry table, which is joined back on (key, bucket) to
    complete the first ``lookback`` rows of each bucket.
    """
    ts = order[0]
    dtype = df.schema[value].dataType
    sum_type = _sum_type(dtype)
    d = df.withColumn("_bk", time_bucket(ts, bucket_seconds))
    part = [key, "_bk"]
    w = Window.partitionBy(*part).orderBy(*order)
    a = d.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy(*part)).alias("_cnt"),
        F.count(F.lit(1)).over(w.rowsBetween(-lookback, -1)).alias("_own_n"),
        F.sum(value).over(w.rowsBetween(-lookback, -1)).alias("_own_sum"),
    )
    entry = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], F.col(value).alias("_v"))
    tails = (
        a.where(F.col("_rn") > F.col("_cnt") - lookback)
        .groupBy(key, "_bk")
        # Only the values leave the bucket; what ordered them stays behind.
        .agg(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["_v"]).alias("_tail"))
    )
    earlier = Window.partitionBy(key).orderBy("_bk").rowsBetween(-lookback, -1)
    prev = F.flatten(F.collect_list("_tail").over(earlier))
    carry = tails.select(
        key,
        "_bk",
        F.slice(prev, F.greatest(F.size(prev) - lookback + 1, F.lit(1)), lookback).alias("_carry"),
    )
    joined = a.join(carry, part, "left")
    need = F.lit(lookback) - (F.col("_rn") - 1)
    empty = F.array().cast(T.ArrayType(dtype))
    carry_arr = F.coalesce(F.col("_carry"), empty)
    carry_part = F.when(
        F.col("_rn") <= lookback, F.slice(carry_arr, F.greatest(F.size(carry_arr) - need + 1, F.lit(1)), F.greatest(need, F.lit(1)))
    ).otherwise(empty)
    zero = F.lit(0).cast(sum_type)
    carry_sum = F.aggregate(carry_part, zero, lambda acc, x: (acc + F.coalesce(x.cast(sum_type), zero)).cast(sum_type))
    n = F.col("_own_n") + F.size(carry_part)
    return joined.select(
        *df.columns,
        n.alias(count_name),
        F.when(n > 0, (F.coalesce(F.col("_own_sum"), zero) + carry_sum).cast(sum_type)).alias(sum_name),
    )


def previous_value(
    df: DataFrame, key: str, order: list[str], value: str, name: str, bucket_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Add ``name``: ``value`` of the row just before each row of the same ``key`` in
    ``order`` (null for the key's first row).  Equivalent to a per-key ``lag``."""
    ts = order[0]
    d = df.withColumn("_bk", time_bucket(ts, bucket_seconds))
    part = [key, "_bk"]
    w = Window.partitionBy(*part).orderBy(*order)
    a = d.select(
        "*",
        F.lag(value).over(w).alias("_own_prev"),
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy(*part)).alias("_cnt"),
    )
    last = a.where(F.col("_rn") == F.col("_cnt")).select(key, "_bk", F.col(value).alias("_last"))
    carry = last.select(key, "_bk", F.lag("_last").over(Window.partitionBy(key).orderBy("_bk")).alias("_carry"))
    joined = a.join(carry, part, "left")
    return joined.select(*df.columns, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_own_prev")).alias(name))


def earlier_max(
    df: DataFrame, key: str, order: list[str], value: str, name: str, bucket_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Add ``name``: the maximum of ``value`` over all rows before each row of the same
    ``key`` in ``order`` (null when there are none)."""
    ts = order[0]
    d = df.withColumn("_bk", time_bucket(ts, bucket_seconds))
    part = [key, "_bk"]
    w = Window.partitionBy(*part).orderBy(*order)
    a = d.select(
        "*",
        F.max(value).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_own_max"),
        F.max(value).over(Window.partitionBy(*part)).alias("_bmax"),
        F.row_number().over(w).alias("_rn"),
    )
    per_bucket = a.where(F.col("_rn") == 1).select(key, "_bk", "_bmax")
    carry = per_bucket.select(
        key,
        "_bk",
        F.max("_bmax").over(Window.partitionBy(key).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    joined = a.join(carry, part, "left")
    return joined.select(*df.columns, F.greatest(F.col("_own_max"), F.col("_carry")).alias(name))
