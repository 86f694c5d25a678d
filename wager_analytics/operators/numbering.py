"""Gapless numbers in a global order, without sorting in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wager_analytics.session import work_dir

ROWS_BITS = 33  # of monotonically_increasing_id, below the partition's number


def numbered(df: DataFrame, order: list[Column | str], name: str = "number", first: int = 1) -> DataFrame:
    """``df`` with the numbers of its rows in ``order``, from ``first`` on.

    The rows are sorted over all partitions and stored.  Each partition's count then gives
    the next ones their offset, so only one row for each partition meets in a task.  Rows
    equal in ``order`` are numbered in any way.
    """
    spark = df.sparkSession
    path = work_dir(spark, "numbered")
    place = F.monotonically_increasing_id()
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_part", F.shiftright("_place", ROWS_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_offset"))
    )
    in_part = F.col("_place").bitwiseAND((1 << ROWS_BITS) - 1)
    return rows.join(offsets, "_part").select(*df.columns, (in_part + F.col("_offset") + first).alias(name))
