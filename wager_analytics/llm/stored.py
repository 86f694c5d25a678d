"""Intermediate tables on the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wager_analytics.session import work_dir


CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(df: DataFrame, path: str) -> DataFrame:
    """``df`` as read from ``path``.  Its shuffle files go once it is written; else they
    stay until the driver happens to collect garbage, and those of many steps add up."""
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_UP, None)
    conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(CLEAN_UP)
        else:
            conf.set(CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared working folder and read it back.

    Cuts the lineage: later steps read the files instead of repeating the work, and a
    lost executor costs only the tasks it was running.
    """
    return _written(df, work_dir(df.sparkSession, f"llm/{purpose}"))


@contextmanager
def passing_tables(spark: SparkSession, purpose: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like ``stored`` whose tables are deleted when the block ends.

    For steps that need several large tables to find a small one.  What the block returns
    must be stored before it ends.
    """
    folder = work_dir(spark, f"llm/{purpose}")
    try:
        yield lambda df, name: _written(df, f"{folder}/{name}")
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
