"""What the micro-batches of a stream wrote, one partition for each.

A batch that runs again after a failure replaces its own partition (Spark's dynamic
partition overwrite), so every batch counts once.  Aggregating streams write sums, sketches
or runs that merge: a plain ``groupBy`` over all batches is then the result, however the
input was cut into batches and however late a message came.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_analytics.streaming.io import path_exists


@dataclass(frozen=True)
class BatchLog:
    """A folder of rows with the columns in ``schema`` (DDL), partitioned by ``batch_id``."""

    path: str
    schema: str

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of all batches with their ``batch_id``; none before the first batch."""
        columns = f"{self.schema}, batch_id long"
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], columns)
        return spark.read.schema(columns).parquet(self.path)
