"""The nightly load of bets into the date-partitioned layout, late ones included.

Only the days that gain a bet are read and written.  What a load added is told from the
stored bets themselves, by their arrival, so running it again reports the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wager_analytics.functions.money import cents
from wager_analytics.operators.joins import copies_once
from wager_analytics.schemas import MONEY, entity


def arrived_before(since: dt.datetime):
    """Whether a bet had arrived by then; one without an arrival time had not."""
    return F.coalesce(F.col("created_at") < F.lit(since).cast("timestamp"), F.lit(False))


def restate_late_days(spark: SparkSession, bets: DataFrame, path: str, since: dt.datetime) -> DataFrame:
    """Add the bets that arrived from ``since`` on to the layout at ``path`` and return the
    totals, before and after, of the days that they change.

    Bets that the layout holds already are not added again; bets without a time have no day
    and are left out.
    """
    day = F.to_date("bet_timestamp")
    arrived = bets.where(~arrived_before(since) & F.col("bet_timestamp").isNotNull()).withColumn("bet_date", day)
    days = [row["bet_date"] for row in arrived.select("bet_date").distinct().collect()]
    columns = entity("bets").columns

    def changed_days() -> DataFrame:
        return spark.read.parquet(path).where(F.col("bet_date").isin(days))

    new = arrived.select(*columns, "bet_date").distinct().join(changed_days().select("bet_id", "bet_date"), ["bet_id", "bet_date"], "left_anti")
    new.select(*columns, "bet_date").hint("rebalance", "bet_date").write.mode("append").partitionBy("bet_date").parquet(path)

    spark.catalog.refreshByPath(path)
    once = copies_once(changed_days(), "bet_id", "bet_date", "bet_amount", "payout_amount", "created_at")
    revenue = F.col("bet_amount") - F.coalesce(cents("payout_amount"), F.lit(0))
    before = arrived_before(since)
    return once.groupBy("bet_date").agg(
        F.count_if(~before).alias("bets_added"),
        F.count(F.lit(1)).alias("bets"),
        F.sum("bet_amount").cast(MONEY).alias("wagered"),
        F.coalesce(F.sum(F.when(before, revenue)), F.lit(0)).cast(MONEY).alias("revenue_before"),
        F.coalesce(F.sum(revenue), F.lit(0)).cast(MONEY).alias("revenue"),
    )


RESTATE_LATE_DAYS_SQL = """
WITH b AS (SELECT DISTINCT ON (bet_id) *, CAST(timezone('UTC', bet_timestamp) AS DATE) AS bet_date,
                  coalesce(created_at < TIMESTAMPTZ '2026-06-15 00:00:00+00', false) AS before,
                  bet_amount - coalesce(round(payout_amount, 2), 0) AS revenue FROM bets)
SELECT bet_date, count(*) FILTER (NOT before) AS bets_added, count(*) AS bets, sum(bet_amount)::DECIMAL(18,2) AS wagered,
       coalesce(sum(revenue) FILTER (before), 0)::DECIMAL(18,2) AS revenue_before, sum(revenue)::DECIMAL(18,2) AS revenue
FROM b WHERE bet_date IS NOT NULL GROUP BY bet_date HAVING count(*) FILTER (NOT before) > 0
"""
