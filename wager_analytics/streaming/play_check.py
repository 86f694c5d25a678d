"""Withdrawals of money that was not yet played, from the bet and transaction streams.

For every withdrawal: what the player had deposited and staked up to then.  Both are sums,
so each micro-batch only adds what it changes: its own deposits and bets to all withdrawals
that they precede, and everything earlier to its own withdrawals.  The past is kept as sums
for each player and hour; single movements are read again only for the hours in which the
new withdrawals fall.  A late message therefore corrects the withdrawals after it, and one
busy player's hours are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wager_analytics.functions.json_fields import variant_value_text
from wager_analytics.functions.rows import keep_rows
from wager_analytics.operators.ordered import time_bucket
from wager_analytics.schemas import MONEY
from wager_analytics.streaming.batch_log import BatchLog
from wager_analytics.streaming.messages import BET, TRANSACTION, record_id, with_envelope

HOUR = 3600
SUMS = ["deposited", "wagered"]
MOVEMENTS = "record_id string, player_id string, at timestamp, hour long, amount decimal(18,2), withdrawn boolean, deposited decimal(18,2), wagered decimal(18,2)"
HOURS = "player_id string, hour long, deposited decimal(18,2), wagered decimal(18,2)"
CHANGES = "transaction_id string, player_id string, requested_at timestamp, amount decimal(18,2), deposited decimal(18,2), wagered decimal(18,2)"


def movements(messages: DataFrame) -> DataFrame:
    """Bets, completed deposits and withdrawals of usable messages, one row each.

    ``deposited`` and ``wagered`` hold what the row adds to these sums.  Rows without an id,
    a player or a time are left out; amounts that can't be read are null and add nothing.
    """
    data, route = F.col("_data"), F.col("route")
    own_time = F.when(route == BET, F.try_variant_get(data, "$.bet_timestamp", "string")).otherwise(
        F.try_variant_get(data, "$.transaction_timestamp", "string")
    )
    sent = F.try_variant_get(F.col("_env"), "$.timestamp", "string")
    usable = keep_rows(
        with_envelope(messages),
        route.isin(BET, TRANSACTION) & F.col("error").isNull(),
        [
            route,
            record_id(data, route).alias("record_id"),
            variant_value_text(data, "$.player_id").alias("player_id"),
            F.coalesce(F.try_to_timestamp(own_time), F.try_to_timestamp(sent)).alias("at"),
            F.when(route == BET, variant_value_text(data, "$.bet_amount"))
            .otherwise(variant_value_text(data, "$.amount"))
            .try_cast(MONEY)
            .alias("amount"),
            variant_value_text(data, "$.transaction_type").alias("type"),
            variant_value_text(data, "$.status").alias("status"),
        ],
    )
    staked = route == BET
    deposit = (route == TRANSACTION) & (F.col("type") == "deposit") & (F.col("status") == "completed")
    withdrawn = F.coalesce((route == TRANSACTION) & (F.col("type") == "withdrawal"), F.lit(False))
    nothing = F.lit(0).cast(MONEY)
    return usable.where(
        F.col("record_id").isNotNull() & F.col("player_id").isNotNull() & F.col("at").isNotNull() & (staked | deposit | withdrawn)
    ).select(
        "route",
        "record_id",
        "player_id",
        "at",
        time_bucket("at", HOUR).alias("hour"),
        "amount",
        withdrawn.alias("withdrawn"),
        F.coalesce(F.when(deposit, F.col("amount")), nothing).alias("deposited"),
        F.coalesce(F.when(staked, F.col("amount")), nothing).alias("wagered"),
    )


def per_hour(money: DataFrame) -> DataFrame:
    """Sums for each player and hour that has any."""
    added = money.where((F.col("deposited") != 0) | (F.col("wagered") != 0))
    return added.groupBy("player_id", "hour").agg(*(F.sum(c).cast(MONEY).alias(c) for c in SUMS))


def sums_until(asked: DataFrame, money: DataFrame, hours: DataFrame) -> DataFrame:
    """``asked`` with ``deposited`` and ``wagered``: the player's sums up to and including
    each row's time.

    ``hours`` holds the sums of whole hours, ``money`` the single rows at least for the
    hours of ``asked``.
    """
    columns = ["record_id", "player_id", "at", "hour", "amount"]
    asked = asked.select(*columns)
    places = asked.select("player_id", "hour").distinct()
    none = [F.lit(0).cast(MONEY).alias(c) for c in SUMS]
    # Whole hours before: one row for each player and hour.
    before = Window.partitionBy("player_id").orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    earlier = (
        hours.join(places.select("player_id").distinct(), "player_id", "left_semi")
        .select("player_id", "hour", *SUMS, F.lit(False).alias("asks"))
        .unionByName(places.select("player_id", "hour", *none, F.lit(True).alias("asks")))
        .select("player_id", "hour", "asks", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in SUMS))
        .where("asks")
        .drop("asks")
    )
    # Within the hour: the rows themselves.
    until = Window.partitionBy("player_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    within = (
        money.join(places, ["player_id", "hour"], "left_semi")
        .select(*columns, *SUMS, F.lit(False).alias("asks"))
        .unionByName(asked.select(*columns, *none, F.lit(True).alias("asks")))
        .select(*columns, "asks", *(F.sum(c).over(until).alias(c) for c in SUMS))
        .where("asks")
        .drop("asks")
    )
    return within.join(earlier, ["player_id", "hour"]).select(
        *columns, *((F.col(c) + F.col(f"{c}_before")).cast(MONEY).alias(c) for c in SUMS)
    )


def start_play_check(messages: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the sums of every withdrawal under ``out_dir``; ``withdrawal_play`` reads them.

    Ids seen so far are state in the checkpoint, so each bet and transaction counts once
    whenever it is delivered again.
    """
    moved = BatchLog(f"{out_dir}/movements", MOVEMENTS)
    hourly = BatchLog(f"{out_dir}/hours", HOURS)
    changes = BatchLog(f"{out_dir}/changes", CHANGES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        moved.write(batch.drop("route"), batch_id)
        own = F.col("batch_id") == batch_id
        past = F.col("batch_id") < batch_id
        everything = moved.read(spark)
        new = everything.where(own)
        hourly.write(per_hour(new), batch_id)
        hours = hourly.read(spark)
        asking = new.where("withdrawn")
        added = sums_until(everything.where((own | past) & F.col("withdrawn")), new, hours.where(own))
        span = asking.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
        found = added.where((F.col("deposited") != 0) | (F.col("wagered") != 0))
        if span["first"] is not None:
            nearby = everything.where(past & F.col("hour").between(span["first"], span["last"]))
            found = found.unionByName(sums_until(asking, nearby, hours.where(past)))
        changes.write(found.select(F.col("record_id").alias("transaction_id"), "player_id", F.col("at").alias("requested_at"), "amount", *SUMS), batch_id)

    once = movements(messages).dropDuplicates(["route", "record_id"])
    writer = once.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.foreachBatch(handle).start()


def withdrawal_play(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every withdrawal so far with what its player had deposited and wagered by then."""
    changes = BatchLog(f"{out_dir}/changes", CHANGES).read(spark)
    totals = changes.groupBy("transaction_id", "player_id", "requested_at", "amount").agg(
        *(F.sum(c).cast(MONEY).alias(c) for c in SUMS)
    )
    return totals.select("*", (F.col("wagered") < F.col("deposited")).alias("unplayed"))
