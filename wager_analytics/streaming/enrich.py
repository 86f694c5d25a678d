"""Enrichment of streamed bets with player and game attributes.

Streamed game ids carry six digits (``G000007``) where the catalog uses four
(``G0007``); ids are normalized before the join.  The player side is a plain
(non-broadcast) stream-static join because the player table grows with the
business; the broadcast of the small
game catalog is Spark's choice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def catalog_game_id(game: Column) -> Column:
    """``G`` followed by digits becomes ``G`` plus the number padded to four digits;
    numbers above 9999 keep all their digits; other text is kept."""
    digits = F.regexp_extract(game, r"^G([0-9]+)$", 1)
    number = digits.try_cast("decimal(38,0)")
    padded = F.concat(F.lit("G"), F.format_string("%04d", number.cast("long")))
    long_form = F.concat(F.lit("G"), number.cast("string"))
    return (
        F.when((digits != "") & (number <= 9999), padded)
        .when(digits != "", long_form)
        .otherwise(game)
    )


def enrich_bet_stream(projected: DataFrame, players: DataFrame, games: DataFrame) -> DataFrame:
    """Add player tier and country and game attributes to projected bet events."""
    bets = projected.select(
        "topic",
        "partition",
        "offset",
        F.col("id").alias("bet_id"),
        F.col("player").alias("player_id"),
        catalog_game_id(F.col("game")).alias("game_id"),
    )
    p = players.select("player_id", "vip_tier", "country")
    g = games.select("game_id", "game_name", "game_type", "provider")
    return bets.join(p, "player_id", "left").join(g, "game_id", "left").select(
        "topic",
        "partition",
        "offset",
        "bet_id",
        "player_id",
        "game_id",
        "vip_tier",
        "country",
        "game_name",
        "game_type",
        "provider",
    )
