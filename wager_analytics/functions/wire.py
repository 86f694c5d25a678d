"""The wire form of a record: how stored JSON Lines files and stream payloads carry it.

* every field of the entity is a key, null values kept as ``null``;
* decimals are JSON strings at their column's scale (``"12.50"``, ``"3.000000"``);
* times are UTC ``YYYY-MM-DDTHH:MM:SS`` without zone, with ``.ffffff`` appended only
  when the microseconds are not zero;
* booleans and counts are JSON booleans and numbers, tag lists JSON arrays;
* free-form JSON columns are embedded as JSON values; text that does not parse is
  kept as a JSON string.

Encoding is a single ``to_json`` over a struct, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wager_analytics.schemas import Entity, entity


def wire_time(c: Column | str) -> Column:
    """UTC ISO-8601 text without zone; fraction only when microseconds are not zero.

    Formatting follows the session time zone, which the jobs pin to UTC.
    """
    c = F.col(c) if isinstance(c, str) else c
    micros = F.pmod(F.unix_micros(c), F.lit(1_000_000))
    base = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(c.isNotNull(), F.concat(base, frac))


def json_value(c: Column | str) -> Column:
    """JSON text as an embedded value; text that does not parse becomes a JSON string."""
    c = F.col(c) if isinstance(c, str) else c
    as_string = F.try_variant_get(F.parse_json(F.to_json(F.struct(c.alias("v")))), "$.v", "variant")
    return F.when(c.isNotNull(), F.coalesce(F.try_parse_json(c), as_string))


def wire_struct(df: DataFrame, ent: Entity | str, zero_as_null: bool = False) -> Column:
    """A struct column holding the record in wire form, fields in declared order."""
    ent = entity(ent) if isinstance(ent, str) else ent
    fields = []
    for f in ent.fields:
        c = F.col(f.name)
        if f.json:
            v = json_value(c)
        elif isinstance(f.dtype, T.DecimalType):
            if zero_as_null and f.name in ("jackpot_amount", "win_multiplier"):
                c = F.when(c != 0, c)
            v = c.cast(f.dtype).cast("string")
        elif isinstance(f.dtype, T.TimestampType):
            v = wire_time(c)
        else:
            v = c
        fields.append(v.alias(f.name))
    return F.struct(*fields)


def wire_line(df: DataFrame, ent: Entity | str, zero_as_null: bool = False) -> Column:
    """The record as one wire-form JSON text line."""
    return F.to_json(wire_struct(df, ent, zero_as_null), {"ignoreNullFields": "false"})


def to_wire(df: DataFrame, ent: Entity | str, zero_as_null: bool = False) -> DataFrame:
    """Each record of an entity table as its key and wire-form JSON line."""
    e = entity(ent) if isinstance(ent, str) else ent
    return df.select(e.key, wire_line(df, e, zero_as_null).alias("line"))


def export_bet_wire_lines(bets: DataFrame, zero_as_null: bool = False) -> DataFrame:
    """Each bet (repeated rows included) as its wire-form JSON line."""
    return to_wire(bets, "bets", zero_as_null)
