"""Messages above a topic's size limit, sent in ordered parts and put together again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LIMIT = 4096         # bytes of a message's value


def part_starts(data: Column, limit: int) -> Column:
    """Where each part of UTF-8 bytes starts, counted from 0: as far on as the limit allows, but never inside a character."""
    def inside(at: Column) -> Column:
        byte = F.substring(data, at + 1, F.lit(1))
        return (byte >= F.unhex(F.lit("80"))) & (byte < F.unhex(F.lit("C0")))

    def step(starts: Column, _) -> Column:
        end = F.element_at(starts, -1) + limit
        back = F.when(~inside(end), 0).when(~inside(end - 1), 1).when(~inside(end - 2), 2).otherwise(3)
        return F.when(end < F.octet_length(data), F.array_append(starts, end - back)).otherwise(starts)

    # A part may fall three bytes short of the limit, so there are at most this many steps.
    steps = F.sequence(F.lit(1), F.ceil(F.octet_length(data) / (limit - 3)).cast("int") + 1)
    return F.aggregate(steps, F.array(F.lit(0)), step)


def split_messages(messages: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``key``, ``part`` (from 1), ``parts`` and ``value``: each ``(key, value)`` message in parts of at most ``limit`` bytes.

    Messages within the limit, deletions included, are one part. ``limit`` must be at least 4, the longest character.
    """
    large = F.octet_length("value") > limit
    data = F.encode("value", "UTF-8")
    rows = messages.select("key", "value", F.when(large, part_starts(data, limit)).otherwise(F.array(F.lit(0))).alias("starts"))
    rows = rows.select("key", "value", F.size("starts").alias("parts"), "starts", F.posexplode("starts").alias("i", "start"))
    end = F.coalesce(F.get("starts", F.col("i") + 1), F.octet_length("value"))
    piece = F.decode(F.substring(F.encode("value", "UTF-8"), F.col("start") + 1, end - F.col("start")), "UTF-8")
    return rows.select("key", (F.col("i") + 1).alias("part"), "parts", F.when(F.col("parts") == 1, F.col("value")).otherwise(piece).alias("value"))


def join_parts(parts: DataFrame) -> DataFrame:
    """``key``, ``value`` and ``missing``: the messages put together, or the numbers of the parts that haven't arrived.

    The order of arrival and repeated parts don't matter. A message with a missing part has no value.
    """
    own = parts.groupBy("key").agg(F.max("parts").alias("parts"), F.sort_array(F.collect_set(F.struct("part", "value"))).alias("own"))
    whole = F.when(F.col("parts") == 1, F.get("own.value", F.lit(0))).otherwise(F.array_join("own.value", ""))
    missing = F.array_except(F.sequence(F.lit(1), F.col("parts")), F.col("own.part"))
    return own.select("key", F.when(F.size(missing) == 0, whole).alias("value"), missing.alias("missing"))
