"""Column expressions for text, made of Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def bind(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and nothing else changed; empty for null."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def run_hashes(words: Column, n: int) -> Column:
    """For each word, the hash of the ``n`` words from there on, or of those left at the end."""
    return F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + j) for j in range(1, n))))


def spans(text: Column, pattern: str, kept=None) -> Column:
    """Where a pattern matches: ``(first, last, match)`` per match from left to right, without overlaps.

    Positions count code points from 0; ``last`` is exclusive. ``pattern`` must not match an empty
    string. ``kept`` filters matches by their text.
    """
    def located(t: Column) -> Column:
        pieces = F.arrays_zip(F.split(t, pattern).alias("gap"), F.regexp_extract_all(t, F.lit(pattern), F.lit(0)).alias("hit"))
        empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,last:int,match:string>>").alias("out"))

        def step(state, piece):
            first = state["at"] + F.length(piece["gap"])
            last = first + F.length(piece["hit"])
            keep = piece["hit"].isNotNull() if kept is None else piece["hit"].isNotNull() & kept(piece["hit"])
            found = F.struct(first.alias("first"), last.alias("last"), piece["hit"].alias("match"))
            return F.struct(F.coalesce(last, first).alias("at"),
                            F.when(keep, F.array_append(state["out"], found)).otherwise(state["out"]).alias("out"))

        return F.aggregate(pieces, empty, step, lambda state: state["out"])

    return bind(text, lambda t: F.when(t.rlike(pattern), located(t)).otherwise(
        F.array().cast("array<struct<first:int,last:int,match:string>>")))
