"""Broadcast a join side only after checking that it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.config import BROADCAST_MAX_ROWS


def fits(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting after ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_small: bool | None = None) -> DataFrame:
    """Mark ``df`` for broadcast if it holds at most ``max_rows`` rows, else leave it to a shuffle join.

    ``known_small`` skips the count when the caller has already measured the side.
    """
    small = fits(df, max_rows) if known_small is None else known_small
    return F.broadcast(df) if small else df


def row_counts(frames: dict) -> dict:
    """Row counts of several frames in one Spark job (a union of tagged, column-less scans)."""
    if not frames:
        return {}
    tagged = [df.select(F.lit(name).alias("_name")) for name, df in frames.items()]
    union = tagged[0]
    for df in tagged[1:]:
        union = union.unionByName(df)
    counted = {r["_name"]: r["n"] for r in union.groupBy("_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {name: counted.get(name, 0) for name in frames}
