"""The row-change log: one table holding the change feeds of several source tables.

Each row carries ``source``, ``_commit_version`` (per source, from 1), ``_commit_timestamp`` and
``_change_type`` plus the changed row's columns. Versions, not timestamps, order the commits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.keys import account_key


def in_ranges(ranges: dict) -> Column:
    """``(source = s AND _commit_version BETWEEN lo AND hi) OR ...`` for ``{s: (lo, hi)}``.

    Built from literals so the Parquet reader can skip row groups outside every range.
    """
    conds = [(F.col("source") == F.lit(s)) & F.col("_commit_version").between(F.lit(lo), F.lit(hi))
             for s, (lo, hi) in ranges.items()]
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def above(cursors: dict) -> Column:
    """Rows newer than each source's cursor: ``(source = s AND _commit_version > c) OR ...``."""
    conds = [(F.col("source") == F.lit(s)) & (F.col("_commit_version") > F.lit(c)) for s, c in cursors.items()]
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def keyed_changes(changes: DataFrame, sources) -> DataFrame:
    """Change rows of the given sources with their account key as ``account_id``."""
    return (changes.where(F.col("source").isin(list(sources)))
            .select("source", "_commit_version", "_commit_timestamp", "_change_type",
                    account_key(sources).alias("account_id")))


RECORDING = "delta.enableChangeDataFeed"


def record_delta_changes(spark, paths) -> list[str]:
    """Switch on the change data feed of every Delta table in ``paths`` that has none; returns these paths.

    Only commits made from then on are recorded, so a backfill should follow.
    """
    switched = []
    for path in paths:
        properties = spark.sql(f"DESCRIBE DETAIL delta.`{path}`").first()["properties"] or {}
        if properties.get(RECORDING) != "true":
            spark.sql(f"ALTER TABLE delta.`{path}` SET TBLPROPERTIES ('{RECORDING}' = 'true')")
            switched.append(path)
    return switched


def delta_change_feed(spark, path: str, source: str, first_version: int, last_version: int) -> DataFrame:
    """One Delta table's row changes in versions ``first_version .. last_version``, tagged with ``source``.

    Needs the Delta Lake connector on the class path and the table's change data feed enabled.
    The rows carry Delta's ``_change_type``, ``_commit_version`` and ``_commit_timestamp`` columns,
    the same layout the Parquet change log uses, so every job reads either.
    """
    return (spark.read.format("delta")
            .option("readChangeFeed", "true")
            .option("startingVersion", int(first_version))
            .option("endingVersion", int(last_version))
            .load(path)
            .withColumn("source", F.lit(source)))


@dataclass
class LoggedFeeds:
    """Change feeds kept as rows of a change log: a table with all of them, or a table for one."""

    changes: DataFrame

    def after(self, cursors: dict, steps: int | None) -> DataFrame:
        """Each feed's rows of the next ``steps`` versions after its cursor, or of all later ones (None)."""
        if steps is None:
            return self.changes.where(above(cursors))
        return self.changes.where(in_ranges({s: (c + 1, c + steps) for s, c in cursors.items()}))

    def heads(self, sources) -> dict:
        """Each feed's highest version, 0 for a feed without rows; one row per feed reaches the driver."""
        rows = (self.changes.where(F.col("source").isin(list(sources))).groupBy("source")
                .agg(F.max("_commit_version").alias("head")).collect())
        return {s: 0 for s in sources} | {r["source"]: int(r["head"]) for r in rows}

    def idle_positions(self, cursors: dict) -> dict:
        """Where feeds move that had no rows in range: one version on, but never past their last one."""
        if not cursors:
            return {}
        beyond = {r["source"] for r in self.changes.where(above(cursors)).select("source").distinct().collect()}
        behind = [s for s in cursors if s not in beyond]
        heads = self.heads(behind) if behind else {}
        return {s: c + 1 if s in beyond else min(c + 1, heads[s]) for s, c in cursors.items()}


@dataclass
class DeltaFeed:
    """The change data feed of one Delta table. A version past the table's last one is never asked for."""

    spark: SparkSession
    source: str
    path: str

    def head(self) -> int:
        return int(self.spark.sql(f"DESCRIBE HISTORY delta.`{self.path}` LIMIT 1").first()["version"])

    def heads(self, sources) -> dict:
        return {self.source: self.head()}

    def after(self, cursors: dict, steps: int | None) -> DataFrame:
        cursor, head = cursors[self.source], self.head()
        if cursor >= head:
            return delta_change_feed(self.spark, self.path, self.source, head, head).limit(0)
        last = head if steps is None else min(cursor + steps, head)
        return delta_change_feed(self.spark, self.path, self.source, cursor + 1, last)

    def idle_positions(self, cursors: dict) -> dict:
        return {s: min(c + 1, self.head()) for s, c in cursors.items()}
