"""The cursor history: an append-only table of saved read positions.

Rows are ``(batch_id, source, version, committed_at)``. A source's position is the version of its
row with the highest batch id (the highest version if that batch holds several). The history may
start from a read-only seed table; new batches are appended to this run's own folder, one write
per batch, so a failed write leaves no partial batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.config import path_exists

CURSOR_SCHEMA = "batch_id bigint, source string, version bigint, committed_at timestamp"


def positions(history: DataFrame, sources) -> DataFrame:
    """``(source, version, batch_id)`` for every given source; version 0 and no batch when unsaved."""
    latest = (history.where(F.col("source").isin(list(sources)))
              .groupBy("source")
              .agg(F.max(F.struct("batch_id", "version")).alias("_last")))
    wanted = history.sparkSession.createDataFrame([(s,) for s in sources], "source string")
    return (wanted.join(latest, "source", "left")
            .select("source",
                    F.coalesce(F.col("_last.version"), F.lit(0)).cast("bigint").alias("version"),
                    F.col("_last.batch_id").cast("bigint").alias("batch_id")))


@dataclass
class CursorLog:
    """Cursor history made of an optional seed table plus the batches appended under ``folder``.

    Without a folder the history is read-only: just the seed table.
    """

    spark: SparkSession
    folder: str | None
    seed: str | None = None
    # position of a feed that has never been saved
    start_version: int = 0

    def history(self) -> DataFrame:
        parts = []
        if self.seed is not None and path_exists(self.spark, self.seed):
            parts.append(self.spark.read.parquet(self.seed).select("batch_id", "source", "version", "committed_at"))
        if self.folder and path_exists(self.spark, self.folder):
            parts.append(self.spark.read.schema(CURSOR_SCHEMA).parquet(self.folder))
        if not parts:
            return self.spark.createDataFrame([], CURSOR_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read(self, sources) -> tuple[dict, int]:
        """Saved positions of the given sources and the highest batch id saved for any source.

        One small aggregate: a row per source of the history, so bounded by the number of feeds.
        """
        rows = (self.history().groupBy("source")
                .agg(F.max(F.struct("batch_id", "version")).alias("_last")).collect())
        last = {r["source"]: r["_last"] for r in rows}
        top = max((r["_last"]["batch_id"] for r in rows), default=0)
        pos = {s: (int(last[s]["version"]) if s in last else self.start_version) for s in sources}
        return pos, int(top or 0)

    def append(self, batch: dict[int, dict[str, int]]) -> None:
        """Append ``{batch_id: {source: version}}`` as one write, stamped with the write time."""
        rows = [(int(b), s, int(v)) for b, per in sorted(batch.items()) for s, v in per.items()]
        if not rows:
            return
        (self.spark.createDataFrame(rows, "batch_id bigint, source string, version bigint")
         .withColumn("committed_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(self.folder))

    def append_frame(self, rows: DataFrame) -> None:
        """Append ``(batch_id, source, version)`` rows computed by Spark, as one write."""
        (rows.select(F.col("batch_id").cast("bigint"), "source", F.col("version").cast("bigint"))
         .withColumn("committed_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(self.folder))
