"""Saved read positions: reading, advancing, committing and auditing the cursor history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from nestflow.config import (POLLED_SOURCES, POLLED_SQL_LIST, POLLED_SQL_VALUES, SAVED_CURSORS_SQL,
                             new_run_folder)
from nestflow.sources.cursors import CursorLog, positions
from nestflow.sources.tables import TableSet


def checkpoint_read(spark: SparkSession, root: str) -> DataFrame:
    """The saved position of every polled feed: version 0 and no batch when nothing was saved."""
    return positions(TableSet(spark, root)["feed_cursor"], POLLED_SOURCES)


def advance_frame(changes: DataFrame, pos: DataFrame, batch_size: int) -> DataFrame:
    """Per feed: rows in (cursor, cursor+B], the highest version read, the head and the next cursor.

    The positions frame holds one row per feed, so it is broadcast; the change log is read once,
    two columns wide.
    """
    c = F.col("version")
    in_range = (F.col("_commit_version") > c) & (F.col("_commit_version") <= c + F.lit(batch_size))
    per_feed = (changes.select("source", "_commit_version").join(F.broadcast(pos.select("source", "version")), "source")
                .groupBy("source").agg(
                    F.count(F.when(in_range, 1)).alias("rows_read"),
                    F.max(F.when(in_range, F.col("_commit_version"))).alias("max_version_read"),
                    F.max("_commit_version").alias("head")))
    out = pos.join(per_feed, "source", "left").select(
        "source", F.col("version").alias("cursor_before"),
        F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
        F.col("max_version_read").cast("bigint"),
        F.coalesce("head", F.lit(0)).cast("bigint").alias("head"))
    after = F.least(F.coalesce(F.col("max_version_read"), F.least(F.col("cursor_before") + 1, F.col("head"))),
                    F.col("head"))
    return out.withColumn("cursor_after", after.cast("bigint"))


def cursor_advance(spark: SparkSession, root: str, batch_size: int = 3) -> DataFrame:
    """Each polled feed's next position after one cycle of ``batch_size`` commits."""
    tables = TableSet(spark, root)
    return advance_frame(tables["change_feed"], positions(tables["feed_cursor"], POLLED_SOURCES), batch_size)


def checkpoint_commit(spark: SparkSession, root: str, batch_size: int = 3) -> DataFrame:
    """Append every polled feed's advanced position as one batch; return the history read back."""
    tables = TableSet(spark, root)
    log = CursorLog(spark, new_run_folder(spark, "cursor-commit") + "/cursors", tables.path("feed_cursor"))
    history = log.history()
    adv = advance_frame(tables["change_feed"], positions(history, POLLED_SOURCES), batch_size)
    top = history.agg(F.max("batch_id")).first()[0] or 0
    log.append_frame(adv.select(F.lit(top + 1).alias("batch_id"), "source", F.col("cursor_after").alias("version")))
    return log.history()


def feed_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each polled feed's saved cursor trails its head, in versions, rows and seconds."""
    tables = TableSet(spark, root)
    pos = positions(tables["feed_cursor"], POLLED_SOURCES)
    seen = F.col("_commit_version") <= F.col("version")
    per_feed = (tables["change_feed"].select("source", "_commit_version", "_commit_timestamp")
                .join(F.broadcast(pos.select("source", "version")), "source")
                .groupBy("source").agg(
                    F.max("_commit_version").alias("head"),
                    F.count(F.when(~seen, 1)).alias("rows_behind"),
                    F.max(F.when(seen, F.col("_commit_timestamp"))).alias("_seen_at"),
                    F.max("_commit_timestamp").alias("_last_at")))
    out = pos.join(per_feed, "source", "left")
    head = F.coalesce("head", F.lit(0))
    lag = (F.unix_micros("_last_at") - F.unix_micros("_seen_at")) / F.lit(1_000_000.0)
    return out.select("source", F.col("version").alias("cursor"), head.cast("bigint").alias("head"),
                      (head - F.col("version")).cast("bigint").alias("versions_behind"),
                      F.coalesce("rows_behind", F.lit(0)).cast("bigint").alias("rows_behind"),
                      lag.alias("lag_seconds"))


def cursor_history_check(spark: SparkSession, root: str) -> DataFrame:
    """Per polled feed: batches saved, batches skipped, backward moves, repeated rows, last position."""
    hist = TableSet(spark, root)["feed_cursor"]
    mine = hist.where(F.col("source").isin(list(POLLED_SOURCES)))
    distinct = mine.select("batch_id", "source", "version", "committed_at").distinct()
    per_batch = distinct.groupBy("source", "batch_id").agg(F.max("version").alias("v"))
    w = Window.partitionBy("source").orderBy("batch_id")
    moves = (per_batch.withColumn("_prev", F.lag("v").over(w))
             .groupBy("source").agg(
                 F.count(F.when(F.col("v") < F.col("_prev"), 1)).alias("backward_moves"),
                 F.countDistinct("batch_id").alias("batches"),
                 F.min("batch_id").alias("_first"),
                 F.max_by("v", "batch_id").alias("last_version")))
    dups = (mine.groupBy("source").agg(F.count(F.lit(1)).alias("_rows"))
            .join(distinct.groupBy("source").agg(F.count(F.lit(1)).alias("_distinct")), "source")
            .select("source", (F.col("_rows") - F.col("_distinct")).alias("duplicate_rows")))
    # batch ids of the whole table at or after each feed's first batch: a range join against one
    # row per feed, which is broadcast
    all_batches = hist.select("batch_id").distinct()
    firsts = moves.select("source", "_first")
    span = (all_batches.join(F.broadcast(firsts), all_batches["batch_id"] >= firsts["_first"])
            .groupBy("source").agg(F.count(F.lit(1)).alias("_span")))
    wanted = spark.createDataFrame([(s,) for s in POLLED_SOURCES], "source string")
    out = wanted.join(moves, "source", "left").join(span, "source", "left").join(dups, "source", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    return out.select("source", z("batches").alias("batches"),
                      (z("_span") - z("batches")).alias("skipped_batches"),
                      z("backward_moves").alias("backward_moves"), z("duplicate_rows").alias("duplicate_rows"),
                      F.col("last_version").cast("bigint"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CHECKPOINT_READ_SQL = f"""WITH {SAVED_CURSORS_SQL}
SELECT source, version, batch_id FROM cur"""

CURSOR_ADVANCE_SQL = f"""WITH {SAVED_CURSORS_SQL},
agg AS (
  SELECT c.source,
         count(*) FILTER (WHERE f._commit_version > c.version AND f._commit_version <= c.version + 3) AS rows_read,
         max(f._commit_version) FILTER (WHERE f._commit_version > c.version AND f._commit_version <= c.version + 3)
           AS max_version_read,
         max(f._commit_version) AS head
  FROM cur c JOIN change_feed f ON f.source = c.source GROUP BY c.source)
SELECT c.source, c.version AS cursor_before, coalesce(a.rows_read, 0) AS rows_read, a.max_version_read,
       coalesce(a.head, 0) AS head,
       least(coalesce(a.max_version_read, least(c.version + 1, coalesce(a.head, 0))), coalesce(a.head, 0))
         AS cursor_after
FROM cur c LEFT JOIN agg a ON a.source = c.source"""

FEED_LAG_REPORT_SQL = f"""WITH {SAVED_CURSORS_SQL},
agg AS (
  SELECT c.source, max(f._commit_version) AS head,
         count(*) FILTER (WHERE f._commit_version > c.version) AS rows_behind,
         max(f._commit_timestamp) FILTER (WHERE f._commit_version <= c.version) AS seen_at,
         max(f._commit_timestamp) AS last_at
  FROM cur c JOIN change_feed f ON f.source = c.source GROUP BY c.source)
SELECT c.source, c.version AS cursor, coalesce(a.head, 0) AS head, coalesce(a.head, 0) - c.version AS versions_behind,
       coalesce(a.rows_behind, 0) AS rows_behind,
       (epoch_us(a.last_at) - epoch_us(a.seen_at)) / 1000000.0 AS lag_seconds
FROM cur c LEFT JOIN agg a ON a.source = c.source"""

CURSOR_HISTORY_CHECK_SQL = f"""WITH d AS (
  SELECT DISTINCT batch_id, source, version, committed_at FROM feed_cursor WHERE source IN {POLLED_SQL_LIST}),
pb AS (SELECT source, batch_id, max(version) AS v FROM d GROUP BY source, batch_id),
mv AS (SELECT source, batch_id, v, lag(v) OVER (PARTITION BY source ORDER BY batch_id) AS prev FROM pb),
s AS (SELECT source, count(*) AS batches, min(batch_id) AS first_batch,
             count(*) FILTER (WHERE v < prev) AS backward_moves, arg_max(v, batch_id) AS last_version
      FROM mv GROUP BY source),
allb AS (SELECT DISTINCT batch_id FROM feed_cursor),
span AS (SELECT s.source, count(*) AS n FROM s JOIN allb ON allb.batch_id >= s.first_batch GROUP BY s.source),
dup AS (SELECT source, count(*) - (SELECT count(*) FROM d WHERE d.source = f.source) AS n
        FROM feed_cursor f WHERE source IN {POLLED_SQL_LIST} GROUP BY source)
SELECT p.source, coalesce(s.batches, 0) AS batches, coalesce(span.n, 0) - coalesce(s.batches, 0) AS skipped_batches,
       coalesce(s.backward_moves, 0) AS backward_moves, coalesce(dup.n, 0) AS duplicate_rows, s.last_version
FROM {POLLED_SQL_VALUES} LEFT JOIN s ON s.source = p.source LEFT JOIN span ON span.source = p.source
LEFT JOIN dup ON dup.source = p.source"""
