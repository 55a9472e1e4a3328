"""Refresh cycles: from saved cursors to changed accounts to published profile messages.

One cycle reads, per polled feed, the commits ``cursor+1 .. cursor+B`` (a literal range filter the
Parquet reader uses to skip row groups), reduces them to the distinct changed accounts, rebuilds
those accounts' profiles from the current tables, writes the messages to the outbox under the
cycle's batch id and only then appends the new cursors in one write. A replayed batch id
replaces its outbox partition, so a stop between publish and cursor save causes a harmless
resend of the same batch.

Feeds are read from one change log, or each from its own table in Parquet or Delta format. Messages go to
the outbox, or to any other sink with its ``write(messages, batch_id)``, such as a Kafka topic.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.config import (ACCOUNT_KEY_SQL, BROADCAST_MAX_ROWS, DEFAULT_TOPIC, POLLED_SOURCES, new_run_folder,
                             saved_cursors_sql)
from nestflow.functions.broadcast import bounded_broadcast, fits
from nestflow.functions.pandas_steps import walk_cycles
from nestflow.operators.nest import scope
from nestflow.plans.profile import PROFILE_MESSAGES_CTE, profile_messages, small_dimensions
from nestflow.sources.change_log import DeltaFeed, LoggedFeeds, keyed_changes
from nestflow.sources.cursors import CursorLog
from nestflow.sources.outbox import KafkaTopic, Outbox
from nestflow.sources.tables import TableSet
from nestflow.sources.written import save

AUDIT_SCHEMA = ("batch_id bigint, source string, cursor_before bigint, cursor_after bigint, change_rows bigint, "
                "null_keys bigint, distinct_keys bigint, published bigint, readable boolean")


class StopAfterPublish(RuntimeError):
    """Raised by a cycle asked to stop between its publish and its cursor save."""


@dataclass
class CyclePlan:
    """The read half of a cycle: positions, ranges, per-feed figures and the changed keys."""

    batch_id: int
    cursors: dict
    cursor_after: dict
    audit: list
    keys: DataFrame
    key_bound: int
    failed: set = field(default_factory=set)

    @property
    def has_keys(self) -> bool:
        return self.key_bound > 0

    @property
    def moved(self) -> bool:
        return any(self.cursor_after[s] != self.cursors[s] for s in self.cursors)


@dataclass
class RefreshJob:
    """A refresh job over the tables under ``tables.root`` with its own state folder.

    The state folder holds ``outbox/`` (messages by batch id), ``cursors/`` (appended cursor
    batches, on top of the optional read-only ``cursor_seed`` history) and ``audit/``.
    """

    spark: SparkSession
    tables: TableSet
    state: str
    cursor_seed: str | None = None
    sources: tuple = POLLED_SOURCES
    batch_size: int = 3
    topic: str = DEFAULT_TOPIC
    # optional per-feed change tables {source: path}; by default every feed is read from change_feed
    feed_tables: dict | None = None
    feed_format: str = "parquet"          # or "delta": the tables' own change data feeds
    # where messages go; by default the outbox in the state folder
    sink: Outbox | KafkaTopic | None = None
    # position of a feed with no saved cursor
    start_version: int = 0
    _dims: frozenset | None = field(default=None, repr=False)

    @property
    def outbox(self) -> Outbox:
        return Outbox(self.spark, f"{self.state}/outbox", self.topic)

    @property
    def cursor_log(self) -> CursorLog:
        return CursorLog(self.spark, f"{self.state}/cursors", self.cursor_seed, self.start_version)

    @property
    def audit_folder(self) -> str:
        return f"{self.state}/audit"

    def dimensions(self) -> frozenset:
        if self._dims is None:
            self._dims = small_dimensions(self.tables)
        return self._dims

    def open_feeds(self, sources: tuple) -> LoggedFeeds | DeltaFeed:
        if not self.feed_tables:
            return LoggedFeeds(self.tables["change_feed"])
        (source,) = sources
        if self.feed_format == "delta":
            return DeltaFeed(self.spark, source, self.feed_tables[source])
        changes = self.spark.read.format(self.feed_format).load(self.feed_tables[source])
        return LoggedFeeds(changes.where(F.col("source") == F.lit(source)))

    def feed_groups(self) -> list[tuple]:
        """The sources that are read together: all from one change log, or each from its own table."""
        return [(s,) for s in self.sources] if self.feed_tables else [tuple(self.sources)]

    def heads(self) -> dict:
        """The highest version of every feed; feeds that can't be read are left out."""
        heads = {}
        for sources in self.feed_groups():
            try:
                heads |= self.open_feeds(sources).heads(sources)
            except (PySparkException, Py4JJavaError, KeyError):
                if not self.feed_tables:
                    raise
        return heads

    def publish(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Send ``(key, value)`` messages where this job sends them; returns what was sent."""
        if self.sink is None:
            self.outbox.write(messages, batch_id)
            return self.cycle_messages(batch_id)
        messages = save(messages, "messages")            # built once, however often the sink and the caller read them
        self.sink.write(messages, batch_id)
        return messages

    def read_feeds(self, cursors: dict, steps: int | None, *by: str) -> tuple[DataFrame, dict, set]:
        """What changed after the cursors, where feeds without changes move, and which feeds can't be read.

        The changes have one row per feed, ``by`` and account: few, reused and cut from their lineage. With a
        table per feed, each is read in a step of its own, so a missing table and a corrupt file both
        cost only their own feed.
        """
        parts, idle, failed = [], {}, set()
        for sources in self.feed_groups():
            own = {s: cursors[s] for s in sources}
            try:
                feeds = self.open_feeds(sources)
                part = (keyed_changes(feeds.after(own, steps), sources).groupBy("source", *by, "account_id")
                        .agg(F.count(F.lit(1)).alias("rows"), F.max("_commit_version").alias("max_version"))
                        .checkpoint())
                found = {r["source"] for r in part.select("source").distinct().collect()}
                idle |= feeds.idle_positions({s: c for s, c in own.items() if s not in found})
                parts.append(part)
            except (PySparkException, Py4JJavaError, KeyError):
                if not self.feed_tables:
                    raise
                failed |= own.keys()
        if not parts:
            names = "".join(f"{c} bigint, " for c in by)
            parts = [self.spark.createDataFrame([], f"source string, {names}account_id string, rows bigint, max_version bigint")]
        return reduce(DataFrame.unionByName, parts), idle, failed

    # ------------------------------------------------------------ one cycle
    def plan(self) -> CyclePlan:
        """Read cursors and the bounded change ranges; nothing is written.

        A feed that cannot be read contributes no keys and keeps its cursor. The tables are
        opened anew, so the cycle sees the current files.
        """
        self.tables, self._dims = self.tables.fresh(), None
        cursors, top = self.cursor_log.read(self.sources)
        touched, idle, failed = self.read_feeds(cursors, self.batch_size)
        stats = {r["source"]: r for r in touched.groupBy("source").agg(
            F.sum("rows").alias("change_rows"),
            F.max("max_version").alias("max_read"),
            F.sum(F.when(F.col("account_id").isNull(), F.col("rows")).otherwise(0)).alias("null_keys"),
            F.count("account_id").alias("distinct_keys")).collect()}
        bound = sum(int(r["distinct_keys"]) for r in stats.values())
        # the changed keys are used by every scoped table of the document: materialise them once
        keys = touched.where(F.col("account_id").isNotNull()).select("account_id").distinct().checkpoint()
        published = {}
        if bound:
            small = bounded_broadcast(keys, known_small=bound <= BROADCAST_MAX_ROWS)
            existing = scope(self.tables["account"].select(F.col("id").alias("account_id")), "account_id", small)
            published = {r["source"]: r["n"] for r in touched.join(existing.distinct(), "account_id", "left_semi")
                         .groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
        after = cursors | idle | {s: int(r["max_read"]) for s, r in stats.items()}
        audit = []
        for s in self.sources:
            r = stats.get(s)
            audit.append((top + 1, s, cursors[s], after[s],
                          int(r["change_rows"]) if r else 0, int(r["null_keys"]) if r else 0,
                          int(r["distinct_keys"]) if r else 0, int(published.get(s, 0)), s not in failed))
        return CyclePlan(top + 1, cursors, after, audit, keys, bound, failed)

    def run_cycle(self, stop_after_publish: bool = False, plan: CyclePlan | None = None) -> tuple[CyclePlan, bool]:
        """Plan, publish and commit one cycle; returns the plan and whether it published."""
        plan = plan or self.plan()
        published = False
        if plan.has_keys:
            keys = bounded_broadcast(plan.keys, known_small=plan.key_bound <= BROADCAST_MAX_ROWS)
            messages = profile_messages(self.tables, keys, self.dimensions())
            (self.sink or self.outbox).write(messages, plan.batch_id)
            published = True
        if stop_after_publish:
            raise StopAfterPublish(f"stopped after publishing batch {plan.batch_id}")
        if published or plan.moved:
            self.cursor_log.append({plan.batch_id: plan.cursor_after})
        if published or plan.moved or plan.failed or any(row[4] for row in plan.audit):      # an idle cycle writes nothing
            self.write_audit(plan.audit)
        return plan, published

    def write_audit(self, audit: list) -> None:
        (self.spark.createDataFrame(audit, AUDIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.audit_folder))

    def cycle_messages(self, batch_id: int) -> DataFrame:
        return self.outbox.batch(batch_id).select("key", "value")

    # ------------------------------------------------------------ many cycles at once
    def catch_up(self, stop_after_cycle: int | None = None) -> DataFrame:
        """Run every cycle up to the feeds' heads, building each changed account's profile only once.

        Which cycle reads which commit depends only on the saved cursors and the versions present,
        so each feed's cycle sequence is computed from its distinct versions (one pandas group per
        feed, its size the number of commits, not rows). Change rows then map to cycles with one
        join, and all messages are built in one write. The outbox takes this write itself, with a batch id per cycle, before
        the cursors of all cycles are saved. Any other sink gets cycle after cycle, each followed by its
        cursors, so a restart goes on after the last finished one. Every finished cycle has its rows in the audit table.
        Returns the ``(cycle, key, value)`` published. A feed that cannot be read keeps its cursor and is noted in
        the audit table.
        """
        self.tables, self._dims = self.tables.fresh(), None
        cursors, top = self.cursor_log.read(self.sources)
        touched, idle, failed = self.read_feeds(cursors, None, "_commit_version")
        start = self.spark.createDataFrame(list(cursors.items()), "source string, _start bigint")
        b = self.batch_size

        def walk(pdf):
            return walk_cycles(pdf, b)

        steps = (touched.select("source", "_commit_version").distinct().join(F.broadcast(start), "source")
                 .groupBy("source").applyInPandas(walk, "source string, cycle long, version long, cursor long")
                 .checkpoint())
        # one position per feed and cycle; idle and finished feeds stay where they are
        moves = {(r["cycle"], r["source"]): r["cursor"] for r in steps.where(F.col("version").isNull()).collect()}
        total = max((cycle for cycle, _ in moves), default=0)
        position = cursors | idle
        if not total:
            if failed:
                self.write_audit([(top + 1, s, cursors[s], cursors[s], 0, 0, 0, 0, False) for s in sorted(failed)])
            if position != cursors:
                self.cursor_log.append({top + 1: position})
            return self.spark.createDataFrame([], "cycle bigint, key string, value string")
        stopped = stop_after_cycle is not None and stop_after_cycle <= total
        if stopped:
            total = stop_after_cycle
        read = (steps.where(F.col("version").isNotNull() & (F.col("cycle") <= total))
                .select("source", F.col("version").alias("_commit_version"), "cycle"))
        read = bounded_broadcast(read, known_small=fits(read))
        changed = (touched.join(read, ["source", "_commit_version"]).groupBy("source", "cycle", "account_id")
                   .agg(F.sum("rows").alias("rows")).checkpoint())
        cycle_keys = (changed.where(F.col("account_id").isNotNull()).groupBy("account_id")
                      .agg(F.collect_set(F.col("cycle") + F.lit(top)).alias("batches")).checkpoint())
        keys = cycle_keys.select("account_id")
        keys = bounded_broadcast(keys, known_small=fits(keys))
        messages = profile_messages(self.tables, keys, self.dimensions())
        positions, audits, figures = {}, {}, self.cycle_figures(changed)
        for cycle in range(1, total + 1):
            before, position = position if cycle > 1 else cursors, position | {s: moves[cycle, s] for s in self.sources if (cycle, s) in moves}
            positions[top + cycle] = position
            audits[top + cycle] = [(top + cycle, s, before[s], position[s], *figures.get((cycle, s), (0, 0, 0, 0)), s not in failed)
                                   for s in self.sources]
        # The outbox takes all cycles in one write; for another sink they are staged, then sent one by one.
        built = self.outbox if self.sink is None else Outbox(self.spark, new_run_folder(self.spark, "staged-messages"), self.topic)
        # A message is built and moved once, and repeated for its cycles only where it is written.
        built.write(messages.join(cycle_keys, messages["key"] == cycle_keys["account_id"])
                    .select(F.explode("batches").alias("batch_id"), "key", "value"),
                    None, range(top + 1, top + total + 1))
        if self.sink is None:
            saved = {b: p for b, p in positions.items() if not stopped or b < top + total}
            self.cursor_log.append(saved)
            if saved:
                self.write_audit([row for b in saved for row in audits[b]])
            if stopped:
                raise StopAfterPublish(f"stopped before the cursors of batch {top + total}")
        else:
            for batch_id, position in positions.items():
                self.sink.write(built.batch(batch_id).select("key", "value"), batch_id)
                if stopped and batch_id == top + total:
                    raise StopAfterPublish(f"stopped after publishing batch {batch_id}")
                self.cursor_log.append({batch_id: position})
                self.write_audit(audits[batch_id])
        return (built.read().where(F.col("batch_id") > F.lit(top))
                .select((F.col("batch_id") - F.lit(top)).alias("cycle"), "key", "value"))

    def cycle_figures(self, changed: DataFrame) -> dict:
        """Change rows, those without a key, distinct keys and publishable keys, by cycle and feed."""
        accounts = self.tables["account"].select(F.col("id").alias("account_id")).distinct().withColumn("exists", F.lit(True))
        rows = changed.join(accounts, "account_id", "left").groupBy("cycle", "source").agg(
            F.sum("rows").alias("rows"), F.sum(F.when(F.col("account_id").isNull(), F.col("rows")).otherwise(0)).alias("null_keys"),
            F.count("account_id").alias("keys"), F.count("exists").alias("published")).collect()
        return {(r["cycle"], r["source"]): (r["rows"], r["null_keys"], r["keys"], r["published"]) for r in rows}

    def run_until_head(self, stop_after_cycle: int | None = None) -> int:
        """Run cycles until every feed's cursor reaches its head; returns cycles run.

        A job that keeps up has one cycle to run. If that leaves commits behind, :meth:`catch_up` runs the cycles
        for them, so an account that many of them name is built once. Then the feeds are polled again.
        """
        first = None
        while True:
            plan = self.plan()
            first = first or plan.batch_id
            if not plan.moved and not plan.has_keys:
                if plan.failed:                                     # so that it is noticed even if nothing else is due
                    self.write_audit([row for row in plan.audit if row[1] in plan.failed])
                return plan.batch_id - first
            cycle = plan.batch_id - first + 1
            self.run_cycle(stop_after_publish=(stop_after_cycle == cycle), plan=plan)
            self.catch_up(stop_after_cycle - cycle if stop_after_cycle and stop_after_cycle > cycle else None)

    def serve(self, wait: Callable[[], bool]) -> int:
        """Keep refreshing: whenever all feeds are at their heads, call ``wait`` and go on if it returns true.

        ``wait`` decides how often the feeds are polled and when the service ends; see :func:`every`.
        Returns the number of cycles run. Starting the job again on the same state folder resumes it.
        """
        cycles = self.run_until_head()
        while wait():
            cycles += self.run_until_head()
        return cycles


def every(seconds: float) -> Callable[[], bool]:
    """A ``wait`` for :meth:`RefreshJob.serve` that polls after this many seconds, for ever."""
    def wait() -> bool:
        time.sleep(seconds)
        return True
    return wait


def new_job(spark: SparkSession, root: str, name: str, sources=POLLED_SOURCES, batch_size: int = 3) -> RefreshJob:
    """A refresh job over ``root`` whose cursor history starts from ``root``'s ``feed_cursor`` table."""
    tables = TableSet(spark, root)
    return RefreshJob(spark, tables, new_run_folder(spark, name), tables.path("feed_cursor"),
                      tuple(sources), batch_size)


# ---------------------------------------------------------------- jobs over a storage prefix

def incremental_refresh(spark: SparkSession, root: str, batch_size: int = 3) -> DataFrame:
    """One refresh cycle from the saved cursors; returns the ``(key, value)`` messages it published."""
    job = new_job(spark, root, "incremental-refresh", batch_size=batch_size)
    plan, published = job.run_cycle()
    if not published:
        return spark.createDataFrame([], "key string, value string")
    return job.cycle_messages(plan.batch_id)


def batch_audit(spark: SparkSession, root: str, batch_size: int = 3) -> DataFrame:
    """What one cycle would read per polled feed, appended to the audit table and returned."""
    job = new_job(spark, root, "batch-audit", batch_size=batch_size)
    plan = job.plan()
    job.write_audit(plan.audit)
    return (spark.read.schema(AUDIT_SCHEMA).parquet(job.audit_folder)
            .where(F.col("batch_id") == F.lit(plan.batch_id)).drop("batch_id", "readable"))


def root_change_refresh(spark: SparkSession, root: str, batch_size: int = 3) -> DataFrame:
    """A cycle that also polls the account and account_type feeds, so root edits get published."""
    sources = POLLED_SOURCES + ("account", "account_type")
    job = new_job(spark, root, "root-change-refresh", sources=sources, batch_size=batch_size)
    plan, published = job.run_cycle()
    if not published:
        return spark.createDataFrame([], "key string, value string")
    return job.cycle_messages(plan.batch_id)


def catch_up_to_head(spark: SparkSession, root: str, batch_size: int = 3) -> DataFrame:
    """Every cycle from the saved cursors up to the heads: ``(cycle, key, value)`` per changed key."""
    return new_job(spark, root, "catch-up", batch_size=batch_size).catch_up()


def latest_message_per_key(spark: SparkSession, root: str, batch_size: int = 3, digests: bool = False) -> DataFrame:
    """Compact the catch-up outbox to the last message per key, as a compacted topic would hold it.

    With ``digests``, ``value`` is the SHA-256 of each message: enough to compare messages, without moving their texts.
    """
    from nestflow.sources.outbox import latest_per_key
    published = catch_up_to_head(spark, root, batch_size)
    if digests:
        published = published.withColumn("value", F.sha2("value", 256))
    return latest_per_key(published, "cycle").select("key", F.col("cycle").alias("last_cycle"), "value")


def restart_replay(spark: SparkSession, root: str, batch_size: int = 3, stop_at_cycle: int = 2) -> DataFrame:
    """Run cycles, stop after publishing cycle ``stop_at_cycle`` before its cursor save,
    then restart from the saved cursors. The outbox must end as if no stop had happened."""
    job = new_job(spark, root, "restart-replay", batch_size=batch_size)
    cursors, top = job.cursor_log.read(job.sources)
    try:
        job.run_until_head(stop_after_cycle=stop_at_cycle)
    except StopAfterPublish:
        pass
    job.run_until_head()
    return (job.outbox.read().where(F.col("batch_id") > F.lit(top))
            .select((F.col("batch_id") - F.lit(top)).alias("cycle"), "key", "value"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _cycle_keys_sql(sources) -> str:
    return f"""{saved_cursors_sql(sources)},
changed AS (
  SELECT DISTINCT {ACCOUNT_KEY_SQL} AS k FROM (
    SELECT f.* FROM change_feed f JOIN cur c ON f.source = c.source
    WHERE f._commit_version > c.version AND f._commit_version <= c.version + 3))"""


INCREMENTAL_REFRESH_SQL = ("WITH " + PROFILE_MESSAGES_CTE + ",\n" + _cycle_keys_sql(POLLED_SOURCES)
                           + "\nSELECT key, value FROM msgs WHERE key IN (SELECT k FROM changed WHERE k IS NOT NULL)")

ROOT_CHANGE_REFRESH_SQL = ("WITH " + PROFILE_MESSAGES_CTE + ",\n"
                           + _cycle_keys_sql(POLLED_SOURCES + ("account", "account_type"))
                           + "\nSELECT key, value FROM msgs WHERE key IN (SELECT k FROM changed WHERE k IS NOT NULL)")

BATCH_AUDIT_SQL = f"""WITH {saved_cursors_sql(POLLED_SOURCES)},
r AS (
  SELECT c.source, c.version, f._commit_version, {ACCOUNT_KEY_SQL.replace("source", "f.source")} AS k
  FROM cur c JOIN change_feed f ON f.source = c.source),
agg AS (
  SELECT source,
         count(*) FILTER (WHERE _commit_version > version AND _commit_version <= version + 3) AS change_rows,
         count(*) FILTER (WHERE _commit_version > version AND _commit_version <= version + 3 AND k IS NULL)
           AS null_keys,
         count(DISTINCT k) FILTER (WHERE _commit_version > version AND _commit_version <= version + 3)
           AS distinct_keys,
         count(DISTINCT k) FILTER (WHERE _commit_version > version AND _commit_version <= version + 3
                                   AND k IN (SELECT id FROM account)) AS published,
         max(_commit_version) FILTER (WHERE _commit_version > version AND _commit_version <= version + 3)
           AS max_read,
         max(_commit_version) AS head
  FROM r GROUP BY source)
SELECT c.source, c.version AS cursor_before,
       least(coalesce(a.max_read, least(c.version + 1, coalesce(a.head, 0))), coalesce(a.head, 0)) AS cursor_after,
       coalesce(a.change_rows, 0) AS change_rows, coalesce(a.null_keys, 0) AS null_keys,
       coalesce(a.distinct_keys, 0) AS distinct_keys, coalesce(a.published, 0) AS published
FROM cur c LEFT JOIN agg a ON a.source = c.source"""
