"""Reports over the change log: heads, commits, hot keys, moves, ordering and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.config import (ACCOUNT_KEY_SQL, KNOWN_SOURCES, POLLED_SOURCES, POLLED_SQL_LIST, ROW_KEY_COLUMN,
                             new_run_folder)
from nestflow.functions.keys import account_key, key_by_source
from nestflow.sources.change_log import keyed_changes
from nestflow.sources.tables import TableSet


def feed_heads_frame(changes: DataFrame) -> DataFrame:
    return (changes.groupBy("source").agg(
        F.max("_commit_version").alias("head_version"),
        F.countDistinct("_commit_version").alias("commits"),
        F.count(F.lit(1)).alias("change_rows"),
        F.max("_commit_timestamp").alias("last_commit_at")))


def feed_heads(spark: SparkSession, root: str) -> DataFrame:
    """Per source of the change log: head version, commit count, row count, latest commit time."""
    return feed_heads_frame(TableSet(spark, root)["change_feed"])


def commit_stats_frame(changes: DataFrame) -> DataFrame:
    """Per (source, commit): rows by change type, distinct accounts and the commit time.

    Aggregates first per (source, commit, account) and then per commit, so a hot account inside
    one commit is combined map-side instead of through a distinct-aggregate expansion.
    """
    t = F.col("_change_type")
    per_key = (changes.select("source", "_commit_version", "_commit_timestamp", t, account_key().alias("_key"))
               .groupBy("source", "_commit_version", "_key").agg(
                   F.count(F.lit(1)).alias("rows"),
                   F.count(F.when(t == "insert", 1)).alias("inserts"),
                   F.count(F.when(t == "delete", 1)).alias("deletes"),
                   F.count(F.when(t == "update_postimage", 1)).alias("updates"),
                   F.min("_commit_timestamp").alias("commit_at")))
    return per_key.groupBy("source", "_commit_version").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("inserts").cast("bigint").alias("inserts"),
        F.sum("deletes").cast("bigint").alias("deletes"), F.sum("updates").cast("bigint").alias("updates"),
        F.count("_key").cast("bigint").alias("distinct_keys"), F.min("commit_at").alias("commit_at"))


def commit_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and commit: row counts by change type, distinct accounts touched, commit time."""
    return commit_stats_frame(TableSet(spark, root)["change_feed"])


def commit_times(changes: DataFrame) -> DataFrame:
    return changes.groupBy("source", "_commit_version").agg(F.min("_commit_timestamp").alias("commit_at"))


def out_of_order_commits(spark: SparkSession, root: str) -> DataFrame:
    """Commits whose time is earlier than that of a lower version of the same feed.

    The window runs over one row per commit of a feed, so its size follows the number of
    commits, not the number of change rows.
    """
    commits = commit_times(TableSet(spark, root)["change_feed"])
    w = Window.partitionBy("source").orderBy("_commit_version").rowsBetween(Window.unboundedPreceding, -1)
    return (commits.withColumn("max_earlier_at", F.max("commit_at").over(w))
            .where(F.col("commit_at") < F.col("max_earlier_at"))
            .select("source", "_commit_version", "commit_at", "max_earlier_at"))


CHILD_SOURCES = ("individual_course_or_training", "individual_education", "individual_experience")


def moved_child_rows(spark: SparkSession, root: str, sources=CHILD_SOURCES) -> DataFrame:
    """Child rows an update moved between accounts: both accounts need a refresh."""
    ch = TableSet(spark, root)["change_feed"].where(F.col("source").isin(list(sources)) & F.col("id").isNotNull()
                                                    & F.col("accountId").isNotNull())
    pre = ch.where(F.col("_change_type") == "update_preimage").select(
        "source", "_commit_version", "id", F.col("accountId").alias("from_account")).distinct()
    post = ch.where(F.col("_change_type") == "update_postimage").select(
        "source", "_commit_version", "id", F.col("accountId").alias("to_account")).distinct()
    return (pre.join(post, ["source", "_commit_version", "id"])
            .where(F.col("from_account") != F.col("to_account"))
            .select("source", "_commit_version", "id", "from_account", "to_account"))


def top_changed_accounts(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` accounts with the most change rows over the polled feeds (a top-k report)."""
    keyed = keyed_changes(TableSet(spark, root)["change_feed"], POLLED_SOURCES).where(F.col("account_id").isNotNull())
    counts = keyed.groupBy("account_id").agg(F.count(F.lit(1)).alias("change_rows"))
    best = counts.orderBy(F.col("change_rows").desc(), F.col("account_id").asc()).limit(top)
    w = Window.orderBy(F.col("change_rows").desc(), F.col("account_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "account_id", "change_rows")


def _account_ids(tables) -> DataFrame:
    return tables["account"].select(F.col("id").alias("_acc")).distinct()


def touched_accounts(tables, lo: int | None = None, hi: int | None = None, sources=POLLED_SOURCES) -> DataFrame:
    """Per account key named by the feeds (optionally in versions lo..hi): its feeds and row count."""
    ch = tables["change_feed"]
    if lo is not None:
        ch = ch.where(F.col("_commit_version").between(lo, hi))
    keyed = keyed_changes(ch, sources).where(F.col("account_id").isNotNull())
    # per (account, feed) first, so a hot account is combined map-side before its final row
    per_feed = keyed.groupBy("account_id", "source").agg(F.count(F.lit(1)).alias("n"))
    return per_feed.groupBy("account_id").agg(F.sort_array(F.collect_list("source")).alias("sources"),
                                               F.sum("n").cast("bigint").alias("change_rows"))


def changed_accounts(spark: SparkSession, root: str, lo: int = 3, hi: int = 5) -> DataFrame:
    """Accounts touched by the polled feeds in versions lo..hi, their feeds, and whether publishable."""
    tables = TableSet(spark, root)
    t = touched_accounts(tables, lo, hi)
    acc = _account_ids(tables)
    return (t.join(acc, t["account_id"] == acc["_acc"], "left")
            .select("account_id", "sources", "change_rows", F.col("_acc").isNotNull().alias("has_account")))


def unpublished_changed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Account keys named by polled change rows with no account row: never published."""
    tables = TableSet(spark, root)
    t = touched_accounts(tables)
    acc = _account_ids(tables)
    return t.join(acc, t["account_id"] == acc["_acc"], "left_anti")


def approx_daily_active_accounts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts changed per feed and UTC day (HyperLogLog++ sketches)."""
    keyed = keyed_changes(TableSet(spark, root)["change_feed"], POLLED_SOURCES).where(F.col("account_id").isNotNull())
    # a timestamp is an instant; its UTC calendar day does not depend on the session time zone
    day = F.to_date(F.to_utc_timestamp(F.col("_commit_timestamp"), F.current_timezone()))
    return (keyed.groupBy("source", day.alias("day"))
            .agg(F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts")))


# ---------------------------------------------------------------- validation

def validation_reason() -> F.Column:
    key = key_by_source(ROW_KEY_COLUMN)
    return (F.when(~F.col("source").isin(list(KNOWN_SOURCES)), F.lit("unknown_source"))
            .when(F.col("_commit_version") < 1, F.lit("bad_version"))
            .when(key.isNull(), F.lit("null_key")))


def change_feed_validation(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Split change rows into valid ones and quarantined ones with the first failing reason.

    The output folders must not exist yet. Exact copies are found by grouping on every column
    (nulls equal), so each copy group is
    combined map-side however many copies it has. Valid rows go once each to ``<folder>/clean``.
    Quarantined rows go to ``<folder>/quarantine`` as one row per distinct row and reason with
    its number of ``copies``: a hot group of copies is stored as one row, never expanded in one
    task. Returns counts per (source, reason).
    """
    folder = folder or new_run_folder(spark, "change-validation")
    changes = TableSet(spark, root)["change_feed"]
    cols = changes.columns
    groups = (changes.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
              .withColumn("_reason", validation_reason())
              .checkpoint())
    valid = F.col("_reason").isNull()
    groups.where(valid).select(*cols).write.mode("errorifexists").parquet(f"{folder}/clean")
    bad = groups.where(~valid).select(*cols, F.col("_reason").alias("reason"), F.col("_copies").alias("copies"))
    dups = groups.where(valid & (F.col("_copies") > 1)).select(
        *cols, F.lit("duplicate").alias("reason"), (F.col("_copies") - 1).alias("copies"))
    bad.unionByName(dups).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    parts = groups.select("source", F.coalesce("_reason", F.lit("valid")).alias("reason"),
                          F.when(valid, F.lit(1)).otherwise(F.col("_copies")).alias("n"))
    extra = groups.where(valid & (F.col("_copies") > 1)).select(
        "source", F.lit("duplicate").alias("reason"), (F.col("_copies") - 1).alias("n"))
    return (parts.unionByName(extra).groupBy("source", "reason")
            .agg(F.sum("n").cast("bigint").alias("row_count")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

FEED_HEADS_SQL = """SELECT source, max(_commit_version) AS head_version, count(DISTINCT _commit_version) AS commits,
       count(*) AS change_rows, max(_commit_timestamp) AS last_commit_at
FROM change_feed GROUP BY source"""

COMMIT_STATS_SQL = f"""SELECT source, _commit_version, count(*) AS rows,
       count(*) FILTER (WHERE _change_type = 'insert') AS inserts,
       count(*) FILTER (WHERE _change_type = 'delete') AS deletes,
       count(*) FILTER (WHERE _change_type = 'update_postimage') AS updates,
       count(DISTINCT {ACCOUNT_KEY_SQL}) AS distinct_keys,
       min(_commit_timestamp) AS commit_at
FROM change_feed GROUP BY source, _commit_version"""

OUT_OF_ORDER_COMMITS_SQL = """WITH c AS (
  SELECT source, _commit_version, min(_commit_timestamp) AS commit_at FROM change_feed GROUP BY source, _commit_version),
w AS (SELECT *, max(commit_at) OVER (PARTITION BY source ORDER BY _commit_version
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_at FROM c)
SELECT source, _commit_version, commit_at, max_earlier_at FROM w WHERE commit_at < max_earlier_at"""

MOVED_CHILD_ROWS_SQL = """WITH r AS (
  SELECT * FROM change_feed
  WHERE source IN ('individual_course_or_training', 'individual_education', 'individual_experience')
    AND id IS NOT NULL AND accountId IS NOT NULL)
SELECT DISTINCT a.source, a._commit_version, a.id, a.accountId AS from_account, b.accountId AS to_account
FROM r a JOIN r b ON a.source = b.source AND a._commit_version = b._commit_version AND a.id = b.id
WHERE a._change_type = 'update_preimage' AND b._change_type = 'update_postimage' AND a.accountId <> b.accountId"""

TOP_CHANGED_ACCOUNTS_SQL = f"""WITH k AS (
  SELECT {ACCOUNT_KEY_SQL} AS account_id FROM change_feed WHERE source IN {POLLED_SQL_LIST}),
c AS (SELECT account_id, count(*) AS change_rows FROM k WHERE account_id IS NOT NULL GROUP BY account_id)
SELECT CAST(row_number() OVER (ORDER BY change_rows DESC, account_id) AS INTEGER) AS rank, account_id, change_rows
FROM c ORDER BY change_rows DESC, account_id LIMIT 10"""

CHANGED_ACCOUNTS_SQL = f"""WITH k AS (
  SELECT source, {ACCOUNT_KEY_SQL} AS account_id FROM change_feed
  WHERE source IN {POLLED_SQL_LIST} AND _commit_version BETWEEN 3 AND 5)
SELECT account_id, list_sort(list(DISTINCT source)) AS sources, count(*) AS change_rows,
       account_id IN (SELECT id FROM account WHERE id IS NOT NULL) AS has_account
FROM k WHERE account_id IS NOT NULL GROUP BY account_id"""

UNPUBLISHED_CHANGED_KEYS_SQL = f"""WITH k AS (
  SELECT source, {ACCOUNT_KEY_SQL} AS account_id FROM change_feed WHERE source IN {POLLED_SQL_LIST})
SELECT account_id, list_sort(list(DISTINCT source)) AS sources, count(*) AS change_rows
FROM k WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT id FROM account WHERE id IS NOT NULL)
GROUP BY account_id"""

CHANGE_FEED_VALIDATION_SQL = """WITH g AS (SELECT *, count(*) AS n FROM change_feed GROUP BY ALL),
r AS (
  SELECT source, n,
         CASE WHEN source NOT IN ('individual', 'individual_course_or_training', 'individual_education',
                                  'individual_experience', 'user_tag', 'account', 'account_type', 'companies', 'tags')
                THEN 'unknown_source'
              WHEN _commit_version < 1 THEN 'bad_version'
              WHEN (CASE WHEN source = 'user_tag' THEN account_id
                         WHEN source IN ('account', 'companies', 'tags') THEN id ELSE accountId END) IS NULL
                THEN 'null_key' END AS reason
  FROM g),
parts AS (
  SELECT source, coalesce(reason, 'valid') AS reason, CASE WHEN reason IS NULL THEN 1 ELSE n END AS n FROM r
  UNION ALL
  SELECT source, 'duplicate', n - 1 FROM r WHERE reason IS NULL AND n > 1)
SELECT source, reason, sum(n) AS row_count FROM parts GROUP BY source, reason"""
