"""The read side of a refresh cycle as separate steps, for inspection and reuse.

Each job reads the saved cursors and the change log under a storage prefix and runs one step of
the cycle over the whole tables: the bounded range read, the key projection, the per-feed union,
the source allowlist, the per-feed highest version, the changed-key set, scoping a table to those
keys and pruning the lookups to what the scoped rows reference.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.config import (ACCOUNT_KEY_COLUMN, ACCOUNT_KEY_SQL, ACCOUNT_OWNED_TABLES, POLLED_SOURCES,
                             POLLED_SQL_LIST, SAVED_CURSORS_SQL)
from nestflow.functions.broadcast import bounded_broadcast
from nestflow.functions.keys import account_key
from nestflow.operators.nest import scope
from nestflow.operators.quality import LOOKUP_REFERENCES, named_rows
from nestflow.sources.change_log import in_ranges, keyed_changes
from nestflow.sources.cursors import CursorLog
from nestflow.sources.tables import TableSet


def cycle_ranges(tables: TableSet, batch_size: int = 3, sources=POLLED_SOURCES) -> dict:
    """``{source: (cursor+1, cursor+B)}`` from the saved cursor history (one row per feed)."""
    cursors, _ = CursorLog(tables.spark, None, tables.path("feed_cursor")).read(sources)
    return {s: (c + 1, c + batch_size) for s, c in cursors.items()}


def range_rows(tables: TableSet, batch_size: int = 3) -> DataFrame:
    return tables["change_feed"].where(in_ranges(cycle_ranges(tables, batch_size)))


def change_feed_range(spark: SparkSession, root: str, batch_size: int = 3) -> DataFrame:
    """Every change row, of any type, in each polled feed's next range ``cursor+1 .. cursor+B``."""
    return range_rows(TableSet(spark, root), batch_size)


def change_key_project(spark: SparkSession, root: str) -> DataFrame:
    """Every polled change row in one shape, ``(source, _commit_version, id)``, whatever its key column."""
    ch = TableSet(spark, root)["change_feed"].where(F.col("source").isin(list(POLLED_SOURCES)))
    return ch.select("source", "_commit_version", account_key(POLLED_SOURCES).alias("id"))


def union_change_feeds(spark: SparkSession, root: str, batch_size: int = 3) -> DataFrame:
    """The range rows of each polled feed read on its own with its own key column, then unioned.

    Duplicates are kept; each part is tagged with its feed so the union stays attributable.
    """
    tables = TableSet(spark, root)
    ranges = cycle_ranges(tables, batch_size)
    parts = [tables["change_feed"].where(in_ranges({s: ranges[s]}))
             .select(F.lit(s).alias("source"), "_commit_version", F.col(ACCOUNT_KEY_COLUMN[s]).alias("id"))
             for s in POLLED_SOURCES]
    return reduce(DataFrame.unionByName, parts)


def source_allowlist(spark: SparkSession, root: str) -> DataFrame:
    """Change rows that may name accounts: only account-owned tables contribute keys."""
    ch = TableSet(spark, root)["change_feed"].where(F.col("source").isin(list(ACCOUNT_OWNED_TABLES)))
    return ch.select("source", "_commit_version", account_key().alias("account_id"))


def max_commit_version(spark: SparkSession, root: str, batch_size: int = 3) -> DataFrame:
    """Per polled feed, the highest version inside its next range; null when the range is empty."""
    tables = TableSet(spark, root)
    found = range_rows(tables, batch_size).groupBy("source").agg(F.max("_commit_version").alias("max_commit_version"))
    wanted = spark.createDataFrame([(s,) for s in POLLED_SOURCES], "source string")
    return wanted.join(F.broadcast(found), "source", "left")


def changed_keys(tables: TableSet, batch_size: int = 3) -> DataFrame:
    return (keyed_changes(range_rows(tables, batch_size), POLLED_SOURCES)
            .where(F.col("account_id").isNotNull()).select("account_id").distinct())


def dedup_changed_keys(spark: SparkSession, root: str, batch_size: int = 3) -> DataFrame:
    """The distinct non-null account keys named by the next ranges of the polled feeds."""
    return changed_keys(TableSet(spark, root), batch_size)


def key_scope_filter(spark: SparkSession, root: str, batch_size: int = 3) -> DataFrame:
    """The account rows restricted to the changed keys: a semi join, never a literal id list."""
    tables = TableSet(spark, root)
    keys = changed_keys(tables, batch_size).checkpoint()
    return scope(tables["account"], "id", bounded_broadcast(keys))


def dimension_prune(spark: SparkSession, root: str, batch_size: int = 3) -> DataFrame:
    """Lookup, profession and tag rows referenced by the changed accounts' own rows.

    Foreign keys come from the rows scoped to the changed accounts, not from whole tables, so a
    small cycle reads a small part of each lookup. With no changed account the result is empty.
    """
    tables = TableSet(spark, root)
    keys = bounded_broadcast(changed_keys(tables, batch_size).checkpoint())
    owner = {"individual": "accountId", "user_tag": "account_id"}
    refs = reduce(DataFrame.unionByName, [
        scope(tables[t], owner.get(t, "accountId"), keys).select(F.lit(k).alias("_kind"), F.col(c).alias("_ref"))
        for k, t, c in LOOKUP_REFERENCES]).where(F.col("_ref").isNotNull()).distinct()
    rows = named_rows(tables)
    return (rows.join(refs, (rows["lookup"] == refs["_kind"]) & (rows["id"] == refs["_ref"]), "left_semi")
            .select("lookup", "id", "name").distinct())


def distinct_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values, null included, of every column that points at a lookup, profession or tag."""
    tables = TableSet(spark, root)
    return reduce(DataFrame.unionByName, [
        tables[t].select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value"))
        for _, t, c in LOOKUP_REFERENCES]).distinct()


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RANGE_SQL = f"""WITH {SAVED_CURSORS_SQL},
r AS (SELECT f.* FROM change_feed f JOIN cur c ON f.source = c.source
      WHERE f._commit_version > c.version AND f._commit_version <= c.version + 3)"""

CHANGE_FEED_RANGE_SQL = _RANGE_SQL + "\nSELECT * FROM r"

CHANGE_KEY_PROJECT_SQL = f"""SELECT source, _commit_version, {ACCOUNT_KEY_SQL} AS id
FROM change_feed WHERE source IN {POLLED_SQL_LIST}"""

UNION_CHANGE_FEEDS_SQL = _RANGE_SQL + f"\nSELECT source, _commit_version, {ACCOUNT_KEY_SQL} AS id FROM r"

SOURCE_ALLOWLIST_SQL = ("SELECT source, _commit_version, " + ACCOUNT_KEY_SQL + " AS account_id FROM change_feed\n"
                        "WHERE source IN (" + ", ".join(f"'{t}'" for t in ACCOUNT_OWNED_TABLES) + ")")

MAX_COMMIT_VERSION_SQL = _RANGE_SQL + """
SELECT c.source, max(r._commit_version) AS max_commit_version
FROM cur c LEFT JOIN r ON r.source = c.source GROUP BY c.source"""

DEDUP_CHANGED_KEYS_SQL = _RANGE_SQL + f"""
SELECT DISTINCT {ACCOUNT_KEY_SQL} AS account_id FROM r WHERE {ACCOUNT_KEY_SQL} IS NOT NULL"""

KEY_SCOPE_FILTER_SQL = _RANGE_SQL + f"""
SELECT * FROM account WHERE id IN (SELECT {ACCOUNT_KEY_SQL} FROM r)"""

DIMENSION_PRUNE_SQL = _RANGE_SQL + f""",
k AS (SELECT DISTINCT {ACCOUNT_KEY_SQL} AS account_id FROM r),
refs AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{kind}' AS kind, {c} AS ref FROM {t} WHERE {'account_id' if t == 'user_tag' else 'accountId'} "
    f"IN (SELECT account_id FROM k)" for kind, t, c in LOOKUP_REFERENCES) + """),
named AS (
  SELECT lookup, id, name FROM lookups UNION ALL
  SELECT 'professions', id, name FROM professions UNION ALL
  SELECT 'tags', id, name FROM tags)
SELECT DISTINCT n.lookup, n.id, n.name FROM named n
WHERE EXISTS (SELECT 1 FROM refs WHERE refs.kind = n.lookup AND refs.ref = n.id)"""

DISTINCT_FOREIGN_KEYS_SQL = "\nUNION\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {t}" for _, t, c in LOOKUP_REFERENCES)
