"""Data-quality reports on the source tables: orphans, copies, soft deletes, tag use, name variants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.config import PROFILE_TABLES
from nestflow.functions.broadcast import bounded_broadcast
from nestflow.sources.tables import TableSet


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


# Foreign keys of the profile tables: (table, column, target kind). The target kind is "account",
# "professions", "tags" or a lookup kind of the lookups table.
FOREIGN_KEYS = (
    ("account_type", "accountId", "account"),
    ("individual", "accountId", "account"),
    ("individual_course_or_training", "accountId", "account"),
    ("individual_education", "accountId", "account"),
    ("individual_experience", "accountId", "account"),
    ("user_tag", "account_id", "account"),
    ("individual", "primaryProfessionId", "professions"),
    ("user_tag", "tag_id", "tags"),
    ("individual_course_or_training", "courseId", "courses"),
    ("individual_education", "degreeId", "degrees"),
    ("individual_education", "universityId", "universities"),
    ("individual_experience", "companyId", "companies"),
    ("individual_experience", "employmentTypeId", "employee_types"),
    ("individual_experience", "positionId", "positions"),
)


def target_ids(tables) -> DataFrame:
    """Every id a foreign key may point at, tagged with its kind."""
    return _union([
        tables["account"].select(F.lit("account").alias("kind"), "id"),
        tables["professions"].select(F.lit("professions").alias("kind"), "id"),
        tables["tags"].select(F.lit("tags").alias("kind"), "id"),
        tables["lookups"].select(F.col("lookup").alias("kind"), "id"),
    ]).where(F.col("id").isNotNull()).distinct()


def dangling_reference_report(spark: SparkSession, root: str) -> DataFrame:
    """Per foreign key: rows, null rows, rows pointing at nothing, and distinct such values."""
    tables = TableSet(spark, root)
    values = _union([tables[t].select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                      F.lit(k).alias("kind"), F.col(c).alias("value"))
                     for t, c, k in FOREIGN_KEYS])
    # count per value first: hot values combine map-side and the join sees each value once
    per_value = values.groupBy("table_name", "column_name", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    # a foreign key of an empty table still gets its row
    none = spark.createDataFrame([(t, c, k, None, 0) for t, c, k in FOREIGN_KEYS], per_value.schema)
    per_value = per_value.unionByName(none)
    targets = target_ids(tables).withColumnRenamed("id", "_target").withColumnRenamed("kind", "_tkind")
    j = per_value.join(targets, (per_value["kind"] == targets["_tkind"]) & (per_value["value"] == targets["_target"]),
                       "left")
    dangling = F.col("value").isNotNull() & F.col("_target").isNull()
    return j.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.sum(F.when(dangling, F.col("n"))), F.lit(0)).cast("bigint").alias("dangling_rows"),
        F.count(F.when(dangling, 1)).cast("bigint").alias("dangling_values"))


REPORTED_TABLES = PROFILE_TABLES + ("change_feed", "feed_cursor")


def duplicate_rows_report(spark: SparkSession, root: str, names=REPORTED_TABLES) -> DataFrame:
    """Per table: rows, distinct rows (nulls equal), distinct and null values of the first column."""
    tables = TableSet(spark, root)
    parts = []
    for name in names:
        df = tables[name]
        first = df.columns[0]
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(grouped.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct(F.col(first)).alias("distinct_first"),
            F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("_n"))), F.lit(0)).alias("null_first"))
            .select(F.lit(name).alias("table_name"), *[F.col(c).cast("bigint") for c in
                    ("total_rows", "distinct_rows", "distinct_first", "null_first")]))
    return _union(parts)


def soft_deleted_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table with an operationType: rows marked deleted (exactly 'delete'), null marks, tags' deleted_at."""
    tables = TableSet(spark, root)
    parts = []
    for name in ("account", "individual_course_or_training", "individual_education", "individual_experience",
                 "tags", "lookups"):
        df = tables[name]
        op = F.col("operationType")
        deleted_at = (F.count(F.when(F.col("deleted_at").isNotNull(), 1)) if name == "tags"
                      else F.lit(None)).cast("bigint")
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("total_rows"),
                            F.count(F.when(op == "delete", 1)).cast("bigint").alias("delete_rows"),
                            F.count(F.when(op.isNull(), 1)).cast("bigint").alias("null_op_rows"),
                            deleted_at.alias("deleted_at_rows"))
                     .select(F.lit(name).alias("table_name"), "*"))
    return _union(parts)


def tag_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per linked tag id: existing accounts carrying it, links, and whether the tag exists or is deleted."""
    tables = TableSet(spark, root)
    links = (tables["user_tag"].where(F.col("tag_id").isNotNull())
             .groupBy("tag_id", "account_id").agg(F.count(F.lit(1)).alias("n")))
    acc = tables["account"].select(F.col("id").alias("_acc")).distinct()
    flagged = links.join(acc, links["account_id"] == acc["_acc"], "left")
    per_tag = flagged.groupBy("tag_id").agg(F.count("_acc").cast("bigint").alias("accounts"),
                                            F.sum("n").cast("bigint").alias("links"))
    tags = bounded_broadcast(tables["tags"].select(F.col("id").alias("_tag"), "deleted_at"))
    return (per_tag.join(tags, per_tag["tag_id"] == tags["_tag"], "left")
            .select("tag_id", "accounts", "links", F.col("_tag").isNotNull().alias("known"),
                    F.when(F.col("_tag").isNotNull(), F.col("deleted_at").isNotNull()).alias("deleted")))


def named_rows(tables) -> DataFrame:
    """``(lookup, id, name)`` of every lookup kind, professions and tags."""
    return _union([
        tables["lookups"].select("lookup", "id", "name"),
        tables["professions"].select(F.lit("professions").alias("lookup"), "id", "name"),
        tables["tags"].select(F.lit("tags").alias("lookup"), "id", "name"),
    ])


def normalized_name(col: F.Column) -> F.Column:
    """Surrounding white space removed, then lower-cased; accents and inner spacing kept."""
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def lookup_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Lookup names that differ only by case or surrounding blanks within one lookup kind."""
    rows = named_rows(TableSet(spark, root)).where(F.col("name").isNotNull())
    per_name = rows.groupBy("lookup", "name").agg(F.collect_set("id").alias("_ids"))
    grouped = (per_name.withColumn("normalized", normalized_name(F.col("name")))
               .groupBy("lookup", "normalized")
               .agg(F.sort_array(F.collect_list("name")).alias("names"),
                    F.size(F.array_distinct(F.flatten(F.collect_list("_ids")))).cast("bigint").alias("ids")))
    return grouped.where(F.size("names") >= 2)


def hidden_child_rows(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with course, education or experience rows but no individual row to show them."""
    tables = TableSet(spark, root)
    counts = _union([tables[t].where(F.col("accountId").isNotNull())
                     .select(F.col("accountId").alias("account_id"), F.lit(name).alias("kind"))
                     for t, name in (("individual_course_or_training", "courses"),
                                     ("individual_education", "educations"),
                                     ("individual_experience", "experiences"))])
    per = (counts.groupBy("account_id").agg(
        *[F.count(F.when(F.col("kind") == k, 1)).cast("bigint").alias(k) for k in ("courses", "educations", "experiences")]))
    ind = tables["individual"].select(F.col("accountId").alias("_ind"))
    acc = tables["account"].select(F.col("id").alias("_acc"))
    return (per.join(ind, per["account_id"] == ind["_ind"], "left_anti")
            .join(acc, F.col("account_id") == acc["_acc"], "left_semi"))


# Which column points at each lookup kind: (kind, table, column).
LOOKUP_REFERENCES = (
    ("courses", "individual_course_or_training", "courseId"),
    ("degrees", "individual_education", "degreeId"),
    ("universities", "individual_education", "universityId"),
    ("companies", "individual_experience", "companyId"),
    ("employee_types", "individual_experience", "employmentTypeId"),
    ("positions", "individual_experience", "positionId"),
    ("professions", "individual", "primaryProfessionId"),
    ("tags", "user_tag", "tag_id"),
)


def referenced_lookups(spark: SparkSession, root: str) -> DataFrame:
    """The lookup, profession and tag rows that some child, link or person row points at."""
    tables = TableSet(spark, root)
    refs = _union([tables[t].select(F.lit(k).alias("_kind"), F.col(c).alias("_ref"))
                   for k, t, c in LOOKUP_REFERENCES]).where(F.col("_ref").isNotNull()).distinct()
    rows = named_rows(tables)
    return (rows.join(refs, (rows["lookup"] == refs["_kind"]) & (rows["id"] == refs["_ref"]), "left_semi")
            .select("lookup", "id", "name").distinct())


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TARGETS_SQL = """targets AS (
  SELECT DISTINCT kind, id FROM (
    SELECT 'account' AS kind, id FROM account UNION ALL
    SELECT 'professions', id FROM professions UNION ALL
    SELECT 'tags', id FROM tags UNION ALL
    SELECT lookup, id FROM lookups) WHERE id IS NOT NULL)"""

DANGLING_REFERENCE_REPORT_SQL = "WITH " + _TARGETS_SQL + """,
v AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{k}' AS kind, {c} AS value FROM {t}"
    for t, c, k in FOREIGN_KEYS) + """)
SELECT table_name, column_name, count(*) AS total_rows, count(*) FILTER (WHERE value IS NULL) AS null_rows,
       count(*) FILTER (WHERE value IS NOT NULL AND t.id IS NULL) AS dangling_rows,
       count(DISTINCT value) FILTER (WHERE value IS NOT NULL AND t.id IS NULL) AS dangling_values
FROM v LEFT JOIN targets t ON t.kind = v.kind AND t.id = v.value
GROUP BY table_name, column_name"""

SOFT_DELETED_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE operationType = 'delete') AS delete_rows,
       count(*) FILTER (WHERE operationType IS NULL) AS null_op_rows,
       {"count(*) FILTER (WHERE deleted_at IS NOT NULL)" if t == "tags" else "CAST(NULL AS BIGINT)"} AS deleted_at_rows
FROM {t}""" for t in ("account", "individual_course_or_training", "individual_education", "individual_experience",
                      "tags", "lookups"))

TAG_USAGE_SQL = """SELECT u.tag_id,
       count(DISTINCT u.account_id) FILTER (WHERE u.account_id IN (SELECT id FROM account WHERE id IS NOT NULL))
         AS accounts,
       count(*) AS links,
       max(g.id) IS NOT NULL AS known,
       CASE WHEN max(g.id) IS NOT NULL THEN bool_or(g.deleted_at IS NOT NULL) END AS deleted
FROM user_tag u LEFT JOIN tags g ON g.id = u.tag_id
WHERE u.tag_id IS NOT NULL GROUP BY u.tag_id"""

HIDDEN_CHILD_ROWS_SQL = """WITH c AS (
  SELECT accountId, 'courses' AS kind FROM individual_course_or_training UNION ALL
  SELECT accountId, 'educations' FROM individual_education UNION ALL
  SELECT accountId, 'experiences' FROM individual_experience)
SELECT accountId AS account_id, count(*) FILTER (WHERE kind = 'courses') AS courses,
       count(*) FILTER (WHERE kind = 'educations') AS educations,
       count(*) FILTER (WHERE kind = 'experiences') AS experiences
FROM c
WHERE accountId IN (SELECT id FROM account)
  AND accountId NOT IN (SELECT accountId FROM individual WHERE accountId IS NOT NULL)
GROUP BY accountId"""

REFERENCED_LOOKUPS_SQL = """WITH named AS (
  SELECT lookup, id, name FROM lookups UNION ALL
  SELECT 'professions', id, name FROM professions UNION ALL
  SELECT 'tags', id, name FROM tags),
refs AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{k}' AS kind, {c} AS ref FROM {t}" for k, t, c in LOOKUP_REFERENCES) + """)
SELECT DISTINCT n.lookup, n.id, n.name FROM named n
WHERE EXISTS (SELECT 1 FROM refs WHERE refs.kind = n.lookup AND refs.ref = n.id)"""

LOOKUP_NAME_VARIANTS_SQL = """WITH named AS (
  SELECT lookup, id, name FROM lookups UNION ALL
  SELECT 'professions', id, name FROM professions UNION ALL
  SELECT 'tags', id, name FROM tags),
n AS (SELECT lookup, id, name, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS normalized
      FROM named WHERE name IS NOT NULL)
SELECT lookup, normalized, list_sort(list(DISTINCT name)) AS names, count(DISTINCT id) AS ids
FROM n GROUP BY lookup, normalized HAVING count(DISTINCT name) >= 2"""


def _duplicate_sql(name: str, first: str) -> str:
    return f"""SELECT '{name}' AS table_name, sum(n) AS total_rows, count(*) AS distinct_rows,
       count(DISTINCT "{first}") AS distinct_first, coalesce(sum(n) FILTER (WHERE "{first}" IS NULL), 0) AS null_first
FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL)"""


_FIRST_COLUMNS = {"account": "id", "account_type": "accountId", "individual": "accountId",
                  "individual_course_or_training": "id", "individual_education": "id",
                  "individual_experience": "id", "user_tag": "account_id", "professions": "id", "tags": "id",
                  "lookups": "id", "change_feed": "source", "feed_cursor": "batch_id"}
DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(_duplicate_sql(t, _FIRST_COLUMNS[t]) for t in REPORTED_TABLES)
