"""The account profile document and the reports computed over it."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.config import BROADCAST_MAX_ROWS, LOOKUP_KINDS
from nestflow.functions.broadcast import row_counts
from nestflow.functions.messages import json_value, utf8_length
from nestflow.operators.nest import assemble, branch_rows
from nestflow.spec import DIMENSION_TABLES, PROFILE, Document
from nestflow.sources.tables import TableSet


def small_dimensions(tables, names=DIMENSION_TABLES, max_rows: int = BROADCAST_MAX_ROWS) -> frozenset:
    """The lookup tables small enough to broadcast, measured in one Spark job."""
    counts = row_counts({n: tables[n] for n in names})
    small = {n for n, c in counts.items() if c <= max_rows}
    if "lookups" in small:
        small |= set(LOOKUP_KINDS)
    return frozenset(small)


def branch(name: str, document: Document = PROFILE):
    return next(b for b in document.branches if b.name == name)


def build_profiles(tables, keys: DataFrame | None = None, document: Document = PROFILE,
                   broadcast: frozenset | None = None, empty_as_null_struct: bool = True) -> DataFrame:
    """One profile row per root key (restricted to ``keys.account_id`` when given).

    ``keys`` must be distinct and non-null; every table is semi-joined to them before any join or
    aggregation, so a refresh reads only the requested accounts' rows.
    """
    if broadcast is None:
        broadcast = small_dimensions(tables)
    return assemble(tables, document, document.branches, keys, broadcast, empty_as_null_struct)


def messages_of(profiles: DataFrame, document: Document = PROFILE) -> DataFrame:
    """``(key, value)``: the root key and a JSON object of the document's arrays in order."""
    arrays = [F.col(b.name) for b in document.branches]
    return profiles.select(F.col(document.key_name).cast("string").alias("key"),
                           json_value(F.struct(*arrays)).alias("value"))


def profile_messages(tables, keys: DataFrame | None = None, broadcast=None) -> DataFrame:
    return messages_of(build_profiles(tables, keys, broadcast=broadcast))


# ---------------------------------------------------------------- single-branch documents

def nest_single(tables, name: str, keys: DataFrame | None = None) -> DataFrame:
    """One row per account with just one branch of the profile."""
    b = branch(name)
    return assemble(tables, PROFILE, (b,), keys, small_dimensions(tables))


def nest_account_info(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the distinct root facts: status, names, account type and primary profession."""
    return nest_single(TableSet(spark, root), "account_info")


def nest_tags(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the distinct tags it carries (soft-deleted ones included)."""
    return nest_single(TableSet(spark, root), "tags")


def nest_courses(spark: SparkSession, root: str) -> DataFrame:
    """Per account, its distinct courses, shown only through the account's individual row."""
    return nest_single(TableSet(spark, root), "individual_course_or_training")


def nest_education(spark: SparkSession, root: str) -> DataFrame:
    """Per account, its distinct education entries with degree and university lookups."""
    return nest_single(TableSet(spark, root), "individual_education")


def nest_experience(spark: SparkSession, root: str) -> DataFrame:
    """Per account, its distinct jobs with company, employment type and position lookups."""
    return nest_single(TableSet(spark, root), "individual_experience")


def profile_denormalize(spark: SparkSession, root: str) -> DataFrame:
    """The complete nested profile of every account."""
    return build_profiles(TableSet(spark, root))


# ---------------------------------------------------------------- reports over the documents

def _real_elements(column: str, fields) -> F.Column:
    """How many elements of an array of structs have at least one non-null field."""
    def real(x):
        cond = None
        for f in fields:
            c = x[f].isNotNull()
            cond = c if cond is None else (cond | c)
        return cond
    return F.size(F.filter(F.col(column), real)).cast("bigint")


def element_counts(profiles: DataFrame) -> DataFrame:
    names = {"account_info": "account_info", "tags": "tags", "individual_course_or_training": "courses",
             "individual_education": "educations", "individual_experience": "experiences"}
    cols = [_real_elements(b.name, [n for n, _ in b.fields]).alias(names[b.name]) for b in PROFILE.branches]
    out = profiles.select("account_id", *cols)
    return out.withColumn("total", sum((F.col(n) for n in names.values()), F.lit(0)).cast("bigint"))


def profile_element_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per account, the number of real (not all-null) elements in each profile array and in total."""
    return element_counts(build_profiles(TableSet(spark, root)))


def sized_messages(profiles: DataFrame) -> DataFrame:
    elements = sum((F.size(F.col(b.name)) for b in PROFILE.branches), F.lit(0)).cast("bigint")
    msgs = profiles.select(F.col("account_id").alias("key"),
                           json_value(F.struct(*[F.col(b.name) for b in PROFILE.branches])).alias("value"),
                           elements.alias("elements"))
    return msgs.select("key", utf8_length(F.col("value")).cast("bigint").alias("value_bytes"), "elements")


def profile_message_size_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Per message, its bytes, those of each array in it, and the name of the longest array (the first if tied)."""
    names = {"account_info": "account_info", "tags": "tags", "individual_course_or_training": "courses",
             "individual_education": "educations", "individual_experience": "experiences"}
    order = [b.name for b in PROFILE.branches]
    around = {name: len(f'{{"{name}":}}') for name in order}
    sizes = [(utf8_length(json_value(F.struct(F.col(name)))) - around[name]).cast("bigint").alias(names[name]) for name in order]
    whole = utf8_length(json_value(F.struct(*map(F.col, order)))).cast("bigint")
    sized = build_profiles(TableSet(spark, root)).select(F.col("account_id").alias("key"), whole.alias("message_bytes"), *sizes)
    longest = F.greatest(*(names[name] for name in order))
    largest = F.coalesce(*(F.when(F.col(names[name]) == longest, F.lit(name)) for name in order))
    return sized.withColumn("largest", largest)


def largest_messages(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` largest profile messages by UTF-8 size; ties by key. A top-k, not a sample."""
    sized = sized_messages(build_profiles(TableSet(spark, root)))
    # orderBy + limit plans as a per-partition top-k merged once, never a global sort
    best = sized.orderBy(F.col("value_bytes").desc(), F.col("key").asc()).limit(top)
    w = Window.orderBy(F.col("value_bytes").desc(), F.col("key").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "key", "value_bytes", "elements")


def approx_message_size_quantiles(spark: SparkSession, root: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50/p90/p99 of message sizes from a mergeable sketch, plus the exact maximum and count."""
    sized = sized_messages(build_profiles(TableSet(spark, root)))
    q = F.percentile_approx("value_bytes", [0.5, 0.9, 0.99], accuracy)
    return (sized.agg(q.alias("q"), F.max("value_bytes").alias("max_bytes"), F.count(F.lit(1)).alias("messages"))
            .select(F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p90"),
                    F.col("q")[2].cast("double").alias("p99"), F.col("max_bytes").cast("bigint"),
                    F.col("messages").cast("bigint")))


# Where each lookup kind's id shows in the document: (branch, field reference, lookup kind).
LOOKUP_FIELDS = (
    ("individual_course_or_training", "base.courseId", "courses"),
    ("individual_education", "base.degreeId", "degrees"),
    ("individual_education", "base.universityId", "universities"),
    ("individual_experience", "base.companyId", "companies"),
    ("individual_experience", "base.employmentTypeId", "employee_types"),
    ("individual_experience", "base.positionId", "positions"),
    ("tags", "g.id", "tags"),
)


def shown_lookup_ids(tables, broadcast, keys: DataFrame | None = None) -> DataFrame:
    """Distinct ``(lookup, id, account_id)``: which lookup ids each account's document shows.

    Each branch is read once for all of its ids, and only with the attachments that decide which ids show.
    """
    # owners of branch rows are only shown when the account exists
    accounts = tables["account"].select(F.col("id").alias("account_id"))
    parts = []
    for name in dict.fromkeys(name for name, _, _ in LOOKUP_FIELDS):
        fields = [(ref.split("."), kind) for own, ref, kind in LOOKUP_FIELDS if own == name]
        b, shown = branch(name), {alias for (alias, _), _ in fields}
        columns = {b.owner_key, *(column for (alias, column), _ in fields if alias == "base")}
        attach = tuple(replace(a, columns=(a.key,)) for a in b.attach if a.alias in shown)
        columns |= {a.ref.split(".")[1] for a in attach}
        rows = branch_rows(tables, replace(b, columns=tuple(sorted(columns)), attach=attach), keys, broadcast)
        ids = F.array(*(F.struct(F.lit(kind).alias("lookup"), F.col("__".join(ref)).alias("id")) for ref, kind in fields))
        parts.append(rows.withColumnRenamed(f"base__{b.owner_key}", "account_id").join(accounts, "account_id", "left_semi")
                     .select(F.inline(ids), "account_id").where(F.col("id").isNotNull()))
    return reduce(DataFrame.unionByName, parts).distinct()


def lookup_reverse_index(spark: SparkSession, root: str) -> DataFrame:
    """Per lookup id shown in profiles, the number of account documents showing it."""
    tables = TableSet(spark, root)
    shown = shown_lookup_ids(tables, small_dimensions(tables))
    return shown.groupBy("lookup", "id").agg(F.count(F.lit(1)).cast("bigint").alias("accounts"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
#
# The reference SQL builds each message as text: an element is a JSON object of its non-null
# fields, elements are the distinct field tuples of a branch in ascending field order with nulls
# first, and an absent branch is [{}].

_BRANCH_SQL = {
    "account_info": """SELECT DISTINCT a.id AS owner, a.id AS f1, a.status AS f2, i.firstName AS f3, i.lastName AS f4,
         t.type AS f5, p.name AS f6, a.operationType AS f7
  FROM account a LEFT JOIN account_type t ON t.accountId = a.id LEFT JOIN individual i ON i.accountId = a.id
  LEFT JOIN professions p ON p.id = i.primaryProfessionId""",
    "tags": """SELECT DISTINCT u.account_id AS owner, g.id AS f1, g.name AS f2, g.deleted_at AS f3, g.operationType AS f4
  FROM user_tag u LEFT JOIN tags g ON g.id = u.tag_id WHERE u.account_id IS NOT NULL""",
    "individual_course_or_training": """SELECT DISTINCT c.accountId AS owner, c.id AS f1, c.accountId AS f2, c.courseId AS f3,
         k.name AS f4, k.status AS f5, k.operationType AS f6, c.operationType AS f7
  FROM individual_course_or_training c
  LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'courses') k ON k.id = c.courseId
  WHERE c.accountId IN (SELECT accountId FROM individual)""",
    "individual_education": """SELECT DISTINCT e.accountId AS owner, e.id AS f1, e.accountId AS f2, e.degreeId AS f3,
         d.name AS f4, d.status AS f5, d.operationType AS f6, e.universityId AS f7, u.name AS f8, u.status AS f9,
         u.operationType AS f10, e.operationType AS f11
  FROM individual_education e
  LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'degrees') d ON d.id = e.degreeId
  LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'universities') u ON u.id = e.universityId
  WHERE e.accountId IN (SELECT accountId FROM individual)""",
    "individual_experience": """SELECT DISTINCT x.accountId AS owner, x.id AS f1, x.accountId AS f2, x.companyId AS f3,
         c.name AS f4, c.status AS f5, c.operationType AS f6, x.employmentTypeId AS f7, e.name AS f8, e.status AS f9,
         e.operationType AS f10, x.positionId AS f11, p.name AS f12, p.status AS f13, p.operationType AS f14,
         x.operationType AS f15
  FROM individual_experience x
  LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'companies') c ON c.id = x.companyId
  LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'employee_types') e ON e.id = x.employmentTypeId
  LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'positions') p ON p.id = x.positionId
  WHERE x.accountId IN (SELECT accountId FROM individual)""",
}


def _json_member(name: str, col: str, timestamp: bool) -> str:
    if timestamp:
        value = f"""'"' || strftime({col} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z"'"""
    else:
        value = f"to_json({col})"
    return f"""CASE WHEN {col} IS NOT NULL THEN '"{name}":' || {value} END"""


def _branch_array_sql(b) -> str:
    n = len(b.fields)
    members = ", ".join(_json_member(name, f"f{i + 1}", b.name == "tags" and name == "deleted_at")
                        for i, (name, _) in enumerate(b.fields))
    order = ", ".join(f"f{i + 1} NULLS FIRST" for i in range(n))
    return f"""b_{b.name} AS (
  SELECT owner, '[' || string_agg('{{' || concat_ws(',', {members}) || '}}', ',' ORDER BY {order}) || ']' AS arr,
         count(*) AS elements,
         count(*) FILTER (WHERE NOT ({' AND '.join(f'f{i + 1} IS NULL' for i in range(n))})) AS real_elements
  FROM ({_BRANCH_SQL[b.name]}) GROUP BY owner)"""


PROFILE_BRANCHES_SQL = ",\n".join(_branch_array_sql(b) for b in PROFILE.branches)

# One message per account: key and value, plus element figures used by the size reports.
PROFILE_MESSAGES_CTE = PROFILE_BRANCHES_SQL + """,
msgs AS (
  SELECT a.id AS key,
         '{' || """ + " || ',' || ".join(
    f"""'"{b.name}":' || coalesce(b_{b.name}.arr, '[{{}}]')""" for b in PROFILE.branches) + """ || '}' AS value,
         """ + " + ".join(f"coalesce(b_{b.name}.elements, 1)" for b in PROFILE.branches) + """ AS elements,
         """ + ", ".join(f"coalesce(b_{b.name}.real_elements, 0) AS real_{b.name}" for b in PROFILE.branches) + """
  FROM account a """ + " ".join(f"LEFT JOIN b_{b.name} ON b_{b.name}.owner = a.id" for b in PROFILE.branches) + """
  WHERE a.id IS NOT NULL)"""

FULL_PROFILE_BACKFILL_SQL = "WITH " + PROFILE_MESSAGES_CTE + "\nSELECT key, value FROM msgs"

PROFILE_ELEMENT_COUNTS_SQL = "WITH " + PROFILE_MESSAGES_CTE + """
SELECT key AS account_id, real_account_info AS account_info, real_tags AS tags,
       real_individual_course_or_training AS courses, real_individual_education AS educations,
       real_individual_experience AS experiences,
       real_account_info + real_tags + real_individual_course_or_training + real_individual_education
         + real_individual_experience AS total
FROM msgs"""

LARGEST_MESSAGES_SQL = "WITH " + PROFILE_MESSAGES_CTE + """,
sized AS (SELECT key, strlen(value) AS value_bytes, elements FROM msgs)
SELECT CAST(row_number() OVER (ORDER BY value_bytes DESC, key) AS INTEGER) AS rank, key, value_bytes, elements
FROM sized ORDER BY value_bytes DESC, key LIMIT 20"""

LOOKUP_REVERSE_INDEX_SQL = "WITH " + ", ".join(
    f"r_{b} AS ({_BRANCH_SQL[b]})" for b in ("tags", "individual_course_or_training", "individual_education",
                                           "individual_experience")) + """,
shown AS (
  SELECT 'courses' AS lookup, f3 AS id, owner FROM r_individual_course_or_training UNION ALL
  SELECT 'degrees', f3, owner FROM r_individual_education UNION ALL
  SELECT 'universities', f7, owner FROM r_individual_education UNION ALL
  SELECT 'companies', f3, owner FROM r_individual_experience UNION ALL
  SELECT 'employee_types', f7, owner FROM r_individual_experience UNION ALL
  SELECT 'positions', f11, owner FROM r_individual_experience UNION ALL
  SELECT 'tags', f1, owner FROM r_tags)
SELECT lookup, id, count(DISTINCT owner) AS accounts FROM shown
WHERE id IS NOT NULL AND owner IN (SELECT id FROM account)
GROUP BY lookup, id"""


def struct_project(spark: SparkSession, root: str) -> DataFrame:
    """Each flat account-info row packed into the profile's element struct (before nesting)."""
    from nestflow.operators.nest import branch_rows
    tables = TableSet(spark, root)
    b = branch("account_info")
    rows = branch_rows(tables, b, None, small_dimensions(tables))
    fields = [F.col(ref.replace(".", "__")).alias(name) for name, ref in b.fields]
    return rows.select(F.col("base__id").alias("account_id"), F.struct(*fields).alias("account_info"))


def json_encode(spark: SparkSession, root: str) -> DataFrame:
    """Every account's nested profile serialised to compact JSON, without publishing it."""
    return profile_messages(TableSet(spark, root))
