"""Flat left-joined rows of each profile branch, before nesting.

These keep every row with its multiplicity (duplicates on any side multiply), which is what a
reader needs to see fan-out and orphans; the nested profile is built from distinct structs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.broadcast import bounded_broadcast
from nestflow.sources.tables import TableSet


def _lookup(tables, kind: str, alias: str, columns=("name", "status", "operationType")) -> DataFrame:
    lk = tables.lookup(kind)
    return bounded_broadcast(lk.select(F.col("id").alias(f"{alias}_id"),
                                       *[F.col(c).alias(f"{alias}_{c}") for c in columns]))


def _accounts_with_individual(tables) -> DataFrame:
    a = tables["account"].select(F.col("id").alias("account_id"))
    i = tables["individual"].select(F.col("accountId").alias("_ind"))
    return a.join(i, a["account_id"] == i["_ind"], "left")


def join_account_info_frame(tables) -> DataFrame:
    a = tables["account"].select(F.col("id").alias("account_id"), "status", "operationType")
    t = tables["account_type"].select(F.col("accountId").alias("_t_acc"), "type")
    i = tables["individual"].select(F.col("accountId").alias("_i_acc"), "firstName", "lastName", "primaryProfessionId")
    p = bounded_broadcast(tables["professions"].select(F.col("id").alias("_p_id"), F.col("name").alias("professionName")))
    return (a.join(t, a["account_id"] == t["_t_acc"], "left")
            .join(i, a["account_id"] == i["_i_acc"], "left")
            .join(p, F.col("primaryProfessionId") == p["_p_id"], "left")
            .select("account_id", "status", "operationType", "type", "firstName", "lastName",
                    "primaryProfessionId", "professionName"))


def join_account_info(spark: SparkSession, root: str) -> DataFrame:
    """account ⟕ account_type ⟕ individual ⟕ professions, one row per combination."""
    return join_account_info_frame(TableSet(spark, root))


def join_courses(spark: SparkSession, root: str) -> DataFrame:
    """account ⟕ individual ⟕ course rows (through the individual) ⟕ the course lookup."""
    tables = TableSet(spark, root)
    base = _accounts_with_individual(tables)
    c = tables["individual_course_or_training"].select(
        "id", F.col("accountId").alias("_c_acc"), "courseId", "operationType")
    k = _lookup(tables, "courses", "k")
    return (base.join(c, base["_ind"] == c["_c_acc"], "left")
            .join(k, F.col("courseId") == k["k_id"], "left")
            .select("account_id", "id", "courseId", "operationType", F.col("k_name").alias("courseName"),
                    F.col("k_status").alias("courseStatus"), F.col("k_operationType").alias("course_OperationType")))


def join_education(spark: SparkSession, root: str) -> DataFrame:
    """account ⟕ individual ⟕ education rows ⟕ degree and university lookups."""
    tables = TableSet(spark, root)
    base = _accounts_with_individual(tables)
    e = tables["individual_education"].select(
        "id", F.col("accountId").alias("_e_acc"), "degreeId", "universityId", "operationType")
    d = _lookup(tables, "degrees", "d", ("name", "status"))
    u = _lookup(tables, "universities", "u", ("name", "status"))
    return (base.join(e, base["_ind"] == e["_e_acc"], "left")
            .join(d, F.col("degreeId") == d["d_id"], "left")
            .join(u, F.col("universityId") == u["u_id"], "left")
            .select("account_id", "id", "degreeId", "universityId", "operationType",
                    F.col("d_name").alias("degreeName"), F.col("d_status").alias("degreeStatus"),
                    F.col("u_name").alias("universityName"), F.col("u_status").alias("universityStatus")))


def join_experience(spark: SparkSession, root: str) -> DataFrame:
    """account ⟕ individual ⟕ experience rows ⟕ company, employment type and position lookups."""
    tables = TableSet(spark, root)
    base = _accounts_with_individual(tables)
    x = tables["individual_experience"].select(
        "id", F.col("accountId").alias("_x_acc"), "companyId", "employmentTypeId", "positionId", "operationType")
    c = _lookup(tables, "companies", "c", ("name",))
    e = _lookup(tables, "employee_types", "e", ("name",))
    p = _lookup(tables, "positions", "p", ("name",))
    return (base.join(x, base["_ind"] == x["_x_acc"], "left")
            .join(c, F.col("companyId") == c["c_id"], "left")
            .join(e, F.col("employmentTypeId") == e["e_id"], "left")
            .join(p, F.col("positionId") == p["p_id"], "left")
            .select("account_id", "id", "companyId", "employmentTypeId", "positionId", "operationType",
                    F.col("c_name").alias("companyName"), F.col("e_name").alias("employeeTypeName"),
                    F.col("p_name").alias("positionName")))


def join_tags(spark: SparkSession, root: str) -> DataFrame:
    """account ⟕ user_tag ⟕ tags: one row per link, or one row of nulls for an account without links."""
    tables = TableSet(spark, root)
    a = tables["account"].select(F.col("id").alias("account_id"))
    u = tables["user_tag"].select(F.col("account_id").alias("_u_acc"), "tag_id")
    g = bounded_broadcast(tables["tags"].select(F.col("id").alias("_g_id"), F.col("name").alias("tagName"),
                                                "deleted_at", F.col("operationType").alias("tag_operationType")))
    return (a.join(u, a["account_id"] == u["_u_acc"], "left")
            .join(g, F.col("tag_id") == g["_g_id"], "left")
            .select("account_id", "tag_id", "tagName", "deleted_at", "tag_operationType"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

JOIN_ACCOUNT_INFO_SQL = """SELECT a.id AS account_id, a.status, a.operationType, t.type, i.firstName, i.lastName,
       i.primaryProfessionId, p.name AS professionName
FROM account a LEFT JOIN account_type t ON t.accountId = a.id LEFT JOIN individual i ON i.accountId = a.id
LEFT JOIN professions p ON p.id = i.primaryProfessionId"""

JOIN_COURSES_SQL = """SELECT a.id AS account_id, c.id, c.courseId, c.operationType, k.name AS courseName,
       k.status AS courseStatus, k.operationType AS course_OperationType
FROM account a LEFT JOIN individual i ON i.accountId = a.id
LEFT JOIN individual_course_or_training c ON c.accountId = i.accountId
LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'courses') k ON k.id = c.courseId"""

JOIN_EDUCATION_SQL = """SELECT a.id AS account_id, e.id, e.degreeId, e.universityId, e.operationType,
       d.name AS degreeName, d.status AS degreeStatus, u.name AS universityName, u.status AS universityStatus
FROM account a LEFT JOIN individual i ON i.accountId = a.id
LEFT JOIN individual_education e ON e.accountId = i.accountId
LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'degrees') d ON d.id = e.degreeId
LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'universities') u ON u.id = e.universityId"""

JOIN_EXPERIENCE_SQL = """SELECT a.id AS account_id, x.id, x.companyId, x.employmentTypeId, x.positionId, x.operationType,
       c.name AS companyName, e.name AS employeeTypeName, p.name AS positionName
FROM account a LEFT JOIN individual i ON i.accountId = a.id
LEFT JOIN individual_experience x ON x.accountId = i.accountId
LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'companies') c ON c.id = x.companyId
LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'employee_types') e ON e.id = x.employmentTypeId
LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'positions') p ON p.id = x.positionId"""

JOIN_TAGS_SQL = """SELECT a.id AS account_id, u.tag_id, g.name AS tagName, g.deleted_at, g.operationType AS tag_operationType
FROM account a LEFT JOIN user_tag u ON u.account_id = a.id LEFT JOIN tags g ON g.id = u.tag_id"""
