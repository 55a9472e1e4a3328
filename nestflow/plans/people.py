"""Accounts that probably belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators.components import connected_components
from nestflow.operators.quality import normalized_name
from nestflow.sources.tables import TableSet
from nestflow.sources.written import save


def linked_by_value(rows: DataFrame, member: str, *shared: str) -> DataFrame:
    """Links ``a``, ``b`` that join all members with equal ``shared`` columns, through the smallest of them.

    So a value that a million members share gives a million links, not one for each pair.
    """
    rows = save(rows.select(member, *shared).distinct(), "memberships")
    first = rows.groupBy(*shared).agg(F.min(member).alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return rows.join(first, list(shared)).where(F.col(member) != F.col("a")).select("a", F.col(member).alias("b")).distinct()


def same_people(tables) -> DataFrame:
    """``account_id``, ``group_id`` and ``group_size`` of all accounts that share a name and a company or university.

    Names are compared without case and surrounding white space. Links add up: a group holds everyone who can be reached over
    others. ``group_id`` is the group's smallest account id. Accounts without a partner have no row.
    """
    people = tables["individual"].select(F.col("accountId").alias("account_id"), normalized_name(F.col("firstName")).alias("first"),
                                         normalized_name(F.col("lastName")).alias("last"))
    named = people.where("first <> '' and last <> ''").join(
        tables["account"].select(F.col("id").alias("account_id")), "account_id", "left_semi").distinct()
    places = [tables[table].where(F.col(column).isNotNull()).select(
        F.col("accountId").alias("account_id"), F.lit(column).alias("kind"), F.col(column).alias("place"))
        for table, column in (("individual_experience", "companyId"), ("individual_education", "universityId"))]
    shared = named.join(places[0].unionByName(places[1]).distinct(), "account_id")
    groups = connected_components(linked_by_value(shared, "account_id", "first", "last", "kind", "place"))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("node").alias("account_id"), F.col("component").alias("group_id"), "group_size")


def duplicate_people(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that probably belong to one person, so that a search can show the person once."""
    return same_people(TableSet(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DUPLICATE_PEOPLE_SQL = """WITH RECURSIVE named AS (
  SELECT DISTINCT accountId AS id, lower(regexp_replace(firstName, '^\\s+|\\s+$', '', 'g')) AS f,
         lower(regexp_replace(lastName, '^\\s+|\\s+$', '', 'g')) AS l
  FROM individual WHERE accountId IN (SELECT id FROM account)),
places AS (
  SELECT DISTINCT accountId AS id, 'c' AS kind, companyId AS place FROM individual_experience WHERE companyId IS NOT NULL UNION ALL
  SELECT DISTINCT accountId, 'u', universityId FROM individual_education WHERE universityId IS NOT NULL),
shared AS (SELECT * FROM named JOIN places USING (id) WHERE f <> '' AND l <> ''),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM shared a JOIN shared b USING (f, l, kind, place) WHERE a.id <> b.id),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
groups AS (SELECT a AS account_id, min(b) AS group_id FROM reached GROUP BY a)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""
