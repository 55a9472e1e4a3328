"""Jobs that replay or derive change history for one keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.operators.capture import latest_images, net_changes, state_history
from nestflow.sources.tables import TableSet

EXPERIENCE_IMAGE = ("id", "accountId", "companyId", "employmentTypeId", "positionId", "operationType")
EDUCATION_IMAGE = ("id", "accountId", "degreeId", "universityId", "operationType")


def _feed(spark: SparkSession, root: str, source: str) -> DataFrame:
    return TableSet(spark, root)["change_feed"].where(F.col("source") == F.lit(source))


def snapshot_from_change_log(spark: SparkSession, root: str) -> DataFrame:
    """The latest state of ``individual_experience`` rebuilt from its change log."""
    return latest_images(_feed(spark, root, "individual_experience"), "id", EXPERIENCE_IMAGE)


def snapshot_as_of_version(spark: SparkSession, root: str, version: int = 10) -> DataFrame:
    """Time travel: ``individual_experience`` as of commit ``version``, from its change log."""
    return latest_images(_feed(spark, root, "individual_experience"), "id", EXPERIENCE_IMAGE, as_of=version)


def experience_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state each row of ``individual_experience`` had, and the versions between which it held."""
    return state_history(_feed(spark, root, "individual_experience"), "id", EXPERIENCE_IMAGE)


def net_changes_in_range(spark: SparkSession, root: str, lo: int = 3, hi: int = 5) -> DataFrame:
    """One net change per ``individual_education`` id over commits ``lo``..``hi``."""
    rows = _feed(spark, root, "individual_education").where(F.col("_commit_version").between(lo, hi))
    return net_changes(rows, "id", EDUCATION_IMAGE)


# ---------------------------------------------------------------- reference SQL (DuckDB)

def _latest_images_sql(as_of: str) -> str:
    return f"""WITH r AS (
  SELECT * FROM change_feed
  WHERE source = 'individual_experience' AND id IS NOT NULL AND _change_type <> 'update_preimage' {as_of}),
m AS (SELECT id, max(_commit_version) AS v FROM r GROUP BY id),
top AS (SELECT r.* FROM r JOIN m ON r.id = m.id AND r._commit_version = m.v),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY accountId DESC NULLS LAST, companyId DESC NULLS LAST,
                               employmentTypeId DESC NULLS LAST, positionId DESC NULLS LAST,
                               operationType DESC NULLS LAST) AS rn
  FROM top WHERE id NOT IN (SELECT id FROM top WHERE _change_type = 'delete'))
SELECT id, accountId, companyId, employmentTypeId, positionId, operationType, _commit_version AS last_version
FROM ranked WHERE rn = 1"""


SNAPSHOT_FROM_CHANGE_LOG_SQL = _latest_images_sql("")
SNAPSHOT_AS_OF_VERSION_SQL = _latest_images_sql("AND _commit_version <= 10")

EXPERIENCE_HISTORY_SQL = """WITH r AS (
  SELECT * FROM change_feed
  WHERE source = 'individual_experience' AND id IS NOT NULL AND _change_type <> 'update_preimage'),
ranked AS (
  SELECT *, bool_or(_change_type = 'delete') OVER (PARTITION BY id, _commit_version) AS gone,
         row_number() OVER (PARTITION BY id, _commit_version
                            ORDER BY accountId DESC NULLS LAST, companyId DESC NULLS LAST, employmentTypeId DESC NULLS LAST,
                                     positionId DESC NULLS LAST, operationType DESC NULLS LAST) AS rn
  FROM r),
s AS (
  SELECT id, _commit_version AS v, gone, CASE WHEN NOT gone THEN
         {'a': accountId, 'c': companyId, 'e': employmentTypeId, 'p': positionId, 'o': operationType} END AS image
  FROM ranked WHERE rn = 1),
b AS (SELECT *, lag(image) OVER w IS NOT DISTINCT FROM image AND lag(gone) OVER w IS NOT DISTINCT FROM gone AS same
      FROM s WINDOW w AS (PARTITION BY id ORDER BY v)),
n AS (SELECT *, lead(v) OVER (PARTITION BY id ORDER BY v) AS valid_to FROM b WHERE NOT same)
SELECT id, image.a AS accountId, image.c AS companyId, image.e AS employmentTypeId, image.p AS positionId,
       image.o AS operationType, v AS valid_from, valid_to
FROM n WHERE NOT gone"""

NET_CHANGES_IN_RANGE_SQL = """WITH r AS (
  SELECT * FROM change_feed
  WHERE source = 'individual_education' AND id IS NOT NULL AND _commit_version BETWEEN 3 AND 5),
k AS (
  SELECT id, _commit_version,
         CASE WHEN bool_or(_change_type = 'delete') THEN 'delete'
              WHEN bool_or(_change_type IN ('update_preimage', 'update_postimage')) THEN 'update'
              ELSE 'insert' END AS kind
  FROM r GROUP BY id, _commit_version),
fl AS (SELECT id, arg_min(kind, _commit_version) AS first_kind, arg_max(kind, _commit_version) AS last_kind,
              max(_commit_version) AS last_version FROM k GROUP BY id),
img AS (
  SELECT r.id, r.accountId, r.degreeId, r.universityId, r.operationType,
         row_number() OVER (PARTITION BY r.id ORDER BY r.accountId DESC NULLS LAST, r.degreeId DESC NULLS LAST,
                            r.universityId DESC NULLS LAST, r.operationType DESC NULLS LAST) AS rn
  FROM r JOIN fl ON r.id = fl.id AND r._commit_version = fl.last_version
  WHERE (fl.last_kind = 'delete' AND r._change_type = 'delete')
     OR (fl.last_kind = 'update' AND r._change_type = 'update_postimage')
     OR (fl.last_kind = 'insert' AND r._change_type = 'insert'))
SELECT fl.id,
       CASE WHEN fl.first_kind = 'insert' THEN 'insert' WHEN fl.last_kind = 'delete' THEN 'delete' ELSE 'update' END
         AS net_change,
       img.accountId, img.degreeId, img.universityId, img.operationType, fl.last_version
FROM fl LEFT JOIN img ON img.id = fl.id AND img.rn = 1
WHERE NOT (fl.first_kind = 'insert' AND fl.last_kind = 'delete')"""
