"""The nest-first document plan equals the flat plan that joins every table, then groups.

Random small tables with nulls, copies, orphans and dangling lookups are built by hypothesis;
the flat plan is written independently as one DuckDB query over all tables.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nestflow.plans.profile import build_profiles, messages_of
from nestflow.sources.tables import TableSet
from nestflow.spec import PROFILE
from tests.helpers import duck, write_tables

ACC = ["a1", "a2", "a3", "a4"]
ids = st.sampled_from(ACC + ["zz", None])
small = st.sampled_from(["x", "y", "X ", None])
ops = st.sampled_from(["insert", "update", "delete", None])
lk = st.sampled_from(["k1", "k2", "k3", None])
when = st.sampled_from([None, dt.datetime(2024, 1, 1, 1, 2, 3, 456789, tzinfo=dt.timezone.utc)])

LOOKUPS = [("k1", kind, "one", "active", "insert") for kind in
           ("courses", "degrees", "universities", "companies", "employee_types", "positions")] + [
    ("k2", "courses", "two", None, "update"), ("k2", "courses", "two", None, "update")]

tables = st.fixed_dictionaries({
    "account": st.lists(st.tuples(st.sampled_from(ACC), small, ops), max_size=4, unique_by=lambda r: r[0]),
    "account_type": st.lists(st.tuples(st.sampled_from(ACC + ["zz"]), small), max_size=5),
    "individual": st.lists(st.tuples(st.sampled_from(ACC + ["zz"]), small, small, lk), max_size=5),
    "individual_course_or_training": st.lists(st.tuples(st.sampled_from(["c1", "c2"]), ids, lk, ops), max_size=5),
    "individual_education": st.lists(st.tuples(st.sampled_from(["e1", "e2"]), ids, lk, lk, ops), max_size=5),
    "individual_experience": st.lists(st.tuples(st.sampled_from(["x1", "x2"]), ids, lk, lk, lk, ops), max_size=5),
    "user_tag": st.lists(st.tuples(ids, lk), max_size=6),
    "tags": st.lists(st.tuples(st.sampled_from(["k1", "k2"]), small, when, ops), max_size=2, unique_by=lambda r: r[0]),
    "professions": st.lists(st.tuples(st.sampled_from(["k1", "k3"]), small), max_size=2, unique_by=lambda r: r[0]),
})

# The flat plan: every table joined at once, as one row per combination, before any grouping.
FLAT = """
SELECT a.id AS owner,
  a.id AS account_info_1, a.status AS account_info_2, i.firstName AS account_info_3, i.lastName AS account_info_4,
  t.type AS account_info_5, p.name AS account_info_6, a.operationType AS account_info_7,
  g.id AS tags_1, g.name AS tags_2, g.deleted_at AS tags_3, g.operationType AS tags_4,
  c.id AS individual_course_or_training_1, c.accountId AS individual_course_or_training_2,
  c.courseId AS individual_course_or_training_3, ck.name AS individual_course_or_training_4,
  ck.status AS individual_course_or_training_5, ck.operationType AS individual_course_or_training_6,
  c.operationType AS individual_course_or_training_7,
  e.id AS individual_education_1, e.accountId AS individual_education_2, e.degreeId AS individual_education_3,
  dk.name AS individual_education_4, dk.status AS individual_education_5, dk.operationType AS individual_education_6,
  e.universityId AS individual_education_7, uk.name AS individual_education_8, uk.status AS individual_education_9,
  uk.operationType AS individual_education_10, e.operationType AS individual_education_11,
  x.id AS individual_experience_1, x.accountId AS individual_experience_2, x.companyId AS individual_experience_3,
  xc.name AS individual_experience_4, xc.status AS individual_experience_5, xc.operationType AS individual_experience_6,
  x.employmentTypeId AS individual_experience_7, xe.name AS individual_experience_8,
  xe.status AS individual_experience_9, xe.operationType AS individual_experience_10,
  x.positionId AS individual_experience_11, xp.name AS individual_experience_12, xp.status AS individual_experience_13,
  xp.operationType AS individual_experience_14, x.operationType AS individual_experience_15
FROM account a
LEFT JOIN account_type t ON t.accountId = a.id
LEFT JOIN individual i ON i.accountId = a.id
LEFT JOIN professions p ON p.id = i.primaryProfessionId
LEFT JOIN individual_course_or_training c ON c.accountId = i.accountId
LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'courses') ck ON ck.id = c.courseId
LEFT JOIN individual_education e ON e.accountId = i.accountId
LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'degrees') dk ON dk.id = e.degreeId
LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'universities') uk ON uk.id = e.universityId
LEFT JOIN individual_experience x ON x.accountId = i.accountId
LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'companies') xc ON xc.id = x.companyId
LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'employee_types') xe ON xe.id = x.employmentTypeId
LEFT JOIN (SELECT * FROM lookups WHERE lookup = 'positions') xp ON xp.id = x.positionId
LEFT JOIN user_tag u ON u.account_id = a.id
LEFT JOIN tags g ON g.id = u.tag_id
"""


def flat_messages_sql() -> str:
    parts = []
    for b in PROFILE.branches:
        n = len(b.fields)
        cols = [f"{b.name}_{k + 1}" for k in range(n)]
        members = []
        for (name, _), col in zip(b.fields, cols):
            value = (f"""'"' || strftime({col} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z"'"""
                     if name == "deleted_at" else f"to_json({col})")
            members.append(f"""CASE WHEN {col} IS NOT NULL THEN '"{name}":' || {value} END""")
        order = ", ".join(f"{c} NULLS FIRST" for c in cols)
        parts.append(f"""(SELECT owner, '"{b.name}":[' || string_agg('{{' || concat_ws(',', {', '.join(members)}) || '}}',
                ',' ORDER BY {order}) || ']' AS j
            FROM (SELECT DISTINCT owner, {', '.join(cols)} FROM flat) GROUP BY owner) {b.name}""")
    joins = parts[0] + "".join(f"\nJOIN {p} USING (owner)" for p in parts[1:])
    body = " || ',' || ".join(f"{b.name}.j" for b in PROFILE.branches)
    return f"WITH flat AS ({FLAT})\nSELECT owner, '{{' || {body} || '}}' FROM {joins}"


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(tables)
def test_nest_first_equals_flat_join(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("random"))
    write_tables(spark, folder, {**rows, "lookups": LOOKUPS})
    got = {r.key: r.value for r in messages_of(build_profiles(TableSet(spark, folder))).collect()}
    want = dict(duck(folder).execute(flat_messages_sql()).fetchall())
    assert got == want
