"""History tables, groups of accounts, store repairs, topic consumers and change recording.

Accounts, names, change rows and bucket paths are made up for the tests; nothing is contacted.
"""

import os
import random

import pytest
from pyspark.sql import functions as F

from nestflow.operators.capture import latest_images
from nestflow.plans import changes, history, people
from nestflow.sources.change_log import record_delta_changes
from nestflow.sources.tables import TableSet
from tests.helpers import bag, duck, write_tables
from tests.test_delivery import ACCOUNTS, job_over


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(history.experience_history, history.EXPERIENCE_HISTORY_SQL),
                                      (people.duplicate_people, people.DUPLICATE_PEOPLE_SQL)], ids=["history", "people"])
def test_matches_reference_sql(spark, data_dir, job, sql, folder):
    root = f"{data_dir}/{folder}"
    assert bag(job(spark, root).collect()) == bag(duck(root).execute(sql).fetchall())


def test_history_gives_the_snapshot_of_every_version(spark, data_dir):
    root = f"{data_dir}/odd"
    log = TableSet(spark, root)["change_feed"].where("source = 'individual_experience'")
    states = history.experience_history(spark, root).cache()
    for version in (1, 7, 20):
        held = states.where((F.col("valid_from") <= version) & (F.col("valid_to").isNull() | (F.col("valid_to") > version)))
        snapshot = latest_images(log, "id", history.EXPERIENCE_IMAGE, as_of=version)
        assert bag(held.drop("valid_from", "valid_to").collect()) == bag(snapshot.drop("last_version").collect())


def test_groups_of_people_follow_long_chains_and_common_names(spark, scratch):
    rng, n = random.Random(3), 400
    ids = [f"a{i:03}" for i in range(n)]
    # A chain of 60 over shared companies, then a name that 200 accounts have, some of them at one company.
    names = [("Ann", "Lee")] * 60 + [(rng.choice(["Bo ", "bo", "BO"]), "Ray")] * 200 + [("Cy", rng.choice(["", None, "Fox"])) for _ in range(n - 260)]
    jobs = [(ids[i], f"c{j}") for i in range(60) for j in (i, i + 1)] + [(i, f"d{rng.randrange(80)}") for i in ids[60:]]
    studies = [(i, f"u{rng.randrange(300)}") for i in ids[60:]]
    write_tables(spark, scratch, {
        "account": [(i, "active", "insert") for i in ids[:-5]],
        "individual": [(i, *name, None) for i, name in zip(ids, names)] * 2,
        "individual_experience": [(f"e{k}", i, c, None, None, "insert") for k, (i, c) in enumerate(jobs)],
        "individual_education": [(f"s{k}", i, None, u, "insert") for k, (i, u) in enumerate(studies)]})

    parent = {i: i for i in ids[:-5]}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    first = {}
    name_of = {i: tuple((part or "").strip().lower() for part in name) for i, name in zip(ids, names)}
    for i, place in jobs + studies:
        if i in parent and all(name_of[i]):
            a, b = sorted((root(i), root(first.setdefault((name_of[i], place), i))))
            parent[b] = a
    groups = {}
    for i in parent:
        groups.setdefault(root(i), []).append(i)
    want = {(i, g, len(own)) for g, own in groups.items() if len(own) > 1 for i in own}
    assert max(size for _, _, size in want) >= 60
    found = [tuple(r) for r in people.duplicate_people(spark, scratch).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def messages(spark, values):
    return spark.createDataFrame(list(values.items()), "key string, value string")


@pytest.mark.parametrize("catch_up", [False, True])
def test_an_unreadable_feed_is_noted_even_if_nothing_else_is_due(spark, scratch, catch_up):
    write_tables(spark, scratch, {"account": ACCOUNTS})
    job = job_over(spark, scratch, sources=("individual",), feed_tables={"individual": f"{scratch}/missing"})
    job.catch_up() if catch_up else job.serve(lambda: False)
    assert [(r.source, r.readable) for r in spark.read.parquet(job.audit_folder).collect()] == [("individual", False)]


class DeltaTables:
    """Stands in for a session with Delta tables; keeps each table's properties."""

    def __init__(self, properties):
        self.properties, self.changed = properties, []

    def sql(self, text):
        path = text.split("`")[1]
        if text.startswith("ALTER TABLE"):
            self.changed.append(text)
            self.properties[path] = {"delta.enableChangeDataFeed": "true"}
        properties = self.properties[path]

        class Detail:
            def first(self):
                return {"properties": properties}
        return Detail()


def test_recording_is_switched_on_where_it_is_off():
    session = DeltaTables({"s3a://b/one": {}, "s3a://b/two": {"delta.enableChangeDataFeed": "true"}, "s3a://b/three": None})
    assert record_delta_changes(session, list(session.properties)) == ["s3a://b/one", "s3a://b/three"]
    assert session.changed[0] == "ALTER TABLE delta.`s3a://b/one` SET TBLPROPERTIES ('delta.enableChangeDataFeed' = 'true')"
    assert record_delta_changes(session, list(session.properties)) == []


def test_without_changed_accounts_lookups_are_empty_and_typed(spark, scratch):
    lookups = [("l1", "companies", "Acme", "active", "insert")]
    write_tables(spark, scratch, {"account": ACCOUNTS, "lookups": lookups, "professions": [("p1", "Nurse")]})
    pruned, full = changes.dimension_prune(spark, scratch), TableSet(spark, scratch)["lookups"]
    assert pruned.count() == 0 and set(pruned.dtypes) <= {*full.dtypes, ("lookup", "string"), ("deleted_at", "timestamp")}
    assert changes.key_scope_filter(spark, scratch).count() == 0
