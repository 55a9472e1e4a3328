"""Where a refresh reads its feeds and sends its messages, and what a stop or a failure leaves behind.

Accounts, change rows, broker addresses and bucket paths are made up for the tests; nothing is contacted.
"""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from nestflow.config import POLLED_SOURCES, new_run_folder
from nestflow.plans import cursors, profile, refresh
from nestflow.sources.outbox import KafkaTopic, Outbox
from nestflow.sources.tables import TableSet, register_tables
from tests.helpers import change_row, land_changes, write_tables

ACCOUNTS = [(f"a{i}", "active", "insert") for i in range(10)]


def job_over(spark, folder, state=None, **options):
    tables = TableSet(spark, folder)
    return refresh.RefreshJob(spark, tables, state or new_run_folder(spark, "job"), tables.path("feed_cursor"), **options)


def commits(n):
    return [change_row("individual", v, accountId=f"a{v}") for v in range(1, n + 1)]


class Sink:
    """Keeps what it is sent; fails at the given batch."""

    def __init__(self, fail_at=None):
        self.sent, self.fail_at = {}, fail_at

    def write(self, messages, batch_id):
        if batch_id == self.fail_at:
            raise ConnectionError("made-up failure of the topic")
        self.sent[batch_id] = sorted(r.key for r in messages.collect())


def test_cursors_are_saved_only_after_the_sink_took_the_messages(spark, scratch):
    write_tables(spark, scratch, {"account": ACCOUNTS, "change_feed": commits(6)})
    job = job_over(spark, scratch, sink=Sink(fail_at=2))
    with pytest.raises(ConnectionError):
        job.run_until_head()
    assert job.cursor_log.read(("individual",)) == ({"individual": 3}, 1)
    job.sink.fail_at = None
    job.run_until_head()
    assert job.sink.sent == {1: ["a1", "a2", "a3"], 2: ["a4", "a5", "a6"]}


def test_a_cycle_publishes_to_a_kafka_topic(spark, scratch, monkeypatch):
    from nestflow.sources import outbox
    sent = []
    monkeypatch.setattr(outbox, "write_to_kafka", lambda messages, *where: sent.append((messages.count(), *where)))
    write_tables(spark, scratch, {"account": ACCOUNTS, "change_feed": commits(2)})
    job = job_over(spark, scratch, sink=KafkaTopic("broker:9092", "people", {"kafka.acks": "all"}))
    job.run_cycle()
    assert sent == [(2, "people", "broker:9092", {"kafka.acks": "all"})]
    assert job.cursor_log.read(("individual",))[0] == {"individual": 2}


def test_catch_up_saves_cursors_cycle_by_cycle(spark, scratch):
    write_tables(spark, scratch, {"account": ACCOUNTS, "change_feed": commits(8)})
    job = job_over(spark, scratch)
    with pytest.raises(refresh.StopAfterPublish):
        job.catch_up(stop_after_cycle=2)
    assert job.cursor_log.read(("individual",)) == ({"individual": 3}, 1)
    rest = job.catch_up().collect()
    assert {(r.cycle, r.key) for r in rest} == {(1, "a4"), (1, "a5"), (1, "a6"), (2, "a7"), (2, "a8")}
    assert job.outbox.read().count() == 8 and job.cursor_log.read(("individual",))[0] == {"individual": 8}


def test_a_service_picks_up_commits_that_land_while_it_waits(spark, scratch):
    write_tables(spark, scratch, {"account": ACCOUNTS})
    feed = f"{scratch}/individual_changes"
    land_changes(feed, "early", commits(2))
    job = job_over(spark, scratch, sources=("individual",), feed_tables={"individual": feed})
    waits = []

    def wait():
        waits.append({r.key for r in job.outbox.read().collect()})
        land_changes(feed, "late", [change_row("individual", 3, accountId="a3")])
        return len(waits) < 2

    assert job.serve(wait) == 2
    assert waits == [{"a1", "a2"}, {"a1", "a2", "a3"}]


class DeltaStandIn:
    """A session in which the Delta format is played by a DataFrame; records the options of each read."""

    def __init__(self, spark, changes):
        self.session, self.changes, self.asked = spark, changes, []

    def __getattr__(self, name):
        return getattr(self.session, name)

    def sql(self, text):
        assert text.startswith("DESCRIBE HISTORY delta.`s3a://bucket/")
        return self.changes.agg(F.max("_commit_version").alias("version"))

    @property
    def read(self):
        session = self

        class Reader:
            def __init__(self):
                self.options = {}

            def __getattr__(self, name):
                return getattr(session.session.read, name)

            def format(self, name):
                assert name == "delta"
                return self

            def option(self, key, value):
                self.options[key] = value
                return self

            def load(self, path):
                session.asked.append((path, self.options))
                return session.changes.where(F.col("_commit_version").between(self.options["startingVersion"], self.options["endingVersion"]))

        return Reader()


@pytest.mark.parametrize("catch_up", [False, True])
def test_cycles_read_the_tables_own_delta_feeds(spark, scratch, catch_up):
    write_tables(spark, scratch, {"account": ACCOUNTS, "change_feed": commits(5)})
    session = DeltaStandIn(spark, spark.read.parquet(f"{scratch}/change_feed.parquet"))
    job = job_over(spark, scratch, sources=("individual",), feed_tables={"individual": "s3a://bucket/individual"}, feed_format="delta")
    job.spark = session
    job.catch_up() if catch_up else job.run_until_head()
    read = {"readChangeFeed": "true", "startingVersion": 1, "endingVersion": 5 if catch_up else 3}
    assert session.asked[0] == ("s3a://bucket/individual", read)
    assert all(options["endingVersion"] <= 5 for _, options in session.asked)
    assert job.cursor_log.read(("individual",))[0] == {"individual": 5}
    assert job.outbox.read().count() == 5


def test_catch_up_leaves_an_unreadable_feed_where_it_was(spark, scratch):
    write_tables(spark, scratch, {"account": ACCOUNTS, "change_feed": commits(4)})
    feeds = {"individual": f"{scratch}/change_feed.parquet", "user_tag": f"{scratch}/missing"}
    job = job_over(spark, scratch, sources=tuple(feeds), feed_tables=feeds)
    assert job.catch_up().count() == 4
    assert job.cursor_log.read(job.sources)[0] == {"individual": 4, "user_tag": 0}
    land_changes(feeds["individual"] + "s", "more", [change_row("individual", 5, accountId="a5")])
    job.feed_tables = feeds | {"individual": f"{scratch}/change_feed.parquets"}
    job.run_cycle()
    audit = {r.source: r.readable for r in spark.read.schema(refresh.AUDIT_SCHEMA).parquet(job.audit_folder).collect()}
    assert audit == {"individual": True, "user_tag": False}


def test_last_messages_can_be_had_as_digests(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    texts, digests = (refresh.latest_message_per_key(spark, root, digests=d).collect() for d in (False, True))
    want = {r.key: (r.last_cycle, hashlib.sha256(r.value.encode()).hexdigest()) for r in texts}
    assert want and {r.key: (r.last_cycle, r.value) for r in digests} == want


@pytest.mark.parametrize("name, job", [("tags", profile.nest_tags), ("individual_course_or_training", profile.nest_courses),
                                       ("individual_education", profile.nest_education), ("individual_experience", profile.nest_experience)])
def test_single_branches_equal_those_of_the_whole_profile(spark, data_dir, name, job):
    root = f"{data_dir}/odd"
    alone = {r[0]: r[1] for r in job(spark, root).collect()}
    whole = {r["account_id"]: r[name] for r in profile.profile_denormalize(spark, root).collect()}
    assert alone == whole


def test_tables_are_registered_and_cursors_committed(spark, scratch):
    write_tables(spark, scratch, {"account": ACCOUNTS, "change_feed": commits(4)})
    status = {r.table_name: (r.attached, r.row_count) for r in register_tables(spark, scratch, ("account", "tags", "states"), prefix="t_").collect()}
    assert status == {"account": (True, 10), "tags": (True, 0), "states": (False, None)}
    assert spark.table("t_account").count() == 10
    saved = {r["source"]: r["version"] for r in cursors.checkpoint_commit(spark, scratch).collect()}
    assert saved == {s: 3 if s == "individual" else 0 for s in POLLED_SOURCES}


def test_messages_of_many_batches_are_written_without_moving_them(spark, scratch):
    messages = spark.range(40, numPartitions=2).select((F.col("id") % 4).alias("batch_id"), F.col("id").cast("string").alias("key"),
                                                       F.lit("{}").alias("value"))
    box = Outbox(spark, f"{scratch}/outbox")
    box.write(messages, None, range(0, 5))
    assert {r.batch_id: r["count"] for r in box.read().groupBy("batch_id").count().collect()} == dict.fromkeys(range(4), 10)
    files = spark.read.parquet(box.folder).where("key is not null").select("batch_id", F.input_file_name()).distinct()
    assert files.count() == 8          # one for each task and batch


def test_a_service_far_behind_builds_profiles_twice_before_it_waits(spark, scratch, monkeypatch):
    built, build = [], refresh.profile_messages
    monkeypatch.setattr(refresh, "profile_messages", lambda *args: built.append(1) or build(*args))
    write_tables(spark, scratch, {"account": ACCOUNTS})
    land_changes(f"{scratch}/individual_changes", "early", commits(9))
    job = job_over(spark, scratch, sources=("individual",), feed_tables={"individual": f"{scratch}/individual_changes"})
    assert job.serve(lambda: False) == 3 and len(built) == 2
    assert {(r.batch_id, r.key) for r in job.outbox.read().collect()} == {((v + 2) // 3, f"a{v}") for v in range(1, 10)}
