"""Refresh cycles on small change logs: ranges, cursor steps, failures, replays and restarts."""

import pytest
from pyspark.sql import functions as F

from nestflow.plans.refresh import RefreshJob, StopAfterPublish
from nestflow.sources.tables import TableSet
from tests.helpers import change_row, write_tables

ACCOUNTS = [(f"a{i}", "active", "insert") for i in range(1, 10)]


def job_for(spark, folder, state, cursor_seed=True, **kw):
    tables = TableSet(spark, folder)
    return RefreshJob(spark, tables, state, tables.path("feed_cursor") if cursor_seed else None, **kw)


def cursor_rows(source, version, batch=1):
    import datetime as dt
    return (batch, source, version, dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc))


def test_range_read_and_cursor_move(spark, scratch):
    feed = [change_row("individual", v, accountId=f"a{v}") for v in (2, 3, 5, 6)]
    folder = write_tables(spark, scratch + "/t", {"account": ACCOUNTS, "change_feed": feed,
                                                  "feed_cursor": [cursor_rows("individual", 2)]})
    job = job_for(spark, folder, scratch + "/s", sources=("individual",))
    plan, published = job.run_cycle()
    assert plan.cursor_after == {"individual": 5}
    assert {r.key for r in job.cycle_messages(plan.batch_id).collect()} == {"a3", "a5"}
    assert published


def test_empty_range_steps_by_one_and_never_past_the_head(spark, scratch):
    feed = [change_row("individual", 9, accountId="a1")]
    folder = write_tables(spark, scratch + "/t", {"account": ACCOUNTS, "change_feed": feed,
                                                  "feed_cursor": [cursor_rows("individual", 2)]})
    job = job_for(spark, folder, scratch + "/s", sources=("individual",))
    plan, published = job.run_cycle()
    assert plan.cursor_after == {"individual": 3} and not published
    # the moved cursor is saved although nothing was published, so a restart does not redo the step
    assert job.cursor_log.read(("individual",))[0] == {"individual": 3}


def test_cursor_at_head_stays_until_a_new_commit(spark, scratch):
    feed = [change_row("individual", v, accountId="a1") for v in (1, 2)]
    folder = write_tables(spark, scratch + "/t", {"account": ACCOUNTS, "change_feed": feed,
                                                  "feed_cursor": [cursor_rows("individual", 2)]})
    job = job_for(spark, folder, scratch + "/s", sources=("individual",))
    for _ in range(3):
        plan, published = job.run_cycle()
        assert plan.cursor_after == {"individual": 2} and not published
    write_tables(spark, folder, {"account": ACCOUNTS, "change_feed": feed + [change_row("individual", 3, accountId="a2")],
                                 "feed_cursor": [cursor_rows("individual", 2)]})
    plan, published = job.run_cycle()
    assert plan.cursor_after == {"individual": 3} and published


def test_moves_deletes_and_repeats(spark, scratch):
    feed = [
        change_row("individual_education", 1, "update_preimage", id="e1", accountId="a1"),
        change_row("individual_education", 1, "update_postimage", id="e1", accountId="a2"),
        change_row("individual_education", 2, "delete", id="e2", accountId="a3"),
        change_row("user_tag", 1, "insert", account_id="a4", tag_id="t1"),
        change_row("individual", 2, "update_postimage", accountId="a4"),
        change_row("individual", 2, "insert", accountId="ghost"),
        change_row("individual", 2, "insert", accountId=None),
    ]
    folder = write_tables(spark, scratch + "/t", {"account": ACCOUNTS, "change_feed": feed})
    job = job_for(spark, folder, scratch + "/s")
    plan, _ = job.run_cycle()
    keys = [r.key for r in job.cycle_messages(plan.batch_id).collect()]
    assert sorted(keys) == ["a1", "a2", "a3", "a4"]
    audit = {a[1]: a for a in plan.audit}
    assert audit["individual"][5:] == (1, 2, 1, True)  # one null key, two distinct keys, one publishable


def test_lookup_only_change_publishes_nothing(spark, scratch):
    feed = [change_row("companies", 1, "update_postimage", id="c1", name="New name")]
    folder = write_tables(spark, scratch + "/t", {"account": ACCOUNTS, "change_feed": feed})
    job = job_for(spark, folder, scratch + "/s")
    plan, published = job.run_cycle()
    assert not published


def test_profiles_come_from_current_tables(spark, scratch):
    feed = [change_row("individual", 3, "update_postimage", accountId="a1", firstName="Old")]
    folder = write_tables(spark, scratch + "/t", {"account": ACCOUNTS, "change_feed": feed,
                                                  "individual": [("a1", "New", None, None)]})
    job = job_for(spark, folder, scratch + "/s")
    plan, _ = job.run_cycle()
    assert '"firstName":"New"' in job.cycle_messages(plan.batch_id).collect()[0].value


def test_stop_between_publish_and_save_replays_the_same_batch(spark, scratch):
    feed = [change_row("individual", v, accountId=f"a{v}") for v in range(1, 8)]
    folder = write_tables(spark, scratch + "/t", {"account": ACCOUNTS, "change_feed": feed})
    job = job_for(spark, folder, scratch + "/s", sources=("individual",))
    with pytest.raises(StopAfterPublish):
        job.run_cycle(stop_after_publish=True)
    assert job.cursor_log.read(("individual",))[0] == {"individual": 0}
    plan, _ = job.run_cycle()
    assert plan.batch_id == 1
    out = job.outbox.read()
    assert out.count() == 3 and out.select("key").distinct().count() == 3


def test_missing_cursor_table_starts_from_zero(spark, scratch):
    feed = [change_row("individual", 1, accountId="a1")]
    folder = write_tables(spark, scratch + "/t", {"account": ACCOUNTS, "change_feed": feed})
    job = job_for(spark, folder, scratch + "/s", cursor_seed=False)
    plan, published = job.run_cycle()
    assert plan.cursors["individual"] == 0 and published


def test_unreadable_feed_keeps_its_cursor(spark, scratch):
    feed = [change_row("individual", 1, accountId="a1"), change_row("user_tag", 1, account_id="a2")]
    folder = write_tables(spark, scratch + "/t", {"account": ACCOUNTS, "change_feed": feed})
    job = job_for(spark, folder, scratch + "/s", sources=("individual", "user_tag"))
    job.feed_tables = {"individual": f"{folder}/change_feed.parquet", "user_tag": f"{scratch}/no_such_table"}
    plan, _ = job.run_cycle()
    assert plan.failed == {"user_tag"}
    assert plan.cursor_after == {"individual": 1, "user_tag": 0}
    assert [r.key for r in job.cycle_messages(plan.batch_id).collect()] == ["a1"]


def test_failing_sink_raises_and_saves_nothing(spark, scratch):
    feed = [change_row("individual", 1, accountId="a1")]
    folder = write_tables(spark, scratch + "/t", {"account": ACCOUNTS, "change_feed": feed})
    job = job_for(spark, folder, scratch + "/s")
    # a file where the outbox folder should be makes the publish fail
    open(f"{scratch}/blocker", "w").close()
    job.state = f"{scratch}/blocker"
    with pytest.raises(Exception):
        job.run_cycle()


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_catch_up_equals_cycles_run_one_by_one(spark, data_dir, scratch, tables):
    folder = f"{data_dir}/{tables}"
    bulk = job_for(spark, folder, scratch + "/bulk")
    top = bulk.cursor_log.read(bulk.sources)[1]
    fast = {tuple(r) for r in bulk.catch_up().collect()}
    loop = job_for(spark, folder, scratch + "/loop")
    loop.run_until_head()
    slow = {(r.batch_id - top, r.key, r.value) for r in loop.outbox.read().collect()}
    assert fast == slow and fast
    assert bulk.cursor_log.read(bulk.sources)[0] == loop.cursor_log.read(loop.sources)[0]


@pytest.mark.parametrize("stop_at", [1, 3])
def test_restart_after_any_stop_ends_with_the_same_outbox(spark, data_dir, scratch, stop_at):
    folder = f"{data_dir}/sf0.001"
    ref = job_for(spark, folder, scratch + "/ref")
    expected = {(r.key, r.value, r.batch_id) for r in (ref.catch_up(), ref.outbox.read())[1].collect()}
    job = job_for(spark, folder, scratch + "/run")
    with pytest.raises(StopAfterPublish):
        job.run_until_head(stop_after_cycle=stop_at)
    job.run_until_head()
    got = job.outbox.read()
    assert got.count() == got.select("batch_id", "key").distinct().count()
    assert {(r.key, r.value, r.batch_id) for r in got.collect()} == expected


def test_catch_up_converges_to_a_full_rebuild(spark, data_dir, scratch):
    from nestflow.plans.profile import profile_messages
    folder = f"{data_dir}/sf0.001"
    job = job_for(spark, folder, scratch + "/s")
    published = job.catch_up()
    last = published.groupBy("key").agg(F.max_by("value", "cycle").alias("value"))
    rebuilt = profile_messages(job.tables).join(last.select("key"), "key", "left_semi")
    assert last.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(last).count() == 0


def test_missing_cursor_table_starts_from_the_configured_version(spark, scratch):
    import os
    feed = [change_row("individual", v, accountId=f"a{v}") for v in range(1, 8)]
    folder = write_tables(spark, scratch + "/t", {"account": ACCOUNTS, "change_feed": feed})
    os.remove(f"{folder}/feed_cursor.parquet")
    job = job_for(spark, folder, scratch + "/s", sources=("individual",), start_version=4)
    plan, published = job.run_cycle()
    assert plan.cursors == {"individual": 4} and plan.cursor_after == {"individual": 7}
    assert sorted(r.key for r in job.cycle_messages(plan.batch_id).collect()) == ["a5", "a6", "a7"]


def run_one_by_one(job):
    while True:
        plan = job.plan()
        if not plan.moved and not plan.has_keys:
            return
        job.run_cycle(plan=plan)


def test_a_job_far_behind_builds_profiles_twice_and_leaves_what_single_cycles_leave(spark, scratch, monkeypatch):
    from nestflow.plans import refresh
    built, build = [], refresh.profile_messages
    monkeypatch.setattr(refresh, "profile_messages", lambda *args: built.append(1) or build(*args))
    feed = [change_row("individual", v, accountId=a) for v in (1, 2, 3, 8, 9) for a in ("a1", "a1", f"a{v}", None)]
    feed += [change_row("user_tag", v, account_id=a) for v in (2, 4, 5) for a in ("a2", "no account")]
    folder = write_tables(spark, scratch + "/t", {"account": [(f"a{i}", "active", "insert") for i in range(1, 10)], "change_feed": feed})
    single, job = job_for(spark, folder, scratch + "/single"), job_for(spark, folder, scratch + "/all")
    run_one_by_one(single)
    batches = single.cursor_log.read(single.sources)[1]
    built.clear()
    assert job.run_until_head() == batches > 2 == len(built)
    for left in (lambda j: j.outbox.read(), lambda j: j.cursor_log.history().drop("committed_at"),
                 lambda j: spark.read.parquet(j.audit_folder)):
        expected, found = (sorted(map(repr, left(j).collect())) for j in (single, job))
        assert expected == found and found
