"""Jobs that must not lose data or rows: made-up tables with late commits, empty batches, corrupt files and empty tables."""

import json
import os

import pytest

from nestflow.config import POLLED_SOURCES, new_run_folder
from nestflow.operators import quality
from nestflow.plans import changes, refresh
from nestflow.sources.outbox import Outbox
from nestflow.sources.tables import TableSet
from tests.helpers import change_row, write_tables


def job_over(spark, folder, name, **options):
    tables = TableSet(spark, folder)
    return refresh.RefreshJob(spark, tables, new_run_folder(spark, name), tables.path("feed_cursor"), POLLED_SOURCES, 3, **options)


@pytest.mark.parametrize("several", [False, True])
def test_an_empty_batch_replaces_its_messages(spark, several):
    outbox = Outbox(spark, new_run_folder(spark, "outbox"))
    messages = spark.createDataFrame([("k", "v")], "key string, value string")
    for batch in (1, 2, 3):
        outbox.write(messages, batch)
    if several:
        outbox.write(spark.createDataFrame([(2, "k", "new")], "batch_id long, key string, value string"), None, range(1, 3))
    else:
        outbox.write(messages.limit(0), 1)
    got = {(r.batch_id, r.value) for r in outbox.read().collect()}
    assert got == ({(2, "new"), (3, "v")} if several else {(2, "v"), (3, "v")})


def test_a_corrupt_feed_costs_only_itself(spark, scratch):
    write_tables(spark, scratch, {"account": [("a", "active", "insert")], "change_feed": [
        change_row("individual", 1, accountId="a"), change_row("user_tag", 1, account_id="a")]})
    job = job_over(spark, scratch, "corrupt")
    broken = os.path.join(scratch, "broken.parquet")
    os.makedirs(broken)
    job.tables["change_feed"].write.parquet(f"{broken}/good")
    good = next(f for f in os.listdir(f"{broken}/good") if f.endswith(".parquet"))
    os.link(f"{broken}/good/{good}", f"{broken}/part-0.parquet")
    with open(f"{broken}/part-1.parquet", "wb") as file:
        file.write(b"PAR1 deliberately corrupted for this test PAR1")
    job.feed_tables = {s: job.tables.path("change_feed") for s in POLLED_SOURCES} | {"user_tag": broken}
    plan, published = job.run_cycle()
    assert published and plan.failed == {"user_tag"}
    assert (plan.cursor_after["user_tag"], plan.cursor_after["individual"]) == (0, 1)


def test_catch_up_brings_a_cursor_above_the_head_back(spark, scratch):
    saved = [(1, s, 5 if s == "individual" else 0, None) for s in POLLED_SOURCES]
    write_tables(spark, scratch, {"account": [("a", "active", "insert")], "feed_cursor": saved, "change_feed": [
        change_row("individual", 1, accountId="a"), change_row("user_tag", 1, account_id="a")]})
    for run in (lambda job: job.catch_up().count(), lambda job: job.run_until_head()):
        job = job_over(spark, scratch, "above-head")
        run(job)
        after = job.cursor_log.read(POLLED_SOURCES)[0]
        assert (after["individual"], after["user_tag"]) == (1, 1)


def test_an_idle_cycle_writes_nothing(spark, scratch):
    write_tables(spark, scratch, {"account": [("a", "active", "insert")]})
    job = job_over(spark, scratch, "idle")
    assert job.run_cycle()[1] is False and not os.path.exists(job.audit_folder.removeprefix("file:"))


def test_reports_cover_empty_tables(spark, scratch):
    write_tables(spark, scratch, {"user_tag": [("a", None)]})
    references = {(r.table_name, r.column_name): tuple(r)[2:] for r in quality.dangling_reference_report(spark, scratch).collect()}
    assert len(references) == 14
    assert references.pop(("user_tag", "tag_id")) == (1, 1, 0, 0) and references.pop(("user_tag", "account_id")) == (1, 0, 1, 1)
    assert set(references.values()) == {(0, 0, 0, 0)}
    rows = {r.table_name: tuple(r)[1:] for r in quality.duplicate_rows_report(spark, scratch).collect()}
    assert rows.pop("user_tag") == (1, 1, 1, 0) and set(rows.values()) == {(0, 0, 0, 0)}


def test_no_changed_keys_give_an_empty_typed_lookup(spark, scratch):
    filled = {"tags": [("t1", "Remote", None, "insert")], "user_tag": [("a1", "t1")], "account": [("a1", "active", "insert")]}
    change = change_row("user_tag", 1, account_id="a1")
    some, none = (changes.dimension_prune(spark, write_tables(spark, f"{scratch}/{name}", filled | {"change_feed": feed}))
                  for name, feed in (("some", [change]), ("none", [])))
    assert some.count() == 1 and none.count() == 0 and none.schema == some.schema
