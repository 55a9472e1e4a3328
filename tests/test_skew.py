"""A hot account: one account owns most child rows and most change rows."""

import datetime as dt

from nestflow.plans.profile import FULL_PROFILE_BACKFILL_SQL, build_profiles, messages_of
from nestflow.plans.refresh import RefreshJob
from nestflow.sources.tables import TableSet
from tests.helpers import change_row, duck, write_tables


def hot_tables():
    accounts = [(f"a{i}", "active", "insert") for i in range(50)]
    individuals = [(f"a{i}", f"First{i}", None, "p1") for i in range(50)]
    lookups = [(f"c{k}", "companies", f"Company {k}", "active", "insert") for k in range(20)]
    # the hot account holds 3,000 jobs, many of them repeated copies; the others hold one each
    jobs = [(f"x{n % 1000}", "a0", f"c{n % 25}", None, None, "insert") for n in range(3000)]
    jobs += [(f"y{i}", f"a{i}", "c1", None, None, "update") for i in range(1, 50)]
    links = [("a0", f"t{n % 7}") for n in range(500)] + [(f"a{i}", "t1") for i in range(1, 50)]
    tags = [(f"t{k}", f"tag {k}", None, "insert") for k in range(5)]
    feed = [change_row("individual_experience", 1 + n % 3, "insert", id=f"x{n}", accountId="a0") for n in range(2000)]
    feed += [change_row("user_tag", 2, "insert", account_id=f"a{i}", tag_id="t1") for i in range(1, 10)]
    return {"account": accounts, "individual": individuals, "lookups": lookups, "individual_experience": jobs,
            "user_tag": links, "tags": tags, "professions": [("p1", "Engineer")], "change_feed": feed,
            "feed_cursor": [(1, "individual_experience", 0, dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc))]}


def test_hot_account_refresh_equals_full_rebuild_and_reference(spark, scratch):
    folder = write_tables(spark, scratch + "/t", hot_tables())
    tables = TableSet(spark, folder)
    job = RefreshJob(spark, tables, scratch + "/s", tables.path("feed_cursor"))
    plan, published = job.run_cycle()
    refreshed = {r.key: r.value for r in job.cycle_messages(plan.batch_id).collect()}
    assert set(refreshed) == {f"a{i}" for i in range(10)}
    full = {r.key: r.value for r in messages_of(build_profiles(TableSet(spark, folder))).collect()}
    reference = dict(duck(folder).execute(FULL_PROFILE_BACKFILL_SQL).fetchall())
    assert full == reference
    assert all(refreshed[k] == full[k] for k in refreshed)
    assert refreshed["a0"].count('"companyId"') == 1000
