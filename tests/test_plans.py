"""Plan shape: pushdown, pruning, no row-at-a-time Python and no row-multiplying operators."""

import os
import re

import pytest

from nestflow.plans.profile import build_profiles, lookup_reverse_index, messages_of, profile_messages
from nestflow.plans.refresh import RefreshJob
from nestflow.sources.change_log import in_ranges
from nestflow.sources.clustered_tables import cluster_tables
from nestflow.sources.tables import TableSet


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_document_plan_has_no_expand_cartesian_or_python(spark, data_dir):
    tables = TableSet(spark, f"{data_dir}/sf0.001")
    plan = plan_text(messages_of(build_profiles(tables)))
    for op in ("Expand", "CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert op not in plan


def test_scans_read_only_the_columns_they_need(spark, data_dir):
    tables = TableSet(spark, f"{data_dir}/sf0.001")
    plan = plan_text(build_profiles(tables))
    assert "ReadSchema: struct<accountId:string,type:string>" in plan or "struct<accountId:string,type:string>" in plan
    assert "struct<account_id:string,tag_id:string>" in plan


def test_the_reverse_index_reads_no_lookup_names(spark, data_dir):
    files = lookup_reverse_index(spark, f"{data_dir}/sf0.001").inputFiles()
    assert files and not any("lookups" in f for f in files)


def test_change_range_is_pushed_to_the_scan(spark, data_dir):
    tables = TableSet(spark, f"{data_dir}/sf0.001")
    df = tables["change_feed"].where(in_ranges({"individual": (4, 6), "user_tag": (7, 9)})).select("source")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan or "pushedFilters" in plan.lower()
    assert "_commit_version" in plan.split("PushedFilters")[1][:400]


def test_refresh_scopes_every_table_to_the_changed_keys(spark, data_dir, scratch):
    tables = TableSet(spark, f"{data_dir}/sf0.001")
    job = RefreshJob(spark, tables, scratch, tables.path("feed_cursor"))
    plan = job.plan()
    text = plan_text(profile_messages(tables, plan.keys, job.dimensions()))
    assert text.count("LeftSemi") >= 7


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clustered_tables_give_the_same_profiles_without_a_shuffle(spark, data_dir, scratch, folder):
    tables = TableSet(spark, f"{data_dir}/{folder}")
    stored = cluster_tables(tables, scratch, f"clustered_{os.path.basename(scratch).replace('-', '_')}", 4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")          # as for large tables
    try:
        messages = profile_messages(stored)
        shuffled = [re.findall(r"Exchange hashpartitioning\((.*), \d+\)", re.sub(r"#\d+", "", plan_text(m)))
                    for m in (profile_messages(tables), messages)]
        assert "accountId" in shuffled[0] and all(c.startswith("id, name") for c in shuffled[1])     # only lookups
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(messages.collect()) == sorted(profile_messages(tables).collect())
