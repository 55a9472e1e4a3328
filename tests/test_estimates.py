"""Approximate reports against exact brute-force answers, and the other written outputs."""

import math

import pandas as pd
from pyspark.sql import functions as F

from nestflow.config import POLLED_SOURCES
from nestflow.operators.feed_stats import approx_daily_active_accounts, change_feed_validation
from nestflow.plans.profile import approx_message_size_quantiles, build_profiles, sized_messages
from nestflow.sources.change_log import keyed_changes
from nestflow.sources.tables import TableSet


def test_daily_active_estimates_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r.source, r.day): r.accounts for r in approx_daily_active_accounts(spark, root).collect()}
    keyed = keyed_changes(TableSet(spark, root)["change_feed"], POLLED_SOURCES).where(F.col("account_id").isNotNull())
    exact = {(r.source, r.day): r.n for r in keyed.groupBy(
        "source", F.to_date("_commit_timestamp").alias("day")).agg(F.countDistinct("account_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_size_quantiles_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = approx_message_size_quantiles(spark, root).collect()[0]
    sizes = sorted(r.value_bytes for r in sized_messages(build_profiles(TableSet(spark, root))).collect())
    n = len(sizes)

    def exact(q):
        return sizes[max(0, math.ceil(q * n) - 1)]
    assert got.messages == n and got.max_bytes == sizes[-1]
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        assert abs(v - exact(q)) <= 0.05 * exact(q)


def test_validation_writes_clean_and_quarantined_rows(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    counts = {(r.source, r.reason): r.row_count for r in change_feed_validation(spark, root, scratch).collect()}
    total = TableSet(spark, root)["change_feed"].count()
    assert sum(counts.values()) == total
    clean = spark.read.parquet(f"{scratch}/clean").count()
    bad = spark.read.parquet(f"{scratch}/quarantine")
    assert clean == sum(v for (s, r), v in counts.items() if r == "valid")
    assert bad.agg(F.sum("copies")).first()[0] == total - clean
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {
        "unknown_source", "bad_version", "null_key", "duplicate"}
