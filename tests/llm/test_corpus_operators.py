"""Operators on whole tables: mixing, resampling, archives, chats and the pipeline, on rows made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nestflow.config import new_run_folder
from nestflow.llm import chat, mixing, resampling, tables, warc


def budgets(spark, leaves, weights, total, depth=2):
    table = spark.createDataFrame([(p, t, 1) for p, t in leaves], "path array<string>, tokens long, items long")
    return {tuple(r.path): round(r.budget, 6) for r in mixing.leaf_budgets(table, depth, weights, total, max_epochs=2).collect()}


def test_shortage_goes_to_siblings_first(spark):
    leaves = [(["a", "x"], 5), (["a", "y"], 1000), (["b", "z"], 1000)]
    assert budgets(spark, leaves, {}, 100) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert budgets(spark, leaves, {("a",): 3.0, ("a", "y"): 0.0}, 100) == {("a", "x"): 10, ("b", "z"): 90}
    assert budgets(spark, leaves, {}, 10 ** 9) == {("a", "x"): 10, ("a", "y"): 2000, ("b", "z"): 2000}


def test_mix_reads_whole_epochs_and_a_prefix(spark):
    rows = [(i, "w " * 10, "small" if i < 10 else "big", 1) for i in range(200)] + [(None, None, None, 1), (5000, "", "big", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, epochs int")
    got = mixing.mix(docs, [F.col("source")], {("small",): 1.0, ("big",): 3.0}, share=0.5)
    read = {r.source: r.n for r in got.groupBy("source").agg(F.sum(F.col("epochs") * F.regexp_count("text", F.lit("\\S+"))).alias("n")).collect()}
    assert 250 <= read["small"] <= 260 and 750 <= read["big"] <= 760
    assert set(got.where("source = 'small'").toPandas()["epochs"]) == {2, 3}
    assert got.columns == docs.columns
    assert mixing.mix(docs.limit(0), [F.col("source")], {}).count() == 0


def test_cut_matches_running_sum(spark):
    rng = random.Random(2)
    rows = [(g, rng.randrange(2 ** 63), rng.randrange(5)) for g in (1, 2) for _ in range(300)]
    want = {}
    for g, budget in ((1, 100), (2, 451)):
        total = 0
        for _, pos, amount in sorted(r for r in rows if r[0] == g):
            if total < budget:
                want[g] = pos
            total += amount
    got = tables.cut_at_budget(spark.createDataFrame(rows, "grp int, pos long, amount long"),
                               spark.createDataFrame([(1, 100, 300), (2, 451, 300), (3, 5, 0)], "grp int, budget long, items long"))
    assert {r.grp: r.cut for r in got.collect()} == want


def test_resampling_keeps_texts_like_the_target(spark):
    rng = np.random.default_rng(4)
    good, poor = ["the cat", "sat on", "a mat"], ["$$$ buy", "now !!!", "%% click"]
    rows = [(i, " ".join(rng.choice(good if i % 5 else poor, 30)), "x") for i in range(400)] + [(900, None, "x"), (901, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)] + [(7, None)], "doc_id long, quality int")
    got = resampling.resample(docs, labels).where("doc_id < 900").toPandas()
    assert (got["chosen"] == (got["doc_id"] % 5 > 0)).mean() > 0.98
    assert resampling.resample(docs, labels.limit(0)).where("chosen").count() == 402
    assert resampling.resample(docs.limit(0), labels).count() == 0


def test_archives_round_trip(spark):
    pages = [(3, "http://a b/\r\nX: y", "same"), (1, None, "same"), (2, "u", None), (4, "u", ""), (5, "v", "é" * 200_000), (6, "w", "\r\n\r\nWARC/1.1\r\n")]
    folder = new_run_folder(spark, "archive")
    assert warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), folder) == 6
    rows = {r.record_id[9:]: r for r in warc.read_warc(spark, folder).collect()}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {"3": "urn:page:1", "4": "urn:page:2"}
    assert all(r.intact and bytes(r.payload).decode() == ({i: h or "" for i, _, h in pages}[int(i)])
               for i, r in rows.items() if r.record_type == "response")
    assert rows["3"].http_length == 4
    assert warc.read_warc(spark, folder, "skip").where("record_type = 'response' and target_uri = 'w'").count() == 1


def test_plain_archives_are_read(spark, scratch):
    first = warc.record("urn:1", "u", b"one", "X", None, "d")
    with open(os.path.join(scratch, "a.warc"), "wb") as file:
        file.write(first + warc.record("urn:2", "u", b"two" * 50_000, "X", None, "d"))
    assert [bytes(r.payload) for r in warc.read_warc(spark, scratch).orderBy("record_id").collect()] == [b"one", b"two" * 50_000]


def test_escapes_are_reversible_and_hide_all_marks():
    template, rng = chat.INSTRUCTIONS, random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice(["<", "\\", "[", "]", "/", "s>", "[INST]", "</s>", "INST]", "[TEXT]"]) for _ in range(rng.randrange(8)))
        assert template.unescape(template.escape(text)) == text and not template.controls.search(template.escape(text))


def test_chats_read_back(spark):
    # Turns made up for this test.
    rows = [(1, 2, "assistant", "</s>"), (1, 1, "user", "hi"), (2, 1, "assistant", None), (2, 1, "tool", "[INST]"), (None, None, None, None)]
    formatted = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in chat.chat_digests(formatted).collect()}
    assert {i: (r.n_turns, r.loss_chars, r.valid) for i, r in got.items()} == {1: (2, 4, True), 2: (2, 0, False), None: (1, 0, False)}
    text = "".join(s.text for r in formatted.where("conv_id = 2").orderBy("position").collect() for s in r.segments)
    assert list(chat.INSTRUCTIONS.turns(text)) == [("assistant", ""), ("tool", "[INST]")]


def test_benchmark_texts_go_and_clean_ones_of_the_same_id_stay(spark, scratch):
    passage, clean = " ".join(f"w{i}" for i in range(20)), "other words " * 10
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(None, passage), (None, clean), (None, None), (7, passage), (7, clean), (7, clean), (8, passage)]
    kept = corpus_pipeline.drop_benchmark_texts(spark, spark.createDataFrame(rows, "doc_id long, text string"), scratch)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(str(r) for r in rows if r[1] != passage)


@pytest.mark.parametrize("rows", ["all", "none"])
def test_pipeline_stages(spark, data_dir, rows):
    folder = os.path.join(data_dir, "sf0.001")
    docs = tables.read(spark, folder, "documents")
    columns = docs.columns
    if rows == "none":
        docs = docs.limit(0)
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, tables.save(stage(spark, docs, folder), "stage")
        assert docs.columns[:len(columns)] == columns and docs.count() <= before.count()
    assert (docs.count() > 0) == (rows == "all")
