"""Profiles of an earlier moment, and messages sent in parts; change rows and texts are made up for the tests."""

import datetime as dt
import json

import pytest

from nestflow.functions.parts import join_parts, split_messages
from nestflow.operators.capture import latest_images
from nestflow.sources.past_tables import IMAGES, PastTables
from nestflow.sources.tables import TableSet
from tests.helpers import bag


def plain_parts(text, limit):
    parts, own = [], ""
    for character in text:
        if len((own + character).encode()) > limit:
            parts.append(own)
            own = ""
        own += character
    return [*parts, own]


@pytest.mark.parametrize("limit", [4, 7, 50])
def test_parts_are_as_long_as_the_limit_allows(spark, limit):
    texts = {"none": None, "empty": "", "short": "abc", "mixed": "aé漢🙂" * 40, "wide": "🙂" * 30, "exact": "x" * 2 * limit, "over": "é" * limit + "x"}
    parts = split_messages(spark.createDataFrame(list(texts.items()), "key string, value string"), limit)
    rows = {}
    for r in sorted(parts.collect(), key=lambda r: r.part):
        rows.setdefault(r.key, []).append((r.part, r.parts, r.value))
    assert rows == {k: [(i, len(own), p) for i, p in enumerate(own, 1)]
                    for k, t in texts.items() for own in [[t] if t is None else plain_parts(t, limit)]}
    again = parts.unionByName(parts.limit(9)).orderBy("value")
    assert {r.key: (r.value, r.missing) for r in join_parts(again).collect()} == {k: (t, []) for k, t in texts.items()}
    lost = {r.key: (r.value, r.missing) for r in join_parts(parts.where("key = 'wide' and part <> 2")).collect()}
    assert lost == {"wide": (None, [2])}


def at(hour):
    return dt.datetime(2026, 10, 1, hour, tzinfo=dt.timezone.utc)


def test_tables_after_the_last_commit_are_the_latest_images(spark, data_dir):
    root = f"{data_dir}/odd"
    past, log = PastTables(spark, root, moment="2100-01-01T00:00:00Z"), TableSet(spark, root)["change_feed"]
    for name in ("individual", "tags"):
        assert bag(past[name].collect()) == bag(latest_images(log.where(f"source = '{name}'"), *IMAGES[name]).drop("last_version").collect())
    assert past["companies"].count() == latest_images(log.where("source = 'companies'"), *IMAGES["companies"]).count()
