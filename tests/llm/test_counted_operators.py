"""Clustering, packing and source comparison against plain Python versions, on small rows made up for the tests."""

import collections
import hashlib
import math
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nestflow.llm import centroids, divergence, packing


def plain_clusters(vectors):
    """``vectors``: id and components. The same rounds, one vector after another."""
    kept = {i: [math.floor(64 * x) for x in v] for i, v in vectors
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:16]
    centres = [kept[i] for i in first]

    def near(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(3):
        own = collections.defaultdict(list)
        for v in kept.values():
            own[near(v)[1]].append(v)
        centres = [[sum(x) // len(own[n]) for x in zip(*own[n])] if own[n] else c for n, c in enumerate(centres)]
    found = {i: near(v)[::-1] for i, v in kept.items()}
    inertia = collections.Counter()
    for c, d in found.values():
        inertia[c] += d
    return {(i, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[c])).encode()).hexdigest())
            for i, (c, d) in found.items()}


@pytest.mark.parametrize("size", [0, 5, 300])
def test_clusters_match_a_plain_version(spark, scratch, size):
    rng = np.random.default_rng(size)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 0.3, 64)], "x") for i in range(size)]
    if size:
        rows += [(1001, rows[0][1], "x"), (1002, None, "x"), (1003, [], "x"), (1004, [0.5] * 63, "x"), (1005, [0.5] * 63 + [None], "x"),
                 (1006, [float("nan")] * 64, "x"), (1007, [0.1] * 63 + [float("-inf")], "x")]
    # The last column clashes with a name used inside.
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, chunk string").write.parquet(f"{scratch}/embeddings.parquet")
    found = centroids.clustered_embeddings(spark, scratch).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_clusters([r[:2] for r in rows])


@pytest.fixture(scope="module")
def encoder():
    return packing.Encoder(*(Path(os.environ["TOKENIZER_DIR"], f"{packing.VOCABULARY}.{ending}").read_text("utf-8")
                             for ending in ("json", "tiktoken")))


@given(st.text(alphabet="ab1'sé漢 \t\n\r\x1c\x85\xa0 　.-<|>") | st.text())
@settings(max_examples=500, deadline=None)
def test_tokens_of_parts_equal_those_of_the_text(encoder, text):
    text = text.encode("utf-8", "ignore").decode()
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.whole.encode(text, add_special_tokens=False).ids


TEXTS = [None, "", "one", "one", "<|endoftext|> is text here", "word " * 1023, "word " * 1022 + "word", "long words here " * 5000,
         " " * 100_000, "x" * 100_000] + [f"text number {i} " * (i % 97) for i in range(400)]


@pytest.mark.parametrize("texts", [TEXTS, []], ids=["odd", "empty"])
def test_packed_documents_are_whole_and_tight(spark, scratch, encoder, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    found = packing.packed_documents(spark, scratch).collect()
    pieces, places = collections.defaultdict(list), collections.defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    assert sorted(pieces) == [i for i, _, _ in rows]
    total = 0
    for i, text, _ in rows:
        ids = np.array(encoder.whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        total += len(ids)
        own = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(-(-len(ids) // 1024)))
        assert all(r.length == 1024 for r in own[1:]) and sum(r.length for r in own) == len(ids)
        at = 0
        for r in own:
            assert (r.start, r.ids_crc32) == (at, zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(places) == -(-total // 1024)


def test_partitions_with_gaps_pack_again(spark):
    lengths = [(n,) for n in np.random.default_rng(4).integers(1, 101, 3000).tolist()]
    found = packing.pack(spark.createDataFrame(lengths, "length long").repartition(20), capacity=100, group_rows=400).collect()
    assert sorted(r.length for r in found) == sorted(n for n, in lengths)
    alone = sum(len(packing.best_fit(np.array(part), 100)[2]) for part in np.array_split([n for n, in lengths], 20))
    best = len(packing.best_fit(np.array([n for n, in lengths]), 100)[2])
    assert best <= len({r.sequence_id for r in found}) < alone
    # Three of these never fit in one sequence: a bound that no packing beats.
    assert len({r.sequence_id for r in packing.pack(spark.createDataFrame([(40,)] * 101, "length long"), capacity=100).collect()}) == 51


def test_feasible_functions_never_give_a_full_sequence_more_than_a_whole_share():
    rng = np.random.default_rng(6)
    functions, wholes = packing.feasible_functions(60)
    for _ in range(300):
        cuts = np.unique(rng.integers(0, 61, rng.integers(1, 12)))
        assert (functions[:, np.diff(cuts, prepend=0, append=60)].sum(axis=1) <= wholes).all()


def plain_divergence(rows, least):
    rows = [[x or "" for x in r] for r in rows]
    words = [re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t)) for t, _, _ in rows]
    found = set()
    for lang in {r[1] for r in rows}:
        own = [(w, r[2]) for w, r in zip(words, rows) if r[1] == lang]
        often = collections.Counter(t for w, _ in own for t in set(w))
        kept = {t for t, n in often.items() if n >= least}
        count = collections.defaultdict(collections.Counter)
        for w, source in own:
            count[source].update(t for t in w if t in kept)
            count[None].update(t for t in w if t in kept)
        share = {s: {t: 1 + 10**9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept} for s, c in count.items()}
        for s in count.keys() - {None}:
            pairs = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in count.keys() - {None, s}]
            terms = [(share[None][t] - share[s][t], t.encode()) for t in kept if count[s][t] and share[s][t] > share[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                found |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(items, 1)}
    return found


def texts_of_sources(n):
    rng = np.random.default_rng(n)
    common = [f"{a}{b}" for a in "abcdefghijklm" for b in ("or", "ÄN", "漢", "It")]
    rows = [(" ".join(rng.choice(common, 20 + i % 9)) + f"; {i}x-Rare{'abcdef'[i % 6]}", ["en", "de", None][i % 3], f"s{i % 7}") for i in range(n)]
    return rows + [(None, "en", "silent"), ("", "xx", None), ("only here", "xx", "s1"), rows[0], rows[0]] if n else []


@pytest.mark.parametrize("n", [0, 200])
@pytest.mark.parametrize("pass_bytes", [divergence.PASS_BYTES, 2000], ids=["one pass", "several passes"])
def test_source_comparison_matches_a_plain_version(spark, monkeypatch, n, pass_bytes):
    monkeypatch.setattr(divergence, "PASS_BYTES", pass_bytes)
    monkeypatch.setattr(divergence, "SHARD_TERMS", 10)
    rows = texts_of_sources(n)
    docs = spark.createDataFrame([(*r, 5) for r in rows], "text string, lang string, source string, shard int").repartition(3)
    found = [tuple(r) for r in divergence.compare_sources(docs, least=30).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergence(rows, 30)


def test_perfect_hash_is_minimal_and_refuses_other_terms():
    keys = [f"key{i}".encode() for i in range(5000)]
    table = divergence.PerfectHash(keys)
    assert sorted(table.numbers(divergence.hashes(keys))) == list(range(5000))
    other = np.array([f"other{i}".encode() for i in range(5000)], object)
    assert (table.look_up(other, divergence.hashes(other)) == -1).all()


def test_billionths_stay_exact_for_large_counts():
    counts = [5, 10**13, 3 * 10**12 + 7]
    whole = sum(counts)
    assert divergence.billionths(np.array(counts), whole).tolist() == [10**9 * c // whole for c in counts]
