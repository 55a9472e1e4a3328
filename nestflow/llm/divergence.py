"""Compare the words of the sources of each language: which sources differ most, and by which terms.

A first pass counts in how many documents each term occurs, exactly, and keeps the frequent ones. They are
split into shards, and each shard gets a minimal perfect hash: a function that gives its n terms the numbers 0 to
n - 1. It gives other terms some number too, so each number's term is stored and compared. A second pass reads
all texts again and adds up each source's terms in plain arrays with one place per number.

Shards are sent to all tasks, up to a fixed number of bytes at once. More terms than that take more passes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.llm.arrays import pack, unpack
from nestflow.llm.tables import read, save
from nestflow.llm.text import BLOCK_CHARS, MULTIPLIER, mixed

LEAST_DOCUMENTS = 30
PRIOR = 5                        # occurrences added to each kept term
TOP_TERMS = 50
SHARD_COUNTS = 800_000           # terms of a shard times sources of its language, on average
SHARD_TERMS = 8_000              # terms of a shard at most, on average
PASS_BYTES = 64_000_000          # shards that are sent to the tasks at once
HELD_TERMS = 200_000             # distinct terms that a task gathers before it passes them on
HELD_COUNTS = 8_000_000          # places in a task's arrays before it passes them on
HASH_SEED = 42                   # that of Spark's xxhash64

# A to Z in lower case; ASCII characters that are no letters part terms.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms(text: str) -> Iterator[list[bytes]]:
    """The text's runs of ASCII letters and non-ASCII characters, in UTF-8; in several lists if it is long."""
    data, at = text.encode("utf-8", "replace").translate(_TERMS), 0
    while len(data) - at > BLOCK_CHARS and (end := data.find(b" ", at + BLOCK_CHARS)) >= 0:
        yield data[at:end].split()
        at = end
    yield data[at:].split()


def hashes(keys) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k, HASH_SEED) for k in keys), np.uint64, len(keys))


class PerfectHash:
    """The numbers 0 to n - 1 for n distinct terms.

    Each level has twice as many places as terms left. A term that is alone in its place is settled there; the
    rest go on to the next level, with another hash. A term's number is how many settled places come before its own.
    """

    def __init__(self, keys: list[bytes]):
        left = hashes(keys)
        if len(np.unique(left)) < len(left):
            raise ValueError("two terms of a shard have the same 64-bit hash")
        self.levels, settled = [], 0
        while len(left):
            place = self.place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.levels.append((alone, np.cumsum(alone) - 1 + settled))
            settled += int(alone.sum())
            left = left[~alone[place]]
        self.keys = np.empty(len(keys), object)
        self.keys[self.numbers(hashes(keys))] = keys

    @staticmethod
    def place(h: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(h + np.array([level + 1], np.uint64) * MULTIPLIER) % np.uint64(size)).astype(np.int64)

    def numbers(self, h: np.ndarray) -> np.ndarray:
        """The number of each hashed term; some number or -1 for terms that are not in the set."""
        found, left = np.full(len(h), -1, np.int64), np.arange(len(h))
        for level, (alone, number) in enumerate(self.levels):
            place = self.place(h[left], level, len(alone))
            found[left[alone[place]]] = number[place[alone[place]]]
            left = left[~alone[place]]
        return found

    def look_up(self, keys: np.ndarray, h: np.ndarray) -> np.ndarray:
        """The number of each term, -1 for every term that is not in the set."""
        found = self.numbers(h)
        return np.where((found >= 0) & (self.keys[found] == keys), found, -1) if len(self.keys) else found


def frequent_terms(docs: DataFrame, least: int) -> DataFrame:
    """``lang`` and ``term`` of all terms that at least ``least`` documents of the language have."""
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter] = {}
        fresh = 0

        def found():
            return pd.DataFrame([(lang, term, n) for lang, own in held.items() for term, n in own.items()], columns=["lang", "term", "n"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                held.setdefault(lang, Counter()).update(set().union(*terms(text)))
                fresh += len(text)
                if fresh >= BLOCK_CHARS:
                    fresh = 0
                    if sum(map(len, held.values())) >= HELD_TERMS:
                        yield found()
                        held.clear()
        yield found()

    return (docs.select("lang", "text").mapInPandas(work, "lang string, term binary, n long")
            .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "term"))


def term_shards(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The kept terms in shards: ``shard``, ``lang``, ``part`` of ``parts``, ``keys`` and about how many ``bytes`` they take.

    Languages with many sources have smaller shards. Languages without kept terms have an empty one.
    """
    sizes = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources")).join(
        kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left")
    parts = F.greatest(F.lit(1), F.ceil(F.col("terms") / SHARD_TERMS), F.ceil(F.col("terms") * F.col("sources") / SHARD_COUNTS))
    sizes = save(sizes.select("lang", parts.alias("parts"), F.col("terms").isNull().alias("none")), "languages")
    # One row per language meets the terms, so they need not be shuffled by language.
    dealt = kept.join(sizes.drop("none"), "lang").withColumn("part", F.pmod(F.xxhash64("term"), F.col("parts"))).unionByName(
        sizes.where("none").select("lang", "parts", F.lit(None).cast("binary").alias("term"), F.lit(0).cast("long").alias("part")))
    return save(dealt.groupBy("lang", "part", "parts").agg(F.array_sort(F.collect_list("term")).alias("keys"))
                .select(F.monotonically_increasing_id().alias("shard"), "lang", "part", "parts", "keys",
                        F.aggregate("keys", F.lit(0), lambda n, k: n + F.octet_length(k) + 100).alias("bytes")), "term-shards")


def passes(shards: DataFrame) -> Iterator[list[int]]:
    """The numbers of the shards with terms, in lists that hold at most ``PASS_BYTES``."""
    held, size = [], 0
    for row in shards.where("bytes > 0").select("shard", "bytes").collect():
        if held and size + row.bytes > PASS_BYTES:
            yield held
            held, size = [], 0
        held.append(row.shard)
        size += row.bytes
    if held:
        yield held


def count_terms(docs: DataFrame, shards: DataFrame) -> DataFrame:
    """How often each source has each kept term: ``shard``, ``source``, ``counts`` (packed, by the terms' numbers), ``total``.

    Sources without a term of the shard have no row.
    """
    def counted(wanted: list[int]) -> DataFrame:
        tables: dict[str, tuple[int, dict]] = {}
        for row in shards.where(F.col("shard").isin(wanted)).collect():
            tables.setdefault(row.lang, (row.parts, {}))[1][row.part] = row.shard, PerfectHash([bytes(k) for k in row["keys"]])
        shared = docs.sparkSession.sparkContext.broadcast(tables)          # at most PASS_BYTES

        def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen: dict[tuple[str, str], Counter] = {}
            arrays: dict[tuple[int, str], np.ndarray] = {}
            fresh = 0

            def add_up():
                for (lang, source), own in seen.items():
                    keys, n = np.fromiter(own, object, len(own)), np.fromiter(own.values(), np.int64, len(own))
                    h = hashes(own)
                    parts, of_part = shared.value[lang]
                    part = h.view(np.int64) % parts
                    for p in np.unique(part).tolist():
                        if p in of_part:
                            shard, table = of_part[p]
                            at = table.look_up(keys[part == p], h[part == p])
                            array = arrays.setdefault((shard, source), np.zeros(len(table.keys), np.int64))
                            array[at[at >= 0]] += n[part == p][at >= 0]
                seen.clear()

            def found():
                return pd.DataFrame([(shard, source, pack(x)) for (shard, source), x in arrays.items()], columns=["shard", "source", "counts"])

            for batch in batches:
                for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                    if lang in shared.value:
                        own = seen.setdefault((lang, source), Counter())
                        for some in terms(text):
                            own.update(some)
                        fresh += len(text)
                    if fresh >= BLOCK_CHARS:
                        fresh = 0
                        if sum(map(len, seen.values())) >= HELD_TERMS:
                            add_up()
                        if sum(map(len, arrays.values())) >= HELD_COUNTS:
                            yield found()
                            arrays.clear()
            add_up()
            yield found()

        sums = (docs.select("lang", "source", "text").mapInPandas(work, "shard long, source string, counts binary")
                .rdd.map(lambda row: ((row.shard, row.source), unpack(row.counts))).reduceByKey(np.add)
                .map(lambda item: (*item[0], pack(item[1]), int(item[1].sum()))))
        return save(docs.sparkSession.createDataFrame(sums, schema), "term-counts")

    schema = "shard long, source string, counts binary, total long"
    return reduce(DataFrame.unionByName, map(counted, passes(shards)), docs.sparkSession.createDataFrame([], schema))


def billionths(counts: np.ndarray, whole) -> np.ndarray:
    """``counts / whole`` in billionths, rounded down, by long division: no step leaves 64 bits."""
    result, rest = np.zeros_like(counts), counts
    for _ in range(3):
        result = result * 1000 + rest * 1000 // whole
        rest = rest * 1000 % whole
    return result


def compare_sources(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language are apart, and the terms that each source has more often than its language.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty. A term's share is in billionths of all
    occurrences of kept terms, ``PRIOR`` added to each. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair``: another source, and the sum of the differences of all shares. Part ``term``: a term whose share is above that
    in the whole language, and by how much; the ``top`` highest only. Repeated rows count each time.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups = save(docs.select("lang", "source").distinct(), "groups")
    shards = term_shards(save(frequent_terms(docs, least), "frequent-terms"), groups)
    counts = count_terms(docs, shards)

    sizes = shards.groupBy("lang").agg(F.sum(F.size("keys")).alias("terms"))
    totals = counts.join(shards.select("shard", "lang"), "shard").groupBy("lang", "source").agg(F.sum("total").alias("total"))
    known = groups.join(totals, ["lang", "source"], "left").join(sizes, "lang").select(
        "lang", "source", (F.coalesce("total", F.lit(0)) + PRIOR * F.col("terms")).alias("whole"), "terms")
    # Every source of the language, also those without any term of the shard.
    cells = shards.select("shard", "lang", "keys").join(known, "lang").join(counts.drop("total"), ["shard", "source"], "left")
    whole = known.groupBy("lang").agg((F.sum("whole") - F.sum("terms") * PRIOR + F.max("terms") * PRIOR).alias("lang_whole"))

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        lang, sources, n = shard["lang"].iloc[0], shard["source"].tolist(), len(shard["keys"].iloc[0])
        names = PerfectHash([bytes(k) for k in shard["keys"].iloc[0]]).keys
        own = np.stack([np.zeros(n, np.int64) if c is None else unpack(c) for c in shard["counts"]])
        wholes = np.maximum(shard["whole"].to_numpy(np.int64), 1)[:, None]
        share = billionths(own + PRIOR, wholes)
        above = share - billionths(own.sum(axis=0) + PRIOR, max(int(shard["lang_whole"].iloc[0]), 1))
        alphabetic = np.empty(n, np.int64)
        alphabetic[np.argsort(names)] = np.arange(n)
        rows = []
        for i, source in enumerate(sources):
            apart = np.abs(share - share[i]).sum(axis=1).tolist()
            rows += [(lang, source, "pair", other, value) for j, (other, value) in enumerate(zip(sources, apart)) if j != i]
            at = np.flatnonzero((own[i] > 0) & (above[i] > 0))
            at = at[np.lexsort((alphabetic[at], -above[i][at]))[:top]]
            rows += [(lang, source, "term", names[t].decode(), int(above[i][t])) for t in at]
        return pd.DataFrame(rows, columns=["lang", "source", "part", "item", "value"])

    found = (cells.join(whole, "lang").groupBy("shard")
             .applyInPandas(compare, "lang string, source string, part string, item string, value long")
             .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Differences between the sources of each language in the documents, and the terms behind them."""
    return compare_sources(read(spark, root, "documents"))
