"""Near-duplicate documents by SimHash, with candidates from Golay-code fuzzy hashing.

A fingerprint has 64 bits; two texts are linked when their fingerprints differ in few of them. The
fingerprint is cut into three segments of at most 23 bits. The (23, 12) Golay code has a codeword
within 3 bits of every 23-bit word, and two words that differ in at most 2 bits always share a
codeword within 4 bits. A word has one or six such codewords: its fuzzy keys. With at most 2 bits
different, one of three segments is equal and each of the others shares a fuzzy key. So the value
of one segment with a fuzzy key of the next one finds every pair, at about 34 bits of precision.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.tables import read, save
from nestflow.operators.components import connected_components

SEGMENTS = ((0, 22), (22, 21), (43, 21))     # first bit and width
GENERATOR = 0b101011100011                   # generator polynomial of the binary Golay code
MAX_DISTANCE = 2                             # largest bit distance that the fuzzy keys are sure to find
CROWDED = 64                                 # fingerprints under one key from which midpoints are used
HASH_SEED = 42
BLOCK = 200_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, width: int) -> int:
    """The SimHash of a text's word shingles. Texts without words (or null) give zero."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    reach = min(width, len(words)) - 1
    first, last = starts[:len(words) - reach].tolist(), ends[reach:].tolist()
    ones = np.zeros(64, np.int64)
    for i in range(0, len(first), BLOCK):
        shingles = map(joined.__getitem__, map(slice, first[i:i + BLOCK], last[i:i + BLOCK]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(first), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, width: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fp`` (the 64 bits as a long) of every row."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, width) for t in texts], np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col)).alias("fp"))


@cache
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each 23-bit word, and per syndrome the error patterns of at most 4 bits (-1: none)."""
    syndrome = np.zeros(1 << 23, np.uint16)
    for bit in range(23):
        rest = 1 << bit
        for shift in range(22 - 11, -1, -1):
            if rest >> (shift + 11) & 1:
                rest ^= GENERATOR << shift
        syndrome[1 << bit:2 << bit] = syndrome[:1 << bit] ^ rest
    patterns = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            patterns[syndrome[error]].append(error)
    return syndrome, np.array([p + [-1] * (6 - len(p)) for p in patterns], np.int32)


def fuzzy_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All keys of the fingerprints, and the index of the fingerprint that each belongs to."""
    syndrome, patterns = golay_tables()
    parts = [(fps >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1) for first, width in SEGMENTS]
    keys, owner = [], []
    for i, exact in enumerate(parts):
        fuzzy = parts[(i + 1) % len(parts)]
        errors = patterns[syndrome[fuzzy]]
        row, column = np.nonzero(errors >= 0)
        codeword = fuzzy[row] ^ errors[row, column]
        keys.append((codeword << 24 | exact[row]) * 4 + i)
        owner.append(row)
    return np.concatenate(keys), np.concatenate(owner)


def near_links(fps: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that join all of the distinct fingerprints ``fp`` within ``max_distance`` bits.

    Fingerprints under one key are joined in pairs and verified. Where a key has many, all pairs would
    grow with their square; these fingerprints are linked through midpoints instead: two values that
    differ in at most two bits are both within one bit of some value between them, and everything
    within one bit of the same value is at most two bits apart. Both ways are exact.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be 0 to {MAX_DISTANCE}")
    if max_distance == 0:
        return fps.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)

    def keyed(batches):
        for batch in batches:
            values = batch["fp"].to_numpy(np.int64)
            keys, owner = fuzzy_keys(values.view(np.uint64))
            yield pd.DataFrame({"key": keys, "fp": values[owner]})

    keys = save(fps.mapInPandas(keyed, "key long, fp long"), "fuzzy-keys")
    sizes = save(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "key-sizes")
    few = keys.join(sizes.where(F.col("n") <= CROWDED).select("key"), "key")
    pairs = (few.withColumnRenamed("fp", "a").join(few.withColumnRenamed("fp", "b"), "key")
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
             .select("a", "b"))
    crowd = keys.join(sizes.where(F.col("n") > CROWDED).select("key"), "key").select("fp").distinct()
    return pairs.unionByName(midpoint_links(crowd, max_distance))


def midpoint_links(fps: DataFrame, max_distance: int) -> DataFrame:
    """Links that join all fingerprints within ``max_distance`` bits (1 or 2), in linear space."""
    flips = F.expr("concat(array(fp), transform(sequence(0, 63), i -> fp ^ shiftleft(1L, i)))")
    near = fps.select("fp", F.explode(flips).alias("middle"))
    if max_distance == 1:
        other = fps.select(F.col("fp").alias("middle"))
        return near.where("fp < middle").join(other, "middle").select(F.col("fp").alias("a"), F.col("middle").alias("b"))
    centres = near.groupBy("middle").agg(F.min("fp").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return near.join(centres, "middle").where("fp <> a").select("a", F.col("fp").alias("b"))


def near_duplicates(docs: DataFrame, width: int, max_distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document with its SimHash and the group of near duplicates that it belongs to.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``: the smallest id
    that can be reached over links between fingerprints at most ``max_distance`` bits apart. Equal
    fingerprints are first merged, so thousands of copies count as one. Null texts and texts without
    words have fingerprint zero and are linked like any other. Repeated rows are returned as often as
    they came; a null id gets a component only through other rows.
    """
    hashed = save(fingerprints(docs, width, id_col, text_col), "fingerprints")
    distinct = save(hashed.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = save(connected_components(near_links(distinct.select("fp"), max_distance)), "groups")
    grouped = distinct.join(groups, distinct.fp == groups.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = save(grouped.join(smallest, "component").select("fp", "component_id"), "named")
    return hashed.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, at most 2 different bits."""
    return near_duplicates(read(spark, root, "documents"), width=3)


def drop_near_duplicates(docs: DataFrame, width: int, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, with all its columns.

    Rows that repeat an id count as one document. Documents without an id can't be told apart and all stay.
    """
    groups = near_duplicates(docs, width, max_distance)
    kept = save(groups.where("doc_id = component_id").groupBy("component_id").agg(F.count(F.lit(1)).alias("n")), "kept")
    single, several = kept.where("n = 1"), kept.where("n > 1")
    # Nearly all documents stay, so this is planned as a shuffle join at every size.
    once = docs.join(single.hint("merge"), docs.doc_id == single.component_id, "left_semi")
    repeated = docs.join(several, docs.doc_id == several.component_id, "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(repeated).unionByName(docs.where("doc_id is null"))
