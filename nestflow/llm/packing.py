"""Pack tokenized documents into as few training sequences of fixed length as possible.

Every partition packs its own pieces by best fit, longest first. How many sequences all pieces need at
least follows from dual feasible functions: these give each length a share of a sequence, such that what fits
into one never has more than a whole share. The shares add up over partitions. A partition that uses no more
sequences than its shares is done. The others hand on the pieces of their sequences with room left,
which are mixed and packed again, in ever fewer partitions, until the bound is reached or one partition
holds them all.
"""

from __future__ import annotations

import os
import re
from array import array
from base64 import b64decode
from collections.abc import Iterator
from functools import cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nestflow.llm.tables import read, save

CAPACITY = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k"
GROUP_ROWS = 50_000            # pieces that are packed together at most
BATCH_TOKENS = 2_000_000       # tokens that a task holds before it passes them on
KEPT_WORDS, KEPT_LENGTH = 300_000, 100
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The tokenizer never joins characters across these parts: a word with the one space before it, or other white space.
PARTS = re.compile(f"[{SPACE}]?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])")


# How the vocabulary's tokenizer splits a text before it merges characters.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder(dict):
    """Token ids, as little-endian 32-bit numbers, of each part of a text; parts that were seen are kept.

    Two libraries give the same ids: one is several times as fast on words, the other also takes very long parts.
    """

    def __init__(self, definition: str, ranks: str):
        super().__init__()
        self.whole = Tokenizer.from_str(definition)
        self.whole.encode_special_tokens = True           # their names in a text are ordinary text
        merges = {b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        self.words = tiktoken.Encoding("words", pat_str=SPLITS, mergeable_ranks=merges, special_tokens={})

    def __missing__(self, part: str) -> bytes:
        if len(part) > KEPT_LENGTH:
            return array("I", self.whole.encode(part, add_special_tokens=False).ids).tobytes()
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[part] = ids = array("I", self.words.encode_ordinary(part)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PARTS.findall(text)))


@cache
def encoder(definition: str, ranks: str) -> Encoder:
    return Encoder(definition, ranks)


def tokenize(docs: DataFrame, vocabulary: str, end_id: int = END_ID, capacity: int = CAPACITY,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents' tokens in pieces: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``, 32-bit numbers as bytes.

    ``vocabulary`` is the path of a byte-level vocabulary without its ending: ``.json`` is the tokenizer's definition and
    ``.tiktoken`` has the same tokens as ranks. Only the driver must reach them. Each document ends with ``end_id``; null and empty texts have only that. Documents longer than ``capacity`` are
    cut into pieces of that length, the first of which may be shorter. Repeated rows are repeated documents.
    """
    files = [Path(f"{vocabulary}.{ending}").read_text("utf-8") for ending in ("json", "tiktoken")]
    shared = docs.sparkSession.sparkContext.broadcast(files)             # of fixed size
    end = np.array([end_id], "<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(*shared.value).encode
        for batch in batches:
            row, piece, start, ids, held = [], [], [], [], 0

            def found():
                return pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()), "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary())})

            for i, text in enumerate(batch["text"]):
                tokens = encode(text.as_py() or "") + end
                size = len(tokens) // 4
                cuts = [0, *range(size % capacity or capacity, size, capacity), size]
                for n, (first, last) in enumerate(zip(cuts, cuts[1:])):
                    row.append(i), piece.append(n), start.append(first), ids.append(tokens[4 * first:4 * last])
                held += size
                if held >= BATCH_TOKENS:
                    yield found()
                    row, piece, start, ids, held = [], [], [], [], 0
            if row:
                yield found()

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(work, f"doc_id {kind}, piece int, start long, length long, ids binary")


def feasible_functions(capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each function, the shares of the lengths 0 to ``capacity`` as whole numbers, and what makes a whole share.

    The first kind leaves out lengths below a limit and counts those that leave less than it as whole. The second
    rounds multiples of the length down.
    """
    length = np.arange(capacity + 1)
    limit = np.arange(capacity // 2 + 1)[:, None]
    first = np.where(length > capacity - limit, capacity, np.where(length < limit, 0, length))
    k = np.arange(1, min(capacity, 100))[:, None]
    even = (k + 1) * length % capacity == 0
    second = np.where(even, k * length, (k + 1) * length // capacity * capacity)
    return np.concatenate((first, second)), np.concatenate((np.full(len(first), capacity), capacity * k[:, 0]))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each piece's sequence and place there, and how much room each sequence has left; longest pieces go first."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, left = 0, []                                     # bit r of rooms: some sequence has room for r tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(left)
            left.append(capacity)
        sequence[i], offset[i], left[at] = at, capacity - room, room - size
        if left[at]:
            by_room[left[at]].append(at)
            rooms |= 1 << left[at]
    return sequence, offset, np.array(left, np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS) -> DataFrame:
    """All rows with ``sequence_id`` and ``offset``: where each piece of ``length`` 1 to ``capacity`` is placed.

    Pieces fill their sequence from 0 without gaps. Other columns are kept, those two replaced. Repeated rows are
    placed each; without rows the result is empty.
    """
    todo = save(pieces.drop("sequence_id", "offset"), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for row in todo.groupBy("length").count().collect():              # at most one row per length
        counts[row["length"]] = row["count"]
    functions, wholes = feasible_functions(capacity)
    totals = functions @ counts
    best = int(np.argmax(totals / wholes))
    share, whole, bound = functions[best], int(wholes[best]), int(max(-(-totals // wholes)))
    fields = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in todo.schema)}, sequence_id long, offset long, open boolean"

    def packer(turn: int):
        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part, held = TaskContext.get().partitionId(), []

            def placed(n: int):
                rows = pa.Table.from_batches(held)
                lengths = rows["length"].to_numpy()
                sequence, offset, left = best_fit(lengths, capacity)
                loose = len(left) * whole > int(share[lengths].sum())
                number = (((turn << 24 | part) << 16 | n) << 17) + sequence
                for name, column in (("sequence_id", number), ("offset", offset), ("open", (left[sequence] > 0) & loose)):
                    rows = rows.append_column(name, pa.array(column))
                return rows.to_batches()

            n = 0
            for batch in batches:
                for first in range(0, batch.num_rows, group_rows):
                    cut = batch.slice(first, group_rows)
                    if held and sum(b.num_rows for b in held) + cut.num_rows > group_rows:
                        yield from placed(n)
                        n, held = n + 1, []
                    held.append(cut)
            if held:
                yield from placed(n)
        return work

    done, used, turn, groups = [], 0, 0, None
    while True:
        packed = save(todo.mapInArrow(packer(turn), fields), "packed")
        figures = packed.groupBy("open").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("offset") == 0).alias("sequences")).collect()
        rows, sequences = next(((f["rows"], f["sequences"]) for f in figures if f["open"]), (0, 0))
        used += sum(f["sequences"] for f in figures if not f["open"])
        fewer = -(-rows // group_rows)
        if not rows or used + sequences <= bound or groups is not None and fewer >= groups:
            return reduce(DataFrame.unionByName, [*done, packed]).drop("open")
        done.append(packed.where("not open"))
        todo, groups, turn = packed.where("open").select(*todo.columns).repartition(fewer), fewer, turn + 1


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens, with a checksum of its token ids."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = tokenize(read(spark, root, "documents"), vocabulary)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
