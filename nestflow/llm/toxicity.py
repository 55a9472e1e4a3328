"""Toxicity scores from subword embeddings.

A text is the average of the vectors of its characters' n-grams, taken inside words with their ends
marked; a linear softmax on the average gives its class. Vectors and softmax are trained together,
in numpy. Words that were never seen, such as misspelt ones, share most n-grams with known words and so
get nearly the same vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.tables import position, read
from nestflow.llm.text import MULTIPLIER, code_points, mixed, stretches

BUCKETS = 1 << 17
LENGTHS = (3, 4, 5)
DIMENSIONS = 8
TRAIN_ROWS = 3_000            # labelled rows of each class used for training, about; all if there are fewer
SLICE = 1_000_000             # n-grams of the training texts that a step handles at once
LEAST_TEXTS, LEAST_SHARE = 4, 0.003    # training texts, as a number and a share, that an n-gram must be in
ITERATIONS = 120
RATE = 0.3
DECAY = 1e-2
FLOOR = 1e-4                  # gradients well below this move a vector little, which keeps rare n-grams near 0
TOXIC_FROM = 0.7


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every character n-gram, and how many each text has, in the order of the texts."""
    # The line feed marks the start of the first word, so that its n-grams begin inside their own text.
    codes, first = code_points(["\n" + t.lower() for t in texts])
    letter = (codes >= 128) | ((codes >= 97) & (codes <= 122)) | ((codes >= 48) & (codes <= 57))
    values = np.where(letter, codes, 32).astype(np.uint64)
    seen = np.concatenate(([0], np.cumsum(~letter)))
    place, bucket = [], []
    for n in LENGTHS:
        size = len(values) - n + 1
        if size <= 0:
            continue
        # Only the first and last character may be a word's end.
        at = np.flatnonzero(seen[n - 1:n - 1 + size] == seen[1:1 + size])
        h = np.full(len(at), n, np.uint64)
        for j in range(n):
            h = h * MULTIPLIER + values[at + j]
        place.append(at)
        bucket.append((mixed(h) % np.uint64(BUCKETS)).astype(np.int32))
    if not place:
        return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
    place, bucket = np.concatenate(place), np.concatenate(bucket)
    owner = np.searchsorted(first, place, "right") - 1
    order = np.argsort(owner, kind="stable")
    return bucket[order], np.bincount(owner, minlength=len(texts))


@dataclass
class Model:
    """``pull``: each bucket's vector times the softmax weights of the toxic class; ``bias``: that class's bias."""

    pull: np.ndarray
    bias: float

    def score(self, texts) -> np.ndarray:
        pulled, sizes = np.zeros(len(texts)), np.zeros(len(texts))
        for owner, run in stretches(texts):
            bucket, own = ngrams(run)
            pulled += np.bincount(np.repeat(owner, own), self.pull[bucket], len(texts))
            sizes += np.bincount(owner, own, len(texts))
        return 1 / (1 + np.exp(-np.clip(pulled / np.maximum(sizes, 1) + self.bias, -500, 500)))


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of a text, and each one's share of all its n-grams."""
    counts = np.zeros(BUCKETS)
    for _, run in stretches([text]):
        counts += np.bincount(ngrams(run)[0], minlength=BUCKETS)
    bucket = np.flatnonzero(counts)
    return bucket.astype(np.int32), (counts[bucket] / max(counts.sum(), 1)).astype(np.float32)


def train(texts: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, seed: int = 5) -> Model:
    """Fit vectors and softmax to the features of labelled texts by Adam, both classes weighing alike."""
    sizes = np.array([len(bucket) for bucket, _ in texts])
    column, share = (np.concatenate(x) for x in zip(*texts))
    texts.clear()
    seen = np.bincount(column, minlength=BUCKETS)
    common = seen >= max(LEAST_TEXTS, LEAST_SHARE * len(sizes))
    kept = common[column]
    sizes = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[kept], minlength=len(sizes))
    column, share = (np.cumsum(common, dtype=np.int32) - 1)[column[kept]], share[kept]
    n = int(common.sum())
    ends = np.cumsum(sizes)
    cuts = np.unique([0, *np.searchsorted(ends, np.arange(SLICE, len(column), SLICE)), len(sizes)])
    slices = [(slice(a, b), slice(ends[a] - sizes[a], ends[b - 1]), np.repeat(np.arange(b - a), sizes[a:b])) for a, b in zip(cuts, cuts[1:])]

    # With two classes, what one loses the other gains: the toxic column of errors is enough.
    rng = np.random.default_rng(seed)
    parameters = [rng.normal(0, 0.01, (n, DIMENSIONS)), rng.normal(0, 1, (DIMENSIONS, 2)), np.zeros(2)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    weight = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    for step in range(1, ITERATIONS + 1):
        vectors, softmax, bias = parameters
        pull = vectors @ (softmax[:, 1] - softmax[:, 0])
        wrong, total = np.zeros(n), 0.0
        for rows, own, row in slices:
            odds = np.bincount(row, share[own] * pull[column[own]], rows.stop - rows.start) + bias[1] - bias[0]
            error = (1 / (1 + np.exp(-np.clip(odds, -500, 500))) - toxic[rows]) * weight[rows]
            wrong += np.bincount(column[own], share[own] * error[row], n)
            total += error.sum()
        by_bucket = wrong[:, None] * np.array([-1.0, 1.0])
        gradients = [by_bucket @ softmax.T, vectors.T @ by_bucket, total * np.array([-1.0, 1.0])]
        for i, (value, gradient, (mean, square)) in enumerate(zip(parameters, gradients, moments)):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient ** 2 - square)
            move = (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + FLOOR)
            parameters[i] = value - RATE * (move + DECAY * value)
    vectors, softmax, bias = parameters
    whole = np.zeros(BUCKETS, np.float32)
    whole[common] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return Model(whole, float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on a bounded sample of the documents in ``labels`` (``doc_id``, ``toxic``), drawn by a hash of their ids.

    Only the drawn ids are sent to the texts. Their n-grams are counted where the texts are, and one task
    trains on these counts; the driver gets the finished model.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    untrained = Model(np.zeros(BUCKETS, np.float32), -2.0)
    if len(sizes) < 2:
        return untrained
    part = position(F.col("doc_id"), seed=3) / F.lit(2.0 ** 63)
    drawn = known.where(part < F.when(F.col("toxic") == 1, TRAIN_ROWS / sizes[1]).otherwise(TRAIN_ROWS / sizes[0]))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                bucket, share = features(row.text)
                yield pd.DataFrame([(row.doc_id, row.toxic, bucket.tobytes(), share.tobytes())], columns=["doc_id", "toxic", "buckets", "shares"])

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts, toxic, last = [], [], None
        for batch in batches:
            for row in batch.itertuples():
                if row.doc_id != last:                          # repeated rows count once
                    texts.append((np.frombuffer(row.buckets, np.int32), np.frombuffer(row.shares, np.float32)))
                    toxic.append(row.toxic == 1)
                last = row.doc_id
        if len(set(toxic)) == 2:
            model = train(texts, np.array(toxic))
            yield pd.DataFrame({"pull": [model.pull.tobytes()], "bias": [model.bias]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")     # about 2 * TRAIN_ROWS ids
    model = (texts.mapInPandas(count, f"doc_id {kind}, toxic int, buckets binary, shares binary")
             .repartition(1).sortWithinPartitions("doc_id").mapInPandas(learn, "pull binary, bias double").collect())
    return Model(np.frombuffer(model[0].pull, np.float32), model[0].bias) if model else untrained


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row. Null and empty texts get the score of the bias alone.

    Without labels of both classes the model can't tell texts apart and gives all one low score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)     # of fixed size: one number per bucket

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return docs.select("doc_id", toxicity("text").alias("score"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(docs, read(spark, root, "labels").where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
