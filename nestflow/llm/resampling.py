"""Keep documents that read like a target set, by importance resampling.

Two generative models over hashed word and word-pair counts are compared: one of texts known to be good
and one of the whole raw corpus. A text's importance weight is the ratio of its probabilities under
the two. Documents are drawn without replacement in proportion to their weights: Gumbel noise is
added to each log weight, and the k highest sums win.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.tables import cut_at_budget, position, read, save
from nestflow.llm.text import code_points, hash_runs, mixed, stretches

BUCKETS = 1 << 14
PRIOR = 5.0                    # occurrences added to each bucket of both models
LABELLED_ROWS = 40_000        # labelled rows used, about: half for the target model, half to part good from poor
SEED = 29


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text index of every word, run of signs, and pair of neighbours."""
    codes, first = code_points(texts)
    letter = (codes >= 128) | ((codes >= 48) & (codes <= 57)) | (((codes | 32) >= 97) & ((codes | 32) <= 122))
    kind = np.where(letter, 2, codes > 32).astype(np.int8)
    edge = np.flatnonzero(np.diff(kind, prepend=0, append=0))
    start, end = edge[:-1], edge[1:]
    seen = kind[start] > 0
    start, end = start[seen], end[seen]
    single = hash_runs(codes, start, end)
    owner = np.searchsorted(first, start, "right") - 1
    together = owner[1:] == owner[:-1]
    pair = mixed(single[:-1] * np.uint64(3) + single[1:])[together]
    return (np.concatenate((single, pair)) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate((owner, owner[1:][together]))


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in a column of texts; counted in the tasks, then added up."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, run in stretches(batch["text"]):
                total += np.bincount(features(run)[0], minlength=BUCKETS)
        bucket = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": bucket, "n": total[bucket]})

    counts = np.zeros(BUCKETS)
    found = texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[found["bucket"].to_numpy(int)] = found["n"]
    return counts


def log_weight(target: np.ndarray, raw: np.ndarray):
    """A function of texts: the log ratio of each text's probability under both models.

    The raw counts are first scaled to the size of the target's. So a bucket that is rare at that size
    weighs hardly anything, whichever of the two happens to hold it.
    """
    expected = raw * (target.sum() / max(raw.sum(), 1.0))
    ratio = np.log((target + PRIOR) / (expected + PRIOR))

    @F.pandas_udf("double")
    def weigh(texts: pd.Series) -> pd.Series:
        weights = np.zeros(len(texts))
        for text, run in stretches(texts):
            bucket, owner = features(run)
            weights += np.bincount(text[owner], ratio[bucket], len(texts))
        return pd.Series(weights)

    return weigh.asNondeterministic()       # so that a filter on the result doesn't weigh all texts again


def best_cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The log weight that parts good from poor rows with the fewest errors, both kinds counting alike."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    lost, caught = np.cumsum(good[order]) / good.sum(), np.cumsum(~good[order]) / (~good).sum()
    best = int(np.argmax(caught - lost))
    after = weights[order[min(best + 1, len(order) - 1)]]
    return float((weights[order[best]] + after) / 2)


def resample(docs: DataFrame, labels: DataFrame, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents with their columns, ``log_weight``, and ``chosen``: whether they are among the k drawn.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). A bounded sample of them is used. Half of its good rows make the
    target model and all documents the raw one. k is the number of documents whose log weight passes the cut that best
    parts good from poor rows in the other half. Null and empty texts have log weight 0. Equal rows are treated alike.
    Without any good label, or without a poor one, all documents are chosen. Columns of the two names are replaced.
    """
    labelled = labels.where("quality is not null").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    drawn = labelled.select(F.col("doc_id").alias("label_id"), "good", (F.xxhash64("doc_id") % 2 == 0).alias("target")).where(
        position(F.col("label_id"), seed=seed) / F.lit(2.0 ** 63) < LABELLED_ROWS / max(labelled.count(), 1))
    known = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(
        F.broadcast(drawn), F.col("doc_id") == F.col("label_id"))           # about LABELLED_ROWS ids
    target = feature_counts(known.where("good and target").select("text"))
    raw = feature_counts(docs.select(F.col(text_col).alias("text")))
    weigh = log_weight(target, raw)
    tried = known.where("not target").select("doc_id", "good", weigh("text").alias("w")).dropDuplicates(["doc_id"]).toPandas()
    cut = best_cut(tried["w"].to_numpy(), tried["good"].to_numpy(bool)) if target.any() else -np.inf

    uniform = (position(F.xxhash64(F.col(id_col), F.col(text_col)), seed=seed) + F.lit(0.5)) / F.lit(2.0 ** 63)
    place = highest_first(F.col("log_weight") - F.log(-F.log(uniform)))
    weighed = docs.withColumn("log_weight", weigh(F.col(text_col)))
    ranked = save(weighed.select(F.lit(0).alias("grp"), "log_weight", place.alias("pos"), F.lit(1).alias("amount")), "weights")
    k = ranked.where(F.col("log_weight") >= F.lit(cut)).count()
    budgets = docs.sparkSession.createDataFrame([(0, k, ranked.count())], "grp int, budget long, items long")
    last = cut_at_budget(ranked.drop("log_weight"), budgets).first()
    # A row's place follows from the row alone, so it is found again here instead of being joined to the texts.
    return weighed.withColumn("chosen", place <= F.lit(last.cut if last else -1))


def highest_first(score: Column) -> Column:
    """A long of 0 or more that falls as the score rises, spread so that scores near 0 lie far apart."""
    spread = F.signum(score) * F.log1p(F.abs(score)) / 64
    return ((F.lit(0.5) - F.greatest(F.lit(-0.49), F.least(F.lit(0.49), spread))) * F.lit(2.0 ** 63)).cast("long")


def quality_resampling(spark: SparkSession, root: str) -> DataFrame:
    """Each document's importance weight and whether the resampling keeps it."""
    return resample(read(spark, root, "documents"), read(spark, root, "labels")).select("doc_id", "log_weight", "chosen")
