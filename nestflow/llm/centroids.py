"""K-means clustering by Lloyd's rounds, with the dimensions of the vectors shared out over the tasks.

Vectors of integers are stored in blocks of columns, a few thousand vectors to a row. A task that has such a
block needs only the same columns of the centroids. It finds that part of every distance; adding up a vector's
parts gives exact distances, and the smallest names its cluster. Each block of columns then takes its own
part of the new centroids from its vectors. All sums are of whole numbers, so the order of adding changes nothing.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.arrays import pack, unpack
from nestflow.llm.tables import read, save

WIDTH = 32                      # columns to a block
LARGEST = 1 << 27               # larger components could give squared distances beyond 64 bits
CLUSTERS = 16
ROUNDS = 3
DIMENSIONS = 64
SCALE = 64.0
SEED = 1


def column_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Written rows of ``chunk``, ``block``, ``ids`` (in a chunk's first block only) and ``part``, its packed columns."""
    starts = range(0, dimensions, WIDTH)

    def work(batches):
        for i, batch in enumerate(b for b in batches if b.num_rows):
            values = batch["vector"].flatten().to_numpy().reshape(batch.num_rows, dimensions)
            ids = pa.ListArray.from_arrays([0] + [batch.num_rows] * len(starts), batch["id"])
            yield pa.RecordBatch.from_pydict({
                "chunk": [TaskContext.get().partitionId() << 32 | i] * len(starts), "block": pa.array(range(len(starts)), pa.int32()),
                "ids": ids, "part": [pack(values[:, s:s + WIDTH]) for s in starts]})

    kind = vectors.schema["id"].dataType.simpleString()
    return save(vectors.mapInArrow(work, f"chunk long, block int, ids array<{kind}>, part binary"), "column-blocks")


def sliced(spark: SparkSession, centroids: np.ndarray) -> DataFrame:
    """The centroids in the same blocks of columns: one row each, of a size that the data does not change."""
    rows = [(b, pack(centroids[:, s:s + WIDTH])) for b, s in enumerate(range(0, centroids.shape[1], WIDTH))]
    return spark.createDataFrame(rows, "block int, centroids binary")


def nearest(blocks: DataFrame, slices: DataFrame, k: int) -> DataFrame:
    """Each chunk's clusters and squared distances, in the order of its vectors."""
    def partial(row) -> tuple[int, np.ndarray]:
        centroids = unpack(row.centroids).reshape(k, -1)
        values = unpack(row.part).reshape(-1, centroids.shape[1])
        distances = np.stack([np.square(values - c).sum(axis=1) for c in centroids], axis=1)
        return row.chunk, distances if distances.max() >= 1 << 31 else distances.astype(np.int32)

    def closest(item) -> tuple[int, bytes, bytes]:
        chunk, distances = item
        return chunk, pack(distances.argmin(axis=1)), pack(distances.min(axis=1))

    found = (blocks.join(slices, "block").select("chunk", "part", "centroids").rdd.map(partial)
             .reduceByKey(lambda a, b: np.add(a, b, dtype=np.int64)).map(closest))
    return save(blocks.sparkSession.createDataFrame(found, "chunk long, clusters binary, distances binary"), "nearest")


def moved(blocks: DataFrame, slices: DataFrame, near: DataFrame, k: int) -> DataFrame:
    """The centroids after each block of columns has taken the floor of its vectors' means; empty ones stay."""
    def sums(row) -> tuple[int, tuple[np.ndarray, bytes]]:
        clusters = unpack(row.clusters)
        values = unpack(row.part).reshape(len(clusters), -1)
        order = np.argsort(clusters, kind="stable")
        present, first = np.unique(clusters[order], return_index=True)
        total = np.zeros((k, values.shape[1] + 1), np.int64)
        total[present, :-1] = np.add.reduceat(values[order], first)
        total[:, -1] = np.bincount(clusters, minlength=k)
        return row.block, (total, row.centroids)

    def means(item) -> tuple[int, bytes]:
        block, (total, before) = item
        count = total[:, -1:]
        return block, pack(np.where(count > 0, total[:, :-1] // np.maximum(count, 1), unpack(before).reshape(k, -1)))

    found = (blocks.join(slices, "block").join(near.select("chunk", "clusters"), "chunk")
             .select("block", "part", "clusters", "centroids").rdd.map(sums)
             .reduceByKey(lambda a, b: (a[0] + b[0], a[1])).map(means))
    return save(blocks.sparkSession.createDataFrame(found, "block int, centroids binary"), "centroids")


def cluster(vectors: DataFrame, start: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors to the nearest of the centroids that ``rounds`` rounds of Lloyd's method make from ``start``.

    ``vectors`` has ``id`` and ``vector``, an array of whole numbers as long as each row of ``start``, without
    nulls and below ``LARGEST`` in size. Returns ``id``, ``cluster`` and ``distance`` (squared) of every row, and the
    final centroids. Ties go to the smaller cluster number. Repeated rows count each time; null ids are kept.
    """
    k, dimensions = start.shape
    blocks = column_blocks(vectors, dimensions)
    slices = sliced(vectors.sparkSession, start)
    near = nearest(blocks, slices, k)
    for _ in range(rounds):
        slices = moved(blocks, slices, near, k)
        near = nearest(blocks, slices, k)

    def listed(batches):
        for batch in batches:
            for ids, clusters, distances in zip(*(batch[c] for c in ("ids", "clusters", "distances"))):
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(unpack(clusters.as_py()), pa.int32()),
                                                  pa.array(unpack(distances.as_py()))], ["id", "cluster", "distance"])

    kind = vectors.schema["id"].dataType.simpleString()
    rows = blocks.where("block = 0").select("chunk", "ids").join(near, "chunk").mapInArrow(
        listed, f"id {kind}, cluster int, distance long")
    parts = {row.block: unpack(row.centroids).reshape(k, -1) for row in slices.collect()}     # k rows, however many vectors
    return rows, np.concatenate([parts[b] for b in sorted(parts)], axis=1) if parts else start


def whole_numbers(vector: Column) -> Column:
    """Each component times ``SCALE``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def usable(vector: Column) -> Column:
    """Whether a vector has the right length and no component that is null, not finite or too large to square."""
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < LARGEST, F.lit(False)))
    return (F.size(vector) == DIMENSIONS) & fits


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with its squared distance, the sums of these, and a digest of its centroid.

    Embeddings with a wrong length or a component that is no finite number have no row. Start centroids are the
    vectors whose ids hash lowest, so they don't depend on the order of the rows.
    """
    vectors = read(spark, root, "embeddings").where(usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), whole_numbers(F.col("embedding")).alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{SEED}:"), F.col("id").cast("string")), 256)
    start = [row.vector for row in vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(CLUSTERS).select("vector").collect()]
    if not start:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    rows, centroids = cluster(vectors, np.array(start, np.int64))
    rows = save(rows, "clustered")
    sums = {row.cluster: row.s for row in rows.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    clusters = spark.createDataFrame([(c, s, sum(sums.values()), digests[c]) for c, s in sums.items()],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(clusters, "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia",
                                                 "inertia", "centroid_sha256")
