"""Where messages go: a Parquet outbox partitioned by batch id, or a Kafka topic.

Writing a batch replaces exactly that batch's partition (dynamic partition overwrite), so a
replayed batch ends up stored once. Each batch also gets a marker row without a topic, which readers
leave out: so a batch that has become empty still replaces what it held before. A Kafka topic keeps every
message, so a replayed batch is sent again and readers take the last message per key. The Kafka writer needs
the Spark Kafka connector on the class path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.config import DEFAULT_TOPIC, path_exists

OUTBOX_SCHEMA = "topic string, key string, value string, batch_id bigint"


@dataclass
class Outbox:
    spark: SparkSession
    folder: str
    topic: str = DEFAULT_TOPIC

    def write(self, messages: DataFrame, batch_id=None, batches: range | None = None) -> None:
        """Store ``(key, value)`` rows under ``batch_id``, replacing what that batch held.

        ``batch_id`` may also be a column of ``messages`` (pass None), to publish several batches
        in one write; ``batches`` then names all batches to replace, those without messages included.
        """
        if batch_id is None:
            out = messages          # each task writes a file to every batch it has rows of; nothing is moved for that
        else:
            out = messages.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
            batches = range(int(batch_id), int(batch_id) + 1)
        rows = out.select(F.lit(self.topic).alias("topic"), "key", "value", F.col("batch_id").cast("bigint"))
        if batches:
            text = F.lit(None).cast("string")
            rows = rows.unionByName(self.spark.range(batches.start, batches.stop, numPartitions=1).select(
                text.alias("topic"), text.alias("key"), text.alias("value"), F.col("id").alias("batch_id")))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy("batch_id").parquet(self.folder))

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], OUTBOX_SCHEMA)
        rows = self.spark.read.schema(OUTBOX_SCHEMA).parquet(self.folder)
        return rows.where(F.col("topic").isNotNull()).select("topic", "batch_id", "key", "value")

    def batch(self, batch_id: int) -> DataFrame:
        return self.read().where(F.col("batch_id") == F.lit(int(batch_id)))


@dataclass
class KafkaTopic:
    """A Kafka topic to publish to, in place of an :class:`Outbox`."""

    servers: str
    topic: str = DEFAULT_TOPIC
    options: dict | None = None

    def write(self, messages: DataFrame, batch_id: int) -> None:
        write_to_kafka(messages, self.topic, self.servers, self.options)


def write_to_kafka(messages: DataFrame, topic: str, bootstrap_servers: str, options: dict | None = None) -> None:
    """Publish ``(key, value)`` rows, with ``part`` and ``parts`` if they have them, with the Spark Kafka connector."""
    columns = [F.col("key").cast("string"), F.col("value").cast("string")]
    if "parts" in messages.columns:          # parts of large messages travel with their number
        columns.append(F.array(*[F.struct(F.lit(c).alias("key"), F.encode(F.col(c).cast("string"), "UTF-8").alias("value"))
                                 for c in ("part", "parts")]).alias("headers"))
    writer = (messages.select(*columns)
              .write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def latest_per_key(outbox_rows: DataFrame, order_col: str = "batch_id") -> DataFrame:
    """Compact messages to the last one per key, as a compacted topic keeps them."""
    last = (outbox_rows.groupBy("key")
            .agg(F.max_by(F.struct(F.col(order_col).alias("_o"), F.col("value").alias("_v")), F.col(order_col)).alias("_m")))
    return last.select("key", F.col("_m._o").alias(order_col), F.col("_m._v").alias("value"))
