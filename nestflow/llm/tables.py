"""Tables by name, and the exact cut of an ordered stream at a budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.sources.written import save


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def cut_at_budget(items: DataFrame, budgets: DataFrame) -> DataFrame:
    """Where the prefix of each group's ordered items reaches the group's budget.

    ``items`` has ``grp``, ``pos`` (long, 0 or more) and ``amount``; ``budgets`` has one row per
    ``grp`` with ``budget`` and ``items`` (the group's row count, which only sizes the buckets).
    Returns ``grp`` and ``cut``: items with ``pos <= cut`` form the prefix, which includes the item
    that crosses the budget. Groups with no budget have no row.

    Positions are summed into about sqrt(items) buckets per group; only the bucket where the budget
    runs out is then put in order. So no task sorts a whole group, however large.
    """
    sized = budgets.where("budget > 0 and items > 0").select(
        "grp", "budget", F.ceil(F.sqrt("items")).cast("long").alias("n_buckets"))
    bucketed = items.join(sized, "grp").withColumn(
        "bucket", F.least(F.floor(F.col("pos") / F.lit(2.0 ** 63) * F.col("n_buckets")), F.col("n_buckets") - 1))
    sums = bucketed.groupBy("grp", "bucket").agg(F.sum("amount").alias("amount"), F.first("budget").alias("budget"))
    running = Window.partitionBy("grp").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    last = (sums.withColumn("before", F.coalesce(F.sum("amount").over(running), F.lit(0)))
            .where("before < budget")
            .groupBy("grp").agg(F.max("bucket").alias("bucket"), F.max("before").alias("before")))
    ordered = Window.partitionBy("grp").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    return (bucketed.join(last, ["grp", "bucket"])
            .groupBy("grp", "pos").agg(F.sum("amount").alias("amount"), F.first("before").alias("before"),
                                       F.first("budget").alias("budget"))
            .withColumn("before", F.col("before") + F.coalesce(F.sum("amount").over(ordered), F.lit(0)))
            .where("before < budget").groupBy("grp").agg(F.max("pos").alias("cut")))


def position(*cols, seed: int) -> F.Column:
    """A seeded pseudo-random long of 0 or more; equal rows get equal positions."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 1)
