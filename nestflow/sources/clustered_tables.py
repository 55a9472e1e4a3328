"""Account-owned tables stored in buckets of their account key.

Repeated backfills and refreshes join and group these tables by account. From buckets they do so where the rows
lie; from plain files, each run shuffles every table again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.config import ACCOUNT_KEY_COLUMN, ACCOUNT_OWNED_TABLES, PROFILE_TABLES, new_run_folder
from nestflow.sources.document_store import buckets_for
from nestflow.sources.tables import TableSet, union_all

CLUSTERED = tuple(name for name in PROFILE_TABLES if name in ACCOUNT_OWNED_TABLES)


@dataclass
class ClusteredTables(TableSet):
    """A table set whose account-owned tables come from the catalog tables ``<prefix>_<name>``; others from ``root``."""

    prefix: str = "clustered"

    def fresh(self, spark: SparkSession | None = None) -> ClusteredTables:
        return ClusteredTables(spark or self.spark, self.root, self.fmt, prefix=self.prefix)

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.prefix}_{name}") if name in CLUSTERED else super().table(name)


def bucket_of(name: str, buckets: int) -> F.Column:
    """The bucket that Spark stores a row in. Rows without an account share one."""
    return F.pmod(F.hash(ACCOUNT_KEY_COLUMN[name]), F.lit(buckets))


def cluster_tables(tables: TableSet, folder: str, prefix: str, buckets: int) -> ClusteredTables:
    """Write the account-owned tables to ``folder`` in the same number of buckets each, and enter them in the catalog.

    Every bucket is written by one task, or by several if it is much larger than the others, so an account with
    very many rows doesn't hold up the rest.
    """
    for name in CLUSTERED:
        key = ACCOUNT_KEY_COLUMN[name]
        (tables[name].withColumn("_bucket", bucket_of(name, buckets)).hint("rebalance", "_bucket").drop("_bucket")
         .write.bucketBy(buckets, key).sortBy(key).option("path", f"{folder}/{name}").saveAsTable(f"{prefix}_{name}"))
    return ClusteredTables(tables.spark, tables.root, tables.fmt, prefix=prefix)


def clustered_profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store the account-owned tables in buckets by account key; returns the rows of each table and bucket."""
    tables = TableSet(spark, root)
    buckets = buckets_for(tables["account"].count())
    stored = cluster_tables(tables, new_run_folder(spark, "clustered-tables"), f"clustered_{uuid.uuid4().hex[:12]}", buckets)
    rows = [stored[name].select(F.lit(name).alias("table_name"), bucket_of(name, buckets).alias("bucket")) for name in CLUSTERED]
    return union_all(rows).groupBy("table_name", "bucket").agg(F.count(F.lit(1)).alias("row_count"))
