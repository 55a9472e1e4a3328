"""Source tables under one storage prefix.

Tables are read fresh on every call, so a refresh cycle always sees the current files. The six
small lookups are stored together in one ``lookups`` table and are resolved by kind.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from nestflow.config import LOOKUP_KINDS, REGISTERED_TABLES


@dataclass
class TableSet:
    """The tables of one storage prefix, read as ``<root>/<name>.<format>`` (or a folder of that name).

    Each table is opened once per TableSet (listing its files and reading its schema), and the
    same DataFrame is handed out on every later request. A long-running job takes a
    :meth:`fresh` set per cycle, so every cycle sees the files as they are then.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        suffix = ".parquet" if self.fmt == "parquet" else ""
        return f"{self.root.rstrip('/')}/{name}{suffix}"

    def fresh(self, spark: SparkSession | None = None) -> "TableSet":
        """The same tables, opened anew (in ``spark`` when given, e.g. a streaming trigger's session)."""
        return TableSet(spark or self.spark, self.root, self.fmt)

    def table(self, name: str) -> DataFrame:
        """The rows of a table; lookup kinds resolve to their rows of ``lookups``."""
        if name in LOOKUP_KINDS:
            return self.lookup(name)
        if name not in self._cache:
            self._cache[name] = self.spark.read.format(self.fmt).load(self.path(name))
        return self._cache[name]

    def lookup(self, kind: str) -> DataFrame:
        """Rows of one lookup kind, without the kind column."""
        return (self.table("lookups").where(F.col("lookup") == F.lit(kind))
                .select("id", "name", "status", "operationType"))

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


def register_tables(spark: SparkSession, root: str, names=REGISTERED_TABLES, fmt: str = "parquet",
                    prefix: str = "") -> DataFrame:
    """Attach every named table as a temp view and report which ones resolved.

    A table that cannot be read is reported as not attached rather than failing the job, and
    attaching again simply replaces the views. Row counts are computed in one Spark job over the
    union of the attached tables, not one job per table.
    """
    tables = TableSet(spark, root, fmt)
    attached, counted = [], []
    for name in names:
        try:
            df = tables.table(name)
            df.schema  # resolves the path and schema, raising if the table is missing
        except AnalysisException:
            attached.append((name, False))
            continue
        df.createOrReplaceTempView(prefix + name)
        attached.append((name, True))
        counted.append(df.select(F.lit(name).alias("table_name")))
    status = spark.createDataFrame(attached, "table_name string, attached boolean")
    if not counted:
        return status.withColumn("row_count", F.lit(None).cast("bigint"))
    counts = union_all(counted).groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    # an attached but empty table has no rows in the union and still counts 0
    return (status.join(counts, "table_name", "left")
            .select("table_name", "attached",
                    F.when(F.col("attached"), F.coalesce("row_count", F.lit(0)))
                    .cast("bigint").alias("row_count")))


def union_all(frames):
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def register_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Attach the thirty tables the refresh job knows under ``root`` and report their status."""
    return register_tables(spark, root)
