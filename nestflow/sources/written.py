"""Intermediate tables written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nestflow.config import new_run_folder


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Cuts the lineage, survives lost executors, and tells the planner the true size, so that it
    broadcasts the table in later joins only if it is small.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
