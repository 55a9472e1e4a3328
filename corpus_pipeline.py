"""Make a training corpus from raw documents: one operator after another, each on all that the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.decontamination import contamination, row_key
from nestflow.llm.mixing import mix_sources
from nestflow.llm.resampling import resample
from nestflow.llm.secret_scan import mask_secrets
from nestflow.llm.simhash import drop_near_duplicates
from nestflow.llm.tables import read, save


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that don't read like those labelled as good."""
    return resample(docs, read(spark, sf_dir, "labels")).where("chosen").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, width=3, max_distance=2)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a notable part is benchmark text."""
    found = contamination(docs, read(spark, sf_dir, "benchmark"))
    dropped = save(found.where("contaminated").select(F.col("key").alias("dropped_key")).distinct(), "contaminated")
    return docs.join(dropped, row_key() == dropped.dropped_key, "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets inside the texts by a mask; all documents stay."""
    masked = docs.withColumn("text", mask_secrets(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents to the target weights of their sources; ``epochs`` says how often to read each."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scan", hide_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus made from the table ``documents``; each stage's result is written and read again."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
