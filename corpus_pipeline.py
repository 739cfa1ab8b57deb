"""Turns raw documents into a sharded training corpus, one stage after another.

Each stage is a function of (spark, docs, data_dir). Its result is written as Parquet and read
again as the next stage's ``docs``, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actuaria.llm import decontamination, language, mixing, sharding, simhash
from actuaria.session import ensure_checkpoint_dir


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return language.reject_unknown(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that are mostly benchmark."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order that holds every source at its target share."""
    return mixing.mix_sources(docs).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Name the shard of each document, and order each shard by ``place``: where the files that ``docs`` is read from have the row.

    Spark reads files in an order of its own, so only this column keeps the mixed order.
    """
    file = lambda part: F.regexp_extract("_metadata.file_name", part, 1).try_cast("int")
    place = F.struct(file(r"^part-(\d+)").alias("part"), file(r"-c(\d+)\.").alias("file"), F.col("_metadata.row_index").alias("row"))
    return sharding.assign_shards(docs.withColumn("place", place), sharding.shard_names(sharding.SHARDS), apart=["place"]) \
        .orderBy("shard", "place")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", remove_benchmarks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``. Results of stages go to the shared checkpoint folder."""
    folder = posixpath.join(ensure_checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
