"""The whole pipeline on the smallest tables and on tables with nulls and repeated rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, odd_dir).columns == docs.columns


def test_run_gives_shards(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert out.columns == [*docs.columns, "place", "slot", "shard"]
    assert 0 < out.count() < docs.count() and out.where("shard is null").count() == 0
    assert out.select("doc_id").distinct().count() == out.count()


def test_shards_keep_the_mixed_order(spark, scratch_dir):
    rows = spark.range(600).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (600 - F.col("id")).cast("int")).alias("text"))
    rows.repartitionByRange(6, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{scratch_dir}/mixed")
    corpus_pipeline.shard(spark, spark.read.parquet(f"{scratch_dir}/mixed"), scratch_dir).write.parquet(f"{scratch_dir}/shards")
    placed = spark.read.parquet(f"{scratch_dir}/shards")
    assert [r["doc_id"] for r in placed.orderBy("place").collect()] == list(range(600))
