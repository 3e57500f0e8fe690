"""Corpus pipeline: from raw documents to training shards in five stages.

Each stage takes ``(spark, docs, sf_dir)``, works on everything that the stage before it kept and returns a
DataFrame, which is written as Parquet and read again for the next stage.  All but the last return the columns of
``documents``; the last adds each document's ``shard`` and ``slot``, and slots follow the mix of the sources.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import decontaminate, mixing, quality, sharding, simhash
from fleetlens.session import checkpoint_root, table_path

#: Target weight of each source; None tempers the row counts.
WEIGHTS: dict[str | None, float] | None = None


def reject_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good_texts(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_duplicates(docs, "doc_id", "text")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.in_mix_order(docs, "doc_id", "source", WEIGHTS)


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sharding.shards_in_mix_order(docs, sharding.SHARDS, "doc_id", "source", WEIGHTS)


STAGES = [
    ("quality classifier", reject_poor_texts),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; their tables stay in a new folder under the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
