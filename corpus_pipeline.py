"""From raw documents to training shards: the stages of the corpus pipeline, in order.

Each stage takes the documents that the one before it kept, written as Parquet, and the folder of the source tables.
All but the last return the columns of ``documents``; the last adds each document's shard and its place there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadrank.llm.decontamination import without_benchmark
from leadrank.llm.jaccard import without_near_duplicates
from leadrank.llm.mixing import mixed_documents
from leadrank.llm.quality import keep_good
from leadrank.llm.sharding import into_shards
from leadrank.llm.store import table, written


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat a passage of a benchmark."""
    return without_benchmark(docs, table(spark, data_dir, "benchmark"))


def weighted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents as often as the mix of sources wants them."""
    return mixed_documents(docs)


def sharded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents out to shards of nearly equal bytes."""
    return into_shards(docs)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark passages", uncontaminated_documents),
    ("source mix", weighted_documents),
    ("shards", sharded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
