"""From raw documents to training shards, in five stages.

Each stage works on all that the one before it kept. Its result is written as Parquet to the
shared work folder and read again, so a lost executor costs at most the current stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.llm.decontamination import drop_leaked
from caseflow.llm.jobs import N_SHARDS
from caseflow.llm.mixing import mix_sources
from caseflow.llm.near_duplicates import keep_one_per_group
from caseflow.llm.quality_rules import keep_by_rules
from caseflow.llm.shards import shard_documents
from caseflow.session import cut_lineage, read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the others go."""
    return keep_by_rules(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaked(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated to their sources' target weights, in random order."""
    return mix_sources(docs, numbered=False)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return shard_documents(docs, N_SHARDS)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_unleaked),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
