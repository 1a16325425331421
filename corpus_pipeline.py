"""From raw documents to sharded training text.

Stages run in order, each on everything its predecessor kept: documents in no known language go, one
document of each group of near-copies stays, documents that hold benchmark items go, sources are mixed to
their target weights, and what is left is placed on shards. Between stages the documents are written to
the shared folder and read back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.benchmark_leaks import drop_leaking_documents
from panelcast.llm.language import fit_languages, keep_known_languages
from panelcast.llm.mixing import TARGET_WEIGHTS, mix_sources, source_domain
from panelcast.llm.placement import assign_shards
from panelcast.llm.simhash import drop_near_copies
from panelcast.session import new_run_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is accepted as one of the languages of the labelled documents."""
    return keep_known_languages(docs, fit_languages(docs))


def one_of_each_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by near fingerprints."""
    return drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return drop_leaking_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mixed to the target weights; a document chosen for two epochs is there twice."""
    return mix_sources(docs, [source_domain(), "lang", "source"], TARGET_WEIGHTS).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard."""
    return assign_shards(docs)


STAGES = [
    ("known_languages", known_languages),
    ("one_of_each_near_copy", one_of_each_near_copy),
    ("without_benchmark", without_benchmark),
    ("mixed_sources", mixed_sources),
    ("sharded", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
