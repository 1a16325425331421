"""The whole pipeline on small tables, clean and dirty."""

from __future__ import annotations

import pytest

import corpus_pipeline
from panelcast.llm.benchmark_leaks import find_leaks
from panelcast.llm.simhash import near_copy_groups


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_stages_take_effect(spark, request, tables):
    folder = request.getfixturevalue(tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "slot", "shard"]
    kept = result.dropDuplicates(["doc_id"]).persist()
    assert 0.5 * docs.count() < kept.count() < docs.count()
    assert find_leaks(kept, spark.read.parquet(f"{folder}/benchmark.parquet")).count() == 0
    assert near_copy_groups(kept).where("component_id <> doc_id").count() == 0
    assert kept.where("text is null").count() == 0


def test_empty_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf001)
    assert docs.count() == 0
