"""Hard negatives against all pairs scored one by one."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from panelcast.llm import hard_negatives
from panelcast.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def plain_negatives(anchors, rows, positives=5, negatives=10):
    """The same result from nested loops over whole tables of (vec_id, label, embedding)."""
    def whole(table):
        return {(i, l, tuple(math.floor(256 * x) for x in v)) for i, l, v in table
                if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}

    out, candidates = [], whole(rows)
    for i, label, v in whole(anchors):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, m) for j, m, w in candidates if j != i and len(w) == len(v))
        for p, j, _ in [row for row in scored if row[2] == label][:positives]:
            fit = [row for row in scored if row[2] != label and 30 * -p <= 100 * -row[0] <= 90 * -p][:negatives]
            out += [(i, j, rank + 1, k, -p, -s) for rank, (s, k, _) in enumerate(fit)]
    return sorted(out)


def test_equals_all_pairs(spark, odd, monkeypatch):
    monkeypatch.setattr(hard_negatives, "FIRST_STEP", 8)
    vectors = spark.read.parquet(f"{odd}/embeddings.parquet")
    rows = [(r.vec_id, r.label, r.embedding) for r in vectors.collect()]
    found = mine_hard_negatives(vectors.where("vec_id % 10 = 0"), vectors)
    expected = plain_negatives([r for r in rows if r[0] is not None and r[0] % 10 == 0], rows)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_ties_odd_rows_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 7)
    monkeypatch.setattr(hard_negatives, "CHUNK_ANCHORS", 3)
    rows = [(i, i % 3, [0.1 * (i % 4), 0.5, -0.2 * (i % 5)]) for i in range(40)]
    rows += [rows[4], rows[4], (50, None, [1.0, 1.0, 1.0]), (None, 1, [1.0, 1.0, 1.0]), (51, 1, None), (52, 1, [1.0, None, 1.0]),
             (53, 1, [1.0, math.nan, 1.0]), (54, 1, [1.0, math.inf, 1.0]), (55, 1, [0.0, 0.0, 0.0]), (56, 2, [1.0, 2.0]), (57, 2, []),
             (58, 7, [9.0, 9.0, 9.0]), (59, 1, [-3.0, -2.5, 1.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    float_rows = [(r.vec_id, r.label, r.embedding) for r in vectors.collect()]
    found = mine_hard_negatives(vectors, vectors)
    assert sorted(map(tuple, found.collect())) == plain_negatives(float_rows, float_rows)


def test_large_numbers_stay_exact(spark):
    rows = [(i, i % 2, [1e5 + i, 2e5 - i, 3e5]) for i in range(12)]
    vectors = spark.createDataFrame([(i, l, v) for i, l, v in rows], "vec_id long, label int, embedding array<double>")
    found = mine_hard_negatives(vectors, vectors.withColumn("embedding", F.expr("transform(embedding, x -> if(vec_id < 6, x, x * 0.5))")))
    halved = [(i, l, v if i < 6 else [x * 0.5 for x in v]) for i, l, v in rows]
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, halved)


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, empty).count() == 0
