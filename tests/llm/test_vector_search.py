"""Nearest vectors against brute force, with copies, ties and unusable vectors."""

from __future__ import annotations

import numpy as np

from panelcast.llm.vector_search import nearest_embeddings, nearest_vectors


def brute(rows, neighbours=5):
    good = {i: np.array(v, float) for i, v, *_ in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    out = {}
    for q, x in good.items():
        scores = sorted((-float(x @ y) / float(np.sqrt(x @ x) * np.sqrt(y @ y)), i) for i, y in good.items() if i != q and len(x) == len(y))
        out[q] = [(i, -s) for s, i in scores[:neighbours]]
    return out


def test_small_table_is_exact(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=4).tolist(), 1) for i in range(12)]
    rows += [(100 + i, rows[3][1], 1) for i in range(9)]
    rows += [(200, None, 1), (201, [0.0] * 4, 1), (202, [1.0, None, 0.0, 0.0], 1), (203, [1.0, float("nan"), 0.0, 0.0], 1), (204, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in nearest_vectors(frame, frame).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    expected = brute(rows)
    assert got.keys() == expected.keys()
    for query, found in expected.items():
        assert [i for i, _ in got[query]] == [i for i, _ in found]
        assert np.allclose([s for _, s in got[query]], [s for _, s in found], rtol=0, atol=1e-12)
    assert nearest_vectors(frame.limit(0), frame.limit(0)).count() == 0


def test_repeated_rows_do_not_crowd_out_equal_vectors(spark):
    rows = [(1, [1.0, 2.0])] * 6 + [(2, [1.0, 2.0]), (3, [2.0, 1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(frame.where("vec_id = 1"), frame).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(1, 1, 2), (1, 2, 3)]


def test_recall_on_generated_vectors(spark, data_root):
    folder = f"{data_root}/sf0.1"
    table = spark.read.parquet(f"{folder}/embeddings.parquet").toPandas()
    vectors = np.stack(table["embedding"].to_numpy()).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = table["vec_id"].to_numpy()
    got = {}
    for r in nearest_embeddings(spark, folder).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    asked = np.flatnonzero(ids % 50 == 0)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(asked)), asked] = -2
    true = np.argsort(-scores, axis=1)[:, :5]
    assert np.mean([len(got[ids[q]] & set(ids[t])) / 5 for q, t in zip(asked, true)]) >= 0.9
