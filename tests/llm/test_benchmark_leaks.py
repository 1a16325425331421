"""Benchmark leaks: verbatim and reworded ones are found, other documents are left alone."""

from __future__ import annotations

import random

from panelcast.llm.benchmark_leaks import drop_leaking_documents, find_leaks, in_order


def test_verbatim_leaks_of_generated_documents(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf01}/benchmark.parquet")
    items = {r.item_id: " ".join(r.text.split()) for r in benchmark.collect()}
    texts = {r.doc_id: " ".join((r.text or "").split()) for r in docs.collect()}
    planted = {(d, i) for d, text in texts.items() for i, item in items.items() if item in text}
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()}
    assert planted and planted <= found
    assert len({d for d, _ in found} - {d for d, _ in planted}) <= 0.002 * len(texts)


def test_reworded_leak_and_odd_rows(spark):
    rng = random.Random(2)
    words = [f"w{rng.randrange(10**6)}" for _ in range(3000)]
    filler = [" ".join(rng.choice(words) for _ in range(400)) for _ in range(40)]
    item = [f"q{i}" for i in range(30)]
    reworded = item[:7] + ["new"] + item[8:15] + ["more", "words"] + item[17:]
    docs = [(i, text, 0.5) for i, text in enumerate(filler)]
    docs += [(100, f"{filler[0]} {', '.join(reworded).upper()}. {filler[1]}", None), (101, " ".join(item[:9]), None),
             (102, None, None), (103, "", None), (None, filler[2], None)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, cosine double")
    items = [(1, " ".join(item), None), (1, " ".join(item), None), (2, None, "x"), (3, "", None), (None, "w1 w2", None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string, doc_id string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(frame, benchmark).collect()] == [(100, 1)]
    kept = drop_leaking_documents(frame, benchmark)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, *_ in docs} - {100}
    assert find_leaks(frame.limit(0), benchmark).count() == find_leaks(frame, benchmark.limit(0)).count() == 0


def test_answer_must_be_there(spark):
    question = [f"q{i}" for i in range(30)]
    docs = [(1, " ".join(question), ), (2, " ".join(question + ["blue", "whale"]),)] + [(i, f"text number {i}",) for i in range(3, 60)]
    benchmark = spark.createDataFrame([(7, " ".join(question), "Blue whale")], "item_id long, text string, answer string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert [r.doc_id for r in found] == [2]


def test_items_without_common_words_are_all_found(spark):
    rng = random.Random(5)
    items = [(i, " ".join(f"q{i}x{rng.randrange(10**6)}" for _ in range(18))) for i in range(300)]
    docs = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(60)) + f" {text} " + " ".join(f"w{rng.randrange(3000)}" for _ in range(60)))
            for i, text in items]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(300)]


def test_item_in_a_third_of_the_documents_is_found_in_each(spark):
    rng = random.Random(6)
    items = [(i, " ".join(f"q{i}x{j}" for j in range(18))) for i in range(20)]
    docs = []
    for i in range(300):
        words = [f"w{rng.randrange(10**6)}" for _ in range(120)]
        docs.append((i, " ".join(words[:60] + ([items[0][1]] if i % 3 == 0 else []) + words[60:])))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, 0) for i in range(0, 300, 3)]


def test_longest_common_subsequence():
    assert in_order(list("abcbdab"), list("bdcaba")) == 4
    assert in_order([], ["a"]) == in_order(["a"], []) == 0
    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(1, 12))] for _ in range(2))
        rows = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                rows[i + 1][j + 1] = rows[i][j] + 1 if x == y else max(rows[i][j + 1], rows[i + 1][j])
        assert in_order(a, b) == rows[-1][-1]
