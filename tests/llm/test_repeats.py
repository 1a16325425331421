"""Exact repeat removal against a brute-force search over every window."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from panelcast.llm import byte_repeats, repeats
from panelcast.llm.byte_repeats import remove_repeated_bytes
from panelcast.llm.word_repeats import SuffixAutomaton, remove_repeated_words

SCHEMA = "doc_id long, text string, anchor string, start double"


def small_corpus(seed, words, docs=60):
    """Random texts (made up for the test) that share passages, with odd rows and clashing column names."""
    rng = random.Random(seed)
    passages = [[rng.choice(words) for _ in range(rng.randint(4, 14))] for _ in range(6)]
    texts = []
    for _ in range(docs):
        parts = [p for _ in range(rng.randint(0, 4))
                 for p in (rng.choice(passages), [rng.choice(words) for _ in range(rng.randint(0, 6))])]
        texts.append(rng.choice([" ", "  ", "\n\t"]).join(w for p in parts for w in p))
    texts += [None, "", " \n ", texts[0], "aé aé aé aé aé aé aé aé aé aé", "b"]
    rng.shuffle(texts)
    return [(i * 3 - 7, t, "x", None) for i, t in enumerate(texts)]


def brute_words(rows, length):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def brute_bytes(rows, length):
    times, out = {}, {}
    texts = {doc_id: (text or "").encode() for doc_id, text, *_ in rows}
    for raw in texts.values():
        for i in range(len(raw) - length + 1):
            times[raw[i:i + length]] = times.get(raw[i:i + length], 0) + 1
    for doc_id, raw in texts.items():
        gone = set()
        for i in range(len(raw) - length + 1):
            if times[raw[i:i + length]] > 1:
                gone.update(range(i, i + length))
        kept = bytes(c for i, c in enumerate(raw) if i not in gone)
        spans = sum(1 for i in gone if i - 1 not in gone)
        out[doc_id] = (len(raw), len(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("seed,words,length,gram", [(1, "a b c", 5, 2), (2, "a b c d e f g h i j k", 5, 2), (3, "a b", 8, 3)])
def test_words_match_brute_force(spark, seed, words, length, gram):
    rows = small_corpus(seed, words.split())
    got = remove_repeated_words(spark.createDataFrame(rows, SCHEMA), length, gram).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == brute_words(rows, length)


@pytest.mark.parametrize("seed,words,length,gram", [(4, "ab cd", 12, 4), (5, "the of and then more words é", 15, 5)])
def test_bytes_match_brute_force(spark, seed, words, length, gram):
    rows = small_corpus(seed, words.split(" "))
    got = remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA), length, gram).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == brute_bytes(rows, length)


def narrow_crowds(monkeypatch, frame, kind, length, gram):
    """Let three pieces be a crowd, and see that there are some."""
    monkeypatch.setattr(repeats, "CROWDED_PIECES", 3)
    searched = repeats.shared_pieces(frame, frame["text"], kind, length, gram).where("first and mixed")
    assert searched.where("crowded").count() > 0
    assert searched.where("not crowded").groupBy("anchor").count().where("count > 3").count() == 0


def test_crowded_anchors_of_words_match_brute_force(spark, monkeypatch):
    rows = small_corpus(7, "a b c d".split())
    frame = spark.createDataFrame(rows, SCHEMA)
    narrow_crowds(monkeypatch, frame, repeats.WordUnits, 5, 2)
    got = remove_repeated_words(frame, 5, 2).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == brute_words(rows, 5)


def test_crowded_anchors_of_bytes_match_brute_force(spark, monkeypatch):
    rows = small_corpus(7, "a b c d".split())
    frame = spark.createDataFrame(rows, SCHEMA)
    narrow_crowds(monkeypatch, frame, repeats.ByteUnits, 12, 4)
    got = remove_repeated_bytes(frame, 12, 4).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == brute_bytes(rows, 12)


def test_long_text_is_searched_whole(spark):
    rng = random.Random(6)
    filler = [" ".join(f"{rng.random():.9f}" for _ in range(60_000)) for _ in range(2)]
    passage = " ".join(f"w{i}" for i in range(50))
    rows = [(1, f"{filler[0]} {passage} {filler[1]}", "", None), (2, f"{passage} end", "", None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert {r.doc_id: r.n_removed for r in remove_repeated_words(frame).collect()} == {1: 0, 2: 50}
    removed = {r.doc_id: r.n_removed for r in remove_repeated_bytes(frame, 150).collect()}
    assert removed == {1: len(passage) + 1, 2: len(passage) + 1}


def test_repeated_rows_empty_table_and_missing_id(spark):
    text = " ".join(f"w{i}" for i in range(30))
    frame = spark.createDataFrame([(1, text, "", None), (1, text, "", None), (None, text, "", None)], SCHEMA)
    assert {(r.doc_id, r.n_removed) for r in remove_repeated_words(frame.where("doc_id = 1")).collect()} == {(1, 0)}
    assert remove_repeated_words(frame).count() == 3
    for remove in (remove_repeated_words, remove_repeated_bytes):
        assert remove(frame.limit(0)).count() == 0


def test_automaton_finds_earlier_factors():
    automaton = SuffixAutomaton()
    assert automaton.earlier("a b c d".split(), 2) == []
    assert automaton.earlier("x b c d a b".split(), 2) == [(1, 2), (4, 1)]
    assert automaton.earlier("q q q q".split(), 2) == [(1, 2)]


def test_texts_of_shared_pieces_reach_workers_in_small_batches(spark, monkeypatch):
    name, seen, piece_texts = "spark.sql.execution.arrow.maxRecordsPerBatch", [], byte_repeats.piece_texts

    def watched(*args):
        seen.append(int(spark.conf.get(name)))
        return piece_texts(*args)

    monkeypatch.setattr(byte_repeats, "piece_texts", watched)
    before, passage = spark.conf.get(name), "a passage in two texts "
    docs = spark.createDataFrame([(1, passage + "one"), (2, passage + "two")], "doc_id long, text string")
    removed = {r["doc_id"]: r["n_removed"] for r in remove_repeated_bytes(docs, 12, 4).collect()}
    assert removed == {1: len(passage), 2: len(passage)}
    assert seen and max(seen) <= 1000
    assert spark.conf.get(name) == before
