"""Groups of similar shingle sets against all pairs compared in full."""

from __future__ import annotations

import random
import re

import numpy as np

from panelcast.llm import near_sets
from panelcast.llm.near_sets import drop_similar_sets, similar_set_groups

SCHEMA = "doc_id long, text string, owner string, digest int"


def plain_groups(rows, shingle_words=4, min_percent=80):
    """(doc_id, n_shingles, component_id, kept) from all pairs of documents; no doc_id may be null."""
    def shingles(text):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        return frozenset(tuple(words[i:i + shingle_words]) for i in range(max(len(words) - shingle_words + 1, 1))) if words else frozenset()

    sets = [(i, shingles(text)) for i, text in rows]
    holders = {}
    for row, (_, own) in enumerate(sets):
        for shingle in own:
            holders.setdefault(shingle, set()).add(row)
    group = {i: i for i, _ in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, own in sets:
        for other in set().union(*(holders[s] for s in own)) if own else ():
            j, theirs = sets[other]
            if 100 * len(own & theirs) >= min_percent * len(own | theirs) and root(i) != root(j):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return sorted((i, len(own), root(i), root(i) == i) for i, own in sets)


def edited(words, count, rng):
    words = list(words)
    for at in rng.sample(range(len(words)), count):
        words[at] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_equals_all_pairs(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("doc_id is not null")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert sorted(map(tuple, similar_set_groups(docs).collect())) == plain_groups(rows)


def test_large_group_of_edited_copies_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_sets, "BLOCK_SETS", 20)
    rng = random.Random(3)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    chain = [base[:100 + 4 * i] for i in range(10)]
    rows = [(1000 - i, edited(base, rng.randrange(9), rng)) for i in range(150)]
    rows += [(i, " ".join(words)) for i, words in enumerate(chain)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    assert sorted(map(tuple, similar_set_groups(docs).collect())) == plain_groups(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one Two"), (5, "ONE two"), (6, "one two three"), (7, "a b c d"), (8, "a b c d"),
            (9, "É b c d e"), (10, "é b c d e"), (11, "x " * 30000), (12, "x x x x"), (8, "p q r s"), (13, "p q r s"), (13, "p q r s")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = sorted(map(tuple, similar_set_groups(docs).collect()))
    assert found == plain_groups(rows)
    nameless = spark.createDataFrame([(None, "a b c d", "x", 1), (7, "a b c d", "x", 1), (None, "other", "x", 1)], SCHEMA)
    assert sorted(map(tuple, similar_set_groups(nameless).fillna(-1).collect())) == [(-1, 1, -1, True), (-1, 1, 7, True), (7, 1, 7, True)]
    assert drop_similar_sets(nameless).count() == 3
    assert similar_set_groups(docs.limit(0)).count() == 0


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 2**64, 2000, dtype=np.uint64)
    for share in (1.0, 0.9, 0.8, 0.5):
        common = int(2000 * 2 * share / (1 + share))
        other = np.r_[base[:common], rng.integers(0, 2**64, 2000 - common, dtype=np.uint64)]
        samples = near_sets.sampled(np.r_[base, other], np.array([0, 2000, 4000]))
        one, two = near_sets.odd_sketches(samples).view(np.uint64)
        bits = int(np.bitwise_count(one ^ two).sum())
        estimate = 1 + near_sets.SKETCH_BITS / 4 / near_sets.SAMPLES * np.log(1 - 2 * bits / near_sets.SKETCH_BITS)
        assert abs(estimate - share) < 0.17
        assert (bits <= near_sets.most_differing_bits(80)) == (share >= 0.8)


def test_parities_never_show_more_than_differs():
    rng = np.random.default_rng(1)
    for size, own in ((5, 1), (150, 12), (150, 40), (3000, 900)):
        common, apart = rng.integers(0, 2**64, size, dtype=np.uint64), rng.integers(0, 2**64, (2, own), dtype=np.uint64)
        one, two = near_sets.parities(np.r_[common, apart[0], common, apart[1]], np.array([0, size + own, 2 * (size + own)])).view(np.uint64)
        assert int(np.bitwise_count(one ^ two).sum()) <= 2 * own
