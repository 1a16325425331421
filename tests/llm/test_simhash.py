"""Near-copy groups against fingerprints and links computed one pair at a time."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from panelcast.llm.components import connected_components
from panelcast.llm.simhash import drop_near_copies, link_bucketed, near_copy_groups

SCHEMA = "doc_id long, text string, owner string, print double"


def plain_fingerprint(text):
    small = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        small = small.replace(blank, " ")
    words = [w for w in small.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=4):
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if group[a] < group[b] and bin(prints[a] ^ prints[b]).count("1") <= max_bits:
                    group[b], changed = group[a], True
    return group


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [f"Word{i}é" for i in range(300)]
    texts = [None, "", "  \t ", "one", "ONE", "a b c", "A\tb \n c"]
    for _ in range(8):
        base = [rng.choice(words) for _ in range(900)]
        for _ in range(6):
            texts.append(" ".join(base))
            base[rng.randrange(900)] = rng.choice(words)
    rng.shuffle(texts)
    return [(i + 5, text, "x", None) for i, text in enumerate(texts)]


def test_groups_match_all_pairs(spark, rows):
    got = {r.doc_id: r for r in near_copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {doc_id: plain_fingerprint(text) for doc_id, text, *_ in rows}
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints)


def test_one_document_of_each_group_stays(spark, rows):
    frame = spark.createDataFrame(rows + [(None, "lone text without a name", "x", 1.0)], SCHEMA)
    kept = drop_near_copies(frame)
    groups = plain_groups({doc_id: plain_fingerprint(text) for doc_id, text, *_ in rows})
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, g in groups.items() if i == g} | {None}
    assert drop_near_copies(frame.limit(0)).count() == 0


def test_bucket_links_connect_every_near_pair():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 6, dtype=np.uint64)
    prints = np.unique(base[rng.integers(0, 6, 400)] ^ (np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64)))
    rng.shuffle(prints)
    links = link_bucketed(np.zeros(len(prints), np.int64), prints, 4)
    group = list(range(len(prints)))
    for a, b in links:
        old, new = group[a], group[b]
        group = [new if g == old else g for g in group]
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    assert all(group[a] == group[b] for a, b in zip(*np.nonzero(near)))
    assert len(links) < len(prints)


def test_long_chains_are_one_component(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 500), (700, 600), (600, 650), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "one long, two long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(1, 201)} | {(700, 600), (650, 600)}
