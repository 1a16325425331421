"""Secrets: fixed patterns by example, the tagger on texts it has not seen. All credentials are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest

from panelcast.llm.secret_tags import (ChainTagger, find_secrets, fit_tagger, pattern_spans, secrets_in_documents, tagged_spans,
                                       token_chains)


def found(text):
    return [(("assign", "access", "hex")[k], text[a:b]) for a, b, k in pattern_spans(text)]


def test_patterns():
    key = "0123456789abcdef" * 2
    assert found(f'ÉÉ Token = "{key}" x') == [("assign", f'Token = "{key}'), ("hex", key)]
    assert found("password: short, API_KEY='long.enough1'") == [("assign", "API_KEY='long.enough1")]
    assert found("AKIA1234 AKIAABCDEFGH1234 xAKIAABCDEFGH12345") == [("access", "AKIAABCDEFGH1234"), ("access", "AKIAABCDEFGH12345")]
    assert found("A" + key[:31] + "G") == [] and found("to\u212aen=12345678") == []  # the Kelvin sign is no k


def made_up_texts(seed):
    rng = random.Random(seed)
    texts = []
    for i in range(400):
        words = [rng.choice("the of and it was in on for house road".split()) for _ in range(60)]
        value = rng.choice(["%040x" % rng.getrandbits(160), "AKIA" + "".join(rng.choices("ABCDEFGH0123456789", k=16))])
        words.insert(30, rng.choice([f'token = "{value}"', f"tel 555-0{rng.randrange(10**6, 10**7)}", f"on 2024-0{rng.randrange(1, 9)}-11",
                                     f"card {rng.randrange(10**15, 10**16)}", f"x{i}{i}@mail{i}.example.com"]))
        texts.append((i, " ".join(words), "x"))
    return texts


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(spark.createDataFrame(made_up_texts(1), "doc_id long, text string, secrets string"))


def test_tagger_adds_unseen_forms_and_leaves_numbers(spark, tagger):
    secret = "9F3C17D2A04B5E6D7C8B9A0F1E2D3C4B5A697887"
    texts = [f'use bearer "{secret}" for the house', "call 555-01234567 or card 4111111111111111 on 2024-05-11", None, ""]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tagger).collect()
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.secrets] for r in rows}
    assert spans == {0: [("tagged", secret)], 1: [], 2: [], 3: []}


def test_values_without_digits_or_with_other_signs_are_tagged_whole(spark):
    rng = random.Random(3)
    texts = []
    for i in range(600):
        words = [rng.choice("the of and it was in on for house road".split()) for _ in range(40)]
        value = "".join(rng.choices("abcdefghijkABCDEFGHIJK" + rng.choice(["", "0123456789", "+/_.="]), k=rng.randint(9, 22)))
        words.insert(20, rng.choice([f"password: {value}", f"secret = {value}", f"he said: {rng.choice(words)}", "the key is here"]))
        texts.append((i, " ".join(words)))
    tagger = fit_tagger(spark.createDataFrame(texts, "doc_id long, text string"))
    for text, secret in [("the pwd: CorrectHorseBattery in it", "CorrectHorseBattery"), ("it was pwd = P@ssw0rd!x, and", "P@ssw0rd!x")]:
        assert [text[a:b] for a, b in tagged_spans(text, tagger)] == [secret]
    assert tagged_spans("he said: house and the key is here", tagger) == []


def test_decoding_and_expectation_match_enumeration():
    rng = np.random.default_rng(0)
    tagger = ChainTagger({f: rng.normal(size=3) for f in "abc"}, rng.normal(size=(4, 3)))
    chain = [["a"], ["b", "c"], ["c"]]
    scores, moves = tagger.scores(chain), tagger.moves + tagger.ALLOWED
    ways = {tags: sum(scores[i, t] + moves[p, t] for i, (p, t) in enumerate(zip((3, *tags), tags)))
            for tags in itertools.product(range(3), repeat=3)}
    assert tagger.decode(chain) == list(max(ways, key=ways.get))
    total = np.logaddexp.reduce(list(ways.values()))
    places, _, partition = tagger.expected(chain)
    assert abs(partition - total) < 1e-9
    assert np.allclose(places[1, 2], sum(np.exp(v - total) for tags, v in ways.items() if tags[1] == 2))


def test_chains_and_query(spark, sf01):
    text = "ab12.cdefgh12.34567890x and 12"
    assert [[text[a:b] for a, b in chain] for chain in token_chains(text)] == [["cdefgh12", "34567890x"]]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    rows = secrets_in_documents(spark, sf01).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = pattern_spans(texts[row.doc_id])
        digest = ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, b, k in spans)
        assert row.base_sha256 == hashlib.sha256(digest.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == kind for *_, k in spans) for kind in range(3)]
        assert set(filter(None, digest.split(","))) <= set(row.spans.split(","))
