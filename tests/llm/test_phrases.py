"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from panelcast.llm.phrases import mine_phrases


def plain_phrases(rows, max_words, min_count, first):
    """The same result from nested loops over all texts."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for n in range(1, max_words + 1):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in found.items():
            score, _, cut = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, k) for k in range(1, len(p)))
            longer = [b for q, b in found.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in longer):
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:first])]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    found = sorted(map(tuple, mine_phrases(docs, min_count=8, first=300).collect()))
    assert len(found) > 300
    assert found == plain_phrases([(r.lang, r.text) for r in docs.select("lang", "text").collect()], 4, 8, 300)


def test_pieces_case_and_odd_rows(spark):
    rows = [("en", "New York, new york! New\tYork city"), ("en", "york\nnew york new york new york"), (None, "a b a b"), ("en", None),
            ("en", ""), ("fr", " . , "), ("fr", "É a\x1fb É a\x1fb"), ("fr", "É a\x1fb É a\x1fb")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, a int, phrase string")
    found = sorted(map(tuple, mine_phrases(docs, min_count=2, first=5).collect()))
    assert found == plain_phrases(rows, 4, 2, 5)
    assert ("en", "new york") in [(r[0], r[2]) for r in found]


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
