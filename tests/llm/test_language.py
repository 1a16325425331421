"""Language identification on documents kept apart from learning, and on odd texts."""

from __future__ import annotations

import math
import zlib

import pytest

from panelcast.llm.language import (LanguageModels, fit_languages, held_out, identify_languages, keep_known_languages)


@pytest.fixture(scope="module")
def docs(spark, sf01):
    return spark.read.parquet(f"{sf01}/documents.parquet")


@pytest.fixture(scope="module")
def models(docs):
    return fit_languages(docs.where(~held_out()))


def test_held_out_accuracy(docs, models):
    truth = {r.doc_id: r.lang for r in docs.collect()}
    found = identify_languages(docs, models).collect()
    assert len(found) == len(truth)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    apart = [r for r in found if r.held_out and truth[r.doc_id]]
    assert sum(r.lang_pred == truth[r.doc_id] for r in apart) >= 0.98 * len(apart)
    assert all(0 <= r.score <= 1 for r in found)
    assert sum(not r.accepted for r in found) <= 0.002 * len(found)


def test_odd_texts(spark, models):
    texts = [None, "", " 12 !? \0", "x", "Съешь же ещё этих мягких французских булок, да выпей чаю. " * 5, "the of and " * 200_000]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a", 1)], "doc_id long, text string, score int")
    found = {r.doc_id: r for r in identify_languages(frame, models).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3
    assert found[3].lang_pred in models.languages
    assert not found[4].accepted
    assert found[5].lang_pred == "en" and found[5].n_letters > 0.999 * len(texts[5])
    kept = keep_known_languages(frame, models)
    assert kept.columns == frame.columns and not {0, 1, 2, 4} & {r.doc_id for r in kept.collect()}
    assert identify_languages(frame.limit(0), models).count() == 0


def test_without_labels_nothing_is_named(spark):
    empty = fit_languages(spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string"))
    assert empty.classify(["text", None]) == [("und", 0.0, None, 0, False)] * 2


def test_probabilities_sum_to_one():
    text = "   abracadabra cabal"
    counts = {}
    for i in range(len(text) - 3):
        counts[text[i:i + 4]] = counts.get(text[i:i + 4], 0) + 1
    models = LanguageModels.fit([("one", gram, times) for gram, times in counts.items()])
    total = {letter: models.entropies(["cab" + letter])[0][0, 0] - models.entropies(["cab"])[0][0, 0] for letter in "abcdrl"}
    # Six letters, the blank and one place for unknown characters share the probability.
    assert 0.8 < sum(math.exp(-v) for v in total.values()) <= 1.0
