"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of character n-grams. All models share sorted
arrays of n-gram hashes, one array for each order, with one column of log-probabilities for each
language, so a text is scored for all languages in one binary search per character. The language with
the least cross-entropy per character wins. A text is rejected when even that is far above what texts
of the language, kept apart from the counting, show.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
SAMPLE_DOCS = 500
"""About so many labelled documents of each language are learned from, drawn over the whole table."""
CALIBRATION_SHARE = 5
"""One in so many sampled documents sets the rejection limits instead of being counted."""
SLACK = 3.0
"""A text may stray from its language so many times as far as the farthest calibration text."""
STEADY_CHARS = 400
"""From so many characters on, a longer text is not expected to stray less."""
UNKNOWN = "und"

SLICE_CHARS = 1 << 18
_PAD = "\0" * (ORDER - 1)
_LETTER_LIMIT = 0x33480
_folded: list[np.ndarray] = []


def _fold_table() -> np.ndarray:
    """Code point to the code point of its small letter; 32 for all that is no letter."""
    if not _folded:
        table = np.full(_LETTER_LIMIT + 1, 32, np.uint32)
        for code in range(_LETTER_LIMIT):
            if (letter := chr(code)).isalpha():
                small = letter.lower()
                table[code] = ord(small) if len(small) == 1 else code
        _folded.append(table)
    return _folded[0]


def gram_hashes(codes: np.ndarray, order: int) -> np.ndarray:
    """The hash of the ``order`` characters that end at each position from ``order - 1`` on."""
    count = len(codes) - order + 1
    hashes = np.full(count, order, np.uint64)
    for i in range(order):
        hashes = (hashes ^ codes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def letter_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Small letters of all texts with one blank for whatever stands between, and where each text begins.

    Each text is preceded by padding, which gives its first characters a context of their own.
    """
    raw = np.frombuffer((_PAD + _PAD.join(texts)).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(text) + ORDER - 1 for text in texts])
    codes = _fold_table()[np.minimum(raw, _LETTER_LIMIT)]
    pads = np.zeros(len(raw), bool)
    begins = np.cumsum(sizes) - sizes
    for i in range(ORDER - 1):
        pads[begins + i] = True
    letter = codes != 32
    kept = pads | letter | np.r_[False, letter[:-1]]
    place = np.cumsum(kept) - kept
    return codes[kept].astype(np.uint64), np.r_[place[begins], kept.sum()]


@dataclass
class LanguageModels:
    """The fitted models. ``grams[n]`` and ``contexts[n]`` are sorted hashes with a value for each language."""

    languages: list[str]
    grams: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    contexts: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)
    floor: float = 0.0
    usual: dict[str, float] = field(default_factory=dict)
    limit: float = math.inf

    @classmethod
    def fit(cls, counts: list[tuple[str, str, int]]) -> "LanguageModels":
        """From (language, n-gram, times) of the highest order."""
        models = cls(sorted({lang for lang, _, _ in counts}))
        seen: dict[int, dict[str, dict[str, float]]] = {n: {lang: defaultdict(float) for lang in models.languages}
                                                         for n in range(1, ORDER + 1)}
        for lang, gram, times in counts:
            seen[ORDER][lang][gram] += times
        for n in range(ORDER - 1, 0, -1):  # lower orders count in how many contexts an n-gram is found
            for lang in models.languages:
                for gram in seen[n + 1][lang]:
                    seen[n][lang][gram[1:]] += 1
        letters = {gram for lang in models.languages for gram in seen[1][lang]}
        models.floor = -math.log(len(letters) + 1)
        lower: dict[str, dict[str, float]] = {lang: defaultdict(lambda: math.exp(models.floor)) for lang in models.languages}
        for n in range(1, ORDER + 1):
            every = sorted({gram for lang in models.languages for gram in seen[n][lang]})
            heads = sorted({gram[:-1] for gram in every})
            values = np.zeros((len(every), len(models.languages)), np.float32)
            backoff = np.zeros((len(heads), len(models.languages)), np.float32)
            for column, lang in enumerate(models.languages):
                total: dict[str, float] = defaultdict(float)
                kinds: dict[str, int] = defaultdict(int)
                for gram, times in seen[n][lang].items():
                    total[gram[:-1]] += times
                    kinds[gram[:-1]] += 1
                rest = {head: DISCOUNT * kinds[head] / total[head] for head in total}
                current = {}
                for row, gram in enumerate(every):
                    head = gram[:-1]
                    found = max(seen[n][lang].get(gram, 0.0) - DISCOUNT, 0.0) / total[head] if head in total else 0.0
                    current[gram] = found + rest.get(head, 1.0) * lower[lang][gram[1:]]
                    values[row, column] = math.log(current[gram])
                backoff[:, column] = [math.log(rest.get(head, 1.0)) for head in heads]
                lower[lang] = current
            models.grams[n] = cls._sorted(every, n, values)
            models.contexts[n] = cls._sorted(heads, n - 1, backoff)
        return models

    @staticmethod
    def _sorted(texts: list[str], order: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        keys = gram_hashes(codes, order)[::order] if order else np.zeros(len(texts), np.uint64)
        place = np.argsort(keys)
        return keys[place], values[place]

    def log_probabilities(self, hashes: dict[int, np.ndarray], order: int = ORDER) -> np.ndarray:
        """For each position and language; ``hashes[n]`` are those of the n characters up to the position."""
        if not order:
            return np.full((len(hashes[1]), len(self.languages)), self.floor, np.float32)
        keys, values = self.grams[order]
        place = np.minimum(np.searchsorted(keys, hashes[order]), len(keys) - 1)
        out = values[place]
        missed = np.flatnonzero(keys[place] != hashes[order])
        if len(missed):
            out[missed] = self.log_probabilities({n: h[missed] for n, h in hashes.items()}, order - 1)
            if order > 1:
                heads, backoff = self.contexts[order]
                head = hashes[-(order - 1)][missed]
                place = np.minimum(np.searchsorted(heads, head), len(heads) - 1)
                out[missed] += np.where((heads[place] == head)[:, None], backoff[place], 0)
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text: the summed negative log-probability for each language, and the number of characters."""
        codes, begins = letter_codes(texts)
        ends = {n: gram_hashes(codes, n)[ORDER - n:] for n in range(1, ORDER + 1)}
        # Negative keys hold the hash of the context alone, which ends one character earlier.
        hashes = ends | {-n: gram_hashes(codes, n)[ORDER - 1 - n:-1] for n in range(1, ORDER)}
        scores = self.log_probabilities(hashes)
        scored = np.ones(len(scores), bool)
        for i in range(ORDER - 1):  # positions ORDER - 1 on; the padding of later texts is no text
            inner = begins[1:-1] + i - (ORDER - 1)
            scored[inner] = False
        sums = np.zeros((len(scores) + 1, len(self.languages)))
        np.cumsum(np.where(scored[:, None], -scores, 0), axis=0, out=sums[1:], dtype=np.float64)
        first = np.maximum(begins - (ORDER - 1), 0)
        counts = np.diff(begins) - (ORDER - 1)
        return sums[first[1:]] - sums[first[:-1]], counts

    def classify(self, texts: list[str | None]) -> list[tuple[str, float, float | None, int, bool]]:
        """(language, score, cross-entropy, characters, accepted) of each text, read whole."""
        rows, parts = [], []
        for row, text in enumerate(texts):
            for begin in range(0, len(text or ""), SLICE_CHARS):
                rows.append(row)
                parts.append(text[begin:begin + SLICE_CHARS])
        total = np.zeros((len(texts), len(self.languages)))
        length = np.zeros(len(texts), np.int64)
        begin = 0
        while self.languages and begin < len(parts):
            end, size = begin, 0
            while end < len(parts) and (end == begin or size + len(parts[end]) <= SLICE_CHARS):
                size += len(parts[end])
                end += 1
            sums, counts = self.entropies(parts[begin:end])
            np.add.at(total, rows[begin:end], sums)
            np.add.at(length, rows[begin:end], counts)
            begin = end
        out = []
        for sums, count in zip(total, length.tolist()):
            if not count or not self.languages:
                out.append((UNKNOWN, 0.0, None, count, False))
                continue
            means = sums / count
            best = int(means.argmin())
            lang = self.languages[best]
            score = 1.0 / float(np.exp(-(means - means[best]) * min(count, 50)).sum())
            stray = (means[best] - self.usual.get(lang, 0.0)) * math.sqrt(min(count, STEADY_CHARS))
            out.append((lang, score, float(means[best]), count, bool(stray <= self.limit)))
        return out


def _apply(docs: DataFrame, models: LanguageModels, kept: list[Column], keep_schema: str) -> DataFrame:
    """The ``kept`` columns with the classification of ``text``."""

    width = len(kept)

    def classify(batches):
        for batch in batches:
            found = list(zip(*models.classify(batch.column(width).to_pylist()))) or [[]] * 5
            types = [pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:width], *(pa.array(v, t) for v, t in zip(found, types))],
                names=[*batch.schema.names[:width], "lang_pred", "score", "cross_entropy", "n_letters", "accepted"])

    return docs.select(*kept, F.col("text").cast("string").alias("_text")).mapInArrow(
        classify, f"{keep_schema}, lang_pred string, score double, cross_entropy double, n_letters long, accepted boolean")


def _count_grams(labelled: DataFrame) -> list[tuple[str, str, int]]:
    """Times of each n-gram of the highest order in each language."""

    def count(batches):
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for begin in range(0, len(text), SLICE_CHARS):
                    codes, _ = letter_codes([text[begin:begin + SLICE_CHARS]])
                    if len(codes) < ORDER:
                        continue
                    _, where, times = np.unique(gram_hashes(codes, ORDER), return_index=True, return_counts=True)
                    grams = ["".join(map(chr, codes[i:i + ORDER].tolist())) for i in where]
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(grams), pa.array(times)],
                                                     names=["lang", "gram", "times"])

    counted = labelled.select("lang", "text").mapInArrow(count, "lang string, gram string, times long")
    table = counted.groupBy("lang", "gram").agg(F.sum("times")).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def fit_languages(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModels:
    """Models of every language in ``labelled`` (doc_id, text, lang), learned from a bounded sample.

    About ``sample_docs`` whole documents of each language are drawn by a hash of doc_id. Rows without
    text or language are not used. Without any labelled row, nothing can be told apart later.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModels([])
    draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for lang, size in sizes.items() for x in (lang, min(1.0, sample_docs / size))])
    part = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(CALIBRATION_SHARE))
    sample = rows.where(draw < share[F.col("lang")]).withColumn("_part", part).persist()
    models = LanguageModels.fit(_count_grams(sample.where("_part <> 0")))
    if models.languages:
        apart = _apply(sample.where("_part = 0"), models, [F.col("lang")], "lang string")
        strays = defaultdict(list)
        for row in apart.where("lang = lang_pred").collect():
            strays[row["lang"]].append((row["cross_entropy"], row["n_letters"]))
        usual = {lang: float(np.median([e for e, _ in found])) for lang, found in strays.items()}
        models.usual = {lang: usual.get(lang, max(usual.values(), default=math.inf)) for lang in models.languages}
        models.limit = SLACK * max((abs(e - usual[lang]) * math.sqrt(min(n, STEADY_CHARS))
                                    for lang, found in strays.items() for e, n in found), default=math.inf)
    sample.unpersist()
    return models


def held_out() -> Column:
    """Whether a document is kept apart from learning: one in five, by a checksum of doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, held_out, lang_pred, score, cross_entropy, n_letters, accepted for every row.

    Texts that are null or without letters get language ``und``, score 0 and are not accepted.
    """
    return _apply(docs, models, [F.col("doc_id").cast("long").alias("doc_id"), held_out().alias("held_out")],
                  "doc_id long, held_out boolean")


def keep_known_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows, with all their columns, whose text is accepted as one of the languages."""

    @F.pandas_udf("boolean")
    def accepted(text: pd.Series) -> pd.Series:
        return pd.Series([found[4] for found in models.classify(text.tolist())], dtype=bool)

    return docs.where(accepted(F.col("text").cast("string")))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return identify_languages(docs, fit_languages(docs.where(~held_out())))
