"""Phrases: words that stand side by side far more often than their parts do.

Phrases are mined level by level on a relation of occurrences. The relation of length k holds, for each
document, the places where a frequent phrase of k words begins, in order. Merging each place with the next
one gives all occurrences of k + 1 words; they are counted by group, and only those of frequent groups are
written as the next relation. Occurrences are kept or dropped by a bitmap of bounded size over the frequent
groups. It never loses one of them; a stray occurrence that it lets through is dropped by its own count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.repeats import grouped_rows
from panelcast.llm.rolling import StretchHasher, mix
from panelcast.session import new_run_dir, small_batches

MAX_WORDS, MIN_COUNT, FIRST = 4, 30, 2000
INSIDE_PERCENT = 80
"""A phrase is dropped where a longer one holds it in so many percent of its occurrences."""
UNKNOWN_LANG = "und"
COUNTED_BYTES = 1 << 21
"""Texts are counted together up to about so many bytes, which bounds a task's working memory."""
BITMAP_LONGS = 1 << 20

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True


def words_in_pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, place, hash, start and end of each word of neighbouring texts, whose A to Z are made small.

    The places of two words differ by one exactly if one follows the other within a piece of a text.
    """
    gap = _GAP[data]
    before, after = np.r_[True, gap[:-1]], np.r_[gap[1:], True]
    inner = bounds[1:-1]
    before[inner[inner < len(data)]] = after[inner[inner > 0] - 1] = True
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    row = np.searchsorted(bounds, starts, "right") - 1
    breaks = np.cumsum(_BREAK[data])[starts]
    new = np.r_[True, (np.diff(row) != 0) | (np.diff(breaks) != 0)][:len(starts)]
    return row, np.arange(len(starts)) + np.cumsum(new), StretchHasher(_LOWER[data])(starts, ends), starts, ends


def group_keys(langs: pa.Array, row: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """One number for the language and the words of each occurrence; ``row`` points into ``langs``."""
    coded = langs.dictionary_encode()
    own = np.array([xxhash.xxh64_intdigest(name) for name in coded.dictionary.to_pylist()] or [0], np.uint64)
    key = own[coded.indices.to_numpy()][row]
    for word in words:
        key = mix((key ^ word) * np.uint64(0x9E3779B97F4A7C15))
    return key


def _relation_schema(length: int) -> str:
    return ", ".join(["lang string", "place array<int>", *(f"w{i} array<long>" for i in range(length))])


def _relation(langs: pa.Array, row: np.ndarray, place: np.ndarray, words: list[np.ndarray]) -> pa.RecordBatch:
    """Occurrences in order of row and place as one list for each row."""
    offsets = pa.array(np.searchsorted(row, np.arange(len(langs) + 1)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(place.astype(np.int32))),
             *(pa.ListArray.from_arrays(offsets, pa.array(word.view(np.int64))) for word in words)]
    return pa.RecordBatch.from_arrays([langs, *lists], names=["lang", "place", *(f"w{i}" for i in range(len(words)))])


def _extended(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Languages, rows, places and words of all occurrences one word longer than those of a relation."""
    offsets = batch.column(1).offsets.to_numpy()
    part = 0
    while part < len(batch):
        after = max(part + 1, int(np.searchsorted(offsets, offsets[part] + COUNTED_BYTES // 8, "right")) - 1)
        piece = batch.slice(part, after - part)
        own = piece.column(1).offsets.to_numpy()
        row = np.repeat(np.arange(len(piece)), np.diff(own))
        place, *words = (piece.column(i).flatten().to_numpy() for i in range(1, piece.num_columns))
        words = [word.view(np.uint64) for word in words]
        at = np.flatnonzero((np.diff(place) == 1) & (np.diff(row) == 0))
        yield piece.column(0), row[at], place[at], [*(word[at] for word in words), words[-1][at + 1]]
        part = after


def _counted(langs: pa.Array, row: np.ndarray, words: list[np.ndarray]) -> tuple[pa.RecordBatch, np.ndarray]:
    """One row for each language and phrase with its count, and where each first occurs."""
    _, first, count = np.unique(group_keys(langs, row, words), return_index=True, return_counts=True)
    phrase = np.stack([word[first].view(np.int64) for word in words], axis=1)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(first) + 1, dtype=np.int32) * len(words)), pa.array(phrase.ravel()))
    return pa.RecordBatch.from_arrays([langs.take(pa.array(row[first])), lists, pa.array(count)], names=["lang", "phrase", "f"]), first


def count_words(docs: DataFrame) -> DataFrame:
    """lang, phrase (the word's hash, in an array), f (occurrences) and word of every word of ``docs`` (lang, text)."""

    def count(batches):
        for batch in batches:
            for base, data, bounds in grouped_rows(batch.column(1), COUNTED_BYTES):
                row, _, word, starts, ends = words_in_pieces(data, bounds)
                if len(row):
                    counted, first = _counted(batch.column(0), base + row, [word])
                    low = _LOWER[data].tobytes()
                    texts = pa.array([low[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], pa.binary())
                    yield counted.append_column("word", texts)

    found = docs.mapInArrow(count, "lang string, phrase array<long>, f long, word binary")
    return found.groupBy("lang", "phrase", "word").agg(F.sum("f").alias("f")).withColumn("word", F.col("word").cast("string"))


def count_longer(relation: DataFrame) -> DataFrame:
    """lang, phrase and f of every phrase one word longer than those of ``relation``."""

    def count(batches):
        for batch in batches:
            for langs, row, _, words in _extended(batch):
                yield _counted(langs, row, words)[0]

    found = relation.mapInArrow(count, "lang string, phrase array<long>, f long")
    return found.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def frequent_bitmap(frequent: DataFrame) -> np.ndarray:
    """A bitmap with a bit set for each (lang, phrase); ``BITMAP_LONGS`` longs, however many there are."""

    def mark(batches):
        for batch in batches:
            phrases = batch.column(1)
            words = phrases.flatten().to_numpy().view(np.uint64).reshape(len(batch), -1) if len(batch) else np.empty((0, 1), np.uint64)
            key = group_keys(batch.column(0), np.arange(len(batch)), list(np.ascontiguousarray(words.T)))
            yield pa.RecordBatch.from_arrays(
                [pa.array((key >> np.uint64(6) & np.uint64(BITMAP_LONGS - 1)).astype(np.int32)),
                 pa.array((np.uint64(1) << (key & np.uint64(63))).view(np.int64))], names=["slot", "bits"])

    marked = frequent.select("lang", "phrase").mapInArrow(mark, "slot int, bits long")
    rows = marked.groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_LONGS, np.uint64)
    bitmap[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bitmap


def _is_frequent(bitmap: np.ndarray, key: np.ndarray) -> np.ndarray:
    return bitmap[key >> np.uint64(6) & np.uint64(BITMAP_LONGS - 1)] >> (key & np.uint64(63)) & np.uint64(1) > 0


def _next_relation(source: DataFrame, length: int, bitmap: np.ndarray) -> DataFrame:
    """The occurrences of frequent phrases of ``length`` words, from texts (for one word) or the relation before."""
    shared = source.sparkSession.sparkContext.broadcast(bitmap)

    def keep(batches):
        for batch in batches:
            if length == 1:
                found = ((batch.column(0).slice(base, len(bounds) - 1), *words_in_pieces(data, bounds)[:3])
                         for base, data, bounds in grouped_rows(batch.column(1), COUNTED_BYTES))
                found = ((langs, row, place, [word]) for langs, row, place, word in found)
            else:
                found = _extended(batch)
            for langs, row, place, words in found:
                at = np.flatnonzero(_is_frequent(shared.value, group_keys(langs, row, words)))
                yield _relation(langs, row[at], place[at], [word[at] for word in words])

    return source.mapInArrow(keep, _relation_schema(length))


def count_phrases(docs: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``max_words`` words with at least ``min_count`` occurrences, and the count of every word.

    The first has lang, phrase (hashes of its words) and f, the second also word.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"), F.col("text").cast("binary"))
    # A relation takes several times the room of its texts.
    with small_batches(spark):
        words = written(count_words(texts), "counts-1")
        level = words.where(F.col("f") >= min_count).select("lang", "phrase", "f")
        frequent, source = level, texts
        for length in range(1, max_words):
            source = written(_next_relation(source, length, frequent_bitmap(level)), f"occurrences-{length}")
            level = written(count_longer(source).where(F.col("f") >= min_count), f"counts-{length + 1}")
            frequent = frequent.unionByName(level)
    return frequent, words


def rank_phrases(frequent: DataFrame, words: DataFrame, first: int, inside_percent: int) -> DataFrame:
    """Score and rank the phrases that ``count_phrases`` has found."""
    phrases = frequent.where(F.size("phrase") > 1).withColumnRenamed("f", "a")
    size = F.size("phrase")
    parts = frequent.select("lang", F.col("phrase").alias("_part"), "f")
    left = parts.withColumnsRenamed({"_part": "_left", "f": "l"})
    right = parts.withColumnsRenamed({"_part": "_right", "f": "r"})
    cuts = (phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumn("_left", F.slice("phrase", 1, F.col("cut"))).withColumn("_right", F.slice("phrase", F.col("cut") + 1, size - F.col("cut")))
            .join(left, ["lang", "_left"]).join(right, ["lang", "_right"])
            .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_cut"))
              .select("lang", "phrase", "a", "_cut.l", "_cut.r", "_cut.score"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("phrase", at, n))))
    held = (phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a")
            .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    kept = (scored.join(held, ["lang", "phrase"], "left")
            .where(F.col("_longer").isNull() | (F.col("_longer") * 100 < F.col("a") * inside_percent)).drop("_longer"))
    named = words.where(F.size("phrase") == 1).select("lang", F.col("phrase")[0].alias("_hash"), "word")
    spelt = (kept.select("lang", "phrase", F.posexplode("phrase").alias("_at", "_hash")).join(named, ["lang", "_hash"])
             .groupBy("lang", "phrase").agg(F.sort_array(F.collect_list(F.struct("_at", "word"))).alias("_words"))
             .select("lang", "phrase", F.array_join("_words.word", " ").alias("_text")))
    total = words.groupBy("lang").agg(F.sum("f").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.join(spelt, ["lang", "phrase"]).drop("phrase").withColumnRenamed("_text", "phrase").join(total, "lang")
            .withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= first)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def mine_phrases(docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, first: int = FIRST,
                 inside_percent: int = INSIDE_PERCENT) -> DataFrame:
    """The ``first`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``docs`` needs lang and text; other columns are ignored. Texts, with A to Z made small, are split into
    pieces at punctuation and line ends, and those into words at blanks and tabs. A phrase is 2 to
    ``max_words`` neighbouring words of a piece that occur ``a`` times, ``min_count`` at least. It is cut in
    two where 2,000,000 a / (l + r) is least, with ``l`` and ``r`` the counts of both parts; that is its
    score. Phrases that mostly stand within a longer one are dropped. ``n`` counts the words of the
    language. A null lang is ``und``; null and empty texts hold no word; repeated rows count each time.
    """
    return rank_phrases(*count_phrases(docs, max_words, min_count), first, inside_percent)


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 2,000 phrases of each language of the documents."""
    return mine_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet"))
