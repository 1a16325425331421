"""Removing passages of words that an earlier document, or an earlier place, already holds.

Pieces of text that repeat as a whole are settled by their hashes (``panelcast.llm.repeats``). The others
are gathered by anchor into reference shards. For each shard a suffix automaton is grown in document
order: a passage is first streamed through the automaton of all that stands before it, whose matching
statistics give the longest earlier repeat that ends at each word, and is then added to it. Anchors with
too many passages for one automaton are searched window by window.
"""

from __future__ import annotations

import hashlib
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.repeats import WordUnits, covered_units, piece_texts, recurring_windows, runs, shared_pieces

MIN_WORDS = 20
GRAM_WORDS = 4


class SuffixAutomaton:
    """All factors of the word sequences read so far, and the longest one that ends the current text."""

    def __init__(self):
        self._next: list[dict] = [{}]
        self._link, self._longest = [-1], [0]
        self._last = self._state = self._matched = 0
        self._texts = 0

    def earlier(self, words: list[bytes], length: int) -> list[tuple[int, int]]:
        """Add a text; the ranges (first window, windows) of its ``length``-word windows read before.

        No factor runs from one text into the next.
        """
        self._texts += 1
        self._extend(self._texts)
        self._state = self._matched = 0
        first, end = runs(np.fromiter((self.read(word) >= length for word in words), bool, len(words)))
        return [(int(a) - length + 1, int(b - a)) for a, b in zip(first, end)]

    def read(self, word: bytes) -> int:
        """Add a word; the length of the longest stretch ending with it that also ended earlier."""
        following, link, longest = self._next, self._link, self._longest
        state, matched = self._state, self._matched
        while state and matched <= longest[link[state]]:
            state = link[state]
        while state and word not in following[state]:
            state = link[state]
            matched = longest[state]
        if word in following[state]:
            state = following[state][word]
            matched += 1
        else:
            matched = 0
        self._state, self._matched = state, matched
        self._extend(word)
        return matched

    def _extend(self, word) -> None:
        following, link, longest = self._next, self._link, self._longest
        new, state = len(following), self._last
        following.append({})
        longest.append(longest[state] + 1)
        link.append(0)
        while state >= 0 and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state >= 0:
            target = following[state][word]
            if longest[target] == longest[state] + 1:
                link[new] = target
            else:
                split = len(following)
                following.append(dict(following[target]))
                longest.append(longest[state] + 1)
                link.append(link[target])
                while state >= 0 and following[state].get(word) == target:
                    following[state][word] = split
                    state = link[state]
                link[target] = link[new] = split
        self._last = new


def _cut_words(raw: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    words = raw.split()
    return [b" ".join(words[a:b]) for a, b in spans]


def repeated_word_ranges(docs: DataFrame, length: int = MIN_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """Windows of ``length`` words that stood earlier: doc_id, start (first window), windows (how many in a row)."""
    pieces = shared_pieces(docs, F.col("text"), WordUnits, length, gram)
    copies = pieces.where("not first").select("doc_id", "start", "windows")
    passages, crowded = (piece_texts(docs, F.col("text"), pieces.where(f"first and mixed and {which}"), _cut_words, length)
                         for which in ("not crowded", "crowded"))

    def stream(batches):
        shard, automaton = None, None
        for batch in batches:
            found = []
            for doc_id, start, anchor, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if anchor != shard:
                    shard, automaton = anchor, SuffixAutomaton()
                found += [(doc_id, start + first, count) for first, count in automaton.earlier(text.split(), length)]
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                                              pa.array(columns[2], pa.int32())], names=["doc_id", "start", "windows"])

    edges = (passages.select("doc_id", "start", "anchor", "stretch").dropDuplicates(["anchor", "doc_id", "start"])
             .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
             .mapInArrow(stream, "doc_id long, start int, windows int"))
    later = recurring_windows(crowded, WordUnits, length).where("not earliest").drop("earliest")
    return copies.unionByName(edges).unionByName(later)


def remove_repeated_words(docs: DataFrame, length: int = MIN_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """Documents without the words that a repeated window covers.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id, n_words, n_removed,
    kept_text (the words left, joined by one blank) and kept_sha256. A null or blank text has no words.
    A doc_id names one text; rows that repeat it are treated alike. A row without doc_id keeps all words.
    """
    ranges = (repeated_word_ranges(docs, length, gram).groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "windows")).alias("ranges")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def keep(batches):
        for batch in batches:
            out = []
            for raw, ranges in zip(batch.column(1), batch.column(2)):
                words = (raw.as_py() or b"").split()
                found = [(r["start"], r["windows"]) for r in ranges.as_py() or []]
                kept = words
                if found:
                    gone = covered_units(found, length, len(words))
                    kept = [word for word, out_of_it in zip(words, gone.tolist()) if not out_of_it]
                text = b" ".join(kept)
                out.append((len(words), len(words) - len(kept), text, hashlib.sha256(text).hexdigest()))
            columns = list(zip(*out)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.binary()).cast(pa.string()), pa.array(columns[3], pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    return texts.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")


def repeated_words_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier passage of 20 words or more covers, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_words(docs).drop("kept_text")
