"""Finding benchmark passages, also reworded ones, in a corpus by latent semantic retrieval.

Benchmark items become TF-IDF vectors, with document frequencies counted over the whole corpus. A
randomised singular value decomposition, whose products are summed over partitions, gives a space of few
dimensions for them. Every document is read as overlapping passages that are folded into this space;
passages that hold enough of an item's own weight are candidates, however common its words have become by
leaking. A candidate counts as a leak if the item's words follow one
another in the passage for the most part (longest common subsequence) and the item's answer, or else its
rarest words, are there too.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.repeats import WordUnits, grouped_rows
from panelcast.llm.rolling import StretchHasher

BLOCK_ITEMS = 256
"""Items are searched for in blocks of so many, which bounds what is sent to the executors."""
DIMENSIONS, OVERSAMPLING, POWER_ROUNDS = BLOCK_ITEMS, 16, 2
"""With a dimension for each item of a block, none is lost, also where items have hardly a word in common."""
STEP_WORDS, PASSAGE_STEPS = 16, 3
"""Passages of 48 words begin every 16 words."""
MIN_SHARE, MIN_IN_ORDER, MIN_ANSWER = 0.3, 0.7, 0.6
ANSWER_WORDS = 5
"""An item without an answer is held to its so many rarest words."""


class PlainWords(WordUnits):
    """Words of ASCII letters, digits and all non-ASCII characters, with A to Z made small."""

    REWRITE = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def hashed_words(data: np.ndarray, bounds: np.ndarray) -> tuple[PlainWords, np.ndarray]:
    """The words of neighbouring texts and their hashes."""
    units = PlainWords(data, bounds)
    buffer, starts, ends = units.span(0, int(units.bounds[-1]))
    return units, StretchHasher(buffer)(starts, ends)


def words_of(text: str | None) -> list[bytes]:
    """The plain words of one text."""
    return PlainWords.REWRITE[np.frombuffer((text or "").encode(), np.uint8)].tobytes().split()


def in_order(item: list[bytes], passage: list[bytes]) -> int:
    """Length of the longest common subsequence, with a bit of an integer for each word of ``item``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    whole = open_places = (1 << len(item)) - 1
    for word in passage:
        hit = open_places & places.get(word, 0)
        open_places = (open_places + hit | open_places - hit) & whole
    return len(item) - open_places.bit_count()


@dataclass
class LatentItems:
    """A block of benchmark items in latent space."""

    ids: list[int]
    words: list[list[bytes]]
    answers: list[list[bytes]]
    vocabulary: np.ndarray
    idf: np.ndarray
    unknown_idf: float
    telling: np.ndarray
    """Whether a word of the vocabulary is in some item's answer; without one nearby, nothing can leak."""
    basis: np.ndarray
    """What one occurrence of each word adds to a passage's place in latent space."""
    places: np.ndarray
    """The direction of each item in latent space."""
    least: np.ndarray
    """How far a passage must reach in an item's direction to be a candidate."""

    def candidates(self, data: np.ndarray, bounds: np.ndarray):
        """(text, first word, end word, item, cosine) for passages of the texts that hold much of an item."""
        units, hashes = hashed_words(data, bounds)
        if not len(hashes):
            return units, []
        sizes = np.diff(units.bounds)
        steps = -(-sizes // STEP_WORDS)
        text = np.repeat(np.arange(len(sizes)), steps)
        begin = units.bounds[text] + STEP_WORDS * (np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps))
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[place] == hashes
        square = np.where(known, self.idf[place] ** 2, self.unknown_idf ** 2)
        square = np.add.reduceat(square, begin)
        # Only steps from which an answer can be reached need folding in.
        reach = PASSAGE_STEPS + max(map(len, self.words)) // STEP_WORDS + 1
        told = np.searchsorted(begin, np.flatnonzero(known & self.telling[place]), "right") - 1
        if not len(told):
            return units, []
        edges = np.zeros(len(begin) + 1, np.int64)
        np.add.at(edges, np.maximum(told - reach, 0), 1)
        np.add.at(edges, np.minimum(told + reach + 1, len(begin)), -1)
        at = np.flatnonzero(known & np.repeat(np.cumsum(edges[:-1]) > 0, np.diff(np.r_[begin, len(hashes)])))
        step_of = np.searchsorted(begin, at, "right") - 1
        folded = np.zeros((len(begin), self.basis.shape[1]), np.float32)
        for part in range(0, len(at), 1 << 15):
            own = step_of[part:part + (1 << 15)]
            first = np.flatnonzero(np.r_[True, own[1:] != own[:-1]])
            folded[own[first]] += np.add.reduceat(self.basis[place[at[part:part + (1 << 15)]]], first)
        ends = np.cumsum(steps)[text]
        sums, norms = folded.copy(), square.copy()
        for ahead in range(1, PASSAGE_STEPS):
            inside = np.flatnonzero(np.arange(len(begin)) + ahead < ends)
            sums[inside] += folded[inside + ahead]
            norms[inside] += square[inside + ahead]
        reached = sums @ self.places.T
        step, item = np.nonzero(reached >= self.least)
        cosines = reached[step, item] / np.sqrt(norms[step])
        last = np.minimum(begin[step] + PASSAGE_STEPS * STEP_WORDS, units.bounds[text[step] + 1])
        return units, list(zip(text[step].tolist(), begin[step].tolist(), last.tolist(), item.tolist(), cosines.tolist()))

    def leaks(self, data: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], tuple[float, float, float]]:
        """(text, item) to (cosine, share of the item's words in order, share of its answer) of each leak."""
        units, candidates = self.candidates(data, bounds)
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        # The closest passage comes first; once an item is found in a text, its other passages need no check.
        for text, begin, end, item, cosine in sorted(candidates, key=lambda c: -c[4]):
            if (text, item) in found:
                continue
            words, answer = self.words[item], self.answers[item]
            begin, end = max(begin - len(words), units.bounds[text]), min(end + len(words), units.bounds[text + 1])
            passage = units.span(begin, end)[0].tobytes().split()
            if sum((Counter(words) & Counter(passage)).values()) < MIN_IN_ORDER * len(words):
                continue
            held = set(passage)
            order, answered = in_order(words, passage) / len(words), sum(w in held for w in answer) / len(answer)
            if order >= MIN_IN_ORDER and answered >= MIN_ANSWER:
                found[text, item] = cosine, order, answered
        return found


def _document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of documents, and in how many of them each word (by hash) occurs."""

    def count(batches):
        rows, times = 0, np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            rows += len(batch)
            for _, data, bounds in grouped_rows(batch.column(0)):
                units, hashes = hashed_words(data, bounds)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                at = np.flatnonzero(vocabulary[place] == hashes)
                text = np.searchsorted(units.bounds, at, "right") - 1
                seen = np.zeros((len(bounds) - 1) * len(vocabulary), bool)
                seen[text * len(vocabulary) + place[at]] = True
                times += seen.reshape(-1, len(vocabulary)).sum(axis=0)
        words = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, words]), pa.array(np.r_[rows, times[words]])], names=["word", "times"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word long, times long")
    times = np.zeros(len(vocabulary) + 1, np.int64)
    for word, total in counted.groupBy("word").agg(F.sum("times")).collect():
        times[word] = total
    return int(times[-1]), times[:-1]


def _latent_basis(spark: SparkSession, matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """The leading right singular vectors of items x words, by randomised decomposition.

    Words are dealt over partitions, each of which returns a matrix of items x dimensions: its size depends
    on the items of a block alone, not on their words.
    """
    columns = spark.createDataFrame([(np.flatnonzero(c).tolist(), c[c != 0].tolist()) for c in matrix.T],
                                    "places array<long>, weights array<double>")

    def product(basis: np.ndarray) -> np.ndarray:
        def multiply(batches):
            total = np.zeros_like(basis)
            for batch in batches:
                for places, weights in zip(*(batch.column(i) for i in range(2))):
                    places, weights = np.array(places.as_py(), int), np.array(weights.as_py())
                    total[places] += np.outer(weights, weights @ basis[places])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["part"])

        parts = columns.mapInArrow(multiply, "part binary").toLocalIterator()
        return sum(np.frombuffer(row[0]).reshape(basis.shape) for row in parts)

    basis = np.random.default_rng(0).normal(size=(len(matrix), min(dimensions + OVERSAMPLING, *matrix.shape)))
    for _ in range(POWER_ROUNDS + 1):
        basis = np.linalg.qr(product(basis))[0]
    values, turn = np.linalg.eigh(basis.T @ product(basis))
    lead = np.argsort(-values)[:dimensions]
    lead = lead[values[lead] > 1e-9 * values.max()]
    return matrix.T @ (basis @ turn[:, lead]) / np.sqrt(values[lead])


def _passages_over(words: int) -> int:
    """How many passages, one after another, hold a stretch of so many words wherever it begins."""
    steps = (words + STEP_WORDS - 2) // STEP_WORDS + 1
    return -(-steps // PASSAGE_STEPS)


def latent_items(docs: DataFrame, items: list[tuple[int, str, str | None]]) -> LatentItems | None:
    """Fit the latent space of a block of (id, text, answer); None if no item has a word."""
    items = [(i, words, words_of(answer)) for i, text, answer in items if (words := words_of(text))]
    if not items:
        return None
    vocabulary = sorted({word for _, words, answer in items for word in words + answer})
    joined = b" ".join(vocabulary)
    _, hashes = hashed_words(np.frombuffer(joined, np.uint8), np.array([0, len(joined)]))
    order = np.argsort(hashes)
    place = {vocabulary[at]: i for i, at in enumerate(order)}
    total, times = _document_frequencies(docs, hashes[order])
    idf = np.log((total + 1) / (times + 1)) + 1e-3
    vectors = [{place[w]: n * idf[place[w]] for w, n in Counter(words).items()} for _, words, _ in items]
    norms = [math.sqrt(sum(x * x for x in v.values())) for v in vectors]
    # Vectors of length 1 keep an item in the space also when all its words are common.
    matrix = np.zeros((len(vectors), len(vocabulary)))
    for row, vector, norm in zip(matrix, vectors, norms):
        row[list(vector)] = np.array(list(vector.values())) / norm
    basis = _latent_basis(docs.sparkSession, matrix, DIMENSIONS)
    places = np.array([np.array(list(v.values())) @ basis[list(v)] for v in vectors])
    places /= np.array(norms)[:, None]
    # One of the passages over a verbatim copy holds at least an equal part of the item's weight.
    least = np.array([MIN_SHARE * norm / _passages_over(len(words)) for norm, (_, words, _) in zip(norms, items)])
    rarest = [answer or sorted(set(words), key=lambda w: (-idf[place[w]], w))[:ANSWER_WORDS] for _, words, answer in items]
    telling = np.zeros(len(vocabulary), bool)
    telling[[place[word] for answer in rarest for word in answer]] = True
    return LatentItems([i for i, *_ in items], [words for _, words, _ in items], rarest, hashes[order], idf,
                       float(np.median(idf)), telling, (basis * idf[:, None]).astype(np.float32), places.astype(np.float32), least.astype(np.float32))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, cosine, in_order and answered for each benchmark item found in a document.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text and may have ``answer``; other columns
    are ignored. Null and empty texts hold no leak, and items without a word cannot leak. Documents are
    read whole. Rows that repeat an item or a document give one row.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string"), answer.cast("string"))
    schema = "doc_id long, item_id long, cosine double, in_order double, answered double"
    found = docs.sparkSession.createDataFrame([], schema)
    block: list[tuple[int, str, str | None]] = []

    def search(model: LatentItems) -> DataFrame:
        def scan(batches):
            for batch in batches:
                ids, out = batch.column(0), []
                for base, data, bounds in grouped_rows(batch.column(1)):
                    out += [(ids[base + text].as_py(), model.ids[item], *scores) for (text, item), scores in model.leaks(data, bounds).items()]
                columns = list(zip(*out)) or [[]] * 5
                types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 names=["doc_id", "item_id", "cosine", "in_order", "answered"])

        return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scan, schema)

    for row in items.toLocalIterator():
        block.append(tuple(row))
        if len(block) == BLOCK_ITEMS:
            found, block = found.union(search(model)) if (model := latent_items(docs, block)) else found, []
    if block and (model := latent_items(docs, block)):
        found = found.union(search(model))
    return found.groupBy("doc_id", "item_id").agg(*[F.max(c).alias(c) for c in ("cosine", "in_order", "answered")])


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept. Rows without doc_id stay."""
    leaking = find_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(leaking, F.col("doc_id") == F.col("_leaking"), "left_anti")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return find_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
