"""Long stretches that occur more than once in a corpus: the search shared by the exact removers.

Documents are seen as sequences of units (bytes, or words). A window is ``length`` consecutive units
of one document. Looking up every window of a corpus would shuffle many times its size, so windows are
first gathered into pieces: all neighbouring windows that choose the same short gram as their least
one (their anchor). Equal windows have equal anchors, so only pieces under one anchor need comparing,
and pieces that are equal as a whole are settled by their hash alone. What is left are pieces that
share an anchor but differ somewhere: the edges of repeated passages and edited copies. Where very many
pieces share an anchor, their single windows are spread by hash instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.rolling import MAX_UNITS, StretchHasher, anchors
from panelcast.session import new_run_dir

GROUP_BYTES = 1 << 19
"""Documents are hashed together up to so many bytes, which bounds a task's working memory."""

CROWDED_PIECES = 1024
"""An anchor with more pieces is not searched as one group, which bounds what a task must hold."""

PIECE_SCHEMA = "doc_id long, start int, windows int, anchor long, piece long, side int, again boolean"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


class ByteUnits:
    """Texts as sequences of bytes."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def span(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        places = np.arange(last - first + 1)
        return self.data[first:last], places[:-1], places[1:]


class WordUnits:
    """Texts as sequences of words: what stands between white space (blank, tab to carriage return).

    A subclass may name a table that rewrites every byte first.
    """

    REWRITE: np.ndarray | None = None

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        if self.REWRITE is not None:
            data = self.REWRITE[data]
        space = _IS_SPACE[data]
        before = np.r_[True, space[:-1]]
        inner = bounds[:-1][np.diff(bounds) > 0]
        before[inner] = True
        # One white-space byte is kept after each word, so equal words in a row give equal bytes.
        kept = ~space | ~before
        self.data = np.where(space, np.uint8(0x20), data)[kept]
        place = np.cumsum(kept) - kept
        starts = np.flatnonzero(~space & before)
        after = np.r_[space[1:], True]
        after[inner[inner > 0] - 1] = True
        self._starts = place[starts]
        self._ends = place[np.flatnonzero(~space & after)] + 1
        self.bounds = np.searchsorted(starts, bounds)

    def span(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if first == last:
            return self.data[:0], self._starts[:0], self._ends[:0]
        base = self._starts[first]
        return (self.data[base:self._ends[last - 1]], self._starts[first:last] - base, self._ends[first:last] - base)


def grouped_rows(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The bytes of neighbouring rows of a binary column: first row, bytes, and each row's bounds in them.

    Groups hold ``limit`` bytes, or one longer row. Nulls count as empty.
    """
    column = column.cast(pa.binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        after = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[after]], offsets[row:after + 1] - offsets[row]
        row = after


def pieces_of(units: ByteUnits | WordUnits, length: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces as arrays: row, first window in the row, number of windows, anchor hash, hash of the whole piece."""
    total = int(units.bounds[-1])
    rows = np.repeat(np.arange(len(units.bounds) - 1), np.diff(units.bounds))
    slice_units = max(MAX_UNITS // 2, 2 * length)
    for first in range(0, max(total - length + 1, 0), slice_units - length + 1):
        buffer, starts, ends = units.span(first, min(total, first + slice_units))
        hasher = StretchHasher(buffer)
        grams = hasher(starts[:len(starts) - gram + 1], ends[gram - 1:])
        owner = anchors(grams, length - gram + 1)
        row = rows[first:first + len(owner)]
        inside = np.flatnonzero(np.arange(first, first + len(owner)) + length <= units.bounds[row + 1])
        if not len(inside):
            continue
        owner, row = owner[inside], row[inside]
        new = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(row) != 0)])
        count = np.diff(np.r_[new, len(inside)])
        begin = inside[new]
        yield (row[new], begin + first - units.bounds[row[new]], count, grams[owner[new]],
               hasher(starts[begin], ends[begin + count + length - 2]))


def settle_copies(doc_ids: np.ndarray, start: np.ndarray, anchor: np.ndarray, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Settle equal pieces that one task has read, so that a passage found everywhere does not meet in one place.

    The earliest piece goes on to the search by anchor with ``side`` 0, and with ``again`` if there are
    others. These are known to be copies and get other sides, which spreads them.
    """
    order = np.lexsort((start, doc_ids, piece, anchor))
    new = np.r_[True, (np.diff(anchor[order]) != 0) | (np.diff(piece[order]) != 0)]
    lead = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    elsewhere = (doc_ids[order] != doc_ids[order[lead]]) | (start[order] != start[order[lead]])
    side, again = np.zeros(len(order), np.int32), np.zeros(len(order), bool)
    side[order[elsewhere]] = 1 + np.flatnonzero(elsewhere)
    again[order[elsewhere]] = again[order[lead[elsewhere]]] = True
    return side, again


def find_pieces(docs: DataFrame, text: Column, kind: type, length: int, gram: int) -> DataFrame:
    """Every piece of every document (columns of ``PIECE_SCHEMA``); documents under ``length`` units have none."""

    def find(batches):
        for batch in batches:
            found = [(row + base, *rest) for base, data, bounds in grouped_rows(batch.column(1))
                     for row, *rest in pieces_of(kind(data, bounds), length, gram)]
            if not found:
                continue
            row, start, count, anchor, piece = map(np.concatenate, zip(*found))
            doc_ids = batch.column(0).take(pa.array(row))
            side, again = settle_copies(doc_ids.fill_null(-(1 << 63)).to_numpy(), start, anchor, piece)
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)),
                 pa.array(piece.view(np.int64)), pa.array(side), pa.array(again)],
                names=["doc_id", "start", "windows", "anchor", "piece", "side", "again"])

    return docs.select(F.col("doc_id").cast("long"), text.cast("binary")).mapInArrow(find, PIECE_SCHEMA)


def shared_pieces(docs: DataFrame, text: Column, kind: type, length: int, gram: int) -> DataFrame:
    """The pieces whose anchor occurs in another place too, written once and read back.

    ``first`` says that no equal piece stands earlier (by doc_id, then start), ``copied`` that an equal
    piece stands elsewhere, ``mixed`` that different pieces share the anchor, ``crowded`` that more than
    ``CROWDED_PIECES`` do. Rows that repeat a doc_id
    and its text stand in the same place and are no copies of each other.
    """
    place = F.struct("doc_id", "start")
    equal, near = Window.partitionBy("anchor", "side", "piece"), Window.partitionBy("anchor", "side")
    found = (find_pieces(docs, text, kind, length, gram).repartition("anchor", "side")
             .withColumns({"_low": F.min(place).over(equal), "_high": F.max(place).over(equal)})
             .withColumn("mixed", F.min("piece").over(near) != F.max("piece").over(near))
             .withColumn("crowded", F.count(F.lit(1)).over(near) > CROWDED_PIECES)
             .select("doc_id", "start", "windows", "anchor", "mixed", "crowded",
                     ((F.col("side") == 0) & (place == F.col("_low"))).alias("first"),
                     (F.col("again") | (F.col("_low") != F.col("_high"))).alias("copied"))
             .where("mixed or copied"))
    path = new_run_dir(docs.sparkSession, "shared-pieces")
    found.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def piece_texts(docs: DataFrame, text: Column, pieces: DataFrame, cut: Callable[[bytes, list[tuple[int, int]]], list[bytes]],
                length: int) -> DataFrame:
    """The pieces with the bytes that their windows cover, cut out of the documents by ``cut``.

    ``cut`` takes a text and a list of (first unit, end unit) and returns the stretches.
    """
    wanted = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor", "copied")).alias("wanted"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.cast("binary").alias("text"))
    schema = "doc_id long, start int, windows int, anchor long, copied boolean, stretch binary"

    def take(batches):
        for batch in batches:
            for doc_id, raw, rows in zip(*(batch.column(i) for i in range(3))):
                rows = rows.as_py()
                stretches = cut(raw.as_py(), [(r["start"], r["start"] + r["windows"] + length - 1) for r in rows])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id.as_py()] * len(rows), pa.int64()), pa.array([r["start"] for r in rows], pa.int32()),
                     pa.array([r["windows"] for r in rows], pa.int32()), pa.array([r["anchor"] for r in rows], pa.int64()),
                     pa.array([r["copied"] for r in rows], pa.bool_()), pa.array(stretches, pa.binary())],
                    names=["doc_id", "start", "windows", "anchor", "copied", "stretch"])

    return texts.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(take, schema)


def recurring_windows(stretches: DataFrame, kind: type, length: int) -> DataFrame:
    """The windows of these stretches that occur in several places: doc_id, start, windows (1), earliest.

    ``stretches`` comes from ``piece_texts``. Places are compared by the hash of a window, so that stretches
    with a common passage need not meet in one task.
    """

    def split(batches):
        for batch in batches:
            doc_ids, first = batch.column(0), batch.column(1).to_numpy()
            for base, data, bounds in grouped_rows(batch.column(2)):
                units = kind(data, bounds)
                buffer, starts, ends = units.span(0, int(units.bounds[-1]))
                row = np.repeat(np.arange(len(bounds) - 1), np.diff(units.bounds))
                at = np.arange(max(len(starts) - length + 1, 0))
                at = at[at + length <= units.bounds[row[at] + 1]]
                hashes = StretchHasher(buffer)(starts[at], ends[at + length - 1])
                place = first[base + row[at]] + at - units.bounds[row[at]]
                yield pa.RecordBatch.from_arrays([doc_ids.take(pa.array(base + row[at])), pa.array(place.astype(np.int32)),
                                                  pa.array(hashes.view(np.int64))], names=["doc_id", "start", "window"])

    place = F.struct("doc_id", "start")
    windows = stretches.select("doc_id", "start", "stretch").mapInArrow(split, "doc_id long, start int, window long")
    several = windows.groupBy("window").agg(F.min(place).alias("_low"), F.max(place).alias("_high")).where("_low <> _high")
    return windows.join(several.hint("merge"), "window").select("doc_id", "start", F.lit(1).alias("windows"), (place == F.col("_low")).alias("earliest"))


def covered_units(ranges: list[tuple[int, int]], length: int, total: int) -> np.ndarray:
    """Which of ``total`` units lie in a window of the given ranges (first window, number of windows)."""
    steps = np.zeros(total + 1, np.int64)
    for start, windows in ranges:
        steps[start] += 1
        steps[min(total, start + windows + length - 1)] -= 1
    return np.cumsum(steps[:-1]) > 0


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end positions of each maximal run of true flags."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return edges[::2], edges[1::2]
