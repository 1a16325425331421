"""Removing long byte strings that occur more than once in a corpus, every occurrence of them.

Pieces of text that repeat as a whole are settled by their hashes (``panelcast.llm.repeats``). Pieces that
share an anchor but differ are gathered by anchor, where the intervals of a suffix array are extended from
short common prefixes to longer ones, all at once, and no further than the least length that counts.
Where too many pieces for one task share an anchor, they are cut anew by longer anchors, which tells most of
them apart. Only what still meets in a crowd then is searched window by window.
"""

from __future__ import annotations

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import repeats
from panelcast.llm.repeats import ByteUnits, covered_units, grouped_rows, piece_texts, pieces_of, recurring_windows, runs, shared_pieces
from panelcast.session import new_run_dir, small_batches

MIN_BYTES = 400
GRAM_BYTES = 64
KEPT_ROWS = 500
"""So many documents are cut at a time."""

COMPARED_BYTES = 1 << 19
"""Groups are compared together up to about so many bytes, which bounds a task's working memory."""


def window_classes(text: np.ndarray, length: int) -> np.ndarray:
    """A number for the ``length`` bytes from each position; equal strings have equal numbers.

    Numbers of short strings are the intervals of a suffix array that share a prefix. All intervals are
    extended at once, each string by the one before or after it, until the prefix has the wanted length.
    """
    known = 8 if length >= 8 else 1
    shortest = np.lib.stride_tricks.sliding_window_view(text, known)
    keys = np.ascontiguousarray(shortest).view(np.uint64 if known == 8 else np.uint8).ravel()
    classes = np.unique(keys, return_inverse=True)[1]
    while known < length:
        step = min(known, length - known)
        classes = np.unique(classes[:-step] * len(text) + classes[step:], return_inverse=True)[1]
        known += step
    return classes


def repeated_windows(stretches: list[bytes], copied: np.ndarray, length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per stretch, the runs of its windows that also occur elsewhere in the list, or in a copied stretch."""
    sizes = np.array([len(s) for s in stretches])
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    first = np.cumsum(counts) - counts
    starts = (np.cumsum(sizes) - sizes)[row] + np.arange(len(row)) - first[row]
    classes = window_classes(np.frombuffer(b"".join(stretches), np.uint8), length)[starts]
    repeated = np.bincount(classes, weights=1 + copied[row])[classes] > 1
    return [runs(repeated[a:a + n]) for a, n in zip(first, counts)]


def recut(stretches: DataFrame, length: int, gram: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cut crowded stretches into pieces by anchors of ``gram`` bytes.

    Returns the ranges of pieces that occur elsewhere as a whole, and one of each of the others that share
    an anchor, as stretches: those to compare by anchor, and those that are still crowded.
    """
    spark, folder = stretches.sparkSession, new_run_dir(stretches.sparkSession, "recut")

    def cut(batches):
        for batch in batches:
            doc_ids, first, copied = batch.column(0), batch.column(1).to_numpy(), batch.column(2)
            for base, data, bounds in grouped_rows(batch.column(3)):
                for row, start, count, anchor, piece in pieces_of(ByteUnits(data, bounds), length, gram):
                    own, begin = pa.array(base + row), bounds[row] + start
                    texts = [data[a:b].tobytes() for a, b in zip(begin.tolist(), (begin + count + length - 1).tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids.take(own), pa.array((first[base + row] + start).astype(np.int32)), pa.array(count.astype(np.int32)),
                         pa.array(anchor.view(np.int64)), pa.array(piece.view(np.int64)), copied.take(own), pa.array(texts, pa.binary())],
                        names=["doc_id", "start", "windows", "anchor", "piece", "copied", "stretch"])

    (stretches.select("doc_id", "start", "copied", "stretch")
     .mapInArrow(cut, "doc_id long, start int, windows int, anchor long, piece long, copied boolean, stretch binary")
     .write.parquet(f"{folder}/pieces"))
    pieces, place = spark.read.parquet(f"{folder}/pieces"), F.struct("doc_id", "start")
    known = pieces.groupBy("anchor", "piece").agg(F.min(place).alias("_low"), F.max(place).alias("_high"), F.max("copied").alias("copied"))
    known.withColumn("copied", F.col("copied") | (F.col("_low") != F.col("_high"))).write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    crowds = known.groupBy("anchor").agg(F.count(F.lit(1)).alias("_crowd")).where("_crowd > 1")
    plain = pieces.drop("copied")
    copies = plain.join(known.where("copied"), ["anchor", "piece"]).select("doc_id", "start", "windows")
    rest = (plain.join(known.join(crowds, "anchor"), ["anchor", "piece"]).where(place == F.col("_low"))
            .select("doc_id", "start", "windows", "anchor", "copied", "stretch", (F.col("_crowd") > repeats.CROWDED_PIECES).alias("_crowded")))
    return copies, rest.where("not _crowded").drop("_crowded"), rest.where("_crowded").drop("_crowded")


def repeated_byte_ranges(docs: DataFrame, length: int = MIN_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """Windows of ``length`` bytes that occur elsewhere too: doc_id, start, windows (how many in a row).

    They are written once and read back.
    """
    pieces, path = shared_pieces(docs, F.col("text"), ByteUnits, length, gram), new_run_dir(docs.sparkSession, "repeated-ranges")
    # Whole texts go through up to two Python workers of a task at once, so they are handed over in small batches.
    with small_batches(docs.sparkSession):
        _ranges_of_pieces(docs, pieces, length, gram).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _ranges_of_pieces(docs: DataFrame, pieces: DataFrame, length: int, gram: int) -> DataFrame:
    """The windows that occur elsewhere, from the pieces of all documents that share an anchor."""
    copies = pieces.where("copied").select("doc_id", "start", "windows")
    stretches, crowded = (piece_texts(docs, F.col("text"), pieces.where(f"first and mixed and {which}"),
                                      lambda raw, spans: [raw[a:b] for a, b in spans], length)
                          for which in ("not crowded", "crowded"))

    for longer in (length // 2, length * 4 // 5):
        if longer > gram:
            more, told_apart, crowded = recut(crowded, length, longer)
            copies, stretches = copies.union(more), stretches.unionByName(told_apart)

    def compare(batches):
        held: list[tuple] = []

        def settle(rows):
            """Compare whole anchor groups, together while they are small."""
            part, size = [], 0
            for _, group in groupby(rows, key=lambda row: row[2]):
                group = list(group)
                if all(copied for *_, copied, _ in group):
                    continue
                part += group
                size += sum(len(row[4]) for row in group)
                if size >= COMPARED_BYTES:
                    yield from repeated_in(part)
                    part, size = [], 0
            if part:
                yield from repeated_in(part)

        def repeated_in(part):
            found = repeated_windows([row[4] for row in part], np.array([row[3] for row in part]), length)
            for (doc_id, start, _, copied, _), (first, end) in zip(part, found):
                if not copied:
                    yield from ((doc_id, start + int(a), int(b - a)) for a, b in zip(first, end))

        def packed(found):
            columns = list(zip(*found)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()),
                                               pa.array(columns[2], pa.int32())], names=["doc_id", "start", "windows"])

        for batch in batches:
            held.extend(zip(*(batch.column(i).to_pylist() for i in range(5))))
            whole = next((i for i in range(len(held) - 1, -1, -1) if held[i][2] != held[-1][2]), -1) + 1
            yield packed(settle(held[:whole]))
            held = held[whole:]
        yield packed(settle(held))

    edges = (stretches.select("doc_id", "start", "anchor", "copied", "stretch").dropDuplicates(["anchor", "doc_id", "start"])
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(compare, "doc_id long, start int, windows int"))
    return copies.unionByName(edges).unionByName(recurring_windows(crowded, ByteUnits, length).drop("earliest"))


def remove_repeated_bytes(docs: DataFrame, length: int = MIN_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """Documents without the bytes (UTF-8) that a window occurring elsewhere covers.

    ``docs`` needs doc_id and text; other columns are ignored. Returns doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept_bytes (what is left, which may cut a character) and kept_sha256.
    A null text is empty. A doc_id names one text; rows that repeat it are treated alike. A row without
    doc_id keeps everything.
    """
    ranges = (repeated_byte_ranges(docs, length, gram).groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "windows")).alias("ranges")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))

    def keep(batches):
        for batch in (whole.slice(first, KEPT_ROWS) for whole in batches for first in range(0, len(whole), KEPT_ROWS)):
            out = []
            for raw, ranges in zip(batch.column(1), batch.column(2)):
                raw, spans = raw.as_py() or b"", 0
                kept = raw
                if ranges.as_py():
                    gone = covered_units([(r["start"], r["windows"]) for r in ranges.as_py()], length, len(raw))
                    spans = len(runs(gone)[0])
                    kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                out.append((len(raw), len(raw) - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(columns[i], pa.int64()) for i in range(3)), pa.array(columns[3], pa.binary()),
                 pa.array(columns[4], pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes", "kept_sha256"])

    return texts.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary, kept_sha256 string")


def repeated_bytes_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document a string of 400 bytes found elsewhere covers, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_bytes(docs).drop("kept_bytes")
