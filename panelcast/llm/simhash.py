"""Near-copies of documents by SimHash fingerprints that differ in few bits.

Fingerprints within the distance agree on two of six bit segments (four differing bits touch four at
most), so each is posted under the fifteen pairs of segments. Within such a bucket a table of Hamming
distances to many reference fingerprints is kept: by the triangle inequality two fingerprints can only
be near if they are about equally far from every reference, which discards nearly all pairs before
their own distance is taken. Only links that join something new leave a bucket.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.session import new_run_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
REFERENCES = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, count = [b" ".join(words)], 1
    else:
        count = len(words) - shingle_words + 1
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for part in range(0, count, 1 << 16):
        octets = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and the fingerprint of its text, as a long."""

    def compute(batches):
        for batch in batches:
            prints = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        compute, "doc_id long, print long")


def link_bucketed(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Positions of pairs of near fingerprints within equal keys, enough to connect all that are linked.

    ``keys`` are sorted. Rows are ordered within a key by their distance to the first reference, so a
    row is compared with followers only while that distance allows.
    """
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int16)
    order = np.lexsort((table[:, 0], keys))
    keys, prints, table = keys[order], prints[order], table[order]
    root = np.arange(len(keys))
    links, left, step = [], root, 1
    while len(left := left[left + step < len(keys)]):
        left = left[(keys[left] == keys[left + step]) & (table[left + step, 0] - table[left, 0] <= max_bits)]
        apart = left[root[left] != root[left + step]]
        apart = apart[np.abs(table[apart] - table[apart + step]).max(axis=1, initial=0) <= max_bits]
        near = apart[np.bitwise_count(prints[apart] ^ prints[apart + step]) <= max_bits]
        for one in near.tolist():
            a, b = one, one + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((int(order[one]), int(order[one + step])))
        while len(near) and (root[root] != root).any():
            root = root[root]
        step += 1
    return links


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between the owners of near fingerprints. ``prints`` has distinct ``print`` and ``owner``."""
    segments = max_bits + 2
    bounds = [64 * i // segments for i in range(segments + 1)]
    masks = [sum(1 << bit for part in pair for bit in range(bounds[part], bounds[part + 1]))
             for pair in combinations(range(segments), 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    bucket = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)]))
    posted = prints.select(bucket.alias("bucket"), "print", "owner").repartition("bucket").sortWithinPartitions("bucket")

    def link(batches):
        held = np.empty((3, 0), np.int64)

        def settle(rows):
            pairs = np.array(link_bucketed(rows[0], rows[1].view(np.uint64), max_bits), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(rows[2][pairs[:, 0]]), pa.array(rows[2][pairs[:, 1]])], names=["one", "two"])

        for batch in batches:
            held = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(3)])], axis=1)
            whole = int(np.searchsorted(held[0], held[0, -1])) if held.shape[1] else 0
            yield settle(np.ascontiguousarray(held[:, :whole]))
            held = held[:, whole:]
        yield settle(np.ascontiguousarray(held))

    return posted.mapInArrow(link, "one long, two long")


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the least doc_id reachable over near fingerprints.

    ``docs`` needs doc_id and text; other columns are ignored. A text without words, or null, has
    fingerprint zero and is linked like any other. Rows that repeat a doc_id keep their own
    fingerprints and link them. Rows without doc_id get a fingerprint, and the component of the
    documents with the same fingerprint, or null where there is none.
    """
    path = new_run_dir(docs.sparkSession, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    prints = docs.sparkSession.read.parquet(path)
    owners = prints.where("doc_id is not null").groupBy("print").agg(F.min("doc_id").alias("owner"))
    shared = prints.where("doc_id is not null").groupBy("doc_id").agg(F.min("print").alias("_low"), F.max("print").alias("_high"))
    repeated = (prints.join(shared.where("_low <> _high").select("doc_id"), "doc_id").join(owners, "print")
                .select(F.col("doc_id").alias("one"), F.col("owner").alias("two")))
    groups = connected_components(near_links(owners, max_bits).union(repeated))
    component = owners.join(groups, F.col("owner") == F.col("node"), "left").select(
        "print", F.coalesce("component", "owner").alias("component_id"))
    return prints.join(component, "print", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without those that have a near-copy with a smaller doc_id; one of each group stays.

    All columns are kept. Rows without doc_id stay.
    """
    copies = near_copy_groups(docs, shingle_words, max_bits).where("component_id < doc_id").select(
        F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_copy_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
