"""Near-copies of documents by the similarity of their shingle sets, found with MinHash and odd sketches.

A document's set holds its distinct word shingles. MinHash samples of a set put similar sets into common
buckets, band by band. Two bitmaps of parities (odd sketches) then tell from their differing bits how alike
two sets are, most precisely where they are most alike: one folds the samples, which works for sets of any
size, the other the set itself, which never shows more differing bits than the sets have differing
shingles. Pairs that pass both are confirmed on their full sets.

Pairs are not listed wholesale where many copies meet. First every set is held against the most connected
set of its buckets, which joins the bulk of a group in one step. Then only sets of different groups that
still share a bucket are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.repeats import WordUnits, grouped_rows
from panelcast.llm.rolling import StretchHasher, mix
from panelcast.session import new_run_dir

SHINGLE_WORDS, MIN_PERCENT = 4, 80
BAND_SAMPLES, BANDS = 4, 24
"""Sets with a similarity of 0.8 share a bucket with probability 1 - (1 - 0.8^4)^24, more than 0.999996."""
SKETCH_BITS = 512
SLACK = 0.2
"""How far below the threshold a sketch's estimate may lie: five standard deviations of the sample."""
BLOCK_SETS = 1 << 17
"""Sets of a bucket are compared in blocks of so many, which bounds a task's working memory."""

SAMPLES = BAND_SAMPLES * BANDS
_FLIPS, _FACTORS = np.random.default_rng(12).integers(0, 2**64, (2, SAMPLES), dtype=np.uint64)
_FACTORS |= np.uint64(1)


class LoweredWords(WordUnits):
    """Words with A to Z made small."""

    REWRITE = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of neighbouring texts, text after text, and each text's bounds in them."""
    units = LoweredWords(data, bounds)
    buffer, starts, ends = units.span(0, int(units.bounds[-1]))
    first, after = units.bounds[:-1], units.bounds[1:]
    short = np.flatnonzero((after > first) & (after - first < shingle_words))
    row = np.repeat(np.arange(len(first)), after - first)
    at = np.flatnonzero(np.arange(len(starts)) + shingle_words <= after[row])
    hashes = StretchHasher(buffer)(np.r_[starts[at], starts[first[short]]], np.r_[ends[at + shingle_words - 1], ends[after[short] - 1]])
    row = np.r_[row[at], short]
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.r_[True, (np.diff(hashes) != 0) | (np.diff(row) != 0)][:len(row)]
    return hashes[new], np.searchsorted(row[new], np.arange(len(first) + 1))


def sampled(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The MinHash samples of each set; none may be empty."""
    samples = np.empty((len(bounds) - 1, SAMPLES), np.uint64)
    for i, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS)):
        samples[:, i] = np.minimum.reduceat((sets ^ flip) * factor, bounds[:-1])
    return samples


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """The parities of each row of samples."""
    marked = mix(samples + np.arange(SAMPLES, dtype=np.uint64))
    return parities(marked.ravel(), np.arange(len(samples) + 1) * SAMPLES)


def parities(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set a bitmap of the parities of how many of its members fall on each bit; none may be empty."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = row * SKETCH_BITS + (sets >> np.uint64(8)).astype(np.int64) % SKETCH_BITS
    odd = np.bincount(place, minlength=(len(bounds) - 1) * SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(odd.reshape(-1, SKETCH_BITS), axis=1).view(np.int64)


def most_differing_bits(min_percent: int) -> int:
    """The differing bits of two sketches at which the estimated similarity is ``SLACK`` below the threshold."""
    apart = 2 * SAMPLES * (1 - min_percent / 100 + SLACK)
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-2 * apart / SKETCH_BITS)))


def sketch_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, and of sets that are not empty a digest, the bands' buckets and both odd sketches."""

    def sketch(batches):
        for batch in batches:
            for base, data, bounds in grouped_rows(batch.column(1)):
                sets, ends = shingle_sets(data, bounds, shingle_words)
                size = np.diff(ends)
                full = np.flatnonzero(size)
                digests, buckets, sketches = ([None] * len(size) for _ in range(3))
                if len(full):
                    samples = sampled(sets, own := np.r_[ends[full], len(sets)])
                    both = np.concatenate([odd_sketches(samples), parities(sets, own)], axis=1)
                    band = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
                    for i in range(BAND_SAMPLES):
                        band = mix((band ^ samples[:, i::BAND_SAMPLES]) * np.uint64(0x9E3779B97F4A7C15))
                    raw = sets.tobytes()
                    for i, own, odd in zip(full.tolist(), band.view(np.int64), both):
                        digests[i] = xxhash.xxh3_128_digest(raw[8 * ends[i]:8 * ends[i + 1]])
                        buckets[i], sketches[i] = own, odd
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(base, len(size)), pa.array(size), pa.array(digests, pa.binary()),
                     pa.array(buckets, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "digest", "buckets", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, buckets array<long>, sketch array<long>")


def sets_of(docs: DataFrame, owners: DataFrame, shingle_words: int) -> DataFrame:
    """owner, digest and shingles (hashes in order) of the sets named by ``owner`` and ``digest`` in ``owners``."""

    def read(batches):
        for batch in batches:
            for base, data, bounds in grouped_rows(batch.column(1)):
                sets, ends = shingle_sets(data, bounds, shingle_words)
                raw = sets.tobytes()
                digests = [xxhash.xxh3_128_digest(raw[8 * a:8 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(base, len(digests)), pa.array(digests, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(sets.view(np.int64)))],
                    names=["owner", "digest", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("owner"), F.col("text").cast("binary"))
    found = texts.join(owners.select("owner").distinct(), "owner", "left_semi").mapInArrow(
        read, "owner long, digest binary, shingles array<long>")
    # A repeated doc_id may have several texts, and a text may be there twice.
    return found.join(owners, ["owner", "digest"], "left_semi").dropDuplicates(["owner", "digest"])


def confirmed(docs: DataFrame, owners: DataFrame, pairs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """The pairs (one, two) of owners whose full sets are similar enough."""
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "shingle-sets")
    asked = pairs.select(F.explode(F.array("one", "two")).alias("owner")).distinct()
    # Written first, so that Spark knows their size and sends them to the texts where they are few.
    owners.join(asked, "owner").select("owner", "digest").write.parquet(f"{folder}/asked")
    sets_of(docs, spark.read.parquet(f"{folder}/asked"), shingle_words).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    one, two = (sets.select(F.col("owner").alias(name), F.col("shingles").alias(f"_{name}")) for name in ("one", "two"))
    common, both = F.size(F.array_intersect("_one", "_two")), F.size("_one") + F.size("_two")
    return (pairs.join(one, "one").join(two, "two").withColumn("_common", common)
            .where(F.col("_common") * 100 >= (both - F.col("_common")) * min_percent).select("one", "two"))


def near_pairs(keys: np.ndarray, size: np.ndarray, part: np.ndarray, sketches: np.ndarray,
               min_percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs with equal keys and different parts that may be similar; rows come sorted by key and size."""
    ones, twos = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    left, step = np.arange(len(keys)), 1
    while len(left := left[left + step < len(keys)]):
        left = left[(keys[left] == keys[left + step]) & (100 * size[left] >= min_percent * size[left + step])]
        one = left[part[left] != part[left + step]]
        bits = np.bitwise_count(sketches[one] ^ sketches[one + step]).reshape(len(one), 2, SKETCH_BITS // 64).sum(axis=2)
        one = one[(bits[:, 0] <= most_differing_bits(min_percent))
                  & ((100 + min_percent) * bits[:, 1].astype(np.int64) <= (100 - min_percent) * (size[one] + size[one + step]))]
        ones.append(one)
        twos.append(one + step)
        step += 1
    return np.concatenate(ones), np.concatenate(twos)


def _compare_buckets(met: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (one, two) to confirm among rows of bucket, owner, part, n_shingles and sketch."""
    sizes = met.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64("owner"), F.col("_blocks")).cast("int")
    cells = (met.join(sizes, "bucket").withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select(F.xxhash64("bucket", F.least("_own", "_other"), F.greatest("_own", "_other")).alias("cell"),
                     "n_shingles", "part", "owner", "sketch"))

    def compare(batches):
        held, sketches = np.empty((4, 0), np.int64), np.empty((0, SKETCH_BITS // 32), np.uint64)

        def settle(rows, bits):
            one, two = near_pairs(*rows[:3], bits, min_percent)
            return pa.RecordBatch.from_arrays([pa.array(rows[3][one]), pa.array(rows[3][two])], names=["one", "two"])

        for batch in batches:
            if not len(batch):
                continue
            held = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(4)])], axis=1)
            new = batch.column(4).flatten().to_numpy().view(np.uint64).reshape(len(batch), sketches.shape[1])
            sketches = np.concatenate([sketches, new])
            whole = int(np.searchsorted(held[0], held[0, -1]))
            yield settle(held[:, :whole], sketches[:whole])
            held, sketches = held[:, whole:], sketches[whole:]
        yield settle(held, sketches)

    return (cells.repartition("cell").sortWithinPartitions("cell", "n_shingles").mapInArrow(compare, "one long, two long")
            .select(F.least("one", "two").alias("one"), F.greatest("one", "two").alias("two")).distinct())


def similar_set_links(docs: DataFrame, owners: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Links between owners of similar sets, enough to connect all that are linked.

    ``owners`` has one row for each different set: owner, digest, n_shingles, buckets and sketch.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "set-links")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    posted = owners.select(F.explode("buckets").alias("bucket"), "owner")
    crowds = posted.groupBy("bucket").agg(F.count(F.lit(1)).alias("crowd")).where("crowd > 1")
    met = written(posted.join(crowds, "bucket"), "buckets")

    # The most connected set of each bucket is its hub; each set is held against the hub most like it.
    known = met.groupBy("owner").agg(F.sum("crowd").alias("known"))
    hubs = met.join(known, "owner").groupBy("bucket").agg(F.max(F.struct("known", "owner")).alias("hub"))
    tries = met.join(hubs, "bucket").select("owner", F.col("hub.owner").alias("hub")).where("owner <> hub").distinct()
    sketches = owners.select("owner", "sketch")
    differing = _differing_bits("sketch", "_sketch")
    stars = (tries.join(sketches, "owner").join(sketches.toDF("hub", "_sketch"), "hub")
             .groupBy("owner").agg(F.min(F.struct(differing.alias("bits"), "hub")).alias("best"))
             .where(F.col("best.bits") <= most_differing_bits(min_percent)).select(F.col("owner").alias("one"), F.col("best.hub").alias("two")))
    links = written(confirmed(docs, owners, written(stars, "stars"), shingle_words, min_percent), "star-links")

    parts = connected_components(links).toDF("owner", "part")
    parted = written(met.join(parts, "owner", "left").select("bucket", "owner", F.coalesce("part", "owner").alias("part")), "parts")
    open_buckets = parted.groupBy("bucket").agg(F.min("part").alias("_low"), F.max("part").alias("_high")).where("_low <> _high")
    open_rows = parted.join(open_buckets.select("bucket"), "bucket").join(owners.select("owner", "n_shingles", "sketch"), "owner")
    pairs = written(_compare_buckets(written(open_rows, "open"), min_percent), "pairs")
    return links.union(confirmed(docs, owners, pairs, shingle_words, min_percent))


def _differing_bits(one: str, two: str) -> Column:
    return sum(F.bit_count(F.col(one)[i].bitwiseXOR(F.col(two)[i])) for i in range(SKETCH_BITS // 64))


def similar_set_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id (the least doc_id reachable over links) and kept (whether that is its own).

    Two documents are linked if their sets of distinct shingles have ``min_percent`` percent of their union
    in common. ``docs`` needs doc_id and text; other columns are ignored. A text with fewer words than a
    shingle has one shingle, all its words; a text without words, or null, has none and no links. Rows that
    repeat a doc_id keep their own sets and link them. Rows without doc_id get the component of the documents
    with the same set, or null, and are kept.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "set-sketches")
    sketch_documents(docs, shingle_words).write.parquet(f"{folder}/documents")
    sketched = spark.read.parquet(f"{folder}/documents")
    named = sketched.where("doc_id is not null and n_shingles > 0")
    (named.groupBy("digest").agg(F.min("doc_id").alias("owner"), *(F.first(c).alias(c) for c in ("n_shingles", "buckets", "sketch")))
     .write.parquet(f"{folder}/owners"))
    owners = spark.read.parquet(f"{folder}/owners")
    several = named.groupBy("doc_id").agg(F.min("digest").alias("_low"), F.max("digest").alias("_high")).where("_low <> _high")
    repeated = (named.join(several.select("doc_id"), "doc_id").join(owners.select("digest", "owner"), "digest")
                .select(F.col("doc_id").alias("one"), F.col("owner").alias("two")))
    groups = connected_components(similar_set_links(docs, owners, shingle_words, min_percent).union(repeated))
    component = owners.join(groups, F.col("owner") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "owner").alias("_component"))
    return (sketched.join(component, "digest", "left").withColumn("component_id", F.coalesce("_component", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id").isNull() | (F.col("doc_id") == F.col("component_id"))).alias("kept")))


def drop_similar_sets(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One document of each group, that with the least doc_id, all columns kept. Rows without doc_id stay."""
    copies = similar_set_groups(docs, shingle_words, min_percent).where("not kept").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and group of every document."""
    return similar_set_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
