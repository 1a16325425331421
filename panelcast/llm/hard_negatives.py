"""Hard negatives: for an anchor and a like vector, the closest vectors of other labels that are clearly less close.

Anchors are clustered by direction. For each cluster the candidates are sorted once by an upper bound of
their inner product with any member: no member is further from the cluster's centre than its widest angle.
All members walk this one list and leave it when the bound falls below the worst row they would still keep,
which certifies that nothing behind can count.

Anchors come in chunks and candidates in blocks, so a task's memory is bounded; the best rows of each block
are merged by window functions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import new_run_dir

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
LOW_PERCENT, HIGH_PERCENT = 30, 90
CLUSTERS, SAMPLE_ANCHORS = 32, 4_096
"""Cluster centres are fitted on about so many anchors, drawn over the whole table; they change the work, not the result."""
CHUNK_ANCHORS, BLOCK_VECTORS, LEAST_BLOCK = 16_384, 65_536, 4_096
FIRST_STEP = 512
_ANY = 1 << 62


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Distinct (vec_id, label, vector) with whole components floor(``scale`` x); unusable rows are left out."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (vectors.where("vec_id is not null and label is not null and embedding is not null").where(usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector")).distinct())


def fit_centres(sample: np.ndarray, clusters: int = CLUSTERS) -> np.ndarray:
    """Directions of cluster centres, by a few rounds of spherical k-means."""
    units = sample / np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    centres = units[:clusters].copy()
    for _ in range(10):
        own = np.argmax(units @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def products(rows: np.ndarray, others: np.ndarray, biggest: float) -> np.ndarray:
    """Exact inner products of whole vectors; in floating point where every sum fits its 53 bits."""
    if biggest < 2 ** 53:
        return (rows.astype(float) @ others.astype(float).T).astype(np.int64)
    return rows @ others.T


class SharedList:
    """The candidates of a block in the order in which all members of an anchor cluster meet them."""

    def __init__(self, members: np.ndarray, centre: np.ndarray, candidates: np.ndarray, norms: np.ndarray):
        def angle(rows, lengths):
            return np.arccos(np.clip(rows @ centre / np.maximum(lengths, 1e-300), -1, 1))

        self.lengths = np.linalg.norm(members.astype(float), axis=1)
        reach = angle(members, self.lengths).max()
        bound = norms * np.cos(np.maximum(angle(candidates, norms) - reach, 0))
        bound += 1e-6 * norms  # more than rounding can take away
        self.order = np.argsort(-bound, kind="stable")
        self.bound = bound[self.order]

    def walk(self, members: np.ndarray, candidates: np.ndarray, biggest: float,
             keep) -> None:
        """Hand each member its scores, part by part, until ``keep(member, scores, places)`` needs none below its answer."""
        live, at, step = np.arange(len(members)), 0, FIRST_STEP
        while len(live) and at < len(self.order):
            places = self.order[at:at + step]
            scores = products(members[live], candidates[places], biggest)
            floor = np.array([keep(member, own, places) for member, own in zip(live, scores)], float)
            at, step = at + step, 2 * step
            if at < len(self.order):
                live = live[self.lengths[live] * self.bound[at] >= floor]


def closest(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > count:
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return at[np.lexsort((ids[at], -scores[at]))[:count]]


def _window(positive_id: Column, low: Column, high: Column) -> Column:
    return F.array(*(part.cast("long") for part in (positive_id, low, high)))


def _closest_in_windows(anchors: DataFrame, vectors: DataFrame, centres: dict[int, np.ndarray], same_label: bool, count: int) -> DataFrame:
    """anchor_id, positive_id, found, score: the closest ``count`` vectors with a score inside each window of an anchor.

    ``anchors`` has vec_id, label, vector and windows, an array of [positive_id, low, high], both inclusive.
    """
    spark = vectors.sparkSession
    total, asked = vectors.count(), anchors.count()
    blocks = max(math.ceil(total / BLOCK_VECTORS), min(math.ceil(total / LEAST_BLOCK), spark.sparkContext.defaultParallelism), 1)
    chunks = math.ceil(asked / CHUNK_ANCHORS) or 1

    def spread(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return rows.select("*", F.size("vector").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    def search(asked: pd.DataFrame, posted: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(cell(asked, posted) if len(asked) and len(posted) else [], columns=["anchor_id", "positive_id", "found", "score"])

    def cell(asked: pd.DataFrame, posted: pd.DataFrame) -> Iterator[tuple[int, int, int, int]]:
        members, candidates = (np.stack(rows["vector"].to_numpy()) for rows in (asked, posted))
        ids, labels = posted["vec_id"].to_numpy(), posted["label"].to_numpy()
        own_ids, own_labels, windows = (asked[name].tolist() for name in ("vec_id", "label", "windows"))
        norms = np.linalg.norm(candidates.astype(float), axis=1)
        lengths = np.linalg.norm(members.astype(float), axis=1)
        biggest = float(norms.max(initial=0) * lengths.max(initial=0))
        middle = centres[members.shape[1]]
        cluster = np.argmax(members @ middle.T, axis=1)
        for own in np.unique(cluster):
            at = np.flatnonzero(cluster == own)
            kept = {}

            def keep(member: int, scores: np.ndarray, places: np.ndarray) -> float:
                """Merge new scores into each window's closest; the least score that could still change one."""
                row, floor = at[member], math.inf
                wanted = ((labels[places] == own_labels[row]) == same_label) & (ids[places] != own_ids[row])
                for positive, low, high in windows[row]:
                    new = np.flatnonzero(wanted & (scores >= low) & (scores <= high))
                    have = kept.get((member, positive), (np.empty(0, np.int64), np.empty(0, np.int64)))
                    both = np.r_[have[0], scores[new]], np.r_[have[1], ids[places[new]]]
                    best = closest(*both, count)
                    kept[member, positive] = both[0][best], both[1][best]
                    floor = min(floor, both[0][best[-1]] if len(best) == count else low)
                return floor

            shared = SharedList(members[at], middle[own], candidates, norms)
            shared.walk(members[at], candidates, biggest, keep)
            for (member, positive), (scores, found) in kept.items():
                yield from ((own_ids[at[member]], int(positive), int(i), int(s)) for i, s in zip(found, scores))

    keys = ["length", "chunk", "block"]
    found = (spread(anchors, "chunk", chunks, "block", blocks).groupBy(*keys)
             .cogroup(spread(vectors, "block", blocks, "chunk", chunks).groupBy(*keys))
             .applyInPandas(search, "anchor_id long, positive_id long, found long, score long"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT, scale: int = SCALE) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Both tables need vec_id, label and embedding; other columns are ignored. Components become whole numbers
    floor(``scale`` x), and a score is the inner product of two such vectors. An anchor's positives are
    its closest rows of the same label, its negatives with regard to a positive are the closest rows of other
    labels whose score lies between ``low_percent`` and ``high_percent`` of the positive's. Ties go to the
    smaller vec_id. Rows with a null in vec_id, label or vector, or a component that is null or not finite,
    take no part; repeated rows count once; only vectors of one length are compared.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "hard-negatives")
    whole_vectors(vectors, scale).write.parquet(f"{folder}/vectors")
    whole_vectors(anchors, scale).write.parquet(f"{folder}/anchors")
    vectors, anchors = spark.read.parquet(f"{folder}/vectors"), spark.read.parquet(f"{folder}/anchors")

    share = min(1.0, SAMPLE_ANCHORS / max(anchors.count(), 1))
    sample = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < share * (1 << 30)).orderBy("vec_id")
    by_length: dict[int, list] = {}
    for row in sample.select("vector").collect():
        by_length.setdefault(len(row[0]), []).append(row[0])
    centres = {length: fit_centres(np.array(rows, float).reshape(len(rows), length)) for length, rows in by_length.items()}
    for row in anchors.select(F.size("vector")).distinct().collect():
        centres.setdefault(row[0], np.zeros((1, row[0])))

    everything = F.array(_window(F.lit(-1), F.lit(-_ANY), F.lit(_ANY)))
    like = _closest_in_windows(anchors.withColumn("windows", everything), vectors, centres, True, positives)
    like.write.parquet(f"{folder}/positives")
    like = spark.read.parquet(f"{folder}/positives").select("anchor_id", F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    low = F.expr(f"positive_score * {low_percent} div 100 + if(positive_score * {low_percent} % 100 > 0, 1, 0)")
    high = F.expr(f"positive_score * {high_percent} div 100 - if(positive_score * {high_percent} % 100 < 0, 1, 0)")
    windows = (like.where(low <= high).groupBy("anchor_id")
               .agg(F.collect_list(_window(F.col("positive_id"), low, high)).alias("windows")))
    asked = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    unlike = _closest_in_windows(asked, vectors, centres, False, negatives)
    return (unlike.withColumnsRenamed({"found": "negative_id", "score": "negative_score"}).join(like, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
