"""Nearest vectors by cosine through a permutation index.

Each vector is represented by the order of its nearest pivots and posted in the inverted files of these
pivots. A query walks the files of its own nearest pivots, which yields its footrule distance (how far
the two orders are apart) to every vector posted there. All vectors within a radius, fitted so that it
holds the true neighbours of a sample, are then ranked by their exact cosine.

Rows are indexed in blocks and queries come in chunks, so a task's memory is bounded. Equal vectors are
searched once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.session import new_run_dir

PIVOTS, PREFIX = 128, 32
SAMPLE_VECTORS = 4_096
"""Pivots and the radius are fitted on about so many vectors, drawn over the whole table."""
SAMPLE_RECALL = 0.97
BLOCK_VECTORS, CHUNK_QUERIES = 8_192, 4_096


class PivotSpace:
    """Pivots, and the least overlap of two pivot orders that makes a candidate."""

    def __init__(self, sample: np.ndarray, neighbours: int):
        sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        self.pivots = sample[:PIVOTS]
        self.prefix = min(PREFIX, len(self.pivots))
        self.least = 0
        queries = sample[:512]
        if len(sample) > neighbours:
            scores = queries @ sample.T
            scores[np.arange(len(queries)), np.arange(len(queries))] = -2
            near = np.argpartition(-scores, neighbours - 1, axis=1)[:, :neighbours]
            index = PostedBlock(self, sample)
            overlaps = np.concatenate([index.overlap(q)[n] for q, n in zip(queries, near)])
            self.least = int(np.quantile(overlaps, 1 - SAMPLE_RECALL))

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, :self.prefix]


class PostedBlock:
    """The inverted files of a block of vectors."""

    def __init__(self, space: PivotSpace, vectors: np.ndarray):
        self.space = space
        orders = space.order(vectors)
        self.size = len(vectors)
        pivots = orders.ravel()
        by_pivot = np.argsort(pivots, kind="stable")
        bounds = np.searchsorted(pivots[by_pivot], np.arange(len(space.pivots) + 1))
        rows, places = by_pivot // space.prefix, by_pivot % space.prefix
        self.files = [(rows[a:b], places[a:b]) for a, b in zip(bounds, bounds[1:])]

    def overlap(self, query: np.ndarray) -> np.ndarray:
        """For each vector, how much its pivot order agrees with the query's.

        With prefix length L this is (L (L + 1) - footrule) / 2, where pivots outside a prefix count as
        place L: a pivot at places i and j of two orders adds L - max(i, j).
        """
        found = np.zeros(self.size, np.int32)
        for place, pivot in enumerate(self.space.order(query[None])[0]):
            rows, places = self.files[pivot]
            found[rows] += self.space.prefix - np.maximum(places, place)
        return found


def _usable(vector: str):
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(vector, lambda x: x != 0)


def nearest_vectors(queries: DataFrame, vectors: DataFrame, neighbours: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of the nearest vectors of each query, without itself.

    Both tables need vec_id and embedding, and every query must be one of ``vectors``. Vectors that are
    null, zero or hold null or non-finite numbers take no part; only vectors of one length are compared.
    Ties go to the smaller vec_id. Rows that repeat a vec_id and its vector count once.
    """
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "vectors")
    plain = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    usable = vectors.select(*plain).where(_usable("embedding") & F.col("vec_id").isNotNull()).distinct()
    # Of equal vectors only the first few ids can ever be among the nearest.
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    ranked = usable.withColumn("copy", F.rank().over(copies)).where(F.col("copy") <= neighbours + 1)
    ranked.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    distinct = members.where("copy = 1").select(F.col("vec_id").alias("class"), "embedding")
    asked = (queries.select(*plain).distinct().join(distinct, "embedding")
             .select(F.col("vec_id").alias("query_id"), "class", "embedding"))
    asked.write.parquet(f"{folder}/asked")
    asked = spark.read.parquet(f"{folder}/asked")

    total = distinct.count()
    wanted = min(1.0, SAMPLE_VECTORS / max(total, 1))
    sample = distinct.where(F.pmod(F.xxhash64("class"), F.lit(1 << 30)) < wanted * (1 << 30))
    by_length: dict[int, list] = {}
    for row in sample.select("embedding").collect():
        by_length.setdefault(len(row[0]), []).append(row[0])
    spaces = {length: PivotSpace(np.array(rows), neighbours) for length, rows in by_length.items()}

    blocks = math.ceil(total / BLOCK_VECTORS) or 1
    chunks = math.ceil(asked.select("class").distinct().count() / CHUNK_QUERIES) or 1

    def spread(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return rows.select("class", "embedding", F.size("embedding").alias("length"),
                           F.pmod(F.xxhash64("class", F.lit(7)), F.lit(parts)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    index = spread(distinct, "block", blocks, "chunk", chunks)
    searches = spread(asked.select("class", "embedding").distinct(), "chunk", chunks, "block", blocks)

    def search(asked: pd.DataFrame, posted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(posted):
            exact = np.stack(posted["embedding"].to_numpy())
            norms = np.sqrt((exact * exact).sum(axis=1))
            ids = posted["class"].to_numpy()
            space = spaces.get(exact.shape[1])
            block = PostedBlock(space, exact / norms[:, None]) if space else None
            for query_class, query in zip(asked["class"], asked["embedding"]):
                norm = math.sqrt(float((query * query).sum()))
                near = np.arange(len(ids))
                if block and len(ids) > neighbours + 1:
                    overlap = block.overlap(query / norm)
                    enough = np.partition(overlap, -neighbours - 1)[-neighbours - 1]
                    near = np.flatnonzero(overlap >= min(space.least, enough))
                scores = (exact[near] * query).sum(axis=1) / (norms[near] * norm)
                best = np.lexsort((ids[near], -scores))[:neighbours + 1]
                out += [(query_class, int(ids[near[i]]), float(scores[i])) for i in best]
        return pd.DataFrame(out, columns=["class", "found", "score"])

    keys = ["length", "chunk", "block"]
    found = searches.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInPandas(search, "class long, found long, score double")
    best = Window.partitionBy("class").orderBy(F.desc("score"), "found")
    found = found.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= neighbours + 1).drop("_rank")
    classes = members.join(distinct.withColumnRenamed("class", "found"), "embedding").select("found", "vec_id")
    pairs = asked.select("query_id", "class").join(found, "class").join(classes, "found").where("vec_id <> query_id")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)
