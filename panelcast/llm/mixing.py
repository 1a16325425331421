"""Mixing sources to target weights under a token budget.

Sources stand in a tree of domains, languages and sources. The budget is handed down the tree by
weight. What a node cannot supply, even when all its documents are repeated as often as allowed, goes to
its siblings first and only then, because the whole family ran short, to the siblings of its parent.
Each source then gives the longest prefix of its documents, in an order drawn anew for every epoch,
that fits its share. Everything is DataFrame work; no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.session import new_run_dir

EPOCHS = 2
"""A source may be repeated so many times."""
SEED = 17
BUCKET_SHIFT = 52
"""Prefix sums are taken over 4,096 ranges of the random order, then inside the range of the cut."""
MISSING = "(none)"

DOMAIN_SOURCES = {"crawl": ("src0",), "web": tuple(f"src{i}" for i in range(1, 10))}
"""Sources of the named domains; all others are the domain ``reference``."""
TARGET_WEIGHTS = {("crawl",): 0.3, ("web",): 0.4, ("reference",): 0.3,
                  **{(domain, lang): weight for domain in ("crawl", "web", "reference")
                     for lang, weight in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))}}


def source_domain() -> Column:
    """The domain of a document by its source."""
    domain = F.lit("reference")
    for name, sources in DOMAIN_SOURCES.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return domain


def hand_down(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` over its nodes by ``weight``, none above its ``capacity``.

    Adds ``share``. Nodes that reach their capacity leave the rest to their siblings in proportion.
    """
    need = F.col("capacity") / F.col("weight")
    order = Window.partitionBy(*parent).orderBy(need, "node")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    family = Window.partitionBy(*parent)
    ranked = nodes.withColumn("_full", before + need * after <= F.col("budget"))
    spent = F.sum(F.when(F.col("_full"), F.col("capacity")).otherwise(0)).over(family)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("weight"))).over(family)
    share = F.when(F.col("_full"), F.col("capacity")).otherwise((F.col("budget") - spent) * F.col("weight") / open_weight)
    return ranked.withColumn("share", share.cast("double")).drop("_full")


def plan_shares(leaves: DataFrame, levels: Sequence[str], weights: Mapping[tuple, float], budget: float) -> DataFrame:
    """``share`` of tokens for each leaf (columns ``levels`` and ``capacity``).

    ``weights`` maps paths from the root to a weight among siblings; nodes not named weigh 1, and a
    weight of 0 shuts a branch.
    """
    spark = leaves.sparkSession
    named = [("\0".join(path), float(weight)) for path, weight in weights.items()]
    table = F.broadcast(spark.createDataFrame(named, "node string, weight double"))
    # What a shut branch holds is no capacity of those above it.
    shut = {depth: ["\0".join(path) for path, weight in weights.items() if weight <= 0 and len(path) == depth] for depth in range(1, len(levels) + 1)}
    for depth, paths in shut.items():
        leaves = leaves.where(~F.concat_ws("\0", *levels[:depth]).isin(paths)) if paths else leaves
    current = spark.range(1).select(F.lit(float(budget)).alias("budget"))
    for depth in range(1, len(levels) + 1):
        path, parent = list(levels[:depth]), list(levels[:depth - 1])
        nodes = (leaves.groupBy(*path).agg(F.sum("capacity").cast("double").alias("capacity"))
                 .withColumn("node", F.concat_ws("\0", *path)).join(table, "node", "left")
                 .withColumn("weight", F.coalesce("weight", F.lit(1.0))).where("weight > 0 and capacity > 0"))
        nodes = nodes.join(current, parent) if parent else nodes.crossJoin(F.broadcast(current))
        current = hand_down(nodes, parent).select(*path, F.col("share").alias("budget"))
    return current.withColumnRenamed("budget", "share")


def mix_sources(docs: DataFrame, levels: Sequence[Column | str], weights: Mapping[tuple, float], budget_share: float = 1.0,
                epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """The rows chosen for the mix, all columns kept, with ``epoch`` (from 1; replaces a column of this name).

    ``levels`` are the columns of the tree from the top; nulls form a node of their own. The budget is ``budget_share`` times the words of all texts. Documents are whole: a
    source's last epoch ends before the document that would exceed its share. Rows that share a doc_id
    come and go together. Texts without words cost nothing and are in every epoch begun.
    """
    spark, names = docs.sparkSession, [f"_level{i}" for i in range(len(levels))]
    leaf = [F.coalesce((F.col(level) if isinstance(level, str) else level).cast("string"), F.lit(MISSING)).alias(name)
            for name, level in zip(names, levels)]
    words = F.coalesce(F.regexp_count(F.col("text"), F.lit(r"\S+")), F.lit(0)).cast("long")
    folder = new_run_dir(spark, "mix")
    docs.select("doc_id", *leaf, words.alias("words")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")

    def draw(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))

    supply = sizes.groupBy(*names).agg(F.sum("words").alias("supply"))
    budget = budget_share * (supply.agg(F.sum("supply")).first()[0] or 0)
    shares = plan_shares(supply.withColumn("capacity", F.col("supply") * epochs), names, weights, budget)
    full = F.floor(F.col("share") / F.col("supply") + 1e-9)
    shares = (supply.join(shares, names).withColumn("full", full)
              .withColumn("rest", F.col("share") - F.col("full") * F.col("supply")))
    shares.select(*names, "full", "rest").write.parquet(f"{folder}/shares")
    shares = spark.read.parquet(f"{folder}/shares")

    # The last, partial epoch of each source ends at one value of its random order.
    drawn = sizes.join(shares, names).where("rest > 0").select(*names, "rest", "words", draw(F.col("full") + 1).alias("draw"))
    drawn = drawn.withColumn("bucket", F.shiftright("draw", BUCKET_SHIFT))
    buckets = drawn.groupBy(*names, "bucket").agg(F.sum("words").alias("words"), F.first("rest").alias("rest"))
    so_far = F.sum("words").over(Window.partitionBy(*names).orderBy("bucket"))
    cut = (buckets.withColumn("before", so_far - F.col("words")).where("before <= rest and before + words > rest")
           .select(*names, "bucket", "before"))
    inside = drawn.join(cut, [*names, "bucket"])
    running = F.col("before") + F.sum("words").over(Window.partitionBy(*names).orderBy("draw"))
    ends = (inside.withColumn("_over", running > F.col("rest")).where("_over")
            .groupBy(*names).agg(F.min("draw").alias("end")))
    shares.join(ends, names, "left").write.parquet(f"{folder}/cuts")
    cuts = spark.read.parquet(f"{folder}/cuts")

    partial = (F.col("rest") > 0) & (draw(F.col("full") + 1) < F.coalesce("end", F.lit(2**63 - 1)))
    times = (F.col("full") + F.when(partial, 1).otherwise(0)).cast("int")
    chosen = docs.drop("epoch").select("*", *leaf).join(cuts, names).withColumn("_times", times).where("_times > 0")
    kept = [column for column in docs.columns if column != "epoch"]
    return chosen.select(*kept, F.explode(F.sequence(F.lit(1), "_times")).alias("epoch"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents mixed to the target weights of domains and languages, as many words as the corpus has."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(docs, [source_domain(), "lang", "source"], TARGET_WEIGHTS)
