"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import shared_dir


def _pull(edges: DataFrame, centre: str, others: str, keep_centre: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or all and itself) to the least node of the group."""
    least = edges.groupBy(F.col(centre).alias("_node")).agg(F.least(F.min(others), F.first(centre)).alias("_least"))
    linked = edges.join(least, F.col(centre) == F.col("_node"))
    pulled = (linked if keep_centre else linked.where(F.col(others) > F.col(centre))).select(F.col(others).alias("high"), F.col("_least").alias("low"))
    if keep_centre:
        pulled = pulled.union(least.select("_node", "_least"))
    return pulled.where("high > low").distinct()


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``component``, the least node it is linked to, for every node that is not itself the least.

    ``edges`` has two integer columns; loops, repeats and nulls are allowed. Each round alternates two
    steps: every node hands its larger neighbours, then its smaller ones, to the least node it knows.
    Rounds grow with the logarithm of a component's length. Each round is checkpointed to the shared
    folder, so a lost executor costs one round.
    """
    shared_dir(edges.sparkSession)
    one, two = edges.columns
    current = (edges.where(f"`{one}` <> `{two}`")
               .select(F.greatest(one, two).alias("high"), F.least(one, two).alias("low")).distinct().checkpoint())
    state = None
    for _ in range(max_rounds):
        both = current.union(current.select("low", "high")).toDF("node", "other")
        larger = _pull(both, "node", "other", False)
        current = _pull(larger, "high", "low", True).checkpoint()
        before, state = state, current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return current.toDF("node", "component")
    raise RuntimeError(f"components are not settled after {max_rounds} rounds")
