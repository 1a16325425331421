"""Sizes that follow the data: broadcast only what is proven small, and shuffle into partitions of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
PARTITION_ROWS = 2_000_000
"""A task that sorts or counts rows gets about so many at most, which bounds its memory."""


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast join for ``df`` only when it has at most ``max_rows`` rows.

    The count runs once on a table that is small by construction (a rule expansion, a per-date
    table); beyond the bound the table is returned unhinted and Spark plans a shuffle join, with
    adaptive execution free to switch strategy from runtime sizes.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def partitions_for(df: DataFrame, rows: int = PARTITION_ROWS) -> int:
    """As many partitions as a shuffle has, or more where ``df`` would put over ``rows`` rows into one."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(df.count() / rows))
