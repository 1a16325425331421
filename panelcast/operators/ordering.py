"""Global row order of a panel and the row-based splits built on it.

A bare ``Window.orderBy`` would move the whole panel into one partition. Instead the panel is
range-partitioned on the full sort key and sorted within partitions; each row's ordinal is its
position inside its partition plus the number of rows in all earlier partitions. Only the
per-partition counts (one number per partition) reach the driver.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast import KEYS
from panelcast.operators.sizing import partitions_for
from panelcast.session import new_run_dir

PANEL_ORDER = ["date", *KEYS]
"""Panel order: date, then country, store, product by code point (Spark compares strings bytewise in UTF-8)."""

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row's position in its partition in the low 33 bits


def _written(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "ordered")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_partition_offsets(df: DataFrame, amount: Column) -> DataFrame:
    """Add ``_offset``: the sum of ``amount`` over all partitions before the row's ``_part``.

    The sums, one for each partition, are joined back as a table, which is broadcast: it has as many rows
    as ``df`` has partitions.
    """
    sums = sorted(df.groupBy("_part").agg(F.sum(amount)).collect())
    ends = itertools.accumulate(n for _, n in sums)
    offsets = [(part, end - n) for (part, n), end in zip(sums, ends)]
    return df.join(F.broadcast(df.sparkSession.createDataFrame(offsets, "_part int, _offset long")), "_part")


def with_ordinal(df: DataFrame, order: list[str] = PANEL_ORDER, name: str = "ordinal",
                 partitions: int | None = None) -> DataFrame:
    """Add a 0-based ordinal in ``order``.

    The range-partitioned, sorted rows are written to the shared folder, so the positions stay fixed even
    if an executor is lost and stages rerun; sorted columns take little room there. When ``order`` is not a total
    order, tied rows get consecutive ordinals in an arbitrary (but, once written, fixed) order;
    callers that need reproducible ordinals pass a total order, and callers that read only the
    ordered column (such as ranking values) may leave ties.
    """
    n_parts = partitions or partitions_for(df)
    positioned = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_pos", F.monotonically_increasing_id()
                              - F.shiftleft(F.spark_partition_id().cast("long"), _POSITION_BITS)))
    return (_with_partition_offsets(_written(positioned), F.lit(1))
            .withColumn(name, F.col("_offset") + F.col("_pos")).drop("_part", "_pos", "_offset"))


def with_running_total(df: DataFrame, order: list[str], amount: str, name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows before a row in ``order``, which must be a total order."""
    ranged = _written(df.repartitionByRange(partitions_for(df), *order).withColumn("_part", F.spark_partition_id()))
    inside = F.sum(amount).over(Window.partitionBy("_part").orderBy(*order)) - F.col(amount)
    return (_with_partition_offsets(ranged.withColumn("_inside", inside), F.col(amount))
            .withColumn(name, F.col("_offset") + F.col("_inside")).drop("_part", "_inside", "_offset"))


def holdout_cut(n: int, fraction: float = 0.25) -> int:
    """First validation ordinal when the last ``ceil(fraction * n)`` rows validate."""
    return n - math.ceil(fraction * n)


def chronological_split(ordered: DataFrame, n: int, fraction: float = 0.25, ordinal: str = "ordinal") -> DataFrame:
    """Add ``split``: 'valid' for the last ``ceil(fraction * n)`` ordinals, else 'train'."""
    cut = holdout_cut(n, fraction)
    return ordered.withColumn("split", F.when(F.col(ordinal) >= cut, "valid").otherwise("train"))


def split_at(df: DataFrame, cut: int) -> tuple[DataFrame, DataFrame]:
    """The first ``cut`` rows in panel order, and the others.

    Whole days lie on one side or the other, so only the rows of the day that the cut falls on are put in order.
    """
    day = F.coalesce(F.unix_date("date"), F.lit(-1 << 31))  # rows without a date come first
    before = 0
    for split_day, n in sorted(df.groupBy(day.alias("_day")).count().collect()):
        if before + n > cut:
            break
        before += n
    else:
        return df, df.where(F.lit(False))
    ordered = with_ordinal(df.where(day == split_day))
    first, last = (ordered.where(side).select(*df.columns) for side in (F.col("ordinal") < cut - before, F.col("ordinal") >= cut - before))
    return df.where(day < split_day).unionByName(first), df.where(day > split_day).unionByName(last)


def expanding_fold_bounds(n: int, n_folds: int = 3, test_size: int = 365) -> list[tuple[int, int]]:
    """Test ranges ``[start, end)`` of expanding folds; fold f trains on every ordinal below its start."""
    if n <= n_folds * test_size:
        raise ValueError(f"need more than {n_folds * test_size} rows for {n_folds} folds of {test_size}, got {n}")
    return [(n - (n_folds - f) * test_size, n - (n_folds - f - 1) * test_size) for f in range(n_folds)]


def expanding_folds(ordered: DataFrame, n: int, n_folds: int = 3, test_size: int = 365,
                    ordinal: str = "ordinal") -> DataFrame:
    """One row per (row, fold) the row belongs to, with role 'train' or 'test'.

    Each row's memberships are generated from literal bounds with ``explode``: no join.
    """
    bounds = expanding_fold_bounds(n, n_folds, test_size)
    o = F.col(ordinal)
    entries = [F.when(o < end, F.struct(F.lit(f).alias("fold"),
                                        F.when(o < start, "train").otherwise("test").alias("role")))
               for f, (start, end) in enumerate(bounds)]
    return (ordered.withColumn("_m", F.explode(F.filter(F.array(*entries), lambda x: x.isNotNull())))
            .select("*", "_m.fold", "_m.role").drop("_m"))


def date_cut(dates: DataFrame, fraction: float = 0.25):
    """Earliest of the latest ``ceil(fraction * D)`` distinct dates (D distinct dates in total).

    Distinct dates are bounded by the calendar span, so they are ranked on one small partition.
    """
    distinct = dates.select("date").distinct()
    d_count = distinct.count()
    k = math.ceil(fraction * d_count)
    if k == 0:
        return None
    ranked = distinct.select("date", F.row_number().over(Window.orderBy(F.col("date").desc())).alias("_r"))
    return ranked.where(F.col("_r") == k).first()[0]
