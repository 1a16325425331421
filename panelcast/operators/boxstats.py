"""Box-plot numbers per group: exact interpolated quartiles, whiskers and outliers, or approximate quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.percentiles import exact_percentiles


def box_stats(df: DataFrame, group: list[str], value: str = "num_sold") -> DataFrame:
    """Per group of known values: n, q1, median, q3 (position p (n - 1), interpolated), whiskers, outliers.

    Whiskers are the most extreme values within 1.5 IQR of the box. Quartiles come from
    :func:`exact_percentiles`; a second pass over the rows joined to their group's fences finds whiskers and
    outliers, both as partial (map-side) aggregates.
    """
    known = df.where(F.col(value).isNotNull())
    quart = exact_percentiles(known, group, value, [0.25, 0.5, 0.75])
    quart = quart.select(*group, F.col("n_known").alias("n"), F.col("_q")[0].alias("q1"),
                         F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    fences = quart.select(*group, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    y = F.col(value)
    inner = (known.join(fences, group).groupBy(*group).agg(
        F.min(F.when(y >= F.col("_lo"), y)).alias("whisker_low"),
        F.max(F.when(y <= F.col("_hi"), y)).alias("whisker_high"),
        F.count(F.when((y < F.col("_lo")) | (y > F.col("_hi")), 1)).alias("n_outliers")))
    return quart.join(inner, group)


def approx_box_stats(df: DataFrame, group: list[str], value: str = "num_sold", accuracy: int = 10000) -> DataFrame:
    """Per group of known values: exact n and approximate quartiles from mergeable quantile sketches.

    Each quartile is an observed value whose rank is within n / accuracy of the exact rank.
    """
    known = df.where(F.col(value).isNotNull())
    out = known.groupBy(*group).agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return out.select(*group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("q3"))
