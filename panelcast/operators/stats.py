"""Per-series statistics: label summaries, exact and approximate medians, target encoding, fills.

Every statistic is a ``groupBy`` with map-side partial aggregation, so a series (or product) that
holds a large share of the rows never lands whole in one task before it is reduced. Exact medians
interpolate between the two middle values (see :mod:`panelcast.operators.percentiles`);
``percentile_approx`` does not, and is used only where a bounded rank error is what is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast import KEYS
from panelcast.functions.calendar import weekday_code
from panelcast.operators.percentiles import exact_percentiles
from panelcast.operators.sizing import broadcast_if_small

ENCODING_COLUMN = "target_mean_enc"
MAX_BROADCAST_SERIES = 500_000
"""Tables with one row per series are broadcast up to this size (some 100 MB)."""


def series_label_stats(history: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Count, mean, exact median, extremes, population deviation and zero count of known labels."""
    y = F.col("num_sold")
    summary = history.groupBy(*keys).agg(
        F.count(y).alias("n_labels"),
        F.avg(y).alias("mean"),
        F.min(y).alias("min"),
        F.max(y).alias("max"),
        F.stddev_pop(y).alias("stddev_pop"),
        F.count(F.when(y == 0, 1)).alias("n_zero"))
    return (summary.join(series_medians(history, keys), keys)
            .select(*keys, "n_labels", "mean", F.col("_median").alias("median"), "min", "max", "stddev_pop", "n_zero"))


def series_medians(history: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Exact median of each series' known labels (NULL when it has none)."""
    return (exact_percentiles(history, keys, "num_sold", [0.5])
            .select(*keys, F.col("_q")[0].alias("_median")))


def join_per_series(df: DataFrame, table: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Attach a table that has one row per series; an unknown series gets NULL.

    The table is broadcast rather than shuffling the rows to it.
    """
    return df.join(broadcast_if_small(table, MAX_BROADCAST_SERIES), keys, "left")


def median_impute(history: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Replace each NULL label by its series' exact median; add ``imputed``.

    Series without a known label keep NULL.
    """
    return (join_per_series(history, series_medians(history, keys), keys)
            .withColumn("imputed", F.col("num_sold").isNull() & F.col("_median").isNotNull())
            .withColumn("num_sold", F.coalesce(F.col("num_sold"), F.col("_median")))
            .drop("_median"))


def fit_target_encoding(history: DataFrame, keys: list[str] = KEYS, label: str = "num_sold") -> DataFrame:
    """Per-series plain mean of known labels, as ``target_mean_enc`` (NULL with no known label)."""
    return history.groupBy(*keys).agg(F.avg(label).alias(ENCODING_COLUMN))


def apply_target_encoding(df: DataFrame, encoding: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Attach the encoding; an unknown series gets NULL."""
    return join_per_series(df, encoding.select(*keys, ENCODING_COLUMN), keys)


def series_weekday_means(history: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Mean label per series and weekday code, with its ratio to the series' overall mean."""
    by_day = (history.groupBy(*keys, weekday_code("date").alias("dayofweek_encoded"))
              .agg(F.count("num_sold").alias("_n"), F.sum("num_sold").alias("_s")))
    per_series = by_day.groupBy(*keys).agg((F.sum("_s") / F.sum("_n")).alias("_series_mean"))
    return (by_day.join(per_series, keys)
            .select(*keys, "dayofweek_encoded", F.col("_n").alias("n_labels"),
                    (F.col("_s") / F.when(F.col("_n") > 0, F.col("_n"))).alias("mean_sold"),
                    "_series_mean")
            .withColumn("ratio_to_series",
                        F.when(F.col("_series_mean") != 0, F.col("mean_sold") / F.col("_series_mean")))
            .drop("_series_mean"))


def series_yearly_means(history: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Rows, known labels and mean label per series and year, with growth over the previous year.

    The previous year is found by an equi-join on ``year - 1`` of the per-year table, which has at
    most one row per series and year.
    """
    yearly = history.groupBy(*keys, F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("num_sold").alias("n_labels"),
        F.avg("num_sold").alias("mean_sold"))
    prev = yearly.select(*keys, (F.col("year") + 1).alias("year"), F.col("mean_sold").alias("_prev"))
    return (yearly.join(prev, [*keys, "year"], "left")
            .withColumn("growth", F.when(F.col("_prev") != 0, F.col("mean_sold") / F.col("_prev")))
            .drop("_prev"))


def approx_series_median(history: DataFrame, keys: list[str] = KEYS, accuracy: int = 1000) -> DataFrame:
    """Per series with a known label: exact label count and an approximate median.

    ``percentile_approx`` returns an observed value whose rank error is at most 1/accuracy of the
    count, from mergeable sketches (no sort of the whole group).
    """
    return (history.where(F.col("num_sold").isNotNull()).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_labels"),
                 F.percentile_approx("num_sold", 0.5, accuracy).alias("approx_median")))
