"""Panel shape: date spines, series spans, densification, gaps, outage runs and duplicate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast import KEYS
from panelcast.operators.sizing import partitions_for
from panelcast.operators.stats import series_medians


def days_between(first, last) -> F.Column:
    """Array of every day from ``first`` to ``last`` inclusive."""
    return F.sequence(first, last, F.expr("INTERVAL 1 DAY"))


def series_spans(history: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Per series: first and last date, rows, distinct dates, known and missing labels."""
    return history.groupBy(*keys).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("date").alias("_n_dates"),
        F.count("num_sold").alias("n_labels"),
        F.count(F.when(F.col("num_sold").isNull(), 1)).alias("n_null_labels"))


def series_inventory(history: DataFrame, horizon: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Profile of every history series, with missing days in its span and whether it is still forecast."""
    forecast = horizon.select(*keys).distinct().withColumn("in_horizon", F.lit(True))
    spans = series_spans(history, keys)
    return (spans.join(forecast, keys, "left")
            .select(*keys, "first_date", "last_date", "n_rows",
                    (F.datediff("last_date", "first_date") + 1 - F.col("_n_dates")).cast("bigint").alias("n_missing_days"),
                    "n_labels", "n_null_labels", (F.col("n_labels") == 0).alias("all_missing"),
                    F.coalesce("in_horizon", F.lit(False)).alias("in_horizon")))


def series_days(history: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Every (series, date) from the series' first to last date.

    Each series expands to at most its span in days, so the output is bounded by series x span.
    """
    spans = history.groupBy(*keys).agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    return spans.select(*keys, F.explode(days_between(F.col("_first"), F.col("_last"))).alias("date"))


def series_gaps(history: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Days inside a series' own span on which it has no row.

    Present days are de-duplicated first (a partial aggregate), so repeated rows of one series and
    day are reduced before the anti join shuffles them.
    """
    present = history.select(*keys, "date").distinct()
    return series_days(history, keys).join(present, [*keys, "date"], "left_anti")


DENSE_PARTITION_ROWS = 200_000
"""Rows of history that a task makes dense at most, unless one series has more."""


def densify(history: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """One row per day of each series' span, labels filled by the series' exact median.

    ``source`` is 'reported', 'filled_label' (row with NULL label) or 'filled_day' (no row that day).
    Series with no known label are left out.
    """
    med = series_medians(history, keys).where(F.col("_median").isNotNull())
    # Each reported day also brings the days up to the next one, so days are made after all joins and rows are shuffled once.
    reported = (history.where(F.col("date").isNotNull()).select(*keys, "date", "num_sold")
                .repartition(partitions_for(history, DENSE_PARTITION_ROWS), *keys)
                .groupBy(*keys, "date").agg(F.avg("num_sold").alias("_y")))
    following = F.lead("date").over(Window.partitionBy(*keys).orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), F.col("date"))
    days = (reported.withColumn("_until", until).join(med, keys)
            .select(*keys, "_y", "_median", F.posexplode(days_between(F.col("date"), F.col("_until"))).alias("_gap", "date")))
    own = F.when(F.col("_gap") == 0, F.col("_y"))
    source = F.when(F.col("_gap") > 0, "filled_day").when(own.isNotNull(), "reported").otherwise("filled_label")
    return days.select(*keys, "date", F.coalesce(own, F.col("_median")).alias("num_sold"), source.alias("source"))


def missing_label_runs(history: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Runs of consecutive days that have rows but no known label (gaps-and-islands).

    Within a series, unlabelled days that are consecutive share ``day_number - rank``.
    """
    by_day = history.groupBy(*keys, "date").agg(F.count("num_sold").alias("_known"))
    unlabelled = by_day.where(F.col("_known") == 0)
    w = Window.partitionBy(*keys).orderBy("date")
    islands = unlabelled.withColumn(
        "_island", F.date_sub(F.col("date"), F.row_number().over(w).cast("int")))
    return (islands.groupBy(*keys, "_island")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("n_days"))
            .drop("_island"))


def duplicate_report(raw: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids delivered more than once, with the number of copies and whether they all agree.

    Copies agree when every copy has the same 64-bit hash of all its columns, each paired with a
    NULL marker so a NULL cannot shift between columns unnoticed. Count, minimum and maximum of
    that hash are fixed-width buffers, so this is a hash aggregate with map-side partial
    aggregation rather than a sort of the whole export by id.
    """
    parts = []
    for c in raw.columns:
        parts += [F.col(c), F.col(c).isNull()]
    row_hash = F.xxhash64(*parts)
    return (raw.groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row_hash).alias("_lo"), F.max(row_hash).alias("_hi"))
            .where(F.col("copies") > 1)
            .select(id_col, "copies", (F.col("_lo") == F.col("_hi")).alias("identical")))
