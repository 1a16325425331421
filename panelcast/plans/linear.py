"""Linear trend and seasonality models: one for each series alone, and one shape shared by all of them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import KEYS
from panelcast.functions.calendar import clip_nonnegative
from panelcast.functions.time_features import TIME_FEATURES, time_feature_columns
from panelcast.plans.context import Panel
from panelcast.plans.features import time_feature_table_for

MIN_DATES = 365
"""A series with known labels on fewer dates gets no fit."""


def day_features(history: DataFrame, first: dt.date, last: dt.date) -> np.ndarray:
    """The twelve time features of every day from ``first`` to ``last``, one row per day."""
    return time_feature_table_for(history.sparkSession, first, last).orderBy("date").select(*TIME_FEATURES).toPandas().to_numpy()


def fit_series_lines(history: DataFrame, min_dates: int = MIN_DATES) -> DataFrame:
    """Least-squares ``weights`` of the twelve time features for each series whose dates determine them all.

    A series has about one row per day, so a group is bounded by its span in days. The features of all days
    of history are computed once and go to the tasks as one small matrix.
    """
    first, last = history.agg(F.min("date"), F.max("date")).first()
    days = day_features(history, first, last)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["day", "num_sold"])
        inputs = days[rows["day"]]
        size = np.maximum(np.linalg.norm(inputs, axis=0), 1.0)
        weights, _, rank, _ = np.linalg.lstsq(inputs / size, rows["num_sold"].to_numpy(), rcond=1e-10)
        if rank < len(TIME_FEATURES) or rows["day"].nunique() < min_dates:
            return pd.DataFrame(columns=[*KEYS, "weights"], dtype=object)
        return pd.DataFrame({**{k: [rows[k].iloc[0]] for k in KEYS}, "weights": [weights / size]})

    known = history.where("num_sold IS NOT NULL").select(*KEYS, F.datediff("date", F.lit(first)).alias("day"), "num_sold")
    return known.groupBy(*KEYS).applyInPandas(fit, "country string, store string, product string, weights array<double>")


def series_linear_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continue each series' own line over the horizon, floored at 0; NULL where the series has no fit."""
    panel = Panel.load(spark, tables_dir)
    if panel.origin is None:
        return panel.horizon.select("id", F.lit(None).cast("double").alias("num_sold"))
    rows = panel.horizon.join(fit_series_lines(panel.history), KEYS, "left")
    terms = [F.col("weights")[i] * x for i, x in enumerate(time_feature_columns("date", panel.origin))]
    return rows.select("id", clip_nonnegative(sum(terms[1:], terms[0])).alias("num_sold"))


def seasonality_fit(history: DataFrame, min_dates: int = MIN_DATES) -> DataFrame:
    """How well one trend and seasonality, scaled to each series, explains it, next to a fit of its own.

    Labels are divided by their series' mean. Since the time features follow from the date, the shared
    least-squares shape needs only the number and sum of these ratios per day. Series with known labels on
    fewer than ``min_dates`` dates or a mean of 0 take no part and get NULL, as do those whose labels are all equal.
    """
    known = history.where("num_sold IS NOT NULL")
    first, last = known.agg(F.min("date"), F.max("date")).first()
    series = known.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_labels"), F.avg("num_sold").alias("_mean"),
                                      F.count_distinct("date").alias("_dates"))
    if first is None:
        return series.select(*KEYS, "n_labels", *[F.lit(None).cast("double").alias(c) for c in ("r2_shared", "r2_own")])
    tested = series.where((F.col("_dates") >= min_dates) & (F.col("_mean") > 0)).select(*KEYS, "_mean")
    ratios = known.join(tested, KEYS).select(*KEYS, F.datediff("date", F.lit(first)).alias("day"),
                                             (F.col("num_sold") / F.col("_mean")).alias("ratio"))
    days = day_features(history, first, last)
    days = days / np.abs(days).max(axis=0).clip(1.0)
    per_day = ratios.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.sum("ratio").alias("total")).toPandas().sort_values("day")
    weight = np.sqrt(per_day["n"].to_numpy(float))
    shape = days @ np.linalg.lstsq(days[per_day["day"]] * weight[:, None], per_day["total"].to_numpy(float) / weight, rcond=None)[0]

    def explained(rows: pd.DataFrame) -> pd.DataFrame:
        ratio, inputs, shared = rows["ratio"].to_numpy(), days[rows["day"]], shape[rows["day"]]
        scores = [None, None]
        if ratio.min() < ratio.max():
            fits = [m @ np.linalg.lstsq(m, ratio, rcond=None)[0] for m in (shared[:, None], inputs)]
            scores = [1 - ((ratio - fit) ** 2).sum() / ((ratio - 1) ** 2).sum() for fit in fits]
        return pd.DataFrame({**{k: [rows[k].iloc[0]] for k in KEYS}, "r2_shared": scores[:1], "r2_own": scores[1:]})

    found = ratios.groupBy(*KEYS).applyInPandas(explained, "country string, store string, product string, r2_shared double, r2_own double")
    return series.select(*KEYS, "n_labels").join(found, KEYS, "left")


def shared_seasonality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether series differ only in scale: fit of one shared trend and seasonality against each series' own."""
    return seasonality_fit(Panel.load(spark, tables_dir).history)
