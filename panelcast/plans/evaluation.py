"""Evaluation jobs: hold-out splits, stand-in predictors and their errors, leak-free features.

The series-mean predictor (each series' mean of known training labels) is the bar a learned model
must beat; the series-and-weekday mean is a second stand-in that needs no training.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast import KEYS
from panelcast.functions.calendar import clip_nonnegative, weekday_code
from panelcast.functions.metrics import abs_pct_error
from panelcast.operators.ordering import chronological_split as split_rows, with_ordinal
from panelcast.operators.stats import ENCODING_COLUMN, fit_target_encoding, join_per_series, series_medians
from panelcast.plans import sql_fragments as sq
from panelcast.plans.context import Panel
from panelcast.session import new_run_dir
from panelcast.sources.history import load_clean_history, load_horizon


def split_history(history: DataFrame, fraction: float = 0.25) -> tuple[DataFrame, int]:
    """Clean history with ``ordinal`` and ``split`` (last ``ceil(fraction n)`` rows 'valid'), and n."""
    ordered = with_ordinal(history)
    n = ordered.count()
    return split_rows(ordered, n, fraction), n


def series_mean_scores(split: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Validation rows with the series-mean prediction from training rows and their error term."""
    train_means = (split.where(F.col("split") == "train").groupBy(*keys)
                   .agg(F.avg("num_sold").alias("prediction")))
    valid = split.where(F.col("split") == "valid").join(train_means, keys, "left")
    return valid.withColumn("ape", abs_pct_error("num_sold", "prediction"))


def mape_summary(scored: DataFrame, n_train: int, n_valid: int, err: str = "ape") -> DataFrame:
    """One row: n_train, n_valid, n_scored (rows with an error term) and the mean error."""
    return scored.agg(F.count(err).alias("n_scored"), F.avg(err).alias("mape")).select(
        F.lit(n_train).cast("bigint").alias("n_train"), F.lit(n_valid).cast("bigint").alias("n_valid"),
        "n_scored", "mape")


def baseline_mape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAPE of the series-mean predictor on the last quarter of history rows."""
    split, n = split_history(load_clean_history(spark, tables_dir))
    n_valid = n - (n - math.ceil(0.25 * n))
    return mape_summary(series_mean_scores(split), n - n_valid, n_valid)


def baseline_mape_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same MAPE per series, for series with at least one scored row."""
    split, _ = split_history(load_clean_history(spark, tables_dir))
    scored = series_mean_scores(split).where(F.col("ape").isNotNull())
    return scored.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_scored"), F.avg("ape").alias("mape"))


def rolling_origin_backtest(spark: SparkSession, tables_dir: str, n_folds: int = 3, block_days: int = 365) -> DataFrame:
    """Series-mean predictor on expanding folds of whole dates: the last ``n_folds`` blocks of 365 dates.

    The fold bounds come from the distinct dates (bounded by the calendar span). Each fold's
    training means are one aggregate over rows before its first test date; all folds' rows are
    labelled with ``explode`` from literal bounds, so the panel is scanned once per role.
    """
    hist = load_clean_history(spark, tables_dir)
    distinct = hist.select("date").distinct()
    n_dates = distinct.count()
    if n_dates < n_folds * block_days:
        raise ValueError(f"need at least {n_folds * block_days} distinct dates, got {n_dates}")
    starts = [n_dates - (n_folds - f) * block_days for f in range(n_folds)]
    wanted = starts + [s + block_days - 1 for s in starts]
    # Distinct dates are bounded by the calendar span; only the 2 x n_folds bound dates reach the driver.
    ranked = distinct.select("date", (F.row_number().over(Window.orderBy("date")) - 1).alias("_pos"))
    at = dict(ranked.where(F.col("_pos").isin(wanted)).select("_pos", "date").collect())
    blocks = [(f, at[s], at[s + block_days - 1]) for f, s in enumerate(starts)]
    d = F.col("date")
    member = [F.when(d <= F.lit(end), F.struct(F.lit(f).alias("fold"),
                                               F.when(d < F.lit(start), "train").otherwise("test").alias("role")))
              for f, start, end in blocks]
    rows = (hist.withColumn("_m", F.explode(F.filter(F.array(*member), lambda x: x.isNotNull())))
            .select(*KEYS, "num_sold", "_m.fold", "_m.role"))
    means = (rows.where(F.col("role") == "train").groupBy("fold", *KEYS)
             .agg(F.avg("num_sold").alias("prediction")))
    test = rows.where(F.col("role") == "test").join(means, ["fold", *KEYS], "left")
    scored = test.groupBy("fold").agg(F.count(F.lit(1)).alias("test_rows"),
                                      F.count(abs_pct_error("num_sold", "prediction")).alias("n_scored"),
                                      F.avg(abs_pct_error("num_sold", "prediction")).alias("mape"))
    train_rows = rows.where(F.col("role") == "train").groupBy("fold").agg(F.count(F.lit(1)).alias("train_rows"))
    bounds = spark.createDataFrame([(f, s, e) for f, s, e in blocks], "fold int, test_start date, test_end date")
    return (bounds.join(train_rows, "fold", "left").join(scored, "fold", "left")
            .select("fold", "test_start", "test_end",
                    F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
                    F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
                    F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"), "mape"))


def weekday_means(history: DataFrame) -> DataFrame:
    """Mean of known labels per series and weekday code, as ``_weekday_mean``."""
    return (history.groupBy(*KEYS, weekday_code("date").alias("_wd"))
            .agg(F.avg("num_sold").alias("_weekday_mean")))


def actual_vs_predicted(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Actual sales of ``year`` beside the series-and-weekday mean of known labels of earlier years.

    ``year`` defaults to the year of the latest clean-history date.
    """
    hist = load_clean_history(spark, tables_dir)
    if year is None:
        year = hist.agg(F.max("date")).first()[0].year
    means = weekday_means(hist.where(F.year("date") < year))
    rows = hist.where(F.year("date") == year).withColumn("_wd", weekday_code("date"))
    joined = rows.join(means, [*KEYS, "_wd"], "left")
    return joined.select(*KEYS, "date", F.col("num_sold").alias("actual"), F.col("_weekday_mean").alias("predicted"),
                         abs_pct_error(F.col("num_sold"), F.col("_weekday_mean")).alias("abs_pct_error"))


def blend_forecast(a: F.Column, b: F.Column, weight_b: float = 0.2) -> F.Column:
    """(1 - w) a + w b, floored at 0; NULL when either input is NULL (never 0 for missing)."""
    return clip_nonnegative((1.0 - weight_b) * a + weight_b * b)


def blend_and_clip_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0.8 x series mean + 0.2 x series-and-weekday mean for every horizon row, floored at 0, written as CSV."""
    hist = load_clean_history(spark, tables_dir)
    horizon = load_horizon(spark, tables_dir).withColumn("_wd", weekday_code("date"))
    enc = fit_target_encoding(hist)
    rows = horizon.join(enc, KEYS, "left").join(weekday_means(hist), [*KEYS, "_wd"], "left")
    out = rows.select("id", blend_forecast(F.col(ENCODING_COLUMN), F.col("_weekday_mean"), 0.2).alias("num_sold"))
    path = f"{new_run_dir(spark, 'blend_and_clip_forecast')}/forecast_csv"
    write_forecast_csv(out, path)
    return spark.read.schema("id bigint, num_sold double").option("header", True).csv(path)


def write_forecast_csv(forecast: DataFrame, path: str) -> None:
    """Write ``id, num_sold`` as gzipped CSV with a header line, each file in id order.

    Every file has the header, which any CSV reader with ``header=True`` skips. Rows are sorted where they
    are, without a shuffle.
    """
    (forecast.select("id", "num_sold").sortWithinPartitions("id")
     .write.mode("errorifexists").option("header", True).option("compression", "gzip").csv(path))


def leak_free_features(split: DataFrame) -> DataFrame:
    """Training-only label fill and series mean, so validation rows never inform the features.

    Training rows with a NULL label get the series' exact median of known training labels;
    ``target_mean`` is the series' mean over its (filled) training rows. Validation labels are kept.
    """
    train = split.where(F.col("split") == "train")
    med = series_medians(train).withColumnRenamed("_median", "_med")
    filled = (join_per_series(split, med)
              .withColumn("num_sold", F.when(F.col("split") == "train", F.coalesce("num_sold", "_med"))
                          .otherwise(F.col("num_sold"))))
    means = (filled.where(F.col("split") == "train").groupBy(*KEYS)
             .agg(F.avg("num_sold").alias("target_mean")))
    return join_per_series(filled, means).drop("_med")


def leak_free_validation_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label fill and series means from the training rows of the chronological split only."""
    split, _ = split_history(load_clean_history(spark, tables_dir))
    return leak_free_features(split).select("id", "split", "num_sold", "target_mean")


def encoding_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Horizon series without a target encoding: new series, or series that never had a known label."""
    panel = Panel.load(spark, tables_dir)
    enc = fit_target_encoding(panel.history)
    horizon = (panel.horizon.groupBy(*KEYS)
               .agg(F.count(F.lit(1)).alias("horizon_rows"), F.min("date").alias("first_date")))
    joined = horizon.join(enc.withColumn("_in_history", F.lit(True)), KEYS, "left")
    return (joined.where(F.col(ENCODING_COLUMN).isNull())
            .select(*KEYS, F.when(F.col("_in_history").isNull(), "new_series").otherwise("no_known_label").alias("reason"),
                    "horizon_rows", "first_date"))


# ---------------------------------------------------------------- DuckDB statements of the results

_KEYS = "country, store, product"
_APE = "abs({y} - {p}) / greatest(abs({y}), 2.220446049250313e-16)"


def _ape(y: str, p: str) -> str:
    return _APE.format(y=y, p=p)


_SCORED = sq.with_clause(
    sq.CLEAN, sq.ORDINAL,
    f"""means AS (SELECT {_KEYS}, avg(num_sold) AS p FROM split WHERE split = 'train' GROUP BY ALL)""",
    f"""scored AS (SELECT s.*, m.p, {_ape('s.num_sold', 'm.p')} AS ape
      FROM split s LEFT JOIN means m USING ({_KEYS}) WHERE s.split = 'valid')""")

BASELINE_MAPE_SQL = _SCORED + """
SELECT (SELECT count(*) FILTER (WHERE split = 'train') FROM split) AS n_train,
  (SELECT count(*) FILTER (WHERE split = 'valid') FROM split) AS n_valid,
  count(ape) AS n_scored, avg(ape) AS mape FROM scored"""

BASELINE_MAPE_BY_SERIES_SQL = _SCORED + f"""
SELECT {_KEYS}, count(*) AS n_scored, avg(ape) AS mape FROM scored WHERE ape IS NOT NULL GROUP BY ALL"""

ROLLING_ORIGIN_BACKTEST_SQL = sq.with_clause(
    sq.CLEAN,
    """d AS (SELECT date, row_number() OVER (ORDER BY date) - 1 AS pos FROM (SELECT DISTINCT date FROM clean))""",
    """folds AS (SELECT CAST(f AS INTEGER) AS fold,
       (SELECT date FROM d WHERE pos = (SELECT count(*) FROM d) - (3 - f) * 365) AS test_start,
       (SELECT date FROM d WHERE pos = (SELECT count(*) FROM d) - (2 - f) * 365 - 1) AS test_end
     FROM range(3) AS t(f))""",
    f"""means AS (SELECT fold, {_KEYS}, avg(num_sold) AS p FROM folds JOIN clean ON clean.date < folds.test_start
      GROUP BY ALL)""") + f"""
SELECT folds.fold, folds.test_start, folds.test_end,
  (SELECT count(*) FROM clean WHERE clean.date < folds.test_start) AS train_rows,
  count(c.id) AS test_rows, count({_ape('c.num_sold', 'm.p')}) AS n_scored, avg({_ape('c.num_sold', 'm.p')}) AS mape
FROM folds LEFT JOIN clean c ON c.date BETWEEN folds.test_start AND folds.test_end
LEFT JOIN means m ON m.fold = folds.fold AND m.country = c.country AND m.store = c.store AND m.product = c.product
GROUP BY folds.fold, folds.test_start, folds.test_end"""

ACTUAL_VS_PREDICTED_SQL = sq.with_clause(
    sq.CLEAN,
    f"""wm AS (SELECT {_KEYS}, dayname(date) AS dn, avg(num_sold) AS p FROM clean WHERE date < DATE '2016-01-01'
      GROUP BY ALL)""") + f"""
SELECT c.country, c.store, c.product, c.date, c.num_sold AS actual, wm.p AS predicted,
  {_ape('c.num_sold', 'wm.p')} AS abs_pct_error
FROM clean c LEFT JOIN wm ON wm.country = c.country AND wm.store = c.store AND wm.product = c.product
  AND wm.dn = dayname(c.date)
WHERE year(c.date) = 2016"""

BLEND_AND_CLIP_FORECAST_SQL = sq.with_clause(
    sq.CLEAN, sq.HORIZON, sq.ENCODING,
    f"""wm AS (SELECT {_KEYS}, dayname(date) AS dn, avg(num_sold) AS b FROM clean GROUP BY ALL)""") + """
SELECT h.id, CASE WHEN 0.8 * enc.target_mean_enc + 0.2 * wm.b < 0 THEN 0.0
                  ELSE 0.8 * enc.target_mean_enc + 0.2 * wm.b END AS num_sold
FROM horizon h LEFT JOIN enc USING (country, store, product)
LEFT JOIN wm ON wm.country = h.country AND wm.store = h.store AND wm.product = h.product AND wm.dn = dayname(h.date)"""

LEAK_FREE_VALIDATION_FEATURES_SQL = sq.with_clause(
    sq.CLEAN, sq.ORDINAL,
    f"""med AS (SELECT {_KEYS}, median(num_sold) AS m FROM split WHERE split = 'train' GROUP BY ALL)""",
    f"""filled AS (SELECT s.id, s.split, s.country, s.store, s.product,
       CASE WHEN s.split = 'train' THEN coalesce(s.num_sold, med.m) ELSE s.num_sold END AS num_sold
     FROM split s LEFT JOIN med USING ({_KEYS}))""",
    f"""tm AS (SELECT {_KEYS}, avg(num_sold) AS target_mean FROM filled WHERE split = 'train' GROUP BY ALL)""") + f"""
SELECT id, split, num_sold, target_mean FROM filled LEFT JOIN tm USING ({_KEYS})"""

ENCODING_COVERAGE_SQL = sq.with_clause(sq.CLEAN, sq.HORIZON, sq.ENCODING) + f"""
SELECT h.country, h.store, h.product,
  CASE WHEN enc.country IS NULL THEN 'new_series' ELSE 'no_known_label' END AS reason,
  count(*) AS horizon_rows, min(h.date) AS first_date
FROM horizon h LEFT JOIN enc USING ({_KEYS})
WHERE enc.target_mean_enc IS NULL
GROUP BY h.country, h.store, h.product, enc.country"""


# ---------------------------------------------------------------- per-series lag baseline

LAG_BASELINE_INPUTS = ["const", "trend", "s_2", "s_3", "s_4", "s_5", "s_6", "s_7",
                       "mean_lag_7", "mean_lag_30", "mean_lag_last_week"]


_LAG_BASELINE_SCHEMA = "country string, store string, product string, n_train bigint, n_valid bigint, mape double"


def lag_baseline_backtest(spark: SparkSession, tables_dir: str, n_trees: int = 200, learning_rate: float = 0.1,
                          min_rows: int = 40, fraction: float = 0.25) -> DataFrame:
    """One-step-ahead backtest of boosted trees fitted per series on trend, weekly dummies and lagged means.

    Lagged means are windows over each series (split into blocks when a series is very large) and
    the trend counts from each series' own first date. Rows with a known label then go, one series
    per group, to ``applyInPandas``, which fits trees on the first rows in (date, id) order and scores
    the last ``ceil(fraction m)``. A series has one row a day, so a group is bounded by the days of its span.
    """
    import numpy as np
    import pandas as pd

    from panelcast.functions.metrics import MAPE_EPSILON
    from panelcast.functions.time_features import time_feature_columns
    from panelcast.models.series_trees import fit_series_trees
    from panelcast.operators.windows import lagged_rolling_means

    hist = load_clean_history(spark, tables_dir)
    origins = hist.groupBy(*KEYS).agg(F.min("date").alias("_origin"))
    lagged = lagged_rolling_means(hist).join(origins, KEYS)
    rows = (lagged.where(F.col("num_sold").isNotNull())
            .select(*KEYS, "date", "id", *time_feature_columns("date", F.col("_origin"), fourier=False),
                    "mean_lag_7", "mean_lag_30", "mean_lag_last_week", "num_sold"))

    def one_series(pdf: pd.DataFrame) -> pd.DataFrame:
        m = len(pdf)
        if m < min_rows:
            return pd.DataFrame(columns=["country", "store", "product", "n_train", "n_valid", "mape"])
        pdf = pdf.sort_values(["date", "id"])
        n_valid = math.ceil(fraction * m)
        x = pdf[LAG_BASELINE_INPUTS].to_numpy(dtype=float)
        y = pdf["num_sold"].to_numpy(dtype=float)
        model = fit_series_trees(x[:m - n_valid], y[:m - n_valid], n_trees=n_trees, learning_rate=learning_rate)
        pred = model.predict(x[m - n_valid:])
        actual = y[m - n_valid:]
        ape = np.abs(actual - pred) / np.maximum(np.abs(actual), MAPE_EPSILON)
        return pd.DataFrame({"country": [pdf["country"].iloc[0]], "store": [pdf["store"].iloc[0]],
                             "product": [pdf["product"].iloc[0]], "n_train": [m - n_valid],
                             "n_valid": [n_valid], "mape": [float(ape.mean())]})

    return rows.groupBy(*KEYS).applyInPandas(one_series, _LAG_BASELINE_SCHEMA)
