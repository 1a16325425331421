"""Panel diagnostics: inventories, gaps, label statistics, windows, spectra and box plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import KEYS
from panelcast.functions.calendar import day_name, iso_weekday
from panelcast.functions.time_features import TIME_FEATURES
from panelcast.operators import boxstats, collinear, panel as panel_ops, spectrum, stats, windows
from panelcast.operators.ordering import (chronological_split as split_rows, date_cut, expanding_folds,
                                          with_ordinal)
from panelcast.plans import sql_fragments as sq
from panelcast.plans.context import Panel
from panelcast.plans.features import date_range, time_feature_table_for
from panelcast.sources.history import load_clean_history
from panelcast.sources.tables import read_table


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day from the first history date to the last horizon date, with its weekday name."""
    first = read_table(spark, tables_dir, "sales_history").agg(F.min("date")).first()[0]
    last = read_table(spark, tables_dir, "sales_horizon").agg(F.max("date")).first()[0]
    return spark.range(1).select(date_range(first, last).alias("date")).select("date", day_name("date").alias("day_name"))


def series_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, rows, missing days, known and missing labels, and forecast status of every series."""
    panel = Panel.load(spark, tables_dir)
    return panel_ops.series_inventory(panel.history, panel.horizon)


def series_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days without a row inside each series' own span."""
    return panel_ops.series_gaps(load_clean_history(spark, tables_dir))


def select_series(spark: SparkSession, tables_dir: str, country: str = "Aldoria",
                  store: str = "Sticker Den #000000", product: str = "Rainbow Otter") -> DataFrame:
    """One series' rows by exact equality on its three keys (pushed into the Parquet scan)."""
    hist = load_clean_history(spark, tables_dir)
    return (hist.where((F.col("country") == country) & (F.col("store") == store) & (F.col("product") == product))
            .select("id", "date", "num_sold"))


def median_impute_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing labels filled by the series' exact median, flagged as imputed."""
    return stats.median_impute(load_clean_history(spark, tables_dir)).select("id", "num_sold", "imputed")


def series_label_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, exact median, extremes, population deviation and zeros of each series' known labels."""
    return stats.series_label_stats(load_clean_history(spark, tables_dir))


def approx_series_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median of each labelled series, with bounded rank error."""
    return stats.approx_series_median(load_clean_history(spark, tables_dir))


def series_weekday_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean label per series and weekday code, and its ratio to the series mean."""
    return stats.series_weekday_means(load_clean_history(spark, tables_dir))


def series_yearly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, labels, mean and year-on-year growth per series and calendar year."""
    return stats.series_yearly_means(load_clean_history(spark, tables_dir)).select(
        *KEYS, F.col("year").cast("int").alias("year"), "n_rows", "n_labels", "mean_sold", "growth")


def missing_label_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days with rows but no known label, per series."""
    return panel_ops.missing_label_runs(load_clean_history(spark, tables_dir))


def duplicate_history_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once in the raw export, with copies and whether they agree."""
    return panel_ops.duplicate_report(read_table(spark, tables_dir, "sales_history"))


def densify_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series made dense over its own span, gaps and missing labels filled by its median."""
    return panel_ops.densify(load_clean_history(spark, tables_dir))


def _spectrum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spectrum.periodogram(panel_ops.densify(load_clean_history(spark, tables_dir)))


def periodogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linearly detrended power spectrum of every dense series, in cycles per year."""
    return _spectrum(spark, tables_dir).drop("n_days")


def seasonality_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spectral power of every series at the eight named cycles per year."""
    return spectrum.seasonality_bands(_spectrum(spark, tables_dir))


def dominant_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three strongest cycles of every series' detrended spectrum."""
    return spectrum.dominant_cycles(_spectrum(spark, tables_dir))


def _weekday_groups(hist: DataFrame) -> DataFrame:
    return hist.select(*KEYS, "num_sold", day_name("date").alias("day_name"),
                       iso_weekday("date").alias("weekday_order"))


def weekday_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of daily sales per series and weekday, Monday first."""
    rows = _weekday_groups(load_clean_history(spark, tables_dir))
    out = boxstats.box_stats(rows, [*KEYS, "day_name", "weekday_order"])
    return out.select(*KEYS, "day_name", "weekday_order", "n", "q1", "median", "q3",
                      "whisker_low", "whisker_high", "n_outliers")


def approx_weekday_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of daily sales per series and weekday, from quantile sketches."""
    rows = _weekday_groups(load_clean_history(spark, tables_dir))
    return boxstats.approx_box_stats(rows, [*KEYS, "day_name"]).select(*KEYS, "day_name", "n", "q1", "median", "q3")


def centered_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred 14-row moving average of each series' daily sales."""
    return windows.centered_moving_average(load_clean_history(spark, tables_dir)).select("id", "moving_avg")


def lagged_rolling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Means of the last 7 rows, last 30 rows and the week before last, per series."""
    out = windows.lagged_rolling_means(load_clean_history(spark, tables_dir))
    return out.select("id", *windows.LAG_WINDOWS)


def collinear_feature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left-to-right rank test of the time features plus a planted dependent column."""
    panel = Panel.load(spark, tables_dir)
    table = time_feature_table_for(spark, panel.origin, panel.last_date)
    table = table.withColumn("planted", F.col("trend") + 2 * F.col("s_2"))
    names = [*TIME_FEATURES, "planted"]
    flags = collinear.independent_columns(collinear.gram_matrix(table, names))
    rows = [(name, i + 1, keep) for i, (name, keep) in enumerate(zip(names, flags))]
    return spark.createDataFrame(rows, "column_name string, position int, kept boolean")


# ---------------------------------------------------------------- ordering and splits


def ordered_history(panel: Panel) -> DataFrame:
    """Clean history with its panel ordinal (date, then country, store, product)."""
    return with_ordinal(panel.history)


def panel_ordinal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based position of every clean-history row in panel order."""
    return ordered_history(Panel.load(spark, tables_dir)).select("id", "ordinal")


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last quarter of rows in panel order validate; the rest train."""
    ordered = ordered_history(Panel.load(spark, tables_dir))
    n = ordered.count()
    return split_rows(ordered, n).select("id", "ordinal", "split")


def date_based_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest quarter of distinct dates validate; no date is split."""
    hist = load_clean_history(spark, tables_dir)
    cut = date_cut(hist)
    return hist.select("id", F.when(F.col("date") >= F.lit(cut), "valid").otherwise("train").alias("split"),
                       F.lit(cut).cast("date").alias("cut_date"))


def expanding_cv_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three expanding folds, each testing the next 365 rows after its training rows."""
    ordered = ordered_history(Panel.load(spark, tables_dir))
    n = ordered.count()
    return expanding_folds(ordered, n).select("id", F.col("fold").cast("int").alias("fold"), "role")




# ---------------------------------------------------------------- DuckDB statements of the results

_KEYS = "country, store, product"

DATE_SPINE_SQL = """
SELECT CAST(d AS DATE) AS date, dayname(CAST(d AS DATE)) AS day_name
FROM range((SELECT min(date) FROM sales_history), (SELECT max(date) FROM sales_horizon) + INTERVAL 1 DAY,
           INTERVAL 1 DAY) AS t(d)"""

SERIES_INVENTORY_SQL = sq.with_clause(sq.CLEAN, sq.HORIZON) + f"""
SELECT {_KEYS}, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows,
  CAST(max(date) - min(date) + 1 - count(DISTINCT date) AS BIGINT) AS n_missing_days,
  count(num_sold) AS n_labels, count(*) - count(num_sold) AS n_null_labels, count(num_sold) = 0 AS all_missing,
  ({_KEYS}) IN (SELECT ({_KEYS}) FROM horizon) AS in_horizon
FROM clean GROUP BY {_KEYS}"""

SERIES_GAP_REPORT_SQL = sq.with_clause(sq.CLEAN) + f"""
SELECT s.country, s.store, s.product, CAST(d AS DATE) AS date
FROM (SELECT {_KEYS}, min(date) AS lo, max(date) AS hi FROM clean GROUP BY ALL) s,
     LATERAL (SELECT unnest(range(s.lo, s.hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d)
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.country = s.country AND c.store = s.store
                  AND c.product = s.product AND c.date = CAST(d AS DATE))"""

SELECT_SERIES_SQL = sq.with_clause(sq.CLEAN) + """
SELECT id, date, num_sold FROM clean
WHERE country = 'Aldoria' AND store = 'Sticker Den #000000' AND product = 'Rainbow Otter'"""

MEDIAN_IMPUTE_LABELS_SQL = sq.with_clause(sq.CLEAN) + f"""
SELECT id, coalesce(num_sold, m) AS num_sold, (num_sold IS NULL AND m IS NOT NULL) AS imputed
FROM clean JOIN (SELECT {_KEYS}, median(num_sold) AS m FROM clean GROUP BY ALL) USING ({_KEYS})"""

SERIES_LABEL_STATS_SQL = sq.with_clause(sq.CLEAN) + f"""
SELECT {_KEYS}, count(num_sold) AS n_labels, avg(num_sold) AS mean, median(num_sold) AS median,
  min(num_sold) AS min, max(num_sold) AS max, stddev_pop(num_sold) AS stddev_pop,
  count(*) FILTER (WHERE num_sold = 0) AS n_zero
FROM clean GROUP BY {_KEYS}"""

SERIES_WEEKDAY_MEANS_SQL = sq.with_clause(sq.CLEAN) + f"""
SELECT w.country, w.store, w.product, w.dayofweek_encoded, w.n_labels, w.mean_sold,
  CASE WHEN s.m <> 0 THEN w.mean_sold / s.m END AS ratio_to_series
FROM (SELECT {_KEYS}, CAST({sq.weekday_code('date')} AS INTEGER) AS dayofweek_encoded,
             count(num_sold) AS n_labels, avg(num_sold) AS mean_sold FROM clean GROUP BY ALL) w
JOIN (SELECT {_KEYS}, avg(num_sold) AS m FROM clean GROUP BY ALL) s USING ({_KEYS})"""

SERIES_YEARLY_MEANS_SQL = sq.with_clause(
    sq.CLEAN, f"""y AS (SELECT {_KEYS}, CAST(year(date) AS INTEGER) AS year, count(*) AS n_rows,
       count(num_sold) AS n_labels, avg(num_sold) AS mean_sold FROM clean GROUP BY ALL)""") + """
SELECT a.*, CASE WHEN b.mean_sold <> 0 THEN a.mean_sold / b.mean_sold END AS growth
FROM y a LEFT JOIN y b ON a.country = b.country AND a.store = b.store AND a.product = b.product AND b.year = a.year - 1"""

MISSING_LABEL_RUNS_SQL = sq.with_clause(
    sq.CLEAN, f"""u AS (SELECT {_KEYS}, date FROM clean GROUP BY ALL HAVING count(num_sold) = 0)""") + f"""
SELECT {_KEYS}, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days
FROM (SELECT *, date - CAST(row_number() OVER (PARTITION BY {_KEYS} ORDER BY date) AS INTEGER) AS island FROM u)
GROUP BY {_KEYS}, island"""

DUPLICATE_HISTORY_REPORT_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT (date, country, store, product, num_sold)) = 1
  AND count(DISTINCT (date IS NULL, country IS NULL, store IS NULL, product IS NULL, num_sold IS NULL)) = 1 AS identical
FROM sales_history GROUP BY id HAVING count(*) > 1"""

DENSIFY_PANEL_SQL = sq.with_clause(
    sq.CLEAN,
    f"""s AS (SELECT {_KEYS}, min(date) AS lo, max(date) AS hi, median(num_sold) AS m FROM clean GROUP BY ALL
      HAVING count(num_sold) > 0)""",
    f"""days AS (SELECT s.country, s.store, s.product, s.m, CAST(d AS DATE) AS date FROM s,
      LATERAL (SELECT unnest(range(s.lo, s.hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d))""",
    f"""r AS (SELECT {_KEYS}, date, avg(num_sold) AS y FROM clean GROUP BY ALL)""") + """
SELECT days.country, days.store, days.product, days.date, coalesce(r.y, days.m) AS num_sold,
  CASE WHEN r.y IS NOT NULL THEN 'reported' WHEN r.date IS NOT NULL THEN 'filled_label' ELSE 'filled_day' END AS source
FROM days LEFT JOIN r ON r.country = days.country AND r.store = days.store AND r.product = days.product
  AND r.date = days.date"""

WEEKDAY_BOX_STATS_SQL = sq.with_clause(
    sq.CLEAN,
    f"""k AS (SELECT {_KEYS}, dayname(date) AS day_name, CAST(isodow(date) AS INTEGER) AS weekday_order, num_sold AS y
      FROM clean WHERE num_sold IS NOT NULL)""",
    f"""q AS (SELECT {_KEYS}, day_name, weekday_order, count(*) AS n, quantile_cont(y, 0.25) AS q1,
      quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3 FROM k GROUP BY ALL)""") + f"""
SELECT q.country, q.store, q.product, q.day_name, q.weekday_order, q.n, q.q1, q.median, q.q3,
  min(k.y) FILTER (WHERE k.y >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
  max(k.y) FILTER (WHERE k.y <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
  count(*) FILTER (WHERE k.y < q.q1 - 1.5 * (q.q3 - q.q1) OR k.y > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN k USING ({_KEYS}, day_name)
GROUP BY q.country, q.store, q.product, q.day_name, q.weekday_order, q.n, q.q1, q.median, q.q3"""

CENTERED_MOVING_AVERAGE_SQL = sq.with_clause(sq.CLEAN) + f"""
SELECT id, CASE WHEN count(num_sold) OVER w >= 7 THEN avg(num_sold) OVER w END AS moving_avg
FROM clean WINDOW w AS (PARTITION BY {_KEYS} ORDER BY date, id ROWS BETWEEN 7 PRECEDING AND 6 FOLLOWING)"""

LAGGED_ROLLING_MEANS_SQL = sq.with_clause(sq.CLEAN) + f"""
SELECT id,
  CASE WHEN count(num_sold) OVER w7 = 7 THEN avg(num_sold) OVER w7 END AS mean_lag_7,
  CASE WHEN count(num_sold) OVER w30 = 30 THEN avg(num_sold) OVER w30 END AS mean_lag_30,
  CASE WHEN count(num_sold) OVER wl = 7 THEN avg(num_sold) OVER wl END AS mean_lag_last_week
FROM clean
WINDOW w7 AS (PARTITION BY {_KEYS} ORDER BY date, id ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w30 AS (PARTITION BY {_KEYS} ORDER BY date, id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
       wl AS (PARTITION BY {_KEYS} ORDER BY date, id ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING)"""

COLLINEAR_FEATURE_CHECK_SQL = """
SELECT * FROM (VALUES ('const', 1, TRUE), ('trend', 2, TRUE), ('s_2', 3, TRUE), ('s_3', 4, TRUE), ('s_4', 5, TRUE),
  ('s_5', 6, TRUE), ('s_6', 7, TRUE), ('s_7', 8, TRUE), ('sin_1', 9, TRUE), ('cos_1', 10, TRUE),
  ('sin_2', 11, TRUE), ('cos_2', 12, TRUE), ('planted', 13, FALSE)) AS t(column_name, position, kept)"""

PANEL_ORDINAL_SQL = sq.with_clause(sq.CLEAN, sq.ORDINAL) + "\nSELECT id, ordinal FROM ordered"

CHRONOLOGICAL_SPLIT_SQL = sq.with_clause(sq.CLEAN, sq.ORDINAL) + "\nSELECT id, ordinal, split FROM split"

DATE_BASED_SPLIT_SQL = sq.with_clause(
    sq.CLEAN,
    """dates AS (SELECT date, row_number() OVER (ORDER BY date DESC) AS r FROM (SELECT DISTINCT date FROM clean))""",
    """cut AS (SELECT date AS cut_date FROM dates WHERE r = (SELECT CAST(ceil(0.25 * count(*)) AS BIGINT) FROM dates))""") + """
SELECT id, CASE WHEN date >= cut_date THEN 'valid' ELSE 'train' END AS split, cut_date FROM clean, cut"""

EXPANDING_CV_FOLDS_SQL = sq.with_clause(sq.CLEAN, sq.ORDINAL) + """
SELECT id, CAST(f AS INTEGER) AS fold,
  CASE WHEN ordinal < n - (3 - f) * 365 THEN 'train' ELSE 'test' END AS role
FROM ordered, n_rows, range(3) AS t(f)
WHERE ordinal < n - (2 - f) * 365"""
