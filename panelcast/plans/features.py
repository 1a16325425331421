"""Feature jobs: calendar columns, the time-feature table, target encoding and model matrices.

The forecast model is one global model over all series. Its 18 inputs are calendar columns, a
holiday flag, twelve deterministic time features measured from the first history day, and the
series' target encoding, which is what tells series apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast import KEYS
from panelcast.functions.calendar import calendar_columns, day_name, weekday_code
from panelcast.functions.time_features import TIME_FEATURES, time_feature_columns
from panelcast.operators.holidays import add_holiday_flag
from panelcast.operators.stats import ENCODING_COLUMN, apply_target_encoding, fit_target_encoding, join_per_series, median_impute
from panelcast.plans import sql_fragments as sq
from panelcast.plans.context import Panel
from panelcast.session import new_run_dir

CALENDAR_INPUTS = ["dayofweek_encoded", "month", "day_of_year", "is_weekend", "is_holiday"]
FORECAST_INPUTS = CALENDAR_INPUTS + TIME_FEATURES + [ENCODING_COLUMN]
"""The 18 inputs of the forecast model, in model order."""

VALIDATION_INPUTS = TIME_FEATURES + ["dayofweek_encoded", "month", "day_of_year", "is_holiday", "is_weekend",
                                     "target_mean"]
"""The 18 inputs of the validation matrix, in its column order."""


def date_range(first, last) -> F.Column:
    """Every day from ``first`` to ``last`` inclusive, one row each after ``explode``."""
    return F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 DAY")))


def time_feature_table_for(spark: SparkSession, origin, last) -> DataFrame:
    """One row per day from ``origin`` to ``last`` with the twelve time features."""
    days = spark.range(1).select(date_range(origin, last).alias("date"))
    return days.select("date", *time_feature_columns("date", origin))


def add_forecast_inputs(df: DataFrame, panel: Panel, encoding: DataFrame) -> DataFrame:
    """Calendar columns, holiday flag, time features from the panel's origin, and the encoding."""
    flagged = add_holiday_flag(df, panel.holiday_days())
    enc = apply_target_encoding(flagged, encoding)
    return enc.select("*", *calendar_columns("date"), *time_feature_columns("date", panel.origin))


def history_matrix(panel: Panel, encoding: DataFrame | None = None) -> DataFrame:
    """The 18 inputs and the training label of every clean-history row.

    The encoding is fitted on known labels first; then a missing label trains as 0.
    """
    encoding = fit_target_encoding(panel.history) if encoding is None else encoding
    rows = add_forecast_inputs(panel.history, panel, encoding)
    return rows.select("id", *FORECAST_INPUTS, F.coalesce(F.col("num_sold"), F.lit(0.0)).alias("num_sold"))


def horizon_matrix(panel: Panel, encoding: DataFrame | None = None) -> DataFrame:
    """The 18 inputs of every horizon row, from the history origin and encoding."""
    encoding = fit_target_encoding(panel.history) if encoding is None else encoding
    return add_forecast_inputs(panel.horizon, panel, encoding).select("id", *FORECAST_INPUTS)


def validation_matrix(panel: Panel) -> DataFrame:
    """Median-filled labels, series mean after the fill, incomplete rows dropped.

    Statistics use every history row before any split, which lets validation rows inform the
    features; :func:`panelcast.plans.evaluation.leak_free_features` is the split-aware version.
    """
    filled = median_impute(panel.history)
    means = filled.groupBy(*KEYS).agg(F.avg("num_sold").alias("target_mean"))
    rows = add_holiday_flag(join_per_series(filled, means), panel.holiday_days())
    rows = rows.select("*", *calendar_columns("date"), *time_feature_columns("date", panel.origin))
    return (rows.select("id", *VALIDATION_INPUTS, "num_sold", "date", *KEYS)
            .na.drop(subset=[*VALIDATION_INPUTS, "num_sold"]))


# ---------------------------------------------------------------- jobs


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday name and code, year, month, day of year and weekend flag of every clean-history row."""
    panel = Panel.load(spark, tables_dir)
    d = F.col("date")
    return panel.history.select(
        "id", day_name(d).alias("day_name"), weekday_code(d).alias("dayofweek_encoded"),
        F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"),
        F.dayofyear(d).cast("int").alias("day_of_year"), calendar_columns(d)[3])


def time_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared time-feature table from the first history day to the last horizon day, saved."""
    panel = Panel.load(spark, tables_dir)
    table = time_feature_table_for(spark, panel.origin, panel.last_date)
    path = f"{new_run_dir(spark, 'time_feature_table')}/time_features"
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def target_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series plain mean of known labels, saved for scoring."""
    panel = Panel.load(spark, tables_dir)
    path = f"{new_run_dir(spark, 'target_encoding')}/target_encoding"
    fit_target_encoding(panel.history).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def history_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final model's 18 inputs and label for every clean-history row."""
    return history_matrix(Panel.load(spark, tables_dir))


def horizon_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final model's 18 inputs for every horizon row."""
    return horizon_matrix(Panel.load(spark, tables_dir))


def validation_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation matrix: median-filled labels, series mean, incomplete rows dropped."""
    return validation_matrix(Panel.load(spark, tables_dir)).select("id", *VALIDATION_INPUTS, "num_sold")


def weekday_label_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday-name codes learned from history in sorted order, applied to history and horizon.

    Uses ``StringIndexer`` with alphabetical order and ``handleInvalid='error'``, so a horizon
    weekday history never had fails the job instead of getting a code.
    """
    from pyspark.ml.feature import StringIndexer

    panel = Panel.load(spark, tables_dir)
    hist = panel.history.select(F.lit("history").alias("source"), "id", day_name("date").alias("day_name"))
    hor = panel.horizon.select(F.lit("horizon").alias("source"), "id", day_name("date").alias("day_name"))
    indexer = StringIndexer(inputCol="day_name", outputCol="_code", stringOrderType="alphabetAsc",
                            handleInvalid="error").fit(hist)
    both = indexer.transform(hist.unionByName(hor))
    return both.select("source", "id", "day_name", F.col("_code").cast("int").alias("code"))


# ---------------------------------------------------------------- DuckDB statements of the results

CALENDAR_FEATURES_SQL = sq.with_clause(sq.CLEAN) + """
SELECT id, dayname(date) AS day_name, CAST(""" + sq.weekday_code("date") + """ AS INTEGER) AS dayofweek_encoded,
  CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  CAST(dayofyear(date) AS INTEGER) AS day_of_year,
  CAST(CASE WHEN isodow(date) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM clean"""

TIME_FEATURE_TABLE_SQL = sq.with_clause(sq.CLEAN, sq.HORIZON) + """
SELECT CAST(d AS DATE) AS date, """ + sq.time_features("CAST(d AS DATE)") + """
FROM range((SELECT min(date) FROM clean), (SELECT max(date) FROM horizon) + INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)"""

FIT_TARGET_ENCODING_SQL = sq.with_clause(sq.CLEAN, sq.ENCODING) + "\nSELECT * FROM enc"

HISTORY_FEATURE_MATRIX_SQL = sq.with_clause(sq.CLEAN, sq.HORIZON, sq.HOLIDAY_CALENDAR, sq.ENCODING,
                                            "inputs AS (" + sq.forecast_inputs("clean") + ")") + """
SELECT id, """ + ", ".join(sq.FORECAST_INPUT_COLUMNS) + """, coalesce(num_sold, 0.0) AS num_sold FROM inputs"""

HORIZON_FEATURE_MATRIX_SQL = sq.with_clause(sq.CLEAN, sq.HORIZON, sq.HOLIDAY_CALENDAR, sq.ENCODING,
                                            "inputs AS (" + sq.forecast_inputs("horizon") + ")") + """
SELECT id, """ + ", ".join(sq.FORECAST_INPUT_COLUMNS) + " FROM inputs"

VALIDATION_FEATURE_MATRIX_SQL = sq.with_clause(
    sq.CLEAN, sq.HORIZON, sq.HOLIDAY_CALENDAR,
    """med AS (SELECT country, store, product, median(num_sold) AS m FROM clean GROUP BY ALL)""",
    """filled AS (SELECT c.id, c.date, c.country, c.store, c.product, coalesce(c.num_sold, med.m) AS num_sold
      FROM clean c LEFT JOIN med USING (country, store, product))""",
    """means AS (SELECT country, store, product, avg(num_sold) AS target_mean FROM filled GROUP BY ALL)""") + """
SELECT f.id, """ + sq.time_features("f.date") + """,
  CAST(""" + sq.weekday_code("f.date") + """ AS INTEGER) AS dayofweek_encoded, CAST(month(f.date) AS INTEGER) AS month,
  CAST(dayofyear(f.date) AS INTEGER) AS day_of_year,
  CAST(CASE WHEN hd.country IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday,
  CAST(CASE WHEN isodow(f.date) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
  m.target_mean, f.num_sold
FROM filled f JOIN means m USING (country, store, product)
LEFT JOIN holiday_days hd ON hd.country = f.country AND hd.date = f.date
WHERE f.num_sold IS NOT NULL AND m.target_mean IS NOT NULL"""

WEEKDAY_LABEL_ENCODING_SQL = sq.with_clause(
    sq.CLEAN, sq.HORIZON,
    "cats AS (SELECT name, CAST(row_number() OVER (ORDER BY name) - 1 AS INTEGER) AS code "
    "FROM (SELECT DISTINCT dayname(date) AS name FROM clean))") + """
SELECT 'history' AS source, id, dayname(date) AS day_name, code FROM clean JOIN cats ON cats.name = dayname(clean.date)
UNION ALL
SELECT 'horizon' AS source, id, dayname(date) AS day_name, code FROM horizon JOIN cats ON cats.name = dayname(horizon.date)"""
