"""Holiday jobs: calendar expansion, per-row flags, rule audit, coverage and uplift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import holidays as hol
from panelcast.plans import sql_fragments as sq
from panelcast.plans.context import Panel
from panelcast.session import new_run_dir


def holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated holidays per country from the first history year to the last horizon year."""
    return Panel.load(spark, tables_dir).holiday_calendar()


def holiday_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``is_holiday`` for every clean-history row and every horizon row."""
    panel = Panel.load(spark, tables_dir)
    rows = panel.history.select("id", "country", "date").unionByName(panel.horizon.select("id", "country", "date"))
    return hol.add_holiday_flag(rows, panel.holiday_days()).select("id", "is_holiday")


def holiday_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales countries without any holiday rule, whose rows therefore get flag 0."""
    panel = Panel.load(spark, tables_dir)
    return hol.holiday_coverage(panel.history, panel.horizon, panel.rules)


def sales_countries(panel: Panel) -> DataFrame:
    """Distinct countries of clean history and of the horizon."""
    return panel.history.select("country").unionByName(panel.horizon.select("country")).distinct()


def holiday_rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the rule table and write rules that cannot be expanded to a quarantine table."""
    panel = Panel.load(spark, tables_dir)
    audit = hol.audit_holiday_rules(panel.rules, sales_countries(panel))
    out_dir = new_run_dir(spark, "holiday_rule_audit")
    audit.write.mode("errorifexists").parquet(f"{out_dir}/rule_audit")
    result = spark.read.parquet(f"{out_dir}/rule_audit")
    (panel.rules.join(result.where(~F.col("expands")).select("rule_id", "issue"), "rule_id")
     .write.mode("errorifexists").parquet(f"{out_dir}/rule_quarantine"))
    return result


def holiday_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, mean label-to-series-mean ratio on holidays against other days."""
    panel = Panel.load(spark, tables_dir)
    return hol.holiday_uplift(hol.add_holiday_flag(panel.history, panel.holiday_days()))


# ---------------------------------------------------------------- DuckDB statements of the results

HOLIDAY_CALENDAR_SQL = sq.with_clause(sq.CLEAN, sq.HORIZON, sq.HOLIDAY_CALENDAR) + "\nSELECT * FROM holiday_calendar"

HOLIDAY_FLAGS_SQL = sq.with_clause(sq.CLEAN, sq.HORIZON, sq.HOLIDAY_CALENDAR) + """
SELECT r.id, CAST(CASE WHEN hd.country IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_holiday
FROM (SELECT id, country, date FROM clean UNION ALL SELECT id, country, date FROM horizon) r
LEFT JOIN holiday_days hd ON hd.country = r.country AND hd.date = r.date"""

HOLIDAY_COVERAGE_SQL = sq.with_clause(sq.CLEAN, sq.HORIZON) + """
SELECT country, CAST(coalesce(h.n, 0) AS BIGINT) AS n_history_rows, CAST(coalesce(z.n, 0) AS BIGINT) AS n_horizon_rows
FROM (SELECT country, count(*) AS n FROM clean GROUP BY country) h
FULL OUTER JOIN (SELECT country, count(*) AS n FROM horizon GROUP BY country) z USING (country)
WHERE country NOT IN (SELECT country FROM holiday_rules WHERE country IS NOT NULL)"""

HOLIDAY_RULE_AUDIT_SQL = sq.with_clause(
    sq.CLEAN, sq.HORIZON,
    "sales AS (SELECT country FROM clean UNION SELECT country FROM horizon)",
    """per_rule AS (SELECT r.*, c.copies FROM (SELECT DISTINCT ON (rule_id) * FROM holiday_rules) r
       JOIN (SELECT rule_id, count(*) AS copies FROM holiday_rules GROUP BY rule_id) c USING (rule_id))""",
    """audited AS (SELECT p.*,
      CASE WHEN p.kind IS NULL OR p.kind NOT IN ('fixed', 'nth_weekday', 'easter', 'explicit') THEN 'unknown_kind'
           WHEN NOT coalesce(CASE p.kind
             WHEN 'fixed' THEN p.month BETWEEN 1 AND 12 AND p.day >= 1
                               AND p.day <= CASE WHEN p.month = 2 THEN 29 WHEN p.month IN (4, 6, 9, 11) THEN 30 ELSE 31 END
             WHEN 'nth_weekday' THEN p.month BETWEEN 1 AND 12 AND p.weekday BETWEEN 1 AND 7
                                     AND (p.nth BETWEEN 1 AND 4 OR p.nth = -1)
             WHEN 'easter' THEN p.offset_days IS NOT NULL
             WHEN 'explicit' THEN p.date IS NOT NULL END, FALSE) THEN 'incomplete'
           WHEN p.country NOT IN (SELECT country FROM sales) THEN 'unknown_country' END AS issue
    FROM per_rule p)""") + """
SELECT rule_id, country, kind, copies, issue,
  CASE WHEN issue = 'unknown_country' THEN (SELECT min(s.country) FROM sales s WHERE lower(s.country) = lower(audited.country)) END AS case_match,
  (issue IS NULL OR issue = 'unknown_country') AS expands
FROM audited"""

HOLIDAY_UPLIFT_SQL = sq.with_clause(
    sq.CLEAN, sq.HORIZON, sq.HOLIDAY_CALENDAR,
    """known AS (SELECT c.*, CASE WHEN hd.country IS NULL THEN 0 ELSE 1 END AS is_holiday,
       avg(c.num_sold) OVER (PARTITION BY c.country, c.store, c.product) AS series_mean
     FROM clean c LEFT JOIN holiday_days hd ON hd.country = c.country AND hd.date = c.date
     WHERE c.num_sold IS NOT NULL)""",
    """rows AS (SELECT country, is_holiday, num_sold / series_mean AS ratio FROM known WHERE series_mean <> 0)""",
    """agg AS (SELECT country, count(*) FILTER (WHERE is_holiday = 1) AS n_holiday_rows,
       count(*) FILTER (WHERE is_holiday = 0) AS n_other_rows,
       avg(ratio) FILTER (WHERE is_holiday = 1) AS mean_ratio_holiday,
       avg(ratio) FILTER (WHERE is_holiday = 0) AS mean_ratio_other FROM rows GROUP BY country)""") + """
SELECT c.country, CAST(coalesce(n_holiday_rows, 0) AS BIGINT) AS n_holiday_rows,
  CAST(coalesce(n_other_rows, 0) AS BIGINT) AS n_other_rows, mean_ratio_holiday, mean_ratio_other,
  CASE WHEN mean_ratio_other <> 0 THEN mean_ratio_holiday / mean_ratio_other END AS uplift
FROM (SELECT DISTINCT country FROM clean) c LEFT JOIN agg USING (country)"""
