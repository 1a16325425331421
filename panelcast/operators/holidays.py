"""Holiday calendars from rules, holiday flags, rule audits and coverage reports.

A rule table has one row per rule: ``fixed`` (month/day every year), ``nth_weekday`` (the nth ISO
weekday of a month, -1 for the last), ``easter`` (days after Western Easter Sunday) and
``explicit`` (one date). Expanding it is a narrow ``explode`` over the years asked for, so the
calendar has at most rules x years rows and never grows with the sales data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast import KEYS
from panelcast.functions.calendar import iso_weekday
from panelcast.operators.sizing import broadcast_if_small

RULE_KINDS = ["fixed", "nth_weekday", "easter", "explicit"]
"""The rule kinds the expansion understands."""


def _clamp(c: Column, lo: int, hi: int) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def easter_sunday(year: Column) -> Column:
    """Western (Gregorian) Easter Sunday of ``year``, by the anonymous Gregorian computus."""
    y = year
    a = F.pmod(y, F.lit(19))
    b = F.floor(y / 100)
    c = F.pmod(y, F.lit(100))
    d = F.floor(b / 4)
    e = F.pmod(b, F.lit(4))
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i = F.floor(c / 4)
    k = F.pmod(c, F.lit(4))
    l_ = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = F.pmod(h + l_ - 7 * m + 114, F.lit(31)) + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


def _longest_month_length(month: Column) -> Column:
    """Longest length of a month over all years (29 for February)."""
    return F.dayofmonth(F.last_day(F.make_date(F.lit(2000), _clamp(month, 1, 12), F.lit(1))))


def rule_is_complete(kind: Column = None) -> Column:
    """Whether a rule row has every field its kind needs, with values in range."""
    kind = F.col("kind") if kind is None else kind
    month_ok = F.col("month").between(1, 12)
    fixed_ok = month_ok & F.col("day").between(1, 31) & (F.col("day") <= _longest_month_length(F.col("month")))
    nth_ok = (month_ok & F.col("weekday").between(1, 7)
              & (F.col("nth").between(1, 4) | (F.col("nth") == -1)))
    complete = (F.when(kind == "fixed", fixed_ok)
                .when(kind == "nth_weekday", nth_ok)
                .when(kind == "easter", F.col("offset_days").isNotNull())
                .when(kind == "explicit", F.col("date").isNotNull()))
    return F.coalesce(complete, F.lit(False))


def _rule_date(year: Column) -> Column:
    """The rule's date in ``year`` (NULL where the rule gives none that year)."""
    month = _clamp(F.col("month"), 1, 12)
    first = F.make_date(year, month, F.lit(1))
    fixed = F.date_add(first, _clamp(F.col("day"), 1, 31) - 1)
    fixed = F.when(F.month(fixed) == F.col("month"), fixed)
    wd = _clamp(F.col("weekday"), 1, 7)
    first_match = F.date_add(first, F.pmod(wd - iso_weekday(first), F.lit(7)))
    nth_match = F.date_add(first_match, 7 * (_clamp(F.col("nth"), 1, 4) - 1))
    last = F.last_day(first)
    last_match = F.date_sub(last, F.pmod(iso_weekday(last) - wd, F.lit(7)))
    nth_weekday = F.when(F.col("nth") == -1, last_match).otherwise(nth_match)
    easter = F.date_add(easter_sunday(year), F.col("offset_days"))
    return (F.when(F.col("kind") == "fixed", fixed)
            .when(F.col("kind") == "nth_weekday", nth_weekday)
            .when(F.col("kind") == "easter", easter))


def expand_holiday_rules(rules: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Dated holidays ``(country, date, name)`` for every year in ``[first_year, last_year]``.

    Repeated rows of one rule count once; incomplete rules and unknown kinds are skipped; two
    differently named rules on one day give two rows. Country and name are kept exactly.
    """
    usable = rules.dropDuplicates(["rule_id"]).where(rule_is_complete())
    yearly = (usable.where(F.col("kind") != "explicit")
              .withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
              .select("country", "name", _rule_date(F.col("year")).alias("date")))
    explicit = (usable.where((F.col("kind") == "explicit")
                             & F.year("date").between(first_year, last_year))
                .select("country", "name", "date"))
    return (yearly.unionByName(explicit).where(F.col("date").isNotNull())
            .select("country", "date", "name").distinct())


def holiday_days(calendar: DataFrame) -> DataFrame:
    """Distinct ``(country, date)`` of a calendar with ``is_holiday = 1``, hinted for broadcast when small."""
    days = calendar.select("country", "date").distinct().withColumn("is_holiday", F.lit(1))
    return broadcast_if_small(days)


def add_holiday_flag(df: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``is_holiday``: 1 when the row's exact country has a holiday on its date, else 0.

    ``days`` comes from :func:`holiday_days`; it has one row per (country, date), so the join keeps
    the row count.
    """
    return (df.join(days, ["country", "date"], "left")
            .withColumn("is_holiday", F.coalesce(F.col("is_holiday"), F.lit(0)).cast("int")))


def audit_holiday_rules(rules: DataFrame, sales_countries: DataFrame) -> DataFrame:
    """One row per rule_id: copies, the first issue, a case-insensitive country match and ``expands``.

    Issues, first that applies: ``unknown_kind``, ``incomplete``, ``unknown_country`` (its country
    equals no sales country exactly). ``sales_countries`` has one column ``country``.
    """
    per_rule = (rules.groupBy("rule_id")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.first(F.struct(*[c for c in rules.columns if c != "rule_id"])).alias("r"))
                .select("rule_id", "copies", "r.*"))
    exact = sales_countries.select("country").distinct().withColumn("_known", F.lit(True))
    lowered = (sales_countries.select(F.lower("country").alias("_lc"), F.col("country").alias("_sales_country"))
               .groupBy("_lc").agg(F.min("_sales_country").alias("_case_match")))
    audited = (per_rule.join(broadcast_if_small(exact), "country", "left")
               .join(broadcast_if_small(lowered), F.lower(F.col("country")) == F.col("_lc"), "left"))
    issue = (F.when(~F.col("kind").isin(*RULE_KINDS), F.lit("unknown_kind"))
             .when(~rule_is_complete(), F.lit("incomplete"))
             .when(F.col("_known").isNull(), F.lit("unknown_country")))
    return (audited.withColumn("issue", issue)
            .select("rule_id", "country", "kind", "copies", "issue",
                    F.when(F.col("issue") == "unknown_country", F.col("_case_match")).alias("case_match"),
                    (F.col("issue").isNull() | (F.col("issue") == "unknown_country")).alias("expands")))


def holiday_coverage(history: DataFrame, horizon: DataFrame, rules: DataFrame) -> DataFrame:
    """Sales countries with no rule of exactly that name, with their history and horizon row counts."""
    hist = history.groupBy("country").agg(F.count(F.lit(1)).alias("n_history_rows"))
    hor = horizon.groupBy("country").agg(F.count(F.lit(1)).alias("n_horizon_rows"))
    ruled = rules.select("country").distinct()
    return (hist.join(hor, "country", "full")
            .join(broadcast_if_small(ruled), "country", "left_anti")
            .select("country",
                    F.coalesce("n_history_rows", F.lit(0)).cast("bigint").alias("n_history_rows"),
                    F.coalesce("n_horizon_rows", F.lit(0)).cast("bigint").alias("n_horizon_rows")))


def holiday_uplift(flagged_history: DataFrame) -> DataFrame:
    """Per country: mean of label / series mean on holidays vs other days, and their ratio.

    ``flagged_history`` is clean history with ``is_holiday``. Only known labels count; rows of a
    series whose mean is 0 are skipped.
    """
    known = flagged_history.where(F.col("num_sold").isNotNull())
    means = known.groupBy(*KEYS).agg(F.avg("num_sold").alias("_series_mean"))
    rows = (known.join(means, KEYS)
            .where(F.col("_series_mean") != 0)
            .withColumn("_ratio", F.col("num_sold") / F.col("_series_mean")))
    hol = F.col("is_holiday") == 1
    out = rows.groupBy("country").agg(
        F.count(F.when(hol, 1)).alias("n_holiday_rows"),
        F.count(F.when(~hol, 1)).alias("n_other_rows"),
        F.avg(F.when(hol, F.col("_ratio"))).alias("mean_ratio_holiday"),
        F.avg(F.when(~hol, F.col("_ratio"))).alias("mean_ratio_other"))
    countries = flagged_history.select("country").distinct()
    return (countries.join(out, "country", "left")
            .select("country",
                    F.coalesce("n_holiday_rows", F.lit(0)).cast("bigint").alias("n_holiday_rows"),
                    F.coalesce("n_other_rows", F.lit(0)).cast("bigint").alias("n_other_rows"),
                    "mean_ratio_holiday", "mean_ratio_other",
                    F.when(F.col("mean_ratio_other") != 0,
                           F.col("mean_ratio_holiday") / F.col("mean_ratio_other")).alias("uplift")))
