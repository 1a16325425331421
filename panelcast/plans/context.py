"""Shared inputs of the panel jobs: clean tables, the time origin and the holiday calendar."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.holidays import expand_holiday_rules, holiday_days
from panelcast.sources.history import keys_present, load_clean_history, load_horizon
from panelcast.sources.tables import read_table


@dataclass
class Panel:
    """Clean history, horizon and holiday rules of one panel, with small derived scalars.

    The scalars (first history day, last horizon day) are two single-value aggregates; they become
    literals in later plans, which keeps the time features a per-row expression with no join.
    """

    spark: SparkSession
    tables_dir: str
    horizon: DataFrame
    rules: DataFrame
    _origin: dt.date | None = field(default=None, repr=False)
    _last_date: dt.date | None = field(default=None, repr=False)
    _days: DataFrame | None = field(default=None, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Panel":
        return cls(spark, tables_dir, load_horizon(spark, tables_dir), read_table(spark, tables_dir, "holiday_rules"))

    @cached_property
    def history(self) -> DataFrame:
        """Clean history, prepared when a job first asks for its rows."""
        return load_clean_history(self.spark, self.tables_dir)

    def _history_day(self, which: Callable[[str], Column]) -> dt.date:
        # Copies of a row change neither its first nor its last day, so the export itself will do.
        return keys_present(read_table(self.spark, self.tables_dir, "sales_history")).agg(which("date")).first()[0]

    @property
    def origin(self) -> dt.date:
        """First clean-history day: day 0 of the trend and of the weekly dummies."""
        if self._origin is None:
            self._origin = self._history_day(F.min)
        return self._origin

    @property
    def last_date(self) -> dt.date:
        """Last horizon day (last history day when the horizon is empty)."""
        if self._last_date is None:
            value = self.horizon.agg(F.max("date")).first()[0]
            self._last_date = value or self._history_day(F.max)
        return self._last_date

    def holiday_calendar(self) -> DataFrame:
        """Dated holidays for every year from the first history year to the last horizon year."""
        return expand_holiday_rules(self.rules, self.origin.year, self.last_date.year)

    def holiday_days(self) -> DataFrame:
        """Distinct (country, date, is_holiday=1) of the calendar, broadcast-hinted when small."""
        if self._days is None:
            self._days = holiday_days(self.holiday_calendar())
        return self._days
