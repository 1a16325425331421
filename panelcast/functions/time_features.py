"""Deterministic time features: intercept, linear trend, weekly dummies and annual Fourier terms.

All are pure functions of the date and a fixed origin (the first history day), so they are
computed inline on every row instead of being joined from a table: there is no shuffle, and any
date works, including dates before the origin or past the horizon.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.calendar import days_in_year

TIME_FEATURES = ["const", "trend", "s_2", "s_3", "s_4", "s_5", "s_6", "s_7",
                 "sin_1", "cos_1", "sin_2", "cos_2"]
"""Names of the twelve time features, in model order."""


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_since(date, origin) -> Column:
    """Whole days from ``origin`` (a date string, ``datetime.date`` or Column) to ``date``."""
    o = F.lit(origin).cast("date") if not isinstance(origin, Column) else origin
    return F.datediff(_col(date), o)


def time_feature_columns(date, origin, fourier: bool = True) -> list[Column]:
    """The twelve time features for ``date`` with day counter ``t`` measured from ``origin``.

    const = 1; trend = t + 1; s_j = 1 when t mod 7 = j - 1 (j = 2..7, non-negative mod);
    r = (day_of_year - 1) / days in that year; sin_k, cos_k = sin, cos of 2 pi k r (k = 1, 2).
    """
    d = _col(date)
    t = days_since(d, origin)
    phase = F.pmod(t, F.lit(7))
    cols = [F.lit(1.0).alias("const"), (t + 1).cast("double").alias("trend")]
    cols += [(phase == j - 1).cast("double").alias(f"s_{j}") for j in range(2, 8)]
    if fourier:
        r = (F.dayofyear(d) - 1).cast("double") / days_in_year(d).cast("double")
        for k in (1, 2):
            angle = F.lit(2.0 * math.pi * k) * r
            cols += [F.sin(angle).alias(f"sin_{k}"), F.cos(angle).alias(f"cos_{k}")]
    return cols
