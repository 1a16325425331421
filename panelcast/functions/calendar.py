"""Calendar columns derived from a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names in sorted (code point) order; a name's position is its code. This is the coding a
# sorted label encoder learns from a full week: Friday 0, Monday 1, Saturday 2, Sunday 3,
# Thursday 4, Tuesday 5, Wednesday 6.
WEEKDAY_NAMES_SORTED = ["Friday", "Monday", "Saturday", "Sunday", "Thursday", "Tuesday", "Wednesday"]

# Weekday names Monday first, for reports ordered like a calendar week.
WEEKDAY_NAMES_MONDAY_FIRST = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_name(date) -> Column:
    """Full English weekday name, e.g. ``Friday``."""
    return F.date_format(_col(date), "EEEE")


def weekday_code(date) -> Column:
    """Sorted-name code of the weekday (Friday 0 ... Wednesday 6), as an integer."""
    mapping = F.create_map(*[x for i, name in enumerate(WEEKDAY_NAMES_SORTED) for x in (F.lit(name), F.lit(i))])
    return mapping[day_name(date)].cast("int")


def iso_weekday(date) -> Column:
    """ISO weekday number: 1 = Monday ... 7 = Sunday."""
    return (F.pmod(F.dayofweek(_col(date)) + 5, F.lit(7)) + 1).cast("int")


def is_weekend(date) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.dayofweek(_col(date)).isin(1, 7).cast("int")


def days_in_year(date) -> Column:
    """365 or 366."""
    return F.dayofyear(F.make_date(F.year(_col(date)), F.lit(12), F.lit(31)))


def calendar_columns(date="date") -> list[Column]:
    """The calendar inputs of the forecast model, named as the model expects them."""
    d = _col(date)
    return [
        weekday_code(d).alias("dayofweek_encoded"),
        F.month(d).cast("int").alias("month"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        is_weekend(d).alias("is_weekend"),
    ]


def clip_nonnegative(x) -> Column:
    """Raise negative values to 0; NULL stays NULL (unlike ``greatest``, which would give 0)."""
    c = _col(x)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)
