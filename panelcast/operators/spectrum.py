"""Detrended power spectra of dense series, seasonal bands and dominant cycles.

The spectrum needs a whole series in order, so it runs per series with ``applyInPandas`` and
NumPy's real FFT (O(N log N) per series). Input series must be dense (one row per day, no NULL),
which bounds a group by the calendar span; :func:`panelcast.operators.panel.densify` makes them so.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast import KEYS

DAYS_PER_YEAR = 365
"""Sampling rate of a daily series, in samples per year (365 days)."""

SEASONAL_BANDS = [
    ("Annual (1)", 1), ("Semiannual (2)", 2), ("Quarterly (4)", 4), ("Bimonthly (6)", 6),
    ("Monthly (12)", 12), ("Biweekly (26)", 26), ("Weekly (52)", 52), ("Semiweekly (104)", 104),
]
"""Named cycles per year at which seasonal power is reported: (label, cycles per year)."""


def periodogram_of(values: np.ndarray, detrend: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """One-sided power spectrum of a series: bins k = 0..N//2 and power c |X_k|^2 / N^2.

    With ``detrend`` the least-squares line is removed first. c is 1 at k = 0 and at k = N/2 and 2
    elsewhere, so the powers sum to the population variance of the residuals.
    """
    y = np.asarray(values, dtype=float)
    n = y.size
    t = np.arange(n, dtype=float)
    if detrend and n > 1:
        slope, intercept = np.polyfit(t, y, 1)
        y = y - (intercept + slope * t)
    spectrum = np.abs(np.fft.rfft(y)) ** 2 / float(n * n)
    k = np.arange(spectrum.size)
    weight = np.full(spectrum.size, 2.0)
    weight[0] = 1.0
    if n % 2 == 0:
        weight[-1] = 1.0
    return k, weight * spectrum


def periodogram(dense: DataFrame, keys: list[str] = KEYS, label: str = "num_sold") -> DataFrame:
    """Per series rows (k, frequency in cycles per year, power, n_days) of the detrended spectrum.

    ``n_days`` is the series length N; reports that need only the spectrum drop it.
    """
    schema = T.StructType([*[T.StructField(k, T.StringType()) for k in keys],
                           T.StructField("k", T.IntegerType()), T.StructField("frequency", T.DoubleType()),
                           T.StructField("power", T.DoubleType()), T.StructField("n_days", T.LongType())])

    def one_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        n = len(pdf)
        if pdf[label].isna().any():
            raise ValueError("periodogram needs a dense series without missing labels")
        k, power = periodogram_of(pdf[label].to_numpy())
        out = pd.DataFrame({key: pdf[key].iloc[0] for key in keys}, index=range(k.size))
        out["k"] = k.astype("int32")
        out["frequency"] = DAYS_PER_YEAR * k / float(n)
        out["power"] = power
        out["n_days"] = n
        return out

    return dense.select(*keys, "date", label).groupBy(*keys).applyInPandas(one_series, schema)


def seasonality_bands(spectrum: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Power at each named band: the bin whose frequency is nearest (ties: smaller k).

    ``spectrum`` is :func:`periodogram` output. The nearest bin follows in integer arithmetic from N (bin k is
    at 365 k / N cycles per year, and the last one is N // 2), so each bin tells by itself which bands it serves
    and the spectrum is read once.
    """
    last = F.floor(F.col("n_days") / 2)

    def nearest(cycles: int) -> Column:
        scaled = cycles * F.col("n_days")
        below = F.least(F.floor(scaled / DAYS_PER_YEAR), last)
        above = F.least(below + 1, last)
        return F.when(F.abs(DAYS_PER_YEAR * above - scaled) < F.abs(DAYS_PER_YEAR * below - scaled), above).otherwise(below)

    served = F.array_compact(F.array(*[
        F.when(F.col("k") == nearest(c), F.struct(F.lit(label).alias("band"), F.lit(c).alias("cycles_per_year")))
        for label, c in SEASONAL_BANDS]))
    return (spectrum.select(*keys, "k", "frequency", "power", F.explode(served).alias("_b"))
            .select(*keys, "_b.band", "_b.cycles_per_year", "k", "frequency", "power"))


def dominant_cycles(spectrum: DataFrame, keys: list[str] = KEYS, top: int = 3) -> DataFrame:
    """The ``top`` strongest bins with k >= 1 per series (ties: smaller k), with their period N / k in days.

    The window holds one series' bins (at most half its days), never the panel.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("power").desc(), F.col("k").asc())
    ranked = spectrum.where(F.col("k") >= 1).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "k", "frequency",
                         (F.col("n_days") / F.col("k")).alias("period_days"), "power")
