"""Sketch and spectrum jobs against brute force on the same rows: ranks within the stated error, counts close, powers equal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from panelcast import KEYS
from panelcast.plans import diagnostics
from panelcast.sources.history import load_clean_history


def _rank_ok(values: np.ndarray, guess: float, q: float, accuracy: int) -> bool:
    """``guess`` is an observed value and some rank it occupies is within n / accuracy of q n."""
    n = len(values)
    below, upto = int(np.sum(values < guess)), int(np.sum(values <= guess))
    target, slack = q * n, n / accuracy + 1
    return upto > below and below - slack <= target <= upto + slack


def test_approx_series_median_rank_error(spark, sf01):
    clean = load_clean_history(spark, sf01).where(F.col("num_sold").isNotNull()).toPandas()
    out = diagnostics.approx_series_median(spark, sf01).collect()
    groups = {k: g["num_sold"].to_numpy() for k, g in clean.groupby(KEYS)}
    assert {tuple(r[k] for k in KEYS) for r in out} == set(groups)
    for r in out:
        values = groups[tuple(r[k] for k in KEYS)]
        assert r["n_labels"] == len(values)
        assert _rank_ok(values, r["approx_median"], 0.5, 1000)


def test_approx_weekday_quartiles_rank_error(spark, sf01):
    clean = (load_clean_history(spark, sf01).where(F.col("num_sold").isNotNull())
             .withColumn("day_name", F.date_format("date", "EEEE")).toPandas())
    out = diagnostics.approx_weekday_box_stats(spark, sf01).collect()
    groups = {k: g["num_sold"].to_numpy() for k, g in clean.groupby([*KEYS, "day_name"])}
    assert {tuple(r[k] for k in [*KEYS, "day_name"]) for r in out} == set(groups)
    for r in out:
        values = groups[tuple(r[k] for k in [*KEYS, "day_name"])]
        assert r["n"] == len(values)
        for q, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_ok(values, r[col], q, 10000)


def _direct_spectrum(y: np.ndarray) -> np.ndarray:
    """Detrended one-sided power by closed-form least squares and an explicit O(N^2) DFT."""
    n = y.size
    t = np.arange(n, dtype=float)
    slope = np.sum((t - t.mean()) * (y - y.mean())) / np.sum((t - t.mean()) ** 2)
    resid = y - (y.mean() + slope * (t - t.mean()))
    k = np.arange(n // 2 + 1)
    angle = 2 * np.pi * np.outer(k, t) / n
    power = ((resid * np.cos(angle)).sum(axis=1) ** 2 + (resid * np.sin(angle)).sum(axis=1) ** 2) / (n * n)
    weight = np.where((k == 0) | ((n % 2 == 0) & (k == n // 2)), 1.0, 2.0)
    return weight * power


def test_periodogram_and_dominant_cycles_match_direct_dft(spark, sf001):
    dense = diagnostics.densify_panel(spark, sf001).toPandas()
    spec = diagnostics.periodogram(spark, sf001).toPandas()
    top = diagnostics.dominant_cycles(spark, sf001).toPandas()
    assert set(spec.groupby(KEYS).groups) == set(dense.groupby(KEYS).groups)
    for key, series in dense.groupby(KEYS):
        y = series.sort_values("date")["num_sold"].to_numpy(dtype=float)
        expected = _direct_spectrum(y)
        got = spec.set_index(KEYS).loc[key].sort_values("k")
        assert list(got["k"]) == list(range(expected.size))
        np.testing.assert_allclose(got["power"].to_numpy(), expected, rtol=1e-7, atol=1e-9 * max(y.var(), 1.0))
        order = sorted(range(1, expected.size), key=lambda k: (-round(expected[k], 6), k))[:3]
        mine = top.set_index(KEYS).loc[key].sort_values("rank")
        assert list(mine["k"]) == order
