"""Linear forecasts per series, levels for new series, permuted inputs and the forecast monitor on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
import threading

import pytest
from pyspark.sql import functions as F

from panelcast.functions.time_features import TIME_FEATURES, time_feature_columns
from panelcast.models.forecast import TreeSettings
from panelcast.models.network import NetworkRegressor
from panelcast.plans import forecast
from panelcast.plans.forecast import error_ranges, similar_series_levels, with_permuted_inputs
from panelcast.plans.linear import fit_series_lines, seasonality_fit

START = dt.date(2015, 1, 1)


def test_lines_recover_their_weights(spark):
    days = spark.range(800).select(F.date_add(F.lit(START), F.col("id").cast("int")).alias("date"), "id")
    features = days.select("date", "id", *time_feature_columns("date", START))
    weights = [50.0, 0.1, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, -8.0, 2.0, 1.0]
    value = sum((F.lit(w) * F.col(c) for w, c in zip(weights[1:], TIME_FEATURES[1:])), F.lit(weights[0]))

    def series(store, factor, condition):
        return features.where(condition).select(F.lit("A").alias("country"), F.lit(store).alias("store"),
                                                F.lit("p").alias("product"), "date", (value * factor).alias("num_sold"))

    history = (series("plain", 1.0, "true").union(series("double", 2.0, "true")).union(series("short", 1.0, "id < 364"))
               .union(series("no weekend", 1.0, "weekday(date) < 5")).union(series("unknown", None, "true")))
    found = {r["store"]: r["weights"] for r in fit_series_lines(history).collect()}
    assert set(found) == {"plain", "double"}
    assert found["plain"] == pytest.approx(weights, abs=1e-8)
    assert found["double"] == pytest.approx([2 * w for w in weights], abs=1e-8)


def test_new_series_take_the_nearest_level(spark):
    history = spark.createDataFrame(
        [("A", "s1", "p", 10.0), ("A", "s1", "p", 20.0), ("A", "s2", "p", 60.0), ("B", "s3", "q", 2.0), ("A", "s4", "p", None)],
        "country string, store string, product string, num_sold double")
    horizon = spark.createDataFrame([("A", "s1", "p"), ("A", "s4", "p"), ("A", "s4", "p"), ("C", "s5", "q"), ("C", "s5", "r")],
                                    "country string, store string, product string")
    rows = {tuple(r[:3]): tuple(r[3:]) for r in similar_series_levels(history, horizon).collect()}
    assert rows == {("A", "s4", "p"): ("country_product", 30.0), ("C", "s5", "q"): ("product", 2.0), ("C", "s5", "r"): ("all", 23.0)}
    nothing = similar_series_levels(history.where("num_sold > 100"), horizon)
    assert {r["target_mean_enc"] for r in nothing.collect()} == {None}


def test_permuted_inputs_use_every_value_once(spark):
    rows = spark.range(50).select("id", (F.col("id") * 2).alias("a"), (F.col("id") * 3).alias("b"))
    out = with_permuted_inputs(rows, ["a", "b"]).collect()
    assert len(out) == 100
    for name, factor, other, other_factor in [("a", 2, "b", 3), ("b", 3, "a", 2)]:
        copies = [r for r in out if r["feature"] == name]
        assert sorted(r[name] for r in copies) == [factor * i for i in range(50)]
        assert all(r[name] != factor * r["id"] and r[other] == other_factor * r["id"] for r in copies)


def test_series_that_differ_only_in_scale_share_their_shape(spark):
    days = spark.range(1000).select(F.date_add(F.lit(START), F.col("id").cast("int")).alias("date"), "id")
    wave = 10 + 3 * F.sin(F.col("id") * 2 * math.pi / 365.25)
    noise = (F.col("id") * 7919 % 13) / 13.0

    def series(store, value, condition="true"):
        return days.where(condition).select(F.lit("A").alias("country"), F.lit(store).alias("store"), F.lit("p").alias("product"),
                                            "date", value.cast("double").alias("num_sold"))

    history = series("plain", wave + noise)
    for other in [series("large", 50 * (wave + noise)), series("weekdays", wave + noise, "weekday(date) < 5"),
                  series("opposite", 20 - wave), series("flat", F.lit(4)), series("short", wave, "id < 364"),
                  series("zero", F.lit(0)), series("unknown", F.lit(None))]:
        history = history.union(other)
    found = {r["store"]: (r["n_labels"], r["r2_shared"], r["r2_own"]) for r in seasonality_fit(history).collect()}
    assert set(found) == {"plain", "large", "weekdays", "opposite", "flat", "short", "zero"}
    assert all(found[store][1:] == (None, None) for store in ("flat", "short", "zero")) and found["short"][0] == 364
    assert found["large"] == pytest.approx(found["plain"])
    assert found["plain"][1] > 0.5 and found["opposite"][1] < 0 < 0.95 < found["opposite"][2]
    assert all(own >= shared - 1e-9 for _, shared, own in found.values() if own is not None)
    assert seasonality_fit(history.where("store = 'unknown'")).count() == 0


def test_error_ranges_need_enough_errors(spark):
    rows = spark.range(41).select(F.lit("A").alias("country"), F.explode(F.array(F.lit("many"), F.lit("few"))).alias("store"),
                                  F.lit("p").alias("product"), (F.col("id") - 10).cast("double").alias("error"))
    found = error_ranges(rows.where("store = 'many' OR error < 9")).collect()
    assert [(r["store"], r["lo"], r["hi"]) for r in found] == [("many", -8.0, 28.0)]


def test_ranges_need_no_other_table_than_the_predictions(spark, tmp_path, monkeypatch):
    key = ["'A' AS country", "'s' AS store", "'p' AS product"]
    (spark.range(40).selectExpr("id", *key, "10.0D AS target_mean_enc", "10.0D AS tree_pred", "10.0D AS network_pred", "id / 2 AS num_sold")
     .write.parquet(str(tmp_path / "predictions")))
    monkeypatch.setattr(forecast, "fitted_holdout", lambda *_: (str(tmp_path), 0, 40))
    monkeypatch.setattr(forecast, "horizon_forecast", lambda *_: spark.range(1).selectExpr("id", *key, "20.0D AS num_sold"))
    found, = forecast.forecast_intervals(spark, str(tmp_path / "no tables")).collect()
    assert tuple(found) == (0, 20.0, pytest.approx(10.975), pytest.approx(28.525))


def test_years_are_refitted_at_the_same_time(spark, sf001, tmp_path, monkeypatch):
    class Fixed:
        def forecast(self, rows):
            return rows.withColumn("num_sold", F.lit(1.0))

    together = threading.Barrier(2, timeout=60)

    def fit(*_, **__):
        together.wait()
        return Fixed()

    spark.read.parquet(f"{sf001}/sales_horizon.parquet").select("id", F.lit(1.0).alias("num_sold")).write.parquet(str(tmp_path / "forecast"))
    monkeypatch.setattr(forecast, "fitted_forecast_model", lambda *_: (Fixed(), str(tmp_path)))
    monkeypatch.setattr(forecast, "fit_forecast_model", fit)
    rows = forecast.yearly_refit_backtest(spark, sf001).collect()
    assert [r["year"] for r in rows] == [2017, 2018, 2019]
    assert rows[0]["n_train"] < rows[1]["n_train"] < rows[2]["n_train"] and all(r["mape_once"] == r["mape_refitted"] for r in rows)


def test_saved_forecast_keeps_both_halves_and_derives_the_blend(spark, sf001):
    model, folder = forecast.fitted_forecast_model(spark, sf001, TreeSettings(n_estimators=2), NetworkRegressor(max_epochs=1))
    assert "num_sold" not in spark.read.parquet(f"{folder}/forecast").columns
    written = {r["id"]: r["num_sold"] for r in spark.read.schema("id bigint, num_sold double").option("header", True).csv(f"{folder}/forecast_csv").collect()}
    rows = forecast.saved_forecast(model, spark, folder).collect()
    assert len(rows) == len(written) == spark.read.parquet(f"{sf001}/sales_horizon.parquet").count()
    for r in rows:
        halves = r["tree_pred"], r["network_pred"]
        assert r["num_sold"] == written[r["id"]] == (None if None in halves else max(0.0, 0.8 * halves[0] + 0.2 * halves[1]))
