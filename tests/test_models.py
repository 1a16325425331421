"""Model pieces: network gradients, standardisation, and a saved model that scores like the fitted one."""

from __future__ import annotations

import os
import tempfile
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.models.cell_trees import CellGrid, CellTrees, cell_grid, grow_trees
from panelcast.models.forecast import ForecastModel, TreeSettings, fit_forecast_model
from panelcast.models.network import (NetworkRegressor, PackedRows, _epoch_fn, _Stack, fit_networks, forward, init_weights, loss_and_grads,
                                      predict_rows)
from panelcast.models.scaling import StandardScale
from panelcast.plans.context import Panel


@pytest.mark.parametrize("activation", ["tanh", "relu"])
def test_network_gradient_matches_finite_differences(activation):
    rng = np.random.default_rng(3)
    weights = init_weights([4, 5, 3, 1], activation, seed=1)
    x, y = rng.normal(size=(20, 4)), rng.normal(size=20)
    _, grads = loss_and_grads(weights, x, y, activation, alpha=0.01)
    eps = 1e-6
    for i, w in enumerate(weights):
        for idx in list(np.ndindex(w.shape))[:6]:
            plus = [a.copy() for a in weights]
            minus = [a.copy() for a in weights]
            plus[i][idx] += eps
            minus[i][idx] -= eps
            numeric = (loss_and_grads(plus, x, y, activation, 0.01)[0]
                       - loss_and_grads(minus, x, y, activation, 0.01)[0]) / (2 * eps)
            assert grads[i][idx] == pytest.approx(numeric, rel=1e-4, abs=1e-7)


def test_standard_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, None)], "a double, b double")
    scale = StandardScale.fit(df, ["a", "b"])
    rows = df.select(*scale.columns()).collect()
    assert [r["a"] for r in rows] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert scale.scale[1] == pytest.approx(5.0 * np.sqrt(2) / 3)


@pytest.fixture(scope="module")
def small_model(spark, sf001):
    panel = Panel.load(spark, sf001)
    model = fit_forecast_model(panel, TreeSettings(n_estimators=5), NetworkRegressor(max_epochs=5))
    path = os.path.join(tempfile.mkdtemp(prefix="model-"), "model")
    model.save(path)
    return panel, model, path


def test_reloaded_model_scores_the_same(spark, small_model):
    panel, model, path = small_model
    fitted = {r["id"]: r["num_sold"] for r in model.forecast(panel.horizon).select("id", "num_sold").collect()}
    loaded = ForecastModel.load(spark, path)
    again = {r["id"]: r["num_sold"] for r in loaded.forecast(panel.horizon).select("id", "num_sold").collect()}
    assert fitted == again
    assert all(v is None or v >= 0 for v in fitted.values())


def test_network_rerun_is_repeatable(spark, sf001):
    panel = Panel.load(spark, sf001)
    rows = panel.history.select("id", F.dayofyear("date").cast("double").alias("x"),
                                F.coalesce("num_sold", F.lit(0.0)).alias("y"))
    a = NetworkRegressor(hidden=(4,), max_epochs=3).fit(rows, ["x"], "y", key="id")
    b = NetworkRegressor(hidden=(4,), max_epochs=3).fit(rows, ["x"], "y", key="id")
    assert all(np.array_equal(u, v) for u, v in zip(a.weights, b.weights))


def test_executor_merge_equals_driver_merge(spark, sf001):
    panel = Panel.load(spark, sf001)
    rows = panel.history.select("id", F.dayofyear("date").cast("double").alias("x"),
                                F.coalesce("num_sold", F.lit(0.0)).alias("y"))
    on_driver = NetworkRegressor(hidden=(4,), max_epochs=3, partitions=3).fit(rows, ["x"], "y", key="id")
    on_executors = NetworkRegressor(hidden=(4,), max_epochs=3, partitions=3,
                                    driver_merge_partitions=0).fit(rows, ["x"], "y", key="id")
    assert all(np.array_equal(u, v) for u, v in zip(on_driver.weights, on_executors.weights))
    assert on_driver.history == on_executors.history


def test_networks_trained_together_equal_networks_trained_alone(spark, sf001):
    rows = Panel.load(spark, sf001).history.select("id", (F.dayofyear("date") / 365.0).alias("x"),
                                                   F.coalesce("num_sold", F.lit(0.0)).alias("y"))
    settings = [NetworkRegressor(hidden=(4, 3), max_epochs=6, patience=2, alpha=alpha, learning_rate=rate)
                for alpha, rate in [(0.01, 0.001), (1.0, 0.5), (0.1, 0.01)]]
    settings.insert(1, NetworkRegressor(hidden=(5,), activation="relu", max_epochs=4))
    together = fit_networks(settings, settings[0].pack(rows, ["x"], "y", key="id"))
    for setting, model in zip(settings, together):
        alone = setting.fit(rows, ["x"], "y", key="id")
        assert len(alone.history) == len(model.history)
        assert all(np.allclose(u, v) for u, v in zip(alone.weights, model.weights))


def boosted_by_rows(codes, label, n_trees, learning_rate, max_depth, min_child_weight, penalty=1.0):
    """Predictions of boosted trees that try every split of every node on the rows themselves."""
    predicted = np.full(len(label), label.mean())

    def grow(rows, depth):
        residual, found = label[rows] - predicted[rows], (0.0, None)
        for i in range(codes.shape[1]) if depth else ():
            for bound in np.unique(codes[rows, i])[:-1]:
                left = codes[rows, i] <= bound
                if min(left.sum(), (~left).sum()) >= min_child_weight:
                    parts = [residual[left], residual[~left], residual]
                    low, high, both = (part.sum() ** 2 / (len(part) + penalty) for part in parts)
                    if low + high - both > found[0] + 1e-9:
                        found = (low + high - both, (i, bound))
        if found[1] is None:
            step[rows] = learning_rate * residual.sum() / (len(rows) + penalty)
        else:
            left = codes[rows, found[1][0]] <= found[1][1]
            grow(rows[left], depth - 1)
            grow(rows[~left], depth - 1)

    for _ in range(n_trees):
        step = np.zeros(len(label))
        grow(np.arange(len(label)), max_depth)
        predicted = predicted + step
    return predicted


def small_grid(samples=1):
    """Rows of a made-up panel, and the same rows as a grid of cells."""
    rng = np.random.default_rng(4)
    day, flag, level = rng.integers(0, 40, 3000), rng.integers(0, 2, 3000), rng.integers(0, 6, 3000)
    label = day % 7 + 3.0 * level * flag + rng.integers(0, 3, 3000) + 0.01 * day
    kinds, row = np.unique(np.c_[day, flag], axis=0, return_inverse=True)
    count, total = np.zeros((2, samples, 6, len(kinds)))
    where = (np.arange(3000) % samples, level, row.ravel())
    np.add.at(count, where, 1)
    np.add.at(total, where, label)
    row_codes = np.c_[kinds[:, 0], kinds[:, 0] % 7, kinds[:, 0] // 10, kinds[:, 1]]
    edges = [np.arange(40.0), np.arange(7.0), np.arange(4.0), np.arange(2.0), np.arange(6.0)]
    return np.c_[row_codes[row.ravel()], level], label, CellGrid(list("abcde"), edges, row_codes, count, total)


def test_trees_on_a_grid_equal_trees_on_rows():
    codes, label, grid = small_grid()
    model = grow_trees(grid, n_trees=12, learning_rate=0.3, max_depth=4, min_child_weight=5)
    predicted = model.predict(codes.astype(float))
    assert np.allclose(predicted, boosted_by_rows(codes, label, 12, 0.3, 4, 5))
    assert np.array_equal(predicted, CellTrees.from_bytes(model.to_bytes()).predict(codes.astype(float)))
    assert np.mean((predicted - label) ** 2) < 0.1 * np.var(label)


def test_trees_on_drawn_rows_and_inputs_still_learn():
    codes, label, grid = small_grid(samples=10)
    drawn = [grow_trees(CellGrid.from_bytes(grid.to_bytes()), 60, 0.3, 4, subsample=0.7, colsample=0.6, seed=s)
             .predict(codes.astype(float)) for s in (1, 1, 2)]
    assert np.array_equal(drawn[0], drawn[1]) and not np.array_equal(drawn[0], drawn[2])
    assert all(np.mean((p - label) ** 2) < 0.1 * np.var(label) for p in drawn)


def test_network_value_does_not_depend_on_the_batch():
    rng = np.random.default_rng(5)
    weights, x = init_weights([18, 32, 16, 8, 1], "tanh", seed=2), rng.normal(size=(50, 18))
    together = predict_rows(weights, x, "tanh")
    assert np.allclose(together, forward(weights, x, "tanh"))
    assert all(predict_rows(weights, x[i:i + 1], "tanh")[0] == together[i] for i in range(50))


def test_blend_fits_and_forecasts_on_dirty_tables(spark, odd):
    panel = Panel.load(spark, odd)
    model = fit_forecast_model(panel, TreeSettings(n_estimators=5), NetworkRegressor(max_epochs=5))
    forecast = model.forecast(panel.horizon).select("id", "num_sold")
    ids = [r["id"] for r in forecast.collect()]
    assert len(ids) == len(set(ids)) == panel.horizon.select("id").distinct().count()
    assert forecast.where(F.col("num_sold") < 0).count() == 0


def test_inputs_shared_by_a_day_are_packed_once(spark):
    rows = spark.range(600).selectExpr("id", "id % 20 as day", "cast(id % 20 as double) as x", "cast(id % 7 as double) as z",
                                       "cast(id % 20 + id % 7 as double) as y")
    network = NetworkRegressor(hidden=(4,), max_epochs=3)
    packed = network.pack(rows, ["x", "z"], "y", "id", "day", ("x",))
    assert packed.group_values[:, 0].tolist() == list(range(20))
    assert sum(len(r["x"]) for r in packed.data.collect()) == 600 * 8  # one input for each row, not two
    plain, shared = network.fit(rows, ["x", "z"], "y", "id"), network.fit(rows, ["x", "z"], "y", "id", "day", ("x",))
    assert all((a == b).all() for a, b in zip(plain.weights, shared.weights))


def test_training_rows_are_shuffled_as_compressed_columns(spark):
    n, parts = 60_000, 4
    rows = spark.range(n, numPartitions=3).selectExpr("id * 7 as id", "cast(id % 300 as double) / 7 as x", "cast(id % 90 as double) as y")
    packed = NetworkRegressor(partitions=parts).pack(rows, ["x"], "y", "id").data
    plan = packed._jdf.queryExecution().executedPlan().toString()
    shuffled = [line for line in plan.splitlines() if "Exchange " in line]
    assert shuffled and all("_y" not in line for line in shuffled), plan
    place = F.pmod(F.hash(F.xxhash64("id", F.lit(1))), F.lit(parts))
    expected = {r["part"]: [y for _, y in r["ys"]] for r in
                rows.groupBy(place.alias("part")).agg(F.sort_array(F.collect_list(F.struct("id", "y"))).alias("ys")).collect()}
    found = {}
    for r in packed.select(F.spark_partition_id().alias("part"), "y").collect():
        found.setdefault(r["part"], []).extend(np.frombuffer(r["y"]))
    assert found == expected  # whole, in the order of their keys, and each in its own partition


def test_an_epoch_holds_its_rows_once():
    n, shared = 100_000, [f"d{i}" for i in range(16)]
    draw = np.random.default_rng(0)
    packed = pd.DataFrame([{"n": n, "place": draw.integers(0, 50, n).astype(np.int32).tobytes(), "x": draw.normal(size=(n, 2)).tobytes(),
                            "y": draw.normal(size=n).tobytes(), "val": (draw.random(n) < 0.5).tobytes()} for _ in range(2)])
    settings = NetworkRegressor(batch_size=5000)
    weights = [w[None] for w in init_weights([18, *settings.hidden, 1], "tanh", 0)]
    rows = PackedRows(None, [*shared, "a", "b"], 1, 0.0, 1.0, shared, draw.normal(size=(50, 16)))
    run = _epoch_fn([_Stack(settings, [0], [weights, *([np.zeros_like(w) for w in weights] for _ in range(2))])], [settings], 0, rows, 0)
    tracemalloc.start()
    list(run([packed]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * n * 18 * 8 * 1.5, peak


def test_an_epoch_does_not_hold_the_inputs_of_all_rows():
    n, chunks, shared = 100_000, 10, [f"d{i}" for i in range(16)]
    draw = np.random.default_rng(0)
    packed = pd.DataFrame([{"n": n, "place": draw.integers(0, 50, n).astype(np.int32).tobytes(), "x": draw.normal(size=(n, 2)).tobytes(),
                            "y": draw.normal(size=n).tobytes(), "val": (draw.random(n) < 0.1).tobytes()} for _ in range(chunks)])
    settings = NetworkRegressor(hidden=(4,), batch_size=5000)
    weights = [w[None] for w in init_weights([18, *settings.hidden, 1], "tanh", 0)]
    rows = PackedRows(None, [*shared, "a", "b"], 1, 0.0, 1.0, shared, draw.normal(size=(50, 16)))
    run = _epoch_fn([_Stack(settings, [0], [weights, *([np.zeros_like(w) for w in weights] for _ in range(2))])], [settings], 0, rows, 0)
    tracemalloc.start()
    list(run([packed]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < chunks * n * 18 * 4, peak  # less than all inputs take in single precision


def test_bins_of_own_inputs_are_searched(spark):
    rows = spark.range(600).select("id", F.lit("2010-01-01").cast("date").alias("date"), F.lit(1.0).alias("day"),
                                   (F.col("id") % 2).alias("flag"), F.when(F.col("id") > 0, F.col("id") % 300).alias("level"),
                                   F.lit(1.0).alias("label"))
    grid = cell_grid(rows, ["day"], ["flag", "level"], "label", max_bins=16)
    assert "lambda" not in grid._jdf.queryExecution().optimizedPlan().toString()  # no look at every bound for every row
    found = CellGrid.from_bytes(grid.first()["grid"])
    level = np.arange(600) % 300
    expected = np.zeros((len(found.edges[-1]), 2))
    np.add.at(expected, (np.minimum(np.searchsorted(found.edges[-1], level), len(found.edges[-1]) - 1), level % 2), 1)
    assert np.array_equal(found.count[0], expected)
