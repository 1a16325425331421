"""The blended forecast model: boosted trees and a network over 18 standardised inputs.

One global model serves every series; the target encoding tells series apart. A fitted model is a
folder holding the time origin, the target encoding and holiday days (Parquet), the time-feature
table, the input standardisation, the trees and the network weights. Scoring uses
only DataFrame operations and stream-static joins, so the same model scores a batch table or a
stream, and a model loaded in a new job scores exactly as the job that fitted it.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.calendar import clip_nonnegative
from panelcast.models.cell_trees import CellTrees, fit_cell_trees
from panelcast.models.network import NetworkModel, NetworkRegressor
from panelcast.models.scaling import StandardScale
from panelcast.operators.holidays import add_holiday_flag
from panelcast.operators.sizing import broadcast_if_small
from panelcast.operators.stats import ENCODING_COLUMN, apply_target_encoding, fit_target_encoding
from panelcast.plans.context import Panel
from panelcast.plans.features import FORECAST_INPUTS
from panelcast.functions.calendar import calendar_columns
from panelcast.functions.time_features import time_feature_columns


@dataclass
class TreeSettings:
    """Boosted-tree settings in the usual gradient-boosting vocabulary."""

    n_estimators: int = 1100
    learning_rate: float = 0.08
    max_depth: int = 6
    min_child_weight: int = 1
    gamma: float = 0.0


@dataclass
class ForecastModel:
    """A fitted blend. ``tree_weight`` and ``network_weight`` are saved with it."""

    origin: dt.date
    encoding: DataFrame
    holidays: DataFrame
    scale: StandardScale
    trees: CellTrees
    network: NetworkModel
    tree_weight: float = 0.8
    network_weight: float = 0.2

    # ------------------------------------------------------------ scoring

    def inputs(self, rows: DataFrame) -> DataFrame:
        """The 18 unscaled model inputs for rows with ``date`` and the series keys."""
        flagged = add_holiday_flag(rows, self.holidays)
        enc = apply_target_encoding(flagged, self.encoding)
        return enc.select("*", *calendar_columns("date"), *time_feature_columns("date", self.origin))

    def predict_inputs(self, inputs: DataFrame) -> DataFrame:
        """Add ``tree_pred``, ``network_pred`` and the blended, floored ``num_sold`` to a table of inputs."""
        scaled_names = [f"_x{i}" for i in range(len(FORECAST_INPUTS))]
        scaled = inputs.select("*", *[c.alias(n) for c, n in zip(self.scale.columns(), scaled_names)])
        with_trees = scaled.withColumn("tree_pred", self.trees.predict_column())
        net = NetworkModel(scaled_names, self.network.hidden, self.network.activation, self.network.weights,
                           self.network.y_mean, self.network.y_scale)
        out = with_trees.withColumn("network_pred", net.predict_column()).drop(*scaled_names)
        return out.withColumn("num_sold", self.blended())

    def blended(self) -> Column:
        """The forecast that follows from ``tree_pred`` and ``network_pred``, floored at 0."""
        return clip_nonnegative(self.tree_weight * F.col("tree_pred") + self.network_weight * F.col("network_pred"))

    def forecast(self, rows: DataFrame) -> DataFrame:
        """Inputs and predictions for rows with ``date`` and the series keys."""
        return self.predict_inputs(self.inputs(rows))

    # ------------------------------------------------------------ persistence

    def save(self, path: str) -> None:
        """Write every part under ``path`` (a new folder)."""
        spark = self.encoding.sparkSession
        meta = {"origin": self.origin.isoformat(), "scale": self.scale.to_dict(),
                "tree_weight": self.tree_weight, "network_weight": self.network_weight,
                "inputs": FORECAST_INPUTS}
        parts = (json.dumps(meta), self.network.to_json(), bytearray(self.trees.to_bytes()))
        spark.createDataFrame([parts], "meta string, network string, trees binary") \
            .coalesce(1).write.mode("errorifexists").parquet(f"{path}/meta")
        self.encoding.write.mode("errorifexists").parquet(f"{path}/target_encoding")
        self.holidays.select("country", "date").write.mode("errorifexists").parquet(f"{path}/holiday_days")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForecastModel":
        """Load a saved model; its tables are read once and reused by every scoring call."""
        row = spark.read.parquet(f"{path}/meta").first()
        meta = json.loads(row["meta"])
        holidays = broadcast_if_small(spark.read.parquet(f"{path}/holiday_days").withColumn("is_holiday", F.lit(1)))
        return cls(dt.date.fromisoformat(meta["origin"]), spark.read.parquet(f"{path}/target_encoding"),
                   holidays, StandardScale.from_dict(meta["scale"]), CellTrees.from_bytes(bytes(row["trees"])),
                   NetworkModel.from_json(row["network"]), meta["tree_weight"], meta["network_weight"])


OWN_INPUTS = ["is_holiday", ENCODING_COLUMN]
"""Inputs that depend on the series too; all others follow from the date."""


def fit_forecast_model(panel: Panel, trees: TreeSettings | None = None, network: NetworkRegressor | None = None,
                       tree_weight: float = 0.8, network_weight: float = 0.2,
                       history: DataFrame | None = None) -> ForecastModel:
    """Fit the blend on clean history (or on ``history``, a subset of it, e.g. training rows).

    The encoding is fitted on known labels; then missing labels train as 0. Missing inputs become 0
    and inputs are standardised with the training rows' mean and population deviation.
    """
    trees = trees or TreeSettings()
    network = network or NetworkRegressor()
    hist = panel.history if history is None else history
    encoding = fit_target_encoding(hist).persist()
    model = ForecastModel(panel.origin, encoding, panel.holiday_days(), StandardScale(FORECAST_INPUTS, [], []),
                          None, None, tree_weight, network_weight)
    # Inputs follow from a row's date and series by narrow steps, so they are derived anew wherever they are read:
    # keeping all of them would take many times the room of the history.
    rows = model.inputs(hist).select("id", "date", *FORECAST_INPUTS, F.coalesce(F.col("num_sold"), F.lit(0.0)).alias("label"))
    model.scale = StandardScale.fit(rows, FORECAST_INPUTS)
    scaled = rows.select("id", "label", F.coalesce(F.unix_date("date"), F.lit(-1)).alias("_day"), *model.scale.columns())
    by_day = [c for c in FORECAST_INPUTS if c not in OWN_INPUTS]
    # The two halves are independent, so they are fitted at the same time from two driver threads.
    with ThreadPoolExecutor(max_workers=2) as pool:
        tree_job = pool.submit(fit_cell_trees, rows, by_day, OWN_INPUTS, "label", trees.n_estimators, trees.learning_rate,
                               trees.max_depth, trees.min_child_weight, trees.gamma)
        network_job = pool.submit(network.fit, scaled, FORECAST_INPUTS, "label", "id", "_day", tuple(by_day))
        model.trees, model.network = tree_job.result(), network_job.result()
    return model
