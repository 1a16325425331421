"""Standardisation with the training mean and population deviation, after missing inputs become 0."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class StandardScale:
    """Fitted per-input mean and scale; a zero deviation becomes scale 1 (the intercept always needs it)."""

    features: list[str]
    mean: list[float]
    scale: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: list[str]) -> "StandardScale":
        """One aggregate of 2 p sums over the rows; only 2 p numbers reach the driver."""
        filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features]
        aggs = []
        for c, x in zip(features, filled):
            aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
        row = df.agg(*aggs).first()
        mean = [float(row[f"m_{c}"] or 0.0) for c in features]
        scale = [float(row[f"s_{c}"]) if row[f"s_{c}"] else 1.0 for c in features]
        return cls(list(features), mean, scale)

    def columns(self) -> list[Column]:
        """Scaled inputs ``(coalesce(x, 0) - mean) / scale``, named like the inputs."""
        return [((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(m)) / F.lit(s)).alias(c)
                for c, m, s in zip(self.features, self.mean, self.scale)]

    def to_dict(self) -> dict:
        return {"features": self.features, "mean": self.mean, "scale": self.scale}

    @classmethod
    def from_dict(cls, d: dict) -> "StandardScale":
        return cls(list(d["features"]), [float(x) for x in d["mean"]], [float(x) for x in d["scale"]])
