"""Drop linearly dependent feature columns, left to right.

The Gram matrix X'X of p columns is one distributed aggregate of p (p + 1) / 2 sums; only that
p x p matrix reaches the driver, where the rank test runs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gram_matrix(df: DataFrame, columns: list[str]) -> np.ndarray:
    """X'X of the given columns, computed with one aggregate."""
    sums = [F.sum(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"g_{i}_{j}")
            for i, a in enumerate(columns) for j, b in enumerate(columns) if j >= i]
    row = df.agg(*sums).first()
    p = len(columns)
    g = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            g[i, j] = g[j, i] = row[f"g_{i}_{j}"] or 0.0
    return g


def independent_columns(gram: np.ndarray, tolerance: float = 1e-9) -> list[bool]:
    """For each column in order, whether it raises the rank of the columns kept before it.

    A column is kept when its squared residual after projection on the kept columns is more than
    ``tolerance`` of its squared norm (columns are scaled to unit norm first).
    """
    diag = np.sqrt(np.clip(np.diag(gram), 0.0, None))
    scale = np.where(diag > 0, diag, 1.0)
    g = gram / np.outer(scale, scale)
    kept: list[int] = []
    flags = []
    for c in range(g.shape[0]):
        if diag[c] == 0:
            flags.append(False)
            continue
        if kept:
            gkk = g[np.ix_(kept, kept)]
            gkc = g[kept, c]
            coef = np.linalg.solve(gkk, gkc)
            residual = g[c, c] - gkc @ coef
        else:
            residual = g[c, c]
        keep = residual > tolerance
        flags.append(bool(keep))
        if keep:
            kept.append(c)
    return flags


def drop_collinear(df: DataFrame, columns: list[str]) -> list[str]:
    """Names of the columns kept by the left-to-right rank test."""
    flags = independent_columns(gram_matrix(df, columns))
    return [c for c, keep in zip(columns, flags) if keep]
