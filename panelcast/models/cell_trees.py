"""Boosted regression trees for a panel, fitted on sums instead of rows.

All inputs of a panel row follow from its date, apart from a few that also depend on the series. Once
these few are binned, rows with the same date and bins have the same inputs, and under squared loss a
tree only needs their number and the sum of their labels. One distributed aggregation therefore holds
all that boosting needs. Its size is bounded by days x holiday flag x encoding bins (about 1.3 million
cells for seven years), however many rows there are, so the trees are grown in a single task.

The cells form a grid: its rows are the pairs of day and holiday flag that occur, its columns the bins of
the series' own level. Every node of a tree is a set of rows crossed with a range of columns, so what a
split needs are sums over rows and columns of the grid, not a pass over cells for each node.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BINS = 256


def bin_edges(values: np.ndarray, max_bins: int = MAX_BINS) -> np.ndarray:
    """Upper bounds of the bins: every distinct value, or quantiles where there are more than ``max_bins``."""
    distinct = np.unique(values)
    if len(distinct) > max_bins:
        distinct = np.unique(np.quantile(values, np.arange(1, max_bins + 1) / max_bins, method="higher"))
    return distinct


def bin_codes(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The bin of each value; values above all edges belong to the last bin."""
    return np.minimum(np.searchsorted(edges, values), max(len(edges) - 1, 0)).astype(np.int16)


@dataclass
class CellTrees:
    """Fitted trees: full binary trees with a split (input, last bin to the left) in every inner node."""

    features: list[str]
    edges: list[np.ndarray]
    base: float
    inputs: np.ndarray
    bounds: np.ndarray
    leaves: np.ndarray

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Predictions for rows of input values (missing ones are 0)."""
        codes = np.stack([bin_codes(values[:, i], edges) for i, edges in enumerate(self.edges)], axis=1)
        # Rows of one cell get one prediction, so the trees are walked once for each cell.
        codes, cell = np.unique(codes, axis=0, return_inverse=True)
        rows, out = np.arange(len(codes)), np.full(len(codes), self.base)
        depth = int(np.log2(self.leaves.shape[1]))
        for inputs, bounds, leaves in zip(self.inputs, self.bounds, self.leaves):
            node = np.zeros(len(codes), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (codes[rows, inputs[node]] > bounds[node])
            out += leaves[node - (len(leaves) - 1)]
        return out[cell.ravel()]

    def predict_column(self) -> Column:
        """The prediction as a column over the input columns."""
        model = self

        @F.pandas_udf("double")
        def predict(x: pd.DataFrame) -> pd.Series:
            return pd.Series(model.predict(np.nan_to_num(x.to_numpy(dtype=float))))

        return predict(F.struct(*[F.col(c).cast("double").alias(c) for c in self.features]))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez_compressed(out, features=np.array(self.features), base=self.base, inputs=self.inputs, bounds=self.bounds,
                            leaves=self.leaves, **{f"edges{i}": e for i, e in enumerate(self.edges)})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CellTrees":
        stored = np.load(io.BytesIO(data))
        features = stored["features"].tolist()
        return cls(features, [stored[f"edges{i}"] for i in range(len(features))], float(stored["base"]),
                   stored["inputs"], stored["bounds"], stored["leaves"])


@dataclass
class CellGrid:
    """Number of rows and sum of labels per cell.

    ``count`` and ``total`` are (samples, columns, rows): rows of the panel fall into samples by a hash, so
    that trees can be grown on some of them. ``row_codes`` holds the bins of the inputs of each grid row;
    the last input belongs to the columns.
    """

    features: list[str]
    edges: list[np.ndarray]
    row_codes: np.ndarray
    count: np.ndarray
    total: np.ndarray

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez_compressed(out, features=np.array(self.features), row_codes=self.row_codes, count=self.count, total=self.total,
                            **{f"edges{i}": e for i, e in enumerate(self.edges)})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CellGrid":
        stored = np.load(io.BytesIO(data))
        features = stored["features"].tolist()
        return cls(features, [stored[f"edges{i}"] for i in range(len(features))], stored["row_codes"],
                   stored["count"].astype(float), stored["total"])


JOINT_VALUES = 512
"""Inputs are summed together while they take no more than this many values jointly."""


def joint_inputs(row_codes: np.ndarray) -> list[tuple[list[int], np.ndarray, np.ndarray]]:
    """Inputs in groups that take few values jointly: (inputs, joint value of each row, bins of each joint value).

    Weekday dummies, for example, all follow from the weekday, so seven sums serve them all.
    """
    groups: list[tuple[list[int], np.ndarray, np.ndarray]] = []
    for i in range(row_codes.shape[1]):
        for g, (inside, _, _) in enumerate([*groups, ([], None, None)]):
            values, place = np.unique(row_codes[:, [*inside, i]], axis=0, return_inverse=True)
            if len(values) <= JOINT_VALUES or not inside:
                groups[g:g + 1] = [([*inside, i], place.ravel(), values)]
                break
    return groups


class NodeSums:
    """Sums of cell weights per node, input and bin."""

    def __init__(self, row_codes: np.ndarray, columns: int, max_nodes: int):
        self.rows, self.by_row = row_codes.shape
        self.columns = np.arange(columns)
        self.bins = max(int(row_codes.max(initial=0)) + 1, columns)
        node = np.arange(max_nodes)[:, None]
        self.groups = []
        for inside, place, values in joint_inputs(row_codes):
            slots = node * len(values) + place
            bin_slots = node[:, None] * (len(inside) * self.bins) + np.arange(len(inside)) * self.bins + values
            self.groups.append((inside, len(values), slots.ravel(), bin_slots.ravel()))

    def __call__(self, weights: np.ndarray, running: np.ndarray, members: np.ndarray, held: np.ndarray,
                 low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Node i holds the rows ``members[held[i]]`` (0 or 1 each) in the columns from ``low[i]`` up to ``high[i]``.

        ``running`` are the weights summed over all columns before each one.
        """
        nodes = len(held)
        out = np.zeros((nodes, self.by_row + 1, self.bins))
        per_row = ((running[high] - running[low]) * members[held]).ravel()
        for inside, size, slots, bin_slots in self.groups:
            joint = np.bincount(slots[:nodes * self.rows], per_row, nodes * size)
            wide = nodes * len(inside)
            out[:, inside] = np.bincount(bin_slots[:wide * size], np.repeat(joint, len(inside)), wide * self.bins).reshape(nodes, -1, self.bins)
        within = (self.columns >= low[:, None]) & (self.columns < high[:, None])
        out[:, self.by_row, :len(self.columns)] = (members @ weights.T)[held] * within
        return out


def running_sums(weights: np.ndarray) -> np.ndarray:
    """Sums over all columns before each one, and over all of them."""
    out = np.zeros((len(weights) + 1, weights.shape[1]))
    np.cumsum(weights, axis=0, out=out[1:])
    return out


def boost(row_codes: np.ndarray, count: np.ndarray, total: np.ndarray, n_trees: int, learning_rate: float, max_depth: int,
          min_child_weight: float = 1.0, gamma: float = 0.0, subsample: float = 1.0, colsample: float = 1.0, seed: int = 0,
          penalty: float = 1.0) -> tuple[float, np.ndarray, np.ndarray, np.ndarray]:
    """Grow trees on a grid of cells (see ``CellGrid``).

    Each tree sees a drawn share ``subsample`` of the samples and ``colsample`` of the inputs.
    """
    draw = np.random.default_rng(seed)
    samples, columns, rows = count.shape
    n_inputs = row_codes.shape[1] + 1
    all_count, all_total = count.sum(axis=0), total.sum(axis=0)
    left_out, closed = round((1 - subsample) * samples), round((1 - colsample) * n_inputs)
    node_sums = NodeSums(row_codes, columns, 2 ** max(max_depth - 2, 0))
    bins = node_sums.bins
    base = float(all_total.sum() / all_count.sum())
    predicted = np.full((columns, rows), base)
    inputs = np.zeros((n_trees, 2 ** max_depth - 1), np.int16)
    bounds = np.zeros((n_trees, 2 ** max_depth - 1), np.int16)
    leaves = np.zeros((n_trees, 2 ** max_depth))
    tree_count, tree_total, running_count = all_count, all_total, running_sums(all_count)
    for tree in range(n_trees):
        if left_out:
            absent = draw.choice(samples, left_out, replace=False)
            tree_count, tree_total = all_count - count[absent].sum(axis=0), all_total - total[absent].sum(axis=0)
            running_count = running_sums(tree_count)
        shut = draw.choice(n_inputs, closed, replace=False)
        residual = tree_total - tree_count * predicted
        running = running_sums(residual)
        members, held = np.ones((1, rows)), np.zeros(1, np.int64)
        low, high = np.zeros(1, np.int64), np.full(1, columns)
        for level in range(max_depth):
            nodes, first = 2 ** level, 2 ** level - 1
            each = np.arange(nodes)
            # Only left children are summed: what is not in them is in their siblings.
            summed = [node_sums(weights, before, members, held[::2], low[::2], high[::2]).cumsum(axis=2)
                      for weights, before in ((residual, running), (tree_count, running_count))]
            if level:
                summed = [np.stack([part, whole - part], axis=1).reshape(nodes, *part.shape[1:])
                          for part, whole in zip(summed, (left, left_rows))]
            left, left_rows = summed
            both, both_rows = left[:, :1, -1:], left_rows[:, :1, -1:]
            right, right_rows = both - left, both_rows - left_rows
            gain = left ** 2 / (left_rows + penalty) + right ** 2 / (right_rows + penalty) - both ** 2 / (both_rows + penalty)
            gain[(left_rows < min_child_weight) | (right_rows < min_child_weight)] = -np.inf
            gain[:, shut] = -np.inf
            best = gain.reshape(nodes, -1).argmax(axis=1)
            useful = gain.reshape(nodes, -1)[each, best] > 2 * gamma
            # A node that no split improves hands all its rows to the left.
            chosen, bound = best // bins, np.where(useful, best % bins, bins)
            inputs[tree, first:first + nodes], bounds[tree, first:first + nodes] = chosen, bound
            if level == max_depth - 1:
                to_left, n_left = (np.where(useful, s.reshape(nodes, -1)[each, best], s[:, 0, -1]) for s in (left, left_rows))
                sums, sizes = (np.stack([part, whole[:, 0, 0] - part], axis=1).ravel()
                               for part, whole in ((to_left, both), (n_left, both_rows)))
                leaves[tree] = learning_rate * sums / (sizes + penalty)
            # Splits by column narrow the range; splits by row need two new sets of rows.
            by_row = np.flatnonzero(useful & (chosen < n_inputs - 1))
            middle = np.clip(np.where(chosen < n_inputs - 1, high, bound + 1), low, high)
            starts, ends = np.stack([low, middle], axis=1), np.stack([middle, high], axis=1)
            starts[by_row, 1], ends[by_row, 1] = low[by_row], high[by_row]
            sets = np.repeat(held[:, None], 2, axis=1)
            sets[by_row] = len(members) + np.arange(2 * len(by_row)).reshape(-1, 2)
            lefts = row_codes[:, chosen[by_row]].T <= bound[by_row, None]
            parted = np.stack([lefts, ~lefts], axis=1) * members[held[by_row], None]
            used, held = np.unique(sets.ravel(), return_inverse=True)
            members = np.concatenate([members, parted.reshape(-1, rows)])[used]
            low, high = starts.ravel(), ends.ravel()
        steps = np.zeros((columns + 1, rows))
        for leaf in np.flatnonzero(high > low):
            step = leaves[tree, leaf] * members[held[leaf]]
            steps[low[leaf]] += step
            steps[high[leaf]] -= step
        predicted += steps[:-1].cumsum(axis=0)
    return base, inputs, bounds, leaves


def grow_trees(grid: CellGrid, *settings, **named) -> CellTrees:
    """Boosted trees on a grid; settings as for ``boost``."""
    return CellTrees(grid.features, grid.edges, *boost(grid.row_codes, grid.count, grid.total, *settings, **named))


def cell_grid(rows: DataFrame, day_inputs: list[str], own_inputs: list[str], label: str, max_bins: int = MAX_BINS,
              samples: int = 1, key: str = "id") -> DataFrame:
    """The ``CellGrid`` of panel rows, as one row with the column ``grid``.

    Rows have a ``date``, inputs that follow from it, and inputs of their own, the last of which spans the
    columns; missing inputs count as 0. With several ``samples``, rows are dealt to them by a hash of ``key``.
    """
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in day_inputs + own_inputs}
    days = rows.groupBy("date").agg(*[F.first(filled[c]).alias(c) for c in day_inputs]).toPandas().sort_values("date")
    day_values = days[day_inputs].to_numpy(dtype=float)
    edges = [bin_edges(day_values[:, i], max_bins) for i in range(len(day_inputs))]
    day_codes = np.stack([bin_codes(day_values[:, i], e) for i, e in enumerate(edges)], axis=1)
    steps = [i / max_bins for i in range(1, max_bins + 1)]
    found = rows.agg(*[F.percentile_approx(filled[c], steps, 10_000).alias(c) for c in own_inputs]).first()
    own_edges = [np.unique(np.array(found[c], float)) for c in own_inputs]

    def code(name: str, bounds: np.ndarray) -> Column:
        @F.pandas_udf("int")
        def find(values: pd.Series) -> pd.Series:
            return pd.Series(bin_codes(values.to_numpy(), bounds).astype(np.int32))

        return find(filled[name]).alias(name)

    sample = F.pmod(F.xxhash64(key), F.lit(samples)).cast("int") if samples > 1 else F.lit(0)
    cells = (rows.select("date", *[code(c, e) for c, e in zip(own_inputs, own_edges)], sample.alias("_sample"),
                         F.col(label).cast("double").alias("_label"))
             .groupBy("date", *own_inputs, "_sample").agg(F.count(F.lit(1)).alias("_count"), F.sum("_label").alias("_total")))
    place = {date: i for i, date in enumerate(days["date"])}

    def lay_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = pd.concat(list(batches))
        on_rows = np.column_stack([table["date"].map(place), table[own_inputs[:-1]]]).astype(np.int64)
        kinds, row = np.unique(on_rows, axis=0, return_inverse=True)
        where = (table["_sample"], table[own_inputs[-1]], row.ravel())
        count, total = np.zeros((2, samples, len(own_edges[-1]), len(kinds)))
        count[where], total[where] = table["_count"], table["_total"]
        row_codes = np.concatenate([day_codes[kinds[:, 0]], kinds[:, 1:]], axis=1).astype(np.int16)
        grid = CellGrid([*day_inputs, *own_inputs], [*edges, *own_edges], row_codes, count.astype(np.int64), total)
        yield pd.DataFrame({"grid": [grid.to_bytes()]})

    return cells.coalesce(1).mapInPandas(lay_out, "grid binary")


def fit_cell_trees(rows: DataFrame, day_inputs: list[str], own_inputs: list[str], label: str, *settings, max_bins: int = MAX_BINS,
                   samples: int = 1, **named) -> CellTrees:
    """Fit trees on panel rows (see ``cell_grid``) with the settings of ``boost``."""

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"model": [grow_trees(CellGrid.from_bytes(g), *settings, **named).to_bytes() for g in batch["grid"]]})

    grid = cell_grid(rows, day_inputs, own_inputs, label, max_bins, samples)
    return CellTrees.from_bytes(bytes(grid.mapInPandas(grow, "model binary").first()[0]))
