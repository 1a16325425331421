"""A fully connected regression network trained data-parallel on Spark.

MLlib has no neural regressor, so training uses local updates with averaging (McMahan et al.,
2017): each epoch, every partition starts from the current global weights, runs one pass of
mini-batch Adam over its own rows in NumPy, and returns its weights; they are averaged by row
count. Only the weights (a few thousand numbers per partition) travel; training rows never leave
the executors. With many partitions the average is summed on the executors first, so the driver receives
a bounded number of weight vectors per epoch whatever the partition count. Rows are spread over partitions
by a seeded hash of their key, so each partition sees a mix of series, and a fixed tenth of rows (also by
hash) measures R^2 for early stopping, which keeps the best weights seen.

Any number of networks is trained together: an epoch of all of them is one Spark job and one pass over the
rows, and the weights of those of one shape are stacked along a leading axis.
"""

from __future__ import annotations

import io
import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _activate(name: str, z: np.ndarray) -> np.ndarray:
    if name == "tanh":
        return np.tanh(z)
    if name == "relu":
        return np.maximum(z, 0.0)
    raise ValueError(f"unknown activation {name!r}")


def _activation_grad(name: str, a: np.ndarray) -> np.ndarray:
    """Derivative of the activation, from its output ``a``."""
    if name == "tanh":
        return 1.0 - a * a
    return (a > 0).astype(a.dtype)


def forward(weights: list[np.ndarray], x: np.ndarray, activation: str) -> np.ndarray:
    """Network output for rows ``x``: hidden layers with ``activation``, linear output."""
    a = x
    n_layers = len(weights) // 2
    for i in range(n_layers):
        z = a @ weights[2 * i] + weights[2 * i + 1]
        a = z if i == n_layers - 1 else _activate(activation, z)
    return a[:, 0]


@dataclass
class GroupedInputs:
    """Inputs of rows, put together only for the rows that are asked for.

    Row i has the inputs of its group, ``by_group[place[i]]``, with ``values[i]`` in the columns ``own``.
    """

    by_group: np.ndarray
    place: np.ndarray
    own: list[int]
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.place)

    def __getitem__(self, rows: slice | np.ndarray) -> np.ndarray:
        x = self.by_group[self.place[rows]]
        x[:, self.own] = self.values[rows]
        return x


SCORED_ROWS = 20_000
"""Rows are scored in blocks of this size, so that the layers' outputs take little memory."""


def squared_error(weights: list[np.ndarray], x: np.ndarray | GroupedInputs, y: np.ndarray, activation: str) -> float:
    """Sum of the squared errors of the network's output."""
    blocks = (slice(start, start + SCORED_ROWS) for start in range(0, len(x), SCORED_ROWS))
    return sum(np.sum((forward(weights, x[rows], activation) - y[rows]) ** 2) for rows in blocks)


def predict_rows(weights: list[np.ndarray], x: np.ndarray, activation: str) -> np.ndarray:
    """The output of :func:`forward` with sums in a fixed order, so a row's value does not depend on its batch."""
    last = len(weights) // 2 - 1
    for i in range(last + 1):
        matrix, z = weights[2 * i], np.tile(weights[2 * i + 1], (len(x), 1)).astype(float)
        for column, row in zip(x.T, matrix):
            z += column[:, None] * row
        x = z if i == last else _activate(activation, z)
    return x[:, 0]


def gradients(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray, activation: str, alpha: np.ndarray,
              out: list[np.ndarray]) -> np.ndarray:
    """Write the gradients of half the mean squared error plus (alpha / 2n) times the squared weights to ``out``.

    Weights may be stacked along a leading axis, with one ``alpha`` for each network of the stack. Returns
    prediction minus label.
    """
    n, last = x.shape[0], len(weights) // 2 - 1
    decay, ones = alpha[..., None, None] / n, np.ones((1, n), x.dtype)
    acts = [x]
    for i in range(last + 1):
        z = acts[-1] @ weights[2 * i]
        z += weights[2 * i + 1][..., None, :]
        acts.append(z if i == last else _activate(activation, z))
    diff = acts[-1][..., 0] - y
    delta = (diff / n)[..., None]
    for i in range(last, -1, -1):
        np.matmul(np.swapaxes(acts[i], -2, -1), delta, out=out[2 * i])
        out[2 * i] += decay * weights[2 * i]
        out[2 * i + 1][...] = (ones @ delta)[..., 0, :]
        if i > 0:
            delta = delta @ np.swapaxes(weights[2 * i], -2, -1)
            delta *= _activation_grad(activation, acts[i])
    return diff


def loss_and_grads(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray, activation: str,
                   alpha) -> tuple[np.ndarray, list[np.ndarray]]:
    """The loss that :func:`gradients` goes down, and its gradients."""
    alpha = np.asarray(alpha, dtype=weights[0].dtype)
    grads = [np.empty_like(w) for w in weights]
    diff = gradients(weights, x, y, activation, alpha, grads)
    squares = sum(np.sum(w ** 2, axis=(-2, -1)) for w in weights[::2])
    return 0.5 * np.mean(diff ** 2, axis=-1) + 0.5 * alpha / x.shape[0] * squares, grads


def init_weights(sizes: list[int], activation: str, seed: int) -> list[np.ndarray]:
    """Glorot-uniform initial weights and biases for layer sizes ``[inputs, hidden..., 1]``."""
    rng = np.random.default_rng(seed)
    factor = 6.0 if activation != "logistic" else 2.0
    weights = []
    for fan_in, fan_out in zip(sizes[:-1], sizes[1:]):
        bound = np.sqrt(factor / (fan_in + fan_out))
        weights.append(rng.uniform(-bound, bound, (fan_in, fan_out)))
        weights.append(rng.uniform(-bound, bound, fan_out))
    return weights


def _flatten(arrays: list[np.ndarray]) -> np.ndarray:
    """Stacked arrays as one row of numbers per network."""
    return np.concatenate([a.reshape(len(a), -1) for a in arrays], axis=1)


def _unflatten(flat: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    ends = np.cumsum([a[0].size for a in like])[:-1]
    return [part.reshape(len(flat), *a.shape[1:]) for part, a in zip(np.split(flat, ends, axis=1), like)]


def local_epoch(weights, m, v, step, x, y, activation, alpha, lr, batch_size, rng,
                beta1=0.9, beta2=0.999, eps=1e-8):
    """One shuffled pass of mini-batch Adam over ``x, y`` for a stack of networks; returns weights, moments and step count."""
    order, kind = rng.permutation(len(y)), y.dtype
    # All numbers of a network lie in one row, so a step updates them together and in place.
    flat, m, v = _flatten(weights), _flatten(m), _flatten(v)
    slope, spare = np.empty_like(flat), np.empty_like(flat)
    views, slopes = _unflatten(flat, weights), _unflatten(slope, weights)
    alpha = np.asarray(alpha, dtype=kind)
    for start in range(0, len(y), batch_size):
        idx = order[start:start + batch_size]
        gradients(views, x[idx], y[idx], activation, alpha, slopes)
        step += 1
        m *= beta1
        m += np.multiply(slope, 1 - beta1, out=spare)
        v *= beta2
        v += np.multiply(np.multiply(slope, slope, out=spare), 1 - beta2, out=spare)
        np.sqrt(v, out=spare)
        spare += eps
        np.divide(m, spare, out=spare)
        spare *= (lr * np.sqrt(1 - beta2 ** step) / (1 - beta1 ** step)).astype(kind)[:, None]
        flat -= spare
    return views, _unflatten(m, weights), _unflatten(v, weights), step


_PACKED_SCHEMA = T.StructType([
    T.StructField("n", T.LongType()), T.StructField("place", T.BinaryType()), T.StructField("x", T.BinaryType()),
    T.StructField("y", T.BinaryType()), T.StructField("val", T.BinaryType()),
])


SENT_ROWS = 1_000_000
"""So many rows at most are gathered before they are sent to the partitions they train in."""

PACKED_ROWS = 100_000
"""Rows in one packed row at most."""


def columns_to_bytes(table: pd.DataFrame) -> bytes:
    """The columns of a table, each as its distinct values and the places of the rows' values among them."""
    stored = {}
    for name in table.columns:
        distinct, place = np.unique(table[name].to_numpy(), return_inverse=True)
        stored[f"{name}.values"], stored[f"{name}.places"] = distinct, place.astype(np.min_scalar_type(len(distinct)))
    out = io.BytesIO()
    np.savez_compressed(out, **stored)
    return out.getvalue()


def columns_from_bytes(data: bytes) -> dict[str, np.ndarray]:
    """The columns of the table given to :func:`columns_to_bytes`."""
    stored = np.load(io.BytesIO(data))
    names = [name.removesuffix(".values") for name in stored.files if name.endswith(".values")]
    return {name: stored[f"{name}.values"][stored[f"{name}.places"]] for name in names}


def _send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Gather rows by the partition they go to (``_part``), in the order of their keys, as compressed columns."""
    def sent(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held, ignore_index=True)
        held.clear()
        parts, sent_rows = [], []
        for part, places in rows.groupby("_part").indices.items():
            own = rows.iloc[places].drop(columns="_part").sort_values("_key")
            # Sorted keys lie close together, so their steps take less room than they do.
            sent_rows.append(columns_to_bytes(own.assign(_key=np.diff(own["_key"], prepend=0))))
            parts.append(part)
        return pd.DataFrame({"part": parts, "rows": sent_rows})

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= SENT_ROWS:
            yield sent(held)
            n = 0
    if n:
        yield sent(held)


def _pack_fn(own, groups):
    """Pack the rows sent to a partition into NumPy buffers, by key; ``groups`` are the sorted groups of rows."""

    def pack(batches):
        tables = [columns_from_bytes(data) for batch in batches for data in batch["rows"]]
        if not tables:
            return
        key = np.concatenate([table.pop("_key").cumsum() for table in tables])
        # Columns are joined one by one and rows put in order piece by piece, so that they are held only once.
        rows = {name: np.concatenate([table.pop(name) for table in tables]) for name in list(tables[0])}
        order = np.argsort(key)
        for start in range(0, len(order), PACKED_ROWS):
            pdf = pd.DataFrame({name: column[order[start:start + PACKED_ROWS]] for name, column in rows.items()})
            x = np.ascontiguousarray(pdf[own].to_numpy(dtype=np.float64))
            yield pd.DataFrame({"n": [len(pdf)], "place": [np.searchsorted(groups, pdf["_group"]).astype(np.int32).tobytes()],
                                "x": [x.tobytes()], "y": [pdf["_y"].to_numpy(dtype=np.float64).tobytes()],
                                "val": [pdf["_val"].to_numpy(dtype=bool).tobytes()]})

    return pack


_ROUND_SCHEMA = "part int, numbers binary, step long"
"""Result of one partition's epoch: per network the totals below, then its state times the training rows."""
_N_TOTALS = 5  # training rows, validation rows, squared error, sum and sum of squares of validation labels


def _sum_numbers(rows: pd.DataFrame, part: int) -> pd.DataFrame:
    """The numbers of several partitions added in partition order, as those of one."""
    total = 0.0
    for numbers in rows.sort_values("part")["numbers"]:
        total = total + np.frombuffer(numbers)
    return pd.DataFrame({"part": [part], "numbers": [np.asarray(total).tobytes()], "step": [rows["step"].max()]})


def _merge(round_out: DataFrame, parts: int, on_driver: int) -> tuple[np.ndarray, int]:
    """Sum of all partitions' numbers and the largest step; at most ``on_driver`` rows reach the driver.

    While there are more, the executors add them up 64 at a time.
    """
    while parts > max(on_driver, 1):
        group = F.floor(F.col("part") / 64).cast("int")
        round_out = (round_out.withColumn("group", group).groupBy("group")
                     .applyInPandas(lambda key, rows: _sum_numbers(rows, key[0]), _ROUND_SCHEMA))
        parts = math.ceil(parts / 64)
    merged = _sum_numbers(pd.DataFrame([tuple(r) for r in round_out.collect()], columns=["part", "numbers", "step"]), 0)
    return np.frombuffer(merged["numbers"][0]), int(merged["step"][0])


@dataclass
class NetworkModel:
    """Fitted network weights plus the label scaling used in training."""

    features: list[str]
    hidden: list[int]
    activation: str
    weights: list[np.ndarray]
    y_mean: float
    y_scale: float
    history: list[dict] = field(default_factory=list)

    def predict_column(self) -> Column:
        """A vectorised (Arrow-batched) prediction of the network over the model's input columns."""
        weights = [w.copy() for w in self.weights]
        activation, y_mean, y_scale = self.activation, self.y_mean, self.y_scale

        @F.pandas_udf(T.DoubleType())
        def predict(x: pd.DataFrame) -> pd.Series:
            out = predict_rows(weights, x.to_numpy(dtype=float), activation)
            return pd.Series(out * y_scale + y_mean)

        return predict(F.struct(*[F.col(c) for c in self.features]))

    def to_json(self) -> str:
        return json.dumps({"features": self.features, "hidden": self.hidden, "activation": self.activation,
                           "weights": [w.tolist() for w in self.weights], "y_mean": self.y_mean,
                           "y_scale": self.y_scale, "history": self.history})

    @classmethod
    def from_json(cls, text: str) -> "NetworkModel":
        d = json.loads(text)
        return cls(d["features"], d["hidden"], d["activation"], [np.asarray(w, dtype=float) for w in d["weights"]],
                   d["y_mean"], d["y_scale"], d.get("history", []))


@dataclass
class NetworkRegressor:
    """Settings of the network; :meth:`fit` trains on a DataFrame of numeric inputs and a label."""

    hidden: tuple[int, ...] = (32, 16, 8)
    activation: str = "tanh"
    alpha: float = 0.01
    learning_rate: float = 0.001
    max_epochs: int = 1000
    batch_size: int = 200
    patience: int = 10
    tol: float = 1e-4
    validation_fraction: float = 0.1
    seed: int = 0
    partitions: int | None = None
    rows_per_partition: int = 50_000
    shards: int = 8
    max_rows_per_partition: int = 2_000_000
    driver_merge_partitions: int = 64

    def pack(self, df: DataFrame, features: list[str], label: str, key: str, group: str | None = None,
             shared: tuple[str, ...] = ()) -> PackedRows:
        """Spread and cache the rows to train on (inputs already scaled); ``key`` is a unique whole number used for seeded hashing.

        ``shared`` inputs follow from the whole number ``group`` (such as the day). They are kept once for each group
        instead of in every row, so there should be far fewer groups than rows.
        """
        own = [c for c in features if c not in shared]
        number = F.col(group) if group else F.lit(0)
        bucket = F.pmod(F.xxhash64(F.col(key), F.lit(self.seed)), F.lit(1000))
        projected = df.select(number.cast("long").alias("_group"), *[F.col(c).cast("double").alias(c) for c in own],
                              F.col(label).cast("double").alias("_y"),
                              (bucket < int(round(self.validation_fraction * 1000))).alias("_val"),
                              F.col(key).alias("_key"))
        stats = projected.agg(F.avg(F.when(~F.col("_val"), F.col("_y"))),
                              F.stddev_pop(F.when(~F.col("_val"), F.col("_y"))),
                              F.count(F.when(~F.col("_val"), 1)), F.count(F.lit(1))).first()
        if not stats[2]:
            raise ValueError("no training rows")
        # Each partition adds a model to the average, so their number follows from the rows alone and
        # the fitted network is the same on every cluster.
        n_rows = stats[3]
        parts = self.partitions or max(
            1, math.ceil(n_rows / self.max_rows_per_partition),
            min(math.ceil(n_rows / self.rows_per_partition), self.shards))
        part = F.pmod(F.hash(F.xxhash64("_key", F.lit(self.seed + 1))), F.lit(parts))
        # Compressed columns take a fraction of the room that rows take in a shuffle.
        rows = (projected.withColumn("_part", part).mapInPandas(_send, "part int, rows binary")
                .repartitionById(parts, F.col("part")))
        # Rows are packed once into NumPy buffers and cached, so an epoch
        # reads a few binary values per partition instead of converting every row again.
        groups = (df.groupBy(number.cast("long").alias("_group")).agg(*[F.first(F.col(c).cast("double")).alias(c) for c in shared])
                  if shared else df.sparkSession.createDataFrame([(0,)], "_group long")).toPandas().sort_values("_group")
        data = rows.mapInPandas(_pack_fn(own, groups["_group"].to_numpy()), _PACKED_SCHEMA).persist(StorageLevel.MEMORY_AND_DISK)
        return PackedRows(data, list(features), parts, float(stats[0]), float(stats[1]) if stats[1] else 1.0,
                          list(shared), groups[list(shared)].to_numpy(dtype=float))

    def fit(self, df: DataFrame, features: list[str], label: str, key: str, group: str | None = None,
            shared: tuple[str, ...] = ()) -> NetworkModel:
        """Train one network on ``df``; see :meth:`pack` for the arguments."""
        rows = self.pack(df, features, label, key, group, shared)
        model, = fit_networks([self], rows)
        rows.data.unpersist()
        return model


@dataclass
class PackedRows:
    """Cached training rows that any number of fits may share, with the label's mean and deviation.

    ``group_values`` has the ``shared`` inputs of each group of rows.
    """

    data: DataFrame
    features: list[str]
    partitions: int
    y_mean: float
    y_scale: float
    shared: list[str]
    group_values: np.ndarray


@dataclass
class _Stack:
    """Networks of one shape in training: their places among all settings, and weights and both moments of each."""

    first: NetworkRegressor
    live: list[int]
    state: list[list[np.ndarray]]


def fit_networks(settings: list[NetworkRegressor], rows: PackedRows) -> list[NetworkModel]:
    """Train networks together, with one pass over the rows and one Spark job for an epoch of all of them.

    Those of one shape are stacked. Each stops by its own validation score, after which the others go on
    without it.
    """
    shapes: dict[tuple, list[int]] = {}
    for i, s in enumerate(settings):
        shapes.setdefault((s.hidden, s.activation, s.batch_size, s.seed), []).append(i)
    stacks, best = [], [None] * len(settings)
    for members in shapes.values():
        first = settings[members[0]]
        start = init_weights([len(rows.features), *first.hidden, 1], first.activation, first.seed)
        weights = [np.stack([w] * len(members)) for w in start]
        stacks.append(_Stack(first, members, [weights, *([np.zeros_like(w) for w in weights] for _ in range(2))]))
        for i in members:
            best[i] = -np.inf, start
    stalled, history, step, epoch = [0] * len(settings), [[] for _ in settings], 0, 0
    while stacks:
        run = _epoch_fn(stacks, settings, step, rows, epoch)
        on_driver = max(1, settings[0].driver_merge_partitions // len(stacks))
        numbers, step = _merge(rows.data.mapInPandas(run, _ROUND_SCHEMA), rows.partitions, on_driver)
        for stack in stacks:
            width = _N_TOTALS + 3 * sum(w[0].size for w in stack.state[0])
            own, numbers = np.split(numbers, [width * len(stack.live)])
            own = own.reshape(len(stack.live), width)
            going = []
            for place, i in enumerate(stack.live):
                _, val_n, sse, s1, s2 = own[place, :_N_TOTALS]
                sst = s2 - s1 * s1 / val_n if val_n else 0.0
                score = float(1.0 - sse / sst if sst > 0 else -sse)
                history[i].append({"epoch": epoch, "val_r2": score})
                # The score measured this epoch belongs to the weights the epoch started from.
                stalled[i] = 0 if score > best[i][0] + settings[i].tol else stalled[i] + 1
                if score > best[i][0]:
                    best[i] = score, [w[place].copy() for w in stack.state[0]]
                if stalled[i] < settings[i].patience and epoch + 1 < settings[i].max_epochs:
                    going.append(place)
            stack.live = [stack.live[place] for place in going]
            state = own[going, _N_TOTALS:] / own[going, :1]
            stack.state = [_unflatten(part, stack.state[0]) for part in np.split(state, 3, axis=1)]
        stacks = [stack for stack in stacks if stack.live]
        epoch += 1
    return [NetworkModel(rows.features, list(s.hidden), s.activation, found, rows.y_mean, rows.y_scale, log)
            for s, (_, found), log in zip(settings, best, history)]


def _epoch_fn(stacks: list[_Stack], settings: list[NetworkRegressor], step: int, rows: PackedRows, epoch: int):
    """The per-partition work of one epoch: score the incoming weights on validation rows, then train."""
    width, y_mean, y_scale, group_values = len(rows.features), rows.y_mean, rows.y_scale, rows.group_values
    shared = [i for i, c in enumerate(rows.features) if c in rows.shared]
    own = [i for i in range(width) if i not in shared]
    jobs = [(s.first.activation, s.first.batch_size, s.first.seed, s.state,
             *(np.array([getattr(settings[i], name) for i in s.live]) for name in ("alpha", "learning_rate"))) for s in stacks]

    def run(batches):
        # Each packed row is cut down to what training needs before the next table of them is read.
        parted = [part(chunk) for pdf in batches for chunk in pdf.itertuples(index=False)]
        if parted:
            yield one_partition(*zip(*parted))

    def part(chunk):
        """Group, own inputs and scaled label of the training rows, in single precision, and of the validation rows."""
        val = np.frombuffer(chunk.val, dtype=bool)
        place, x = np.frombuffer(chunk.place, dtype=np.int32), np.frombuffer(chunk.x, dtype=np.float64).reshape(int(chunk.n), len(own))
        y = (np.frombuffer(chunk.y, dtype=np.float64) - y_mean) / y_scale
        return [(place[which], x[which].astype(kind), y[which].astype(kind)) for which, kind in ((~val, np.float32), (val, np.float64))]

    def joined(parts):
        place, x, y = (np.concatenate(arrays) for arrays in zip(*parts))
        by_group = np.zeros((len(group_values), width), x.dtype)
        by_group[:, shared] = group_values
        return GroupedInputs(by_group, place, own, x), y

    def one_partition(training, validation):
        (xt, yt), (xv, yv) = joined(training), joined(validation)
        pid = TaskContext.get().partitionId() if TaskContext.get() else 0
        numbers, new_step = [], -1
        for activation, batch_size, seed, state, alpha, rate in jobs:
            errors = [squared_error([w[i] for w in state[0]], xv, yv, activation) for i in range(len(alpha))]
            totals = np.array([[len(yt), len(yv), error, yv.sum(), (yv ** 2).sum()] for error in errors], dtype=float)
            if len(yt):
                # Steps are taken in single precision, which halves their time; scores and averages stay double.
                single = [[a.astype(np.float32) for a in part] for part in state]
                *state, new_step = local_epoch(*single, step, xt, yt, activation, alpha, rate, batch_size,
                                               np.random.default_rng([seed, epoch, pid]))
            # A partition without training rows contributes nothing to the state or the step.
            result = np.concatenate([totals, *[_flatten(moment).astype(float) * len(yt) for moment in state]], axis=1)
            numbers.append(result.ravel())
        return pd.DataFrame({"part": [pid], "numbers": [np.concatenate(numbers).tobytes()], "step": [new_step]})

    return run
