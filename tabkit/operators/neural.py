"""Data-parallel training of small fully connected regression networks.

Each epoch is one Spark job: every task trains copies of the networks on its
own partition with mini-batch Adam (NumPy, inside the task) starting from
the broadcast weights, and the copies are averaged, weighted by rows, with a
grouped aggregation on the executors (parameter averaging).  Several
settings (learning rate, batch size) train side by side in the same pass
over the data.  Scoring is a vectorised pass with the broadcast weights.
Only the weights (a few thousand numbers per setting) travel through the
driver.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

ADAM_B1 = 0.9
ADAM_B2 = 0.999
ADAM_EPS = 1e-7
MIN_TASK_ROWS = 8192
MAX_TASK_ROWS = 100_000


@dataclass
class NetSetting:
    """One network: layer sizes, regularisation and optimiser settings, and its current state."""

    sizes: list[int]
    rate: float
    batch: int
    l2: float = 0.0
    dropout: float = 0.0
    params: list[np.ndarray] = field(default_factory=list)
    m: list[np.ndarray] = field(default_factory=list)
    v: list[np.ndarray] = field(default_factory=list)
    step: int = 0


def init_setting(setting: NetSetting, seed: int) -> NetSetting:
    """Glorot-uniform weights, zero biases and fresh optimiser state."""
    rng = np.random.default_rng(seed)
    params = []
    for fan_in, fan_out in zip(setting.sizes[:-1], setting.sizes[1:]):
        limit = np.sqrt(6.0 / (fan_in + fan_out))
        params.append(rng.uniform(-limit, limit, size=(fan_in, fan_out)))
        params.append(np.zeros(fan_out))
    setting.params = params
    setting.m = [np.zeros_like(p) for p in params]
    setting.v = [np.zeros_like(p) for p in params]
    setting.step = 0
    return setting


def _pack(arrays: list[np.ndarray]) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, *arrays)
    return buf.getvalue()


def _unpack(blob: bytes) -> list[np.ndarray]:
    data = np.load(io.BytesIO(blob))
    return [data[f"arr_{i}"] for i in range(len(data.files))]


def forward(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Network output for a feature matrix (ReLU hidden layers, linear output)."""
    h = x
    layers = len(params) // 2
    for i in range(layers):
        h = h @ params[2 * i] + params[2 * i + 1]
        if i < layers - 1:
            h = np.maximum(h, 0.0)
    return h[:, 0]


def _views(flat: np.ndarray, shapes: list[tuple[int, ...]]) -> list[np.ndarray]:
    """Arrays of the given shapes that share the memory of ``flat``."""
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
    return [part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes)]


def _local_epoch(s: NetSetting, x: np.ndarray, y: np.ndarray, rng: np.random.Generator) -> None:
    """One pass of mini-batch Adam over local rows, updating ``s`` in place."""
    n = len(y)
    order = rng.permutation(n)
    layers = len(s.params) // 2
    keep = 1.0 - s.dropout
    # all weights lie in one vector, so that a step updates them in a few operations
    shapes = [p.shape for p in s.params]
    flat, m, v = (np.concatenate([a.ravel() for a in arrays]) for arrays in (s.params, s.m, s.v))
    gradient, change, root = np.empty_like(flat), np.empty_like(flat), np.empty_like(flat)
    params, grads = _views(flat, shapes), _views(gradient, shapes)
    for start in range(0, n, s.batch):
        idx = order[start : start + s.batch]
        xb, yb = x[idx], y[idx]
        acts = [xb]
        masks = []
        h = xb
        for i in range(layers):
            h = h @ params[2 * i]
            h += params[2 * i + 1]
            if i < layers - 1:
                np.maximum(h, 0.0, out=h)
                mask = (rng.random(h.shape) < keep) / keep if s.dropout > 0 else None
                if mask is not None:
                    h *= mask
                masks.append(mask)
            acts.append(h)
        g = (2.0 / len(yb)) * (h[:, 0] - yb)[:, None]
        for i in reversed(range(layers)):
            np.matmul(acts[i].T, g, out=grads[2 * i])
            if s.l2:
                grads[2 * i] += 2.0 * s.l2 * params[2 * i]
            g.sum(axis=0, out=grads[2 * i + 1])
            if i > 0:
                g = g @ params[2 * i].T
                if masks[i - 1] is not None:
                    g *= masks[i - 1]
                g *= acts[i] > 0
        s.step += 1
        lr_t = s.rate * np.sqrt(1 - ADAM_B2**s.step) / (1 - ADAM_B1**s.step)
        m *= ADAM_B1
        m += np.multiply(gradient, 1 - ADAM_B1, out=change)
        v *= ADAM_B2
        np.multiply(gradient, 1 - ADAM_B2, out=change)
        v += np.multiply(change, gradient, out=change)
        np.sqrt(v, out=root)
        root += ADAM_EPS
        np.multiply(m, lr_t, out=change)
        flat -= np.divide(change, root, out=change)
    s.params, s.m, s.v = params, _views(m, shapes), _views(v, shapes)


def _matrix(pdf: pd.DataFrame, features: str) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=float) for v in pdf[features]]) if len(pdf) else np.zeros((0, 0))


def spread_rows(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt by ``key`` to as many tasks as train well side by side, however few files it came from.

    A task gets enough rows for the largest mini-batches and no more than fit
    its memory.  Rows are sorted inside each task, so reruns train alike.  Few
    rows stay as they are.
    """
    rows = df.count()
    tasks = max(min(rows // MIN_TASK_ROWS, df.sparkSession.sparkContext.defaultParallelism), -(-rows // MAX_TASK_ROWS))
    return df.repartition(tasks, key).sortWithinPartitions(key) if tasks > 1 else df


def train_epoch(df: DataFrame, features: str, label: str, settings: list[NetSetting], epoch: int, seed: int) -> list[NetSetting]:
    """One data-parallel epoch for every setting; returns the row-weighted average of the task copies."""
    spark = df.sparkSession
    state = spark.sparkContext.broadcast([_pack(s.params + s.m + s.v) for s in settings])
    meta = [(s.sizes, s.rate, s.batch, s.l2, s.dropout, s.step) for s in settings]

    def run(batches):
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        x = _matrix(pdf, features)
        y = pdf[label].to_numpy(dtype=float)
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        for k, (sizes, rate, batch, l2, dropout, step) in enumerate(meta):
            arrays = _unpack(state.value[k])
            p = len(arrays) // 3
            s = NetSetting(sizes, rate, batch, l2, dropout, arrays[:p], arrays[p : 2 * p], arrays[2 * p :], step)
            _local_epoch(s, x, y, np.random.default_rng([seed, epoch, pid, k]))
            n = len(y)
            weighted = [a * n for a in s.params + s.m + s.v]
            yield pd.DataFrame({"setting": [k], "n": [n], "steps": [s.step - step], "blob": [_pack(weighted)]})

    local = df.select(features, label).mapInPandas(run, "setting int, n long, steps long, blob binary")

    def average(pdf: pd.DataFrame) -> pd.DataFrame:
        total = pdf["n"].sum()
        acc = None
        for blob in pdf["blob"]:
            arrays = _unpack(blob)
            acc = arrays if acc is None else [a + b for a, b in zip(acc, arrays)]
        mean = [a / total for a in acc]
        steps = int(round((pdf["steps"] * pdf["n"]).sum() / total))
        return pd.DataFrame({"setting": [int(pdf["setting"].iloc[0])], "steps": [steps], "blob": [_pack(mean)]})

    averaged = local.groupBy("setting").applyInPandas(average, "setting int, steps long, blob binary").collect()
    state.unpersist()
    out = []
    by_setting = {r.setting: r for r in averaged}
    for k, s in enumerate(settings):
        if k not in by_setting:
            out.append(s)
            continue
        arrays = _unpack(by_setting[k].blob)
        p = len(arrays) // 3
        out.append(NetSetting(s.sizes, s.rate, s.batch, s.l2, s.dropout, arrays[:p], arrays[p : 2 * p], arrays[2 * p :],
                              s.step + int(by_setting[k].steps)))
    return out


def squared_errors(df: DataFrame, features: str, label: str, group: str, settings: list[NetSetting], scale: float = 1.0) -> dict:
    """Sum of squared errors and row count per (setting, ``group`` value), in the label's original units."""
    spark = df.sparkSession
    state = spark.sparkContext.broadcast([_pack(s.params) for s in settings])

    def run(batches):
        networks = [_unpack(blob) for blob in state.value]
        for pdf in batches:
            if not len(pdf):
                continue
            x = _matrix(pdf, features)
            y = pdf[label].to_numpy(dtype=float)
            codes, names = pd.factorize(pdf[group])
            squares = [((forward(params, x) - y) * scale) ** 2 for params in networks]
            sums = [np.bincount(codes, weights=e, minlength=len(names)) for e in squares]
            yield pd.DataFrame({
                "setting": np.repeat(np.arange(len(networks)), len(names)),
                "grp": np.tile(names.astype(str), len(networks)),
                "sse": np.concatenate(sums),
                "n": np.tile(np.bincount(codes, minlength=len(names)), len(networks)),
            })

    parts = df.select(features, label, group).mapInPandas(run, "setting int, grp string, sse double, n long")
    rows = parts.groupBy("setting", "grp").agg(F.sum("sse").alias("sse"), F.sum("n").alias("n")).collect()
    state.unpersist()
    return {(r.setting, r.grp): (r.sse, r.n) for r in rows}


def predict(df: DataFrame, features: str, setting: NetSetting, name: str = "prediction", scale: float = 1.0, shift: float = 0.0) -> DataFrame:
    """Score rows with a trained network (vectorised per Arrow batch)."""
    spark = df.sparkSession
    weights = spark.sparkContext.broadcast(_pack(setting.params))
    schema = StructType(list(df.schema.fields) + [StructField(name, DoubleType())])

    def run(batches):
        params = _unpack(weights.value)
        for pdf in batches:
            if not len(pdf):
                yield pdf.assign(**{name: pd.Series(dtype="float64")})
                continue
            yield pdf.assign(**{name: forward(params, _matrix(pdf, features)) * scale + shift})

    return df.mapInPandas(run, schema)
