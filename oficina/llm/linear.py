"""A linear text classifier fitted on a bounded sample, shared by the quality and toxicity scores."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oficina.llm.common import small_batches

#: Labelled rows that a classifier is fitted on, about; more labels are sampled down to it.
SAMPLE_ROWS = 20_000


class Linear(NamedTuple):
    """Weights of the indicators, and the logistic curve that turns a margin into a chance."""
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, on: np.ndarray) -> float:
        return float(self.weights[on].sum()) + self.bias

    def chance(self, on: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(on) + self.shift, -500, 500))))


def constant(chance: float, size: int = 1) -> Linear:
    """The classifier for a sample with one class only, or none."""
    chance = min(max(chance, 1e-6), 1 - 1e-6)
    return Linear(np.zeros(size, np.float32), float(np.log(chance / (1 - chance))))


def held_out() -> Column:
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``rows`` labelled documents to learn from."""
    known = (labels.where(F.col(label).isin(0, 1)).where(~held_out())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    part = min(1.0, rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")  # about ``rows`` rows


def fit_hinge(rows: list[np.ndarray], sign: np.ndarray, cost: np.ndarray, scale: np.ndarray,
              passes: int = 20, seed: int = 0) -> Linear:
    """Support vectors by dual coordinate descent on indicators times ``scale``.

    ``cost`` bounds the dual weight of each row, so doubtful rows pull less.
    """
    weights, bias, dual, rng = np.zeros(len(scale)), 0.0, np.zeros(len(rows)), np.random.default_rng(seed)
    values = [scale[x] for x in rows]
    norms = [float(v @ v) + 1 for v in values]
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            slope = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), cost[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                bias, moved, dual[i] = bias + step, max(moved, abs(new - dual[i]) / max(cost[i], 1e-9)), new
        if moved < 1e-3:
            break
    return Linear((weights * scale).astype(np.float32), bias)


def calibrate(model: Linear, rows: list[np.ndarray], label: np.ndarray, steps: int = 50) -> Linear:
    """Fit the logistic curve on rows that the weights have not seen."""
    margin = np.array([model.margin(x) for x in rows])
    one, zero = (label > 0.5).sum(), (label <= 0.5).sum()
    if not one or not zero:
        return model
    goal = np.where(label > 0.5, (one + 1) / (one + 2), 1 / (zero + 2))
    x, curve = np.stack([margin, np.ones_like(margin)], axis=1), np.array([1.0, 0.0])

    def loss(c: np.ndarray) -> float:
        z = x @ c
        return float((np.logaddexp(0, z) - goal * z).sum())

    for _ in range(steps):  # Newton steps, halved until they help
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (goal - p))
        while loss(curve + step) > loss(curve) and np.abs(step).max() > 1e-9:
            step = step / 2
        curve = curve + step
        if np.abs(step).max() < 1e-6:
            break
    return model._replace(slope=float(curve[0]), shift=float(curve[1]))


def score(spark: SparkSession, model: Linear, on: Callable[[bytes], np.ndarray]) -> Column:
    """The chance of label 1 for the whole ``text`` of a row; null counts as empty."""
    small_batches(spark)

    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        return pa.array([model.chance(on(x or b"")) for x in texts.to_pylist()], pa.float64())

    return chance(F.col("text").cast("binary"))
