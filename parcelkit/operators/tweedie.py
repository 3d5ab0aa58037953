"""Tweedie regression with a log link, for targets that are never negative.

Newton's method: the tasks sum the gradient and the curvature of the loss over
their rows, and only these sums, as many as there are pairs of terms, reach the
driver for the next step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.columns import q
from parcelkit.operators.regression import LinearModel

STEPS = 100
TOLERANCE = 1e-12


def _loss(y: np.ndarray, eta: np.ndarray, power: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's loss at the prediction ``exp(eta)``, with its first and second derivative in ``eta``."""
    if power == 1:
        mu = np.exp(eta)
        return mu - y * eta, mu - y, mu
    a, b = y * np.exp((1 - power) * eta), np.exp((2 - power) * eta)
    return a / (power - 1) + b / (2 - power), b - a, (power - 1) * a + (2 - power) * b


def _sums(frame: DataFrame, weights: np.ndarray, power: float) -> tuple[float, float, np.ndarray, np.ndarray]:
    """Rows, and the sums of loss, gradient and curvature at the given weights, the intercept's first."""
    size = len(weights)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 + size + size * size)
        with np.errstate(over="ignore", invalid="ignore"):
            for batch in batches:
                values = batch.to_numpy(float)
                x, y = np.column_stack([np.ones(len(values)), values[:, 1:]]), values[:, 0]
                loss, first, second = _loss(y, x @ weights, power)
                total += np.concatenate([[len(y), loss.sum()], x.T @ first, ((x.T * second) @ x).ravel()])
        yield pd.DataFrame({"term": np.arange(len(total)), "value": total})

    rows = frame.mapInPandas(add, "term int, value double").groupBy("term").agg(F.sum("value")).collect()
    total = np.zeros(2 + size + size * size)
    for term, value in rows:
        total[term] = value
    return total[0], total[1], total[2:2 + size], total[2 + size:].reshape(size, size)


def fit_log_link(df: DataFrame, features: Sequence[tuple[str, Column]], target: Column, power: float, alpha: float) -> LinearModel:
    """Fits ``exp(intercept + sum of weight * feature)`` to a target of 0 or more.

    Minimises the mean Tweedie loss for a power from 1 (Poisson) to below 2, plus
    ``alpha / 2`` times the sum of squared weights; the intercept is free. Rows
    with a null among target and features don't count. The model's prediction is
    the logarithm of the expected target. Without rows all terms are NaN. A target
    that is 0 everywhere or negative somewhere has no best fit and raises an error.
    """
    if not 1 <= power < 2:
        raise ValueError(f"the power must be from 1 to below 2, not {power}")
    names = tuple(name for name, _ in features)
    frame = df.select(target.cast("double").alias("y"), *[x.cast("double").alias(f"x{i}") for i, (_, x) in enumerate(features)]).dropna()
    low, mean = frame.agg(F.min("y"), F.avg("y")).first()
    if mean is None:
        return LinearModel(names, (float("nan"),) * len(names), float("nan"))
    if low < 0 or mean == 0:
        raise ValueError("the target must be 0 or more, and above 0 somewhere")
    weights = np.zeros(len(names) + 1)
    weights[0] = np.log(mean)
    penalty = np.full(len(weights), float(alpha))
    penalty[0] = 0

    def at(point: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        n, loss, gradient, curvature = _sums(frame, point, power)
        return loss / n + (penalty * point * point).sum() / 2, gradient / n + penalty * point, curvature / n + np.diag(penalty)

    value, gradient, curvature = at(weights)
    for _ in range(STEPS):
        step = np.linalg.lstsq(curvature, gradient, rcond=None)[0]
        if gradient @ step <= TOLERANCE * max(abs(value), 1) * TOLERANCE ** 0.5 or np.abs(step).max() < TOLERANCE:
            return LinearModel(names, tuple(float(w) for w in weights[1:]), float(weights[0]))
        length = 1.0
        while True:
            tried = at(weights - length * step)
            if tried[0] <= value + 1e-14 * abs(value):
                break
            length /= 2
            if length < 1e-10:
                raise RuntimeError("no step lowers the loss")
        weights = weights - length * step
        value, gradient, curvature = tried
    raise RuntimeError(f"no fit within {STEPS} steps")


def mean_prediction(model: LinearModel, exprs: dict[str, Column] | None = None) -> Column:
    """The expected target of a log-link model."""
    return F.exp(model.prediction(exprs or {f: q(f) for f in model.features}))
