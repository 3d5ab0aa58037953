"""Linear models from one distributed pass.

The sufficient statistics of least squares (counts, means, and the cross
products of features and target) are one aggregate over the fitting rows. The
solve then works on a features-by-features matrix on the driver, which is
what lets ordinary, ridge (Tweedie power 0) and lasso fits, and every step of
recursive feature elimination, share a single scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions.columns import q
from parcelkit.operators.gram import pairwise_sums

PINV_RCOND = 1e-10


@dataclass(frozen=True)
class Moments:
    """Population moments of features ``x`` and target ``y`` over n rows."""

    features: tuple[str, ...]
    n: int
    mean_x: np.ndarray
    mean_y: float
    cov_xx: np.ndarray
    cov_xy: np.ndarray
    var_y: float

    def is_constant(self, j: int) -> bool:
        """True when feature j's variance is rounding noise of its mean."""
        v = self.cov_xx[j, j]
        return bool(v <= 0 or v <= 1e-12 * self.mean_x[j] * self.mean_x[j])

    def subset(self, names: Sequence[str]) -> Moments:
        idx = [self.features.index(c) for c in names]
        return Moments(tuple(names), self.n, self.mean_x[idx], self.mean_y, self.cov_xx[np.ix_(idx, idx)],
                       self.cov_xy[idx], self.var_y)


def moments(df: DataFrame, features: Sequence[str] | Sequence[tuple[str, Column]], target: str,
            fit_on: Column | None = None) -> Moments:
    """Means and population covariances of the features and the target over
    the fitting rows that have no null among them, from one pass of
    per-batch matrix products (see :mod:`parcelkit.operators.gram`)."""
    named = [(f, q(f)) if isinstance(f, str) else f for f in features]
    rows = df if fit_on is None else df.filter(fit_on)
    cols = named + [("__y", q(target))]
    _, shift, sums = pairwise_sums(rows, cols, complete_rows=True)
    p = len(named)
    n = sums.get((0, 0), (0,))[0] if sums else 0
    if n == 0:
        z = np.zeros(p)
        return Moments(tuple(f for f, _ in named), 0, z, float("nan"), np.zeros((p, p)), z, float("nan"))
    k = p + 1
    mean_off = np.array([sums[(i, i)][1] / n for i in range(k)])
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            _, sa, sb, _, _, sab = sums[(i, j)]
            cov[i, j] = cov[j, i] = sab / n - (sa / n) * (sb / n)
    means = mean_off + np.array(shift)
    return Moments(tuple(f for f, _ in named), n, means[:p], float(means[p]), cov[:p, :p], cov[:p, p], float(cov[p, p]))


@dataclass(frozen=True)
class LinearModel:
    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def prediction(self, exprs: dict[str, Column] | None = None) -> Column:
        out = F.lit(self.intercept)
        for f, w in zip(self.features, self.coefficients):
            x = exprs[f] if exprs and f in exprs else q(f)
            out = out + F.lit(float(w)) * x.cast("double")
        return out

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", float(self.intercept))] + [(f, float(w)) for f, w in zip(self.features, self.coefficients)]

    def terms_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.terms(), "term string, coefficient double")


def _intercept(m: Moments, w: np.ndarray) -> float:
    return float(m.mean_y - m.mean_x @ w) if m.n else float("nan")


def ols(m: Moments) -> LinearModel:
    """Least squares with intercept; the minimum-norm coefficients when the
    design is singular (the intercept is not part of the norm)."""
    w = np.linalg.pinv(m.cov_xx, rcond=PINV_RCOND, hermitian=True) @ m.cov_xy if len(m.features) else np.zeros(0)
    return LinearModel(m.features, tuple(float(x) for x in w), _intercept(m, w))


def ridge(m: Moments, alpha: float) -> LinearModel:
    """Minimises SSE / (2n) + alpha / 2 * sum(w^2), intercept unpenalised; the
    identity-link (power 0) Tweedie model with an L2 penalty."""
    p = len(m.features)
    w = np.linalg.solve(m.cov_xx + alpha * np.eye(p), m.cov_xy) if p else np.zeros(0)
    return LinearModel(m.features, tuple(float(x) for x in w), _intercept(m, w))


def lasso(m: Moments, alpha: float, tol: float = 1e-13, max_sweeps: int = 100_000) -> LinearModel:
    """Minimises SSE / (2n) + alpha * sum(|w|), intercept unpenalised, by
    coordinate descent on the covariance matrix."""
    p = len(m.features)
    w = np.zeros(p)
    S, c = m.cov_xx, m.cov_xy
    for _ in range(max_sweeps):
        delta = 0.0
        for j in range(p):
            if S[j, j] <= 0:
                new = 0.0
            else:
                rho = c[j] - S[j] @ w + S[j, j] * w[j]
                new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / S[j, j]
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol:
            return LinearModel(m.features, tuple(float(x) for x in w), _intercept(m, w))
    raise RuntimeError(f"the coefficients still moved after {max_sweeps} sweeps")


def polynomial_terms(features: Sequence[str]) -> list[tuple[str, Column]]:
    """Degree-two expansion: each feature, each square ``a^2``, and each
    product ``a b`` of two different features, a before b."""
    terms = [(f, q(f).cast("double")) for f in features]
    terms += [(f"{f}^2", q(f).cast("double") * q(f).cast("double")) for f in features]
    for i, a in enumerate(features):
        for b in features[i + 1:]:
            terms.append((f"{a} {b}", q(a).cast("double") * q(b).cast("double")))
    return terms


def rfe_ranking(m: Moments, keep: int, estimator: Callable[[Moments], LinearModel] = ols) -> list[tuple[str, int]]:
    """Recursive feature elimination: fit the estimator to the remaining features, drop the smallest absolute coefficient (on ties the
    later name first), until ``keep`` remain. Survivors rank 1, the last
    dropped 2, and so on. Every refit reuses the same moments."""
    remaining = list(m.features)
    dropped: list[str] = []
    while len(remaining) > keep:
        fit = estimator(m.subset(remaining))
        worst = min(zip(fit.features, fit.coefficients), key=lambda fw: (abs(fw[1]), _desc_key(fw[0])))[0]
        remaining.remove(worst)
        dropped.append(worst)
    ranks = [(f, 1) for f in remaining]
    for i, f in enumerate(reversed(dropped)):
        ranks.append((f, i + 2))
    return ranks


def _desc_key(name: str) -> tuple:
    return tuple(-ord(ch) for ch in name) + (float("inf"),)


def f_scores(m: Moments) -> list[tuple[str, float | None]]:
    """Univariate F = r^2 / (1 - r^2) * (n - 2) per feature; None for a constant one."""
    out = []
    for j, f in enumerate(m.features):
        sxx = m.cov_xx[j, j]
        if m.is_constant(j) or m.var_y <= 1e-12 * m.mean_y * m.mean_y or m.var_y <= 0 or m.n < 3:
            out.append((f, None))
            continue
        r = max(-1.0, min(1.0, m.cov_xy[j] / np.sqrt(sxx * m.var_y)))
        out.append((f, float("inf") if r * r >= 1 else float(r * r / (1 - r * r) * (m.n - 2))))
    return out


def ranked_f_scores(m: Moments) -> list[tuple[str, float | None]]:
    """The F scores from the highest on, ties by name and features without a score last."""
    return sorted(f_scores(m), key=lambda fs: (fs[1] is None, -(fs[1] or 0.0), fs[0]))
