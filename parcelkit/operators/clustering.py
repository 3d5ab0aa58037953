"""K-means clustering and the optimal one-dimensional partition.

K-means starts from a summary of the points, the means of the cells of a grid. It
is small at any number of rows, so restarts on it are cheap. The best centres then
take part in passes over all points, in which the tasks assign every point and add
up the clusters, until no centre moves. The result is a fixed point: every point is
in the cluster of its nearest centre (ties to the lower number), every centre is
the mean of its points, and clusters are numbered by ascending centre.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.columns import q

SUMMARY_CELLS = 1 << 14
SUMMARY_STEPS = 100
RESTARTS = 10
PASSES = 300


@dataclass(frozen=True)
class KMeansModel:
    features: tuple[str, ...]
    centres: tuple[tuple[float, ...], ...]

    def distance_sq(self, j: int, exprs: dict[str, Column] | None = None) -> Column:
        d = F.lit(0.0)
        for f, c in zip(self.features, self.centres[j]):
            x = exprs[f] if exprs and f in exprs else q(f)
            d = d + F.pow(x.cast("double") - F.lit(float(c)), 2)
        return d

    def assignment(self, exprs: dict[str, Column] | None = None) -> Column:
        """Index of the nearest centre; ties go to the lower index."""
        ds = [self.distance_sq(j, exprs) for j in range(len(self.centres))]
        best = F.least(*ds) if len(ds) > 1 else ds[0]
        out = None
        for j, d in enumerate(ds):
            out = F.when(d == best, F.lit(j)) if out is None else out.when(d == best, F.lit(j))
        return out.cast("int")

    def transform(self, df: DataFrame, cluster_col: str = "cluster") -> DataFrame:
        return df.withColumn(cluster_col, self.assignment())

    def min_distance_sq(self) -> Column:
        ds = [self.distance_sq(j) for j in range(len(self.centres))]
        return F.least(*ds) if len(ds) > 1 else ds[0]


def _summary(points: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Means and row counts of the cells of a grid over the points, at most
    ``SUMMARY_CELLS`` of them. Beyond 14 features the grid leaves the others out."""
    on = list(features)[:SUMMARY_CELLS.bit_length() - 1]
    bins = int(SUMMARY_CELLS ** (1 / len(on)) + 1e-9)
    ranges = points.agg(*[f(q(c)).alias(f"{n}{i}") for i, c in enumerate(on) for n, f in (("low", F.min), ("high", F.max))]).first()
    if ranges["low0"] is None:
        return np.zeros((0, len(features))), np.zeros(0)
    cells = []
    for i, c in enumerate(on):
        low, width = ranges[f"low{i}"], ranges[f"high{i}"] - ranges[f"low{i}"]
        cells.append(F.least(F.floor((q(c) - F.lit(low)) / F.lit(width) * bins), F.lit(bins - 1)) if width else F.lit(0))
    grouped = points.groupBy(*[c.cast("int").alias(f"cell{i}") for i, c in enumerate(cells)])
    rows = grouped.agg(F.count("*").alias("n"), *[F.avg(q(c)).alias(f"mean{i}") for i, c in enumerate(features)]).drop(*[f"cell{i}" for i in range(len(on))])
    found = rows.toPandas().to_numpy(float)
    found = found[np.lexsort(found.T[:0:-1])]
    return found[:, 1:], found[:, 0]


def _distances(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    return ((X[:, None, :] - C[None, :, :]) ** 2).sum(axis=2)


def _in_order(C: np.ndarray) -> np.ndarray:
    return C[np.lexsort(C.T[::-1])]


def _first_centres(X: np.ndarray, w: np.ndarray, k: int, seed: int) -> np.ndarray:
    """The best of ``RESTARTS`` clusterings of the summary, each from centres drawn far apart."""
    rng = np.random.default_rng(seed)
    best, least = X[:1], np.inf
    for _ in range(RESTARTS):
        C = X[rng.choice(len(X), 1, p=w / w.sum())]
        while len(C) < k:
            p = w * _distances(X, C).min(axis=1)
            if p.sum() <= 0:
                break
            C = np.vstack([C, X[rng.choice(len(X), 1, p=p / p.sum())]])
        for _ in range(SUMMARY_STEPS):
            label = _distances(X, C).argmin(axis=1)
            n = np.bincount(label, w, len(C))
            means = np.column_stack([np.bincount(label, w * x, len(C)) for x in X.T])[n > 0] / n[n > 0, None]
            if len(means) == len(C) and np.allclose(means, C):
                break
            C = means
        cost = (w * _distances(X, C).min(axis=1)).sum()
        if cost < least * (1 - 1e-12):
            best, least = C, cost
    return best


def _assign(points: DataFrame, centres: dict[int, np.ndarray]) -> pd.DataFrame:
    """Assigns every point to its nearest centre in each of several clusterings,
    in one pass. One row per clustering and cluster with points: their number,
    sums, squared distances, and the point farthest from its centre."""
    columns = points.columns
    far = [f"far{i}" for i in range(len(columns))]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            X, out = batch.to_numpy(float), []
            for k, C in centres.items():
                distance = _distances(X, C)
                label = distance.argmin(axis=1)
                distance = distance[np.arange(len(X)), label]
                order = np.lexsort((distance, label))
                last = np.flatnonzero(np.append(np.diff(label[order]) > 0, True)) if len(X) else []
                n = np.bincount(label, minlength=len(C))
                for j, row in zip(np.flatnonzero(n), order[last]):
                    out.append((k, j, n[j], distance[label == j].sum(), *X[label == j].sum(axis=0), distance[row], *X[row]))
            yield pd.DataFrame(out, columns=names)

    sums = [f"sum{i}" for i in range(len(columns))]
    names = ["k", "cluster", "n", "cost", *sums, "distance", *far]
    rows = points.mapInPandas(add, "k int, cluster int, n long, " + ", ".join(f"{c} double" for c in names[3:]))
    return rows.groupBy("k", "cluster").agg(
        *[F.sum(c).alias(c) for c in ("n", "cost", *sums)], F.max(F.struct("distance", *far)).alias("far")).select(
        "k", "cluster", "n", "cost", *sums, "far.*").toPandas().sort_values(["k", "cluster"])


def fit_all(df: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int) -> dict[int, tuple[KMeansModel, float]]:
    """Euclidean k-means for several numbers of clusters at once, with the sum of
    squared distances of each.

    Only rows without a null among the features count. A cluster that lost its
    points starts again at the point farthest from its centre, so with k different
    points there are k clusters, and with fewer one for each. An error is raised
    if a clustering still moves after ``PASSES`` passes.
    """
    points = df.select(*[q(f).cast("double").alias(f) for f in features]).dropna()
    X, w = _summary(points, features)
    if not len(X):
        return {k: (KMeansModel(tuple(features), ()), 0.0) for k in ks}
    centres = {k: _in_order(_first_centres(X, w, k, seed)) for k in ks}
    scale = np.abs(X).max() or 1.0
    done: dict[int, tuple[KMeansModel, float]] = {}
    for _ in range(PASSES):
        found = _assign(points, centres)
        for k, rows in found.groupby("k"):
            values = rows.to_numpy(float)
            means = values[:, 4:4 + len(features)] / values[:, 2:3]
            farthest = values[np.argsort(-values[:, 4 + len(features)], kind="stable")]
            # A mean of equal points can differ from them in the last digits.
            apart = np.sqrt(farthest[:, 4 + len(features)]) > 1e-12 * np.abs(farthest[:, 5 + len(features):]).max(axis=1)
            farthest = farthest[apart, 5 + len(features):][:k - len(means)]
            if len(farthest):
                centres[k] = _in_order(np.vstack([means, farthest]))
            elif len(means) == len(centres[k]) and np.allclose(means, centres[k], rtol=1e-12, atol=1e-15 * scale):
                done[k] = KMeansModel(tuple(features), tuple(tuple(map(float, c)) for c in centres.pop(k))), float(rows["cost"].sum())
            else:
                centres[k] = _in_order(means)
        if not centres:
            return done
    raise RuntimeError(f"clusters still moved after {PASSES} passes")


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int) -> KMeansModel:
    """Euclidean k-means with ``k`` clusters; see :func:`fit_all`."""
    return fit_all(df, features, [k], seed)[k][0]


def inertia(df: DataFrame, model: KMeansModel) -> float:
    """Sum over rows of the squared distance to the nearest centre."""
    row = df.select(*[q(f) for f in model.features]).dropna().agg(F.sum(model.min_distance_sq()).alias("s")).first()
    return float(row["s"] or 0.0)


def optimal_partition_1d(values: np.ndarray, weights: np.ndarray, k: int, within: np.ndarray | float = 0.0) -> list[int]:
    """Start indices of the ``k`` contiguous groups of sorted distinct values
    with the least total within-group sum of squares (exact dynamic program
    with divide and conquer over the monotone split points). A value can also be
    the mean of a range that stays whole; ``within`` is then the range's own sum
    of squares around it."""
    m = len(values)
    k = min(k, m)
    W = np.concatenate([[0.0], np.cumsum(weights)])
    S1 = np.concatenate([[0.0], np.cumsum(weights * values)])
    S2 = np.concatenate([[0.0], np.cumsum(weights * values * values + within)])

    def cost(i, j):
        # Cost of the group of values[i:j]; i and j may be arrays.
        wsum = W[j] - W[i]
        s1 = S1[j] - S1[i]
        return (S2[j] - S2[i]) - np.where(wsum > 0, s1 * s1 / np.where(wsum > 0, wsum, 1.0), 0.0)

    prev = cost(np.zeros(m + 1, dtype=int), np.arange(m + 1))
    prev[0] = 0.0
    splits = []
    for _layer in range(1, k):
        cur = np.full(m + 1, np.inf)
        arg = np.zeros(m + 1, dtype=int)

        def solve(lo, hi, olo, ohi):
            if lo > hi:
                return
            mid = (lo + hi) // 2
            # The last group values[i:mid] and every earlier group are non-empty.
            cand = np.arange(max(olo, 1), min(mid - 1, ohi) + 1)
            if len(cand) == 0:
                cur[mid] = np.inf
                arg[mid] = olo
                best = olo
            else:
                vals = prev[cand] + cost(cand, np.full(len(cand), mid))
                b = int(np.argmin(vals))
                cur[mid] = vals[b]
                best = int(cand[b])
                arg[mid] = best
            solve(lo, mid - 1, olo, best)
            solve(mid + 1, hi, best, ohi)

        solve(1, m, 0, m)
        splits.append(arg)
        prev = cur
    bounds = []
    j = m
    for arg in reversed(splits):
        i = int(arg[j])
        bounds.append(i)
        j = i
    return [0] + sorted(bounds)


def _least_costs(n: np.ndarray, total: np.ndarray, squares: np.ndarray, inside: np.ndarray, k: int) -> np.ndarray:
    """Lower bounds of the within-group sum of squares of the first j ranges in
    1 to ``k - 1`` groups (one row per number of groups, j from 0).

    A range marked in ``inside`` may also be cut somewhere within; its rows are
    then left out, which never raises a sum of squares.
    """
    N, S, Q = (np.concatenate([[0.0], np.cumsum(a)]) for a in (n, total, squares))

    def cost(i, j):
        rows = N[j] - N[i]
        return np.maximum(Q[j] - Q[i] - (S[j] - S[i]) ** 2 / np.maximum(rows, 1.0), 0.0)

    m = len(N)
    out = [cost(np.zeros(m, int), np.arange(m))]
    for _ in range(k - 2):
        before = out[-1].copy()
        before[1:] = np.where(inside, np.minimum(before[1:], out[-1][:-1]), before[1:])
        # The best start of the last group grows with j: halve the steps between solved j.
        best, start, step = np.zeros(m), np.zeros(m, int), 1 << m.bit_length()
        while step:
            j = np.arange(step, m, 2 * step)
            if len(j):
                low = start[j - step]
                high = np.where(j + step < m, start[np.minimum(j + step, m - 1)], j)
                size = np.minimum(high, j) - low + 1
                first = np.cumsum(size) - size
                i = np.arange(size.sum()) - np.repeat(first - low, size)
                value = before[i] + cost(i, np.repeat(j, size))
                best[j] = np.minimum.reduceat(value, first)
                hit = np.flatnonzero(value == np.repeat(best[j], size))
                start[j] = i[hit[np.searchsorted(hit, first)]]
            step //= 2
        out.append(best)
    return np.array(out)


def _range_sums(df: DataFrame, column: str, low: np.ndarray, high: np.ndarray, parts: int, origin: float) -> pd.DataFrame:
    """Count, sum and sum of squares (both from ``origin``), least and greatest
    value of every non-empty part of the given ranges, in ascending order."""
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = len(low) * parts
        n, s, sq = np.zeros(size), np.zeros(size), np.zeros(size)
        least, most = np.full(size, np.inf), np.full(size, -np.inf)
        for batch in batches:
            v = batch[column].to_numpy(float)
            at = np.searchsorted(low, v, "right") - 1
            keep = (at >= 0) & (v <= high[at])
            v, at = v[keep], at[keep]
            cell = at * parts + np.minimum((v - low[at]) / (high[at] - low[at]) * parts, parts - 1).astype(int)
            d = v - origin
            n += np.bincount(cell, minlength=size)
            s += np.bincount(cell, d, size)
            sq += np.bincount(cell, d * d, size)
            np.minimum.at(least, cell, v)
            np.maximum.at(most, cell, v)
        c = np.flatnonzero(n)
        yield pd.DataFrame({"cell": c, "n": n[c], "s": s[c], "sq": sq[c], "low": least[c], "high": most[c]})

    cells = df.mapInPandas(sums, "cell long, n double, s double, sq double, low double, high double")
    return cells.groupBy("cell").agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"), F.sum("sq").alias("sq"), F.min("low").alias("low"), F.max("high").alias("high")
    ).toPandas().sort_values("cell").drop(columns="cell")


def optimal_clusters_1d(df: DataFrame, column: str, k: int, cells: int = 16_384) -> list[tuple[float, float, float, int]]:
    """The ``k`` contiguous groups of a column's values with the least total
    within-group sum of squares, as (least, greatest, mean, rows).

    Exact for any number of rows and distinct values. Spark sums up ranges of
    values. The best partition that cuts between ranges bounds the optimum from
    above; a range is cut finer only while a cut within it could still do as
    well, and ranges without a possible cut are merged. Only sums of ranges
    reach the driver, about ``cells`` in each pass.
    """
    df = df.select(q(column).cast("double").alias(column)).dropna()
    low, high, origin = df.agg(F.min(column), F.max(column), F.avg(column)).first()
    if low is None:
        return []
    ranges = pd.DataFrame({"n": [1.0], "s": [0.0], "sq": [0.0], "low": [low], "high": [high]})
    inside = np.array([True])
    while inside.any():
        wide = ranges[inside]
        finer = _range_sums(df, column, wide["low"].to_numpy(), wide["high"].to_numpy() if low < high else np.array([np.nextafter(high, np.inf)]),
                            max(2, cells // len(wide)), origin)
        finer["inside"] = finer["low"] < finer["high"]
        ranges = pd.concat([ranges[~inside].assign(inside=False), finer]).sort_values("low", ignore_index=True)
        n, s, sq = (ranges[c].to_numpy() for c in ("n", "s", "sq"))
        starts = optimal_partition_1d(s / n, n, k, np.maximum(sq - s * s / n, 0.0))
        groups = np.add.reduceat(np.array([n, s, sq]), starts, axis=1)
        bound = (groups[2] - groups[1] ** 2 / groups[0]).sum() * (1 + 1e-9) + 1e-12 * sq.sum()
        inside = ranges["inside"].to_numpy(bool)
        if k < 2:
            break
        left = _least_costs(n, s, sq, inside, k)
        right = _least_costs(n[::-1], s[::-1], sq[::-1], inside[::-1], k)[::-1, ::-1]
        inside = inside & ((left[:, :-1] + right[:, 1:]).min(axis=0) <= bound)
        edge = (left + right).min(axis=0)[:-1] <= bound
        edge[starts] = True
        edge |= inside
        edge[1:] |= inside[:-1]
        first = np.flatnonzero(edge)
        ranges = pd.DataFrame({c: f.reduceat(ranges[c].to_numpy(), first) for c, f in
                               {"n": np.add, "s": np.add, "sq": np.add, "low": np.minimum, "high": np.maximum}.items()})
        inside = inside[first]
    n, s, sq = (ranges[c].to_numpy() for c in ("n", "s", "sq"))
    starts = optimal_partition_1d(s / n, n, k, np.maximum(sq - s * s / n, 0.0))
    return [(float(g["low"].min()), float(g["high"].max()), float(origin + g["s"].sum() / g["n"].sum()), int(g["n"].sum()))
            for g in (ranges.iloc[a:b] for a, b in zip(starts, [*starts[1:], len(ranges)]))]
