"""The bounded tables behind charts: histograms, boxes, letter values,
densities, rates, trend lines, joint distributions and sampled points.

Each output is sized by columns, groups, bins or a sample size, never by the
input rows, so it is safe to hand to any plotting tool.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.columns import q
from parcelkit.operators.profile import (
    _explode_structs,
    binned_counts_frame,
    left_closed_bin,
    left_closed_edges,
    long_values,
    min_max,
)
from parcelkit.operators.quantiles import quantile_table, quantiles_of_counts
from parcelkit.operators.stats import pair_moments
from parcelkit.sources.storage import new_table_path, write_and_read


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width, left-closed bins per column, the last closed on both
    sides; 0 to 10 gives 1, 1, 1, 1, 1, 1, 1, 1, 1, 2."""
    return binned_counts_frame(df, columns, left_closed_edges, left_closed_bin, bins)


def box_stats(df: DataFrame, columns: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the furthest values within ``whisker`` IQRs of
    the quartiles, and the count of values beyond the whiskers."""
    spark = df.sparkSession
    long = long_values(df, columns)
    found = quantile_table(long, "value", [0.25, 0.5, 0.75], ["column_name"]).filter(F.col("count") > 0)
    qs = {r["column_name"]: (r["q0"], r["q1"], r["q2"]) for r in found.collect()}
    used = [c for c in columns if c in qs]
    if not used:
        return spark.createDataFrame(
            [], "column_name string, q1 double, median double, q3 double, lower_whisker double, upper_whisker double, n_outliers bigint"
        )
    aggs = []
    for i, c in enumerate(used):
        q1, _, q3 = qs[c]
        iqr = q3 - q1
        lo_f, hi_f = q1 - whisker * iqr, q3 + whisker * iqr
        v = q(c).cast("double")
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.min(F.when(v >= F.lit(lo_f), v)).alias("lower_whisker"),
                F.max(F.when(v <= F.lit(hi_f), v)).alias("upper_whisker"),
                F.count_if((v < F.lit(lo_f)) | (v > F.lit(hi_f))).alias("n_outliers"),
            ).alias(f"s{i}")
        )
    whiskers = _explode_structs(df.agg(*aggs), [F.col(f"s{i}") for i in range(len(used))])
    qdf = spark.createDataFrame([(c, *qs[c]) for c in used], "column_name string, q1 double, median double, q3 double")
    return qdf.join(whiskers, on="column_name").select(
        "column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


def letter_values(df: DataFrame, value: str, group: str, depth: int = 5) -> DataFrame:
    """Per group and depth d: quantiles 2^-(d+1) and 1 - 2^-(d+1) of
    ``value`` (d = 1 gives the quartiles), beside the overall mean."""
    found = quantile_table(df.filter(q(group).isNotNull()), value, _letter_probs(depth), [group]).filter(F.col("count") > 0)
    mean = df.agg(F.avg(q(value))).first()[0]
    return _by_depth(found, group, depth).withColumn("overall_mean", F.lit(mean).cast("double"))


def letter_values_of_counts(counts: DataFrame, depth: int = 5) -> DataFrame:
    """:func:`letter_values` of the values in :func:`counted_values`, as (g, depth, lower, upper)."""
    return _by_depth(quantiles_of_counts(counts.filter(~F.isnan("v")), _letter_probs(depth)), "g", depth)


def _letter_probs(depth: int) -> list[float]:
    return [p for d in range(1, depth + 1) for p in (2.0 ** -(d + 1), 1 - 2.0 ** -(d + 1))]


def _by_depth(found: DataFrame, group: str, depth: int) -> DataFrame:
    letters = F.array(*[
        F.struct(F.lit(d).alias("depth"), F.col(f"q{2 * d - 2}").alias("lower"), F.col(f"q{2 * d - 1}").alias("upper"))
        for d in range(1, depth + 1)
    ])
    return found.select(q(group), F.explode(letters).alias("_l")).select(q(group), "_l.*")


def counted_values(df: DataFrame, value: str, group: str) -> DataFrame:
    """One stored row (g, v, n) per group and different value: how often it occurs.

    Sorted by group, so that a batch of values holds few groups when their kernels are added up.
    """
    counts = (
        df.filter(q(group).isNotNull() & q(value).isNotNull())
        .groupBy(q(group).alias("g"), q(value).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return write_and_read(counts.sortWithinPartitions("g"), new_table_path(df.sparkSession, "value-counts"))


def group_density(df: DataFrame, value: str, group: str, points: int = 101) -> DataFrame:
    """Gaussian kernel density of ``value`` per group on ``points`` evenly
    spaced x from min - 2h to max + 2h, bandwidth h = s * n^(-1/5) (Scott).
    Groups with fewer than two rows or no spread give no rows.

    Equal values of a group are counted first, and each different value adds
    its kernels once, weighted by its count.
    """
    return density_of_counts(counted_values(df, value, group), points).withColumnRenamed("g", group)


def density_of_counts(counts: DataFrame, points: int) -> DataFrame:
    """:func:`group_density` of the values in :func:`counted_values`, as (g, point, x, density)."""
    n, v = F.col("n").cast("double"), F.col("v")
    means = counts.groupBy("g").agg(
        F.sum("n").alias("_n"), (F.sum(n * v) / F.sum(n)).alias("_mean"), F.min("v").alias("_lo"), F.max("v").alias("_hi")
    )
    # Squares are taken around the mean, as sums of plain squares lose small spreads.
    spread = counts.join(means, "g").groupBy("g", "_n", "_lo", "_hi").agg(
        F.sum(n * F.pow(v - F.col("_mean"), 2)).alias("_squares")
    )
    h = F.sqrt(F.col("_squares") / (F.col("_n") - 1)) * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    grids = spread.filter((F.col("_n") > 1) & (F.col("_hi") > F.col("_lo"))).select("g", "_n", h.alias("_h"), "_lo", "_hi")
    grids = grids.select(
        "g", "_n", "_h", (F.col("_lo") - 2 * F.col("_h")).alias("_a"),
        ((F.col("_hi") - F.col("_lo") + 4 * F.col("_h")) / (points - 1)).alias("_st"),
    )
    grids = write_and_read(grids, new_table_path(counts.sparkSession, "grids"))
    types = counts.schema["g"].dataType.simpleString()
    sums = counts.join(grids.select("g", "_h", "_a", "_st"), "g").mapInPandas(
        _kernel_sums(points), f"g {types}, sums array<double>"
    )
    total = sums.groupBy("g").agg(*[F.sum(F.col("sums")[k]).alias(f"k{k}") for k in range(points)])
    density = total.select("g", F.posexplode(F.array(*[f"k{k}" for k in range(points)])).alias("point", "_sum"))
    return density.join(grids, "g").select(
        "g", "point", (F.col("_a") + F.col("point") * F.col("_st")).alias("x"),
        (F.col("_sum") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def _kernel_sums(points):
    """Per batch and group: the sum of the values' kernels at every grid point."""
    import numpy as np
    import pandas as pd

    steps = np.arange(points)

    def run(batches):
        for pdf in batches:
            groups, sums = [], []
            for g, part in pdf.groupby("g", sort=False):
                x = part["_a"].iloc[0] + steps * part["_st"].iloc[0]
                z = (x[:, None] - part["v"].to_numpy()[None, :]) / part["_h"].iloc[0]
                groups.append(g)
                sums.append(np.exp(-0.5 * z * z) @ part["n"].to_numpy(dtype=float))
            yield pd.DataFrame({"g": groups, "sums": sums})

    return run


def target_rate(df: DataFrame, value: str, group: str, total_label: str = "All", z: float = 1.96) -> DataFrame:
    """Mean of ``value`` per group and over all rows (labelled
    ``total_label``), with a normal 95% interval; null interval when n < 2."""
    rows = df.filter(q(group).isNotNull())
    agg = rows.rollup(q(group).cast("string").alias("_g")).agg(
        F.grouping_id().alias("_gid"),
        F.count(q(value)).alias("n"),
        F.avg(q(value)).alias("mean"),
        F.stddev_samp(q(value)).alias("s"),
    )
    half = F.lit(z) * F.col("s") / F.sqrt(F.col("n").cast("double"))
    ok = F.col("n") >= 2
    return agg.select(
        F.when(F.col("_gid") == 1, F.lit(total_label)).otherwise(F.col("_g")).alias(group),
        "n",
        "mean",
        F.when(ok, F.col("mean") - half).alias("lower"),
        F.when(ok, F.col("mean") + half).alias("upper"),
    )


def pair_trends(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Least-squares line of y on x for every pair, x earlier in the list;
    a constant x gives null slope and intercept."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    return pair_moments(df, pairs).select("x", "y", "n", "slope", "intercept")


def _pair_cells(names, inner_edges, bins):
    """Per task: the left-closed bin of every value, then one 2-D count per
    column pair over the rows where both are present."""
    import numpy as np
    import pandas as pd

    k = len(names)
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]

    def run(batches):
        acc = np.zeros((len(pairs), bins * bins), dtype=np.int64)
        for pdf in batches:
            a = pdf.to_numpy(dtype=float, na_value=np.nan)
            present = ~np.isnan(a)
            b = np.zeros(a.shape, dtype=np.int64)
            for c in range(k):
                # Count of inner edges at or below the value: bin - 1.
                b[:, c] = np.searchsorted(inner_edges[c], np.where(present[:, c], a[:, c], 0.0), side="right")
            for p, (i, j) in enumerate(pairs):
                m = present[:, i] & present[:, j]
                acc[p] += np.bincount(b[m, i] * bins + b[m, j], minlength=bins * bins)
        p_idx, cell = np.nonzero(acc)
        if len(p_idx) == 0:
            return
        yield pd.DataFrame(
            {
                "x": [names[pairs[p][0]] for p in p_idx],
                "y": [names[pairs[p][1]] for p in p_idx],
                "x_bin": (cell // bins + 1).astype("int32"),
                "y_bin": (cell % bins + 1).astype("int32"),
                "count": acc[p_idx, cell],
            }
        )

    return run


def pair_distribution(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Counts of rows per (x bin, y bin) for every pair, each column binned as
    :func:`histogram` bins it; empty cells are left out.

    Each task bins its Arrow batches with numpy and keeps one count table per
    pair; only non-empty cells (at most pairs times bins squared per task) are
    shuffled and summed.
    """
    ranges = min_max(df, columns)
    edges = {c: left_closed_edges(lo, hi, bins) for c, (lo, hi) in ranges.items() if lo is not None}
    used = [c for c in columns if c in edges]
    inner = [edges[c][1:-1] for c in used]
    frame = df.select(*[q(c).cast("double").alias(f"c{i}") for i, c in enumerate(used)])
    schema = "x string, y string, x_bin int, y_bin int, count long"
    cells = frame.mapInPandas(_pair_cells(used, inner, bins), schema)
    return cells.groupBy("x", "y", "x_bin", "y_bin").agg(F.sum("count").alias("count"))
