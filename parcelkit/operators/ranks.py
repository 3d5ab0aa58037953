"""Rank statistics from counts per distinct value.

A rank test needs, for every value, how many values of each sample lie below
it. Rows are first reduced to one row per (group, distinct value) with a count
per sample (map-side combined, so a value repeated a billion times is one
row). Running totals over the sorted values then come from
:mod:`parcelkit.operators.totals`, which spreads every group over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.columns import q
from parcelkit.operators.totals import with_totals_below


def counts_by_value(df: DataFrame, value: str, sample: Column, samples: Sequence, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct non-null value: ``c0 .. c{k-1}``, rows of each sample."""
    v = q(value)
    rows = df.filter(v.isNotNull() & ~F.isnan(v.cast("double")) & sample.isin(list(samples)))
    return rows.groupBy(*[q(g) for g in group_cols], v.cast("double").alias("v")).agg(
        *[F.count_if(sample == F.lit(s)).alias(f"c{i}") for i, s in enumerate(samples)]
    )


def u_summary(n1: int, n2: int, u: float, ties: float) -> dict:
    """U with its tie-corrected normal approximation and continuity correction."""
    n = n1 + n2
    out = {"n1": n1, "n2": n2, "u_stat": u if n1 and n2 else None, "z": None, "z_less": None, "z_greater": None}
    if n1 and n2 and n > 1:
        var = n1 * n2 / 12.0 * ((n + 1) - ties / (n * (n - 1)))
        if var > 0:
            off, sd = u - n1 * n2 / 2.0, math.sqrt(var)
            out.update(z=(abs(off) - 0.5) / sd, z_less=(off + 0.5) / sd, z_greater=(off - 0.5) / sd)
    return out


def rank_sum_two_samples(df: DataFrame, value: str, sample: Column, first, second,
                         group_cols: Sequence[str] = ()) -> dict[tuple, dict]:
    """Mann-Whitney U of ``first`` against ``second`` per group."""
    counts = counts_by_value(df, value, sample, [first, second], group_cols)
    below = with_totals_below(counts, ["c1"], "v", group_cols)
    c0, c1 = F.col("c0").cast("double"), F.col("c1").cast("double")
    rows = below.groupBy(*[q(g) for g in group_cols]).agg(
        F.sum("c0").alias("n1"),
        F.sum("c1").alias("n2"),
        F.sum(c0 * (F.col("c1_below").cast("double") + c1 / 2)).alias("u"),
        F.sum(F.pow(c0 + c1, 3) - (c0 + c1)).alias("ties"),
    ).collect()
    return {
        tuple(r[g] for g in group_cols): u_summary(int(r["n1"] or 0), int(r["n2"] or 0), float(r["u"] or 0.0), float(r["ties"] or 0.0))
        for r in rows
    }


def rank_sum_one_vs_rest(df: DataFrame, value: str, label: str, labels: Sequence) -> list[dict]:
    """For each label: U of its rows against all other labelled rows, from one
    shared ranking."""
    k = len(labels)
    cols = [f"c{i}" for i in range(k)]
    counts = counts_by_value(df, value, q(label), list(labels)).withColumn("t", sum((F.col(c) for c in cols), F.lit(0)))
    below = with_totals_below(counts, cols + ["t"], "v")
    aggs = [F.sum(c).alias(f"n{i}") for i, c in enumerate(cols)]
    aggs.append(F.sum(F.pow(F.col("t").cast("double"), 3) - F.col("t").cast("double")).alias("ties"))
    for i, c in enumerate(cols):
        rest_below = F.col("t_below") - F.col(f"{c}_below")
        rest_here = F.col("t") - F.col(c)
        aggs.append(F.sum(F.col(c).cast("double") * (rest_below.cast("double") + rest_here.cast("double") / 2)).alias(f"u{i}"))
    r = below.agg(*aggs).first()
    total = sum(int(r[f"n{i}"] or 0) for i in range(k))
    out = []
    for i, lab in enumerate(labels):
        n_in = int(r[f"n{i}"] or 0)
        s = u_summary(n_in, total - n_in, float(r[f"u{i}"] or 0.0), float(r["ties"] or 0.0))
        s["label"] = lab
        out.append(s)
    return out
