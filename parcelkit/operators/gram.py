"""Pairwise sums of products for many columns in one pass.

Correlation matrices, trend lines and least-squares fits all need, for each
pair of columns (a, b), sums over the rows where both are present: n, sum a,
sum b, sum a^2, sum b^2, sum ab. Written as a Spark aggregate that is six
aggregate expressions per pair, which for dozens of columns means thousands
of expressions and generated code past the JVM's method size limit.

Instead each task multiplies its Arrow batches as matrices (the products of
the masked, shifted value matrix with itself), emits one row per pair, and a
small grouped sum adds the batches up. The work per row is a few BLAS
operations, and what is shuffled is one row per pair per batch.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.columns import q

_SCHEMA = "i int, j int, n long, sa double, sb double, saa double, sbb double, sab double"


def _batch_sums(p: int, complete_rows: bool):
    iu, ju = np.triu_indices(p)

    def run(batches):
        acc = None
        for pdf in batches:
            a = pdf.to_numpy(dtype=float, na_value=np.nan)
            if complete_rows:
                a = a[~np.isnan(a).any(axis=1)]
            m = (~np.isnan(a)).astype(float)
            x = np.where(m > 0, a, 0.0)
            x2 = x * x
            part = (m.T @ m, x.T @ m, x2.T @ m, x.T @ x)
            acc = part if acc is None else tuple(u + v for u, v in zip(acc, part))
        if acc is None:
            return
        n, xm, x2m, xx = acc
        yield pd.DataFrame(
            {
                "i": iu.astype("int32"),
                "j": ju.astype("int32"),
                "n": n[iu, ju].round().astype("int64"),
                "sa": xm[iu, ju],
                "sb": xm[ju, iu],
                "saa": x2m[iu, ju],
                "sbb": x2m[ju, iu],
                "sab": xx[iu, ju],
            }
        )

    return run


def shifts(df: DataFrame, exprs: Sequence[Column]) -> list[float]:
    """A centre per column (its mean), subtracted before the products so the
    sums stay accurate for columns with a large mean and a small spread."""
    cols = [e.cast("double").alias(f"c{k}") for k, e in enumerate(exprs)]
    long = df.select(*cols).unpivot([], [f"c{k}" for k in range(len(cols))], "k", "v")
    rows = long.groupBy("k").agg(F.avg("v").alias("m")).collect()
    got = {r["k"]: r["m"] for r in rows}
    return [float(got.get(f"c{k}") or 0.0) for k in range(len(cols))]


def pairwise_sums(
    df: DataFrame, columns: Sequence[str | tuple[str, Column]], complete_rows: bool = False, centre: bool = True
) -> tuple[list[str], list[float], dict[tuple[int, int], tuple]]:
    """Sums over rows for every pair i <= j of the given columns, after
    subtracting each column's shift. With ``complete_rows`` only rows with no
    null among the columns count (as a regression needs); otherwise each pair
    uses the rows where both are present.

    Returns (names, shifts, {(i, j): (n, sa, sb, saa, sbb, sab)}).
    """
    named = [(c, q(c)) if isinstance(c, str) else c for c in columns]
    exprs = [e.cast("double") for _, e in named]
    shift = shifts(df, exprs) if centre else [0.0] * len(exprs)
    frame = df.select(*[(e - F.lit(s)).alias(f"c{k}") for k, (e, s) in enumerate(zip(exprs, shift))])
    sums = (
        frame.mapInPandas(_batch_sums(len(named), complete_rows), _SCHEMA)
        .groupBy("i", "j")
        .agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
        .collect()
    )
    out = {(r["i"], r["j"]): (int(r["n"]), r["sa"], r["sb"], r["saa"], r["sbb"], r["sab"]) for r in sums}
    return [name for name, _ in named], shift, out


def pair_statistics(sums: tuple) -> tuple:
    """(n, mean_a_offset, mean_b_offset, sxx, syy, sxy) from shifted sums:
    the centred sums of squares and cross products about the pair's own means."""
    n, sa, sb, saa, sbb, sab = sums
    if n == 0:
        return 0, None, None, None, None, None
    ma, mb = sa / n, sb / n
    sxx = max(saa - n * ma * ma, 0.0)
    syy = max(sbb - n * mb * mb, 0.0)
    sxy = sab - n * ma * mb
    return n, ma, mb, sxx, syy, sxy
