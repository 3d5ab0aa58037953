"""Missing values and outliers.

Each statistic a cleaning step needs (a mode, non-null counts, quartiles) is one
distributed aggregate whose few scalars come back as literals; the row-level
work stays a lazy filter or projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelkit.functions.columns import q, round_half_even
from parcelkit.operators.quantiles import quantiles


def mode_and_counts(df: DataFrame, mode_col: str, count_cols: Sequence[str]) -> tuple[object, int, dict[str, int]]:
    """In one job: the most frequent non-null value of ``mode_col`` (the
    smallest on ties), the row count, and the non-null count of each of
    ``count_cols``.

    Rows are first grouped by the mode column with map-side partial
    aggregation, so a value held by a third of all rows costs no more than any
    other; the second level is a global aggregate of those groups.
    """
    per_value = df.groupBy(q(mode_col).alias("_m")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(q(c)).alias(f"_c{i}") for i, c in enumerate(count_cols)]
    )
    m = F.col("_m")
    order_key = -m if _is_numeric(df.schema[mode_col].dataType) else F.lit(0)
    row = per_value.agg(
        F.max(F.when(m.isNotNull(), F.struct(F.col("_rows"), order_key.alias("_k"), m.alias("_v")))).alias("best"),
        F.sum("_rows").alias("_rows"),
        *[F.sum(f"_c{i}").alias(f"_c{i}") for i in range(len(count_cols))],
    ).first()
    best = row["best"]
    mode = None if best is None else best["_v"]
    n = int(row["_rows"] or 0)
    counts = {c: int(row[f"_c{i}"] or 0) for i, c in enumerate(count_cols)}
    return mode, n, counts


def _is_numeric(t: T.DataType) -> bool:
    return isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType))


def impute_mode(df: DataFrame, column: str, out_column: str) -> tuple[DataFrame, object]:
    """Adds ``out_column``: ``column`` with nulls replaced by its most frequent
    value (the smallest on ties). Returns the frame and the fitted value."""
    mode, _, _ = mode_and_counts(df, column, [])
    return df.withColumn(out_column, F.coalesce(q(column), F.lit(mode).cast(df.schema[column].dataType))), mode


def non_null_count(columns: Sequence[str]) -> Column:
    total = F.lit(0)
    for c in columns:
        total = total + q(c).isNotNull().cast("int")
    return total


def prune_missing_values(
    df: DataFrame,
    column_prop: float = 0.5,
    row_prop: float = 0.7,
    exclude: Sequence[str] = ("id",),
    counts: tuple[int, Mapping[str, int]] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Drops sparse columns, then sparse rows.

    A column stays when it has at least ``round(column_prop * rows)`` values
    (half to even: five rows at 0.5 need 2). A row stays when it has at least
    ``round(row_prop * kept columns)`` values among the kept columns. Columns in
    ``exclude`` are neither counted nor dropped. ``counts`` may carry
    ``(rows, non-null per column)`` from an aggregate the caller already ran.
    """
    candidates = [c for c in df.columns if c not in exclude]
    if counts is None:
        row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(q(c)).alias(f"_c{i}") for i, c in enumerate(candidates)]).first()
        n = int(row["_n"])
        per_col = {c: int(row[f"_c{i}"]) for i, c in enumerate(candidates)}
    else:
        n, per_col = counts
    col_threshold = round_half_even(column_prop * n)
    kept = [c for c in candidates if per_col[c] >= col_threshold]
    row_threshold = round_half_even(row_prop * len(kept))
    out = df.select(*[q(c) for c in df.columns if c in exclude or c in kept])
    out = out.filter(non_null_count(kept) >= F.lit(row_threshold))
    return out, kept


def drop_sparse_columns(df: DataFrame, prop: float = 0.5, exclude: Sequence[str] = ("id",)) -> DataFrame:
    """Keeps columns with at least ``round(prop * rows)`` non-null values."""
    candidates = [c for c in df.columns if c not in exclude]
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(q(c)).alias(f"_c{i}") for i, c in enumerate(candidates)]).first()
    threshold = round_half_even(prop * int(row["_n"]))
    kept = {c for i, c in enumerate(candidates) if int(row[f"_c{i}"]) >= threshold}
    return df.select(*[q(c) for c in df.columns if c in exclude or c in kept])


def drop_sparse_rows(df: DataFrame, prop: float = 0.7, exclude: Sequence[str] = ("id",)) -> DataFrame:
    """Keeps rows with at least ``round(prop * columns)`` non-null values."""
    cols = [c for c in df.columns if c not in exclude]
    return df.filter(non_null_count(cols) >= F.lit(round_half_even(prop * len(cols))))


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drops rows with a null in any (or any listed) column."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def fill_constants(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Fills nulls per column with a constant. A fractional fill of an
    integral column widens the column to double instead of truncating."""
    exprs = {}
    for c, value in fills.items():
        if c not in df.columns:
            continue
        t = df.schema[c].dataType
        if isinstance(value, float) and not value.is_integer() and not isinstance(t, (T.DoubleType, T.FloatType)):
            exprs[c] = F.coalesce(q(c).cast("double"), F.lit(value))
        else:
            exprs[c] = F.coalesce(q(c), F.lit(value).cast(t))
    return df.withColumns(exprs) if exprs else df


def iqr_bounds(df: DataFrame, column: str, k: float) -> tuple[float, float] | None:
    """``(q1 - k*IQR, q3 + k*IQR)`` with linearly interpolated quartiles."""
    qs = quantiles(df, column, [0.25, 0.75])
    if qs is None:
        return None
    q1, q3 = qs
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def remove_outliers_iqr(df: DataFrame, columns: Sequence[str], k: float = 1.0) -> DataFrame:
    """Keeps rows with ``lower < x < upper`` (both strict) for each column in
    turn; each column's quartiles come from the rows the previous ones kept.
    Nulls fail, and a column with zero IQR removes every row."""
    out = df
    for c in columns:
        bounds = iqr_bounds(out, c, k)
        if bounds is None:
            out = out.filter(F.lit(False))
            continue
        lo, hi = bounds
        out = out.filter((q(c) > F.lit(lo)) & (q(c) < F.lit(hi)))
    return out
