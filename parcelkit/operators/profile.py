"""Profiling: column info, missing values, summary statistics, value counts,
bins, roles and cross tabulations.

Every profile scans its input once for all columns together (one wide
aggregate, or one unpivot feeding one grouped aggregate); the number of jobs
never grows with the number of columns.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelkit.functions.columns import q
from parcelkit.operators.quantiles import quantile_table
from parcelkit.operators.sampling import sort_with_position
from parcelkit.operators.stats import paired_counts

CATEGORICAL_MAX_DISTINCT = 12


def _explode_structs(df: DataFrame, structs: list[Column]) -> DataFrame:
    return df.select(F.explode(F.array(*structs)).alias("_s")).select("_s.*")


def long_values(df: DataFrame, columns: Sequence[str], as_type: str = "double") -> DataFrame:
    """(column_name, value) for every row and column, values cast to one type.

    Spark's unpivot (an Expand node) keeps the generated code small however
    many columns there are, where one wide expression per column would not.
    """
    plain = all(re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", c) for c in columns) and len(set(columns)) == len(columns)
    if plain:
        typed = df.select(*[q(c).cast(as_type).alias(c) for c in columns])
        return typed.unpivot([], list(columns), "column_name", "value")
    names = [f"c{i}" for i in range(len(columns))]
    typed = df.select(*[q(c).cast(as_type).alias(n) for c, n in zip(columns, names)])
    long = typed.unpivot([], names, "_k", "value")
    label = F.element_at(F.array(*[F.lit(c) for c in columns]), F.substring("_k", 2, 10).cast("int") + 1)
    return long.select(label.alias("column_name"), "value")


def column_info(df: DataFrame) -> DataFrame:
    """Position (1-based), name, Spark type name and non-null count of each column."""
    row = df.agg(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.count(q(f.name)).alias("non_null"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        ).alias("_a")
    )
    return row.select(F.explode("_a").alias("_s")).select("_s.*")


def nulls_by_column(df: DataFrame) -> DataFrame:
    """Rows missing each column, as a number and a percentage of all rows."""
    held = df.agg(F.count(F.lit(1)).alias("_n"), F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.count(q(c)).alias("held")) for c in df.columns
    ]).alias("_a")).filter("_n > 0")
    missing = F.col("_n") - F.col("held")
    return held.select("_n", F.explode("_a").alias("_s")).select("_n", "_s.*").select(
        "column_name", missing.alias("num_rows_missing"), (F.lit(100.0) * missing / F.col("_n")).alias("percent_rows_missing"))


def nulls_by_row(df: DataFrame) -> DataFrame:
    """How many rows miss each number of columns; counts that occur only."""
    ncols = len(df.columns)
    missing = F.lit(0)
    for c in df.columns:
        missing = missing + q(c).isNull().cast("long")
    return (
        df.select(missing.alias("num_cols_missing"))
        .groupBy("num_cols_missing")
        .agg(F.count(F.lit(1)).alias("num_rows"))
        .select(
            F.col("num_cols_missing").cast("long"),
            (F.lit(100.0) * F.col("num_cols_missing") / F.lit(float(ncols))).alias("percent_cols_missing"),
            "num_rows",
        )
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles, max and range per column,
    over its non-null values. Quartiles interpolate linearly (1, 2, 3, 4 gives
    1.75, 2.5, 3.25) and are exact order statistics."""
    found = quantile_table(long_values(df, columns), "value", [0.25, 0.5, 0.75], ["column_name"])
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(found, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max",
        (F.col("max") - F.col("min")).alias("range"),
    )


def describe_by_group(df: DataFrame, value: str, group: str) -> DataFrame:
    """The same statistics of ``value`` per non-null group, without the range."""
    found = quantile_table(df.filter(q(group).isNotNull()), value, [0.25, 0.5, 0.75], [group])
    return found.select(
        q(group), "count", "mean", "std", "min",
        F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max",
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count of each distinct non-null value per column, ranked within the
    column by count (largest first), ties by value in binary order."""
    counts = (
        long_values(df, columns, "string")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = sort_with_position(
        counts, [F.col("count").desc(), F.col("value").cast("binary")], position_col="rank", group_cols=["column_name"]
    )
    return ranked.select("column_name", "value", "count", F.col("rank").cast("int"))


def min_max(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple]:
    """(min, max) of each column's non-null values, one job."""
    rows = long_values(df, columns).groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi")).collect()
    got = {r["column_name"]: (r["lo"], r["hi"]) for r in rows}
    return {c: got.get(c, (None, None)) for c in columns}


def right_closed_edges(lo: float, hi: float, bins: int = 10) -> list[float]:
    """Equal-width edges from lo to hi, the first lowered by 0.1% of the range
    so the minimum falls in bin 1; a constant spans 0.1% either side."""
    if lo == hi:
        a = lo - 0.001 * abs(lo) if lo != 0 else -0.001
        b = hi + 0.001 * abs(hi) if hi != 0 else 0.001
        return [float(x) for x in np.linspace(a, b, bins + 1)]
    edges = [float(x) for x in np.linspace(lo, hi, bins + 1)]
    edges[0] -= (hi - lo) * 0.001
    return edges


def left_closed_edges(lo: float, hi: float, bins: int = 10) -> list[float]:
    """Equal-width edges from lo to hi; a constant spans 0.5 either side."""
    if lo == hi:
        return [float(x) for x in np.linspace(lo - 0.5, hi + 0.5, bins + 1)]
    return [float(x) for x in np.linspace(lo, hi, bins + 1)]


def _clamp(b: Column, bins: int) -> Column:
    return F.least(F.greatest(b, F.lit(1)), F.lit(bins))


def right_closed_bin(v: Column, edges: Column, bins: int = 10) -> Column:
    """Bin b (1-based) with ``edges[b-1] < v <= edges[b]``, given all bins + 1
    edges as an array column: an estimate from the width, then one exact
    comparison with each neighbouring edge."""
    lo, hi = F.element_at(edges, 1), F.element_at(edges, bins + 1)
    est = _clamp(F.ceil((v - lo) / ((hi - lo) / F.lit(float(bins)))).cast("int"), bins)
    est = F.when((est > 1) & (v <= F.element_at(edges, est)), est - 1).otherwise(est)
    return F.when((est < bins) & (v > F.element_at(edges, est + 1)), est + 1).otherwise(est)


def left_closed_bin(v: Column, edges: Column, bins: int = 10) -> Column:
    """Bin b with ``edges[b-1] <= v < edges[b]``; the last bin also holds the top edge."""
    lo, hi = F.element_at(edges, 1), F.element_at(edges, bins + 1)
    est = _clamp((F.floor((v - lo) / ((hi - lo) / F.lit(float(bins)))) + 1).cast("int"), bins)
    est = F.when((est > 1) & (v < F.element_at(edges, est)), est - 1).otherwise(est)
    return F.when((est < bins) & (v >= F.element_at(edges, est + 1)), est + 1).otherwise(est)


def binned_counts_frame(df: DataFrame, columns: Sequence[str], edges_of, bin_of, bins: int = 10) -> DataFrame:
    """Counts per (column, bin) with empty bins kept; columns without values
    give no rows. ``edges_of(lo, hi)`` gives the edges, ``bin_of(v, inner)`` the bin.

    The values are unpivoted once and meet their column's edges through a
    broadcast of a table with one row per column.
    """
    spark = df.sparkSession
    long = long_values(df, columns)
    ranges = min_max(df, columns)
    edges = {c: edges_of(lo, hi, bins) for c, (lo, hi) in ranges.items() if lo is not None}
    used = [c for c in columns if c in edges]
    grid = spark.createDataFrame(
        [(c, b, edges[c][b - 1], edges[c][b]) for c in used for b in range(1, bins + 1)],
        "column_name string, bin int, lower double, upper double",
    )
    if not used:
        return grid.withColumn("count", F.lit(0).cast("long"))
    inner = spark.createDataFrame([(c, edges[c]) for c in used], "column_name string, edges array<double>")
    counts = (
        long.filter(F.col("value").isNotNull())
        .join(F.broadcast(inner), on="column_name")
        .select("column_name", bin_of(F.col("value"), F.col("edges"), bins).cast("int").alias("bin"))
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return grid.join(counts, on=["column_name", "bin"], how="left").select(
        "column_name", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def binned_counts(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Ten equal-width, right-closed bins per column; 0 to 10 gives
    2, 1, 1, 1, 1, 1, 1, 1, 1, 1."""
    return binned_counts_frame(df, columns, right_closed_edges, right_closed_bin, bins)


def frequency_table(df: DataFrame, column: str) -> DataFrame:
    """Each distinct non-null value with its count and its percentage of the
    non-null rows, rounded to two places half to even."""
    counts = df.filter(q(column).isNotNull()).groupBy(q(column).alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = df.agg(F.count(q(column)).alias("n")).first()["n"]
    return counts.select(
        "value", "count", F.bround(F.lit(100.0) * F.col("count") / F.lit(float(total or 1)), 2).alias("percent")
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Exact distinct non-null values per column: one shuffle of (column,
    value) pairs, de-duplicated on the map side."""
    typed = df.select(
        *[
            # Compare text exactly and numbers by value.
            (q(c) if isinstance(df.schema[c].dataType, T.StringType) else q(c).cast("string")).alias(c)
            for c in columns
        ]
    )
    pairs = long_values(typed, columns, "string")
    rows = (
        pairs.filter(F.col("value").isNotNull())
        .distinct()
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    got = {r["column_name"]: int(r["n"]) for r in rows}
    return {c: got.get(c, 0) for c in columns}


def column_roles(df: DataFrame, max_distinct: int = CATEGORICAL_MAX_DISTINCT) -> DataFrame:
    """Categorical when text, a one-byte indicator, or at most ``max_distinct``
    distinct non-null values; otherwise quantitative."""
    spark = df.sparkSession
    counts = distinct_counts(df, df.columns)
    rows = []
    for f in df.schema.fields:
        n = counts[f.name]
        cat = isinstance(f.dataType, (T.StringType, T.ByteType)) or n <= max_distinct
        rows.append((f.name, f.dataType.simpleString(), n, "categorical" if cat else "quantitative"))
    return spark.createDataFrame(rows, "column_name string, data_type string, n_distinct bigint, role string")


def roles_of(df: DataFrame, max_distinct: int = CATEGORICAL_MAX_DISTINCT) -> tuple[list[str], list[str]]:
    """(categorical, quantitative) column names, in table order."""
    counts = distinct_counts(df, df.columns)
    cat, quant = [], []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.ByteType)) or counts[f.name] <= max_distinct:
            cat.append(f.name)
        else:
            quant.append(f.name)
    return cat, quant


def crosstab_margins(df: DataFrame, a: str, b: str, total_label: str = "All") -> DataFrame:
    """Zero-filled counts of every (a, b) pair of occurring values, plus row,
    column and grand totals labelled ``total_label``; values as text."""
    texts = df.select(q(a).cast("string").alias("a"), q(b).cast("string").alias("b"))
    pairs = paired_counts(texts, "a", "b")
    label = F.lit(total_label)
    margins = [
        pairs.select("a", label.alias("b"), F.col("n_a").alias("n")).distinct(),
        pairs.select(label.alias("a"), "b", F.col("n_b").alias("n")).distinct(),
        pairs.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(label.alias("a"), label.alias("b"), "n"),
    ]
    out = pairs.select("a", "b", "n")
    for m in margins:
        out = out.unionByName(m)
    return out.select(F.col("a").alias(a), F.col("b").alias(b), "n")


def mean_median(df: DataFrame, column: str) -> DataFrame:
    """n, mean and median (average of the middle two when n is even) of the
    non-null values."""
    found = quantile_table(df, column, [0.5])
    one = df.sparkSession.range(1).join(found, F.lit(True), "left")
    return one.select(F.coalesce("count", F.lit(0)).cast("long").alias("n"), "mean", F.col("q0").alias("median"))


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """``percentile_approx`` per column in one pass; each value is a value of
    the column whose rank is within ``n / accuracy`` of the exact rank."""
    names = [f"q{int(round(p * 100))}" for p in probs]
    agg = long_values(df, columns).groupBy("column_name").agg(
        F.percentile_approx("value", list(probs), accuracy).alias("_q")
    )
    present = agg.select("column_name", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    spark = df.sparkSession
    every = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return every.join(present, on="column_name", how="left")


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct non-null values per column, in one
    pass with one sketch per column; relative standard deviation ``rsd``.
    Values enter the sketch as 64-bit hashes of their exact bytes."""
    hashed = df.select(*[F.when(q(c).isNotNull(), F.xxhash64(q(c))).alias(c) for c in df.columns])
    agg = (
        long_values(hashed, df.columns, "long")
        .groupBy("column_name")
        .agg(F.approx_count_distinct("value", rsd).cast("long").alias("n_distinct_approx"))
    )
    every = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return every.join(agg, on="column_name", how="left").select(
        "column_name", F.coalesce("n_distinct_approx", F.lit(0)).cast("long").alias("n_distinct_approx")
    )


def shape(df: DataFrame) -> tuple[int, int]:
    return df.count(), len(df.columns)


def preview_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key, transposed: one row per column,
    with values as text in ``r1 .. rn``."""
    spark = df.sparkSession
    top = df.orderBy(q(key)).limit(n).select(*[q(c).cast("string").alias(c) for c in df.columns]).collect()
    rows = []
    for i, c in enumerate(df.columns):
        vals = [r[c] for r in top] + [None] * (n - len(top))
        rows.append((i + 1, c, *vals))
    cols = ", ".join(f"r{j + 1} string" for j in range(n))
    return spark.createDataFrame(rows, f"position int, column_name string, {cols}")



def numeric_columns_of(df: DataFrame) -> list[str]:
    kinds = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def string_columns_of(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
