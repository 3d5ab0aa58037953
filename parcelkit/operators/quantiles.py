"""Exact order statistics and quantiles of any number of groups of any size.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer of one task. Here the wanted values are selected in two passes:

1. one aggregate per group gives its size and, from a bounded summary, a narrow
   range of values around each wanted quantile;
2. values inside these ranges are counted one by one and all others by the gap
   between ranges that they fall in. Running totals of the counts then show
   which value holds each wanted rank.

The summary only decides how few values are counted one by one. If a range misses
its rank, the group is done again with all of its values, so results are
always those of a full sort. Sizes, ranges and ranks live in tables; nothing per
group reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelkit.functions.columns import q
from parcelkit.operators.totals import group_key, with_totals_below
from parcelkit.sources.storage import new_table_path, write_and_read

# The summary places a value within n / ACCURACY ranks; ranges reach MARGIN times as far.
ACCURACY = 1_000
MARGIN = 4


def _keyed_values(df: DataFrame, value: Column | str, group_cols: Sequence[str]) -> DataFrame:
    v = q(value) if isinstance(value, str) else value
    rows = df.select(group_key(group_cols).alias("_key"), v.alias("_v"))
    if isinstance(rows.schema["_v"].dataType, (T.DoubleType, T.FloatType)):
        rows = rows.withColumn("_v", F.when(~F.isnan("_v"), F.col("_v")))
    return rows


def _summary(rows: DataFrame, probs: Sequence[float], accuracy: int, moments: bool) -> DataFrame:
    """One stored row per group: ``n``, ``min``, ``max``, moments if asked for, and
    the range ``lo<i>`` to ``hi<i>`` around each quantile. A group no larger
    than its summary keeps its whole range."""
    reach = MARGIN / accuracy
    edges = [e for p in probs for e in (max(0.0, p - reach), min(1.0, p + reach))]
    extra = [F.avg("_v").alias("mean"), F.stddev_samp("_v").alias("std")] if moments else []
    found = rows.groupBy("_key").agg(
        F.count("_v").alias("n"), F.min("_v").alias("min"), F.max("_v").alias("max"), *extra,
        F.percentile_approx("_v", edges, accuracy).alias("_edges"),
    )
    small = F.col("n") <= accuracy
    ranges = {}
    for i in range(len(probs)):
        ranges[f"lo{i}"] = F.when(small, F.col("min")).otherwise(F.col("_edges")[2 * i])
        ranges[f"hi{i}"] = F.when(small, F.col("max")).otherwise(F.col("_edges")[2 * i + 1])
    return write_and_read(found.withColumns(ranges).drop("_edges"), new_table_path(rows.sparkSession, "summary"))


def _select(rows: DataFrame, groups: DataFrame, n_ranges: int, ranks: Callable[[Column], Column]) -> DataFrame:
    """One stored row per group and wanted rank: the count cell that holds it."""
    v = F.col("_v")
    inside, gap = F.lit(False), F.lit(0)
    for i in range(n_ranges):
        inside = inside | ((v >= F.col(f"lo{i}")) & (v <= F.col(f"hi{i}")))
        gap = gap + (v > F.col(f"hi{i}")).cast("int")
    bounds = groups.select("_key", *[f"{e}{i}" for i in range(n_ranges) for e in ("lo", "hi")])
    cells = (
        rows.filter(v.isNotNull())
        .join(bounds, "_key")
        .groupBy("_key", gap.alias("_gap"), F.when(inside, v).alias("value"))
        .agg(F.count(F.lit(1)).alias("equal"), F.min("_v").alias("_first"))
        .select(F.col("_key").alias("_group"), "value", "equal", "_first")
    )
    return _at_ranks(cells, groups, ranks)


def _at_ranks(cells: DataFrame, groups: DataFrame, ranks: Callable[[Column], Column]) -> DataFrame:
    placed = with_totals_below(cells, ["equal"], "_first", ["_group"]).withColumnRenamed("_group", "_key")
    start, stop = F.col("equal_below"), F.col("equal_below") + F.col("equal")
    held = F.filter("_ranks", lambda r: (r >= start) & (r < stop))
    wanted = groups.select("_key", F.array_distinct(ranks(F.col("n"))).alias("_ranks"))
    hits = placed.join(wanted, "_key").select(
        "_key", F.explode(held).alias("rank"), "value", F.col("equal_below").alias("below"), "equal"
    )
    return write_and_read(hits, new_table_path(cells.sparkSession, "ranks"))


def _order_statistics(rows, probs, ranks, accuracy, moments=False) -> tuple[DataFrame, DataFrame]:
    groups = _summary(rows, probs, accuracy, moments)
    hits = _select(rows, groups, len(probs), ranks)
    missed = hits.filter(F.col("value").isNull()).select("_key").distinct()
    if not missed.isEmpty():
        whole = groups.join(missed, "_key", "left_semi").withColumns({"lo0": F.col("min"), "hi0": F.col("max")})
        again = _select(rows, whole, 1, ranks)
        hits = hits.join(missed, "_key", "left_anti").unionByName(again)
    return groups, hits


def order_statistics(
    df: DataFrame,
    value: Column | str,
    probs: Sequence[float],
    ranks: Callable[[Column], Column],
    group_cols: Sequence[str] = (),
    *,
    accuracy: int = ACCURACY,
) -> DataFrame:
    """The values at given ranks among the non-null values of each group.

    ``ranks`` turns the column of group sizes into an array of 0-based ranks, and
    ``probs`` says roughly where in the group they lie. One row per group and
    rank: the group columns, ``n``, ``rank``, ``value``, how many values lie
    ``below`` it and how many ``equal`` it. Groups without values have no rows.
    """
    groups, hits = _order_statistics(_keyed_values(df, value, group_cols), probs, ranks, accuracy)
    return groups.select("_key", "n").join(hits, "_key").select(
        *_group_columns(group_cols), "n", "rank", "value", "below", "equal"
    )


def _group_columns(group_cols: Sequence[str]) -> list[Column]:
    return [F.col(f"_key.g{i}").alias(g) for i, g in enumerate(group_cols)]


def quantile_table(
    df: DataFrame,
    value: Column | str,
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    *,
    accuracy: int = ACCURACY,
) -> DataFrame:
    """One row per group: the group columns, ``count``, ``mean``, ``std``,
    ``min`` and ``max`` of the non-null values, and their exact quantiles ``q0``,
    ``q1`` ... in the order of ``probs``, interpolated linearly between order
    statistics (1, 2, 3, 4 gives 1.75, 2.5, 3.25 for the quartiles). A group
    without values has a count of 0 and nulls."""
    v = (q(value) if isinstance(value, str) else value).cast("double")
    groups, hits = _order_statistics(_keyed_values(df, v, group_cols), probs, _ranks_around(probs), accuracy, moments=True)
    return _interpolated(groups, hits, probs).select(
        *_group_columns(group_cols), F.col("n").alias("count"), "mean", "std", "min", "max", *[f"q{i}" for i in range(len(probs))]
    )


def quantiles_of_counts(counts: DataFrame, probs: Sequence[float]) -> DataFrame:
    """The quantiles of values counted already: one row (g, v, n) per group and
    different value in, one row (g, count, q0, q1 ...) per group out."""
    cells = counts.select(F.col("g").alias("_group"), F.col("v").alias("value"), F.col("n").alias("equal"), F.col("v").alias("_first"))
    groups = counts.groupBy(F.col("g").alias("_key")).agg(F.sum("n").alias("n"))
    found = _interpolated(groups, _at_ranks(cells, groups, _ranks_around(probs)), probs)
    return found.select(F.col("_key").alias("g"), F.col("n").alias("count"), *[f"q{i}" for i in range(len(probs))])


def _position(p: float, n: Column) -> Column:
    return F.lit(float(p)) * (n - 1)


def _ranks_around(probs: Sequence[float]) -> Callable[[Column], Column]:
    return lambda n: F.array(*[f(_position(p, n)).cast("long") for p in probs for f in (F.floor, F.ceil)])


def _interpolated(groups: DataFrame, hits: DataFrame, probs: Sequence[float]) -> DataFrame:
    """The groups with their quantiles ``q0``, ``q1`` ... between the values at whole ranks."""
    # At most two ranks per quantile and group.
    at = hits.groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("_at"))
    out = {}
    for i, p in enumerate(probs):
        pos = _position(p, F.col("n"))
        a, b = F.col("_at")[F.floor(pos).cast("long")], F.col("_at")[F.ceil(pos).cast("long")]
        out[f"q{i}"] = a + (b - a) * (pos - F.floor(pos))
    return groups.join(at, "_key", "left").withColumns(out)


def quantiles(df: DataFrame, value: Column | str, probs: Sequence[float]) -> list[float] | None:
    """The quantiles of all non-null values; None if there are none."""
    row = quantile_table(df, value, probs).first()
    return None if row is None or not row["count"] else [row[f"q{i}"] for i in range(len(probs))]
