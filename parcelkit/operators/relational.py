"""Projections, filters, joins and reshaping: the relational building blocks.

Every function maps DataFrames to a DataFrame lazily, so Catalyst pushes the
filters and column choices of a whole plan down to the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.functions.columns import q


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keeps the named columns in the given order."""
    return df.select(*[q(c) for c in columns])


def drop_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drops the named columns; names that are already gone are ignored."""
    present = set(df.columns)
    return df.drop(*[c for c in columns if c in present])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames columns by mapping; absent source names are ignored."""
    present = set(df.columns)
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in present})


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keeps rows in which every named column has a value."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & q(c).isNotNull()
    return df.filter(cond)


def filter_in_list(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Keeps rows whose value is one of ``values``; nulls fail."""
    return df.filter(q(column).isin(list(values)))


def filter_caps(df: DataFrame, caps: Mapping[str, float]) -> DataFrame:
    """Keeps rows strictly under every cap; a null fails its cap."""
    cond = F.lit(True)
    for c, cap in caps.items():
        cond = cond & (q(c) < F.lit(cap))
    return df.filter(cond)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keeps rows equal to ``value``."""
    return df.filter(q(column) == F.lit(value))


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Removes rows equal to ``value``; rows where the column is null stay."""
    return df.filter(~q(column).eqNullSafe(F.lit(value)))


def group_max(facts: DataFrame, key: str, column: str) -> DataFrame:
    """Greatest non-null ``column`` per ``key``, with map-side partial aggregation."""
    return facts.groupBy(q(key)).agg(F.max(q(column)).alias(column))


def latest_per_key(facts: DataFrame, key: str, date: str) -> DataFrame:
    """Every fact on the latest date of its key; ties on that date are all kept.

    Equivalent to joining the facts to ``group_max`` on (key, date), but in one
    shuffle: ``rank() = 1`` is planned as a window group limit, which already
    drops non-latest rows on the map side before the exchange. Facts with a
    null key or date never match and are dropped.
    """
    w = Window.partitionBy(q(key)).orderBy(q(date).desc())
    return (
        facts.filter(q(key).isNotNull() & q(date).isNotNull())
        .withColumn("_latest_rank", F.rank().over(w))
        .filter(F.col("_latest_rank") == 1)
        .drop("_latest_rank")
    )


def join_aggregate(entities: DataFrame, aggregated: DataFrame, key: str) -> DataFrame:
    """Inner join to an aggregate; entities without a match drop out."""
    return entities.join(aggregated, on=key, how="inner")


def join_lookups(df: DataFrame, lookups: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Left joins that decode codes into descriptions.

    No broadcast hint: the planner broadcasts a lookup only when its measured
    size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a
    sort-merge join otherwise, and adaptive execution re-checks at run time.
    Lookup keys are unique, so no row is repeated.
    """
    out = df
    for lookup, key in lookups:
        out = out.join(lookup, on=key, how="left")
    return out


def attach_by_key(left: DataFrame, right: DataFrame, key: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Attaches columns of ``right`` to ``left`` by row key (left join)."""
    keys = [key] if isinstance(key, str) else list(key)
    return left.join(right.select(*[q(k) for k in keys], *[q(c) for c in columns]), on=keys, how="left")


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Union all by column name; columns a frame lacks become null, duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var_name: str = "measurement",
         value_name: str = "value") -> DataFrame:
    """Wide to long: one row per input row and measure."""
    return df.select(*[q(c) for c in ids], *[q(c).cast("double").alias(c) for c in values]).unpivot(
        list(ids), list(values), var_name, value_name
    )
