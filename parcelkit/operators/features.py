"""Indicator encoding and scaling, fitted on one split and applied to all.

A fit is one aggregate over the fitting rows; the fitted object is immutable
and its ``transform`` is a plain projection with the fitted values as
literals, so applying it to any split costs no extra pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.columns import q

MAX_LEVELS = 1000


@dataclass(frozen=True)
class ScalerModel:
    """``(x - offset) / scale`` per column."""

    kind: str
    params: tuple[tuple[str, float | None, float], ...]

    def expressions(self) -> dict[str, Column]:
        return {
            c: ((q(c).cast("double") - F.lit(off)) / F.lit(scale)) if off is not None else F.lit(None).cast("double")
            for c, off, scale in self.params
        }

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.expressions())

    @property
    def columns(self) -> list[str]:
        return [c for c, _, _ in self.params]


def _fit_rows(df: DataFrame, fit_on: Column | None) -> DataFrame:
    return df if fit_on is None else df.filter(fit_on)


def fit_min_max(df: DataFrame, columns: Sequence[str], fit_on: Column | None = None) -> ScalerModel:
    """Min-max scaling fitted on the rows matching ``fit_on``; a zero range
    divides by 1. Nothing is clipped, so other rows may fall outside [0, 1]."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.min(q(c)).cast("double").alias(f"lo{i}"), F.max(q(c)).cast("double").alias(f"hi{i}")]
    row = _fit_rows(df, fit_on).agg(*aggs).first()
    params = []
    for i, c in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        rng = (hi - lo) if lo is not None else None
        params.append((c, lo, rng if rng else 1.0))
    return ScalerModel("min_max", tuple(params))


def fit_standard(df: DataFrame, columns: Sequence[str], fit_on: Column | None = None) -> ScalerModel:
    """Standard scaling with mean and population deviation of the fitting
    rows; a zero deviation divides by 1."""
    aggs = []
    for i, c in enumerate(columns):
        x = q(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = _fit_rows(df, fit_on).agg(*aggs).first()
    params = []
    for i, c in enumerate(columns):
        m, s = row[f"m{i}"], row[f"s{i}"]
        params.append((c, m, s if s else 1.0))
    return ScalerModel("standard", tuple(params))


def indicator_name(column: str, value) -> str:
    return f"{column}_{value}"


def indicator(column: str, value) -> Column:
    """1 where the column equals ``value``, else 0 (null gives 0)."""
    return q(column).eqNullSafe(F.lit(value)).cast("tinyint")


@dataclass(frozen=True)
class OneHotModel:
    vocabulary: tuple[tuple[str, tuple], ...]

    def transform(self, df: DataFrame, drop_source: bool = True) -> DataFrame:
        exprs = {}
        for c, values in self.vocabulary:
            for v in values:
                exprs[indicator_name(c, v)] = indicator(c, v)
        out = df.withColumns(exprs)
        return out.drop(*[c for c, _ in self.vocabulary]) if drop_source else out


def fit_one_hot(df: DataFrame, columns: Sequence[str], fit_on: Column | None = None, max_levels: int = MAX_LEVELS) -> OneHotModel:
    """One vocabulary per column from the fitting rows, sorted by value; values
    unseen there, and nulls, give all zeros. Fails above ``max_levels``."""
    rows = _fit_rows(df, fit_on)
    vocab = []
    for c in columns:
        vals = [r[0] for r in rows.select(q(c)).filter(q(c).isNotNull()).distinct().limit(max_levels + 1).collect()]
        if len(vals) > max_levels:
            raise ValueError(f"{c} has more than {max_levels} levels; refusing to widen the table")
        vocab.append((c, tuple(sorted(vals))))
    return OneHotModel(tuple(vocab))
