"""Scalar column expressions used by the cleaning recipe and the models.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def q(name: str) -> Column:
    """A column by name, quoted so names such as ``month_sold_0.0`` or
    ``residual^2`` are never parsed as expressions."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_codes(code: Column, mapping: Mapping[float, str], default: str | None) -> Column:
    """Maps codes to labels; any other code, null included, gets ``default``."""
    expr = None
    for k, label in mapping.items():
        expr = F.when(code == F.lit(k), F.lit(label)) if expr is None else expr.when(code == F.lit(k), F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def extract_month(date_col: Column, data_type: T.DataType) -> Column:
    """Month number of a date, a timestamp or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(data_type, T.StringType):
        return F.get(F.split(date_col, "-"), 1).cast("long")
    return F.month(date_col).cast("long")


def value_per_year(value: Column, year_built: Column, as_of_year: int) -> Column:
    """``value / (as_of_year - year_built)``, rounded half to even; NULL at age 0."""
    return F.bround(F.try_divide(value, F.lit(float(as_of_year)) - year_built.cast("double")), 0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; NULL instead of an error for a zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def truncate_to_long(c: Column) -> Column:
    """Float to integer by truncation toward zero, as a cast does."""
    return c.cast("long")


def round_half_even(x: float) -> int:
    """Python's ``round``: half to even on the exact binary value."""
    return int(round(x))


def unit_hash(seed: int, cols: list[str]) -> Column:
    """A 64-bit hash of the seed and a row's own values.

    It depends only on those values, so it is the same in every run, on every
    partitioning and in every row order, and it orders rows uniformly at random.
    """
    return F.xxhash64(F.lit(int(seed)), *[q(c) for c in cols])


def key_hash(seed: int, cols: list[str]) -> Column:
    """The first 60 bits of ``md5('<seed>|<values>')`` as a long.

    Like :func:`unit_hash` it depends only on the seed and the values, and it
    orders rows uniformly at random; being MD5 of plain text, any SQL engine
    can reproduce the order.
    """
    text = F.concat_ws("|", F.lit(str(int(seed))), *[q(c).cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
