"""Running totals over sorted values, with no group confined to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.functions.columns import q
from parcelkit.sources.storage import new_table_path, write_and_read


def group_key(group_cols: Sequence[str]) -> Column:
    """One column for any number of group columns. As a struct it also matches
    groups whose values are null, and it exists when there is no group column."""
    return F.struct(F.lit(0).alias("all"), *[q(g).alias(f"g{i}") for i, g in enumerate(group_cols)])


def with_totals_below(counts: DataFrame, count_cols: Sequence[str], value: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Adds ``<c>_below``: the sum of ``c`` over strictly smaller ``value`` in
    the same group. ``counts`` holds one row per group and value.

    The rows are partitioned by ranges of (group, value) and stored with the
    number of their range. A total is the one inside the range plus what the
    group's earlier ranges hold, so a group of any size is spread over tasks.
    """
    keyed = counts.withColumn("_key", group_key(group_cols))
    ranged = keyed.repartitionByRange("_key", value).withColumn("_range", F.spark_partition_id())
    stored = write_and_read(ranged, new_table_path(counts.sparkSession, "ranges"))
    earlier = Window.partitionBy("_key").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored.groupBy("_key", "_range").agg(*[F.sum(c).alias(c) for c in count_cols]).select(
        "_key", "_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_before_{c}") for c in count_cols]
    )
    inside = Window.partitionBy("_key", "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = stored.join(offsets, ["_key", "_range"]).withColumns(
        {f"{c}_below": (F.col(f"_before_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).cast("long") for c in count_cols}
    )
    return out.select(*[q(c) for c in counts.columns], *[f"{c}_below" for c in count_cols])
