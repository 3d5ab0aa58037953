"""Sorting with positions, seeded samples and the seeded three-way split.

Randomness comes from a 64-bit hash of a seed and each row's own values, so a
result depends only on the seed and the data: not on partitioning, row order
or retries after a lost executor.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.functions.columns import key_hash, q, unit_hash
from parcelkit.operators.quantiles import order_statistics
from parcelkit.sources.storage import new_table_path, write_and_read

# Rows per task when identical rows of one boundary group are re-expanded.
EXPAND_CHUNK = 1_000_000


def _row_key(df: DataFrame, seed: int, key_cols: Sequence[str] | None) -> Column:
    return key_hash(seed, list(key_cols)) if key_cols else unit_hash(seed, df.columns)


def sample_n(df: DataFrame, n: int, seed: int, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly without replacement.

    The rows with the ``n`` smallest hashes (of all values, or of
    ``key_cols`` with ties broken by all values): planned as a distributed
    top-n, where each task keeps only its own ``n`` best rows.
    """
    cols = df.columns
    h = _row_key(df, seed, key_cols)
    return df.withColumn("_h", h).orderBy(F.col("_h"), *[q(c) for c in cols]).limit(n).drop("_h")


def sample_per_group(df: DataFrame, group_cols: Sequence[str], n: int, seed: int, order_cols: Sequence[str] = (),
                     key_cols: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows per group, uniformly without replacement.

    ``row_number() <= n`` is planned as a window group limit, which trims each
    group on the map side before the shuffle, so a group holding a third of all
    rows sends only ``n`` rows per task.
    """
    cols = df.columns
    ties = list(order_cols) or cols
    w = Window.partitionBy(*[q(g) for g in group_cols]).orderBy(F.col("_h"), *[q(c) for c in ties])
    return (
        df.withColumn("_h", _row_key(df, seed, key_cols))
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= n)
        .drop("_h", "_rn")
    )


def sort_with_position(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "position",
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """All rows in the given order, numbered 1..n in ``position_col`` (within
    each group when ``group_cols`` is given).

    A distributed range-partitioned sort; each row is tagged with its
    partition and its index there, the tagged rows are stored, and a position
    adds the offset of the row's group in its partition (from a small table
    of counts per partition and group). No step puts all rows, or all rows of
    one group, into one partition.
    """
    spark = df.sparkSession
    gcols = [q(g) for g in group_cols]
    tagged = (
        df.orderBy(*gcols, *order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    stored = write_and_read(tagged, new_table_path(spark, "sorted"))
    gnames = list(group_cols)
    pieces = (
        stored.groupBy("_pid", *[q(g) for g in gnames])
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    )
    w = Window.partitionBy(*[q(g) for g in gnames]).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (partition, group) piece: at most partitions + groups rows.
    offsets = pieces.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    if gnames:
        joined = stored.join(F.broadcast(offsets), on=["_pid", *gnames], how="inner")
    else:
        joined = stored.join(F.broadcast(offsets), on=["_pid"], how="inner")
    pos = F.col("_off") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return joined.select(pos.cast("long").alias(position_col), *[q(c) for c in df.columns])


def split_sizes(n: int, test_prop: float = 0.2, validate_prop: float = 0.3) -> tuple[int, int, int]:
    """(train, validate, test): test is ``ceil(test_prop * n)``, validate is
    ``ceil(validate_prop * (n - test))``; 100 rows give 56 / 24 / 20."""
    test = math.ceil(test_prop * n)
    validate = math.ceil(validate_prop * (n - test))
    return n - test - validate, validate, test


def split_three_way(
    df: DataFrame,
    seed: int = 1312,
    test_prop: float = 0.2,
    validate_prop: float = 0.3,
    split_col: str = "split",
    key_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Every row once, with ``split_col`` set to 'train', 'validate' or 'test'
    in exact sizes (see :func:`split_sizes`).

    Rows are ordered by a hash of the seed and their values; the lowest go to
    test, the next to validate, the rest to train. The two cut points are exact
    order statistics of the hash (a few small aggregates, see
    :mod:`parcelkit.operators.quantiles`), so the labelling is a plain
    projection with no global sort. Identical rows share a hash; when a cut
    falls inside such a group, the group is re-expanded from its distinct
    rows with the right number of each label, in chunks spread over tasks.

    With ``key_cols`` the order is the MD5 of the seed and those columns (see
    :func:`parcelkit.functions.columns.key_hash`), ties broken by all columns
    in table order, which a SQL engine can reproduce row for row.
    """
    cols = df.columns
    hashed = df.withColumn("_h", key_hash(seed, list(key_cols)) if key_cols else unit_hash(seed, cols))

    def wanted(n: Column) -> Column:
        test = F.ceil(F.lit(test_prop) * n)
        return F.array(test - 1, test + F.ceil(F.lit(validate_prop) * (n - test)) - 1)

    # At most two rows: the cuts.
    edges = order_statistics(hashed, "_h", [test_prop, test_prop + validate_prop * (1 - test_prop)], wanted).collect()
    if not edges:
        return df.withColumn(split_col, F.lit(None).cast("string"))
    st = {r["rank"]: r for r in edges}
    _, validate, test = split_sizes(edges[0]["n"], test_prop, validate_prop)
    cut_test = st.get(test - 1) if test > 0 else None
    cut_val = st.get(test + validate - 1) if validate > 0 else None

    special: dict[int, int] = {}
    for cut, edge in ((cut_test, test), (cut_val, test + validate)):
        if cut is not None and edge - cut.below < cut.equal:
            special[cut.value] = cut.below
    if cut_test is not None and cut_val is not None and cut_test.value == cut_val.value:
        special[cut_test.value] = cut_test.below

    h = F.col("_h")
    label = F.lit("train")
    if cut_val is not None:
        label = F.when(h <= F.lit(cut_val.value), F.lit("validate")).otherwise(label)
    if cut_test is not None:
        label = F.when(h <= F.lit(cut_test.value), F.lit("test")).otherwise(label)

    normal = hashed
    if special:
        normal = hashed.filter(~h.isin(list(special)))
    out = normal.select(*[q(c) for c in cols], label.alias(split_col))
    if not special:
        return out

    below = None
    for value, b in special.items():
        cond = h == F.lit(value)
        below = F.when(cond, F.lit(b)) if below is None else below.when(cond, F.lit(b))
    distinct = hashed.filter(h.isin(list(special))).groupBy("_h", *[q(c) for c in cols]).agg(
        F.count(F.lit(1)).alias("_n")
    )
    w = Window.partitionBy("_h").orderBy(*[q(c) for c in cols]).rowsBetween(Window.unboundedPreceding, -1)
    starts = distinct.withColumn("_start", below + F.coalesce(F.sum("_n").over(w), F.lit(0)))
    chunks = starts.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), ((F.col("_n") - 1) / F.lit(EXPAND_CHUNK)).cast("long")))
    ).repartition("_h", "_chunk")
    idx = F.sequence(
        F.col("_chunk") * F.lit(EXPAND_CHUNK),
        F.least(F.col("_n"), (F.col("_chunk") + 1) * F.lit(EXPAND_CHUNK)) - 1,
    )
    expanded = chunks.withColumn("_i", F.explode(idx))
    rank = F.col("_start") + F.col("_i")
    re_label = (
        F.when(rank < F.lit(test), F.lit("test"))
        .when(rank < F.lit(test + validate), F.lit("validate"))
        .otherwise(F.lit("train"))
    )
    extra = expanded.select(*[q(c) for c in cols], re_label.alias(split_col))
    return out.unionByName(extra)
