"""Statistical tests: chi-square, Pearson screens, correlations and rank tests.

Each test reduces its input to a small table of counts or moments in one
distributed aggregate; the statistic and the tail probability are computed
from that table, never from rows on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelkit.functions.columns import q
from parcelkit.functions.pvalues import chi2_upper_tail, normal_one_sided, normal_two_sided, t_two_sided_from_r
from parcelkit.operators.gram import pair_statistics, pairwise_sums
from parcelkit.operators.ranks import rank_sum_one_vs_rest, rank_sum_two_samples
from parcelkit.sources.storage import new_table_path, write_and_read

# A centred sum of squares this small relative to the raw one is rounding noise.
CONSTANT_TOL = 1e-9


def paired_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row (a, b, n, n_a, n_b, n_all) per pair of a value of ``a`` and a value of ``b``
    that occur, pairs never seen together included: the rows with both, with
    the first, with the second, and all. Rows with a null in either are left out.

    The result is the product of both sets of values by definition; only these
    sets are paired, never rows.
    """
    cells = df.filter(q(a).isNotNull() & q(b).isNotNull()).groupBy(q(a).alias("a"), q(b).alias("b")).agg(F.count("*").alias("n"))
    cells = write_and_read(cells, new_table_path(df.sparkSession, "cells"))
    n_a = cells.groupBy("a").agg(F.sum("n").alias("n_a"))
    n_b = cells.groupBy("b").agg(F.sum("n").alias("n_b"))
    n_all = F.lit(cells.agg(F.sum("n")).first()[0]).cast("long").alias("n_all")
    return n_a.crossJoin(n_b).join(cells, ["a", "b"], "left").select("a", "b", F.coalesce("n", F.lit(0)).alias("n"), "n_a", "n_b", n_all)


def chi_square_of_cells(cells: DataFrame) -> DataFrame:
    """Chi-square statistic and degrees of freedom per feature from the non-empty
    cells (feature, a, b, n) of its contingency table.

    An empty cell adds its expected count, so all of them together add what the
    others' expected counts lack of the rows. With one degree of freedom,
    Yates' correction shrinks each ``|O - E|`` by up to 0.5; it is the same in all
    four cells of such a table.
    """
    cells = write_and_read(cells, new_table_path(cells.sparkSession, "cells"))

    def totals(side: str) -> tuple[DataFrame, DataFrame]:
        per_value = cells.groupBy("feature", side).agg(F.sum("n").cast("double").alias(f"n_{side}"))
        per_feature = per_value.groupBy("feature").agg(
            F.count("*").alias(f"values_{side}"), F.sum(1 / F.col(f"n_{side}")).alias(f"inverse_{side}"), F.sum(f"n_{side}").alias(f"rows_{side}")
        )
        return per_value, per_feature

    (n_a, all_a), (n_b, all_b) = totals("a"), totals("b")
    expected = F.col("n_a") * F.col("n_b") / F.col("rows_a")
    off = F.abs(F.col("n") - expected)
    sums = cells.join(n_a, ["feature", "a"]).join(n_b, ["feature", "b"]).join(all_a.select("feature", "rows_a"), "feature").groupBy("feature").agg(
        F.count("*").alias("filled"), F.sum(off * off / expected).alias("seen"), F.sum(expected).alias("expected"), F.max(off).alias("off")
    )
    dof = (F.col("values_a") - 1) * (F.col("values_b") - 1)
    empty = F.when(F.col("filled") < F.col("values_a") * F.col("values_b"), F.col("rows_a") - F.col("expected")).otherwise(0.0)
    shrunk = F.greatest(F.col("off") - 0.5, F.lit(0.0))
    corrected = shrunk * shrunk * F.col("rows_a") * F.col("inverse_a") * F.col("inverse_b")
    return sums.join(all_a, "feature").join(all_b, "feature").select(
        "feature", F.when(dof == 1, corrected).otherwise(F.col("seen") + empty).alias("chi2"), dof.alias("dof")
    )


def chi_square_tests(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """(feature, chi2, p_value, dof) of each feature against ``target``, from one
    aggregate over all features; rows with a null in either are left out."""
    names = [f"c{i}" for i in range(len(features))]
    long = df.select(q(target).alias("b"), *[q(f).cast("string").alias(c) for f, c in zip(features, names)]).unpivot(["b"], names, "feature", "a")
    found = chi_square_of_cells(long.filter("a IS NOT NULL AND b IS NOT NULL").groupBy("feature", "a", "b").agg(F.count("*").alias("n")))
    every = df.sparkSession.createDataFrame(list(zip(names, features)), "feature string, name string")
    tests = every.join(found, "feature", "left").select(F.col("name").alias("feature"), "chi2", F.coalesce("dof", F.lit(0)).cast("long").alias("dof"))
    return tests.select("feature", "chi2", chi2_upper_tail(F.col("chi2"), F.col("dof")).alias("p_value"), "dof")


def chi_square_test(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: statistic, p_value, dof."""
    return chi_square_tests(df, b, [a]).select(F.col("chi2").alias("statistic"), "p_value", "dof")


def expected_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    """Observed and expected count of every (a, b) pair of values that occur,
    pairs never seen together included."""
    expected = F.col("n_a").cast("double") * F.col("n_b") / F.col("n_all")
    return paired_counts(df, a, b).select(F.col("a").alias(a), F.col("b").alias(b), F.col("n").alias("observed"), expected.alias("expected"))


def chi_square_screen(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """:func:`chi_square_tests` with a ``position``: by p-value, then larger statistic, then name."""
    if not features:
        return df.sparkSession.createDataFrame([], "feature string, chi2 double, p_value double, dof bigint, position int")
    w = Window.orderBy(F.col("p_value").asc_nulls_last(), F.col("chi2").desc_nulls_last(), F.col("feature"))
    # One row per feature.
    return chi_square_tests(df, target, features).withColumn("position", F.row_number().over(w).cast("int"))


def pair_moments(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pairwise-complete n, Pearson r, slope and intercept of y on x, for
    each (x, y) pair, from one pass of per-batch matrix products. r, slope and
    intercept are null when a column is constant over the pair's rows; r is
    also null below two rows."""
    cols: list[str] = []
    for x, y in pairs:
        for c in (x, y):
            if c not in cols:
                cols.append(c)
    _, shift, sums = pairwise_sums(df, cols)
    idx = {c: k for k, c in enumerate(cols)}
    rows = []
    for x, y in pairs:
        i, j = idx[x], idx[y]
        raw = sums.get((min(i, j), max(i, j)), (0, 0.0, 0.0, 0.0, 0.0, 0.0))
        if i > j:
            n, sa, sb, saa, sbb, sab = raw
            raw = (n, sb, sa, sbb, saa, sab)
        n, ma, mb, sxx, syy, sxy = pair_statistics(raw)
        r = slope = intercept = None
        if n:
            x_const = sxx <= CONSTANT_TOL * raw[3]
            y_const = syy <= CONSTANT_TOL * raw[4]
            if not x_const:
                slope = sxy / sxx
                intercept = (mb + shift[j]) - slope * (ma + shift[i])
                if not y_const and n >= 2:
                    r = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
        rows.append((x, y, n, r, slope, intercept))
    return df.sparkSession.createDataFrame(rows, "x string, y string, n bigint, r double, slope double, intercept double")


def pearson_screen(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """Pearson r of each feature with ``target`` over rows where both are
    present, with t statistic and two-sided p; ranked by p (nulls last), then
    larger ``|r|``, then name."""
    m = pair_moments(df, [(f, target) for f in features])
    t = F.try_divide(F.col("r") * F.sqrt(F.col("n").cast("double") - F.lit(2.0)), F.sqrt(F.lit(1.0) - F.col("r") * F.col("r")))
    out = m.select(
        F.col("x").alias("feature"),
        "n",
        F.col("r").alias("corr"),
        F.when(F.col("n") > 2, t).alias("t_stat"),
        t_two_sided_from_r(F.col("r"), F.col("n")).alias("p_value"),
    )
    w = Window.orderBy(F.col("p_value").asc_nulls_last(), F.abs(F.col("corr")).desc_nulls_last(), F.col("feature"))
    return out.withColumn("position", F.row_number().over(w).cast("int"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pairwise-complete Pearson r for each unordered pair, ``column_a``
    earlier in the given order than ``column_b``."""
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    m = pair_moments(df, pairs)
    return m.select(F.col("x").alias("column_a"), F.col("y").alias("column_b"), F.col("n").alias("n_pairs"),
                    F.col("r").alias("corr"))


def mann_whitney(df: DataFrame, value: str, group: str, first, second, alternative: str = "two-sided") -> DataFrame:
    """Rank-sum test of ``value`` between the rows of two groups.

    ``alternative`` says how the first group differs from the second if the
    test rejects: 'two-sided', 'less' or 'greater'. The one-sided ``z`` keeps its
    sign.
    """
    key = {"two-sided": "z", "less": "z_less", "greater": "z_greater"}[alternative]
    s = rank_sum_two_samples(df, value, q(group), first, second).get((), {"n1": 0, "n2": 0, "u_stat": None, key: None})
    spark: SparkSession = df.sparkSession
    out = spark.createDataFrame([(s["n1"], s["n2"], s["u_stat"], s[key])], "n1 bigint, n2 bigint, u_stat double, z double")
    z = F.col("z")
    return out.withColumn("p_value", normal_two_sided(z) if key == "z" else normal_one_sided(z, upper=alternative == "greater"))


def mann_whitney_by(df: DataFrame, value: str, group: str, first, second, by: str) -> DataFrame:
    """The rank-sum test for each value of ``by`` (for instance a feature name
    in long-form data), from one shared ranking per ``by`` value."""
    res = rank_sum_two_samples(df, value, q(group), first, second, [by])
    spark: SparkSession = df.sparkSession
    rows = [(k[0], s["n1"], s["n2"], s["u_stat"], s["z"]) for k, s in res.items()]
    out = spark.createDataFrame(rows, f"`{by}` string, n1 bigint, n2 bigint, u_stat double, z double")
    return out.withColumn("p_value", normal_two_sided(F.col("z")))


def rank_test_one_vs_rest(df: DataFrame, value: str, label: str, labels: Sequence) -> DataFrame:
    """For each label, the rank-sum test of its rows against all other
    labelled rows (cluster against the rest of the clustered rows)."""
    res = rank_sum_one_vs_rest(df, value, label, labels)
    spark: SparkSession = df.sparkSession
    out = spark.createDataFrame(
        [(int(s["label"]), s["n1"], s["n2"], s["u_stat"], s["z"]) for s in res],
        "cluster int, n_in bigint, n_rest bigint, u_stat double, z double",
    )
    return out.withColumn("p_value", normal_two_sided(F.col("z")))
