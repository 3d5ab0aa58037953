"""Jobs that compare overestimated sales with all others.

The two classes are the target of the bivariate and multivariate reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelkit.functions.columns import q
from parcelkit.functions.pvalues import normal_one_sided, normal_two_sided
from parcelkit.operators.profile import roles_of
from parcelkit.operators.ranks import rank_sum_two_samples
from parcelkit.plans import preset as P
from parcelkit.plans.prepare import prepared
from parcelkit.sources.storage import new_table_path, write_and_read


def with_class(rows: DataFrame) -> DataFrame:
    """Adds ``over_estimate``: 1 if the estimate exceeded the sale price, else 0."""
    return rows.withColumn("over_estimate", F.when(q(P.TARGET) > 0, 1).otherwise(0))


def bivariate_target(spark: SparkSession, folder: str) -> DataFrame:
    """Every prepared sale with its class."""
    return with_class(prepared(spark, folder)).select("id", P.TARGET, "over_estimate")


def class_tests(rows: DataFrame, features: list[str]) -> DataFrame:
    """Rank-sum tests of each feature between the rows of class 0 and class 1.

    ``rows`` has ``feature``, ``value`` and ``over_estimate``. A small ``p_less``
    says that class 0 tends to lower values. A feature without two classes, or
    whose values are all equal, has no p-values.
    """
    spark = rows.sparkSession
    means = {(r["feature"], r["over_estimate"]): r for r in rows.groupBy("feature", "over_estimate").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean")).collect()}
    tests = rank_sum_two_samples(rows, "value", F.col("over_estimate"), 0, 1, ["feature"])
    out = []
    for f in features:
        classes = [means.get((f, c)) for c in (0, 1)]
        n, mean = [r["n"] if r else 0 for r in classes], [r["mean"] if r else None for r in classes]
        test = tests.get((f,), {}) if all(n) else {}
        out.append((f, *n, *mean, *[test.get(k) for k in ("u_stat", "z", "z_less", "z_greater")]))
    found = spark.createDataFrame(out, "feature string, n_0 long, n_1 long, mean_0 double, mean_1 double, u_stat double, z double, less double, greater double")
    return found.select("feature", "n_0", "n_1", "mean_0", "mean_1", "u_stat", normal_two_sided(F.col("z")).alias("p_two_sided"),
                        normal_one_sided(F.col("less"), upper=False).alias("p_less"), normal_one_sided(F.col("greater"), upper=True).alias("p_greater"))


def target_class_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Each quantitative column compared between overestimated and other sales.

    All values with their class, the points of a chart, are stored in a table named
    ``class-values-...`` in the session's checkpoint folder.
    """
    columns = [q(c).cast("double").alias(c) for c in P.QUANT_COLUMNS]
    long = with_class(prepared(spark, folder)).select("over_estimate", *columns).unpivot(["over_estimate"], P.QUANT_COLUMNS, "feature", "value")
    return class_tests(write_and_read(long, new_table_path(spark, "class-values")), P.QUANT_COLUMNS)


def plain_text(value: Column, kind: T.DataType) -> Column:
    """Text unchanged; numbers in plain decimals without trailing zeros."""
    if isinstance(kind, T.StringType):
        return value
    text = value.cast("string")
    text = F.when(text.contains("E"), value.cast("decimal(38,18)").cast("string")).otherwise(text)
    return F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)


def class_frequencies(rows: DataFrame, features: list[str]) -> DataFrame:
    """Per value of each feature: its rows, in all and per class, and how many a
    class would have if it didn't depend on the feature."""
    n = F.count("*")
    total, over = rows.agg(n, F.coalesce(F.sum("over_estimate"), F.lit(0))).first()
    texts = [plain_text(q(f), rows.schema[f].dataType).alias(f) for f in features]
    counted = rows.select("over_estimate", *texts).unpivot(["over_estimate"], features, "feature", "value").groupBy("feature", "value").agg(
        n.alias("n_rows"), F.sum("over_estimate").alias("observed_1"))
    share = F.col("n_rows") / F.lit(float(total or 1))
    return counted.select(
        "feature", "value", "n_rows", F.bround(100 * share, 2).alias("percent"), (F.col("n_rows") - F.col("observed_1")).alias("observed_0"), "observed_1",
        (F.col("n_rows") * F.lit(total - over) / F.lit(float(total or 1))).alias("expected_0"),
        (F.col("n_rows") * F.lit(over) / F.lit(float(total or 1))).alias("expected_1"), (F.col("observed_1") / F.col("n_rows")).alias("rate"))


def target_class_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """The values of every categorical column, with observed and expected overestimated sales."""
    rows = prepared(spark, folder)
    categorical, _ = roles_of(rows.drop("id", P.TARGET))
    return class_frequencies(with_class(rows), categorical)
