"""Screens over all columns at once: which are linked with the log error, and
in which the sold properties differ from the others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelkit.functions.columns import q
from parcelkit.functions.pvalues import f_upper_tail
from parcelkit.operators.profile import roles_of
from parcelkit.operators.totals import with_totals_below
from parcelkit.plans.extract import extract
from parcelkit.sources.storage import new_table_path, write_and_read
from parcelkit.sources.tables import PROPERTIES, SALES, nan_to_null, read_table

# A residual share this small is rounding: the groups or the line explain everything.
ROUNDING = 1e-12
KEYS_AND_SALE = ["id", "parcelid", "logerror", "transactiondate"]


def long_texts(df: DataFrame, keep: list[str], columns: list[str]) -> DataFrame:
    """One row per row and column: ``keep``, ``column_name`` and the value as text."""
    return df.select(*[q(c) for c in keep], *[q(c).cast("string").alias(c) for c in columns]).unpivot(keep, columns, "column_name", "value")


def explained(groups: DataFrame) -> DataFrame:
    """``r2`` and ``p_value`` per column of how far group means explain the target.

    ``groups`` has one row per column and group: ``n``, the target's ``mean`` and
    its variance ``var``, ``lo`` and ``hi``. Spread within groups and between
    their means are summed apart, so nothing large cancels out.
    """
    whole = groups.groupBy("column_name").agg(
        (F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("centre"), F.min("lo").alias("least"), F.max("hi").alias("most"))
    off = F.col("mean") - F.col("centre")
    sums = groups.join(whole, "column_name").groupBy("column_name", "least", "most").agg(
        F.sum("n").alias("n"), F.count("*").alias("groups"), F.sum(F.col("n") * F.col("var")).alias("within"), F.sum(F.col("n") * off * off).alias("between"))
    rest = F.when(F.col("least") < F.col("most"), F.col("within") / (F.col("within") + F.col("between")))
    return with_test(sums.withColumn("rest", rest), F.col("groups") - 1)


def with_test(fits: DataFrame, k: Column) -> DataFrame:
    """``(column_name, r2, p_value)`` from the share ``rest`` of the squared
    deviations that a fit with ``k`` degrees leaves over ``n`` rows."""
    d = F.col("n") - k - 1
    rest = F.when((k >= 1) & (d >= 1), F.when(F.col("rest") > ROUNDING, F.least("rest", F.lit(1.0))).when(F.col("rest").isNotNull(), 0.0))
    return fits.select("column_name", (1 - rest).alias("r2"), f_upper_tail(rest, k, d).alias("p_value"))


def _group_moments(rows: DataFrame, *group: Column | str) -> DataFrame:
    return rows.groupBy("column_name", *group).agg(
        F.count("*").alias("n"), F.avg("y").alias("mean"), F.var_pop("y").alias("var"), F.min("y").alias("lo"), F.max("y").alias("hi"))


def target_screen(df: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """Every column's link with ``target``, through its values and through being missing.

    Categorical columns are compared by value, quantitative ones by a
    least-squares line; both get the F test of the fit. Rows without a target
    are left out.
    """
    rows = df.filter(q(target).isNotNull()).select(q(target).cast("double").alias("y"), *[q(c) for c in columns])
    categorical, quantitative = roles_of(rows.select(*[q(c) for c in columns]))
    texts = long_texts(rows, ["y"], columns)
    presence = write_and_read(_group_moments(texts, F.col("value").isNotNull().alias("present")), new_table_path(df.sparkSession, "presence"))

    by_value = explained(_group_moments(texts.filter(F.col("value").isNotNull() & F.col("column_name").isin(categorical)), "value"))
    if quantitative:
        numbers = rows.select("y", *[q(c).cast("double").alias(c) for c in quantitative]).unpivot(["y"], quantitative, "column_name", "x").filter("x IS NOT NULL")
        lines = numbers.groupBy("column_name").agg(F.count("*").alias("n"), F.corr("x", "y").alias("r"), F.min("y").alias("lo"), F.max("y").alias("hi"))
        rest = F.when(F.col("lo") < F.col("hi"), 1 - F.col("r") * F.col("r"))
        by_value = by_value.unionByName(with_test(lines.withColumn("rest", rest), F.lit(1)))

    def of(present: bool, column: str) -> Column:
        return F.max(F.when(F.col("present") == present, F.col(column)))

    sides = presence.groupBy("column_name").agg(
        F.coalesce(of(True, "n"), F.lit(0)).alias("n_present"), of(True, "mean").alias("mean_present"), of(False, "mean").alias("mean_missing"))
    roles = [(c, "categorical" if c in categorical else "quantitative") for c in columns]
    every = df.sparkSession.createDataFrame(roles, "column_name string, role string").join(sides, "column_name", "left")
    missing = explained(presence).select("column_name", F.col("p_value").alias("p_missing"))
    return every.join(missing, "column_name", "left").join(by_value, "column_name", "left").select(
        "column_name", "role", F.coalesce("n_present", F.lit(0)).alias("n_present"), "mean_present", "mean_missing", "p_missing",
        F.col("r2").alias("r2_value"), "p_value")


def extract_column_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the extract, those that the recipe drops too, screened for a link with the log error."""
    rows = extract(spark, folder)
    return target_screen(rows, "logerror", [c for c in rows.columns if c not in KEYS_AND_SALE])


def group_shift(df: DataFrame, flag: str, columns: list[str]) -> DataFrame:
    """How far rows with ``flag`` differ from the others, per column.

    ``n_1`` and ``n_0`` count the values of both groups, ``missing_1`` and
    ``missing_0`` are their shares of nulls. ``distance`` lies between 0 and 1: for
    floating columns the greatest difference between the two cumulative shares,
    for all others half the summed differences between the values' shares.
    """
    spark = df.sparkSession
    measures = [c for c in columns if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))]
    others = [c for c in columns if c not in measures]
    side = [F.sum(q(flag).cast("long")).alias("n_1"), F.sum((~q(flag)).cast("long")).alias("n_0")]
    n_1, n_0 = df.agg(*side).first()

    def counts(wanted: list[str], kind: str) -> DataFrame:
        typed = df.select(q(flag), *[q(c).cast(kind).alias(c) for c in wanted])
        found = typed.unpivot([flag], wanted, "column_name", "value").filter("value IS NOT NULL").groupBy("column_name", "value").agg(*side)
        return write_and_read(found, new_table_path(spark, "value-counts"))

    def compared(cells: DataFrame, share: Callable[[str], Column], total: Callable[[Column], Column], sizes: DataFrame) -> DataFrame:
        gap = F.abs(F.try_divide(share("n_1"), F.col("all_1")) - F.try_divide(share("n_0"), F.col("all_0")))
        return cells.join(sizes, "column_name").groupBy("column_name", "all_1", "all_0").agg(total(gap).alias("distance"))

    found = spark.createDataFrame([], "column_name string, all_1 long, all_0 long, distance double")
    for wanted, kind in ((measures, "double"), (others, "string")):
        if not wanted:
            continue
        cells = counts(wanted, kind)
        sizes = cells.groupBy("column_name").agg(F.sum("n_1").alias("all_1"), F.sum("n_0").alias("all_0"))
        if kind == "double":
            running = with_totals_below(cells, ["n_1", "n_0"], "value", ["column_name"])
            part = compared(running, lambda n: F.col(n) + F.col(f"{n}_below"), F.max, sizes)
        else:
            part = compared(cells, F.col, lambda gap: F.sum(gap) / 2, sizes)
        found = found.unionByName(part)

    def missing(held: Column, n: int | None) -> Column:
        return (1 - held / F.lit(n)) if n else F.lit(None).cast("double")

    every = spark.createDataFrame([(c,) for c in columns], "column_name string").join(found, "column_name", "left")
    held_1, held_0 = F.coalesce("all_1", F.lit(0)), F.coalesce("all_0", F.lit(0))
    return every.select("column_name", held_1.alias("n_1"), held_0.alias("n_0"), missing(held_1, n_1).alias("missing_1"),
                        missing(held_0, n_0).alias("missing_0"), "distance")


def sold_property_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Per column, how far the records of sold parcels differ from all others: the
    model learns from the former and scores both."""
    records = nan_to_null(read_table(spark, folder, PROPERTIES))
    sold = read_table(spark, folder, SALES).select("parcelid", F.lit(True).alias("sold")).distinct()
    flagged = records.join(sold, "parcelid", "left").withColumn("sold", F.coalesce("sold", F.lit(False)))
    return group_shift(flagged, "sold", [c for c in records.columns if c not in ("id", "parcelid")]).select(
        "column_name", F.col("n_1").alias("n_sold"), F.col("n_0").alias("n_unsold"), F.col("missing_1").alias("missing_sold"),
        F.col("missing_0").alias("missing_unsold"), "distance")
