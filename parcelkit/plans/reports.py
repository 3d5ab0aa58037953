"""Reports: several profiles of one table as one long frame.

A report row is (section, item, key, statistic, value): ``item`` is usually a
column or feature, ``key`` a value, bin or class within it, and ``value`` a
number. Every section is an existing job's output, unpivoted, so a report's
size is bounded by its columns, classes and bins, never by the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelkit.functions.columns import q
from parcelkit.operators import chartdata as V
from parcelkit.operators import profile as A
from parcelkit.operators import stats as T
from parcelkit.operators.clustering import fit_kmeans
from parcelkit.operators.features import fit_min_max
from parcelkit.operators.regression import f_scores, moments
from parcelkit.operators.sampling import sample_per_group
from parcelkit.plans import modeling as M
from parcelkit.plans import preset as P
from parcelkit.plans.extract import extract
from parcelkit.plans.prepare import prepared

REPORT_SCHEMA = "section string, item string, key string, statistic string, value double"
# The two classes of the bivariate and multivariate reports: whether the
# price estimate was above the sale price (logerror > 0).
CLASS_COLUMN = "over_estimate"
SAMPLE_SEED = 42


def to_long(section: str, df: DataFrame, item: str | None, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One report row per input row and value column."""
    item_c = q(item).cast("string") if item else F.lit(None).cast("string")
    key_c = F.concat_ws("|", *[q(k).cast("string") for k in keys]) if keys else F.lit(None).cast("string")
    base = df.select(item_c.alias("item"), key_c.alias("key"), *[q(v).cast("double").alias(v) for v in values])
    long = base.unpivot(["item", "key"], list(values), "statistic", "value")
    return long.select(F.lit(section).alias("section"), "item", "key", "statistic", "value")


def _union(parts: list[DataFrame], spark: SparkSession) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Info, statistics, value counts (text) or bins (numbers), and missing
    values by column and by row, of the raw extract."""
    ex = extract(spark, sf_dir)
    nums = [c for c in A.numeric_columns_of(ex) if c != "id"]
    texts = A.string_columns_of(ex)
    parts = [
        to_long("info", A.column_info(ex), "column_name", ["data_type"], ["position", "non_null"]),
        to_long("describe", A.describe_columns(ex, nums), "column_name", [],
                ["count", "mean", "std", "min", "q25", "q50", "q75", "max", "range"]),
        to_long("value_counts", A.value_counts(ex, texts), "column_name", ["value"], ["count", "rank"]),
        to_long("bins", A.binned_counts(ex, nums), "column_name", ["bin"], ["lower", "upper", "count"]),
        to_long("nulls_by_column", A.nulls_by_column(ex), "column_name", [], ["num_rows_missing", "percent_rows_missing"]),
        to_long("nulls_by_row", A.nulls_by_row(ex), None, ["num_cols_missing"], ["percent_cols_missing", "num_rows"]),
    ]
    return _union(parts, spark)


def _train(spark, sf_dir) -> DataFrame:
    return M.split_table(spark, sf_dir).filter(M.is_train()).drop("split")


def univariate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frequencies and percentages of each categorical training column; statistics,
    histogram and box summary of each quantitative one."""
    train = _train(spark, sf_dir)
    cats, quants = A.roles_of(train.drop("id"))
    freq = A.value_counts(train, cats).withColumn("percent", 100 * F.col("count") / F.lit(float(train.count() or 1)))
    parts = [
        to_long("frequencies", freq, "column_name", ["value"], ["count", "rank", "percent"]),
        to_long("describe", A.describe_columns(train, quants), "column_name", [],
                ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        to_long("histogram", V.histogram(train, quants), "column_name", ["bin"], ["lower", "upper", "count"]),
        to_long("box", V.box_stats(train, quants), "column_name", [],
                ["q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"]),
    ]
    return _union(parts, spark)


def with_class(df: DataFrame) -> DataFrame:
    return df.withColumn(CLASS_COLUMN, (F.col("logerror") > 0).cast("int"))


def _long_by_feature(df: DataFrame, features: Sequence[str], keep: Sequence[str], as_type: str) -> DataFrame:
    """(feature, value, kept columns...) for every row and feature."""
    names = [f"c{i}" for i in range(len(features))]
    typed = df.select(*[q(k) for k in keep], *[q(c).cast(as_type).alias(n) for c, n in zip(features, names)])
    long = typed.unpivot(list(keep), names, "_k", "value")
    label = F.element_at(F.array(*[F.lit(c) for c in features]), F.substring("_k", 2, 10).cast("int") + 1)
    return long.select(label.alias("feature"), "value", *[q(k) for k in keep])


def bivariate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each training feature against the two-class target ``over_estimate``:
    crosstab, chi-square and class rate per categorical feature; statistics
    by class, rank-sum test and letter values per quantitative one.

    All features are handled together in long form, so each section is one
    grouped pass whatever the number of features."""
    train = with_class(_train(spark, sf_dir))
    cats, quants = A.roles_of(train.drop("id", "logerror", CLASS_COLUMN))
    parts = []
    if cats:
        cl = _long_by_feature(train, cats, [CLASS_COLUMN], "string").filter(F.col("value").isNotNull())
        cross = cl.groupBy("feature", "value", CLASS_COLUMN).agg(F.count(F.lit(1)).alias("n"))
        parts.append(to_long("crosstab", cross, "feature", ["value", CLASS_COLUMN], ["n"]))
        chi = T.chi_square_screen(train, CLASS_COLUMN, cats)
        parts.append(to_long("chi_square", chi, "feature", [], ["chi2", "p_value", "dof"]))
        rate = cl.groupBy("feature", "value").agg(
            F.count(F.lit(1)).alias("n"), F.avg(CLASS_COLUMN).alias("mean"), F.stddev_samp(CLASS_COLUMN).alias("_s")
        )
        half = F.lit(1.96) * F.col("_s") / F.sqrt(F.col("n").cast("double"))
        rate = rate.select("feature", "value", "n", "mean", (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"))
        parts.append(to_long("class_rate", rate, "feature", ["value"], ["n", "mean", "lower", "upper"]))
    if quants:
        ql = _long_by_feature(train, quants, [CLASS_COLUMN], "double").filter(F.col("value").isNotNull())
        ql = ql.withColumn("_g", F.concat_ws("|", "feature", F.col(CLASS_COLUMN).cast("string")))
        d = A.describe_by_group(ql, "value", "_g")
        parts.append(to_long("describe_by_class", d, "_g", [], ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]))
        mw = T.mann_whitney_by(ql, "value", CLASS_COLUMN, 0, 1, "feature")
        parts.append(to_long("rank_sum", mw, "feature", [], ["n1", "n2", "u_stat", "z", "p_value"]))
        means = ql.groupBy("feature", "_g").agg(F.sum("value").alias("_s"), F.count("value").alias("_n"))
        of_feature = Window.partitionBy("feature")
        means = means.select("_g", (F.sum("_s").over(of_feature) / F.sum("_n").over(of_feature)).alias("overall_mean"))
        lv = V.letter_values(ql, "value", "_g").drop("overall_mean").join(means, "_g")
        parts.append(to_long("letter_values", lv, "_g", ["depth"], ["lower", "upper", "overall_mean"]))
    return _union(parts, spark)


def multivariate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each quantitative training column by each categorical column and
    target class: sampled points, densities, letter values, and the joint
    distribution of the quantitative columns per class.

    One long frame keyed by (quantitative column, categorical column,
    category, class) feeds every section, so each is one grouped pass."""
    train = with_class(_train(spark, sf_dir))
    cats, quants = A.roles_of(train.drop("id", "logerror", CLASS_COLUMN))
    parts = []
    if cats and quants:
        ql = _long_by_feature(train, quants, ["id", CLASS_COLUMN, *cats], "double").filter(F.col("value").isNotNull())
        names = [f"k{i}" for i in range(len(cats))]
        by_cat = ql.select(
            "id", "feature", "value", CLASS_COLUMN, *[q(c).cast("string").alias(n) for c, n in zip(cats, names)]
        ).unpivot(["id", "feature", "value", CLASS_COLUMN], names, "_k", "category")
        cat_label = F.element_at(F.array(*[F.lit(c) for c in cats]), F.substring("_k", 2, 10).cast("int") + 1)
        grouped = by_cat.select(
            "id",
            "value",
            F.concat_ws("|", "feature", cat_label, F.coalesce("category", F.lit("")), F.col(CLASS_COLUMN).cast("string")).alias("_g"),
        )
        pts = sample_per_group(grouped, ["_g"], 200, SAMPLE_SEED)
        parts.append(to_long("points", pts, "_g", ["id"], ["value"]))
        counts = V.counted_values(grouped, "value", "_g")
        parts.append(to_long("density", V.density_of_counts(counts, points=51), "g", ["point"], ["x", "density"]))
        parts.append(to_long("letter_values", V.letter_values_of_counts(counts), "g", ["depth"], ["lower", "upper"]))
    if quants:
        for cls in (0, 1):
            pd_ = V.pair_distribution(train.filter(F.col(CLASS_COLUMN) == cls), quants).withColumn("_c", F.lit(str(cls)))
            parts.append(to_long("joint", pd_, "x", ["y", "_c", "x_bin", "y_bin"], ["count"]))
    return _union(parts, spark)


def pairwise_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Histograms, joint distributions, trend lines and correlations of the
    training rows' quantitative columns."""
    train = _train(spark, sf_dir)
    _, quants = A.roles_of(train.drop("id"))
    corr = T.correlation_matrix(train, quants)
    parts = [
        to_long("histogram", V.histogram(train, quants), "column_name", ["bin"], ["lower", "upper", "count"]),
        to_long("joint", V.pair_distribution(train, quants), "x", ["y", "x_bin", "y_bin"], ["count"]),
        to_long("trend", V.pair_trends(train, quants), "x", ["y"], ["n", "slope", "intercept"]),
        to_long("correlation", corr, "column_a", ["column_b"], ["n_pairs", "corr"]),
    ]
    return _union(parts, spark)


def cluster_selected_features(spark: SparkSession, sf_dir: str, k: int = 4, n_features: int = 2) -> DataFrame:
    """Selects the two quantitative features with the highest F score against
    logerror, clusters the scaled training rows on them (k = 4), and reports
    centres, sizes and a rank-sum test of each cluster's logerror against
    the rest."""
    sp = M.split_table(spark, sf_dir)
    mom = moments(sp, P.QUANT_COLUMNS, "logerror", fit_on=M.is_train())
    ranked = sorted(((f, s) for f, s in f_scores(mom) if s is not None), key=lambda fs: (-fs[1], fs[0]))
    chosen = [f for f, _ in ranked[:n_features]]
    train = sp.filter(M.is_train())
    scaler = fit_min_max(train, chosen)
    frame = train.select("id", "logerror", *[e.alias(c) for c, e in scaler.expressions().items()])
    model = fit_kmeans(frame, chosen, k, SAMPLE_SEED)
    labelled = model.transform(frame)
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_rows"), *[F.avg(c).alias(c) for c in chosen])
    tests = T.rank_test_one_vs_rest(labelled, "logerror", "cluster", list(range(len(model.centres))))
    sel = spark.createDataFrame([(f, s, i + 1) for i, (f, s) in enumerate(ranked)], "feature string, f_score double, rank int")
    parts = [
        to_long("selection", sel, "feature", [], ["f_score", "rank"]),
        to_long("centres", sizes, "cluster", [], ["n_rows", *chosen]),
        to_long("rank_test", tests, "cluster", [], ["n_in", "n_rest", "u_stat", "z", "p_value"]),
    ]
    return _union(parts, spark)


def end_to_end_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole project from raw tables to the verdict: extract and prepare
    (shapes), split (sizes), screens (chi-square and Pearson), feature
    selection and clustering, then the least-squares fit scored against the
    mean baseline, with the verdict as its own section."""
    from parcelkit.plans import queries as Qs

    ex = extract(spark, sf_dir)
    prep = prepared(spark, sf_dir)
    sp = M.split_table(spark, sf_dir)
    shapes = spark.createDataFrame(
        [("extract", ex.count(), len(ex.columns)), ("prepared", prep.count(), len(prep.columns))],
        "stage string, n_rows bigint, n_columns bigint",
    )
    sizes = sp.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"))
    verdict = Qs.baseline_verdict(spark, sf_dir)
    parts = [
        to_long("shape", shapes, "stage", [], ["n_rows", "n_columns"]),
        to_long("split", sizes, "split", [], ["n_rows"]),
        to_long("chi_square_screen", Qs.chi_square_screen(spark, sf_dir), "feature", [], ["chi2", "p_value", "dof", "position"]),
        to_long("pearson_screen", Qs.pearson_screen(spark, sf_dir), "feature", [], ["corr", "t_stat", "p_value", "position"]),
        to_long("k_best", Qs.select_k_best(spark, sf_dir), "feature", [], ["f_score", "rank"]),
        to_long("rfe", Qs.select_rfe(spark, sf_dir), "feature", [], ["rank"]),
        cluster_selected_features(spark, sf_dir),
        to_long("coefficients", Qs.regress_ols(spark, sf_dir), "term", [], ["coefficient"]),
        to_long("evaluation", Qs.regression_evaluation(spark, sf_dir), "metric", [], ["model_error", "error_delta"]),
        to_long("significance", Qs.significance_table(spark, sf_dir), "metric", [], ["model_significance"]),
        to_long("verdict", verdict, "verdict", [], ["rmse_model", "rmse_baseline", "r2_model", "r2_baseline"]),
    ]
    return _union(parts, spark)
