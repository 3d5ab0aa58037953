"""The project's jobs, each a function of a session and a folder of tables.

Raw-table jobs read the Parquet tables directly, so filters and column
choices reach the scans. Jobs on the extract, the prepared table or the
split table read those stored tables (see :mod:`parcelkit.plans.extract`,
:mod:`parcelkit.plans.prepare`, :mod:`parcelkit.plans.modeling`), which are
built once per input state and application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions.columns import map_codes
from parcelkit.operators import chartdata as V
from parcelkit.operators import profile as A
from parcelkit.operators import stats as T
from parcelkit.operators.clean import impute_mode as impute_mode_op
from parcelkit.operators.clean import iqr_bounds, prune_missing_values
from parcelkit.operators.clustering import KMeansModel, fit_all, fit_kmeans, optimal_clusters_1d
from parcelkit.operators.features import ScalerModel, fit_min_max, fit_standard
from parcelkit.operators.quantiles import quantile_table
from parcelkit.operators.regression import moments, ranked_f_scores, rfe_ranking
from parcelkit.operators.relational import latest_per_key, melt, union_by_name as union_frames
from parcelkit.operators.sampling import sample_n, sample_per_group, sort_with_position
from parcelkit.plans import modeling as M
from parcelkit.plans import preset as P
from parcelkit.plans.extract import extract
from parcelkit.plans.prepare import prepared
from parcelkit.sources.storage import new_table_path, write_and_read
from parcelkit.sources.tables import LOOKUPS, PROPERTIES, SALES, double_columns, numeric_columns, read_table, string_columns, table_path

SAMPLE_SEED = 42
LASSO_ALPHA = 0.0005
TWEEDIE_ALPHA = 1.0
K_CLUSTERS = 4
CLUSTER_FEATURES = ["bedrooms", "month_sold_0"]


def _props(spark, sf_dir):
    return read_table(spark, sf_dir, PROPERTIES)


def _sales(spark, sf_dir):
    return read_table(spark, sf_dir, SALES)


# ---------------------------------------------------------------- extract and recipe


def acquire_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each located property with its latest sale (ties kept) and decoded codes."""
    return extract(spark, sf_dir)


def prepare_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The model table: the ordered cleaning recipe applied to the extract."""
    return prepared(spark, sf_dir)


def split_prepared(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The prepared rows with a seeded 56 / 24 / 20 train, validate, test split."""
    return M.split_table(spark, sf_dir)


def latest_sale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every sale on its parcel's latest sale date, ties kept."""
    return latest_per_key(_sales(spark, sf_dir), "parcelid", "transactiondate")


def cleaning_shape_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and columns of the extract and the prepared table, and the difference."""
    raw = extract(spark, sf_dir)
    prep = prepared(spark, sf_dir)
    rr, rc = raw.count(), len(raw.columns)
    pr, pc = prep.count(), len(prep.columns)
    return spark.createDataFrame(
        [("raw", rr, rc), ("prepared", pr, pc), ("removed", rr - pr, rc - pc)], "stage string, n_rows bigint, n_columns bigint"
    )


# ---------------------------------------------------------------- raw-table profiles


def missing_value_pruning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sparse columns (under half filled), then sparse rows (under 70% of the
    kept columns filled) removed from the property records."""
    out, _ = prune_missing_values(_props(spark, sf_dir), 0.5, 0.7, exclude=("id",))
    return out


def nulls_by_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.nulls_by_column(_props(spark, sf_dir))


def nulls_by_row(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.nulls_by_row(_props(spark, sf_dir))


def describe_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _props(spark, sf_dir)
    return A.describe_columns(df, numeric_columns(df, exclude=("id",)))


def value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _props(spark, sf_dir)
    return A.value_counts(df, string_columns(df))


def binned_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _props(spark, sf_dir)
    return A.binned_counts(df, numeric_columns(df, exclude=("id",)))


def correlation_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _props(spark, sf_dir)
    return T.correlation_matrix(df, double_columns(df))


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.preview_rows(_props(spark, sf_dir), "id", 5)


def sample_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return sample_n(_props(spark, sf_dir), 1000, SAMPLE_SEED, key_cols=["id"])


def impute_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _props(spark, sf_dir).select("id", "yearbuilt")
    out, _ = impute_mode_op(df, "yearbuilt", "year_built")
    return out


def approx_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _props(spark, sf_dir)
    return A.approx_quantiles(df, numeric_columns(df, exclude=("id",)))


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.approx_distinct_counts(_props(spark, sf_dir))


# ---------------------------------------------------------------- sales


def mean_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.mean_median(_sales(spark, sf_dir), "logerror")


def sort_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _sales(spark, sf_dir)
    order = [F.col("logerror").desc_nulls_last(), F.col("parcelid").asc(), F.col("transactiondate").asc_nulls_last()]
    return sort_with_position(df, order)


def remove_outliers_iqr(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _sales(spark, sf_dir)
    bounds = iqr_bounds(df, "logerror", 1.0)
    if bounds is None:
        return df.filter(F.lit(False))
    lo, hi = bounds
    return df.filter((F.col("logerror") > F.lit(lo)) & (F.col("logerror") < F.lit(hi)))


def union_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    frames = [read_table(spark, sf_dir, name) for name, _, _ in LOOKUPS]
    order = [k for _, k, _ in LOOKUPS] + [d for _, _, d in LOOKUPS]
    return union_frames(frames).select(*order)


# ---------------------------------------------------------------- extract profiles


def column_info(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.column_info(extract(spark, sf_dir))


def column_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.column_roles(extract(spark, sf_dir))


def frequency_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.frequency_table(extract(spark, sf_dir), "heatingorsystemdesc")


def logerror_by_county_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sales count, mean and median logerror per county and sale month."""
    ex = extract(spark, sf_dir).filter(F.col("logerror").isNotNull())
    keyed = ex.select(
        map_codes(F.col("fips"), P.COUNTY_BY_FIPS, P.DEFAULT_COUNTY).alias("county"),
        F.month("transactiondate").alias("month"),
        "logerror",
    )
    found = quantile_table(keyed, "logerror", [0.5], ["county", "month"])
    return found.select("county", "month", F.col("count").alias("n"), "mean", F.col("q0").alias("median"))


# ---------------------------------------------------------------- prepared-table jobs


def describe_by_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    return A.describe_by_group(prepared(spark, sf_dir), "logerror", "county")


def crosstab_margins(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = A.crosstab_margins(prepared(spark, sf_dir), "county", "month_sold")
    return out.withColumnRenamed("month_sold", "month")


def melt_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    return melt(prepared(spark, sf_dir), ["id", "logerror"], ["bedrooms", "bathrooms", "home_area", "tax_value"])


def chi_square_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    return T.chi_square_test(prepared(spark, sf_dir), "county", "heating_type")


def expected_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return T.expected_counts(prepared(spark, sf_dir), "county", "heating_type")


def chi_square_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    prep = prepared(spark, sf_dir)
    cats, _ = A.roles_of(prep)
    return T.chi_square_screen(prep, "county", [c for c in cats if c != "county"])


def pearson_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    return T.pearson_screen(prepared(spark, sf_dir), "logerror", P.QUANT_COLUMNS)


def mann_whitney(spark: SparkSession, sf_dir: str) -> DataFrame:
    return T.mann_whitney(prepared(spark, sf_dir), "logerror", "county", "Orange", "Los Angeles")


def histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    return V.histogram(prepared(spark, sf_dir), P.QUANT_COLUMNS + ["logerror"])


def box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    return V.box_stats(prepared(spark, sf_dir), P.QUANT_COLUMNS + ["logerror"])


def letter_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    return V.letter_values(prepared(spark, sf_dir), "logerror", "county")


def group_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    return V.group_density(prepared(spark, sf_dir), "logerror", "county")


def target_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return V.target_rate(prepared(spark, sf_dir), "logerror", "county")


def pair_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    return V.pair_trends(prepared(spark, sf_dir), P.QUANT_COLUMNS + ["logerror"])


def pair_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    return V.pair_distribution(prepared(spark, sf_dir), P.QUANT_COLUMNS + ["logerror"])


def group_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    prep = prepared(spark, sf_dir)
    mean = prep.agg(F.avg("logerror")).first()[0]
    pts = sample_per_group(prep, ["county"], 200, SAMPLE_SEED, key_cols=["id"])
    return pts.select("county", "id", "logerror", F.lit(mean).cast("double").alias("overall_mean"))


# ---------------------------------------------------------------- split-table jobs


def _scaled(spark, sf_dir, fitter) -> DataFrame:
    sp = M.split_table(spark, sf_dir)
    scaler = fitter(sp, P.QUANT_COLUMNS, fit_on=M.is_train())
    return sp.select("id", "split", "logerror", *[e.alias(c) for c, e in scaler.expressions().items()])


def scale_min_max(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _scaled(spark, sf_dir, fit_min_max)


def scale_standard(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _scaled(spark, sf_dir, fit_standard)


def select_k_best(spark: SparkSession, sf_dir: str, k: int = 2) -> DataFrame:
    """F score of each quantitative feature against logerror on train rows."""
    sp = M.split_table(spark, sf_dir)
    ranked = ranked_f_scores(moments(sp, P.QUANT_COLUMNS, "logerror", fit_on=M.is_train()))
    rows = [(f, s, i + 1, i + 1 <= k) for i, (f, s) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, f_score double, rank int, selected boolean")


def select_rfe(spark: SparkSession, sf_dir: str, keep: int = 2) -> DataFrame:
    """Recursive feature elimination with least squares on min-max scaled train rows."""
    sp = M.split_table(spark, sf_dir)
    scaler = fit_min_max(sp, P.QUANT_COLUMNS, fit_on=M.is_train())
    exprs = scaler.expressions()
    mom = moments(sp, [(c, exprs[c]) for c in P.QUANT_COLUMNS], "logerror", fit_on=M.is_train())
    return spark.createDataFrame(rfe_ranking(mom, keep), "feature string, rank int")


def _cluster_inputs(split: DataFrame) -> DataFrame:
    return split.filter(M.is_train()).select(
        "id", "logerror", F.col("bedrooms").cast("double").alias("bedrooms"),
        (F.col("month_sold") == F.lit(1)).cast("double").alias("month_sold_0"),
    )


def _cluster_frame(spark, sf_dir) -> DataFrame:
    """Train rows with the two clustering features min-max scaled on train."""
    base = _cluster_inputs(M.split_table(spark, sf_dir))
    scaler = fit_min_max(base, CLUSTER_FEATURES)
    return base.select("id", "logerror", *[e.alias(c) for c, e in scaler.expressions().items()])


def fit_clusters(split: DataFrame, k: int = K_CLUSTERS) -> tuple[ScalerModel, KMeansModel]:
    """The clusters of the training rows, with the scaling that their two features had."""
    base = _cluster_inputs(split)
    scaler = fit_min_max(base, CLUSTER_FEATURES)
    return scaler, fit_kmeans(scaler.transform(base), CLUSTER_FEATURES, k, SAMPLE_SEED)


def kmeans_assign(spark: SparkSession, sf_dir: str) -> DataFrame:
    frame = _cluster_frame(spark, sf_dir)
    return fit_kmeans(frame, CLUSTER_FEATURES, K_CLUSTERS, SAMPLE_SEED).transform(frame)


def kmeans_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    labelled = kmeans_assign(spark, sf_dir)
    return labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("bedrooms").alias("bedrooms"), F.avg("month_sold_0").alias("month_sold_0")
    )


def kmeans_elbow(spark: SparkSession, sf_dir: str) -> DataFrame:
    fitted = fit_all(_cluster_frame(spark, sf_dir), CLUSTER_FEATURES, range(2, 12), SAMPLE_SEED)
    return spark.createDataFrame([(k, cost) for k, (_, cost) in sorted(fitted.items())], "k int, inertia double")


def cluster_rank_test(spark: SparkSession, sf_dir: str) -> DataFrame:
    labelled = kmeans_assign(spark, sf_dir)
    return T.rank_test_one_vs_rest(labelled, "logerror", "cluster", list(range(K_CLUSTERS)))


def cluster_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    labelled = kmeans_assign(spark, sf_dir)
    centres = labelled.groupBy("cluster").agg(
        F.avg("bedrooms").alias("centre_bedrooms"), F.avg("month_sold_0").alias("centre_month_sold_0")
    )
    pts = sample_per_group(labelled, ["cluster"], 200, SAMPLE_SEED)
    return pts.join(centres, on="cluster").select(
        "cluster", "bedrooms", "month_sold_0", "centre_bedrooms", "centre_month_sold_0"
    )


def target_clusters(spark: SparkSession, sf_dir: str, k: int = K_CLUSTERS) -> DataFrame:
    """Scaled train logerror cut into the k contiguous groups with the least
    within-group sum of squares."""
    sp = M.split_table(spark, sf_dir).filter(M.is_train()).select("logerror")
    scaler = fit_min_max(sp, ["logerror"])
    x = scaler.expressions()["logerror"].alias("x")
    rows = [(i, *group) for i, group in enumerate(optimal_clusters_1d(sp.select(x), "x", k))]
    return spark.createDataFrame(rows, "cluster int, lower double, upper double, centre double, n_rows bigint")


def _terms(spark, sf_dir, kind, alpha=0.0):
    return M.fit(M.split_table(spark, sf_dir), kind, alpha).model.terms_frame(spark)


def regress_ols(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _terms(spark, sf_dir, "ols")


def regress_lasso(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _terms(spark, sf_dir, "lasso", LASSO_ALPHA)


def regress_tweedie(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _terms(spark, sf_dir, "ridge", TWEEDIE_ALPHA)


def regress_polynomial(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _terms(spark, sf_dir, "polynomial")


def baseline_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return M.predictions(M.split_table(spark, sf_dir))


def residuals(spark: SparkSession, sf_dir: str) -> DataFrame:
    pred = baseline_predictions(spark, sf_dir)
    r = F.col("yhat") - F.col("logerror")
    rb = F.col("yhat_baseline") - F.col("logerror")
    return pred.select("id", "split", r.alias("residual"), (r * r).alias("residual_sq"), rb.alias("residual_baseline"),
                       (rb * rb).alias("residual_baseline_sq"))


def regression_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    return M.split_errors(baseline_predictions(spark, sf_dir))


def baseline_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    sp = M.split_table(spark, sf_dir)
    g = sp.groupBy("split").agg(F.count(F.lit(1)).alias("n"), F.var_pop("logerror").alias("_v"))
    sse = F.col("n") * F.col("_v")
    return g.select("split", "n", sse.alias("sse"), F.col("_v").alias("mse"), F.sqrt("_v").alias("rmse"))


def stored_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored table of every row's split, target, prediction and mean baseline."""
    return write_and_read(M.predictions(M.split_table(spark, sf_dir), with_median=False), new_table_path(spark, "predictions"))


def _errors_by_split(spark, sf_dir):
    pred = stored_predictions(spark, sf_dir)
    errs = {r["split"]: r for r in M.split_errors(pred).collect()}
    base = pred.filter(M.is_train()).agg(
        F.sum((F.col("yhat_baseline") - F.col("logerror")) ** 2).alias("sse"), F.count(F.lit(1)).alias("n")
    ).first()
    return errs, base


def regression_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SSE, MSE and RMSE for each split, then the train baseline's, with each
    error's difference from the train baseline's error of the same kind."""
    import math

    errs, base = _errors_by_split(spark, sf_dir)
    b_sse = float(base["sse"] or 0.0)
    b_n = int(base["n"] or 0)
    b_mse = b_sse / b_n if b_n else None
    baseline = {"SSE": b_sse, "MSE": b_mse, "RMSE": math.sqrt(b_mse) if b_mse is not None else None}
    rows = []
    for s in M.SPLITS:
        e = errs.get(s)
        for kind, col in (("SSE", "sse"), ("MSE", "mse"), ("RMSE", "rmse")):
            v = e[col] if e else None
            d = v - baseline[kind] if v is not None and baseline[kind] is not None else None
            rows.append((f"{kind}_{s}", v, d))
    for kind in ("SSE", "MSE", "RMSE"):
        rows.append((f"{kind}_baseline", baseline[kind], None))
    return spark.createDataFrame(rows, "metric string, model_error double, error_delta double")


def significance_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    errs, base = _errors_by_split(spark, sf_dir)

    def g(s, c):
        return errs[s][c] if s in errs else None

    ess_b = 0.0
    tss_b = ess_b + float(base["sse"] or 0.0)
    rows = [
        ("ESS_train", g("train", "ess")), ("R2_train", g("train", "r2")), ("TSS", g("train", "tss")),
        ("ESS_validate", g("validate", "ess")), ("R2_validate", g("validate", "r2")),
        ("ESS_test", g("test", "ess")), ("R2_test", g("test", "r2")),
        ("ESS_baseline", ess_b), ("TSS_baseline", tss_b), ("R^2_baseline", ess_b / tss_b if tss_b else None),
    ]
    return spark.createDataFrame(rows, "metric string, model_significance double")


def verdict_text(rmse_model, rmse_baseline, r2_model, r2_baseline) -> str | None:
    if rmse_model is None or rmse_baseline is None:
        return None
    if rmse_model == rmse_baseline:
        return "Same as baseline"
    first = "RMSE better than baseline" if rmse_model < rmse_baseline else "Worse than baseline"
    if r2_model is None or r2_model < r2_baseline:
        second = "R^2 worse than baseline"
    elif r2_model > r2_baseline:
        second = "R^2 better than baseline"
    else:
        second = "R^2 same as baseline"
    return f"{first}\n{second}"


def baseline_verdict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the model beats predicting the test mean, by RMSE and R2."""
    errs, _ = _errors_by_split(spark, sf_dir)
    e = errs.get("test")
    rmse_model = e["rmse"] if e else None
    rmse_base = (e["tss"] / e["n"]) ** 0.5 if e else None
    r2_model = e["r2"] if e else None
    text = verdict_text(rmse_model, rmse_base, r2_model, 0.0)
    return spark.createDataFrame(
        [(rmse_model, rmse_base, r2_model, 0.0, text)],
        "rmse_model double, rmse_baseline double, r2_model double, r2_baseline double, verdict string",
    )


def actual_vs_predicted(spark: SparkSession, sf_dir: str) -> DataFrame:
    pred = baseline_predictions(spark, sf_dir).filter(F.col("split") == "test")
    return sample_n(pred.select("id", "logerror", "yhat_baseline", "yhat"), 1000, SAMPLE_SEED, key_cols=["id"])


def residual_vs_actual(spark: SparkSession, sf_dir: str) -> DataFrame:
    pred = baseline_predictions(spark, sf_dir)
    rows = pred.select(
        "id", "logerror", (F.col("yhat") - F.col("logerror")).alias("residual"),
        (F.col("yhat_baseline") - F.col("logerror")).alias("residual_baseline"),
    )
    return sample_n(rows, 1000, SAMPLE_SEED, key_cols=["id"])


# ---------------------------------------------------------------- stream


def latest_sale_upsert_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sales read as a stream in file order and merged batch by batch into
    a stored latest-sale table per parcel; returns the stored table."""
    from parcelkit.streaming import latest_sale as S

    base = new_table_path(spark, "latest-sale")
    query = S.start(spark, table_path(sf_dir, SALES), f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return S.read_state(spark, f"{base}/table")


# ---------------------------------------------------------------- reports


def profile_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    from parcelkit.plans import reports

    return reports.profile_report(spark, sf_dir)


def univariate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    from parcelkit.plans import reports

    return reports.univariate_report(spark, sf_dir)


def bivariate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    from parcelkit.plans import reports

    return reports.bivariate_report(spark, sf_dir)


def multivariate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    from parcelkit.plans import reports

    return reports.multivariate_report(spark, sf_dir)


def pairwise_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    from parcelkit.plans import reports

    return reports.pairwise_report(spark, sf_dir)


def cluster_selected_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    from parcelkit.plans import reports

    return reports.cluster_selected_features(spark, sf_dir)


def end_to_end_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    from parcelkit.plans import reports

    return reports.end_to_end_evaluation(spark, sf_dir)


# ---------------------------------------------------------------- building blocks on their own


def latest_sale_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest sale date of every parcel with a dated sale."""
    from parcelkit.operators.relational import group_max

    sales = _sales(spark, sf_dir).filter(F.col("transactiondate").isNotNull())
    return group_max(sales, "parcelid", "transactiondate")


def decoded_properties(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every property record with its seven codes decoded (left joins, so
    codes without a lookup row keep a null description)."""
    from parcelkit.operators.relational import join_lookups

    props = _props(spark, sf_dir)
    lookups = [(read_table(spark, sf_dir, name).select(key, desc), key) for name, key, desc in LOOKUPS]
    return join_lookups(props, lookups).select(*props.columns, *[d for _, _, d in LOOKUPS])


def encoded_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The split table with heating type, county and sale month replaced by
    0/1 indicators named ``<column>_<value>``; the vocabulary comes from train
    rows, so every split has the same columns and unseen values are all zeros."""
    from parcelkit.operators.features import fit_one_hot

    sp = M.split_table(spark, sf_dir)
    model = fit_one_hot(sp, ["heating_type", "county", "month_sold"], fit_on=M.is_train())
    return model.transform(sp)
