"""The split table and the least-squares model against the mean baseline.

The split table is stored once; every model reads it. Scaling, fitting and
scoring are each one aggregate over it, and predictions are a projection
with the fitted numbers as literals.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions.columns import q
from parcelkit.operators.features import ScalerModel, fit_min_max
from parcelkit.operators.quantiles import quantiles
from parcelkit.operators.regression import LinearModel, Moments, lasso, moments, ols, polynomial_terms, ridge
from parcelkit.operators.sampling import split_three_way
from parcelkit.plans import preset as P
from parcelkit.plans.extract import EXTRACT_TABLES
from parcelkit.plans.prepare import prepared
from parcelkit.sources.storage import input_fingerprint, stored_table
from parcelkit.sources.tables import source_paths

SPLITS = ["train", "validate", "test"]


def is_train() -> Column:
    """Rows of the training split."""
    return F.col("split") == F.lit("train")


def split_table(spark: SparkSession, sf_dir: str, seed: int = P.SPLIT_SEED) -> DataFrame:
    """The prepared rows with their split, written once and read back."""
    key = (input_fingerprint(spark, source_paths(sf_dir, EXTRACT_TABLES)), P.AS_OF_YEAR, seed)
    return stored_table(spark, "split", key, lambda: split_three_way(prepared(spark, sf_dir), seed=seed, key_cols=["id"]))


def feature_expressions() -> dict[str, Column]:
    """The eight model features: indicators for Ventura and for January sales,
    and six measures."""
    exprs = {}
    for f in P.MODEL_FEATURES:
        if f == "county_Ventura":
            exprs[f] = (F.col("county") == F.lit("Ventura")).cast("double")
        elif f == "month_sold_1":
            exprs[f] = (F.col("month_sold") == F.lit(1)).cast("double")
        else:
            exprs[f] = q(f).cast("double")
    return exprs


def model_frame(split_df: DataFrame) -> DataFrame:
    """id, split, target and the eight unscaled features."""
    exprs = feature_expressions()
    return split_df.select("id", "split", q(P.TARGET), *[e.alias(f) for f, e in exprs.items()])


@dataclass(frozen=True)
class FittedRegression:
    scaler: ScalerModel
    moments: Moments
    model: LinearModel
    frame: DataFrame

    def scaled_frame(self) -> DataFrame:
        return self.scaler.transform(self.frame)

    def prediction(self) -> Column:
        return self.model.prediction(self.scaler.expressions())


def fit(split_df: DataFrame, kind: str = "ols", alpha: float = 0.0) -> FittedRegression:
    """Min-max scales the features on train rows and fits on train rows only.

    ``kind``: 'ols', 'lasso' (alpha), 'ridge' (alpha; the power-0 Tweedie
    model) or 'polynomial' (degree-two terms, then least squares).
    """
    frame = model_frame(split_df)
    scaler = fit_min_max(frame, P.MODEL_FEATURES, fit_on=is_train())
    scaled = scaler.expressions()
    if kind == "polynomial":
        base = frame.withColumns(scaled)
        mom = moments(base, polynomial_terms(P.MODEL_FEATURES), P.TARGET, fit_on=is_train())
    else:
        mom = moments(frame, [(f, scaled[f]) for f in P.MODEL_FEATURES], P.TARGET, fit_on=is_train())
    if kind in ("ols", "polynomial"):
        model = ols(mom)
    elif kind == "lasso":
        model = lasso(mom, alpha)
    elif kind == "ridge":
        model = ridge(mom, alpha)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    return FittedRegression(scaler, mom, model, frame)


def predictions(split_df: DataFrame, fitted: FittedRegression | None = None, with_median: bool = True) -> DataFrame:
    """id, split, logerror, yhat, and the baselines: the mean train target and,
    ``with_median``, the median train prediction."""
    fitted = fitted or fit(split_df)
    base = fitted.frame.select("id", "split", q(P.TARGET), fitted.prediction().alias("yhat"))
    out = base.withColumn("yhat_baseline", F.lit(fitted.moments.mean_y))
    if not with_median:
        return out
    med = quantiles(base.filter(is_train()), "yhat", [0.5])
    return out.withColumn("yhat_median", F.lit(med[0] if med else None).cast("double"))


def split_errors(pred: DataFrame) -> DataFrame:
    """Per split: n, sse, mse, rmse, ess, tss, r2 = ess / tss and
    r2_residual = 1 - sse / tss, about the split's own mean."""
    y, yhat = F.col(P.TARGET), F.col("yhat")
    g = pred.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((yhat - y) * (yhat - y)).alias("sse"),
        F.avg(y).alias("_my"),
        F.var_pop(y).alias("_vy"),
        F.var_pop(yhat).alias("_vh"),
        F.avg(yhat).alias("_mh"),
    )
    tss = F.col("n") * F.col("_vy")
    ess = F.col("n") * (F.col("_vh") + (F.col("_mh") - F.col("_my")) * (F.col("_mh") - F.col("_my")))
    return g.select(
        "split",
        "n",
        "sse",
        (F.col("sse") / F.col("n")).alias("mse"),
        F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
        ess.alias("ess"),
        tss.alias("tss"),
        F.when(tss != 0, ess / tss).alias("r2"),
        F.when(tss != 0, F.lit(1.0) - F.col("sse") / tss).alias("r2_residual"),
    )
