"""The regression tested as it would be used: fitted on earlier months, scored on the next."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions.columns import q
from parcelkit.operators.regression import Moments, ols
from parcelkit.plans import preset as P
from parcelkit.plans.modeling import feature_expressions
from parcelkit.plans.prepare import prepared
from parcelkit.sources.storage import new_table_path, write_and_read


def sums_by_month(rows: DataFrame, columns: Sequence[str]) -> tuple[np.ndarray, list[Row]]:
    """The columns' overall means, and one row per month with its number of rows,
    each column's extremes, and the sums of the columns and of their products.

    Sums are taken around the means, which keeps those of large values exact.
    """
    centre = np.array(rows.agg(*[F.avg(q(c)) for c in columns]).first(), dtype=float)
    off = [q(c) - F.lit(float(m)) for c, m in zip(columns, centre)]
    k = range(len(columns))
    aggregates = [F.count("*").alias("n")]
    aggregates += [f(q(c)).alias(f"{name}{i}") for i, c in enumerate(columns) for name, f in (("lo", F.min), ("hi", F.max))]
    aggregates += [F.sum(off[i]).alias(f"s{i}") for i in k] + [F.sum(off[i] * off[j]).alias(f"p{i}_{j}") for i in k for j in k if i <= j]
    # One row per calendar month.
    return centre, rows.groupBy("month").agg(*aggregates).orderBy("month").collect()


def fits_by_month(centre: np.ndarray, months: list[Row], features: Sequence[str]) -> list[tuple]:
    """(month, earlier rows, their mean target, intercept, coefficients) for every month but the first.

    Sums of earlier months add up, so no fit reads the rows again.
    """
    k = len(centre)
    n, total, products = 0, np.zeros(k), np.zeros((k, k))
    low, high = np.full(k, np.inf), np.full(k, -np.inf)
    fits = []
    for r in months:
        if n:
            span = high - low
            scale = np.where(span > 0, span, 1.0)
            scale[-1] = 1.0
            mean = total / n
            cov = (products / n - np.outer(mean, mean)) / np.outer(scale, scale)
            cov[span == 0, :] = cov[:, span == 0] = 0.0
            means = (mean + centre - np.append(low[:-1], 0.0)) / scale
            model = ols(Moments(tuple(features), n, means[:-1], means[-1], cov[:-1, :-1], cov[:-1, -1], cov[-1, -1]))
            slopes = np.array(model.coefficients) / scale[:-1]
            fits.append((r["month"], n, float(means[-1]), float(model.intercept - slopes @ low[:-1]), [float(w) for w in slopes]))
        n += r["n"]
        total = total + [r[f"s{i}"] for i in range(k)]
        products = products + [[r[f"p{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)]
        low, high = np.minimum(low, [r[f"lo{i}"] for i in range(k)]), np.maximum(high, [r[f"hi{i}"] for i in range(k)])
    return fits


def score_next_months(rows: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Every row that has earlier months, with ``n_train``, the prediction ``yhat`` of the
    model fitted on them, and their mean target ``baseline``.

    Features are min-max scaled with the earlier rows' extremes. ``rows`` has
    ``month`` and no nulls; its first month isn't scored.
    """
    fits = fits_by_month(*sums_by_month(rows, [*features, target]), features)
    models = rows.sparkSession.createDataFrame(fits, "month long, n_train long, baseline double, intercept double, slopes array<double>")
    yhat = F.col("intercept")
    for i, f in enumerate(features):
        yhat = yhat + F.col("slopes")[i] * q(f)
    # A broadcast of one row per calendar month.
    return rows.join(F.broadcast(models), "month").select(*rows.columns, "n_train", yhat.alias("yhat"), "baseline")


def rolling_month_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the error of the model fitted on all earlier months, beside the
    error of predicting their mean.

    Every scored row is stored with its prediction in a table named
    ``month-scores-...`` in the session's checkpoint folder.
    """
    features = feature_expressions()
    rows = prepared(spark, folder).select(
        "id", F.col("month_sold").cast("long").alias("month"), q(P.TARGET), *[x.alias(f) for f, x in features.items()]
    )
    scored = write_and_read(score_next_months(rows, list(features), P.TARGET), new_table_path(spark, "month-scores"))

    def rmse(prediction: str):
        return F.sqrt(F.avg(F.pow(q(P.TARGET) - q(prediction), 2)))

    return scored.groupBy("month").agg(
        F.first("n_train").alias("n_train"), F.count("*").alias("n_rows"), rmse("yhat").alias("rmse_model"), rmse("baseline").alias("rmse_baseline")
    )
