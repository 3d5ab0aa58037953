"""Model comparisons: worked values, separate refits, and what must never change them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelkit.operators.regression import lasso, moments, ols, rfe_ranking, ridge
from parcelkit.operators.tweedie import fit_log_link
from parcelkit.plans import modeling as M
from parcelkit.plans import preset as P
from parcelkit.plans import queries as Q


@pytest.mark.parametrize("power, intercept, slope", [(1.0, 0.965573, 0.134256), (1.5, 0.985448, 0.127073)])
def test_log_link_worked_values(spark, power, intercept, slope):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip(range(1, 6), [2, 4, 5, 4, 5])] + [(None, 3.0)], "x double, y double")
    model = fit_log_link(df, [("x", F.col("x"))], F.col("y"), power, 1.0)
    assert (model.intercept, model.coefficients[0]) == pytest.approx((intercept, slope), abs=1e-6)


def test_log_link_without_a_fit(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0)], "x double, y double")
    for bad in (df, df.withColumn("y", F.lit(-1.0))):
        with pytest.raises(ValueError):
            fit_log_link(bad, [("x", F.col("x"))], F.col("y"), 1.0, 1.0)
    assert np.isnan(fit_log_link(df.limit(0), [("x", F.col("x"))], F.col("y"), 1.0, 1.0).intercept)


@pytest.mark.parametrize("estimator", [ols, lambda m: lasso(m, 0.05), lambda m: ridge(m, 1.0)])
def test_elimination_equals_refits_on_the_rows(spark, estimator):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 5))
    y = x @ [1, 0.5, 0, 0.02, -0.3] + rng.normal(size=300) * 0.1
    df = spark.createDataFrame([tuple(map(float, (*a, b))) for a, b in zip(x, y)], "a double, b double, c double, d double, e double, y double")
    left, ranks = list("abcde"), {}
    while len(left) > 2:
        fit = estimator(moments(df, left, "y"))
        size = dict(zip(fit.features, np.abs(fit.coefficients)))
        worst = max(f for f in left if size[f] == min(size.values()))
        ranks[worst] = len(left) - 1
        left.remove(worst)
    assert dict(rfe_ranking(moments(df, list("abcde"), "y"), 2, estimator)) == ranks | dict.fromkeys(left, 1)


def test_a_feature_without_a_score_can_be_selected(spark, monkeypatch):
    split = spark.createDataFrame([("train", 1.0, 2.0, 0.1), ("train", 1.0, 3.0, 0.4), ("train", 1.0, 5.0, 0.3)], "split string, a double, b double, logerror double")
    monkeypatch.setattr(M, "split_table", lambda *_: split)
    monkeypatch.setattr(P, "QUANT_COLUMNS", ["a", "b"])
    assert [(r.feature, r.selected) for r in Q.select_k_best(spark, "").orderBy("rank").collect()] == [("b", True), ("a", True)]
