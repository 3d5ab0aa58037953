"""Overestimated sales against all others: worked values and sums that must agree."""

import pytest
from pyspark.sql import functions as F

from parcelkit.plans import target_classes as C
from parcelkit.plans.prepare import prepared


def test_worked_rank_tests(spark):
    samples = {0: [1, 2, 2, 3, 5], 1: [2, 4, 5, 6, 7, 8]}
    rows = [("x", float(v), c) for c, vs in samples.items() for v in vs] + [("same", 1.0, c) for c in (0, 1, 1)] + [("one", 1.0, 1)]
    df = spark.createDataFrame(rows, "feature string, value double, over_estimate int")
    found = {r.feature: r for r in C.class_tests(df, ["x", "same", "one", "none"]).collect()}
    assert tuple(found["x"])[6:] == pytest.approx((0.064769, 0.032384, 0.978900), abs=1e-6)
    assert tuple(found["same"])[6:] == (None, None, None) and found["one"].u_stat is None and found["none"].n_0 == 0
    swapped = C.class_tests(df.withColumn("over_estimate", 1 - F.col("over_estimate")), ["x"]).first()
    assert (swapped.p_less, swapped.p_greater) == pytest.approx((found["x"].p_greater, found["x"].p_less))


def test_numbers_as_text(spark):
    df = spark.createDataFrame([(3.0, 30, "a "), (2.5, 0, "A"), (1e-5, 7, "1.0"), (1e8, 7, "1.0")], "x double, n long, s string")
    rows = df.select(*[C.plain_text(F.col(c), df.schema[c].dataType) for c in df.columns]).collect()
    assert [tuple(r) for r in rows] == [("3", "30", "a "), ("2.5", "0", "A"), ("0.00001", "7", "1.0"), ("100000000", "7", "1.0")]


def test_frequencies_add_up(spark, sf001):
    total = prepared(spark, sf001).count()
    over = C.bivariate_target(spark, sf001).filter("over_estimate = 1 and logerror > 0").count()
    assert over == C.bivariate_target(spark, sf001).agg(F.sum("over_estimate")).first()[0]
    rows = C.target_class_frequencies(spark, sf001).toPandas()
    assert {"county", "heating_type", "month_sold"} <= set(rows.feature) and not {"id", "logerror", "over_estimate"} & set(rows.feature)
    for _, part in rows.groupby("feature"):
        assert part.n_rows.sum() == total and part.observed_1.sum() == over and part.value.is_unique
        assert part.expected_1.sum() == pytest.approx(over) and part.expected_0.sum() == pytest.approx(total - over)
    tests = C.target_class_tests(spark, sf001).collect()
    assert len(tests) == 16 and all(r.n_0 + r.n_1 == total for r in tests)
