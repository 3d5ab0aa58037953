"""Month-by-month evaluation against a separate fit per month."""

import numpy as np
import pytest

from parcelkit.plans.modeling import feature_expressions
from parcelkit.plans.prepare import prepared
from parcelkit.plans.rolling import rolling_month_evaluation, score_next_months


def expected(month, x, y):
    """{month: (earlier rows, rows, model error, baseline error)}, refitted with numpy for every month."""
    out = {}
    for m in sorted(set(month))[1:]:
        old, new = month < m, month == m
        low, span = x[old].min(0), np.ptp(x[old], axis=0)
        scaled = (x - low) / np.where(span > 0, span, 1)
        mean, level = scaled[old].mean(0), y[old].mean()
        w = np.linalg.lstsq(scaled[old] - mean, y[old] - level, rcond=1e-10)[0]
        yhat = level + (scaled[new] - mean) @ w
        out[int(m)] = (old.sum(), new.sum(), np.sqrt(np.mean((y[new] - yhat) ** 2)), np.sqrt(np.mean((y[new] - level) ** 2)))
    return out


def made_rows(seed=1):
    """A large constant offset, a feature without spread in the first month, and two that are equal."""
    rng = np.random.default_rng(seed)
    month = np.sort(rng.choice([1, 2, 4, 5], 200))
    a, b = 3.4e7 + rng.normal(size=200), np.where(month == 1, 2.0, rng.normal(size=200))
    x = np.column_stack([a, b, b])
    return month, x, rng.normal(size=200) + (a - 3.4e7) * 0.5


def scores(spark, month, x, y):
    rows = [(i, int(m), *map(float, v), float(t)) for i, (m, v, t) in enumerate(zip(month, x, y))]
    df = spark.createDataFrame(rows, "id long, month long, a double, b double, c double, y double").repartition(4)
    return {r["id"]: r for r in score_next_months(df, ["a", "b", "c"], "y").collect()}


def test_scores_equal_separate_fits(spark):
    month, x, y = made_rows()
    got = scores(spark, month, x, y)
    assert set(got) == set(np.flatnonzero(month > 1))
    for m, (n_train, n_rows, model, baseline) in expected(month, x, y).items():
        rows = [r for r in got.values() if r["month"] == m]
        assert len(rows) == n_rows and {r["n_train"] for r in rows} == {n_train}
        assert np.sqrt(np.mean([(r["y"] - r["yhat"]) ** 2 for r in rows])) == pytest.approx(model, rel=1e-6)
        assert np.sqrt(np.mean([(r["y"] - r["baseline"]) ** 2 for r in rows])) == pytest.approx(baseline, rel=1e-9)


def test_later_months_change_nothing(spark):
    month, x, y = made_rows()
    changed = np.where(month == 5, 100.0, y)
    before, after = scores(spark, month, x, y), scores(spark, month, x, changed)
    for i in np.flatnonzero((month > 1) & (month < 5)):
        assert after[i]["yhat"] == pytest.approx(before[i]["yhat"], rel=1e-7, abs=1e-7)


def test_one_month_has_nothing_to_learn_from(spark):
    month, x, y = made_rows()
    assert scores(spark, month[month == 1], x[month == 1], y[month == 1]) == {}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_prepared_sales(spark, folder, request):
    folder = request.getfixturevalue(folder)
    table = prepared(spark, folder).select("month_sold", "logerror", *[x.alias(f"f{i}") for i, x in enumerate(feature_expressions().values())]).toPandas()
    want = expected(table["month_sold"].to_numpy(), table.iloc[:, 2:].to_numpy(dtype=float), table["logerror"].to_numpy())
    got = {r["month"]: tuple(r)[1:] for r in rolling_month_evaluation(spark, folder).collect()}
    assert set(got) == set(want)
    for m in want:
        assert got[m] == pytest.approx(want[m], rel=1e-6)
