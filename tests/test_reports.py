"""Reports against the training rows that they describe."""

import numpy as np
import pytest

from parcelkit.plans.modeling import is_train, split_table
from parcelkit.plans.reports import multivariate_report, univariate_report


def test_univariate_report(spark, tiny_dir):
    train = split_table(spark, tiny_dir).filter(is_train()).toPandas()
    got = {(r["section"], r["item"], r["key"], r["statistic"]): r["value"] for r in univariate_report(spark, tiny_dir).collect()}
    counties = train["county"].value_counts()
    assert len(counties) > 1
    for county, n in counties.items():
        assert got[("frequencies", "county", county, "count")] == n
        assert got[("frequencies", "county", county, "percent")] == pytest.approx(100 * n / len(train))
    area = train["home_area"]
    stats = {k[3]: v for k, v in got.items() if k[:2] == ("describe", "home_area")}
    assert [stats[s] for s in ("count", "mean", "q25", "q50", "q75")] == pytest.approx([len(area), area.mean(), *np.quantile(area, [0.25, 0.5, 0.75])])
    assert got[("box", "home_area", None, "median")] == pytest.approx(area.median())
    assert sum(v for k, v in got.items() if k[0] == "histogram" and k[1] == "home_area" and k[3] == "count") == len(area)


def test_multivariate_report(spark, tiny_dir):
    """Letter values and densities of one group, against its rows."""
    train = split_table(spark, tiny_dir).filter(is_train()).toPandas()
    group = train[(train["county"] == "Los Angeles") & (train["logerror"] > 0)]["home_area"].to_numpy()
    assert len(set(group)) > 1
    rows = [r for r in multivariate_report(spark, tiny_dir).collect() if r["item"] == "home_area|county|Los Angeles|1"]
    got = {(r["section"], r["key"], r["statistic"]): r["value"] for r in rows}
    assert (got[("letter_values", "1", "lower")], got[("letter_values", "1", "upper")]) == pytest.approx(tuple(np.quantile(group, [0.25, 0.75])))
    h = group.std(ddof=1) * len(group) ** -0.2
    for point in ("0", "25", "50"):
        x = group.min() - 2 * h + int(point) * (np.ptp(group) + 4 * h) / 50
        assert got[("density", point, "x")] == pytest.approx(x)
        assert got[("density", point, "density")] == pytest.approx(np.exp(-0.5 * ((x - group) / h) ** 2).mean() / (h * np.sqrt(2 * np.pi)))
    assert sum(1 for r in rows if r["section"] == "points") == min(200, len(group))
