"""Whole-table properties of jobs on the project's own tables."""

import pytest

from helpers import assert_same_rows
from parcelkit.operators.sampling import split_sizes
from parcelkit.plans import queries as Q
from parcelkit.sources.tables import read_table


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_split_sizes_on_prepared_rows(spark, request, which):
    sf = request.getfixturevalue(which)
    prepared = Q.prepare_properties(spark, sf)
    sp = Q.split_prepared(spark, sf)
    n = prepared.count()
    counts = {r["split"]: r["count"] for r in sp.groupBy("split").count().collect()}
    assert (counts.get("train", 0), counts.get("validate", 0), counts.get("test", 0)) == split_sizes(n)
    assert_same_rows([tuple(r) for r in sp.drop("split").collect()], [tuple(r) for r in prepared.collect()])


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_sample_rows_are_distinct_table_rows(spark, request, which):
    sf = request.getfixturevalue(which)
    s = Q.sample_rows(spark, sf)
    props = read_table(spark, sf, "properties_2017")
    assert s.count() == min(1000, props.count())
    assert s.select("id").distinct().count() == s.count()
    assert s.exceptAll(props).count() == 0


def test_regression_evaluation_law(spark, sf001):
    rows = {r["metric"]: r for r in Q.regression_evaluation(spark, sf001).collect()}
    assert len(rows) == 12
    assert rows["SSE_train"]["model_error"] <= rows["SSE_baseline"]["model_error"] + 1e-9
    assert rows["SSE_baseline"]["error_delta"] is None


def test_kmeans_assignment_is_a_fixed_point(spark, sf001):
    labelled = Q.kmeans_assign(spark, sf001).collect()
    centres = {r["cluster"]: (r["bedrooms"], r["month_sold_0"]) for r in Q.kmeans_centroids(spark, sf001).collect()}
    assert sorted(centres) == [0, 1, 2, 3]
    assert [centres[k] for k in sorted(centres)] == sorted(centres.values())
    for r in labelled:
        d = {k: (r["bedrooms"] - c[0]) ** 2 + (r["month_sold_0"] - c[1]) ** 2 for k, c in centres.items()}
        best = min(d.values())
        assert abs(d[r["cluster"]] - best) <= 1e-12 and r["cluster"] == min(k for k, v in d.items() if abs(v - best) <= 1e-12)


def _props_frame(sf):
    import os

    import pyarrow.parquet as pq

    return pq.read_table(os.path.join(sf, "properties_2017.parquet")).to_pandas()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_quantiles_rank_error(spark, request, which):
    import numpy as np

    sf = request.getfixturevalue(which)
    pdf = _props_frame(sf)
    for r in Q.approx_quantiles(spark, sf).collect():
        vals = np.sort(pdf[r["column_name"]].dropna().to_numpy(dtype=float))
        n = len(vals)
        for p, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            if n == 0:
                assert r[key] is None
                continue
            lo = np.searchsorted(vals, r[key], side="left")
            hi = np.searchsorted(vals, r[key], side="right")
            assert lo < hi, "not a value of the column"
            assert lo - 0.001 * n - 1 <= p * n <= hi + 0.001 * n + 1


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_distinct_within_five_percent(spark, request, which):
    sf = request.getfixturevalue(which)
    pdf = _props_frame(sf)
    for r in Q.approx_distinct_counts(spark, sf).collect():
        exact = pdf[r["column_name"]].dropna().nunique()
        assert abs(r["n_distinct_approx"] - exact) <= 0.05 * exact + 1e-9


def test_group_points_are_whole_rows(spark, sf001):
    prep = Q.prepare_properties(spark, sf001)
    pts = Q.group_points(spark, sf001)
    sizes = {r["county"]: r["count"] for r in prep.groupBy("county").count().collect()}
    got = {r["county"]: r["count"] for r in pts.groupBy("county").count().collect()}
    assert got == {c: min(200, n) for c, n in sizes.items()}
    assert pts.select("county", "id", "logerror").exceptAll(prep.select("county", "id", "logerror")).count() == 0
    mean = prep.agg({"logerror": "avg"}).first()[0]
    means = [r[0] for r in pts.select("overall_mean").distinct().collect()]
    assert len(means) == 1 and means[0] == pytest.approx(mean)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_missing_value_pruning_matches_pandas(spark, request, which):
    sf = request.getfixturevalue(which)
    pdf = _props_frame(sf)
    data = [c for c in pdf.columns if c != "id"]
    col_threshold = round(0.5 * len(pdf))
    kept = [c for c in data if pdf[c].notna().sum() >= col_threshold]
    row_threshold = round(0.7 * len(kept))
    want = pdf.loc[pdf[kept].notna().sum(axis=1) >= row_threshold, ["id", *kept]]
    got = Q.missing_value_pruning(spark, sf)
    assert got.columns == ["id", *kept]
    assert sorted(r["id"] for r in got.select("id").collect()) == sorted(want["id"].tolist())


def _model_arrays(spark, sf):
    import numpy as np

    sp = Q.split_prepared(spark, sf).toPandas()
    feats = ["census_tb", "county_Ventura", "bedrooms", "month_sold_1", "home_area", "latitude", "longitude", "tax_paid"]
    sp["county_Ventura"] = (sp["county"] == "Ventura").astype(float)
    sp["month_sold_1"] = (sp["month_sold"] == 1).astype(float)
    X = sp[feats].astype(float).to_numpy()
    train = (sp["split"] == "train").to_numpy()
    lo, hi = X[train].min(axis=0), X[train].max(axis=0)
    rng = np.where(hi - lo == 0, 1.0, hi - lo)
    return sp, feats, (X - lo) / rng, sp["logerror"].to_numpy(), train


def test_least_squares_matches_numpy(spark, sf001):
    import numpy as np

    sp, feats, Xs, y, train = _model_arrays(spark, sf001)
    A_ = np.column_stack([np.ones(train.sum()), Xs[train]])
    coef = np.linalg.lstsq(A_, y[train], rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in Q.regress_ols(spark, sf001).collect()}
    assert got["intercept"] == pytest.approx(coef[0], rel=1e-6, abs=1e-9)
    for f, c in zip(feats, coef[1:]):
        assert got[f] == pytest.approx(c, rel=1e-6, abs=1e-9)
    pred = coef[0] + Xs @ coef[1:]
    ev = {r["metric"]: r["model_error"] for r in Q.regression_evaluation(spark, sf001).collect()}
    for s in ("train", "validate", "test"):
        m = (sp["split"] == s).to_numpy()
        assert ev[f"SSE_{s}"] == pytest.approx(((pred[m] - y[m]) ** 2).sum(), rel=1e-9)
    assert ev["SSE_baseline"] == pytest.approx(((y[train] - y[train].mean()) ** 2).sum(), rel=1e-9)


def test_ridge_matches_closed_form(spark, sf001):
    import numpy as np

    _, feats, Xs, y, train = _model_arrays(spark, sf001)
    X, t = Xs[train], y[train]
    Xc, tc = X - X.mean(axis=0), t - t.mean()
    n = len(t)
    w = np.linalg.solve(Xc.T @ Xc / n + 1.0 * np.eye(len(feats)), Xc.T @ tc / n)
    got = {r["term"]: r["coefficient"] for r in Q.regress_tweedie(spark, sf001).collect()}
    for f, c in zip(feats, w):
        assert got[f] == pytest.approx(c, rel=1e-6, abs=1e-10)
    assert got["intercept"] == pytest.approx(t.mean() - X.mean(axis=0) @ w, rel=1e-6, abs=1e-10)


def test_polynomial_fit_reaches_least_squares(spark, sf001):
    import numpy as np

    sp, feats, Xs, y, train = _model_arrays(spark, sf001)
    got = {r["term"]: r["coefficient"] for r in Q.regress_polynomial(spark, sf001).collect()}
    assert len(got) == 45
    cols = [Xs[:, i] for i in range(8)] + [Xs[:, i] ** 2 for i in range(8)]
    cols += [Xs[:, i] * Xs[:, j] for i in range(8) for j in range(i + 1, 8)]
    P_ = np.column_stack(cols)
    names = feats + [f"{f}^2" for f in feats] + [f"{a} {b}" for i, a in enumerate(feats) for b in feats[i + 1:]]
    w = np.array([got[nm] for nm in names])
    pred = got["intercept"] + P_[train] @ w
    best = np.linalg.lstsq(np.column_stack([np.ones(train.sum()), P_[train]]), y[train], rcond=None)[0]
    best_pred = best[0] + P_[train] @ best[1:]
    sse, best_sse = ((pred - y[train]) ** 2).sum(), ((best_pred - y[train]) ** 2).sum()
    assert sse == pytest.approx(best_sse, rel=1e-6)


def test_lasso_meets_its_optimality_conditions(spark, sf001):
    import numpy as np

    _, feats, Xs, y, train = _model_arrays(spark, sf001)
    got = {r["term"]: r["coefficient"] for r in Q.regress_lasso(spark, sf001).collect()}
    w = np.array([got[f] for f in feats])
    X, t = Xs[train], y[train]
    resid = t - got["intercept"] - X @ w
    assert abs(resid.mean()) < 1e-9
    grad = (X - X.mean(axis=0)).T @ resid / len(t)
    alpha = 0.0005
    for g, wj in zip(grad, w):
        if wj == 0:
            assert abs(g) <= alpha + 1e-9
        else:
            assert g == pytest.approx(alpha * np.sign(wj), abs=1e-9)


def test_elbow_inertia_is_bounded(spark, sf001):
    import numpy as np

    frame = Q.kmeans_assign(spark, sf001).toPandas()
    pts = frame[["bedrooms", "month_sold_0"]].to_numpy()
    total = ((pts - pts.mean(axis=0)) ** 2).sum()
    for r in Q.kmeans_elbow(spark, sf001).collect():
        assert 0 <= r["inertia"] <= total + 1e-9


def test_chi_square_statistic_from_cells(spark, sf001):
    cells = Q.expected_counts(spark, sf001).collect()
    stat = sum((c["observed"] - c["expected"]) ** 2 / c["expected"] for c in cells)
    r = Q.chi_square_test(spark, sf001).first()
    counties = {c["county"] for c in cells}
    heats = {c["heating_type"] for c in cells}
    assert r["dof"] == (len(counties) - 1) * (len(heats) - 1)
    if r["dof"] != 1:
        assert r["statistic"] == pytest.approx(stat, rel=1e-9)
    assert 0.0 <= r["p_value"] <= 1.0


def test_mann_whitney_matches_pandas_ranks(spark, sf001):
    import math

    prep = Q.prepare_properties(spark, sf001).select("county", "logerror").toPandas()
    both = prep[prep["county"].isin(["Orange", "Los Angeles"])].copy()
    both["rank"] = both["logerror"].rank(method="average")
    a = both[both["county"] == "Orange"]
    n1, n2 = len(a), len(both) - len(a)
    u = a["rank"].sum() - n1 * (n1 + 1) / 2
    ties = both.groupby("logerror").size()
    n = n1 + n2
    sd = math.sqrt(n1 * n2 / 12 * ((n + 1) - ((ties ** 3 - ties).sum()) / (n * (n - 1))))
    z = (abs(u - n1 * n2 / 2) - 0.5) / sd
    r = Q.mann_whitney(spark, sf001).first()
    assert (r["n1"], r["n2"]) == (n1, n2)
    assert r["u_stat"] == pytest.approx(u, rel=1e-12)
    assert r["z"] == pytest.approx(z, rel=1e-9)
    assert r["p_value"] == pytest.approx(math.erfc(z / math.sqrt(2)), rel=1e-9)


QUANT = ["bathrooms", "bedrooms", "home_area", "latitude", "longitude", "lot_area", "census_tb", "city_id", "zip_code",
         "structure_tax", "tax_value", "land_tax_value", "tax_paid", "year_built", "yearly_tax", "tax_rate"]


def test_pearson_screen_matches_numpy(spark, sf001):
    import math

    import numpy as np

    prep = Q.prepare_properties(spark, sf001).toPandas()
    y = prep["logerror"].to_numpy(dtype=float)
    got = {r["feature"]: r for r in Q.pearson_screen(spark, sf001).collect()}
    for f in QUANT:
        x = prep[f].to_numpy(dtype=float)
        r = np.corrcoef(x, y)[0, 1]
        assert got[f]["corr"] == pytest.approx(r, rel=1e-9, abs=1e-12)
        assert got[f]["t_stat"] == pytest.approx(r * math.sqrt(len(x) - 2) / math.sqrt(1 - r * r), rel=1e-8)
    positions = sorted(got.values(), key=lambda r: r["position"])
    ps = [r["p_value"] for r in positions]
    assert ps == sorted(ps)


def test_rfe_matches_numpy_elimination(spark, sf001):
    import numpy as np

    sp = Q.split_prepared(spark, sf001).toPandas()
    train = sp[sp["split"] == "train"]
    X = train[QUANT].astype(float).to_numpy()
    lo, hi = X.min(axis=0), X.max(axis=0)
    X = (X - lo) / np.where(hi - lo == 0, 1.0, hi - lo)
    y = train["logerror"].to_numpy()
    remaining = list(range(len(QUANT)))
    dropped = []
    while len(remaining) > 2:
        Xc = X[:, remaining] - X[:, remaining].mean(axis=0)
        w = np.linalg.lstsq(Xc, y - y.mean(), rcond=1e-10)[0]
        worst = min(range(len(remaining)), key=lambda i: (abs(w[i]), tuple(-ord(ch) for ch in QUANT[remaining[i]]) + (np.inf,)))
        dropped.append(QUANT[remaining.pop(worst)])
    want = {QUANT[i]: 1 for i in remaining}
    for i, f in enumerate(reversed(dropped)):
        want[f] = i + 2
    got = {r["feature"]: r["rank"] for r in Q.select_rfe(spark, sf001).collect()}
    assert got == want


def test_target_clusters_are_optimal(spark, sf001):
    import numpy as np

    sp = Q.split_prepared(spark, sf001).toPandas()
    y = sp.loc[sp["split"] == "train", "logerror"].to_numpy()
    x = (y - y.min()) / ((y.max() - y.min()) or 1.0)
    vals, counts = np.unique(x, return_counts=True)
    w = counts.astype(float)
    m = len(vals)
    W = np.concatenate([[0.0], np.cumsum(w)])
    S1 = np.concatenate([[0.0], np.cumsum(w * vals)])
    S2 = np.concatenate([[0.0], np.cumsum(w * vals * vals)])

    def cost(i, j):
        return (S2[j] - S2[i]) - (S1[j] - S1[i]) ** 2 / (W[j] - W[i])

    best = cost(0, np.arange(1, m + 1))
    best = np.concatenate([[np.inf], best])
    for _ in range(3):
        new = np.full(m + 1, np.inf)
        for j in range(2, m + 1):
            i = np.arange(1, j)
            new[j] = np.min(best[i] + cost(i, np.full(len(i), j)))
        best = new
    rows = Q.target_clusters(spark, sf001).collect()
    assert sum(r["n_rows"] for r in rows) == len(x)
    total = 0.0
    for r in rows:
        seg = x[(x >= r["lower"]) & (x <= r["upper"])]
        assert len(seg) == r["n_rows"] and r["centre"] == pytest.approx(seg.mean())
        total += ((seg - seg.mean()) ** 2).sum()
    assert total == pytest.approx(best[m], rel=1e-9, abs=1e-12)


def test_target_clusters_of_many_distinct_values(spark, monkeypatch):
    from pyspark.sql import functions as F

    rows = spark.range(300_000).select((F.col("id") / 1000).alias("logerror"), F.lit("train").alias("split"))
    monkeypatch.setattr(Q.M, "split_table", lambda *_: rows)
    assert [r["n_rows"] for r in Q.target_clusters(spark, "").collect()] == [75_000] * 4


def test_cluster_rank_test_matches_pandas_ranks(spark, sf001):
    import math

    lab = Q.kmeans_assign(spark, sf001).toPandas()
    got = {r["cluster"]: r for r in Q.cluster_rank_test(spark, sf001).collect()}
    lab["rank"] = lab["logerror"].rank(method="average")
    ties = lab.groupby("logerror").size()
    n = len(lab)
    tie_term = (ties ** 3 - ties).sum()
    for k, r in got.items():
        ins = lab[lab["cluster"] == k]
        n1, n2 = len(ins), n - len(ins)
        u = ins["rank"].sum() - n1 * (n1 + 1) / 2
        sd = math.sqrt(n1 * n2 / 12 * ((n + 1) - tie_term / (n * (n - 1))))
        assert (r["n_in"], r["n_rest"]) == (n1, n2)
        assert r["u_stat"] == pytest.approx(u, rel=1e-12)
        assert r["z"] == pytest.approx((abs(u - n1 * n2 / 2) - 0.5) / sd, rel=1e-9)
