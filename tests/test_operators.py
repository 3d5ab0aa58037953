"""Operators on small frames built here, against worked values or brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelkit.functions.columns import map_codes, value_per_year
from parcelkit.operators import chartdata as V
from parcelkit.operators import clustering as K
from parcelkit.operators import profile as A
from parcelkit.operators import stats as T
from parcelkit.operators.clean import impute_mode, prune_missing_values, remove_outliers_iqr
from parcelkit.operators.features import fit_min_max, fit_standard
from parcelkit.operators.gram import pairwise_sums
from parcelkit.operators.quantiles import order_statistics, quantile_table, quantiles
from parcelkit.operators.regression import f_scores, lasso, moments, ols, rfe_ranking, ridge
from parcelkit.operators.sampling import sample_n, sort_with_position, split_sizes, split_three_way
from parcelkit.operators.totals import with_totals_below


def frame(spark, values, name="x", dtype="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


def test_quartiles_interpolate(spark):
    df = frame(spark, [1.0, 2.0, 3.0, 4.0])
    assert quantiles(df, "x", [0.25, 0.5, 0.75]) == pytest.approx([1.75, 2.5, 3.25])
    d = A.describe_columns(df, ["x"]).first()
    assert d["std"] == pytest.approx(1.290994, abs=1e-6)
    assert d["range"] == 3.0


@pytest.mark.parametrize("seed, accuracy", [(1, 10_000), (2, 200), (3, 20), (4, 5)])
def test_order_statistics_match_a_sort(spark, seed, accuracy):
    """Whatever the accuracy of the summary: large groups are narrowed, small ones
    kept whole, and ranks far from every range are still found."""
    rng = random.Random(seed)
    vals = [rng.choice([rng.gauss(0, 1), float(rng.randint(-3, 3)), 1e300 * rng.random()]) for _ in range(3000)]
    df = frame(spark, vals + [None, None, float("nan")]).repartition(7)
    ranks = [0, 1, 17, 1499, 1500, 2999]
    got = order_statistics(df, "x", [0.5], lambda n: F.array(*[F.lit(r).cast("long") for r in ranks]), accuracy=accuracy)
    got = {r["rank"]: r for r in got.collect()}
    srt = sorted(vals)
    assert sorted(got) == ranks
    for r in ranks:
        assert got[r]["n"] == 3000
        assert got[r]["value"] == srt[r]
        assert got[r]["below"] == sum(1 for v in srt if v < srt[r])
        assert got[r]["equal"] == srt.count(srt[r])


@pytest.mark.parametrize("accuracy", [10_000, 100])
def test_grouped_quantiles_match_numpy(spark, accuracy):
    """One group holds most rows, one a single row, one nothing but nulls, and one has no name."""
    rng = np.random.default_rng(5)
    groups = {"big": np.round(rng.standard_cauchy(5000), 2), "small": rng.normal(size=40), "one": np.array([7.0]), None: np.arange(5.0)}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("empty", None), ("small", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    probs = [0.03125, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: r for r in quantile_table(df, "x", probs, ["g"], accuracy=accuracy).collect()}
    assert set(got) == {*groups, "empty"}
    for g, vals in groups.items():
        assert [got[g][f"q{i}"] for i in range(5)] == pytest.approx(list(np.quantile(vals, probs)), rel=1e-12)
        assert got[g]["count"] == len(vals) and got[g]["mean"] == pytest.approx(vals.mean())
    assert got["empty"]["count"] == 0 and got["empty"]["q2"] is None


def test_quantiles_of_very_many_groups(spark):
    df = spark.range(360_000).select((F.col("id") % 120_000).alias("g"), F.floor(F.col("id") / 120_000).cast("double").alias("x"))
    got = quantile_table(df, "x", [0.25], ["g"]).agg(F.count("*"), F.min("q0"), F.max("q0")).first()
    assert tuple(got) == (120_000, 0.5, 0.5)


def test_totals_below_cross_ranges(spark):
    """A group that holds nearly all rows is spread over ranges; its totals go on across them."""
    rows = [("a", float(v), v % 3) for v in range(4000)] + [("b", 5.0, 2), ("b", 6.0, 1)]
    counts = spark.createDataFrame(rows, "g string, v double, n long")
    with_aqe = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r["g"], r["v"]): r["n_below"] for r in with_totals_below(counts, ["n"], "v", ["g"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", with_aqe)
    total = 0
    for v in range(4000):
        assert got[("a", float(v))] == total
        total += v % 3
    assert (got[("b", 5.0)], got[("b", 6.0)]) == (0, 2)


def test_right_and_left_closed_bins(spark):
    df = frame(spark, [float(v) for v in range(11)])
    right = [r["count"] for r in A.binned_counts(df, ["x"]).orderBy("bin").collect()]
    left = [r["count"] for r in V.histogram(df, ["x"]).orderBy("bin").collect()]
    assert right == [2, 1, 1, 1, 1, 1, 1, 1, 1, 1]
    assert left == [1, 1, 1, 1, 1, 1, 1, 1, 1, 2]


def test_constant_column_bins(spark):
    df = frame(spark, [5.0, 5.0])
    right = A.binned_counts(df, ["x"]).orderBy("bin").collect()
    assert sum(r["count"] for r in right) == 2 and right[0]["lower"] == pytest.approx(4.995)
    left = V.histogram(df, ["x"]).orderBy("bin").collect()
    assert left[0]["lower"] == pytest.approx(4.5) and left[-1]["upper"] == pytest.approx(5.5)


def test_frequency_table(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "v string")
    got = {r["value"]: (r["count"], r["percent"]) for r in A.frequency_table(df, "v").collect()}
    assert got == {"a": (1, 33.33), "b": (2, 66.67)}


def test_county_codes_and_yearly_value(spark):
    df = spark.createDataFrame([(6037.0,), (6059.0,), (1.0,), (None,)], "fips double")
    got = [r[0] for r in df.select(map_codes(F.col("fips"), {6037: "Los Angeles", 6059: "Orange"}, "Ventura")).collect()]
    assert got == ["Los Angeles", "Orange", "Ventura", "Ventura"]
    df = spark.createDataFrame([(5.0, 2015.0), (7.0, 2015.0), (9.0, 2017.0)], "v double, y double")
    got = [r[0] for r in df.select(value_per_year(F.col("v"), F.col("y"), 2017)).collect()]
    assert got == [2.0, 4.0, None]


def test_mode_prefers_smallest_on_ties(spark):
    df = frame(spark, [3.0, 3.0, 1.0, 1.0, None])
    out, mode = impute_mode(df, "x", "filled")
    assert mode == 1.0
    assert sorted(r[0] for r in out.select("filled").collect()) == [1.0, 1.0, 1.0, 3.0, 3.0]


def test_sparse_column_threshold_rounds_half_even(spark):
    # Five rows at 0.5 need round(2.5) = 2 values.
    df = spark.createDataFrame([(1, 1.0, None), (2, 2.0, None), (3, None, 1.0), (4, None, 1.0), (5, None, None)],
                               "id long, a double, b double")
    out, kept = prune_missing_values(df, 0.5, 0.0)
    assert kept == ["a", "b"]


def test_outliers_strict_fences(spark):
    df = frame(spark, [1.0, 2.0, 3.0, 4.0, 6.0])
    assert sorted(r[0] for r in remove_outliers_iqr(df, ["x"], 1.0).collect()) == [1.0, 2.0, 3.0, 4.0]
    assert remove_outliers_iqr(frame(spark, [2.0, 2.0, 2.0]), ["x"], 1.0).count() == 0


@pytest.mark.parametrize("n,sizes", [(100, (56, 24, 20)), (101, (56, 24, 21))])
def test_split_sizes(n, sizes):
    assert split_sizes(n) == sizes


def test_split_is_exact_complete_and_stable(spark):
    rows = [(i, float(i % 17)) for i in range(1001)]
    df = spark.createDataFrame(rows, "id long, v double")
    a = {r["id"]: r["split"] for r in split_three_way(df, seed=7).collect()}
    b = {r["id"]: r["split"] for r in split_three_way(df.repartition(5).orderBy(F.rand(3)), seed=7).collect()}
    assert a == b and len(a) == 1001
    counts = {s: list(a.values()).count(s) for s in ("train", "validate", "test")}
    assert (counts["train"], counts["validate"], counts["test"]) == split_sizes(1001)


def test_split_of_identical_rows_keeps_exact_sizes(spark):
    # A group of identical rows larger than the test split must be cut inside.
    rows = [(1, 1.0)] * 70 + [(i, float(i)) for i in range(2, 32)]
    df = spark.createDataFrame(rows, "id long, v double")
    out = split_three_way(df, seed=3).collect()
    assert len(out) == 100
    counts = {s: sum(1 for r in out if r["split"] == s) for s in ("train", "validate", "test")}
    assert (counts["train"], counts["validate"], counts["test"]) == (56, 24, 20)
    assert sorted((r["id"], r["v"]) for r in out) == sorted(rows)


def test_sample_n_is_exact_and_repeatable(spark):
    df = spark.createDataFrame([(i,) for i in range(500)], "id long")
    a = [r[0] for r in sample_n(df, 40, 9).collect()]
    b = [r[0] for r in sample_n(df.repartition(3), 40, 9).collect()]
    assert len(set(a)) == 40 and sorted(a) == sorted(b)
    assert sample_n(df, 900, 9).count() == 500


def test_sort_with_position_numbers_every_row(spark):
    rng = random.Random(4)
    rows = [(rng.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k long, i long").repartition(6)
    out = sort_with_position(df, [F.col("k").desc(), F.col("i")]).collect()
    by_pos = sorted(out, key=lambda r: r["position"])
    assert [r["position"] for r in by_pos] == list(range(1, 2001))
    assert [(r["k"], r["i"]) for r in by_pos] == sorted(rows, key=lambda t: (-t[0], t[1]))


def test_grouped_positions(spark):
    rows = [("a", i) for i in range(30)] + [("b", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, i long").repartition(4)
    out = sort_with_position(df, [F.col("i")], group_cols=["g"]).collect()
    for r in out:
        assert r["position"] == r["i"] + 1


def test_min_max_and_standard_scaling(spark):
    df = spark.createDataFrame([("train", 1.0), ("train", 3.0), ("test", 5.0)], "split string, x double")
    mm = fit_min_max(df, ["x"], fit_on=F.col("split") == "train").transform(df)
    assert [r["x"] for r in mm.collect()] == [0.0, 1.0, 2.0]
    st = fit_standard(df, ["x"], fit_on=F.col("split") == "train").transform(df)
    assert [r["x"] for r in st.collect()] == [-1.0, 1.0, 3.0]
    const = spark.createDataFrame([("train", 2.0), ("train", 2.0)], "split string, x double")
    assert [r["x"] for r in fit_min_max(const, ["x"]).transform(const).collect()] == [0.0, 0.0]


def test_chi_square_yates(spark):
    rows = [("r0", "c0")] * 10 + [("r0", "c1")] * 20 + [("r1", "c0")] * 30 + [("r1", "c1")] * 40
    df = spark.createDataFrame(rows, "a string, b string")
    r = T.chi_square_test(df, "a", "b").first()
    assert r["statistic"] == pytest.approx(0.446429, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.504036, abs=1e-6)
    assert r["dof"] == 1
    cells = T.expected_counts(df, "a", "b").collect()
    assert sorted(c["expected"] for c in cells) == pytest.approx([12.0, 18.0, 28.0, 42.0])


def test_chi_square_screen_matches_the_definition(spark):
    """Empty cells, two by two tables with and without an empty cell, a constant and an empty feature."""
    rng = np.random.default_rng(3)
    t = rng.integers(0, 2, 400)
    wide = np.where(t == 1, rng.integers(0, 9, 400), rng.integers(4, 12, 400))
    rows = [(int(c), int(w), int(c and w > 5), int(w > 6), 1, None) for c, w in zip(t, wide)] + [(None, 1, 1, 1, 1, None), (1, None, None, None, None, None)]
    features = ["wide", "hole", "two", "flat", "none"]
    df = spark.createDataFrame(rows, "t int, wide int, hole int, two int, flat int, none int")
    got = {r["feature"]: r for r in T.chi_square_screen(df, "t", features).collect()}
    assert sorted(r["position"] for r in got.values()) == [1, 2, 3, 4, 5]
    for i, f in enumerate(features[:4], 1):
        pairs = [(r[0], r[i]) for r in rows if r[0] is not None and r[i] is not None]
        a, b = np.unique([p[1] for p in pairs]), np.unique([p[0] for p in pairs])
        seen = np.array([[pairs.count((y, x)) for y in b] for x in a])
        want = np.outer(seen.sum(1), seen.sum(0)) / seen.sum()
        dof = (len(a) - 1) * (len(b) - 1)
        off = np.abs(seen - want)
        off -= np.minimum(0.5, off) if dof == 1 else 0
        assert got[f]["dof"] == dof
        assert got[f]["chi2"] == pytest.approx((off ** 2 / want).sum(), abs=1e-9)
    assert (got["none"]["chi2"], got["none"]["dof"], got["none"]["p_value"]) == (None, 0, 1.0)


def test_contingency_tables_of_over_a_million_cells(spark):
    df = spark.range(1_050_000).select((F.col("id") % 1050).alias("a"), F.floor(F.col("id") / 1050).alias("b"))
    test = T.chi_square_test(df, "a", "b").first()
    assert test["dof"] == 1049 * 999 and test["statistic"] == pytest.approx(0, abs=1e-6)
    total = A.crosstab_margins(df, "a", "b").agg(F.count("*"), F.sum("n")).first()
    assert tuple(total) == (1_050_000 + 1050 + 1000 + 1, 4 * 1_050_000)


def test_mann_whitney_worked_example(spark):
    rows = [("a", v) for v in [1, 2, 2, 3, 5]] + [("b", v) for v in [2, 4, 5, 6, 7, 8]]
    df = spark.createDataFrame([(g, float(v)) for g, v in rows], "g string, x double")
    r = T.mann_whitney(df, "x", "g", "a", "b").first()
    assert (r["n1"], r["n2"]) == (5, 6)
    assert r["u_stat"] == pytest.approx(4.5)
    assert r["z"] == pytest.approx(1.846849, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.064769, abs=1e-6)
    swapped = T.mann_whitney(df, "x", "g", "b", "a").first()
    assert swapped["u_stat"] == pytest.approx(30 - 4.5)


def test_rank_tests_match_brute_force(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 3), float(rng.randint(0, 40))) for _ in range(600)]
    df = spark.createDataFrame(rows, "c int, x double").repartition(5)
    got = {r["cluster"]: r for r in T.rank_test_one_vs_rest(df, "x", "c", [0, 1, 2, 3]).collect()}
    for k in range(4):
        ins = [x for c, x in rows if c == k]
        rest = [x for c, x in rows if c != k]
        u = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in ins for b in rest)
        assert got[k]["u_stat"] == pytest.approx(u)
        assert (got[k]["n_in"], got[k]["n_rest"]) == (len(ins), len(rest))


def test_pearson_worked_example(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])], "x double, y double")
    r = T.pearson_screen(df, "y", ["x"]).first()
    assert r["corr"] == pytest.approx(0.774597, abs=1e-6)
    assert r["t_stat"] == pytest.approx(2.121320, abs=1e-6)
    assert r["p_value"] == pytest.approx(0.124027, abs=1e-6)
    assert f_scores(moments(df, ["x"], "y"))[0][1] == pytest.approx(4.5)


def test_constant_feature_has_null_correlation(spark):
    df = spark.createDataFrame([(0.1, float(i)) for i in range(10)], "c double, y double")
    r = T.pearson_screen(df, "y", ["c"]).first()
    assert r["corr"] is None and r["p_value"] is None
    tr = V.pair_trends(df, ["c", "y"]).first()
    assert tr["slope"] is None and tr["intercept"] is None


def test_linear_models_closed_forms(spark):
    df = spark.createDataFrame([(float(x), float(y)) for x, y in zip([1, 2, 3, 4, 5], [2, 4, 5, 4, 5])], "x double, y double")
    m = moments(df, ["x"], "y")
    fit = ols(m)
    assert (fit.coefficients[0], fit.intercept) == pytest.approx((0.6, 2.2))
    las = lasso(m, 0.5)
    assert (las.coefficients[0], las.intercept) == pytest.approx((0.35, 2.95))
    rid = ridge(m, 1.0)
    assert (rid.coefficients[0], rid.intercept) == pytest.approx((0.4, 2.8))


def test_singular_design_gives_minimum_norm(spark):
    df = spark.createDataFrame([(float(x), 2.0 * x, 3.0 * x + 1.0) for x in range(10)], "a double, b double, y double")
    fit = ols(moments(df, ["a", "b"], "y"))
    assert fit.coefficients == pytest.approx((0.6, 1.2))
    assert fit.intercept == pytest.approx(1.0)


def test_rfe_matches_numpy(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(300, 4))
    y = 3 * X[:, 0] - 0.1 * X[:, 1] + 2 * X[:, 3] + rng.normal(scale=0.5, size=300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(X, y)], "a double, b double, c double, d double, y double")
    ranks = dict(rfe_ranking(moments(df, ["a", "b", "c", "d"], "y"), 2))
    assert ranks["a"] == 1 and ranks["d"] == 1
    assert {ranks["b"], ranks["c"]} == {2, 3}


def test_pairwise_sums_match_numpy(spark):
    rng = np.random.default_rng(8)
    a = rng.normal(1e7, 10, 200)
    b = rng.normal(0, 1, 200)
    b[::7] = np.nan
    df = spark.createDataFrame([(float(x), None if np.isnan(z) else float(z)) for x, z in zip(a, b)], "a double, b double")
    r = T.correlation_matrix(df, ["a", "b"]).first()
    m = ~np.isnan(b)
    assert r["n_pairs"] == int(m.sum())
    assert r["corr"] == pytest.approx(np.corrcoef(a[m], b[m])[0, 1], rel=1e-9)
    _, _, sums = pairwise_sums(df, ["a", "b"])
    assert sums[(0, 1)][0] == int(m.sum())


def test_regression_variance_metrics(spark):
    from parcelkit.plans.modeling import split_errors

    df = spark.createDataFrame([("s", 1.0, 2.0), ("s", 2.0, 4.0), ("s", 3.0, 6.0)], "split string, logerror double, yhat double")
    r = split_errors(df).first()
    assert r["r2"] == pytest.approx(10.0)
    assert r["r2_residual"] == pytest.approx(-6.0)


def test_kmeans_planted_clusters(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (10.0, 0.0), (10.0, 1.0)], "a double, b double")
    model = K.fit_kmeans(df, ["a", "b"], 2, seed=1)
    assert model.centres == ((0.0, 0.5), (10.0, 0.5))
    assert K.inertia(df, model) == pytest.approx(1.0)


@pytest.mark.parametrize("cells", [2, 64, 1 << 14])
def test_kmeans_reaches_a_fixed_point(spark, monkeypatch, cells):
    monkeypatch.setattr(K, "SUMMARY_CELLS", cells)
    rng = np.random.default_rng(3)
    pts = np.concatenate([rng.normal(c, 0.3, size=(70, 2)) for c in ((0, 0), (5, 5), (0, 5))])
    pts = np.concatenate([pts, pts[:20], [[1e3, 0]]])
    df = spark.createDataFrame([*[tuple(map(float, p)) for p in pts], (None, 1.0)], "a double, b double").repartition(5)
    for k, (model, cost) in K.fit_all(df, ["a", "b"], [1, 3, 4, 7], seed=2).items():
        labels = np.array([r["cluster"] for r in model.transform(df.dropna()).select("a", "b", "cluster").collect()])
        rows = np.array([(r["a"], r["b"]) for r in df.dropna().collect()])
        C = np.array(model.centres)
        assert len(C) == k and [tuple(c) for c in C] == sorted(tuple(c) for c in C)
        for j in range(k):
            assert np.allclose(rows[labels == j].mean(axis=0), C[j])
        assert cost == pytest.approx(((rows - C[labels]) ** 2).sum()) == pytest.approx(K.inertia(df, model))


def test_kmeans_with_few_different_points(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0 + 1e-9,), (1e9,), (None,)], "a double")
    fitted = K.fit_all(df, ["a"], [2, 3, 5], seed=1)
    assert [len(fitted[k][0].centres) for k in (2, 3, 5)] == [2, 3, 3]
    assert K.fit_kmeans(df.limit(0), ["a"], 3, seed=1).centres == ()


def test_one_dimensional_partition_is_optimal():
    rng = np.random.default_rng(0)
    import itertools

    for _ in range(50):
        m = int(rng.integers(4, 11))
        v = np.sort(rng.choice(200, m, replace=False)).astype(float)
        w = rng.integers(1, 5, m).astype(float)

        def cost(bounds):
            total = 0.0
            for a, b in zip(bounds, bounds[1:]):
                mu = (w[a:b] * v[a:b]).sum() / w[a:b].sum()
                total += (w[a:b] * (v[a:b] - mu) ** 2).sum()
            return total

        best = min(cost([0, *c, m]) for c in itertools.combinations(range(1, m), 3))
        got = K.optimal_partition_1d(v, w, 4)
        assert math.isclose(cost(got + [m]), best, rel_tol=1e-9, abs_tol=1e-9)


def test_distributed_partition_is_optimal(spark):
    rng = np.random.default_rng(5)
    for values, k in ((rng.normal(size=900), 4), (rng.integers(0, 30, 500) / 7, 3), (rng.lognormal(0, 3, 700), 5), (np.array([2.0, 2.0, 3.0]), 4),
                      (np.full(5, 7.0), 2), (rng.normal(size=50), 1)):
        v, w = np.unique(values, return_counts=True)
        starts = K.optimal_partition_1d(v, w.astype(float), k)
        expected = [(v[a], v[b - 1], np.average(v[a:b], weights=w[a:b]), w[a:b].sum()) for a, b in zip(starts, [*starts[1:], len(v)])]
        got = K.optimal_clusters_1d(spark.createDataFrame([(float(x),) for x in values], "x double"), "x", k, cells=24)
        assert np.array(got) == pytest.approx(np.array(expected))


def test_letter_values_and_density(spark):
    rows = [("a", float(v)) for v in range(1, 101)]
    df = spark.createDataFrame(rows, "g string, x double")
    lv = {r["depth"]: r for r in V.letter_values(df, "x", "g").collect()}
    assert (lv[1]["lower"], lv[1]["upper"]) == pytest.approx(tuple(np.quantile(np.arange(1, 101), [0.25, 0.75])))
    dens = V.group_density(df, "x", "g").orderBy("point").collect()
    xs = np.array([r["x"] for r in dens])
    assert len(dens) == 101 and np.trapezoid([r["density"] for r in dens], xs) == pytest.approx(1.0, abs=0.01)


def test_density_of_repeated_values_matches_the_formula(spark):
    values = np.array([1e6 + v for v in [0.0, 0.0, 0.0, 1.0, 2.5, 2.5, 9.0]])
    rows = [("a", float(v)) for v in values] + [("flat", 3.0), ("flat", 3.0), ("single", 1.0), (None, 1.0), ("a", None)]
    got = V.group_density(spark.createDataFrame(rows, "g string, x double"), "x", "g", points=11).orderBy("point").collect()
    h = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min() - 2 * h, values.max() + 2 * h, 11)
    want = np.exp(-0.5 * ((x[:, None] - values) / h) ** 2).mean(axis=1) / (h * np.sqrt(2 * np.pi))
    assert [(r["g"], r["point"]) for r in got] == [("a", k) for k in range(11)]
    assert [r["x"] for r in got] == pytest.approx(list(x))
    assert [r["density"] for r in got] == pytest.approx(list(want))


def test_pair_distribution_matches_numpy(spark):
    rng = np.random.default_rng(4)
    a = rng.normal(size=400)
    b = rng.integers(0, 5, 400).astype(float)
    b[::9] = np.nan
    df = spark.createDataFrame([(float(x), None if np.isnan(y) else float(y)) for x, y in zip(a, b)], "a double, b double")
    got = {(r["x_bin"], r["y_bin"]): r["count"] for r in V.pair_distribution(df, ["a", "b"]).collect()}
    m = ~np.isnan(b)
    ea = np.linspace(a.min(), a.max(), 11)
    eb = np.linspace(np.nanmin(b), np.nanmax(b), 11)
    ba = np.minimum(np.searchsorted(ea, a, side="right"), 10)
    bb = np.minimum(np.searchsorted(eb, np.nan_to_num(b), side="right"), 10)
    want = {}
    for x, y in zip(ba[m], bb[m]):
        want[(int(x), int(y))] = want.get((int(x), int(y)), 0) + 1
    assert got == want


def test_describe_columns_matches_numpy(spark):
    rng = np.random.default_rng(12)
    a, b = rng.normal(size=300), rng.integers(0, 9, 300).astype(float)
    rows = [(float(x), None if i % 5 == 0 else float(y), None) for i, (x, y) in enumerate(zip(a, b))]
    got = {r["column_name"]: tuple(r)[1:] for r in A.describe_columns(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"]).collect()}
    for name, v in (("a", a), ("b", b[np.arange(300) % 5 != 0])):
        want = (len(v), v.mean(), v.std(ddof=1), v.min(), *np.quantile(v, [0.25, 0.5, 0.75]), v.max(), np.ptp(v))
        assert got[name] == pytest.approx(want, rel=1e-12)
    assert got["c"] == (0, *[None] * 8)


def test_row_and_column_null_operators(spark):
    from parcelkit.operators.clean import drop_null_rows, drop_sparse_columns, drop_sparse_rows
    from parcelkit.operators.relational import attach_by_key

    df = spark.createDataFrame(
        [(1, 1.0, None, "a"), (2, None, None, "b"), (3, 3.0, None, None), (4, 4.0, 1.0, "d")],
        "id long, x double, y double, s string",
    )
    assert drop_sparse_columns(df, 0.5).columns == ["id", "x", "s"]
    assert sorted(r["id"] for r in drop_sparse_rows(df.drop("y"), 0.7).collect()) == [1, 2, 3, 4]
    assert sorted(r["id"] for r in drop_sparse_rows(df.drop("y"), 0.8).collect()) == [1, 4]
    assert [r["id"] for r in drop_null_rows(df).collect()] == [4]
    right = spark.createDataFrame([(1, "one"), (4, "four")], "id long, name string")
    got = {r["id"]: r["name"] for r in attach_by_key(df, right, "id", ["name"]).collect()}
    assert got == {1: "one", 2: None, 3: None, 4: "four"}


def test_values_are_counted_once_for_letters_and_densities(spark):
    rng = np.random.default_rng(5)
    values = {g: np.round(rng.normal(size=n), 1) for g, n in (("a", 1), ("b", 2), ("c", 700), ("d", 3000))}
    rows = [(g, float(x)) for g, xs in values.items() for x in xs] + [("c", None), ("none", None), (None, 1.0)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    counts = V.counted_values(df, "x", "g")
    got = {(r["g"], r["depth"]): (r["lower"], r["upper"]) for r in V.letter_values_of_counts(counts).collect()}
    assert set(got) == {(g, d) for g in values for d in range(1, 6)}
    for (g, d), pair in got.items():
        assert pair == pytest.approx(tuple(np.quantile(values[g], [2.0 ** -(d + 1), 1 - 2.0 ** -(d + 1)])))
    # A task meets the groups one after the other, not mixed.
    for part in counts.select("g").rdd.glom().collect():
        assert [r["g"] for r in part] == sorted(r["g"] for r in part)
