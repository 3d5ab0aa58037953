"""Column screens against worked values and plain pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelkit.plans import screens as S
from parcelkit.plans.extract import extract
from parcelkit.sources.tables import double_columns


def test_worked_link_with_target(spark):
    y = [2.0, 4.0, 5.0, 4.0, 5.0] + [3.0] * 9 + [None]
    rows = [(e, "aabbb"[i] if i < 5 else None, float(i * i), "one" if i < 2 else None, None) for i, e in enumerate(y)]
    df = spark.createDataFrame(rows, "y double, s string, x double, same string, none double")
    found = {r.column_name: r for r in S.target_screen(df, "y", ["s", "x", "same", "none"]).collect()}
    assert found["s"].n_present == 5 and found["s"].r2_value == pytest.approx(0.555556, abs=1e-6)
    assert found["s"].p_value == pytest.approx(0.148220, abs=1e-6)
    r = np.corrcoef([i * i for i in range(14)], y[:14])[0, 1]
    assert found["x"].role == "quantitative" and found["x"].r2_value == pytest.approx(r * r)
    assert found["x"].p_missing is None and found["x"].mean_missing is None
    assert found["same"].r2_value is None and found["same"].p_missing is not None
    assert found["none"].n_present == 0 and found["none"].mean_present is None and found["none"].p_value is None
    # One constant target, and groups that explain everything.
    flat = spark.createDataFrame([(0.1, "a", "a")] * 3 + [(0.1, "b", "b")] * 3, "y double, s string, t string")
    assert S.target_screen(flat, "y", ["s"]).first().r2_value is None
    exact = flat.withColumn("y", F.when(F.col("s") == "a", 0.1).otherwise(0.7))
    assert tuple(S.target_screen(exact, "y", ["s"]).first())[6:] == (1.0, 0.0)


def test_extract_screen_equals_pandas(spark, sf001):
    rows = extract(spark, sf001).filter("logerror IS NOT NULL").toPandas()
    found = S.extract_column_screen(spark, sf001).toPandas().set_index("column_name")
    assert len(found) == len(rows.columns) - 4
    y = rows.logerror
    for c, row in found.iterrows():
        held = rows[c].notna()
        assert row.n_present == held.sum()
        if not held.any() or y[held].nunique() < 2:
            continue
        if row.role == "quantitative":
            r2 = np.corrcoef(rows[c][held].astype(float), y[held])[0, 1] ** 2
        else:
            means = y[held].groupby(rows[c][held].astype(str)).transform("mean")
            r2 = 1 - ((y[held] - means) ** 2).sum() / ((y[held] - y[held].mean()) ** 2).sum()
        assert pd.isna(row.r2_value) or row.r2_value == pytest.approx(r2, abs=1e-9)
        assert pd.isna(row.p_value) == pd.isna(row.r2_value) and not row.p_value > 1


def test_worked_shift(spark):
    rows = [(True, 1.0, 1, "a"), (True, 3.0, 3, "A"), (False, 2.0, 2, "a"), (False, None, None, "a")]
    df = spark.createDataFrame(rows, "sold boolean, x double, n long, s string").withColumn("none", F.lit(None).cast("double"))
    columns = ["x", "n", "s", "none"]
    found = {r.column_name: tuple(r)[1:] for r in S.group_shift(df, "sold", columns).collect()}
    assert found == {"x": (2, 1, 0.0, 0.5, 0.5), "n": (2, 1, 0.0, 0.5, 1.0), "s": (2, 2, 0.0, 0.0, 0.5), "none": (0, 0, 1.0, 1.0, None)}
    swapped = S.group_shift(df.withColumn("sold", ~F.col("sold")), "sold", columns).collect()
    assert {r.column_name: r.distance for r in swapped} == {c: v[-1] for c, v in found.items()}
    alone = {r.column_name: r for r in S.group_shift(df.filter("sold"), "sold", columns).collect()}
    assert alone["x"].missing_0 is None and alone["x"].distance is None


def test_sold_shift_equals_pandas(spark, odd_dir):
    found = S.sold_property_shift(spark, odd_dir).toPandas().set_index("column_name")
    records = pd.read_parquet(f"{odd_dir}/properties_2017.parquet")
    sold = records.parcelid.isin(pd.read_parquet(f"{odd_dir}/predictions_2017.parquet").parcelid)
    assert len(found) == len(records.columns) - 2
    measures = double_columns(spark.read.parquet(f"{odd_dir}/properties_2017.parquet"))
    for c, row in found.iterrows():
        a, b = records[c][sold].dropna(), records[c][~sold].dropna()
        assert (row.n_sold, row.n_unsold) == (len(a), len(b))
        if not len(a) or not len(b):
            assert pd.isna(row.distance)
            continue
        shares = pd.concat([a.value_counts(normalize=True), b.value_counts(normalize=True)], axis=1).fillna(0).sort_index()
        gap = shares.iloc[:, 0] - shares.iloc[:, 1]
        assert row.distance == pytest.approx(gap.cumsum().abs().max() if c in measures else gap.abs().sum() / 2)
