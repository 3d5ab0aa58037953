"""Physical plans have the shape the scale design relies on."""

from parcelkit.plans import extract
from parcelkit.plans.extract import acquire_extract, read_extract_inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_plan_pushes_filters_and_limits_before_the_shuffle(spark, sf001):
    plan = _plan(acquire_extract(*read_extract_inputs(spark, sf001)))
    assert "IsNotNull(latitude)" in plan and "IsNotNull(longitude)" in plan
    assert "IsNotNull(transactiondate)" in plan
    # A partial group limit below the exchange and a final one above it.
    assert plan.count("WindowGroupLimit") >= 2
    assert "ReadSchema: struct<parcelid:bigint,logerror:double,transactiondate:date>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_extract_does_not_sort_the_properties_to_meet_many_sales(spark, monkeypatch):
    # Made-up parcels: repeated ids, tied and late sales, and a parcel without any.
    properties = spark.createDataFrame([(i, i % 40, 1.0, 2.0) for i in range(60)], "id long, parcelid long, latitude double, longitude double")
    sales = spark.createDataFrame([(i % 39, i / 8, f"2017-0{1 + i // 50}-01") for i in range(120)], "parcelid long, logerror double, transactiondate string")
    lookups = {}
    for name, key, description in extract.LOOKUPS:
        properties = properties.selectExpr("*", f"id % 3 AS {key}")
        lookups[name] = spark.createDataFrame([(1, "made up")], f"{key} long, {description} string")
    expected = sorted(map(str, acquire_extract(properties, sales, lookups).collect()))
    monkeypatch.setattr(extract, "BROADCAST_SALES", 100)
    many = acquire_extract(properties, sales, lookups)
    assert "ShuffledHashJoin [parcelid" in _plan(many) and "SortMergeJoin [parcelid" not in _plan(many)
    assert len(expected) > 60 and sorted(map(str, many.collect())) == expected


def test_sales_scan_reads_only_needed_columns(spark, sf001):
    from parcelkit.plans import queries as Q

    plan = _plan(Q.latest_sale_date(spark, sf001))
    assert "ReadSchema: struct<parcelid:bigint,transactiondate:date>" in plan
