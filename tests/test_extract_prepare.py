import pytest

from helpers import assert_matches_sql, duck
from parcelkit.plans import sqlref
from parcelkit.plans.extract import extract
from parcelkit.plans.prepare import prepared


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_extract_matches_sql(spark, request, which):
    sf = request.getfixturevalue(which)
    assert_matches_sql(extract(spark, sf), duck(sf), sqlref.extract_sql())


@pytest.mark.parametrize("which", ["sf001", "odd_dir", "tiny_dir"])
def test_prepared_matches_sql(spark, request, which):
    sf = request.getfixturevalue(which)
    df = prepared(spark, sf)
    assert df.count() > 0
    assert_matches_sql(df, duck(sf), sqlref.prepared_sql())


def test_only_sold_properties_have_their_missing_values_unified(spark, tiny_dir):
    from parcelkit.plans.extract import acquire_extract, read_extract_inputs

    plan = acquire_extract(*read_extract_inputs(spark, tiny_dir))._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join Inner")
    assert "nanvl(basementsqft" in above
    assert below.count("nanvl(") == 1  # the log error of the sales
