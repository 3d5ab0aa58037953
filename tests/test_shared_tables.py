"""Tables that are folders or URIs, and results that depend on them."""

import os
import time

import pytest
from pyspark.sql import functions as F

from parcelkit.operators import stats as T
from parcelkit.plans import queries as Q
from parcelkit.plans import reports as R
from parcelkit.sources.storage import DELETE_SHUFFLES, delete_table, input_fingerprint, new_table_path, write_and_read
from parcelkit.sources.tables import SALES


def test_stream_reads_a_table_of_several_part_files(spark, tiny_dir, tmp_path):
    sales = spark.read.parquet(f"{tiny_dir}/{SALES}.parquet")
    sales.repartition(3).write.parquet(f"{tmp_path}/{SALES}.parquet")
    whole = sorted(map(tuple, Q.latest_sale_upsert_stream(spark, tiny_dir).collect()))
    assert len(whole) == sales.filter("transactiondate is not null").select("parcelid").distinct().count()
    assert sorted(map(tuple, Q.latest_sale_upsert_stream(spark, str(tmp_path)).collect())) == whole


def test_changed_files_behind_a_uri_change_the_identity(spark, tmp_path):
    path = f"file://{tmp_path}/t.parquet"
    spark.range(3).write.parquet(path)
    before = input_fingerprint(spark, [path])
    assert before == input_fingerprint(spark, [path]) and len(before) > 1
    spark.range(5).write.mode("overwrite").parquet(path)
    assert before != input_fingerprint(spark, [path])
    with pytest.raises(Exception):
        input_fingerprint(spark, [f"file://{tmp_path}/absent.parquet"])


def test_only_own_tables_are_deleted(spark, tmp_path):
    path = new_table_path(spark, "own")
    write_and_read(spark.range(3), path)
    delete_table(spark, path)
    assert not os.path.exists(path.removeprefix("file:"))
    with pytest.raises(ValueError):
        delete_table(spark, str(tmp_path))


@pytest.mark.parametrize("alternative,z,p", [("two-sided", 1.846849, 0.064769), ("less", -1.846849, 0.032385), ("greater", -2.031534, 0.978900)])
def test_rank_test_alternatives(spark, alternative, z, p):
    rows = [("a", x) for x in (1.0, 2.0, 2.0, 3.0, 5.0)] + [("b", x) for x in (2.0, 4.0, 5.0, 6.0, 7.0, 8.0)]
    r = T.mann_whitney(spark.createDataFrame(rows, "g string, x double"), "x", "g", "a", "b", alternative).first()
    assert r.u_stat == 4.5 and r.z == pytest.approx(z, abs=1e-5) and r.p_value == pytest.approx(p, abs=1e-5)


def test_equal_samples_are_no_evidence(spark):
    df = spark.createDataFrame([(g, x) for g in "ab" for x in (1.0, 2.0)], "g string, x double")
    assert T.mann_whitney(df, "x", "g", "a", "b").first().p_value == 1.0


def test_predictions_are_stored(spark, tiny_dir):
    stored = Q.stored_predictions(spark, tiny_dir)
    assert stored.columns == ["id", "split", "logerror", "yhat", "yhat_baseline"]
    assert stored.inputFiles() and stored.filter("split is null or yhat is null or yhat_baseline is null").count() == 0
    train = stored.filter("split = 'train'").agg(F.avg("logerror"), F.first("yhat_baseline")).first()
    assert train[0] == pytest.approx(train[1])


def test_letter_values_stand_beside_their_own_feature_mean(spark, tiny_dir):
    report = Q.bivariate_report(spark, tiny_dir).filter("section = 'letter_values' and statistic = 'overall_mean'")
    train = R.with_class(R._train(spark, tiny_dir))
    means = {r[0].split("|")[0]: r[1] for r in report.select("item", "value").distinct().collect()}
    assert len(means) > 3
    for feature, mean in means.items():
        assert train.agg(F.avg(feature)).first()[0] == pytest.approx(mean)


def test_stored_tables_leave_no_shuffle_files(spark, tmp_path):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}

    setting, before = spark.conf.get(DELETE_SHUFFLES), shuffle_files()
    write_and_read(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), str(tmp_path / "counts"))
    assert spark.conf.get(DELETE_SHUFFLES) == setting
    for _ in range(100):  # Spark deletes them in the background.
        if not shuffle_files() - before:
            break
        time.sleep(0.1)
    assert not shuffle_files() - before
