"""The latest-sale stream equals the batch definition whatever the batches."""

import datetime
import os
import tempfile

import pytest
from parcelkit.streaming import latest_sale as S


def _rows():
    d = datetime.date
    return [
        (1, 0.5, d(2017, 3, 1)),
        (1, 0.1, d(2017, 5, 1)),
        (1, 0.2, d(2017, 5, 1)),
        (1, 0.2, d(2017, 5, 1)),
        (1, None, d(2017, 5, 1)),
        (1, 0.9, d(2017, 1, 1)),
        (2, 0.3, None),
        (3, None, d(2017, 2, 2)),
        (4, -0.4, d(2018, 5, 25)),
        (4, 0.4, d(2017, 6, 6)),
    ]


def _expected(rows):
    out = {}
    for pid, le, dt in rows:
        if dt is None:
            continue
        cur = out.setdefault(pid, [None, 0, []])
        cur[1] += 1
        if cur[0] is None or dt > cur[0]:
            cur[0], cur[2] = dt, []
        if dt == cur[0] and le is not None:
            cur[2].append(le)
    return {k: (v[0], v[1], sorted(v[2])) for k, v in out.items()}


def _write_batches(spark, rows, sizes, folder):
    start = 0
    for i, n in enumerate(sizes):
        part = rows[start:start + n]
        start += n
        spark.createDataFrame(part, S.SALES_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"f{i:03d}"))


def _collect(spark, table):
    return {r["parcelid"]: (r["last_sale_date"], r["sales_count"], list(r["last_logerrors"]))
            for r in S.read_state(spark, table).collect()}


@pytest.mark.parametrize("sizes", [[10], [3, 3, 4], [1] * 10])
def test_stream_equals_batch_definition(spark, sizes):
    rows = _rows()
    base = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(base, "src")
    _write_batches(spark, rows, sizes, src)
    q = S.start(spark, src + "/*", os.path.join(base, "table"), os.path.join(base, "ckpt"))
    q.awaitTermination()
    assert _collect(spark, os.path.join(base, "table")) == _expected(rows)


def test_restart_does_not_double_count(spark):
    rows = _rows()
    base = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(base, "src")
    table, ckpt = os.path.join(base, "table"), os.path.join(base, "ckpt")
    _write_batches(spark, rows[:5], [2, 3], src)
    S.start(spark, src + "/*", table, ckpt).awaitTermination()
    # A new file arrives while the job is stopped; the restart picks up only that one.
    spark.createDataFrame(rows[5:], S.SALES_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "f009"))
    S.start(spark, src + "/*", table, ckpt).awaitTermination()
    assert _collect(spark, table) == _expected(rows)


def test_a_merge_shuffles_its_rows_once(spark):
    rows = S.summaries(spark.createDataFrame(_rows(), S.SALES_SCHEMA))
    table = S.latest_sale_table(spark, tempfile.mkdtemp(prefix="stream-"))
    table.upsert(rows, 0)
    for older in ([], [(0, 0)]):
        plan = table._merged(rows, older)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1
