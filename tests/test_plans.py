"""Plan shape: year filters reach the parquet scan, payroll stays free of Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from paysheaf.operators import repricing
from paysheaf.plans import payroll_jobs, sales_reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_is_pushed_to_the_receipt_scan(spark, sf001):
    text = plan(sales_reports.annual_receipt_count(spark, sf001))
    assert "PushedFilters: [IsNotNull(receipt_ts), GreaterThanOrEqual(receipt_ts" in text
    assert "LessThan(receipt_ts" in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(sales_reports.annual_sales_total(spark, sf001))
    assert "ReadSchema: struct<receipt_id:bigint,line_total:decimal(18,2)>" in text
    assert "ReadSchema: struct<receipt_id:bigint,receipt_ts:timestamp_ntz>" in text


def test_payroll_plan_has_no_python(spark, sf001):
    text = plan(payroll_jobs.compute_payroll(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_repricing_walk_ships_without_the_package(tmp_path):
    import os
    import subprocess
    import sys
    from decimal import Decimal

    from pyspark import cloudpickle

    from paysheaf.operators.repricing import _walk

    shipped = tmp_path / "walk.pickle"
    shipped.write_bytes(cloudpickle.dumps(_walk(Decimal("1.1"))))
    # Load it where the package cannot be imported, as a Python worker would.
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    check = (
        "import pickle, sys; pickle.loads(open(sys.argv[1], 'rb').read()); "
        "assert not any(m.startswith('paysheaf') for m in sys.modules)"
    )
    subprocess.run([sys.executable, "-c", check, str(shipped)], cwd=tmp_path, env=env, check=True)


def test_product_sums_sort_no_lines(spark):
    receipts = spark.createDataFrame(
        [(1, dt.datetime(2023, 5, 1, 10)), (2, None)], "receipt_id bigint, receipt_ts timestamp_ntz"
    )
    lines = spark.createDataFrame(
        [(1, 7, 2, Decimal(3)), (1, 7, 2, Decimal(3)), (2, 7, 1, Decimal(3)), (3, 7, 1, None)],
        "receipt_id bigint, product_id bigint, quantity int, line_total decimal(18,2)",
    )
    # As if the receipts were too many to be broadcast.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sums = repricing.product_year_stats(receipts, lines)
        text = plan(sums)
        found = [tuple(row) for row in sums.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "ShuffledHashJoin" in text and "Sort " not in text
    assert found == [(7, 2023, 4, 6, 2, 2)]
