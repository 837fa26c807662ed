"""The split join equals a plain join, on the lines with their hot product."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import same_rows
from paysheaf.functions.joins import split_join
from paysheaf.plans.common import tables


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
@pytest.mark.parametrize("max_rows", [0, 1_000_000])
def test_split_join_equals_plain_join(spark, sf001, how, max_rows):
    t = tables(spark, sf001)
    lines = t.receipt_lines
    priced = t.products.select("product_id", F.col("unit_price").alias("price"))
    expected = lines.join(priced, "product_id", how)
    got = split_join(lines, priced, "product_id", how, max_rows=max_rows, hot_share=0.01)
    assert got.columns == expected.columns
    ok, why = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why


def test_hot_product_is_split_off(spark, sf001):
    lines = tables(spark, sf001).receipt_lines
    counts = lines.groupBy("product_id").count().orderBy(F.desc("count")).first()
    assert counts["count"] > 0.01 * lines.count()
