"""The bucketed scans and the distributed numbering equal their single-window forms."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from paysheaf.functions.columns import ticket_average
from paysheaf.functions.scans import carry_previous, number_rows

rows = st.lists(
    st.tuples(
        st.integers(0, 3),  # key
        st.integers(0, 40),  # position, made unique below
        st.one_of(st.none(), st.integers(-50, 50)),  # value
    ),
    min_size=1,
    max_size=40,
)


def frame(spark, data):
    unique = [(k, i * 100 + p, v) for i, (k, p, v) in enumerate(data)]
    return spark.createDataFrame(unique, "k int, pos long, v int")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, width=st.integers(1, 4000), reverse=st.booleans())
def test_carry_last_equals_window(spark, data, width, reverse):
    df = frame(spark, data)
    order = F.col("pos").desc() if reverse else F.col("pos").asc()
    w = Window.partitionBy("k").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("prev", F.last("v", ignorenulls=True).over(w))
    got = carry_previous(
        df, "v", ["pos"], F.floor(F.col("pos") / width), keys=["k"], reverse=reverse, out="prev"
    )
    assert sorted(got.collect()) == sorted(expected.select("k", "pos", "v", "prev").collect())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, width=st.integers(1, 4000))
def test_carry_max_equals_window(spark, data, width):
    df = frame(spark, data)
    w = Window.orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    expected = df.withColumn("prev", F.max("v").over(w))
    got = carry_previous(df, "v", ["pos"], F.floor(F.col("pos") / width), how="max", out="prev")
    assert sorted(got.collect()) == sorted(expected.collect())


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, start=st.integers(0, 1000), parts=st.integers(1, 5))
def test_number_rows_equals_row_number(spark, data, start, parts):
    df = frame(spark, data)
    expected = df.withColumn("n", F.row_number().over(Window.orderBy("pos")) + start)
    got = number_rows(df, ["pos"], F.lit(start), out="n", partitions=parts)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_a_million_rows_are_numbered_without_gaps(spark, tmp_path):
    df = spark.range(1_000_000).select(
        ((F.col("id") * 7919) % 1_000_000).alias("pos"), F.sha2(F.col("id").cast("string"), 256).alias("more")
    )
    number_rows(df, ["pos"], F.lit(0), "n", partitions=8).write.parquet(f"{tmp_path}/numbered")
    found = spark.read.parquet(f"{tmp_path}/numbered")
    assert found.count() == 1_000_000
    assert found.where("n != pos + 1").count() == 0


def test_average_of_very_many_receipts_rounds_exactly(spark):
    df = spark.sql("SELECT CAST('49999999999.99' AS DECIMAL(28,2)) AS total, CAST(100000000000 AS BIGINT) AS n")
    half = spark.sql("SELECT CAST('-50.00' AS DECIMAL(28,2)) AS total, CAST(100 AS BIGINT) AS n")
    rounded = df.union(half).select(ticket_average(F.col("total"), F.col("n"))).collect()
    assert [int(row[0]) for row in rounded] == [0, -1]
