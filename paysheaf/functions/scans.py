"""Ordered scans that stay distributed when one key holds most of the rows.

A plain window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  The catalogue feed can have a hot product and the error log has no key at
all, so these helpers split the order into *buckets* (a coarsening of the order,
such as the hour of a timestamp): each bucket is scanned on its own, a small
per-bucket summary carries the value across buckets, and the two are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysheaf.functions.materialize import materialize


def carry_previous(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    bucket: Column,
    keys: Sequence[str] = (),
    how: str = "last",
    reverse: bool = False,
    out: str = "previous",
) -> DataFrame:
    """Add ``out``: a value carried from the rows strictly before each row.

    ``how="last"`` takes the latest non-null ``value`` before the row,
    ``how="max"`` the greatest one and ``how="sum"`` their sum, 0 if there are none.  With ``reverse=True`` the scan runs
    backwards: ``last`` then gives the nearest non-null value *after* the row.
    Order is ``order`` within ``keys``; ``bucket`` must not decrease along it.
    """
    if how not in ("last", "max", "sum"):
        raise ValueError(f"unknown scan {how!r}")
    keys = list(keys)
    bucket_name = "_scan_bucket"
    framed = df.withColumn(bucket_name, bucket)

    def direction(col: str) -> Column:
        return F.col(col).desc() if reverse else F.col(col).asc()

    inside = (
        Window.partitionBy(*keys, bucket_name)
        .orderBy(*[direction(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    if how == "last":
        local = F.last(value, ignorenulls=True).over(inside)
    else:
        fold = F.max if how == "max" else F.sum
        local = fold(value).over(inside)
    with_local = framed.withColumn("_scan_local", local)

    rank = F.when(F.col(value).isNotNull(), F.struct(*order))
    if how == "last":
        pick = F.min_by if reverse else F.max_by
        summary = framed.groupBy(*keys, bucket_name).agg(pick(value, rank).alias("_scan_bucket_value"))
    else:
        summary = framed.groupBy(*keys, bucket_name).agg(fold(value).alias("_scan_bucket_value"))
    across = (
        Window.partitionBy(*keys)
        .orderBy(direction(bucket_name))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    if how == "last":
        carried = F.last("_scan_bucket_value", ignorenulls=True).over(across)
    else:
        carried = fold("_scan_bucket_value").over(across)
    join_cols = [*keys, bucket_name]
    carry = summary.select(
        *[F.col(c).alias(f"_scan_key_{i}") for i, c in enumerate(join_cols)],
        carried.alias("_scan_carry"),
    )
    # Null-safe: rows before every bucket (a NULL bucket) still get their carry.
    matches = [F.col(c).eqNullSafe(F.col(f"_scan_key_{i}")) for i, c in enumerate(join_cols)]
    condition = matches[0]
    for match in matches[1:]:
        condition = condition & match
    joined = with_local.join(carry, condition, "left").drop(
        *[f"_scan_key_{i}" for i in range(len(join_cols))]
    )
    if how == "last":
        combined = F.coalesce("_scan_local", "_scan_carry")
    elif how == "sum":
        combined = F.coalesce("_scan_local", F.lit(0)) + F.coalesce("_scan_carry", F.lit(0))
    else:
        combined = F.greatest("_scan_local", "_scan_carry")
    return joined.withColumn(out, combined).drop("_scan_local", "_scan_carry", bucket_name)


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    offset: Column,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``offset + 1, offset + 2, ...`` in ``order``, with no gaps.

    A global ``row_number()`` runs in one task.  Here the rows are range
    partitioned and sorted; each row's position inside its partition comes from
    ``monotonically_increasing_id`` and a per-partition count gives the
    offsets, a table with one row per partition.  ``order`` must be unique.
    ``offset`` may refer to columns of ``df``.

    The ordered rows are stored once; counts and positions both come from that
    copy, since ranges sampled anew could differ from one reading to the next.
    """
    # Without a number, Spark joins small neighbouring ranges, so few rows make few tasks.
    ranged = df.repartitionByRange(*([] if partitions is None else [partitions]), *order).sortWithinPartitions(*order)
    tagged = (
        materialize(ranged.withColumn("_num_id", F.monotonically_increasing_id()))
        .withColumn("_num_part", F.shiftright("_num_id", 33))
        .withColumn("_num_pos", F.col("_num_id") - F.shiftleft(F.col("_num_part"), 33))
    )
    counts = tagged.groupBy("_num_part").agg(F.count(F.lit(1)).alias("_num_rows"))
    before = Window.orderBy("_num_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        "_num_part", F.coalesce(F.sum("_num_rows").over(before), F.lit(0)).alias("_num_start")
    )
    numbered = tagged.join(F.broadcast(starts), "_num_part")
    return numbered.withColumn(
        out, (offset + F.col("_num_start") + F.col("_num_pos") + F.lit(1)).cast("bigint")
    ).drop("_num_id", "_num_part", "_num_pos", "_num_start")
