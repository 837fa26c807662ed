"""Joins of a big table with a per-key table when one key may hold a large share.

The receipt lines have a hot product (the carrier bag).  Joining them with a
per-product table either broadcasts that table, when a row count proves it
small, or splits the join: keys that hold more than ``hot_share`` of the big
side's rows are joined against a broadcast of just their rows of the small
side, and all other keys go through an ordinary shuffle join.  The two halves
have disjoint keys, so their union is the same join, and no task receives a
hot key's rows through a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.functions.materialize import BROADCAST_ROWS, materialize

# A key is hot when it holds more than this share of the big side's rows; there
# can be at most 1 / HOT_SHARE such keys, so their rows of the small side are few.
HOT_SHARE = 0.001


def split_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "left",
    max_rows: int = BROADCAST_ROWS,
    hot_share: float = HOT_SHARE,
) -> DataFrame:
    """``big.join(small, key, how)`` without shuffling a hot key of ``big``.

    ``how`` is ``"left"``, ``"inner"``, ``"left_semi"`` or ``"left_anti"``; ``small`` should be
    narrow.  The result has ``big``'s columns first, as a plain join would.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return big.join(F.broadcast(small), key, how)
    total = big.count()
    threshold = max(int(total * hot_share), 1)
    hot = materialize(
        big.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > threshold).select(key)
    )
    small_hot = small.join(F.broadcast(hot), key, "left_semi")
    flagged = big.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), key, "left")
    hot_part = flagged.where(F.col("_hot")).drop("_hot").join(F.broadcast(small_hot), key, how)
    cold_part = flagged.where(F.col("_hot").isNull()).drop("_hot").join(small, key, how)
    return hot_part.unionByName(cold_part)
