"""Bounded samples of large tables, the same whatever the order of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def hashed_sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """The rows with the smallest ``key``, a 64-bit hash, at most ``most`` of them.

    A limit alone would bring ``most`` rows of every task together.  A bound on the
    hash, set from the number of rows, leaves only a tenth more than wanted in all.
    """
    total = rows.count()
    share = 1.1 * most / max(total, 1)
    if share < 1:
        rows = rows.where(key < int(share * 2**64) - 2**63)
    return rows.orderBy(key).limit(most)
