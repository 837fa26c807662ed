"""Catalogue change feed: weekday guard, catalogue versions and price history.

Changes are taken in the order ``(changed_at, change_id)`` (a stream uses
``change_id``, its arrival order).  Redelivered change ids are one change.

Whether a product exists before a change only depends on the last *weekend*
insert or delete before it: a weekend insert always leaves the product existing
(it is applied, or rejected because the product already exists) and a weekend
delete always leaves it missing (applied, or a noop).  Weekday inserts and
deletes are rejected and updates never change existence.  So existence is a
"last non-null mark" scan per product, falling back to the initial catalogue,
and needs no row-by-row state machine.  The scan is bucketed by the hour of the
change, so a product with a huge share of the feed is still spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysheaf.functions.columns import (
    DELETE_BLOCKED,
    DUPLICATE_KEY,
    INSERT_BLOCKED,
    is_weekday,
)
from paysheaf.functions.joins import split_join
from paysheaf.functions.scans import carry_previous

FEED_ORDER = ("changed_at", "change_id")
ARRIVAL_ORDER = ("change_id",)
APPLIED, REJECTED, NOOP = "applied", "rejected", "noop"
INSERT, DELETE, UPDATE = "INSERT", "DELETE", "UPDATE"
GUARD_COLUMNS = ["change_id", "changed_at", "op", "product_id", "outcome", "error_code"]


# Feed ids per bucket of an id-ordered scan: a bucket is one task's window, and
# the buckets' summaries (ids / 65536 of them) form the one global window.
ID_BUCKET_BITS = 16


def order_bucket(order: Sequence[str]) -> Column:
    """A coarsening of the order used to split ordered scans across tasks.

    Feed order is bucketed by the hour of the change (at most 8,784 buckets a
    year per key); arrival order by blocks of 65,536 consecutive change ids.
    """
    if order[0] == "changed_at":
        return F.date_trunc("hour", F.col("changed_at"))
    return F.shiftright(F.col(order[0]), ID_BUCKET_BITS)


def _message() -> Column:
    """Message of the blocking rule, by error code."""
    return (
        F.when(
            F.col("error_code") == INSERT_BLOCKED,
            F.lit("products are protected from inserts Monday to Friday"),
        )
        .when(F.col("error_code") == DELETE_BLOCKED, F.lit("products cannot be deleted Monday to Friday"))
        .otherwise(F.lit("the product already exists"))
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change id; copies are combined map-side before the shuffle."""
    return changes.dropDuplicates(["change_id"])


def guard_product_changes(
    products: DataFrame,
    changes: DataFrame,
    order: Sequence[str] = FEED_ORDER,
    strict: bool = False,
) -> DataFrame:
    """Label each distinct change ``applied``, ``rejected`` or ``noop``.

    Monday to Friday inserts are rejected (-20501) and deletes of existing
    products are rejected (-20500); a weekend insert of an existing product is
    rejected (-1); deletes and updates of missing products are noops.  Keeps the
    payload columns (``description``, ``unit_price``) for the later steps.
    With ``strict`` a rejected change fails the job with its code and message,
    as a blocking trigger would, instead of being labelled.
    """
    distinct = distinct_changes(changes)
    weekend = ~is_weekday(F.col("changed_at"))
    op = F.col("op")
    marked = distinct.withColumn(
        "_mark",
        F.when((op == INSERT) & weekend, F.lit(True)).when((op == DELETE) & weekend, F.lit(False)),
    )
    scanned = carry_previous(
        marked, "_mark", list(order), order_bucket(order), keys=["product_id"], out="_before"
    )
    initial = products.select("product_id", F.lit(True).alias("_initial"))
    joined = split_join(scanned, initial, "product_id", "left")
    exists = F.coalesce(F.col("_before"), F.col("_initial"), F.lit(False))
    weekday = is_weekday(F.col("changed_at"))
    outcome = (
        F.when(op == INSERT, F.when(weekday | exists, F.lit(REJECTED)).otherwise(F.lit(APPLIED)))
        .when(
            op == DELETE,
            F.when(~exists, F.lit(NOOP)).when(weekday, F.lit(REJECTED)).otherwise(F.lit(APPLIED)),
        )
        .when(op == UPDATE, F.when(exists, F.lit(APPLIED)).otherwise(F.lit(NOOP)))
        .otherwise(F.lit(NOOP))
    )
    error_code = (
        F.when((op == INSERT) & weekday, F.lit(INSERT_BLOCKED))
        .when((op == INSERT) & exists, F.lit(DUPLICATE_KEY))
        .when((op == DELETE) & exists & weekday, F.lit(DELETE_BLOCKED))
        .cast("int")
    )
    guarded = joined.select(
        "change_id",
        "changed_at",
        "op",
        "product_id",
        outcome.alias("outcome"),
        error_code.alias("error_code"),
        "description",
        "unit_price",
    )
    if not strict:
        return guarded
    failure = F.raise_error(
        F.concat(
            F.lit("change "), F.col("change_id").cast("string"), F.lit(" rejected with "),
            F.col("error_code").cast("string"), F.lit(": "), _message(),
        )
    )
    return guarded.withColumn(
        "outcome", F.when(F.col("outcome") == REJECTED, failure.cast("string")).otherwise(F.col("outcome"))
    )


def apply_product_changes(
    products: DataFrame, guarded: DataFrame, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """The catalogue after the applied changes of ``guarded``.

    Per product, in order: the last applied insert or delete decides existence,
    the last applied insert or update sets the price, the last applied insert
    sets the description.  One aggregation per product (combined map-side) and
    one full outer join with the initial catalogue.
    """
    applied = guarded.where(F.col("outcome") == APPLIED)
    position = F.struct(*order)
    op = F.col("op")
    moves = op.isin(INSERT, DELETE)
    prices = op.isin(INSERT, UPDATE)
    per_product = applied.groupBy("product_id").agg(
        F.max_by(op == INSERT, F.when(moves, position)).alias("_exists"),
        F.max_by("unit_price", F.when(prices, position)).alias("_price"),
        F.max(F.when(prices, 1)).alias("_priced"),
        F.max_by("description", F.when(op == INSERT, position)).alias("_description"),
        F.max(F.when(op == INSERT, 1)).alias("_inserted"),
    )
    initial = products.select("product_id", "description", "unit_price", F.lit(True).alias("_initial"))
    joined = initial.join(per_product, "product_id", "full")
    exists = F.coalesce(F.col("_exists"), F.col("_initial"), F.lit(False))
    return joined.where(exists).select(
        "product_id",
        F.when(F.col("_inserted").isNotNull(), F.col("_description"))
        .otherwise(F.col("description"))
        .alias("description"),
        F.when(F.col("_priced").isNotNull(), F.col("_price"))
        .otherwise(F.col("unit_price"))
        .alias("unit_price"),
    )


def catalogue_at_time(products: DataFrame, changes: DataFrame, cutoff: str) -> DataFrame:
    """The catalogue as it stood at ``cutoff``: changes made before it, guarded and applied.

    All changes before the cutoff precede all later ones in feed order, so
    guarding the subset gives the same labels as guarding the whole feed.
    """
    before = changes.where(F.col("changed_at") < F.lit(cutoff).cast("timestamp_ntz"))
    return apply_product_changes(products, guard_product_changes(products, before))


def change_outcome_counts(guarded: DataFrame) -> DataFrame:
    return guarded.groupBy("op", "outcome").agg(
        F.count(F.lit(1)).alias("changes"), F.count("error_code").alias("rejected_codes")
    )


def product_price_history(products: DataFrame, guarded: DataFrame) -> DataFrame:
    """Price versions per product with validity intervals.

    Version 0 is the initial catalogue row; each applied insert or update starts
    a version.  A version ends at the next applied change of the product (any
    operation), found with a bucketed backward scan.
    """
    applied = guarded.where(F.col("outcome") == APPLIED)
    events = applied.select(
        "product_id",
        "change_id",
        "changed_at",
        "op",
        "unit_price",
        F.col("changed_at").alias("_ends_at"),
    )
    initial = products.select(
        "product_id",
        F.lit(0).cast("bigint").alias("change_id"),
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit("INITIAL").alias("op"),
        "unit_price",
        F.lit(None).cast("timestamp_ntz").alias("_ends_at"),
    )
    scanned = carry_previous(
        initial.unionByName(events),
        "_ends_at",
        list(FEED_ORDER),
        order_bucket(FEED_ORDER),
        keys=["product_id"],
        reverse=True,
        out="valid_to",
    )
    return scanned.where(F.col("op").isin("INITIAL", INSERT, UPDATE)).select(
        "product_id",
        F.col("change_id").alias("version_change_id"),
        "unit_price",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def late_product_changes(changes: DataFrame) -> DataFrame:
    """Distinct changes made before a change that arrived ahead of them."""
    distinct = distinct_changes(changes).select("change_id", "changed_at")
    scanned = carry_previous(
        distinct,
        "changed_at",
        list(ARRIVAL_ORDER),
        order_bucket(ARRIVAL_ORDER),
        how="max",
        out="seen_after",
    )
    late = scanned.where(F.col("changed_at") < F.col("seen_after"))
    return late.select(
        "change_id",
        "changed_at",
        "seen_after",
        F.expr("timestampdiff(MICROSECOND, changed_at, seen_after)").cast("bigint").alias(
            "lateness_us"
        ),
    )
