"""Mixing sources to target weights, down a tree of domain, language and source.

A token budget is handed down the tree by weight.  Where a node has too few
tokens, its siblings take over what it cannot give; only what a whole family
cannot give goes back to the level above.  Each source then gives whole epochs
and, of the next one, a prefix of its documents in seeded random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysheaf.llm.storage import stored

LEVELS = ["domain", "language", "origin"]
# Random order is kept in this many slices of each source; only one is ever sorted.
SLICES = 1 << 14


def weight_of(column: str, weights: dict[str, float], other: float) -> Column:
    """The target weight by name, relative to its siblings; ``other`` for names not listed."""
    weight = F.lit(float(other))
    for name, value in weights.items():
        weight = F.when(F.col(column) == name, float(value)).otherwise(weight)
    return weight


def share_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Adds ``given``: each node's part of its parent's ``budget``, by ``weight`` and at most ``most``.

    Nodes that run short first, by tokens per weight, give all they have; the
    others share the rest by weight.
    """
    family = Window.partitionBy(*parents)
    order = family.orderBy(F.col("most") / F.col("weight"), *LEVELS[: len(parents) + 1])
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ahead = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.col("budget") - before) / ahead
    return (
        nodes.withColumn("_level", F.when(F.col("most") > level * F.col("weight"), level))
        .withColumn("_level", F.max("_level").over(family))
        .withColumn("given", F.least("most", F.coalesce(F.col("_level") * F.col("weight"), F.col("most"))))
        .drop("_level")
    )


def leaf_budgets(leaves: DataFrame, budget: float, weights: dict[str, dict[str, float]], max_epochs: int) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) with the tokens each is to give, ``given``.

    What a weight of 0 rules out at any level counts nowhere, so no budget waits for it.
    """
    have = leaves.where("tokens > 0").withColumn("most", F.col("tokens") * F.lit(float(max_epochs)))
    for name in LEVELS:
        have = have.where(weight_of(name, weights.get(name, {}), 1.0) > 0)
    given: DataFrame | None = None
    for depth in range(1, len(LEVELS) + 1):
        names, parents = LEVELS[:depth], LEVELS[: depth - 1]
        nodes = have.groupBy(*names).agg(F.sum("most").alias("most"), F.sum("tokens").alias("tokens"))
        nodes = nodes.withColumn("weight", weight_of(names[-1], weights.get(names[-1], {}), 1.0))
        if given is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            nodes = nodes.join(given.select(*parents, F.col("given").alias("budget")), parents)
        given = share_out(nodes, parents)
    assert given is not None
    return given.select(*LEVELS, "tokens", "given")


def mix_sources(
    docs: DataFrame, domain: Column, weights: dict[str, dict[str, float]], share: float = 0.5,
    max_epochs: int = 2, seed: int = 17,
) -> DataFrame:
    """The chosen rows of ``docs``, with ``domain``, ``epoch`` and ``n_tokens``.

    The budget is ``share`` of all tokens, tokens being words parted by white
    space.  ``weights`` has relative weights by level (domain, language, origin)
    and name; names not listed weigh 1, and those of weight 0 are left out.  No
    document is taken more than ``max_epochs`` times; epochs count from 1.
    Missing names are names of their own.  Texts without words are never taken.
    Rows alike in doc_id and text are taken or left together.  All columns come back
    as they were, but for those named ``domain``, ``epoch`` or ``n_tokens``.
    """
    names = [c for c in docs.columns if c not in ("domain", "epoch", "n_tokens")]
    leaf = {
        "domain": F.coalesce(domain, F.lit("")),
        "language": F.coalesce("lang", F.lit("")),
        "origin": F.coalesce("source", F.lit("")),
    }
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    document = F.xxhash64(F.lit(seed), "doc_id", "text")
    counted = stored(docs.select(*[c.alias(n) for n, c in leaf.items()], document.alias("document"), tokens.alias("n")))
    leaves = counted.groupBy(*LEVELS).agg(F.sum("n").alias("tokens"))
    total = counted.agg(F.sum("n")).first()[0] or 0
    plan = stored(
        leaf_budgets(leaves, total * share, weights, max_epochs)
        .withColumn("full", F.floor(F.col("given") / F.col("tokens") + 1e-9).cast("int"))
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("given") - F.col("full") * F.col("tokens")))
    )

    # The prefix of the last epoch ends in one slice of each source; only that one is sorted.
    rank = F.xxhash64("document", F.col("full") + 1)
    ranked = counted.join(plan, LEVELS).where("n > 0").withColumn("rank", rank)
    ranked = ranked.withColumn("slice", F.shiftright("rank", 64 - SLICES.bit_length() + 1))
    so_far = Window.partitionBy(*LEVELS).orderBy("slice")
    slices = (
        ranked.groupBy(*LEVELS, "slice", "rest").agg(F.sum("n").alias("in_slice"))
        .withColumn("until", F.sum("in_slice").over(so_far))
        .where("until > rest").withColumn("first", F.min("slice").over(Window.partitionBy(*LEVELS)))
        .where("slice = first").select(*LEVELS, "slice", (F.col("until") - F.col("in_slice")).alias("before"))
    )
    inside = Window.partitionBy(*LEVELS).orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (
        ranked.join(slices, [*LEVELS, "slice"])
        .withColumn("over", F.col("before") + F.sum("n").over(inside) > F.col("rest"))
        .where("over").groupBy(*LEVELS).agg(F.min("rank").alias("end"))
    )
    chosen = stored(plan.join(ends, LEVELS, "left").select(*LEVELS, "full", "rest", "end"))

    marked = docs.select(
        F.struct(*names).alias("row"), *[c.alias(n) for n, c in leaf.items()], document.alias("document"), tokens.alias("n_tokens")
    ).where("n_tokens > 0")
    partly = (F.col("rest") > 0) & (F.col("end").isNull() | (rank < F.col("end")))
    copies = F.col("full") + partly.cast("int")
    return (
        marked.join(chosen, LEVELS).withColumn("copies", copies).where("copies > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("copies"))))
        .select("row.*", "domain", "epoch", "n_tokens")
    )
