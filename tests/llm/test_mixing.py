"""The token budgets of the source mix against a plain recursive version, and odd columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from paysheaf.llm.mixing import LEVELS, leaf_budgets, mix_sources


def dealt_out(most: dict, weight: dict, budget: float) -> dict:
    """Hand ``budget`` to siblings by weight; what one cannot give goes to the others."""
    given, open_ = {}, dict(most)
    while open_:
        level = (budget - sum(given.values())) / sum(weight[n] for n in open_)
        short = {n for n, m in open_.items() if m <= level * weight[n]}
        if not short:
            return given | {n: level * weight[n] for n in open_}
        given |= {n: open_.pop(n) for n in short}
    return given


def plain_budgets(leaves: dict[tuple, int], budget: float, weights: dict, epochs: int, above: tuple = ()) -> dict:
    if len(above) == len(LEVELS):
        return {above: budget}
    level = LEVELS[len(above)]
    most: dict = {}
    for names, tokens in leaves.items():
        if names[: len(above)] == above:
            most[names[len(above)]] = most.get(names[len(above)], 0) + tokens * epochs
    of = {n: weights.get(level, {}).get(n, 1.0) for n in most}
    found: dict = {}
    for name, part in dealt_out(most, of, budget).items():
        found |= plain_budgets(leaves, part, weights, epochs, (*above, name))
    return found


@pytest.mark.parametrize("seed", range(4))
def test_budgets_equal_a_recursive_version(spark, seed):
    rng = random.Random(seed)
    leaves = {(rng.choice("ab"), rng.choice("xyz"), rng.choice("123")): rng.randint(1, 5000) for _ in range(14)}
    weights = {level: {n: rng.choice([0.0, 0.5, 1.0, 3.0]) for n in names} for level, names in zip(LEVELS, ("ab", "xyz", "12"))}
    weights["domain"]["a"] = 1.0
    usable = {n: t for n, t in leaves.items() if all(weights[level].get(name, 1.0) for level, name in zip(LEVELS, n))}
    budget = sum(leaves.values()) * rng.choice([0.2, 0.6, 1.5])
    table = spark.createDataFrame([(*n, t) for n, t in leaves.items()], "domain string, language string, origin string, tokens bigint")
    found = {tuple(r[:3]): r.given for r in leaf_budgets(table, budget, weights, 2).collect()}
    assert found == pytest.approx(plain_budgets(usable, min(budget, 2 * sum(usable.values())), weights, 2) if usable else {})


def test_siblings_take_over_what_a_weight_of_zero_rules_out(spark):
    """Domain a has much text, but in a language that is left out."""
    rows = [("a", "no", 10)] * 500 + [("a", "yes", 10)] * 20 + [("b", "yes", 10)] * 1000
    docs = spark.createDataFrame([(i, "w " * n, lang, d) for i, (d, lang, n) in enumerate(rows)], "doc_id bigint, text string, lang string, source string")
    mixed = mix_sources(docs, F.col("source"), {"language": {"no": 0.0}}, share=0.5, max_epochs=1)
    tokens = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("n_tokens").alias("n")).collect()}
    assert tokens["a"] == 200 and abs(sum(tokens.values()) - 7600) <= 10


def test_columns_of_any_name_and_missing_names_stay(spark):
    extra = ["rest", "full", "end", "language", "origin", "document", "copies", "rank", "slice", "row"]
    rows = [(i if i else None, "two words", None, None, *[f"{i}{n}" for n in extra]) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, " + ", ".join(f"{n} string" for n in extra))
    mixed = mix_sources(docs, F.lit(None).cast("string"), {}, share=3.0, max_epochs=3)
    assert mixed.columns == [*docs.columns, "domain", "epoch", "n_tokens"]
    assert sorted((tuple(r[:-3]), r.epoch) for r in mixed.where("doc_id > 0").collect()) == sorted((r, e) for r in rows[1:] for e in (1, 2, 3))
    assert mixed.where("doc_id IS NULL").count() == 3
