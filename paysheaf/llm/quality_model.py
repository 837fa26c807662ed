"""A quality score from an additive model with pairwise interactions.

Boosting goes round the features in turn: a shallow tree on one feature at a
time corrects what all others leave unexplained, and is added to that feature's
lookup table.  The strongest pairs of features then get tables of their own.  A
score is the sum of one table entry per feature and pair.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysheaf.functions.materialize import materialize
from paysheaf.llm.arrow import map_rows, utf8
from paysheaf.llm.boosting import bin_edges, binned, fit_tree, predict_tree, prior_margin, probability
from paysheaf.llm.sampling import hashed_sample

FEATURES = [
    "log_words", "word_length", "long_words", "distinct_words", "repeated_neighbours", "top_word",
    "capitals", "capital_words", "digits", "symbols", "marks", "bars", "stops", "commas",
    "line_length", "repeated_lines", "ended_lines", "other_bytes",
]
_SETS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&@^~_=+<>{}[]\\`",
    "marks": b"!?",
    "bars": b"|>",
    "stops": b".",
    "commas": b",;:",
}


def text_features(text: bytes) -> tuple[float, ...]:
    """Shares and lengths that describe a text's form; all 0 for an empty one."""
    words = text.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(text)
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    share = {name: float(counts[list(chars)].sum()) / size for name, chars in _SETS.items()}
    lines = [line for line in text.split(b"\n") if line.strip()]
    distinct = Counter(words)
    neighbours = sum(map(eq, words, words[1:]))
    return (
        float(np.log1p(n)),
        size / n,
        sum(len(w) > 20 for w in distinct) / len(distinct),
        len(distinct) / n**0.8,
        neighbours / n,
        max(distinct.values()) / n,
        share["capitals"],
        sum(map(bytes.isupper, distinct)) / len(distinct),
        share["digits"], share["symbols"], share["marks"], share["bars"], share["stops"], share["commas"],
        float(np.log1p(size / len(lines))),
        1 - len(set(lines)) / len(lines),
        sum(line.rstrip()[-1:] in b".!?\"'" for line in lines) / len(lines),
        float(counts[128:].sum()) / size,
    )


@dataclass
class AdditiveModel:
    """Bin edges per feature, and lookup tables by feature and by pair of features."""

    start: float
    edges: list[np.ndarray]
    tables: dict[int, np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = binned(features, self.edges)
        margin = np.full(len(features), self.start)
        for i, table in self.tables.items():
            margin += table[bins[:, i]]
        for (i, j), table in self.pairs.items():
            margin += table[bins[:, i], bins[:, j]]
        return probability(margin)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pair_rounds: int = 50,
    n_pairs: int = 8, rate: float = 0.15,
) -> AdditiveModel:
    """Fit the lookup tables by cyclic boosting; without rows, every score is 0.5."""
    width = features.shape[1]
    edges = [bin_edges(features[:, i], bins) for i in range(width)]
    sizes = [len(e) + 1 for e in edges]
    tables = {i: np.zeros(sizes[i]) for i in range(width)}
    model = AdditiveModel(prior_margin(labels), edges, tables, {})
    if len(np.unique(labels)) < 2:
        return model
    places = binned(features, edges)
    margin = np.full(len(labels), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = probability(margin)
        return p - labels, p * (1 - p)

    for _ in range(rounds):
        for i, table in tables.items():
            grid = np.zeros((sizes[i], width), dtype=np.int64)
            grid[:, i] = np.arange(sizes[i])
            step = rate * predict_tree(fit_tree(places, *slopes(), [i], depth=2), grid)
            table += step
            margin += step[places[:, i]]

    def gain(pair: tuple[int, int]) -> float:
        fitted = predict_tree(fit_tree(places, gradient, hessian, list(pair), depth=2), places)
        return float(-(gradient * fitted + 0.5 * hessian * fitted**2).sum())

    gradient, hessian = slopes()
    for i, j in sorted(combinations(range(width), 2), key=gain, reverse=True)[:n_pairs]:
        model.pairs[i, j] = np.zeros((sizes[i], sizes[j]))
    for _ in range(pair_rounds):
        for (i, j), table in model.pairs.items():
            grid = np.zeros((sizes[i] * sizes[j], width), dtype=np.int64)
            grid[:, i], grid[:, j] = (a.ravel() for a in np.indices((sizes[i], sizes[j])))
            step = rate * predict_tree(fit_tree(places, *slopes(), [i, j], depth=3), grid).reshape(table.shape)
            table += step
            margin += step[places[:, i], places[:, j]]
    return model


def in_held_out_fold(doc_id: Column, folds: int = 5) -> Column:
    """True for the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_training_rows: int = 20_000
) -> DataFrame:
    """The probability that a reader would call each document good.

    The model learns from at most ``max_training_rows`` labelled documents
    outside the held-out fold, taken by a hash of doc_id; every document is
    scored on its whole text.  A document labelled twice counts as bad if either
    label says so; missing labels are left out.  Missing texts count as empty.
    With no usable labels every score is 0.5.  Repeated rows give repeated
    results.
    """
    features = materialize(
        map_rows(
            docs.select("doc_id", utf8()),
            lambda doc_id, text: [(doc_id, list(text_features(text)))],
            "doc_id bigint, features array<double>",
        )
    )
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality IS NOT NULL")
    labelled = features.where(~in_held_out_fold(F.col("doc_id"))).join(known, "doc_id")
    sample = hashed_sample(labelled, F.xxhash64("doc_id"), max_training_rows).select("features", "quality").toPandas()
    x = np.array(sample["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    model = fit_additive_model(x, sample["quality"].to_numpy(dtype=float))

    def score(batches):
        for batch in batches:
            if batch.num_rows:
                x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    scored = features.mapInArrow(score, "doc_id bigint, score double")
    return scored.select(
        "doc_id",
        in_held_out_fold(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
