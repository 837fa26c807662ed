"""Removing lines that repeat an earlier line of the corpus, word for word or nearly.

An exact set-similarity join: a line is the set of its word 5-grams, or its whole
word sequence if it is shorter, ordered by rarity.  Two sets as similar as asked share one of their first, rarest n-grams;
their lengths and the places of the shared n-gram rule out most other pairs.
The rest is compared in full, and a line goes if one that matches it stands earlier.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.functions.joins import split_join
from paysheaf.llm.hashing import part_shingles
from paysheaf.llm.similar_sets import candidate_texts, earliest_matches, scan_sets
from paysheaf.llm.windows import key_columns, keyed


def line_grams(body: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(line number, hash) of the distinct word n-grams of each line, sorted by both, and each document's first line.

    ``body`` holds documents joined by line breaks, which stand at ``ends``.  A line
    of fewer words has one n-gram, its whole word sequence; a line without words has none.
    """
    breaks = np.flatnonzero(np.frombuffer(body, dtype=np.uint8) == 10)
    return *part_shingles(body, breaks, length), np.append(0, np.searchsorted(breaks, ends) + 1)


def repeated_lines(documents: DataFrame, percent: int, length: int) -> DataFrame:
    """``keyed`` documents' (doc, tag, lines): the numbers of the lines that have an earlier match."""

    def sets(body: bytes, ends: np.ndarray):
        return line_grams(body, ends, length)

    def parts(body: bytes):
        return body.split(b"\n")

    scanned, counts = scan_sets(documents, sets)
    place = F.struct("doc", "tag", "owner")
    matches = earliest_matches(candidate_texts(documents, scanned, sets, counts, percent, parts), sets, percent)
    # A node is a set of n-grams; it comes first where one of its own lines or a similar one stands.
    lines = scanned.where("n_shingles > 0").select("node", "doc", "tag", "owner")
    nodes = lines.unionByName(matches).groupBy("node").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    later = split_join(lines, nodes.where("first < last").select("node", "first"), "node", "inner")
    return later.where(place > F.col("first")).groupBy("doc", "tag").agg(F.collect_set("owner").alias("lines"))


def remove_repeated_lines(docs: DataFrame, percent: int = 80, length: int = 5) -> DataFrame:
    """``docs`` without the lines that match an earlier line of any document.

    Lines match when their sets of word n-grams have a Jaccard similarity of
    ``percent`` or more.  Lines stand in order of doc_id and position; an earlier line
    counts though it goes itself.  Fewer words than ``length`` are one
    n-gram, so short lines match word for word.  Lines without words are left
    alone.  Returns the columns of ``docs`` with the new text and its
    n_chars, and ``n_lines_removed``.  A missing text stays missing.  Rows with
    the same doc_id and text count as one document.
    """
    names = [c for c in docs.columns if c not in ("_doc", "_tag", "_lines", "n_lines_removed")]
    gone = repeated_lines(keyed(docs), percent, length).select(
        F.col("doc").alias("_doc"), F.col("tag").alias("_tag"), F.col("lines").alias("_lines")
    )
    doc, tag = key_columns()
    marked = docs.select(names).withColumns({"_doc": doc, "_tag": tag}).join(gone, ["_doc", "_tag"], "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_lines", i.cast("bigint")))
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    new = marked.withColumn("text", text)
    if "n_chars" in names:
        new = new.withColumn("n_chars", F.when(F.col("_lines").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("bigint")))
    return new.select(*names, F.coalesce(F.size("_lines"), F.lit(0)).cast("bigint").alias("n_lines_removed"))
