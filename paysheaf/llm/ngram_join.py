"""Near copies by exact Jaccard similarity of word 5-grams.

All n-grams have one global order.  The first ones of each document, each with its
neighbour by hash, give the candidates; for these the order is cut into fragments, the overlap is counted
in each fragment separately, and the counts are summed per pair.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.llm.hashing import part_shingles, shingles
from paysheaf.llm.similar_sets import candidate_texts, linked_sets, scan_sets
from paysheaf.llm.windows import keyed, real_id


def document_grams(body: bytes, ends: np.ndarray, length: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document number, hash) of the distinct word n-grams of each document, sorted by both, and the numbers from 0.

    ``body`` holds the documents joined by line breaks, which stand at ``ends``.
    """
    numbers = np.arange(len(ends) + 1)
    if len(ends):
        return *part_shingles(body, ends, length), numbers
    grams = shingles(body, length)
    return np.zeros(len(grams), dtype=np.int64), grams, numbers


def near_copies(docs: DataFrame, percent: int = 80, length: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents are linked when their sets of word n-grams have a Jaccard similarity
    of ``percent`` or more; the component is the smallest doc_id reachable by
    links.  Words are parted by white space and A-Z count as a-z.  Fewer words
    than ``length`` are one n-gram.  A text that is missing or without words is
    linked with nothing.  Rows without a doc_id take part; a component of such
    rows only has no id.
    """
    documents = keyed(docs)

    def sets(body: bytes, ends: np.ndarray):
        return document_grams(body, ends, length)

    # Equal sets are one node, however many documents have them.
    nodes, counts = scan_sets(documents, sets)
    roots = linked_sets(candidate_texts(documents, nodes, sets, counts, percent), sets, percent)
    placed = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    doc_id = real_id(F.col("doc"))
    first = placed.where("n_shingles > 0").groupBy("root").agg(F.min(doc_id).alias("first"))
    return placed.join(first, "root", "left").select(
        doc_id.alias("doc_id"), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(doc_id).alias("component_id"),
    )
