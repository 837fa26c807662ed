"""Removing long byte strings that have occurred before, anywhere in the corpus.

Strings of the full length are compared by hash.  ``paysheaf.llm.windows`` files
them under a short run of bytes that equal strings share, which leaves one row for
every few dozen positions, and compares position by position only where a repeat
is in sight.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.llm.arrow import map_rows
from paysheaf.llm.hashing import byte_values
from paysheaf.llm.windows import keyed, packed, real_id, repeated_windows, text_bytes, unpacked


def merged(ranges: list[int]) -> list[tuple[int, int]]:
    """Sorted, disjoint and apart (start, end), from ranges packed as start * 2**32 + end."""
    out: list[tuple[int, int]] = []
    for packed in sorted(ranges):
        start, end = packed >> 32, packed & 0xFFFFFFFF
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut(body: bytes, ranges: list[tuple[int, int]]) -> bytes:
    """``body`` without the bytes in ``ranges``."""
    pieces, done = [], 0
    for start, end in ranges:
        pieces.append(body[done:start])
        done = end
    return b"".join([*pieces, body[done:]])


def repeated_ranges(docs: DataFrame, length: int, anchor: int, size: int) -> DataFrame:
    """``packed`` documents with the ranges of bytes that occurred before, as ``merged`` reads them."""
    runs = repeated_windows(docs, byte_values, length, anchor, size)
    span = F.shiftleft(F.col("start").cast("bigint"), 32) + F.col("start") + F.col("count") + F.lit(length - 1)
    ranges = runs.groupBy("doc", "tag").agg(F.collect_set(span).alias("ranges"))
    return packed(docs).join(ranges, ["doc", "tag"], "left")


def remove_repeated_strings(docs: DataFrame, length: int = 100, anchor: int = 12) -> DataFrame:
    """What is left of every document without strings of ``length`` bytes seen earlier.

    Earlier means in a document of smaller doc_id, or before in the same one.
    Gives doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the kept bytes.  A
    missing text is empty; a missing doc_id comes first.  Rows with the same
    doc_id and text are one document and give the same result each; different
    texts of one doc_id are ordered by a hash.
    """

    def remove(doc_id: int, size: int, body: bytes, ranges: list[int] | None) -> list[tuple]:
        body = unpacked(size, body)
        spans = merged(ranges or [])
        kept = cut(body, spans)
        return [(doc_id, len(body), len(body) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept)]

    rows = repeated_ranges(keyed(docs), length, anchor, text_bytes(docs)).select(real_id(F.col("doc")), "size", "body", "ranges")
    return map_rows(
        rows, remove,
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary",
    )
