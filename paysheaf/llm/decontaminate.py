"""Passages of a benchmark inside documents, by SimHash and an exact check.

A window as long as the benchmark item slides over the text.  Its SimHash is
looked up in an index of eight 8-bit blocks: fingerprints that differ in at most
23 of 64 bits differ in at most 2 bits in one of them, so none within that radius
is missed.  The weighted similarity of the word 5-grams then decides.  A window can
only be similar enough if most of its 5-grams are those of some item, so others are
passed over.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.llm.arrow import map_rows, utf8
from paysheaf.llm.hashing import run_hashes, word_hashes

GRAM = 5
RADIUS = 23
_BLOCK_RADIUS = RADIUS // 8

# Words are digits, letters and non-ASCII bytes, so that punctuation does not count.
LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_BITS = np.array([b.bit_count() for b in range(256)], dtype=np.uint8)


def grams_of(text: bytes) -> np.ndarray:
    return run_hashes(word_hashes(text.lower(), LETTERS), GRAM)


def window_fingerprints(grams: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of ``length`` n-grams from each start, as eight bytes."""
    low, high = int(starts.min()), int(starts.max()) + length
    bits = np.unpackbits(grams[low:high].view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((high - low + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    return np.packbits(2 * (sums[starts - low + length] - sums[starts - low]) > length, axis=1)


@dataclass
class ItemIndex:
    """Benchmark items of one length: ids, n-gram counts, fingerprints and the block index."""

    ids: list[int]
    counts: list[Counter]
    fingerprints: np.ndarray
    near: np.ndarray  # by block and its value: which items are within the block's radius

    def matches(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, item) of all fingerprints within the radius."""
        found = self.near[0][fingerprints[:, 0]]
        for block in range(1, 8):
            found = found | self.near[block][fingerprints[:, block]]
        window, item = np.nonzero(found)
        close = _BITS[fingerprints[window] ^ self.fingerprints[item]].sum(axis=1) <= RADIUS
        return window[close], item[close]


def build_index(items: list[tuple[int, bytes]]) -> tuple[np.ndarray, dict[int, ItemIndex]]:
    """All n-grams of the items, and an index by the items' number of n-grams."""
    by_length: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item_id, text in items:
        grams = grams_of(text)
        if len(grams):
            by_length.setdefault(len(grams), []).append((item_id, grams))
    index = {}
    for length, group in by_length.items():
        prints = np.concatenate([window_fingerprints(g, np.zeros(1, dtype=np.int64), length) for _, g in group])
        values = np.arange(256, dtype=np.uint8)
        near = np.stack([_BITS[values[:, None] ^ prints[None, :, block]] <= _BLOCK_RADIUS for block in range(8)])
        index[length] = ItemIndex([i for i, _ in group], [Counter(g.tolist()) for _, g in group], prints, near)
    every = [g for group in by_length.values() for _, g in group]
    return np.unique(np.concatenate(every)) if every else np.zeros(0, dtype=np.uint64), index


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, block_items: int = 20_000
) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity) of the best match of each item in each document.

    The similarity is that of the multisets of word 5-grams: the sum of smaller
    counts over the sum of larger ones.  The benchmark is searched for in blocks of
    about ``block_items`` items, so what a task holds is bounded.  Items of fewer
    than five words have no 5-gram and match nothing, nor do missing texts.  Rows
    without a doc_id are reported without one.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", utf8())
    blocks = max(1, -(-items.count() // block_items))
    found = [
        _search(docs, [tuple(row) for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect()], similarity)
        for b in range(blocks)
    ]
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def _search(docs: DataFrame, items: list[tuple[int, bytes]], similarity: float) -> DataFrame:
    known, index = build_index([(i, bytes(text)) for i, text in items])
    # A fixed table of the n-grams' leading bits spares most words the exact lookup.
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[(known >> np.uint64(44)).astype(np.int64)] = True

    def search(doc_id: int, text: bytes) -> list[tuple]:
        grams = grams_of(text)
        seeds = np.flatnonzero(maybe[(grams >> np.uint64(44)).astype(np.int64)])
        if len(seeds):
            seeds = seeds[known[np.minimum(np.searchsorted(known, grams[seeds]), len(known) - 1)] == grams[seeds]]
        if not len(seeds):
            return []
        best: dict[int, tuple] = {}
        before = np.zeros(len(grams) + 1, dtype=np.int64)
        before[seeds + 1] = 1
        before = np.cumsum(before)
        for length, group in index.items():
            # Two windows of this length and similarity share at least so many n-grams.
            least = 2 * length * similarity / (1 + similarity) - 1e-9
            if len(seeds) < least:
                continue
            starts = np.flatnonzero(before[length:] - before[: max(0, len(before) - length)] >= least)
            if not len(starts):
                continue
            for window, item in zip(*group.matches(window_fingerprints(grams, starts, length))):
                start = int(starts[window])
                counts = Counter(grams[start : start + length].tolist())
                shared = (counts & group.counts[item]).total()
                score = shared / (2 * length - shared)
                item_id = group.ids[item]
                if score >= similarity and (item_id not in best or score > best[item_id][4]):
                    best[item_id] = (doc_id, item_id, start, length + GRAM - 1, score)
        return list(best.values())

    return map_rows(
        docs.select("doc_id", utf8()), search,
        "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double",
    )
