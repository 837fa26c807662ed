"""Stretches of text in which the same words come round again and again.

A run is a stretch with a smallest period q of at most half its length that cannot
be made longer on either side.  Every run holds a Lyndon word of q words, the
smallest of its rotations, which is the longest one to start at its place under
the order of words or under the opposite order.  So the longest Lyndon words at all
places, under both orders, give all runs once they are extended as far as their
words repeat.

The longest Lyndon words come from the first phase of a suffix sorter that groups
suffixes from the largest down and lengthens the group to the left of each.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.llm.arrow import map_rows, utf8
from paysheaf.llm.hashing import changes, run_hashes

RUNS = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def longest_lyndon_words(ranks: list[int]) -> list[int]:
    """For each place the length of the longest Lyndon word that starts there.

    Suffixes that start with the same Lyndon word form a group; at first, such a word
    is a single rank.  Groups are taken from the largest down.  Each member lengthens
    the word of the nearest place on its left that is in a smaller group, and places
    lengthened alike move to a new group just above their old one.
    """
    count = max(ranks, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(count + 1)]
    for place, rank in enumerate(ranks, 1):
        members[rank].append(place)
    size = [1] * (count + 1)
    # Group ``count``, which stays empty, closes the ring of groups in order.
    below, above = [*range(-1, count)], [*range(1, count + 1), 0]
    below[0] = count
    group = [-1, *ranks]
    # The next place on the left to ask; a place that is not done asks itself, and place 0 is never done.
    left = list(range(len(ranks) + 1))
    now = below[count]
    while now != count:
        done = [place for place in members[now] if group[place] == now]
        for place in done:
            left[place] = place - 1
        times: dict[int, int] = {}
        for place in done:
            while left[place] != place:
                left[place] = place = left[left[place]]
            times[place] = times.get(place, 0) + 1
        times.pop(0, None)
        moved: dict[tuple[int, int], list[int]] = {}
        for place, often in times.items():
            moved.setdefault((often, group[place]), []).append(place)
        # Each goes right above the old group, so the longest words come first.
        for (often, old), places in sorted(moved.items(), reverse=True) if len(moved) > 1 else moved.items():
            new = len(members)
            members.append(places)
            size.append(size[old] + often * size[now])
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = new
            for place in places:
                group[place] = new
        now = below[now]
    return [size[g] for g in group[1:]]


def common_start(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two arrays share from their start."""
    most, at, step = min(len(a), len(b)), 0, 16
    while at < most:
        differ = a[at : at + step][: most - at] != b[at : at + step][: most - at]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = min(at + step, most), 2 * step
    return most


def all_runs(words: np.ndarray) -> set[tuple[int, int, int]]:
    """(start, length, period) of every run of at least two periods."""
    found = set()
    _, ranks = np.unique(words, return_inverse=True)
    for order in (ranks, ranks.max(initial=0) - ranks):
        period = np.array(longest_lyndon_words(order.tolist()), dtype=np.int64)
        start = np.arange(len(words))
        after, before = np.minimum(start + period, len(words) - 1), np.maximum(start - 1, 0)
        repeats = (start + period < len(words)) & (words[after] == words[start])
        repeats |= (start > 0) & (words[before] == words[start + period - 1])
        reached: dict[int, int] = {}
        for i, p in zip(start[repeats].tolist(), period[repeats].tolist()):
            if i + p <= reached.get(p, 0):
                continue
            more = common_start(words[i:], words[i + p :])
            less = common_start(words[:i][::-1], words[: i + p][::-1])
            if more + less >= p:
                found.add((i - less, less + p + more, p))
                reached[p] = i + p + more
    return found


def text_runs(words: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Runs of ``least`` words or more, by start and period.

    Each word of such a run lies in a stretch of half as many words that recurs, so
    only what recurring stretches cover is searched.
    """
    half = max(least // 2, 1)
    hashes = run_hashes(words.astype(np.uint64), half)
    order = np.argsort(hashes)
    new = changes(hashes[order])
    places = order[~new | ~np.append(new[1:], True)]
    if not len(places):
        return []
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges += np.bincount(places, minlength=len(edges)) - np.bincount(places + half, minlength=len(edges))
    covered = np.cumsum(edges) > 0
    ends = np.flatnonzero(np.diff(covered, prepend=False))
    found = [
        (int(start) + at, length, period)
        for start, end in zip(ends[::2], ends[1::2])
        for at, length, period in all_runs(words[start:end]) if length >= least
    ]
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Every document's runs of ``least`` words or more, and its text with one period left of each.

    Words are what white space parts.  ``collapsed`` has the words that no run repeats,
    joined by one space.  A missing text has no words, no runs and an empty ``collapsed``.
    Each row is judged by itself, repeated ones too; only doc_id and text are read.
    """

    def runs(doc: int, body: bytes):
        words = body.split()
        numbers: dict[bytes, int] = {}
        found = text_runs(np.fromiter(map(numbers.setdefault, words, range(len(words))), np.int64, len(words)), least)
        if found:
            repeated = np.zeros(len(words), dtype=bool)
            for start, length, period in found:
                repeated[start + period : start + length] = True
            kept = [words[i] for i in np.flatnonzero(~repeated)]
        else:
            kept = words
        return [(doc, len(words), [dict(zip(("start", "length", "period"), run)) for run in found], b" ".join(kept))]

    return map_rows(docs.select("doc_id", utf8()), runs, RUNS)


def run_report(docs: DataFrame, least: int = 12) -> DataFrame:
    """Number of runs, the longest one, and fingerprints of all runs and of the collapsed text, by document.

    Of runs of equal length the first counts, then the one of the smallest period.
    Without runs, start, length, period and exponent_milli are null.
    """
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period, r.start, r.period)))
    found = find_runs(docs, least).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.expr("1000 * longest.length DIV longest.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", line), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
