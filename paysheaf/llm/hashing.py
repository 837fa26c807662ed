"""Vectorised hashes of words and of runs of words or bytes.

A run's hash is a polynomial in a fixed odd base, taken from running sums, so
the hashes of all runs of one length cost a few passes over the array.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

# True for bytes that are part of a word: everything but ASCII white space.
PRINTED = np.ones(256, dtype=bool)
PRINTED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

# Texts are hashed in pieces of about this many bytes, cut between words.
PIECE = 1 << 20


def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` for i below ``size``, kept for the next text."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        steps = np.full(max(size, 4096), base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if size <= 4 * PIECE:
            _powers[base] = known
    return known[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any run of ``values`` follows."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs from ``starts`` up to ``ends``, from running sums."""
    scaled = (sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts]
    return mix(scaled + (ends - starts).astype(np.uint64))


def all_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` values; none if there are fewer."""
    count = max(0, len(sums) - length)
    scaled = (sums[length:] - sums[:count]) * powers(_INVERSE, count)
    return mix(scaled + np.uint64(length))


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    return all_hashes(running_sums(values), length)


def byte_values(data: bytes) -> np.ndarray:
    return _BYTES[np.frombuffer(data, dtype=np.uint8)]


def word_spans(data: bytes, in_word: np.ndarray = PRINTED) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = in_word[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: bytes, in_word: np.ndarray = PRINTED) -> np.ndarray:
    """A 64-bit hash of every word."""
    return span_hashes(data, *word_spans(data, in_word))


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end, in order of place."""
    if len(data) <= 2 * PIECE:
        return range_hashes(running_sums(byte_values(data)), starts, ends)
    parts, first = [], 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PIECE)))
        piece = data[starts[first] : ends[last - 1]]
        parts.append(
            range_hashes(
                running_sums(byte_values(piece)), starts[first:last] - starts[first], ends[first:last] - starts[first]
            )
        )
        first = last
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)


def changes(column: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before."""
    changed = np.ones(len(column), dtype=bool)
    np.not_equal(column[1:], column[:-1], out=changed[1:])
    return changed


def order_within(owner: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The order by owner, given by numbers from 0, then by hash.

    Both are packed into one number, as sorting by one key is several times as
    fast.  That leaves over 32 bits of each hash, enough to bring equal ones together.
    """
    bits = int(owner.max(initial=0)).bit_length()
    if not bits:
        return np.argsort(grams)
    return np.argsort(owner.astype(np.uint64) << np.uint64(64 - bits) | grams >> np.uint64(bits))


def shingles(data: bytes, length: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words, A-Z in lower case.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = word_hashes(data.lower())
    if not len(words):
        return words
    grams = np.sort(run_hashes(words, min(length, len(words))))
    return grams[changes(grams)]


def part_shingles(data: bytes, breaks: np.ndarray, length: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(part, hash) of the ``shingles`` of each part of a text, sorted by both; ``breaks`` are the places between parts.

    Hashing many short parts together costs a fraction of hashing them one by one.
    """
    starts, ends = word_spans(data)
    sums = running_sums(span_hashes(data.lower(), starts, ends))
    grams = all_hashes(sums, length)
    part = np.searchsorted(breaks, starts)
    inside = part[: len(grams)] == part[length - 1 :]
    first = np.flatnonzero(changes(part))
    last = np.append(first[1:], len(part))
    short = last - first < length
    grams = np.concatenate([grams[inside], range_hashes(sums, first[short], last[short])])
    part = np.concatenate([part[: len(inside)][inside], part[first[short]]])
    order = order_within(part, grams)
    part, grams = part[order], grams[order]
    new = changes(part) | changes(grams)
    return part[new], grams[new]
