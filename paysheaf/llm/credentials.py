"""Access tokens, keys and passwords in texts: what to propose, how to describe it, and examples to learn from.

A token and the checksum of a file look alike, so the words before them matter as
much as their characters.  Examples are made up and set into places of real texts.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

PROPOSED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,256}(?![A-Za-z0-9_-])")
NAMED = ["token", "secret", "password", "passwd", "api_key", "api key", "apikey", "access key", "access_key", "credential", "bearer"]
OTHER = ["commit", "sha", "md5", "checksum", "hash", "digest", "revision", "etag", "build", "uuid", "session id", "file"]
_ASSIGNED = re.compile(r"[=:] ?[\"'`]?$")
_HEX, _MIXED = "0123456789abcdef", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_PARTS = ["state", "of", "the", "art", "long", "term", "value", "north", "south", "house", "report", "update", "name"]


def proposals(text: str) -> list[tuple[int, int]]:
    """(start, end) of long runs of letters and digits that hold both."""
    return [
        (m.start(), m.end()) for m in PROPOSED.finditer(text)
        if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
    ]


def describe(text: str, start: int, end: int) -> list[float]:
    """Characters and context of a span."""
    span, before = text[start:end], text[max(0, start - 30) : start].lower()
    size = len(span)
    return [
        float(size), sum(map(str.isdigit, span)) / size, sum(map(str.isupper, span)) / size, len(set(span)) / min(size, 40),
        len(re.findall("[0-9]+", span)) / size, float(max(map(len, re.findall("[A-Za-z]+", span)))),
        float(span.count("-") + span.count("_")), float(not set(span) - set(_HEX)),
        float(_ASSIGNED.search(before) is not None),
        float(max(before.rfind(word) for word in NAMED)), float(max(before.rfind(word) for word in OTHER)),
    ]


def examples(text: str) -> Iterator[list[float]]:
    """Descriptions of made-up secrets and look-alikes set into a text, each with 1 or 0 at its end."""
    rng = random.Random(text)
    for real in (True, False) * 2:
        at = text.find(" ", rng.randint(0, len(text))) + 1 or len(text)
        value = "".join(rng.choices(rng.choice([_HEX, _MIXED]), k=rng.choice([24, 32, 40, 48, 64])))
        mark = rng.choice([' = "', '="', ": ", "=", " = '", " "])
        word = rng.choice(NAMED if real else OTHER)
        lead = f"{text[max(0, at - 30) : at]} {word}{mark}"
        if not real and rng.random() < 0.5:
            # No word tells what it is, or it is made of words.
            lead = f"{text[max(0, at - 30) : at]} "
            value = rng.choice([value, rng.choice("-_").join([*rng.choices(_PARTS, k=6), str(rng.randint(1, 2050))])])
        made = f"{lead}{value} {text[at : at + 20]}"
        for start, end in proposals(made):
            if start == len(lead):
                yield [*describe(made, start, end), float(real)]
