"""Personal data in whole texts: exact formats, and further spans that a model judges.

Well-formed e-mail addresses, IPv4 addresses, card and phone numbers are found by
format and check digits.  Looser patterns then propose more spans, overlapping
ones included, and boosted trees judge these by format and neighbouring words.
The trees learn from the well-formed spans of a bounded sample of the corpus,
rewritten into looser forms, against made-up look-alikes in the same places.  The
threshold is the lowest that keeps them precise on the sample's other half.
Tokens, keys and passwords have no format of their own; trees of their own judge
them (see ``credentials``).
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.llm import credentials
from paysheaf.llm.arrow import map_rows
from paysheaf.llm.boosting import Node, bin_edges, binned, fit_tree, predict_tree, prior_margin, probability
from paysheaf.llm.sampling import hashed_sample

KINDS = ["email", "ip", "card", "phone"]
# Listed among the spans after these, but never well-formed.
SECRET = len(KINDS)
NAMES = [*KINDS, "secret"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Looser patterns, by the kind of the spans they propose.
PROPOSALS = {
    "email": re.compile(r"[A-Za-z0-9_-]{1,64}(?:\.[A-Za-z0-9_-]{1,64}){0,4} ?[(\[]at[)\]] ?(?:[A-Za-z0-9-]{1,64}(?: ?[(\[]dot[)\]] ?|\.)){1,5}[A-Za-z]{2,20}"),
    "card": re.compile(r"(?<![0-9.])[0-9]{4}(?:[ ./-][0-9]{4}){2,3}[0-9]{0,3}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+.])(?:[0-9][ ./-]?)?(?:\(?[0-9]{2,5}\)?[ ./-]?){1,4}[0-9]{3,5}(?![0-9])"),
}
CONTEXT = {
    "phone": ["phone", "call", "tel", "mobile", "fax", "dial"],
    "card": ["card", "visa", "credit", "payment", "account"],
    "email": ["mail", "contact", "write", "reach"],
    "other": ["order", "version", "page", "isbn", "id", "no.", "year", "$"],
}


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def digits_in(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every well-formed span, leftmost first and apart within a kind."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            spans.append((start, 0, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        # Numbers of over four digits are out of range unless they start with zeros.
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if 12 <= len(digits := digits_in(m[0])) <= 19 and luhn(digits):
            spans.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(digits_in(m[0])) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def proposals(text: str) -> list[tuple[int, int, int]]:
    """Spans that may be personal data; those of different kinds may overlap."""
    return [
        (m.start(), KINDS.index(kind), m.end())
        for kind, pattern in PROPOSALS.items()
        if kind != "email" or "at)" in text or "at]" in text
        for m in pattern.finditer(text)
        if kind == "email" or len(digits_in(m[0])) >= 7
    ]


def describe(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and context of a span."""
    span = text[start:end]
    before = text[max(0, start - 40) : start].lower()
    return [
        float(kind), float(len(span)), float(len(digits_in(span))), float(len(re.findall("[0-9]+", span))),
        float(max(map(len, re.findall("[0-9]+", span)), default=0)),
        float(text[max(0, start - 1) : start] == "+"), float(span.count("-")), float(span.count(" ")),
        float(span.count(".")), float("(" in span), float("dot" in span), float(span[-3:].lower() != span[-3:]),
        float(kind == 2 and luhn(digits_in(span))),
        float(text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum()),
        *(float(any(word in before for word in words)) for words in CONTEXT.values()),
    ]


def loosened(kind: int, span: str, rng: random.Random) -> str:
    """A well-formed span as people write it who keep to no format."""
    if kind == 0:
        # Many names have no digits, even where all of a sample's well-formed ones do.
        name, host = rng.choice([span, re.sub("[0-9]", "", span)]).split("@")
        at, dot = rng.choice([(" [at] ", " [dot] "), (" (at) ", " (dot) "), ("[at]", "[dot]"), ("(at)", "."), (" [at] ", ".")])
        return name + at + host.replace(".", dot)
    if kind == 2:
        return rng.choice("./").join(re.findall("[0-9]{1,4}", digits_in(span)))
    country, *groups = re.findall("[0-9]+", span)
    if len(groups) < 2:
        return span[1:]
    mark = rng.choice(" .-/")
    return rng.choice([span[1:], mark.join([country, *groups]), mark.join(groups), f"({groups[0]}) {mark.join(groups[1:])}"])


def look_alike(kind: int, rng: random.Random) -> str:
    """Something that a looser pattern proposes as ``kind``, but that is no personal data."""
    if kind == 0:
        words = rng.choice(["meet", "open", "sold", "looked"]), rng.choice(["noon", "home", "school", "cost"])
        return f"{words[0]} (at) {words[1]}.{rng.choice(['Then', 'They', 'We', 'But', 'The'])}"
    digits = "".join(rng.choices("0123456789", k=20))
    if kind == 2:
        wrong = digits[:15] + next(d for d in "01" if not luhn(digits[:15] + d))
        return rng.choice(" ./-").join(re.findall("[0-9]{4}", wrong))
    day, month, year = rng.randint(10, 28), rng.randint(10, 12), rng.randint(1900, 2050)
    return rng.choice([
        digits[: rng.randint(7, 20)], digits[:16], f"{day}.{month}.{year}", f"{day}/{month}/{year}", f"{year}{month}{day}",
        f"{year}-{year + 5}", f"{digits[:2]} {digits[2:5]} 000", f"{digits[0]}.{digits[1:4]}.000", f"c{digits[:9]}f",
    ])


@dataclass
class CandidateModel:
    """Boosted trees over binned features, with the margin from which a span counts."""

    start: float
    edges: list[np.ndarray]
    trees: list[Node]
    threshold: float = 1.0

    def score(self, features: np.ndarray) -> np.ndarray:
        bins = binned(features, self.edges)
        return probability(self.start + sum((predict_tree(t, bins) for t in self.trees), np.zeros(len(bins))))


def fit_candidate_model(
    features: np.ndarray, labels: np.ndarray, trees: int = 60, rate: float = 0.2, precision: float = 0.98
) -> CandidateModel:
    """Fit on even rows and set the threshold on odd ones; it stays above 1 if none is precise enough."""
    x, y = features[::2], labels[::2]
    model = CandidateModel(prior_margin(y), [bin_edges(x[:, i], 32) for i in range(x.shape[1])], [], 2.0)
    if len(np.unique(y)) < 2:
        return model
    bins, margin = binned(x, model.edges), np.full(len(y), model.start)
    for _ in range(trees):
        p = probability(margin)
        tree = fit_tree(bins, rate * (p - y), p * (1 - p), list(range(x.shape[1])), depth=3)
        model.trees.append(tree)
        margin += predict_tree(tree, bins)
    scores, truth = model.score(features[1::2]), labels[1::2]
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(truth[order]) / np.arange(1, len(order) + 1)
    last = np.flatnonzero((right >= precision) & (scores[order] >= 0.5) & (np.append(np.diff(scores[order]), -1.0) < 0))
    if len(last):
        # Half-way to the next lower score, as nothing in between speaks against a span.
        model.threshold = max(0.5, float(np.append(scores[order], 0.0)[last[-1] : last[-1] + 2].mean()))
    return model


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{NAMES[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def spread(spans: list[tuple[int, int, int]], most: int) -> list[tuple[int, int, int]]:
    """At most ``most`` spans of each kind, taken by a hash of their place."""
    mixed = sorted(spans, key=lambda span: zlib.crc32(b"%d" % span[0]))
    return [span for kind in range(len(KINDS)) for span in [s for s in mixed if s[1] == kind][:most]]


def apart(spans: list[tuple[int, int, int]], taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans that overlap none of those ``taken``."""
    starts, ends = [], []
    for start, _, end in sorted(taken):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    starts.append(float("inf"))
    return [span for span in spans if starts[bisect_right(ends, span[0])] >= span[2]]


def fit_examples(rows: list[list[float]]) -> CandidateModel:
    """A model of examples, each with its label at the end; their order does not matter."""
    if not rows:
        return CandidateModel(0.0, [], [], 2.0)
    table = np.array(rows, dtype=float)
    table = np.random.default_rng(7).permutation(table[np.lexsort(table.T)])
    return fit_candidate_model(table[:, :-1], table[:, -1])


def train_on(docs: DataFrame, max_documents: int, max_spans: int) -> tuple[CandidateModel, CandidateModel]:
    """Models of loose forms, and of secrets, from the well-formed spans of ``max_documents`` documents, taken by a hash of their texts.

    Each document gives at most ``max_spans`` spans of each kind.  Each span is
    replaced by loosened forms of itself, which count as personal data, and by
    look-alikes, which do not.  Half of them follow a word that
    tells which they are.  Secrets are made up, two for each document.
    """

    def examples(text: str):
        for start, kind, end in spread([span for span in well_formed(text) if span[1] != 1], max_spans):
            rng = random.Random(text[start:end])
            for real in (True, False) * 4:
                words = rng.choice([[""], CONTEXT[KINDS[kind]] if real else CONTEXT["other"]])
                before = f"{text[max(0, start - 40) : start]}{rng.choice(words)} "
                made = loosened(kind, text[start:end], rng) if real else look_alike(kind, rng)
                place, whole = len(before), f"{before}{made} {text[end : end + 20]}"
                for s, k, e in proposals(whole):
                    if s < place + len(made) and place < e:
                        yield False, [*describe(whole, s, k, e), float(real and k == kind)]
        yield from ((True, example) for example in credentials.examples(text))

    sample = hashed_sample(docs.where("text IS NOT NULL").select("text"), F.xxhash64("text"), max_documents).distinct()
    made = map_rows(sample, examples, "secret boolean, example array<double>").toPandas()
    return tuple(fit_examples(made["example"][made["secret"] == secret].tolist()) for secret in (False, True))


def find_personal_data(
    docs: DataFrame, max_training_documents: int = 5_000, max_training_spans: int = 5
) -> DataFrame:
    """Spans of personal data in every document, in code points with the end exclusive.

    ``n_email`` to ``n_phone`` and ``base_sha256`` describe the well-formed
    spans; ``spans`` lists these and the ones the models add, secrets among
    them, which never overlap a well-formed one.  A missing or empty text has none.  Repeated rows
    give repeated results.

    The model learns from at most ``max_training_documents`` documents and, in
    each of them, ``max_training_spans`` spans of each kind, so what the driver
    holds is bounded; all documents are searched in full.
    """
    model, secrets = train_on(docs, max_training_documents, max_training_spans)

    def find(doc_id: int, text: str) -> list[tuple]:
        text = text or ""
        base = well_formed(text)
        spans = list(base)
        free = apart(proposals(text), base) if model.threshold <= 1 else []
        if free:
            scores = model.score(np.array([describe(text, *p) for p in free]))
            spans += [p for p, score in zip(free, scores) if score >= model.threshold]
        hidden = [(start, SECRET, end) for start, end in credentials.proposals(text)] if secrets.threshold <= 1 else []
        if hidden := apart(hidden, spans):
            scores = secrets.score(np.array([credentials.describe(text, start, end) for start, _, end in hidden]))
            spans += [p for p, score in zip(hidden, scores) if score >= secrets.threshold]
        counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
        return [(doc_id, *counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans))]

    return map_rows(
        docs.select("doc_id", "text"), find,
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    )


def redact(text: str, spans: str) -> str:
    """``text`` with each listed span replaced by its kind in angle brackets."""
    pieces, done = [], 0
    for part in filter(None, spans.split(",")):
        kind, start, end = part.split(":")
        if int(start) >= done:
            pieces += [text[done : int(start)], f"<{kind}>"]
        done = max(done, int(end))
    return "".join([*pieces, text[done:]])
