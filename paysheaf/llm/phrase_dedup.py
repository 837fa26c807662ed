"""Removing passages that an earlier document already has, word by word.

First the corpus is searched for recurring passages.  The documents are then cut
into blocks of bounded size; the passages that occur in a block, each once, are
compiled into an Aho-Corasick automaton of word numbers, and all documents of the
block stream through it.  It reports every occurrence, compared word for word.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysheaf.llm.hashing import word_hashes
from paysheaf.llm.substring_dedup import merged
from paysheaf.llm.windows import keyed, real_id, repeated_windows, text_bytes

_WHITE = b" \t\n\x0b\x0c\r"
_TO_SPACE = bytes(0x20 if b in _WHITE else b for b in range(256))


def split_words(body: bytes) -> list[bytes]:
    return [word for word in body.translate(_TO_SPACE).split(b" ") if word]


def remove_occurrences(documents: pa.Table, passages: pa.Table, window: int) -> list[tuple]:
    """One block: compile its passages, stream its documents and cut what came from earlier ones."""
    import ahocorasick

    numbers: dict[bytes, int] = {}
    rows = []
    for doc, tag, body in zip(*(documents[name].to_pylist() for name in ("doc", "tag", "body"))):
        words = split_words(body)
        rows.append((doc, tag, words, tuple([numbers.setdefault(word, len(numbers)) for word in words])))
    by_place = {(doc, tag): sequence for doc, tag, _, sequence in rows}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for doc, tag, start, count, first_doc in zip(
        *(passages[name].to_pylist() for name in ("doc", "tag", "start", "count", "first_doc"))
    ):
        passage = by_place[doc, tag][start : start + count - 1 + window]
        known = automaton.get(passage, None)
        if known is None or first_doc < known[1]:
            automaton.add_word(passage, (len(passage), first_doc))
    if len(automaton):
        automaton.make_automaton()
    out = []
    for doc, _, words, sequence in rows:
        found = set()
        if len(automaton) and len(words) >= window:
            for last, (length, first_doc) in automaton.iter(sequence):
                if first_doc < doc:
                    found.add((last + 1 - length << 32) + last + 1)
        kept, done = [], 0
        for start, end in merged(list(found)):
            kept += words[done:start]
            done = end
        kept += words[done:]
        text = b" ".join(kept)
        out.append((doc, len(words), len(words) - len(kept), hashlib.sha256(text).hexdigest(), text))
    return out


def remove_recurring_passages(
    docs: DataFrame, window: int = 50, anchor: int = 20, block_bytes: int = 4_000_000
) -> DataFrame:
    """What is left of every document without runs of ``window`` words of documents with a smaller doc_id.

    Gives doc_id, n_words, n_removed, kept_sha256 and the kept words joined by
    single spaces.  Words are parted by ASCII white space and compared as they
    are.  A missing text has no words; a missing doc_id is smaller than all
    others.  Rows with the same doc_id never take words from each other.
    """
    documents = keyed(docs)
    total = text_bytes(docs)
    passages = repeated_windows(documents, word_hashes, window, anchor, total).where("first_doc < doc")
    blocks = F.lit(max(1, total // block_bytes))
    # Texts too short for a passage go anywhere: many may share an id and a text.
    block = F.pmod(F.xxhash64("doc", "tag"), blocks)
    anywhere = F.pmod(F.xxhash64(F.monotonically_increasing_id()), blocks)
    placed = documents.withColumn("block", F.when(F.length("body") < 2 * window - 1, anywhere).otherwise(block))
    wanted = (
        passages.withColumn("block", block).groupBy("block", "text_hash")
        .agg(F.min(F.struct("first_doc", "doc", "tag", "start", "count")).alias("at")).select("block", "at.*")
    )

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["doc", "n_words", "n_removed", "kept_sha256", "kept"]
        columns = list(zip(*remove_occurrences(left, right, window))) or [[]] * len(names)
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        return pa.table([pa.array(c, type=t) for c, t in zip(columns, types)], names=names)

    return (
        placed.groupBy("block").cogroup(wanted.groupBy("block"))
        .applyInArrow(run, "doc bigint, n_words bigint, n_removed bigint, kept_sha256 string, kept binary")
        .select(real_id(F.col("doc")).alias("doc_id"), "n_words", "n_removed", "kept_sha256", "kept")
    )
