"""Packing tokenized documents into training sequences of equal length and like cost.

Attention makes a long document dearer than short ones of the same total length,
so sequences are balanced by an estimated cost with a linear and a quadratic part.
Documents are packed where they are read: each task fills sequences from a few
thousand documents at a time, so nothing is shuffled and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from paysheaf.llm.arrow import rows_of
from paysheaf.llm.tokens import ByteTokenizer

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def capacities(tokens: int, length: int) -> np.ndarray:
    """Sequence lengths that hold exactly ``tokens``: whole ones, and powers of two for the rest."""
    rest = tokens % length
    powers = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return np.array([length] * (tokens // length) + powers, dtype=np.int64)


def balanced(sizes: np.ndarray, room: np.ndarray, quadratic: float) -> Iterator[tuple[int, int, int, int]]:
    """(document, start, length, sequence) of each piece, with documents in descending order of size.

    A document goes to the sequence of the lowest cost that has room for all of it.
    Where none has, it is cut: the sequence of the lowest cost with any room is
    filled, and the rest is dealt out in the same way.
    """
    cost, room = np.zeros(len(room)), room.copy()
    for document in np.argsort(-sizes, kind="stable").tolist():
        start, left = 0, int(sizes[document])
        while left:
            open_ = room >= left
            if not open_.any():
                open_ = room > 0
            chosen = int(np.where(open_, cost, np.inf).argmin())
            length = min(left, int(room[chosen]))
            yield document, start, length, chosen
            room[chosen] -= length
            cost[chosen] += length + quadratic * length * length
            start, left = start + length, left - length


def pack_documents(
    docs: DataFrame, tokenizer: ByteTokenizer, length: int = 1024, end_id: int = 0, width: int = 4096, together: int = 4096
) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence of at most ``length`` tokens.

    A document is the ids of its text and then ``end_id``; a missing or empty text
    is ``end_id`` alone.  Special tokens that stand in a text are taken as such.
    Whole sequences are cut from the front of long documents.  What is left of
    ``together`` documents at a time is packed by cost, n + n² / (6 * ``width``) for a
    piece of n tokens in a model of that width.  The sequences are filled to the
    last token; what does not fill one of ``length`` goes to sequences whose
    lengths are powers of two.

    Gives doc_id, start (in its document), length, doc_tokens, sequence_id, offset
    (in its sequence) and ids, little-endian 32-bit numbers.  Repeated rows are
    packed one by one; other columns of ``docs`` are not read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = tokenizer.encoder(), TaskContext.get().partitionId() << 33
        rests: list[tuple] = []
        pieces: list[tuple] = []
        waiting = 0

        def fill() -> None:
            nonlocal sequence
            sizes = np.array([len(rest) for *_, rest in rests], dtype=np.int64)
            room = capacities(int(sizes.sum()), length)
            used = [0] * len(room)
            for document, start, size, chosen in balanced(sizes, room, 1 / (6 * width)):
                doc, first, total, rest = rests[document]
                ids = rest[start : start + size].tobytes()
                pieces.append((doc, first + start, size, total, sequence + chosen, used[chosen], ids))
                used[chosen] += size
            sequence += len(room)
            rests.clear()

        def written() -> pa.RecordBatch:
            columns = [pa.array(c, type=t) for c, t in zip(zip(*pieces), [pa.int64()] * 6 + [pa.binary()])]
            pieces.clear()
            return pa.RecordBatch.from_arrays(columns, names=[part.split()[0] for part in PIECES.split(", ")])

        for batch in batches:
            for doc, text in rows_of(batch):
                ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                whole = len(ids) - len(ids) % length
                for start in range(0, whole, length):
                    part = ids[start : start + length].tobytes()
                    pieces.append((doc, start, length, len(ids), sequence, 0, part))
                    sequence += 1
                    waiting += length
                    if waiting > 2_000_000:
                        yield written()
                        waiting = 0
                if whole < len(ids):
                    rests.append((doc, whole, len(ids), ids[whole:].copy()))
                if len(rests) == together:
                    fill()
                    yield written()
                    waiting = 0
        if rests:
            fill()
        if pieces:
            yield written()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)
