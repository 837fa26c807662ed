"""Tokenizer files as plain tables that tasks can carry.

Files are read where the job is planned and travel with it, so executors need no
copy of them.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    import tiktoken

# How text is cut before byte pairs are merged; the pattern of byte-level tokenizer files.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str) -> str:
    """The path of a file in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("set TOKENIZER_DIR to the folder holding the tokenizer files, or give a path")
    return os.path.join(folder, name)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Bytes that print stand for themselves; the others follow from U+0100 on.
    """
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class ByteTokenizer:
    """A byte-level BPE vocabulary: the bytes of every id, and special tokens by their text."""

    tokens: list[bytes]
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> ByteTokenizer:
        """Read a tokenizer file whose merges are numbered in order of priority, as usual for byte-level BPE.

        Only then do ids follow from the vocabulary alone; others are refused.
        """
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocabulary, split = data["model"]["vocab"], data.get("pre_tokenizer") or {}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in data["model"]["merges"]]
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        ids = [vocabulary[a + b] for a, b in merges]
        plain = (
            data["model"]["type"] == "BPE" and not data["normalizer"] and split.get("type") == "ByteLevel"
            and split.get("use_regex", True) and not split.get("add_prefix_space")
            and ids == sorted(ids) and min(ids, default=256) >= 256
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in data["added_tokens"])
        )
        if not plain:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        letters = byte_letters()
        tokens = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
        for token, number in vocabulary.items():
            if token not in special:
                tokens[number] = bytes(letters[c] for c in token)
        for token, number in special.items():
            tokens[number] = token.encode()
        return cls(tokens, special)

    def encoder(self) -> tiktoken.Encoding:
        """An encoder that gives the same ids as the file's own library, several times as fast."""
        import tiktoken

        special = set(self.special.values())
        ranks = {token: i for i, token in enumerate(self.tokens) if i not in special}
        return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
