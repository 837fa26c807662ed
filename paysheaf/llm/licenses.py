"""Licence notices in whole texts, by matching marked-up templates.

A template is the wording of a notice with two kinds of markup: ``[[...]]``
encloses words that may be missing, and ``{n}`` stands for up to n words of any
kind, such as a copyright holder.  Licences that are short enough to be quoted in
full are there from the grant to the disclaimer, so a text that changes their
terms is not taken for them.  Each template is compiled into a token
automaton that accepts a text only where all other words stand exactly as
written.  Naming a licence by one of a few short phrases counts as well.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from paysheaf.llm.arrow import map_rows, utf8

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

TEMPLATES = {
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions "
        "the above copyright notice and this permission notice [[including the next paragraph]] shall be included in "
        "all copies or substantial portions of the software "
        "the software is provided as is without warranty of any kind express or implied including but not limited to "
        "the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall "
        "{12} be liable for any claim damages or other liability whether in an action of contract tort or otherwise "
        "arising from out of or in connection with the software or the use or other dealings in the software",
        "licensed under the [[terms of the]] mit license",
        "released under the [[terms of the]] mit license",
    ],
    "apache-2.0": [
        "licensed under the apache license version 2 0 [[the license]]",
        "apache license version 2 0 january 2004",
    ],
    "gpl-2.0": [
        "under the terms of [[version 2 of]] the gnu general public license [[as published by the free software "
        "foundation]] [[either]] version 2",
    ],
    "gpl-3.0": [
        "under the terms of [[version 3 of]] the gnu general public license [[as published by the free software "
        "foundation]] [[either]] version 3",
        "licensed under the gnu general public license [[version]] [[v]] 3",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met "
        "[[1]] [[a]] redistributions of source code must retain the above copyright notice this list of conditions "
        "and the following disclaimer "
        "[[2]] [[b]] redistributions in binary form must reproduce the above copyright notice this list of conditions "
        "and the following disclaimer in the documentation and or other materials provided with the distribution "
        "[[ [[3]] [[c]] all advertising materials mentioning features or use of this software must display the "
        "following [[acknowledgement]] [[acknowledgment]] this product includes software developed by {20} ]] "
        "[[ [[3]] [[4]] [[c]] [[d]] neither the name {13} nor the names {13} may be used to endorse or promote "
        "products derived from this software without specific prior written permission ]] "
        "[[ [[3]] [[4]] [[c]] [[d]] the name of {12} may not be used to endorse or promote products derived from this "
        "software without specific prior written permission ]] "
        "this software is provided by {12} as is and any express or implied warranties including but not limited to "
        "the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event "
        "shall {12} be liable for any direct indirect incidental special exemplary or consequential damages including "
        "but not limited to procurement of substitute goods or services loss of use data or profits or business "
        "interruption however caused and on any theory of liability whether in contract strict liability or tort "
        "including negligence or otherwise arising in any way out of the use of this software even if advised of the "
        "possibility of such damage",
        "licensed under the [[terms of the]] [[2]] [[3]] [[new]] [[simplified]] [[clause]] bsd [[2]] [[3]] [[clause]] license",
    ],
    "isc": [
        "permission to use copy modify and [[or]] distribute this software for any purpose with or without fee is "
        "hereby granted provided that the above copyright notice and this permission notice appear in all copies "
        "the software is provided as is and {12} disclaims all warranties with regard to this software including all "
        "implied warranties of merchantability and fitness in no event shall {12} be liable for any special direct "
        "indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits "
        "whether in an action of contract negligence or other tortious action arising out of or in connection with "
        "the use or performance of this software",
    ],
    "mpl-2.0": ["subject to the terms of the mozilla public license v 2 0"],
    "cc-by-nc": ["licensed under [[a]] [[the]] [[creative commons]] cc by nc [[sa]] [[nd]] [[{1} 0]]"],
    "cc-by-sa": ["licensed under [[a]] [[the]] [[creative commons]] cc by sa [[{1} 0]]"],
    "cc-by-nd": ["licensed under [[a]] [[the]] [[creative commons]] cc by nd [[{1} 0]]"],
    "cc0": ["licensed under [[the]] [[creative commons]] cc0", "cc0 1 0 universal"],
}

SCHEMA = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double, n_notices bigint, notice_words bigint"
)

# Words are runs of digits, letters and non-ASCII characters; A-Z count as a-z.
_TO_WORDS = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
    for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


@dataclass(frozen=True)
class Automaton:
    """States are word positions; ``moves[s]`` gives (word or None for any, next state)."""

    moves: tuple[tuple[tuple[bytes | None, int], ...], ...]
    jumps: tuple[tuple[int, ...], ...]
    final: int
    starts: tuple[bytes, ...]

    def match(self, words: list[bytes], start: int) -> int:
        """End of the longest accepted run of words from ``start``, or -1."""
        end, states = -1, self._spread({0})
        while True:
            if self.final in states:
                end = start
            if start >= len(words) or not states:
                return end
            word = words[start]
            states = self._spread({to for s in states for want, to in self.moves[s] if want is None or want == word})
            start += 1

    def _spread(self, states: set[int]) -> set[int]:
        open_states = list(states)
        while open_states:
            for to in self.jumps[open_states.pop()]:
                if to not in states:
                    states.add(to)
                    open_states.append(to)
        return states


def compile_template(template: str) -> Automaton:
    """The token automaton of one marked-up notice."""
    moves: list[list[tuple[bytes | None, int]]] = [[]]
    jumps: list[list[int]] = [[]]

    def state() -> int:
        moves.append([])
        jumps.append([])
        return len(moves) - 1

    here, optional = 0, []
    for token in re.findall(r"\[\[|\]\]|\{\d+\}|[^\s\[\]{}]+", template):
        if token == "[[":
            optional.append(here)
        elif token == "]]":
            jumps[optional.pop()].append(here)
        elif token[0] == "{":
            before = [here]
            for _ in range(int(token[1:-1])):
                after = state()
                moves[here].append((None, after))
                here = after
                before.append(here)
            for earlier in before[:-1]:
                jumps[earlier].append(here)
        else:
            after = state()
            moves[here].append((token.encode(), after))
            here = after
    if optional:
        raise ValueError(f"an optional region is not closed: {template}")
    built = Automaton(tuple(map(tuple, moves)), tuple(map(tuple, jumps)), here, ())
    first = {word for s in built._spread({0}) for word, _ in built.moves[s]}
    if None in first:
        raise ValueError(f"a template starts with a word of its own: {template}")
    return Automaton(built.moves, built.jumps, here, tuple(sorted(first)))


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, list[str]] | None = None
) -> DataFrame:
    """Licence phrases and notices of every document, one row each.

    ``n_base`` counts the places of the short phrases, ``first_word`` and
    ``last_word`` are their outermost starts.  ``labels`` adds the licences
    whose templates match; ``score`` is 1 with a matching notice, 0.5 where a
    licence is only named, else 0.  A missing or empty text has no words and no
    labels.  Other columns are ignored; repeated rows give repeated results.
    """
    named = [(phrase.encode().split(), label) for phrase, label in (phrases or PHRASES).items()]
    by_word: dict[bytes, list[tuple[str, Automaton]]] = {}
    for label, wordings in (templates or TEMPLATES).items():
        for automaton in map(compile_template, wordings):
            for word in automaton.starts:
                by_word.setdefault(word, []).append((label, automaton))

    def scan(doc_id: int, text: bytes) -> list[tuple]:
        words = words_of(text)
        places: list[int] = []
        base: set[str] = set()
        known = set(words)
        for phrase, label in named:
            if known.issuperset(phrase):
                found = [i for i in places_of(words, phrase[0]) if words[i : i + len(phrase)] == phrase]
                if found:
                    places += found
                    base.add(label)
        labels, notices, covered, until = set(base), 0, 0, 0
        candidates = sorted(i for word in known & by_word.keys() for i in places_of(words, word))
        for i in candidates:
            for label, automaton in by_word[words[i]]:
                end = automaton.match(words, i)
                if end > i:
                    labels.add(label)
                    notices += 1
                    covered += max(0, end - max(i, until))
                    until = max(until, end)
        return [(
            doc_id, len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), 1.0 if notices else 0.5 if places else 0.0,
            notices, covered,
        )]

    def places_of(words: list[bytes], word: bytes) -> list[int]:
        found, at = [], -1
        try:
            while True:
                at = words.index(word, at + 1)
                found.append(at)
        except ValueError:
            return found

    return map_rows(docs.select("doc_id", utf8()), scan, SCHEMA)
