"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

In the encoding of a word, the last token of each prefix is fixed, and tokens may
follow each other only if merging would leave the seam between them alone. So one pass
over the word suffices: a suffix automaton of the vocabulary gives the tokens that
end at each place, and the one that may follow the last token of the prefix before it
is stored. The ids are then read from the end of the word back to its start. No merge is
carried out, and a word takes time in proportion to its length.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfare.llm.repeats import SuffixAutomaton
from wayfare.llm.tokenizer import chunker, simplifier, speller, words_of

#: Stands for the mark that some vocabularies put on the last symbol of a word. No token holds it.
END = "\0"
NEVER = 1 << 60


class PrefixEncoder:
    """Encodes single words; their letters are in the tokenizer's byte alphabet."""

    def __init__(self, model: dict):
        if model["type"] != "BPE" or model.get("ignore_merges"):
            raise ValueError("only byte-pair models that always merge can be encoded by prefixes")
        self.mark = END if model.get("end_of_word_suffix") else ""
        suffix = model.get("end_of_word_suffix") or END
        ids = {t.removesuffix(suffix) + self.mark if t.endswith(suffix) else t: i for t, i in model["vocab"].items()}
        self.rank: dict[tuple[int, int], int] = {}
        #: Of each token: when it is made, and the tokens it is made of. Single symbols are there from the start.
        self.made = {i: -1 for t, i in ids.items() if len(t.removesuffix(END)) == 1}
        self.parts: dict[int, tuple[int, int]] = {}
        named = {t: i for t, i in model["vocab"].items()}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            pair, whole = (named[left], named[right]), named[left + right]
            # A merge that an earlier one always forestalls makes nothing.
            if pair[0] in self.made and pair[1] in self.made and self.apart(*pair, until=rank):
                self.made[whole], self.parts[whole] = rank, pair
            self.rank.setdefault(pair, rank)
        self._index({t: i for t, i in ids.items() if i in self.made})

    def apart(self, a: int, b: int, until: int = NEVER) -> bool:
        """Whether no merge before ``until`` joins symbols across the seam between ``a`` and ``b``.

        Goes back in time: undoing the latest merge beside the seam shows the two
        neighbours that stood there before, and how long they did.
        """
        a_until = b_until = until
        while True:
            joined = self.rank.get((a, b), NEVER)
            # Of equal merges the leftmost goes first.
            if joined < a_until and joined <= b_until and joined < until:
                return False
            if self.made[a] > self.made[b]:
                a_until, a = self.made[a], self.parts[a][1]
            elif b in self.parts:
                b_until, b = self.made[b], self.parts[b][0]
            else:
                return True

    def _index(self, ids: dict[str, int]) -> None:
        automaton = SuffixAutomaton()
        for token in ids:
            automaton.add(token)
        self.next, self.link, self.length = automaton.next, automaton.link, automaton.length
        #: Of each state: its tokens, longest first, with their lengths; then those of the states its suffixes lead to.
        own: dict[int, list[tuple[int, int]]] = {}
        for token in sorted(ids, key=len, reverse=True):
            state = 0
            for symbol in token:
                state = self.next[state][symbol]
            own.setdefault(state, []).append((len(token), ids[token]))
        self.ending: list[tuple] = [()] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            above = self.ending[self.link[state]]
            self.ending[state] = (*own[state], *above) if state in own else above
        self.seams: dict[tuple[int, int], bool] = {}

    def encode(self, word: str) -> list[int]:
        """The ids of a word."""
        word += self.mark
        following, link, length, ending, seams = self.next, self.link, self.length, self.ending, self.seams
        # Of each prefix: the last token and where it starts.
        last, start = [-1], [0]
        state = matched = at = 0
        for symbol in word:
            at += 1
            while (onward := following[state].get(symbol)) is None and state:
                state = link[state]
                matched = length[state]
            if onward is not None:
                state, matched = onward, matched + 1
            for n, token in ending[state]:
                if n > matched:
                    continue
                if (before := last[at - n]) is None:
                    continue
                if n == at:
                    break
                seam = before, token
                if (free := seams.get(seam)) is None:
                    free = self.apart(before, token)
                    if len(seams) < 500_000:
                        seams[seam] = free
                if free:
                    break
            else:
                n = token = None
            last.append(token)
            start.append(n and at - n)
        ids = []
        while at:
            if last[at] is None:
                raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
            ids.append(last[at])
            at = start[at]
        return ids[::-1]


@lru_cache(maxsize=2)
def _encoder(spec: str) -> PrefixEncoder:
    """One encoder for each tokenizer and Python process, as building it takes seconds."""
    return PrefixEncoder(json.loads(spec)["model"])


@lru_cache(maxsize=2)
def text_encoder(spec: str, remember: int = 300_000):
    """A function from a text to its ids (little-endian 32-bit integers), for a tokenizer's JSON.

    It is kept for the tasks to come, with the ids of the first ``remember`` distinct chunks.
    """
    tokenizer, of_word = Tokenizer.from_str(spec), _encoder(spec).encode
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    named = re.compile("(" + ("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or "(?!)") + ")")
    simpler, spelled = simplifier(tokenizer), speller(tokenizer)

    def of_part(part: str) -> list[int]:
        return [special[part]] if part in special else [i for word in words_of(tokenizer, part) for i in of_word(word)]

    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}i", *ids)

    class Encoded(dict):
        def __missing__(self, chunk: str) -> bytes:
            if (word := spelled(chunk)) is not None:
                ids = packed(of_word(word))
            elif (plain := simpler(chunk)) != [chunk]:
                ids = b"".join(map(self.__getitem__, plain))
            else:
                ids = packed([i for part in named.split(chunk) if part for i in of_part(part)])
            if len(self) < remember:
                self[chunk] = ids
            return ids

    by_chunk, chunks = Encoded(), chunker(tokenizer)
    return lambda text: b"".join(map(by_chunk.__getitem__, chunks(text)))


def encoded(text: Column, spec: str) -> Column:
    """The ids of ``text`` (array of int), as the tokenizer of ``spec`` gives them without added tokens.

    Special tokens written out in a text get their own ids. Null and empty texts have none.
    """
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids_of = text_encoder(spec)
        for texts in batches:
            yield pd.Series([np.frombuffer(ids_of(t or ""), "<i4") for t in texts], dtype=object)

    return F.pandas_udf(encode, "array<int>")(text)


def decoder(spec: str):
    """A function from ids to their text, special tokens included."""
    tokenizer, kind = Tokenizer.from_str(spec), json.loads(spec).get("decoder")
    token = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    if kind is None:  # tokens as they are, side by side
        return lambda ids: " ".join([token[i] for i in ids if i in token])
    if kind["type"] != "ByteLevel":
        raise ValueError(f"no decoding for {kind['type']}")
    # Each byte has a letter: itself if it can be seen, else one of those from U+0100 on.
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in seen)}
    raw = {i: bytes(map(byte.__getitem__, t)) if all(c in byte for c in t) else t.encode() for i, t in token.items()}
    return lambda ids: b"".join([raw[i] for i in ids if i in raw]).decode(errors="replace")


def decoded(ids: Column, spec: str) -> Column:
    """The text of an array of ids, as the tokenizer of ``spec`` decodes them; null for null."""
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        text_of = decoder(spec)
        for rows in batches:
            yield pd.Series([None if row is None else text_of(row.tolist()) for row in rows], dtype=object)

    return F.pandas_udf(decode, "string")(ids)
