"""Token counts by byte-pair merging, without producing tokens.

Merging starts from a word's single symbols and always joins the adjacent pair
that was learned first. Each merge makes one token fewer, so the count is the
number of symbols minus the number of merges. Candidate pairs wait in a heap and
the symbols form a linked list, so a word of n symbols takes O(n log n) steps,
however long it is.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfare.llm.tokenizer import chunker, simplifier, speller, words_of


def merged(symbols: list[str], rank: Callable[[tuple[str, str]], int | None]) -> list[str]:
    """The symbols left once no adjacent pair has a rank; of equal ranks the leftmost pair goes first."""
    symbols, n = list(symbols), len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank(pair)) is not None]
    heapq.heapify(heap)
    while heap:
        least, i = heapq.heappop(heap)
        j = after[i]
        # An entry is out of date if one of its symbols has since been merged.
        if symbols[i] is None or j == n or rank((symbols[i], symbols[j])) != least:
            continue
        symbols[i], symbols[j] = symbols[i] + symbols[j], None
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := rank((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (r, i))
        h = before[i]
        if h >= 0 and (r := rank((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (r, h))
    return [s for s in symbols if s is not None]


class _Remembered(dict):
    """Answers of ``fn``, kept for the ``most`` first distinct arguments."""

    def __init__(self, fn, most: int):
        super().__init__()
        self.fn, self.most = fn, most

    def __missing__(self, key):
        value = self.fn(key)
        if len(self) < self.most:
            self[key] = value
        return value


def counter(spec: str, remember: int = 400_000):
    """A function from a text to its number of tokens, for a byte-pair tokenizer's JSON."""
    tokenizer, model = Tokenizer.from_str(spec), json.loads(spec)["model"]
    if model["type"] != "BPE" or model.get("ignore_merges"):
        raise ValueError("only byte-pair models that always merge can be counted by merging")
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
    end = model.get("end_of_word_suffix") or ""
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    special = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")

    def of_word(word: str) -> int:
        return len(merged([*word[:-1], word[-1] + end], ranks.get))

    by_word, simpler = _Remembered(of_word, remember), simplifier(tokenizer)
    spelled = speller(tokenizer)

    def of_chunk(chunk: str) -> int:
        if (plain := simpler(chunk)) != [chunk]:
            return sum(map(by_chunk.__getitem__, plain))
        if (word := spelled(chunk)) is not None:
            return of_word(word)
        parts = special.split(chunk)
        return len(parts) - 1 + sum(by_word[w] for part in parts if part for w in words_of(tokenizer, part))

    by_chunk, chunks = _Remembered(of_chunk, remember), chunker(tokenizer)
    return lambda text: sum(map(by_chunk.__getitem__, chunks(text)))


def token_count(text: Column, spec: str) -> Column:
    """The number of tokens of ``text`` (long), as the tokenizer of ``spec`` makes them.

    No begin, end or padding tokens are counted. Special tokens written out in a
    text count as one token each. Null and empty texts have none.
    """
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens_in = counter(spec)
        for texts in batches:
            yield pd.Series([0 if t is None else tokens_in(t) for t in texts], dtype="int64")

    return F.pandas_udf(count, "long")(text)
