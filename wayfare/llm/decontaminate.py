"""Passages of test sets inside documents, by Wu-Manber search over words.

All runs of ``width`` words of the test items are searched for at once. A table
tells for each pair of neighbouring words how far the search may jump ahead before
a run could end, so most of a clean text is never looked at. Where no jump is
possible, the pair selects the few runs that end with it, and these are compared
word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Test items, in bytes of text, searched for in one pass; larger test sets take several.
PASS_BYTES = 32 << 20
FOUND = "n_words long, n_hit long, hits array<int>, items array<string>"
#: Letters A-Z become lower case; ASCII other than letters and digits parts words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: letters, digits and all characters beyond ASCII, with A-Z lower-cased."""
    return text.encode().translate(_FOLD).split() if text else []


class RunSearch:
    """Searches word lists for many runs of one length."""

    def __init__(self, length: int, runs: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.jumps: dict[tuple[bytes, ...], int] = {}
        self.ending: dict[tuple[bytes, ...], dict[bytes, list]] = {}
        for run, items in runs.items():
            for end in range(self.block, length + 1):
                block = run[end - self.block:end]
                self.jumps[block] = min(self.jumps.get(block, length), length - end)
            self.ending.setdefault(run[-self.block:], {}).setdefault(run[0], []).append((run, items))

    def ends(self, words: list[bytes]) -> Iterable[tuple[int, set[str]]]:
        """Where runs end in ``words``, and the items that hold them."""
        length, block, jumps = self.length, self.block, self.jumps
        far, end = length - block + 1, length
        while end <= len(words):
            last = tuple(words[end - block:end])
            if jump := jumps.get(last, far):
                end += jump
                continue
            for run, items in self.ending[last].get(words[end - length], ()):
                if run == tuple(words[end - length:end]):
                    yield end, items
            end += 1


def searches(items: Iterable[tuple[str, str | None]], width: int) -> list[RunSearch]:
    """One search for each length of run: ``width`` words, or a whole item of fewer."""
    runs: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, text in items:
        words = words_of(text)
        length = min(width, len(words))
        for i in range(len(words) - length + 1 if words else 0):
            runs.setdefault(length, {}).setdefault(tuple(words[i:i + length]), set()).add(item)
    return [RunSearch(length, of_length) for length, of_length in sorted(runs.items())]


def _united(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    whole: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if whole and start <= whole[-1][1]:
            whole[-1] = (whole[-1][0], max(whole[-1][1], end))
        else:
            whole.append((start, end))
    return whole


def occurrences(text: Column, items: DataFrame, width: int = 13, item: str = "item_id", item_text: str = "text") -> Column:
    """What ``text`` shares with the test ``items``: a struct of the fields in ``FOUND``.

    ``hits`` lists the starts and ends of the word spans inside any occurrence and
    ``items`` the items found, sorted as strings. Items without words match nothing,
    items without an id are named by an empty string, and items with equal ids count
    as one. Null texts have no words.
    """
    named = items.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text"))
    passes = math.ceil((named.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PASS_BYTES) or 1
    found = F.struct(F.array().cast("array<int>").alias("hits"), F.array().cast("array<string>").alias("items"))
    for i in range(passes):
        part = named.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i).collect()
        found = _search_pass([tuple(r) for r in part], width)(text, found["hits"], found["items"])
    return found


def _search_pass(items: list[tuple[str, str | None]], width: int):
    tables: list[RunSearch] = []

    def search(texts: pd.Series, hits: pd.Series, known: pd.Series) -> pd.DataFrame:
        if not tables:
            tables.extend(searches(items, width))
        rows = []
        for text, hit, names in zip(texts, hits, known):
            words, found, spans = words_of(text), set(names), list(zip(hit[::2], hit[1::2]))
            for table in tables:
                for end, of in table.ends(words):
                    spans.append((end - table.length, end))
                    found |= of
            spans = _united(spans)
            rows.append((len(words), sum(e - s for s, e in spans), [int(x) for span in spans for x in span], sorted(found)))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "hits", "items"])

    return F.pandas_udf(search, FOUND)


def with_contamination(docs: DataFrame, items: DataFrame, width: int = 13, share: float = 0.05, text: str = "text",
                       **item_columns: str) -> DataFrame:
    """``docs`` with ``found`` (see ``occurrences``) and ``contaminated``.

    A document is contaminated if at least ``share`` of its words, and not none,
    lie inside passages of the test items. Columns with the names of the new ones
    are replaced.
    """
    found = docs.withColumn("found", occurrences(F.col(text), items, width, **item_columns))
    hit, words, least = F.col("found.n_hit"), F.col("found.n_words"), Fraction(str(share))
    return found.withColumn("contaminated", (hit > 0) & (hit * least.denominator >= words * least.numerator))
