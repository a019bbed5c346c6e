"""Removes passages that an earlier document already has.

A passage repeats if at least ``least`` consecutive words of it occur in a document
with a smaller key. Suffix automata find such passages: an automaton of the earlier
texts reads a later text word by word and knows at every word how long a match ends
there, so maximal spans fall out of one pass.

Comparing every document with an automaton of every other part of the corpus would
take quadratic time, so texts are first cut into shards by content. In every window
of ``least`` words, the run of ``GRAM`` words with the smallest hash is the window's
anchor. Equal windows have equal anchors, so it is enough to bring the passages
around one anchor together, and anchors that only one document has need nothing at
all. Each such shard is small and its automaton lives only while its documents pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.columns import unused_names
from wayfare.sources.store import new_folder

GRAM = 5
#: A word with the white space that follows it.
_WORD = re.compile(r"[^ \t-\r]+[ \t-\r]*")


class SuffixAutomaton:
    """All word sequences inside the texts added so far."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _reached(self, state: int, word: bytes) -> int:
        """The state for exactly the longest sequence of ``state`` plus ``word``, split off if needed."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._state(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def add(self, words: list[bytes]) -> None:
        """Add one text; no sequence spans two texts."""
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._reached(last, word)
                continue
            new, state = self._state(self.length[last] + 1, 0, {}), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._reached(state, word)
            last = new

    def holds(self, words: list[bytes]) -> bool:
        """Whether one of the texts added so far has all of ``words`` in a row."""
        state = 0
        for word in words:
            if (state := self.next[state].get(word)) is None:
                return False
        return True

    def spans(self, words: list[bytes], least: int) -> list[tuple[int, int]]:
        """Maximal spans of ``words`` covered by known sequences of at least ``least`` words."""
        state, matched, found = 0, 0, []
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if (onward := self.next[state].get(word)) is None:
                matched = 0
                continue
            state, matched = onward, matched + 1
            if matched >= least:
                start = i - matched
                while found and found[-1][1] >= start:
                    start = min(start, found.pop()[0])
                found.append((start, i))
        return found


def anchors(words: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of ``least`` words, its anchor's hash and position."""
    gram = min(GRAM, least)
    windows = len(words) - least + 1
    if windows < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = pd.util.hash_array(np.array(words, object), categorize=False)
    runs = hashes[:len(words) - gram + 1].copy()
    for i in range(1, gram):
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(words) - gram + 1 + i]
    runs ^= runs >> np.uint64(31)
    best, at = runs[:windows].copy(), np.arange(windows)
    for i in range(1, least - gram + 1):
        better = runs[i:i + windows] <= best  # of equal ones the last, wherever the window stands
        best[better] = runs[i:i + windows][better]
        at[better] = np.flatnonzero(better) + i
    return best.view(np.int64), at


def repeated_spans(docs: DataFrame, least: int, key: str, text: str) -> DataFrame:
    """``key`` and ``spans``: word spans of each document that also occur under a smaller key."""
    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(anchors(t.encode().split(), least)[0]) for t in batch["text"]]
            yield pd.DataFrame({"anchor": np.concatenate([*found, np.zeros(0, np.int64)]),
                                "key": np.repeat(batch["key"].to_numpy(), [len(x) for x in found])})

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A passage that this task has already met under a smaller key repeats as a whole. It needs no
        # comparison, so however common a passage is, few copies of it meet in its shard.
        first_key: dict[tuple[int, bytes], int] = {}
        for batch in batches:
            rows = []
            for k, t, shared in zip(batch["key"], batch["text"], batch["shared"]):
                words = t.encode().split()
                anchor, at = anchors(words, least)
                first = np.flatnonzero(np.diff(at, prepend=-1))
                last = np.append(first[1:], len(at)) - 1
                for i in np.flatnonzero(np.isin(anchor[first], shared)):
                    start, end = first[i], last[i] + least
                    passage = b" ".join(words[start:end])
                    earliest = first_key.setdefault((anchor[start], passage), k)
                    if earliest > k:
                        first_key[anchor[start], passage] = k
                    rows.append((k if earliest < k else anchor[start], k, start, end, None if earliest < k else passage))
            yield pd.DataFrame(rows, columns=["anchor", "key", "start", "end", "passage"])

    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, document, known, waiting = None, None, None, []
        for batch in batches:
            rows = []
            for anchor, k, start, end, passage in zip(*(batch[c] for c in ("anchor", "key", "start", "end", "passage"))):
                if passage is None:
                    rows.append((k, start, end))
                    continue
                if anchor != shard:
                    shard, document, known, waiting = anchor, k, SuffixAutomaton(), []
                if k != document:  # a document is not compared with itself
                    for words in waiting:
                        known.add(words)
                    document, waiting = k, []
                words = passage.split(b" ")
                spans = known.spans(words, least)
                rows += [(k, start + s, start + e) for s, e in spans]
                # Several matches can cover a passage and still leave windows across their seams unknown.
                if spans != [(0, len(words))] or not known.holds(words):
                    waiting.append(words)
            yield pd.DataFrame(rows, columns=["key", "start", "end"])

    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    by_anchor = F.expr("min(key) over (partition by anchor) < max(key) over (partition by anchor)")
    shared = texts.mapInPandas(anchored, "anchor long, key long").withColumn("shared", by_anchor) \
        .where("shared").groupBy("key").agg(F.collect_set("anchor").alias("shared"))
    return texts.join(shared, "key") \
        .mapInPandas(passages, "anchor long, key long, start int, end int, passage binary") \
        .repartition("anchor").sortWithinPartitions("anchor", "key", "start") \
        .mapInPandas(matched, "key long, start int, end int") \
        .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def without_repeats(docs: DataFrame, least: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (the text without repeated passages), ``n_words`` and ``n_removed``.

    Words are parted by ASCII white space and compared as they are. What is kept
    has its own white space; a text that repeats nothing is unchanged. Null texts
    stay null and have no words. Rows without a key are kept whole and compared with
    nothing; rows with equal keys are not compared with each other. Columns of ``docs``
    with the names of the new ones are replaced.
    """
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, of in zip(texts, spans):
            if of is None or t is None:
                rows.append((t, len(t.encode().split()) if t else 0, 0))
                continue
            words = _WORD.findall(t)
            gone = np.zeros(len(words), bool)
            for span in of:
                gone[span["start"]:span["end"]] = True
            rows.append(("".join(w for w, out in zip(words, gone) if not out), len(words), int(gone.sum())))
        return pd.DataFrame(rows, columns=["kept", "n_words", "n_removed"])

    at = new_folder(docs.sparkSession, "repeats")
    own, of, cuts = unused_names(docs, "key", "spans", "cuts")
    repeated_spans(docs, least, key, text).write.parquet(at)
    spans = docs.sparkSession.read.parquet(at).select(F.col("key").alias(own), F.col("spans").alias(of))
    kept = F.pandas_udf(cut, "kept string, n_words long, n_removed long")(F.col(text), F.col(of))
    return docs.join(spans, F.col(key).cast("long") == F.col(own), "left").withColumn(cuts, kept) \
        .select(*(c for c in docs.columns if c not in ("kept", "n_words", "n_removed")), f"{cuts}.*")
