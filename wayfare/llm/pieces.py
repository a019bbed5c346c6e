"""Encoding texts as SentencePiece ids, and decoding them.

The frequent words of a corpus are segmented once, as a relational lattice: every
substring of a word that could be a piece is an edge, edges are found by an
equi-join with the piece table, and a fold over each word's edges picks its pieces.
Unigram models fold by Viterbi, for the path with the highest sum of scores;
byte-pair models fold by joining the best-scored neighbours, which is how their
scores are meant and what the library does. The dictionary has a fixed number of
words. The remaining rare words are segmented where they stand, by the same rule.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.token_counts import merged

SPACE = "▁"
DICTIONARY_WORDS = 50_000
#: Longer words never enter the dictionary, so its size is bounded.
WORD_CHARS = 32
_WORDS = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")


@dataclass(frozen=True)
class Pieces:
    """A piece table: ids and scores of the pieces, and the ids of the 256 single bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    bytes: list[int]
    joins: bool
    """Whether scores rank the joining of neighbours (byte-pair models)."""

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Pieces:
        """Read a ``.model`` file with byte fallback; ``folder`` defaults to ``$TOKENIZER_DIR``."""
        model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
        plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ids = {model.id_to_piece(i): i for i in plain}
        scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in ids):
            raise ValueError("pieces that cross words or lines are not supported")
        steps = [scores[p] for p in ids if scores[p] > -1e8]
        return cls(ids, scores, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
                   joins=all(s == int(s) for s in steps))

    def table(self, spark) -> DataFrame:
        return spark.createDataFrame(pd.DataFrame({"piece": list(self.ids), "id": list(self.ids.values()),
                                                   "score": [self.scores[p] for p in self.ids]}))


def words_of(text: str) -> list[str]:
    """The parts of a text that no piece crosses; a space in front marks the start."""
    return _WORDS.findall(SPACE + text.replace(" ", SPACE)) if text else []


def lattice(words: DataFrame, pieces: DataFrame, longest: int) -> DataFrame:
    """Every ``word`` with its ``edges``: start, end, score and id of each piece inside it.

    ``pieces`` is a vocabulary, whose size is fixed, and is broadcast.
    """
    starts = F.posexplode(F.split("word", "")).alias("start", "_")
    parts = words.where("word != ''").select("word", starts) \
        .select("word", "start", F.explode(F.sequence(F.lit(1), F.least(F.length("word") - F.col("start"), F.lit(longest)))).alias("n")) \
        .select("word", "start", (F.col("start") + F.col("n")).alias("end"), F.substring("word", F.col("start") + 1, F.col("n")).alias("piece"))
    # Single characters stay without a piece if the vocabulary lacks them.
    return parts.join(F.broadcast(pieces), "piece", "left").where("id is not null or end = start + 1") \
        .groupBy("word").agg(F.sort_array(F.collect_list(F.struct("end", "start", "score", "id"))).alias("edges"))


def viterbi(edges: Column, unknown: float) -> Column:
    """The end of each piece on the best path, in order; characters without a piece score ``unknown``."""
    def reach(best: Column, edge: Column) -> Column:
        before = F.element_at(best, edge["start"] + 1)
        path = F.struct((before["score"] + F.coalesce(edge["score"], F.lit(unknown))).alias("score"),
                        F.concat(before["ends"], F.array(edge["end"])).alias("ends"))
        seen = F.size(best) > edge["end"]
        better = seen & (F.try_element_at(best, edge["end"] + 1)["score"] >= path["score"])
        return F.when(better, best).when(seen, F.concat(F.slice(best, F.lit(1), edge["end"]), F.array(path))) \
            .otherwise(F.concat(best, F.array(path)))

    origin = F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ends")))
    return F.aggregate(edges, origin, reach, lambda best: F.element_at(best, -1)["ends"])


def joined(edges: Column) -> Column:
    """The end of each piece once the best-scored neighbours have been joined for as long as any can be."""
    def span(start: Column, end: Column) -> Column:
        return start * 65536 + end

    def join(state: Column, _: Column) -> Column:
        bounds, scores = state["bounds"], state["scores"]
        # Position i is the boundary between two neighbours; joining them removes it.
        ready = F.transform(F.sequence(F.lit(2), F.size(bounds) - 1), lambda i: F.struct(
            F.try_element_at(scores, span(F.get(bounds, i - 2), F.get(bounds, i))).alias("score"), (-i).alias("at")))
        best = F.array_max(ready)
        return F.when((F.size(bounds) < 3) | best["score"].isNull(), state).otherwise(F.struct(
            F.concat(F.slice(bounds, F.lit(1), -best["at"] - 1), F.slice(bounds, 1 - best["at"], F.size(bounds))).alias("bounds"),
            scores.alias("scores")))

    known = F.transform(F.filter(edges, lambda e: e["id"].isNotNull()), lambda e: F.struct(span(e["start"], e["end"]), e["score"]))
    ends = F.array_distinct(F.transform(edges, lambda e: e["end"]))
    start = F.struct(F.concat(F.array(F.lit(0)), ends).alias("bounds"), F.map_from_entries(known).alias("scores"))
    return F.aggregate(ends, start, join, lambda state: F.slice(state["bounds"], F.lit(2), F.size(state["bounds"])))


def segmented(words: DataFrame, pieces: Pieces) -> DataFrame:
    """Every ``word`` with the ``ends`` of its pieces."""
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = lattice(words.repartition(tasks, "word"), pieces.table(words.sparkSession), max(map(len, pieces.ids)))
    unknown = min(pieces.scores.values()) - 10
    return edges.select("word", (joined(F.col("edges")) if pieces.joins else viterbi(F.col("edges"), unknown)).alias("ends"))


def split_word(word: str, pieces: Pieces) -> list[str]:
    """The pieces of one word, by the same rule as ``segmented``."""
    if pieces.joins and len(word) > WORD_CHARS:  # where a search for the best pair at every step would take long
        return merged(word, lambda pair: None if (s := pieces.scores.get(pair[0] + pair[1])) is None else -s)
    if pieces.joins:
        parts, score, none = list(word), pieces.scores.get, float("-inf")
        scores = [score(a + b, none) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > none:
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], none)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], none)
        return parts
    unknown, longest = min(pieces.scores.values()) - 10, max(map(len, pieces.ids))
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        best.append(max((best[start][0] + pieces.scores.get(word[start:end], unknown), start)
                        for start in range(max(0, end - longest), end) if end == start + 1 or word[start:end] in pieces.scores))
    parts, end = [], len(word)
    while end:
        parts.append(word[best[end][1]:end])
        end = best[end][1]
    return parts[::-1]


def frequent_words(texts: DataFrame, text: str, most: int) -> DataFrame:
    """The ``most`` most frequent words, among those that occur twice in one batch of texts or more."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter()
            for t in batch["text"]:
                seen.update(words_of(t))
            rows = [(w, n) for w, n in seen.items() if n > 1 and len(w) <= WORD_CHARS]
            yield pd.DataFrame(rows, columns=["word", "n"])

    return texts.select(F.col(text).alias("text")).where("text is not null").mapInPandas(count, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most).select("word")


def encode(docs: DataFrame, pieces: Pieces, text: str = "text", out: str = "ids", most: int = DICTIONARY_WORDS) -> DataFrame:
    """``docs`` with the piece ids of every text (``array<int>``), without begin or end ids.

    Characters that the vocabulary lacks become the ids of their UTF-8 bytes. Null
    and empty texts have no ids.
    """
    known = [tuple(r) for r in segmented(frequent_words(docs, text, most), pieces).collect()]
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def ids_of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def as_ids(parts: list[str]) -> bytes:
            ids = array("i")
            for part in parts:
                if (found := pieces.ids.get(part)) is None:
                    ids.extend([pieces.bytes[b] for b in part.encode()])
                else:
                    ids.append(found)
            return ids.tobytes()

        class Encoded(dict):
            def __missing__(self, word: str) -> bytes:
                ids = as_ids(split_word(word, pieces))
                if len(self) < 200_000:
                    self[word] = ids
                return ids

        encoded = Encoded((w, as_ids([w[a:b] for a, b in zip([0, *ends], ends)])) for w, ends in shared.value)
        for batch in texts:
            yield pd.Series([np.frombuffer(b"".join(map(encoded.__getitem__, words_of(t or ""))), np.int32) for t in batch])

    return docs.withColumn(out, F.pandas_udf(ids_of, "array<int>")(F.col(text)))


def decode(ids: Column, pieces: Pieces) -> Column:
    """The texts that ``encode`` made the ids from; ids that are no piece of text are skipped."""
    def texts_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        octets = {i: p.replace(SPACE, " ").encode() for p, i in pieces.ids.items()} | {i: bytes([b]) for b, i in enumerate(pieces.bytes)}
        for batch in batches:
            yield pd.Series([None if x is None else b"".join(octets.get(i, b"") for i in x.tolist()).decode(errors="replace")[1:]
                             for x in batch])

    return F.pandas_udf(texts_of, "string")(ids)
