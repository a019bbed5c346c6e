"""Phrases whose words stand together more often than chance, by dynamic itemset counting.

The corpus is scanned in shards, round and round. Words are counted from the first
shard on. A longer phrase is counted as soon as both phrases it overlaps with, each one
word shorter, have reached the threshold, and for exactly one round, so its count is whole
though it began anywhere. Thus all lengths are counted side by side, and phrases
with a rare part never are.

Which phrases have reached the threshold is told to all tasks in a table of fixed size:
for the hash of a phrase, the scan from which its extensions count. Where two phrases share
a place, some extensions are counted in vain, also for a whole round; they fall to
the threshold in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.sources.store import new_folder

SHARDS = 2
#: Places in the table of frequent phrases of one length, as a power of two; each takes a byte.
PLACES = 24
#: The part of joined texts that is split into words at once, in bytes.
WINDOW = 1 << 22
#: Phrases end at these marks, and words at spaces and tabs.
MARKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + MARKS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(MARKS))
#: Drops the files of a finished shuffle at once, so that those of all scans never lie side by side.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def windows(texts: list[bytes], longest: int, size: int = WINDOW) -> Iterator[tuple[np.ndarray, int]]:
    """The words of all texts, in bounded parts; ``\\n`` stands between pieces.

    With each part comes the number of words at which phrases may start. Behind those
    stand the words that the last phrases still need.
    """
    data = b"\n".join(texts).translate(PLAIN).replace(b"\n", b" \n ")
    start = 0
    while start < len(data):
        end = data.find(b" ", start + size)
        end = len(data) if end < 0 else end
        words = [w for w in data[start:end].split(b" ") if w]
        n, at = len(words), end
        while len(words) < n + longest - 1 and at < len(data):
            after = data.find(b" ", at + 1)
            after = len(data) if after < 0 else after
            if word := data[at + 1:after]:
                words.append(word)
            at = after
        if n:
            yield np.array(words, object), n
        start = end + 1


def _grouped(columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of columns of small positive numbers, and how often each occurs."""
    bits = [int(c.max()).bit_length() for c in columns]
    if sum(bits) > 63:
        rows, n = np.unique(np.stack(columns, axis=1), axis=0, return_counts=True)
        return list(rows.T), n
    key = np.zeros(len(columns[0]), np.int64)
    for c, b in zip(columns, bits):
        key = key << b | c
    key, n = np.unique(key, return_counts=True)
    found = []
    for b in reversed(bits):
        found.append(key & ((1 << b) - 1))
        key = key >> b
    return found[::-1], n


def count_window(words: np.ndarray, starts: int, scan: int, shards: int, ready: list[np.ndarray], salt: int):
    """Counts of the phrases in ``words`` that take part in this scan.

    ``ready[k - 1]`` holds, by the hash of a phrase of ``k`` words, the scan from which its
    extensions count, plus one; 0 if they don't. ``salt`` tells groups apart. Yields, for
    each size: the hashes of the phrases' words, the words (single ones only), since, n.
    """
    codes, distinct = pd.factorize(words)
    hashed = pd.util.hash_array(distinct, categorize=False) ^ np.uint64(salt)
    hashes, since = hashed[codes], (words != b"\n").astype(np.int16)
    for size in range(1, len(ready) + 2):
        if size > 1:  # it counts from when both its parts are ready
            hashes = hashes[:-1] ^ (hashed[codes[size - 1:]] << np.uint64(size - 1))
            since = np.where(np.minimum(known[:-1], known[1:]) > 0, np.maximum(known[:-1], known[1:]), 0)
        if size <= len(ready):
            slots = (hashes >> np.uint64(65 - len(ready[0]).bit_length())).astype(np.int64)
            known = np.where(since > 0, ready[size - 1][slots], 0).astype(np.int16)
        here = np.flatnonzero((since[:starts] > 0) & (scan + 1 - since[:starts] < shards))
        if len(here):
            (*parts, begun), n = _grouped([*[codes[here + k] for k in range(size)], since[here]])
            yield [hashed[p].view(np.int64) for p in parts], distinct[parts[0]] if size == 1 else None, begun - 1, n


def phrase_counts(docs: DataFrame, longest: int = 3, least: int = 10, shards: int = SHARDS,
                  places: int = PLACES) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to ``longest`` words that occur ``least`` times in their group.

    ``docs`` has ``text`` and ``lang``. Returns (lang, size, phrase, n), and the number of
    all words (lang, words). While they are counted, phrases are known by 64-bit hashes of their words.
    """
    parts = [f"w{k}" for k in range(1, longest + 1)]
    schema = "".join(f"{w} long, " for w in parts) + "size int, lang string, word binary, since int, n long"
    key = [*parts, "size", "lang", "word"]
    spark, folder = docs.sparkSession, new_folder(docs.sparkSession, "phrases")
    docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")) \
        .withColumn("shard", F.pmod(F.xxhash64("text", "lang"), F.lit(shards)).cast("int")) \
        .where("text is not null").write.partitionBy("shard").parquet(f"{folder}/shards")
    cleanup = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    ready = [np.zeros(1 << places, np.uint8) for _ in range(longest - 1)]
    counted, scan, newest = None, 0, 0
    while scan < newest + shards:
        told = spark.sparkContext.broadcast([pa.compress(r, codec="lz4", asbytes=True) for r in ready])

        def count(batches, scan=scan, told=told):
            known = [np.frombuffer(pa.decompress(r, 1 << places, codec="lz4"), np.uint8) for r in told.value]

            def counts(lang, texts):
                # No word holds a space, so none has the hash 0, which stands for no word.
                salt = pd.util.hash_array(np.array([lang + " "], object), categorize=False)[0]
                for words, starts in windows(texts, longest):
                    for hashes, single, since, n in count_window(words, starts, scan, shards, known, salt):
                        size = len(hashes)
                        yield pd.DataFrame({**dict.fromkeys(parts, 0), **dict(zip(parts, hashes)), "size": size,
                                            "lang": lang if size == 1 else None, "word": single, "since": since, "n": n})

            held: dict[str, list[bytes]] = {}
            for batch in batches:
                for lang, texts in batch.groupby("lang").text:
                    held.setdefault(lang, []).extend(texts)
                if sum(len(t) for texts in held.values() for t in texts) >= WINDOW:
                    for lang, texts in held.items():
                        yield from counts(lang, texts)
                    held = {}
            for lang, texts in held.items():
                yield from counts(lang, texts)

        shard = _shard(spark, f"{folder}/shards", scan % shards)
        rows = shard.mapInPandas(count, schema)
        if counted is not None:
            rows = rows.unionByName(counted.where(F.col("since") + shards > scan))
        rows.groupBy(*key).agg(F.first("since").alias("since"), F.sum("n").alias("n")).write.parquet(f"{folder}/counts/scan={scan}")
        told.destroy()
        counted = spark.read.parquet(f"{folder}/counts/scan={scan}")
        scan += 1
        slot = reduce(Column.bitwiseXOR, [F.shiftleft(w, k) for k, w in enumerate(parts)])
        frequent = counted.where((F.col("n") >= least) & (F.col("size") < longest))
        newest = max(newest, _mark_ready(frequent.select("size", F.shiftrightunsigned(slot, 64 - places).alias("slot")), ready, scan))
    spark.conf.set(CLEANUP, cleanup)
    whole = spark.read.parquet(f"{folder}/counts").where(F.col("since") + shards - 1 == F.col("scan"))
    words = whole.where("size = 1").select("w1", "lang", F.col("word").cast("string").alias("word"), "n")
    named = whole.where(F.col("n") >= least).select(*parts, "size", "n")
    for w in parts:
        one = words.where(F.col("n") >= least).select(F.col("w1").alias(w), F.col("word").alias(f"{w}_word"), *["lang"] * (w == "w1"))
        named = named.join(one, w, "left")
    return (named.select("lang", "size", F.concat_ws(" ", *[f"{w}_word" for w in parts]).alias("phrase"), "n"),
            words.groupBy("lang").agg(F.sum("n").alias("words")))


def _shard(spark, path: str, shard: int) -> DataFrame:
    schema = "lang string, text binary, shard int"
    return spark.read.schema(schema).parquet(path).where(F.col("shard") == shard).drop("shard")


def _mark_ready(frequent: DataFrame, ready: list[np.ndarray], scan: int) -> int:
    """Let the extensions of ``frequent`` phrases count from ``scan`` on; 0 if there are no new ones.

    The places come as bitmaps, so what reaches the driver is never larger than the tables.
    """
    slot = F.col("slot") + 1
    bits = frequent.groupBy("size", F.bitmap_bucket_number(slot).alias("bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    new = 0
    for size, bucket, bitmap in bits.toLocalIterator():
        at = (bucket - 1) * 8 * len(bitmap)
        part = ready[size - 1][at:at + 8 * len(bitmap)]
        fresh = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")[:len(part)].astype(bool) & (part == 0)
        if fresh.any():
            part[fresh], new = scan + 1, scan
    return new


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language, strongest first.

    ``docs`` has ``text`` and ``lang``; null texts have no words, and a null language is
    ``und``. Repeated rows count each time. A phrase of ``a`` occurrences is cut in two where
    its parts, of ``l`` and ``r`` occurrences, least need each other: ``score`` is
    a * a / (l * r) in millionths. A phrase is left out if ``covered`` percent of its
    occurrences stand inside one longer phrase. ``n`` is the number of all words.
    """
    phrases, totals = phrase_counts(docs.select("text", "lang"), longest, least)
    long = phrases.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))

    # What the longest phrases around a phrase cover shows in those one word longer.
    parts = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    around = long.where("size > 2").select("lang", F.explode(parts).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    kept = long.join(around, ["lang", "phrase"], "left").where(F.expr(f"inside is null or 100 * inside < {covered} * a"))

    cuts = kept.select("lang", "phrase", "a", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("cut")) \
        .withColumns({"head": F.expr("substring_index(phrase, ' ', cut)"), "tail": F.expr("substring_index(phrase, ' ', cut - size)")})
    head, tail = (phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(n)) for part, n in (("head", "l"), ("tail", "r")))
    exact = "cast(a as decimal(15)) * a * 1000000 div (cast(l as decimal(18)) * r)"
    scored = cuts.join(head, ["lang", "head"]).join(tail, ["lang", "tail"]).withColumn("score", F.expr(exact)) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The first of each part hold the first of all, so no task sorts a whole language.
    part = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order))
    first = scored.withColumn("rank", part).where(F.col("rank") <= most) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
    return first.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
