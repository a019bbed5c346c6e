"""Near-duplicate documents by SimHash fingerprints, with no near pair missed.

Fingerprints within ``distance`` bits of each other are found by covering
locality-sensitive hashing. Every bit position is given a non-zero vector of
``distance + 1`` bits. Each such vector ``v`` also defines a hash table, whose key
is the fingerprint masked to the positions with an odd inner product with ``v``.
Any ``distance`` position vectors leave some ``v`` orthogonal to them all, and in
its table no differing bit is part of the key: the pair collides there for sure.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.columns import unused_names
from wayfare.llm.components import connected_components
from wayfare.sources.store import new_folder

BITS = 64
#: Fingerprints compared in one task; fuller buckets are dealt out as pairs of blocks.
BLOCK = 20_000
LINKS = "a long, b long"


def fingerprint_of(text: str | None, width: int) -> int:
    """Bits set in over half of the hashes of the text's ``width``-word shingles, unsigned."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) > width else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8")
    bits_of_byte = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    seen = np.zeros(2048, np.int64)
    for i in range(0, len(hashes), 1 << 20):
        octets = hashes[i:i + (1 << 20)].view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        seen += np.bincount(octets.ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ bits_of_byte).ravel()
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def fingerprint(text: Column, width: int = 3) -> Column:
    """The SimHash of ``text`` as a long holding its 64 bits; null and empty texts give 0.

    A-Z are lower-cased and words are parted by ASCII white space.
    """
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, width) for t in texts], dtype="uint64").astype("int64")

    return F.pandas_udf(of, "long")(text)


def covering_masks(distance: int) -> list[int]:
    """The masks of the tables, as signed longs."""
    vectors = range(1, 1 << (distance + 1))
    of_bit = [1 + i % len(vectors) for i in range(BITS)]
    masks = (sum(1 << i for i, at in enumerate(of_bit) if (at & v).bit_count() % 2) for v in vectors)
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _unite(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the trees of every linked pair; ``root`` then names each one's first member."""
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        np.minimum.at(root, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(root, up := root[root]):
            root = up


def stars_within(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``distance`` bits inside each run of equal ``group``.

    Every member is linked to the first of its part only, so a run of n members
    gives fewer than n links, however many pairs are near.
    """
    root, left, right, waiting = np.arange(len(prints)), [], [], 0
    rows, step = np.arange(len(prints)), 1
    while len(rows := rows[rows + step < len(prints)]):
        rows = rows[group[rows] == group[rows + step]]
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
        left.append(near)
        right.append(near + step)
        waiting, step = waiting + len(near), step + 1
        if waiting > 1 << 20:
            root, left, right, waiting = _unite(root, np.concatenate(left), np.concatenate(right)), [], [], 0
    if left:
        root = _unite(root, np.concatenate(left), np.concatenate(right))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return linked, root[linked]


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes whose fingerprints are within ``distance`` bits.

    ``nodes`` has distinct ``fingerprint`` values and the integer ``node`` of each.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            place = rows[["slot", "key", "one", "other"]].to_numpy()
            fresh = np.concatenate([[True], (place[1:] != place[:-1]).any(axis=1)])
            last = int(np.flatnonzero(fresh)[-1])  # this group may go on in the next batch
            yield links(rows[:last], fresh[:last])
            rest = rows[last:].reset_index(drop=True)
        if rest is not None:
            yield links(rest, np.arange(len(rest)) == 0)

    def links(rows: pd.DataFrame, fresh: np.ndarray) -> pd.DataFrame:
        a, b = stars_within(np.cumsum(fresh), rows["fingerprint"].to_numpy().view(np.uint64), distance)
        node = rows["node"].to_numpy()
        return pd.DataFrame({"a": node[a], "b": node[b]})

    tables = F.array(*(F.struct(F.lit(i).cast("long").alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("key"))
                       for i, mask in enumerate(covering_masks(distance))))
    keyed = nodes.select("node", "fingerprint", F.inline(tables))
    full = keyed.groupBy("slot", "key").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    return keyed.join(full, ["slot", "key"], "left") \
        .select("slot", "key", "node", "fingerprint", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("with")) \
        .select("slot", "key", "node", "fingerprint", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other")) \
        .repartition("slot", "key", "one", "other").sortWithinPartitions("slot", "key", "one", "other") \
        .mapInPandas(compare, LINKS)


def _grouped(docs: DataFrame, width: int, distance: int, key: str, text: str) -> DataFrame:
    """``key``, ``fingerprint`` and ``copy`` (a hash of the text) of every row with a key, and the ``group`` of its near-duplicates."""
    spark = docs.sparkSession
    at = new_folder(spark, "fingerprints")
    docs.where(F.col(key).isNotNull()) \
        .select(F.col(key).cast("long").alias("key"), fingerprint(F.col(text), width).alias("fingerprint"), F.xxhash64(text).alias("copy")) \
        .write.parquet(at)
    prints = spark.read.parquet(at)
    # Fingerprints stand for themselves, as different texts can have one key.
    nodes = prints.select("fingerprint", F.col("fingerprint").alias("node")).distinct()
    linked = connected_components(near_links(nodes, distance)).withColumnRenamed("node", "fingerprint")
    return prints.join(linked, "fingerprint", "left").select("key", "fingerprint", "copy", F.coalesce("component", "fingerprint").alias("group"))


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The fingerprint of every document and the smallest key that it is linked to, directly or not.

    Returns ``key``, ``fingerprint`` (long) and ``component``. Documents with equal
    fingerprints are taken as one before anything is compared. Texts without words
    share fingerprint 0 and are linked like any others; rows without a key are left
    out, and rows with equal keys are returned each.
    """
    grouped = _grouped(docs, width, distance, key, text)
    first = grouped.groupBy("group").agg(F.min("key").alias("component"))
    return grouped.join(first, "group").select(F.col("key").alias(key), "fingerprint", "component")


def without_near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest key.

    Rows with equal keys are told apart by their texts. Rows without a key are
    compared with nothing and all stay.
    """
    at = new_folder(docs.sparkSession, "firsts")
    own, copy, rows = unused_names(docs, "key", "copy", "rows")
    _grouped(docs, width, distance, key, text).groupBy("group", "key", "copy").agg(F.count("*").alias("rows")) \
        .groupBy("group").agg(F.min(F.struct("key", "copy", "rows")).alias("first")) \
        .select(F.col("first.key").alias(own), F.col("first.copy").alias(copy), F.col("first.rows").alias(rows)).write.parquet(at)
    first = docs.sparkSession.read.parquet(at)

    def chosen(which: Column) -> DataFrame:
        return docs.join(first.where(which), (F.col(key).cast("long") == F.col(own)) & (F.xxhash64(text) == F.col(copy)))

    # Only rows that are equal in key and text have to be brought together.
    return chosen(F.col(rows) == 1).select(*docs.columns).union(chosen(F.col(rows) > 1).dropDuplicates([own, copy]).select(*docs.columns)) \
        .union(docs.where(F.col(key).isNull()))
