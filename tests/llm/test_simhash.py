"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F
from texts import documents
from wayfare.llm.simhash import BITS, covering_masks, fingerprint_of, near_duplicates, near_links, stars_within


def test_fingerprint_counts_every_shingle():
    text = "A b\tC d  b c d"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(BITS) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint_of(text, 3) == want
    assert fingerprint_of(None, 3) == fingerprint_of(" ", 3) == 0


def test_spark_hashes_words_alike(spark):
    assert spark.sql("select xxhash64('a b c')").first()[0] % 2 ** 64 == xxhash.xxh64_intdigest("a b c", 42)


def test_every_near_pair_collides_in_a_table():
    rnd, masks = random.Random(3), covering_masks(3)
    for _ in range(2000):
        differing = sum(1 << b for b in rnd.sample(range(BITS), 3))
        assert any(differing & m == 0 for m in masks)


def _smallest_reachable(prints, distance=3):
    at = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and at[b] < at[a]:
                    at[a], changed = at[b], True
    return at


def test_groups_match_all_pairs(spark, docs):
    prints = {i: fingerprint_of(t, 3) for i, t in documents()}
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component) for r in near_duplicates(docs).collect()}
    want = _smallest_reachable(prints)
    assert got == {i: (prints[i], want[i]) for i in prints}


def test_chains_and_full_buckets(spark, monkeypatch):
    from wayfare.llm import simhash
    from wayfare.llm.components import connected_components
    monkeypatch.setattr(simhash, "BLOCK", 7)
    rnd = random.Random(5)
    prints, x = {0: 0}, 0
    for i in range(1, 60):  # each is near the one before only
        x ^= 1 << rnd.randrange(BITS) | 1 << rnd.randrange(BITS)
        prints[i] = x
    firsts = {}
    for k, v in prints.items():
        firsts.setdefault(v, k)
    nodes = spark.createDataFrame([(k, v - 2 ** 64 if v >> 63 else v) for v, k in firsts.items()], "node long, fingerprint long")
    found = {r.node: r.component for r in connected_components(near_links(nodes, 3)).collect()}
    want = _smallest_reachable({k: v for v, k in firsts.items()})
    assert {k: found.get(k, k) for k in want} == want


def test_star_links_stay_few():
    prints = np.zeros(300, np.uint64)
    a, b = stars_within(np.zeros(300), prints, 3)
    assert len(a) == 299 and set(b) == {0}


def test_empty_table_and_missing_keys(spark, docs):
    assert near_duplicates(docs.where("false")).count() == 0
    assert near_duplicates(docs.withColumn("doc_id", F.lit(None).cast("long"))).count() == 0


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    from corpus_pipeline import drop_near_duplicates
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    rows = [(1, a), (1, a), (1, b), (2, a), (3, b), (4, c), (4, c), (5, c), (None, a), (None, "d"), (6, None), (7, None)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, a), (1, b), (4, c), (None, a), (None, "d"), (6, None)]))
