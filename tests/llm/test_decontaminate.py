"""Benchmark passages against a search for every run at every place."""

import random

from texts import documents
from wayfare.llm.decontaminate import with_contamination, words_of


def test_matches_plain_search(spark, docs, monkeypatch):
    from wayfare.llm import decontaminate
    rows = dict(documents())
    long = next(t for t in rows.values() if t and len(t) > 5000).split()
    items = [("7", " ".join(long[40:60]).upper()), ("x", " ".join(long[50:64])), ("x", "one"), (None, " ".join(long[:5])),
             ("no", None), ("empty", " "), ("clean", "no such words here at all")]
    runs = {}
    for item, text in items:
        words = words_of(text)
        n = min(13, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            runs.setdefault(tuple(words[i:i + n]), set()).add(item or "")
    table = spark.createDataFrame(items, "item_id string, text string")
    for size in (decontaminate.PASS_BYTES, 100):  # in one pass and in several
        monkeypatch.setattr(decontaminate, "PASS_BYTES", size)
        for r in with_contamination(docs, table).collect():
            words, hit, found = words_of(rows[r.doc_id]), set(), set()
            for n in {len(run) for run in runs}:
                for i in range(len(words) - n + 1):
                    if of := runs.get(tuple(words[i:i + n])):
                        hit |= set(range(i, i + n))
                        found |= of
            assert (r.found.n_words, r.found.n_hit, r.found["items"]) == (len(words), len(hit), sorted(found))
            assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_overlapping_runs_of_few_words():
    from wayfare.llm.decontaminate import searches
    rnd = random.Random(4)
    for _ in range(300):
        items = [(str(i), " ".join(rnd.choice("ab") for _ in range(rnd.randint(1, 6)))) for i in range(3)]
        words = [rnd.choice([b"a", b"b", b"c"]) for _ in range(20)]
        got = {(end - s.length, end) for s in searches(items, 3) for end, _ in s.ends(words)}
        runs = {tuple(w[i:i + n]) for _, t in items for w in [words_of(t)] for n in [min(3, len(w))] for i in range(len(w) - n + 1)}
        assert got == {(i, i + n) for n in (1, 2, 3) for i in range(21 - n) if tuple(words[i:i + n]) in runs}


def test_without_items_or_documents(spark, docs):
    none = spark.createDataFrame([], "item_id string, text string")
    assert with_contamination(docs, none).where("contaminated or found.n_hit > 0").isEmpty()
    assert with_contamination(docs.where("false"), none).isEmpty()
