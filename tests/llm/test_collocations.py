"""Phrase mining against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from wayfare.llm import collocations as C


def counted(rows, longest):
    counts = defaultdict(Counter)
    for text, lang in rows:
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", low):
            words = re.findall("[^ \t]+", piece)
            for k in range(1, longest + 1):
                counts["und" if lang is None else lang].update(zip(*(words[i:] for i in range(k))))
    return counts


def expected(rows, longest, least, covered, most):
    """(lang, rank, phrase, a, l, r, n, score) of the strongest phrases, found by counting everything."""
    out = []
    for lang, f in counted(rows, longest).items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        long = {p: n for p, n in f.items() if len(p) > 1 and n >= least}

        def inside(p, q):
            return len(p) < len(q) and any(q[i:i + len(p)] == p for i in range(len(q)))
        found = []
        for p, a in long.items():
            if any(inside(p, q) and 100 * n >= covered * a for q, n in long.items()):
                continue
            score, k = min((10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), a, f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), a, l, r, total, -score) for rank, (score, _, p, a, l, r) in enumerate(sorted(found)[:most], 1)]
    return sorted(out)


def made_up(seed, n=300):
    rnd = random.Random(seed)
    words = ["New", "york", "city", "the", "Rail", "pass", "café", "É", "a\xa0b", "漢字", "x", "\x1c", "of", "(the", "en", "de"]
    def text():
        out = ""
        for _ in range(rnd.randint(0, 30)):
            out += rnd.choice(["new york city", "new york", "rail  pass", *words]) + rnd.choice([" ", " ", " ", "\t", ", ", ".\n", "\r", "\x0b"])
        return out
    rows = [(text(), rnd.choice(["en", "en", "de", None])) for _ in range(n)]
    return [*rows, *rows[:5] * 20, (None, "en"), ("", "fr"), (" . ", None), ("New York " * 5000, "en"), ("x", "")]


@pytest.mark.parametrize("longest,most,places", [(3, 2000, C.PLACES), (3, 7, 15), (4, 2000, 15), (2, 5, 15)])
def test_phrases_equal_plain_counting(spark, monkeypatch, longest, most, places):
    monkeypatch.setattr(C, "phrase_counts", lambda docs, longest, least, f=C.phrase_counts: f(docs, longest, least, places=places))
    rows = made_up(longest + most)
    docs = spark.createDataFrame([(t, g, 1, 2) for t, g in rows], "text string, lang string, n int, phrase int").repartition(5)
    got = C.collocations(docs, longest=longest, least=10, covered=50, most=most).collect()
    assert sorted(tuple(r) for r in got) == expected(rows, longest, 10, 50, most)


def test_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()


def test_windows_lose_no_phrase():
    texts = [b"a b c. d e", b"", b"f  g\th", b"i " * 40]
    whole = [w for w, _ in C.windows(texts, 3)][0].tolist()
    for size in (1, 2, 7, 30):
        starts = [(tuple(w[i:i + 3])) for w, n in C.windows(texts, 3, size) for i in range(n)]
        assert starts == [tuple(whole[i:i + 3]) for i in range(len(whole))]


def test_rows_are_grouped_exactly_at_any_width():
    rnd = np.random.default_rng(5)
    for top in (3, 1 << 40):
        columns = [rnd.choice([1, 2, top], 500) for _ in range(3)]
        found, n = C._grouped(columns)
        assert dict(zip(zip(*found), n)) == Counter(zip(*columns))
