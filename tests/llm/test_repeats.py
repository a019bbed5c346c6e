"""Removal of repeated passages against a scan of every window."""

import random

from texts import documents
from wayfare.llm.repeats import SuffixAutomaton, without_repeats


def _expected(rows, least):
    seen, out = {}, {}
    for key, text in sorted(rows):
        words = (text or "").split()
        for i in range(len(words) - least + 1):
            seen.setdefault(tuple(words[i:i + least]), key)
    for key, text in rows:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - least + 1):
            if seen[tuple(words[i:i + least])] < key:
                gone |= set(range(i, i + least))
        out[key] = ([w for i, w in enumerate(words) if i not in gone], len(words), len(gone))
    return out


def test_matches_a_scan_of_all_windows(spark, docs):
    for least in (13, 4):
        got = {r.doc_id: ((r.kept or "").split(), r.n_words, r.n_removed) for r in without_repeats(docs, least).collect()}
        assert got == _expected(documents(), least)


def test_near_copies_cut_and_edited_at_different_words(spark):
    rnd, rows = random.Random(4), []
    for group in range(60):
        words = [f"w{group}x{i}" for i in range(21)]
        rows += [words[:13], words[8:], words, words[4:17]]  # the third joins what the first two have
        for _ in range(3):
            rows.append([w + "!" * (rnd.random() < 0.05) for w in words])
    rows = [(i, " ".join(words)) for i, words in enumerate(rows)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.kept.split(), r.n_words, r.n_removed) for r in got} == _expected(rows, 13)


def test_automaton_finds_maximal_spans():
    rnd = random.Random(2)
    for _ in range(200):
        known = [[rnd.choice([b"a", b"b"]) for _ in range(rnd.randint(1, 12))] for _ in range(3)]
        words = [rnd.choice([b"a", b"b", b"c"]) for _ in range(15)]
        automaton = SuffixAutomaton()
        for text in known:
            automaton.add(text)
        runs = {tuple(t[i:i + 3]) for t in known for i in range(len(t) - 2)}
        want = {j for i in range(13) if tuple(words[i:i + 3]) in runs for j in range(i, i + 3)}
        assert {j for s, e in automaton.spans(words, 3) for j in range(s, e)} == want


def test_unrepeated_text_keeps_its_white_space_and_columns_are_replaced(spark, docs):
    out = without_repeats(docs)
    assert out.columns == ["doc_id", "text", "kept", "n_words", "n_removed"]
    assert out.where("n_removed = 0 and not (text <=> kept)").isEmpty()
    assert without_repeats(docs.where("false")).isEmpty()
