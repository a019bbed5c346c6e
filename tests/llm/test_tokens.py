"""Token counts, token files and pieces against the tokenizers' own libraries."""

import os
import random
from types import SimpleNamespace

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from texts import documents
from tokenizers import Tokenizer
from wayfare.llm import pieces as P
from wayfare.llm import token_files
from wayfare.llm.token_counts import counter, token_count
from wayfare.llm.token_files import KeyIndex, fetch_documents, key_hashes, read_token_files, storage, write_token_files
from wayfare.llm.tokenizer import read_spec

ODD = "aAbBİΣςßé́ﬁ漢🎉 \n\t\x1c\x85\xa0'sdt.,;12³<|_-"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_library(name):
    spec, rnd = read_spec(name), random.Random(6)
    count, library = counter(spec), Tokenizer.from_str(spec)
    for i in range(3000):
        text = "".join(rnd.choice(ODD) for _ in range(rnd.randint(0, 25)))
        text = text[:4] + "<|endoftext|>" + text[4:] if i % 5 == 0 else text
        assert count(text) == len(library.encode(text, add_special_tokens=False).ids), text
    for text in (a + b + c for a in map(chr, range(1, 256)) for b in ("", "a", "É") for c in ".$Aé\u0301"):
        assert count(text) == len(library.encode(text, add_special_tokens=False).ids), text
    assert count("ab" * 20_000) == len(library.encode("ab" * 20_000, add_special_tokens=False).ids)


def test_count_column(spark, docs):
    spec = read_spec("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    got = dict(docs.select("doc_id", token_count(F.col("text"), spec)).collect())
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in documents()}


@pytest.mark.parametrize("shard_tokens", [1 << 20, 50])
def test_token_files_round_trip(spark, docs, scratch, shard_tokens):
    spec = read_spec("word_bpe_49k.json")
    library, start = Tokenizer.from_str(spec), 0
    latin = [(1000, "ÀÉÎõü straße µ ªº Éa. ñ! x\xa0y. ½. a²? ÿ, İst ŸŒ e\u0301té \x85a")]
    docs = docs.union(spark.createDataFrame([(*latin[0], *[None] * (len(docs.columns) - 2))], docs.schema))
    rows = docs.union(docs.where("doc_id = 101")).union(docs.limit(1).withColumn("doc_id", F.lit(None)))
    manifest = write_token_files(rows, scratch + "/files", spec, end_id=1, shard_tokens=shard_tokens)
    got = sorted(read_token_files(manifest, scratch + "/files").collect(), key=lambda r: r.start)
    texts = sorted([*documents(), *latin, *(x for x in documents() if x[0] == 101)], key=lambda x: x[0])
    assert [r.key for r in got] == [k for k, _ in texts]
    for row, (_, text) in zip(got, texts):
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)
    # By key: a repeated one, single ones, and some that no document has.
    wanted = spark.createDataFrame([(101,), (101,), (1000,), (-5,), (10 ** 9,), (None,), (texts[0][0],)], "doc_id long")
    fetched = fetch_documents(manifest, scratch + "/files", wanted).collect()
    assert sorted((r.key, r.n_tokens, bytes(r.ids)) for r in fetched) == sorted(
        (r.key, r.n_tokens, bytes(r.ids)) for r in got if r.key in (101, 1000, texts[0][0]))


def test_storage_knows_the_names_of_s3(monkeypatch):
    asked = []
    monkeypatch.setattr(token_files.pyarrow.fs, "FileSystem", SimpleNamespace(from_uri=asked.append))
    for folder in ("s3a://bucket/x", "s3://bucket/x", "/data/s3a:x", "file:/data/x"):
        storage(folder)
    assert asked == ["s3://bucket/x", "s3://bucket/x", "/data/s3a:x", "file:/data/x"]


def test_key_index_is_minimal_and_refuses_strangers():
    for n in (0, 1, 2, 3, 1000):
        hashes = key_hashes(np.arange(n) * 7 - 50, np.zeros(n, int))
        index = KeyIndex.build(hashes, np.arange(1, n + 1))
        assert len(index.entries) == n and index.find(hashes).tolist() == list(range(n))
        assert (index.find(key_hashes(np.arange(10 ** 6, 10 ** 6 + 1000), np.zeros(1000, int))) == -1).all()


def test_pieces_equal_the_library_and_decode(spark, docs):
    table = P.Pieces.read("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rnd = random.Random(8)
    extra = spark.createDataFrame([(i, "".join(rnd.choice(ODD + "    ▁") for _ in range(60)), "") for i in range(300)], docs.schema)
    for r in P.encode(docs.union(extra), table, most=200).withColumn("back", P.decode(F.col("ids"), table)).collect():
        assert r.ids == library.encode(r.text or "")
        assert r.back == (r.text or "").replace("▁", " ")
    assert P.encode(docs.where("false"), table).isEmpty()


def test_viterbi_finds_the_best_path(spark):
    # A made-up unigram vocabulary; its words are tried against every way to cut them.
    scores = {"a": -3.1, "b": -2.9, "ab": -4.2, "ba": -5.5, "aba": -6.3, "bab": -7.7}
    table = P.Pieces({p: i for i, p in enumerate(scores)}, scores, [0] * 256, joins=False)
    words = ["".join("abx"[int(c)] for c in np.base_repr(i, 3)) for i in range(1, 300)]

    def best(word):
        if not word:
            return 0.0
        return max(scores.get(word[:n], -17.7) + best(word[n:]) for n in range(1, min(3, len(word)) + 1) if n == 1 or word[:n] in scores)

    for word, ends in P.segmented(spark.createDataFrame([(w,) for w in words], "word string"), table).collect():
        parts = [word[a:b] for a, b in zip([0, *ends], ends)]
        for found in (parts, P.split_word(word, table)):
            assert "".join(found) == word and sum(scores.get(p, -17.7) for p in found) == pytest.approx(best(word))
