"""Encoding by prefixes, and decoding, against the tokenizers' own library."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from texts import documents
from tokenizers import Tokenizer
from wayfare.llm import prefix_encoding as P
from wayfare.llm.tokenizer import read_spec

PARTS = [*"aabbBİΣςßé́ﬁ漢🎉 \n\t\x1c\x85\xa0'sd.,12³<|_-", "the", "ing", "ation", "aaa", "====", "....", "<|endoftext|>", "don't"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_texts_equal_the_library(name):
    spec, rnd = read_spec(name), random.Random(13)
    ids_of, text_of, library = P.text_encoder(spec), P.decoder(spec), Tokenizer.from_str(spec)
    texts = ["".join(rnd.choices(PARTS, k=rnd.randint(0, 25))) for _ in range(3000)]
    texts += ["".join(rnd.choices("aabinrst", k=rnd.randint(1, 40))) for _ in range(3000)]
    for text in [*texts, "ab" * 20_000, "a" * 5_000]:
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids_of(text), "<i4").tolist() == want, text
        assert text_of(want) == library.decode(want, skip_special_tokens=False), text


def test_merges_that_others_forestall_are_never_used():
    # A made-up vocabulary in which "bc" comes before "ab", so that "ab" + "c" never meets.
    tokens = ["a", "b", "c", "bc", "ab", "abc", "aa", "aab"]
    merges = [["b", "c"], ["a", "b"], ["ab", "c"], ["a", "a"], ["aa", "b"]]
    encoder = P.PrefixEncoder({"type": "BPE", "vocab": {t: i for i, t in enumerate(tokens)}, "merges": merges})

    def merged(word):
        word = list(word)
        for left, right in merges:
            i = 0
            while i < len(word) - 1:
                if word[i:i + 2] == [left, right]:
                    word[i:i + 2] = [left + right]
                i += 1
        return word

    for i in range(1, 2000):
        word = "".join("abc"[int(d)] for d in np.base_repr(i, 3))
        assert [tokens[t] for t in encoder.encode(word)] == merged(word), word
    with pytest.raises(ValueError):
        encoder.encode("ax")


def test_columns(spark, docs):
    spec = read_spec("word_bpe_49k.json")
    library = Tokenizer.from_str(spec)
    rows = docs.select("doc_id", "text", P.encoded(F.col("text"), spec).alias("ids"))
    rows = rows.withColumn("back", P.decoded(F.col("ids"), spec)).collect()
    assert len(rows) == len(documents())
    for r in rows:
        assert r.ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.back == library.decode(r.ids, skip_special_tokens=False)
    none = spark.createDataFrame([(None,)], "ids array<int>")
    assert none.select(P.decoded(F.col("ids"), spec)).first()[0] is None
    assert docs.where("false").select(P.encoded(F.col("text"), spec)).isEmpty()
