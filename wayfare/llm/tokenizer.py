"""Reading a tokenizer file, and cutting texts where no token can cross.

A tokenizer that drops white space never joins what stands on both sides of a
space, so a text may be cut there and each distinct chunk handled once. Other
tokenizers get whole texts.
"""

from __future__ import annotations

import os
import re
from string import punctuation

from tokenizers import Tokenizer


def read_spec(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def words_of(tokenizer: Tokenizer, text: str) -> list[str]:
    """The units that merging never crosses, in the tokenizer's own byte alphabet."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text] if text else []
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def chunker(tokenizer: Tokenizer):
    """A function from a text to chunks whose tokens, in order, are the text's tokens."""
    apart = words_of(tokenizer, "a b\nc") == [x for c in "abc" for x in words_of(tokenizer, c)]
    specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    if apart and not any(" " in s or "\n" in s for s in specials):
        return lambda text: text.replace("\n", " ").split(" ")
    return lambda text: [text]


#: The small letters up to ÿ. None of them combines with a neighbour when texts are normalised.
LETTERS = [c for c in map(chr, range(256)) if c.isalpha() and c == c.lower()]


def simplifier(tokenizer: Tokenizer):
    """A function from a chunk to simpler ones with the same tokens in the same order, or to itself.

    Variants of a word in Latin letters share one form: the word in lower case, if the
    tokenizer ignores case, and what punctuation follows it, if that is always apart.
    """
    alike = words_of(tokenizer, "AbÉ") == words_of(tokenizer, "abé")
    apart = words_of(tokenizer, "a1" + punctuation) == words_of(tokenizer, "a1") + words_of(tokenizer, punctuation)

    marks = {t.content[:1] for t in tokenizer.get_added_tokens_decoder().values()}
    latin = re.compile(r"[\x00-\xff]*").fullmatch

    def parts(chunk: str) -> list[str]:
        if not latin(chunk) or not marks.isdisjoint(chunk):  # it may hold a special token
            return [chunk]
        plain = chunk.lower() if alike else chunk
        word = plain.rstrip(punctuation)
        return [word, plain[len(word):]] if apart and word != plain and word[-1:].isalnum() else [plain]

    return parts


def speller(tokenizer: Tokenizer):
    """A function from a chunk of ``LETTERS`` to the one word it is in the tokenizer's byte alphabet.

    It returns None for other chunks, and for all if the tokenizer treats letters in
    another way: those take the tokenizer's own rules, which are slower.
    """
    spelling = {ord(c): "".join(words_of(tokenizer, c)) for c in LETTERS}
    special = {t.content[:1] for t in tokenizer.get_added_tokens_decoder().values()}
    if words_of(tokenizer, "".join(LETTERS)) != ["".join(spelling.values())] or not special.isdisjoint(LETTERS):
        return lambda chunk: None
    letters = re.compile(f"[{''.join(LETTERS)}]+").fullmatch
    return lambda chunk: chunk.translate(spelling) if letters(chunk) else None
