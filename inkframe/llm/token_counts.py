"""Count the tokens of every text with a public tokenizer's vocabulary file.

The tokenizer runs inside Arrow functions that return lengths only. A task encodes its
texts in batches of about equal bytes; a long text is cut at safe boundaries first, so
that no single call grows with the longest document. Each batch is then cut at all safe
boundaries, mostly into single words, and a word that came before isn't encoded again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_CHARS = 1 << 20
PIECE_CHARS = 1 << 16
#: Words whose number of tokens a worker remembers, and the characters of the longest of them.
WORDS_HELD = 1 << 18
WORD_CHARS = 64

#: What a cut stands between: a letter, digit or common mark, and a Latin or Cyrillic letter.
BEFORE, AFTER = r"[\w.,;:!?)\"'-]", "[A-Za-zÀ-ÖØ-öø-ʯЀ-ҁҊ-ԯ]"
#: One space before a letter and after no other space. A byte-level vocabulary's pre-tokenizer always begins a new piece at such a
#: space, so both sides have the same tokens apart as together. No special token's text holds a space.
SAFE = re.compile(f" (?={AFTER})(?<={BEFORE} )")


@lru_cache(maxsize=2)
def load(vocabulary: str):
    """The tokenizer of a vocabulary file's content, made once in each worker, and the words it has counted."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` cut at the first safe boundary after every ``size`` characters; whole where there is none."""
    at = 0
    while len(text) - at > size and (cut := SAFE.search(text, at + size)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def batches(texts: Iterator[str | None], size: int = BATCH_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of the texts with the texts' numbers, about ``size`` characters at a time."""
    owners: list[int] = []
    batch: list[str] = []
    chars = 0
    for k, text in enumerate(texts):
        for piece in pieces(text or ""):
            owners.append(k)
            batch.append(piece)
            chars += len(piece)
            if chars >= size:
                yield owners, batch
                owners, batch, chars = [], [], 0
    if batch:
        yield owners, batch


def lengths(tokenizer, known: dict[str, int], batch: list[str]) -> list[int]:
    """The number of tokens of every text; ``known`` has those of words and gets the new ones."""
    if len(known) > WORDS_HELD:
        known.clear()
    cut = [SAFE.split(text) for text in batch]
    cut = [[words[0], *[" " + word for word in words[1:]]] for words in cut]
    new = list(set().union(*cut).difference(known))
    known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
    counts = [sum(map(known.__getitem__, words)) for words in cut]
    for word in new:
        if len(word) > WORD_CHARS:
            del known[word]
    return counts


def count_tokens(docs: DataFrame, vocabulary_file: str, text: str = "text", to: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text; null and empty texts have none.

    ``vocabulary_file`` is a tokenizer JSON file on the machine that starts the job; its
    content, a few megabytes at most, travels to the executors. No begin, end or other
    special tokens are added; special strings inside a text count as the library has them
    by default. An existing column ``to`` is replaced.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        tokenizer, known = load(vocabulary.value)
        counts = np.zeros(len(texts), np.int64)
        for owners, batch in batches(t.as_py() for t in texts):
            np.add.at(counts, owners, lengths(tokenizer, known, batch))
        return pa.array(counts)

    return docs.withColumn(to, tokens(F.col(text)))
