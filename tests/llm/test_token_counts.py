"""Token counts against encoding each whole text on its own."""

import os
import random

import pytest
from tokenizers import Tokenizer

from inkframe.llm import token_counts
from inkframe.llm.token_counts import count_tokens, pieces

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no folder with the vocabulary")


def odd_texts():
    pick = random.Random(1)
    parts = ["the", " ", "  ", "\n", "don't", "été", "12", "<|endoftext|>", "\t", "a b", "...", "你好", " ", "I'll"]
    return ["", " ", "x", *("".join(pick.choices(parts, k=pick.randint(1, 300))) for _ in range(200))]


def test_cut_texts_have_the_tokens_of_whole_ones():
    tokenizer = Tokenizer.from_file(PATH)
    for text in odd_texts():
        cut = list(pieces(text, 20))
        assert "".join(cut) == text
        assert sum(len(tokenizer.encode(p, add_special_tokens=False)) for p in cut) == len(tokenizer.encode(text, add_special_tokens=False))


def test_counts_match_the_library(spark):
    tokenizer = Tokenizer.from_file(PATH)
    texts = [None, *odd_texts(), "word and " * (token_counts.PIECE_CHARS // 4), "x" * 70_000]
    docs = spark.createDataFrame([(t, "old") for t in texts], "text string, n_tokens string")
    rows = count_tokens(docs, PATH).collect()
    assert [r.n_tokens for r in rows] == [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
    assert count_tokens(docs.limit(0), PATH).count() == 0


def test_a_word_is_encoded_once():
    tokenizer, encoded = Tokenizer.from_file(PATH), []

    class Counting:
        def encode_batch_fast(self, texts, add_special_tokens):
            encoded.extend(texts)
            return tokenizer.encode_batch_fast(texts, add_special_tokens=add_special_tokens)

    known = {}
    texts = [*odd_texts(), "the old été, and the old day. " * 500, "y" * 1_000]
    for _ in range(2):
        assert token_counts.lengths(Counting(), known, texts) == [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]
    words = [w for w in encoded if len(w) <= token_counts.WORD_CHARS]
    assert len(words) == len(set(words)) == len(known) and " old" in known
