"""Word runs of documents of every short length, alone and beside a long one."""

from __future__ import annotations

import numpy as np
import pytest

from inkframe.llm.text_bytes import shingles


def plain_runs(doc: list[int], n: int) -> list[tuple[int, ...]]:
    """All runs of ``n`` words, or the whole document where it is shorter."""
    return [tuple(doc[i:i + n]) for i in range(len(doc) - n + 1)] or ([tuple(doc)] if doc else [])


@pytest.mark.parametrize("n", range(1, 7))
@pytest.mark.parametrize("length", range(7))
def test_runs_of_short_documents(n, length):
    short, long = [w * 7919 for w in range(1, length + 1)], [w * 7919 for w in range(1, 12)]
    names = {}
    for docs in ([short], [long, short], [short, long], [long, short, short]):
        words = np.array([w for d in docs for w in d], np.uint64)
        owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
        hashes, found = shingles(words, owner, n)
        want = [(d, run) for d, words_of in enumerate(docs) for run in plain_runs(words_of, n)]
        assert found.tolist() == [d for d, _ in want]
        for value, (_, run) in zip(hashes.tolist(), want):
            assert names.setdefault(run, value) == value
    assert len(set(names.values())) == len(names)
