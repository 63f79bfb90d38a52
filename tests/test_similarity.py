"""Similarity of whole batches against one pair at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd

from inkframe.functions import similarity
from plain_jaro import jaro_winkler


def test_batches_equal_single_pairs(monkeypatch):
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(list("ABCÉ😀 \x00"), size=n)) for n in rng.integers(0, 14, size=1500)]
    texts += ["A" * 300, "BA" * 400, "", "A", "A" * 299 + "B", "AB" * 400]
    pairs = list(zip(texts, texts[1:] + texts[:1])) + list(zip(texts[:40], texts[:40])) + [("A" * 300, "A" * 299 + "B"), ("BA" * 400, "AB" * 400)]
    want = [jaro_winkler(a, b) for a, b in pairs]
    for cells in (similarity.CELLS, 40):
        monkeypatch.setattr(similarity, "CELLS", cells)
        got = similarity.jaro_winkler(pd.Series([a for a, _ in pairs]), pd.Series([b for _, b in pairs]))
        assert got.tolist() == want
    assert len(similarity.jaro_winkler(pd.Series([], dtype=str), pd.Series([], dtype=str))) == 0
