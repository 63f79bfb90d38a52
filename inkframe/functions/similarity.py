"""Jaro-Winkler similarity between a label and a prediction.

Spark has no Jaro built-in, so the score runs as an Arrow-batched pandas UDF.
The text preparation (upper-casing, removing Unicode white space from the label)
stays in native expressions; the matching goes through a batch's texts place by
place, for all pairs at once.

Definition used: the match window is ``max(0, floor(max(|a|, |b|) / 2) - 1)``;
each character of ``a``, left to right, matches the earliest unused equal
character of ``b`` within the window; ``t`` is half the number of matched
characters that are out of order; ``jaro = (m/|a| + m/|b| + (m - t)/m) / 3``,
0 when nothing matches and 1 for two empty strings. The Winkler boost adds
``p * 0.1 * (1 - jaro)`` for a common prefix of ``p`` (at most 4) characters,
only when ``jaro > 0.7``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

PREFIX_WEIGHT = 0.1
MAX_PREFIX = 4
BOOST_THRESHOLD = 0.7
CELLS = 500_000  # pairs x characters scored at a time


def _code_points(texts: list[str], width: int) -> np.ndarray:
    """One row per text, filled up with zeros."""
    return np.array(texts, dtype=f"U{width}").view(np.uint32).reshape(len(texts), width)


def _scores(a: list[str], b: list[str]) -> np.ndarray:
    """Scores of many pairs at once; all of their texts are padded to the longest."""
    la, lb = (np.array([len(t) for t in texts]) for texts in (a, b))
    width = max(int(la.max()), int(lb.max()), 1)
    x, y = _code_points(a, width), _code_points(b, width)
    rows, places = np.arange(len(a)), np.arange(width)
    window = np.maximum(np.maximum(la, lb) // 2 - 1, 0)[:, None]
    in_a, in_b = np.zeros(x.shape, dtype=bool), np.zeros(y.shape, dtype=bool)
    inside = places < lb[:, None]
    for i in range(int(la.max())):
        equal = (y == x[:, i:i + 1]) & inside & ~in_b & (np.abs(places - i) <= window)
        first = equal.argmax(axis=1)
        in_a[:, i] = equal[rows, first] & (i < la)
        in_b[rows[in_a[:, i]], first[in_a[:, i]]] = True
    m = in_a.sum(axis=1)
    # A row has equally many matches on both sides, so its matched characters line up.
    t = np.bincount(np.nonzero(in_a)[0], weights=x[in_a] != y[in_b], minlength=len(a)) / 2.0
    with np.errstate(divide="ignore", invalid="ignore"):
        score = np.where(m > 0, (m / la + m / lb + (m - t) / m) / 3.0, (la + lb == 0) * 1.0)
    both = places[:MAX_PREFIX] < np.minimum(la, lb)[:, None]
    prefix = np.cumprod((x[:, :MAX_PREFIX] == y[:, :MAX_PREFIX]) & both, axis=1).sum(axis=1)
    return np.where(score > BOOST_THRESHOLD, score + prefix * PREFIX_WEIGHT * (1.0 - score), score)


def jaro_winkler(a: pd.Series, b: pd.Series) -> pd.Series:
    """Score of each pair of texts. Pairs of similar length are scored together, a bounded number at a time."""
    longest = np.maximum(a.str.len(), b.str.len()).to_numpy(dtype=np.int64)
    order = np.argsort(longest, kind="stable")
    out, start = np.zeros(len(a)), 0
    while start < len(order):
        limit = max(2 * longest[order[start]], 16)
        end = np.searchsorted(longest[order], limit, side="right")
        end = min(end, start + max(1, CELLS // limit))
        some = order[start:end]
        out[some] = _scores(a.iloc[some].tolist(), b.iloc[some].tolist())
        start = end
    return pd.Series(out)


_jaro_winkler_udf = pandas_udf(jaro_winkler, DoubleType())


def strip_whitespace(s: Column) -> Column:
    """Remove every Unicode white-space character (no-break spaces included)."""
    return F.regexp_replace(s, r"(?U)\s", "")


def label_similarity(identity: Column, prediction: Column, strip_prediction: bool = False) -> Column:
    """Score of a prediction against its label.

    The label is upper-cased with all white space removed; the prediction is
    upper-cased with its white space kept unless ``strip_prediction``. Nulls
    count as ''.
    """
    a = strip_whitespace(F.upper(F.coalesce(identity, F.lit(""))))
    b = F.upper(F.coalesce(prediction, F.lit("")))
    if strip_prediction:
        b = strip_whitespace(b)
    return _jaro_winkler_udf(a, b)
