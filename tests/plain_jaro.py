"""Jaro-Winkler similarity of one pair of texts, character by character."""

from __future__ import annotations

PREFIX_WEIGHT = 0.1
MAX_PREFIX = 4
BOOST_THRESHOLD = 0.7


def jaro(a: str, b: str) -> float:
    """Jaro similarity of two strings (code points)."""
    la, lb = len(a), len(b)
    if la == 0 and lb == 0:
        return 1.0
    if la == 0 or lb == 0:
        return 0.0
    window = max(0, max(la, lb) // 2 - 1)
    used = [False] * lb
    matched_a = []
    for i, ch in enumerate(a):
        lo, hi = max(0, i - window), min(lb, i + window + 1)
        for j in range(lo, hi):
            if not used[j] and b[j] == ch:
                used[j] = True
                matched_a.append(ch)
                break
    m = len(matched_a)
    if m == 0:
        return 0.0
    matched_b = [b[j] for j in range(lb) if used[j]]
    t = sum(1 for x, y in zip(matched_a, matched_b) if x != y) / 2.0
    return (m / la + m / lb + (m - t) / m) / 3.0


def jaro_winkler(a: str, b: str) -> float:
    """Jaro similarity with the Winkler common-prefix boost."""
    score = jaro(a, b)
    if score > BOOST_THRESHOLD:
        p = 0
        for x, y in zip(a[:MAX_PREFIX], b[:MAX_PREFIX]):
            if x != y:
                break
            p += 1
        score += p * PREFIX_WEIGHT * (1.0 - score)
    return score
