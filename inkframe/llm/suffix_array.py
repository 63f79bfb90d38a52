"""Suffix arrays by induced sorting, in whole-array steps.

Suffixes are classified as smaller (S) or larger (L) than the one after them. The leftmost
S suffixes are sorted by the substrings between them; from their order, one pass over the
buckets of first characters induces that of all L suffixes, and one pass back that of all
S suffixes. Each pass handles a bucket's suffixes together instead of one by one.
"""

from __future__ import annotations

import numpy as np

from inkframe.llm.text_bytes import BASE, mix, powers, span_hash


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last one, a unique smallest character, counts as such."""
    step = np.sign(np.diff(text.astype(np.int32), append=np.int32(1 << 20)))
    places = np.where(step != 0, np.arange(len(text)), len(text) - 1)
    return step[np.minimum.accumulate(places[::-1])[::-1]] > 0


def deal(places: np.ndarray, text: np.ndarray, to: list[list[np.ndarray]]) -> None:
    """Append the places to the lists of their characters, keeping their order."""
    if len(places):
        order = np.argsort(text[places], kind="stable")
        places = places[order]
        chars = text[places]
        cuts = np.flatnonzero(chars[1:] != chars[:-1]) + 1
        for part, c in zip(np.split(places, cuts), chars[np.r_[0, cuts]], strict=True):
            to[c].append(part)


def induce(text: np.ndarray, is_s: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the given order of the leftmost S ones."""
    size = int(text.max()) + 1
    given: list[list[np.ndarray]] = [[] for _ in range(size)]
    deal(leftmost, text, given)
    larger, smaller = [[[] for _ in range(size)] for _ in range(2)]
    smaller[0].append(np.array([len(text) - 1], leftmost.dtype))

    def spread(char: int, to: list[list[np.ndarray]], kind: bool) -> np.ndarray:
        done, wave = [], np.concatenate([*to[char], leftmost[:0]])
        while len(wave):
            done.append(wave)
            before = wave[wave > 0] - 1
            before = before[is_s[before] == kind]
            same = text[before] == char
            deal(before[~same], text, to)
            wave = before[same]
        return np.concatenate([*done, leftmost[:0]])

    l_part, s_part = [leftmost] * size, [leftmost] * size
    for char in range(size):
        l_part[char] = spread(char, larger, False)
        own = np.concatenate([*given[char], leftmost[:0]])
        own = own[own > 0] - 1
        deal(own[~is_s[own]], text, larger)
    for char in reversed(range(size)):
        s_part[char] = spread(char, smaller, True)[::-1]
        own = l_part[char][::-1]
        own = own[own > 0] - 1
        deal(own[is_s[own]], text, smaller)
    return np.concatenate([part for pair in zip(l_part, s_part, strict=True) for part in pair])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """All places of ``text`` in order of the suffixes there, compared over ``depth`` characters at least.

    ``text`` holds small numbers; its last one is 0 and stands nowhere else.
    """
    is_s = smaller_than_next(text)
    is_leftmost = is_s.copy()
    is_leftmost[1:] &= ~is_s[:-1]
    is_leftmost[0] = False
    leftmost = np.flatnonzero(is_leftmost).astype(np.int32)
    order = induce(text, is_s, leftmost)
    order = order[is_leftmost[order]]
    # Name the substrings from one leftmost S suffix to the next; equal ones share a name.
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(mix(text.astype(np.uint64) + np.uint64(7)) * powers(BASE, len(text)), out=sums[1:])
    place = np.zeros(len(text), np.int32)
    place[leftmost] = np.arange(len(leftmost))
    until = np.r_[leftmost[1:], leftmost[-1:]] + 1
    ends = until[place[order]]
    value = span_hash(sums, order, ends) + (ends - order).astype(np.uint64)
    rank = np.empty(len(leftmost), np.int64)
    rank[place[order]] = np.r_[0, np.cumsum(value[1:] != value[:-1])]
    # Each round sorts by twice as many substrings, which have two characters or more.
    span = 1
    while 2 * span <= 2 * depth and rank.max() + 1 < len(rank):
        key = rank * (len(rank) + 1)
        key[:len(rank) - span] += rank[span:] + 1
        by_key = np.argsort(key, kind="stable")
        key = key[by_key]
        rank[by_key] = np.r_[0, np.cumsum(key[1:] != key[:-1])]
        span *= 2
    return induce(text, is_s, leftmost[np.argsort(rank, kind="stable")])
