"""Groups of similar texts against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from inkframe.llm import ngram_join
from inkframe.llm.ngram_join import group_similar


def by_all_pairs(rows, n, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        least[g] = min(i, least.get(g, i))
    return sorted((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("block", [4_000_000, 3_000])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", block)
    pick = random.Random(13)
    word = lambda: "".join(pick.choices("abcdefg", k=4))
    bases = [[word() for _ in range(n)] for n in (3, 5, 12, 60, 150, 150, 400)]
    rows = [(1000, None), (1001, ""), (1002, " \t"), (1003, "One"), (1004, "one"), (1005, "a b c"), (1006, "a b c d"), (1007, "a b c\nD ")]
    for k in range(330):
        words = list(pick.choice(bases))
        for _ in range(pick.choice([0, 0, 1, 1, 2, 3, 5])):
            at = pick.randint(0, len(words))
            words[at:at + pick.randint(0, 2)] = [word()] * pick.randint(0, 2)
        rows.append((k + 5, " ".join(words).title() if k % 3 else "  ".join(words)))
    rows += [(7, rows[20][1]), (7, "something else entirely here now")]
    found = group_similar(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component int").repartition(3), 4, 85).drop("version")
    assert sorted(map(tuple, found.collect())) == by_all_pairs(rows, 4, 85)


def test_no_texts(spark):
    docs = spark.createDataFrame([(3, None)], "doc_id long, text string")
    assert [tuple(r) for r in group_similar(docs).drop("version").collect()] == [(3, 0, 3)]
    assert group_similar(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["hello world", "one", "one two three", "one two three four"])
def test_a_single_short_text(spark, text):
    docs = spark.createDataFrame([(3, text)], "doc_id long, text string")
    assert [tuple(r) for r in group_similar(docs).drop("version").collect()] == [(3, 1, 3)]


def test_sets_that_only_resemble_each_other_are_not_all_compared(monkeypatch):
    pick = np.random.default_rng(5)
    common = pick.integers(0, 1 << 62, 60)
    sets = [np.unique(np.r_[common, pick.integers(0, 1 << 62, 40)]).astype(np.uint64) for _ in range(300)]
    sets += [np.unique(np.r_[s[1:], pick.integers(0, 1 << 62, 1).astype(np.uint64)]) for s in sets[:100]]
    searches, search = [], ngram_join.PrefixTree.has_partner
    monkeypatch.setattr(ngram_join.PrefixTree, "has_partner", lambda *a: searches.append(1) or search(*a))
    assert ngram_join.link_block(sets, list(range(400)), 85) == [*range(300), *range(100)]
    assert len(searches) < 800


def test_a_long_common_passage_leads_to_few_searches(monkeypatch):
    pick = np.random.default_rng(6)
    passage = pick.integers(0, 1 << 62, 340)
    searches, search = [], ngram_join.PrefixTree.has_partner
    monkeypatch.setattr(ngram_join.PrefixTree, "has_partner", lambda *a: searches.append(1) or search(*a))
    for own in (np.full(300, 60), pick.integers(30, 130, 300)):
        sets = [np.unique(np.r_[passage, pick.integers(0, 1 << 62, n)]).astype(np.uint64) for n in own]
        group = list(range(300))
        for a in range(300):
            for b in range(a):
                if 100 * 340 >= 80 * (340 + own[a] + own[b]) and group[a] != group[b]:
                    group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
        searches.clear()
        assert ngram_join.link_block(sets, list(range(300)), 80) == group
        assert len(searches) < 3_000
