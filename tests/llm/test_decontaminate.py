"""Benchmark passages: exact, edited and partial copies are found, clean texts are not."""

import random

from inkframe.llm import decontaminate
from inkframe.llm.decontaminate import find_benchmark_items


def test_copies_are_found_and_clean_texts_are_not(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 4_000)
    pick = random.Random(6)
    common = ["the", "of", "and", "to", "in"]
    word = lambda: pick.choice(common) if pick.random() < 0.4 else "".join(pick.choices("abcdefghijk", k=6))
    text = lambda n: [word() for _ in range(n)]
    items = {k: text(pick.randint(15, 60)) for k in range(30)}
    docs, holds = [], set()
    for k in range(200):
        words = text(pick.choice([0, 40, 300]))
        if k % 4 == 0:
            item = pick.choice(list(items))
            copy = items[item]
            if k % 8:  # edited: some words replaced, dropped or added
                copy = [x for w in copy for x in pick.choices([[w], [word()], [], [w, word()]], [90, 5, 3, 2])[0]]
            at = pick.randint(0, len(words))
            words[at:at] = copy
            holds.add((k, item))
        docs.append((k, (" ".join(words)).capitalize() + ".", 1))
    docs += [(900, None, 1), (901, "", 1), (None, " ".join(items[3]), 1), (902, " ".join(items[4]) + " x " + " ".join(items[4]), 1)]
    benchmark = [(k, ", ".join(w)) for k, w in items.items()] + [(77, None), (None, "a b c d"), (78, "the"), (79, "")]
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string, item_id int"),
                                 spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert len(found) == len({(r.doc_id, r.item_id) for r in found})
    assert {(r.doc_id, r.item_id) for r in found} == holds | {(None, 3), (902, 4)}


def test_items_are_found_that_occur_only_edited(spark):
    # Made-up words; no document holds an item unchanged.
    edits = {
        "sixth word changed": lambda k, w: ["new"] if k % 6 == 5 else [w],
        "fifth word changed": lambda k, w: ["new"] if k % 5 == 4 else [w],
        "third word changed": lambda k, w: ["new"] if k % 3 == 2 else [w],
        "fifth word missing": lambda k, w: [] if k % 5 == 4 else [w],
        "word added after each": lambda k, w: [w, "new"],
    }
    docs, items = [], []
    for k, edit in enumerate(edits.values()):
        for n in (15, 25, 59):
            words = [f"w{k}x{n}x{j}" for j in range(n)]
            items.append((len(items), " ".join(words)))
            docs.append((len(docs), " ".join(["before"] * 40 + [x for j, w in enumerate(words) for x in edit(j, w)] + ["after"] * 40)))
    found = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                 spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(k, k, 40) for k in range(len(items))}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    assert find_benchmark_items(docs, items.limit(0)).count() == 0
    assert find_benchmark_items(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in find_benchmark_items(docs, items).collect()] == [(1, 1, 1.0, 0)]
