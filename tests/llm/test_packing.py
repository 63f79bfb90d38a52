"""Packing: every character in one place, no bin too full, no copies together, and tight bins."""

import random

import pandas as pd

from inkframe.llm.packing import pack_best_fit


def test_round_trip_and_conflicts(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    texts = [" ".join(word() for _ in range(pick.choice([3, 20, 60, 150, 700]))) for _ in range(300)]
    texts += [texts[0]] * 8 + [texts[1] + " tail"] * 5 + [None, "", "", " ", "é" * 1000, "x" * 1001]
    rows = [(k if k != 7 else None, t, pick.choice(["a", "a", "b", None]), 0) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, bin int")
    out = pack_best_fit(docs, capacity=1000, per_source=3).toPandas()
    assert (out.groupby(["shard", "bin"])["length"].sum() <= 1000).all()
    source = {k: s for k, _, s, _ in rows}
    own = out[out["length"] < 1000]
    for _, together in own.groupby(["shard", "bin"]):
        ids = [None if pd.isna(i) else int(i) for i in together["doc_id"]]
        assert max(pd.Series([str(source.get(i, rows[7][2])) for i in ids]).value_counts()) <= 3
        known = [texts[i] for i in ids if i is not None and (texts[i] or "").strip()]
        assert len(set(known)) == len(known)
    pieces = out.dropna().sort_values("start").groupby("doc_id")
    assert {int(k): "".join((texts[int(k)] or "")[s:s + n] for s, n in zip(p["start"], p["length"])) for k, p in pieces} == {
        k: t or "" for k, t in enumerate(texts) if k != 7}
    full = out["length"].sum() / (1000 * len(out[["shard", "bin"]].drop_duplicates()))
    assert full > 0.85
    assert pack_best_fit(docs.limit(0)).count() == 0


def test_no_bin_holds_two_documents_of_a_group_of_copies(spark):
    # Each text shares most of its words with the next one, and none with those far on.
    words = [f"w{k}" for k in range(1000)]
    rows = [(k, " ".join(words[20 * k:20 * k + 300]), f"s{k}") for k in range(30)]
    rows += [(None, rows[3][1], "x"), (None, rows[3][1], "y"), (100, "other words", "z"), (101, " ", "z"), (102, " ", "z")]
    out = pack_best_fit(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    copies = out[out["doc_id"].isna() | (out["doc_id"] < 100)]
    assert len(copies) == 32 and not copies.duplicated(["shard", "bin"]).any()
    assert len(out[["shard", "bin"]].drop_duplicates()) == 32
