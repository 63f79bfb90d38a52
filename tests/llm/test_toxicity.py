"""Toxicity on held-out texts, and on odd ones."""

import random

from inkframe.llm.toxicity import learn_chain, score_toxicity


def test_held_out_texts(spark):
    pick = random.Random(11)
    insults = ["zorg", "blarf", "Snark"]  # made-up insults
    rows = []
    for k in range(1500):
        rude, threat = pick.random() < 0.2, pick.random() < 0.1
        words = ["".join(pick.choices("aeiou lmnr", k=6)) for _ in range(60)]
        words += pick.choices(insults, k=2) * (rude or threat) + ["beware"] * threat
        pick.shuffle(words)
        rows.append((k, " ".join(words), int(rude or threat), int(threat)))
    rows += [(5000, None, 0, 0), (5001, "", 0, 0), (5002, "a", None, 1), (3, "again", 0, 0)]
    docs = spark.createDataFrame([(k, t, "old") for k, t, _, _ in rows], "doc_id long, text string, rude string")
    labels = spark.createDataFrame([(k, r, t) for k, _, r, t in rows if k is None or k % 2 == 0], "doc_id long, rude int, threat int")
    found = {r.doc_id: r for r in score_toxicity(docs, learn_chain(docs, labels, ["rude", "threat"])).collect() if r.text != "again"}
    held_out = [(found[k], r, t) for k, _, r, t in rows if k % 2 and k < 1500 and k in found]
    assert sum((bool(f.rude), bool(f.threat)) == (r == 1, t == 1) for f, r, t in held_out) >= 0.98 * len(held_out)
    assert not found[5000].rude and not found[5001].rude


def test_without_labels_nothing_is_found(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    row = score_toxicity(docs, learn_chain(docs, labels, ["toxic"])).first()
    assert (row.toxic, row.toxic_score) == (False, 0.5)


def test_labels_without_a_text_teach_nothing(spark):
    docs = spark.createDataFrame([(k, None if k < 50 else "a harmless note") for k in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, 1) for k in [*range(50), *range(100, 200)]], "doc_id long, toxic int")
    found = score_toxicity(docs, learn_chain(docs, labels, ["toxic"])).collect()
    assert not any(r.toxic for r in found) and {r.toxic_score for r in found} == {0.5}
