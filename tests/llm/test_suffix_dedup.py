"""Repeated passages against a plain search for every string, and suffix arrays against sorting."""

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from inkframe.llm import suffix_dedup
from inkframe.llm.suffix_array import suffix_array
from inkframe.llm.suffix_dedup import LENGTH, remove_repeated_passages


def test_suffix_array_matches_sorting():
    pick = random.Random(1)
    for alphabet in ([1, 2], [2, 3, 4, 5], list(range(1, 40)), [3]):
        for n in (1, 2, 7, 60, 300):
            text = [*pick.choices(alphabet, k=n), 0]
            assert suffix_array(np.array(text, np.uint16), n + 1).tolist() == sorted(range(n + 1), key=lambda k: text[k:])


def by_search(rows):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for k in range(len(data) - LENGTH + 1):
            at = first.setdefault(data[k:k + LENGTH], (i, k))
            first[data[k:k + LENGTH]] = min(at, (i, k))
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - LENGTH + 1):
            if first[data[k:k + LENGTH]] != (i, k):
                gone[k:k + LENGTH] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i, len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_every_repeated_byte_goes(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 20_000)
    pick = random.Random(3)
    draw = lambda n: "".join(pick.choices("abcé \n\0", k=n))
    passages = [draw(n) for n in (60, 99, 100, 101, 150, 400, 900)]
    texts = [None, "", "x" * 99, "x" * 100, "x" * 101, "xy" * 400, "x" * 3000, "ab" * 80 + "c", draw(5000)]
    for _ in range(120):
        texts.append("".join(pick.choice([draw(pick.randint(0, 150)), pick.choice(passages), pick.choice(passages)[20:]]) for _ in range(pick.randint(1, 5))))
    texts += texts[20:40]
    ids = list(range(len(texts)))
    pick.shuffle(ids)
    rows = list(zip(ids, texts)) + [(ids[30], texts[30]), (ids[31], texts[32])]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "doc_id long, text string, n_spans int").repartition(4)
    found = remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, found)) == by_search(rows)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_broken_text_and_missing_ids(spark):
    passage = bytes(range(33, 127)) + b"\xff\xfe and some more"
    rows = [(None, passage + b" %d" % k) for k in range(40)] + [(5, passage), (6, b"\xe9")]
    docs = spark.createDataFrame(rows, "doc_id long, raw binary").select("doc_id", F.col("raw").cast("string").alias("text"))
    found = remove_repeated_passages(docs, keep_text=False).collect()
    # Only the document with an id keeps the passage; of the others the last bytes stay.
    assert sorted(r.n_bytes - r.n_removed for r in found if r.doc_id is None)[-1] <= 15
    assert {r.doc_id: r.n_removed for r in found if r.doc_id} == {5: 0, 6: 0}
