"""The stages on a small corpus: what each should drop goes, and the rest arrives in the sequences."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_drop_what_they_should(spark, tmp_path):
    pick = random.Random(21)
    vocabulary = {a: ["".join(pick.choices(s, k=pick.randint(1, 3))) for _ in range(3000)]
                  for a, s in {"xa": ["ka", "ro", "ti", "mo", "le"], "xb": ["sch", "en", "ung", "ber", "st"]}.items()}
    text = lambda a, n: " ".join(pick.choices(vocabulary[a], k=n))
    rows = [(k, text(a := pick.choice(["xa", "xb"]), pick.randint(30, 200)), a, "s", 0) for k in range(120)]
    item = text("xa", 40)
    rows += [(200, rows[5][1], "xa", "s", 0), (201, rows[6][1] + " end", None, "t", 0), (202, text("xb", 90) + " " + item, "xb", "t", 0),
             (203, None, "xa", "s", 0), (204, "123 456", "xa", "s", 0), (205, text("xa", 60) + " " + rows[7][1], "xa", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed["doc_id"]) == {*range(120), 205}
    pieces = packed.sort_values("start").groupby("doc_id")["text"].agg("".join)
    assert all(pieces[k] == rows[k][1] for k in range(120) if k != 7)
    size = packed.groupby("doc_id")["length"].sum()
    assert all(size[k] == len(rows[k][1]) for k in range(120) if k != 7)
    assert size[205] + size[7] < len(rows[-1][1]) + len(rows[7][1])


def test_leaks_go_whatever_their_id(spark, tmp_path):
    item = "one two three four five six"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"a {item} b"), (None, "clean"), (7, f"c {item}"), (7, "clean too"), (8, None)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert {tuple(r) for r in kept.collect()} == {(None, "clean"), (7, "clean too"), (8, None)}
