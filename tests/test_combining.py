"""The combined reading against a plain version, and its error report."""

from __future__ import annotations

import pytest

from inkframe.operators.combining import combine_readings, reading_errors
from inkframe.plans import recognizers as R

SCHEMA = "filename string, identity string, crnn_predicted string, cnn_predicted string, rnn_predicted string"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def combined(texts):
    given = [t for t in texts if t is not None]
    reading = min(given, key=lambda t: sum(edits(t, o) for o in given), default=None)
    return reading, sum(t == reading for t in given)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_plain_version(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{tables}/recognized_names.parquet").collect()
    texts = [(r.crnn_predicted, r.cnn_predicted, r.rnn_predicted) for r in rows]
    want = [(r.filename, r.identity, *combined(t)) for r, t in zip(rows, texts)]
    got = R.combine_recognizers(spark, tables, str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    report = {r.model: r for r in spark.read.parquet(str(tmp_path / "out" / "report")).collect()}
    assert sorted(report) == ["cnn", "combined", "crnn", "rnn"]
    readings = {"crnn": [t[0] for t in texts], "combined": [w[2] for w in want]}
    labels = [r.identity or "" for r in rows]
    for model, found in readings.items():
        errors = sum(edits(t or "", label) for t, label in zip(found, labels))
        assert report[model].char_error_rate == pytest.approx(100 * errors / sum(map(len, labels)))
        assert report[model].word_accuracy == pytest.approx(100 * sum((t or "") == x for t, x in zip(found, labels)) / len(rows))


def test_ties_missing_and_empty_readings(spark):
    # made-up readings; the first two rows tie
    rows = [("a", "X", "AB", "CD", "EF"), ("b", None, None, "CD", "EF"), ("c", "X", "AAAA", "B", "B"), ("d", "X", None, None, None),
            ("e", "X", "", None, None), ("f", "X", "", "", "LONG"), ("g", "X", "ÉA", "EA", "ÉAB")]
    got = combine_readings(spark.createDataFrame(rows, SCHEMA)).orderBy("filename").collect()
    assert [(r.reading, r.votes) for r in got] == [("AB", 1), ("CD", 1), ("B", 2), (None, 0), ("", 1), ("", 2), ("ÉA", 1)]
    assert reading_errors(combine_readings(spark.createDataFrame([], SCHEMA))).count() == 0
