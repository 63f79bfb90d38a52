"""Recogniser reports against their reference SQL, plus known answers of the rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from inkframe.operators import metrics
from inkframe.operators.alignment import explode_pairs
from inkframe.plans import recognizers as R
from inkframe.plans import recognizers_sql as S
from plain_jaro import jaro_winkler

CASES = [
    (R.compare_recognizers, S.COMPARE_RECOGNIZERS_SQL),
    (R.align_head_pairs, S.ALIGN_HEAD_PAIRS_SQL),
    (R.align_wrapped_tail_pairs, S.ALIGN_WRAPPED_TAIL_PAIRS_SQL),
    (R.char_accuracy_truth, S.CHAR_ACCURACY_TRUTH_SQL),
    (R.char_accuracy_overlap, S.CHAR_ACCURACY_OVERLAP_SQL),
    (R.word_accuracy, S.WORD_ACCURACY_SQL),
    (R.accuracy_by_label_length, S.ACCURACY_BY_LABEL_LENGTH_SQL),
    (R.confusion_counts, S.CONFUSION_COUNTS_SQL),
    (R.char_class_report, S.CHAR_CLASS_REPORT_SQL),
    (R.class_report_averages, S.CLASS_REPORT_AVERAGES_SQL),
    (R.confusion_letters_pct, S.CONFUSION_LETTERS_PCT_SQL),
    (R.confusion_alphabet_pct, S.CONFUSION_ALPHABET_PCT_SQL),
    (R.codepoint_mse, S.CODEPOINT_MSE_SQL),
    (R.f1_by_letter, S.F1_BY_LETTER_SQL),
    (R.fill_missing_predictions, S.FILL_MISSING_PREDICTIONS_SQL),
    (R.drop_missing_predictions_report, S.DROP_MISSING_PREDICTIONS_SQL),
    (R.unpivot_predictions, S.UNPIVOT_PREDICTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_report_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def _scored(spark, rows):
    return spark.createDataFrame(rows, "model string, filename string, identity string, prediction string")


KNOWN = [
    # label, prediction, pairs, head matches, wrapped-tail matches, head squared error, similarity
    ("ANNA", "ANNA", 4, 4, 4, 0, 1.0),
    ("MARIE", "ARIE", 4, 0, 3, 530, 0.933333),
    ("LEO", "LEON", 3, 3, 1, 0, 0.941667),
    ("JEAN PAUL", "JEAN PAUL", 9, 9, 9, 0, 0.977778),
    ("EVA", "", 0, 0, 0, 0, 0.0),
    ("NOE", "NOF", 3, 2, 2, 1, 0.822222),
]


def test_known_alignment_counts(spark):
    rows = [("crnn", f"f{i}", a, b) for i, (a, b, *_rest) in enumerate(KNOWN)]
    rows += [("rnn", f"f{i}", a, b) for i, (a, b, *_rest) in enumerate(KNOWN)]
    counted = {(r["model"], r["filename"]): r for r in metrics.row_counts(_scored(spark, rows)).collect()}
    for i, (_a, _b, pairs, head, tail, sq, _sim) in enumerate(KNOWN):
        assert counted[("crnn", f"f{i}")]["n_pairs"] == pairs
        assert counted[("crnn", f"f{i}")]["n_match"] == head
        assert counted[("crnn", f"f{i}")]["sq_err"] == sq
        assert counted[("rnn", f"f{i}")]["n_match"] == tail


def test_known_head_totals(spark):
    rows = [("crnn", f"f{i}", a, b) for i, (a, b, *_rest) in enumerate(KNOWN)]
    out = metrics.compare_models(_scored(spark, rows), alignment="head").collect()[0]
    assert out["char_pct_truth"] == pytest.approx(100 * 18 / 27)
    assert out["char_pct"] == pytest.approx(100 * 18 / 23)
    assert out["word_pct"] == pytest.approx(100 * 2 / 6)
    assert out["mse"] == pytest.approx(531 / 23)


def test_known_similarities(spark):
    for a, b, *_rest, sim in KNOWN:
        assert jaro_winkler(a.replace(" ", ""), b) == pytest.approx(sim, abs=1e-6)
    assert jaro_winkler("MARTHA", "MARHTA") == pytest.approx(0.961111, abs=1e-6)
    assert jaro_winkler("ABCDEFGH", "ABCDEFGX") == pytest.approx(0.95)
    assert jaro_winkler("ABXXXXXX", "ABYYYYYY") == pytest.approx(0.5)
    assert jaro_winkler("", "") == 1.0


def test_wrapped_tail_pairs_marie(spark):
    df = _scored(spark, [("rnn", "f", "MARIE", "ARIE")]).withColumn("row_no", F.lit(0))
    got = [(r["true_char"], r["pred_char"]) for r in explode_pairs(df).orderBy("pos").collect()]
    assert got == [("M", "A"), ("E", "E"), ("I", "I"), ("R", "R")]


def test_letters_pct_truncates(spark):
    pairs = [("crnn", "f", "A", "A")] * 29 + [("crnn", "f", "A", "B")] * 71
    conf = metrics.confusion_counts(spark.createDataFrame(pairs, "model string, filename string, true_char string, pred_char string"))
    models = spark.createDataFrame([("crnn",)], "model string")
    out = {(r["true_char"], r["pred_char"]): r["pct"] for r in metrics.confusion_letters_pct(conf, models).collect()}
    assert len(out) == 676
    assert out[("A", "A")] == 28
    assert out[("A", "B")] == 71
    assert out[("C", "C")] == 0


def test_histogram_constant_scores(spark):
    scores = spark.createDataFrame([("crnn", 1.0)] * 7, "model string, similarity double")
    out = metrics.similarity_histogram(scores, 50).collect()
    assert len(out) == 50
    full = [r for r in out if r["n"] > 0]
    assert len(full) == 1 and full[0]["bin"] == 25 and full[0]["n"] == 7
    assert min(r["lo"] for r in out) == pytest.approx(0.5) and max(r["hi"] for r in out) == pytest.approx(1.5)


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    a = R.compare_recognizers(spark, small_dir).orderBy("model").collect()
    wide = spark.read.parquet(f"{small_dir}/recognized_names.parquet").repartition(7)
    from inkframe.operators.predictions import scored_rows
    b = metrics.compare_models(scored_rows(wide)).orderBy("model").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def _pandas_scores(tables):
    """Brute-force similarity of every scored row, straight from the Parquet file."""
    import re

    import pandas as pd

    wide = pd.read_parquet(f"{tables}/recognized_names.parquet").fillna("")
    out = []
    for model in ("crnn", "cnn", "rnn"):
        for ident, pred, fname in zip(wide["identity"], wide[f"{model}_predicted"], wide["filename"]):
            a = re.sub(r"\s", "", ident.upper())
            out.append((model, fname, ident, pred, jaro_winkler(a, pred.upper())))
    return pd.DataFrame(out, columns=["model", "filename", "identity", "prediction", "similarity"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_similarity_scores_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    want = sorted((m, f, round(s, 6)) for m, f, _i, _p, s in _pandas_scores(tables).itertuples(index=False))
    got = sorted((r["model"], r["filename"], round(r["similarity"], 6)) for r in R.similarity_scores(spark, tables).collect())
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_similarity_histogram_brute_force(spark, request, which):
    import numpy as np

    tables = request.getfixturevalue(which)
    scores = _pandas_scores(tables)
    got = {(r["model"], r["bin"]): r["n"] for r in R.similarity_histogram(spark, tables).collect()}
    for model, grp in scores.groupby("model"):
        counts, _ = np.histogram(grp["similarity"].to_numpy(), bins=50)
        assert [got[(model, i)] for i in range(50)] == list(counts)
        assert sum(counts) == len(grp)


def test_worst_predictions_brute_force(spark, small_dir):
    scores = _pandas_scores(small_dir)
    got = {(r["model"], r["rank"]): (r["filename"], r["prediction"], round(r["similarity"], 6))
           for r in R.worst_predictions(spark, small_dir, k=10).collect()}
    for model, grp in scores.groupby("model"):
        top = grp.sort_values(["similarity", "filename", "prediction"]).head(10)
        for rank, row in enumerate(top.itertuples(index=False), start=1):
            assert got[(model, rank)][2] == round(row.similarity, 6)
            assert got[(model, rank)][0] == row.filename


def test_worst_predictions_break_ties_by_filename_then_prediction(spark):
    from inkframe.operators.metrics import worst_predictions

    rows = [("rnn", "a.png", "B", "X", 0.5), ("rnn", "a.png", "A", "Y", 0.5), ("rnn", "b.png", "A", "A", 0.5)]
    scored = spark.createDataFrame(rows, "model string, filename string, identity string, prediction string, similarity double")
    assert [r.prediction for r in worst_predictions(scored, 3).orderBy("rank").collect()] == ["X", "Y", "A"]


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suspect_labels_need_three_equal_readings(spark, tmp_path):
    # made-up predictions
    rows = [("a", "ANNA", "ANNE", "ANNE", "ANNE")] * 2 + [("b", "BO", "BO", "BO", "BO"), ("c", "BO", "", "", ""),
            ("d", "BO", "BA", "BA", None), ("e", "BO", "BA", "BA", "BE")]
    spark.createDataFrame(rows, "filename string, identity string, crnn_predicted string, cnn_predicted string, "
                          "rnn_predicted string").write.parquet(str(tmp_path / "recognized_names.parquet"))
    from inkframe.plans import recognizers
    got = recognizers.suspect_labels(spark, str(tmp_path)).collect()
    assert [tuple(r)[:3] for r in got] == [("a", "ANNA", "ANNE")] and 0.8 < got[0]["similarity"] < 1
