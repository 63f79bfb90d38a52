"""Manifest jobs against reference SQL, plus the cleaning rules' known answers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of_duck
from inkframe.operators import cleaning
from inkframe.operators.numbering import row_index
from inkframe.plans import manifest as M
from inkframe.plans import manifest_sql as S

CASES = [
    (M.read_label_manifest, S.READ_LABEL_MANIFEST_SQL),
    (M.clean_label_manifest, S.CLEAN_LABEL_MANIFEST_SQL),
    (M.drop_null_labels, S.DROP_NULL_LABELS_SQL),
    (M.unreadable_rows, S.UNREADABLE_ROWS_SQL),
    (M.drop_unreadable, S.DROP_UNREADABLE_SQL),
    (M.cleaning_row_counts, S.CLEANING_ROW_COUNTS_SQL),
    (M.null_label_counts, S.NULL_LABEL_COUNTS_SQL),
    (M.label_profile, S.LABEL_PROFILE_SQL),
    (M.split_quality_report, S.SPLIT_QUALITY_REPORT_SQL),
    (M.conflicting_labels, S.CONFLICTING_LABELS_SQL),
    (M.first_rows, S.FIRST_ROWS_SQL),
    (M.last_rows, S.LAST_ROWS_SQL),
    (M.row_range, S.ROW_RANGE_SQL),
    (M.label_char_frequency, S.LABEL_CHAR_FREQUENCY_SQL),
    (M.top_names, S.TOP_NAMES_SQL),
    (M.encode_labels, S.ENCODE_LABELS_SQL),
    (M.decode_label_ids, S.DECODE_LABEL_IDS_SQL),
    (M.build_ctc_targets, S.BUILD_CTC_TARGETS_SQL),
    (M.join_truth, S.JOIN_TRUTH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_approx_distinct_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r["split"]: (r["n_rows"], r["n_names"]) for r in M.approx_distinct_names(spark, tables).collect()}
    want = rows_of_duck(duck(tables), S.APPROX_DISTINCT_NAMES_EXACT_SQL, ["split", "n_rows", "n_names"])
    assert set(got) == {w[0] for w in want}
    for split, n_rows, n_names in want:
        assert got[split][0] == n_rows
        assert abs(got[split][1] - n_names) <= 0.05 * n_names


def _manifest(spark, rows):
    return spark.createDataFrame(rows, "split string, filename string, identity string")


def test_cleaning_order_and_markers(spark):
    raw = _manifest(spark, [
        ("train", "a.png", None), ("train", "b.png", "UNREADABLE"), ("train", "c.png", "unreadable"),
        ("train", "d.png", "anna"), ("train", "e.png", "NA"), ("train", "f.png", "-nan"),
        ("train", "g.png", "straße"), ("test", "h.png", "kept out"),
    ])
    got = {r["filename"]: r["identity"] for r in cleaning.clean_manifest(raw).collect()}
    assert got == {"c.png": "UNREADABLE", "d.png": "ANNA", "f.png": "-NAN", "g.png": "STRASSE"}


def test_clean_job_writes_rejects_and_counts(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="inkframe-clean-"), "run")
    cleaned = M.clean_label_manifest(spark, small_dir, out_dir=out)
    counts = {r["split"]: r for r in spark.read.parquet(f"{out}/counts").collect()}
    rejects = spark.read.parquet(f"{out}/rejects")
    assert set(r["reason"] for r in rejects.select("reason").distinct().collect()) <= {"null_label", "unreadable"}
    for split, c in counts.items():
        assert c["n_clean"] == cleaned.where(F.col("split") == split).count()
        assert c["n_rows"] == c["n_null"] + c["n_unreadable"] + c["n_clean"]
    assert rejects.count() == sum(c["n_null"] + c["n_unreadable"] for c in counts.values())
    assert {"split=train", "split=validation"} <= set(os.listdir(f"{out}/cleaned"))


def test_row_index_is_dense_with_hot_key(spark):
    # One repeated row holds a third of the table; numbering stays dense and gap-free.
    rows = [("train", "hot.png", "ANNA")] * 300 + [("train", f"f{i:04d}.png", "LEO") for i in range(600)]
    rows += [("validation", f"v{i:04d}.png", "EVA") for i in range(50)]
    df = _manifest(spark, rows).repartition(5)
    numbered = row_index(df, ["filename", "identity"], ["split"], buckets=6)
    for split, n in (("train", 900), ("validation", 50)):
        idx = sorted(r["row_idx"] for r in numbered.where(F.col("split") == split).collect())
        assert idx == list(range(n))
    ordered = [r["filename"] for r in numbered.where(F.col("split") == "train").orderBy("row_idx").collect()]
    assert ordered == sorted(ordered)


def test_first_rows_leave_each_task_before_the_shuffle(spark, small_dir):
    from inkframe.plans import manifest
    for job in (manifest.first_rows, manifest.last_rows):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        below = plan[plan.index("WindowGroupLimit"):]
        assert "Exchange" in below and "WindowGroupLimit" in below[below.index("Exchange"):]
