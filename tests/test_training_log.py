"""Training-log and layout jobs against reference SQL, plus known parameter totals."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from inkframe.operators import training_log as T
from inkframe.plans import training_log as L
from inkframe.plans import training_log_sql as S

CASES = [
    (L.loss_history, S.LOSS_HISTORY_SQL),
    (L.best_epoch_per_run, S.BEST_EPOCH_PER_RUN_SQL),
    (L.diverged_runs, S.DIVERGED_RUNS_SQL),
    (L.model_summary, S.MODEL_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables), sql)


def test_parameter_totals(spark, small_dir):
    totals = {r["model"]: r["n"] for r in L.model_summary(spark, small_dir)
              .groupBy("model").agg(F.sum("n_params").alias("n")).collect()}
    assert totals == {"crnn": 2_406_878, "cnn": 124_318, "rnn": 1_403_486}


def test_restart_and_divergence_rules(spark):
    nan, inf = float("nan"), float("inf")
    rows = [  # made-up log: run 1 restarts at epoch 2 and later diverges; run 2 never validates
        (1, "crnn", 1, 5.0, 6.0, 10), (1, "crnn", 2, 4.0, 3.0, 20), (1, "crnn", 3, 3.5, 3.0, 30),
        (1, "crnn", 2, 4.5, 7.0, 40), (1, "crnn", 3, inf, nan, 50), (1, "crnn", 4, nan, 2.0, 60),
        (2, "rnn", 1, 9.0, None, 10), (2, "rnn", 2, 8.0, None, 20),
    ]
    df = spark.createDataFrame(rows, "run_id long, model string, epoch int, loss double, "
                                     "val_loss double, logged_at long")
    hist = T.resolve_restarts(df)
    got = {(r["run_id"], r["epoch"]): r["loss"] for r in hist.collect()}
    assert got[(1, 2)] == 4.5 and math.isinf(got[(1, 3)])
    best = {r["run_id"]: (r["n_epochs"], r["last_epoch"], r["best_epoch"], r["best_val_loss"])
            for r in T.best_epochs(hist).collect()}
    assert best == {1: (4, 4, 4, 2.0), 2: (2, 2, None, None)}
    div = [(r["run_id"], r["first_bad_epoch"], r["last_finite_loss"]) for r in T.diverged(hist).collect()]
    assert div == [(1, 3, 4.5)]
