"""Jobs over the saved wide prediction table: which recogniser reads labels best?

Each job reads ``recognized_names`` from a tables folder and returns one report.
Missing labels and predictions count as '' and every row counts (repeats too).
The convolutional models (crnn, cnn) are scored with head alignment and the
recurrent one (rnn) with wrapped-tail alignment, as they always have been.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.alphabet import MODELS
from inkframe.operators import metrics
from inkframe.operators.alignment import HEAD, explode_pairs
from inkframe.operators.combining import combine_readings, reading_errors
from inkframe.operators.names import correct_names, known_names
from inkframe.operators.predictions import (
    drop_missing_predictions,
    fill_missing,
    scored_rows,
    unpivot_models,
)
from inkframe.plans import manifest, posteriors
from inkframe.session import materialize, new_workspace, read_table

TABLE = "recognized_names"
TRAINED_ROWS = 30_000  # the models were trained on the first rows of the cleaned training split


def _wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE).select(
        "filename", "identity", *[f"{m}_predicted" for m in MODELS])


def _scored(spark: SparkSession, tables_dir: str, with_row_no: bool = False) -> DataFrame:
    return scored_rows(_wide(spark, tables_dir), MODELS, with_row_no=with_row_no)


def _confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts per model, checkpointed: reports read them several times, and the table is
    bounded by models x observed character pairs however many rows the predictions have."""
    pairs = explode_pairs(_scored(spark, tables_dir), keep=("model",))
    return materialize(metrics.confusion_counts(pairs))


def _models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The models that have scored rows (all three whenever the table has rows)."""
    return _scored(spark, tables_dir).select("model").distinct()


def compare_recognizers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the three recognisers side by side and write the metric table.

    Returns the written table. ``out_dir`` defaults to a fresh folder under the
    session's shared checkpoint folder.
    """
    report = metrics.compare_models(_scored(spark, tables_dir))
    out = out_dir or new_workspace(spark, "compare_recognizers")
    report.coalesce(1).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def align_head_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character pairs from the start of label and prediction, for every model."""
    return explode_pairs(_scored(spark, tables_dir, with_row_no=True), alignment=HEAD)


def align_wrapped_tail_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First characters, then characters counted from the end, for every model."""
    return explode_pairs(_scored(spark, tables_dir, with_row_no=True), alignment="wrapped_tail")


def char_accuracy_truth(spark: SparkSession, tables_dir: str, alignment: str = HEAD) -> DataFrame:
    return metrics.char_accuracy_truth(_scored(spark, tables_dir), alignment)


def char_accuracy_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.char_accuracy_overlap(_scored(spark, tables_dir))


def word_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.word_accuracy(_scored(spark, tables_dir))


def accuracy_by_label_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.accuracy_by_label_length(_scored(spark, tables_dir))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _confusion(spark, tables_dir)


def char_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.class_report(_confusion(spark, tables_dir))


def class_report_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    confusion = _confusion(spark, tables_dir)
    averages = metrics.report_averages(metrics.class_report(confusion), confusion)
    # A model whose rows have no pairs still gets its three rows.
    models = _models(spark, tables_dir)
    kinds = models.select("model", F.explode(F.array(F.lit("accuracy"), F.lit("macro avg"),
                                                      F.lit("weighted avg"))).alias("kind"))
    out = kinds.join(averages, ["model", "kind"], "left")
    return out.select(
        "model", "kind",
        F.when(F.col("kind") == "accuracy", F.col("precision")).otherwise(F.coalesce("precision", F.lit(0.0))).alias("precision"),
        F.when(F.col("kind") == "accuracy", F.col("recall")).otherwise(F.coalesce("recall", F.lit(0.0))).alias("recall"),
        F.coalesce("f1", F.lit(0.0)).alias("f1"),
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
    )


def confusion_letters_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_letters_pct(_confusion(spark, tables_dir), _models(spark, tables_dir))


def confusion_alphabet_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_alphabet_pct(_confusion(spark, tables_dir), _models(spark, tables_dir))


def codepoint_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.codepoint_mse(_confusion(spark, tables_dir), _models(spark, tables_dir))


def f1_by_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.f1_by_letter(metrics.class_report(_confusion(spark, tables_dir)))


def similarity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.similarity_scores(_scored(spark, tables_dir, with_row_no=True))


def similarity_histogram(spark: SparkSession, tables_dir: str, bins: int = 50) -> DataFrame:
    scores = metrics.similarity_scores(_scored(spark, tables_dir), keep=("model",))
    return metrics.similarity_histogram(scores, bins)


def similarity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = metrics.similarity_scores(_scored(spark, tables_dir), keep=("model",))
    return metrics.similarity_quantiles(scores)


def worst_predictions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    scored = _scored(spark, tables_dir)
    scores = metrics.similarity_scores(scored, keep=("model", "filename", "identity", "prediction"))
    return metrics.worst_predictions(scores, k)


def fill_missing_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_missing(_wide(spark, tables_dir))


def drop_missing_predictions_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_missing_predictions(_wide(spark, tables_dir))


def unpivot_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpivot_models(_wide(spark, tables_dir)).select("filename", "identity", "model", "prediction")


def seen_unseen_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comparison of :func:`compare_recognizers` apart for images the models were trained on and others.

    Scores the saved predictions and the greedy readings of ``frame_posteriors`` together.
    """
    readings = (posteriors.ctc_greedy_decode(spark, tables_dir)
                .join(posteriors.usable_labels(spark, tables_dir), "filename")
                .select("filename", "identity", "model", F.col("text").alias("prediction")))
    scored = _scored(spark, tables_dir).select("filename", "identity", "model", "prediction").unionByName(readings)
    trained = manifest.row_range(spark, tables_dir, "train", 0, TRAINED_ROWS).select("filename").distinct()
    flagged = (scored.join(trained.withColumn("seen", F.lit(True)), "filename", "left")
               .withColumn("seen", F.coalesce("seen", F.lit(False))))
    return metrics.compare_models(flagged, by=("seen",))


def suspect_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that all models contradict with one and the same reading, for annotators to check."""
    return metrics.contradicted_labels(_wide(spark, tables_dir))


def correct_to_known_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each prediction with the closest name that the label manifest holds for two images or more."""
    names = known_names(manifest.cleaned_labels(spark, tables_dir))
    return correct_names(drop_missing_predictions(_wide(spark, tables_dir)), names).select(
        "filename", "model", "prediction", "corrected", "distance")


def combine_recognizers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One reading per image from all three recognisers, with the number of recognisers that gave it.

    Writes the error rates of each recogniser and of the combination to ``{out_dir}/report``.
    """
    combined = combine_readings(_wide(spark, tables_dir))
    out = out_dir or new_workspace(spark, "combine_recognizers")
    reading_errors(combined).coalesce(1).write.mode("errorifexists").parquet(f"{out}/report")
    return combined.select("filename", "identity", "reading", "votes")
