"""Jobs over the raw label manifest ``name_labels``.

The cleaning job publishes three tables under its output folder: ``cleaned``
(partitioned by split), ``rejects`` (with ``reason``) and ``counts``. Jobs that
build on the cleaned manifest (ranges, encodings, targets, profiles of clean
labels) run the same cleaning plan.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkframe.alphabet import INPUT_LEN, MAX_LABEL_LEN
from inkframe.functions.labels import count_unknown, decode_label, encode_label, pad_label
from inkframe.operators import cleaning, profiling
from inkframe.operators.predictions import join_truth as join_truth_op
from inkframe.operators.predictions import unpivot_models
from inkframe.session import new_workspace, read_table, read_written

TABLE = "name_labels"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TABLE).select(*cleaning.MANIFEST_COLUMNS)


def _read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.read_manifest(_raw(spark, tables_dir))


def cleaned_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, renumbered train and validation manifest (not written)."""
    return cleaning.clean_manifest(_raw(spark, tables_dir))


def cleaned_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned manifest without row numbers, which cost a shuffle."""
    return cleaning.clean_tagged(cleaning.tag_for_cleaning(_raw(spark, tables_dir)), numbered=False)


def uncleaned_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and validation rows that cleaning drops, with the ``reason``."""
    return cleaning.tag_for_cleaning(_raw(spark, tables_dir)).where(F.col("reason").isNotNull())


def clean_label_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the train and validation manifest; write cleaned rows, rejects and counts.

    Returns the cleaned table as written (``split, filename, identity, row_idx``).
    """
    out = out_dir or new_workspace(spark, "clean_label_manifest")
    tagged = cleaning.tag_for_cleaning(_raw(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cleaned = cleaning.clean_tagged(tagged)
        cleaned.write.mode("errorifexists").partitionBy("split").parquet(f"{out}/cleaned")
        (tagged.where(F.col("reason").isNotNull())
         .select("split", "filename", "identity", "reason")
         .write.mode("errorifexists").parquet(f"{out}/rejects"))
        cleaning.cleaning_counts(tagged).coalesce(1).write.mode("errorifexists").parquet(f"{out}/counts")
    finally:
        tagged.unpersist()
    return read_written(cleaned, f"{out}/cleaned").select("split", "filename", "identity", "row_idx")


def read_label_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir)


def drop_null_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_nulls(_read(spark, tables_dir))


def unreadable_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.unreadable_rows(_raw(spark, tables_dir))


def drop_unreadable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_unreadable(_raw(spark, tables_dir))


def cleaning_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.row_outcome_counts(_read(spark, tables_dir))


def null_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_counts(_read(spark, tables_dir))


def label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_profile(_read(spark, tables_dir), cleaning.MANIFEST_COLUMNS)


def split_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.quality_report(_read(spark, tables_dir))


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.conflicting_labels(_read(spark, tables_dir))


def _ranked(labels: DataFrame, n: int, descending: bool = False) -> DataFrame:
    """The ``n`` first or last rows of each split with their ``place`` from 1; every task passes on ``n`` a split at most."""
    order = [F.col(c).desc() if descending else F.col(c) for c in ("filename", "identity")]
    return labels.withColumn("place", F.row_number().over(Window.partitionBy("split").orderBy(*order))).where(F.col("place") <= n)


def first_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Rows with ``row_idx < n`` of each cleaned split."""
    return _ranked(cleaned_labels(spark, tables_dir), n).select(
        "split", "filename", "identity", (F.col("place") - 1).cast("long").alias("row_idx"))


def last_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the largest ``row_idx`` of each cleaned split."""
    labels = cleaned_labels(spark, tables_dir)
    sizes = labels.groupBy("split").agg(F.count(F.lit(1)).alias("size"))
    return _ranked(labels, n, descending=True).join(sizes, "split").select(
        "split", "filename", "identity", (F.col("size") - F.col("place")).alias("row_idx"))


def row_range(spark: SparkSession, tables_dir: str, split: str = "train", start: int = 0,
              size: int = 30_000) -> DataFrame:
    """Cleaned rows of ``split`` with ``start <= row_idx < start + size``."""
    cleaned = cleaned_manifest(spark, tables_dir)
    return cleaned.where((F.col("split") == split) & (F.col("row_idx") >= start) & (F.col("row_idx") < start + size))


def label_char_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.char_frequency(cleaned_labels(spark, tables_dir))


def top_names(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return profiling.top_names(cleaned_labels(spark, tables_dir), k)


def approx_distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct_names(cleaned_labels(spark, tables_dir))


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class ids of every cleaned label, -1 for unknown characters."""
    cleaned = cleaned_manifest(spark, tables_dir)
    ids = cleaned.select("split", "row_idx", "filename", encode_label(F.col("identity")).alias("ids"))
    return ids.withColumn("n_unknown", count_unknown(F.col("ids")))


def decode_label_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text back from the class ids, and whether it equals the cleaned label."""
    cleaned = cleaned_manifest(spark, tables_dir)
    text = decode_label(encode_label(F.col("identity")))
    return cleaned.select("split", "row_idx", text.alias("text"), (text == F.col("identity")).alias("round_trip"))


def ctc_targets(cleaned: DataFrame, max_len: int = MAX_LABEL_LEN) -> DataFrame:
    """Padded CTC targets with ``reject_reason`` for labels a model cannot learn; ``row_idx`` stays if given."""
    ids = encode_label(F.col("identity"))
    label_len = F.length(F.col("identity")).cast("int")
    reason = (F.when(label_len > max_len, F.lit("too_long"))
              .when(F.array_contains(ids, F.lit(-1)), F.lit("unknown_char")))
    with_reason = cleaned.select("*", label_len.alias("label_len"), reason.alias("reject_reason"),
                                 ids.alias("_ids"))
    return with_reason.select(
        "split", "filename", "identity", *[c for c in cleaned.columns if c == "row_idx"],
        F.when(F.col("reject_reason").isNull(), pad_label(F.col("_ids"), max_len)).alias("label_ids"),
        "label_len", F.lit(INPUT_LEN).cast("int").alias("input_len"), "reject_reason",
    )


def build_ctc_targets(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write CTC targets of the cleaned training splits and the reject counts; return the targets."""
    out = out_dir or new_workspace(spark, "build_ctc_targets")
    targets = ctc_targets(cleaned_labels(spark, tables_dir))
    targets.write.mode("errorifexists").partitionBy("split").parquet(f"{out}/targets")
    targets = read_written(targets, f"{out}/targets")
    (targets.where(F.col("reject_reason").isNotNull()).groupBy("split", "reject_reason")
     .agg(F.count(F.lit(1)).alias("n")).coalesce(1).write.mode("errorifexists").parquet(f"{out}/rejected"))
    return targets.select("split", "filename", "identity", "label_ids", "label_len", "input_len", "reject_reason")


def join_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form predictions with the cleaned manifest's label, by filename."""
    predictions = unpivot_models(read_table(spark, tables_dir, "recognized_names"))
    return join_truth_op(predictions, cleaned_labels(spark, tables_dir))
