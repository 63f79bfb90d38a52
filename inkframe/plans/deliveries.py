"""Later deliveries of scan files: bring the stored model inputs up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.operators import images as I
from inkframe.operators.same_picture import same_pictures
from inkframe.session import materialize, new_workspace, read_table, read_written

INPUTS = ["path", "split", "filename", "upload_id", "height", "width", "pixels"]


def _preprocess(files: DataFrame) -> DataFrame:
    """Accepted files of a delivery as model inputs, with ``error`` for those that don't decode."""
    listed = I.list_files(files.withColumn("length", F.octet_length("content").cast("long"))).where("accepted")
    return materialize(I.preprocess(I.as_png(listed.select("path", "split", "filename", "upload_id", "content"))))


def first_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model inputs of the scan collection before any delivery, by path."""
    files = read_table(spark, tables_dir, "word_images").select("path", "content", F.lit(None).cast("long").alias("upload_id"))
    return _preprocess(files).where("error is null").select(INPUTS)


def apply_delivery(stored: DataFrame, uploads: DataFrame, out_dir: str) -> DataFrame:
    """``stored`` inputs with those of a delivery (``upload_id, path, content``) in place of older ones.

    Each path gets its newest version that decodes, so a broken upload never replaces a good file, and a
    delivery that comes again changes nothing. Writes ``inputs`` by split and ``quarantine`` with the
    uploads that don't decode to ``out_dir``; only uploaded files are decoded.
    """
    done = _preprocess(uploads.select("path", "content", "upload_id"))
    good = done.where("error is null")
    newest = good.groupBy("path").agg(F.max("upload_id").alias("upload_id"))
    newer = newest.join(stored.select("path", F.col("upload_id").alias("old")), "path", "left").where("old is null or upload_id > old")
    fresh = good.dropDuplicates(["path", "upload_id"]).join(newer.select("path", "upload_id"), ["path", "upload_id"])
    inputs = stored.select(INPUTS).join(newer.select("path"), "path", "left_anti").unionByName(fresh.select(INPUTS))
    inputs.write.mode("errorifexists").partitionBy("split").parquet(f"{out_dir}/inputs")
    (done.where("error is not null").select("upload_id", "path", F.col("error").alias("reason"))
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))
    return read_written(inputs, f"{out_dir}/inputs").select(INPUTS)


def refresh_model_inputs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model inputs of the scan collection after the delivery in ``scan_uploads``."""
    out = out_dir or new_workspace(spark, "refresh_model_inputs")
    return apply_delivery(first_inputs(spark, tables_dir), read_table(spark, tables_dir, "scan_uploads"), out)


def leaked_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation and test scans that show the same picture as a training scan, which flatters every accuracy figure."""
    inputs = refresh_model_inputs(spark, tables_dir)
    pairs = same_pictures(inputs.where("split != 'train'"), inputs.where("split = 'train'"))
    return pairs.withColumnRenamed("known_path", "train_path")
