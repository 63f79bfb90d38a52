"""Jobs over the scanned word images ``word_images`` (a binary-file listing).

The listing is read with only the columns a job needs, so ``content`` bytes
are scanned only by jobs that decode. Pixel work is narrow (no shuffle); the
only shuffles are the small per-split and per-level aggregations and the
manifest joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.functions.binning import equal_width_histogram
from inkframe.operators import images as I
from inkframe.plans import manifest
from inkframe.session import materialize, new_workspace, read_table, read_written

KEYS = ("split", "filename")


def _files(spark: SparkSession, tables_dir: str, with_content: bool = False) -> DataFrame:
    cols = ["path", "length"] + (["content"] if with_content else [])
    return read_table(spark, tables_dir, "word_images").select(*cols)


def list_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of the scan folders, with whether the recogniser would pick it up."""
    return I.list_files(_files(spark, tables_dir))


def _accepted_narrow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted files with their bytes, JPEG and GIF as PNG; the name test runs in the scan's own stage."""
    listed = I.list_files(_files(spark, tables_dir, with_content=True)).where("accepted")
    return I.as_png(listed.select("path", "split", "filename", "content"))


def decoded_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted files decoded, with ``error`` set (and no pixels) for those that do not decode."""
    return I.decode(_accepted_narrow(spark, tables_dir))


def decode_gray_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted files that decode, as 8-bit gray grids."""
    return (decoded_images(spark, tables_dir).where(F.col("error").isNull())
            .select("split", "filename", "height", "width", "pixels"))


def image_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split: image sizes, how many the 64 x 256 canvas crops or pads, and undecodable files."""
    d = decoded_images(spark, tables_dir)
    ok = F.col("error").isNull()
    h, w = F.col("height"), F.col("width")

    def n(cond):
        return F.count(F.when(ok & cond, True))

    return d.groupBy("split").agg(
        n(F.lit(True)).alias("n_images"), F.min("height").alias("min_height"), F.max("height").alias("max_height"),
        F.avg("height").alias("mean_height"), F.min("width").alias("min_width"),
        F.max("width").alias("max_width"), F.avg("width").alias("mean_width"),
        n((h > 64) | (w > 256)).alias("n_cropped"), n((h < 64) | (w < 256)).alias("n_padded"),
        F.count(F.when(~ok, True)).alias("n_undecodable"))


def otsu_binarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each gray image binarised at its own Otsu threshold, ink 255 on 0."""
    out = I.otsu_binarize(decode_gray_images(spark, tables_dir))
    return out.select("split", "filename", "height", "width", "threshold", "pixels")


def fixed_binarize(spark: SparkSession, tables_dir: str, cut: int = 120) -> DataFrame:
    """Each gray image cut at ``cut``: 0 at or below, 254 above."""
    return I.fixed_binarize(decode_gray_images(spark, tables_dir), cut)


def fit_canvas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Otsu-binarised images cropped or padded to 64 x 256 from the top-left corner."""
    return I.fit_canvas(otsu_binarize(spark, tables_dir)).select("split", "filename", "pixels")


def resize_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gray images stretched to 64 x 256 with bilinear interpolation."""
    return I.resize(decode_gray_images(spark, tables_dir)).select("split", "filename", "pixels")


def rotate_clockwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gray images turned a quarter clockwise."""
    return I.rotate_clockwise(decode_gray_images(spark, tables_dir))


def dilate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Otsu-binarised images thickened with an 18 x 18 maximum filter."""
    out = I.dilate(otsu_binarize(spark, tables_dir))
    return out.select("split", "filename", "height", "width", "pixels")


def ink_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding boxes of the outermost ink blobs of each Otsu-binarised image."""
    return I.ink_regions(otsu_binarize(spark, tables_dir))


def preprocessed_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable accepted files as 256 x 64 model inputs (not written)."""
    out = I.preprocess(_accepted_narrow(spark, tables_dir))
    return (out.where(F.col("error").isNull())
            .select("split", "filename", "height", "width", "threshold", "pixels"))


def ingest_word_images(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Preprocess every accepted image; write the cache by split, the quarantine and the missing-image report.

    Under the output folder: ``features`` (partitioned by split), ``quarantine``
    (``path, split, filename, reason``) and ``missing_images`` (cleaned manifest
    rows with no decodable image).
    """
    out = out_dir or new_workspace(spark, "ingest_word_images")
    # Decoded once into the checkpoint folder; the cache and the quarantine both read it.
    done = materialize(I.preprocess(_accepted_narrow(spark, tables_dir)))
    features = done.where(F.col("error").isNull()).drop("path", "error")
    (features
     .write.mode("errorifexists").partitionBy("split").parquet(f"{out}/features"))
    (done.where(F.col("error").isNotNull())
     .select("path", "split", "filename", F.col("error").alias("reason"))
     .write.mode("errorifexists").parquet(f"{out}/quarantine"))
    features = read_written(features, f"{out}/features")
    (manifest.cleaned_manifest(spark, tables_dir).join(features.select(*KEYS), list(KEYS), "left_anti")
     .write.mode("errorifexists").parquet(f"{out}/missing_images"))
    return features.select("split", "filename", "height", "width", "threshold", "pixels")


def model_input_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preprocessed images as 64 frames of 256 values in [0, 1], the recurrent model's input."""
    return I.model_frames(preprocessed_images(spark, tables_dir)).select("split", "filename", "frames")


def pixel_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histograms of pixel values, gray (as decoded) and binary (model inputs)."""
    counts = I.stage_pixel_counts(_accepted_narrow(spark, tables_dir))
    return equal_width_histogram(materialize(counts), "value", ["stage"], bins, weight="n")


def attach_images(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned manifest rows paired with their model inputs; rows without one are written aside."""
    out = out_dir or new_workspace(spark, "attach_images")
    rows = manifest.cleaned_manifest(spark, tables_dir)
    imgs = materialize(preprocessed_images(spark, tables_dir).select(*KEYS, "pixels"))  # decoded once, read twice
    rows.join(imgs.select(*KEYS), list(KEYS), "left_anti").write.mode("errorifexists").parquet(f"{out}/no_image")
    return rows.join(imgs, list(KEYS)).select("split", "filename", "identity", "row_idx", "pixels")


def orphan_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted scan files that no manifest row names (any split), such as stray copies."""
    files = I.list_files(_files(spark, tables_dir)).where("accepted")
    names = read_table(spark, tables_dir, "name_labels").select("split", "filename").distinct()
    return files.join(names, list(KEYS), "left_anti").select("path", "split", "filename", "size_bytes")


def duplicate_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose bytes are identical to another file's: ``path, group_size, first_path`` per copy.

    Bytes are compared by their SHA-256 digest, so none leave the scan.
    """
    files = _files(spark, tables_dir, with_content=True).where(F.col("length") > 0)
    keyed = files.select("path", F.sha2("content", 256).alias("digest"))
    groups = (keyed.groupBy("digest").agg(F.count("*").alias("group_size"), F.min("path").alias("first_path"))
              .where(F.col("group_size") > 1))
    return keyed.join(groups, "digest").select("path", "group_size", "first_path")


def build_training_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned labels that a model can learn with their model inputs, and an account of all other rows.

    Under the output folder: ``set`` (partitioned by split), ``rejects`` (each other training or
    validation row of the manifest with the first ``reason`` that applies: null_label, unreadable,
    too_long, unknown_char, no_image or bad_image) and ``counts`` per split and reason, null for kept rows.
    """
    out = out_dir or new_workspace(spark, "build_training_set")
    scans = materialize(I.preprocess(_accepted_narrow(spark, tables_dir)).select(*KEYS, "pixels", "error"))
    targets = manifest.ctc_targets(manifest.cleaned_manifest(spark, tables_dir))
    found = scans.select(*KEYS, F.col("error").isNull().alias("decoded"))
    missing = F.when(F.col("decoded").isNull(), "no_image").when(~F.col("decoded"), "bad_image")
    judged = materialize(targets.join(found, list(KEYS), "left")
                         .withColumn("reason", F.coalesce("reject_reason", missing)).drop("reject_reason", "decoded"))
    kept = judged.where("reason is null").join(scans.drop("error"), list(KEYS)).select(
        "split", "filename", "identity", "row_idx", "pixels", "label_ids", "label_len", "input_len")
    kept.write.mode("errorifexists").partitionBy("split").parquet(f"{out}/set")
    columns = ["split", "filename", "identity", "reason"]
    rejects = (manifest.uncleaned_rows(spark, tables_dir).select(columns)
               .unionByName(judged.where("reason is not null").select(columns)))
    rejects.write.mode("errorifexists").parquet(f"{out}/rejects")
    (judged.where("reason is null").select("split", "reason")
     .unionByName(read_written(rejects, f"{out}/rejects").select("split", "reason"))
     .groupBy("split", "reason").agg(F.count(F.lit(1)).alias("n"))
     .coalesce(1).write.mode("errorifexists").parquet(f"{out}/counts"))
    return read_written(kept, f"{out}/set").select(kept.columns)
