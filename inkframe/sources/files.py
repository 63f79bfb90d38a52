"""Readers and writers for the files the jobs start from and publish.

- Label manifests and saved prediction tables are CSV files with a header;
  every column is read as text (a label like ``NAN`` must stay text).
- Image folders are read with Spark's ``binaryFile`` source, giving the same
  ``path, modification_time, length, content`` listing the image jobs take.
  Listing without ``content`` never reads the file bytes. Spark's file scan
  skips zero-byte files, so an empty file never appears in such a listing.
- Tables are written as Parquet by default (CSV on request), and feature
  caches are partitioned by split so a job reads only the splits it needs.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.operators.images import gray_scans, list_files
from inkframe.session import read_written
from inkframe.sources.csv_records import CSV, read_csv_records


def _lower_names(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.strip().lower() for c in df.columns])


def read_manifest_csv(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """A label CSV (``FILENAME, IDENTITY`` header, any case) as ``split, filename, identity``.

    ``split`` names the split when the file holds one split only; otherwise the
    file must carry a ``split`` column.
    """
    raw = _lower_names(spark.read.options(**CSV, multiLine=True, lineSep="\n").csv(path))
    if split is not None:
        raw = raw.withColumn("split", F.lit(split))
    return raw.select("split", "filename", "identity")


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """A saved wide prediction table: ``filename``, ``identity`` and its ``*_predicted`` columns, as text.

    Columns are found by name, in any order and case; ``CRNNPredicted`` is read as ``crnn_predicted``
    and likewise for other models. Further columns, such as row numbers, are left out.
    """
    raw = read_csv_records(spark, path)
    names = [re.sub(r"_?predicted$", "_predicted", c.strip().lower()) for c in raw.columns]
    kept = [c for c in names if c in ("filename", "identity") or c.endswith("_predicted")]
    return raw.toDF(*names).select(*kept)


def list_image_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """``path, modification_time, length`` of every file under ``folder`` (bytes not read)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", recursive).load(folder)
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length")


def read_image_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """``path, modification_time, length, content`` of every file under ``folder``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", recursive).load(folder)
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def read_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Scans under ``folder`` as gray grids: ``path, split, filename, height, width, pixels, error``.

    Spark's image source decodes PNG, JPEG, GIF and BMP files. Files with an accepted name that are no
    image have ``error`` set and no pixels.
    """
    files = (spark.read.format("image").options(dropInvalid=False, recursiveFileLookup=True).load(folder)
             .select(F.col("image.origin").alias("path"), F.lit(None).cast("long").alias("length"), "image"))
    return gray_scans(list_files(files).where("accepted"))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> None:
    """Write a result table; never replaces an existing one."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV).csv(path)
    else:
        writer.format(fmt).save(path)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's path object for ``path`` and the file system that holds it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    found, store = _file_system(spark, path)
    return store.exists(found)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Put ``df``, which may read the table at ``path``, in that table's place.

    The new version is written whole beside the old one before the two change places, so a failed
    write leaves the old table as it was. The old version is kept as ``{path}.old-<id>``.
    """
    spark, run = df.sparkSession, uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{path}.new-{run}")
    target, store = _file_system(spark, path)
    new, old = (_file_system(spark, f"{path}.{kind}-{run}")[0] for kind in ("new", "old"))
    if store.exists(target) and not store.rename(target, old):
        raise OSError(f"could not set the old version of {path} aside")
    if not store.rename(new, target):
        store.rename(old, target)
        raise OSError(f"could not put the new version of {path} in place")
    spark.catalog.refreshByPath(path)
    return read_written(df, path)


def write_feature_cache(features: DataFrame, path: str) -> DataFrame:
    """Write preprocessed images partitioned by ``split`` and return the cached table."""
    write_table(features, path, partition_by=("split",))
    return read_written(features, path)
