"""Image operators: file listing in Spark columns, pixel work in Arrow-batched pandas UDFs.

An image travels as ``height int, width int, pixels binary`` (row-major
bytes). Every operator here is narrow: images are processed where the scan
put them, with no shuffle, so the work spreads over as many tasks as the file
listing has splits. The ingest UDF decodes, thresholds, fits and rotates in
one pass so each image crosses into Python once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import PandasUDFType, pandas_udf
from pyspark.sql.types import (ArrayType, BinaryType, DataType, FloatType, IntegerType, LongType, StringType,
                               StructField, StructType)

from inkframe.imaging import kernels as K
from inkframe.imaging.png import ImageError, decode_gray, encode_gray, to_gray
from inkframe.session import new_workspace

ACCEPTED_EXTENSIONS = ("png", "gif", "jpg")
#: Images that a task works on and hands back at a time, so that its memory doesn't grow with its rows.
IMAGES_AT_ONCE = 64

_IMAGE = StructType([StructField("height", IntegerType()), StructField("width", IntegerType()),
                     StructField("pixels", BinaryType())])
_DECODED = StructType(_IMAGE.fields + [StructField("error", StringType())])
_THRESHOLDED = StructType([StructField("threshold", IntegerType()), StructField("pixels", BinaryType())])
_INGESTED = StructType([StructField("height", IntegerType()), StructField("width", IntegerType()),
                        StructField("threshold", IntegerType()), StructField("pixels", BinaryType()),
                        StructField("error", StringType())])
_BOX = StructType([StructField(n, IntegerType()) for n in ("x", "y", "w", "h")])


def list_files(files: DataFrame) -> DataFrame:
    """``path, split, filename, extension, accepted, size_bytes`` from a binary-file listing.

    Other columns of ``files`` (such as the bytes) are carried along after these.
    """
    name = F.substring_index("path", "/", -1)
    folder = F.substring_index(F.substring_index("path", "/", -2), "/", 1)
    ext = F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    extra = [c for c in files.columns if c not in ("path", "length")]
    return files.select("path", folder.alias("split"), name.alias("filename"), ext.alias("extension"),
                        ext.isin(*ACCEPTED_EXTENSIONS).alias("accepted"), F.col("length").alias("size_bytes"),
                        *extra)


def _img(h: int, w: int, px: bytes) -> np.ndarray:
    return np.frombuffer(px, dtype=np.uint8).reshape(h, w)


def image_udf(schema: DataType) -> Callable:
    """Like ``pandas_udf`` for a function of whole columns, which here gets IMAGES_AT_ONCE rows of them at a time."""
    def wrap(fn: Callable) -> Callable:
        def pieces(batches: Iterator) -> Iterator:
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                for at in range(0, max(1, len(columns[0])), IMAGES_AT_ONCE):
                    yield fn(*(c.iloc[at:at + IMAGES_AT_ONCE] for c in columns))

        return pandas_udf(pieces, schema, PandasUDFType.SCALAR_ITER)
    return wrap


@image_udf(_DECODED)
def _decode(content: pd.Series) -> pd.DataFrame:
    out = []
    for data in content:
        try:
            g = decode_gray(data)
            out.append((g.shape[0], g.shape[1], g.tobytes(), None))
        except ImageError as err:
            out.append((None, None, None, str(err)))
    return pd.DataFrame(out, columns=["height", "width", "pixels", "error"])


def decode(listed: DataFrame, content: str = "content") -> DataFrame:
    """Add ``height, width, pixels`` (gray) and ``error`` (why a file did not decode, else null)."""
    d = _decode(F.col(content))
    return listed.withColumn("_d", d).select(
        *[c for c in listed.columns if c != content],
        F.col("_d.height").alias("height"), F.col("_d.width").alias("width"),
        F.col("_d.pixels").alias("pixels"), F.col("_d.error").alias("error"))


@image_udf(BinaryType())
def _gray(height: pd.Series, width: pd.Series, channels: pd.Series, data: pd.Series) -> pd.Series:
    return pd.Series([None if h < 1 else to_gray(np.frombuffer(px, dtype=np.uint8).reshape(h, w, c)[:, :, 2::-1]).tobytes()
                      for h, w, c, px in zip(height, width, channels, data)], dtype="object")


def gray_scans(listed: DataFrame) -> DataFrame:
    """Files with Spark's ``image`` column (blue, green, red) as :func:`decode` returns them."""
    size = [F.when(F.col("image.height") > 0, F.col(f"image.{c}")).alias(c) for c in ("height", "width")]
    pixels = _gray("image.height", "image.width", "image.nChannels", "image.data").alias("pixels")
    error = F.when(F.col("image.height") < 1, F.lit("not an image")).alias("error")
    return listed.select("path", "split", "filename", *size, pixels, error)


@image_udf(BinaryType())
def _as_png(height: pd.Series, width: pd.Series, pixels: pd.Series) -> pd.Series:
    return pd.Series([None if px is None else encode_gray(_img(int(h), int(w), px)) for h, w, px in zip(height, width, pixels)], dtype="object")


def as_png(listed: DataFrame) -> DataFrame:
    """The same files with the ``content`` of each JPEG and GIF (first frame) as a gray PNG; what does not decode stays.

    The bytes tell the format, not the name. Spark decodes JPEG and GIF from files alone, so their
    bytes are written to the shared checkpoint folder, one file for each distinct content. Listings
    without such files are read once more for their formats and are otherwise left as they are.
    """
    spark = listed.sparkSession
    start = F.substring("content", 1, 4)
    other = F.coalesce(start.startswith(F.lit(b"\xff\xd8\xff")) | (start == F.lit(b"GIF8")), F.lit(False))
    files = listed.where(other).withColumn("digest", F.concat(F.lit("sha-"), F.sha2("content", 256)))
    if files.isEmpty():
        return listed
    folder = new_workspace(spark, "scans")
    # Written as text, bytes stay as they are; a line break follows, which image formats ignore.
    distinct = files.select("digest", F.col("content").cast("string").alias("value")).dropDuplicates(["digest"])
    distinct.write.partitionBy("digest").text(folder)
    read = spark.read.format("image").options(dropInvalid=True, ignoreCorruptFiles=True).load(folder)
    gray = read.select("digest", "image.height", "image.width", _gray("image.height", "image.width", "image.nChannels", "image.data").alias("pixels"))
    gray = gray.select("digest", _as_png("height", "width", "pixels").alias("png"))
    files = files.join(gray, "digest", "left").withColumn("content", F.coalesce("png", "content"))
    return listed.where(~other).unionByName(files.select(listed.columns))


def model_inputs(decoded: DataFrame) -> DataFrame:
    """Decoded images as :func:`preprocess` makes them from files: 256 rows of 64 bytes each."""
    return rotate_clockwise(fit_canvas(otsu_binarize(decoded.where(F.col("error").isNull()).drop("error"))))


def _map_images(fn, schema: StructType):
    @image_udf(schema)
    def run(h: pd.Series, w: pd.Series, px: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([fn(_img(a, b, c)) for a, b, c in zip(h, w, px)],
                            columns=[f.name for f in schema.fields])
    return run


def _whole(img: np.ndarray) -> tuple[int, int, bytes]:
    return img.shape[0], img.shape[1], img.tobytes()


def _otsu(img):
    t, b = K.otsu_binarize(img)
    return t, b.tobytes()


_otsu_udf = _map_images(_otsu, _THRESHOLDED)
_fit_udf = _map_images(lambda img: _whole(K.fit_canvas(img)), _IMAGE)
_resize_udf = _map_images(lambda img: _whole(K.resize_bilinear(img)), _IMAGE)
_rotate_udf = _map_images(lambda img: _whole(K.rotate_clockwise(img)), _IMAGE)
_dilate_udf = _map_images(lambda img: _whole(K.max_filter(img)), _IMAGE)


def _args() -> list[Column]:
    return [F.col("height"), F.col("width"), F.col("pixels")]


def _replace(df: DataFrame, result: Column, fields: tuple[str, ...]) -> DataFrame:
    df = df.withColumn("_r", result)
    for f in fields:
        df = df.withColumn(f, F.col(f"_r.{f}"))
    return df.drop("_r")


def otsu_binarize(images: DataFrame) -> DataFrame:
    """Add ``threshold``; ``pixels`` become ink 255 where ``<= threshold``, else 0."""
    return _replace(images, _otsu_udf(*_args()), ("threshold", "pixels"))


def fixed_binarize(images: DataFrame, cut: int = K.FIXED_CUT) -> DataFrame:
    """``pixels`` become 0 at or below ``cut`` and 254 above it."""
    run = _map_images(lambda img: _whole(K.fixed_binarize(img, cut)), _IMAGE)
    return _replace(images, run(*_args()), ("pixels",))


def fit_canvas(images: DataFrame) -> DataFrame:
    return _replace(images, _fit_udf(*_args()), ("height", "width", "pixels"))


def resize(images: DataFrame) -> DataFrame:
    return _replace(images, _resize_udf(*_args()), ("height", "width", "pixels"))


def rotate_clockwise(images: DataFrame) -> DataFrame:
    return _replace(images, _rotate_udf(*_args()), ("height", "width", "pixels"))


def dilate(images: DataFrame) -> DataFrame:
    return _replace(images, _dilate_udf(*_args()), ("pixels",))


@image_udf(ArrayType(_BOX))
def _regions(h: pd.Series, w: pd.Series, px: pd.Series) -> pd.Series:
    return pd.Series([[dict(zip("xywh", box)) for box in K.ink_regions(_img(a, b, c))]
                      for a, b, c in zip(h, w, px)])


def ink_regions(binary: DataFrame, keys: tuple[str, ...] = ("split", "filename")) -> DataFrame:
    """One row per outermost ink blob: ``x, y, w, h`` of its bounding box."""
    return (binary.select(*keys, F.explode(_regions(*_args())).alias("b"))
            .select(*keys, "b.x", "b.y", "b.w", "b.h"))


@image_udf(_INGESTED)
def _ingest(content: pd.Series) -> pd.DataFrame:
    out = []
    for data in content:
        try:
            g = decode_gray(data)
        except ImageError as err:
            out.append((None, None, None, None, str(err)))
            continue
        t, b = K.otsu_binarize(g)
        out.append((g.shape[0], g.shape[1], t, K.rotate_clockwise(K.fit_canvas(b)).tobytes(), None))
    return pd.DataFrame(out, columns=["height", "width", "threshold", "pixels", "error"])


def preprocess(listed: DataFrame, content: str = "content") -> DataFrame:
    """Decode, Otsu-binarise, fit to 64 x 256 and rotate: 256 rows of 64 bytes per image.

    Adds ``height, width`` (original size), ``threshold``, ``pixels`` and ``error``.
    """
    return listed.withColumn("_i", _ingest(F.col(content))).select(
        *[c for c in listed.columns if c != content],
        *[F.col(f"_i.{f}").alias(f) for f in ("height", "width", "threshold", "pixels", "error")])


@image_udf(ArrayType(ArrayType(FloatType())))
def _frames(px: pd.Series) -> pd.Series:
    return pd.Series([list((np.frombuffer(p, dtype=np.uint8).reshape(64, 256) / np.float32(255.0))
                           .astype(np.float32)) for p in px])


def model_frames(images: DataFrame) -> DataFrame:
    """``frames``: 64 lists of 256 values ``byte / 255`` from the preprocessed bytes."""
    return images.withColumn("frames", _frames(F.col("pixels")))


_TALLIES = StructType([StructField("gray", ArrayType(LongType())), StructField("binary", ArrayType(LongType()))])


@image_udf(_TALLIES)
def _stage_tallies(content: pd.Series) -> pd.DataFrame:
    out = []
    for data in content:
        try:
            g = decode_gray(data)
        except ImageError:
            out.append((None, None))
            continue
        _, b = K.otsu_binarize(g)
        model_input = K.rotate_clockwise(K.fit_canvas(b))
        out.append((np.bincount(g.ravel(), minlength=256).astype(np.int64),
                    np.bincount(model_input.ravel(), minlength=256).astype(np.int64)))
    return pd.DataFrame(out, columns=["gray", "binary"])


def stage_pixel_counts(listed: DataFrame, content: str = "content") -> DataFrame:
    """``stage, value, n``: gray-level tallies of decoded images (``gray``) and of model inputs (``binary``).

    Each image is decoded once and tallied for both stages; Spark sums the
    256-value tallies with a partial aggregation.
    """
    t = listed.select(_stage_tallies(F.col(content)).alias("t"))
    stages = F.explode(F.array(F.struct(F.lit("gray").alias("stage"), F.col("t.gray").alias("c")),
                               F.struct(F.lit("binary").alias("stage"), F.col("t.binary").alias("c"))))
    per = t.select(stages.alias("s")).where(F.col("s.c").isNotNull())
    tallies = per.select("s.stage", F.posexplode("s.c").alias("value", "n"))
    return tallies.where(F.col("n") > 0).groupBy("stage", "value").agg(F.sum("n").alias("n"))
