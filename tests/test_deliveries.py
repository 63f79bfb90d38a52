"""Image formats against Spark's own decoder, and deliveries of new scans."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkframe.imaging.png import SIGNATURE, ImageError, decode_gray, encode_gray
from inkframe.operators import images as I
from inkframe.plans import deliveries as D
from inkframe.sources.files import read_scans


def raw_png(samples: list[bytes], width: int, height: int, depth: int, colour: int, interlace: int = 0) -> bytes:
    """A PNG of packed rows without filters."""
    chunk = lambda kind, body: struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    return (SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", width, height, depth, colour, 0, 0, interlace))
            + chunk(b"IDAT", zlib.compress(b"".join(b"\0" + row for row in samples))) + chunk(b"IEND", b""))


def test_sample_depths():
    assert decode_gray(raw_png([b"\x12\xff\xfe\x01"], 2, 1, 16, 0)).tolist() == [[0x12, 0xFE]]
    assert decode_gray(raw_png([b"\x40\xff\x80\x00\xc0\x01"], 1, 1, 16, 2)).tolist() == [[round(0.299 * 64 + 0.587 * 128 + 0.114 * 192)]]
    assert decode_gray(raw_png([b"\xa0"], 3, 1, 1, 0)).tolist() == [[255, 0, 255]]
    assert decode_gray(raw_png([b"\x1b", b"\x40"], 3, 2, 2, 0)).tolist() == [[0, 85, 170], [85, 0, 0]]
    assert decode_gray(raw_png([b"\x0f\x30"], 3, 1, 4, 0)).tolist() == [[0, 255, 51]]
    # The passes of an interlaced image of 3 x 3: corners of the first, then what lies between.
    assert decode_gray(raw_png([b"\x01", b"\x03", b"\x07\x09", b"\x02", b"\x08", b"\x04\x05\x06"], 3, 3, 8, 0, 1)).tolist() == [[1, 2, 3], [4, 5, 6], [7, 8, 9]]
    with pytest.raises(ImageError):
        decode_gray(raw_png([b"\x00"], 1, 1, 4, 2))


def uploads(spark, tables):
    return spark.read.parquet(f"{tables}/scan_uploads.parquet")


def test_all_formats_match_the_image_source(spark, mid_dir, tmp_path):
    files = uploads(spark, mid_dir).withColumn("path", F.concat(F.lit("file:/in/train/"), "upload_id", F.lit(".png")))
    (tmp_path / "train").mkdir()
    deep = set()
    for row in files.collect():
        (tmp_path / "train" / f"{row.upload_id}.png").write_bytes(row.content)
        if row.content[:8] == SIGNATURE and row.content[24:25] == b"\x10":
            deep.add(f"{row.upload_id}.png")
    spark.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    want = {r.filename: (r.height, r.width, r.pixels) for r in read_scans(spark, str(tmp_path)).where("error is null").collect()}
    spark.conf.unset("spark.sql.files.ignoreCorruptFiles")
    listed = I.list_files(files.withColumn("length", F.lit(0).cast("long"))).select("path", "split", "filename", "content")
    got = {r.filename: (r.height, r.width, r.pixels) for r in I.decode(I.as_png(listed)).where("error is null").collect()}
    same = lambda found: {name: image for name, image in found.items() if name not in deep}
    assert len(got) > 20 and same(got) == same(want) and deep <= set(got)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refresh_takes_the_newest_version_that_decodes(spark, tmp_path):
    image = lambda v: encode_gray(np.array([[v, 255], [255, v]], np.uint8))
    stored = spark.createDataFrame([("file:/s/train/A.png", None, image(1)), ("file:/s/train/B.png", None, image(2))], "path string, upload_id long, content binary")
    stored = D._preprocess(stored).select(D.INPUTS)
    sent = [(1, "file:/s/train/A.png", image(3)), (2, "file:/s/train/A.png", image(4)[:-20]), (3, "file:/s/test/C.GIF", image(5)), (4, "file:/s/test/D.txt", image(5)), (5, "file:/s/test/E.jpg", b"")]
    sent = spark.createDataFrame(sent, "upload_id long, path string, content binary")
    fresh = D.apply_delivery(stored, sent, f"{tmp_path}/1")
    assert sorted((r.path[8:], r.upload_id) for r in fresh.collect()) == [("test/C.GIF", 3), ("train/A.png", 1), ("train/B.png", None)]
    assert [r[:2] for r in rows(spark.read.parquet(f"{tmp_path}/1/quarantine"))] == [(2, "file:/s/train/A.png"), (5, "file:/s/test/E.jpg")]
    assert rows(D.apply_delivery(fresh, sent, f"{tmp_path}/2")) == rows(fresh)
    assert rows(D.apply_delivery(stored, sent.limit(0), f"{tmp_path}/3")) == rows(stored)
