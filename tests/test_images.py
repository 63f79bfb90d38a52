"""Image jobs: the listing against reference SQL, kernels against brute force, PNG round trips."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from conftest import assert_same_rows, duck
from inkframe.imaging import kernels as K
from inkframe.imaging.png import SIGNATURE, ImageError, decode_gray
from inkframe.operators import images as I
from inkframe.plans import images as Q
from inkframe.plans import images_sql as S


@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_listing_matches_reference_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(Q.list_image_files(spark, tables), duck(tables), S.LIST_IMAGE_FILES_SQL)


def _png(px: np.ndarray, colour: int, filters: list[int]) -> bytes:
    """A PNG of ``px`` (h x w x channels) written with the given row filter per row."""
    h, w, ch = px.shape
    bpp, stride = ch, w * ch
    flat = px.reshape(h, stride).astype(np.int64)
    out = b""
    for r in range(h):
        cur, up = flat[r], flat[r - 1] if r else np.zeros(stride, dtype=np.int64)
        left = np.concatenate((np.zeros(bpp, dtype=np.int64), cur[:-bpp]))
        ul = np.concatenate((np.zeros(bpp, dtype=np.int64), up[:-bpp]))
        f = filters[r % len(filters)]
        if f == 0:
            pred = np.zeros(stride, dtype=np.int64)
        elif f == 1:
            pred = left
        elif f == 2:
            pred = up
        elif f == 3:
            pred = (left + up) // 2
        else:
            p = left + up - ul
            pa, pb, pc = abs(p - left), abs(p - up), abs(p - ul)
            pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, up, ul))
        out += bytes([f]) + ((cur - pred) % 256).astype(np.uint8).tobytes()

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    return (SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(out)) + chunk(b"IEND", b""))


@pytest.mark.parametrize("colour,channels", [(0, 1), (2, 3), (4, 2), (6, 4)])
def test_png_round_trip_all_filters(colour, channels):
    rng = np.random.default_rng(colour)
    px = rng.integers(0, 256, size=(7, 9, channels), dtype=np.uint8)
    got = decode_gray(_png(px, colour, [0, 1, 2, 3, 4]))
    if channels in (1, 2):
        want = px[:, :, 0]
    else:
        r, g, b = (px[:, :, i].astype(np.int64) for i in range(3))
        want = np.floor(0.299 * r + 0.587 * g + 0.114 * b + 0.5 + 1e-9).astype(np.uint8)
    assert np.array_equal(got, want)


def test_png_rejects_broken_bytes():
    good = _png(np.zeros((3, 3, 1), dtype=np.uint8), 0, [0])
    for bad in (b"", good[:20], good[:-30], b"GIF89a" + b"\x00" * 20):
        with pytest.raises(ImageError):
            decode_gray(bad)


def _otsu_brute(img):
    v = img.ravel().astype(np.float64)
    best, arg = -1.0, 0
    for t in range(256):
        a, b = v[v <= t], v[v > t]
        if len(a) == 0 or len(b) == 0:
            s = 0.0
        else:
            s = (len(a) / len(v)) * (len(b) / len(v)) * (a.mean() - b.mean()) ** 2
        if s > best + 1e-9 * max(best, 1.0):
            best, arg = s, t
    return arg


@pytest.mark.parametrize("seed", range(5))
def test_otsu_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    img = rng.integers(0, 256, size=(6, 11), dtype=np.uint8)
    assert K.otsu_threshold(img) == _otsu_brute(img)
    assert K.otsu_threshold(np.full((3, 3), 7, dtype=np.uint8)) == 0


def test_resize_and_dilate_match_brute_force():
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, size=(37, 150), dtype=np.uint8)
    got = K.resize_bilinear(img).astype(int)
    h, w = img.shape
    for r in range(0, 64, 7):
        for c in range(0, 256, 13):
            y = min(max((r + 0.5) * h / 64 - 0.5, 0), h - 1)
            x = min(max((c + 0.5) * w / 256 - 0.5, 0), w - 1)
            y0, x0 = int(y), int(x)
            y1, x1 = min(y0 + 1, h - 1), min(x0 + 1, w - 1)
            fy, fx = y - y0, x - x0
            v = ((img[y0, x0] * (1 - fx) + img[y0, x1] * fx) * (1 - fy)
                 + (img[y1, x0] * (1 - fx) + img[y1, x1] * fx) * fy)
            assert abs(got[r, c] - v) <= 1
    small = rng.integers(0, 256, size=(25, 31), dtype=np.uint8)
    dil = K.max_filter(small)
    for r in range(25):
        for c in range(31):
            assert dil[r, c] == small[max(r - 9, 0):r + 9, max(c - 9, 0):c + 9].max()
    assert (dil >= small).all()


def _regions_brute(ink):
    h, w = ink.shape

    def flood(mask, start, steps):
        seen, todo = {start}, [start]
        while todo:
            r, c = todo.pop()
            for dr, dc in steps:
                q = (r + dr, c + dc)
                if 0 <= q[0] < h and 0 <= q[1] < w and mask[q] and q not in seen:
                    seen.add(q)
                    todo.append(q)
        return seen

    eight = [(a, b) for a in (-1, 0, 1) for b in (-1, 0, 1) if (a, b) != (0, 0)]
    four = [(-1, 0), (1, 0), (0, -1), (0, 1)]
    outside = set()
    for r in range(h):
        for c in range(w):
            if not ink[r, c] and (r in (0, h - 1) or c in (0, w - 1)) and (r, c) not in outside:
                outside |= flood(~ink, (r, c), four)
    done, boxes = set(), []
    for r in range(h):
        for c in range(w):
            if ink[r, c] and (r, c) not in done:
                blob = flood(ink, (r, c), eight)
                done |= blob
                touches = any(p[0] in (0, h - 1) or p[1] in (0, w - 1) or
                              any((p[0] + a, p[1] + b) in outside for a, b in four) for p in blob)
                if touches:
                    ys, xs = [p[0] for p in blob], [p[1] for p in blob]
                    boxes.append((min(xs), min(ys), max(xs) - min(xs) + 1, max(ys) - min(ys) + 1))
    return sorted(boxes)


@pytest.mark.parametrize("seed", range(8))
def test_ink_regions_match_flood_fill(seed):
    rng = np.random.default_rng(seed)
    img = np.where(rng.random((14, 19)) < 0.35, 255, 0).astype(np.uint8)
    if seed == 0:  # a ring with a dot inside its hole
        img[:] = 0
        img[2:9, 2:9] = 255
        img[3:8, 3:8] = 0
        img[5, 5] = 255
    assert sorted(K.ink_regions(img)) == _regions_brute(img == 255)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_image_jobs_agree(spark, request, which, tmp_path):
    small_dir = request.getfixturevalue(which)
    listed = {r["path"]: r for r in Q.list_image_files(spark, small_dir).collect()}
    gray = {(r["split"], r["filename"]): r for r in Q.decode_gray_images(spark, small_dir).collect()}
    raw = {r["path"]: r["content"] for r in spark.read.parquet(f"{small_dir}/word_images.parquet").collect()}
    want = {}
    for path, r in listed.items():
        if r["accepted"]:
            try:
                want[(r["split"], r["filename"])] = decode_gray(raw[path])
            except ImageError:
                pass
    assert set(gray) == set(want)
    for k, img in want.items():
        assert (gray[k]["height"], gray[k]["width"]) == img.shape and gray[k]["pixels"] == img.tobytes()
    ingested = {(r["split"], r["filename"]): r for r in
                Q.ingest_word_images(spark, small_dir, str(tmp_path / "ingest")).collect()}
    assert set(ingested) == set(want)
    for k, img in want.items():
        t, b = K.otsu_binarize(img)
        assert ingested[k]["threshold"] == t
        assert ingested[k]["pixels"] == np.rot90(K.fit_canvas(b), -1).tobytes()
    quarantined = spark.read.parquet(str(tmp_path / "ingest" / "quarantine")).count()
    assert quarantined == sum(1 for r in listed.values() if r["accepted"]) - len(want)
    hist = Q.pixel_histogram(spark, small_dir).groupBy("stage").agg(F.sum("n").alias("n"))
    totals = {r["stage"]: r["n"] for r in hist.collect()}
    assert totals == {"gray": sum(i.size for i in want.values()), "binary": 16384 * len(want)}
    frames = Q.model_input_frames(spark, small_dir).first()
    assert len(frames["frames"]) == 64 and all(len(f) == 256 for f in frames["frames"])
    fixed = {(r["split"], r["filename"]): r["pixels"] for r in Q.fixed_binarize(spark, small_dir).collect()}
    for k, img in want.items():
        assert fixed[k] == np.where(img <= 120, 0, 254).astype(np.uint8).tobytes()


def test_size_profile(spark, small_dir):
    prof = {r["split"]: r for r in Q.image_size_profile(spark, small_dir).collect()}
    gray = Q.decode_gray_images(spark, small_dir).collect()
    for split, r in prof.items():
        mine = [g for g in gray if g["split"] == split]
        assert r["n_images"] == len(mine)
        assert r["n_cropped"] == sum(1 for g in mine if g["height"] > 64 or g["width"] > 256)
        assert r["n_padded"] == sum(1 for g in mine if g["height"] < 64 or g["width"] < 256)


def test_attach_images(spark, small_dir, tmp_path):
    pairs = Q.attach_images(spark, small_dir, str(tmp_path / "attach"))
    missing = spark.read.parquet(str(tmp_path / "attach" / "no_image")).count()
    from inkframe.plans import manifest
    assert pairs.count() + missing == manifest.cleaned_manifest(spark, small_dir).count()


def test_rotate_four_times_is_identity():
    img = np.arange(12, dtype=np.uint8).reshape(3, 4)
    out = img
    for _ in range(4):
        out = K.rotate_clockwise(out)
    assert np.array_equal(out, img)
    assert K.rotate_clockwise(np.array([[1, 2, 3], [4, 5, 6]])).tolist() == [[4, 1], [5, 2], [6, 3]]


@pytest.mark.parametrize("which", ["small_dir", "mid_dir"])
def test_orphans_and_duplicates_match_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    files = spark.read.parquet(f"{tables}/word_images.parquet").collect()
    names = {(r["split"], r["filename"]) for r in spark.read.parquet(f"{tables}/name_labels.parquet").collect()}
    listed = {r["path"]: r for r in Q.list_image_files(spark, tables).collect()}
    want_orphans = {p for p, r in listed.items() if r["accepted"] and (r["split"], r["filename"]) not in names}
    assert {r["path"] for r in Q.orphan_images(spark, tables).collect()} == want_orphans
    by_bytes = {}
    for r in files:
        if r["length"] > 0:
            by_bytes.setdefault(bytes(r["content"]), []).append(r["path"])
    want = {(p, len(g), min(g)) for g in by_bytes.values() if len(g) > 1 for p in g}
    assert set(map(tuple, Q.duplicate_scans(spark, tables).collect())) == want


def test_pixel_jobs_return_each_files_own_result(spark, small_dir):
    """Every image job against the kernels, which the tests above hold to brute force, on each file."""
    files = spark.read.parquet(f"{small_dir}/word_images.parquet").collect()
    gray = {}
    for r in files:
        split, name = r["path"].split("/")[-2:]
        if name.lower().endswith((".png", ".gif", ".jpg")):
            try:
                gray[split, name] = decode_gray(r["content"])
            except ImageError:
                continue
    assert gray
    binary = {k: K.otsu_binarize(g)[1] for k, g in gray.items()}
    wants = {
        Q.otsu_binarize: binary,
        Q.fit_canvas: {k: K.fit_canvas(b) for k, b in binary.items()},
        Q.dilate_images: {k: K.max_filter(b) for k, b in binary.items()},
        Q.resize_images: {k: K.resize_bilinear(g) for k, g in gray.items()},
        Q.rotate_clockwise: {k: np.rot90(g, -1) for k, g in gray.items()},
    }
    for job, want in wants.items():
        got = {(r["split"], r["filename"]): bytes(r["pixels"]) for r in job(spark, small_dir).collect()}
        assert got == {k: px.tobytes() for k, px in want.items()}, job.__name__
    boxes = sorted((r["split"], r["filename"], r["x"], r["y"], r["w"], r["h"]) for r in Q.ink_regions(spark, small_dir).collect())
    assert boxes == sorted((*k, *map(int, box)) for k, b in binary.items() for box in K.ink_regions(b))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_training_set_accounts_for_every_row(spark, request, which, tmp_path):
    tables = request.getfixturevalue(which)
    kept = Q.build_training_set(spark, tables, str(tmp_path / "out"))
    rejects = spark.read.parquet(str(tmp_path / "out" / "rejects"))
    counts = {(r["split"], r["reason"]): r["n"] for r in spark.read.parquet(str(tmp_path / "out" / "counts")).collect()}
    n_rows = spark.read.parquet(f"{tables}/name_labels.parquet").where("split in ('train', 'validation')").count()
    assert kept.count() + rejects.count() == n_rows == sum(counts.values())
    images = {(r["split"], r["filename"]): r["pixels"] for r in Q.preprocessed_images(spark, tables).collect()}
    for r in kept.collect():
        assert r["pixels"] == images[r["split"], r["filename"]]
        assert len(r["label_ids"]) == 24 and -1 not in r["label_ids"][:r["label_len"]] and r["input_len"] == 62
    assert kept.select("split", "row_idx").distinct().count() == kept.count()
    for r in rejects.where("reason in ('no_image', 'bad_image')").collect():
        assert (r["split"], r["filename"]) not in images


def test_images_are_handled_few_at_a_time(spark):
    together = I.image_udf(LongType())(lambda rows: rows * 0 + len(rows))
    sizes = [r.n for r in spark.range(0, 1000, 1, 1).select(together("id").alias("n")).collect()]
    assert len(sizes) == 1000 and max(sizes) == I.IMAGES_AT_ONCE
