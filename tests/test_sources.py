"""File readers and writers on small files the tests write themselves."""

from __future__ import annotations

import os

import numpy as np

from inkframe.imaging.png import encode_gray
from inkframe.operators import cleaning
from inkframe.operators import images as I
from inkframe.sources import files


def test_manifest_csv_keeps_text_and_reads_markers(spark, tmp_path):
    # made-up manifest rows, with a missing label and a label that looks like a number marker
    path = tmp_path / "labels.csv"
    path.write_text("FILENAME,IDENTITY\nTRAIN_1.png,ANNA\nTRAIN_2.png,\nTRAIN_3.png,NAN\nTRAIN_4.png, bo \n")
    raw = files.read_manifest_csv(spark, str(path), "train")
    got = sorted(map(tuple, raw.collect()), key=repr)
    assert got == sorted([("train", "TRAIN_1.png", "ANNA"), ("train", "TRAIN_2.png", None),
                          ("train", "TRAIN_3.png", "NAN"), ("train", "TRAIN_4.png", " bo ")], key=repr)
    assert cleaning.read_manifest(raw).where("identity IS NULL").count() == 1


def test_manifest_csv_reads_quoted_fields(spark, tmp_path):
    path = tmp_path / "labels.csv"
    path.write_text('FILENAME,IDENTITY\na.png,"O""BRIEN"\nb.png,"LEE, ANN"\nc.png,"two\nlines"\n')
    rows = files.read_manifest_csv(spark, str(path), "train").collect()
    assert [r.identity for r in rows] == ['O"BRIEN', "LEE, ANN", "two\nlines"]


def test_table_round_trip_csv(spark, tmp_path):
    df = spark.createDataFrame([("a.png", " A ", "A", None, "")],
                               "filename string, identity string, crnn_predicted string, cnn_predicted string, "
                               "rnn_predicted string")
    files.write_table(df, str(tmp_path / "wide"), fmt="csv")
    back = files.read_predictions_csv(spark, str(tmp_path / "wide")).first()
    assert back["identity"] == " A " and back["crnn_predicted"] == "A" and back["cnn_predicted"] is None


def test_image_folder_listing_and_decode(spark, tmp_path):
    folder = tmp_path / "scans" / "train"
    folder.mkdir(parents=True)
    img = (np.arange(6 * 8).reshape(6, 8) * 5).astype(np.uint8)
    (folder / "TRAIN_1.png").write_bytes(encode_gray(img))
    (folder / "TRAIN_2.PNG").write_bytes(encode_gray(img)[:30])
    (folder / "TRAIN_3.png").write_bytes(b"")
    (folder / "notes.txt").write_bytes(b"made-up note")
    listed = files.list_image_folder(spark, str(tmp_path / "scans"))
    # zero-byte files are skipped by Spark's file scan
    assert sorted(os.path.basename(r["path"]) for r in listed.collect()) == ["TRAIN_1.png", "TRAIN_2.PNG",
                                                                              "notes.txt"]
    full = I.list_files(files.read_image_folder(spark, str(tmp_path / "scans")))
    decoded = I.decode(full.where("accepted")).collect()
    ok = [r for r in decoded if r["error"] is None]
    assert len(ok) == 1 and ok[0]["split"] == "train" and ok[0]["pixels"] == img.tobytes()
    assert [r["error"] for r in decoded if r["error"] is not None] == ["truncated"]


def test_feature_cache_partitions_by_split(spark, tmp_path):
    df = spark.createDataFrame([("train", "a.png", b"\x00"), ("validation", "b.png", b"\x01")],
                               "split string, filename string, pixels binary")
    back = files.write_feature_cache(df, str(tmp_path / "cache"))
    assert sorted(n for n in os.listdir(tmp_path / "cache") if n.startswith("split=")) == ["split=train",
                                                                                     "split=validation"]
    assert back.where("split = 'train'").count() == 1


def test_saved_predictions_with_other_headers(spark, tmp_path):
    # made-up rows with quotes, commas, line breaks and texts that look like missing values
    path = tmp_path / "saved.csv"
    path.write_bytes(b',CNNPredicted,FILENAME,IDENTITY,CRNNPredicted,RNNPredicted\n'
                     b'0," a, ""b""",x.png,NA,"two\r\nlines",\n1,\\,y.png,null,  ,nan\n')
    got = files.read_predictions_csv(spark, str(path))
    assert sorted(got.columns) == ["cnn_predicted", "crnn_predicted", "filename", "identity", "rnn_predicted"]
    rows = got.select("filename", "identity", "crnn_predicted", "cnn_predicted", "rnn_predicted").collect()
    assert sorted(map(tuple, rows)) == [("x.png", "NA", "two\r\nlines", ' a, "b"', None),
                                        ("y.png", "null", "  ", "\\", "nan")]


def test_scans_in_other_formats(spark, tmp_path):
    folder = tmp_path / "scans" / "train"
    folder.mkdir(parents=True)
    img = np.zeros((40, 150), dtype=np.uint8)
    img[:, 60:] = 200
    (folder / "a.png").write_bytes(encode_gray(img))
    (folder / "broken.png").write_bytes(encode_gray(img)[:20] + b"\x00" * 9)
    jvm = spark._jvm
    source = jvm.javax.imageio.ImageIO.read(jvm.java.io.File(str(folder / "a.png")))
    for kind in ("jpg", "gif"):
        assert jvm.javax.imageio.ImageIO.write(source, kind, jvm.java.io.File(str(folder / f"b.{kind}")))
    scans = files.read_scans(spark, str(tmp_path / "scans")).collect()
    found = {r["filename"]: r for r in scans}
    assert sorted(found) == ["a.png", "b.gif", "b.jpg", "broken.png"]
    assert found["broken.png"]["error"] and found["broken.png"]["pixels"] is None
    for name in ("a.png", "b.gif", "b.jpg"):
        row = found[name]
        got = np.frombuffer(row["pixels"], dtype=np.uint8).reshape(row["height"], row["width"])
        assert row["split"] == "train" and got.shape == img.shape and abs(got.astype(int) - img).mean() < 3
    inputs = I.model_inputs(files.read_scans(spark, str(tmp_path / "scans"))).collect()
    assert len(inputs) == 3 and all(len(r["pixels"]) == 64 * 256 for r in inputs)
