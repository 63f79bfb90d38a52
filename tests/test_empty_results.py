"""Jobs that write and read back return an empty table, not an error, when no row is kept."""

from inkframe.plans import images, manifest
from inkframe.streaming import pen_streams


def test_manifest_with_test_rows_only(spark, small_dir, tmp_path):
    labels = spark.read.parquet(f"{small_dir}/name_labels.parquet")
    labels.where("split = 'test'").write.parquet(f"{tmp_path}/name_labels.parquet")
    assert manifest.clean_label_manifest(spark, str(tmp_path)).collect() == []
    assert manifest.build_ctc_targets(spark, str(tmp_path)).collect() == []


def test_no_readable_image(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/name_labels.parquet").write.parquet(f"{tmp_path}/name_labels.parquet")
    scans = spark.read.parquet(f"{small_dir}/word_images.parquet").limit(5)
    scans.selectExpr("path", "modification_time", "length", "unhex('00') content").write.parquet(f"{tmp_path}/word_images.parquet")
    assert images.ingest_word_images(spark, str(tmp_path)).collect() == []


def test_every_segment_undone(spark, small_dir, tmp_path):
    # A made-up canvas: one stroke, then undo.
    kinds = [("move", 5), ("move", 9), ("release", 9), ("undo", None)]
    rows = [(k, 1, k, kind, x, x, False, 2) for k, (kind, x) in enumerate(kinds)]
    events = spark.createDataFrame(rows, "event_id long, canvas_id long, seq long, kind string, x int, y int, eraser boolean, pen_width int")
    columns = spark.read.parquet(f"{small_dir}/pen_events.parquet").columns
    (tmp_path / "in").mkdir()
    events.selectExpr("*", "timestamp'2026-01-01 00:00:00' ts").select(columns).coalesce(1).write.parquet(f"{tmp_path}/written")
    next((tmp_path / "written").glob("part-*.parquet")).rename(tmp_path / "in/pen_events.parquet")
    assert pen_streams.replay_strokes_stream(spark, f"{tmp_path}/in").collect() == []
