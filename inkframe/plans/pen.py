"""Batch jobs over the drawing-pad event log ``pen_events``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.operators import drawings, pen
from inkframe.session import new_workspace, read_table

COLUMNS = ("event_id", "canvas_id", "seq", "ts", "kind", "x", "y", "eraser", "pen_width")


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pen_events").select(*COLUMNS)


def validate_pen_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag malformed events; write valid ones to ``clean`` and the rest to ``quarantine``."""
    out = out_dir or new_workspace(spark, "validate_pen_events")
    checked = pen.validate(read_events(spark, tables_dir))
    checked.write.mode("errorifexists").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    (checked.where("valid").drop("valid", "reason")
     .write.mode("errorifexists").parquet(f"{out}/clean"))
    (checked.where(~F.col("valid")).drop("valid")
     .write.mode("errorifexists").parquet(f"{out}/quarantine"))
    return checked.select("event_id", "canvas_id", "seq", "kind_norm", "valid", "reason")


def stroke_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every segment drawn on each canvas, ignoring undo."""
    return pen.segments(read_events(spark, tables_dir))


def apply_undo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each drawn segment with whether it survives its canvas's undo events."""
    return pen.marked_segments(read_events(spark, tables_dir)).select("canvas_id", "seq", "survived")


def surviving_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments still visible after undo, computed as one batch."""
    return pen.surviving_segments(read_events(spark, tables_dir))


def canvas_session_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per canvas activity summary."""
    return pen.session_stats(read_events(spark, tables_dir))


def render_drawings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each canvas as it stood at every predict event, as the image that a recogniser reads."""
    return drawings.render(read_events(spark, tables_dir))
