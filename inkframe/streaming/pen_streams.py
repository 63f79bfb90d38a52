"""Structured Streaming jobs over arriving pen events.

Events may arrive twice, and after any number of later events of their canvas; all are applied,
and the streamed result equals the batch one.

- Surviving segments and drawings keep each canvas in the state store
  (:mod:`inkframe.streaming.canvas_state`), so that a batch replays only what its events change.
- Activity windows keep a ``ledger`` of every distinct event, partitioned by event day and
  micro-batch. A batch keeps only events whose id is not in the ledger yet (copies of an event
  share its day, so the lookup reads only the folders of the batch's days), then writes them to
  its own ``batch_id`` partition. Touched windows are counted again from the ledger.

Results are written as ``versions``, tagged with the batch id; the current result takes each
key's latest version. A batch repeated after a restart overwrites what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inkframe.operators import pen
from inkframe.session import new_workspace
from inkframe.streaming.canvas_state import BLOCK_EVENTS, CanvasProcessor, Drawings, Survivors

PEN_SCHEMA = ("event_id bigint, canvas_id bigint, seq bigint, ts timestamp, kind string, x int, y int, "
              "eraser boolean, pen_width int")
WINDOW = "10 minutes"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_pen_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                    files_per_batch: int = 1) -> DataFrame:
    """Pen events arriving as Parquet files in ``folder``, ``files_per_batch`` files per micro-batch."""
    return (spark.readStream.schema(PEN_SCHEMA).option("pathGlobFilter", file_glob)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def read_pen_table_stream(spark: SparkSession, tables_dir: str, bytes_per_batch: int = 32 << 20) -> DataFrame:
    """The pen event table, one file or a folder of them, as a stream of about ``bytes_per_batch`` per micro-batch."""
    # Spark's streams take a single file only by a pattern.
    return (spark.readStream.schema(PEN_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(f"{tables_dir.rstrip('/')}/pen_events.parque[t]"))


def _read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _ledger_append(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Write this batch's new distinct events to the ledger; return them."""
    spark = batch.sparkSession
    fresh = batch.withColumn("day", F.to_date("ts")).dropDuplicates(["event_id"])
    ledger_path = f"{folder}/ledger"
    ledger = _read_if_present(spark, ledger_path)
    if ledger is not None:
        # The batch's days (at most the calendar span of the data) prune the ledger to those folders.
        days = [r["day"] for r in fresh.select("day").distinct().collect()]
        seen = ledger.where(F.col("day").isin(days) & (F.col("batch_id") < batch_id)).select("day", "event_id")
        fresh = fresh.join(seen, ["day", "event_id"], "left_anti")
    (fresh.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(ledger_path))
    return (spark.read.parquet(ledger_path).where(F.col("batch_id") == batch_id)
            .drop("batch_id"))


def _ledger(spark: SparkSession, folder: str, upto_batch: int, days: list | None = None) -> DataFrame:
    """All events up to a batch; of some days only, if given, whose folders alone are then read."""
    events = spark.read.parquet(f"{folder}/ledger").where(F.col("batch_id") <= upto_batch)
    return (events if days is None else events.where(F.col("day").isin(days))).drop("batch_id", "day")


def _write_version(rows: DataFrame, batch_id: int, folder: str) -> None:
    # Written as a folder of its own: a batch without rows then leaves a file with its columns all the same.
    rows.write.mode("overwrite").parquet(f"{folder}/versions/batch_id={batch_id}")


def _write_touched(folder: str, batch_id: int, touched: DataFrame) -> None:
    touched.write.mode("overwrite").parquet(f"{folder}/touched/batch_id={batch_id}")


def current(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """Latest version of every key: rows of the last batch that touched it."""
    touched = spark.read.parquet(f"{folder}/touched")
    latest = touched.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    versions = spark.read.parquet(f"{folder}/versions")
    return versions.join(latest, [*keys, "batch_id"]).drop("batch_id")


def _windows_batch(folder: str) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed = F.window("ts", WINDOW).start.alias("window_start")
        fresh = _ledger_append(batch, batch_id, folder)
        touched = fresh.select("canvas_id", keyed).distinct()
        # A ten-minute window never crosses a UTC day.
        days = [r["day"] for r in fresh.select("day").distinct().collect()]
        events = _ledger(spark, folder, batch_id, days).select("*", keyed).join(
            touched, ["canvas_id", "window_start"], "left_semi")
        _write_version(window_counts(events), batch_id, folder)
        _write_touched(folder, batch_id, touched)
    return run


def window_counts(events: DataFrame) -> DataFrame:
    """Per canvas and 10-minute window (epoch-aligned, UTC): events, moves and predicts."""
    if "window_start" not in events.columns:
        events = events.withColumn("window_start", F.window("ts", WINDOW).start)
    k = pen.kind_norm()
    return events.groupBy("canvas_id", "window_start").agg(
        F.count("*").alias("n_events"), F.count(F.when(k == "move", 1)).alias("n_moves"),
        F.count(F.when(k == "predict", 1)).alias("n_predicts"))


def _start_keyed(stream: DataFrame, folder: str, processor: CanvasProcessor, available_now: bool) -> StreamingQuery:
    """Run a canvas processor over the stream and write the rows that each batch changes."""
    spark = stream.sparkSession
    changed = stream.groupBy("canvas_id").transformWithState(processor, processor.SCHEMA, "Update", "None")
    writer = (changed.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/checkpoint")
              .foreachBatch(lambda batch, batch_id: _write_version(batch, batch_id, folder)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)  # read when the query starts
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def _latest(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The last written row of each key."""
    versions = spark.read.parquet(f"{folder}/versions")
    return versions.join(versions.groupBy(*keys).agg(F.max("batch_id").alias("batch_id")), [*keys, "batch_id"])


def start_replay(stream: DataFrame, folder: str, available_now: bool = True, block_events: int = BLOCK_EVENTS) -> StreamingQuery:
    """Start the surviving-segments stream; state and output live under ``folder``."""
    return _start_keyed(stream, folder, Survivors(block_events), available_now)


def start_drawings(stream: DataFrame, folder: str, available_now: bool = True, block_events: int = BLOCK_EVENTS) -> StreamingQuery:
    """Start the stream of drawings at predict events; state and output live under ``folder``."""
    return _start_keyed(stream, folder, Drawings(block_events), available_now)


def start_windows(stream: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Start the per-canvas window count stream; state and output live under ``folder``."""
    writer = (stream.writeStream.foreachBatch(_windows_batch(folder))
              .option("checkpointLocation", f"{folder}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def surviving_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Current surviving segments written by :func:`start_replay`."""
    rows = _latest(spark, folder, ["canvas_id", "block"]).select("canvas_id", F.explode("segments").alias("s"))
    return rows.select("canvas_id", *[f"s.{c}" for c in ("seq", "x0", "y0", "x1", "y1", "eraser", "width")])


def drawings(spark: SparkSession, folder: str) -> DataFrame:
    """Current drawings written by :func:`start_drawings`, one for each predict event so far."""
    return _latest(spark, folder, ["event_id"]).select("event_id", "canvas_id", "seq", "n_segments", "pixels")


def activity_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Current window counts written by :func:`start_windows`."""
    return current(spark, folder, ["canvas_id", "window_start"]).select(
        "canvas_id", "window_start", "n_events", "n_moves", "n_predicts")


def replay_strokes_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the pen event table through the replay job until caught up; return its result."""
    out = folder or new_workspace(spark, "replay_strokes_stream")
    start_replay(read_pen_table_stream(spark, tables_dir), out).awaitTermination()
    return surviving_segments(spark, out)


def pen_activity_windows(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the pen event table through the window-count job until caught up; return its result."""
    out = folder or new_workspace(spark, "pen_activity_windows")
    start_windows(read_pen_table_stream(spark, tables_dir), out).awaitTermination()
    return activity_windows(spark, out)


def render_drawings_stream(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the pen event table through the drawing job until caught up; return its result."""
    out = folder or new_workspace(spark, "render_drawings_stream")
    start_drawings(read_pen_table_stream(spark, tables_dir), out).awaitTermination()
    return drawings(spark, out)
