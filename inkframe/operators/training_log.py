"""Operators over training logs and model weight layouts.

A training run that stops and resumes from an earlier epoch writes those
epochs again; the row written last is the one that counts. All operators here
are hash aggregations keyed by run (or by model layer), so they take a partial
aggregate on the map side and shuffle one small row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INF = float("inf")


def is_finite(col: str) -> Column:
    """True for a value that is neither null, NaN nor infinite."""
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def resolve_restarts(epochs: DataFrame) -> DataFrame:
    """One row per run and epoch: the row logged last (``run_id, model, epoch, loss, val_loss``).

    ``max`` over a struct led by ``logged_at`` picks the latest row in a single
    partial-then-final hash aggregate, without sorting each run.
    """
    latest = F.max(F.struct("logged_at", "model", "loss", "val_loss")).alias("last")
    return (epochs.groupBy("run_id", "epoch").agg(latest)
            .select("run_id", F.col("last.model").alias("model"), "epoch",
                    F.col("last.loss").alias("loss"), F.col("last.val_loss").alias("val_loss")))


def best_epochs(history: DataFrame) -> DataFrame:
    """Per run: epochs kept, last epoch, and the epoch of the lowest finite validation loss."""
    finite_val = F.when(is_finite("val_loss"), F.struct("val_loss", "epoch"))
    best = F.min(finite_val).alias("best")
    return (history.groupBy("run_id")
            .agg(F.min("model").alias("model"), F.count("*").alias("n_epochs"),
                 F.max("epoch").alias("last_epoch"), best)
            .select("run_id", "model", "n_epochs", "last_epoch",
                    F.col("best.epoch").alias("best_epoch"), F.col("best.val_loss").alias("best_val_loss")))


def diverged(history: DataFrame) -> DataFrame:
    """Runs with a non-finite training loss: the first bad epoch and the finite loss just before it."""
    run = Window.partitionBy("run_id")
    bad_epoch = F.when(~is_finite("loss"), F.col("epoch"))
    marked = history.withColumn("first_bad_epoch", F.min(bad_epoch).over(run)).where(
        F.col("first_bad_epoch").isNotNull())
    before = F.when(is_finite("loss") & (F.col("epoch") < F.col("first_bad_epoch")),
                    F.struct("epoch", "loss"))
    return (marked.groupBy("run_id")
            .agg(F.min("model").alias("model"), F.min("first_bad_epoch").alias("first_bad_epoch"),
                 F.max(before).alias("prev"))
            .select("run_id", "model", "first_bad_epoch", F.col("prev.loss").alias("last_finite_loss")))


def layer_summary(layers: DataFrame) -> DataFrame:
    """One row per model layer: its weight tensors and the parameters they hold.

    A tensor holds the product of its shape entries; a scalar (empty shape) holds one.
    """
    size = F.aggregate("shape", F.lit(1).cast("bigint"), lambda acc, d: acc * d.cast("bigint"))
    return (layers.groupBy("model", "layer_index")
            .agg(F.min("layer_name").alias("layer_name"), F.min("layer_type").alias("layer_type"),
                 F.count("*").alias("n_tensors"), F.sum(size).alias("n_params")))
