"""Jobs over the training log ``training_epochs`` and the layout table ``model_layers``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inkframe.operators import training_log as T
from inkframe.session import read_table


def loss_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and epoch, the losses of the row logged last."""
    epochs = read_table(spark, tables_dir, "training_epochs")
    return T.resolve_restarts(epochs.select("run_id", "model", "epoch", "loss", "val_loss", "logged_at"))


def best_epoch_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run, the epoch with the lowest finite validation loss."""
    return T.best_epochs(loss_history(spark, tables_dir))


def diverged_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs whose training loss became NaN or infinite, and from which epoch."""
    return T.diverged(loss_history(spark, tables_dir))


def model_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Layers of each model with their tensor and parameter counts."""
    layers = read_table(spark, tables_dir, "model_layers")
    return T.layer_summary(layers.select("model", "layer_index", "layer_name", "layer_type", "shape"))
