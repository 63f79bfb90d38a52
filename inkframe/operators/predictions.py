"""Operators over the saved wide prediction table.

The wide table has one row per scored training image: ``filename``, the cleaned
``identity`` and one nullable text column per recogniser. Most reports work on
its long form, one row per image and model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkframe.alphabet import MODELS
from inkframe.operators.numbering import row_index


def prediction_column(model: str) -> str:
    """Name of a model's column in the wide table."""
    return f"{model}_predicted"


def fill_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls in the label and prediction columns with ''."""
    cols = list(columns) if columns is not None else ["identity", *[prediction_column(m) for m in MODELS]]
    return df.na.fill("", subset=cols)


def unpivot_models(wide: DataFrame, models: Sequence[str] = MODELS,
                   ids: Sequence[str] = ("filename", "identity")) -> DataFrame:
    """One row per input row and model: ``*ids, model, prediction`` (nulls kept)."""
    values = [F.col(prediction_column(m)).alias(m) for m in models]
    return wide.unpivot(list(ids), values, "model", "prediction")


def drop_missing_predictions(wide: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Per model, the rows that carry a prediction (an empty one counts)."""
    return (
        unpivot_models(wide, models)
        .where(F.col("prediction").isNotNull())
        .select("filename", "model", "identity", "prediction")
    )


def scored_rows(wide: DataFrame, models: Sequence[str] = MODELS, with_row_no: bool = False) -> DataFrame:
    """Rows as the reports score them: nulls as '', one row per input row and model.

    With ``with_row_no`` each input row gets ``row_no``, its 0-based position in
    (filename, identity, predictions...) order, so repeated rows stay apart.
    """
    filled = fill_missing(wide, ["identity", *[prediction_column(m) for m in models]])
    if with_row_no:
        order = ["filename", "identity", *[prediction_column(m) for m in models]]
        filled = row_index(filled, order_by=order, name="row_no")
        ids = ("row_no", "filename", "identity")
    else:
        ids = ("filename", "identity")
    return unpivot_models(filled, models, ids)


def join_truth(predictions: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attach the manifest label to each prediction by exactly equal filename (inner join).

    The manifest side is the smaller one (one row per labelled file), and Spark
    chooses broadcast or shuffle join from its measured size at run time.
    """
    return (
        predictions.select("filename", "model", "prediction")
        .join(manifest.select("filename", "split", F.col("identity").alias("truth")), "filename", "inner")
        .select("filename", "model", "split", "truth", "prediction")
    )


def upsert_predictions(wide: DataFrame, new: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Merge new per-(filename, model) predictions into the wide table.

    ``new`` has ``filename, model, prediction`` with at most one row per filename
    and model. Rows of the wide table whose filename has a new prediction for a
    model get that value in the model's column; other values stay. Filenames the
    wide table lacks are added once, with a null identity. The merge is
    idempotent: running it again with the same input changes nothing.
    """
    new_wide = new.groupBy("filename").agg(
        *[F.min(F.when(F.col("model") == m, F.col("prediction"))).alias(f"_new_{m}") for m in models])
    # A left join keeps every wide row (and lets adaptive execution split a hot
    # filename); filenames the wide table lacks come from an anti join against
    # its distinct filenames, which partial aggregation keeps small.
    updated = wide.join(new_wide, "filename", "left")
    cols = [F.col("filename"), F.col("identity")]
    for m in models:
        cols.append(F.coalesce(F.col(f"_new_{m}"), F.col(prediction_column(m))).alias(prediction_column(m)))
    added = new_wide.join(wide.select("filename").distinct(), "filename", "left_anti")
    added_cols = [F.col("filename"), F.lit(None).cast("string").alias("identity")]
    added_cols += [F.col(f"_new_{m}").alias(prediction_column(m)) for m in models]
    return updated.select(*cols).unionByName(added.select(*added_cols))
