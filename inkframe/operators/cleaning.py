"""Label-manifest reading and cleaning.

A manifest has ``split, filename, identity``. Cleaning drops rows with a missing
value, drops rows labelled exactly ``UNREADABLE``, upper-cases the label with
full Unicode rules and numbers the kept rows of each split in
``(filename, identity)`` order. The marker filter is case-sensitive and runs
before upper-casing, so ``unreadable`` survives as ``UNREADABLE``; a second pass
would drop it, so cleaning is deliberately not idempotent. Nothing is trimmed or
de-duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkframe.alphabet import CLEANING_MISSING_MARKERS, MISSING_MARKERS, UNREADABLE
from inkframe.operators.numbering import row_index

MANIFEST_COLUMNS = ("split", "filename", "identity")
TRAINING_SPLITS = ("train", "validation")


def null_markers(identity: Column, markers: Sequence[str] = MISSING_MARKERS) -> Column:
    """``identity``, or null where it equals one of the missing-value markers."""
    return F.when(identity.isin(*markers), F.lit(None).cast("string")).otherwise(identity)


def read_manifest(df: DataFrame, markers: Sequence[str] = MISSING_MARKERS) -> DataFrame:
    """The manifest columns with missing-value markers in ``identity`` turned into nulls."""
    return df.select("split", "filename", null_markers(F.col("identity"), markers).alias("identity"))


def drop_nulls(df: DataFrame) -> DataFrame:
    """Rows with a value in every column."""
    return df.na.drop("any")


def is_unreadable(identity: Column) -> Column:
    return identity == F.lit(UNREADABLE)


def unreadable_rows(df: DataFrame) -> DataFrame:
    """Rows labelled exactly ``UNREADABLE`` (case-sensitive, untrimmed)."""
    return df.where(is_unreadable(F.col("identity")))


def drop_unreadable(df: DataFrame) -> DataFrame:
    """Every row except those labelled exactly ``UNREADABLE``; null labels stay."""
    return df.where(~F.coalesce(is_unreadable(F.col("identity")), F.lit(False)))


def reject_reason(df: DataFrame) -> Column:
    """Why cleaning drops a row: ``null_label``, ``unreadable`` or null (kept)."""
    any_null = F.lit(False)
    for c in df.columns:
        any_null = any_null | F.col(c).isNull()
    return (F.when(any_null, F.lit("null_label"))
            .when(is_unreadable(F.col("identity")), F.lit("unreadable")))


def tag_for_cleaning(raw: DataFrame, splits: Sequence[str] = TRAINING_SPLITS,
                     markers: Sequence[str] = CLEANING_MISSING_MARKERS) -> DataFrame:
    """Manifest rows of ``splits`` with ``reason`` (null when the row is kept)."""
    read = read_manifest(raw.where(F.col("split").isin(*splits)), markers)
    return read.withColumn("reason", reject_reason(read))


def clean_tagged(tagged: DataFrame, numbered: bool = True) -> DataFrame:
    """Kept rows, upper-cased, with ``row_idx`` numbering each split from 0."""
    kept = tagged.where(F.col("reason").isNull()).select(
        "split", "filename", F.upper(F.col("identity")).alias("identity"))
    if not numbered:
        return kept
    return row_index(kept, order_by=["filename", "identity"], partition_by=["split"], name="row_idx")


def clean_manifest(raw: DataFrame, splits: Sequence[str] = TRAINING_SPLITS) -> DataFrame:
    """Cleaned, renumbered manifest of the training splits."""
    return clean_tagged(tag_for_cleaning(raw, splits))


def cleaning_counts(tagged: DataFrame) -> DataFrame:
    """Per split: rows, rows dropped for a missing label, for the marker, and kept."""
    return tagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("reason") == "null_label").alias("n_null"),
        F.count_if(F.col("reason") == "unreadable").alias("n_unreadable"),
        F.count_if(F.col("reason").isNull()).alias("n_clean"),
    )
