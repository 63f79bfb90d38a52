"""Data-quality profiles of label manifests.

Every profile is a grouped aggregation. Counting by value first (map-side
partial aggregation collapses a hot value inside each task) keeps even a label
that holds a third of all rows from landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkframe.alphabet import ALPHABET, MAX_LABEL_LEN, UNREADABLE
from inkframe.functions.labels import characters


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-null count, distinct values, most frequent value (smallest on ties), its count."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns
    ])).alias("kv")).select("kv.column", "kv.value")
    by_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    # min over (-count, value) picks the highest count and, among ties, the smallest value, so
    # every figure comes from one aggregation over the value counts.
    present = F.col("value").isNotNull()
    stats = by_value.groupBy("column").agg(
        F.sum(F.when(present, F.col("n")).otherwise(0)).cast("bigint").alias("count"),
        F.count("value").cast("bigint").alias("unique"),
        F.min(F.when(present, F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))))
        .alias("best"),
    )
    return stats.select("column", "count", "unique", F.col("best.value").alias("top"),
                        (-F.col("best.neg_n")).cast("bigint").alias("freq"))


def null_counts(manifest: DataFrame) -> DataFrame:
    """Per split: rows and rows with a null label."""
    return manifest.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("identity").isNull()).alias("n_null"),
    )


def row_outcome_counts(manifest: DataFrame) -> DataFrame:
    """Per split: rows, rows with any null, non-null rows with the marker, the rest."""
    any_null = F.col("split").isNull() | F.col("filename").isNull() | F.col("identity").isNull()
    agg = manifest.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(any_null).alias("n_null"),
        F.count_if(~any_null & (F.col("identity") == UNREADABLE)).alias("n_unreadable"),
    )
    return agg.withColumn("n_clean", F.col("n_rows") - F.col("n_null") - F.col("n_unreadable"))


def _outside_alphabet_pattern() -> str:
    symbols = "".join("\\" + c if c in "-'\\^[]" else c for c in ALPHABET)
    return f"[^{symbols}]"


def quality_report(manifest: DataFrame, max_len: int = MAX_LABEL_LEN) -> DataFrame:
    """Per split counts that decide whether a manifest is fit to train on."""
    ident = F.col("identity")
    up = F.upper(ident)
    rows = manifest.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ident.isNull()).alias("n_null"),
        F.count_if(up == UNREADABLE).alias("n_marker"),
        F.count_if(ident.isNotNull() & (up != ident)).alias("n_not_upper"),
        F.count_if(ident.rlike(r"(?U)^\s|\s$")).alias("n_edge_space"),
        F.count_if(up.rlike(_outside_alphabet_pattern())).alias("n_outside"),
        F.count_if(F.length(ident) > max_len).alias("n_too_long"),
    )
    pairs = manifest.groupBy("split", "filename", "identity").agg(F.count(F.lit(1)).alias("n"))
    per_file = pairs.groupBy("split", "filename").agg(F.count("identity").alias("n_labels"))
    files = per_file.groupBy("split").agg(F.count_if(F.col("n_labels") >= 2).alias("n_conflict"))
    distinct_pairs = pairs.groupBy("split").agg(F.count(F.lit(1)).alias("n_pairs"))
    out = rows.join(distinct_pairs, "split").join(files, "split")
    return out.select(
        "split", "n_rows", "n_null", "n_marker", "n_not_upper", "n_edge_space", "n_outside", "n_too_long",
        (F.col("n_rows") - F.col("n_pairs")).alias("n_repeat"), "n_conflict",
    )


def conflicting_labels(manifest: DataFrame) -> DataFrame:
    """Filenames of a split whose rows carry two or more distinct non-null labels."""
    pairs = manifest.groupBy("split", "filename", "identity").agg(F.count(F.lit(1)).alias("n"))
    per_file = pairs.groupBy("split", "filename").agg(
        F.count("identity").alias("_k"),
        F.sort_array(F.collect_list("identity")).alias("identities"),
        F.sum("n").cast("bigint").alias("n_rows"),
    )
    return per_file.where(F.col("_k") >= 2).select("split", "filename", "identities", "n_rows")


def char_frequency(cleaned: DataFrame) -> DataFrame:
    """Per split and character: occurrences, labels containing it, whether it is in the alphabet."""
    chars = cleaned.select("split", characters(F.col("identity")).alias("chars"))
    flagged = chars.select("split", F.explode(F.transform(
        "chars", lambda c, i: F.struct(c.alias("char"), (F.array_position("chars", c) == i + 1).alias("first"))
    )).alias("c")).select("split", "c.char", "c.first")
    agg = flagged.groupBy("split", "char").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("first").alias("n_labels"))
    return agg.select("split", "char", "n", "n_labels",
                      F.col("char").isin(*list(ALPHABET)).alias("in_alphabet"))


TOP_N_BUCKETS = 256


TOP_K_BUCKETS = 256


def top_names(cleaned: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent labels per split (count descending, then label).

    Exact two-stage top-k: the best ``k`` of each (split, label-hash bucket)
    first, then the best ``k`` of those per split, so no task ranks all the
    distinct labels of a split.
    """
    counts = cleaned.groupBy("split", "identity").agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc("n"), F.asc("identity")]
    local = Window.partitionBy("split", "_bucket").orderBy(*order)
    candidates = (counts.withColumn("_bucket", F.pmod(F.xxhash64("identity"), F.lit(TOP_K_BUCKETS)))
                  .withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_bucket", "_r"))
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("split").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "split", F.col("rank").cast("int").alias("rank"), "identity", "n")


def approx_distinct_names(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per split: exact row count and a HyperLogLog++ estimate of distinct labels."""
    return cleaned.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("identity", rsd).cast("bigint").alias("n_names"),
    )
