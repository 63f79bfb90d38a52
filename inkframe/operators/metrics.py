"""Recogniser quality reports over scored rows and aligned character pairs.

``scored`` frames have ``model, filename, identity, prediction`` (nulls already
''), one row per image and model. ``pairs`` frames have ``model, true_char,
pred_char`` (from :func:`inkframe.operators.alignment.explode_pairs`).

Per-row counts are native higher-order expressions, totals are one grouped
aggregation with map-side partial aggregation, and every report derived from
character pairs starts from the confusion counts, a table of at most
(distinct characters)^2 rows per model, so the heavy input is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkframe.alphabet import ALPHABET, LETTERS, MODELS
from inkframe.functions.binning import equal_width_histogram
from inkframe.functions.similarity import label_similarity
from inkframe.operators.alignment import (
    HEAD,
    default_alignment,
    match_count,
    overlap_length,
    squared_codepoint_error,
)
from inkframe.session import materialize


def _pct(num: Column, den: Column) -> Column:
    """``100 * num / den`` as a double; null when ``den`` is 0."""
    return F.try_divide(F.lit(100.0) * num.cast("double"), den.cast("double"))


def _alignment(alignment: str | None) -> Column | str:
    return default_alignment(F.col("model")) if alignment is None else alignment


def row_counts(scored: DataFrame, alignment: str | None = None) -> DataFrame:
    """Per-row counts: label length, compared pairs, matches, squared error, exact match."""
    align = _alignment(alignment)
    ident, pred = F.col("identity"), F.col("prediction")
    return scored.select(
        "*",
        F.length(ident).alias("label_len"),
        overlap_length(ident, pred).alias("n_pairs"),
        match_count(ident, pred, align).alias("n_match"),
        squared_codepoint_error(ident, pred, align).alias("sq_err"),
        (pred == ident).alias("exact"),
    )


def compare_models(scored: DataFrame, alignment: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """One row per model: image count, compared pairs, character and word accuracy, MSE.

    ``by`` names further columns to group by, such as the split or a hold-out flag.
    """
    counted = row_counts(scored, alignment)
    agg = counted.groupBy("model", *by).agg(
        F.count(F.lit(1)).alias("n_images"),
        F.sum("n_pairs").cast("bigint").alias("n_pairs"),
        F.sum("n_match").cast("bigint").alias("matches"),
        F.sum("label_len").cast("bigint").alias("label_chars"),
        F.count_if("exact").alias("n_exact"),
        F.sum("sq_err").cast("bigint").alias("sq_err"),
    )
    return agg.select(
        "model",
        *by,
        "n_images",
        "n_pairs",
        _pct(F.col("matches"), F.col("n_pairs")).alias("char_pct"),
        _pct(F.col("matches"), F.col("label_chars")).alias("char_pct_truth"),
        _pct(F.col("n_exact"), F.col("n_images")).alias("word_pct"),
        F.try_divide(F.col("sq_err").cast("double"), F.col("n_pairs").cast("double")).alias("mse"),
    )


def char_accuracy_truth(scored: DataFrame, alignment: str = HEAD) -> DataFrame:
    """Matches over total label length, per model (penalises short predictions)."""
    counted = row_counts(scored, alignment)
    agg = counted.groupBy("model").agg(
        F.sum("n_match").cast("bigint").alias("matches"),
        F.sum("label_len").cast("bigint").alias("label_chars"),
    )
    return agg.select("model", "matches", "label_chars", _pct(F.col("matches"), F.col("label_chars")).alias("pct"))


def char_accuracy_overlap(scored: DataFrame, alignment: str | None = None) -> DataFrame:
    """Matches over compared pairs, per model."""
    counted = row_counts(scored, alignment)
    agg = counted.groupBy("model").agg(
        F.sum("n_pairs").cast("bigint").alias("n_pairs"),
        F.sum("n_match").cast("bigint").alias("matches"),
    )
    return agg.select("model", "n_pairs", "matches", _pct(F.col("matches"), F.col("n_pairs")).alias("pct"))


def word_accuracy(scored: DataFrame) -> DataFrame:
    """Share of rows whose prediction equals the label exactly, per model."""
    agg = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count_if(F.col("prediction") == F.col("identity")).alias("n_exact"),
    )
    return agg.select("model", "n_images", "n_exact", _pct(F.col("n_exact"), F.col("n_images")).alias("pct"))


def accuracy_by_label_length(scored: DataFrame, alignment: str | None = None) -> DataFrame:
    """Word accuracy and truth-denominator character accuracy per model and label length."""
    counted = row_counts(scored, alignment)
    agg = counted.groupBy("model", "label_len").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count_if("exact").alias("n_exact"),
        F.sum("n_match").cast("bigint").alias("matches"),
        F.sum("label_len").cast("bigint").alias("label_chars"),
    )
    return agg.select(
        "model",
        F.col("label_len").cast("int").alias("label_len"),
        "n_images",
        _pct(F.col("n_exact"), F.col("n_images")).alias("word_pct"),
        _pct(F.col("matches"), F.col("label_chars")).alias("char_pct_truth"),
    )


def confusion_counts(pairs: DataFrame) -> DataFrame:
    """How often each true character was read as each predicted one, per model."""
    return pairs.groupBy("model", "true_char", "pred_char").agg(F.count(F.lit(1)).alias("n"))


def codepoint_mse(confusion: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """Mean squared code-point difference over the pairs, per model.

    ``models`` (a ``model`` column) lists models to report even without pairs.
    """
    d = (F.ascii("true_char") - F.ascii("pred_char")).cast("bigint")
    agg = confusion.groupBy("model").agg(
        F.sum("n").cast("bigint").alias("n_pairs"),
        F.sum(F.col("n") * d * d).cast("bigint").alias("_sq"),
    )
    if models is not None:
        agg = models.join(agg, "model", "left")
    return agg.select(
        "model",
        F.coalesce(F.col("n_pairs"), F.lit(0)).cast("bigint").alias("n_pairs"),
        F.try_divide(F.col("_sq").cast("double"), F.col("n_pairs").cast("double")).alias("mse"),
    )


def _ratio_or_zero(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def class_report(confusion: DataFrame) -> DataFrame:
    """Per model and character: precision, recall, F1 and support (0 on empty denominators)."""
    true_tot = confusion.groupBy("model", F.col("true_char").alias("char")).agg(F.sum("n").alias("_true"))
    pred_tot = confusion.groupBy("model", F.col("pred_char").alias("char")).agg(F.sum("n").alias("_pred"))
    tp = (confusion.where(F.col("true_char") == F.col("pred_char"))
          .select("model", F.col("true_char").alias("char"), F.col("n").alias("_tp")))
    classes = true_tot.join(pred_tot, ["model", "char"], "full_outer").join(tp, ["model", "char"], "left")
    t = F.coalesce(F.col("_true"), F.lit(0))
    p = F.coalesce(F.col("_pred"), F.lit(0))
    k = F.coalesce(F.col("_tp"), F.lit(0))
    precision = _ratio_or_zero(k, p)
    recall = _ratio_or_zero(k, t)
    with_pr = classes.select("model", "char", precision.alias("precision"), recall.alias("recall"),
                             t.cast("bigint").alias("support"))
    f1 = _ratio_or_zero(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return with_pr.select("model", "char", "precision", "recall", f1.alias("f1"), "support")


def report_averages(report: DataFrame, confusion: DataFrame) -> DataFrame:
    """Accuracy, macro average and support-weighted average rows per model."""
    totals = confusion.groupBy("model").agg(
        F.sum("n").cast("bigint").alias("_all"),
        F.sum(F.when(F.col("true_char") == F.col("pred_char"), F.col("n")).otherwise(0)).cast("bigint").alias("_eq"),
    )
    means = report.groupBy("model").agg(
        F.avg("precision").alias("_mp"), F.avg("recall").alias("_mr"), F.avg("f1").alias("_mf"),
        F.sum(F.col("precision") * F.col("support")).alias("_wp"),
        F.sum(F.col("recall") * F.col("support")).alias("_wr"),
        F.sum(F.col("f1") * F.col("support")).alias("_wf"),
    )
    both = totals.join(means, "model", "left")
    all_pairs = F.col("_all")
    rows = F.array(
        F.struct(F.lit("accuracy").alias("kind"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), _ratio_or_zero(F.col("_eq"), all_pairs).alias("f1")),
        F.struct(F.lit("macro avg").alias("kind"), F.col("_mp").alias("precision"),
                 F.col("_mr").alias("recall"), F.col("_mf").alias("f1")),
        F.struct(F.lit("weighted avg").alias("kind"), _ratio_or_zero(F.col("_wp"), all_pairs).alias("precision"),
                 _ratio_or_zero(F.col("_wr"), all_pairs).alias("recall"),
                 _ratio_or_zero(F.col("_wf"), all_pairs).alias("f1")),
    )
    return both.select("model", all_pairs.alias("support"), F.inline(rows)).select(
        "model", "kind", "precision", "recall", "f1", "support")


def _symbol_grid(models: DataFrame, symbols: str) -> DataFrame:
    chars = F.array(*[F.lit(c) for c in symbols])
    return (models.select("model", F.explode(chars).alias("true_char"))
            .select("model", "true_char", F.explode(chars).alias("pred_char")))


def _row_normalised(confusion: DataFrame, models: DataFrame, symbols: str) -> DataFrame:
    kept = confusion.where(F.col("true_char").isin(*symbols) & F.col("pred_char").isin(*symbols))
    grid = _symbol_grid(models, symbols).join(kept, ["model", "true_char", "pred_char"], "left")
    grid = grid.withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    return grid.withColumn("row_total", F.sum("n").over(Window.partitionBy("model", "true_char")))


def confusion_letters_pct(confusion: DataFrame, models: DataFrame) -> DataFrame:
    """A-Z confusion per model: ``trunc((n / row_total) * 100)``; empty rows are 0. 676 rows per model."""
    grid = _row_normalised(confusion, models, LETTERS)
    pct = F.when(F.col("row_total") > 0,
                 F.floor((F.col("n").cast("double") / F.col("row_total").cast("double")) * F.lit(100.0)))
    return grid.select("model", "true_char", "pred_char", F.coalesce(pct, F.lit(0)).cast("int").alias("pct"))


def confusion_alphabet_pct(confusion: DataFrame, models: DataFrame) -> DataFrame:
    """Confusion over all 29 symbols per model: ``100 * n / row_total``; empty rows 0. 841 rows per model."""
    grid = _row_normalised(confusion, models, ALPHABET)
    pct = F.when(F.col("row_total") > 0,
                 (F.lit(100.0) * F.col("n").cast("double")) / F.col("row_total").cast("double"))
    return grid.select("model", "true_char", "pred_char", F.coalesce(pct, F.lit(0.0)).alias("pct"))


def f1_by_letter(report: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """F1 of each letter A-Z side by side for the given models (0 when not a class)."""
    letters = report.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in LETTERS])).alias("char"))
    wide = (report.where(F.col("char").isin(*LETTERS))
            .groupBy("char").pivot("model", list(models)).agg(F.first("f1")))
    out = letters.join(wide, "char", "left")
    return out.select("char", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in models])


def similarity_scores(scored: DataFrame, keep: Sequence[str] = ("model", "row_no", "filename")) -> DataFrame:
    """Jaro-Winkler similarity of each scored row's prediction to its label."""
    return scored.select(*keep, label_similarity(F.col("identity"), F.col("prediction")).alias("similarity"))


def similarity_histogram(scores: DataFrame, bins: int = 50) -> DataFrame:
    """Per model, counts of similarity scores in equal-width bins over the observed range.

    The scores (a Python UDF) are checkpointed once, since binning reads them twice.
    """
    return equal_width_histogram(materialize(scores), "similarity", ["model"], bins)


def similarity_quantiles(scores: DataFrame, quantiles: Sequence[float] = (0.1, 0.5, 0.9),
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate similarity quantiles per model (Greenwald-Khanna sketches, merged per partition)."""
    qs = F.percentile_approx("similarity", list(quantiles), accuracy)
    agg = scores.groupBy("model").agg(F.count(F.lit(1)).alias("n_rows"), qs.alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return agg.select("model", "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


TOP_K_BUCKETS = 256


def worst_predictions(scored_with_scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` least similar predictions per model (rank 1 is the worst).

    Exact two-stage top-k: the ``k`` worst of each (model, filename-hash
    bucket) first, then the ``k`` worst of those per model, so no task ever
    ranks a whole model's rows.
    """
    cols = ["model", "filename", "identity", "prediction", "similarity"]
    keyed = scored_with_scores.select(*cols).withColumn(
        "_bucket", F.pmod(F.xxhash64("filename", "identity", "prediction"), F.lit(TOP_K_BUCKETS)))
    order = ["similarity", "filename", "prediction", "identity"]
    local = Window.partitionBy("model", "_bucket").orderBy(*order)
    candidates = keyed.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_bucket")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy("model").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "model", F.col("rank").cast("int").alias("rank"), "filename", "identity", "prediction", "similarity")


def contradicted_labels(wide: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """``filename, identity, reading, similarity``: labels for which all models agree on another text.

    Empty and missing predictions agree with nothing. Repeated rows count once.
    """
    first, *rest = [F.col(f"{m}_predicted") for m in models]
    agreed = first != ""
    for other in rest:
        agreed &= first == other
    found = (wide.where(agreed & (first != F.col("identity")))
             .select("filename", "identity", first.alias("reading")).distinct())
    return found.withColumn("similarity", label_similarity(F.col("identity"), F.col("reading")))
