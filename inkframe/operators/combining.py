"""One reading per image from those of several recognisers."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkframe.alphabet import MODELS
from inkframe.operators.predictions import prediction_column


def combine_readings(wide: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Add ``reading`` and ``votes``: the prediction closest to all others, and how many equal it.

    Closeness is the sum of edit distances to the row's other predictions; on ties the model named
    first wins. An empty prediction counts like any other. Without any, ``reading`` is null and
    ``votes`` 0.
    """
    texts = {m: F.col(prediction_column(m)) for m in models}
    apart = {pair: F.coalesce(F.levenshtein(texts[pair[0]], texts[pair[1]]), F.lit(0)) for pair in combinations(models, 2)}
    ranked = [F.when(texts[m].isNotNull(), F.struct(
        sum((d for pair, d in apart.items() if m in pair), F.lit(0)).alias("distance"), F.lit(place).alias("place"), texts[m].alias("text")))
        for place, m in enumerate(models)]
    reading = F.array_min(F.array(*ranked))["text"]
    votes = sum((F.coalesce((t == F.col("reading")).cast("int"), F.lit(0)) for t in texts.values()), F.lit(0))
    return wide.withColumn("reading", reading).withColumn("votes", votes)


def reading_errors(combined: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """``model, n_images, char_error_rate, word_accuracy`` in percent for each model and for ``combined``.

    The error rate is the summed edit distance to the labels over their summed length; missing texts
    count as ''. It is null where all labels are empty.
    """
    readings = [F.col(prediction_column(m)).alias(m) for m in models] + [F.col("reading").alias("combined")]
    label = F.coalesce("identity", F.lit(""))
    long = combined.select(label.alias("identity"), *readings).unpivot("identity", [*models, "combined"], "model", "text").na.fill("", "text")
    return long.groupBy("model").agg(
        F.count("*").alias("n_images"),
        F.try_divide(100.0 * F.sum(F.levenshtein("text", "identity")), F.sum(F.length("identity"))).alias("char_error_rate"),
        (100.0 * F.avg((F.col("text") == F.col("identity")).cast("int"))).alias("word_accuracy"))
