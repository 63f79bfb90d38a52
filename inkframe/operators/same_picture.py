"""Pairs of scans that show the same picture, found by their ink and not by their bytes.

Two images whose ink overlaps by 9/10 differ in few pixels. The pixels are dealt at random into one
part more than that, so at least one part is equal in both: images that share an equal part are
compared exactly, all others cannot be a pair. How many parts it takes depends on the amount of ink;
images therefore meet in levels of similar amounts.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType

from inkframe.operators.images import IMAGES_AT_ONCE
from inkframe.session import materialize

INK = 255
LEVEL_RATIO = 1.12  # over 10/9, so that the two images of a pair are at most one level apart
SEED = 5


def n_parts(level: int) -> int:
    """One more than the pixels in which two images up to ``level`` can differ: 1/19 of their summed ink."""
    most_ink = math.floor(LEVEL_RATIO ** (level + 1)) + 1
    return 2 * most_ink // 19 + 1


def _parts_by_level(batches):
    """Each image once for its own level and once for the next, with a number for the ink of every part."""
    for images in (batch[k:k + IMAGES_AT_ONCE] for batch in batches for k in range(0, len(batch), IMAGES_AT_ONCE)):
        rows = []
        for image in images.itertuples(index=False):
            ink = np.frombuffer(image.pixels, dtype=np.uint8) == INK
            if not ink.any():
                continue
            rng = np.random.default_rng(SEED)
            deal, weights = rng.permutation(len(ink)), rng.integers(-2 ** 63, 2 ** 63 - 1, len(ink))
            own = math.floor(math.log(ink.sum()) / math.log(LEVEL_RATIO))
            for level in (own, own + 1):
                starts = np.arange(n_parts(level)) * len(ink) // n_parts(level)
                parts = np.add.reduceat(np.where(ink[deal], weights, 0), starts)
                rows.append((image.picture, image.is_known, image.is_new, int(ink.sum()), level, parts))
        yield pd.DataFrame(rows, columns=["picture", "is_known", "is_new", "n_ink", "level", "parts"])


@pandas_udf(LongType())
def _common_ink(a: pd.Series, b: pd.Series) -> pd.Series:
    ink = lambda pixels: np.frombuffer(pixels, dtype=np.uint8) == INK
    return pd.Series([int((ink(x) & ink(y)).sum()) for x, y in zip(a, b)], dtype="int64")


def same_pictures(images: DataFrame, known: DataFrame) -> DataFrame:
    """``path, known_path, similarity`` for images whose ink overlaps that of a ``known`` one by 9/10 or more.

    Both have ``path`` and ``pixels`` of one size, ink being 255. Similarity is the shared ink divided by
    the ink of either. Images without ink or pixels are in no pair. Equal pictures are compared once.
    """
    sides = (images.select("path", "pixels", F.lit(False).alias("known"))
             .unionByName(known.select("path", "pixels", F.lit(True).alias("known")))
             .where("pixels is not null").withColumn("picture", F.sha2("pixels", 256)))
    pictures = materialize(sides.groupBy("picture").agg(
        F.first("pixels").alias("pixels"), F.max("known").alias("is_known"), F.max(~F.col("known")).alias("is_new")))
    parts = pictures.mapInPandas(_parts_by_level, "picture string, is_known boolean, is_new boolean, n_ink long, level int, parts array<long>")
    parts = materialize(parts)
    inked = parts.select("picture", "n_ink").distinct()

    def side(flag: str, name: str) -> DataFrame:
        return parts.where(flag).select("level", F.col("picture").alias(name), F.col("n_ink").alias(f"{name}_ink"),
                                        F.posexplode("parts").alias("part", "content"))

    # Sort-merge joins: parts and pixels are far larger than Spark estimates, too large to broadcast.
    near = (side("is_new", "new").join(side("is_known", "old").hint("merge"), ["level", "part", "content"])
            .where("new != old and 10 * least(new_ink, old_ink) >= 9 * greatest(new_ink, old_ink)")
            .select("new", "old", "new_ink", "old_ink").distinct())
    pixels = lambda name: pictures.select(F.col("picture").alias(name), F.col("pixels").alias(f"{name}_pixels")).hint("merge")
    either = F.col("new_ink") + F.col("old_ink") - F.col("common")
    compared = (near.join(pixels("new"), "new").join(pixels("old"), "old")
                .withColumn("common", _common_ink.asNondeterministic()("new_pixels", "old_pixels"))
                .where(10 * F.col("common") >= 9 * either).select("new", "old", (F.col("common") / either).alias("similarity")))
    equal = inked.select(F.col("picture").alias("new"), F.col("picture").alias("old"), F.lit(1.0).alias("similarity"))
    files = lambda known, name, path: sides.where(F.col("known") == known).select(F.col("picture").alias(name), F.col("path").alias(path))
    return (compared.unionByName(equal).join(files(False, "new", "path"), "new").join(files(True, "old", "known_path"), "old")
            .select("path", "known_path", "similarity"))
