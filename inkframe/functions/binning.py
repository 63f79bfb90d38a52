"""Equal-width histograms over the observed range of each group.

Per group, bins span the observed minimum to maximum (``value +/- 0.5`` when
they are equal). Edge ``i`` is ``lo + i * ((hi - lo) / bins)`` computed in
doubles, bin ``i`` holds ``edge_i <= v < edge_(i+1)`` and the last bin is closed
on the right. Empty bins are emitted with ``n = 0``.

Plan: one partial aggregation gives each group's range (a table with one row
per group, checkpointed so it is computed once), the range is joined back to
the values (adaptive execution broadcasts it when it is small), each value's
bin is computed natively and counted with map-side partial aggregation. A hot
group never sits in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkframe.session import materialize


def _edge(lo: Column, hi: Column, i: Column, bins: int) -> Column:
    return lo + i.cast("double") * ((hi - lo) / F.lit(float(bins)))


def equal_width_histogram(df: DataFrame, value: str, group_by: Sequence[str] = (), bins: int = 10,
                          weight: str | None = None) -> DataFrame:
    """``*group_by, bin, lo, hi, n``: a histogram of ``value`` per group.

    ``weight`` optionally names a count column (for values already tallied),
    otherwise each row counts once. Null values are ignored.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    groups = list(group_by)
    whole = not groups
    if whole:
        # One histogram over everything: a constant group key keeps the plan an equi-join.
        df = df.withColumn("_all", F.lit(0))
        groups = ["_all"]
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    vals = df.select(*groups, F.col(value).cast("double").alias("_v"), w.alias("_w")).where(F.col("_v").isNotNull())

    ranges = vals.groupBy(*groups).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    ranges = materialize(ranges.select(
        *groups,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo0"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi0"),
    ))

    lo0, hi0, v = F.col("_lo0"), F.col("_hi0"), F.col("_v")
    guess = F.floor((v - lo0) / ((hi0 - lo0) / F.lit(float(bins)))).cast("int")
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(bins - 1))
    # Correct the arithmetic guess against the explicit edges, which are the definition.
    fixed = (
        F.when(v < _edge(lo0, hi0, guess, bins), guess - 1)
        .when((guess < bins - 1) & (v >= _edge(lo0, hi0, guess + 1, bins)), guess + 1)
        .otherwise(guess)
    )
    fixed = F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))
    binned = vals.join(ranges, groups)
    counts = binned.groupBy(*groups, fixed.alias("bin")).agg(F.sum("_w").alias("_n"))

    grid = ranges.select(*groups, "_lo0", "_hi0", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, [*groups, "bin"], "left")
    keep = [] if whole else groups
    return out.select(
        *keep,
        F.col("bin").cast("int").alias("bin"),
        _edge(lo0, hi0, F.col("bin"), bins).alias("lo"),
        _edge(lo0, hi0, F.col("bin") + 1, bins).alias("hi"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n"),
    )
