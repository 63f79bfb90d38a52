"""Dense 0-based row numbering without a single-partition window.

A global ``row_number()`` over the whole table (or over one huge split) runs in
a single task. Instead the rows are range-partitioned into balanced buckets on
the ordering key and sorted there, which is the only shuffle that they need. A
row's number is its place in its bucket plus the rows of its group in earlier
buckets, which come from a table of at most ``buckets + groups`` rows. A
monotonically increasing id breaks ties between identical rows, so even one key
holding a third of all rows spreads over many buckets.

The sorted rows are checkpointed once so that the counting pass and the
numbering pass see exactly the same bucket boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkframe.session import materialize


def row_index(df: DataFrame, order_by: Sequence[str | Column], partition_by: Sequence[str] = (),
              name: str = "row_idx", buckets: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``partition_by`` group in ``order_by`` order."""
    spark = df.sparkSession
    if buckets is None:
        buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    parts = list(partition_by)
    order = [*parts, *order_by, "_tiebreak"]
    ranged = materialize(
        df.withColumn("_tiebreak", F.monotonically_increasing_id())
        .repartitionByRange(buckets, *order)
        .sortWithinPartitions(*order)
        .withColumns({"_bucket": F.spark_partition_id(), "_place": F.monotonically_increasing_id()})
        .drop("_tiebreak"))

    counts = ranged.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket",
                            (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    return (
        ranged.join(offsets, on=[*parts, "_bucket"], how="inner")
        .withColumn(name, (F.col("_place") + F.col("_offset")).cast("bigint"))
        .drop("_bucket", "_place", "_offset")
    )
