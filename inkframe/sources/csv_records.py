"""CSV files whose fields may hold line breaks, read by many tasks.

A line break lies inside a field when an odd number of quotes stands before it in the file. Each block
of a file therefore counts its quotes first; summed over the earlier blocks, they tell where records
begin. Lines of one record are joined, also across blocks, and every record is parsed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Quotes inside fields are doubled, fields may hold line breaks, and white space is kept.
CSV = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
       "ignoreTrailingWhiteSpace": False}
BLOCK = ["file", "block"]


def _records(lines: DataFrame) -> DataFrame:
    """``file, record, text``: the records of each file, numbered from 1, from ``file, block, value`` lines."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    in_order = Window.partitionBy(*BLOCK).orderBy("line")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    # Whether a block begins inside a field is not known yet, so both cases are counted.
    lines = (lines.withColumns({"line": F.monotonically_increasing_id(), "quotes": quotes})
             .withColumn("even", (total("quotes", in_order) - F.col("quotes")) % 2 == 0)
             .withColumns({"if_outside": F.count_if("even").over(in_order), "if_inside": F.count_if(~F.col("even")).over(in_order)}))
    blocks = (lines.groupBy(*BLOCK).agg(F.sum("quotes").alias("quotes"), F.max("if_outside").alias("if_outside"), F.max("if_inside").alias("if_inside"))
              .withColumn("outside", total("quotes", earlier) % 2 == 0)
              .withColumn("before", total(F.when(F.col("outside"), F.col("if_outside")).otherwise(F.col("if_inside")), earlier)))
    numbered = lines.join(blocks.select(*BLOCK, "outside", "before"), BLOCK).withColumns({
        "record": F.col("before") + F.when(F.col("outside"), F.col("if_outside")).otherwise(F.col("if_inside")),
        "whole": (F.col("even") == F.col("outside")) & (F.col("quotes") % 2 == 0)})
    parts = numbered.where("not whole").groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("parts"))
    return (numbered.where("whole").select("file", "record", F.col("value").alias("text"))
            .unionByName(parts.select("file", "record", F.array_join("parts.value", "\n").alias("text"))))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """All columns of the CSV files at ``path`` as text, named by their header; empty fields are null.

    Records end with a line feed, with or without a carriage return. A field that holds a quote must be
    quoted and the quote doubled, as CSV writers do. Large files are split among tasks.
    """
    columns = spark.read.options(**CSV, multiLine=True, lineSep="\n").csv(path).columns
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")))
    text = F.regexp_replace("text", "\r$", "")
    schema = ", ".join(f"c{k} string" for k in range(len(columns)))
    options = {k: str(v) for k, v in CSV.items() if k != "header"}
    rows = _records(lines).where("record > 1").select(text.alias("text")).where("text != ''")
    return rows.select(F.from_csv("text", schema, {**options, "lineSep": "\n"}).alias("row")).select("row.*").toDF(*(c.rstrip("\r") for c in columns))
