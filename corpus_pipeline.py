"""From raw documents to packed training sequences, in five stages.

Documents in no known language go; of each group of near copies one stays; passages that
stand earlier in the corpus are cut out; documents that hold a benchmark item go; and the
rest is packed into training sequences. Every stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.llm.decontaminate import find_benchmark_items
from inkframe.llm.language_id import identify_languages, learn_languages
from inkframe.llm.ngram_join import group_similar
from inkframe.llm.packing import pack_best_fit
from inkframe.llm.suffix_dedup import remove_repeated_passages
from inkframe.session import new_workspace, read_table


#: Texts that go to a Python worker at a time: few, so that a batch of long ones stays small.
BATCH_SETTING, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the labelled languages, with ``lang`` as found; texts without letters and foreign ones go."""
    found = identify_languages(docs, learn_languages(docs)).where("accepted")
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id. Documents without an id stay, once each."""
    similar = group_similar(docs).where("doc_id != component_id").select("doc_id", "version")
    rest = docs.withColumn("version", F.xxhash64("text")).join(similar, ["doc_id", "version"], "left_anti")
    return rest.dropDuplicates(["doc_id", "version"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that stand earlier in the corpus; those of which nothing is left go."""
    found = remove_repeated_passages(docs).where("kept rlike '[^ \\\\t\\\\r\\\\n]'")
    return found.withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item. They are told apart by their texts, since ids can be null or repeated."""
    docs = docs.withColumn("version", F.xxhash64("text"))
    texts = docs.select(F.col("version").alias("doc_id"), "text")
    leaks = find_benchmark_items(texts, read_table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("version")).distinct()
    return docs.join(leaks, "version", "left_anti").drop("version")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents in their training sequences, each with its text."""
    pieces = pack_best_fit(docs)
    texts = docs.select(F.xxhash64("text").alias("version"), "text").dropDuplicates(["version"])
    piece = F.col("text").substr(F.col("start").cast("int") + 1, F.col("length").cast("int"))
    return pieces.join(texts, "version").select("shard", "bin", "place", "doc_id", "start", "length", piece.alias("text"))


STAGES = [
    ("language", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored under the shared checkpoint folder.

    The last one holds the training sequences: by shard, bin and place the texts to join.
    """
    folder = new_workspace(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    try:
        for k, (_, stage) in enumerate(STAGES):
            stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
            docs = spark.read.parquet(f"{folder}/{k}")
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
