"""Jobs over a folder of text tables: each applies one operator to a whole table.

Every function takes the session and the folder of the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkframe.llm.decontaminate import find_benchmark_items
from inkframe.llm.hard_negatives import mine_hard_negatives
from inkframe.llm.language_id import identify_languages, learn_languages
from inkframe.llm.license_scan import scan_licenses
from inkframe.llm.ngram_join import group_similar
from inkframe.llm.packing import pack_best_fit
from inkframe.llm.secret_scan import RULES, find_secrets
from inkframe.llm.suffix_dedup import remove_repeated_passages
from inkframe.llm.token_counts import count_tokens
from inkframe.llm.topk_search import exact_top_k, is_finite, quantize
from inkframe.llm.toxicity import learn_chain, score_toxicity
from inkframe.llm.url_rules import apply_url_rules
from inkframe.llm.vector_codes import encode_vectors, learn_codebooks
from inkframe.session import materialize, new_workspace, read_table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the site rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, tables_dir, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    table = read_table(spark, tables_dir, "embeddings").where(is_finite(F.col("embedding")) & F.col("vec_id").isNotNull())
    vectors = materialize(table.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").alias("id"), quantize(F.col("embedding")).alias("weights")))
    return exact_top_k(vectors, F.col("id") % 50 == 0, 5).withColumn("rank", F.col("rank").cast("int"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document: places of the fixed phrases, and all labels found."""
    docs = scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("licenses", lambda d: d["priority"] == 5)
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")
    return docs.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda d: d["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda d: d["first"])).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda d: d["priority"])) / 5.0, F.lit(0.0)).alias("score"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_best_fit(read_table(spark, tables_dir, "documents")).drop("version")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    models = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "entropy", "accepted")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document is toxic, from the labelled ones, knowing how good its text is."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality", "toxic")
    found = score_toxicity(docs, learn_chain(docs, labels, ["quality", "toxic"]))
    return found.select("doc_id", "toxic", F.col("toxic_score").alias("score"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the items."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 of 100 of their four-word runs."""
    return group_similar(read_table(spark, tables_dir, "documents"), words=4, percent=85).drop("version")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that stand earlier in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs, keep_text=False).drop("kept")


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Rows of another label that every hundredth vector nearly takes for its own, for each of its five best matches."""
    rows = embeddings.where(is_finite(F.col("embedding"))).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").alias("id"), "label", quantize(F.col("embedding")).alias("weights"))
    found = mine_hard_negatives(materialize(rows.dropna()), F.col("id") % 100 == 0)
    return found.withColumn("rank", F.col("rank").cast("int"))


def document_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Credentials in every document: counts of the basic kinds, a digest of their places, and the spans of all kinds.

    With the ``ledger`` of an earlier scan only new texts are read.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, ledger or f"{new_workspace(spark, 'document_secrets')}/ledger")
    basic = [rule.name for rule in RULES[:3]]
    spans = lambda all_of: F.array_join(F.transform(all_of, lambda f: F.concat_ws(":", f["rule"], f["start"], f["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["rule"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in basic],
        F.sha2(spans(F.filter("findings", lambda f: f["rule"].isin(basic))), 256).alias("base_sha256"),
        spans(F.col("findings")).alias("spans"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector as 16 codebook numbers, with its error and that of all vectors of its label."""
    table = read_table(spark, tables_dir, "embeddings").where(is_finite(F.col("embedding")) & F.col("vec_id").isNotNull())
    vectors = materialize(table.select(F.struct("vec_id", "label").alias("id"), quantize(F.col("embedding")).alias("weights")))
    books = learn_codebooks(vectors)
    coded = materialize(encode_vectors(vectors, books).select("id.*", "code", "error"))
    totals = coded.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
