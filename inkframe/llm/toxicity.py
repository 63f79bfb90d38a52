"""Predict toxicity categories with a chain of linear models.

The categories are predicted one after the other. Each has a logistic regression over the
words that tell it best, and over the probabilities of the categories before it. In
training these probabilities come from models that have not seen the text (out-of-fold
predictions), so later models learn how far earlier ones can be trusted. Models are fitted
on a bounded sample of labelled texts; every text is scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkframe.llm.text_bytes import NOT_WORD, text_chunks, word_hashes

#: Labelled texts to learn from: those with the lowest hashes of their ids.
TRAINING_TEXTS = 20_000
#: Words used for each category, of those in at least LEAST_TEXTS training texts.
WORDS = 200
LEAST_TEXTS = 5
FOLDS = 5


def distinct_words(batches: Iterator[pa.RecordBatch], known: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """(doc_id, word) for each distinct word hash of a text; of the ``known`` ones alone, if given."""
    for batch in batches:
        ids = batch.column("doc_id")
        for chunk in text_chunks(batch.column("text")):
            words, doc = word_hashes(chunk.lower(), NOT_WORD)
            if known is not None:
                words, doc = words[(keep := np.isin(words, known))], doc[keep]
            order = np.lexsort((words, doc))
            words, doc = words[order], doc[order]
            first = np.r_[True, (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])] if len(words) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(chunk.first + doc[first])), pa.array(words[first].view(np.int64))],
                                             names=["doc_id", "word"])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, together: int = 2_048) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last is the intercept.

    Rows are summed up in blocks, so that no second copy of ``x`` is needed.
    """
    weights = np.zeros(x.shape[1] + 1)
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-6
    for _ in range(25):
        slope, bend = -ridge * weights, np.diag(ridge)
        for k in range(0, len(x), together):
            part = np.column_stack([x[k:k + together], np.ones(len(x[k:k + together]))])
            p = sigmoid(part @ weights)
            slope += part.T @ (y[k:k + together] - p)
            bend += (part * (p * (1 - p) + 1e-9)[:, None]).T @ part
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Chain:
    """Sorted word hashes, and for each category its weights over words and earlier probabilities, and its limit."""

    categories: list[str]
    words: np.ndarray
    weights: list[np.ndarray]
    limits: list[float]

    def predict(self, hits: np.ndarray) -> np.ndarray:
        """Probabilities of all categories for rows of 0s and 1s over the words."""
        out = np.zeros((len(hits), 0))
        for weights in self.weights:
            out = np.column_stack([out, sigmoid(np.column_stack([hits, out]) @ weights[:-1] + weights[-1])])
        return out


def best_limit(p: np.ndarray, y: np.ndarray) -> float:
    """The probability above which out-of-fold predictions have the highest F1 score."""
    if not y.any():
        return 1.0
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    f1[:-1][p[order][1:] == p[order][:-1]] = 0
    k = int(f1.argmax())
    return float((p[order[k]] + (p[order[k + 1]] if k + 1 < len(p) else 0)) / 2)


def learn_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str]) -> Chain:
    """Learn the categories, in this order, from ``labels``: ``doc_id`` and a 0 or 1 for each category.

    Rows with a null, and those without a text in ``docs``, are left out; of repeated ids the highest label counts. Without any
    labelled text, every probability is one half and no category is ever found.
    """
    categories = list(categories)
    labels = labels.select("doc_id", *categories).dropna().groupBy("doc_id").agg(*(F.max(c).cast("int").alias(c) for c in categories))
    labels = labels.join(docs.where("text is not null").select("doc_id"), "doc_id", "left_semi")
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS).toArrow().to_pandas().set_index("doc_id")
    spark = docs.sparkSession
    chosen = F.broadcast(spark.createDataFrame(sample.reset_index(), labels.schema))
    texts = docs.select("doc_id", "text").dropna().join(chosen.select("doc_id"), "doc_id", "left_semi")
    found = texts.mapInArrow(distinct_words, "doc_id long, word long").join(chosen, "doc_id")
    n = max(1, len(sample))
    counts = found.groupBy("word").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).where(F.col("n") >= LEAST_TEXTS)
    best = None
    for c in categories:
        share = float(sample[c].mean()) if len(sample) else 0.0
        apart = F.abs(F.col(c) - F.col("n") * share) / F.sqrt(F.col("n") * (1 - F.col("n") / (n + 1)) * max(share * (1 - share), 1e-9))
        top = counts.orderBy(F.desc(apart), "word").limit(WORDS).select("word")
        best = top if best is None else best.union(top)
    words = np.array(sorted(np.uint64(r.word & 0xFFFFFFFFFFFFFFFF) for r in best.distinct().collect()), np.uint64)
    rows = texts.mapInArrow(lambda batches: distinct_words(batches, words), "doc_id long, word long").toArrow().to_pandas()
    hits = np.zeros((len(sample), len(words)), np.float32)
    hits[sample.index.get_indexer(rows["doc_id"]), np.searchsorted(words, rows["word"].to_numpy(np.int64).view(np.uint64))] = 1
    fold = np.random.default_rng(0).permutation(len(sample)) % FOLDS
    chain = Chain(categories, words, [], [])
    earlier = np.zeros((len(sample), 0), np.float32)
    for c in categories:
        x, y = np.column_stack([hits, earlier]), sample[c].to_numpy(float)
        out = np.full(len(y), 0.5)
        for k in range(FOLDS if len(y) >= FOLDS else 0):
            weights = fit_logistic(x[fold != k], y[fold != k])
            out[fold == k] = sigmoid(x[fold == k] @ weights[:-1] + weights[-1])
        chain.weights.append(fit_logistic(x, y) if len(y) else np.zeros(x.shape[1] + 1))
        chain.limits.append(best_limit(out, y))
        earlier = np.column_stack([earlier, out.astype(np.float32)])
    return chain


def score_toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """Add each category's probability (``<category>_score``) and whether it is found (``<category>``).

    Columns of these names are replaced. A null or empty text has the probability of a text
    without any telling word.
    """
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def probabilities(texts: pa.Array) -> pa.Array:
        own: Chain = shared.value
        out = np.zeros((len(texts), len(own.categories)))
        for chunk in text_chunks(texts):
            words, doc = word_hashes(chunk.lower(), NOT_WORD)
            hits = np.zeros((len(chunk), len(own.words)))
            if len(own.words):
                at = np.minimum(np.searchsorted(own.words, words), len(own.words) - 1)
                known = own.words[at] == words
                hits[doc[known], at[known]] = 1
            out[chunk.first:chunk.first + len(chunk)] = own.predict(hits)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * len(own.categories), pa.int32()), pa.array(out.ravel()))

    out = docs.withColumn("_p", F.arrow_udf(probabilities, "array<double>")(F.col("text")))
    for k, (c, limit) in enumerate(zip(chain.categories, chain.limits, strict=True)):
        out = out.withColumns({f"{c}_score": F.col("_p")[k], c: F.col("_p")[k] > limit})
    return out.drop("_p")
