"""Exact search for the vectors with the highest inner products.

Every task reads its candidates in blocks and turns each block into postings: for each
dimension, the candidates with a weight there. Query by query dimension, the weighted
postings are added into a dense array of scores; the highest of a block are selected by
partition and merged with the best so far. Each task returns its best few per query,
and a last ranking merges those of all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries sent to the executors at once; more queries take more passes over the candidates.
QUERIES_PER_PASS = 16_384
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 2_048


def quantize(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component x, as whole numbers."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and has only finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def matrix(vectors: pa.Array | list, width: int) -> np.ndarray:
    """Vectors as rows of equal width; missing components count as 0, further ones meet none in a query."""
    out = np.zeros((len(vectors), width), np.int64)
    if isinstance(vectors, list):
        vectors = pa.array(vectors, pa.list_(pa.int64()))
    lengths = np.diff(vectors.offsets.to_numpy())
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    known = place < width
    out[row[known], place[known]] = vectors.flatten().to_numpy(zero_copy_only=False)[known]
    return out


def accumulate(queries: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Inner products of all queries with a block of candidates, one dimension at a time.

    A posting list that covers most of the block is kept as a whole column, where its
    zeros add nothing.
    """
    scores = np.zeros((len(queries), len(block)), np.int64)
    for term in range(queries.shape[1]):
        asks, has = np.flatnonzero(queries[:, term]), np.flatnonzero(block[:, term])
        if not len(asks) or not len(has):
            continue
        if 2 * len(has) > len(block):
            if 2 * len(asks) > len(queries):
                scores += queries[:, term, None] * block[None, :, term]
            else:
                scores[asks] += queries[asks, term, None] * block[None, :, term]
        else:
            scores[np.ix_(asks, has)] += queries[asks, term, None] * block[None, has, term]
    return scores


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest allowed scores; of equal ones the leftmost."""
    lowest = np.iinfo(np.int64).min
    scores = np.where(allowed, scores, lowest)
    if scores.shape[1] > k:
        limit = np.partition(scores, -k, axis=1)[:, -k, None]
        above, equal = scores > limit, scores == limit
        room = k - above.sum(axis=1, keepdims=True)
        allowed = allowed & (above | (equal & (np.cumsum(equal, axis=1) <= room)))
    return np.nonzero(allowed)


def best_of(batches: Iterator[pa.RecordBatch], rows: np.ndarray, weights: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best candidates of a task for each query, as (query_row, row, vec_id, score)."""
    best = np.zeros((0, 4), np.int64)
    for batch in batches:
        ids, own = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "row"))
        order = np.lexsort((own, ids))
        vectors = matrix(batch.column("weights"), weights.shape[1])[order]
        ids, own = ids[order], own[order]
        found = [best]
        for at in range(0, len(ids), CANDIDATE_BLOCK):
            here = slice(at, at + CANDIDATE_BLOCK)
            for q in range(0, len(rows), QUERY_BLOCK):
                asks = slice(q, q + QUERY_BLOCK)
                scores = accumulate(weights[asks], vectors[here])
                i, j = highest(scores, rows[asks, None] != own[None, here], k)
                found.append(np.column_stack([rows[asks][i], own[here][j], ids[here][j], scores[i, j]]))
        best = np.concatenate(found)
        best = best[np.lexsort((best[:, 1], best[:, 2], -best[:, 3], best[:, 0]))]
        first = np.r_[True, best[1:, 0] != best[:-1, 0]] if len(best) else np.zeros(0, bool)
        place = np.arange(len(best)) - np.maximum.accumulate(np.where(first, np.arange(len(best)), 0))
        best = best[place < k]
    yield pa.RecordBatch.from_arrays([pa.array(best[:, c]) for c in range(4)], names=["query_row", "row", "vec_id", "score"])


def exact_top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query row the ``k`` other rows with the highest inner products, ranked from 1.

    ``vectors`` has ``row`` (a number of its own for every row), ``id`` and ``weights``
    (whole numbers); ``is_query`` picks the queries among them. Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``: fewer than ``k`` rows where there are fewer
    candidates, ties in order of the id. Rows that repeat an id are candidates and queries
    of their own. Rows with a null take no part; components a vector lacks count as 0.
    ``vectors`` is read once for every QUERIES_PER_PASS queries and should be stored.
    """
    vectors = vectors.select("row", "id", "weights").dropna()
    queries = vectors.where(is_query)
    passes = max(1, -(-queries.count() // QUERIES_PER_PASS))
    part = F.pmod(F.xxhash64("row"), F.lit(passes))
    found = None
    for p in range(passes):
        asked = queries.where(part == p).orderBy("row").toArrow()
        lists = asked.column("weights").combine_chunks()
        lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
        width = int(max([0, *np.diff(lists.offsets.to_numpy())])) if len(lists) else 0
        rows = asked.column("row").to_numpy()
        block = vectors.sparkSession.sparkContext.broadcast((rows, matrix(lists, width)))
        own = vectors.mapInArrow(lambda batches, b=block: best_of(batches, *b.value, k),
                                 "query_row long, row long, vec_id long, score long")
        found = own if found is None else found.unionAll(own)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = queries.select(F.col("row").alias("query_row"), F.col("id").alias("query_id"))
    return ranked.join(names, "query_row").select("query_id", "rank", "vec_id", "score")
