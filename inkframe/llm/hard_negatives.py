"""Hard negatives for contrastive training: rows of another label that an anchor nearly takes for its own.

Scores are exact inner products of whole-number vectors, found by table look-up. Dimensions
are taken in groups of eight. For each group a table holds the sum of every subset of an
anchor's eight components. A candidate's components are cut into bit planes, so that the bits
of one plane and group form a byte: the byte picks the subset sum, and the planes are added
up with a shift each. Tasks read candidates where they lie and keep the best few for every
question asked; a last ranking merges what the tasks found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkframe.llm.topk_search import highest, matrix

#: Anchors sent to the executors at once; more anchors take more passes over the candidates.
ANCHORS_PER_PASS = 8_192
ANCHOR_BLOCK = 128
CANDIDATE_BLOCK = 1_024
#: Which of eight components belong to each of the 256 subsets, first component in the highest bit.
SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


@dataclass
class Questions:
    """Anchors, and for each question its anchor and the scores it accepts."""

    rows: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Bytes of eight components each, by (plane, vector, group), lowest plane first; the last holds the signs."""
    most = int(np.max(np.where(vectors < 0, ~vectors, vectors), initial=0))
    planes = np.arange(most.bit_length() + 1)
    return np.packbits(((vectors[None] >> planes[:, None, None]) & 1).astype(np.uint8), axis=2)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """The sum of every subset of each eight components of each anchor, by (group, subset, anchor)."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8)))
    return np.stack([SUBSETS @ padded[:, at:at + 8].T for at in range(0, padded.shape[1], 8)])


def look_up_scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of candidates (rows) and anchors (columns), from the highest plane down."""
    scores = np.zeros((planes.shape[1], tables.shape[2]), tables.dtype)
    found = np.empty_like(scores)
    for k in range(len(planes) - 1, -1, -1):
        scores <<= 1
        for group, table in enumerate(tables):
            np.take(table, planes[k, :, group], axis=0, out=found, mode="clip")
            scores += found
        if k == len(planes) - 1:  # the highest bit of a two's complement counts as negative
            np.negative(scores, out=scores)
    return scores


def best_answers(batches: Iterator[pa.RecordBatch], ask: Questions, same_label: bool, k: int) -> Iterator[pa.RecordBatch]:
    """A task's ``k`` best candidates for each question, as (question, row, id, score)."""
    best = np.zeros((0, 4), np.int64)
    bound = int(np.abs(ask.weights).sum(axis=1).max(initial=0))
    for batch in batches:
        ids, rows, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "row", "label"))
        order = np.lexsort((rows, ids))
        vectors = matrix(batch.column("weights"), ask.weights.shape[1])[order]
        ids, rows, labels = ids[order], rows[order], labels[order]
        planes = bit_planes(vectors)
        narrow = bound << len(planes) < 1 << 31
        found = [best]
        for a in range(0, len(ask.rows), ANCHOR_BLOCK):
            own = slice(a, a + ANCHOR_BLOCK)
            asked = np.arange(*np.searchsorted(ask.anchor, [a, a + ANCHOR_BLOCK]))
            if not len(asked):
                continue
            tables = subset_sums(ask.weights[own]).astype(np.int32 if narrow else np.int64)
            by = ask.anchor[asked]
            for at in range(0, len(ids), CANDIDATE_BLOCK):
                here = slice(at, at + CANDIDATE_BLOCK)
                scores = look_up_scores(tables, planes[:, here]).T.astype(np.int64)
                fits = (ask.labels[own, None] == labels[None, here]) == same_label
                fits &= ask.rows[own, None] != rows[None, here]
                scores, fits = scores[by - a], fits[by - a]
                fits &= (scores >= ask.low[asked, None]) & (scores <= ask.high[asked, None])
                i, j = highest(scores, fits, k)
                found.append(np.column_stack([asked[i], rows[here][j], ids[here][j], scores[i, j]]))
        best = np.concatenate(found)
        best = best[np.lexsort((best[:, 1], best[:, 2], -best[:, 3], best[:, 0]))]
        best = best[np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0]) < k]
    yield pa.RecordBatch.from_arrays([pa.array(best[:, c]) for c in range(4)], names=["question", "row", "id", "score"])


def answer(vectors: DataFrame, ask: Questions, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each question: (question, rank, row, id, score), ties in order of the id."""
    sent = vectors.sparkSession.sparkContext.broadcast(ask)
    found = vectors.mapInArrow(lambda batches: best_answers(batches, sent.value, same_label, k),
                               "question long, row long, id long, score long")
    order = Window.partitionBy("question").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` in a band below that positive.

    ``vectors`` has ``row`` (a number of its own for every row), ``id``, ``label`` (a whole number) and
    ``weights`` (whole numbers); ``is_anchor`` picks the anchors among them. An anchor's positives are
    the other rows of its label with the highest inner products; its negatives are rows of other labels
    that score from ``low`` to ``high`` percent of the positive's score. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Ties go in order of the id. There are fewer rows where fewer qualify, and none for anchors alone
    with their label or positives with a negative score. Rows with a null take no part; rows that repeat
    an id are anchors and candidates of their own; components that a vector lacks count as 0.
    ``vectors`` is read twice for every ANCHORS_PER_PASS anchors and should be stored.
    """
    vectors = vectors.select("row", "id", "label", "weights").dropna()
    spark = vectors.sparkSession
    anchors = vectors.where(is_anchor)
    passes = max(1, -(-anchors.count() // ANCHORS_PER_PASS))
    part = F.pmod(F.xxhash64("row"), F.lit(passes))
    mined = None
    for p in range(passes):
        own = anchors.where(part == p).orderBy("row").toArrow()
        lists = own.column("weights").to_pylist()
        rows, ids, labels = (own.column(c).to_numpy() for c in ("row", "id", "label"))
        weights = matrix(lists, max(map(len, lists), default=0))
        each = np.arange(len(rows))
        anyhow = np.iinfo(np.int64)
        ask = Questions(rows, labels, weights, each, np.full(len(rows), anyhow.min), np.full(len(rows), anyhow.max))
        near = answer(vectors, ask, True, positives).orderBy("question", "rank").toArrow()
        anchor, positive, score = (near.column(c).to_numpy() for c in ("question", "id", "score"))
        ask = Questions(rows, labels, weights, anchor, -(-low * score // 100), high * score // 100)
        pairs = pa.table({"question": np.arange(len(anchor)), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score})
        pairs = spark.createDataFrame(pairs)
        here = answer(vectors, ask, False, negatives).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        here = here.join(pairs, "question")
        mined = here if mined is None else mined.unionAll(here)
    return mined.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
