"""Find documents that hold a benchmark item, copied exactly, edited or paraphrased.

The seeds of a benchmark item are its pairs of words that follow each other, directly or after
one word. Any copy that reaches the score limit has a known number of them, so that many less
one can be left out: the most frequent in the corpus. A document that has one of the others is
aligned with the item around that place (Smith-Waterman, over words), and the score tells how
much of the item it holds. The benchmark goes to the documents in blocks of bounded size, so texts are
never shuffled, and a passage that a third of all documents hold makes no task larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkframe.llm.text_bytes import BASE, NOT_WORD, text_chunks, word_hashes

#: Bytes of benchmark texts that are sent to the executors at once; more take more passes over the documents.
BLOCK_BYTES = 16 << 20
#: Shorter items are never found.
LEAST_WORDS = 3
#: What a changed, a missing or an added word takes from the score. ``needed_seeds`` and ``drift`` rely on equal ones.
MISMATCH = GAP = 0.5
#: Words of the passages that are aligned together.
TOGETHER = 1 << 18


@dataclass
class Items:
    """Word hashes of benchmark items, one after the other, and their sorted seeds with items and places."""

    ids: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    seeds: np.ndarray
    owners: np.ndarray
    places: np.ndarray


def seeds_of(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pairs of words of a document with at most one word between them, and where they begin."""
    begin = [np.flatnonzero(doc[gap:] == doc[:-gap]) for gap in (1, 2)]
    seeds = [words[at] * np.uint64(BASE) + words[at + gap] for gap, at in enumerate(begin, 1)]
    return np.concatenate(seeds), np.concatenate(begin)


def needed_seeds(sizes: np.ndarray, least: float) -> np.ndarray:
    """At how many words of an item of each size a seed begins that any copy with a score of ``least`` has.

    With m equal words and e edits the score is m - e / 2 words. Of the m - 1 steps from one
    equal word to the next, at most e / 2 have two edits or more; each other one is a seed.
    """
    return np.maximum(np.ceil(least * sizes - 1e-9).astype(np.int64) - 1, 0)


def drift(sizes: np.ndarray, least: float) -> np.ndarray:
    """The most edits that a copy with a score of ``least`` can have, and so how far its words can be moved."""
    return np.maximum((1 - least) / GAP * sizes + 1e-9, 0).astype(np.int64)


def read_items(ids: np.ndarray, texts: pa.Array) -> Items:
    parts = [(*word_hashes(c.lower(), NOT_WORD), c.first) for c in text_chunks(texts)]
    words = np.concatenate([p[0] for p in parts] or [np.zeros(0, np.uint64)])
    owner = np.concatenate([p[1] + p[2] for p in parts] or [np.zeros(0, np.int64)])
    starts = np.searchsorted(owner, np.arange(len(ids) + 1))
    seeds, places = seeds_of(words, owner)
    long = np.diff(starts)[owner[places]] >= LEAST_WORDS
    seeds, places = seeds[long], places[long]
    order = np.argsort(seeds, kind="stable")
    places = places[order]
    return Items(ids, words, starts, seeds[order], owner[places], places - starts[owner[places]])


def rarest(items: Items, seeds: np.ndarray, counts: np.ndarray, least: float) -> Items:
    """The items without seeds that no document has, and without the most frequent ones that the search can spare."""
    count = np.zeros(len(items.seeds), np.int64)
    if len(seeds):
        at = np.minimum(np.searchsorted(seeds, items.seeds), len(seeds) - 1)
        count = np.where(seeds[at] == items.seeds, counts[at], 0)
    word = items.starts[items.owners] + items.places
    total = np.zeros(len(items.words), np.int64)
    np.add.at(total, word, count)
    owner = np.repeat(np.arange(len(items.ids)), np.diff(items.starts))
    order = np.lexsort((-total, owner))
    spare = np.zeros(len(total), bool)
    spare[order] = np.arange(len(order)) - items.starts[owner] < needed_seeds(np.diff(items.starts), least)[owner] - 1
    chosen = np.flatnonzero((count > 0) & ~spare[word])
    return Items(items.ids, items.words, items.starts, items.seeds[chosen], items.owners[chosen], items.places[chosen])


def seed_hits(items: Items, words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the documents with a seed, and which seed: a pair for every item that has it."""
    runs, begin = seeds_of(words, doc)
    low = np.searchsorted(items.seeds, runs)
    known = np.flatnonzero(items.seeds[np.minimum(low, len(items.seeds) - 1)] == runs) if len(items.seeds) else low[:0]
    low, runs, begin = low[known], runs[known], begin[known]
    many = np.searchsorted(items.seeds, runs, "right") - low
    which = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    return np.repeat(begin, many), which


def count_seeds(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """(seed, n): how often a task's documents have each seed."""
    total = np.zeros(len(items.seeds), np.int64)
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            runs, _ = seeds_of(*word_hashes(chunk.lower(), NOT_WORD))
            if len(items.seeds):
                at = np.minimum(np.searchsorted(items.seeds, runs), len(items.seeds) - 1)
                total += np.bincount(at[items.seeds[at] == runs], minlength=len(total))
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(items.seeds[some].view(np.int64)), pa.array(total[some])], names=["seed", "n"])


def align(passages: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row of passage words with its row of item words, and where it begins; 0 is no word."""
    # Read from the end, an alignment has its whole score where it begins.
    passages, items = passages[:, ::-1], items[:, ::-1]
    slope = GAP * np.arange(passages.shape[1] + 1, dtype=np.float32)
    row = np.zeros((len(passages), passages.shape[1] + 1), np.float32)
    best = row.copy()
    for k in range(items.shape[1]):
        same = (passages == items[:, k, None]) & (passages != 0)
        new = np.maximum(row - np.float32(GAP), 0)
        np.maximum(new[:, 1:], row[:, :-1] + np.where(same, np.float32(1), np.float32(-MISMATCH)), out=new[:, 1:])
        row = np.maximum.accumulate(new + slope, axis=1) - slope
        np.maximum(best, row, out=best)
    return best.max(axis=1), best[:, :0:-1].argmax(axis=1)


def spans(source: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rows of ``source[begin:end]``, filled up with 0."""
    at = begin[:, None] + np.arange(int((end - begin).max(initial=0)))
    return np.where(at < end[:, None], source[np.minimum(at, len(source) - 1)], np.uint64(0))


def find_items(batches: Iterator[pa.RecordBatch], items: Items, least: float) -> Iterator[pa.RecordBatch]:
    """(doc_id, item, score, first_word) of the items in a task's documents."""
    sizes = np.diff(items.starts)
    moved = drift(sizes, least)
    for batch in batches:
        for chunk in text_chunks(batch.column("text")):
            words, doc = word_hashes(chunk.lower(), NOT_WORD)
            place, seed = seed_hits(items, words, doc)
            if not len(place):
                continue
            item, start = items.owners[seed], place - items.places[seed]
            slack = moved[item]
            order = np.lexsort((start, item, doc[place]))
            item, start, slack, owner = item[order], start[order], slack[order], doc[place][order]
            # Seeds of one item that agree on where it would begin belong to one passage.
            new = np.r_[True, (owner[1:] != owner[:-1]) | (item[1:] != item[:-1]) | (start[1:] - start[:-1] > slack[1:])]
            first, last = np.flatnonzero(new), np.r_[np.flatnonzero(new)[1:], len(new)] - 1
            item, owner = item[first], owner[first]
            text_at = np.searchsorted(doc, np.arange(len(chunk) + 1))
            begin = np.maximum(start[first] - slack[first], text_at[owner])
            end = np.minimum(start[last] + sizes[item] + slack[first], text_at[owner + 1])
            score, at = np.zeros(len(item)), np.zeros(len(item), np.int64)
            width = end - begin + sizes[item]
            by_size = np.argsort(-width, kind="stable")
            k = 0
            while k < len(by_size):
                own = by_size[k:k + max(1, TOGETHER // int(width[by_size[k]]))]
                score[own], at[own] = align(spans(words, begin[own], end[own]), spans(items.words, items.starts[item[own]], items.starts[item[own] + 1]))
                k += len(own)
            score /= np.maximum(sizes[item], 1)
            found = np.flatnonzero(score >= least)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(chunk.first + owner[found])), pa.array(items.ids[item[found]]), pa.array(score[found]),
                 pa.array((begin + at - text_at[owner])[found])], names=["doc_id", "item_id", "score", "first_word"])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """The benchmark items that documents hold: ``doc_id``, ``item_id``, ``score``, ``first_word``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. A score of
    1 is a whole, exact copy; each changed, missing or added word lowers it. Rows from ``least``
    on are returned, the best place for each document and item, with the word (from 0) where
    the passage begins. None is missed as long as ``least`` asks for more than one word of an item.
    Null texts hold nothing; items with a null, and those of fewer than LEAST_WORDS words, are never found.
    """
    docs = docs.select("doc_id", "text").where(F.col("text").isNotNull())
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna()
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first().n
    blocks = max(1, -(-size // BLOCK_BYTES))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    send = docs.sparkSession.sparkContext.broadcast
    out = None
    for k in range(blocks):
        table = benchmark.where(part == k).orderBy("item_id", "text").toArrow().combine_chunks()
        texts = table.column("text").combine_chunks()
        items = read_items(table.column("item_id").to_numpy(), texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks))
        distinct = Items(items.ids, items.words, items.starts, np.unique(items.seeds), items.owners, items.places)
        counts = docs.select("text").mapInArrow(lambda b, x=send(distinct): count_seeds(b, x.value), "seed long, n long")
        counts = counts.groupBy("seed").agg(F.sum("n").alias("n")).toPandas()
        seeds = counts["seed"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(seeds)
        chosen = send(rarest(items, seeds[order], counts["n"].to_numpy(np.int64)[order], least))
        found = docs.mapInArrow(lambda b, x=chosen: find_items(b, x.value, least), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id long, score double, first_word long")
        out = found if out is None else out.unionAll(found)
    best = F.max_by(F.struct("score", "first_word"), F.struct("score", -F.col("first_word"))).alias("best")
    return out.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.score", "best.first_word")
