"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Nearest entries are found in a geometric near-neighbour access tree over each part's entries.
A node keeps a few entries as split points and deals the others to the nearest of them. For
every split point and child it knows the least and greatest distance between them; a query's
distance to the split point then rules out children, whole subtrees at once, that can hold
nothing as near as what was found. Vectors stay in their tasks: a training round returns one
sum for each entry from each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkframe.llm.topk_search import matrix

SPLIT_POINTS = 8
#: Rounding moves a distance by less than this share of it.
SLACK = 2.0 ** -48
BLOCK = 4_096


def squares(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Squared distances, exact."""
    apart = points - entry
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Node:
    """Split points, and by (split point, child) the range of distances to the child's entries and its split point."""

    splits: np.ndarray
    low: np.ndarray
    high: np.ndarray
    children: list[Node | None]


def build_tree(entries: np.ndarray, members: np.ndarray) -> Node | None:
    """The tree over distinct ``entries[members]``; split points are taken far apart."""
    if not len(members):
        return None
    splits = [0]
    nearest = squares(entries[members], entries[members[0]])
    apart = [nearest]
    while len(splits) < min(SPLIT_POINTS, len(members)):
        splits.append(int(nearest.argmax()))
        apart.append(squares(entries[members], entries[members[splits[-1]]]))
        nearest = np.minimum(nearest, apart[-1])
    lengths = np.sqrt(np.array(apart, float))
    child = np.argmin(apart, axis=0)
    child[splits] = np.arange(len(splits))
    low = np.stack([lengths[:, child == c].min(axis=1) for c in range(len(splits))], axis=1)
    high = np.stack([lengths[:, child == c].max(axis=1) for c in range(len(splits))], axis=1)
    rest = np.ones(len(members), bool)
    rest[splits] = False
    below = [build_tree(entries, members[rest & (child == c)]) for c in range(len(splits))]
    return Node(members[splits], low * (1 - SLACK), high * (1 + SLACK), below)


def search(node: Node, entries: np.ndarray, points: np.ndarray, rows: np.ndarray, best: np.ndarray, which: np.ndarray) -> None:
    """Improve ``best`` (squared distance) and ``which`` (entry; of equally near ones the lowest) of the points in ``rows``."""
    alive = np.ones((len(node.splits), len(rows)), bool)
    for s, entry in enumerate(node.splits):
        asked = np.flatnonzero(alive[s])
        own = rows[asked]
        square = squares(points[own], entries[entry])
        better = (square < best[own]) | ((square == best[own]) & (entry < which[own]))
        best[own[better]], which[own[better]] = square[better], entry
        # Only what is surely farther than the best so far goes: equally near entries are compared as whole numbers.
        length, reach = np.sqrt(square), np.sqrt(best[own]) * (1 + SLACK)
        near, far = length * (1 - SLACK) - reach, length * (1 + SLACK) + reach
        alive[:, asked] &= (near <= node.high[s, :, None]) & (far >= node.low[s, :, None])
    for child, left in zip(node.children, alive):
        if child and left.any():
            search(child, entries, points, rows[left], best, which)


@dataclass
class Codebooks:
    """Entries by (part, entry, component). Parts are consecutive and of equal width."""

    entries: np.ndarray

    def trees(self) -> list[tuple[np.ndarray, Node | None]]:
        """Each part's entries and a tree over the first of each equal ones."""
        return [(own, build_tree(own, np.sort(np.unique(own, axis=0, return_index=True)[1]))) for own in self.entries]

    def digest(self) -> str:
        """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def nearest_entries(vectors: np.ndarray, trees: list[tuple[np.ndarray, Node | None]]) -> tuple[np.ndarray, np.ndarray]:
    """By vector and part, the nearest entry and its squared distance."""
    parts = vectors.reshape(len(vectors), len(trees), -1)
    which = np.full(parts.shape[:2], np.iinfo(np.int64).max)
    best = which.copy()
    for p, (entries, tree) in enumerate(trees):
        points, found, least = np.ascontiguousarray(parts[:, p]), which[:, p].copy(), best[:, p].copy()
        search(tree, entries, points, np.arange(len(points)), least, found)
        which[:, p], best[:, p] = found, least
    return which, best


def blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Arrow batches of at most BLOCK rows with their vectors."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            yield part, matrix(part.column("weights"), width)


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> Codebooks:
    """Codebooks that start as the parts of the first ``entries`` vectors by id and move to the mean of their parts.

    ``vectors`` has ``id`` and ``weights`` (whole numbers) and is read once a round, so it should be
    stored. Means round down; entries nearest to no part stay. The first vectors set the width, made
    up with zeros to a multiple of ``parts``. Rows with a null take no part; fewer vectors than
    ``entries`` give fewer entries, and no vectors none.
    """
    vectors = vectors.select("id", "weights").dropna()
    first = [row.weights for row in vectors.orderBy("id", "weights").limit(entries).collect()]
    width = max(1, -(-max(map(len, first), default=0) // parts)) * parts
    books = matrix(first, width).reshape(len(first), parts, width // parts).transpose(1, 0, 2).copy()
    each = width // parts

    def sums(batches: Iterator[pa.RecordBatch], trees) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * len(first), each + 1), np.int64)
        for _, block in blocks(batches, width):
            which, _ = nearest_entries(block, trees)
            slot = (which + np.arange(parts) * len(first)).ravel()
            order = np.argsort(slot, kind="stable")
            used, begin = np.unique(slot[order], return_index=True)
            total[used, :each] += np.add.reduceat(block.reshape(-1, each)[order], begin)
            total[used, each] += np.diff(np.r_[begin, len(slot)])
        used = np.flatnonzero(total[:, each])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], names=["slot", *map(str, range(each + 1))])

    schema = ", ".join(["slot long", *[f"`{c}` long" for c in range(each + 1)]])
    for _ in range(rounds if first else 0):
        trees = vectors.sparkSession.sparkContext.broadcast(Codebooks(books).trees())
        found = vectors.mapInArrow(lambda batches, t=trees: sums(batches, t.value), schema)
        found = found.groupBy("slot").agg(*[F.sum(f"`{c}`").alias(str(c)) for c in range(each + 1)]).toArrow()
        slot, *total = (column.to_numpy() for column in found.columns)
        books = books.copy()
        books.reshape(-1, each)[slot] = np.stack(total[:-1], axis=1) // total[-1][:, None]
    return Codebooks(books)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Each row's ``id`` with ``code``, two hex digits for each part, and ``error``, the squared distance to what it stands for.

    Rows with a null are left out, and all rows if the codebooks have no entries. Components beyond the
    codebooks' width don't count, missing ones are 0.
    """
    parts, count, each = codebooks.entries.shape
    if count > 256:
        raise ValueError("a code holds the numbers of up to 256 entries")
    trees = vectors.sparkSession.sparkContext.broadcast(codebooks.trees())

    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in blocks(batches, parts * each):
            which, error = nearest_entries(block, trees.value)
            digits = which.astype(np.uint8).tobytes().hex()
            code = [digits[at:at + 2 * parts] for at in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(code, pa.string()), pa.array(error.sum(axis=1))], names=["id", "code", "error"])

    vectors = vectors.select("id", "weights").dropna().where(F.lit(count > 0))
    return vectors.mapInArrow(codes, f"id {vectors.schema['id'].dataType.simpleString()}, code string, error long")


def decode_vectors(codes: DataFrame, codebooks: Codebooks, code: str = "code", to: str = "weights") -> DataFrame:
    """Add the vector that each code stands for; a null code gives null."""
    books = codes.sparkSession.sparkContext.broadcast(codebooks.entries)

    @F.arrow_udf("array<bigint>")
    def decode(texts: pa.Array) -> pa.Array:
        entries = books.value
        part = np.arange(len(entries))
        vectors = [None if t is None else entries[part, list(bytes.fromhex(t))].ravel() for t in texts.to_pylist()]
        return pa.array(vectors, pa.list_(pa.int64()))

    return codes.withColumn(to, decode(F.col(code)))
