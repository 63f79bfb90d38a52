"""Link texts whose word n-grams have a high Jaccard similarity, and group the linked ones.

Texts are compared by prefix trees. In a tree, n-gram sets are stored in one common order, so
that sets with the same beginning share its nodes; a search for the partners of a set walks
the tree, adds up the overlap once for all sets below a node, and leaves out subtrees that
cannot reach the overlap they need with the n-grams that remain.

To share the work out, texts that may be similar are brought together first: by min-hash
bands, so many that a pair at the limit shares none with a probability below MISSED. Equal
sets count as one. Large groups of candidates are dealt into blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkframe.llm.components import connected_components
from inkframe.llm.text_bytes import WHITE_SPACE, Chunk, mix, shingles, text_chunks, word_hashes
from inkframe.session import materialize

BAND_HASHES = 4
MISSED = 1e-9
#: N-grams of a block of candidates: about 32 MB.
BLOCK_NGRAMS = 4_000_000
#: Sets that one prefix tree holds at most.
TREE_SETS = 64

MULTIPLIERS = mix(np.arange(1, 1025, dtype=np.uint64)) | np.uint64(1)


def ngram_sets(chunk: Chunk, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct word n-grams of a chunk's documents, in order of document and hash."""
    grams, doc = shingles(*word_hashes(chunk.lower(), WHITE_SPACE), n)
    order = np.lexsort((grams, doc))
    grams, doc = grams[order], doc[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
    return grams[new], doc[new]


def digests(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set, whose n-grams begin at ``first``."""
    return mix(np.add.reduceat(mix(grams), first)).view(np.int64)


def sketch(batches: Iterator[pa.RecordBatch], n: int, bands: int) -> Iterator[pa.RecordBatch]:
    """(doc_id, version, digest, n_shingles, bands) of every text; without words, only the first two and a size of 0."""
    for batch in batches:
        ids, texts = batch.column("doc_id"), batch.column("text")
        digest, size = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
        keys = np.zeros((len(ids), bands), np.uint64)
        for chunk in text_chunks(texts):
            grams, doc = ngram_sets(chunk, n)
            if not len(grams):
                continue
            first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
            own = chunk.first + doc[first]
            digest[own], size[own] = digests(grams, first), np.diff(np.r_[first, len(doc)])
            for band in range(bands):
                key = np.full(len(first), band + 1, np.uint64)
                for k in range(band * BAND_HASHES, (band + 1) * BAND_HASHES):
                    key = mix(key + np.minimum.reduceat(grams * MULTIPLIERS[k], first))
                keys[own, band] = key
        some = np.where(size > 0, bands, 0)
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(some)], pa.int32()), pa.array(keys[size > 0].ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([ids, batch.column("version"), pa.array(digest, mask=size == 0), pa.array(size), lists],
                                         names=["doc_id", "version", "digest", "n_shingles", "bands"])


def full_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """(component, digest, grams) of the candidates' texts; of texts that share an id, the one with the digest."""
    for batch in batches:
        wanted = batch.column("digest").to_numpy()
        for chunk in text_chunks(batch.column("text")):
            grams, doc = ngram_sets(chunk, n)
            if not len(grams):
                continue
            first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
            own, end = chunk.first + doc[first], np.r_[first, len(doc)][1:]
            right = np.flatnonzero(digests(grams, first) == wanted[own])
            yield pa.RecordBatch.from_arrays(
                [batch.column("component").take(pa.array(own[right])), pa.array(wanted[own[right]]),
                 pa.array([grams[first[k]:end[k]].tobytes() for k in right], pa.binary())], names=["component", "digest", "grams"])


class PrefixTree:
    """Sets of numbers, each in ascending order, sharing the nodes of equal beginnings."""

    def __init__(self, run: np.ndarray, longest: int, shortest: int) -> None:
        self.run, self.children = run, []
        #: Largest and smallest whole size of the sets below.
        self.longest, self.shortest = longest, shortest
        self.ends = False

    def add(self, items: np.ndarray) -> None:
        node, size = self, len(items)
        while True:
            node.longest, node.shortest = max(node.longest, size), min(node.shortest, size)
            child = next((c for c in node.children if len(items) and c.run[0] == items[0]), None)
            if child is None:
                if len(items):
                    node.children.append(child := PrefixTree(items, size, size))
                    node = child
                node.ends = True
                return
            n = min(len(child.run), len(items))
            differ = np.flatnonzero(child.run[:n] != items[:n])
            same = int(differ[0]) if len(differ) else n
            if same < len(child.run):
                rest = PrefixTree(child.run[same:], child.longest, child.shortest)
                rest.children, rest.ends = child.children, child.ends
                child.run, child.children, child.ends = child.run[:same], [rest], False
            node, items = child, items[same:]

    def has_partner(self, wanted: np.ndarray, size: int, common: int, percent: int) -> bool:
        """Whether a set here overlaps enough with the one of ``size`` numbers that ``wanted`` marks; ``common`` of them other sets have too."""
        need = lambda other: -(-percent * (size + other) // (100 + percent))
        stack = [(self, 0, 0)]
        while stack:
            node, depth, overlap = stack.pop()
            overlap += int(np.count_nonzero(wanted[node.run]))
            depth += len(node.run)
            if node.ends and overlap >= need(depth):
                return True
            if node.children and min(common, overlap + node.longest - depth) >= need(max(node.shortest, depth)):
                stack += [(child, depth, overlap) for child in node.children]
        return False


def link_block(sets: list[np.ndarray], known: list, percent: int) -> list[int]:
    """For each set the number of the first one it is linked with, directly or through others.

    Sets with the same value in ``known`` count as linked beforehand. Two sets that overlap enough
    share a number that is among the rarest of both: so rare that without it and the rarer ones
    too few are left. Only the trees that hold such a number are searched. Smaller sets come first:
    as all later ones are as large, they need a larger overlap, and fewer of their numbers lead to them.
    """
    tokens, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(tokens), np.int64)
    rank[np.lexsort((tokens, -counts))] = np.arange(len(tokens))
    several = np.count_nonzero(counts > 1)
    ends = np.cumsum([len(s) for s in sets])
    ranks = np.split(rank[places], ends[:-1])
    wanted = np.zeros(len(tokens), bool)
    merged: dict[object, object] = {}

    def group(name: object) -> object:
        while name in merged:
            merged[name] = name = merged.get(merged[name], merged[name])
        return name

    trees: list[PrefixTree] = []
    names, sizes = [], []
    holders: dict[int, set[int]] = {}
    for place in sorted(range(len(sets)), key=lambda k: len(sets[k])):
        own, name = np.sort(ranks[place]), known[place]
        common = int(np.searchsorted(own, several))
        rare = own[-(-percent * len(own) // 100) - 1:common].tolist()
        wanted[own] = True
        home = None
        for tree in sorted(set().union(*(holders.get(r, ()) for r in rare))):
            if group(names[tree]) != group(name):
                if not trees[tree].has_partner(wanted, len(own), common, percent):
                    continue
                merged[group(names[tree])] = group(name)
            home = tree
        wanted[own] = False
        if home is None or sizes[home] == TREE_SETS:
            home = len(trees)
            trees.append(PrefixTree(own[:0], len(own), len(own)))
            names.append(name)
            sizes.append(0)
        trees[home].add(own)
        sizes[home] += 1
        for r in own[-(-2 * percent * len(own) // (100 + percent)) - 1:common].tolist():
            holders.setdefault(r, set()).add(home)
    first: dict[object, int] = {}
    return [first.setdefault(group(name), k) for k, name in enumerate(known)]


def links_within(sets: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links (a, b) among the sets (digest, grams, known) of every group, enough to connect what is linked."""
    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("digest").sort_values("digest").reset_index(drop=True)
        first = link_block([np.frombuffer(g, np.uint64) for g in group["grams"]], group["known"].tolist(), percent)
        return pd.DataFrame({"a": group["digest"], "b": group["digest"].to_numpy()[first]})

    return sets.groupBy(*keys).applyInPandas(join, "a long, b long")


def exact_links(sets: DataFrame, blocks: DataFrame, keys: DataFrame, percent: int) -> DataFrame:
    """Links among the candidates of each component, dealt into as many blocks as ``blocks`` has for it.

    ``keys`` (digest, key) has the bands of all texts.
    """
    sets = sets.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")))
    links = materialize(links_within(sets.withColumn("known", F.col("digest")), ["component", "block"], percent))
    large = blocks.where("blocks > 1")
    if large.isEmpty():
        return links
    # The largest linked group of each block sends one set; copies of one text meet through these.
    size = links.groupBy(F.col("b").alias("digest")).count()
    heads = sets.where("blocks > 1").select("component", "block", "digest").join(size, "digest")
    heads = heads.groupBy("component", "block").agg(F.max_by("digest", "count").alias("digest"))
    heads = sets.join(heads.select("digest"), "digest", "left_semi").withColumn("known", F.col("digest"))
    links = materialize(links.union(links_within(heads, ["component"], percent)))
    # What is still apart in large components is compared wherever it shares a band, small bands many to a task.
    known = connected_components(links).select(F.col("node").alias("digest"), F.col("component").alias("known"))
    sets = materialize(sets.where("blocks > 1").join(known, "digest").select("digest", "grams", "known").dropDuplicates(["digest"]))
    keys = keys.join(sets.select("digest", "known", (F.length("grams") / 8).alias("n")), "digest").distinct()
    bands = keys.groupBy("key").agg(F.min("known").alias("x"), F.max("known").alias("y"), F.sum("n").alias("n"))
    bands = materialize(bands.where("x != y").select("key", "n", F.ceil(F.col("n") / BLOCK_NGRAMS).alias("blocks")))
    tasks = math.ceil((bands.where("blocks = 1").agg(F.sum("n")).first()[0] or 1) / BLOCK_NGRAMS)
    places = keys.select("digest", "key").join(bands, "key").withColumns({
        "place": F.when(F.col("blocks") > 1, F.col("key")).otherwise(F.pmod("key", F.lit(tasks))), "block": F.pmod(F.xxhash64("digest"), F.col("blocks"))})
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    pairs = places.select("*", other).where("blocks = 1 or other != block").select(
        "digest", "place", "blocks", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).distinct()
    return links.union(links_within(sets.join(pairs, "digest"), ["place", "blocks", "low", "high"], percent))


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, version, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Texts are compared by their distinct runs of ``words`` words (white space between them,
    A-Z in lower case); a shorter text is one run. Two are linked when they share at least
    ``percent`` of a hundred of their runs together. ``component_id`` is the smallest id that
    can be reached by links. A null text or one without words has size 0 and links with
    nothing. Rows that repeat an id are texts of their own, told apart by ``version``, a hash of
    the text. A null id never names a component.
    """
    bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_HASHES))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = docs.withColumn("version", F.xxhash64("text"))
    rows = materialize(rows.mapInArrow(lambda b: sketch(b, words, bands), "doc_id long, version long, digest long, n_shingles long, bands array<long>"))
    keys = rows.select("digest", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("digest").alias("b"), F.max("digest").alias("most")).where("b < most").select("key", "b")
    candidates = connected_components(keys.join(shared, "key").select(F.col("digest").alias("a"), "b").distinct())
    classes = rows.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    candidates = materialize(candidates.withColumnRenamed("node", "digest").join(classes, "digest"))
    blocks = candidates.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_NGRAMS).alias("blocks"))
    sets = docs.join(candidates.select("doc_id", "digest", "component"), "doc_id").select("component", "digest", "text")
    sets = materialize(sets.mapInArrow(lambda b: full_sets(b, words), "component long, digest long, grams binary"))
    linked = connected_components(exact_links(sets, blocks, keys, percent)).withColumnRenamed("node", "digest")
    named = classes.join(linked, "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    named = materialize(named.select("digest", "doc_id", "component"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least, "component").select("digest", "component_id")
    return rows.select("doc_id", "version", "digest", "n_shingles").join(named, "digest", "left").select(
        "doc_id", "version", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
